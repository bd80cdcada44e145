"""Filter toxic, duplicate and benchmark-contaminated documents, then tokenize the rest.

Each stage takes a session, the previous stage's output, and the data folder containing
``labels`` and ``benchmark``. The filtering stages return rows unchanged and preserve all
input columns, regardless of name. Null text is treated as empty, text is never truncated,
rows with a null id are processed like any other, and empty input produces empty output.

    python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER [--work FOLDER]
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession

from pitchlab.llm import bpe
from pitchlab.llm.decontamination import find_benchmark_hits, drop_contaminated
from pitchlab.llm.exact_dedup import drop_exact_duplicates
from pitchlab.llm.queries import corpus_tokenizer, read_table, train_toxicity_model
from pitchlab.llm.simhash import drop_near_duplicates
from pitchlab.llm.toxicity import drop_toxic_documents
from pitchlab.plans.scratch import (
    BULK_COMPRESSION,
    SHUFFLE_CLEANUP_SETTING,
    new_scratch_path,
    scratch_scope,
)
from pitchlab.session import get_session, settings_for_now
from pitchlab.sources.exports import ResumableExport
from pitchlab.sources.folders import Folder

log = logging.getLogger(__name__)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the folder's labels and drop documents scoring 0.5 or more.

    Empty texts are kept, and duplicate rows are either all kept or all dropped.
    """
    return drop_toxic_documents(docs, train_toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the lowest id.

    All empty texts collapse to one row, as does each set of duplicate rows.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each connected component of SimHashes within Hamming distance 3.

    All empty texts collapse to one row, as does each set of duplicate rows.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or a whole shorter item.

    Empty texts are kept, and duplicate rows are either all kept or all dropped.
    """
    hits = find_benchmark_hits(
        docs, read_table(spark, sf_dir, "benchmark"), window_words=10
    )
    return drop_contaminated(docs, hits)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, token ``ids``, ``n_tokens`` and decoded ``text``.

    Empty text produces no token ids, and duplicate rows are each encoded.
    """
    tokenizer = corpus_tokenizer()
    encoded = bpe.encode(docs, tokenizer, text=bpe.make_decoder(tokenizer))
    return encoded.selectExpr(
        "doc_id", "ids", "bigint(size(ids)) n_tokens", "string(text) text"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, work: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each result as Parquet for the next to read.

    Each output written by this run is deleted once the next completes, so it retains at most two.

    Args:
        work: Durable folder for stage outputs. An interrupted run resumes from the last
            completed stage found there. Defaults to a path in the shared scratch folder.
    """
    data_path = Folder(spark, sf_dir).full_path
    results = ResumableExport(
        spark, work or new_scratch_path(spark, "stages"), {"data": data_path}
    )
    resume_index = max(
        (i for i, (name, _) in enumerate(STAGES) if results.has(name)), default=0
    )
    docs = read_table(spark, sf_dir, "documents")
    previous_output = None
    for name, stage in STAGES[resume_index:]:
        stage_output = None
        if not results.has(name):
            with scratch_scope(spark), settings_for_now(
                spark, {SHUFFLE_CLEANUP_SETTING: "true"}
            ):
                writer = stage(spark, docs, sf_dir).write.option(
                    "compression", BULK_COMPRESSION
                )
                stage_output = results.write(name, writer.format("parquet"))
        if previous_output:
            previous_output.remove()
        docs = spark.read.parquet(f"{results.location}/{name}")
        previous_output = stage_output
        log.info("%s left %d documents", name, docs.count())
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder with documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the encoded documents")
    parser.add_argument("--work", help="a folder in which a stopped run can be resumed")
    args = parser.parse_args()
    logging.basicConfig()
    log.setLevel(logging.INFO)
    run(get_session(), args.data, args.work).write.parquet(args.output)


if __name__ == "__main__":
    main()
