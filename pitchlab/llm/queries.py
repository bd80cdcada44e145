"""Predefined queries over a directory of Parquet tables.

The tables are ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``. Each query
applies one operator to a whole table. When the operator returns texts or ids, the query usually
reports their sizes and digests.
"""

import hashlib
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.functions import evaluate_once, alias_columns
from pitchlab.llm import alignment, bpe, quality, toxicity, warc, whitening
from pitchlab.llm.decontamination import find_benchmark_hits, contamination_report
from pitchlab.llm.exact_dedup import find_exact_duplicates
from pitchlab.llm.labelled_findings import generate_labelled_findings
from pitchlab.llm.labelled_pages import generate_labelled_pages
from pitchlab.llm.main_text import extract_main_text, fit_block_tree
from pitchlab.llm.repeats import remove_repeats, find_repeated_words
from pitchlab.llm.secret_scan import find_common_words, fit_secret_forest, scan_secrets
from pitchlab.llm.simhash import find_near_duplicates
from pitchlab.llm.token_counts import length_histogram, token_counts
from pitchlab.llm.tokenizer import Tokenizer, load_tokenizer
from pitchlab.llm.tokenizer_pair import TokenizerPair, load_tokenizer_pair
from pitchlab.llm.training import is_held_out, training_labels
from pitchlab.plans.scratch import materialize_bulk, new_scratch_path
from pitchlab.plans.skew import lookup_join

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
ALIGNED_FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"
WHITENED_COMPONENTS = 16


def read_table(spark: SparkSession, data: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the ``data`` directory."""
    return spark.read.parquet(f"{data}/{table_name}.parquet")


def corpus_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the multilingual tokenizer from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return load_tokenizer(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))


def aligned_tokenizers(tokenizer_dir: str | None = None) -> TokenizerPair:
    """Load the two tokenizers to align from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return load_tokenizer_pair(*(Path(tokenizer_dir, name) for name in ALIGNED_FILES))


def train_toxicity_model(spark: SparkSession, data: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the labelled documents, excluding the holdout set."""
    labels = training_labels(read_table(spark, data, "labels"), "toxic")
    return toxicity.fit_toxicity(read_table(spark, data, "documents"), labels)


def _predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id",
        *alias_columns(held_out=is_held_out()),
        "score",
        *alias_columns(predicted=predicted),
    )


def _ids_sha256(documents: pa.Array) -> pa.Array:
    packed_ids = (np.asarray(document.values).astype("<u4") for document in documents)
    return pa.array(
        (hashlib.sha256(ids).hexdigest() for ids in packed_ids), pa.string()
    )


def _groups_sha256(aligned: pa.RecordBatch) -> pa.Array:
    """Hash each row's groups, serialized as ``a1,a2|b1;a3|b2,b3``. Rows with none get ``""``."""
    sides = []
    for ids, cuts in (aligned["a_ids"], aligned["a_cuts"]), (
        aligned["b_ids"],
        aligned["b_cuts"],
    ):
        ends = cuts.values.to_numpy() + np.repeat(
            ids.offsets[:-1], cuts.value_lengths()
        )
        groups = pa.ListArray.from_arrays(
            np.append(0, ends), ids.values.cast(pa.string())
        )
        sides.append(pc.binary_join(groups, ","))
    serialized = pa.ListArray.from_arrays(
        cuts.offsets, pc.binary_join_element_wise(*sides, "|")
    )
    buffers = (text.as_buffer() for text in pc.binary_join(serialized, ";"))
    return pa.array(
        (hashlib.sha256(b).hexdigest() if b.size else "" for b in buffers), pa.string()
    )


def token_length_histogram(spark: SparkSession, data: str) -> DataFrame:
    """Count documents by token length and report what each context limit would retain."""
    return length_histogram(
        token_counts(read_table(spark, data, "documents"), corpus_tokenizer())
    )


def near_duplicate_components(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate component."""
    docs = read_table(spark, data, "documents")
    components = find_near_duplicates(docs, shingle_words=3, max_distance=3)
    return components.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def repeated_passages(spark: SparkSession, data: str) -> DataFrame:
    """Summarize each document after removing all copies of repeated passages of 400+ bytes.

    A passage of over 50 short words can be under 400 bytes and is then retained.
    ``n_passage_words`` counts the words in all repeated passages of over 50 words, and
    ``has_repeats`` flags repeats that meet either the byte or the word threshold.
    """
    docs = read_table(spark, data, "documents")
    repeated_word_counts = find_repeated_words(
        docs, min_words=51, keep_first=False
    ).selectExpr(
        "doc_key",
        "aggregate(spans, 0L, (n, span) -> n + span.end - span.start) AS n_words",
    )
    dedup_stats = remove_repeats(docs, min_length=400, keep_first=False).selectExpr(
        "doc_key",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
    return lookup_join(
        dedup_stats, repeated_word_counts, ["doc_key"], costly=True
    ).selectExpr(
        "doc_key.doc_id",
        *dedup_stats.columns[1:],
        "coalesce(n_words, 0) AS n_passage_words",
        "n_removed > 0 OR n_words IS NOT NULL AS has_repeats",
    )


def exact_duplicate_groups(spark: SparkSession, data: str) -> DataFrame:
    """Map each document to the one retained from its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, data, "documents")).selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def bpe_round_trip(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    docs = read_table(spark, data, "documents")
    tokenizer = corpus_tokenizer()
    encoded = bpe.encode(
        docs, tokenizer, ids_sha256=_ids_sha256, decoded=bpe.make_decoder(tokenizer)
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_predictions(spark: SparkSession, data: str) -> DataFrame:
    """Fit a quality model on the labelled training split and score every document."""
    docs = read_table(spark, data, "documents")
    crf = quality.fit_quality(
        docs, training_labels(read_table(spark, data, "labels"), "quality")
    )
    return _predictions(quality.quality_scores(docs, crf), quality.THRESHOLD)


def warc_round_trip(spark: SparkSession, data: str) -> DataFrame:
    """Write the pages to WARC archives in the scratch directory and read their records back."""
    pages = read_table(spark, data, "pages")
    manifest = warc.write_archives(pages, new_scratch_path(spark, "archives"))
    return warc.summarize_records(warc.read_chunks(manifest)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "intact",
    )


def leaked_secrets(spark: SparkSession, data: str) -> DataFrame:
    """Detect secrets with a random forest trained on the built-in labelled findings.

    The ``source`` column is used as the path. See ``scan_secrets`` for edge cases.
    """
    docs = read_table(spark, data, "documents")
    dictionary = find_common_words(docs)
    forest = fit_secret_forest(
        generate_labelled_findings(spark, dictionary), dictionary
    )
    return scan_secrets(docs, forest, path="source")


def toxicity_predictions(spark: SparkSession, data: str) -> DataFrame:
    """Fit a toxicity model on the labelled training split and score every document."""
    docs = read_table(spark, data, "documents")
    scores = toxicity.toxicity_scores(docs, train_toxicity_model(spark, data))
    return _predictions(scores, toxicity.THRESHOLD)


def benchmark_contamination(spark: SparkSession, data: str) -> DataFrame:
    """Report the words in each document that overlap benchmark 10-grams, and the matched items."""
    docs = read_table(spark, data, "documents")
    hits = find_benchmark_hits(
        docs, read_table(spark, data, "benchmark"), window_words=10
    )
    return contamination_report(docs, hits).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def page_main_texts(spark: SparkSession, data: str) -> DataFrame:
    """Extract each page's main text with a decision tree trained on the built-in labelled pages."""
    tree = fit_block_tree(generate_labelled_pages(spark))
    articles = extract_main_text(read_table(spark, data, "pages"), tree)
    return articles.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def tokenizer_alignment(spark: SparkSession, data: str) -> DataFrame:
    """Align each document's tokens across two vocabularies and report link frequency statistics."""
    docs = read_table(spark, data, "documents")
    size_sql = "bigint(size({}))".format
    sizes = alias_columns(
        n_a=size_sql("a_ids"), n_b=size_sql("b_ids"), n_groups=size_sql("a_cuts")
    )
    aligned = materialize_bulk(
        alignment.align(
            docs, aligned_tokenizers(), groups_sha256=_groups_sha256
        ).select(
            "doc_id",
            *sizes,
            "groups_sha256",
            "links",
            *alias_columns(row=F.monotonically_increasing_id()),
        )
    )
    return alignment.compute_link_support(
        aligned, alignment.count_links(aligned), "row"
    ).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def whitened_embeddings(spark: SparkSession, data: str) -> DataFrame:
    """Quantize each embedding to integers and return its leading whitened components.

    Quantization uses a step of 1/64 and an offset of one million. An entry that overflows 64 bits
    is treated as non-finite, and a ``deviation`` that overflows is null.
    """
    quantize_sql = "if(abs(c) < 1e17, floor(64 * double(c)) + 1000000, NULL)"
    quantized = evaluate_once(F.expr(f"transform(embedding, c -> {quantize_sql})"))
    vectors = read_table(spark, data, "embeddings").select(
        "vec_id", quantized.alias("embedding")
    )
    model = whitening.fit_whitening(vectors, WHITENED_COMPONENTS)
    sums = f"try_cast(array({', '.join(f'{total:f}BD' for total in model.sums)}) AS array<bigint>)"
    offsets = (
        f"zip_with(embedding, {sums}, (x, s) -> try_subtract(try_multiply(n, x), s))"
    )
    variance_ratios = F.lit((model.variances / model.total_variance).tolist()).cast(
        "array<double>"
    )
    return (
        whitening.whiten(vectors, model)
        .withColumn("n", F.lit(model.count).cast("bigint"))
        .select(
            "vec_id",
            "n",
            "whitened",
            *alias_columns(
                deviation=f"aggregate({offsets}, 0L, (t, d) -> try_add(t, try_multiply(d, d)))"
            ),
        )
        .selectExpr(
            "vec_id", "n", "deviation", "posexplode(whitened) AS (axis, whitened)"
        )
        .select(
            "vec_id",
            *alias_columns(component="axis + 1"),
            "n",
            "deviation",
            "whitened",
            *alias_columns(
                explained=F.get(variance_ratios, "axis"),
                identity_error=F.lit(model.identity_error),
            ),
        )
    )
