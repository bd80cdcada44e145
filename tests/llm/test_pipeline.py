"""Test that each pipeline stage drops the injected rows it targets and preserves all others."""

from collections import Counter

import pytest

import corpus_pipeline
from pitchlab.llm import queries, sql
from pitchlab.plans.scratch import materialize
from tests.builders import make_df
from tests.compare import assert_rows_equal, run_duckdb
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    count_by_columns,
    documents,
    read_input_rows,
    prose,
)

# Synthetic test data: toxic text, exact and near duplicates, and a leaked benchmark question.
INSULT = "nincompoop"
QUESTION = prose(77, 15)
ESSAY = prose(78, 2000)
INJECTED_ROWS = [
    (20, f"{prose(20, 20)} {INSULT}"),
    (21, ESSAY + "\n"),
    (22, ESSAY),
    (23, ESSAY + " Postscript."),
    (24, f"{prose(24)} {QUESTION.upper()} {prose(25)}"),
]


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [(n, prose(n, 30) + f" {INSULT}" * (n % 4 == 0)) for n in range(500, 700)]
    tables = {
        "documents": documents(spark, rows),
        "labels": make_df(
            spark, "doc_id bigint, toxic int", [(n, int(n % 4 == 0)) for n, _ in rows]
        ),
        "benchmark": make_df(spark, "item_id bigint, text string", [(1, QUESTION)]),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_drops_only_targeted_rows(spark, data):
    docs = documents(spark, EDGE_CASE_ROWS + INJECTED_ROWS)
    dropped = []
    *filters, (_, encode) = corpus_pipeline.STAGES
    for _, stage in filters:
        filtered_docs = materialize(stage(spark, docs, data))
        assert filtered_docs.dtypes == docs.dtypes
        dropped.append(
            count_by_columns(docs, "doc_id", "text")
            - count_by_columns(filtered_docs, "doc_id", "text")
        )
        docs = filtered_docs
    exact_duplicates = [INJECTED_ROWS[2], *(EDGE_CASE_ROWS[n] for n in (0, 1, 4, 7, 9))]
    assert dropped == [
        Counter(rows)
        for rows in (
            [INJECTED_ROWS[0]],
            exact_duplicates,
            [INJECTED_ROWS[3]],
            [INJECTED_ROWS[4]],
        )
    ]
    assert count_by_columns(
        encode(spark, docs, data), "doc_id", "text"
    ) == count_by_columns(docs, "doc_id", "text")


def test_all_stages_handle_empty_input(spark, nothing, data):
    for _, stage in corpus_pipeline.STAGES:
        nothing = materialize(stage(spark, nothing, data))
    assert nothing.isEmpty()


def test_interrupted_run_resumes_and_retains_at_most_two_checkpoints(
    spark, data, tmp_path, monkeypatch
):
    calls = []

    def make_stage(index):
        def drop_one_document(spark, docs, sf_dir):
            calls.append((index, sorted(path.name for path in tmp_path.glob("[0-9]"))))
            if len(calls) == 4:
                raise InterruptedError
            return docs.filter(f"doc_id <> {500 + index}")

        return str(index), drop_one_document

    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_stage, range(5))))
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, data, str(tmp_path))
    assert corpus_pipeline.run(spark, data, str(tmp_path)).count() == 195
    assert calls == [
        (0, []),
        (1, ["0"]),
        (2, ["1"]),
        (3, ["2"]),
        (3, ["2"]),
        (4, ["2", "3"]),
    ]


def test_pipeline_deduplicates_and_decontaminates_sample_data(spark, data_root):
    sf_dir = f"{data_root}/sf0.01"
    input_rows = read_input_rows(sf_dir)
    output_counts = count_by_columns(
        corpus_pipeline.run(spark, sf_dir), "doc_id", "text"
    )
    assert set(output_counts) <= set(input_rows) and 0.6 * len(
        input_rows
    ) < output_counts.total() < len(input_rows)
    assert (
        len({"".join(text.split()) for _, text in output_counts})
        == output_counts.total()
    )
    report = run_duckdb(sf_dir, sql.BENCHMARK_CONTAMINATION, ["documents", "benchmark"])
    contaminated_ids = {row["doc_id"] for row in report if row["contaminated"]}
    assert contaminated_ids and contaminated_ids.isdisjoint(
        doc_id for doc_id, _ in output_counts
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicate_groups, sql.EXACT_DUPLICATE_GROUPS),
        (queries.warc_round_trip, sql.WARC_ROUND_TRIP),
        (queries.benchmark_contamination, sql.BENCHMARK_CONTAMINATION),
    ],
    ids=["copies", "archives", "leaks"],
)
def test_queries_match_duckdb_reference(spark, data_root, query, statement):
    sf_dir = f"{data_root}/sf0.01"
    assert_rows_equal(
        query(spark, sf_dir),
        run_duckdb(sf_dir, statement, ["documents", "benchmark", "pages"]),
    )
