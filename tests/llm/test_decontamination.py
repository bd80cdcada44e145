"""Test that decontamination finds exact benchmark n-gram matches and preserves clean text."""

import hashlib
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from pitchlab.llm import decontamination, queries
from pitchlab.llm.decontamination import find_benchmark_hits, contamination_report
from tests.builders import make_df
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    count_by_columns,
    documents,
    read_input_rows,
    prose,
)

BENCHMARK_ITEMS = [
    (10, "One two three four five"),
    (9, "two THREE four"),
    (3, "Éa b2"),
    (4, "?!"),
    (5, None),
]
ROWS = [
    (1, "- Zero, ONE two_three; four six"),
    (2, "one two x three four"),
    (3, "éa b2 Éa B2"),
    (4, "three four five! Éa b2"),
    (5, "Éa"),
]
REPORT_COLUMNS = "doc_id", "n_words", "n_hit", "item_ids", "contaminated"


def make_benchmark(spark, items):
    return make_df(spark, "item_id bigint, text string", items).selectExpr(
        "*", "1 words", "2 width"
    )


@pytest.mark.parametrize("broadcast_bytes", [decontamination.MAX_BROADCAST_BYTES, 300])
def test_finds_overlapping_ngrams_and_short_items_across_broadcast_limits(
    strained, broadcast_bytes
):
    docs = documents(strained, ROWS)
    hits = find_benchmark_hits(
        docs, make_benchmark(strained, BENCHMARK_ITEMS * 2), 3, broadcast_bytes
    )
    assert sorted(
        count_by_columns(contamination_report(docs, hits), *REPORT_COLUMNS)
    ) == [
        (1, 6, 4, (9, 10), True),
        (2, 5, 0, (), False),
        (3, 4, 2, (3,), True),
        (4, 5, 5, (3, 10), True),
        (5, 1, 0, (), False),
    ]


def test_removes_contaminated_spans_or_documents(spark):
    docs = documents(spark, [*ROWS, (6, None)])
    hits = find_benchmark_hits(docs, make_benchmark(spark, BENCHMARK_ITEMS), 3)
    redacted_docs = decontamination.remove_contaminated_spans(docs, hits)
    clean_docs = decontamination.drop_contaminated(docs, hits)
    assert redacted_docs.dtypes == clean_docs.dtypes == docs.dtypes
    expected_clean = Counter([ROWS[1], ROWS[4], (6, None)])
    assert count_by_columns(clean_docs, "doc_id", "text") == expected_clean
    assert count_by_columns(
        redacted_docs, "doc_id", "text"
    ) == expected_clean + Counter([(1, "- Zero, six"), (3, "éa b2 "), (4, "")])


def test_report_handles_edge_cases(spark, odd):
    hits = find_benchmark_hits(
        odd, make_benchmark(spark, [(1, prose(4, 12)), (None, LONG_TEXT)])
    )
    report = count_by_columns(contamination_report(odd, hits), *REPORT_COLUMNS)
    assert report.total() == len(EDGE_CASE_ROWS) and report[None, 0, 0, (), False] == 1
    assert {row[:4]: n for row, n in report.items() if row[4]} == {
        (4, 120, 12, (1,)): 2,
        (None, 120, 12, (1,)): 1,
        (2**63 - 1, 150_000, 150_000, ()): 1,
    }


def test_empty_benchmark_or_corpus_returns_no_rows(spark, odd, nothing):
    assert find_benchmark_hits(odd, make_benchmark(spark, [])).isEmpty()
    assert contamination_report(
        nothing, find_benchmark_hits(nothing, make_benchmark(spark, BENCHMARK_ITEMS))
    ).isEmpty()


def test_finds_all_items_with_shared_prefix_in_one_document(spark):
    items = [(n, f"{prose(0, 13)} q{n}") for n in range(20_000)]
    docs = documents(spark, [(1, " ".join(text for _, text in items))])
    report = contamination_report(
        docs, find_benchmark_hits(docs, make_benchmark(spark, items))
    ).first()
    assert (report["n_hit"], report["item_ids"]) == (280_000, list(range(20_000)))


def test_query_matches_reference_ngram_search(spark, data_root):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    sf_dir = f"{data_root}/sf0.01"
    ngram_index = defaultdict(set)
    expected = Counter()
    for item in pq.read_table(f"{sf_dir}/benchmark.parquet").to_pylist():
        if item_words := tokenize(item["text"]):
            for start in range(max(len(item_words) - 9, 1)):
                ngram_index[tuple(item_words[start : start + 10])].add(
                    str(item["item_id"])
                )
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in read_input_rows(sf_dir):
        doc_words, hit_positions, item_ids = tokenize(text), set(), set()
        for start in range(len(doc_words)):
            for ngram in {
                tuple(doc_words[start : start + n]) for n in ngram_sizes
            } & ngram_index.keys():
                hit_positions.update(range(start, start + len(ngram)))
                item_ids |= ngram_index[ngram]
        digest = hashlib.sha256(",".join(sorted(item_ids)).encode()).hexdigest()
        expected[
            doc_id,
            len(doc_words),
            len(hit_positions),
            len(item_ids),
            digest,
            bool(hit_positions),
        ] += 1
    result = queries.benchmark_contamination(spark, sf_dir)
    assert count_by_columns(result, *result.columns) == expected
