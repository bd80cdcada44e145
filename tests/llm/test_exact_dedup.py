"""Test exact deduplication against a pure-Python reference implementation."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pitchlab.llm import exact_dedup, queries
from pitchlab.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    count_by_columns,
    documents,
    read_input_rows,
    id_sort_key,
)

RESULT_COLUMNS = "doc_id", "keep_id", "group_size", "kept"


def reference_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[b"".join((text or "").encode().split())].append((doc_id, text or ""))
    result = Counter()
    for group in groups.values():
        canonical_row = min(group, key=lambda row: (-len(row[1]), id_sort_key(row[0])))
        result.update(
            (row[0], canonical_row[0], len(group), row == canonical_row)
            for row in group
        )
    return result


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    rows = [(1, "ab"), (3, "a\vb"), (2, "a b"), (4, "a b"), (5, "Ab")]
    result = count_by_columns(
        find_exact_duplicates(documents(spark, rows)), *RESULT_COLUMNS
    )
    assert sorted(result) == [
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 2, 3, False),
        (4, 4, 1, True),
        (5, 5, 1, True),
    ]


@pytest.mark.parametrize("digest", [sha256, F.length], ids=["sound", "colliding"])
def test_matches_reference_on_skewed_data(strained, digest):
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab \n", k=rng.randint(0, 7))) for _ in range(400)]
    rows = list(
        enumerate(texts + ["the same hot text" + " " * (n % 3) for n in range(200)])
    )
    result = find_exact_duplicates(documents(strained, rows), salts=2, digest=digest)
    assert count_by_columns(result, *RESULT_COLUMNS) == reference_dedup(rows)


def test_matches_reference_on_edge_cases(odd):
    assert count_by_columns(
        find_exact_duplicates(odd), *RESULT_COLUMNS
    ) == reference_dedup(EDGE_CASE_ROWS)


def test_drop_duplicates_keeps_one_row_per_text_and_preserves_schema(odd):
    deduped_docs = drop_exact_duplicates(odd)
    assert deduped_docs.dtypes == odd.dtypes
    assert count_by_columns(deduped_docs, "doc_id", "text") == Counter(
        EDGE_CASE_ROWS[i] for i in (2, 3, 5, 6, 8, 10, 11)
    )


def test_empty_input_returns_no_rows(nothing):
    assert find_exact_duplicates(nothing).isEmpty()


def test_bloom_filter_false_positives_do_not_drop_rows(strained, monkeypatch):
    monkeypatch.setattr("pitchlab.llm.documents.FILTER_WORDS", 4)
    deduped_docs = drop_exact_duplicates(
        documents(strained, [(n, str(n % 200)) for n in range(300)])
    )
    assert sorted(count_by_columns(deduped_docs, "doc_id").elements()) == [
        (n,) for n in range(200)
    ]


def test_query_matches_reference_with_most_groups_unsalted(
    spark, data_root, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "SALTED_GROUPS", 2)
    sf_dir = f"{data_root}/sf0.01"
    result = count_by_columns(
        queries.exact_duplicate_groups(spark, sf_dir), *RESULT_COLUMNS
    )
    assert result == reference_dedup(read_input_rows(sf_dir))
