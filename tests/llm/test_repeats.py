"""Test suffix-array deduplication against a Python reference that counts every window."""

import hashlib
import os
import random
import re
import time
from collections import Counter
from itertools import compress

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pitchlab.llm import queries, suffix_arrays
from pitchlab.llm.repeats import remove_repeats, find_repeated_words
from pitchlab.plans.scratch import materialize
from tests.compare import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    count_by_columns,
    documents,
    read_input_rows,
    id_sort_key,
    prose,
)

SMALL_ALPHABET_BYTES = st.lists(
    st.sampled_from([0, 97, 255]), min_size=6, max_size=60
).map(bytes)


def reference_remove_repeats(rows, window_size, keep_first):
    """Yield the ID, removed spans and remaining bytes of each document."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    texts.sort(key=lambda row: id_sort_key(row[0]))

    def hash_windows(text):
        return [
            hash(text[i : i + window_size]) for i in range(len(text) - window_size + 1)
        ]

    counts = (
        Counter()
        if keep_first
        else Counter(w for _, text in texts for w in hash_windows(text))
    )
    for doc_id, text in texts:
        keep_mask = bytearray(b"\1" * len(text))
        for start, window_hash in enumerate(hash_windows(text)):
            counts[window_hash] += keep_first
            if counts[window_hash] > 1:
                keep_mask[start : start + window_size] = bytes(window_size)
        yield doc_id, tuple(m.span() for m in re.finditer(b"\0+", keep_mask)), bytes(
            compress(text, keep_mask)
        )


def count_repeated_passage_words(rows, ngram_size):
    """Yield each document's ID and the number of its words covered by a repeated n-gram."""
    texts = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    ngrams = [
        [hash(tuple(w[i : i + ngram_size])) for i in range(len(w) - ngram_size + 1)]
        for _, w in texts
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    for (doc_id, _), doc_ngrams in zip(texts, ngrams, strict=True):
        starts = (start for start, ngram in enumerate(doc_ngrams) if counts[ngram] > 1)
        yield doc_id, len({start + i for start in starts for i in range(ngram_size)})


def run_remove_repeats(docs_df, *args, **kwargs):
    return Counter(
        (
            row["doc_id"],
            tuple((s["start"], s["end"]) for s in row["spans"]),
            row["kept"],
        )
        for row in collect_rows(remove_repeats(docs_df, *args, **kwargs))
    )


@given(SMALL_ALPHABET_BYTES)
def test_longest_previous_factors(text):
    starts = np.arange(len(text) - 5)
    arrays = suffix_arrays.suffix_array(text, starts, 6)
    lengths, sources = suffix_arrays.longest_previous_factors(*arrays)
    for i in starts:
        prefix_lengths = [
            len(os.path.commonprefix([text[i : i + 6], text[j:]])) for j in range(i)
        ]
        assert lengths[i] == max(prefix_lengths, default=0)
        assert lengths[i] == 0 or prefix_lengths[sources[i]] == lengths[i]


@given(SMALL_ALPHABET_BYTES, st.integers(1, 5))
def test_runs_cover_all_windows_and_equal_windows_share_an_anchor(text, anchor_length):
    all_runs = suffix_arrays.anchored_runs(
        [text, b"abc", text], 5, anchor_length
    ).T.tolist()
    runs, duplicate_runs = (
        [run for text_index, *run in all_runs if text_index == n] for n in (0, 2)
    )
    assert runs == duplicate_runs and len(all_runs) == 2 * len(runs)
    for start, num_windows, _, may_repeat in runs:
        assert (
            may_repeat
            or len({text[start + i :][:5] for i in range(num_windows)}) == num_windows
        )
    anchors = [
        (start + i, anchor)
        for start, num_windows, anchor, _ in runs
        for i in range(num_windows)
    ]
    assert [start for start, _ in anchors] == list(range(len(text) - 4))
    pairs = {(text[start : start + 5], anchor) for start, anchor in anchors}
    assert len(pairs) == len(dict(pairs))


def test_removes_later_duplicates_without_crossing_document_boundaries(spark):
    rows = [
        (2, "xxabcdyy"),
        (1, "abcd"),
        (3, "zab"),
        (4, "cdz"),
        (5, "0101010"),
        (6, "123é 123è"),
    ]
    actual = count_by_columns(
        remove_repeats(documents(spark, rows), 4), "doc_id", "text"
    )
    assert sorted(actual) == [
        (1, "abcd"),
        (2, "xxyy"),
        (3, "zab"),
        (4, "cdz"),
        (5, "01"),
        (6, "123é �"),
    ]


@pytest.mark.parametrize("keep_first", [True, False])
def test_splitting_skewed_anchors_preserves_all_matches(strained, keep_first):
    rng = random.Random(2)
    passages = [prose(seed, rng.randint(3, 14)) for seed in range(8)] + [
        "ab" * 700,
        "é" * 30,
    ]
    rows = [
        (
            n,
            "".join(
                rng.choice([rng.choice(passages), prose(rng.random(), 4)])
                for _ in range(6)
            ),
        )
        for n in range(150)
    ]
    actual = run_remove_repeats(
        documents(strained, rows), 40, keep_first, part_bytes=40 * 60
    )
    assert actual == Counter(reference_remove_repeats(rows, 40, keep_first))


def test_removes_repeats_within_a_single_document(spark):
    rows = [
        (1, "a" * 400),
        (2, "b" * 401),
        (3, prose(1) + "xyz" * 135),
        (4, "c" * 600_000),
    ]
    assert run_remove_repeats(documents(spark, rows), keep_first=False) == Counter(
        reference_remove_repeats(rows, 400, False)
    )


def test_deduplicates_dash_runs_of_varying_length(spark):
    rows = [(n, "-" * n) for n in range(30, 130)]
    assert run_remove_repeats(documents(spark, rows), 40, part_bytes=40) == Counter(
        reference_remove_repeats(rows, 40, True)
    )


def test_edge_case_rows_match_reference(odd):
    assert run_remove_repeats(odd, keep_first=False) == Counter(
        reference_remove_repeats(EDGE_CASE_ROWS, 400, False)
    )


def test_duplicate_rows_get_same_result_as_first_occurrence(spark):
    docs_df = documents(spark, [(None, "abcd"), (7, "abcd"), (7, "abcd")])
    assert count_by_columns(remove_repeats(docs_df, 3), "doc_id", "text") == {
        (7, "abcd"): 2,
        (None, ""): 1,
    }


def test_empty_input(nothing):
    assert remove_repeats(nothing).isEmpty() and find_repeated_words(nothing).isEmpty()


def test_passages_are_measured_in_words_regardless_of_word_length_or_whitespace(spark):
    short_words = [f"{n:x}" for n in range(51)]
    rows = [
        (20, f"x {' '.join(short_words)} y"),
        (21, "\n ".join(short_words)),
        (22, " ".join(short_words[1:])),
    ]
    spans_df = find_repeated_words(
        documents(spark, EDGE_CASE_ROWS + rows), keep_first=False
    )
    exploded_df = spans_df.selectExpr("doc_key.doc_id", "inline(spans)")
    expected = [(4, 0, 120), (None, 0, 120), (20, 1, 52), (21, 0, 51)]
    assert count_by_columns(exploded_df, *exploded_df.columns) == Counter(expected)


def test_runtime_scales_linearly_with_duplicate_length(spark):
    def measure_runtime(megabytes):
        text = random.Random(1).randbytes(megabytes << 19).hex()
        start = time.monotonic()
        deduped_df = remove_repeats(documents(spark, [(1, text), (2, text)]))
        assert count_by_columns(deduped_df.selectExpr("length(kept) n"), "n") == {
            (len(text),): 1,
            (0,): 1,
        }
        return time.monotonic() - start

    assert measure_runtime(2) * 6 > measure_runtime(8)


def test_query_matches_reference_on_sample_data(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    expected = Counter()
    for doc_id, spans, remaining in reference_remove_repeats(
        read_input_rows(data_dir), 400, keep_first=False
    ):
        num_removed = sum(end - start for start, end in spans)
        expected[
            doc_id,
            len(remaining) + num_removed,
            num_removed,
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        ] += 1
    result_df = materialize(queries.repeated_passages(spark, data_dir))
    assert count_by_columns(result_df, *result_df.columns[:5]) == expected
    expected_word_counts = Counter(
        count_repeated_passage_words(read_input_rows(data_dir), 51)
    )
    assert (
        count_by_columns(result_df, "doc_id", "n_passage_words") == expected_word_counts
    )
    assert result_df.filter(
        "has_repeats <> (n_removed + n_passage_words > 0)"
    ).isEmpty()
