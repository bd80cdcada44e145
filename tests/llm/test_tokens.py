"""Test BPE encoding, decoding and token counts against tiktoken."""

import hashlib
import struct
from collections import Counter

import pytest
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitchlab.llm import bpe, queries, token_counts
from pitchlab.llm.tokenizer import Tokenizer
from tests.builders import make_df
from tests.compare import get_executed_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    count_by_columns,
    documents,
    read_input_rows,
)

LENGTHS = [0, 0, 3, 3, 3, 10, 4095, 4096, 9000, 9000]


@pytest.fixture(scope="module")
def encode(tokenizer):
    options = {"pat_str": tokenizer.pattern, "mergeable_ranks": tokenizer.ranks}
    reference_encoding = tiktoken.Encoding("whole", special_tokens={}, **options)
    return lambda text: tuple(reference_encoding.encode_ordinary(text or ""))


@pytest.fixture(scope="module")
def word_by_word(tokenizer):
    split = tokenizer.splitter()
    encode_word = tokenizer.word_encoder()
    return lambda text: tuple(
        id_ for word in split(text.encode()) for id_ in encode_word(word)
    )


@pytest.fixture(scope="module")
def histogram(spark):
    return token_counts.length_histogram(
        make_df(spark, "n_tokens bigint", [(n,) for n in LENGTHS])
    )


@given(text=st.text(st.characters(codec="utf-8") | st.sampled_from(" \n'sa1.\x1c\x85")))
@example(text="՘'s \U00011de0'll <|endoftext|>")
@settings(max_examples=300, deadline=None)
def test_per_word_encoding_matches_full_text_encoding(encode, word_by_word, text):
    assert word_by_word(text) == encode(text)


@pytest.mark.parametrize("block_bytes", [1, 500, bpe.BLOCK_BYTES])
def test_edge_case_rows_round_trip_at_any_block_size(
    odd, tokenizer, encode, block_bytes
):
    encoded_df = bpe.encode(odd, tokenizer, block_bytes)
    decoded_df = encoded_df.withColumn("bytes", bpe.decode_ids(F.col("ids"), tokenizer))
    expected = Counter(
        (doc_id, encode(text), (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS
    )
    assert count_by_columns(decoded_df, "doc_id", "ids", "bytes") == expected


def test_very_long_words_round_trip(spark, tokenizer):
    rows = [(1, "ab" * 200_000), (2, " " * 1_500_000 + "x")]
    encoded_df = bpe.encode(documents(spark, rows), tokenizer)
    decoded_df = encoded_df.withColumn(
        "text", bpe.decode_ids(F.col("ids"), tokenizer).cast("string")
    )
    assert count_by_columns(decoded_df, "doc_id", "text") == Counter(rows)


def test_merges_in_rank_order_and_supports_ids_above_16_bits(spark):
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"bc": 65_535,
        b"ab": 70_000,
    }
    encoded_df = bpe.encode(documents(spark, [(1, "abc ab")]), Tokenizer(ranks))
    assert encoded_df.first()["ids"] == [97, 65_535, 32, 70_000]


def test_only_words_and_their_ids_are_shuffled(odd, tokenizer):
    plan = get_executed_plan(bpe.encode(odd, tokenizer))
    assert plan.count("Exchange") == 2 and "Bucketed: true" in plan


def test_unknown_and_null_ids_decode_to_null(spark, tokenizer):
    token_id = tokenizer.ranks[b"a"]
    rows = [
        ([token_id, token_id],),
        ([],),
        (None,),
        ([token_id, None],),
        ([token_id, 10**6],),
        ([-1],),
    ]
    decoded_df = make_df(spark, "ids array<bigint>", rows).select(
        bpe.decode_ids(F.col("ids"), tokenizer)
    )
    assert [row[0] for row in decoded_df.collect()] == [
        b"aa",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_counts_tokens_in_edge_case_rows(odd, tokenizer, encode):
    histogram_df = token_counts.length_histogram(
        token_counts.token_counts(odd, tokenizer)
    )
    expected = Counter(len(encode(text)) for _, text in EDGE_CASE_ROWS)
    assert count_by_columns(histogram_df, "n_tokens", "n_docs") == Counter(
        expected.items()
    )


def test_histogram_computes_suffix_sums_across_buckets(histogram):
    assert sorted(count_by_columns(histogram, *histogram.columns)) == [
        (0, 2, 10, 26210, 10, 26210, 0.2, 0, 0),
        (3, 3, 8, 26210, 10, 26210, 0.5, 24, 1),
        (10, 1, 5, 26201, 10, 26210, 0.6, 59, 4),
        (4095, 1, 4, 26191, 10, 26210, 0.7, 16399, 11),
        (4096, 1, 3, 22096, 10, 26210, 0.8, 16402, 4096),
        (9000, 2, 2, 18000, 10, 26210, 1.0, 26210, 4097),
    ]


def test_truncated_totals_support_any_context_limit(histogram):
    limits = [0, 1, 3, 4, 2048, 4096, 8999, 9000, 2**62]
    kept_tokens = {limit: sum(min(n, limit) for n in LENGTHS) for limit in limits}
    expected = [
        (x, kept_tokens[x], sum(LENGTHS) - kept_tokens[x], sum(n > x for n in LENGTHS))
        for x in limits
    ]
    columns = "context_limit", "kept_tokens", "lost_tokens", "truncated_docs"
    assert count_by_columns(
        token_counts.truncated_totals(histogram, limits), *columns
    ) == Counter(expected)


def test_quantiles_are_exact_at_ties(histogram):
    expected = {0.0: 0, 0.2: 0, 0.21: 3, 0.5: 3, 0.7: 4095, 0.99: 9000, 1.0: 9000}
    quantiles_df = token_counts.length_quantiles(histogram, list(expected))
    assert count_by_columns(quantiles_df, "share", "n_tokens") == Counter(
        expected.items()
    )


def test_empty_input(nothing, tokenizer):
    assert bpe.encode(nothing, tokenizer).isEmpty()
    histogram_df = token_counts.length_histogram(
        token_counts.token_counts(nothing, tokenizer)
    )
    assert histogram_df.isEmpty()
    assert token_counts.truncated_totals(histogram_df, [8]).isEmpty()
    assert token_counts.length_quantiles(histogram_df, [0.5]).isEmpty()


def test_queries_match_reference_on_sample_data(spark, data_root, encode):
    data_dir, expected = f"{data_root}/sf0.01", []
    for doc_id, text in read_input_rows(data_dir):
        ids = encode(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), (text or "").encode()
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(p).hexdigest() for p in payloads))
        )
    round_trip_df = queries.bpe_round_trip(spark, data_dir)
    assert count_by_columns(round_trip_df, *round_trip_df.columns) == Counter(expected)
    length_counts = count_by_columns(
        queries.token_length_histogram(spark, data_dir), "n_tokens", "n_docs"
    )
    assert length_counts == Counter(Counter(row[1] for row in expected).items())
