"""Test cross-tokenizer alignment against a reference that encodes full texts with each library."""

import hashlib
import os
from collections import Counter
from itertools import accumulate, pairwise, product
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchlab.llm import alignment, queries, tokenizer_pair
from pitchlab.llm.tokenizer import load_tokenizer
from pitchlab.llm.tokenizer_pair import PairEncoder, load_tokenizer_pair
from pitchlab.plans.scratch import materialize
from tests.compare import assert_rows_equal, get_executed_plan, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_input_rows, prose

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
EDGE_CASE_FRAGMENTS = [
    *" \n\t\xa0\u3000\x85\x00'sé▁文🙂a1.",
    "  ",
    " the",
    "<s>",
    "<0x41>",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def pair():
    return queries.aligned_tokenizers()


@pytest.fixture(scope="module")
def encoder(pair):
    return PairEncoder(pair)


@pytest.fixture(scope="module")
def plain_groups():
    """Return a reference function that splits a text into aligned [A ids, B ids] groups."""
    tokenizer_a = tokenizers.Tokenizer.from_file(
        str(TOKENIZER_DIR / queries.ALIGNED_FILES[0])
    )
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = sentencepiece.SentencePieceProcessor(
        str(TOKENIZER_DIR / queries.ALIGNED_FILES[1])
    )
    a_bytes = {
        i: t
        for t, i in load_tokenizer(
            TOKENIZER_DIR / "byte_bpe_50k.tiktoken"
        ).ranks.items()
    }

    def get_b_bytes(token):
        piece = tokenizer_b.id_to_piece(token).replace("▁", " ")
        return (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token)
            else piece.encode()
        )

    def align_text(text):
        if not text:
            return []
        ids = tokenizer_a.encode(
            f" {text}", add_special_tokens=False
        ).ids, tokenizer_b.encode(text)
        decoded = [a_bytes[token] for token in ids[0]], [
            get_b_bytes(token) for token in ids[1]
        ]
        if any(b"".join(side) != f" {text}".encode() for side in decoded):
            return []
        ends = [
            {end: n for n, end in enumerate(accumulate(map(len, s), initial=0))}
            for s in decoded
        ]
        return [
            [
                tokens[index_at[start] : index_at[end]]
                for tokens, index_at in zip(ids, ends)
            ]
            for start, end in pairwise(sorted(ends[0].keys() & ends[1].keys()))
        ]

    return align_text


def links_of(groups):
    return Counter(link for group in groups for link in product(*group))


def reference_alignment(groups):
    links = sorted(links_of(groups).items())
    return {
        "a_ids": [token for a, _ in groups for token in a],
        "b_ids": [token for _, b in groups for token in b],
        "a_cuts": list(accumulate(len(a) for a, _ in groups)),
        "b_cuts": list(accumulate(len(b) for _, b in groups)),
        "links": [{"a_id": a, "b_id": b, "occurrences": n} for (a, b), n in links],
    }


def reference_report(rows, align_text):
    doc_groups = [(doc_id, align_text(text)) for doc_id, text in rows]
    counts = Counter(link for _, groups in doc_groups for link in links_of(groups))
    max_counts = {a: count for (a, _), count in reversed(counts.most_common())}
    for doc_id, groups in doc_groups:
        links = list(links_of(groups).elements())
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        yield {
            "doc_id": doc_id,
            "n_a": sum(len(a) for a, _ in groups),
            "n_b": sum(len(b) for _, b in groups),
            "n_groups": len(groups),
            "n_links": len(links),
            "n_best": sum(counts[link] == max_counts[link[0]] for link in links),
            "count_sum": sum(counts[link] for link in links),
            "groups_sha256": (
                hashlib.sha256(serialized.encode()).hexdigest() if groups else ""
            ),
        }


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map(
            "".join
        ),
        max_size=6,
    )
)
def test_align_batch_matches_reference(encoder, plain_groups, texts):
    aligned = alignment.align_batch(encoder, [text.encode() for text in texts])
    assert aligned.to_pylist() == [
        reference_alignment(plain_groups(text)) for text in texts
    ]


def test_cache_eviction_does_not_change_alignment(pair, plain_groups, monkeypatch):
    monkeypatch.setattr(tokenizer_pair, "CACHE_BYTES", 5000)
    small_cache_encoder = PairEncoder(pair)
    for text in (prose(seed % 3, 200) for seed in range(7)):
        aligned = alignment.align_batch(small_cache_encoder, [text.encode()])
        assert aligned.to_pylist() == [reference_alignment(plain_groups(text))]


def test_invalid_utf8_produces_no_tokens(encoder):
    aligned = alignment.align_batch(encoder, [b"caf\xe9 au lait", b"au lait"])
    assert [bool(ids) for ids in aligned["a_ids"].to_pylist()] == [False, True]


def test_large_group_link_counts_match_cartesian_product(encoder, plain_groups):
    def get_max_group_width(text):
        return max(min(map(len, group)) for group in plain_groups(text))

    bigram = max(
        map("".join, product("aehinorst", repeat=2)),
        key=lambda s: get_max_group_width(s * 400),
    )
    assert get_max_group_width(bigram * 400) > alignment.LANE_TOKENS
    texts = [f"{bigram * 400} and {bigram * 300}", bigram * 40_000]
    short_result, long_result = alignment.align_batch(
        encoder, [text.encode() for text in texts]
    ).to_pylist()
    assert short_result == reference_alignment(plain_groups(texts[0]))
    expected_count = sum(len(a) * len(b) for a, b in plain_groups(texts[1]))
    assert (
        sum(link["occurrences"] for link in long_result["links"])
        == expected_count
        > 10**8
    )


def test_lanes_advance_in_lockstep_until_exhausted():
    a_ends = np.array([2, 3, 4, 6, 7])
    b_ends = np.array([2, 4, 5, 7])
    steps = alignment.iter_aligned_groups(a_ends, b_ends, starts=np.array([0, 1]))
    groups_per_step = [step.T.tolist() for step in steps]
    assert groups_per_step == [[[0, 0, 0, 0]], [[1, 1, 2, 1]], [], [], [[3, 2, 4, 3]]]


def test_report_matches_reference_on_edge_cases(odd, plain_groups, tmp_path):
    odd.write.parquet(f"{tmp_path}/documents.parquet")
    report = queries.tokenizer_alignment(odd.sparkSession, str(tmp_path))
    assert_rows_equal(report, list(reference_report(EDGE_CASE_ROWS, plain_groups)))


def test_empty_input_returns_no_rows(nothing, tmp_path):
    nothing.write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.tokenizer_alignment(nothing.sparkSession, str(tmp_path)).isEmpty()


def test_report_matches_reference_on_sample_data(spark, data_root, plain_groups):
    sf_dir = f"{data_root}/sf0.001"
    report = queries.tokenizer_alignment(spark, sf_dir)
    assert_rows_equal(
        report, list(reference_report(read_input_rows(sf_dir), plain_groups))
    )


def test_shuffle_join_fallback_matches_broadcast_join(strained, pair):
    docs = documents(
        strained, [(n, prose(n % 7) + " of the" * (n < 30)) for n in range(40)]
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(
        alignment.align(docs, pair)
    )
    aligned = materialize(alignment.align(docs, pair))
    counts = alignment.count_links(aligned)
    expected = collect_rows(alignment.compute_link_support(aligned, counts, "doc_id"))
    for limit in 1, counts.count() // 2:
        assert_rows_equal(
            alignment.compute_link_support(aligned, counts, "doc_id", limit), expected
        )


def test_rejects_tokenizer_that_cannot_encode_per_word():
    with pytest.raises(ValueError, match="splits at words"):
        load_tokenizer_pair(
            TOKENIZER_DIR / "word_bpe_49k.json",
            TOKENIZER_DIR / queries.ALIGNED_FILES[1],
        )
