"""Test SimHash connected components against an all-pairs Python reference."""

import random
from collections import Counter

import pytest
import xxhash

from pitchlab.llm import queries, simhash
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    count_by_columns,
    documents,
    read_input_rows,
    id_sort_key,
    prose,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [f"{xxhash.xxh64_intdigest(b' '.join(s), 42):064b}" for s in shingles]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def reference_components(fingerprints, max_distance):
    """Given (ID, unsigned fingerprint) rows, map each fingerprint to its component's minimum ID."""
    component_ids, unvisited = {}, {value for _, value in fingerprints}
    for doc_id, value in sorted(fingerprints, key=lambda row: id_sort_key(row[0])):
        frontier = {value} & unvisited
        while frontier:
            unvisited -= frontier
            component_ids |= dict.fromkeys(frontier, doc_id)
            frontier = {
                b
                for a in frontier
                for b in unvisited
                if (a ^ b).bit_count() <= max_distance
            }
    return component_ids


def reference_dedup(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    component_ids = reference_components(fingerprints, 3)
    return Counter(
        (doc_id, f"{value:016x}", component_ids[value])
        for doc_id, value in fingerprints
    )


def test_anchor_masks_cover_every_fingerprint_half_within_radius():
    assert [masks[0].bit_count() for masks in simhash.build_anchor_masks(1)] == [0] + [
        1
    ] * 31
    assert sum(map(len, simhash.build_anchor_masks(2))) == 1 + 32 + 496


@pytest.mark.parametrize(
    ("distance", "tile_size"), [(1, 1024), (3, 1024), (3, 8), (4, 1024)]
)
def test_anchor_linking_matches_all_pairs_reference(spark, distance, tile_size):
    rng = random.Random(distance)

    def flip_bits(value, num_bits, bit_width=64):
        return value ^ sum(
            1 << position for position in rng.sample(range(bit_width), num_bits)
        )

    values = [rng.getrandbits(64) for _ in range(300)]
    values += [
        flip_bits(value, rng.choice([distance, distance + 1])) for value in values
    ]
    values += [flip_bits(0, 5, bit_width=32) for _ in range(100)] + [
        0,
        0,
        2**64 - 1,
        2**63,
    ]
    for _ in range(30):
        values.append(flip_bits(values[-1], distance))
    signed_rows = [
        (key, value - (value >> 63 << 64)) for key, value in enumerate(values)
    ]
    fingerprints_df = make_df(spark, "doc_key bigint, fingerprint bigint", signed_rows)
    component_ids = reference_components(list(enumerate(values)), distance)
    actual = count_by_columns(
        simhash.link_fingerprints(fingerprints_df, distance, tile_size),
        "doc_key",
        "first",
    )
    assert actual == Counter(
        (key, component_ids[value]) for key, value in enumerate(values)
    )


def test_keeps_one_document_per_near_duplicate_group(strained):
    base_text = prose(1, 2000)
    rows = [(n, f"{base_text} edit{n % 30}") for n in range(10, 100)] + [
        (200, prose(2)),
        (9, base_text.upper()),
    ]
    deduped_df = simhash.drop_near_duplicates(documents(strained, rows * 2))
    assert count_by_columns(deduped_df, "doc_id", "doc_key") == Counter(
        [(9, "extra"), (200, "extra")]
    )


def test_edge_case_rows_match_reference(odd):
    actual = count_by_columns(
        simhash.find_near_duplicates(odd), "doc_id", "fingerprint", "component_id"
    )
    actual_hex = {
        (doc_id, f"{value % 2**64:016x}", component_id): n
        for (doc_id, value, component_id), n in actual.items()
    }
    assert actual_hex == reference_dedup(EDGE_CASE_ROWS)


def test_empty_input(nothing):
    assert simhash.find_near_duplicates(nothing).isEmpty()


def test_query_matches_reference_on_sample_data(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    result_df = queries.near_duplicate_components(spark, data_dir)
    assert count_by_columns(result_df, *result_df.columns) == reference_dedup(
        read_input_rows(data_dir)
    )


def make_half_matching_fingerprints(count, shift):
    rng = random.Random(count)
    return [rng.getrandbits(31) << shift for _ in range(count)]


def test_splitting_skewed_anchors_preserves_all_links(spark):
    rng, values = random.Random(1), make_half_matching_fingerprints(
        300, 0
    ) + make_half_matching_fingerprints(300, 32)
    values += [
        value ^ sum(1 << n for n in rng.sample(range(63), 3)) for value in values
    ]
    fingerprints_df = make_df(
        spark, "doc_key bigint, fingerprint bigint", list(enumerate(values))
    )
    component_ids = reference_components(list(enumerate(values)), 3)
    actual = count_by_columns(
        simhash.link_fingerprints(fingerprints_df, 3, tile_size=64), "doc_key", "first"
    )
    assert actual == Counter(
        (key, component_ids[value]) for key, value in enumerate(values)
    )


def test_comparisons_scale_subquadratically_for_skewed_anchor(spark):
    def count_comparisons(num_fingerprints):
        fingerprints_df = make_df(
            spark,
            "fingerprint bigint",
            list(zip(make_half_matching_fingerprints(num_fingerprints, 0))),
        )
        groups_df = simhash.build_candidate_groups(
            fingerprints_df, 3, simhash.TILE_SIZE
        )
        return groups_df.selectExpr("sum(size(residents))").first()[0]

    assert count_comparisons(40_000) < 3 * count_comparisons(20_000) < 20_000**2 / 100
