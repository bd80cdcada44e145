"""Near-duplicate detection using SimHash fingerprints and anchor-point covering.

Anchors are the codewords of a covering code: every point has a home anchor within the
covering radius. Replicating a point to every anchor within that radius plus a threshold
therefore sends it to the home anchor of every point within the threshold (Afrati et al., "Fuzzy
joins using MapReduce", 2012).

Over all 64 bits, a code with enough anchors to keep groups small needs thousands of
replicas per fingerprint. But fingerprints within d bits have a half that is within d // 2,
so each half is covered separately by the Hamming code with one free bit: 2**27 anchors and
radius 1. At distance 3 this gives 33 replicas, and one in two million unrelated pairs is compared.
When many fingerprints share a half but little else, their anchor is subdivided by the other half.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlab.functions import evaluate_once, alias_columns
from pitchlab.llm.documents import TEXT_BYTES_SQL, doc_key, select_retained_documents
from pitchlab.plans.components import connected_components
from pitchlab.plans.groups import with_group_totals
from pitchlab.plans.scratch import materialize, materialize_bulk
from pitchlab.plans.skew import lookup_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
HALF_BITS = 32
COVERING_RADIUS = 1
# Beyond this Hamming distance, each fingerprint needs over ten thousand replicas.
MAX_SUPPORTED_DISTANCE = 7
# An anchor's home points and replicas are compared in tiles of about this size, across tasks.
TILE_SIZE = 1024
SHINGLE_BATCH_SIZE = 1 << 16


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Compute a text's signed 64-bit SimHash by bitwise majority vote over its shingles' XXH64."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def fingerprint(text_bytes: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Apply ``compute_simhash`` to each text in a column."""

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            (compute_simhash(text.as_py(), shingle_words) for text in texts), pa.int64()
        )

    return simhash(text_bytes)


def build_anchor_masks(radius: int) -> list[list[int]]:
    """List each syndrome's XOR masks of up to ``radius`` bits that yield an anchor, nearest first.

    The syndrome of a half is the XOR of the positions of its set bits. Anchors have syndrome 0.
    """
    anchor_masks = [[] for _ in range(HALF_BITS)]
    for weight in range(radius + 1):
        for positions in combinations(range(HALF_BITS), weight):
            anchor_masks[reduce(xor, positions, 0)].append(
                sum(1 << pos for pos in positions)
            )
    return anchor_masks


def _explode_to_anchors(points: DataFrame, anchor_masks: list[list[int]]) -> DataFrame:
    """Replicate each fingerprint to every ``anchor`` obtained by XORing its halves with the masks.

    The first mask for each half gives its ``home`` anchor.
    """
    syndrome = " + ".join(
        f"bit_count(half & {sum(1 << pos for pos in range(HALF_BITS) if pos & bit)}L) % 2"
        f" * {bit}"
        for bit in (1, 2, 4, 8, 16)
    )
    masks_sql = ", ".join(
        f"array({', '.join(f'{mask}L' for mask in masks)})" for masks in anchor_masks
    )
    # An extra high bit identifies the half, so the two halves never share an anchor.
    low_half = f"fingerprint & {2**HALF_BITS - 1}L"
    high_half = f"shiftrightunsigned(fingerprint, {HALF_BITS}) | {2**HALF_BITS}L"
    return (
        points.selectExpr(
            "fingerprint", f"explode(array({low_half}, {high_half})) AS half"
        )
        .selectExpr(
            "*", f"posexplode_outer(array({masks_sql})[{syndrome}]) AS (choice, flip)"
        )
        .selectExpr("fingerprint", "half ^ flip AS anchor", "choice = 0 AS home")
    )


def _subdivide_anchors(
    replicas: DataFrame, skewed_anchors: DataFrame, max_distance: int, how: str
) -> DataFrame:
    """Redistribute replicas at skewed anchors to sub-anchors based on the fingerprint's other half.

    That half is split round-robin into ``max_distance + 3`` blocks, so near-duplicate fingerprints
    match on at least three. Each combination of three blocks defines a sub-anchor.
    """
    n_blocks = max_distance + 3
    blocks = [
        sum(1 << pos for pos in range(i, HALF_BITS, n_blocks)) for i in range(n_blocks)
    ]
    other_half = (
        f"shiftrightunsigned(fingerprint, if(crowd < {2**HALF_BITS}L, {HALF_BITS}, 0))"
    )
    masks = ", ".join(f"{sum(triple)}L" for triple in combinations(blocks, 3))
    sub_anchors = (
        f"transform(array({masks}), mask -> xxhash64(crowd, mask, {other_half} & mask))"
    )
    return (
        lookup_join(
            replicas,
            skewed_anchors.selectExpr("anchor", "anchor AS crowd"),
            ["anchor"],
            how,
        )
        .withColumn(
            "anchor",
            F.expr(f"explode(if(crowd IS NULL, array(anchor), {sub_anchors}))"),
        )
        .select(*replicas.columns, "crowd")
    )


def _find_splittable_anchors(
    replicas: DataFrame, skewed_anchors: DataFrame, max_distance: int
) -> DataFrame:
    """Find anchors where subdividing saves comparisons. Near-duplicate clusters do not benefit."""
    return materialize(
        _subdivide_anchors(
            replicas, skewed_anchors.filter("rows > 0"), max_distance, "inner"
        )
        .groupBy("crowd", "anchor")
        .agg(*alias_columns(residents="double(count_if(home))", visitors="count(*)"))
        .groupBy("crowd")
        .agg(
            *alias_columns(
                gain="sum(residents) * sum(visitors) / sum(residents * visitors)"
            )
        )
        .filter(f"gain > {math.comb(max_distance + 3, 3) ** 2}")
        .selectExpr("crowd AS anchor")
    )


def build_candidate_groups(
    points: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Pair each ``fingerprint`` with candidates (``residents``), covering every matching pair."""
    anchor_masks = build_anchor_masks(COVERING_RADIUS + max_distance // 2)
    home_points, replicas = _explode_to_anchors(
        points, [masks[:1] for masks in anchor_masks]
    ), _explode_to_anchors(points, anchor_masks)
    # Split each anchor into a grid: one row per tile of home points, one column per replica tile.
    grid_dims = alias_columns(
        rows=f"ceil(count_if(home) / {tile_size})",
        columns=f"ceil(count(*) / {tile_size})",
    )
    skewed_anchors = materialize_bulk(
        replicas.groupBy("anchor").agg(*grid_dims).filter("columns > 1")
    )
    splittable = (
        skewed_anchors
        if skewed_anchors.isEmpty()
        else _find_splittable_anchors(replicas, skewed_anchors, max_distance)
    )
    if not splittable.isEmpty():
        home_points, replicas = (
            _subdivide_anchors(side, splittable, max_distance, "left")
            for side in (home_points, replicas)
        )
        skewed_anchors = materialize_bulk(
            replicas.groupBy("anchor").agg(*grid_dims).filter("columns > 1")
        )

    def assign_cells(df: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
        return (
            lookup_join(df, skewed_anchors, ["anchor"])
            .fillna({"rows": 1, "columns": 1})
            .filter("rows > 0")
            .selectExpr("*", f"pmod(hash(fingerprint), {hash_axis}s) AS `{hash_axis}`")
            .selectExpr(
                "*",
                f"explode_outer(sequence(0, {replica_axis}s - 1)) AS `{replica_axis}`",
            )
            .selectExpr("anchor", "`row` * columns + `column` AS cell", "fingerprint")
        )

    candidates = (
        assign_cells(home_points, "row", "column")
        .groupBy("anchor", "cell")
        .agg(*alias_columns(residents="collect_list(fingerprint)"))
    )
    return assign_cells(replicas, "column", "row").join(
        candidates.hint("merge"), ["anchor", "cell"]
    )


def _find_neighbours(points: DataFrame, max_distance: int, tile_size: int) -> DataFrame:
    """Return all matches as rows of a ``fingerprint`` and its smaller neighbours in ``near``."""
    is_near = f"r -> r < fingerprint AND bit_count(r ^ fingerprint) <= {max_distance}"
    return (
        build_candidate_groups(points, max_distance, tile_size)
        .select(
            "fingerprint",
            *alias_columns(near=evaluate_once(F.expr(f"filter(residents, {is_near})"))),
        )
        .filter("size(near) > 0")
    )


def _spanning_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each batch's edges to bidirectional star graphs with the same connected components."""
    for batch in batches:
        neighbours = batch["near"]
        endpoints = np.stack(
            [
                np.repeat(batch["fingerprint"], neighbours.value_lengths()),
                neighbours.flatten(),
            ]
        )
        nodes, endpoints = np.unique(endpoints, return_inverse=True)
        parent = np.arange(len(nodes))
        while ((roots := parent[endpoints.reshape(2, -1)])[0] != roots[1]).any():
            np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
            while (parent[parent] != parent).any():
                parent = parent[parent]
        leaves = np.flatnonzero(parent != np.arange(len(nodes)))
        star_edges = nodes[leaves], nodes[parent[leaves]]
        yield pa.record_batch(
            {
                "node": np.concatenate(star_edges),
                "neighbour": np.concatenate(star_edges[::-1]),
            }
        )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Add ``first``, the smallest ``doc_key`` in each connected component of near-duplicates.

    Args:
        fingerprints: A materialized table of ``doc_key`` and ``fingerprint``.
    """
    if not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_SUPPORTED_DISTANCE}")
    points = materialize(
        fingerprints.groupBy("fingerprint").agg(*alias_columns(least="min(doc_key)"))
    )
    neighbours = _find_neighbours(points, max_distance, tile_size)
    edges = materialize_bulk(
        neighbours.mapInArrow(_spanning_links, "node bigint, neighbour bigint")
    )
    components = materialize(
        points.join(
            connected_components(edges), F.expr("fingerprint = node"), "left"
        ).selectExpr("fingerprint", "least", "coalesce(leader, fingerprint) AS leader")
    )
    min_keys = with_group_totals(components, ["leader"], first="min(least)")
    return lookup_join(
        fingerprints, min_keys.select("fingerprint", "first"), ["fingerprint"]
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``max_distance`` bits.

    Words are split on ASCII whitespace and lowercased (A-Z only). A text shorter than a shingle
    is treated as one shingle. Null or blank text has fingerprint 0 and is matched like any
    other. Long texts are not truncated. The smallest id identifies a component and is marked
    ``kept``; a null id is chosen only if there is no other. Duplicate rows get the same result,
    other columns are ignored, and empty input produces empty output.

    Returns:
        Per input row: ``doc_key``, ``doc_id``, ``fingerprint``, ``component_id`` and ``kept``.
    """
    simhash = fingerprint(F.expr(TEXT_BYTES_SQL), shingle_words)
    fingerprints = materialize(
        docs.select(doc_key(), *alias_columns(fingerprint=simhash))
    )
    return link_fingerprints(fingerprints, max_distance).selectExpr(
        "doc_key",
        "doc_key.doc_id",
        "fingerprint",
        "first.doc_id AS component_id",
        "doc_key = first AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per ``find_near_duplicates`` component, preserving all columns."""
    return select_retained_documents(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )
