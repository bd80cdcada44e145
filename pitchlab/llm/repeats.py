"""Substring deduplication using suffix arrays and longest-previous-factor arrays.

The corpus suffix array is built in independent partitions. Every window (a substring of the
minimum match length) has an anchor that identical windows share, so only suffixes with
the same anchor have to be sorted together.

1. Split texts into runs of windows with the same anchor. Only the anchors are shuffled. Runs
   whose anchor occurs nowhere else are skipped, as are texts with only such runs.
2. Fetch the bytes of the remaining runs as segments and deduplicate them, keeping the first
   occurrence. A passage that appears in a billion documents is sorted once.
3. Split skewed anchors, which have too many windows for one task, using longer anchors. In the
   worst case the anchor is the window itself. Nothing is capped or dropped.
4. Build a suffix array per partition and use its longest previous factors to find windows with
   an earlier copy. Hashes are only used for partitioning; matches always compare bytes.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from pitchlab.functions import evaluate_once, alias_columns
from pitchlab.llm.documents import TEXT_BYTES_SQL, doc_key, flag_candidates
from pitchlab.llm.suffix_arrays import (
    CODE_BYTES,
    anchored_runs,
    find_retained_edges,
    hash_words,
)
from pitchlab.plans.scratch import (
    materialize,
    materialize_bucketed,
    materialize_bulk,
    release,
)
from pitchlab.plans.sizes import get_shuffle_partitions
from pitchlab.plans.skew import lookup_join

MIN_LENGTH = 400
MIN_WORDS = 51
# Maximum total bytes of the windows in one suffix array. A task needs up to ten times this.
PART_BYTES = 16 << 20
# Each split of a skewed anchor shrinks the part of a window outside its anchor by this factor.
SHRINK_FACTOR = 8


def _slice_bytes(starts_sql: str, ends_sql: str) -> Column:
    """Slice ranges out of ``bytes``. Spark's ``substring`` would copy the whole value per range."""

    @F.arrow_udf("array<binary>")
    def slice_ranges(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), starts.to_pylist(), ends.to_pylist(), strict=True)
        slices = (
            [text[a:b] for a, b in zip(*bounds, strict=True)] for text, *bounds in rows
        )
        return pa.array(slices, pa.list_(pa.binary()))

    return slice_ranges("bytes", F.expr(starts_sql), F.expr(ends_sql))


def _with_anchored_runs(df: DataFrame, window: int, anchor_length: int) -> DataFrame:
    """Add ``runs`` computed from ``bytes``. ``recurs`` flags runs that may repeat internally."""
    run_type = pa.struct(
        {
            "skip": pa.int32(),
            "windows": pa.int32(),
            "anchor": pa.int64(),
            "recurs": pa.bool_(),
        }
    )

    @F.arrow_udf(
        "array<struct<skip: int, windows: int, anchor: bigint, recurs: boolean>>"
    )
    def split_into_runs(texts: pa.Array) -> pa.Array:
        row_ids, *fields = anchored_runs(
            (text.as_py() for text in texts), window, anchor_length
        )
        runs = pa.StructArray.from_arrays(fields, run_type.names).cast(run_type)
        return pa.ListArray.from_arrays(
            np.searchsorted(row_ids, np.arange(len(texts) + 1)), runs
        )

    return df.withColumn("runs", split_into_runs("bytes"))


def _find_candidate_runs(
    texts: DataFrame, window: int, anchor_length: int
) -> DataFrame:
    """Materialize the ``runs`` that may contain a repeat, grouped by ``doc_key``."""
    anchored = _with_anchored_runs(
        texts.where(f"length(bytes) >= {window}"), window, anchor_length
    )
    runs = materialize_bulk(anchored.select("doc_key", F.inline_outer("runs")))
    shared_anchors = materialize_bulk(
        runs.groupBy("anchor")
        .agg(*alias_columns(shared="count(*) > 1 OR bool_or(recurs)"))
        .where("shared")
        .select("anchor")
    )
    return materialize_bulk(
        lookup_join(runs, shared_anchors, ["anchor"], "left_semi")
        .groupBy("doc_key")
        .agg(*alias_columns(runs="collect_set(struct(skip, windows, anchor))"))
    )


def _deduplicate_segments(runs_df: DataFrame, window: int) -> DataFrame:
    """Deduplicate runs by ``bytes``, keeping the first position and the total ``copies``."""
    segments = _slice_bytes(
        "runs.skip", f"transform(runs, r -> r.skip + r.windows + {window - 1})"
    )
    return materialize_bulk(
        runs_df.withColumn("bytes", segments)
        .selectExpr(
            "doc_key", "start", "copies", "inline_outer(arrays_zip(runs, bytes))"
        )
        .select("doc_key", "start", "copies", "runs.*", "bytes")
        .groupBy("anchor", "windows", "bytes")
        .agg(
            *alias_columns(
                first="min(struct(doc_key, start + skip AS start))",
                copies="sum(copies)",
            )
        )
        .select("anchor", "first.*", "copies", "windows", "bytes")
    )


def _partition_segments(
    runs_df: DataFrame, window: int, anchor_length: int, max_windows: int
) -> Iterator[DataFrame]:
    """Yield segment tables covering every distinct window, at most ``max_windows`` per anchor."""
    while True:
        segments = _deduplicate_segments(runs_df, window)
        anchor_sizes = segments.groupBy("anchor").agg(
            *alias_columns(size="sum(windows)")
        )
        skewed_anchors = materialize(
            anchor_sizes.where(f"size > {max_windows}").select("anchor")
        )
        if anchor_length == window or skewed_anchors.isEmpty():
            yield segments
            return
        yield lookup_join(segments, skewed_anchors, ["anchor"], "left_anti")
        anchor_length = window - (window - anchor_length) // SHRINK_FACTOR
        skewed_segments = lookup_join(segments, skewed_anchors, ["anchor"], "left_semi")
        runs_df = _with_anchored_runs(skewed_segments, window, anchor_length)


def _rebatch_by_anchor(
    batches: Iterator[pa.RecordBatch], max_windows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch anchor-sorted segments to about ``max_windows`` windows, keeping anchors together."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        anchors = buffer["anchor"].to_numpy()
        cum_windows = np.cumsum(buffer["windows"], dtype=np.int64)
        starts = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
        boundaries = [
            0,
            *starts[np.diff(cum_windows[starts - 1] // max_windows, prepend=0) > 0],
        ]
        yield from (buffer[start:end] for start, end in pairwise(boundaries))
        buffer = buffer[boundaries[-1] :]
    if buffer:
        yield buffer


def _find_retained_edges(
    segments: DataFrame, window: int, keep_first: bool, max_windows: int
) -> DataFrame:
    """Return each boundary (``edge``) of a run of retained candidate windows, per ``doc_key``."""
    edge_rows = segments.selectExpr("doc_key", "start AS edge")

    def compute_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_anchor(batches, max_windows):
            texts = batch["bytes"].to_pylist()
            copies = batch["copies"].to_numpy()
            segment_indices, offsets = find_retained_edges(
                texts, copies, window, keep_first
            )
            edges = batch["start"].to_numpy()[segment_indices] + offsets
            yield pa.record_batch(
                [batch["doc_key"].take(segment_indices), edges], arrow_schema
            )

    arrow_schema = to_arrow_schema(edge_rows.schema)
    sorted_df = segments.repartition("anchor").sortWithinPartitions(
        "anchor", "doc_key", "start"
    )
    return sorted_df.mapInArrow(compute_edges, edge_rows.schema)


def _find_duplicate_spans(
    candidates: DataFrame, retained_edges: DataFrame, window: int
) -> DataFrame:
    """Return the maximal ``spans`` covered by non-retained candidate windows, per ``doc_key``."""
    candidate_edges = candidates.select("doc_key", F.inline("runs")).selectExpr(
        "doc_key", "explode(array(skip, skip + windows)) AS edge"
    )
    # Retained runs lie inside candidate runs, so edges that coincide cancel out.
    edges = (
        candidate_edges.union(retained_edges)
        .groupBy("doc_key", "edge")
        .count()
        .where("count % 2 = 1")
    )
    covered = (
        f"transform(sort_array(collect_list(edge)), (e, i) -> e + i % 2 * {window - 1})"
    )
    borders_gap = (
        "if(i % 2 = 0, get(covered, i - 1) < e, get(covered, i + 1) > e) IS NOT FALSE"
    )
    span = "struct(bounds[i] AS start, bounds[i + 1] AS end)"
    return (
        edges.groupBy("doc_key")
        .agg(*alias_columns(covered=covered))
        .selectExpr("doc_key", f"filter(covered, (e, i) -> {borders_gap}) AS bounds")
        .selectExpr(
            "doc_key",
            f"transform(sequence(0, size(bounds) - 1, 2), i -> {span}) AS spans",
        )
    )


def _with_spans(
    texts: DataFrame, window: int, keep_first: bool, part_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split (``doc_key``, ``bytes``) rows into candidates with their ``spans`` and the rest."""
    anchor_length = -(-window // 2)
    max_windows = max(part_bytes // window, 1)
    candidates = _find_candidate_runs(texts, window, anchor_length)
    flagged = flag_candidates(texts, candidates)
    # Bucket the candidate texts so that both joins below share a single shuffle.
    candidate_texts = materialize_bucketed(
        flagged.where("suspect")
        .groupBy("doc_key")
        .agg(*alias_columns(bytes="first(bytes)", copies="count(*)")),
        "doc_key",
        get_shuffle_partitions(texts.sparkSession),
    )
    runs_df = candidate_texts.join(candidates, "doc_key").withColumn("start", F.lit(0))
    segments = reduce(
        DataFrame.unionByName,
        _partition_segments(runs_df, window, anchor_length, max_windows),
    )
    spans = materialize_bulk(
        _find_duplicate_spans(
            candidates,
            _find_retained_edges(segments, window, keep_first, max_windows),
            window,
        )
    )
    candidates_with_spans = candidate_texts.join(spans, "doc_key", "left").selectExpr(
        "doc_key",
        "bytes",
        "coalesce(spans, array()) AS spans",
        "explode(sequence(1, copies))",
    )
    non_candidates = flagged.where("NOT suspect").selectExpr(
        "doc_key", "bytes", "array() AS spans"
    )
    return candidates_with_spans.select(non_candidates.columns), non_candidates


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    keep_first: bool = True,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Remove every byte covered by a repeated substring of at least ``min_length`` bytes.

    Texts of any length are compared as UTF-8 bytes. Matches are computed on the original input.
    They may overlap or occur within one document, but never cross document boundaries. Null text
    is treated as empty. Documents are ordered by id, nulls last. Duplicate rows count as copies
    of each other and all get the first row's result. Other columns are ignored, and empty input
    produces empty output.

    Args:
        keep_first: Keep the first occurrence of each substring and remove only later ones.

    Returns:
        One row per input row: ``doc_id`` and ``doc_key``; ``n_bytes``; the removed ``spans``, from
        ``start`` to ``end`` (exclusive); the ``kept`` bytes; and those bytes decoded as ``text``,
        with U+FFFD replacing truncated characters.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    texts = docs.select(doc_key(), *alias_columns(bytes=TEXT_BYTES_SQL))
    candidates, non_candidates = _with_spans(texts, min_length, keep_first, part_bytes)
    gaps = _slice_bytes(
        "array_prepend(spans.end, 0)", "array_append(spans.start, length(bytes))"
    )
    retained_bytes = F.array_join(gaps.cast("array<string>"), "").cast("binary")
    return (
        candidates.withColumn("kept", evaluate_once(retained_bytes))
        .unionByName(non_candidates.withColumn("kept", F.col("bytes")))
        .selectExpr(
            "doc_key.doc_id",
            "doc_key",
            "bigint(length(bytes)) AS n_bytes",
            "spans",
            "kept",
            "make_valid_utf8(string(kept)) AS text",
        )
    )


def find_repeated_words(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    keep_first: bool = True,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Find repeated passages like ``remove_repeats``, measuring length in words instead of bytes.

    Words are split on ASCII whitespace and compared by a 24-bit hash, so a collision extends a
    match by one word in about one in four million cases. See ``remove_repeats`` for edge cases.

    Returns:
        A materialized table with the ``doc_key`` of each document that contains a repeat, and its
        ``spans`` as word offsets.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")

    @F.arrow_udf("binary")
    def hash_words_udf(texts: pa.Array) -> pa.Array:
        return pa.array((hash_words(text.as_py()) for text in texts), pa.binary())

    word_hashes = materialize(
        docs.select(
            doc_key(), *alias_columns(bytes=hash_words_udf(F.expr(TEXT_BYTES_SQL)))
        )
    )
    candidates, _ = _with_spans(
        word_hashes, min_words * CODE_BYTES, keep_first, part_bytes
    )
    word_span = (
        f"struct(s.start div {CODE_BYTES} AS start, s.end div {CODE_BYTES} AS end)"
    )
    spans = alias_columns(spans=f"transform(spans, s -> {word_span})")
    repeats = materialize(
        candidates.where("size(spans) > 0").select("doc_key", *spans).distinct()
    )
    release(word_hashes)
    return repeats
