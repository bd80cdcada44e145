"""Align two tokenizations of the same texts for cross-tokenizer distillation.

A text is split into groups at the byte offsets where a token of A and a token of B both end.
Within a group, every A token is linked to every B token. These boundaries are found with a
two-pointer merge of the offsets, vectorized over a batch of documents. No text or token is
shuffled: documents keep their distinct id pairs, and only the counts per pair are shuffled.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pitchlab.functions import alias_columns
from pitchlab.llm.documents import TEXT_BYTES_SQL
from pitchlab.llm.tokenizer_pair import PairEncoder, TokenizerPair
from pitchlab.plans.scratch import materialize
from pitchlab.plans.skew import lookup_join

ID_PAIR_COLUMNS = ["a_id", "b_id"]
BATCH_BYTES = 1 << 20
# Long documents are split into lanes of about this many tokens, each with its own pointer pair.
LANE_TOKENS = 64
# Maximum number of id pairs to broadcast (about 100 MB).
MAX_BROADCAST_PAIRS = 2_000_000

_ID_LIST_TYPE = pa.list_(pa.int32())
_LINK_TYPE = pa.struct(
    {"a_id": pa.int32(), "b_id": pa.int32(), "occurrences": pa.int64()}
)
ALIGNMENT_SCHEMA = pa.schema(
    {
        "a_ids": _ID_LIST_TYPE,
        "b_ids": _ID_LIST_TYPE,
        "a_cuts": _ID_LIST_TYPE,
        "b_cuts": _ID_LIST_TYPE,
        "links": pa.list_(_LINK_TYPE),
    }
)


def iter_aligned_groups(
    a_ends: np.ndarray, b_ends: np.ndarray, starts: np.ndarray
) -> Iterator[np.ndarray]:
    """Merge two sorted arrays of token end offsets, yielding the groups completed at each step.

    The state has one column per lane: the first A and B token of its current group, its A and B
    pointers, and the A token at which it stops. Each step advances, in all lanes, the pointer
    whose token ends first, or both at a group boundary, and then drops the finished lanes.

    Args:
        starts: The A tokens at which lanes start, each at an offset where a B token also starts.

    Yields:
        Four rows of indices: each group's first A and B token, then its last A and B token.
    """
    a = starts
    b = np.where(a > 0, np.searchsorted(b_ends, a_ends[a - 1]) + 1, 0)
    state = np.stack([a, b, a, b, np.append(a[1:], len(a_ends))])
    while state.size:
        a_end, b_end = a_ends[state[2]], b_ends[state[3]]
        at_boundary = a_end == b_end
        yield state[:4].compress(at_boundary, axis=1)
        state[2] += a_end <= b_end
        state[3] += b_end <= a_end
        np.copyto(state[:2], state[2:4], where=at_boundary)
        is_active = state[2] < state[4]
        if not is_active.all():
            state = state.compress(is_active, axis=1)


def _lane_starts(
    a_ends: np.ndarray, b_ends: np.ndarray, doc_offsets: np.ndarray
) -> np.ndarray:
    """Return each document's first token, plus sampled tokens that follow a group boundary."""
    candidates = np.arange(LANE_TOKENS, len(a_ends), LANE_TOKENS)
    offsets = a_ends[candidates - 1]
    group_starts = candidates[b_ends[np.searchsorted(b_ends, offsets)] == offsets]
    return np.union1d(doc_offsets[doc_offsets < len(a_ends)], group_starts)


def _expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into their elements, returning each element's range id and its own index."""
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - np.cumsum(sizes) + sizes)[range_ids],
    )


def _links(a: pa.ListArray, b: pa.ListArray, groups: np.ndarray) -> pa.ListArray:
    """Return each document's distinct linked id pairs with their occurrence counts."""
    a_ids = a.values.to_numpy()
    b_ids = b.values.to_numpy()
    shape = len(a), a_ids.max(initial=0) + 1, b_ids.max(initial=0) + 1
    a_keys = np.ravel_multi_index(
        (a.value_parent_indices().to_numpy(), a_ids, 0), shape
    )
    a_first, b_first = groups[:2]
    a_size, b_size = groups[2:] - groups[:2] + 1
    # A run of one character may have no shared boundary. For such large groups, multiply the
    # token counts instead of enumerating the links.
    is_large = np.minimum(a_size, b_size) > LANE_TOKENS
    group_idx, a_tokens = _expand_ranges(a_first, a_size * ~is_large)
    token_idx, b_tokens = _expand_ranges(b_first[group_idx], b_size[group_idx])
    keys, counts = np.unique_counts(a_keys[a_tokens[token_idx]] + b_ids[b_tokens])
    if is_large.any():
        keys, counts = [keys], [counts]
        for a_from, b_from, a_to, b_to in groups[:, is_large].T:
            a_unique, a_counts = np.unique_counts(a_keys[a_from : a_to + 1])
            b_unique, b_counts = np.unique_counts(b_ids[b_from : b_to + 1])
            keys.append(np.add.outer(a_unique, b_unique).ravel())
            counts.append(np.outer(a_counts, b_counts).ravel())
        partial_counts, (keys, inverse) = np.concatenate(counts), np.unique_inverse(
            np.concatenate(keys)
        )
        counts = np.zeros(len(keys), np.int64)
        np.add.at(counts, inverse, partial_counts)
    doc_idx, a_id, b_id = np.unravel_index(keys, shape)
    fields = [a_id.astype(np.int32), b_id.astype(np.int32), counts]
    links = pa.StructArray.from_arrays(fields, fields=list(_LINK_TYPE))
    return pa.ListArray.from_arrays(
        np.searchsorted(doc_idx, np.arange(len(a) + 1)), links
    )


def _cut_offsets(ids: pa.ListArray, last_tokens: np.ndarray) -> pa.ListArray:
    """Return, per document, the number of one side's tokens before each group boundary."""
    is_last = np.zeros(len(ids.values), bool)
    is_last[last_tokens] = True
    sorted_last_tokens = np.flatnonzero(is_last)
    doc_offsets = ids.offsets.to_numpy()
    offsets = np.searchsorted(sorted_last_tokens, doc_offsets)
    counts = sorted_last_tokens + 1 - np.repeat(doc_offsets[:-1], np.diff(offsets))
    return pa.ListArray.from_arrays(offsets, counts.astype(np.int32))


def align_batch(encoder: PairEncoder, texts: list[bytes]) -> pa.RecordBatch:
    """Encode and align texts, returning a batch with ``ALIGNMENT_SCHEMA``."""
    a, b = encoder.encode(texts)
    a_ends, b_ends = (
        np.cumsum(sizes[ids.values.to_numpy()])
        for sizes, ids in zip(encoder.sizes, (a, b))
    )
    starts = _lane_starts(a_ends, b_ends, a.offsets.to_numpy())
    steps = iter_aligned_groups(a_ends, b_ends, starts) if len(starts) else ()
    groups = np.hstack(
        [
            np.zeros((4, 0), np.int64),
            *(completed for completed in steps if completed.size),
        ]
    )
    columns = [
        a,
        b,
        _cut_offsets(a, groups[2]),
        _cut_offsets(b, groups[3]),
        _links(a, b, groups),
    ]
    return pa.record_batch(columns, ALIGNMENT_SCHEMA)


def _split_batches_by_size(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``BATCH_BYTES`` of text."""
    for batch in batches:
        start = size = 0
        for end, text in enumerate(batch["bytes"], 1):
            size += text.as_buffer().size
            if size >= BATCH_BYTES or end == len(batch):
                yield batch.slice(start, end - start)
                start, size = end, 0


def align(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    **derived: Callable[[pa.RecordBatch], pa.Array],
) -> DataFrame:
    """Encode each full text, prefixed with a space, with both tokenizers and align the results.

    Special-token strings are treated as plain text. A text that is null or empty, or that either
    tokenizer fails to round-trip, has no tokens. Null ids and duplicate rows are aligned like
    any others, extra columns are ignored, and empty input gives empty output.

    Args:
        derived: Extra columns, computed in the same task from an ``ALIGNMENT_SCHEMA`` batch.

    Returns:
        Per row: ``doc_id``; the tokens ``a_ids`` and ``b_ids``; ``a_cuts`` and ``b_cuts``, the
        cumulative token counts at the end of each group; and the distinct ``links`` between an
        ``a_id`` and a ``b_id``, each with its number of ``occurrences``.
    """

    def build_output_batch(
        doc_ids: pa.Array, aligned: pa.RecordBatch
    ) -> pa.RecordBatch:
        derived_columns = {name: derive(aligned) for name, derive in derived.items()}
        return pa.record_batch(
            {
                "doc_id": doc_ids,
                **dict(zip(ALIGNMENT_SCHEMA.names, aligned)),
                **derived_columns,
            }
        )

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in _split_batches_by_size(batches):
            encoder = encoder or PairEncoder(tokenizers)
            yield build_output_batch(
                batch["doc_id"], align_batch(encoder, batch["bytes"].to_pylist())
            )

    empty_batch = build_output_batch(
        pa.array([], pa.int64()), pa.RecordBatch.from_pylist([], ALIGNMENT_SCHEMA)
    )
    texts = docs.select(*alias_columns(doc_id="bigint(doc_id)", bytes=TEXT_BYTES_SQL))
    return texts.mapInArrow(align_partition, from_arrow_schema(empty_batch.schema))


def count_links(aligned: DataFrame) -> DataFrame:
    """Build the translation table between the vocabularies from the ``links`` of aligned rows.

    Returns:
        A table of every linked ``a_id`` and ``b_id``, with the number of ``documents`` (rows)
        that link them, and ``is_best``, true if no pair with that A id has a higher count.
    """
    pairs = (
        aligned.select(F.inline("links"))
        .groupBy(ID_PAIR_COLUMNS)
        .agg(*alias_columns(documents="count(*)"))
    )
    pairs = materialize(pairs)
    # One row per vocabulary id, so this is small enough to broadcast.
    max_counts = pairs.groupBy("a_id").agg(*alias_columns(highest="max(documents)"))
    joined = pairs.join(F.broadcast(max_counts), "a_id")
    return materialize(
        joined.selectExpr(*pairs.columns, "documents = highest AS is_best")
    )


def compute_link_support(
    aligned: DataFrame,
    counts: DataFrame,
    key: str,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Measure how common each row's links are, to detect unusual tokenizer disagreement.

    Fewer than n pairs can each exceed 1/n of the total count, so those are broadcast. Only the
    links of the remaining pairs are shuffled, and none of them can be a hot key.

    Args:
        aligned: A materialized table with the ``links`` from ``align``.
        counts: The result of ``count_links`` for that table.
        key: A column that uniquely identifies the rows of ``aligned``.

    Returns:
        ``aligned`` with the links replaced by their count ``n_links``, the number ``n_best``
        that are the best for their A id, and the ``count_sum`` of their ``documents``.
    """
    num_pairs, total = counts.selectExpr("count(*)", "sum(documents)").first()
    links = aligned.select(key, F.inline("links"))
    if num_pairs <= max_broadcast_pairs:
        joined = links.join(F.broadcast(counts), ID_PAIR_COLUMNS)
    else:
        is_common = F.col("documents") > total // max_broadcast_pairs
        common = F.broadcast(counts.where(is_common))
        rare = links.join(common, ID_PAIR_COLUMNS, "left_anti").join(
            counts.where(~is_common), ID_PAIR_COLUMNS
        )
        joined = links.join(common, ID_PAIR_COLUMNS).unionByName(rare)
    aggregates = {
        "n_links": "sum(occurrences)",
        "n_best": "sum(if(is_best, occurrences, 0))",
        "count_sum": "sum(occurrences * documents)",
    }
    support = materialize(joined.groupBy(key).agg(*alias_columns(**aggregates)))
    return lookup_join(aligned.drop("links"), support, [key]).fillna(
        0, list(aggregates)
    )
