"""NumPy kernels for suffix-array deduplication, run on texts or a bounded group of segments.

A window is a substring of the minimum duplicate length, identified by its start offset.
"""

import zlib
from collections.abc import Iterable, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Approximate number of windows hashed per batch, sized to fit in the CPU cache.
WINDOW_BATCH_SIZE = 1 << 15
CODE_BYTES = 3
# 2**64 divided by the golden ratio, a standard multiplier for bit mixing.
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_HASH_BASE_INVERSE = pow(int(_HASH_BASE), -1, 1 << 64)


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of every ``width`` consecutive values, doubling the span on each pass."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash, modulo 2**64, of every ``width`` consecutive bytes."""
    powers = np.full(len(data), _HASH_BASE).cumprod()
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers, out=prefix_sums[1:])
    # Scale every sum to the highest power, then divide it out to make hashes position-independent.
    scaled = (prefix_sums[width:] - prefix_sums[:-width]) * powers[width - 1 :][::-1]
    return (scaled * np.uint64(pow(_HASH_BASE_INVERSE, len(data), 1 << 64))).view(
        np.int64
    )


def hash_words(text: bytes) -> bytes:
    """Replace each word in a text with ``CODE_BYTES`` bytes of its hash."""
    hashes = np.fromiter(map(zlib.crc32, text.split()), "<u4")
    return hashes.view(np.uint8).reshape(-1, 4)[:, :CODE_BYTES].tobytes()


def _anchored_runs_for_chunks(
    chunks: list[tuple], window: int, anchor_length: int
) -> np.ndarray:
    """Compute ``anchored_runs`` for a batch of (text index, offset, bytes) chunks."""
    text_ids, offsets, texts = zip(*chunks, strict=True)
    chunk_ends = np.cumsum(list(map(len, texts)))
    chunk_starts = np.append(0, chunk_ends[:-1])
    max_run = window - anchor_length + 1
    hashes = _rolling_hashes(np.frombuffer(b"".join(texts), np.uint8), anchor_length)
    anchors = _sliding_minima(hashes, max_run)
    same_anchor = anchors[1:] == anchors[:-1]
    edges = np.union1d(
        np.flatnonzero(~same_anchor) + 1, [chunk_starts, chunk_ends - window + 1]
    )
    oversized_runs = np.flatnonzero(np.diff(edges) > max_run)
    split_points = (
        np.arange(edges[i] + max_run, edges[i + 1], max_run) for i in oversized_runs
    )
    edges = np.sort(np.concatenate([edges, *split_points]))
    # A run can only contain duplicate windows if the anchor substring slides out of the window
    # while the anchor value stays the same.
    recurrences = np.flatnonzero(
        same_anchor & (hashes[: len(same_anchor)] == anchors[:-1])
    )
    starts = edges[:-1]
    may_repeat = np.searchsorted(recurrences, starts) < np.searchsorted(
        recurrences, edges[1:] - 1
    )
    chunk_ids = np.searchsorted(chunk_ends, starts, "right")
    run_offsets = starts + (offsets - chunk_starts)[chunk_ids]
    runs = np.stack(
        [
            np.take(text_ids, chunk_ids),
            run_offsets,
            np.diff(edges),
            anchors[starts],
            may_repeat,
        ]
    )
    return runs[:, starts + window <= chunk_ends[chunk_ids]]


def anchored_runs(
    texts: Iterable[bytes], window: int, anchor_length: int
) -> np.ndarray:
    """Group each text's consecutive windows into runs that share an anchor.

    A window's anchor (its minimizer) is the minimum hash of its ``anchor_length``-byte
    substrings. It depends only on the window's content, so equal windows have equal anchors.
    Runs are capped at ``window - anchor_length + 1`` windows, even in periodic text.

    Returns:
        An array with one column per run and five rows: text index, start offset, window
        count, anchor, and whether the run may contain duplicate windows.
    """
    runs = [np.zeros((5, 0), np.int64)]
    chunks = []
    batch_bytes = 0
    for text_id, text in enumerate(texts):
        for offset in range(0, len(text) - window + 1, WINDOW_BATCH_SIZE):
            chunks.append(
                (
                    text_id,
                    offset,
                    text[offset : offset + WINDOW_BATCH_SIZE + window - 1],
                )
            )
            batch_bytes += len(chunks[-1][2])
            if batch_bytes >= WINDOW_BATCH_SIZE:
                runs.append(_anchored_runs_for_chunks(chunks, window, anchor_length))
                chunks, batch_bytes = [], 0
    if chunks:
        runs.append(_anchored_runs_for_chunks(chunks, window, anchor_length))
    return np.hstack(runs)


def suffix_array(
    text: bytes, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes.

    Returns:
        The indices into ``starts`` in sorted order, and the length of each suffix's longest
        common prefix (LCP) with its predecessor.
    """
    prefixes = sliding_window_view(np.frombuffer(text, np.uint8), depth)
    order = np.argsort(prefixes[starts].view(f"S{depth}").ravel())
    sorted_prefixes = prefixes[starts[order]]
    mismatches = sorted_prefixes[1:] != sorted_prefixes[:-1]
    lcp = mismatches.argmax(axis=1)
    lcp[~mismatches[np.arange(len(lcp)), lcp]] = depth
    return order, np.append(0, lcp)


def _previous_smaller(
    order: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's nearest predecessor that starts earlier in the text, and their LCP.

    Uses pointer jumping, stopping early for a suffix once its LCP reaches zero.
    """
    pointers = np.arange(len(order)) - 1
    match_lengths = lcp.copy()
    active = np.arange(len(order))
    while len(active):
        active = active[
            (match_lengths[active] > 0) & (order[pointers[active]] > order[active])
        ]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[pointers[active]]
        )
        pointers[active] = pointers[pointers[active]]
    return order[pointers], match_lengths


def longest_previous_factors(
    order: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and source index of each suffix's longest earlier match, in text order.

    The best earlier match is the previous or the next smaller position in suffix order
    (Crochemore and Ilie, "Computing longest previous factor in linear time", 2008).
    """
    prev_smaller, prev_lcp = _previous_smaller(order, lcp)
    reverse_pass = _previous_smaller(order[::-1], np.append(0, lcp[:0:-1]))
    next_smaller, next_lcp = (values[::-1] for values in reverse_pass)
    lengths = np.empty_like(order)
    sources = np.empty_like(order)
    lengths[order] = np.maximum(prev_lcp, next_lcp)
    sources[order] = np.where(prev_lcp >= next_lcp, prev_smaller, next_smaller)
    return lengths, sources


def find_retained_edges(
    segments: Sequence[bytes],
    occurrence_counts: Sequence[int],
    window: int,
    keep_first: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment index and offset at which each run of retained windows starts or ends.

    Args:
        segments: The segments to deduplicate. Any that may share a window must be in corpus order.
        occurrence_counts: How often each segment occurs. Results apply to its first occurrence.
        keep_first: Whether to retain the first occurrence of a duplicated window.
    """
    window_counts = np.array([len(segment) - window + 1 for segment in segments])
    segment_ids = np.repeat(np.arange(len(segments)), window_counts)
    starts = np.arange(len(segment_ids)) + segment_ids * (window - 1)
    text = b"".join(segments)
    is_retained = np.ones(len(starts), bool)
    # A window with a unique hash cannot be a duplicate, so exclude it from the sort.
    _, groups = np.unique_inverse(
        _rolling_hashes(np.frombuffer(text, np.uint8), window)[starts]
    )
    candidates = np.flatnonzero(np.bincount(groups)[groups] > 1)
    if len(candidates):
        lengths, sources = longest_previous_factors(
            *suffix_array(text, starts[candidates], window)
        )
        is_retained[candidates] = lengths < window
        is_retained[candidates[sources[lengths == window]]] &= keep_first
    if not keep_first:
        is_retained &= np.equal(occurrence_counts, 1)[segment_ids]
    padded = np.zeros(len(is_retained) + len(segments) + 1, bool)
    padded[np.arange(len(is_retained)) + segment_ids + 1] = is_retained
    edges = np.flatnonzero(padded[1:] != padded[:-1])
    ends = np.cumsum(window_counts + 1)
    edge_segment_ids = np.searchsorted(ends, edges, "right")
    return edge_segment_ids, edges - (ends - window_counts - 1)[edge_segment_ids]
