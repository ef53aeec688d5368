"""Task-local suffix sorting, longest common prefix (LCP) arrays and longest previous factors."""

from collections.abc import Iterator, Sequence

import numpy as np

from quotemill.llm.arrays import sizes_to_offsets, run_start_mask

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


def anchored_runs(
    texts: Sequence[bytes], length: int, window_size: int
) -> tuple[np.ndarray, ...]:
    """Group the suffixes of at least ``length`` bytes into runs that have the same anchor.

    A suffix's anchor (minimizer) is the position with the smallest hash among its first
    ``window_size`` positions. It depends only on the first ``length`` bytes, so suffixes that share
    that prefix have the same anchor offset. Returns each run's text index, start offset, suffix
    count, and anchor offset relative to the start.
    """
    offsets = sizes_to_offsets([len(text) for text in texts])
    total = int(offsets[-1])
    padded_size = (total // window_size + 2) * window_size
    data = b"".join([*texts, bytes(padded_size + 7 - total)])
    byte_mask = np.uint64((1 << 8 * min(8, length - window_size + 1)) - 1)
    keys = np.ndarray(padded_size, "<u8", data, strides=(1,)) & byte_mask
    keys *= _HASH_MULTIPLIER
    keys &= ~_LOW_32_MASK
    keys |= np.arange(padded_size, dtype=np.uint64)

    # Each window is a suffix of one row plus a prefix of the next (van Herk's sliding minimum).
    rows = keys.reshape(-1, window_size)
    prefix_min = np.minimum.accumulate(rows, axis=1).ravel()
    suffix_min = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    window_min = np.minimum(
        suffix_min[:total], prefix_min[window_size - 1 : total + window_size - 1]
    )

    limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    bounds = np.unique(
        np.concatenate([np.flatnonzero(run_start_mask(window_min)), offsets, limits])
    )
    starts, sizes = bounds[:-1], np.diff(bounds)
    text_idx = np.searchsorted(offsets, starts, side="right") - 1
    in_bounds = starts < limits[text_idx]
    text_idx = text_idx[in_bounds]
    starts = starts[in_bounds]
    sizes = sizes[in_bounds]
    anchors = (window_min[starts] & _LOW_32_MASK).view(np.int64)
    return text_idx, starts - offsets[text_idx], sizes, anchors - starts


def sorted_suffixes(
    matrix: np.ndarray, buckets: np.ndarray, last_column: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Sort the suffixes starting at each column of a byte matrix, within each bucket.

    For each column from ``last_column`` down to 0, yields the column, the row indices in suffix
    order, and each suffix's LCP length with the next. Only the first sort compares strings. Each
    subsequent order is induced from the previous one by a stable sort on a single byte.
    """
    suffixes = np.ascontiguousarray(matrix[:, last_column:])
    order = np.lexsort((suffixes.view(f"S{suffixes.shape[1]}").ravel(), buckets))
    buckets = buckets[order]
    suffixes = suffixes[order]
    mismatches = suffixes[1:] != suffixes[:-1]
    lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), suffixes.shape[1])
    lcp = np.append(lcp * (buckets[1:] == buckets[:-1]), 0)
    yield last_column, order, lcp

    bucket_keys = run_start_mask(buckets).cumsum() << 8
    columns = np.ascontiguousarray(matrix[:, :last_column].T)
    for column in reversed(range(last_column)):
        keys = bucket_keys | columns[column][order]
        prev_ranks = np.argsort(keys, kind="stable")
        keys, order = keys[prev_ranks], order[prev_ranks]
        lcp = np.minimum.reduceat(lcp, prev_ranks) + 1
        lcp[np.roll(run_start_mask(keys), -1)] = 0
        yield column, order, lcp


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and rank of each sorted suffix's longest match at an earlier position.

    ``lcp[i]`` is the LCP length of suffixes ``i`` and ``i + 1``. The best match is always the
    previous or next smaller position in suffix order (Crochemore and Ilie 2008).
    """
    prev_smaller, prev_lcp = _nearest_smaller(positions, np.roll(lcp, 1), -1)
    next_smaller, next_lcp = _nearest_smaller(positions, lcp.copy(), 1)
    use_prev = prev_lcp >= next_lcp
    return np.maximum(prev_lcp, next_lcp), np.where(
        use_prev, prev_smaller, next_smaller
    )


def _nearest_smaller(
    positions: np.ndarray, lcp: np.ndarray, step: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find each suffix's nearest smaller position in direction ``step`` by pointer jumping."""
    pointers = np.arange(len(positions)) + step
    active = np.flatnonzero(lcp)
    while len(active):
        active = active[positions[pointers[active]] > positions[active]]
        skipped = pointers[active]
        lcp[active] = np.minimum(lcp[active], lcp[skipped])
        pointers[active] = pointers[skipped]
        active = active[lcp[active] > 0]
    return pointers, lcp
