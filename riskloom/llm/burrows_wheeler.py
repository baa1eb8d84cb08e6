"""Detection of repeated fixed-length substrings in a block of bytes, using the Burrows-Wheeler transform (BWT)."""

from __future__ import annotations

import numpy as np

from riskloom.llm.arrays import (
    run_start_mask,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
)


def count_occurrences(
    data: np.ndarray, weights: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weighted occurrence count of the cyclic substring of `length` bytes at each position.

    The second array marks the first occurrence of each distinct substring among positions with a positive weight.
    """
    suffix_array = build_cyclic_suffix_array(data, length)
    group_starts = np.flatnonzero(
        build_lcp_array(data[suffix_array - 1], length) < length
    )
    counts = np.empty(len(data), np.int64)
    group_totals = np.add.reduceat(weights[suffix_array], group_starts, dtype=np.int64)
    counts[suffix_array] = np.repeat(
        group_totals, np.diff(group_starts, append=len(data))
    )
    is_first = np.zeros(len(data) + 1, bool)
    is_first[
        np.minimum.reduceat(
            np.where(weights[suffix_array] > 0, suffix_array, len(data)), group_starts
        )
    ] = True
    return counts, is_first[:-1]


def build_cyclic_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Build a cyclic suffix array by prefix doubling, sorted on at least the first `depth` bytes.

    Backward search is exact for patterns up to that length, regardless of how the remaining ties are broken.
    """
    keys, prefix_length = data.astype(np.int64), 5
    for shift in range(1, prefix_length):
        keys = keys << 8 | np.roll(data, -shift)
    while True:
        suffix_array, keys = _sort_with_indices(keys)
        ranks = np.cumsum(run_start_mask(keys)) - 1
        if prefix_length >= depth or ranks[-1] == len(data) - 1:
            return suffix_array
        keys[suffix_array] = ranks
        keys = keys * (ranks[-1] + 1) + np.roll(keys, -prefix_length)
        prefix_length *= 2


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted rotation and its predecessor, up to `max_lcp`.

    Uses the breadth-first search of Beller, Gog, Ohlebusch and Schnattinger (2013). Level n holds the row
    intervals of n-byte substrings. Each is extended backwards by every byte that precedes it. If a new
    interval ends at an unvisited boundary, the LCP there is n. Only those intervals advance to the next
    level, and the search stops at `max_lcp`, so long repeats add no cost. Intervals are scanned by runs
    of equal bytes, since the BWT of repetitive text has few runs.
    """
    offsets = run_offsets(bwt)
    run_lengths = np.diff(offsets)
    symbols = bwt[offsets[:-1]]
    row_to_run = np.repeat(np.arange(len(run_lengths)), run_lengths)
    run_order = np.argsort(symbols, kind="stable")
    lf_shifts = np.empty(len(run_lengths), np.int64)
    lf_shifts[run_order] = (
        sizes_to_offsets(run_lengths[run_order])[:-1] - offsets[run_order]
    )
    repeats = np.flatnonzero(~run_start_mask(symbols[run_order]))
    prev_same_symbol = np.full(len(run_lengths), -1)
    next_same_symbol = np.full(len(run_lengths), len(run_lengths))
    prev_same_symbol[run_order[repeats]], next_same_symbol[run_order[repeats - 1]] = (
        run_order[repeats - 1],
        run_order[repeats],
    )

    lcp = np.full(len(bwt) + 1, max_lcp, np.int32)
    lcp[[0, -1]] = 0
    starts, ends = np.array([0]), np.array([len(bwt)])
    for level in range(max_lcp):
        first_run = row_to_run[starts]
        last_run = row_to_run[ends - 1]
        runs = concat_ranges(first_run, last_run - first_run + 1)
        interval_ids = np.repeat(np.arange(len(starts)), last_run - first_run + 1)
        leftmost = np.flatnonzero(prev_same_symbol[runs] < first_run[interval_ids])
        rightmost = np.flatnonzero(next_same_symbol[runs] > last_run[interval_ids])
        starts = np.sort(
            np.maximum(offsets[runs[leftmost]], starts[interval_ids[leftmost]])
            + lf_shifts[runs[leftmost]]
        )
        ends = np.sort(
            np.minimum(offsets[runs[rightmost] + 1], ends[interval_ids[rightmost]])
            + lf_shifts[runs[rightmost]]
        )
        is_unvisited = lcp[ends] == max_lcp
        if not is_unvisited.any():
            break
        starts = starts[is_unvisited]
        ends = ends[is_unvisited]
        lcp[ends] = level
    return lcp[:-1]


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and sorted keys. Sorting bit-packed (key, index) pairs is much faster than `argsort`."""
    index_bits = (len(keys) - 1).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return order, keys[order]
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed & (1 << index_bits) - 1, packed >> index_bits
