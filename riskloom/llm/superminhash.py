"""Vectorized shingling and SuperMinHash signatures (Ertl, 2017) for batches of texts."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from riskloom.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)
from riskloom.llm.words import SPLIT_ON_WHITESPACE, TokenizedTexts

_EMPTY_SLOT = np.iinfo(np.uint64).max
_HALF_WIDTH_BITS = np.uint64(32)


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct 64-bit shingle hashes, plus per-text offsets.

    A text with fewer than `shingle_size` words yields one shingle of all its words. A text with no words yields none.
    """
    words = TokenizedTexts.split(texts, SPLIT_ON_WHITESPACE)
    word_counts = words.counts
    ngrams = words.grams(shingle_size)
    short_texts = np.flatnonzero((word_counts > 0) & (word_counts < shingle_size))
    ngrams[words.offsets[short_texts]] = words.whole(short_texts)
    sizes = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    shingles = ngrams[concat_ranges(words.offsets[:-1], sizes)]
    offsets = sizes_to_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = run_start_mask(shingles)
    is_first[offsets[:-1][sizes > 0]] = True
    distinct_indices = np.flatnonzero(is_first)
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, num_slots: int
) -> np.ndarray:
    """Compute `num_slots` 16-bit values per set; the fraction of matching slots estimates Jaccard similarity.

    Each element seeds its own Fisher-Yates shuffle of the slots and generates the candidate value j + u for
    the slot at rank j, with u uniform in [0, 1). Each slot keeps its minimum. An element generates only one
    candidate per rank, so the slots are negatively correlated, which reduces variance. All elements advance
    one rank at a time, and a set stops early once its slots are filled, since later ranks cannot lower them.
    """
    sizes = np.diff(offsets)
    signatures = np.full((len(sizes), num_slots), _EMPTY_SLOT)
    active_sets = np.flatnonzero(sizes)
    set_start = np.repeat(active_sets * num_slots, sizes[active_sets])
    rng_state = elements.copy()
    permutations = np.tile(
        np.arange(num_slots, dtype=np.min_scalar_type(num_slots)), len(elements)
    )
    perm_start = np.arange(len(elements)) * num_slots
    for rank in range(num_slots):
        rng_state += GOLDEN_RATIO_64
        random = mix64(rng_state)
        swap_index = (
            perm_start
            + rank
            + (
                (random >> _HALF_WIDTH_BITS) * np.uint64(num_slots - rank)
                >> _HALF_WIDTH_BITS
            ).view(np.int64)
        )
        slot = permutations[swap_index]
        permutations[swap_index] = permutations[perm_start + rank]
        np.minimum.at(
            signatures.reshape(-1),
            set_start + slot,
            random & np.uint64(0xFFFFFFFF) | np.uint64(rank << 32),
        )
        has_empty_slot = signatures[active_sets].max(axis=1) == _EMPTY_SLOT
        if not has_empty_slot.any():
            break
        if not has_empty_slot.all():
            active_mask = np.repeat(has_empty_slot, sizes[active_sets])
            set_start = set_start[active_mask]
            rng_state = rng_state[active_mask]
            perm_start = perm_start[active_mask]
            active_sets = active_sets[has_empty_slot]
    return signatures.astype("<u2")
