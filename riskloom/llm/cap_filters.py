"""Locality-sensitive filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a vector passes it if their inner product exceeds a threshold, that is, if the
vector lies in the filter's spherical cap. A code's directions are all sums of one codeword from each of a few small
Gaussian codebooks, so the few filters that a vector passes can be listed without an exhaustive search. Every codebook
spans all coordinates, so the collision probability of two vectors depends only on the angle between them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

# Maximum codewords per codebook. Use as few codebooks as this allows, since more make the filters more correlated.
_MAX_WORDS = 512
_FILTERS_PER_CODE = 2
_TRIAL_PAIRS = 4000


def list_decode(scores: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Return all (vector, filter) pairs whose codeword scores sum to at least `threshold`.

    `scores` has shape (vectors, codebooks, words). A candidate is pruned if it cannot reach the threshold even with
    the best codewords of the remaining codebooks, so the cost is proportional to the output size.
    """
    num_vectors, num_codebooks, num_words = scores.shape
    max_scores = scores.max(axis=2)
    vector_ids = np.arange(num_vectors)
    filter_ids = np.zeros(num_vectors, np.int64)
    partial_sums = np.zeros(num_vectors)
    for codebook in range(num_codebooks):
        required_scores = (
            threshold
            - partial_sums
            - max_scores[:, codebook + 1 :].sum(axis=1)[vector_ids]
        )
        candidate_ids, word_ids = np.nonzero(
            scores[vector_ids, codebook] >= required_scores[:, None]
        )
        vector_ids = vector_ids[candidate_ids]
        filter_ids = filter_ids[candidate_ids] * num_words + word_ids
        partial_sums = (
            partial_sums[candidate_ids] + scores[vector_ids, codebook, word_ids]
        )
    return vector_ids, filter_ids


@dataclass(frozen=True)
class CapFilters:
    """A set of independent random product codes. Each task regenerates the codebooks from the seed."""

    codes: int
    codebooks: int
    words: int
    threshold: float
    seed: int

    @classmethod
    def design(
        cls,
        num_vectors: int,
        bucket_rows: int,
        min_cosine: float,
        miss_rate: float,
        seed: int = 0,
    ) -> CapFilters:
        """Size the caps for about `bucket_rows` unrelated vectors each, with enough codes to keep the false negative
        rate at `min_cosine` below `miss_rate`. The collision probability per code is estimated from random pairs.
        """
        cap_fraction = min(bucket_rows / max(num_vectors, 1), 0.01)
        num_codebooks = max(
            2, math.ceil(math.log(_FILTERS_PER_CODE / cap_fraction, _MAX_WORDS))
        )
        num_words = math.ceil((_FILTERS_PER_CODE / cap_fraction) ** (1 / num_codebooks))
        threshold = -NormalDist().inv_cdf(cap_fraction) * math.sqrt(num_codebooks)
        rng = np.random.default_rng(seed)
        num_collisions = 0
        for _ in range(_TRIAL_PAIRS // 100):
            left_scores, noise = rng.standard_normal((2, 100, num_codebooks, num_words))
            right_scores = (
                min_cosine * left_scores + math.sqrt(1 - min_cosine**2) * noise
            )
            left_matches, right_matches = (
                set(zip(*list_decode(scores, threshold)))
                for scores in (left_scores, right_scores)
            )
            num_collisions += len(
                {pair_id for pair_id, _ in left_matches & right_matches}
            )
        num_codes = math.ceil(
            math.log(miss_rate) / math.log1p(-max(num_collisions, 1) / _TRIAL_PAIRS)
        )
        return cls(num_codes, num_codebooks, num_words, threshold, seed)

    def passed_by(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened matching filter ids and per-vector offsets. Different dimensions never share a filter."""
        num_vectors, dimension = unit_vectors.shape
        matches = []
        for code in range(self.codes):
            rng = np.random.default_rng([self.seed, dimension, code])
            scores = unit_vectors @ rng.standard_normal(
                (dimension, self.codebooks * self.words)
            )
            vector_ids, filter_ids = list_decode(
                scores.reshape(num_vectors, self.codebooks, self.words), self.threshold
            )
            matches.append(
                (
                    vector_ids,
                    filter_ids
                    + (dimension * self.codes + code) * self.words**self.codebooks,
                )
            )
        vector_ids, filter_ids = np.hstack(matches)
        order = np.argsort(vector_ids, kind="stable")
        return filter_ids[order], np.searchsorted(
            vector_ids[order], np.arange(num_vectors + 1)
        )
