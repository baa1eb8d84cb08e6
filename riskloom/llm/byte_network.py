"""A small byte-level convolutional network, implemented in NumPy.

Each text is split into chunks with 50% overlap. Each chunk goes through a convolution, max pooling and a
hidden layer, and the activations are averaged over all chunks to produce one probability. Applying the hidden
layer per chunk lets it detect locally missing features, such as the variety of ordinary prose.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from riskloom.llm.arrays import flatten_bytes, sizes_to_offsets, concat_ranges

FILTERS, FILTER_BYTES, HIDDEN_UNITS = 32, 4, 16
STRIDE = 64
HALF_BYTES = STRIDE + FILTER_BYTES - 1
CHUNK_BYTES = STRIDE + HALF_BYTES
# Texts shorter than a chunk are padded with a byte that never occurs in UTF-8.
_PAD_BYTE = 0xFF
_HALF_CHUNKS_PER_BATCH = 1024


def pad_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text to at least one chunk and return the concatenated bytes and offsets."""
    data, offsets = flatten_bytes(texts)
    pad_lengths = np.maximum(CHUNK_BYTES - np.diff(offsets), 0)
    return np.insert(
        data, np.repeat(offsets[1:], pad_lengths), _PAD_BYTE
    ), offsets + sizes_to_offsets(pad_lengths)


@dataclass
class ByteNetwork:
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> ByteNetwork:
        """Initialize a network that predicts 0.5 for every text."""
        shapes = (
            (FILTER_BYTES, 256, FILTERS),
            (FILTERS, HIDDEN_UNITS),
            HIDDEN_UNITS,
            HIDDEN_UNITS,
            1,
        )
        stddevs = 0.1, FILTERS**-0.5, 0, 0, 0
        network = cls(
            *(
                rng.normal(0, stddev, shape).astype(np.float32)
                for shape, stddev in zip(shapes, stddevs)
            )
        )
        # Center the weights: pooled activations are all positive, so half of the ReLUs would otherwise start out dead.
        network.hidden -= network.hidden.mean(axis=0)
        return network

    @property
    def weights(self) -> list[np.ndarray]:
        return [
            self.filters,
            self.hidden,
            self.hidden_bias,
            self.output,
            self.output_bias,
        ]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Score full texts. Each half-chunk is convolved once and reused by both chunks that contain it."""
        data, offsets = pad_texts(texts)
        num_halves = -((FILTER_BYTES - 1 - np.diff(offsets)) // STRIDE)
        starts = np.repeat(offsets[:-1], num_halves) + STRIDE * concat_ranges(
            0, num_halves
        )
        starts = np.minimum(starts, np.repeat(offsets[1:] - HALF_BYTES, num_halves))
        windows = sliding_window_view(data, HALF_BYTES)
        pooled = np.vstack(
            [
                self._pool(windows[starts[i : i + _HALF_CHUNKS_PER_BATCH]])
                for i in range(0, len(starts), _HALF_CHUNKS_PER_BATCH)
            ]
        )
        first_halves = concat_ranges(sizes_to_offsets(num_halves)[:-1], num_halves - 1)
        activations = self._hidden_units(
            np.maximum(pooled[first_halves], pooled[first_halves + 1]).astype(
                np.float64
            )
        )
        return self._probability(
            np.add.reduceat(activations, sizes_to_offsets(num_halves - 1)[:-1])
            / (num_halves - 1)[:, None]
        )

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean log loss with respect to `weights`. `chunks` is (texts, chunks, bytes)."""
        batch_size, chunks_per_text, _ = chunks.shape
        ngrams = sliding_window_view(
            chunks.reshape(-1, CHUNK_BYTES), FILTER_BYTES, axis=1
        )
        feature_maps = sum(
            table.take(ngrams[..., position], axis=0)
            for position, table in enumerate(self.filters)
        )
        max_indices = feature_maps.argmax(axis=1)
        pooled = np.take_along_axis(feature_maps, max_indices[:, None], axis=1)[:, 0]
        activations = self._hidden_units(pooled)
        mean_activations = activations.reshape(batch_size, chunks_per_text, -1).mean(
            axis=1
        )

        grad_logits = (self._probability(mean_activations) - labels) / batch_size
        grad_preactivations = np.outer(
            np.repeat(grad_logits / chunks_per_text, chunks_per_text), self.output
        ) * (activations > 0)
        max_ngrams = np.take_along_axis(ngrams, max_indices[..., None], axis=1)
        flat_indices = (
            np.arange(FILTER_BYTES) * 256 + max_ngrams
        ) * FILTERS + np.arange(FILTERS)[:, None]
        grad_filters = np.bincount(
            flat_indices.ravel(),
            np.repeat(grad_preactivations @ self.hidden.T, FILTER_BYTES),
            self.filters.size,
        )
        grad_hidden = pooled.T @ grad_preactivations
        return [
            grad_filters.reshape(self.filters.shape),
            grad_hidden,
            grad_preactivations.sum(axis=0),
            grad_logits @ mean_activations,
            grad_logits.sum(),
        ]

    @cached_property
    def _pair_tables(self) -> np.ndarray:
        """Filter responses precomputed for every byte pair, to halve the number of lookups."""
        return (self.filters[0::2, :, None] + self.filters[1::2, None, :]).reshape(
            -1, 1 << 16, FILTERS
        )

    def _pool(self, half_chunks: np.ndarray) -> np.ndarray:
        bytes_by_position = half_chunks.T.astype(np.intp, order="C")
        byte_pairs = bytes_by_position[:-1] << 8 | bytes_by_position[1:]
        pooled = np.full((len(half_chunks), FILTERS), -np.inf, np.float32)
        first_pair_table, second_pair_table = self._pair_tables
        for position in range(STRIDE):
            responses = first_pair_table.take(byte_pairs[position], axis=0)
            responses += second_pair_table.take(byte_pairs[position + 2], axis=0)
            np.maximum(pooled, responses, out=pooled)
        return pooled

    def _hidden_units(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled @ self.hidden + self.hidden_bias, 0)

    def _probability(self, mean_activations: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(
            (mean_activations @ self.output + self.output_bias) / 2
        )


@dataclass(frozen=True)
class TrainingConfig:
    steps: int = 1000
    texts_per_class: int = 16
    chunks_per_text: int = 3
    learning_rate: float = 0.02
    weight_decay: float = 0.1
    respelled_share: float = 0.7
    seed: int = 42


def train(
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    config: TrainingConfig = TrainingConfig(),
) -> ByteNetwork:
    """Train with AdamW on one array of chunks per text. With fewer than two classes, all texts get the same score.

    Minibatches are class-balanced, so the output bias is adjusted by the prior log odds after training.
    """
    rng = np.random.default_rng(config.seed)
    network = ByteNetwork.untrained(rng)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if all(map(len, class_indices)):
        chunks = np.vstack(examples)
        offsets = sizes_to_offsets(np.array(list(map(len, examples))))
        moments = [
            (np.zeros_like(weights), np.zeros_like(weights))
            for weights in network.weights
        ]
        for step in range(1, config.steps + 1):
            text_ids = np.concatenate(
                [
                    rng.choice(indices, config.texts_per_class)
                    for indices in class_indices
                ]
            )
            chunk_ids = rng.integers(
                offsets[text_ids],
                offsets[text_ids + 1],
                (config.chunks_per_text, len(text_ids)),
            ).T
            gradients = network.gradients(
                _permute_alphabet(chunks[chunk_ids], config.respelled_share, rng),
                labels[text_ids],
            )
            learning_rate = config.learning_rate * (1 - step / config.steps)
            for weights, gradient, (first_moment, second_moment) in zip(
                network.weights, gradients, moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                update = (
                    first_moment
                    / (1 - 0.9**step)
                    / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
                )
                weights -= learning_rate * (update + config.weight_decay * weights)
    network.output_bias += np.log(
        (len(class_indices[1]) + 1) / (len(class_indices[0]) + 1)
    )
    return network


def _permute_alphabet(
    chunks: np.ndarray, fraction: float, rng: np.random.Generator
) -> np.ndarray:
    """Augment a fraction of the texts by permuting their alphabet, so the network learns structure, not vocabulary."""
    byte_maps = np.tile(np.arange(256, dtype=np.uint8), (len(chunks), 1))
    is_augmented = rng.random(len(chunks)) < fraction
    permutations = rng.permuted(np.tile(np.arange(26), (is_augmented.sum(), 1)), axis=1)
    for first_letter in b"Aa":
        byte_maps[is_augmented, first_letter : first_letter + 26] = (
            first_letter + permutations
        )
    return byte_maps[np.arange(len(chunks))[:, None, None], chunks]
