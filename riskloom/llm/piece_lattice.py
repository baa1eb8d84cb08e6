"""Subword sampling over the lattice of all pieces that match a text (Kudo, 2018).

Uses forward-filtering backward-sampling. The forward pass sums the weights of all segmentations up to each
byte. The backward pass then samples pieces from last to first in proportion to their share of that sum,
which yields an exact sample from the distribution over segmentations. The lattice splits into independent
chunks at positions that no piece spans, and both passes are vectorized across all chunks in a batch.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import sentencepiece

from riskloom.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_bytes,
    to_list_array,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)

_SPACE_MARK = "▁"
# Separates the texts in a batch. This byte never occurs in UTF-8, so no piece contains it.
_SEPARATOR = 0xFF
_WINDOW_BYTES = 1 << 17


class PieceLattice:
    """A vocabulary indexed so that the pieces ending at a position form a linked list from longest to shortest."""

    def __init__(
        self,
        surfaces: Sequence[bytes],
        log_probabilities: np.ndarray,
        byte_piece_ids: Sequence[int],
        prefix: bytes,
    ) -> None:
        """`byte_piece_ids` are the byte-fallback ids for unknown characters, and `prefix` is prepended to every text."""
        self._prefix = prefix
        self._byte_pieces = np.array(byte_piece_ids)
        self._log_probabilities = log_probabilities
        self._lengths = np.array(list(map(len, surfaces)))
        self._surface_bytes, self._surface_offsets = flatten_bytes(
            pa.array(surfaces, pa.binary())
        )

        fallback_ids = set(byte_piece_ids)
        surface_to_id = {
            surface: piece_id
            for piece_id, surface in enumerate(surfaces)
            if surface and piece_id not in fallback_ids
        }
        suffixes = sorted(
            {
                surface[start:]
                for surface in surface_to_id
                for start in range(len(surface) + 1)
            },
            key=len,
        )
        suffix_to_node = {suffix: node for node, suffix in enumerate(suffixes)}
        # Build a trie of reversed pieces. Each node stores the longest piece on its path from the root.
        self._trie = np.zeros(
            256 * len(suffix_to_node), np.min_scalar_type(len(suffix_to_node))
        )
        self._longest_at = np.full(len(suffix_to_node), -1)
        for node, suffix in enumerate(suffixes[1:], 1):
            parent = suffix_to_node[suffix[1:]]
            self._trie[256 * parent + suffix[0]] = node
            self._longest_at[node] = surface_to_id.get(suffix, self._longest_at[parent])
        self._shorter = np.full(len(surfaces), -1)
        self._shorter[list(surface_to_id.values())] = self._longest_at[
            [suffix_to_node[surface[1:]] for surface in surface_to_id]
        ]

    @classmethod
    def from_model(cls, model: bytes) -> PieceLattice:
        """Load a serialized SentencePiece model. Its normalization is skipped because it is lossy.

        A unigram model's scores are log probabilities. A BPE model has only merge ranks, which are converted
        to probabilities using Zipf's law.
        """
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        byte_piece_ids = processor.piece_to_id(
            [f"<0x{byte:02X}>" for byte in range(256)]
        )
        if not all(processor.is_byte(byte_piece_ids)):
            raise ValueError("Lossless encoding needs a model with byte fallback.")
        ids = list(range(processor.get_piece_size()))
        special_flags = map(
            any,
            zip(
                processor.is_control(ids),
                processor.is_unknown(ids),
                processor.is_unused(ids),
            ),
        )
        surfaces = [
            b"" if is_special else piece.replace(_SPACE_MARK, " ").encode()
            for piece, is_special in zip(processor.id_to_piece(ids), special_flags)
        ]
        for byte, piece_id in enumerate(byte_piece_ids):
            surfaces[piece_id] = bytes([byte])
        scores = np.array(processor.get_score(ids))
        if np.array_equal(scores, scores.round()):
            zipf_weights = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        return cls(
            surfaces,
            scores,
            byte_piece_ids,
            b" " * processor.normalize("a").startswith(_SPACE_MARK),
        )

    def sample(self, texts: pa.Array, seeds: np.ndarray, alpha: float) -> pa.ListArray:
        """Sample piece ids for each text with probability proportional to P(segmentation) ** `alpha`.

        Each random draw depends only on the text's seed and the position within it, never on the rest of the batch.
        """
        data, offsets = flatten_bytes(texts)
        leading_bytes = np.frombuffer(bytes([_SEPARATOR]) + self._prefix, np.uint8)
        has_text = np.diff(offsets) > 0
        data = np.insert(
            data,
            np.repeat(offsets[:-1][has_text], len(leading_bytes)),
            np.tile(leading_bytes, has_text.sum()),
        )
        offsets = offsets + sizes_to_offsets(has_text * len(leading_bytes))
        base_states = (
            seeds.view(np.uint64) - offsets[:-1].view(np.uint64) * GOLDEN_RATIO_64
        )

        log_weights = alpha * self._log_probabilities
        sampled_ids = np.empty(len(data), np.int32)
        start = 0
        while start < len(data):
            longest_ids, chunk_ends = self._whole_stretches(data[start:])
            end = start + len(longest_ids)
            rng_states = np.repeat(base_states, np.diff(offsets.clip(start, end)))
            rng_states += np.arange(start, end, dtype=np.uint64) * GOLDEN_RATIO_64
            log_totals = self._filter_forward(longest_ids, chunk_ends, log_weights)
            sampled_ids[start:end] = self._sample_backward(
                longest_ids, chunk_ends, log_weights, log_totals, rng_states
            )
            start = end
        sampled_ids[offsets[:-1][has_text]] = -1
        piece_ends = np.flatnonzero(sampled_ids >= 0)
        return to_list_array(
            np.searchsorted(piece_ends, offsets), sampled_ids[piece_ends]
        )

    def decode(self, pieces: pa.ListArray) -> pa.Array:
        """Decode lists of piece ids to bytes, skipping null, special and unknown ids."""
        ids = pieces.flatten().fill_null(-1).to_numpy()
        lengths = self._lengths.take(ids, mode="clip") * (
            (ids >= 0) & (ids < len(self._lengths))
        )
        data = self._surface_bytes[
            concat_ranges(self._surface_offsets.take(ids, mode="clip"), lengths)
        ].tobytes()
        ends = sizes_to_offsets(lengths)[
            sizes_to_offsets(pieces.value_lengths().fill_null(0).to_numpy())
        ].tolist()
        return pa.array(
            [
                data[start:end].removeprefix(self._prefix)
                for start, end in zip(ends, ends[1:])
            ],
            pa.binary(),
        )

    def _whole_stretches(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest piece ending at each byte and the chunk end offsets, for the complete chunks in a window."""
        window_size = _WINDOW_BYTES
        lookahead = self._lengths.max()
        while True:
            longest_ids = self._longest_pieces(data[: window_size + lookahead])
            piece_starts = (
                np.arange(1, len(longest_ids) + 1) - self._lengths[longest_ids]
            )
            earliest_start = np.minimum.accumulate(
                np.append(piece_starts, len(longest_ids))[::-1]
            )[::-1]
            ends = np.flatnonzero(earliest_start == np.arange(len(longest_ids) + 1))[1:]
            if len(ends := ends[ends <= window_size]):
                return longest_ids[: ends[-1]], ends
            window_size *= 2

    def _longest_pieces(self, data: np.ndarray) -> np.ndarray:
        padded_data = np.append(data, np.uint8(_SEPARATOR))
        deepest_nodes = self._trie[data].astype(np.intp)
        positions = np.flatnonzero(deepest_nodes)
        nodes, depth = deepest_nodes[positions], 1
        while len(positions):
            nodes = self._trie[(nodes << 8) + padded_data[positions - depth]]
            active = np.flatnonzero(nodes != 0)
            positions = positions[active]
            nodes = nodes[active].astype(np.intp)
            depth = depth + 1
            deepest_nodes[positions] = nodes
        longest_ids = self._longest_at[deepest_nodes]
        unmatched = np.flatnonzero(longest_ids < 0)
        longest_ids[unmatched] = self._byte_pieces[data[unmatched]]
        return longest_ids

    def _filter_forward(
        self, longest_ids: np.ndarray, ends: np.ndarray, log_weights: np.ndarray
    ) -> np.ndarray:
        """Compute, for each byte, the log total weight of all segmentations from the start of its chunk through that byte."""
        log_totals = np.empty(len(longest_ids))
        prefix_log_totals = np.zeros(len(longest_ids))
        positions = np.append(0, ends[:-1])
        while len(positions):
            piece_ids = longest_ids[positions]
            log_scale = (
                log_weights[piece_ids]
                + prefix_log_totals[positions - self._lengths[piece_ids]]
            )
            scaled_sums = np.ones(len(positions))
            rows = np.arange(len(positions))
            while len(
                shorter_idx := np.flatnonzero(
                    (piece_ids := self._shorter[piece_ids]) >= 0
                )
            ):
                rows = rows[shorter_idx]
                piece_ids = piece_ids[shorter_idx]
                scaled_sums[rows] += np.exp(
                    log_weights[piece_ids]
                    + prefix_log_totals[positions[rows] - self._lengths[piece_ids]]
                    - log_scale[rows]
                )
            log_totals[positions] = log_total = log_scale + np.log(scaled_sums)
            active = np.flatnonzero(positions + 1 < ends)
            prefix_log_totals[positions[active]] = log_total[active]
            positions = positions[active] + 1
            ends = ends[active]
        return log_totals

    def _sample_backward(
        self,
        longest_ids: np.ndarray,
        ends: np.ndarray,
        log_weights: np.ndarray,
        log_totals: np.ndarray,
        rng_states: np.ndarray,
    ) -> np.ndarray:
        """Return the id of the sampled piece ending at each byte, or -1 where none ends."""
        sampled_ids = np.full(len(longest_ids), -1, np.int32)
        prefix_log_totals = log_totals.copy()
        positions = ends - 1
        starts = np.append(0, ends[:-1])
        prefix_log_totals[positions] = 0
        while len(positions):
            pending = positions
            piece_ids = longest_ids[positions]
            remaining_mass = (mix64(rng_states[positions]) >> np.uint64(11)).view(
                np.int64
            ) / 2.0**53
            while len(pending):
                sampled_ids[pending] = piece_ids
                remaining_mass -= np.exp(
                    log_weights[piece_ids]
                    + prefix_log_totals[pending - self._lengths[piece_ids]]
                    - log_totals[pending]
                )
                piece_ids = self._shorter[piece_ids]
                rejected = np.flatnonzero((remaining_mass >= 0) & (piece_ids >= 0))
                pending = pending[rejected]
                piece_ids = piece_ids[rejected]
                remaining_mass = remaining_mass[rejected]
            positions = positions - self._lengths[sampled_ids[positions]]
            active = np.flatnonzero(positions >= starts)
            positions = positions[active]
            starts = starts[active]
        return sampled_ids
