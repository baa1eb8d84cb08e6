"""Tokenize batches of texts into lowercase words and hash them without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from riskloom.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64,
    flatten_bytes,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)

_SPACE = ord(" ")
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps separators to spaces."""
    separators = set(separators)
    return bytes(_SPACE if byte in separators else byte for byte in range(256)).lower()


SPLIT_ON_WHITESPACE = _build_translation_table(b" \t\n\v\f\r")
SPLIT_ON_PUNCTUATION = _build_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)


@dataclass(frozen=True)
class TokenizedTexts:
    """Flattened words for a batch of texts. Text i spans word indices `offsets[i]` to `offsets[i + 1]` (exclusive)."""

    folded: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
        data, text_offsets = flatten_bytes(texts)
        normalized = (
            np.insert(data, text_offsets, _SPACE).tobytes().translate(translation_table)
        )
        is_word_byte = np.frombuffer(normalized, np.uint8) != _SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        offsets = np.searchsorted(starts, text_offsets + np.arange(len(text_offsets)))
        return cls(
            normalized,
            starts,
            ends,
            offsets,
            _hash_words(normalized, starts, ends - starts),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def between(self, start: int, end: int) -> list[bytes]:
        return (
            self.folded[self.starts[start] : self.ends[end - 1]].split()
            if start < end
            else []
        )

    def grams(self, size: int) -> np.ndarray:
        """Hash the n-gram of `size` words starting at each word. Callers must skip those that cross a text boundary."""
        hashes = self.hashes.copy()
        for step in range(1, size):
            hashes *= GOLDEN_RATIO_64
            hashes[:-step] += self.hashes[step:]
        return mix64(hashes)

    def whole(self, text_indices: np.ndarray) -> np.ndarray:
        """Hash the full word sequence of each selected text. Intended for short texts."""
        first_word = self.offsets[text_indices]
        counts = self.counts[text_indices]
        hashes = np.zeros(len(text_indices), np.uint64)
        for step in range(counts.max(initial=0)):
            has_word = counts > step
            hashes[has_word] = (
                hashes[has_word] * GOLDEN_RATIO_64
                + self.hashes[first_word[has_word] + step]
            )
        return mix64(hashes)


def _hash_words(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each word in 8-byte chunks. Most words fit in the first chunk."""
    chunks = sliding_uint64(data)
    hashes = mix64(
        chunks[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long_words = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_words] - 1) // 8
    word_index = np.repeat(long_words, tail_counts)
    byte_offset = 8 * concat_ranges(1, tail_counts)
    tail_chunks = (
        chunks[starts[word_index] + byte_offset]
        & _PREFIX_BYTE_MASKS[np.minimum(lengths[word_index] - byte_offset, 8)]
    )
    hashes[long_words] += np.add.reduceat(
        mix64(mix64(tail_chunks) + byte_offset.view(np.uint64)),
        sizes_to_offsets(tail_counts)[:-1],
    )
    return mix64(hashes)
