"""Extract words and word shingles from batches of text as flat NumPy arrays.

Operations are vectorized over whole batches to avoid creating a Python object per word. Words and
shingles are identified by 64-bit hashes.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

# SplitMix64 constants: the increment and the two finalizer multipliers.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def byte_class(characters: str) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, for the given ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode("ascii")))


_WORD_BYTE_MASK = ~byte_class(string.whitespace)
_TERM_BYTE_MASK = byte_class(string.ascii_letters + string.digits) | (
    np.arange(256) >= 0x80
)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and their byte offsets."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length numeric rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by a boolean mask, preserving all rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def take(self, row_indices: np.ndarray) -> RaggedArray:
        """Select rows by index. Indices may repeat."""
        starts = self.bounds[row_indices]
        sizes = self.bounds[row_indices + 1] - starts
        return RaggedArray(
            self.values[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        )

    def distinct(self) -> RaggedArray:
        """Return the distinct values of each row in ascending order."""
        values = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            values[start:end].sort()
        is_first_occurrence = np.ones(len(values) + 1, bool)
        is_first_occurrence[1:-1] = values[1:] != values[:-1]
        is_first_occurrence[self.bounds] = True
        return RaggedArray(values, self.bounds).where(is_first_occurrence[:-1])

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow list array, reinterpreting the values as signed 64-bit integers."""
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), self.values.view(np.int64)
        )

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array containing the raw bytes of each row."""
        offsets = pa.py_buffer(self.bounds * self.values.itemsize)
        buffers = [None, offsets, pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.sizes), buffers)


@dataclass(frozen=True)
class WordSpans:
    """Word byte ranges for a batch of texts. Text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> WordSpans:
        """Split texts into words on ASCII whitespace."""
        data, text_offsets = utf8_bytes(texts)
        return cls._runs(data, text_offsets, _WORD_BYTE_MASK[data])

    @classmethod
    def without_punctuation(cls, texts: pa.Array) -> WordSpans:
        """Extract alphanumeric runs; ASCII, Latin-1, typographic and CJK punctuation split them."""
        data, text_offsets = utf8_bytes(texts)
        is_word_byte = _TERM_BYTE_MASK[data]
        # In UTF-8, U+0080-00BF start with C2, U+2000-203F with E2 80 and U+3000-303F with E3 80.
        latin_starts = np.flatnonzero(data == 0xC2)
        wide_starts = np.flatnonzero(data | 1 == 0xE3)
        wide_starts = wide_starts[data[wide_starts + 1] == 0x80]
        is_word_byte[
            np.concatenate(
                [
                    latin_starts,
                    latin_starts + 1,
                    wide_starts,
                    wide_starts + 1,
                    wide_starts + 2,
                ]
            )
        ] = False
        return cls._runs(data, text_offsets, is_word_byte)

    @classmethod
    def _runs(
        cls, data: np.ndarray, text_offsets: np.ndarray, is_word_byte: np.ndarray
    ) -> WordSpans:
        padded = np.concatenate([[False], is_word_byte, [False]])
        prev_in_word = padded[:-1]
        next_in_word = padded[1:]
        is_boundary = ~(prev_in_word & next_in_word)
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(next_in_word & is_boundary)
        ends = np.flatnonzero(prev_in_word & is_boundary)
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    def hashes(self) -> RaggedArray:
        """Return the word hashes for each text, hashing each word in 8-byte blocks."""
        block_counts = (self.ends - self.starts + 7) >> 3
        block_offsets = sizes_to_offsets(block_counts)
        byte_offsets = np.repeat(
            self.starts - 8 * block_offsets[:-1], block_counts
        ) + 8 * np.arange(block_offsets[-1])
        remaining_bytes = (np.repeat(self.ends, block_counts) - byte_offsets).view(
            np.uint64
        )
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        raw_blocks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))[
            byte_offsets
        ]
        trimmed_blocks = raw_blocks << (64 - 8 * np.minimum(remaining_bytes, 8))
        prefix_sums = np.zeros(block_offsets[-1] + 1, np.uint64)
        np.cumsum(
            mix64(trimmed_blocks + remaining_bytes * _GOLDEN_GAMMA), out=prefix_sums[1:]
        )
        return RaggedArray(np.diff(prefix_sums[block_offsets]), self.bounds)

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices as strings."""
        sizes = self.ends[indices] - self.starts[indices]
        word_bytes = RaggedArray(
            self.data[concat_ranges(self.starts[indices], sizes)],
            sizes_to_offsets(sizes),
        )
        return word_bytes.to_binary().view(pa.large_string())

    def vocabulary(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-word vocabulary codes, distinct hashes, and one occurrence index per hash."""
        codes, hashes = pd.factorize(self.hashes().values)
        word_indices = np.empty(len(hashes), np.int64)
        word_indices[codes] = np.arange(len(codes))
        return codes, hashes, word_indices


def hash_word_windows(
    word_hashes: RaggedArray, width: int
) -> tuple[RaggedArray, np.ndarray]:
    """Return hashes of up to ``width`` words starting at each word, and a mask of full windows."""
    remaining_words = np.repeat(word_hashes.bounds[1:], word_hashes.sizes) - np.arange(
        len(word_hashes.values)
    )
    hashes = word_hashes.values.copy()
    for offset in range(1, width):
        hashes *= _GOLDEN_GAMMA
        hashes[:-offset] += word_hashes.values[offset:] * (
            remaining_words[:-offset] > offset
        )
    return RaggedArray(mix64(hashes), word_hashes.bounds), remaining_words >= width


def hash_shingles(
    word_hashes: RaggedArray, width: int, short_as_one: bool = False
) -> RaggedArray:
    """Return the ``width``-word shingle hashes of each text, in order and including duplicates.

    Texts with fewer than ``width`` words produce no shingles, unless ``short_as_one`` is set, in
    which case all their words form a single shingle.
    """
    hashes, mask = hash_word_windows(word_hashes, width)
    if short_as_one:
        mask[word_hashes.bounds[:-1][word_hashes.sizes > 0]] = True
    return hashes.where(mask)
