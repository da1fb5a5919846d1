"""Vectorized tokenization and sliding-window hashing for batches of texts, using NumPy."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit hash of every ``length`` consecutive hashes by doubling the window width."""
    width = 1
    while width < length:
        step = min(width, length - width)
        width += step
        hashes = _mix_bits(hashes[:-step] * _GOLDEN + hashes[step:] + width)
    return hashes


def equals_previous(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of rows that equal the previous row, given sorted key columns."""
    mask = np.zeros(len(keys[0]), bool)
    mask[1:] = np.logical_and.reduce([key[1:] == key[:-1] for key in keys])
    return mask


def is_duplicate(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of all rows whose key occurs more than once, given sorted key columns."""
    is_repeat = equals_previous(*keys)
    return is_repeat | np.roll(is_repeat, -1)


class TokenizedTexts:
    """A batch of UTF-8 texts tokenized on ASCII whitespace, with words indexed across the batch.

    Word ``w`` is ``data[starts[w]:ends[w]]``. Text ``t`` starts at byte ``offsets[t]`` and contains
    ``counts[t]`` words, starting at word index ``bounds[t]``.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.data = np.frombuffer(b" ".join([b"", *texts, b" " * 8]), np.uint8)
        self.blank = (self.data == 0x20) | ((self.data >= 0x09) & (self.data <= 0x0D))
        edges = np.flatnonzero(self.blank[1:] != self.blank[:-1]) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        self.offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Hash each word to 64 bits in 8-byte chunks. Different seeds give independent hashes."""
        n_chunks = (self.ends - self.starts + 7) >> 3
        first_chunks = np.cumsum(n_chunks) - n_chunks
        byte_offsets = np.repeat(
            self.starts - 8 * first_chunks, n_chunks
        ) + 8 * np.arange(n_chunks.sum())
        bytes_left = (np.repeat(self.ends, n_chunks) - byte_offsets).astype(np.uint64)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        chunks = uint64_view[byte_offsets] << (64 - 8 * np.minimum(bytes_left, 8))
        return np.add.reduceat(
            _mix_bits(chunks ^ _mix_bits(bytes_left + (seed << 32))), first_chunks
        )

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every ``length``-word window that fits within one text."""
        last_start = np.repeat(self.bounds[1:] - length, self.counts)
        return np.flatnonzero(np.arange(len(self.starts)) <= last_start)

    def covered_by(self, window_starts: np.ndarray, length: int) -> np.ndarray:
        """Return a mask of the words covered by any of the given windows."""
        ends = np.zeros(len(self.starts), np.int64)
        ends[window_starts] = window_starts + length
        return np.arange(len(ends)) < np.maximum.accumulate(ends)

    def count_words(self, mask: np.ndarray) -> np.ndarray:
        """Count the selected words in each text, given a mask over all words."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def count_bytes(self, mask: np.ndarray) -> np.ndarray:
        """Count the selected bytes in each text, given a mask over ``data``."""
        return np.add.reduceat(mask, self.offsets, dtype=np.int32)[:-1].astype(np.int64)
