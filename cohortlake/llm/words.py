"""Vectorized word splitting and hashing for batches of texts.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. These are also the separators of ``bytes.split``.
"""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import xxhash

from cohortlake.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

_BYTE_MASKS = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


class Words:
    """The flattened words of a batch of texts; text ``i`` spans words ``bounds[i]:bounds[i + 1]``.

    Word ``w`` is ``data[begin[w]:end[w]]``, and text ``i`` starts at ``data[text_begin[i]]``.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.data = b" ".join([b"", *texts, b" " * 8])
        byte_values = np.frombuffer(self.data, np.uint8)
        is_space = (byte_values == 32) | (byte_values - np.uint8(9) <= 4)
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
        self.begin = boundaries[::2] + 1
        self.end = boundaries[1::2] + 1
        self.text_begin = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self.bounds = np.searchsorted(self.begin, self.text_begin)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.begin)

    def passage(self, start: int, length: int) -> bytes:
        """Return the bytes spanning up to ``length`` words from word index ``start``."""
        return self.data[
            self.begin[start] : self.end[min(start + length, len(self)) - 1]
        ]

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.end - self.begin
        first_block = uint64_view[self.begin] & _BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(first_block ^ (lengths.view(np.uint64) * GOLDEN_RATIO_64))
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            block = (
                uint64_view[self.begin[pending] + offset]
                & _BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[remaining > 8]
        for word_idx in pending:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(self.passage(word_idx, 1))
        return hashes

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every window of ``size`` words within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))


def rolling_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a hash of each window of ``size`` consecutive hashes, indexed by start position."""
    num_windows = max(len(hashes) - size + 1, 0)
    window_hashes = hashes[:num_windows].copy()
    for offset in range(1, size):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes += hashes[offset : offset + num_windows]
    return mix64(window_hashes)
