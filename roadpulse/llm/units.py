"""Represent a batch of texts as a flat sequence of units (bytes or words) for duplicate detection.

``codes`` holds an integer ID for each unit; within a batch, IDs match only for identical units.
``offsets`` holds the start index of each text in ``codes``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from roadpulse.llm.arrays import (
    binary_from_buffers,
    binary_to_buffers,
    lengths_to_offsets,
)


class ByteUnit:
    def __init__(self, texts: pa.Array):
        self.codes, self.offsets = binary_to_buffers(texts)

    def hashes(self) -> np.ndarray:
        """Return a hash for each unit that is stable across batches."""
        return self.codes

    def locate(
        self, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Convert unit ranges to byte offsets within their source texts and byte lengths."""
        return np.stack([starts - self.offsets[rows], ends - starts])


class WordUnit:
    """Words delimited by ASCII whitespace. The whitespace itself is ignored."""

    def __init__(self, texts: pa.Array):
        data, self._borders = binary_to_buffers(texts)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self._borders] = False
        self._starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self._stops = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        words = binary_from_buffers(
            data[in_word], lengths_to_offsets(self._stops - self._starts)
        ).dictionary_encode()
        self._distinct = words.dictionary
        self.codes = words.indices.to_numpy()
        self.offsets = np.searchsorted(self._starts, self._borders)

    def hashes(self) -> np.ndarray:
        distinct_words = self._distinct.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)[
            self.codes
        ]

    def locate(
        self, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        byte_starts = self._starts[starts]
        return np.stack(
            [byte_starts - self._borders[rows], self._stops[ends - 1] - byte_starts]
        )


Unit = type[ByteUnit] | type[WordUnit]
