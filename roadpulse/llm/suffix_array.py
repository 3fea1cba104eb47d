"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

For any two positions, some shift smaller than ``PERIOD`` moves both into the cover. Once the
suffixes in the cover are ranked, two suffixes that share their first ``PERIOD`` bytes can be
ordered with one rank comparison, however long their common prefix is. Each suffix array bucket can
then be sorted independently, with only the text, the sample ranks and one bucket in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from roadpulse.llm.arrays import bounded_slices

PERIOD = 64
# A minimum difference cover modulo 64: every remainder is the difference of two members.
DIFFERENCE_COVER = np.array([1, 2, 3, 6, 15, 17, 35, 43, 60])
BUCKET_SUFFIXES = 1 << 15

_WORD_BYTES = 8
_REMAINDER_MASK = PERIOD - 1
_REMAINDERS = np.arange(PERIOD)
_SHIFT_IN_COVER = np.isin(
    (_REMAINDERS[:, None] + _REMAINDERS) % PERIOD, DIFFERENCE_COVER
)
_SHIFT = (_SHIFT_IN_COVER[:, None] & _SHIFT_IN_COVER).argmax(axis=2)
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, _REMAINDERS)


class _PartialOrder:
    """Suffix ``positions``, sorted except within tied runs. ``heads`` marks each run's start."""

    def __init__(self, positions: np.ndarray):
        self.positions = positions.copy()
        self.heads = np.zeros(len(positions) + 1, bool)
        self.heads[[0, -1]] = True
        self.tied = np.arange(len(positions) if len(positions) > 1 else 0)

    def refine(self, keys: np.ndarray) -> None:
        """Sort each tied run by ``keys``, which has one value per index in ``tied``."""
        is_run_start = self.heads[self.tied]
        splits = np.flatnonzero((keys[1:] != keys[:-1]) & ~is_run_start[1:])
        if not len(splits):
            return
        run_ids = np.cumsum(is_run_start)
        needs_sort = np.zeros(run_ids[-1] + 1, bool)
        needs_sort[run_ids[splits]] = True
        unsorted = np.flatnonzero(needs_sort[run_ids])
        sort_order = unsorted[np.argsort(keys[unsorted])]
        if run_ids[-1] > 1:
            sort_order = sort_order[
                np.sort(run_ids[sort_order] << 32 | np.arange(len(unsorted)))
                & 0xFFFFFFFF
            ]
        target_indices = self.tied[unsorted]
        keys = keys[sort_order]
        self.positions[target_indices] = self.positions[self.tied[sort_order]]
        self.heads[target_indices[1:][keys[1:] != keys[:-1]]] = True
        self.tied = self.tied[~(self.heads[self.tied] & self.heads[self.tied + 1])]


class SuffixSorter:
    """Sorts any subset of the suffixes of a byte string."""

    def __init__(self, text: np.ndarray):
        self._size = len(text)
        self._padded = np.concatenate([text, np.zeros(PERIOD + _WORD_BYTES, np.uint8)])
        self._words = np.ndarray(self._size + PERIOD, "V8", self._padded, strides=1)
        self._random = np.random.default_rng(0)
        self._ranks = self._rank_sample()

    def buckets(
        self, starts: np.ndarray, size: int = BUCKET_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``starts`` in order, bucketed by two-byte prefix."""
        prefixes = (
            self._padded[starts].astype(np.uint16) << 8 | self._padded[starts + 1]
        )
        for bucket in bounded_slices(np.bincount(prefixes), size):
            order = self._sort_by_period(
                starts[(prefixes >= bucket.start) & (prefixes < bucket.stop)]
            )
            while len(order.tied):
                order.refine(self._against_pivots(order))
            yield order.positions

    def _sort_by_period(self, positions: np.ndarray) -> _PartialOrder:
        order = _PartialOrder(positions)
        for depth in range(0, PERIOD, _WORD_BYTES):
            words = self._words[order.positions[order.tied] + depth]
            order.refine(words.view(">u8").astype(np.uint64))
        return order

    def _rank_sample(self) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling, which only reads positions in the cover."""
        sample = (
            np.arange(0, self._size + 2 * PERIOD, PERIOD)[:, None] + DIFFERENCE_COVER
        ).ravel()
        # Ranks decrease past the end of the text so the shorter of two tied suffixes sorts first.
        ranks = self._size - 1 - sample
        order = self._sort_by_period(sample[sample < self._size])
        depth = PERIOD
        while True:
            ranks[_sample_index(order.positions)] = np.cumsum(order.heads[:-1])
            if not len(order.tied):
                return ranks
            next_positions = order.positions[order.tied] + depth
            next_ranks = ranks.take(_sample_index(next_positions), mode="clip")
            order.refine(
                np.where(
                    next_positions < self._size,
                    next_ranks,
                    self._size - 1 - next_positions,
                )
            )
            depth *= 2

    def _against_pivots(self, order: _PartialOrder) -> np.ndarray:
        """Compare each tied suffix with its run's pivot, as one quicksort step across all runs."""
        positions = order.positions[order.tied]
        run_starts = np.flatnonzero(order.heads[order.tied])
        run_lengths = np.diff(run_starts, append=len(positions))
        pivots = np.repeat(
            positions[run_starts + self._random.integers(run_lengths)], run_lengths
        )
        shift = _SHIFT.take(
            (positions & _REMAINDER_MASK) * PERIOD + (pivots & _REMAINDER_MASK)
        )
        ranks = self._ranks
        return np.sign(
            ranks[_sample_index(positions + shift)]
            - ranks[_sample_index(pivots + shift)]
        )


def _sample_index(positions: np.ndarray) -> np.ndarray:
    periods = positions // PERIOD
    return periods * len(DIFFERENCE_COVER) + _COVER_INDEX[positions - periods * PERIOD]
