"""Blockwise suffix array construction for a text shard, using a difference cover.

Based on Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007). Suffixes that start at a
cover position are ranked first. For any two positions, some offset smaller than the period moves both into the
cover, so suffixes with the same period-length prefix are ordered by a single rank comparison, regardless of the
length of their common prefix. Sort keys are materialised for only one bucket at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from dnsferry.llm.arrays import (
    mark_run_starts,
    mark_duplicate_runs,
    mix64,
    find_runs,
    sliding_byte_windows,
)

COVER_PERIOD = 64
# A minimum-size set of residues whose differences give every residue modulo COVER_PERIOD.
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)


class SuffixSorter:
    def __init__(self, data: np.ndarray, bucket_size: int = 1 << 13):
        self._data, self._bucket_size = data, bucket_size
        self._heads = sliding_byte_windows(data, f"S{COVER_PERIOD}")
        self._initials = sliding_byte_windows(data, ">u2")
        in_cover = np.isin(np.arange(COVER_PERIOD), DIFFERENCE_COVER)
        self._slot_of_residue = np.cumsum(in_cover) - 1
        shifted_in_cover = in_cover[
            (np.arange(COVER_PERIOD)[:, None] + np.arange(COVER_PERIOD)) % COVER_PERIOD
        ]
        self._steps_to_cover = (shifted_in_cover[:, None] & shifted_in_cover).argmax(
            axis=2
        )
        self._ranks = self._ranked_sample()

    def sorted_buckets(self, positions: np.ndarray) -> Iterator[np.ndarray]:
        """Yield `positions` in suffix order, one bucket at a time."""
        for bucket, is_run_start in self._by_heads(positions):
            self._resolve_ties(bucket, is_run_start)
            yield bucket

    def repeats(self, positions: np.ndarray, length: int) -> np.ndarray:
        """Return a per-byte mask of the `positions` whose `length`-byte substring also starts at another of them."""
        stride = min(length, COVER_PERIOD)
        windows = sliding_byte_windows(self._data, f"S{stride}")
        is_duplicate = np.zeros(len(self._data), bool)
        last_position = positions[:0]
        for bucket in self.sorted_buckets(positions):
            neighbours = np.concatenate([last_position, bucket])
            last_position = bucket[-1:]
            left, right = neighbours[:-1], neighbours[1:]
            for offset in (length - stride, *range(0, length - stride, stride)):
                is_match = windows[left + offset] == windows[right + offset]
                left, right = left[is_match], right[is_match]
            is_duplicate[left] = is_duplicate[right] = True
        return is_duplicate

    def _by_heads(
        self, positions: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield buckets of positions sorted by period-length prefix, each with a mask of where the prefix changes."""
        if len(positions) == 0:
            return
        bucket_keys = self._initials[positions].astype(np.uint16)
        order = np.argsort(bucket_keys, kind="stable")
        run_starts = np.flatnonzero(mark_run_starts(bucket_keys[order]))
        for bucket in np.split(
            positions[order],
            run_starts[mark_run_starts(run_starts // self._bucket_size)][1:],
        ):
            prefixes = self._heads[bucket]
            order = np.argsort(prefixes, kind="stable")
            yield bucket[order], mark_run_starts(prefixes.take(order))

    def _slots(self, positions: np.ndarray) -> np.ndarray:
        """Map cover positions to their indices in the sample."""
        return (
            positions // COVER_PERIOD * len(DIFFERENCE_COVER)
            + self._slot_of_residue[positions % COVER_PERIOD]
        )

    def _ranked_sample(self) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling. Ranks past the end are negative, so shorter ones sort first."""
        sample = (
            np.arange(0, len(self._data) + COVER_PERIOD, COVER_PERIOD)[:, None]
            + DIFFERENCE_COVER
        ).ravel()
        ranks = len(self._data) - 1 - sample
        sample = sample[sample < len(self._data)]
        if len(sample) == 0:
            return ranks
        sorted_sample, is_run_start = map(np.concatenate, zip(*self._by_heads(sample)))
        slots = self._slots(sorted_sample)
        indices = np.arange(len(sample))
        offset = len(DIFFERENCE_COVER)
        while len(slots):
            ranks[slots] = np.maximum.accumulate(np.where(is_run_start, indices, 0))
            is_tied = mark_duplicate_runs(is_run_start)
            slots, indices = slots[is_tied], indices[is_tied]
            keys = (
                ranks[slots] * (len(ranks) + 2 * COVER_PERIOD) + ranks[slots + offset]
            )
            order = np.argsort(keys)
            slots = slots[order]
            is_run_start = mark_run_starts(keys[order])
            offset = 2 * offset
        return ranks

    def _resolve_ties(self, bucket: np.ndarray, is_run_start: np.ndarray) -> None:
        """Sort all runs of equal prefixes in place, using a vectorised quicksort on the sample ranks."""
        indices = np.arange(len(bucket))
        while (is_tied := mark_duplicate_runs(is_run_start)).any():
            indices, (run_starts, run_lengths) = indices[is_tied], find_runs(
                is_run_start[is_tied]
            )
            suffixes = bucket[indices]
            pivot_indices = (
                run_starts
                + (mix64(suffixes[run_starts] + run_lengths) >> 1).view(np.int64)
                % run_lengths
            )
            pivots = np.repeat(suffixes[pivot_indices], run_lengths)
            steps = self._steps_to_cover[suffixes % COVER_PERIOD, pivots % COVER_PERIOD]
            comparison = np.sign(
                self._ranks[self._slots(suffixes + steps)]
                - self._ranks[self._slots(pivots + steps)]
            )
            keys = 3 * np.repeat(run_starts, run_lengths) + comparison
            order = np.argsort(keys, kind="stable")
            bucket[indices], is_run_start = suffixes[order], mark_run_starts(
                keys[order]
            )
