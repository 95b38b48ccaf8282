"""Build a suffix array over one shard of text and run vectorized binary searches for the suffixes of other texts.

Texts are arrays of symbols numbered from 1. The sentinel 0 matches nothing, not even another 0, so it is used to
separate texts and terminate the last one.
"""

from typing import NamedTuple

import numpy as np


class SuffixMatches(NamedTuple):
    """The match length of each query suffix, and the rank range ``[low, high)`` of its occurrences."""

    length: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """A suffix array: ``order`` holds the suffix start offsets in sorted order, and ``rank`` is its inverse.

    Built by prefix doubling, where each round re-sorts only the suffixes that are still tied. See Larsson
    and Sadakane, "Faster suffix sorting" (2007).
    """

    def __init__(self, symbols: np.ndarray):
        size = len(symbols)
        self.order = np.sort(symbols.astype(np.int64) << 32 | np.arange(size)).astype(
            np.int32
        )
        self.initials = symbols[self.order]
        self.rank = np.empty(size, np.int32)
        is_group_start = (np.diff(self.initials, prepend=0) != 0) | (self.initials == 0)
        tied_ranks = np.arange(size, dtype=np.int32)
        prefix_len = 1
        while len(tied_ranks):
            self.rank[self.order[tied_ranks]] = np.maximum.accumulate(
                tied_ranks * is_group_start
            )
            tied_ranks = tied_ranks[
                ~(is_group_start & np.append(is_group_start[1:], True))
            ]
            suffixes = self.order[tied_ranks]
            keys = (
                self.rank[suffixes].astype(np.int64) << 32
                | self.rank[suffixes + prefix_len]
            )
            sort_order = np.argsort(keys)
            self.order[tied_ranks] = suffixes[sort_order]
            is_group_start = np.diff(keys[sort_order], prepend=-1) != 0
            prefix_len = 2 * prefix_len

    def narrow(
        self,
        low: np.ndarray,
        high: np.ndarray,
        prefix_len: np.ndarray,
        next_ranges: np.ndarray,
    ) -> np.ndarray:
        """Narrow rank ranges with a common ``prefix_len`` to suffixes whose remainder ranks within ``next_ranges``."""
        new_low = self._bisect(low, high, prefix_len, next_ranges[0])
        return np.stack(
            [new_low, self._bisect(new_low, high, prefix_len, next_ranges[1])]
        )

    def _bisect(
        self,
        low: np.ndarray,
        high: np.ndarray,
        prefix_len: np.ndarray,
        target: np.ndarray,
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            mid = low[active] + (high[active] - low[active]) // 2
            is_before = self.rank[self.order[mid] + prefix_len[active]] < target[active]
            low[active[is_before]], high[active[~is_before]] = (
                mid[is_before] + 1,
                mid[~is_before],
            )
            active = active[low[active] < high[active]]
        return low


class SuffixSearch:
    """Find occurrences of the suffixes of ``pattern`` in an indexed text.

    The rank range of every substring of length 1, 2, 4, ... is precomputed by binary search within the range of
    its first half. Matches are assembled from these substrings, so the cost is logarithmic in the match length.
    """

    def __init__(self, index: SuffixArray, pattern: np.ndarray):
        self.index = index
        ranges = np.stack(
            [index.initials.searchsorted(pattern, side) for side in ("left", "right")]
        ) * (pattern > 0)
        self.runs, ranges = [], ranges.astype(np.int32)
        while (has_match := ranges[0] < ranges[1]).any():
            half_len = 2 ** len(self.runs)
            self.runs.append(ranges)
            starts = np.flatnonzero(has_match[:-half_len] & has_match[half_len:])
            doubled = np.zeros_like(ranges)
            doubled[:, starts] = index.narrow(
                *ranges[:, starts],
                np.full(len(starts), half_len),
                ranges[:, starts + half_len],
            )
            ranges = doubled

    def longest(
        self, starts: np.ndarray, max_length: np.ndarray | float = np.inf
    ) -> SuffixMatches:
        """Return the longest matching prefix, up to ``max_length`` symbols, of each suffix at ``starts``."""
        length, low, high = np.zeros((3, len(starts)), np.int32)
        high += len(self.index.order)
        for level, ranges in reversed(list(enumerate(self.runs))):
            next_ranges = ranges[:, starts + length]
            candidates = np.flatnonzero(
                (next_ranges[0] < next_ranges[1]) & (length + 2**level <= max_length)
            )
            narrowed = self.index.narrow(
                low[candidates],
                high[candidates],
                length[candidates],
                next_ranges[:, candidates],
            )
            has_match = narrowed[0] < narrowed[1]
            low[candidates[has_match]], high[candidates[has_match]] = narrowed[
                :, has_match
            ]
            length[candidates[has_match]] += 2**level
        return SuffixMatches(length, low, high)
