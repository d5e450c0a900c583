"""Suffix array over one shard of word ids, with vectorized search for batches of test suffixes.

Id 0 is a *separator*: it matches nothing, not even itself, and terminates every array of ids.
"""

import numpy as np

_CELLS_PER_STEP = 2**20


class SuffixArray:
    """Suffix array over ``ids``. ``order`` holds all word positions, sorted by suffix up to the next separator."""

    def __init__(self, ids: np.ndarray, vocabulary_size: int) -> None:
        self.ids = ids
        keys, self.key_words = encode_prefixes(ids, vocabulary_size)
        positions = np.flatnonzero(ids)
        self.order = positions[keys[positions].argsort()]
        self.keys = keys[self.order]
        self._sort_ties(self.key_words)

    def _sort_ties(self, depth: int) -> None:
        """Break ties by prefix doubling: sort suffixes sharing their first ``depth`` words by the rank of the rest."""
        separators = np.flatnonzero(self.ids == 0)
        rank = np.full(len(self.ids), -1)
        indices = np.arange(len(self.order))
        keys = self.keys
        while len(indices):
            positions = self.order[indices]
            is_first = np.diff(keys, prepend=-1) != 0
            rank[positions] = np.maximum.accumulate(np.where(is_first, indices, 0))
            is_tied = ~(is_first & np.roll(is_first, -1)) & (
                self.ids.take(positions + depth - 1, mode="clip") > 0
            )
            indices = indices[is_tied]
            positions = positions[is_tied]
            has_full_prefix = (
                separators[separators.searchsorted(positions)] >= positions + depth
            )
            indices = indices[has_full_prefix]
            positions = positions[has_full_prefix]
            keys = rank[positions] * (len(rank) + 1) + rank[positions + depth] + 1
            sort_order = keys.argsort()
            self.order[indices], keys, depth = (
                positions[sort_order],
                keys[sort_order],
                2 * depth,
            )

    def longest(
        self,
        query: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        keys: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and position of each ``query`` span's longest match, found next to its insertion point."""
        low = self.keys.searchsorted(keys)
        high = self.keys.searchsorted(keys, "right")
        indices = self.bisect(query, starts, lengths, low, high, "left")
        neighbours = np.pad(self.order, 1, constant_values=len(self.ids) - 1)[
            np.stack([indices, indices + 1])
        ]
        left_lcp, right_lcp = (
            self.common_prefix(positions, query, starts, lengths)
            for positions in neighbours
        )
        return np.maximum(left_lcp, right_lcp), np.where(
            left_lcp > right_lcp, *neighbours
        )

    def bisect(
        self,
        query: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        side: str,
    ) -> np.ndarray:
        """Binary search from ``low`` to ``high`` for the left or right bound of the suffixes starting with each span."""
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            suffix_starts = self.order[middle]
            query_starts = starts[active]
            lcp = self.common_prefix(
                suffix_starts, query, query_starts, lengths[active]
            )
            is_lower = self.ids[suffix_starts + lcp] < query[query_starts + lcp]
            search_right = np.where(lcp == lengths[active], side == "right", is_lower)
            low[active[search_right]], high[active[~search_right]] = (
                middle[search_right] + 1,
                middle[~search_right],
            )
        return low

    def common_prefix(
        self,
        positions: np.ndarray,
        query: np.ndarray,
        starts: np.ndarray,
        limits: np.ndarray,
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) lengths of ``ids`` at ``positions`` and ``query`` at ``starts``.

        Lengths are capped at ``limits``, and ``query`` must have no separator within that range.
        """
        lcp = np.zeros(len(positions), np.int64)
        active = np.arange(len(positions))
        width = 1
        while len(active):
            width = max(1, min(4 * width, _CELLS_PER_STEP // len(active)))
            offsets = lcp[active, None] + np.arange(width)
            suffix_ids = self.ids.take(positions[active, None] + offsets, mode="clip")
            matches = (
                suffix_ids == query.take(starts[active, None] + offsets, mode="clip")
            ) & (offsets < limits[active, None])
            all_match = matches.all(axis=1)
            lcp[active] += np.where(all_match, width, matches.argmin(axis=1))
            active = active[all_match]
        return lcp


def encode_prefixes(ids: np.ndarray, vocabulary_size: int) -> tuple[np.ndarray, int]:
    """Bit-pack each suffix's leading words, up to a separator, into an integer. Return the keys and words per key."""
    bits = max(1, vocabulary_size.bit_length())
    depth, is_word = 62 // bits, ids > 0
    high_bits = ids.astype(np.int64) << (bits * (depth - 1))
    keys = high_bits.copy()
    for _ in range(depth - 1):
        keys[:-1] = (high_bits[:-1] | (keys[1:] >> bits)) * is_word[:-1]
    return keys, depth
