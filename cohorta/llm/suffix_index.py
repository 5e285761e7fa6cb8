"""Tiered suffix arrays over the text of one shard, built with the logarithmic method (Bentley and Saxe, 1980)."""

import numpy as np

from cohorta.llm.batches import run_starts


def sliding_byte_windows(data: bytes, length: int) -> np.ndarray:
    """Return a view whose element ``i`` is the ``length`` bytes starting at position ``i``."""
    return np.ndarray(len(data) - length + 1, f"S{length}", data, strides=(1,))


class TieredSuffixIndex:
    """Suffix arrays over the batches added so far. Level ``i`` is either empty or covers ``2 ** i`` batches.

    A suffix is identified by its position in ``data``. Only its first ``depth`` bytes are compared, since a common
    prefix of that length already qualifies as a match. Among matching suffixes, only the earliest is stored.
    """

    def __init__(self, data: bytes, depth: int) -> None:
        self._prefixes = sliding_byte_windows(data, depth)
        self.levels: dict[int, np.ndarray] = {}

    def add(self, suffixes: np.ndarray) -> np.ndarray:
        """Index a batch and return each suffix's earliest match, which may be the suffix itself.

        The batch's positions must come after those of all previous batches.
        """
        order, prefixes = self._sort(suffixes)
        starts = run_starts(prefixes)
        suffix_array = np.minimum.reduceat(suffixes[order], starts)
        prefixes = prefixes[starts]
        earliest = suffix_array.copy()
        for level in self.levels.values():
            level_idx, batch_idx = _merge_scan(self._prefixes[level], prefixes)
            earliest[batch_idx] = level[level_idx]
        self._carry(suffix_array[earliest == suffix_array])

        matches = np.empty_like(suffixes)
        matches[order] = np.repeat(earliest, np.diff(starts, append=len(suffixes)))
        return matches

    def _sort(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sort order and sorted prefixes. An integer presort on the first 8 bytes does most of the work."""
        prefixes = self._prefixes[suffixes]
        presort_order = np.argsort(prefixes.astype("S8").view(">u8").astype(np.uint64))
        order = presort_order[np.argsort(prefixes.take(presort_order), kind="stable")]
        return order, prefixes.take(order)

    def _carry(self, suffix_array: np.ndarray) -> None:
        """Insert a suffix array, merging it with occupied levels like carry propagation in a binary counter."""
        level = 0
        while level in self.levels:
            combined = np.concatenate([self.levels.pop(level), suffix_array])
            suffix_array = combined[np.argsort(self._prefixes[combined], kind="stable")]
            level += 1
        self.levels[level] = suffix_array


def _merge_scan(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the values common to two sorted, unique arrays. A stable sort merges them in one pass."""
    combined = np.concatenate([left, right])
    order = np.argsort(combined, kind="stable")
    candidates = np.flatnonzero((order[:-1] < len(left)) & (order[1:] >= len(left)))
    matches = candidates[
        combined.take(order[candidates]) == combined.take(order[candidates + 1])
    ]
    return order[matches], order[matches + 1] - len(left)
