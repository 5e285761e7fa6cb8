"""Winnowing (Schleimer et al., 2003): select sparse anchors so that identical windows get the same anchor."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from cohorta.llm.batches import run_starts

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


class Anchors(NamedTuple):
    """Parallel arrays of each anchor's hash, seed offset and the range of windows ``[first, stop)`` that selected it."""

    hashes: np.ndarray
    positions: np.ndarray
    first: np.ndarray
    stop: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with a bijective mixing function that makes all output bits pseudorandom."""
    mixed = values.view(np.uint64) * _GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(29)
    mixed *= _GOLDEN_RATIO_64
    return mixed ^ (mixed >> np.uint64(32))


def winnow(symbols: np.ndarray, seed_length: int, window: int) -> Anchors:
    """Select one anchor per window of 64-bit ``symbols``: the leftmost seed (k-gram) with the minimum hash.

    The selection depends only on the window's content. A sequence shorter than one window has no anchors.
    """
    if len(symbols) < window:
        return Anchors(np.empty(0, np.uint64), *np.empty((3, 0), np.int64))
    seed_hashes = mix64(
        _sliding_reduce(lambda left, right: mix64(left) + right, symbols, seed_length)
    )
    sort_keys = (seed_hashes & ~_LOW_32_BITS_MASK) | np.arange(
        len(seed_hashes), dtype=np.uint64
    )
    window_minima = _sliding_reduce(np.minimum, sort_keys, window - seed_length + 1)
    first_windows = run_starts(window_minima)
    positions = (window_minima[first_windows] & _LOW_32_BITS_MASK).astype(np.int64)
    return Anchors(
        mix64(seed_hashes[positions]),
        positions,
        first_windows,
        np.append(first_windows[1:], len(window_minima)),
    )


def _sliding_reduce(
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
    values: np.ndarray,
    width: int,
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``combine``, doubling the covered span on each pass."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values
