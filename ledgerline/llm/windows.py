"""Hashes of all windows of a sequence, and a division of the windows that depends on their content alone."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` neighbours; ``values`` are 64-bit numbers, at least ``width`` of them."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_BASE, len(values)), out=sums[1:])
    hashes = (sums[width:] - sums[:-width]) * _powers(_INVERSE, len(values) - width + 1)
    hashes = (hashes ^ hashes >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ hashes >> np.uint64(29)


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbours."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def window_segments(values: np.ndarray, width: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grams, first windows and numbers of windows of a sequence's segments.

    A window of ``width`` values belongs to the smallest hash among its grams of
    ``size`` values; neighbouring windows with one gram in one place are a segment.
    """
    if len(values) < width:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams = window_hashes(values, size)
    low = np.uint64(0xFFFFFFFF)
    ranked = grams & ~low | np.arange(len(grams), dtype=np.uint64)  # of equal hashes the first counts
    chosen = (_window_minima(ranked, width - size + 1) & low).astype(np.int64)
    starts = np.flatnonzero(np.diff(chosen, prepend=-1))
    return grams[chosen[starts]], starts, np.diff(starts, append=len(chosen))
