"""Numpy helpers for values that lie in runs of differing length."""

from __future__ import annotations

import numpy as np

#: Odd multiplier of the polynomial hash, 2**64 over the golden ratio.
MULTIPLIER = 0x9E3779B97F4A7C15


def ragged(values: np.ndarray, starts: np.ndarray, counts: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The chosen runs of ``values`` in a row; run i has counts[i] values from starts[i] on."""
    lengths = counts[chosen]
    ends = np.cumsum(lengths)
    return values[np.repeat(starts[chosen] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


def hash_runs(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of each run of values, from one start to the next; zeros don't count."""
    if not len(starts):
        return np.empty(0, np.uint64)
    values, starts = values[starts[0]:], starts - starts[0]
    offsets = np.arange(len(values)) - np.repeat(starts, np.diff(np.append(starts, len(values))))
    powers = np.cumprod(np.full(offsets.max() + 1, MULTIPLIER, np.uint64))
    sums = np.add.reduceat(values * powers[offsets], starts)
    return sums ^ (sums >> np.uint64(29))
