"""Votes of 64-bit hashes on the bits of a fingerprint."""

from __future__ import annotations

import numpy as np

_LANES = np.uint64(0x0001000100010001)
_LANE_MAX = (1 << 16) - 1


def bit_votes(hashes: np.ndarray, ends: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    """Per row and bit, the summed weight of the row's hashes that have the bit set.

    Row i owns hashes[ends[i]:ends[i + 1]]. Weights are small positive integers (1 if not given). Four
    bits are counted at once in 16-bit lanes, so long rows are cut before a lane can overflow.
    """
    step = _LANE_MAX // int(weights.max() if weights is not None and len(weights) else 1)
    sizes = np.diff(ends)
    cuts = -(-sizes // step)
    row = np.repeat(np.arange(len(sizes)), cuts)
    begins = ends[:-1][row] + step * (np.arange(len(row)) - np.repeat(np.cumsum(cuts) - cuts, cuts))
    votes = np.zeros((len(sizes), 64), np.int64)
    if len(row):
        for low in range(16):
            lanes = hashes >> np.uint64(low) & _LANES
            sums = np.add.reduceat(lanes if weights is None else lanes * weights.astype(np.uint64), begins)
            for lane in range(4):
                counts = (sums >> np.uint64(16 * lane)).astype(np.int64) & _LANE_MAX
                votes[:, low + 16 * lane] = np.bincount(row, counts, len(sizes))
    return votes


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """64 booleans per row to one unsigned integer, bit 0 first."""
    return np.packbits(bits, axis=1, bitorder="little").view("<u8").ravel()
