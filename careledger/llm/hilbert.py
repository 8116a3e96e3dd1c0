"""Hilbert curve indexing (Skilling, "Programming the Hilbert curve", 2004)."""

import numpy as np


def hilbert_keys(points: np.ndarray, bits_per_axis: int) -> np.ndarray:
    """Compute the Hilbert index of each row of `points`.

    Each coordinate has `bits_per_axis` bits, with at most 63 bits per point. Consecutive indices are
    adjacent grid cells.
    """
    axes = points.T.astype(np.int64)
    keys = np.zeros(len(points), np.int64)
    for bit in reversed(range(bits_per_axis)):
        low_mask = (1 << bit) - 1
        for axis in axes:
            in_upper_half = axis >> bit & 1
            # The halves are visited in Gray-code order, and the curve within each is reflected or rotated.
            keys = keys << 1 | (keys & 1) ^ in_upper_half
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - in_upper_half)
            axes[0] ^= swap_mask | low_mask * in_upper_half
            axis ^= swap_mask
    return keys
