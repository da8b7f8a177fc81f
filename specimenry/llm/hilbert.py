"""Positions along a Hilbert curve for many points at once."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve through a grid of ``2**bits`` cells per axis, for each row of ``cells``.

    Points that follow each other on the curve are neighbours in the grid.
    ``bits`` times the number of axes must not exceed 63.
    """
    x = cells.astype(np.int64).T.copy()
    top = np.int64(1) << (bits - 1)
    step = top
    while step > 1:  # undo the rotations and reflections of each level
        low = step - 1
        for axis in range(len(x)):
            set_here = (x[axis] & step) != 0
            swap = np.where(set_here, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(set_here, low, swap)
            x[axis] ^= swap
        step >>= 1
    for axis in range(1, len(x)):  # Gray code across the axes
        x[axis] ^= x[axis - 1]
    flip = np.zeros_like(x[0])
    step = top
    while step > 1:
        flip ^= np.where((x[-1] & step) != 0, step - 1, 0)
        step >>= 1
    x ^= flip
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            keys = (keys << 1) | ((x[axis] >> bit) & 1)
    return keys
