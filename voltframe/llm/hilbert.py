"""Places of points along a Hilbert curve."""

from __future__ import annotations

import numpy as np


def curve_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """Place of each point along the curve, as bytes that sort like the places.

    ``cells`` holds one row of whole coordinates from 0 to ``2**bits - 1`` per
    point.  Points that follow each other on the curve are neighbours in space.
    The curve's turns are undone from the coarsest bit down, for all points at
    once; a Gray code then gives the place, whose bits take one from each
    coordinate in turn.
    """
    x = cells.astype(np.int64).T.copy()
    size = len(x)
    for level in range(bits - 1, 0, -1):
        lower = (1 << level) - 1
        for i in range(size):
            inverted = (x[i] >> level) & 1 == 1
            swapped = np.where(inverted, 0, (x[0] ^ x[i]) & lower)
            x[0] ^= np.where(inverted, lower, swapped)
            x[i] ^= swapped
    for i in range(1, size):
        x[i] ^= x[i - 1]
    turned = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        turned ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= turned
    planes = [(x >> level) & 1 for level in range(bits - 1, -1, -1)]
    packed = np.packbits(np.concatenate(planes).T.astype(np.uint8), axis=1)
    return [row.tobytes() for row in packed]
