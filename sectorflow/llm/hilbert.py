"""Hilbert curve keys, based on Skilling, "Programming the Hilbert curve" (2004)."""

import numpy as np

from sectorflow.functions.workers import register_pickle_by_value

register_pickle_by_value(__name__)

KEY_BITS = 62


def hilbert_keys(points: np.ndarray, bits: int | None = None) -> np.ndarray:
    """Return the Hilbert key of each row, a point in the unit cube. Grid cells with consecutive keys share a face.

    The grid has ``2 ** bits`` cells along each axis. The default is the finest grid that fits a signed 64-bit key.
    """
    bits = bits or min(KEY_BITS // points.shape[1], 31)
    axes = np.clip(points.T * 2.0**bits, 0, 2**bits - 1).astype(np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    # The interleaved bits form the Gray code of the key, so decode them with a running XOR.
    keys = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | ((keys ^ axis >> level) & 1)
    return keys
