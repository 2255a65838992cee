"""An R-tree over the count vectors of sets, based on Zhang et al., "An Efficient Framework for Exact Set Similarity
Search Using Tree Structure Indexes" (2017).

Items are hashed into buckets, and each set is represented by its vector of item counts per bucket. Within a bucket, two
sets cannot share more items than the smaller count, so the sum of element-wise minima is an upper bound on their
overlap. The same sum over the upper corners of two bounding boxes bounds the overlap for all points inside them.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from sectorflow.functions.workers import register_pickle_by_value
from sectorflow.llm.shingles import RaggedSets

register_pickle_by_value(__name__)

NUM_BUCKETS = 256
FANOUT = 8
NODE_PAIR_BATCH_SIZE = 64
# Coordinate layout of a point: cell, side and set size, followed by the bucket counts.
_CELL = 0
_SIDE = 1
_SIZE = 2
_COUNTS = slice(3, None)


def build_count_vectors(sets: RaggedSets) -> np.ndarray:
    """Return one row per set with its item count in each bucket. The items must already be hashed."""
    flat_indices = sets.owners * NUM_BUCKETS + sets.items % NUM_BUCKETS
    return np.bincount(flat_indices, minlength=len(sets.sizes) * NUM_BUCKETS).reshape(
        -1, NUM_BUCKETS
    )


def pack_vectors(counts: np.ndarray) -> pa.Array:
    """Serialize each vector to bytes using the narrowest dtype that holds its counts."""
    return pa.array(
        [
            vector.astype(np.min_scalar_type(vector.max())).tobytes()
            for vector in counts
        ],
        pa.binary(),
    )


def unpack_vectors(packed: pa.ChunkedArray) -> np.ndarray:
    return np.array(
        [
            np.frombuffer(vector, f"u{len(vector) // NUM_BUCKETS}")
            for vector in packed.to_pylist()
        ],
        np.int64,
    )


def meets_threshold(
    threshold: Fraction, overlap: np.ndarray, size_sum: np.ndarray
) -> np.ndarray:
    """Check whether the Jaccard similarity (overlap / union) is at least the threshold, using integer arithmetic."""
    return overlap.astype(np.int64) * threshold.denominator >= (
        size_sum - overlap
    ) * np.int64(threshold.numerator)


class CountTree:
    """An R-tree, bulk-loaded by sorting and tiling, that finds candidate pairs in one cell but on different sides."""

    def __init__(self, counts: np.ndarray, cells: np.ndarray, sides: np.ndarray):
        cells = np.unique(cells, return_inverse=True)[1]
        sizes = counts.sum(axis=1)
        self.order = np.lexsort((sizes, cells))
        for start in range(0, len(counts), FANOUT**2):
            slab = self.order[start : start + FANOUT**2]
            slab[:] = slab[
                np.lexsort(
                    (counts[slab, counts[slab].var(axis=0).argmax()], cells[slab])
                )
            ]
        low = high = np.column_stack([cells, sides, sizes, counts])[self.order].astype(
            np.int32
        )
        self.levels = [(low, high)]
        while len(low) > 1:
            group_starts = np.arange(0, len(low), FANOUT)
            low = np.minimum.reduceat(low, group_starts)
            high = np.maximum.reduceat(high, group_starts)
            self.levels.append((low, high))

    def _may_match(
        self, level: int, left: np.ndarray, right: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return the indices of the node pairs whose bounding boxes may contain a match."""
        low, high = self.levels[level]
        cells_overlap = (low[left, _CELL] <= high[right, _CELL]) & (
            low[right, _CELL] <= high[left, _CELL]
        )
        sides_differ = (low[left, _SIDE] < high[right, _SIDE]) | (
            low[right, _SIDE] < high[left, _SIDE]
        )
        eligible = np.flatnonzero(cells_overlap & sides_differ)
        left, right = left[eligible], right[eligible]
        upper_corner = np.minimum(high[left], high[right])
        max_overlap = np.minimum(
            upper_corner[:, _COUNTS].sum(axis=1), upper_corner[:, _SIZE]
        )
        return eligible[
            meets_threshold(
                threshold, max_overlap, low[left, _SIZE] + low[right, _SIZE]
            )
        ]

    def _descend(
        self, level: int, left: np.ndarray, right: np.ndarray, threshold: Fraction
    ) -> Iterator[np.ndarray]:
        candidates = self._may_match(level, left, right, threshold)
        if level == 0:
            yield self.order[np.stack([left[candidates], right[candidates]])]
            return
        left_offsets, right_offsets = np.divmod(np.arange(FANOUT**2), FANOUT)
        for start in range(0, len(candidates), NODE_PAIR_BATCH_SIZE):
            batch = candidates[start : start + NODE_PAIR_BATCH_SIZE, None]
            left_children = left[batch] * FANOUT + left_offsets
            right_children = right[batch] * FANOUT + right_offsets
            is_valid = (left_children <= right_children) & (
                right_children < len(self.levels[level - 1][0])
            )
            yield from self._descend(
                level - 1, left_children[is_valid], right_children[is_valid], threshold
            )

    def candidates(self, threshold: Fraction) -> tuple[np.ndarray, np.ndarray]:
        """Self-join the tree, returning the distinct row pairs whose bound meets the threshold, sorted by left row."""
        root = np.zeros(1, np.intp)
        pairs = np.hstack(
            [
                np.empty((2, 0), np.intp),
                *self._descend(len(self.levels) - 1, root, root, threshold),
            ]
        )
        left, right = pairs[:, np.argsort(pairs[0])]
        return left, right
