"""Vectorized operations on compressed bitmaps, each covering a block of 4,096 documents.

A bitmap has 64 words of 64 bits. It is serialized as a header word that flags the non-zero words, followed by only
those words. A token pair that occurs in one document therefore takes 16 bytes, and one that occurs in all takes 520.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from sectorflow.functions.workers import register_pickle_by_value
from sectorflow.llm.batches import to_binary_array, get_data_and_offsets

register_pickle_by_value(__name__)

BITMAP_BITS = 64 * 64
_WORD_DTYPE = np.dtype("<u8")
_BYTE_TO_BITS = np.arange(256)[:, None] >> np.arange(8) & 1


def popcount_sql(bitmap: str) -> str:
    """Return SQL that counts the set bits of a serialized bitmap, excluding its header."""
    return f"bitmap_count(substr({bitmap}, {_WORD_DTYPE.itemsize + 1}))"


def _bit_mask(positions: np.ndarray) -> np.ndarray:
    return _WORD_DTYPE.type(1) << (positions & 63).astype(_WORD_DTYPE)


@dataclass(frozen=True)
class SparseBitmaps:
    """The non-zero ``words`` of a collection of bitmaps, with sorted ``keys`` of ``64 * bitmap_id + word_index``."""

    keys: np.ndarray
    words: np.ndarray

    @classmethod
    def _merged(cls, keys: np.ndarray, words: np.ndarray) -> Self:
        order = np.argsort(keys, kind="stable")
        group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        return cls(
            keys[order[group_starts]],
            np.bitwise_or.reduceat(words[order], group_starts),
        )

    @classmethod
    def of(cls, bitmap_ids: np.ndarray, positions: np.ndarray) -> Self:
        """Build bitmaps from parallel arrays of bitmap ids and the bit positions to set."""
        return cls._merged(bitmap_ids << 6 | positions >> 6, _bit_mask(positions))

    @classmethod
    def union(cls, parts: Sequence[Self]) -> Self:
        """Merge bitmaps that have the same id with bitwise OR."""
        keys, words = zip(*((part.keys, part.words) for part in parts))
        return cls._merged(np.concatenate(keys), np.concatenate(words))

    @property
    def numbers(self) -> np.ndarray:
        """The bitmap id of each word."""
        return self.keys >> 6

    def renumbered(self, bitmap_ids: np.ndarray) -> Self:
        """Assign each word a new bitmap id, merging colliding words with bitwise OR."""
        return self._merged(bitmap_ids << 6 | self.keys & 63, self.words)

    def pack(self, bitmap_ids: np.ndarray) -> pa.Array:
        """Serialize the bitmaps. ``bitmap_ids`` must be sorted and cover all ids in use; extras give empty bitmaps."""
        offsets = np.append(np.searchsorted(self.keys, bitmap_ids << 6), len(self.keys))
        headers = np.zeros(len(bitmap_ids), _WORD_DTYPE)
        np.bitwise_or.at(
            headers,
            np.repeat(np.arange(len(bitmap_ids)), np.diff(offsets)),
            _bit_mask(self.keys),
        )
        return to_binary_array(
            np.insert(self.words, offsets[:-1], headers),
            offsets + np.arange(len(offsets)),
        )

    @classmethod
    def unpack(cls, packed: pa.Array) -> Self:
        """Deserialize bitmaps, assigning consecutive ids from 0."""
        data, offsets = get_data_and_offsets(packed)
        words = data.view(_WORD_DTYPE)
        starts = offsets[:-1] // _WORD_DTYPE.itemsize
        keys = np.flatnonzero(
            np.unpackbits(words[starts].view(np.uint8), bitorder="little")
        )
        return cls(keys, np.delete(words, starts))

    def weigh(self, weights: np.ndarray) -> np.ndarray:
        """For each document in the block, sum the integer weights of the bitmaps that contain it.

        Weights are first aggregated by byte position and byte value, which avoids expanding any bitmap into its bits.
        """
        totals = np.zeros((_WORD_DTYPE.itemsize, 64 * 256), np.int64)
        word_offsets = (self.keys & 63) << 8
        weights = weights[self.numbers]
        for total, byte_values in zip(
            totals, self.words.view(np.uint8).reshape(-1, _WORD_DTYPE.itemsize).T
        ):
            np.add.at(total, word_offsets + byte_values, weights)
        return (totals.reshape(-1, 64, 256).swapaxes(0, 1) @ _BYTE_TO_BITS).ravel()
