"""The wavelet matrix of Claude, Navarro and Ordóñez (2015), and the file format for a shard of token ids.

Bit plane 0 holds the most significant bit of every id. The ids are then stably partitioned by that bit, zeros first,
and the next plane holds their next bit in the new order. Bit ranks map a position from one plane to the next, so
access, rank and select queries run directly on the planes. Equal ids end up adjacent, so the planes compress well.
"""

import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

from sectorflow.functions.workers import register_pickle_by_value

register_pickle_by_value(__name__)

BLOCK_WORDS = 8
BLOCK_BITS = 64 * BLOCK_WORDS
MAGIC = b"WVM1"
_HEADER_FORMAT = "<4sIQQ"
# Planes are built and decoded in chunks of this many ids, which fit in the CPU cache.
_CHUNK_SIZE = 2**16


def _block_count(length: int) -> int:
    return length // BLOCK_BITS + 1


@dataclass(frozen=True)
class WaveletMatrix:
    """A wavelet matrix over token ids.

    ``planes`` has one row of 64-bit words per bit of the ids. ``ranks`` counts the set bits before each block of a row.
    """

    length: int
    planes: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray) -> "WaveletMatrix":
        num_levels = max(int(ids.max(initial=0)).bit_length(), 1)
        planes = np.zeros((num_levels, _block_count(len(ids)) * BLOCK_WORDS), "<u8")
        for level, plane in enumerate(planes.view(np.uint8)):
            zeros, ones = [], []
            for start in range(0, len(ids) or 1, _CHUNK_SIZE):
                chunk = ids[start : start + _CHUNK_SIZE]
                is_set = chunk & (1 << num_levels - 1 - level) != 0
                plane[start // 8 : (start + len(chunk) + 7) // 8] = np.packbits(
                    is_set, bitorder="little"
                )
                zeros.append(chunk.compress(~is_set))
                ones.append(chunk.compress(is_set))
            ids = np.concatenate(zeros + ones)
        block_popcounts = (
            np.bitwise_count(planes).reshape(num_levels, -1, BLOCK_WORDS).sum(axis=2)
        )
        return cls(
            len(ids),
            planes,
            np.pad(block_popcounts, ((0, 0), (1, 0))).cumsum(axis=1).astype("<u4"),
        )

    def _zeros(self, level: int) -> int:
        return self.length - int(self.ranks[level, -1])

    def _ones_before(self, level: int, positions: np.ndarray) -> np.ndarray:
        block = positions // BLOCK_BITS
        prefix_bits = np.clip(
            (positions % BLOCK_BITS)[:, None] - 64 * np.arange(BLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        words = self.planes[level].reshape(-1, BLOCK_WORDS)[block] << (64 - prefix_bits)
        return self.ranks[level, block] + np.bitwise_count(words).sum(
            axis=1, dtype=np.int64
        )

    def _down(
        self, level: int, bit: np.ndarray | int, positions: np.ndarray
    ) -> np.ndarray:
        """For each position, return the index in the next plane of the first id at or after it that has this bit."""
        ones = self._ones_before(level, positions)
        return np.where(bit, self._zeros(level) + ones, positions - ones)

    def _up(self, level: int, bit: int, next_positions: np.ndarray) -> np.ndarray:
        """Invert ``_down`` by locating the block from its rank, then binary searching within it."""
        ones = self.ranks[level, :-1].astype(np.int64)
        block_starts = (
            self._zeros(level) + ones
            if bit
            else BLOCK_BITS * np.arange(len(ones)) - ones
        )
        positions = (
            np.searchsorted(block_starts, next_positions, "right") - 1
        ) * BLOCK_BITS
        step = BLOCK_BITS
        while step := step // 2:
            positions += step * (
                self._down(level, bit, positions + step) <= next_positions
            )
        return positions

    def _bits(self, token_id: int) -> list[tuple[int, int]]:
        return [
            (level, token_id >> len(self.planes) - 1 - level & 1)
            for level in range(len(self.planes))
        ]

    def _bottom_range(self, token_id: int, end: int) -> np.ndarray:
        """Return the half-open range that the token's occurrences before ``end`` map to after the last plane."""
        if not 0 <= token_id < 2 ** len(self.planes):
            return np.zeros(2, np.int64)
        bounds = np.array([0, end])
        for level, bit in self._bits(token_id):
            bounds = self._down(level, bit, bounds)
        return bounds

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        indices = np.asarray(positions, np.int64)
        if ((indices < 0) | (indices >= self.length)).any():
            raise IndexError(f"there are only {self.length} ids")
        ids = np.zeros(len(indices), np.int64)
        for level, plane in enumerate(self.planes.view(np.uint8)):
            bit = plane[indices // 8] >> indices % 8 & 1
            ids = ids << 1 | bit
            indices = self._down(level, bit, indices)
        return ids

    def rank(self, token_id: int, end: int) -> int:
        """Count the occurrences of the token before position ``end``."""
        start, stop = self._bottom_range(token_id, min(max(end, 0), self.length))
        return int(stop - start)

    def select(self, token_id: int, occurrences: np.ndarray) -> np.ndarray:
        """Return the positions of the given zero-based occurrences of the token."""
        start, stop = self._bottom_range(token_id, self.length)
        positions = start + np.asarray(occurrences, np.int64)
        if ((positions < start) | (positions >= stop)).any():
            raise IndexError(f"token {token_id} occurs only {stop - start} times")
        for level, bit in reversed(self._bits(token_id)):
            positions = self._up(level, bit, positions)
        return positions

    def decode(self) -> np.ndarray:
        """Reconstruct all ids by reversing the partitioning from the last plane to the first."""
        ids = np.zeros(self.length, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for shift, level in enumerate(reversed(range(len(self.planes)))):
            zeros, ones = np.split(ids, [self._zeros(level)])
            ones |= 1 << shift
            ids = np.empty_like(ids)
            bits = np.unpackbits(
                self.planes[level].view(np.uint8), count=self.length, bitorder="little"
            ).view(bool)
            for start in range(0, self.length, _CHUNK_SIZE):
                chunk = ids[start : start + _CHUNK_SIZE]
                is_set = bits[start : start + _CHUNK_SIZE]
                zero_indices = np.flatnonzero(~is_set)
                one_indices = np.flatnonzero(is_set)
                chunk[zero_indices], zeros = (
                    zeros[: len(zero_indices)],
                    zeros[len(zero_indices) :],
                )
                chunk[one_indices], ones = (
                    ones[: len(one_indices)],
                    ones[len(one_indices) :],
                )
        return ids


@dataclass(frozen=True)
class Shard:
    """The tokens of a group of documents, with each document delimited by consecutive offsets in ``edges``.

    A shard is serialized as a single Zstandard frame with a checksum. The contents are little-endian: ``WVM1``, the
    plane count (32 bits), the token and document counts (64 bits each), the planes, the offsets, the document ids
    (64 bits each), the ranks (32 bits each), and a null mask with one byte per document that is 1 if its id is null.
    """

    doc_ids: pa.Array
    edges: np.ndarray
    tokens: WaveletMatrix

    def to_bytes(self) -> bytes:
        header = struct.pack(
            _HEADER_FORMAT,
            MAGIC,
            len(self.tokens.planes),
            self.tokens.length,
            len(self.doc_ids),
        )
        doc_ids = self.doc_ids.fill_null(0).to_numpy().astype("<i8")
        is_null = self.doc_ids.is_null().to_numpy(zero_copy_only=False)
        parts = [
            header,
            self.tokens.planes,
            self.edges.astype("<i8"),
            doc_ids,
            self.tokens.ranks,
            is_null,
        ]
        return zstandard.ZstdCompressor(level=1, write_checksum=True).compress(
            b"".join(parts)
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> "Shard":
        reader = pa.BufferReader(zstandard.decompress(content))
        magic, num_levels, length, num_docs = struct.unpack(
            _HEADER_FORMAT, reader.read(struct.calcsize(_HEADER_FORMAT))
        )
        if magic != MAGIC:
            raise ValueError("not a token shard")

        def read_array(dtype: str, count: int) -> np.ndarray:
            return np.frombuffer(
                reader.read_buffer(np.dtype(dtype).itemsize * count), dtype, count
            )

        planes = read_array(
            "<u8", num_levels * _block_count(length) * BLOCK_WORDS
        ).reshape(num_levels, -1)
        offsets = read_array("<i8", num_docs + 1)
        doc_ids = read_array("<i8", num_docs)
        ranks = read_array("<u4", num_levels * (_block_count(length) + 1)).reshape(
            num_levels, -1
        )
        return cls(
            pa.array(doc_ids, mask=read_array("?", num_docs)),
            offsets,
            WaveletMatrix(length, planes, ranks),
        )
