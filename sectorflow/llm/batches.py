"""Helpers for processing Arrow batches of text without creating a Python object per value."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from sectorflow.functions.workers import register_pickle_by_value

register_pickle_by_value(__name__)

SLICE_BYTES = 4 * 2**20
# Nominal row size, used to cap the number of rows in a slice.
BYTES_PER_ROW = 2048
# SQL regex literal that matches a word: a run of characters other than ASCII whitespace.
WORD_PATTERN = r"r'[^\x20\x09-\x0D]+'"


def valid_utf8_sql(column: str) -> str:
    """Return SQL that makes a column decodable in Python: null becomes empty, and invalid UTF-8 becomes U+FFFD."""
    return f"make_valid_utf8(coalesce({column}, ''))"


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to an Arrow filesystem and path, for tasks that read or write files directly."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def get_data_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of a string or binary array and its value offsets, which run from 0 to the number of bytes."""
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offset_buffer,
        np.int64 if is_large else np.int32,
        values.offset + len(values) + 1,
    )
    offsets = offsets[values.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap ``data`` as a zero-copy Arrow binary array, split at the given element offsets."""
    offset_buffer = pa.array(offsets * data.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, pa.py_buffer(data)]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` in ``column``. An oversized value gets its own slice."""
    for batch in filter(len, batches):
        _, offsets = get_data_and_offsets(batch[column])
        start = 0
        while start < len(batch):
            rows_within_limit = (
                np.searchsorted(offsets, offsets[start] + max_bytes, "right")
                - 1
                - start
            )
            num_rows = int(np.clip(rows_within_limit, 1, max_bytes // BYTES_PER_ROW))
            yield batch.slice(start, num_rows)
            start += num_rows
