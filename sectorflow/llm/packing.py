"""Pack documents into training sequences, keeping similar documents adjacent.

Each document's tokens are hashed into a count vector, which is projected to a few dimensions. Documents are
range-sorted by the Hilbert key of that point, concatenated, and split every ``capacity`` tokens. Only the final
sequence needs padding, and the result does not depend on how the input is partitioned.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, rpad

from sectorflow.functions.expressions import named_exprs
from sectorflow.functions.workers import register_pickle_by_value
from sectorflow.llm.batches import (
    to_binary_array,
    get_data_and_offsets,
    lengths_to_offsets,
    valid_utf8_sql,
    slice_batches,
    concat_ranges,
)
from sectorflow.llm.hilbert import hilbert_keys
from sectorflow.llm.offsets import with_offsets
from sectorflow.llm.tokenizing import BroadcastTokenizer
from sectorflow.sources.scratch import materialize

register_pickle_by_value(__name__)

BUCKET_BITS = 10
# Fibonacci hashing multiplier: 2 ** 32 divided by the golden ratio.
_GOLDEN_RATIO_MULTIPLIER = np.uint32(0x9E3779B9)
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, lap long, ids binary"


def compute_curve_keys(
    token_ids: np.ndarray, offsets: np.ndarray, dimensions: int, seed: int
) -> np.ndarray:
    """Compute the Hilbert key of each document, where ``offsets`` delimits the documents in ``token_ids``."""
    buckets = (token_ids * _GOLDEN_RATIO_MULTIPLIER) >> (32 - BUCKET_BITS)
    counts = np.stack(
        [
            np.bincount(doc_buckets, minlength=2**BUCKET_BITS)
            for doc_buckets in np.split(buckets, offsets[1:-1])
        ]
    )
    # Square roots stop frequent tokens from dominating. Rounding to integers makes the sums order-independent.
    vectors = np.rint(16 * np.sqrt(counts))
    # Each direction has equally many positive and negative signs, so the component common to all documents cancels out.
    signs = np.tile([1.0, -1.0], (dimensions, 2 ** (BUCKET_BITS - 1)))
    directions = np.random.default_rng(seed).permuted(signs, axis=1)
    projected = vectors @ directions.T / np.linalg.norm(vectors, axis=1, keepdims=True)
    return hilbert_keys(0.5 + 0.5 * np.tanh(projected))


def _split_into_pieces(
    docs: pa.RecordBatch, capacity: int, dtype: np.dtype
) -> pa.RecordBatch:
    positions = docs["position"].to_numpy()
    sizes = docs["doc_tokens"].to_numpy()
    first_sequence_ids = positions // capacity
    piece_counts = (positions + sizes - 1) // capacity - first_sequence_ids + 1
    doc_idx = np.repeat(np.arange(len(docs)), piece_counts)
    sequence_ids = concat_ranges(first_sequence_ids, piece_counts)
    piece_starts = np.maximum(positions[doc_idx], sequence_ids * capacity)
    piece_lengths = (
        np.minimum((positions + sizes)[doc_idx], (sequence_ids + 1) * capacity)
        - piece_starts
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "start": piece_starts - positions[doc_idx],
            "length": piece_lengths,
            "doc_tokens": sizes[doc_idx],
            "sequence_id": sequence_ids,
            "offset": piece_starts % capacity,
            "lap": docs["lap"].take(doc_idx),
            "ids": to_binary_array(
                get_data_and_offsets(docs["ids"])[0].view(dtype).astype("<u4"),
                lengths_to_offsets(piece_lengths),
            ),
        }
    )


def pack_along_curve(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 1024,
    lap: str = "0",
    dimensions: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Pack documents into sequences and return one row per piece, the part of a document within one sequence.

    A piece covers ``length`` tokens from ``start`` of the document's ``doc_tokens``, which end with ``end_id``. It is
    located at ``offset`` in ``sequence_id``, and ``ids`` stores its tokens as little-endian uint32 values. The curve is
    traversed once per value of the SQL expression ``lap``, which lets callers keep repeats of a document apart.

    Null or empty text produces only ``end_id``. Every row is packed, including duplicates and rows with a null id.
    Equal keys are ordered by ``doc_id``, nulls first. Other columns are ignored, and empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_path, end_id)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            token_ids, offsets = tokenizer.encode(batch["text"])
            keys = compute_curve_keys(token_ids, offsets, dimensions, seed)
            columns = [
                batch["doc_id"],
                batch["lap"],
                keys,
                np.diff(offsets),
                to_binary_array(token_ids, offsets),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "lap", "curve_key", "doc_tokens", "ids"]
            )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _split_into_pieces(batch, capacity, tokenizer.dtype)
            for batch in slice_batches(batches, "ids")
        )

    texts = docs.select(
        *named_exprs(
            doc_id="bigint(doc_id)", lap=f"bigint({lap})", text=valid_utf8_sql("text")
        )
    )
    encoded = texts.mapInArrow(
        encode_batches,
        "doc_id long, lap long, curve_key long, doc_tokens long, ids binary",
    )
    # Long documents cluster on the curve, so balance the ranges by token count to avoid skew.
    positioned = with_offsets(
        materialize(encoded),
        ["lap", "curve_key", "doc_id"],
        "doc_tokens",
        "position",
        unit=1024,
    )
    return positioned.mapInArrow(split_batches, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 1024
) -> DataFrame:
    """Return one row per sequence with its padded ``ids``, unpadded ``length``, ``doc_ids`` and their ``offsets``."""
    grouped = pieces.groupBy("sequence_id").agg(
        *named_exprs(
            parts="sort_array(collect_list(struct(offset, doc_id, ids)))",
            length="sum(length)",
        )
    )
    concatenated = expr(
        "aggregate(parts.ids, X'', (so_far, ids) -> concat(so_far, ids))"
    )
    padded = rpad(concatenated, lit(4 * capacity), lit(pad_id.to_bytes(4, "little")))
    return grouped.select(
        "sequence_id",
        "length",
        *named_exprs(doc_ids="parts.doc_id", offsets="parts.offset"),
        padded.alias("ids"),
    )
