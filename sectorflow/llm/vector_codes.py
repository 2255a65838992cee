"""Scalar quantization of vectors to one byte per component, with bounds on their distances.

Each code stores its quantization error. By the triangle inequality, the distance between two vectors differs from that
between their codes by at most the sum of the two errors, so a search can prune candidates without false negatives.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from sectorflow.functions.workers import register_pickle_by_value
from sectorflow.llm.batches import to_binary_array, get_data_and_offsets

register_pickle_by_value(__name__)

QUANTIZATION_LEVELS = 127
# Fraction of a vector's norm added to its error, to cover rounding in distances computed from a matrix product.
ROUNDING_TOLERANCE = 1e-5
_HEADER_FIELDS = [("step", "<f4"), ("error", "<f4")]


def _code_dtype(num_dims: int) -> np.dtype:
    return np.dtype([*_HEADER_FIELDS, ("levels", "i1", (num_dims,))])


def encode(vectors: np.ndarray) -> pa.Array:
    """Quantize each row to a code. Rows are scaled independently, so an outlier costs other rows no precision."""
    codes = np.empty(len(vectors), _code_dtype(vectors.shape[1]))
    float32_info = np.finfo(np.float32)
    codes["step"] = np.clip(
        np.abs(vectors).max(axis=1) / QUANTIZATION_LEVELS,
        float32_info.tiny,
        float32_info.max,
    )
    steps = codes["step"].astype(np.float64)[:, None]
    codes["levels"] = np.clip(
        np.rint(vectors / steps), -QUANTIZATION_LEVELS, QUANTIZATION_LEVELS
    )
    errors = np.linalg.norm(
        vectors - codes["levels"] * steps, axis=1
    ) + ROUNDING_TOLERANCE * np.linalg.norm(vectors, axis=1)
    codes["error"] = np.nextafter(errors.astype(np.float32), np.float32("inf"))
    return to_binary_array(
        codes.view(np.uint8), np.arange(len(codes) + 1) * codes.itemsize
    )


@dataclass(frozen=True)
class Decoded:
    """Dequantized vectors, each with an upper bound on its distance from the original."""

    points: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, codes: pa.Array) -> "Decoded":
        data, offsets = get_data_and_offsets(codes)
        fields = data.view(_code_dtype(offsets[1] - np.dtype(_HEADER_FIELDS).itemsize))
        return cls(
            fields["levels"] * fields["step"].astype(np.float64)[:, None],
            fields["error"].astype(np.float64),
        )

    def __getitem__(self, rows: slice) -> "Decoded":
        return Decoded(self.points[rows], self.errors[rows])

    def distance_bounds(self, other: "Decoded") -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the Euclidean distance from each vector to each vector in ``other``."""
        squared_norms = (self.points**2).sum(axis=1)[:, None] + (
            other.points**2
        ).sum(axis=1)
        distances = np.sqrt(
            np.maximum(squared_norms - 2 * self.points @ other.points.T, 0)
        )
        error_margin = self.errors[:, None] + other.errors
        return distances - error_margin, distances + error_margin
