"""Shard shingle sets into overlapping cells so that any two similar sets share at least one cell.

A single corpus-wide index would compare each set with every other set of similar size, because the hashed count vectors
of unrelated texts lie close together. The index is therefore sharded by prefix filtering, which loses no pairs: under a
global shingle ordering, the prefixes of two similar sets share a shingle. The ordering puts common shingles last. Each
prefix shingle maps to a cell identified by a minimum document id, so the many shingles shared by near-duplicates
collapse into only a few cells.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from sectorflow.functions.expressions import named_exprs
from sectorflow.functions.workers import register_pickle_by_value
from sectorflow.llm.batches import lengths_to_offsets, slice_batches
from sectorflow.llm.count_tree import build_count_vectors, pack_vectors
from sectorflow.llm.shingles import RaggedSets, build_shingle_sets
from sectorflow.sources.scratch import materialize

register_pickle_by_value(__name__)

# Row limit of the broadcast lookup table. It affects only the cell sizes, never which pairs are found.
COMMON_SHINGLES = 500_000
_SUMMARY_SCHEMA = """doc_id long, version long, bytes long, size long, fingerprint binary, counts binary, rare array<long>,
    cells array<long>"""


def find_common_shingles(texts_df: DataFrame, width: int) -> pa.Table:
    """Return the ``code``, frequency ``level`` and ``cell`` of the shingles that repeat most within batch slices."""

    def count_repeated_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            sets = build_shingle_sets(batch["text"], width)
            code_indices, codes = pd.factorize(sets.items)
            doc_counts = np.bincount(code_indices)
            min_doc_ids = np.full(len(codes), np.iinfo(np.int64).max)
            np.minimum.at(
                min_doc_ids, code_indices, batch["doc_id"].to_numpy()[sets.owners]
            )
            yield pa.record_batch(
                {"code": codes, "holders": doc_counts, "cell": min_doc_ids}
            ).filter(doc_counts > 1)

    shingles_df = materialize(
        texts_df.mapInArrow(
            count_repeated_shingles, "code long, holders long, cell long"
        )
        .groupBy("code")
        .agg(*named_exprs(level="tinyint(log2(sum(holders)) + 1)", cell="min(cell)"))
    )
    level_counts = sorted(shingles_df.groupBy("level").count().collect(), reverse=True)
    running_totals = accumulate(count for _, count in level_counts)
    common_levels = [
        level
        for (level, _), total in zip(level_counts, running_totals)
        if total <= COMMON_SHINGLES
    ]
    return shingles_df.where(shingles_df.level.isin(common_levels)).toArrow()


def _select_prefixes(
    sets: RaggedSets, levels: np.ndarray, threshold: Fraction
) -> RaggedSets:
    """Return the indices of each set's prefix: its rarest items, one more than a similar set can be missing."""
    sizes = sets.sizes
    lengths = np.minimum(
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
        + 1,
        sizes,
    )
    prefixes = [
        start + levels[start : start + size].argsort(kind="stable")[:length]
        for start, size, length in zip(sets.edges, sizes, lengths)
    ]
    return RaggedSets(np.concatenate(prefixes), lengths_to_offsets(lengths))


def summarize_sets(texts_df: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Compute each set's ``size``, ``fingerprint``, ``counts``, ``rare`` prefix shingles and common ones' ``cells``."""
    common = find_common_shingles(texts_df, width)
    common_broadcast = texts_df.sparkSession.sparkContext.broadcast(
        [common[name].to_numpy() for name in ("code", "level", "cell")]
    )

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, levels, cells = common_broadcast.value
        # Shingles missing from the lookup table get index -1, which selects the level 0 appended here.
        code_index = pd.Index(codes)
        levels = np.append(levels, np.int8(0))
        for batch in slice_batches(batches, "text"):
            sets = build_shingle_sets(batch["text"], width)
            indices = code_index.get_indexer(sets.items)
            prefixes = _select_prefixes(sets, levels[indices], threshold)
            is_rare = indices[prefixes.items] < 0
            rare_offsets = lengths_to_offsets(is_rare)[prefixes.edges]
            fingerprints = [
                xxhash.xxh3_128_digest(items)
                for items in np.split(sets.items, sets.edges[1:-1])
            ]
            summary = {
                "size": sets.sizes,
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "counts": pack_vectors(build_count_vectors(sets)),
                "rare": pa.ListArray.from_arrays(
                    rare_offsets, sets.items[prefixes.items[is_rare]]
                ),
                "cells": pa.ListArray.from_arrays(
                    prefixes.edges - rare_offsets,
                    cells[indices[prefixes.items[~is_rare]]],
                ),
            }
            yield pa.record_batch(
                {name: batch[name] for name in ("doc_id", "version", "bytes")} | summary
            )

    return texts_df.select(
        "*", *named_exprs(bytes="bigint(octet_length(text))")
    ).mapInArrow(summarize, _SUMMARY_SCHEMA)


def assign_cells(summaries: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the distinct (``doc_id``, ``cell``) assignments.

    A rare shingle contributes a cell only if it is also in the prefix of another set of compatible size.
    """
    # Window partitions stay small: shingles that occur in many texts are common ones, which already have a cell.
    size_window = "OVER (PARTITION BY code ORDER BY size)"
    numerator, denominator = threshold.as_integer_ratio()
    has_smaller_candidate = (
        f"lag(size) {size_window} * {denominator} >= size * {numerator}"
    )
    has_larger_candidate = (
        f"size * {denominator} >= lead(size) {size_window} * {numerator}"
    )
    cell_expr = "min(doc_id) OVER (PARTITION BY code ORDER BY size ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    rare_cells_df = (
        summaries.selectExpr("doc_id", "size", "explode(rare) AS code")
        .select(
            "doc_id",
            *named_exprs(
                cell=cell_expr,
                has_partner=f"{has_smaller_candidate} OR {has_larger_candidate}",
            ),
        )
        .where("has_partner")
    )
    common_cells_df = summaries.selectExpr(
        "doc_id", "explode(array_distinct(cells)) AS cell"
    )
    return rare_cells_df.drop("has_partner").union(common_cells_df).distinct()
