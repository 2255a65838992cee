"""Approximate nearest neighbour search using shifted Hilbert curves, after Liao, Lopez and Leutenegger (2001).

Each curve has its own low-dimensional projection and shift, so nearby points that are separated on one curve stay close
on another. All vectors are ranked along each curve. A query's candidates are the vectors within a window of ranks
around its position; candidates from all curves are merged and reranked by exact distance.

Full vectors are not shuffled along the curves. Ranks are estimated from *landmarks*, a hash-based sample of the
vectors, and only the landmarks and queries are sorted up front. Each vector is then shuffled once to its segment of
each curve as a compact code (``vector_codes``). Distance bounds from the codes prune candidates that cannot be among
the nearest in a query's windows, and full vectors are fetched only for the remaining candidates.

The required window size depends on the data, so it is calibrated: a bounded sample of the queries is answered by brute
force, and the smallest window that reaches the target recall on it is used. Clustered vectors need a small window.
Unstructured vectors need a fixed fraction of all ranks, in which case no index is much cheaper than a full scan.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, lit, size, xxhash64

from sectorflow.functions.expressions import named_exprs
from sectorflow.functions.workers import register_pickle_by_value
from sectorflow.llm.batches import lengths_to_offsets
from sectorflow.llm.hilbert import hilbert_keys
from sectorflow.llm.offsets import with_offsets
from sectorflow.llm.vector_codes import Decoded, encode
from sectorflow.operators.groups import first_rows, get_shuffle_partitions
from sectorflow.sources.scratch import materialize

register_pickle_by_value(__name__)

BLOCK_ROWS = 4096
QUERIES_PER_TASK = 16384
QUERY_BATCH_SIZE = 256
MIN_WINDOW = 64
LANDMARK_INTERVAL = 5
# Number of ranks a row occupies. Landmarks are weighted to account for the unsampled vectors.
_LANDMARK_WEIGHT_SQL = f"if(is_indexed = 1 AND pmod(xxhash64(vec_id), {LANDMARK_INTERVAL}) = 0, {LANDMARK_INTERVAL}, 0)"
# A query sorts before all duplicates of its vector, next to those with the smallest ids.
_SORT_COLUMNS = ["curve", "key", "same", "is_indexed", "vec_id"]
_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double"
_DISTANCE_BOUNDS_SCHEMA = "query_id long, vec_id long, least float, most float"


def _to_embedding_matrix(rows: pa.Table) -> np.ndarray:
    return (
        rows["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )


def find_nearest_candidates(
    queries: pa.Table, candidates: pa.Table, count: int
) -> pa.Table:
    """Return the ``count`` nearest candidates for each query, excluding the query's own id."""
    query_ids = queries["vec_id"].to_numpy()
    ids = candidates["vec_id"].to_numpy()
    results = []
    query_matrix = _to_embedding_matrix(queries)
    points = _to_embedding_matrix(candidates)
    squared_norms = (points**2).sum(axis=1)
    for start in range(0, len(query_matrix), QUERY_BATCH_SIZE):
        chunk = slice(start, start + QUERY_BATCH_SIZE)
        eligible = query_ids[chunk, None] != ids
        # Matrix multiplication is fast but inexact, so only prune candidates that are too far even allowing for rounding.
        scale = (query_matrix[chunk] ** 2).sum(axis=1)[:, None] + squared_norms
        approx = np.where(eligible, scale - 2 * query_matrix[chunk] @ points.T, np.inf)
        tolerance = 1e-11 * scale
        kth = min(count, len(ids)) - 1
        eligible &= ~(
            approx - tolerance > np.partition(approx + tolerance, kth, axis=1)[:, [kth]]
        )
        for query_id, query, is_near in zip(
            query_ids[chunk], query_matrix[chunk], eligible
        ):
            scores = np.sqrt(((points[is_near] - query) ** 2).sum(axis=1))
            top_k = np.lexsort((ids[is_near], scores))[:count]
            results.append(
                (np.full(len(top_k), query_id), ids[is_near][top_k], scores[top_k])
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _rerank(found: DataFrame, count: int) -> DataFrame:
    return first_rows(found, ["query_id"], "score, vec_id", count, "rank").select(
        "query_id", "rank", "vec_id", "score"
    )


def exact_neighbours(queries: pa.Table, vectors: DataFrame, count: int) -> DataFrame:
    """Find the exact neighbours of a small set of queries by scanning all vectors, one batch at a time."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from find_nearest_candidates(
                queries, pa.table(batch), count
            ).to_batches()

    return _rerank(
        vectors.select("vec_id", "embedding").mapInArrow(
            scan_batches, _NEIGHBOURS_SCHEMA
        ),
        count,
    )


@dataclass(frozen=True)
class Curves:
    """Fitted parameters for each curve and axis: a projection direction, sample quantiles along it, and a shift.

    Vectors are encoded relative to the sample's ``centre``.
    """

    directions: np.ndarray
    quantiles: np.ndarray
    shifts: np.ndarray
    centre: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, curves: int, dimensions: int, seed: int
    ) -> "Curves":
        rng = np.random.default_rng(seed)
        centred = sample - sample.mean(axis=0)
        # Random linear combinations of the sample favour high-variance directions.
        combinations = centred.T @ rng.normal(
            size=(curves, len(sample), min(dimensions, sample.shape[1]))
        )
        directions = np.linalg.qr(combinations).Q.transpose(0, 2, 1)
        quantiles = np.quantile(
            directions @ sample.T, np.linspace(0, 1, 65), axis=2
        ).transpose(1, 2, 0)
        return cls(
            directions,
            quantiles,
            rng.random(directions.shape[:2]),
            np.median(sample, axis=0),
        )

    def keys(self, points: np.ndarray) -> np.ndarray:
        """Return Hilbert keys with shape (points, curves). Each axis is mapped onto a shifted half of the grid."""
        keys = []
        levels = np.linspace(0, 1, self.quantiles.shape[2])
        for directions, quantiles, shifts in zip(
            self.directions, self.quantiles, self.shifts
        ):
            # Unlike matmul, einsum rounds a point identically regardless of its position in the batch.
            projected = np.einsum("ad,nd->an", np.ascontiguousarray(directions), points)
            normalized = [
                np.interp(coords, knots, levels)
                for coords, knots in zip(projected, quantiles)
            ]
            keys.append(hilbert_keys((np.column_stack(normalized) + shifts) / 2))
        return np.column_stack(keys)


def _clean_vectors(vectors: DataFrame, is_indexed: bool) -> DataFrame:
    """Drop invalid vectors and deduplicate by id. Only vectors with duplicate ids are shuffled."""
    # This also rejects null components: array_contains returns null, not false, for an array containing a null.
    no_nan_sql = "NOT array_contains(embedding, float('nan'))"
    max_abs_sql = "greatest(array_max(embedding), -array_min(embedding))"
    rows = vectors.filter("vec_id IS NOT NULL").selectExpr(
        "bigint(vec_id) AS vec_id", "embedding"
    )
    valid = rows.filter(
        f"{no_nan_sql} AND {max_abs_sql} > 0 AND {max_abs_sql} < double('inf')"
    )
    duplicate_ids = materialize(rows.groupBy("vec_id").count().filter("count > 1"))
    if not duplicate_ids.isEmpty():
        deduplicated = (
            valid.join(duplicate_ids, "vec_id", "left_semi")
            .groupBy("vec_id")
            .agg(*named_exprs(embedding="min(embedding)"))
        )
        valid = materialize(
            valid.join(duplicate_ids, "vec_id", "left_anti").union(deduplicated)
        )
    return valid.select("*", *named_exprs(is_indexed=f"{int(is_indexed)}L"))


def _sample_vectors(points: DataFrame, rows: int, seed: int) -> pa.Table:
    return (
        points.orderBy(xxhash64("vec_id", lit(seed)))
        .limit(rows)
        .select("vec_id", "embedding")
        .toArrow()
    )


def _to_sort_keys(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert rows to NumPy records that compare in curve order."""
    return np.rec.fromarrays(
        [rows[name].to_numpy() for name in _SORT_COLUMNS], names=_SORT_COLUMNS
    )


def _project_onto_curves(
    curves: Curves, points: DataFrame, boundaries: np.ndarray | None = None
) -> DataFrame:
    """Compute each point's ``code`` and sort key on each curve. ``passed`` counts the sorted ``boundaries`` before it."""

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            matrix = _to_embedding_matrix(pa.table(batch))
            passthrough = {name: batch[name] for name in _SORT_COLUMNS[2:]}
            codes = encode(matrix - curves.centre)
            for curve, keys in enumerate(curves.keys(matrix).T):
                rows = pa.record_batch(
                    {
                        "curve": np.full(len(keys), curve),
                        "key": keys,
                        **passthrough,
                        "code": codes,
                    }
                )
                boundary_counts = (
                    np.zeros_like(keys)
                    if boundaries is None
                    else np.searchsorted(boundaries, _to_sort_keys(rows))
                )
                yield rows.append_column("passed", pa.array(boundary_counts))

    schema = ", ".join(
        [*(f"{name} long" for name in _SORT_COLUMNS), "code binary", "passed long"]
    )
    return points.select("*", *named_exprs(same="xxhash64(embedding)")).mapInArrow(
        project_batches, schema
    )


def _rank_along_curves(
    curves: Curves,
    points: DataFrame,
    queries: DataFrame,
    ground_truth: DataFrame,
    length: int,
) -> DataFrame:
    """Assign landmarks, queries and ground-truth neighbours a ``rank`` from 0 to ``length`` on each curve."""
    neighbours = broadcast(
        ground_truth.select("vec_id", *named_exprs(is_neighbour="true")).distinct()
    )
    reference_points = (
        points.join(neighbours, "vec_id", "left")
        .filter(f"is_neighbour OR {_LANDMARK_WEIGHT_SQL} > 0")
        .drop("is_neighbour")
    )
    query_code = named_exprs(code="if(is_indexed = 0, code, NULL)")
    projected = _project_onto_curves(
        curves, reference_points.unionByName(queries)
    ).select(*_SORT_COLUMNS, *query_code)
    ranked = with_offsets(
        materialize(projected), _SORT_COLUMNS, _LANDMARK_WEIGHT_SQL, "before"
    )
    return ranked.select(
        *_SORT_COLUMNS, "code", *named_exprs(rank=f"before - curve * {length}L")
    )


def _calibrate_window(
    ground_truth: DataFrame, ranks: DataFrame, recall: float, count: int
) -> tuple[int, float]:
    """Return the window size that reaches the target recall on the sample, and the recall it actually achieves."""
    endpoints = ground_truth.selectExpr(
        "struct(query_id, vec_id) AS pair",
        "stack(2, query_id, 0, vec_id, 1) AS (id, is_answer)",
    )
    endpoint_ranks = ranks.join(
        broadcast(endpoints), expr("vec_id = id AND is_indexed = is_answer")
    )
    gaps_by_curve = endpoint_ranks.groupBy("pair", "curve").agg(
        *named_exprs(gap="max(rank) - min(rank)")
    )
    gaps = np.array(
        [gap for _, gap in gaps_by_curve.groupBy("pair").min("gap").collect()] or [0]
    )
    # Ensure a window contains enough landmarks for a full result, even at the end of a curve.
    window = max(
        int(np.quantile(gaps, recall, method="higher")),
        MIN_WINDOW,
        (count + 1) * LANDMARK_INTERVAL,
    )
    return window, float((gaps <= window).mean())


class _WindowScanner:
    """Scan a segment's vectors in order against rank-sorted queries, tracking each query's best distance bounds."""

    def __init__(self, queries: pa.Table, window: int, count: int):
        self.ids = queries["vec_id"].to_numpy()
        self.ranks = queries["rank"].to_numpy()
        self.codes = Decoded.of(queries["code"].combine_chunks())
        self.window = window
        self.count = count
        self.walked = 0
        self.best = np.full((len(queries), count), np.inf)

    def candidates(self, block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield the (query, vector) pairs from the next block that may be among the nearest in the query's window."""
        ids, hashes, weights, start_ranks = (
            block[name].to_numpy() for name in ("vec_id", "same", "places", "rank")
        )
        ranks = start_ranks + self.walked + lengths_to_offsets(weights)[:-1]
        codes = Decoded.of(block["code"])
        self.walked += int(weights.sum())
        query_start, query_end = np.searchsorted(
            self.ranks, [ranks[0] - self.window, ranks[-1] + self.window + 1]
        )
        max_copies = self.count + 1
        for start in range(query_start, query_end, QUERY_BATCH_SIZE):
            chunk = slice(start, min(start + QUERY_BATCH_SIZE, query_end))
            eligible = np.abs(self.ranks[chunk, None] - ranks) <= self.window
            # Duplicates are adjacent and sorted by id. Ties go to the smaller id, so later copies can be skipped.
            eligible[:, max_copies:] &= ~(
                eligible[:, :-max_copies]
                & (hashes[max_copies:] == hashes[:-max_copies])
            )
            eligible &= self.ids[chunk, None] != ids
            lower, upper = self.codes[chunk].distance_bounds(codes)
            merged_upper = np.hstack(
                [self.best[chunk], np.where(eligible, upper, np.inf)]
            )
            self.best[chunk] = np.partition(merged_upper, self.count - 1, axis=1)[
                :, : self.count
            ]
            query_idx, vec_idx = np.nonzero(eligible & ~(lower > self.best[chunk, -1:]))
            bounds = {
                "least": lower[query_idx, vec_idx].astype(np.float32),
                "most": upper[query_idx, vec_idx].astype(np.float32),
            }
            yield pa.record_batch(
                {
                    "query_id": self.ids[chunk][query_idx],
                    "vec_id": ids[vec_idx],
                    **bounds,
                }
            )


def _search_segment(
    batches: Iterator[pa.RecordBatch], window: int, count: int
) -> Iterator[pa.RecordBatch]:
    """Buffer the queries, which sort first, then stream the vectors against them one block at a time."""
    queries, scanner = [], None
    for batch in batches:
        if num_queries := len(batch) - int(batch["is_indexed"].to_numpy().sum()):
            queries.append(batch[:num_queries])
        for start in range(num_queries, len(batch) if queries else 0, BLOCK_ROWS):
            scanner = scanner or _WindowScanner(
                pa.Table.from_batches(queries), window, count
            )
            yield from scanner.candidates(batch.slice(start, BLOCK_ROWS))


def _partition_by_segment(
    curves: Curves, points: DataFrame, ranks: DataFrame, length: int, window: int
) -> DataFrame:
    """Partition by curve segment: first the queries whose windows overlap the segment, then its vectors in order.

    The total number of segments is roughly the shuffle partition count, and only one row per segment is collected.
    A segment with many queries is replicated across several tasks. A vector's ``rank`` is its segment's starting rank.
    """
    segments_per_curve = -(-get_shuffle_partitions(points) // len(curves.shifts))
    stride = (length // LANDMARK_INTERVAL // segments_per_curve + 1) * LANDMARK_INTERVAL
    boundaries = (
        ranks.filter(
            f"{_LANDMARK_WEIGHT_SQL} > 0 AND (rank + {LANDMARK_INTERVAL}) % {stride}L = 0"
        )
        .select(*_SORT_COLUMNS)
        .toArrow()
    )
    segment_sql = f"passed - curve * {length // stride}"
    segment_vectors = _project_onto_curves(
        curves, points, np.sort(_to_sort_keys(boundaries))
    ).select(
        *_SORT_COLUMNS,
        "code",
        *named_exprs(rank=f"({segment_sql}) * {stride}L", stretch=segment_sql),
    )
    first_sql = f"greatest(rank - {window}L, 0) DIV {stride}L"
    last_sql = f"least(rank + {window}L, {length}L) DIV {stride}L"
    segment_queries = ranks.filter("is_indexed = 0").select(
        "*", *named_exprs(stretch=f"explode(sequence({first_sql}, {last_sql}))")
    )
    task_counts = (
        segment_queries.groupBy("curve", "stretch")
        .agg(*named_exprs(lanes=f"ceil(count(1) / {QUERIES_PER_TASK})"))
        .toArrow()
    )
    task_offsets = lengths_to_offsets(task_counts["lanes"].to_numpy())
    task_lookup = points.sparkSession.createDataFrame(
        task_counts.append_column("first_task", pa.array(task_offsets[:-1]))
    )
    salt_sql = "explode(if(is_indexed = 0, array(pmod(xxhash64(vec_id), lanes)), sequence(0L, lanes - 1)))"
    return (
        segment_queries.unionByName(segment_vectors)
        .join(broadcast(task_lookup), ["curve", "stretch"])
        .select("*", *named_exprs(lane=salt_sql))
        .select(
            *_SORT_COLUMNS[1:],
            "code",
            "rank",
            *named_exprs(task="int(first_task + lane)"),
        )
        .repartitionById(int(task_offsets[-1]), "task")
        .sortWithinPartitions("is_indexed", "key", "same", "vec_id")
        .select(
            "is_indexed",
            "vec_id",
            "same",
            "code",
            "rank",
            *named_exprs(places=_LANDMARK_WEIGHT_SQL),
        )
    )


def _score_top_candidates(
    candidates: DataFrame, points: DataFrame, queries: DataFrame, count: int
) -> DataFrame:
    """Deduplicate candidates across windows and compute exact distances for those that may be in the top ``count``."""
    deduplicated = candidates.repartition("query_id").dropDuplicates(
        ["query_id", "vec_id"]
    )
    window_spec = "PARTITION BY query_id ORDER BY most ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    flagged = deduplicated.select(
        "*",
        *named_exprs(
            is_beaten=f"least > nth_value(most, {count}) OVER ({window_spec})"
        ),
    )
    top_candidates = materialize(
        flagged.filter("is_beaten IS NOT TRUE").select("query_id", "vec_id")
    )
    squared_diffs_sql = (
        "zip_with(embedding, asked, (x, y) -> (double(x) - y) * (double(x) - y))"
    )
    return (
        top_candidates.join(points, "vec_id")
        .join(
            queries.selectExpr("vec_id AS query_id", "embedding AS asked"), "query_id"
        )
        .select(
            "query_id",
            "vec_id",
            *named_exprs(
                score=f"sqrt(aggregate({squared_diffs_sql}, 0D, (total, x) -> total + x))"
            ),
        )
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 10,
    recall: float = 0.96,
    curves: int = 8,
    dimensions: int = 8,
    fit_rows: int = 2048,
    trial_queries: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return each query's ``count`` approximate nearest neighbours, with ``rank`` and Euclidean distance as ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its own id, and ties
    go to the smaller id. The curves are fitted on at most ``fit_rows`` vectors. The ``window`` is calibrated to the
    target ``recall`` on at most ``trial_queries`` queries, and ``trial_recall`` is the recall achieved on them.

    A row is dropped if its id is null, or if its vector is null, is zero, has a null or non-finite component, or does
    not have the most common dimension. For duplicate ids, the smallest vector is kept. The result is empty if there are
    no queries or no vectors.
    """
    points, valid_queries = _clean_vectors(vectors, is_indexed=True), materialize(
        _clean_vectors(queries, is_indexed=False)
    )
    aggregates = named_exprs(
        indexed="sum(is_indexed)",
        asking="count_if(is_indexed = 0)",
        length=f"sum({_LANDMARK_WEIGHT_SQL})",
    )
    stats_by_dim = (
        points.unionByName(valid_queries)
        .groupBy(*named_exprs(components="size(embedding)"))
        .agg(*aggregates)
    )
    dim_stats = stats_by_dim.orderBy(desc("indexed"), "components").first()
    if not (dim_stats and dim_stats.indexed and dim_stats.asking):
        scored = vectors.sparkSession.createDataFrame([], _NEIGHBOURS_SCHEMA)
        window = MIN_WINDOW
        trial_recall = 1.0
    else:
        points, valid_queries = (
            df.filter(size("embedding") == dim_stats.components)
            for df in (points, valid_queries)
        )
        fitted_curves = Curves.fit(
            _to_embedding_matrix(_sample_vectors(points, fit_rows, seed)),
            curves,
            dimensions,
            seed,
        )
        ground_truth = materialize(
            exact_neighbours(
                _sample_vectors(valid_queries, trial_queries, seed), points, count
            )
        )
        ranks = materialize(
            _rank_along_curves(
                fitted_curves, points, valid_queries, ground_truth, dim_stats.length
            )
        )
        window, trial_recall = _calibrate_window(ground_truth, ranks, recall, count)
        segments = _partition_by_segment(
            fitted_curves, points, ranks, dim_stats.length, window
        )
        candidates = segments.mapInArrow(
            partial(_search_segment, window=window, count=count),
            _DISTANCE_BOUNDS_SCHEMA,
        )
        scored = _score_top_candidates(candidates, points, valid_queries, count)
    return _rerank(scored, count).select(
        "*", *named_exprs(window=f"{window}L", trial_recall=f"{trial_recall}D")
    )
