"""Exact Jaccard similarity self-join of documents on word shingles, using R-trees over count vectors.

Documents with identical shingle sets are deduplicated to the smallest id. These representatives are assigned to cells
(``cells``), which are sorted by set size and split into tiles of bounded byte size: many small cells share a tile, and
a large cell spans several. Each task takes one tile, or two with compatible set sizes, and indexes their count vectors
(``count_tree``). Only documents in candidate pairs that pass the tree's bound are joined to their texts to compute the
exact overlap. Spark then merges the task results into connected components. When only the groups are needed, the join
skips tiles already known to be in the same group, and tiles of two large groups that share too few shingles. This keeps
the cost of large near-duplicate clusters linear rather than quadratic.

Documents are keyed by ``doc_id``. If several rows share an id, only the one with the smallest text hash is used; rows
with a null id are dropped. A null text, or one without words, has an empty set and matches nothing. Other columns are
not read, and empty input produces empty output.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from sectorflow.functions.expressions import named_exprs
from sectorflow.functions.workers import register_pickle_by_value
from sectorflow.llm.batches import lengths_to_offsets, valid_utf8_sql
from sectorflow.llm.cells import assign_cells, summarize_sets
from sectorflow.llm.columns import PassthroughColumns
from sectorflow.llm.count_tree import CountTree, meets_threshold, unpack_vectors
from sectorflow.llm.offsets import with_offsets
from sectorflow.llm.shingles import RaggedSets, build_shingle_sets
from sectorflow.operators.groups import GroupLookup, first_rows, join_lookup
from sectorflow.operators.lineage import find_connected_components
from sectorflow.sources.scratch import materialize

register_pickle_by_value(__name__)

TILE_BYTES = 4 * 2**20
# Per-document overhead added to the text size, which limits a tile to about a thousand documents.
ENTRY_BYTES = 4096
_VERSION_SQL = "xxhash64(text)"
_TASK_KEYS = ("first", "second")
_SIZE_BOUNDS = {"least": "min(n_shingles)", "most": "max(n_shingles)"}
_STARS_SCHEMA = "node long, parent long, links long"
# Size class (``standing``) of a group within a cell. A large group fills a tile; the core is the largest such group.
_SMALL, _LARGE, _CORE = range(3)
_TILE_SECTION_KEYS = ["cell", "tile", "standing", "section"]
_SECTION_SUMMARY_SCHEMA = (
    "cell long, tile long, standing int, section long, usual array<long>, unusual long"
)
_DIFFERENT_ROOTS_SQL = "coalesce(root != other_root, true)"


@dataclass(frozen=True)
class _Matches:
    """Matching pairs within a task, as indices into ``rows``."""

    rows: pa.Table
    left: np.ndarray
    right: np.ndarray
    similarity: np.ndarray


def _find_candidate_pairs(
    rows: pa.Table, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    tiles = rows["tile"].to_numpy()
    # Pairs within a tile are handled by that tile's single-tile task.
    sides = tiles - tiles.min() if np.ptp(tiles) else np.arange(len(rows))
    left, right = CountTree(
        unpack_vectors(rows["counts"]), rows["cell"].to_numpy(), sides
    ).candidates(threshold)
    # Two sets can share several cells, so deduplicate by keeping the pair only in the first.
    cells = rows["cells_so_far"].combine_chunks()
    is_first = (
        RaggedSets(
            cells.flatten().to_numpy(), lengths_to_offsets(cells.value_lengths())
        ).overlaps(left, right)
        == 1
    )
    return left[is_first], right[is_first]


def _filter_rows_with_candidates(rows: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the rows that are in a candidate pair. Recomputing the pairs later is cheaper than shuffling them."""
    return rows.take(np.union1d(*_find_candidate_pairs(rows, threshold)))


def _find_matches(rows: pa.Table, width: int, threshold: Fraction) -> _Matches:
    sets, (left, right) = build_shingle_sets(
        rows["text"].combine_chunks(), width
    ), _find_candidate_pairs(rows, threshold)
    overlap = sets.overlaps(left, right)
    size_sum = sets.sizes[left] + sets.sizes[right]
    is_match = meets_threshold(threshold, overlap, size_sum)
    return _Matches(
        rows,
        left[is_match],
        right[is_match],
        (overlap / (size_sum - overlap))[is_match],
    )


def _to_pairs(found: _Matches) -> pa.Table:
    pair_ids = found.rows["doc_id"].to_numpy()[np.stack([found.left, found.right])]
    return pa.table(
        {
            "left_id": pair_ids.min(axis=0),
            "right_id": pair_ids.max(axis=0),
            "similarity": found.similarity,
        }
    )


def _to_stars(found: _Matches) -> pa.Table:
    """Collapse the edges to one row per matched document, with its degree and the smallest id in its component."""
    ids, first_indices, nodes = np.unique(
        found.rows["doc_id"].to_numpy(), return_index=True, return_inverse=True
    )
    src = nodes[np.append(found.left, found.right)]
    dst = nodes[np.append(found.right, found.left)]
    roots = np.arange(len(ids))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    degrees = np.bincount(
        src, found.rows["copies"].to_numpy()[first_indices][dst], len(ids)
    ).astype(np.int64)
    return pa.table({"node": ids, "parent": ids[roots], "links": degrees}).filter(
        degrees > 0
    )


def _join_details(entries: DataFrame, details: DataFrame) -> DataFrame:
    """Join one row of ``details`` to each entry, dropping duplicates caused by repeated input rows."""
    return entries.hint("shuffle_hash").join(details, ["doc_id", "version"]).distinct()


def _build_adjacent_tile_tasks(tiles: DataFrame) -> DataFrame:
    """Build tasks that pair each tile of a cell with itself and with the next tile."""
    cell_tiles = tiles.select("cell", "tile").distinct()
    tile_pairs = cell_tiles.selectExpr(
        "cell", "tile AS first", "explode(array(tile, tile + 1)) AS second"
    )
    return tile_pairs.join(
        cell_tiles.withColumnRenamed("tile", "second"), ["cell", "second"], "left_semi"
    )


def _size_filter_sql(threshold: Fraction) -> str:
    numerator, denominator = threshold.as_integer_ratio()
    return f"most * {denominator} >= other_least * {numerator} AND other_most * {denominator} >= least * {numerator}"


def _build_size_compatible_tasks(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Build tasks that pair each tile of a cell with itself and with every later tile that passes the size filter."""
    # Top level of the index: the range of set sizes for each cell and tile.
    size_ranges = tiles.groupBy("cell", "tile").agg(*named_exprs(**_SIZE_BOUNDS))
    other_ranges = size_ranges.toDF("cell", "second", "other_least", "other_most")
    tile_pairs = size_ranges.withColumnRenamed("tile", "first").join(
        other_ranges, "cell"
    )
    return tile_pairs.filter(
        f"first <= second AND {_size_filter_sql(threshold)}"
    ).select("cell", *_TASK_KEYS)


def _select_oversized_cells(tiles: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the entries of cells that span more than two tiles, each with the current ``root`` of its group."""
    cells = (
        tiles.groupBy("cell")
        .agg(*named_exprs(reach="max(tile) - min(tile)"))
        .filter("reach > 1")
        .select("cell")
    )
    return (
        join_lookup(tiles, cells, ["cell"])
        .join(roots.selectExpr("node AS doc_id", "parent AS root"), "doc_id", "left")
        .withColumn("root", coalesce("root", "doc_id"))
    )


def _assign_sections(entries: DataFrame, tile_bytes: int) -> DataFrame:
    """Add each entry's group size class (``standing``) and ``section``: the root for large groups, 0 for small ones."""
    group_sizes = entries.groupBy("cell", "root").agg(
        *named_exprs(weight=f"sum(bytes + {ENTRY_BYTES})")
    )
    size_class_sql = f"if(row_number() OVER (PARTITION BY cell ORDER BY weight DESC, root) = 1, {_CORE}, {_LARGE})"
    large_groups = group_sizes.filter(f"weight >= {tile_bytes}").select(
        "cell", "root", *named_exprs(standing=size_class_sql, section="root")
    )
    return (
        join_lookup(entries, large_groups, ["cell", "root"], "left")
        .fillna({"standing": _SMALL, "section": 0})
        .drop("root")
    )


def _summarize_section(rows: pa.Table, width: int) -> pa.Table:
    """Summarize a group's sets within one tile.

    ``usual`` lists the shingles found in a majority of the sets; ``unusual`` is the maximum number of others in any set.
    """
    sets = build_shingle_sets(rows["text"].combine_chunks(), width)
    shingles, inverse, doc_freqs = np.unique(
        sets.items, return_inverse=True, return_counts=True
    )
    is_common = 2 * doc_freqs > len(rows)
    max_uncommon = np.bincount(sets.owners[~is_common[inverse]], minlength=1).max()
    return pa.table(
        {name: rows[name][:1] for name in _TILE_SECTION_KEYS}
        | {"usual": [shingles[is_common]], "unusual": [max_uncommon]}
    )


def _build_cross_group_tasks(
    tiles: DataFrame, summaries: DataFrame, threshold: Fraction
) -> DataFrame:
    """Build tasks that may contain cross-group matches, with each large group's root and the ``shared`` count.

    ``shared`` counts the ``usual`` shingles found on both sides. Any further overlap between two sets must come from
    their ``unusual`` shingles. If either side is missing from ``summaries``, only the size filter applies.
    """
    section_stats = (
        tiles.groupBy(*_TILE_SECTION_KEYS)
        .agg(*named_exprs(**_SIZE_BOUNDS))
        .join(summaries, _TILE_SECTION_KEYS, "left")
    )
    sections = materialize(
        section_stats.withColumn(
            "root", expr(f"if(standing = {_SMALL}, NULL, section)")
        )
    )
    other_sections = sections.toDF(
        *(name if name == "cell" else f"other_{name}" for name in sections.columns)
    )
    numerator, denominator = threshold.as_integer_ratio()
    overlap_filter_sql = f"(shared + unusual + other_unusual) * {denominator + numerator} >= (least + other_least) * {numerator}"
    return (
        sections.filter(f"standing != {_CORE}")
        .join(other_sections, "cell")
        .filter(
            f"tile <= other_tile AND {_DIFFERENT_ROOTS_SQL} AND {_size_filter_sql(threshold)}"
        )
        .withColumn("shared", expr("array_size(array_intersect(usual, other_usual))"))
        .filter(f"coalesce({overlap_filter_sql}, true)")
        .select(
            "cell",
            *named_exprs(first="tile", second="other_tile"),
            "root",
            "other_root",
            "shared",
        )
    )


def _select_best_tasks(tasks: DataFrame) -> DataFrame:
    """For each pair of large groups with multiple tasks, select the task most likely to find a match."""
    group_pairs = tasks.filter("root != other_root").groupBy(
        "cell", "root", "other_root"
    )
    best_tasks = group_pairs.agg(
        *named_exprs(task="max(struct(shared, first, second))", tasks="count(1)")
    ).filter("tasks > 1")
    return best_tasks.select("cell", "task.first", "task.second").distinct()


def _drop_merged_group_tasks(tasks: DataFrame, roots: DataFrame) -> DataFrame:
    """Drop tasks between large groups that have since been merged according to ``roots``."""
    large_group_tasks = tasks.filter("root != other_root")
    for root_col in ("root", "other_root"):
        with_parents = join_lookup(
            large_group_tasks,
            roots.selectExpr(f"node AS {root_col}", "parent"),
            [root_col],
            "left",
        )
        large_group_tasks = with_parents.withColumn(
            root_col, coalesce("parent", root_col)
        ).drop("parent")
    return tasks.filter("root IS NULL OR other_root IS NULL").unionByName(
        large_group_tasks.filter(_DIFFERENT_ROOTS_SQL)
    )


def _stars_to_edges(stars: DataFrame) -> DataFrame:
    return stars.filter("parent < node").select("node", "parent")


class JaccardJoin:
    """Self-join that matches documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Words are split on ASCII whitespace, and only A-Z are lowercased. ``membership`` holds each document's
    ``n_shingles``, the ``representative`` of all documents with the same set, and their count as ``copies``.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        tile_bytes: int = TILE_BYTES,
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0 and at most 1"
            )
        self.width = width
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        self._texts = docs.filter("doc_id IS NOT NULL").select(
            *named_exprs(
                doc_id="bigint(doc_id)",
                version=_VERSION_SQL,
                text=valid_utf8_sql("text"),
            )
        )
        summaries = materialize(summarize_sets(self._texts, width, self.threshold))
        self.membership = materialize(self._merge_copies(summaries))
        self._tile_bytes = tile_bytes
        self._tiles = self._cut_tiles(
            self._entries(assign_cells(summaries, self.threshold)), "cell"
        )
        self._vectors = summaries.select("doc_id", "version", "counts")

    @staticmethod
    def _merge_copies(summaries: DataFrame) -> DataFrame:
        deduplicated = summaries.groupBy("doc_id").agg(
            *named_exprs(row="min(struct(version, bytes, size, fingerprint))")
        )
        # Empty sets are not treated as duplicates of each other.
        sets = deduplicated.select(
            "doc_id", "row.*", *named_exprs(apart="if(row.size = 0, doc_id, 0)")
        )
        duplicate_groups = sets.groupBy("fingerprint", "apart").agg(
            *named_exprs(representative="min(doc_id)", copies="count(1)")
        )
        merged = join_lookup(sets, duplicate_groups, ["fingerprint", "apart"])
        return merged.selectExpr(
            "doc_id",
            "size AS n_shingles",
            "representative",
            "copies",
            "version",
            "bytes",
        )

    def _entries(self, cell_assignments: DataFrame) -> DataFrame:
        """Return one row per representative and cell, excluding cells with a single representative."""
        cells_by_doc = cell_assignments.groupBy("doc_id").agg(
            *named_exprs(cells="sort_array(collect_list(cell))")
        )
        entries = (
            materialize(
                cells_by_doc.join(
                    self.membership.filter("doc_id = representative"), "doc_id"
                )
            )
            .selectExpr("*", "posexplode(cells) AS (at, cell)")
            .withColumn("cells_so_far", expr("slice(cells, 1, at + 1)"))
            .drop("cells", "at", "representative")
        )
        shared_cells = (
            entries.groupBy("cell").count().filter("count > 1").select("cell")
        )
        return join_lookup(entries, shared_cells, ["cell"])

    def _cut_tiles(self, entries: DataFrame, *section_cols: str) -> DataFrame:
        sort_cols = [*section_cols, "n_shingles", "doc_id"]
        offset_entries = with_offsets(
            materialize(entries), sort_cols, f"bytes + {ENTRY_BYTES}", "before"
        )
        return materialize(
            offset_entries.withColumn(
                "tile", expr(f"before DIV {self._tile_bytes}")
            ).drop("before")
        )

    def _search(
        self,
        tiles: DataFrame,
        tasks: DataFrame,
        texts: DataFrame,
        to_table: Callable[[_Matches], pa.Table],
        schema: str,
    ) -> DataFrame:
        width, threshold = self.width, self.threshold
        task_tiles = tasks.selectExpr(
            "*", "explode(array_distinct(array(first, second))) AS tile"
        )
        with_vectors = _join_details(
            tiles.drop("bytes").join(task_tiles, ["cell", "tile"]), self._vectors
        )
        candidates = with_vectors.groupBy(*_TASK_KEYS).applyInArrow(
            lambda rows: _filter_rows_with_candidates(rows, threshold),
            with_vectors.schema,
        )
        with_texts = _join_details(candidates, texts).groupBy(*_TASK_KEYS)
        return with_texts.applyInArrow(
            lambda rows: to_table(_find_matches(rows, width, threshold)), schema
        )

    def _search_all(
        self, to_table: Callable[[_Matches], pa.Table], schema: str
    ) -> DataFrame:
        tasks = _build_size_compatible_tasks(self._tiles, self.threshold)
        return self._search(self._tiles, tasks, self._texts, to_table, schema)

    def pairs(self) -> DataFrame:
        """Return each matching pair of representatives as ``left_id``, the greater ``right_id``, and ``similarity``."""
        return self._search_all(
            _to_pairs, "left_id long, right_id long, similarity double"
        )

    def _settle(self, oversized_entries: DataFrame, roots: DataFrame) -> DataFrame:
        """Return the roots updated with all cross-group matches in the oversized cells.

        The cells are re-tiled by group. For each pair of large groups the most promising task runs first, since a
        single match merges the groups and makes their remaining tasks unnecessary.
        """
        width = self.width
        tiles = self._cut_tiles(
            _assign_sections(oversized_entries, self._tile_bytes),
            "cell",
            "standing",
            "section",
        )
        texts = GroupLookup(tiles.select("doc_id").distinct(), ["doc_id"]).prefilter(
            self._texts
        )
        multi_group_cells = (
            tiles.filter(f"standing = {_LARGE}").select("cell").distinct()
        )
        large_group_docs = _join_details(
            join_lookup(
                tiles.filter(f"standing != {_SMALL}"), multi_group_cells, ["cell"]
            ),
            texts,
        )
        summaries = large_group_docs.groupBy(*_TILE_SECTION_KEYS).applyInArrow(
            lambda rows: _summarize_section(rows, width), _SECTION_SUMMARY_SCHEMA
        )
        cross_group_tasks = materialize(
            _build_cross_group_tasks(tiles, summaries, self.threshold)
        )

        def compute_updated_roots(tasks: DataFrame) -> DataFrame:
            return find_connected_components(
                roots.union(
                    _stars_to_edges(
                        self._search(tiles, tasks, texts, _to_stars, _STARS_SCHEMA)
                    )
                )
            )

        if not (
            best_tasks := materialize(_select_best_tasks(cross_group_tasks))
        ).isEmpty():
            roots = compute_updated_roots(best_tasks)
            cross_group_tasks = _drop_merged_group_tasks(cross_group_tasks, roots)
        remaining_tasks = materialize(
            cross_group_tasks.select("cell", *_TASK_KEYS).distinct()
        )
        return (
            roots
            if remaining_tasks.isEmpty()
            else compute_updated_roots(remaining_tasks)
        )

    def groups(self) -> DataFrame:
        """Return each document's ``n_shingles`` and ``component_id``, like ``components``, without finding every edge.

        Adjacent tiles are searched first, which fully resolves the small cells and connects most near-duplicates. In
        larger cells, only matches between different groups can then affect the result.
        """
        adjacent_stars = self._search(
            self._tiles,
            _build_adjacent_tile_tasks(self._tiles),
            self._texts,
            _to_stars,
            _STARS_SCHEMA,
        )
        roots = find_connected_components(_stars_to_edges(adjacent_stars))
        if not (
            oversized_entries := materialize(
                _select_oversized_cells(self._tiles, roots)
            )
        ).isEmpty():
            roots = self._settle(oversized_entries, roots)
        with_roots = self.membership.join(
            roots.withColumnRenamed("node", "representative"), "representative", "left"
        )
        return with_roots.select(
            "doc_id",
            "n_shingles",
            *named_exprs(component_id="coalesce(parent, representative)"),
        )

    def components(self) -> DataFrame:
        """Return each document's ``n_shingles``, ``component_id`` (smallest connected id) and degree (``n_links``)."""
        stars = materialize(self._search_all(_to_stars, _STARS_SCHEMA))
        roots = find_connected_components(_stars_to_edges(stars))
        node_stats = (
            stars.unionByName(roots, allowMissingColumns=True)
            .groupBy(*named_exprs(representative="node"))
            .agg(*named_exprs(root="min(parent)", links="sum(links)"))
        )
        return join_lookup(
            self.membership, node_stats, ["representative"], "left"
        ).select(
            "doc_id",
            "n_shingles",
            *named_exprs(
                component_id="coalesce(root, representative)",
                n_links="coalesce(links, 0) + copies - 1",
            ),
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one unchanged row per group of near-duplicates: the one with the smallest id."""
    canonical_ids = (
        JaccardJoin(docs, width, threshold)
        .groups()
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    return passthrough.restore(
        first_rows(passthrough.rows, ["doc_id"], _VERSION_SQL, 1).join(
            canonical_ids, "doc_id", "left_semi"
        )
    )
