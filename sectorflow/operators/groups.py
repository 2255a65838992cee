"""Skew-resistant group operations that stay distributed when one group holds a large share of all rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit, shiftright

from sectorflow.functions.expressions import named_exprs
from sectorflow.sources.scratch import materialize_and_measure

LEADERBOARD_SIZE = 5
BROADCAST_BYTES = 64 * 2**20
# Row numbering uses blocks of 2 ** 16 ids, grouped into parent blocks of 2 ** 24. 2 ** 24 parent blocks cover all ids.
BLOCK_BITS = (16, 24)


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def first_rows(
    rows: DataFrame, keys: Sequence[str], order: str, count: int, name: str = "place"
) -> DataFrame:
    """Return the first ``count`` rows of each group, numbered from 1.

    Spark applies the limit in every task before the shuffle, so no task receives a large group in full.
    """
    row_number = expr(
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order})"
    )
    return rows.withColumn(name, row_number).filter(f"{name} <= {count}")


def explode_sides(rows: DataFrame, value: str) -> DataFrame:
    """Duplicate each row for the top and bottom ``side``, with a ``score`` that is highest for that side's best row."""
    exploded = rows.select("*", *named_exprs(side="explode(array('top', 'bottom'))"))
    return exploded.withColumn("score", expr(f"if(side = 'top', {value}, -{value})"))


def select_top_and_bottom(
    rows: DataFrame, keys: Sequence[str], value: str, size: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return each group's top and bottom sectors with ``side`` and ``place``. Nulls sort last; ties break by name."""
    return first_rows(
        explode_sides(rows, value),
        [*keys, "side"],
        "score DESC NULLS LAST, sector",
        size,
    )


def with_cumulative_offsets(
    parts: DataFrame,
    keys: Sequence[str],
    position: str,
    sort_directions: Mapping[str, str],
    limit: int | None = None,
    block_bits: Sequence[int] = BLOCK_BITS,
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``size`` per group, and keep parts whose offset is below ``limit``.

    Parts are ordered by ``sort_directions`` (non-null columns mapped to ``ASC`` or ``DESC``), then by ``position``.
    Positions are unique, so a block of consecutive positions has a bounded number of parts. Each block is summed
    independently, and its start offset is computed recursively from the sizes of the preceding blocks.
    """
    if block_bits:
        block_col = f"block_{len(block_bits)}"
        partition_cols = [*keys, *sort_directions, block_col]
        sort_exprs = []
        with_block = parts.withColumn(block_col, shiftright(position, block_bits[0]))
        block_sizes = with_block.groupBy(*partition_cols).agg(
            *named_exprs(size="sum(size)")
        )
        block_offsets = with_cumulative_offsets(
            block_sizes, keys, block_col, sort_directions, limit, block_bits[1:]
        ).drop("size")
        # The window already requires a shuffle by block, so the join shares that shuffle.
        with_base_offset = with_block.join(
            block_offsets.hint("shuffle_hash"), partition_cols
        )
    else:
        partition_cols = keys
        sort_exprs = [
            f"{column} {direction}" for column, direction in sort_directions.items()
        ]
        with_base_offset = parts.withColumn("before", lit(0))
    running_sum_sql = f"sum(size) OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY {', '.join([*sort_exprs, position])})"
    with_offset = with_base_offset.select(
        *parts.columns, *named_exprs(before=f"before + {running_sum_sql} - size")
    )
    return with_offset if limit is None else with_offset.filter(f"before < {limit}")


def with_row_numbers(
    lines: DataFrame,
    keys: Sequence[str],
    sort_directions: Mapping[str, str] | None = None,
    limit: int | None = None,
    block_bits: Sequence[int] = BLOCK_BITS,
) -> DataFrame:
    """Add ``row_no`` per group, ordered by ``sort_directions`` then ``line_id``, and keep the first ``limit`` rows."""
    with_offset = with_cumulative_offsets(
        lines.withColumn("size", lit(1)),
        keys,
        "line_id",
        sort_directions or {},
        limit,
        block_bits,
    )
    return with_offset.select(*lines.columns, *named_exprs(row_no="before + 1"))


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows with potentially skewed keys to a lookup aggregated by those keys.

    Adaptive query execution splits a hot key only if both sides come directly from a shuffle, but an aggregate
    carries its own output partitioning. A no-op ``coalesce`` hides that partitioning from the planner.
    """
    return rows.join(lookup.coalesce(2**20), list(keys), how)


class GroupLookup:
    """A materialized lookup table with a few rows per group, broadcast only if its estimated size is small enough."""

    def __init__(self, lookup: DataFrame, keys: Sequence[str]):
        string_sizes = [
            f"coalesce(octet_length({name}), 0)"
            for name, dtype in lookup.dtypes
            if dtype == "string"
        ]
        array_sizes = [
            f"4 * coalesce(array_size({name}), 0)"
            for name, dtype in lookup.dtypes
            if dtype == "array<int>"
        ]
        row_bytes_sql = " + ".join(
            [str(8 * (len(lookup.columns) + 1)), *string_sizes, *array_sizes]
        )
        self.keys = list(keys)
        self.frame, self._size = materialize_and_measure(
            lookup, f"sum({row_bytes_sql})"
        )
        self.is_small = self._size <= BROADCAST_BYTES

    def strategy(self, tables: int = 1) -> str:
        """Return the join hint for the given number of tables, each no larger than this lookup."""
        return "broadcast" if tables * self._size <= BROADCAST_BYTES else "merge"

    def filter(self, rows: DataFrame, how: str = "left_semi") -> DataFrame:
        """Return exactly the rows whose keys are in the lookup, or with ``left_anti`` those whose keys are not."""
        return rows.join(self.frame.hint(self.strategy()), self.keys, how).select(
            *rows.columns
        )

    def join_to(self, rows: DataFrame, spread_by: str = "stock_id") -> DataFrame:
        """Join the lookup to ``rows``, using a salted join if it is too large to broadcast."""
        if self.is_small:
            return rows.join(broadcast(self.frame), self.keys)
        salted_rows = rows.withColumn(
            "salt", expr(f"pmod(hash({spread_by}), {get_shuffle_partitions(rows)})")
        )
        salted_lookup = (
            salted_rows.select(*self.keys, "salt")
            .distinct()
            .join(self.frame, self.keys)
        )
        return salted_rows.join(salted_lookup, [*self.keys, "salt"]).drop("salt")

    def prefilter(self, rows: DataFrame) -> DataFrame:
        """Drop unmatched rows if that needs no shuffle. This is only an optimization, so unmatched rows may remain."""
        return (
            rows.join(broadcast(self.frame), self.keys, "left_semi")
            if self.is_small
            else rows
        )


def find_skewed_keys(
    rows: DataFrame, keys: Sequence[str], most: int
) -> GroupLookup | None:
    """Return the non-null keys, if any, whose row count exceeds ``most`` or the average per shuffle partition."""
    key_counts, total_rows = materialize_and_measure(
        rows.groupBy(*keys).count().dropna(), "sum(count)"
    )
    skewed_keys = key_counts.filter(
        f"count > {min(most, total_rows // get_shuffle_partitions(rows))}"
    ).drop("count")
    return None if skewed_keys.isEmpty() else GroupLookup(skewed_keys, keys)


def aggregate_id_bitmaps(
    rows: DataFrame, keys: Sequence[str], id_column: str, **aggregates: str
) -> DataFrame:
    """Pre-aggregate rows so that summing ``ids`` gives each group's exact count of distinct non-null ids.

    Each block of 64 consecutive ids shares one bitmap, so far fewer rows are shuffled than for a distinct count.
    """
    bitmap_sql = f"bit_or(shiftleft(1L, int({id_column} & 63)))"
    return rows.groupBy(
        *keys, *named_exprs(id_block=f"shiftright({id_column}, 6)")
    ).agg(*named_exprs(ids=f"coalesce(bit_count({bitmap_sql}), 0)", **aggregates))
