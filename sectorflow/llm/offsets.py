"""Global running totals (prefix sums) without a single-partition sort."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    expr,
    from_json,
    get,
    lit,
    spark_partition_id,
    when,
)

from sectorflow.operators.groups import get_shuffle_partitions


def _array_literal(values: list, element_type: str) -> Column:
    """Build an array literal in a single JVM call, regardless of its length."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def with_offsets(
    df: DataFrame,
    order_by: Sequence[str],
    size_sql: str,
    output_col: str,
    unit: int | None = None,
) -> DataFrame:
    """Add the sum of ``size_sql`` over all preceding rows as ``output_col``, and return the rows range-sorted.

    ``order_by`` names integer columns, sorted nulls first. Tied rows get their offsets in arbitrary order.
    ``df`` should be materialized, because the key and size columns are scanned first to find balanced key ranges. Only
    the first key and the total of each range, one per shuffle partition, are collected. The ranges are then embedded
    as literals, so a retried task assigns the same offsets.

    Ranges have roughly equal row counts. If ``unit`` is set, a row counts as one extra row per ``unit`` of its size.
    """
    sort_key = array(*(col(column).cast("long") for column in order_by))
    row_size = expr(size_sql).cast("long")
    key_sizes = df.select(*order_by, row_size.alias("_amount"))
    if unit:
        padding_sql = f"array_repeat(0L, int(_amount DIV {unit}))"
        key_sizes = key_sizes.withColumn(
            "_amount", expr(f"explode(array_append({padding_sql}, _amount))")
        )
    range_partitioned = key_sizes.repartitionByRange(
        get_shuffle_partitions(df), *order_by
    )
    ranges = sorted(
        range_partitioned.groupBy(spark_partition_id())
        .agg(F.min(sort_key), F.sum("_amount"))
        .collect()
    )
    if not ranges:
        return df.withColumn(output_col, row_size)
    _, first_keys, totals = zip(*ranges)
    lower_bounds = _array_literal(first_keys, "array<bigint>")
    search_steps = lit([2**bit for bit in reversed(range(len(ranges).bit_length()))])
    range_id = aggregate(
        search_steps,
        lit(0),
        lambda idx, step: when(
            get(lower_bounds, idx + step) <= sort_key, idx + step
        ).otherwise(idx),
    )
    partitioned = df.withColumn("_range", range_id).repartitionById(
        len(ranges), "_range"
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    range_offset = get(
        _array_literal(list(accumulate(totals, initial=0)), "bigint"), "_range"
    )
    return partitioned.withColumn(
        output_col, range_offset + F.sum(row_size).over(running_window) - row_size
    ).drop("_range")
