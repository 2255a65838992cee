"""Sector turnover concentration, using exact order statistics without sorting any whole group.

Each group's values are aggregated into histogram buckets. Running totals identify the few buckets that contain the
top stocks, the median and the 50% point of cumulative turnover. Only those buckets are refined: they are split
repeatedly while any is oversized, and finally resolved into distinct values.
"""

from pyspark.sql import DataFrame

from sectorflow.functions.expressions import named_exprs
from sectorflow.operators.groups import GroupLookup
from sectorflow.sources.scratch import materialize

TOP_STOCKS = 5
BUCKETS_PER_DOUBLING = 4
NUM_SUB_BUCKETS = 1024
MAX_BUCKET_ROWS = 100_000

_GROUP_KEYS = ["trade_date", "sector"]
_GROUP_WINDOW = f"PARTITION BY {', '.join(_GROUP_KEYS)}"
_BUCKET_AGGREGATES = {
    "low": "min(turnover)",
    "high": "max(turnover)",
    "n": "count(1)",
    "amount": "sum(turnover)",
}
_MEDIAN_RANKS = ("(stocks + 1) div 2", "stocks div 2 + 1")


def _contains_rank(rank: str) -> str:
    return f"{rank} BETWEEN n_above + 1 AND n_above + n"


def _filter_relevant_buckets(buckets: DataFrame) -> DataFrame:
    """Compute running totals within each ``parent``, highest bucket first, and keep the buckets a statistic needs."""
    descending_window = f"{_GROUP_WINDOW}, parent ORDER BY high DESC"
    preceding_window = (
        f"({descending_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    running_totals = {
        f"{name}_above": f"{name}_above + coalesce(sum({name}) OVER {preceding_window}, 0)"
        for name in ("n", "amount")
    }
    passthrough_columns = [
        column for column in buckets.columns if column not in running_totals
    ]
    is_halfway = f"2 * amount_above < total AND coalesce(2 * lead(amount_above) OVER ({descending_window}) >= total, true)"
    return (
        buckets.select(*passthrough_columns, *named_exprs(**running_totals))
        .select("*", *named_exprs(is_halfway=is_halfway))
        .filter(
            " OR ".join(
                [
                    f"n_above < {TOP_STOCKS}",
                    "is_halfway",
                    *map(_contains_rank, _MEDIAN_RANKS),
                ]
            )
        )
        .drop("parent", "piece", "is_halfway")
    )


def _build_initial_buckets(stock_days: DataFrame) -> DataFrame:
    buckets = stock_days.groupBy(
        *_GROUP_KEYS,
        *named_exprs(piece=f"floor(log2(turnover) * {BUCKETS_PER_DOUBLING})"),
    ).agg(*named_exprs(**_BUCKET_AGGREGATES, squares="sum(turnover * turnover)"))
    total_columns = {"stocks": "n", "total": "amount", "squares": "squares"}
    return _filter_relevant_buckets(
        buckets.select(
            *_GROUP_KEYS,
            *_BUCKET_AGGREGATES,
            *named_exprs(
                **{
                    name: f"sum({column}) OVER ({_GROUP_WINDOW})"
                    for name, column in total_columns.items()
                }
            ),
            *named_exprs(parent="0D", n_above="0L", amount_above="0D"),
        )
    )


def _split_buckets(
    stock_days: DataFrame, buckets: GroupLookup, sub_bucket_sql: str
) -> DataFrame:
    bucketed_rows = buckets.join_to(stock_days).filter("turnover BETWEEN low AND high")
    inherited_columns = [
        *_GROUP_KEYS,
        "stocks",
        "total",
        "squares",
        "n_above",
        "amount_above",
    ]
    sub_buckets = bucketed_rows.groupBy(
        *inherited_columns, *named_exprs(parent="high", piece=sub_bucket_sql)
    )
    return _filter_relevant_buckets(
        sub_buckets.agg(*named_exprs(**_BUCKET_AGGREGATES, first_id="min(stock_id)"))
    )


def compute_concentration(
    stock_days: DataFrame, crowded: int = MAX_BUCKET_ROWS
) -> DataFrame:
    """Compute the top-five share, Herfindahl index and median turnover per session and sector.

    Only stock days with positive turnover count. ``crowded`` is the bucket row count that, when exceeded, triggers
    another round of splitting.
    """
    stock_days = materialize(stock_days.filter("turnover > 0"))
    buckets = GroupLookup(_build_initial_buckets(stock_days), _GROUP_KEYS)
    equal_width_bucket_sql = (
        f"floor(try_divide(turnover - low, high - low) * {NUM_SUB_BUCKETS})"
    )
    while not buckets.frame.filter(f"n > {crowded} AND low < high").isEmpty():
        buckets = GroupLookup(
            _split_buckets(stock_days, buckets, equal_width_bucket_sql), _GROUP_KEYS
        )
    middle_sum_sql = " + ".join(
        f"max(if({_contains_rank(rank)}, high, NULL))" for rank in _MEDIAN_RANKS
    )
    stocks_for_half_sql = "n_above + ceil(least(n, (total / 2 - amount_above) / high))"
    return (
        _split_buckets(stock_days, buckets, "turnover")
        .groupBy(*_GROUP_KEYS)
        .agg(
            *named_exprs(
                stocks="max(stocks)",
                turnover="max(total)",
                top_stock_id="max_by(first_id, high)",
                top_five_share=f"sum(high * greatest(least(n, {TOP_STOCKS} - n_above), 0)) / max(total)",
                herfindahl="max(squares / total / total)",
                stocks_for_half=f"max(if(2 * amount_above < total, {stocks_for_half_sql}, NULL))",
                median_turnover=f"({middle_sum_sql}) / 2",
            )
        )
    )
