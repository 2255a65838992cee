"""Approximate statistics with known error bounds, computed from small, mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import date_format, expr, percentile_approx

from sectorflow.functions.expressions import named_exprs, filter_non_null
from sectorflow.operators.groups import first_rows

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# 2 ** 14 registers take 8 KB at most and have a standard error of 0.8%.
SKETCH_BITS = 14


def estimate_return_quantiles(quotes: DataFrame, accuracy: int = 400) -> DataFrame:
    """Estimate quantiles of current returns per session and sector. Sector ``''`` is the whole market.

    Each estimate is an observed value whose rank error is at most ``1 / accuracy`` of the group's size.
    """
    returns = filter_non_null(quotes.filter("is_current"), "change_pct")
    quantiles = percentile_approx("change_pct", list(QUANTILES.values()), accuracy)
    return (
        returns.withColumn("sector", expr("explode(array(sector, ''))"))
        .groupBy("trade_date", "sector")
        .agg(*named_exprs(quotes="count(1)"), quantiles.alias("found"))
        .selectExpr(
            "trade_date",
            "sector",
            "quotes",
            *(f"found[{i}] AS {name}" for i, name in enumerate(QUANTILES)),
        )
    )


def _filter_traded_rows(quotes: DataFrame) -> DataFrame:
    valid_quotes = quotes.filter("is_current AND stock_id IS NOT NULL")
    return filter_non_null(valid_quotes, "turnover").filter("turnover > 0")


def build_activity_sketches(quotes: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the traded stocks for each session and sector."""
    return (
        _filter_traded_rows(quotes)
        .groupBy("trade_date", "sector")
        .agg(*named_exprs(sketch=f"hll_sketch_agg(stock_id, {SKETCH_BITS})"))
    )


def active_stocks(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct count of traded stocks by month and sector, with totals as month ``all`` and sector ``''``.

    Filter the sketches first to count over any other range of sessions.
    """
    count_aggs = named_exprs(
        sessions="bigint(size(collect_set(trade_date)))",
        active_stocks="hll_sketch_estimate(hll_union_agg(sketch))",
    )
    sketches_with_month = sketches.withColumn(
        "month_label", date_format("trade_date", "yyyy-MM")
    )
    return (
        sketches_with_month.cube("month_label", "sector")
        .agg(*count_aggs)
        .fillna({"month_label": "all", "sector": ""})
    )


def find_heavy_hitters(quotes: DataFrame, k: int = 100) -> DataFrame:
    """Return the stocks with at least ``1 / k`` of their sector's monthly turnover.

    At most ``k`` stocks per group can qualify, so filtering the top ``k`` gives an exact result.
    """
    group_keys = ["month_start", "sector"]
    stock_totals = (
        _filter_traded_rows(quotes)
        .groupBy(
            *named_exprs(month_start="trunc(trade_date, 'month')"), "sector", "stock_id"
        )
        .agg(*named_exprs(estimated_turnover="sum(turnover)"))
    )
    sector_totals = stock_totals.groupBy(*group_keys).agg(
        *named_exprs(sector_turnover="sum(estimated_turnover)")
    )
    return (
        first_rows(stock_totals, group_keys, "estimated_turnover DESC, stock_id", k)
        .join(sector_totals, group_keys)
        .filter(f"estimated_turnover * {k} >= sector_turnover * (1 - 1e-9)")
        .select(*group_keys, "stock_id", "sector_turnover", "estimated_turnover")
    )
