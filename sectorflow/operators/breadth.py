"""Aggregate stock days into market statistics by segment, sector and period."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sectorflow.functions.expressions import named_exprs
from sectorflow.functions.market import advance_ratio, compound_growth
from sectorflow.operators.groups import aggregate_id_bitmaps


def compute_segment_changes(stock_days: DataFrame) -> DataFrame:
    """Compute the mean price change and the volume change per session, separately by market and by sector."""
    partial_aggs = named_exprs(
        stocks="count(1)",
        changes="count(change_pct)",
        change="sum(change_pct)",
        volume="sum(volume)",
    )
    mean_change_sql = "try_divide(sum(change), sum(changes))"
    previous_volume_sql = (
        "lag(volume) OVER (PARTITION BY dimension, segment ORDER BY trade_date)"
    )
    return (
        stock_days.groupBy("trade_date", "market", "sector")
        .agg(*partial_aggs)
        .selectExpr(
            "*",
            "stack(2, 'market', coalesce(market, ''), 'sector', sector) AS (dimension, segment)",
        )
        .groupBy("trade_date", "dimension", "segment")
        .agg(
            *named_exprs(
                stocks="sum(stocks)",
                mean_change_pct=mean_change_sql,
                volume="sum(volume)",
            )
        )
        .withColumn(
            "volume_change_pct",
            expr(f"100 * (try_divide(volume, {previous_volume_sql}) - 1)"),
        )
    )


def compute_advance_decline_lines(stock_days: DataFrame) -> DataFrame:
    """Compute advancers, decliners and their cumulative difference per sector. Sector ``''`` is the whole market."""
    cumulative_net_sql = (
        "sum(advancers - decliners) OVER (PARTITION BY sector ORDER BY trade_date)"
    )
    return (
        stock_days.groupBy("trade_date", "sector")
        .agg(
            *named_exprs(
                advancers="count_if(advancing)", decliners="count_if(NOT advancing)"
            )
        )
        .withColumn("sector", expr("explode(array(sector, ''))"))
        .groupBy("trade_date", "sector")
        .agg(*named_exprs(advancers="sum(advancers)", decliners="sum(decliners)"))
        .withColumns(
            {"advance_ratio": advance_ratio(), "breadth_line": expr(cumulative_net_sql)}
        )
    )


def _explode_periods(df: DataFrame) -> DataFrame:
    periods_sql = "stack(2, 'week', date_sub(trade_date, weekday(trade_date)), 'month', trunc(trade_date, 'month'))"
    return df.selectExpr("*", f"{periods_sql} AS (period_kind, period_start)")


def rank_sectors_by_period(
    stock_days: DataFrame, index_returns: DataFrame
) -> DataFrame:
    """Rank sectors by turnover per week and month, with session and stock counts and the compounded index return."""
    group_keys = ["period_kind", "period_start", "sector"]
    # Use a bitmask with one bit per day of the period to count distinct sessions in the same pass as distinct stocks.
    day_bitmask_sql = "bit_or(shiftleft(1L, datediff(trade_date, period_start)))"
    period_totals = (
        aggregate_id_bitmaps(
            _explode_periods(stock_days),
            group_keys,
            "stock_id",
            day_bits=day_bitmask_sql,
            turnover="sum(turnover)",
        )
        .groupBy(*group_keys)
        .agg(
            *named_exprs(
                sessions="bigint(bit_count(bit_or(day_bits)))",
                stocks="sum(ids)",
                turnover="sum(turnover)",
            )
        )
    )
    rank_sql = "bigint(rank() OVER (PARTITION BY period_kind, period_start ORDER BY turnover DESC))"
    compounded_return = 100 * (compound_growth("index_return") - 1)
    period_returns = (
        _explode_periods(index_returns)
        .groupBy(*group_keys)
        .agg(compounded_return.alias("index_return"))
    )
    return period_totals.withColumn("turnover_rank", expr(rank_sql)).join(
        period_returns, group_keys, "left"
    )
