"""The sector summary: breadth, return and turnover per market-cap band, with each sector's total and rank.

All metrics derive from ``quotes.subtotals``, which has a few rows per session and sector regardless of the number
of stocks. ``scope`` lists leading key columns for summarising several independent markets or folders in one plan.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sectorflow.functions.expressions import literal, named_exprs
from sectorflow.functions.market import weighted_mean
from sectorflow.functions.numbers import three_decimals
from sectorflow.vocabulary import TOTAL_BAND


def summarize_bands(
    subtotals: DataFrame, scope: Sequence[str] = (), turnover: str = "turnover_plain"
) -> DataFrame:
    """Aggregate advancers, decliners, cap-weighted return and integer turnover per session, sector and non-empty band.

    Unchanged stocks count as decliners. Pass ``turnover="turnover"`` to include values with thousands separators,
    which are excluded by default. The result is partitioned by session, so totals and ranks need no further shuffle.
    """
    return (
        subtotals.repartition(*scope, "trade_date")
        .groupBy(*scope, "trade_date", "sector", "cap_band")
        .agg(
            *named_exprs(
                advancers="sum(advancers)", decliners="sum(quotes - advancers)"
            ),
            weighted_mean("cap_change", "market_cap").alias("return_pct"),
            *named_exprs(turnover=f"bigint(sum({turnover}))"),
        )
        .withColumn("return_pct", three_decimals("return_pct"))
    )


def with_sector_return(
    sectors: DataFrame, index_returns: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add the published ``return_pct`` per session and sector: the sector's index return, or 0 if it is missing."""
    return (
        sectors.join(index_returns, [*scope, "trade_date", "sector"], "left")
        .withColumn("return_pct", expr("coalesce(index_return, 0D)"))
        .drop("index_return", "is_fresh")
    )


def summarize_sectors(
    bands: DataFrame, index_returns: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the band rows plus one total row per sector, each with the sector's return rank in its session.

    A sector's bands (at most four) are collected into an array on its total row, so the quotes are scanned once
    and the rank needs no join.
    """
    session_keys = [*scope, "trade_date"]
    row_struct = "struct(cap_band, advancers, decliners, return_pct, turnover)"
    totals = bands.groupBy(*session_keys, "sector").agg(
        *named_exprs(
            bands=f"collect_list({row_struct})",
            advancers="sum(advancers)",
            decliners="sum(decliners)",
            turnover="sum(turnover)",
            cap_band=literal(TOTAL_BAND),
        )
    )
    rank = f"bigint(rank() OVER (PARTITION BY {', '.join(session_keys)} ORDER BY return_pct DESC))"
    return (
        with_sector_return(totals, index_returns, scope)
        .withColumn("return_rank", expr(rank))
        .selectExpr(
            *session_keys,
            "sector",
            f"inline(concat(bands, array({row_struct})))",
            "return_rank",
        )
    )


def compute_turnover_weighted_returns(bands: DataFrame) -> DataFrame:
    """Compute the turnover-weighted mean of band returns per session and sector."""
    return bands.groupBy("trade_date", "sector").agg(
        *named_exprs(bands="int(count(1))", turnover="sum(turnover)"),
        weighted_mean("return_pct * turnover", "turnover").alias("weighted_return"),
    )


def join_momentum(
    sector_summary: DataFrame, momentum: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Left-join momentum onto the sector summary by session and sector."""
    daily_momentum = momentum.withColumnRenamed("turnover", "day_turnover")
    return sector_summary.join(daily_momentum, [*scope, "trade_date", "sector"], "left")
