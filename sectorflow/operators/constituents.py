"""Sector constituent analytics per session: return contributors, turnover inflow leaders and capped weights.

The data may be skewed: one (session, sector) group can hold a large share of all stock days. To avoid sorting such
a group in a single partition, it is reduced to aggregates and short top-N lists that are joined back to the rows.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from sectorflow.functions.expressions import named_exprs
from sectorflow.operators.groups import LEADERBOARD_SIZE, GroupLookup, first_rows
from sectorflow.sources.scratch import materialize

_GROUP_KEYS = ["trade_date", "sector"]


def find_inflow_leaders(
    sector_momentum: DataFrame, stock_momentum: DataFrame, top_n: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the stocks whose average turnover rose most within each session's top sectors by ratio."""
    ratios = sector_momentum.filter("ratio_5_20 IS NOT NULL").select(
        *_GROUP_KEYS, *named_exprs(sector_ratio="ratio_5_20")
    )
    top_sectors = first_rows(
        ratios, ["trade_date"], "sector_ratio DESC, sector", top_n, "sector_place"
    )
    # Small enough to broadcast: at most ``top_n`` sectors per calendar day.
    stocks = stock_momentum.join(broadcast(top_sectors), _GROUP_KEYS).withColumns(
        {"added_turnover": expr("ma_5 - ma_20"), "stock_ratio": col("ratio_5_20")}
    )
    leaders = first_rows(
        stocks, _GROUP_KEYS, "added_turnover DESC, stock_id", top_n, "stock_place"
    )
    key_columns = ["trade_date", "sector_place", "stock_place"]
    return leaders.select(
        *key_columns,
        "sector",
        "sector_ratio",
        "stock_id",
        "added_turnover",
        "stock_ratio",
    )


def find_top_contributors(
    stock_days: DataFrame, top_n: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the largest positive and negative contributors to each sector's cap-weighted return."""
    valid_cap_rows = stock_days.filter("market_cap > 0")
    totals = valid_cap_rows.groupBy(*_GROUP_KEYS).agg(
        *named_exprs(sector_cap="sum(market_cap)")
    )
    movers = valid_cap_rows.filter("change_pct != 0").withColumn(
        "side", expr("if(change_pct > 0, 'top', 'bottom')")
    )
    return (
        first_rows(
            movers,
            [*_GROUP_KEYS, "side"],
            "abs(market_cap * change_pct) DESC, stock_id",
            top_n,
        )
        .join(totals, _GROUP_KEYS)
        .select(
            *_GROUP_KEYS,
            "side",
            "place",
            "stock_id",
            *named_exprs(weight="market_cap / sector_cap"),
            "change_pct",
        )
        .withColumn("contribution", expr("weight * change_pct"))
    )


def _compute_cap_thresholds(stock_days: DataFrame, max_weight: float) -> DataFrame:
    """Compute each group's ``total`` market cap, weight ``ceiling`` and market cap threshold for capping (``cut_above``).

    Iteratively redistributing excess weight caps only the largest stocks, at most ``1 / max_weight`` of them. A stock
    is capped if it would exceed the ceiling once all larger stocks are capped, so no iteration is needed.
    """
    totals = stock_days.groupBy(*_GROUP_KEYS).agg(
        *named_exprs(
            total="sum(market_cap)", ceiling=f"greatest({max_weight}D, 1 / count(1))"
        )
    )
    preceding_cap_sql = f"sum(market_cap) OVER (PARTITION BY {', '.join(_GROUP_KEYS)} ORDER BY place) - market_cap"
    is_capped = "market_cap * (1 - (place - 1) * ceiling) > ceiling * (total - larger)"
    return (
        first_rows(
            stock_days, _GROUP_KEYS, "market_cap DESC", math.ceil(1 / max_weight)
        )
        .join(totals, _GROUP_KEYS)
        .withColumn("larger", expr(preceding_cap_sql))
        .groupBy(*_GROUP_KEYS, "total", "ceiling")
        .agg(
            *named_exprs(
                cut_above=f"coalesce(max(if({is_capped}, NULL, market_cap)), min(market_cap))"
            )
        )
    )


def compute_capped_weights(stock_days: DataFrame, max_weight: float = 0.1) -> DataFrame:
    """Compute market cap weights capped at ``max_weight`` (or the equal weight, if larger) and the resulting sector return.

    Uncapped stocks are summed directly, because subtracting a very large market cap from the total would lose
    floating-point precision.
    """
    stock_days = materialize(
        stock_days.filter("market_cap > 0").fillna(0.0, "change_pct")
    )
    thresholds = GroupLookup(
        _compute_cap_thresholds(stock_days, max_weight), _GROUP_KEYS
    )
    aggs = named_exprs(
        cut_stocks="count_if(market_cap > cut_above)",
        cut_change="sum(if(market_cap > cut_above, change_pct, 0D))",
        uncut_cap="sum(if(market_cap > cut_above, 0D, market_cap))",
        uncut_change="sum(if(market_cap > cut_above, 0D, market_cap * change_pct))",
    )
    scale_factors = (
        thresholds.join_to(stock_days)
        .groupBy(*thresholds.frame.columns)
        .agg(*aggs)
        .withColumn("scale", expr("(1 - cut_stocks * ceiling) / uncut_cap"))
        .select(
            *thresholds.frame.columns,
            "scale",
            *named_exprs(sector_return="ceiling * cut_change + scale * uncut_change"),
        )
    )
    capped_weight_sql = (
        "if(market_cap > cut_above, ceiling, least(ceiling, scale * market_cap))"
    )
    weight_columns = named_exprs(
        raw_weight="market_cap / total", capped_weight=capped_weight_sql
    )
    joined = GroupLookup(scale_factors, _GROUP_KEYS).join_to(stock_days)
    return joined.select(
        "trade_date", "stock_id", "sector", *weight_columns, "sector_return"
    )
