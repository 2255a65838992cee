"""Backtest the inflow signal with a cap-weighted portfolio of the top sectors' stocks, held close to close."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lit, product

from sectorflow.functions.expressions import named_exprs
from sectorflow.operators.groups import LEADERBOARD_SIZE, first_rows
from sectorflow.operators.sessions import number_sessions
from sectorflow.sources.scratch import materialize


def _compute_weights(
    daily_quotes: DataFrame, momentum: DataFrame, num_sectors: int
) -> DataFrame:
    """Compute the portfolio ``weight``, benchmark ``market_weight`` and ``session_no`` for each stock and date."""
    top_sectors = first_rows(
        momentum.filter("ratio_5_20 IS NOT NULL"),
        ["trade_date"],
        "ratio_5_20 DESC, sector",
        num_sectors,
    )
    # Both broadcast tables have at most a few rows per calendar day.
    ranked_quotes = daily_quotes.join(
        broadcast(top_sectors.select("trade_date", "sector", "place")),
        ["trade_date", "sector"],
        "left",
    )
    cap_exprs = named_exprs(
        cap="if(market_cap > 0, market_cap, NULL)",
        held="if(market_cap > 0 AND place > 0, market_cap, NULL)",
    )
    stock_caps = materialize(
        ranked_quotes.select("trade_date", "stock_id", "change_pct", *cap_exprs)
    )
    totals = stock_caps.groupBy("trade_date").agg(
        *named_exprs(all_caps="sum(cap)", all_held="sum(held)")
    )
    caps_with_totals = stock_caps.join(
        broadcast(totals.join(number_sessions(totals), "trade_date")), "trade_date"
    )
    weight_exprs = named_exprs(weight="held / all_held", market_weight="cap / all_caps")
    return caps_with_totals.select(
        "trade_date", "session_no", "stock_id", "change_pct", *weight_exprs
    )


def run_backtest(
    daily_quotes: DataFrame, momentum: DataFrame, num_sectors: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Compute the return on the previous close's holdings and the traded weight for each quoted session after the first.

    A stock without a quote has zero return and is sold. Transaction costs are ignored.
    """
    weights = _compute_weights(daily_quotes, momentum, num_sectors)
    previous_weights = weights.selectExpr(
        "session_no + 1 AS session_no",
        "stock_id",
        "weight AS was",
        "market_weight AS market_was",
    )
    by_session = (
        weights.join(previous_weights, ["session_no", "stock_id"], "full")
        .filter("session_no > 0")
        .groupBy("session_no")
    )
    daily_returns = by_session.agg(
        *named_exprs(
            trade_date="max(trade_date)",
            holdings="count(was)",
            return_pct="coalesce(sum(was * change_pct), 0)",
            benchmark_pct="coalesce(sum(market_was * change_pct), 0)",
            traded_weight="sum(abs(coalesce(weight, 0) - coalesce(was, 0))) / 2",
        )
    )
    # An unpartitioned window is safe here: at most one row per calendar day.
    cumulative_window = Window.orderBy("trade_date")
    equity_exprs = {
        equity_column: product(1 + col(return_column) / 100).over(cumulative_window)
        for equity_column, return_column in (
            ("equity", "return_pct"),
            ("benchmark_equity", "benchmark_pct"),
        )
    }
    equity_curve = (
        daily_returns.filter("trade_date IS NOT NULL")
        .drop("session_no")
        .withColumns(equity_exprs)
    )
    return equity_curve.withColumn(
        "drawdown",
        1 - col("equity") / greatest(F.max("equity").over(cumulative_window), lit(1.0)),
    )
