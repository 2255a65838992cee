"""Time series analysis of the inflow signal: episodes, forward returns and shifts in market share."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import count, expr, struct, when

from sectorflow.functions.expressions import named_exprs
from sectorflow.functions.market import compound_growth
from sectorflow.operators.groups import select_top_and_bottom

HORIZONS = (1, 5, 20)

# Floating-point tolerance: means of equal values can differ in their last digits.
_EPSILON = 1e-6
_SECTOR_WINDOW = "PARTITION BY sector ORDER BY trade_date"


def find_inflow_episodes(momentum: DataFrame) -> DataFrame:
    """Return each sector's runs of consecutive rows in which both ratios are above 1."""
    has_inflow = "(ratio_5_20 > 1 AND ratio_3_10 > 1) IS TRUE"
    # Gaps and islands: rows in the same run have the same number of preceding rows without inflow.
    run_id_sql = f"count_if(NOT ({has_inflow})) OVER ({_SECTOR_WINDOW})"
    return (
        momentum.select(
            "*",
            *named_exprs(
                run=run_id_sql, next_date=f"lead(trade_date) OVER ({_SECTOR_WINDOW})"
            ),
        )
        .filter(has_inflow)
        .groupBy("sector", "run")
        .agg(
            *named_exprs(
                onset_date="min(trade_date)",
                last_date="max(trade_date)",
                sessions="int(count(1))",
                turnover="sum(turnover)",
                peak_ratio="max(ratio_5_20)",
                peak_date="min_by(trade_date, struct(-ratio_5_20, trade_date))",
                is_open="bool_or(next_date IS NULL)",
            )
        )
        .drop("run")
    )


def _forward_return(days: int) -> Column:
    forward_window = (
        Window.partitionBy("sector").orderBy("trade_date").rowsBetween(0, days - 1)
    )
    compounded = 100 * (compound_growth("index_return").over(forward_window) - 1)
    return when(count("index_return").over(forward_window) == days, compounded).alias(
        f"return_{days}"
    )


def compute_forward_returns(
    momentum: DataFrame, returns: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Return each session's top and bottom sectors by ratio, with compounded forward returns for each horizon.

    Signals and returns are unioned into one series per sector, and each signal takes the forward returns of the
    first return row after it. This implements an as-of join without a range condition.
    """
    signal_cols = ["trade_date", "side", "place", "sector", "ratio_5_20"]
    signals = select_top_and_bottom(
        momentum.filter("ratio_5_20 IS NOT NULL"), ["trade_date"], "ratio_5_20"
    )
    forward_returns = returns.select(
        "trade_date", "sector", struct(*map(_forward_return, horizons)).alias("outlook")
    )
    # Signals sort before returns within a date, so a signal never picks up the same day's return.
    as_of_window = "(PARTITION BY sector ORDER BY trade_date DESC, side NULLS LAST)"
    return (
        signals.select(*signal_cols)
        .unionByName(forward_returns, allowMissingColumns=True)
        .withColumn("outlook", expr(f"last(outlook) IGNORE NULLS OVER {as_of_window}"))
        .filter("side IS NOT NULL")
        .select(*signal_cols, "outlook.*")
    )


def build_signal_scorecard(
    forward_returns: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compare top and bottom sector returns by month and horizon, given the output of ``compute_forward_returns``.

    The ``spread`` of a session is the mean return of its top sectors minus that of its bottom sectors.
    """
    stack_args = ", ".join(f"{days}, return_{days}" for days in horizons)
    side_aggs = {
        f"{side}_return": f"avg(later_return) FILTER (WHERE side = '{side}')"
        for side in ("top", "bottom")
    }
    return (
        forward_returns.selectExpr(
            "*", f"stack({len(horizons)}, {stack_args}) AS (horizon, later_return)"
        )
        .groupBy("trade_date", "horizon")
        .agg(*named_exprs(**side_aggs))
        .withColumn("spread", expr("top_return - bottom_return"))
        .filter("spread IS NOT NULL")
        .groupBy(*named_exprs(month_start="trunc(trade_date, 'month')"), "horizon")
        .agg(
            *named_exprs(
                sessions="count(1)",
                top_return="avg(top_return)",
                bottom_return="avg(bottom_return)",
                mean_spread="avg(spread)",
                hit_rate=f"avg(int(spread > {_EPSILON}))",
            )
        )
    )


def compute_participation(stock_momentum: DataFrame) -> DataFrame:
    """Compute the share of stocks with inflow, and their share of turnover, per session and sector."""
    has_inflow = f"ratio_5_20 > {1 + _EPSILON} AND ratio_3_10 > {1 + _EPSILON}"
    return stock_momentum.groupBy("trade_date", "sector").agg(
        *named_exprs(
            stocks="count(1)",
            inflow_stocks=f"count_if({has_inflow})",
            stock_share=f"count_if({has_inflow}) / count(1)",
            turnover_share=f"try_divide(sum(if({has_inflow}, turnover, 0D)), sum(turnover))",
        )
    )


def compute_share_shifts(daily_turnover: DataFrame, window: int = 20) -> DataFrame:
    """Compare each sector's share of session turnover with the mean of its previous ``window`` shares."""
    market_turnover_sql = "sum(turnover) OVER (PARTITION BY trade_date)"
    trailing_window = (
        f"({_SECTOR_WINDOW} ROWS BETWEEN {window} PRECEDING AND 1 PRECEDING)"
    )
    return (
        daily_turnover.withColumn(
            "turnover_share", expr(f"try_divide(turnover, {market_turnover_sql})")
        )
        .withColumn("usual_share", expr(f"avg(turnover_share) OVER {trailing_window}"))
        .withColumn("share_shift", expr("turnover_share - usual_share"))
    )
