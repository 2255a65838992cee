"""Jobs for sector-level and market-wide analytics beyond the two daily summaries."""

from pyspark.sql import DataFrame, SparkSession

from sectorflow.operators import breadth, co_movement, estimates, inflow, portfolio
from sectorflow.operators.momentum import compute_daily_turnover, summarize_momentum
from sectorflow.plans.feeds import Feeds
from sectorflow.sources.scratch import resolve_output_dir
from sectorflow.sources.store import KeyedTable


def market_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price change and the volume change per session for each market segment and each sector."""
    return breadth.compute_segment_changes(
        Feeds.read(spark, data_dir).stock_days(
            "market", "sector", "change_pct", "volume"
        )
    )


def advance_decline_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative breadth (advancing minus non-advancing stocks) for each sector and the whole market."""
    return breadth.compute_advance_decline_lines(
        Feeds.read(spark, data_dir).stock_days("sector", "advancing")
    )


def period_sector_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sectors by weekly and monthly turnover, with their compounded index returns."""
    feeds = Feeds.read(spark, data_dir)
    return breadth.rank_sectors_by_period(
        feeds.stock_days("sector", "turnover"), feeds.fresh_index_returns()
    )


def band_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute turnover momentum per sector and cap band, to show whether inflow starts in small or large caps."""
    feeds = Feeds.read(spark, data_dir)
    return summarize_momentum(
        feeds.subtotals("is_current", "cap_band"),
        feeds.sessions,
        keys=["sector", "cap_band"],
    )


def inflow_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sector's inflow episodes, with their start, duration and peak."""
    return inflow.find_inflow_episodes(Feeds.read(spark, data_dir).momentum_summary())


def inflow_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the inflow signal by computing forward returns for the sectors with the highest and lowest ratios."""
    feeds = Feeds.read(spark, data_dir)
    return inflow.compute_forward_returns(
        feeds.official_only(feeds.momentum_summary()), feeds.fresh_index_returns()
    )


def inflow_signal_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report by month whether the highest-inflow sectors subsequently outperformed the lowest-inflow sectors."""
    return inflow.build_signal_scorecard(inflow_forward_returns(spark, data_dir))


def inflow_portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a portfolio of the stocks in the top five inflow sectors, benchmarked against the whole market."""
    feeds = Feeds.read(spark, data_dir)
    stock_days_df = feeds.stock_days("sector", "market_cap", "change_pct")
    return portfolio.run_backtest(
        stock_days_df, feeds.official_only(feeds.momentum_summary())
    )


def inflow_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many stocks participate in a sector's inflow, to distinguish sector moves from single-stock news."""
    return inflow.compute_participation(Feeds.read(spark, data_dir).stock_momentum())


def turnover_share_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sector's share of market turnover with its baseline, to separate rotation from market-wide surges."""
    return inflow.compute_share_shifts(
        compute_daily_turnover(Feeds.read(spark, data_dir).subtotals("is_current"))
    )


def sector_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lead-lag correlations of inflow between sectors, at lags of zero to five sessions."""
    feeds = Feeds.read(spark, data_dir)
    return co_movement.compute_lead_lag_correlations(
        feeds.momentum_summary(), feeds.sessions, feeds.sectors
    )


def sector_rotation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score sectors each month as destinations for the turnover rotating out of other sectors."""
    feeds = Feeds.read(spark, data_dir)
    positive_turnover_df = compute_daily_turnover(
        feeds.subtotals("is_current"), column="turnover_positive"
    ).filter("turnover > 0")
    return co_movement.compute_rotation_scores(positive_turnover_df, feeds.sectors)


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate stock return quantiles per session for each sector and the whole market, using sketches."""
    return estimates.estimate_return_quantiles(Feeds.read(spark, data_dir).rows)


def approx_active_stocks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct stocks traded per month and sector from daily sketches.

    The sketches are persisted in ``<out_dir>/activity_sketches``, so they remain available after the source quotes expire.
    """
    feeds = Feeds.read(spark, data_dir)
    sketches_df = estimates.build_activity_sketches(feeds.rows)
    sketch_table = KeyedTable(
        spark,
        f"{resolve_output_dir(spark, out_dir)}/activity_sketches",
        ["trade_date"],
        sketches_df.schema,
    )
    return estimates.active_stocks(
        sketch_table.upsert(sketches_df, replacing=feeds.sessions)
    )
