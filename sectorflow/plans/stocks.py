"""Jobs that drill down from sectors to individual stocks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import try_divide

from sectorflow.operators import constituents, estimates, prices, stock_history
from sectorflow.operators.concentration import compute_concentration
from sectorflow.operators.lineage import resolve_companies
from sectorflow.operators.momentum import MEASURES, compute_company_momentum
from sectorflow.operators.quotes import filter_dated_feed_lines
from sectorflow.operators.sessions import with_session_numbers
from sectorflow.plans.feeds import Feeds
from sectorflow.sources.scratch import resolve_output_dir
from sectorflow.sources.store import publish
from sectorflow.sources.tables import read_table
from sectorflow.vocabulary import STOCKS


def stock_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unrounded turnover moving averages and ratios per stock and session."""
    return (
        Feeds.read(spark, data_dir)
        .stock_momentum()
        .select("stock_id", "trade_date", "sector", *MEASURES)
    )


def smoothed_stock_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stock momentum from exponential moving averages, which avoid jumps when an old spike leaves a window."""
    ema_df = stock_history.with_turnover_ema(
        Feeds.read(spark, data_dir).stock_days("turnover")
    )
    return ema_df.withColumn("ratio_5_20", try_divide("ema_5", "ema_20"))


def stock_momentum_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five stocks by turnover increase in each of a session's top five inflow sectors."""
    feeds = Feeds.read(spark, data_dir)
    return constituents.find_inflow_leaders(
        feeds.official_only(feeds.momentum_summary()), feeds.stock_momentum()
    )


def return_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five positive and top five negative contributors to each sector's cap-weighted return."""
    return constituents.find_top_contributors(
        Feeds.read(spark, data_dir).stock_days("sector", "market_cap", "change_pct")
    )


def capped_sector_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sector weights and returns with each stock's weight capped at 10%."""
    return constituents.compute_capped_weights(
        Feeds.read(spark, data_dir).stock_days("sector", "market_cap", "change_pct")
    )


def turnover_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each sector's turnover is among its stocks."""
    return compute_concentration(
        Feeds.read(spark, data_dir).stock_days("sector", "turnover")
    )


def approx_heavy_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: stocks that account for at least 1% of their sector's monthly turnover."""
    return estimates.find_heavy_hitters(Feeds.read(spark, data_dir).rows)


def cap_band_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stock transitions between cap bands, which shift band totals without any real inflow."""
    return stock_history.count_band_transitions(
        Feeds.read(spark, data_dir).stock_days("sector", "market_cap", "turnover")
    )


def stock_classification_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each stock's name, market and sector to ``<out_dir>/stock_history``."""
    attributes = ["stock_name", "market", "sector"]
    history_df = stock_history.versions(
        Feeds.read(spark, data_dir).stock_days(*attributes, by_stock=True), attributes
    )
    return publish(history_df, f"{resolve_output_dir(spark, out_dir)}/stock_history")


def listing_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each stock ID to its company across renames and code changes."""
    return resolve_companies(
        filter_dated_feed_lines(read_table(spark, data_dir, "stock_quotes"), STOCKS)
    )


def company_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute turnover momentum per company, so moving averages do not reset when the stock ID changes."""
    feeds = Feeds.read(spark, data_dir)
    company_lookup_df = listing_lineage(spark, data_dir).select(
        "stock_id", "company_id"
    )
    stock_days_df = feeds.stock_days("turnover").join(company_lookup_df, "stock_id")
    return compute_company_momentum(stock_days_df, feeds.sessions)


def split_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each stock's prices for splits inferred from its quotes, so they are comparable over time."""
    feeds = Feeds.read(spark, data_dir)
    return prices.adjust_for_splits(
        with_session_numbers(feeds.stock_days("price", "price_change"), feeds.sessions)
    )
