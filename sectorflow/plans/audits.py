"""Data quality jobs that validate the feeds and explain discrepancies in the published numbers."""

from pyspark.sql import DataFrame, SparkSession

from sectorflow.operators import audits, prices
from sectorflow.operators.momentum import compute_daily_turnover, find_restatements
from sectorflow.operators.quotes import stock_rows
from sectorflow.operators.sessions import summarize_landed_files
from sectorflow.plans.feeds import Feeds
from sectorflow.session import run_concurrently
from sectorflow.sources.scratch import materialize
from sectorflow.sources.tables import read_table
from sectorflow.vocabulary import STOCKS


def missing_sessions(spark: SparkSession, data_dir: str, days: int = 150) -> DataFrame:
    """Report recent days with a file missing from either feed, distinguishing real gaps from weekends and holidays."""
    feeds = Feeds.read(spark, data_dir)
    holidays = read_table(spark, data_dir, "market_holidays")
    return audits.audit_feed_calendar(
        feeds.stock_lines, feeds.index_lines, holidays, days
    )


def feed_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the unparseable values, stale dates, duplicate ids and arrival delay of each landed stock file."""
    return audits.count_file_errors(read_table(spark, data_dir, "stock_quotes"))


def stale_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stock files that duplicate the previous file under a new date, e.g. after a failed download."""
    return audits.compute_snapshot_overlap(read_table(spark, data_dir, "stock_quotes"))


def unmapped_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed sector names that are neither aliases nor official names. They are ranked but have no report row."""
    lines, sector_names = (
        read_table(spark, data_dir, table) for table in ("stock_quotes", "sector_names")
    )
    known_sectors = sector_names.selectExpr(
        "explode(array(raw_sector, sector)) AS sector"
    )
    return audits.summarize_sector_usage(
        stock_rows(lines.join(known_sectors, "sector", "left_anti"), sector_names)
    )


def turnover_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile turnover between the two summaries: one excludes values with commas, the other excludes stale rows."""
    return audits.compute_turnover_breakdown(
        Feeds.read(spark, data_dir).subtotals("is_current")
    )


def index_tracking_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sector's published return, taken from its index, with the return of its constituent stocks."""
    feeds = Feeds.read(spark, data_dir)
    return audits.compute_tracking_error(feeds.subtotals(), feeds.index_returns())


def price_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quotes whose reported change does not match the stock's prices, e.g. after a split or correction."""
    stock_days = Feeds.read(spark, data_dir).stock_days("price", "price_change")
    return prices.find_price_mismatches(
        prices.with_previous_close(
            stock_days, read_table(spark, data_dir, "market_holidays")
        )
    )


def late_file_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the momentum ratios published before an earlier file had landed, along with their restated values."""
    feeds = Feeds.read(spark, data_dir)
    daily_turnover = compute_daily_turnover(feeds.subtotals("is_current"))
    landed_files = summarize_landed_files(feeds.stock_lines, STOCKS)
    return find_restatements(
        *run_concurrently(
            spark,
            lambda: materialize(daily_turnover),
            lambda: materialize(landed_files),
        )
    )
