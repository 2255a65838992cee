"""Jobs that build sector-by-date matrices directly from the feeds, for dashboards and notebooks."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sectorflow.functions.expressions import named_exprs
from sectorflow.operators import matrices
from sectorflow.operators.matrices import RATIO_METRICS, REPORT_DATES, RETURN_METRICS
from sectorflow.operators.sector_names import conform_to_sectors
from sectorflow.operators.sector_summary import with_sector_return
from sectorflow.plans.feeds import Feeds
from sectorflow.sources.scratch import resolve_output_dir
from sectorflow.sources.store import publish
from sectorflow.vocabulary import MOMENTUM


def _build_cells(
    feeds: Feeds,
    trade_dates: Sequence[date],
    metrics_df: DataFrame,
    metrics: Sequence[str],
) -> DataFrame:
    """Return one row per metric, official sector and session in ``trade_dates``."""
    sector_order_df = feeds.sector_names.groupBy("sector").agg(
        *named_exprs(sector_ord="min(sector_ord)")
    )
    matrix_df = conform_to_sectors(
        metrics_df, feeds.on(trade_dates).sessions, feeds.sectors
    ).join(sector_order_df, "sector")
    id_cols = ["sector", "sector_ord", "trade_date"]
    return matrices.unpivot_metrics(matrix_df, id_cols, metrics).select(
        "metric", *id_cols, "cell_value"
    )


def _build_return_cells(feeds: Feeds, trade_dates: Sequence[date]) -> DataFrame:
    recent_feeds = feeds.on(trade_dates)
    sector_dates_df = recent_feeds.subtotals().select("trade_date", "sector").distinct()
    returns_df = with_sector_return(sector_dates_df, recent_feeds.index_returns())
    return _build_cells(
        feeds,
        trade_dates,
        matrices.with_official_rank(returns_df, feeds.sectors, ["trade_date"]),
        RETURN_METRICS,
    )


def _build_ratio_cells(feeds: Feeds, trade_dates: Sequence[date]) -> DataFrame:
    return _build_cells(
        feeds, trade_dates, feeds.summary_of(MOMENTUM, trade_dates), RATIO_METRICS
    )


def sector_matrices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sessions: int = REPORT_DATES,
) -> DataFrame:
    """Compute each official sector's return, rank and both turnover ratios for the latest sessions, in long format.

    Overwrites ``<out_dir>/sector_matrices``. Files older than the moving averages' lookback window are not read.
    """
    feeds = Feeds.read(spark, data_dir)
    trade_dates = feeds.session_list[-sessions:]
    cells_df = _build_return_cells(feeds, trade_dates).union(
        _build_ratio_cells(feeds, trade_dates)
    )
    return publish(cells_df, f"{resolve_output_dir(spark, out_dir)}/sector_matrices")


def pivot_returns(
    spark: SparkSession, data_dir: str, sessions: int = REPORT_DATES
) -> DataFrame:
    """Pivot the official sectors' returns and ranks to one column per recent session, for heat maps."""
    feeds = Feeds.read(spark, data_dir)
    trade_dates = feeds.session_list[-sessions:]
    return matrices.pivot_dates(
        _build_return_cells(feeds, trade_dates),
        ["metric", "sector_ord", "sector"],
        trade_dates,
    )


def pivot_ratios(
    spark: SparkSession, data_dir: str, sessions: int = REPORT_DATES
) -> DataFrame:
    """Pivot the official sectors' turnover ratios to one column per recent session, for heat maps."""
    feeds = Feeds.read(spark, data_dir)
    trade_dates = feeds.session_list[-sessions:]
    return matrices.pivot_dates(
        _build_ratio_cells(feeds, trade_dates),
        ["metric", "sector_ord", "sector"],
        trade_dates,
    )
