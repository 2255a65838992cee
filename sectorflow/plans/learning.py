"""Jobs that fit models to the feeds."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from sectorflow.models.betas import fit_sector_betas
from sectorflow.models.peer_groups import assign_peer_groups
from sectorflow.models.persistence import score_signals, evaluate_scores
from sectorflow.models.sector_inference import infer_sectors
from sectorflow.models.themes import discover_themes
from sectorflow.models.turnover_forecast import forecast_turnover, forecast_errors
from sectorflow.operators.sessions import with_session_numbers
from sectorflow.plans.feeds import Feeds
from sectorflow.sources.scratch import resolve_output_dir
from sectorflow.sources.store import publish


def stock_sector_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stock's beta to its sector index by least-squares regression on daily returns."""
    feeds = Feeds.read(spark, data_dir)
    return fit_sector_betas(
        feeds.stock_days("sector", "change_pct"), feeds.fresh_index_returns()
    )


def forecast_sector_turnover(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast each official sector's turnover for the last 20 sessions, which are held out from training.

    Error metrics for the model and two naive baselines are written to ``<out_dir>/forecast_errors``.
    """
    feeds = Feeds.read(spark, data_dir)
    forecasts_df = forecast_turnover(
        with_session_numbers(
            feeds.official_only(feeds.momentum_summary()), feeds.sessions
        )
    )
    publish(
        forecast_errors(forecasts_df),
        f"{resolve_output_dir(spark, out_dir)}/forecast_errors",
    )
    return forecasts_df


def inflow_persistence_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the probability that each rise in a stock's turnover in the last 40 sessions persists.

    Error metrics for the model and a constant baseline are written to ``<out_dir>/persistence_errors``.
    """
    scored_df = score_signals(Feeds.read(spark, data_dir).stock_momentum())
    publish(
        evaluate_scores(scored_df),
        f"{resolve_output_dir(spark, out_dir)}/persistence_errors",
    )
    return scored_df


def infer_stock_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each stock's sector from returns alone, to label unclassified stocks and spot likely misclassifications."""
    feeds = replace(Feeds.read(spark, data_dir), keep_unclassified=True)
    return infer_sectors(
        feeds.stock_days("sector", "change_pct"),
        feeds.fresh_index_returns(),
        feeds.sectors,
    )


def cluster_stock_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stocks into eight peer groups by size, turnover and volatility, as an alternative to fixed cap bands."""
    return assign_peer_groups(
        Feeds.read(spark, data_dir).stock_days("market_cap", "turnover", "change_pct")
    )


def inflow_theme_discovery(
    spark: SparkSession, data_dir: str, themes: int = 16
) -> DataFrame:
    """Find each stock's theme, if any: a cross-sector group with correlated turnover surges, validated on held-out days."""
    feeds = Feeds.read(spark, data_dir)
    stock_days_df = with_session_numbers(
        feeds.stock_days("sector", "turnover"), feeds.sessions
    )
    return discover_themes(stock_days_df, len(feeds.session_list), themes)
