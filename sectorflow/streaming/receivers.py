"""Receivers that process each delivery of feed files.

Structured Streaming does not support ranking or window functions over trading sessions, so each receiver applies the
batch operators to a delivery and persists the state for later deliveries in tables. Writes are idempotent: they skip
sessions already in the target table, so a delivery can safely be replayed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from sectorflow.functions.expressions import literal, named_exprs, in_list_sql
from sectorflow.operators import quotes
from sectorflow.operators.groups import first_rows, select_top_and_bottom
from sectorflow.operators.leaderboards import RATIO_METRIC, RETURN_METRIC
from sectorflow.operators.momentum import (
    compute_daily_turnover,
    get_lookbacks_at_landing,
    compute_momentum_over_lookbacks,
)
from sectorflow.operators.sector_summary import summarize_bands, summarize_sectors
from sectorflow.operators.stock_history import SURGE_LOOKBACK, detect_surges
from sectorflow.session import run_concurrently, map_concurrently
from sectorflow.sources.store import AppendTable, SnapshotTable
from sectorflow.streaming.deliveries import Delivery
from sectorflow.vocabulary import INDICES, MOMENTUM, SECTOR, STOCKS, TOTAL_BAND

_KEY_SCHEMA = "trade_date date, sector string"
BAND_SCHEMA = f"{_KEY_SCHEMA}, cap_band string, advancers bigint, decliners bigint, return_pct double, turnover bigint"
INDEX_RETURN_SCHEMA = f"{_KEY_SCHEMA}, index_return double"
TURNOVER_SCHEMA = f"{_KEY_SCHEMA}, turnover double"
LEADERBOARD_SCHEMA = "trade_date date, metric string, side string, place int, sector string, metric_value double"
STOCK_DAY_SCHEMA = f"stock_id bigint, {TURNOVER_SCHEMA}"
ALERT_SCHEMA = f"{STOCK_DAY_SCHEMA}, usual_turnover double, surge double"


class Receiver:
    """Base class for delivery handlers. ``cells`` lists the required columns per feed; tables are stored in ``folder``."""

    cells: Mapping[str, Sequence[str]]
    output_name: str
    output_schema: str

    def __init__(self, spark: SparkSession, sector_names: DataFrame, folder: str):
        self.spark = spark
        self.sector_names = sector_names
        self.folder = folder
        self.output = self.table(self.output_name, self.output_schema)

    def table(self, name: str, schema: str) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/{name}", schema)

    def receive(self, delivery: Delivery) -> None:
        raise NotImplementedError


class SectorLogger(Receiver):
    """Stages each feed's results for a session until both feeds have landed, then logs the sector summary."""

    cells = {
        STOCKS: ("sector", "price_change", "change_pct", "turnover", "market_cap"),
        INDICES: ("index_name", "change_pct"),
    }
    output_name, output_schema = "sector_log", SECTOR.schema

    def receive(self, delivery: Delivery) -> None:
        bands_table = self.table("bands", BAND_SCHEMA)
        returns_table = self.table("index_returns", INDEX_RETURN_SCHEMA)
        subtotals_df = quotes.subtotals(
            delivery.lines(STOCKS), self.sector_names, ["cap_band"]
        )
        run_concurrently(
            self.spark,
            lambda: bands_table.append_sessions(
                summarize_bands(subtotals_df), delivery.new[STOCKS]
            ),
            lambda: returns_table.append_sessions(
                quotes.index_returns(delivery.lines(INDICES)), delivery.new[INDICES]
            ),
        )
        self.output.append_sessions(
            summarize_sectors(bands_table.read(), returns_table.read()),
            delivery.completed_sessions(),
        )


class MomentumLogger(Receiver):
    """Logs each session's momentum as of its landing time, regardless of micro-batch boundaries."""

    cells = {STOCKS: ("sector", "row_date", "turnover")}
    output_name, output_schema = "momentum_log", MOMENTUM.schema

    def receive(self, delivery: Delivery) -> None:
        if new_sessions := delivery.new[STOCKS]:
            turnover_table = self.table("turnover", TURNOVER_SCHEMA)
            subtotals_df = quotes.subtotals(
                delivery.lines(STOCKS), self.sector_names, ["is_current"]
            )
            turnover_table.append_sessions(
                compute_daily_turnover(subtotals_df), new_sessions
            )
            lookbacks_df = get_lookbacks_at_landing(
                delivery.stock_landings(), new_sessions
            )
            self.output.append_sessions(
                compute_momentum_over_lookbacks(turnover_table.read(), lookbacks_df),
                new_sessions,
            )


class LeaderboardPublisher(Receiver):
    """Writes a session's four leaderboards to an outbox table when its second feed lands."""

    cells = {
        **SectorLogger.cells,
        STOCKS: SectorLogger.cells[STOCKS] + MomentumLogger.cells[STOCKS],
    }
    output_name, output_schema = "outbox", LEADERBOARD_SCHEMA

    def receive(self, delivery: Delivery) -> None:
        sector_logger = SectorLogger(self.spark, self.sector_names, self.folder)
        momentum_logger = MomentumLogger(self.spark, self.sector_names, self.folder)
        map_concurrently(
            self.spark,
            (sector_logger, momentum_logger),
            lambda receiver: receiver.receive(delivery),
        )
        totals_df = sector_logger.output.read().filter(
            f"cap_band = {literal(TOTAL_BAND)}"
        )
        returns_df, ratios_df = (
            log_df.select(
                "trade_date",
                "sector",
                *named_exprs(metric=literal(metric), metric_value=metric),
            )
            for log_df, metric in (
                (totals_df, RETURN_METRIC),
                (momentum_logger.output.read(), RATIO_METRIC),
            )
        )
        leaderboards_df = select_top_and_bottom(
            returns_df.unionByName(ratios_df), ["trade_date", "metric"], "metric_value"
        )
        self.output.append_sessions(leaderboards_df, delivery.completed_sessions())


class SurgeAlerter(Receiver):
    """Emits alerts for stocks whose turnover is far above their trailing average.

    The full daily history is retained, since a late file's lookback window may cover any of it. To avoid a full scan
    per delivery, it is compacted every ``fold_every`` deliveries into a *tail* snapshot of each stock's latest days.
    """

    cells = {STOCKS: ("stock_id", "sector", "row_date", "turnover")}
    output_name, output_schema = "alerts", ALERT_SCHEMA
    fold_every = SURGE_LOOKBACK

    def receive(self, delivery: Delivery) -> None:
        new_sessions = delivery.new[STOCKS]
        landings_df = delivery.stock_landings()
        history_table = self.table("stock_days", STOCK_DAY_SCHEMA)
        parsed_df = quotes.stock_rows(delivery.lines(STOCKS), self.sector_names)
        history_table.append_sessions(
            quotes.stock_days(parsed_df, "sector", "turnover"), new_sessions
        )

        # Of the days that precede every new file, only each stock's latest can fall within a lookback window.
        is_past = in_list_sql("trade_date", delivery.sessions_before_all_new())
        stock_days_df = self._since_usable_tail(history_table, is_past)
        stock_days_df = self._latest(stock_days_df.filter(is_past)).unionByName(
            stock_days_df.filter(f"NOT {is_past}")
        )
        (max_outstanding,) = (
            get_lookbacks_at_landing(landings_df, new_sessions)
            .agg(F.max("outstanding"))
            .first()
        )
        # Safe to broadcast: there is at most one landing per calendar day.
        self.output.append_sessions(
            detect_surges(
                stock_days_df.join(broadcast(landings_df), "trade_date"),
                max_outstanding,
            ),
            new_sessions,
        )

        num_deliveries = len(history_table.versions())
        if num_deliveries % self.fold_every == 0:
            self._tail(num_deliveries).replace(self._latest(stock_days_df))

    @staticmethod
    def _latest(stock_days_df: DataFrame) -> DataFrame:
        return first_rows(
            stock_days_df, ["stock_id"], "trade_date DESC", SURGE_LOOKBACK
        ).drop("place")

    def _tail(self, num_deliveries: int) -> SnapshotTable:
        return SnapshotTable(
            self.spark, f"{self.folder}/tails/{num_deliveries}", STOCK_DAY_SCHEMA
        )

    def _since_usable_tail(self, history_table: AppendTable, is_past: str) -> DataFrame:
        """Union the newest snapshot whose rows all match ``is_past`` with later deliveries, or read the full history."""
        for num_deliveries in reversed(
            range(self.fold_every, len(history_table.versions()), self.fold_every)
        ):
            snapshot = self._tail(num_deliveries)
            if (
                snapshot.versions()
                and snapshot.read().filter(f"NOT {is_past}").isEmpty()
            ):
                return snapshot.read().unionByName(
                    history_table.read(skip=num_deliveries)
                )
        return history_table.read()
