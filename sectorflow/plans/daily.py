"""End-to-end pipelines for a single market: the daily run and the historical backfill.

Each stage determines its pending work by comparing its output with its input. Runs are therefore idempotent and
can resume after an interruption without losing or duplicating data.
"""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sectorflow.functions.expressions import literal, named_exprs
from sectorflow.operators import leaderboards, logs
from sectorflow.operators.matrices import REFRESH_DATES
from sectorflow.plans.digest import post_to_outbox
from sectorflow.plans.feeds import Feeds
from sectorflow.plans.reports import FLOW, RANKING, REPORTS, PublishedReport, ReportSpec
from sectorflow.plans.summaries import open_summary_files, write_summaries
from sectorflow.session import map_concurrently
from sectorflow.sources.scratch import materialize, resolve_output_dir
from sectorflow.sources.store import AppendTable, publish
from sectorflow.sources.summary_files import write_sheet
from sectorflow.sources.tables import read_table
from sectorflow.vocabulary import PRODUCTS, SECTOR, TOTAL_BAND, Product

logger = logging.getLogger(__name__)

OUTCOME_SCHEMA = (
    "run_date date, stage string, status string, seconds double, error string"
)
REPORT_FILES = {RANKING: "sector_ranking.csv", FLOW: "momentum_flow.csv"}


@dataclass(frozen=True)
class StageOutcome:
    """Result of a stage: ``done``, ``failed``, or ``skipped`` after an earlier failure."""

    stage: str
    status: str
    seconds: float = 0.0
    error: str | None = None


class RunFailed(RuntimeError):
    """Raised when at least one stage fails. Output from successful stages is complete and is not rolled back."""

    def __init__(self, outcomes: Sequence[StageOutcome]):
        self.outcomes = list(outcomes)
        super().__init__(
            "; ".join(
                f"{o.stage} failed: {o.error}" for o in outcomes if o.status == "failed"
            )
        )


def run_stages(
    stages: Mapping[str, Callable[[], None]], continue_on_error: bool = False
) -> list[StageOutcome]:
    """Run the stages in order, skipping the rest after a failure unless ``continue_on_error`` is set."""
    outcomes = []
    for name, stage in stages.items():
        if not continue_on_error and any(
            outcome.status == "failed" for outcome in outcomes
        ):
            outcomes.append(StageOutcome(name, "skipped"))
            continue
        start_time = time.monotonic()
        try:
            stage()
        except Exception as error:
            logger.exception("stage %s failed", name)
            outcomes.append(
                StageOutcome(
                    name,
                    "failed",
                    time.monotonic() - start_time,
                    f"{type(error).__name__}: {error}",
                )
            )
        else:
            outcomes.append(StageOutcome(name, "done", time.monotonic() - start_time))
            logger.info("stage %s done in %.1f s", name, outcomes[-1].seconds)
    return outcomes


def open_market_log(spark: SparkSession, out_dir: str, product: Product) -> AppendTable:
    return AppendTable(spark, f"{out_dir}/{product.name}_log", product.schema)


class MarketBook:
    """Manages one market's summaries, logs, reports and outbox under a single output directory."""

    def __init__(
        self,
        spark: SparkSession,
        feeds: Feeds,
        out_dir: str,
        max_rows: int = logs.MAX_SHEET_ROWS,
    ):
        self.spark = spark
        self.feeds = feeds
        self.out_dir = out_dir
        self.max_rows = max_rows
        self.files = open_summary_files(spark, out_dir)
        self.logs = {
            product: open_market_log(spark, out_dir, product) for product in PRODUCTS
        }
        self.boards: DataFrame | None = None
        self._is_summarized = self._is_logged = False

    def summarize(self, sessions: Sequence[date]) -> None:
        """Write any missing summary files for the given sessions."""
        write_summaries(self.feeds, self.files, self.files.lacking(sessions))
        self._is_summarized = True

    def load_logs(self, sessions: Sequence[date]) -> None:
        """Append the existing summary files for any of the given sessions that are missing from each log."""

        def load_pending(product: Product) -> None:
            log = self.logs[product]
            pending_dates = log.lacking(self.files.having(product, sessions))
            if pending_dates:
                log.append(self.files.read(product, pending_dates).hint("rebalance"))

        map_concurrently(self.spark, PRODUCTS, load_pending)
        self._is_logged = self._is_summarized

    @staticmethod
    def _as_book(log_df: DataFrame) -> DataFrame:
        """Add constant IDs so the book operators accept a single log. Its keys are unique and need no tiebreaker."""
        return log_df.select("*", *named_exprs(book_id="0L", line_id="0L"))

    @cached_property
    def _sheets(self) -> dict[Product, DataFrame]:
        """Sector total rows and momentum rows from the latest ``max_rows`` rows of each log.

        The row limit bounds their size, so they are coalesced to one partition to avoid further shuffles.
        """

        def build_sheet(product: Product) -> DataFrame:
            latest_df = self._as_book(
                logs.get_latest_rows(self.logs[product].read(), self.max_rows)
            )
            sheet_df = (
                latest_df.filter(f"cap_band = {literal(TOTAL_BAND)}")
                if product is SECTOR
                else latest_df
            )
            return materialize(sheet_df).coalesce(1)

        return dict(zip(PRODUCTS, map_concurrently(self.spark, PRODUCTS, build_sheet)))

    def _change_reports(
        self, update_fn: Callable[[PublishedReport], DataFrame]
    ) -> list[DataFrame]:
        """Apply ``update_fn`` to both stored reports and export each report's grid to CSV."""
        sectors = self.feeds.sectors
        reports_dir = f"{self.out_dir}/reports"

        def update_report(spec: ReportSpec) -> DataFrame:
            report = PublishedReport(self.spark, spec, sectors, reports_dir)
            result_df = update_fn(report)
            write_sheet(report.grids.read(), reports_dir, REPORT_FILES[spec])
            return result_df

        return map_concurrently(self.spark, REPORTS, update_report)

    def publish_reports(self) -> None:
        """Rebuild and overwrite both reports."""
        sheets = self._sheets
        self._change_reports(
            lambda report: report.replace(
                report.matrices_of(sheets[report.kind.product])
            )
        )

    def announce(self) -> None:
        """Publish the latest session's leaderboards and add their digest to the outbox if not already present."""
        if not self._is_logged:
            raise RuntimeError(
                "a session is announced only once, so that waits until both logs are complete"
            )
        boards_df = leaderboards.latest_boards(
            leaderboards.union_metric_lines(*self._sheets.values()).coalesce(1)
        )
        self.boards = publish(boards_df, f"{self.out_dir}/leaderboards")
        post_to_outbox(self.boards, f"{self.out_dir}/outbox")

    def refresh_reports(self, dates: int) -> DataFrame:
        """Upsert each log's latest dates into its report and return the cells of both reports."""
        returns_df, ratios_df = self._change_reports(
            lambda report: report.refresh(
                self._as_book(self.logs[report.kind.product].read()),
                dates,
                catch_up=True,
            )
        )
        return returns_df.unionByName(ratios_df).drop("book_id", "refreshed")

    def record(self, run_date: date | None, outcomes: Sequence[StageOutcome]) -> None:
        """Append a run's stage outcomes to the ``runs`` table."""
        arrow_table = pa.Table.from_pylist(
            [{"run_date": run_date, **asdict(outcome)} for outcome in outcomes]
        )
        runs_table = AppendTable(self.spark, f"{self.out_dir}/runs", OUTCOME_SCHEMA)
        runs_table.append(
            self.spark.createDataFrame(arrow_table, runs_table.schema).coalesce(1)
        )


def daily_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date | None = None,
    continue_on_error: bool = False,
    max_rows: int = logs.MAX_SHEET_ROWS,
) -> DataFrame:
    """Update the summaries, logs, reports and digest through ``run_date`` and return the latest leaderboards.

    ``run_date`` defaults to the latest session. All pending trading days up to that date with both feeds are
    processed; weekends, holidays and sessions missing a feed are skipped. The reports and digest use the latest
    ``max_rows`` rows of each log. Stage outcomes are written to ``<out_dir>/runs``, after which
    ``RunFailed`` is raised if any stage failed.
    """
    feeds = Feeds.read(spark, data_dir)
    book = MarketBook(spark, feeds, resolve_output_dir(spark, out_dir), max_rows)
    run_date = run_date or max(feeds.session_list, default=None)
    open_sessions = feeds.paired_list(read_table(spark, data_dir, "market_holidays"))
    eligible_sessions = [session for session in open_sessions if session <= run_date]
    skipped_count = sum(session <= run_date for session in feeds.session_list) - len(
        eligible_sessions
    )
    logger.info(
        "up to %s: %d sessions to keep, %d closed or without an index file",
        run_date,
        len(eligible_sessions),
        skipped_count,
    )
    stages = {
        "summaries": lambda: book.summarize(eligible_sessions),
        "logs": lambda: book.load_logs(eligible_sessions),
        "reports": book.publish_reports,
        "digest": book.announce,
    }
    outcomes = run_stages(stages, continue_on_error)
    book.record(run_date, outcomes)
    if any(outcome.status == "failed" for outcome in outcomes):
        raise RunFailed(outcomes)
    return book.boards.drop("book_id")


def rebuild_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    dates: int = REFRESH_DATES,
) -> DataFrame:
    """Backfill summaries and logs for all sessions with both feeds, then upsert the last ``dates`` into the reports.

    Unlike the daily run, this applies no trading calendar or row limit. Returns the cells of both reports, including
    any that a daily run has published to the same directory.
    """
    feeds = Feeds.read(spark, data_dir)
    book = MarketBook(spark, feeds, resolve_output_dir(spark, out_dir))
    complete_sessions = feeds.paired_list()
    book.summarize(complete_sessions)
    book.load_logs(complete_sessions)
    return book.refresh_reports(dates)
