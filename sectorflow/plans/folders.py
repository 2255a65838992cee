"""Jobs that ingest and process raw CSV files from drop folders, treating each folder as a separate market.

The input is either a data directory containing the ``landed_files`` table or a directory tree of downloaded files.
"""

import logging
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from sectorflow.functions.expressions import literal, named_exprs, in_list_sql
from sectorflow.operators import grids, landings, leaderboards, logs
from sectorflow.operators.landings import FILE_KEYS, SESSION_KEYS
from sectorflow.operators.sector_names import official_sectors
from sectorflow.operators.sessions import collect_dates, with_trading_day_flag
from sectorflow.plans.digest import post_to_outbox
from sectorflow.plans.feeds import Feeds
from sectorflow.plans.ingestion import FEED_AUXILIARY_TABLES
from sectorflow.plans.reports import FLOW, RANKING, PublishedReport, ReportSpec
from sectorflow.session import run_concurrently, map_concurrently
from sectorflow.sources.csv_files import parse_files, records, get_rejected_files
from sectorflow.sources.drop_folders import DropFolders
from sectorflow.sources.feed_store import FeedStore
from sectorflow.sources.scratch import materialize, resolve_output_dir
from sectorflow.sources.store import AppendTable, KeyedTable, publish
from sectorflow.vocabulary import INDICES, PRODUCTS, SECTOR, STOCKS, TOTAL_BAND, Product

logger = logging.getLogger(__name__)

_LEDGER_SCHEMA = (
    "folder string, trade_date date, sector_lines bigint, momentum_lines bigint"
)


def find_new_files(files_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Return new or changed files by content hash. Files older than the earliest candidate are not opened."""
    candidates_df = files_df.select(*FILE_KEYS, "modified").join(
        catalog_df, [*FILE_KEYS, "modified"], "left_anti"
    )
    (min_modified,) = candidates_df.selectExpr("unix_micros(min(modified))").first()
    recent_df = files_df.filter(
        "false"
        if min_modified is None
        else f"modified >= timestamp_micros({min_modified})"
    )
    hashed_df = landings.with_feed_and_date(recent_df).withColumn(
        "digest", expr("coalesce(sha2(file_bytes, 256), '')")
    )
    return hashed_df.join(catalog_df, [*FILE_KEYS, "digest"], "left_anti")


def _ingest_files(store: FeedStore, files_df: DataFrame) -> None:
    catalog_df = store.catalogue.read()
    new_files_df = materialize(find_new_files(files_df, catalog_df).hint("rebalance"))
    if new_files_df.isEmpty():
        return
    parsed_df = materialize(parse_files(new_files_df, STOCKS, INDICES))
    lines_df = landings.to_feed_lines(
        landings.with_feed_and_date(records(parsed_df, STOCKS, INDICES))
    )
    write_result = store.lines.add(lines_df, "feed", "folder")
    new_entries_df = (
        new_files_df.drop("file_bytes")
        .join(get_rejected_files(parsed_df).drop("kind"), FILE_KEYS, "left")
        .join(landings.compute_file_stats(write_result.rows), FILE_KEYS, "left")
        .fillna(0, ["lines", "stock_rows"])
        .withColumn("stored_in", lit(write_result.number))
    )
    sibling_entries_df = (
        catalog_df.join(new_files_df, "folder", "left_semi")
        .join(new_files_df, FILE_KEYS, "left_anti")
        .select(*new_entries_df.columns)
    )
    store.catalogue.upsert(
        landings.build_catalog_entries(new_entries_df.union(sibling_entries_df))
    )


def receive(store: FeedStore, files_df: DataFrame, report_path: str) -> None:
    """Ingest new files into the store and publish a cumulative report of rejected or changed files."""
    _ingest_files(store, files_df)
    flagged_df = (
        store.catalogue.read()
        .filter("changed OR reason IS NOT NULL")
        .select(*FILE_KEYS, "status", "changed", "reason")
    )
    if count := publish(flagged_df, report_path).count():
        logger.warning(
            "%d files have been rejected or changed; see %s", count, report_path
        )


def _import_feeds(source: DropFolders, out_dir: str) -> FeedStore:
    """Update ``<out_dir>/feeds`` and copy in the auxiliary tables needed to use it as a data directory."""
    store = FeedStore(source.spark, f"{out_dir}/feeds")
    copy_tasks = (
        partial(publish, source.table(name), f"{store.path}/{name}")
        for name in FEED_AUXILIARY_TABLES
    )
    run_concurrently(
        source.spark,
        lambda: receive(store, source.files(), f"{out_dir}/file_report"),
        *copy_tasks,
    )
    return store


def import_landed_feeds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stock_prefix: str = STOCKS,
    index_prefix: str = INDICES,
) -> DataFrame:
    """Import the landed CSV files into ``<out_dir>/feeds`` and return the full file catalog.

    A re-downloaded file replaces the earlier one for that day, even if the new file is invalid. Changed and rejected
    files are listed in ``<out_dir>/file_report``. Any batch job that reads the feeds can use
    ``<out_dir>/feeds/folder=<name>`` as its data directory, in which case it looks up its sessions in the catalog.
    """
    source = DropFolders(spark, data_dir, {STOCKS: stock_prefix, INDICES: index_prefix})
    store = _import_feeds(source, resolve_output_dir(spark, out_dir))
    columns = [
        "file_id",
        "folder",
        "feed",
        "trade_date",
        "status",
        "changed",
        "stored_lines",
        "session_no",
    ]
    return store.catalogue.read().select(*columns)


class FolderLogs:
    """Sector and momentum logs for all drop folders, with a ledger of logged sessions and their row counts.

    The ledger is written last and acts as the commit marker. Committed sessions are never reprocessed, so logged
    values do not change.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.logs = {
            p: AppendTable(spark, f"{path}/{p.name}_log", f"folder string, {p.schema}")
            for p in PRODUCTS
        }
        self.ledger = AppendTable(spark, f"{path}/logged_sessions", _LEDGER_SCHEMA)

    def log(
        self, sessions: DataFrame, summary_fn: Callable[[Product, DataFrame], DataFrame]
    ) -> None:
        """Append both summaries for the sessions that are not yet in the ledger."""
        pending_df = materialize(
            sessions.join(self.ledger.read(), SESSION_KEYS, "left_anti")
        )
        if not (
            pending_dates := collect_dates(pending_df.select("trade_date").distinct())
        ):
            return

        def append_summary(product: Product) -> DataFrame:
            log = self.logs[product]
            uncommitted_df = (
                log.read()
                .filter(in_list_sql("trade_date", pending_dates))
                .join(pending_df, SESSION_KEYS, "left_semi")
            )
            appended_df = log.append(
                summary_fn(product, pending_df).join(
                    uncommitted_df, SESSION_KEYS, "left_anti"
                )
            )
            count_exprs = named_exprs(**{f"{product.name}_lines": "count(1)"})
            return (
                appended_df.unionByName(uncommitted_df)
                .groupBy(*SESSION_KEYS)
                .agg(*count_exprs)
            )

        sector_counts_df, momentum_counts_df = map_concurrently(
            self.spark, PRODUCTS, append_summary
        )
        self.ledger.append(
            sector_counts_df.join(momentum_counts_df, SESSION_KEYS, "left").fillna(0)
        )

    def first_rows(self, product: Product, max_rows: int) -> DataFrame:
        """Return the first ``max_rows`` rows of each folder's log, newest session first and bands before totals.

        Session offsets come from the ledger, which avoids sorting a folder's entire log or reading older dates.
        """
        count_col = f"{product.name}_lines"
        offset_exprs = named_exprs(
            before=f"sum({count_col}) OVER (PARTITION BY folder ORDER BY trade_date DESC) - {count_col}"
        )
        offsets_df = (
            self.ledger.read()
            .select(*SESSION_KEYS, *offset_exprs)
            .filter(f"before < {max_rows}")
        )
        (min_date,) = offsets_df.agg(F.min("trade_date")).first()
        order_by = (
            f"cap_band = {literal(TOTAL_BAND)}, sector, cap_band"
            if product is SECTOR
            else "sector"
        )
        row_no = expr(
            f"before + row_number() OVER (PARTITION BY folder, trade_date ORDER BY {order_by})"
        )
        recent_df = (
            self.logs[product]
            .read()
            .filter(f"trade_date >= {literal(min_date)}")
            .join(offsets_df, SESSION_KEYS)
        )
        return (
            recent_df.withColumn("row_no", row_no)
            .filter(f"row_no <= {max_rows}")
            .drop("before")
        )


def summary_at(
    store: FeedStore, sector_names: DataFrame, product: Product, sessions: DataFrame
) -> DataFrame:
    """Summarize each folder's session as of its ``moment``, reading only that session's stock and index files."""
    if product is not SECTOR:
        return landings.compute_momentum_as_of(
            store.catalogue.read(), sessions, sector_names
        )
    lines_df = store.lines_of(
        landings.get_files_as_of(store.catalogue.read(), sessions)
    )
    feed_dfs = (
        lines_df.filter(f"feed = {literal(feed)}") for feed in (STOCKS, INDICES)
    )
    return Feeds(*feed_dfs, sector_names, ["folder"]).sector_summary()


def _to_book_lines(sheet_df: DataFrame, spec: ReportSpec) -> DataFrame:
    """Select the report and digest rows, using the folder as ``book_id``. Normalize -0.0 to 0.0 as worksheets do."""
    report_df = (
        sheet_df.filter(f"cap_band = {literal(TOTAL_BAND)}")
        if spec is RANKING
        else sheet_df
    )
    normalized_df = report_df.withColumns(
        {name: expr(f"{name} + 0D") for name in spec.measures}
    )
    return materialize(
        normalized_df.withColumnsRenamed({"folder": "book_id", "row_no": "line_id"})
    )


def daily_folder_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_rows: int = logs.MAX_SHEET_ROWS,
    stock_prefix: str = STOCKS,
    index_prefix: str = INDICES,
) -> DataFrame:
    """Run the pipeline from raw CSV files to digest for every drop folder, and return per-folder progress statistics.

    New and changed files are imported into ``<out_dir>/feeds``, as with ``import_landed_feeds``. Each trading day with
    both stock and index rows is then summarized and logged exactly once. The reports and digest use the latest
    ``max_rows`` rows of each log. Summaries, logs, grids and the outbox are stored as tables in ``<out_dir>/folders``.
    No messages are sent.
    """
    source = DropFolders(spark, data_dir, {STOCKS: stock_prefix, INDICES: index_prefix})
    out_dir = resolve_output_dir(spark, out_dir)
    sector_names_df = source.table("sector_names")
    store = _import_feeds(source, out_dir)
    path = f"{out_dir}/folders"
    catalog_df = store.catalogue.read()
    folder_logs = FolderLogs(spark, path)
    sectors = official_sectors(sector_names_df)

    def write_summary(product: Product, sessions: DataFrame) -> DataFrame:
        table = KeyedTable(
            spark,
            f"{path}/{product.name}_summary",
            SESSION_KEYS,
            folder_logs.logs[product].schema,
        )
        return table.upsert(
            summary_at(store, sector_names_df, product, sessions), sessions
        ).join(sessions, SESSION_KEYS, "left_semi")

    eligible_sessions_df = with_trading_day_flag(
        landings.get_currently_complete_sessions(catalog_df),
        source.table("market_holidays"),
    ).filter("is_open")
    folder_logs.log(eligible_sessions_df, write_summary)
    totals_df, ratios_df = map_concurrently(
        spark,
        (RANKING, FLOW),
        lambda spec: _to_book_lines(
            folder_logs.first_rows(spec.product, max_rows), spec
        ),
    )

    def publish_report(spec: ReportSpec, lines_df: DataFrame) -> DataFrame:
        report = PublishedReport(spark, spec, sectors, path, id_type="string")
        grid_df = report.replace(materialize(report.matrices_of(lines_df)))
        return grids.compute_grid_stats(
            grid_df.join(lines_df, "book_id", "left_semi"), spec.name
        )

    def publish_digest() -> DataFrame:
        return post_to_outbox(
            leaderboards.latest_boards(
                leaderboards.union_metric_lines(totals_df, ratios_df)
            ),
            f"{path}/outbox",
        )

    result_dfs = run_concurrently(
        spark,
        lambda: publish_report(RANKING, totals_df),
        lambda: publish_report(FLOW, ratios_df),
        publish_digest,
    )
    count_exprs = named_exprs(
        logged_sessions="count(1)",
        sector_lines="sum(sector_lines)",
        momentum_lines="sum(momentum_lines)",
    )
    stats_dfs = [
        catalog_df.groupBy("folder").agg(
            *named_exprs(sessions="bigint(max(session_no))")
        ),
        folder_logs.ledger.read().groupBy("folder").agg(*count_exprs),
        *(df.withColumnRenamed("book_id", "folder") for df in result_dfs),
    ]
    joined_df = reduce(
        lambda acc, df: acc.join(df, "folder", "left"), stats_dfs
    ).fillna(0)
    return joined_df.drop("ranking_date", "flow_date", "payload").withColumnRenamed(
        "trade_date", "digest_date"
    )
