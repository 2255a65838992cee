"""Jobs that compute the two daily summaries for all sessions, the latest session or pending sessions."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from sectorflow.functions.expressions import array_literal_sql, named_exprs
from sectorflow.operators.momentum import MAX_WINDOW
from sectorflow.operators.quotes import filter_dated_feed_lines
from sectorflow.operators.sector_summary import (
    summarize_bands,
    join_momentum,
    compute_turnover_weighted_returns,
)
from sectorflow.operators.sessions import (
    collect_dates,
    get_completed_sessions,
    get_paired_sessions,
    number_sessions,
)
from sectorflow.plans.feeds import Feeds
from sectorflow.plans.ingestion import RETENTION_DAYS, apply_retention, parse_and_report
from sectorflow.session import map_concurrently
from sectorflow.sources.csv_files import (
    read_csv_files,
    landed_files,
    parse_files,
    records,
)
from sectorflow.sources.scratch import materialize, resolve_output_dir
from sectorflow.sources.store import KeyedTable
from sectorflow.sources.summary_files import SummaryFiles
from sectorflow.sources.tables import read_table
from sectorflow.vocabulary import INDICES, MOMENTUM, PRODUCTS, SECTOR, STOCKS, Product


def sector_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sector performance and breadth per session, by cap band and in total.

    Band returns are cap-weighted from their stocks. The total return, and therefore the rank, comes from the index.
    """
    return Feeds.read(spark, data_dir).sector_summary()


def momentum_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector's turnover per session, its moving averages and the two ratios that signal inflow."""
    return Feeds.read(spark, data_dir).momentum_summary()


def turnover_weighted_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector's return as the turnover-weighted average of its cap band returns."""
    return compute_turnover_weighted_returns(
        summarize_bands(Feeds.read(spark, data_dir).subtotals("cap_band"))
    )


def open_summary_files(spark: SparkSession, out_dir: str | None) -> SummaryFiles:
    return SummaryFiles(spark, f"{resolve_output_dir(spark, out_dir)}/summaries")


def write_summaries(
    feeds: Feeds, summary_files: SummaryFiles, sessions: Collection[date]
) -> None:
    """Compute and write both summary files for each given session, using one query plan per product."""
    if sessions:
        map_concurrently(
            summary_files.spark,
            PRODUCTS,
            lambda p: summary_files.write(p, feeds.summary_of(p, sessions), sessions),
        )


def _process_sessions(
    feeds: Feeds, summary_files: SummaryFiles, sessions: Collection[date]
) -> DataFrame:
    write_summaries(feeds, summary_files, sessions)
    return join_momentum(
        summary_files.read(SECTOR, sessions), summary_files.read(MOMENTUM, sessions)
    )


def process_latest_session(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the latest session's two files to ``<out_dir>/summaries`` and return the joined summaries.

    Only the last 20 stock files are read. Rerunning overwrites both files.
    """
    feeds = Feeds.read(spark, data_dir)
    return _process_sessions(
        feeds, open_summary_files(spark, out_dir), feeds.session_list[-1:]
    )


def pending_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions that have both feeds but are missing a summary file in ``output_listing``."""
    feeds = Feeds.read(spark, data_dir)
    completed_df = get_completed_sessions(read_table(spark, data_dir, "output_listing"))
    return get_paired_sessions(feeds.stock_lines, feeds.index_lines).join(
        completed_df, "trade_date", "left_anti"
    )


def backfill_summaries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write both files for every pending session to ``<out_dir>/summaries`` and return the joined summaries.

    Files already in that directory also count as complete, so an interrupted run resumes where it stopped.
    """
    summary_files = open_summary_files(spark, out_dir)
    pending_dates = summary_files.lacking(
        collect_dates(pending_sessions(spark, data_dir))
    )
    return _process_sessions(Feeds.read(spark, data_dir), summary_files, pending_dates)


def expire_and_summarise(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Expire old feed lines, then write and return both summaries for every session using only the retained data.

    ``lost_sessions`` counts the expired sessions in a session's lookback window. When it is nonzero, the moving averages
    differ from the published ones, so the files are written to a separate directory, ``<out_dir>/retained/summaries``.
    """
    feeds = Feeds.read(spark, data_dir)
    out_dir = resolve_output_dir(spark, out_dir)
    retained_feeds = apply_retention(feeds, data_dir, out_dir, None, days)
    sessions = retained_feeds.session_list
    # The oldest sessions expire first, so the number lost is the lookback window's shortfall, capped at the number expired.
    shortfall_sql = f"{MAX_WINDOW} - array_position({array_literal_sql(sessions, 'DATE')}, trade_date)"
    lost_sessions_sql = f"int(least(greatest({shortfall_sql}, 0), {len(feeds.session_list) - len(sessions)}))"
    summaries_df = _process_sessions(
        retained_feeds, open_summary_files(spark, f"{out_dir}/retained"), sessions
    )
    return summaries_df.withColumn("lost_sessions", expr(lost_sessions_sql))


def export_summary_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every session's two files to ``<out_dir>/summaries``, then read them back and return their records."""
    feeds = Feeds.read(spark, data_dir)
    summary_files = open_summary_files(spark, out_dir)
    sessions = feeds.session_list
    # Overwrite existing files even if a session has become empty since the last export, so no stale rows remain.
    map_concurrently(
        spark,
        PRODUCTS,
        lambda p: summary_files.write(
            p, feeds.summary(p), summary_files.having(p, sessions)
        ),
    )
    exported_files_df = read_csv_files(spark, summary_files.folder.path)
    text_without_bom_sql = "decode(substr(file_bytes, 4), 'UTF-8')"
    headers_df = exported_files_df.select(
        "file_name",
        *named_exprs(header=f"substring_index({text_without_bom_sql}, '\\n', 1)"),
    )
    records_df = records(
        parse_files(exported_files_df, SECTOR.name, MOMENTUM.name),
        SECTOR.name,
        MOMENTUM.name,
    )
    return records_df.join(headers_df, "file_name").selectExpr(
        "file_name",
        "record_no",
        "header",
        "trade_date AS date_cell",
        "sector",
        "cap_band AS band_label",
        "double(turnover) AS turnover",
        "double(coalesce(return_pct, ratio_5_20)) AS metric_value",
    )


def _select_feed_files(files_df: DataFrame) -> DataFrame:
    """Return each folder's feed files, deduplicated by name, with their ``session_age``. File contents are not read.

    Files not needed for the folder's latest session are flagged ``check_only``.
    """
    deduplicated_df = files_df.groupBy("folder", "file_name").agg(
        *named_exprs(file_id="max(file_id)")
    )
    stock_files_df = filter_dated_feed_lines(deduplicated_df, STOCKS).withColumn(
        "sessions_needed", lit(MAX_WINDOW)
    )
    index_files_df = filter_dated_feed_lines(deduplicated_df, INDICES).withColumn(
        "sessions_needed", lit(1)
    )
    files_with_age_df = stock_files_df.union(index_files_df).join(
        number_sessions(stock_files_df, ["folder"]), ["folder", "trade_date"], "left"
    )
    return files_with_age_df.withColumn(
        "check_only", expr("(session_age < sessions_needed) IS NOT TRUE")
    )


def process_landed_folders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute both summaries for each landing folder's latest session from raw CSV bytes, in one batch for all folders.

    An unparseable file is reported and treated as an empty session. The summaries are upserted into
    ``<out_dir>/folder_<product>_summary``, keyed by folder and date.
    """
    out_dir, sector_names_df = resolve_output_dir(spark, out_dir), read_table(
        spark, data_dir, "sector_names"
    )
    scope_keys = ["folder"]
    session_keys = ["folder", "trade_date"]
    selected_files_df = materialize(
        _select_feed_files(read_table(spark, data_dir, "landed_files"))
    )
    latest_files_df = selected_files_df.filter("session_age = 0")
    input_files_df = landed_files(spark, data_dir).join(
        selected_files_df.select("file_id", "check_only"), "file_id"
    )
    parsed_df = parse_and_report(input_files_df, [STOCKS, INDICES], out_dir)

    def upsert_summary(product: Product) -> DataFrame:
        required_files_df = (
            parsed_df.join(latest_files_df, "file_id", "left_semi")
            if product is SECTOR
            else parsed_df
        )
        feed_dfs = (
            records(required_files_df, feed).withColumnRenamed("record_no", "line_id")
            for feed in (STOCKS, INDICES)
        )
        summary_df = (
            Feeds(*feed_dfs, sector_names_df, scope_keys)
            .summary(product)
            .join(latest_files_df, session_keys, "left_semi")
        )
        summary_table = KeyedTable(
            spark,
            f"{out_dir}/folder_{product.name}_summary",
            session_keys,
            summary_df.schema,
        )
        return summary_table.upsert(summary_df, replacing=latest_files_df).join(
            latest_files_df, session_keys, "left_semi"
        )

    return join_momentum(*map_concurrently(spark, PRODUCTS, upsert_summary), scope_keys)
