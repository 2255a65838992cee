"""Catalog of the files in landing folders, with point-in-time queries over each folder's feeds.

Files arrive in ``file_id`` order, so a point in time (``moment``) is a file id. A file replaces the previous one with the
same folder and name. The catalog stores each stock file's turnover by sector, so moving averages never rescan old quotes.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from sectorflow.functions.dates import parse_feed_file_date
from sectorflow.functions.expressions import literal, named_exprs
from sectorflow.operators.momentum import MAX_WINDOW, compute_momentum_by_age
from sectorflow.operators.quotes import parse_stock_cells
from sectorflow.operators.sector_names import resolve_aliases
from sectorflow.operators.sessions import number_sessions
from sectorflow.vocabulary import INDICES, STOCKS

FILE_KEYS = ["folder", "file_name", "file_id"]
SESSION_KEYS = ["folder", "trade_date"]
IS_STOCK_FEED = f"feed = {literal(STOCKS)}"
_LATEST_FILE_ID = f"{2**63 - 1}L"


def with_feed_and_date(files: DataFrame) -> DataFrame:
    """Add ``feed`` and ``trade_date``, parsed from the file name. Both are null for incomplete or unrecognized files."""
    with_date = files.withColumn(
        "trade_date",
        coalesce(parse_feed_file_date(STOCKS), parse_feed_file_date(INDICES)),
    )
    return with_date.withColumn(
        "feed", expr("if(trade_date IS NULL, NULL, substring_index(file_name, '_', 1))")
    )


def to_feed_lines(records: DataFrame) -> DataFrame:
    """Add feed line ids to records. ``line_id`` packs the file date in the high bits and the record number in the low bits."""
    id_cols = {
        "line_id": expr("shiftleft(bigint(substr(file_name, -12, 8)), 32) + record_no")
    }
    if "stock_code" in records.columns:
        # Newer stock codes contain a letter, so use a stable hash as their id.
        code_hash_sql = "if(stock_code IS NULL, NULL, xxhash64(stock_code))"
        id_cols["stock_id"] = expr(
            f"coalesce(try_cast(stock_code AS BIGINT), {code_hash_sql})"
        )
    return records.withColumns(id_cols)


def compute_file_stats(lines: DataFrame) -> DataFrame:
    """Compute each file's ``lines`` and ``stock_rows`` counts and its current ``turnover`` by raw sector name."""
    sector_aggs = named_exprs(
        quotes="count(1)", turnover="sum(if(is_current, turnover, NULL))"
    )
    sector_stats = (
        parse_stock_cells(lines.filter(IS_STOCK_FEED))
        .groupBy(*FILE_KEYS, "sector")
        .agg(*sector_aggs)
    )
    combined_stats = sector_stats.unionByName(
        lines.groupBy(*FILE_KEYS).agg(*named_exprs(lines="count(1)")),
        allowMissingColumns=True,
    )
    turnover_sql = (
        "sort_array(collect_list(if(turnover IS NULL, NULL, struct(sector, turnover))))"
    )
    return combined_stats.groupBy(*FILE_KEYS).agg(
        *named_exprs(
            lines="sum(lines)", stock_rows="sum(quotes)", turnover=turnover_sql
        )
    )


def build_catalog_entries(files: DataFrame) -> DataFrame:
    """Add the catalog columns that depend on other files in the same folder.

    These are ``status``, ``changed`` (whether ``digest`` differs from the previous version), ``replaced_by`` (the next
    version's file id), ``stored_lines`` (0 unless the file is imported) and the date's 1-based ``session_no``.
    """
    version_window = "OVER (PARTITION BY folder, file_name ORDER BY file_id)"
    changed_sql = f"if(feed IS NULL OR lag(file_id) {version_window} IS NULL, NULL, NOT digest <=> lag(digest) {version_window})"
    status_sql = """CASE WHEN feed IS NULL THEN 'ignored' WHEN replaced_by IS NOT NULL THEN 'replaced'
        WHEN reason IS NOT NULL THEN 'rejected' ELSE 'imported' END"""
    sessions = number_sessions(files.filter(IS_STOCK_FEED), ["folder"]).select(
        *SESSION_KEYS, *named_exprs(session_no="session_no + 1")
    )
    return (
        files.drop("session_no")
        .withColumns(
            {
                "changed": expr(changed_sql),
                "replaced_by": expr(f"lead(file_id) {version_window}"),
            }
        )
        .withColumn("status", expr(status_sql))
        .withColumn("stored_lines", expr("if(status = 'imported', lines, 0)"))
        .join(sessions, SESSION_KEYS, "left")
    )


def get_first_complete_sessions(catalog: DataFrame) -> DataFrame:
    """Return each session that ever had both stock rows and index lines, with the first ``moment`` at which it did."""

    def has_rows_sql(feed: str, count_col: str) -> str:
        version_sql = f"if(feed = {literal(feed)}, struct(file_id, {count_col} > 0 AS is_filled), NULL)"
        return f"(max({version_sql}) OVER (PARTITION BY folder, trade_date ORDER BY file_id)).is_filled"

    is_complete = named_exprs(
        is_complete=f"{has_rows_sql(STOCKS, 'stock_rows')} AND {has_rows_sql(INDICES, 'lines')}"
    )
    session_states = catalog.filter("feed IS NOT NULL").select(
        *SESSION_KEYS, "file_id", *is_complete
    )
    return (
        session_states.filter("is_complete")
        .groupBy(*SESSION_KEYS)
        .agg(*named_exprs(moment="min(file_id)"))
    )


def get_currently_complete_sessions(catalog: DataFrame) -> DataFrame:
    """Return the sessions that currently have both stock rows and index lines, with the maximum possible id as ``moment``."""
    return get_first_complete_sessions(
        catalog.filter("status = 'imported'")
    ).withColumn("moment", expr(_LATEST_FILE_ID))


def _is_active_as_of(prefix: str = "") -> str:
    return f"{prefix}file_id <= moment AND ({prefix}replaced_by > moment) IS NOT FALSE"


def get_files_as_of(catalog: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return each session's active stock and index files as of its ``moment``."""
    return catalog.join(sessions, SESSION_KEYS).filter(_is_active_as_of())


def compute_momentum_as_of(
    catalog: DataFrame, sessions: DataFrame, sector_names: DataFrame
) -> DataFrame:
    """Compute each session's momentum summary from the stock files active in its folder as of its ``moment``."""
    stock_files = catalog.filter(IS_STOCK_FEED)
    newest_first_sql = (
        "sort_array(collect_list(struct(trade_date, file_id, replaced_by)), false)"
    )
    file_histories = (
        stock_files.join(sessions, "folder", "left_semi")
        .groupBy("folder")
        .agg(*named_exprs(files=newest_first_sql))
    )
    lookback_sql = f"slice(filter(files, file -> file.trade_date <= session AND {_is_active_as_of('file.')}), 1, {MAX_WINDOW})"
    lookback_files = (
        sessions.withColumnRenamed("trade_date", "session")
        .join(file_histories, "folder")
        .selectExpr("folder", "session", f"posexplode({lookback_sql}) AS (age, file)")
        .select("folder", "session", "age", "file.trade_date", "file.file_id")
    )
    daily_turnover = lookback_files.join(
        stock_files, [*SESSION_KEYS, "file_id"]
    ).selectExpr("folder", "session", "age", "inline(turnover)")
    resolved_turnover = resolve_aliases(daily_turnover, sector_names).repartition(
        "folder", "session"
    )
    sector_turnover = resolved_turnover.groupBy(
        "folder", "session", "sector", "age"
    ).agg(*named_exprs(turnover="sum(turnover)"))
    return compute_momentum_by_age(sector_turnover, ["folder"])
