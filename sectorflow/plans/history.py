"""Jobs that load pending summary files into the books' history logs, and that audit and migrate those logs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sectorflow.functions.expressions import literal, named_exprs
from sectorflow.operators import logs
from sectorflow.plans.book_log import BookLog
from sectorflow.session import run_concurrently
from sectorflow.sources.scratch import resolve_output_dir
from sectorflow.sources.store import publish
from sectorflow.sources.tables import read_table, get_table_fingerprint
from sectorflow.vocabulary import MOMENTUM, PRODUCTS, SECTOR, Product


def _read_worksheet(spark: SparkSession, data_dir: str, product: Product) -> DataFrame:
    return read_table(spark, data_dir, f"{product.name}_log")


def _read_exports(spark: SparkSession, data_dir: str, product: Product) -> DataFrame:
    return read_table(spark, data_dir, f"{product.name}_exports")


def _union_products(build_df: Callable[[Product], DataFrame]) -> DataFrame:
    sector_df, momentum_df = (
        build_df(p).select(*named_exprs(product=literal(p.name)), "*") for p in PRODUCTS
    )
    return sector_df.unionByName(momentum_df, allowMissingColumns=True)


def sync_stored_log(
    spark: SparkSession, data_dir: str, out_dir: str | None, product: Product
) -> BookLog | None:
    """Sync the log in ``out_dir`` with the latest worksheet changes and return it, or None if no log is stored."""
    if not out_dir or not (log := BookLog(spark, out_dir, product)).parts.exists():
        return None
    fingerprint = get_table_fingerprint(spark, data_dir, f"{product.name}_log")
    log.load(_read_worksheet(spark, data_dir, product), stamp=fingerprint)
    return log


def read_current_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    product: Product,
    num_dates: int | None = None,
) -> DataFrame:
    """Read the books' current worksheets, with any rows loaded into ``out_dir`` prepended.

    If ``num_dates`` is given and a stored log exists, only that many of each book's latest dates are read.
    """
    worksheet_df = _read_worksheet(spark, data_dir, product)
    log = sync_stored_log(spark, data_dir, out_dir, product)
    if not log:
        return worksheet_df
    return logs.to_worksheet(
        log.sheet() if num_dates is None else log.latest(num_dates)
    ).select(*worksheet_df.columns)


def load_log(
    product: Product,
    worksheet_df: DataFrame,
    exports_df: DataFrame,
    out_dir: str | None,
    max_rows: int | None = None,
    fingerprint: str | None = None,
) -> DataFrame:
    """Insert the rows of ``exports_df`` with new keys into the ``BookLog`` in ``out_dir`` and return the books' sheets.

    Worksheet updates, deletes and inserts are applied to the log first, and earlier loads are preserved.
    Each book's ``rows_added`` and ``total_rows`` are written to ``<out_dir>/<product>_load_report``.
    """
    spark = worksheet_df.sparkSession
    out_dir = resolve_output_dir(spark, out_dir)
    log = BookLog(spark, out_dir, product)
    prev_counts_df = (
        log.parts.read()
        .filter("load_no > 0")
        .groupBy("book_id")
        .agg(*named_exprs(earlier="sum(stored_lines)"))
    )
    log.load(worksheet_df, exports_df, fingerprint)

    def write_load_report() -> None:
        counts_df = log.sizes(max_rows).join(prev_counts_df, "book_id", "left")
        report_df = counts_df.select(
            "book_id",
            *named_exprs(rows_added="loaded_rows - coalesce(earlier, 0)"),
            "total_rows",
        )
        publish(report_df, f"{out_dir}/{product.name}_load_report")

    sheet_df, _ = run_concurrently(
        spark, lambda: log.sheet(max_rows), write_load_report
    )
    return sheet_df


def _load_exports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    product: Product,
    exports_df: DataFrame,
    max_rows: int | None,
) -> DataFrame:
    # Fingerprint the worksheet before reading it, so the next run detects any change made in between.
    fingerprint = (
        get_table_fingerprint(spark, data_dir, f"{product.name}_log")
        if out_dir
        else None
    )
    return load_log(
        product,
        _read_worksheet(spark, data_dir, product),
        exports_df,
        out_dir,
        max_rows,
        fingerprint,
    )


def run_daily_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    product: Product,
    max_rows: int,
) -> DataFrame:
    return _load_exports(
        spark,
        data_dir,
        out_dir,
        product,
        logs.select_latest_file(_read_exports(spark, data_dir, product)),
        max_rows,
    )


def run_bulk_load(
    spark: SparkSession, data_dir: str, out_dir: str | None, product: Product
) -> DataFrame:
    return _load_exports(
        spark,
        data_dir,
        out_dir,
        product,
        logs.exclude_backup_files(_read_exports(spark, data_dir, product)),
        None,
    )


def load_sector_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_rows: int = logs.MAX_SHEET_ROWS,
) -> DataFrame:
    """Prepend each book's latest sector summary to its log and return the log's first ``max_rows`` rows."""
    return run_daily_load(spark, data_dir, out_dir, SECTOR, max_rows)


def load_momentum_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_rows: int = logs.MAX_SHEET_ROWS,
) -> DataFrame:
    """Prepend each book's latest momentum summary to its log and return the log's first ``max_rows`` rows."""
    return run_daily_load(spark, data_dir, out_dir, MOMENTUM, max_rows)


def bulk_load_sector_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all pending sector summaries in file name order, keeping the first source for each date and sector."""
    return run_bulk_load(spark, data_dir, out_dir, SECTOR)


def bulk_load_momentum_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all pending momentum summaries in file name order, keeping the first source for each date and sector."""
    return run_bulk_load(spark, data_dir, out_dir, MOMENTUM)


def bulk_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run both bulk loads, returning each file's added and skipped row counts and the resulting log size."""
    return _union_products(
        lambda p: logs.compute_load_stats(
            _read_exports(spark, data_dir, p), _read_worksheet(spark, data_dir, p)
        )
    )


def skipped_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values a bulk load would discard because their date and sector are logged with different values."""

    def find_corrections(product: Product) -> DataFrame:
        measure_cols = [
            column
            for column in product.columns
            if column not in (*logs.LOG_KEYS, "cap_band")
        ]
        pending_df = logs.exclude_backup_files(_read_exports(spark, data_dir, product))
        return logs.find_discarded_values(
            pending_df,
            logs.with_parsed_dates(_read_worksheet(spark, data_dir, product)),
            measure_cols,
        )

    return _union_products(find_corrections)


def migrate_history_logs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge both string-typed worksheets into the typed table ``<out_dir>/sector_history`` and return it.

    Rows missing a date or a sector are quarantined in ``<out_dir>/unusable_log_lines``.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    worksheets = {
        product: _read_worksheet(spark, data_dir, product) for product in PRODUCTS
    }
    history_df = logs.build_typed_history(
        *worksheets.values(), read_table(spark, data_dir, "sector_names")
    )
    invalid_df = _union_products(
        lambda product: logs.find_missing_key_lines(worksheets[product])
    )
    published_df, _ = run_concurrently(
        spark,
        lambda: publish(history_df, f"{out_dir}/sector_history"),
        lambda: publish(invalid_df, f"{out_dir}/unusable_log_lines"),
    )
    return published_df


def audit_sector_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sector log entries that are truncated, duplicated or mislabeled, or whose bands do not sum to the total."""
    return logs.find_invalid_entries(_read_worksheet(spark, data_dir, SECTOR))


def audit_momentum_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return momentum log entries that are duplicated, or whose ratios are unparseable or do not match their averages."""
    return logs.find_invalid_ratios(_read_worksheet(spark, data_dir, MOMENTUM))
