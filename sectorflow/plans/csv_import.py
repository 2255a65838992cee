"""Jobs that ingest directories of CSV files: downloaded feed files, and historical summaries that predate the feeds."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from sectorflow.functions.expressions import (
    literal,
    named_exprs,
    map_values,
    with_non_null_column,
)
from sectorflow.operators.groups import first_rows
from sectorflow.operators.landings import to_feed_lines
from sectorflow.plans.daily import open_market_log
from sectorflow.plans.ingestion import (
    parse_and_report,
    report_rejected_files,
    extract_summary_records,
)
from sectorflow.session import map_concurrently
from sectorflow.sources.csv_files import read_csv_files, records
from sectorflow.sources.csv_pieces import read_raw_lines, parse_in_chunks
from sectorflow.sources.drop_folders import build_default_table, normalize_file_name
from sectorflow.sources.filesystem import Folder
from sectorflow.sources.scratch import materialize, resolve_output_dir
from sectorflow.sources.store import publish
from sectorflow.sources.tables import FEED_TABLES, SCHEMAS, read_table, table_path
from sectorflow.vocabulary import BANDS_BY_LABEL, INDICES, PRODUCTS, STOCKS, Product

logger = logging.getLogger(__name__)


def _create_missing_tables(spark: SparkSession, data_dir: str) -> None:
    folder = Folder(spark, data_dir)
    for name in SCHEMAS:
        if not folder.has(f"{name}.parquet"):
            build_default_table(spark, name).write.parquet(table_path(data_dir, name))


def _report_modified_files(files: DataFrame, out_dir: str | None) -> None:
    path = f"{resolve_output_dir(files.sparkSession, out_dir)}/changed_files"
    # Safe to collect: there is at most one file per feed and calendar day.
    if modified_files := publish(
        files.select("folder", "file_name", "modified", "imported_at"), path
    ).collect():
        logger.warning(
            "changed since their import, and left out: %s",
            ", ".join(sorted(f.file_name for f in modified_files)),
        )


def import_csv(
    spark: SparkSession,
    data_dir: str,
    csv_dir: str,
    out_dir: str | None = None,
    stock_prefix: str = STOCKS,
    index_prefix: str = INDICES,
) -> DataFrame:
    """Append the new ``<prefix>_YYYYMMDD.csv`` files under ``csv_dir`` to the feed tables, as text lines.

    Returns each new file with its record count or rejection reason. Input tables missing from ``data_dir`` are
    created: ``sector_names`` is seeded for the Tokyo Stock Exchange, and the others are empty.

    The feed tables are append-only, as their streaming readers require. A re-downloaded file is therefore skipped with
    a warning and listed in ``<out_dir>/changed_files``. With ``import_landed_feeds``, it replaces the earlier version.
    """
    _create_missing_tables(spark, data_dir)
    tables = {
        feed: read_table(spark, data_dir, name) for feed, name in FEED_TABLES.items()
    }
    prefixes = {STOCKS: stock_prefix, INDICES: index_prefix}
    files = with_non_null_column(
        read_csv_files(spark, csv_dir), "file_name", normalize_file_name(prefixes)
    )
    existing_lines = DataFrame.union(
        *(table.select("file_name", "landed_at") for table in tables.values())
    )
    imported_files = existing_lines.groupBy("file_name").agg(
        *named_exprs(imported_at="max(landed_at)")
    )
    latest_files = first_rows(
        files.drop("file_bytes"), ["file_name"], "modified DESC, file_id", 1
    )
    candidate_files = materialize(
        latest_files.join(imported_files, "file_name", "left")
    )
    _report_modified_files(
        candidate_files.filter("CAST(modified AS TIMESTAMP_NTZ) > imported_at"), out_dir
    )
    new_files = candidate_files.filter("imported_at IS NULL").drop("imported_at")
    # Safe to broadcast: at most one new file per feed and calendar day. The modification time filter skips older files.
    landing_times = broadcast(
        new_files.selectExpr("file_id", "CAST(modified AS TIMESTAMP_NTZ) AS landed_at")
    )
    (min_modified_micros,) = new_files.selectExpr("unix_micros(min(modified))").first()
    recent_lines = read_raw_lines(spark, csv_dir).filter(
        f"modified >= timestamp_micros({min_modified_micros or 0})"
    )
    parsed = parse_in_chunks(
        recent_lines.join(broadcast(new_files.drop("modified")), "file_id"),
        *FEED_TABLES,
    )
    report_rejected_files(parsed, list(FEED_TABLES), out_dir)
    for feed, table in tables.items():
        lines = (
            to_feed_lines(records(parsed, feed))
            .join(landing_times, "file_id")
            .select(*table.columns)
        )
        # Rebalancing keeps a small file in one partition and splits a large one across tasks.
        lines.hint("rebalance", "file_name").write.parquet(
            table_path(data_dir, FEED_TABLES[feed]), "append"
        )
    file_results = parsed.groupBy("file_id").agg(
        *named_exprs(records="count(record_no)", rejected_for="max(reason)")
    )
    report = new_files.join(file_results, "file_id", "left").fillna(0, "records")
    return report.select("file_name", "records", "rejected_for")


def _to_log_rows(summary_records: DataFrame, product: Product) -> DataFrame:
    """Return typed, deduplicated log rows: for each date and sector, one row per band from the first file by name."""
    key_cols = ["trade_date", "sector"]
    if "cap_band" in product.columns:
        summary_records = summary_records.withColumn(
            "cap_band", map_values("cap_band", BANDS_BY_LABEL)
        )
        key_cols.append("cap_band")
    deduplicated = first_rows(
        summary_records.dropna(subset=key_cols),
        key_cols,
        "file_name, file_id, record_no",
        1,
    )
    first_file = expr("min(file_name) OVER (PARTITION BY trade_date, sector)")
    first_file_rows = deduplicated.withColumn("first_file", first_file).filter(
        "file_name = first_file"
    )
    return first_file_rows.select(
        *(col(column).cast(dtype) for column, (dtype, _) in product.fields.items())
    )


def import_summaries(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """Backfill the daily run's logs in ``out_dir`` from the summary files under ``csv_dir``.

    Date and sector pairs that are already logged are left unchanged. Returns the number of rows added to each log.
    """
    parsed = parse_and_report(
        read_csv_files(spark, csv_dir), [product.name for product in PRODUCTS], out_dir
    )

    def load_product(product: Product) -> DataFrame:
        log_rows = _to_log_rows(extract_summary_records(parsed, product), product)
        added_rows = open_market_log(spark, out_dir, product).append_new(
            log_rows, ["trade_date", "sector"]
        )
        return added_rows.agg(
            *named_exprs(product=literal(product.name), rows_added="count(1)")
        )

    sector_counts, momentum_counts = map_concurrently(spark, PRODUCTS, load_product)
    return sector_counts.union(momentum_counts)
