"""Jobs that ingest files and raw feed lines into typed tables and apply the retention policy."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from sectorflow.functions.dates import any_date, compact_date, parse_feed_file_date
from sectorflow.functions.expressions import literal, named_exprs
from sectorflow.functions.numbers import grouped_number, market_cap, number
from sectorflow.operators.quotes import find_rejected_lines
from sectorflow.operators.sessions import lines_since
from sectorflow.plans.feeds import Feeds
from sectorflow.session import run_concurrently, map_concurrently
from sectorflow.sources.csv_files import (
    landed_files,
    parse_files,
    records,
    get_rejected_files,
)
from sectorflow.sources.scratch import materialize, resolve_output_dir
from sectorflow.sources.store import KeyedTable, SessionTable, publish
from sectorflow.sources.tables import FEED_TABLES, has_table, read_table
from sectorflow.vocabulary import INDICES, PRODUCTS, STOCKS, Product

RETENTION_DAYS = 30
# Small auxiliary tables that jobs read alongside the feeds.
FEED_AUXILIARY_TABLES = ("sector_names", "market_holidays", "output_listing")

TYPED_QUOTE_COLUMNS = [
    "line_id",
    "trade_date",
    "stock_id",
    "row_date",
    "is_current",
    "sector",
    "market_cap",
    "cap_band",
    "advancing",
    "change_pct",
    "turnover",
    "turnover_plain",
]


def report_rejected_files(
    parsed_df: DataFrame, file_types: list[str], out_dir: str | None
) -> None:
    """Write the list of files that failed to parse to ``<out_dir>/rejected_<file_types>_files``."""
    publish(
        get_rejected_files(parsed_df),
        f"{resolve_output_dir(parsed_df.sparkSession, out_dir)}/rejected_{'_'.join(file_types)}_files",
    )


def parse_and_report(
    files_df: DataFrame, file_types: list[str], out_dir: str | None
) -> DataFrame:
    """Parse the files, materialize the result and report any rejected files."""
    parsed_df = materialize(parse_files(files_df, *file_types))
    report_rejected_files(parsed_df, file_types, out_dir)
    return parsed_df


def read_stock_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the landed stock files into typed records, regardless of each file's column order.

    No mapping or filtering is applied: duplicates and pseudo-stocks are kept, and unparseable values become null.
    """
    parsed_df = parse_and_report(landed_files(spark, data_dir), [STOCKS], out_dir)
    typed_columns = {
        "trade_date": parse_feed_file_date(STOCKS),
        "stock_code": col("stock_code"),
        "stock_name": col("stock_name"),
        "sector": col("sector"),
        "row_date": compact_date("row_date"),
        "price_change": number("price_change"),
        "change_pct": number("change_pct"),
        "turnover": grouped_number("turnover"),
        "market_cap": market_cap("market_cap"),
    }
    return (
        records(parsed_df, STOCKS)
        .withColumns(typed_columns)
        .select("file_id", "record_no", *typed_columns)
    )


def read_index_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the landed index files into typed records. ``is_first`` flags the record to use per file and index name."""
    parsed_df = parse_and_report(landed_files(spark, data_dir), [INDICES], out_dir)
    # Each window partition is a subset of one file, which has already fit in a single task as one value.
    first_record_sql = "min(record_no) OVER (PARTITION BY file_id, index_name)"
    typed_columns = {
        "trade_date": parse_feed_file_date(INDICES),
        "index_name": col("index_name"),
        "row_date": any_date("row_date"),
        "change_pct": number("change_pct"),
        "is_first": expr(f"index_name IS NOT NULL AND record_no = {first_record_sql}"),
    }
    return (
        records(parsed_df, INDICES)
        .withColumns(typed_columns)
        .select("file_id", "record_no", *typed_columns)
    )


def extract_summary_records(parsed_df: DataFrame, product: Product) -> DataFrame:
    """Return the product's records with date and numeric columns parsed and all other columns unchanged."""
    parsers = {"date": any_date, "bigint": grouped_number, "double": grouped_number}
    typed_columns = {
        column: parsers[dtype](column)
        for column, (dtype, _) in product.fields.items()
        if dtype in parsers
    }
    return records(parsed_df, product.name).withColumns(
        {**typed_columns, "product": lit(product.name)}
    )


def read_summary_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read both products' landed summary files, in either supported encoding, into typed records."""
    parsed_df = parse_and_report(
        landed_files(spark, data_dir), [p.name for p in PRODUCTS], out_dir
    )
    sector_df, momentum_df = (
        extract_summary_records(parsed_df, product).select(
            "file_id", "record_no", "product", *product.columns
        )
        for product in PRODUCTS
    )
    return sector_df.unionByName(momentum_df, allowMissingColumns=True)


def ingest_stock_quotes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the stock feed, write it to ``<out_dir>/quotes`` partitioned by session, and return that table.

    Reloading a session overwrites only its own partition, even if no valid lines remain. Rejected lines are
    upserted by file into ``<out_dir>/unusable_quotes``, with the rejection reason.
    """
    feeds = Feeds.read(spark, data_dir)
    out_dir = resolve_output_dir(spark, out_dir)
    valid_df = feeds.rows.select(*TYPED_QUOTE_COLUMNS)
    rejected_df = find_rejected_lines(feeds.stock_lines)
    quotes_table = SessionTable(spark, f"{out_dir}/quotes", valid_df.schema)
    quarantine_table = KeyedTable(
        spark, f"{out_dir}/unusable_quotes", ["file_name"], rejected_df.schema
    )
    quotes_df, _ = run_concurrently(
        spark,
        lambda: quotes_table.replace_sessions(valid_df, feeds.session_list),
        lambda: quarantine_table.upsert(rejected_df, replacing=feeds.stock_lines),
    )
    return quotes_df


def apply_retention(
    feeds: Feeds, data_dir: str, out_dir: str, as_of: date | None, days: int
) -> Feeds:
    """Write a data directory without expired feed lines to ``<out_dir>/retained`` and return its feeds."""
    spark = feeds.stock_lines.sparkSession
    retained_dir = f"{out_dir}/retained"
    as_of = as_of or max(feeds.session_list, default=None)
    feed_by_table = {table_name: feed for feed, table_name in FEED_TABLES.items()}

    def write_retained_table(table_name: str) -> None:
        df = read_table(spark, data_dir, table_name)
        if as_of and table_name in feed_by_table:
            df = lines_since(df, feed_by_table[table_name], as_of - timedelta(days))
        publish(df, f"{retained_dir}/{table_name}")

    auxiliary_tables = [
        table_name
        for table_name in FEED_AUXILIARY_TABLES
        if has_table(spark, data_dir, table_name)
    ]
    map_concurrently(spark, [*feed_by_table, *auxiliary_tables], write_retained_table)
    return Feeds.read(spark, retained_dir)


def retention_cleanup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date | None = None,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Write a new version of each feed without expired lines, and return kept and expired line counts per file.

    A line's age is based on its file's date or, for a misnamed file, its landing date. ``as_of`` defaults to the
    latest session. The source tables are not modified, and any job that reads the feeds can use
    ``<out_dir>/retained`` as its data directory.
    """
    feeds = Feeds.read(spark, data_dir)
    retained_feeds = apply_retention(
        feeds, data_dir, resolve_output_dir(spark, out_dir), as_of, days
    )

    def count_lines_by_file(feed: str) -> DataFrame:
        total_counts_df = (
            feeds.lines(feed).groupBy("file_name").agg(*named_exprs(lines="count(1)"))
        )
        retained_counts_df = (
            retained_feeds.lines(feed)
            .groupBy("file_name")
            .agg(*named_exprs(kept_lines="count(1)"))
        )
        return (
            total_counts_df.join(retained_counts_df, "file_name", "left")
            .fillna(0, "kept_lines")
            .select(
                *named_exprs(feed=literal(feed)),
                "file_name",
                "kept_lines",
                *named_exprs(expired_lines="lines - kept_lines"),
            )
        )

    return count_lines_by_file(STOCKS).unionByName(count_lines_by_file(INDICES))
