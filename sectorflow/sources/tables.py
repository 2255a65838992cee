"""Input tables and their declared schemas.

A data directory stores each table either as ``<name>.parquet`` (a single file or a directory of part files) or as a
snapshot table ``<name>`` written by a job. In a feed store, ``<store>/folder=<name>`` is a drop folder's data directory.
Values are stored as raw strings. ``line_id`` is unique per table and increases within each file or worksheet.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from sectorflow.sources.feed_store import ImportedFeeds
from sectorflow.sources.filesystem import Folder
from sectorflow.sources.store import SnapshotTable
from sectorflow.vocabulary import (
    INDEX_HEADERS,
    INDICES,
    MOMENTUM,
    SECTOR,
    STOCK_HEADERS,
    STOCKS,
)


def _text(columns: Iterable[str]) -> str:
    return ", ".join(f"{column} string" for column in columns)


STOCK_COLUMNS = [column for column in STOCK_HEADERS if column != "stock_code"]
FEED_TABLES = {STOCKS: "stock_quotes", INDICES: "index_quotes"}
_FEED_BY_TABLE = {name: feed for feed, name in FEED_TABLES.items()}

_FEED_LINE_SCHEMA = "line_id bigint, file_name string, landed_at timestamp_ntz"
_BOOK_LINE_SCHEMA = "line_id bigint, book_id bigint"
SCHEMAS = {
    "stock_quotes": f"{_FEED_LINE_SCHEMA}, stock_id bigint, {_text(STOCK_COLUMNS)}",
    "index_quotes": f"{_FEED_LINE_SCHEMA}, {_text(INDEX_HEADERS)}",
    "landed_files": "file_id bigint, folder string, file_name string, file_bytes binary",
    "sector_names": "raw_sector string, sector string, sector_ord bigint",
    "market_holidays": "holiday_date date, holiday_name string",
    "output_listing": "file_name string, written_at timestamp_ntz",
    "sector_log": f"{_BOOK_LINE_SCHEMA}, {_text(SECTOR.columns)}",
    "momentum_log": f"{_BOOK_LINE_SCHEMA}, {_text(MOMENTUM.columns)}",
    "sector_exports": f"{_BOOK_LINE_SCHEMA}, file_name string, {_text(SECTOR.columns)}",
    "momentum_exports": f"{_BOOK_LINE_SCHEMA}, file_name string, {_text(MOMENTUM.columns)}",
    "report_cells": "book_id bigint, metric string, sector string, trade_date string, cell string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    if imported_feeds := ImportedFeeds.at(spark, data_dir):
        return name in _FEED_BY_TABLE or has_table(
            spark, imported_feeds.store.path, name
        )
    folder = Folder(spark, data_dir)
    return folder.has(f"{name}.parquet") or folder.has(name)


def to_feed_table(imported_feeds: ImportedFeeds, feed: str) -> DataFrame:
    """Return a feed's imported lines, projected to the columns of its input table."""
    return imported_feeds.lines(feed).select(
        *StructType.fromDDL(SCHEMAS[FEED_TABLES[feed]]).names
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    if imported_feeds := ImportedFeeds.at(spark, data_dir):
        if name in _FEED_BY_TABLE:
            return to_feed_table(imported_feeds, _FEED_BY_TABLE[name])
        data_dir = imported_feeds.store.path
    folder = Folder(spark, data_dir)
    if (
        not folder.has(f"{name}.parquet")
        and (snapshot := SnapshotTable(spark, folder / name, SCHEMAS[name])).versions()
    ):
        return snapshot.read()
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def get_table_fingerprint(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a hash of the paths, sizes and modification times of the table's files, without opening them."""
    folder = Folder(spark, data_dir)
    path = (
        table_path(data_dir, name) if folder.has(f"{name}.parquet") else folder / name
    )
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(
        "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    ).first()[0]


def create_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    # By default, the file source ignores files more than a week older than the newest file it has seen.
    return spark.readStream.schema(schema).option("maxFileAge", "36500d")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table as a stream. Each micro-batch takes all available part files, since a feed file may span any of them."""
    reader = create_stream_reader(spark, SCHEMAS[name])
    # The file source needs a glob to read a single file, but partition discovery only works without one.
    is_single_file = Folder(spark, data_dir).is_file(f"{name}.parquet")
    return reader.parquet(
        table_path(data_dir, "{" + name + "}" if is_single_file else name)
    )
