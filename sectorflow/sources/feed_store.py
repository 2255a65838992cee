"""Storage for feeds from any number of drop folders: the files' lines and a catalog that tracks which are current.

The catalog has one row per landed file and is written after the lines. Queries about files and sessions use only
the catalog, and reads are pruned to the versions and month partitions of the requested files.
"""

import re
from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from sectorflow.functions.expressions import literal, named_exprs, in_list_sql
from sectorflow.sources.store import MONTH_PARTITION_EXPR, KeyedTable, MonthlyTable
from sectorflow.vocabulary import INDEX_HEADERS, STOCK_HEADERS, STOCKS

_FILE_KEYS = ["folder", "file_name", "file_id"]
_FILE_SCHEMA = (
    "folder string, file_name string, file_id bigint, feed string, trade_date date"
)
_CELLS_SCHEMA = ", ".join(
    f"{column} string" for column in STOCK_HEADERS | INDEX_HEADERS
)
_CATALOG_SCHEMA = f"""{_FILE_SCHEMA}, modified timestamp, digest string, reason string, stored_in int, lines bigint,
    stock_rows bigint, turnover array<struct<sector string, turnover double>>, status string, changed boolean,
    replaced_by bigint, stored_lines bigint, session_no int"""


class FeedStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.lines = MonthlyTable(
            spark,
            f"{path}/lines",
            f"{_FILE_SCHEMA}, line_id bigint, stock_id bigint, {_CELLS_SCHEMA}",
        )
        self.catalogue = KeyedTable(
            spark, f"{path}/catalogue", _FILE_KEYS, _CATALOG_SCHEMA
        )

    def lines_of(self, files_df: DataFrame) -> DataFrame:
        """Return the lines of the given catalog entries, from both feeds, with their ``landed_at`` timestamp."""
        non_empty_df = files_df.filter("lines > 0")
        lines_df = self.lines.read(
            non_empty_df.select("stored_in", *named_exprs(month=MONTH_PARTITION_EXPR))
        )
        metadata_df = non_empty_df.select(
            *_FILE_KEYS,
            "stored_in",
            *named_exprs(landed_at="CAST(modified AS TIMESTAMP_NTZ)"),
        )
        return lines_df.join(metadata_df, [*_FILE_KEYS, "stored_in"])


@dataclass(frozen=True, eq=False)
class ImportedFeeds:
    """A view of a store's current files, filtered by a SQL ``condition`` on ``folder`` and ``trade_date``."""

    store: FeedStore
    condition: str

    @classmethod
    def at(cls, spark: SparkSession, data_dir: str) -> Self | None:
        """Resolve a ``<store>/folder=<name>`` path to that drop folder's feeds; return None for any other path."""
        if match := re.fullmatch("(.*?)/folder=(.*)", str(data_dir), re.DOTALL):
            if (store := FeedStore(spark, match[1])).catalogue.exists():
                return cls(store, f"folder = {literal(match[2])}")
        return None

    @cached_property
    def _files(self) -> DataFrame:
        return self.store.catalogue.read().filter(
            f"{self.condition} AND replaced_by IS NULL"
        )

    @cached_property
    def _lines(self) -> DataFrame:
        return self.store.lines_of(self._files).filter(self.condition)

    def files(self, feed: str) -> DataFrame:
        """Return the feed's files. A stock file defines a session even if empty; an index file needs at least one line."""
        return self._files.filter(
            f"feed = {literal(feed)} AND (feed = {literal(STOCKS)} OR lines > 0)"
        )

    def lines(self, feed: str) -> DataFrame:
        return self._lines.filter(f"feed = {literal(feed)}")

    def on(self, trade_dates: Collection[date]) -> Self:
        return replace(
            self,
            condition=f"{self.condition} AND {in_list_sql('trade_date', trade_dates)}",
        )
