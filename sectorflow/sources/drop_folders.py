"""Read incoming feed files from a data directory's ``landed_files`` table, falling back to the directory tree."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, unix_micros, when
from pyspark.sql.types import StructType

from sectorflow.functions.dates import parse_feed_file_date
from sectorflow.functions.expressions import literal, named_exprs
from sectorflow.sources.csv_files import read_csv_files
from sectorflow.sources.exchange import build_tokyo_sector_names
from sectorflow.sources.filesystem import Folder
from sectorflow.sources.store import empty_dataframe
from sectorflow.sources.tables import SCHEMAS, has_table, read_table, stream_table


def normalize_file_name(prefixes: Mapping[str, str]) -> Column:
    """Replace the supplier prefix in a completed file's name with the feed name; return null for any other file."""
    candidates = [
        when(
            parse_feed_file_date(prefix).isNotNull(),
            expr(f"{literal(feed)} || substr(file_name, {len(prefix) + 1})"),
        )
        for feed, prefix in prefixes.items()
    ]
    return coalesce(*candidates)


def build_default_table(spark: SparkSession, name: str) -> DataFrame:
    """Build the default for an input table: the Tokyo Stock Exchange sectors for ``sector_names``, otherwise empty."""
    return (
        build_tokyo_sector_names(spark)
        if name == "sector_names"
        else empty_dataframe(spark, StructType.fromDDL(SCHEMAS[name]))
    )


@dataclass(frozen=True, eq=False)
class DropFolders:
    """Source of landed files with their ``modified`` timestamps. ``prefixes`` maps each feed to its supplier prefix.

    For files on disk, ``folder`` is the path relative to ``data_dir``, or ``.`` at the root. ``file_id`` is the
    modification time in microseconds, so an overwritten file is treated as a new file.
    """

    spark: SparkSession
    data_dir: str
    prefixes: Mapping[str, str]

    @cached_property
    def on_disk(self) -> bool:
        return not has_table(self.spark, self.data_dir, "landed_files")

    def files(self, as_stream: bool = False) -> DataFrame:
        if self.on_disk:
            relative_path = (
                f"substr(folder, {len(Folder(self.spark, self.data_dir).location) + 2})"
            )
            key_columns = {
                "folder": expr(f"coalesce(nullif({relative_path}, ''), '.')"),
                "file_id": unix_micros("modified"),
            }
            files_df = read_csv_files(self.spark, self.data_dir, as_stream).withColumns(
                key_columns
            )
        else:
            landed_df = (stream_table if as_stream else read_table)(
                self.spark, self.data_dir, "landed_files"
            )
            files_df = landed_df.select(
                "*", *named_exprs(modified="_metadata.file_modification_time")
            )
        return files_df.withColumn(
            "file_name", coalesce(normalize_file_name(self.prefixes), "file_name")
        )

    def table(self, name: str) -> DataFrame:
        """Read a small reference table from the data directory, or return its default if it is missing."""
        table_exists = has_table(self.spark, self.data_dir, name)
        return (
            read_table(self.spark, self.data_dir, name)
            if table_exists
            else build_default_table(self.spark, name)
        )
