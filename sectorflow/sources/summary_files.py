"""Spreadsheet-ready CSV files: UTF-8 with a byte order mark, Japanese headers and labels, slash-separated dates."""

import codecs
import re
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from sectorflow.functions.dates import SLASH_DATE_FORMAT
from sectorflow.functions.expressions import literal, map_values
from sectorflow.sources.filesystem import Folder
from sectorflow.sources.store import empty_dataframe
from sectorflow.vocabulary import (
    BAND_LABELS,
    BANDS_BY_LABEL,
    PRODUCTS,
    TOTAL_LABEL,
    Product,
)

_BOM = codecs.BOM_UTF8.decode()
_CSV_OPTIONS = {
    "dateFormat": SLASH_DATE_FORMAT,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "compression": "none",
    "maxRecordsPerFile": 0,
}


def _get_single_part_file(folder: Folder, subdir: str) -> str:
    (part_file,) = (name for name in folder.names(subdir) if name.startswith("part-"))
    return f"{subdir}/{part_file}"


class SummaryFiles:
    """A folder with one file per summary and session, named ``YYYYMMDD_<product>_summary.csv``.

    A file has a few rows per sector, so one file per session is small at any scale. Tasks write the files
    under temporary names, and a file gets its real name only when it is complete.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def having(self, product: Product, sessions: Collection[date]) -> set[date]:
        """Return the ``sessions`` for which the product's file exists."""
        file_names = set(self.folder.names())
        return {day for day in sessions if product.file_name(day) in file_names}

    def lacking(self, sessions: Collection[date]) -> list[date]:
        """Return the ``sessions`` that are missing at least one of their two files."""
        file_names = set(self.folder.names())
        return [
            day
            for day in sessions
            if any(product.file_name(day) not in file_names for product in PRODUCTS)
        ]

    def write(
        self, product: Product, summary_df: DataFrame, sessions: Collection[date] = ()
    ) -> None:
        """Create or overwrite the file for each session in the summary, leaving all other files unchanged.

        Any of ``sessions`` without rows gets a header-only file, which marks it as processed.
        """
        sort_columns = ["sector"]
        if "cap_band" in product.columns:
            summary_df = summary_df.withColumn(
                "cap_band", map_values("cap_band", BAND_LABELS)
            )
            sort_columns = [
                expr(f"cap_band = {literal(TOTAL_LABEL)}"),
                "sector",
                "cap_band",
            ]
        first_header, *other_headers = product.headers.values()
        headers = [_BOM + first_header, *other_headers]
        # Opening many small files dominates the cost, and size-based partitioning would leave it all to one task.
        num_partitions = self.spark.sparkContext.defaultParallelism
        output_df = (
            summary_df.withColumn(
                "session", expr("int(date_format(trade_date, 'yyyyMMdd'))")
            )
            .repartition(num_partitions, "session")
            .sortWithinPartitions("session", *sort_columns)
            .select(*product.columns, "session")
            .toDF(*headers, "session")
        )
        with self.folder.staging() as staging_dir:
            output_df.write.partitionBy("session").options(**_CSV_OPTIONS).csv(
                self.folder / staging_dir, "append", header=True
            )
            staged_files = {
                date.fromisoformat(match[1]): _get_single_part_file(
                    self.folder, f"{staging_dir}/{name}"
                )
                for name in self.folder.names(staging_dir)
                if (match := re.fullmatch("session=(.*)", name))
            }
            for day in set(sessions) - set(staged_files):
                staged_files[day] = f"{staging_dir}/{product.file_name(day)}"
                self.folder.create(staged_files[day], f"{','.join(headers)}\n".encode())
            for day, name in sorted(staged_files.items()):
                self.folder.put_in_place(name, product.file_name(day))

    def read(self, product: Product, sessions: Collection[date]) -> DataFrame:
        """Read the sessions' files back into the typed schema that ``write`` accepts."""
        if not sessions:
            return empty_dataframe(self.spark, StructType.fromDDL(product.schema))
        date_prefixes = ",".join(f"{day:%Y%m%d}" for day in sessions)
        csv_schema = ", ".join(
            f"`{header}` {data_type}" for data_type, header in product.fields.values()
        )
        df = (
            self.spark.read.options(
                **_CSV_OPTIONS,
                pathGlobFilter=f"{{{date_prefixes}}}{product.file_suffix}",
            )
            .options(header=True, enforceSchema=False, multiLine=True, mode="FAILFAST")
            .csv(self.folder.path, csv_schema)
            .toDF(*product.columns)
        )
        if "cap_band" in product.columns:
            df = df.withColumn("cap_band", map_values("cap_band", BANDS_BY_LABEL))
        return df


def write_sheet(grid_df: DataFrame, path: str, name: str) -> None:
    """Create or overwrite a CSV file with one workbook's grid rows (a few dozen lines). Empty input writes no file."""
    quoted_expr = """if(cell.text RLIKE '[",\\r\\n]', concat('"', replace(cell.text, '"', '""'), '"'), cell.text)"""
    line_expr = f"array_join(transform(cells, cell -> coalesce({quoted_expr}, string(cell.value), '')), ',')"
    sorted_df = grid_df.repartition(1).sortWithinPartitions("book_id", "row_no")
    lines_df = sorted_df.selectExpr(
        f"concat(if(row_no = 1, '{_BOM}', ''), {line_expr})", "book_id"
    )
    folder = Folder(grid_df.sparkSession, path)
    with folder.staging() as staging_dir:
        lines_df.write.partitionBy("book_id").options(**_CSV_OPTIONS).mode(
            "append"
        ).text(folder / staging_dir)
        for partition_dir in folder.names(staging_dir):
            if partition_dir.startswith("book_id="):
                folder.put_in_place(
                    _get_single_part_file(folder, f"{staging_dir}/{partition_dir}"),
                    name,
                )
