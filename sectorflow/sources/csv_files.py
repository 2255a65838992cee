"""Parse binary CSV file contents into records.

Spark's built-in CSV source binds columns by position across files, applies one encoding to all of them and
silently replaces undecodable bytes. These files each have their own header and encoding, and an invalid file
must be rejected in full. Each file is therefore decoded and tokenized in a task; type casting is left to Spark.

A files DataFrame has the columns ``file_id``, ``folder``, ``file_name`` and ``file_bytes``.
"""

import codecs
import csv
import io
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import islice, zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit, when
from pyspark.sql.pandas.types import from_arrow_schema

from sectorflow.functions.dates import parse_feed_file_date
from sectorflow.functions.expressions import (
    literal,
    named_exprs,
    in_list_sql,
    with_non_null_column,
)
from sectorflow.functions.workers import register_pickle_by_value
from sectorflow.sources.tables import read_table, create_stream_reader
from sectorflow.vocabulary import (
    INDEX_HEADERS,
    INDICES,
    PRODUCTS,
    STOCK_HEADERS,
    STOCKS,
)

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class CsvLayout:
    """Parsing rules for one kind of file. Headers of ``loose`` columns are matched by substring."""

    headers: Mapping[str, str]
    required: tuple[str, ...]
    loose: tuple[str, ...] = ()
    may_be_utf8: bool = False

    def positions(self, header: list[str]) -> dict[str, int]:
        """Map each column found in the header to the index of its first occurrence."""
        column_positions = {}
        for position, cell in enumerate(header):
            for column, expected_header in self.headers.items():
                if cell == expected_header or (
                    column in self.loose and expected_header in cell
                ):
                    column_positions.setdefault(column, position)
        return column_positions


LAYOUTS = {
    STOCKS: CsvLayout(
        STOCK_HEADERS, required=("sector", "turnover"), loose=("turnover",)
    ),
    INDICES: CsvLayout(INDEX_HEADERS, required=("index_name", "change_pct")),
    **{
        p.name: CsvLayout(
            p.headers, required=("trade_date", "sector"), may_be_utf8=True
        )
        for p in PRODUCTS
    },
}

FILE_ID = "xxhash64(_metadata.file_path)"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FILE_FIELDS = {
    "file_id": pa.int64(),
    "folder": pa.string(),
    "file_name": pa.string(),
    "kind": pa.string(),
}
_RECORDS_PER_BATCH = 20_000
# The csv module treats a bare carriage return as a record terminator, but in these files it is cell content.
# It is masked during parsing with a surrogate, which cannot occur in decoded text.
_BARE_CR_PLACEHOLDER = "\ud800"
# These bytes are unassigned in Windows-31J, but Python's codec decodes them without raising an error.
_UNASSIGNED_CP932_CHARS = b"\x80\xa0\xfd\xfe\xff".decode("cp932")


class _RejectedFileError(Exception):
    pass


def _decode(content: bytes | None, layout: CsvLayout) -> str:
    if content is None:
        raise _RejectedFileError("no content")
    is_utf8 = layout.may_be_utf8 and content.startswith(codecs.BOM_UTF8)
    try:
        text = content.decode("utf-8-sig" if is_utf8 else "cp932")
    except UnicodeDecodeError as error:
        raise _RejectedFileError(
            f"not {'UTF-8' if is_utf8 else 'Windows-31J'}"
        ) from error
    if not is_utf8 and any(char in text for char in _UNASSIGNED_CP932_CHARS):
        raise _RejectedFileError("not Windows-31J")
    return text


def _split_records(text: str) -> Iterator[list[str]]:
    csv.field_size_limit(2**31 - 1)
    if text.count("\r") == text.count("\r\n"):
        return filter(None, csv.reader(io.StringIO(text, newline="")))
    masked = text.replace("\r", _BARE_CR_PLACEHOLDER).replace(
        _BARE_CR_PLACEHOLDER + "\n", "\r\n"
    )
    return (
        [cell.replace(_BARE_CR_PLACEHOLDER, "\r") for cell in record]
        for record in _split_records(masked)
    )


def _read_file(
    content: bytes | None, layout: CsvLayout, check_only: bool
) -> Iterator[dict]:
    """Yield the file's records as columnar batches, or a single row with the rejection reason."""
    try:
        records = _split_records(_decode(content, layout))
        positions = layout.positions(next(records, []))
        missing_headers = [
            layout.headers[column]
            for column in layout.required
            if column not in positions
        ]
        if missing_headers:
            raise _RejectedFileError(f"no header {', '.join(missing_headers)}")
    except _RejectedFileError as error:
        yield {"record_no": [None], "reason": [str(error)]}
        return
    offset = 0
    while not check_only and (batch := list(islice(records, _RECORDS_PER_BATCH))):
        transposed = list(islice(zip_longest(*batch), max(positions.values()) + 1))
        columns = {
            column: transposed[index]
            for column, index in positions.items()
            if index < len(transposed)
        }
        yield {"record_no": range(offset + 1, offset + len(batch) + 1), **columns}
        offset += len(batch)


def _read_files(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer = {name: [] for name in schema.names}
    for batch in batches:
        for file in batch.to_pylist():
            for columns in _read_file(
                file["file_bytes"], LAYOUTS[file["kind"]], file["check_only"]
            ):
                for name, values in buffer.items():
                    values.extend(
                        columns.get(name)
                        or [file.get(name)] * len(columns["record_no"])
                    )
                if len(buffer["record_no"]) >= _RECORDS_PER_BATCH:
                    yield pa.record_batch(buffer, schema)
                    buffer = {name: [] for name in schema.names}
    yield pa.record_batch(buffer, schema)


def read_csv_files(
    spark: SparkSession, path: str, as_stream: bool = False
) -> DataFrame:
    """Recursively load all ``.csv`` files under ``path`` as a files DataFrame with a ``modified`` timestamp."""
    reader = (
        create_stream_reader(spark, _BINARY_FILE_SCHEMA) if as_stream else spark.read
    )
    return reader.load(
        str(path), "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.csv"
    ).select(
        *named_exprs(
            file_id=FILE_ID,
            folder="regexp_replace(path, '/[^/]*$', '')",
            file_name="substring_index(path, '/', -1)",
            file_bytes="content",
            modified="modificationTime",
        )
    )


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``landed_files``, repartitioning it if it has few partitions, as parsing costs far more than a shuffle."""
    files_df = read_table(spark, data_dir, "landed_files")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        files_df
        if files_df.rdd.getNumPartitions() > parallelism
        else files_df.repartition(parallelism, "file_id")
    )


def filter_files_by_kind(files_df: DataFrame, *kinds: str) -> DataFrame:
    """Keep the completed files of the given feeds and summaries, matched by file name, and add their ``kind``."""
    predicates = {
        feed: parse_feed_file_date(feed).isNotNull() for feed in (STOCKS, INDICES)
    }
    predicates |= {
        p.name: expr(f"endswith(file_name, {literal(p.file_suffix)})") for p in PRODUCTS
    }
    return with_non_null_column(
        files_df, "kind", coalesce(*(when(predicates[kind], kind) for kind in kinds))
    )


def parse_files(files_df: DataFrame, *kinds: str) -> DataFrame:
    """Parse the files of the given kinds in one pass. Pass the result to ``records`` or ``get_rejected_files``.

    Files flagged in the optional ``check_only`` column are validated as usual but produce no records.
    The optional ``piece`` column (the chunk number) is passed through.
    """
    if "check_only" not in files_df.columns:
        files_df = files_df.withColumn("check_only", lit(False))
    data_fields = {
        column: pa.string() for kind in kinds for column in LAYOUTS[kind].headers
    }
    passthrough_fields = _FILE_FIELDS | (
        {"piece": pa.int64()} if "piece" in files_df.columns else {}
    )
    schema = pa.schema(
        {
            **passthrough_fields,
            "reason": pa.string(),
            "record_no": pa.int32(),
            **data_fields,
        }
    )
    selected_df = filter_files_by_kind(files_df, *kinds).select(
        *passthrough_fields, "file_bytes", "check_only"
    )
    return selected_df.mapInArrow(
        lambda batches: _read_files(batches, schema), from_arrow_schema(schema)
    )


def records(parsed_df: DataFrame, *kinds: str) -> DataFrame:
    """Return the data records of the given kinds as strings, numbered from 1. Empty and missing cells are null."""
    column_exprs = {
        column: f"nullif({column}, '')"
        for kind in kinds
        for column in LAYOUTS[kind].headers
    }
    accepted_df = parsed_df.where(
        f"{in_list_sql('kind', kinds)} AND record_no IS NOT NULL"
    )
    return accepted_df.select(
        "file_id", "folder", "file_name", "record_no", *named_exprs(**column_exprs)
    )


def get_rejected_files(parsed_df: DataFrame) -> DataFrame:
    """Return the files that could not be parsed, with the rejection ``reason``."""
    return parsed_df.where("reason IS NOT NULL").select(*_FILE_FIELDS, "reason")
