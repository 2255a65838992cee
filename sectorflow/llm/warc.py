"""Build, read and write web archive records (WARC 1.1, ISO 28500) as DataFrames.

Records are ordered by ``source`` and ``position``. Their bytes are split into two columns: ``head``, which holds the
WARC header and any HTTP header, and ``payload``. In a file, the payload is followed by two CRLFs.
"""

import gzip
import re
from collections.abc import Iterator
from contextlib import ExitStack
from datetime import UTC, datetime
from io import BufferedReader
from itertools import count
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, sha1

from sectorflow.functions.expressions import literal, named_exprs
from sectorflow.functions.workers import register_pickle_by_value
from sectorflow.llm.batches import SLICE_BYTES, resolve_filesystem
from sectorflow.operators.groups import join_lookup, get_shuffle_partitions
from sectorflow.sources.filesystem import Folder
from sectorflow.sources.scratch import materialize
from sectorflow.sources.store import SnapshotTable

register_pickle_by_value(__name__)

RECORD_SCHEMA = "source string, position long, head binary, payload binary"
TARGET_FILE_BYTES = 10**9
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)
# The standard WARC profile for a revisit whose payload is identical to that of an earlier response.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# The base-32 alphabets of Spark's conv() and of RFC 4648, respectively.
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_MANIFEST_SCHEMA = "file string, records long"
_BLANK_LINE = b"\r\n\r\n"
# Maps each byte to one character, so that string functions preserve the header's bytes.
_RAW_CHARSET = "'ISO-8859-1'"


def _warc_header_sql(head: str) -> str:
    return rf"substring_index(decode({head}, {_RAW_CHARSET}), '\r\n\r\n', 1)"


def header_field_sql(name: str) -> str:
    """Return SQL that extracts a field from the WARC header in ``head``, giving null if the field is missing."""
    return rf"get(regexp_extract_all({_warc_header_sql('head')}, r'(?i)\n{name}:[ \t]*([^\r]*)'), 0)"


def _lines(fields: dict[str, str]) -> str:
    """Return SQL for a header with one line per non-null field, terminated by a blank line."""
    lines = [rf"'{name}: ' || {value} || '\r\n'" for name, value in fields.items()]
    return rf"concat_ws('', {', '.join(lines)}, '\r\n')"


def with_payload_digest(records: DataFrame) -> DataFrame:
    """Add ``payload_digest``, the base-32 SHA-1 of the payload. Every ten hex digits become eight base-32 digits."""
    chunks = [
        f"lpad(conv(substr(payload_digest, {start}, 10), 16, 32), 8, '0')"
        for start in range(1, 40, 10)
    ]
    base32_digest = expr(f"translate({' || '.join(chunks)}, '{_DIGITS}', '{_BASE32}')")
    return records.withColumn("payload_digest", sha1("payload")).withColumn(
        "payload_digest", base32_digest
    )


def build_response_records(
    pages: DataFrame, captured_at: datetime = UNKNOWN_TIME
) -> DataFrame:
    """Build one response record per page, using ``page_id`` as both its ``position`` and its ``Page-ID`` header.

    The payload is the UTF-8 encoded ``html``, of any length, or empty if it is null. A null or empty ``url`` becomes
    ``about:blank``, and spaces and line breaks in URLs are percent-encoded. Record ids are derived from the content, so
    duplicate rows give identical records. Other columns are ignored, and empty input gives empty output.
    """
    timestamp = literal(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
    uri = r"replace(replace(replace(coalesce(nullif(url, ''), 'about:blank'), ' ', '%20'), '\r', '%0D'), '\n', '%0A')"
    payloads = pages.select(
        *named_exprs(
            position="bigint(page_id)", uri=uri, payload="binary(coalesce(html, ''))"
        )
    )
    http_headers = _lines(
        {
            "Content-Type": "'text/html; charset=utf-8'",
            "Content-Length": "length(payload)",
        }
    )
    record_hash = f"md5(concat_ws(' ', position, uri, {timestamp}, payload_digest))"
    fields = {
        "WARC-Type": "'response'",
        "WARC-Record-ID": f"regexp_replace({record_hash}, '(.{{8}})(.{{4}}).(...).(...)(.+)', '<urn:uuid:$1-$2-3$3-8$4-$5>')",
        "WARC-Date": timestamp,
        "WARC-Target-URI": "uri",
        "WARC-Payload-Digest": "'sha1:' || payload_digest",
        "Page-ID": "position",
        "Content-Type": "'application/http; msgtype=response'",
        "Content-Length": "(length(http) + length(payload))",
    }
    head = rf"binary('WARC/1.1\r\n' || {_lines(fields)} || http)"
    responses = with_payload_digest(payloads).withColumn(
        "http", expr(rf"'HTTP/1.1 200 OK\r\n' || {http_headers}")
    )
    return responses.select(
        *named_exprs(source=timestamp), "position", *named_exprs(head=head), "payload"
    )


def refers_to_headers_sql() -> str:
    """Return SQL for the ``WARC-Refers-To*`` headers that point to the record in ``head``, each preceded by a CRLF."""
    field_mapping = {
        "Refers-To": "Record-ID",
        "Refers-To-Target-URI": "Target-URI",
        "Refers-To-Date": "Date",
    }
    lines = [
        rf"'\r\nWARC-{name}: ' || {header_field_sql(f'WARC-{source_field}')}"
        for name, source_field in field_mapping.items()
    ]
    return f"concat_ws('', {', '.join(lines)})"


def revisit_head_sql(refers_to_headers: str) -> str:
    """Return SQL that rewrites the response in ``head`` as a revisit, keeping its HTTP header.

    ``refers_to_headers`` is SQL for the header lines produced by ``refers_to_headers_sql``.
    """
    warc_header = _warc_header_sql("head")
    http_header = f"substr(head, length({warc_header}) + {len(_BLANK_LINE) + 1})"
    retained_headers = rf"regexp_replace({warc_header}, r'(?i)\r\n(WARC-Type|WARC-Block-Digest|Content-Length):[^\r]*', '')"
    fields = {
        "WARC-Type": "'revisit'",
        "WARC-Profile": literal(IDENTICAL_PAYLOAD_PROFILE),
        "Content-Length": f"length({http_header})",
    }
    return rf"encode({retained_headers} || {refers_to_headers} || '\r\n' || {_lines(fields)}, {_RAW_CHARSET}) || {http_header}"


def list_captures(records: DataFrame) -> DataFrame:
    """List each response and revisit with its ``page_id``, ``record_type`` and, for revisits, the ``refers_to`` page.

    ``payload_bytes`` and ``payload_digest`` are computed from the payload itself. A revisit inherits them from the
    response it refers to, or gets nulls if that response is not in ``records``.
    """
    response_id = f"if(record_type = 'revisit', {header_field_sql('WARC-Refers-To')}, {header_field_sql('WARC-Record-ID')})"
    typed_records = with_payload_digest(records).withColumn(
        "record_type", expr(header_field_sql("WARC-Type"))
    )
    metadata_cols = named_exprs(
        page_id=f"try_cast({header_field_sql('Page-ID')} AS BIGINT)",
        payload_bytes="bigint(length(payload))",
    )
    metadata = materialize(
        typed_records.select(
            "record_type",
            "payload_digest",
            *metadata_cols,
            *named_exprs(holder=response_id),
        )
    )
    response_aggs = named_exprs(
        held="max(struct(page_id, payload_bytes, payload_digest))"
    )
    responses = (
        metadata.filter("record_type = 'response'")
        .groupBy("holder")
        .agg(*response_aggs)
        .hint("shuffle_hash")
    )
    return join_lookup(
        metadata.filter("record_type IN ('response', 'revisit')"),
        responses,
        ["holder"],
        "left",
    ).select(
        "page_id",
        "held.payload_bytes",
        "held.payload_digest",
        "record_type",
        *named_exprs(refers_to="if(record_type = 'revisit', held.page_id, NULL)"),
    )


def write_files(
    records: DataFrame, path: str, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Write the records in order to ``.warc.gz`` files, one gzip member per record, and return the manifest.

    A file rolls over after the record that brings it to ``file_bytes``. Each task attempt writes uniquely named files,
    and the manifest lists only those from attempts that Spark accepts. ``path`` must be accessible from the executors
    through ``pyarrow.fs``.
    """
    folder = Folder(records.sparkSession, path)
    uri = folder.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_filesystem(uri)
        fs.create_dir(root)
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid4().hex
        manifest_rows = []
        remaining_bytes = 0
        with ExitStack() as stack:
            for record in (value for batch in batches for value in batch["record"]):
                if remaining_bytes <= 0:
                    stack.close()
                    file_name, remaining_bytes = (
                        f"{partition_id:06d}-{len(manifest_rows):04d}-{attempt_id}.warc.gz",
                        file_bytes,
                    )
                    stream = stack.enter_context(
                        fs.open_output_stream(f"{root}/{file_name}", compression=None)
                    )
                    manifest_rows.append({"file": file_name, "records": 0})
                remaining_bytes -= stream.write(
                    gzip.compress(record.as_py() + _BLANK_LINE, 6, mtime=0)
                )
                manifest_rows[-1]["records"] += 1
        if manifest_rows:
            yield pa.RecordBatch.from_pylist(manifest_rows)

    sorted_records = records.orderBy("source", "position").select(
        *named_exprs(record="head || payload")
    )
    manifest = SnapshotTable(
        records.sparkSession, folder / "manifest", _MANIFEST_SCHEMA
    )
    return manifest.replace(
        sorted_records.mapInArrow(write_partition, _MANIFEST_SCHEMA)
    )


def split_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield the head and payload of each record in an uncompressed stream, holding one record in memory at a time."""
    for record_index in count():
        if not (header := stream.readline()):
            return
        while (
            header.startswith(b"WARC/")
            and not header.endswith(_BLANK_LINE)
            and (line := stream.readline())
        ):
            header += line
        length_match = re.search(rb"(?i)\nContent-Length:[ \t]*([0-9]+)", header)
        block = stream.read(int(length_match[1])) if length_match else None
        if block is None or stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(f"record {record_index} is damaged or cut off")
        http_header, separator, payload = block.partition(_BLANK_LINE)
        is_http = re.search(rb"(?i)\nContent-Type:[ \t]*application/http", header)
        yield (
            (header + http_header + separator, payload) if is_http else (header, block)
        )


def _read_file(uri: str, source: str) -> Iterator[pa.RecordBatch]:
    fs, path = resolve_filesystem(uri)
    buffer, buffered_bytes = [], 0
    try:
        with fs.open_input_stream(path, compression=None) as raw:
            stream = (
                gzip.GzipFile(fileobj=raw)
                if path.endswith(".gz")
                else BufferedReader(raw)
            )
            for position, (head, payload) in enumerate(split_records(stream)):
                buffer.append(
                    {
                        "source": source,
                        "position": position,
                        "head": head,
                        "payload": payload,
                    }
                )
                if (
                    buffered_bytes := buffered_bytes + len(head) + len(payload)
                ) >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer)
                    buffer, buffered_bytes = [], 0
    except (ValueError, EOFError, gzip.BadGzipFile) as error:
        raise ValueError(f"{uri}: {error}") from error
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)


def _read_listed_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch.to_pylist():
            yield from _read_file(**file)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files in a folder's manifest or, if there is none, all ``.warc`` and ``.warc.gz`` files recursively.

    A record's ``source`` is its file name, and its ``position`` is its zero-based index in that file. A corrupt file
    raises an error that names the file.
    """
    folder = Folder(spark, path)
    if (
        manifest := SnapshotTable(spark, folder / "manifest", _MANIFEST_SCHEMA)
    ).versions():
        file_listing = manifest.read().select(
            *named_exprs(uri=f"{literal(folder.uri + '/')} || file", source="file")
        )
    else:
        binary_files = spark.read.load(
            str(path),
            "binaryFile",
            recursiveFileLookup=True,
            pathGlobFilter="*.{warc,warc.gz}",
        )
        file_listing = binary_files.select(
            *named_exprs(uri="_metadata.file_path", source="_metadata.file_name")
        )
    return file_listing.repartition(get_shuffle_partitions(file_listing)).mapInArrow(
        _read_listed_files, RECORD_SCHEMA
    )
