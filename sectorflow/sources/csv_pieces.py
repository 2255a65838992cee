"""Parse feed files of any size in parallel by splitting them into chunks.

In Windows-31J the line feed and quote bytes never occur inside a multibyte character, so a file can be split before
it is decoded. Lines are grouped into blocks. A block preceded by an even number of quotes is on a record boundary and
starts a new chunk; any other block continues a quoted cell and stays with the previous block. Each chunk gets the
file's header and is parsed like a small file. If any chunk fails to parse, the whole file is rejected.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, monotonically_increasing_id

from sectorflow.functions.expressions import named_exprs
from sectorflow.sources.csv_files import FILE_ID, parse_files, get_rejected_files
from sectorflow.sources.scratch import materialize

BLOCK_LINES = 2**15
_FILE_KEYS = ["file_id", "folder", "file_name"]
# Maps each byte to one character, so that Spark's string functions work on bytes in any encoding.
_RAW_ENCODING = "'ISO-8859-1'"
_FIRST_RECORD_PATTERN = r"""r'^(?:\r?\n)*+((?:[^"\n]++|"[^"]*+")*+\n)'"""


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each undecoded ``line`` of the files that ``read_csv_files`` lists, with its input ``split`` offset."""
    return spark.read.text(
        path, lineSep="\n", recursiveFileLookup=True, pathGlobFilter="*.csv"
    ).select(
        *named_exprs(
            file_id=FILE_ID,
            modified="_metadata.file_modification_time",
            split="_metadata.file_block_start",
            line=rf"decode(binary(value), {_RAW_ENCODING}) || '\n'",
        )
    )


def _concat_ordered(order: str, text: str) -> str:
    return f"array_join(sort_array(collect_list(struct({order}, {text}))).{text}, '')"


def split_into_chunks(lines: DataFrame) -> DataFrame:
    """Return a files DataFrame with one row per chunk (``piece``). Only block metadata is shuffled by file."""
    numbered_df = lines.withColumn("line_no", monotonically_increasing_id())
    block_key = named_exprs(block=f"struct(split, line_no DIV {BLOCK_LINES} AS run)")
    blocks_df = materialize(
        numbered_df.groupBy(*_FILE_KEYS, *block_key).agg(
            *named_exprs(text=_concat_ordered("line_no", "line"))
        )
    )
    running_window = "OVER (PARTITION BY file_id ORDER BY block)"
    chunk_ids_df = (
        blocks_df.select(
            "file_id", "block", *named_exprs(quotes="""regexp_count(text, '"')""")
        )
        .withColumn(
            "starts_record", expr(f"(sum(quotes) {running_window} - quotes) % 2 = 0")
        )
        .select(
            "file_id",
            "block",
            *named_exprs(piece=f"sum(int(starts_record)) {running_window}"),
        )
    )
    assigned_df = blocks_df.join(chunk_ids_df, ["file_id", "block"])
    chunks_df = assigned_df.groupBy(*_FILE_KEYS, "piece").agg(
        *named_exprs(text=_concat_ordered("block", "text"))
    )
    first_records_df = chunks_df.select(
        *_FILE_KEYS,
        "piece",
        *named_exprs(head=f"regexp_extract(text, {_FIRST_RECORD_PATTERN})"),
    )
    header_expr = (
        "min(if(head = '', NULL, struct(piece, head))) OVER (PARTITION BY file_id)"
    )
    content_expr = (
        f"encode(if(header.piece != piece, header.head, '') || text, {_RAW_ENCODING})"
    )
    with_header_df = chunks_df.join(
        first_records_df.withColumn("header", expr(header_expr)).hint("shuffle_hash"),
        [*_FILE_KEYS, "piece"],
    )
    return with_header_df.select(
        *_FILE_KEYS, "piece", *named_exprs(file_bytes=content_expr)
    )


def parse_in_chunks(lines: DataFrame, *feeds: str) -> DataFrame:
    """Parse files in chunks, with the same result as ``parse_files`` on the whole files.

    ``lines`` must not be shuffled after the scan, and needs ``folder``, ``file_name`` and the ``read_raw_lines`` columns.
    """
    parsed_df = materialize(parse_files(split_into_chunks(lines), *feeds))
    rejected_df = (
        get_rejected_files(parsed_df)
        .groupBy(*_FILE_KEYS, "kind")
        .agg(*named_exprs(reason="max(reason)"))
    )
    chunk_sizes_df = parsed_df.groupBy("file_id", "piece").agg(
        *named_exprs(size="count(record_no)")
    )
    offset_expr = "int(sum(size) OVER (PARTITION BY file_id ORDER BY piece) - size)"
    offsets_df = chunk_sizes_df.join(rejected_df, "file_id", "left_anti").select(
        "file_id", "piece", *named_exprs(before=offset_expr)
    )
    accepted_df = parsed_df.join(offsets_df, ["file_id", "piece"]).withColumn(
        "record_no", expr("before + record_no")
    )
    return accepted_df.drop("piece", "before").unionByName(
        rejected_df, allowMissingColumns=True
    )
