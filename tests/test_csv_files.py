"""Tests for CSV ingestion. The malformed files are synthetic test data."""

import codecs
import csv
import io
import re
from collections import defaultdict
from random import Random

import pyarrow.parquet as pq
import pytest

from sectorflow.plans.ingestion import (
    read_index_files,
    read_stock_files,
    read_summary_files,
)
from sectorflow.plans.summaries import process_landed_folders
from sectorflow.sources import csv_pieces
from sectorflow.sources.csv_files import (
    read_csv_files,
    parse_files,
    records,
    get_rejected_files,
)
from sectorflow.sources.store import KeyedTable
from sectorflow.vocabulary import INDEX_HEADERS, MOMENTUM, SECTOR, STOCK_HEADERS, STOCKS
from tests.builders import BANKS, MONDAY, make_landed_file, weekdays, write_tables
from tests.compare import (
    assert_same_rows,
    read_latest_version,
    collect_rows,
    settings,
    fetch_sql_rows,
)
from tests.plain import parse_date, parse_grouped_number, parse_number

STOCK_FILE = "stocks_20250106.csv"
INDEX_FILE = "indices_20250106.csv"


def test_columns_are_resolved_by_header_per_file(spark, data_dir):
    files = [
        make_landed_file(
            STOCK_FILE,
            '名称,業種,売買代金（千円）,時価総額（百万円）\r\n①髙～,銀行,"1,500",-\r\n',
        ),
        make_landed_file(
            STOCK_FILE, '\n"売買代金",立会外売買代金,業種,業種,名称\n7,8,first,second,x'
        ),
    ]
    result = read_stock_files(spark, write_tables(data_dir, landed_files=files))
    assert_same_rows(
        collect_rows(
            result,
            "file_id",
            "trade_date",
            "stock_name",
            "sector",
            "turnover",
            "market_cap",
        ),
        [
            (1, MONDAY, "①髙～", "銀行", 1500.0, 0.0),
            (2, MONDAY, "x", "first", 7.0, None),
        ],
    )


def test_parses_ragged_multiline_and_oversized_records(spark, data_dir):
    long_name = "名" * 200_000
    text = f'名称,業種,売買代金\n"a,""b""\r\nc", x ,1,extra\r\n\r\nshort\n""\nlone\rreturn,,2\n{long_name},y,3'
    result = read_stock_files(
        spark, write_tables(data_dir, landed_files=[make_landed_file(STOCK_FILE, text)])
    )
    assert sorted(
        collect_rows(result, "record_no", "stock_name", "sector", "turnover")
    ) == [
        (1, 'a,"b"\r\nc', " x ", 1.0),
        (2, "short", None, None),
        (3, None, None, None),
        (4, "lone\rreturn", None, 2.0),
        (5, long_name, "y", 3.0),
    ]


def test_large_file_has_sequential_record_numbers(spark, data_dir):
    text = "業種,売買代金\n" + "".join(
        f"x,{record_no}\n" for record_no in range(1, 50_001)
    )
    result = read_stock_files(
        spark, write_tables(data_dir, landed_files=[make_landed_file(STOCK_FILE, text)])
    )
    assert collect_rows(result, "count(1)", "count_if(record_no = turnover)") == [
        (50_000, 50_000)
    ]


def test_chunked_parsing_matches_whole_file_parsing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_pieces, "BLOCK_LINES", 3)
    names = [
        "表示",
        '"a,""b""\r\nc"',
        '"' + "\n" * 9 + '"',
        "lone\rreturn",
        "\nafter a blank line",
        '""',
    ]
    body = "".join(
        f"{name},銀行,{i}\r\n" for i, name in enumerate(Random(1).choices(names, k=300))
    )
    valid_csv = (
        "\n" * 7 + '名称,業種,"売買代金\n\n\n（千円）"\n' + body + "last,x,1"
    ).encode("cp932")
    contents = [
        valid_csv,
        valid_csv + b"\n\x8c",
        body.encode("cp932"),
        "業種,売買代金\n".encode("cp932"),
    ]
    folder = tmp_path / "drop folder"
    folder.mkdir()
    for day, content in zip(weekdays(4), contents):
        (folder / f"stocks_{day:%Y%m%d}.csv").write_bytes(content)
    files_df = read_csv_files(spark, str(folder))
    whole_file_df = parse_files(files_df, STOCKS)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        lines_df = csv_pieces.read_raw_lines(spark, str(folder)).join(
            files_df.hint("broadcast"), "file_id"
        )
        ((max_chunk_bytes,),) = collect_rows(
            csv_pieces.split_into_chunks(lines_df), "max(length(file_bytes))"
        )
        chunked_df = csv_pieces.parse_in_chunks(lines_df, STOCKS)
    assert max_chunk_bytes < len(valid_csv) / 10
    assert (
        records(whole_file_df, STOCKS).count(),
        get_rejected_files(whole_file_df).count(),
    ) == (301, 2)
    assert_same_rows(records(chunked_df, STOCKS), records(whole_file_df, STOCKS))
    assert_same_rows(get_rejected_files(chunked_df), get_rejected_files(whole_file_df))


def test_unreadable_files_are_reported_and_unrelated_files_ignored(
    spark, data_dir, out_dir
):
    valid_csv = "業種,売買代金\n銀行,1\n"
    files = [
        make_landed_file(STOCK_FILE, None),
        make_landed_file(STOCK_FILE, valid_csv.encode("cp932") + b"\x8c"),
        make_landed_file(STOCK_FILE, "<html>Please sign in</html>"),
        make_landed_file(STOCK_FILE, "業種,出来高\n銀行,1\n"),
        make_landed_file(STOCK_FILE, "業種,売買代金\n"),
        make_landed_file(STOCK_FILE + ".part", valid_csv),
        make_landed_file(INDEX_FILE, None),
        # Deliberately include two bytes that are unassigned in this encoding.
        make_landed_file(STOCK_FILE, valid_csv.encode("cp932") + b"\xff\xfe,2\n"),
    ]
    assert (
        collect_rows(
            read_stock_files(spark, write_tables(data_dir, landed_files=files), out_dir)
        )
        == []
    )
    reasons = {
        file["file_id"]: file["reason"]
        for file in read_latest_version(out_dir / "rejected_stocks_files")
    }
    assert reasons.pop(8) == "not Windows-31J"
    assert reasons == {
        1: "no content",
        2: "not Windows-31J",
        3: "no header 業種, 売買代金",
        4: "no header 売買代金",
    }


def test_first_record_per_index_is_flagged_regardless_of_value(spark, data_dir):
    text = "前日比（％）,指数名\n-,銀行業\n2,銀行業\n3,\n4,銀行\n"
    result = read_index_files(
        spark, write_tables(data_dir, landed_files=[make_landed_file(INDEX_FILE, text)])
    )
    expected = [(1, None, True), (2, 2.0, False), (3, 3.0, False), (4, 4.0, True)]
    assert (
        sorted(collect_rows(result, "record_no", "change_pct", "is_first")) == expected
    )


def test_summaries_parse_identically_in_cp932_and_utf8_with_bom(spark, data_dir):
    text = '"業種",日付,売買代金合計\n銀行業,2025/1/6,"1,000"\n'
    files = [
        make_landed_file("x_sector_summary.csv", text, encoding=encoding)
        for encoding in ("cp932", "utf-8-sig", "utf-8")
    ]
    result = read_summary_files(spark, write_tables(data_dir, landed_files=files))
    expected = [(file_id, MONDAY, BANKS, 1000.0, None) for file_id in (1, 2)]
    assert (
        sorted(
            collect_rows(result, "file_id", "trade_date", "sector", "turnover", "ma_3")
        )
        == expected
    )


def make_stock_file(day, turnover, folder="a"):
    return make_landed_file(
        f"stocks_{day:%Y%m%d}.csv",
        f'業種,日付,売買代金\n銀行,{day:%Y%m%d},"{turnover}"\n',
        folder,
    )


def test_folders_are_processed_independently(spark, data_dir, out_dir):
    days = weekdays(21)
    files = [
        make_stock_file(days[0], 9000),
        make_stock_file(days[1], 500),
        *(make_landed_file(f"stocks_{day:%Y%m%d}.csv", None) for day in days[2:20]),
        make_stock_file(days[20], 7),
        make_stock_file(days[20], "1,500"),
        make_landed_file(INDEX_FILE, "指数名,前日比（％）\n銀行業,9\n"),
        make_stock_file(days[0], 10, "b"),
        make_landed_file(INDEX_FILE, "指数名,前日比（％）\n銀行業,2\n", "b"),
        make_stock_file(days[0], 10, "c"),
        make_landed_file("stocks_20250107.csv", "", "c"),
        make_landed_file("indices_20200101.csv", "not needed, but checked", "c"),
    ]
    input_dir = write_tables(data_dir, landed_files=files)
    result = process_landed_folders(spark, input_dir, out_dir).filter(
        "cap_band = 'all'"
    )
    assert len(read_latest_version(out_dir / "rejected_stocks_indices_files")) == 20
    assert sorted(
        collect_rows(
            result,
            "folder",
            "trade_date",
            "return_pct",
            "turnover",
            "day_turnover",
            "ma_20",
        )
    ) == [
        ("a", days[20], 0.0, 0, 1500.0, 1000.0),
        ("b", days[0], 2.0, 10, 10.0, 10.0),
    ]


def test_rerun_upserts_summaries_by_folder_and_date(spark, data_dir, out_dir):
    first_day, second_day = weekdays(2)
    files = [make_stock_file(first_day, 1), make_stock_file(first_day, 2, "b")]
    process_landed_folders(spark, write_tables(data_dir, landed_files=files), out_dir)
    files += [make_stock_file(first_day, 3), make_stock_file(second_day, 4, "b")]
    result = process_landed_folders(
        spark, write_tables(data_dir, landed_files=files), out_dir
    )
    assert set(collect_rows(result, "day_turnover")) == {(3.0,), (4.0,)}
    table_path = out_dir / "folder_momentum_summary"
    assert sorted(
        collect_rows(
            KeyedTable(spark, table_path, ["folder", "trade_date"]).read(), "turnover"
        )
    ) == [(2,), (3,), (4,)]
    assert sorted(
        row["turnover"] for row in read_latest_version(table_path) if not row["is_mark"]
    ) == [3, 4]


@pytest.fixture(scope="module")
def sample_files(sample_dir):
    return pq.read_table(f"{sample_dir}/landed_files.parquet").to_pylist()


def parse_reference_records(
    file: dict, headers: dict, required_columns: list[str], marked: bool = False
) -> list[dict]:
    """Parse a file's records with a simple, unoptimized pure-Python reference implementation."""
    content = file["file_bytes"] or b""
    try:
        text = content.decode(
            "utf-8-sig" if marked and content.startswith(codecs.BOM_UTF8) else "cp932"
        )
    except UnicodeDecodeError:
        return []
    header, *rows = [
        record for record in csv.reader(io.StringIO(text, newline="")) if record
    ] or [[]]
    if headers is STOCK_HEADERS:
        header = ["売買代金" if "売買代金" in cell else cell for cell in header]
    if any(headers[column] not in header for column in required_columns):
        return []
    row_dicts = [dict(reversed(list(zip(header, record)))) for record in rows]
    return [
        {column: cells.get(name) or None for column, name in headers.items()}
        for cells in row_dicts
    ]


def iter_feed_records(files: list[dict], feed: str):
    schemas = {
        "stocks": (STOCK_HEADERS, ["sector", "turnover"]),
        "indices": (INDEX_HEADERS, ["index_name", "change_pct"]),
    }
    for file in files:
        if (
            match := re.fullmatch(rf"{feed}_(\d{{8}})\.csv", file["file_name"])
        ) and parse_date(match[1]):
            yield file, parse_date(match[1]), parse_reference_records(
                file, *schemas[feed]
            )


def test_sample_stock_files_match_reference_parser(spark, sample_dir, sample_files):
    expected = [
        (
            file["file_id"],
            record_no,
            day,
            r["stock_code"],
            r["stock_name"],
            r["sector"],
            parse_date(r["row_date"], True),
        )
        + (
            parse_number(r["price_change"]),
            parse_number(r["change_pct"]),
            parse_grouped_number(r["turnover"]),
        )
        + (0.0 if r["market_cap"] == "-" else parse_grouped_number(r["market_cap"]),)
        for file, day, rows in iter_feed_records(sample_files, "stocks")
        for record_no, r in enumerate(rows, 1)
    ]
    assert_same_rows(read_stock_files(spark, sample_dir), expected)


def test_sample_index_files_match_reference_parser(spark, sample_dir, sample_files):
    expected = [
        (
            file["file_id"],
            i + 1,
            day,
            r["index_name"],
            parse_date(r["row_date"]),
            parse_number(r["change_pct"]),
        )
        + (
            r["index_name"]
            not in [None, *(prior_row["index_name"] for prior_row in rows[:i])],
        )
        for file, day, rows in iter_feed_records(sample_files, "indices")
        for i, r in enumerate(rows)
    ]
    assert_same_rows(read_index_files(spark, sample_dir), expected)


def test_sample_summary_files_match_reference_parser(spark, sample_dir, sample_files):
    measures = list(dict.fromkeys(SECTOR.columns + MOMENTUM.columns))[3:]
    expected = [
        (
            file["file_id"],
            record_no,
            product.name,
            parse_date(r["trade_date"]),
            r["sector"],
            r.get("cap_band"),
        )
        + tuple(parse_grouped_number(r.get(measure)) for measure in measures)
        for product in (SECTOR, MOMENTUM)
        for file in sample_files
        if file["file_name"].endswith(product.file_suffix)
        for record_no, r in enumerate(
            parse_reference_records(
                file, product.headers, ["trade_date", "sector"], marked=True
            ),
            1,
        )
    ]
    assert_same_rows(read_summary_files(spark, sample_dir), expected)


def test_sample_folders_match_per_folder_sql_results(
    spark, sample_dir, sample_files, tmp_path
):
    tables_by_folder = defaultdict(lambda: {"stock_quotes": [], "index_quotes": []})
    for feed, table in (("stocks", "stock_quotes"), ("indices", "index_quotes")):
        for file, _, rows in iter_feed_records(sample_files, feed):
            tables_by_folder[file["folder"]][table] += [
                {"file_name": file["file_name"], **cells} for cells in rows or [{}]
            ]
    names = pq.read_table(f"{sample_dir}/sector_names.parquet").to_pylist()
    expected = [
        (folder, *row)
        for folder, tables in tables_by_folder.items()
        for row in fetch_sql_rows(
            write_tables(tmp_path / folder, sector_names=names, **tables),
            "process_latest_session",
        )
    ]
    assert_same_rows(process_landed_folders(spark, sample_dir), expected)
