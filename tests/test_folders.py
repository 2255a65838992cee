"""Tests for the drop folder jobs, checked against sequential file ingestion and the reference SQL queries."""

import os
import re
from datetime import date

import pyarrow.parquet as pq
import pytest

from sectorflow.plans import summaries
from sectorflow.plans.csv_import import import_csv
from sectorflow.plans.feeds import Feeds
from sectorflow.plans.folders import daily_folder_run, import_landed_feeds
from sectorflow.sources.store import AppendTable
from sectorflow.streaming.folders import stream_landed_folders
from sectorflow.streaming.runner import Pace
from tests.builders import BANKS, build_arrow_table, weekdays, write_tables
from tests.compare import (
    assert_same_rows,
    snapshot_file_stats,
    read_latest_version,
    collect_rows,
    fetch_sql_rows,
)
from tests.messy import MessyMarket

pytestmark = pytest.mark.usefixtures("few_rows")

TABLES = MessyMarket(seed=3).tables()
FILES = TABLES["landed_files"]
SMALL = {name: TABLES[name] for name in ("sector_names", "market_holidays")}
FIRST, SECOND, THIRD = weekdays(3)


def parse_feed_and_date(file):
    match = re.fullmatch(r"(stocks|indices)_(\d{8})\.csv", file["file_name"])
    return (match[1], date.fromisoformat(match[2])) if match else (None, None)


def get_current_files(files, folder):
    return {
        parse_feed_and_date(file): file for file in files if file["folder"] == folder
    }


def write_feed_tables(files, path):
    """Write the files' rows as input tables. An empty stock file gets a blank row so it still counts as a session."""
    stocks = [
        file["lines"] or [file] for (feed, _), file in files.items() if feed == "stocks"
    ]
    indices = [
        file["lines"] or [] for (feed, _), file in files.items() if feed == "indices"
    ]
    return write_tables(
        path, stock_quotes=sum(stocks, []), index_quotes=sum(indices, []), **SMALL
    )


def get_session_dates(files):
    return sorted(day for feed, day in files if feed == "stocks")


def has_index_rows(files, day):
    return bool(files.get(("indices", day), {}).get("lines"))


def inject_append_failure(monkeypatch, table_name):
    original_append = AppendTable.append

    def failing_append(table, rows):
        return (
            1 / 0
            if table.folder.path.endswith(table_name)
            else original_append(table, rows)
        )

    monkeypatch.setattr(AppendTable, "append", failing_append)


def drop(folder, name, text, minute):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes(text.encode("cp932"))
    os.utime(folder / name, (1.7e9 + 60 * minute,) * 2)


def write_daily_files(folder, day, turnover, minute, ending=".csv", prefix="stocks"):
    drop(
        folder,
        f"{prefix}_{day:%Y%m%d}{ending}",
        f"業種,日付,売買代金\n銀行,{day:%Y%m%d},{turnover}\n",
        minute,
    )
    drop(
        folder,
        f"indices_{day:%Y%m%d}.csv",
        f"指数名,前日比（％）\n{BANKS},-0.00\n",
        minute,
    )


def test_incremental_import_catalogues_all_files_and_feeds_downstream_jobs(
    spark, tmp_path, data_dir, out_dir
):
    expected = []
    for i, file in enumerate(FILES):
        (feed, day), final_files = parse_feed_and_date(file), get_current_files(
            FILES, file["folder"]
        )
        previous = feed and get_current_files(FILES[:i], file["folder"]).get(
            (feed, day)
        )
        status = (
            "replaced"
            if final_files[feed, day] is not file
            else "rejected" if file["lines"] is None else "imported"
        )
        status = status if feed else "ignored"
        changed = previous and previous["file_bytes"] != file["file_bytes"]
        session_no = (
            get_session_dates(final_files).index(day) + 1
            if day in get_session_dates(final_files)
            else None
        )
        row_count = len(file["lines"]) if status == "imported" else 0
        expected.append(
            (
                file["file_id"],
                file["folder"],
                feed,
                day,
                status,
                changed,
                row_count,
                session_no,
            )
        )
    assert (
        len({row[4] for row in expected}) == 4
        and len({row[5] for row in expected}) == 3
    )
    # One file in the first batch is later redelivered with the same ID but different content.
    first_batch = [*FILES[:10], FILES[10] | {"file_bytes": b"half"}, *FILES[11:40]]
    import_landed_feeds(
        spark, write_tables(data_dir, landed_files=first_batch, **SMALL), out_dir
    )
    tables = write_tables(data_dir, landed_files=FILES, **SMALL)
    snapshots = []
    for _ in range(2):
        assert_same_rows(import_landed_feeds(spark, tables, out_dir), expected)
        snapshots.append(
            [
                snapshot_file_stats(out_dir / "feeds" / name)
                for name in ("lines", "catalogue")
            ]
        )
    flagged_ids = {
        row[0]
        for row, file in zip(expected, FILES)
        if row[5] or row[2] and file["lines"] is None
    }
    assert (
        snapshots[0] == snapshots[1]
        and {row["file_id"] for row in read_latest_version(out_dir / "file_report")}
        == flagged_ids
    )
    imported_dir = f"{out_dir}/feeds/folder=long"
    reference_dir = write_feed_tables(
        get_current_files(FILES, "long"), tmp_path / "plain"
    )
    for job in (
        summaries.momentum_summary,
        summaries.sector_summary,
        summaries.process_latest_session,
    ):
        assert_same_rows(
            job(spark, imported_dir), fetch_sql_rows(reference_dir, job.__name__)
        )
    feeds = Feeds.read(spark, imported_dir)
    assert all("/catalogue/" in path for path in feeds.sessions.inputFiles())
    latest_paths = [
        path
        for path in feeds.on(feeds.session_list[-2:]).stock_lines.inputFiles()
        if "/lines/" in path
    ]
    assert latest_paths and all(
        "version=00000002/month=202502" in path for path in latest_paths
    )


def test_stream_logs_point_in_time_results_across_restarts(
    spark, tmp_path, data_dir, out_dir, monkeypatch
):
    expected = {}
    for i, file in enumerate(FILES, 1):
        (_, day), files = parse_feed_and_date(file), get_current_files(
            FILES[:i], file["folder"]
        )
        if (
            not expected.get(session := (file["folder"], day))
            and has_index_rows(files, day)
            and ("stocks", day) in files
        ):
            as_of_dir = write_feed_tables(
                {key: file for key, file in files.items() if key[1] and key[1] <= day},
                tmp_path / "then",
            )
            expected[session] = [
                (file["folder"], *row)
                for row in fetch_sql_rows(as_of_dir, "process_latest_session")
            ]
    (landed_dir := data_dir / "landed_files.parquet").mkdir(parents=True)
    pq.write_table(
        build_arrow_table("sector_names", SMALL["sector_names"]),
        data_dir / "sector_names.parquet",
    )
    pq.write_table(
        build_arrow_table("landed_files", FILES[:35]), landed_dir / "b.parquet"
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        inject_append_failure(patch, "logged_sessions")
        stream_landed_folders(spark, data_dir, out_dir)
    pq.write_table(
        build_arrow_table("landed_files", FILES[:34:-1]), landed_dir / "a.parquet"
    )
    stream_landed_folders(spark, data_dir, out_dir, Pace(max_files=40))
    assert_same_rows(
        stream_landed_folders(spark, data_dir, out_dir), sum(expected.values(), [])
    )


def test_daily_folder_run_builds_digest_and_replaces_redownloaded_day(
    spark, tmp_path, out_dir
):
    downloads = tmp_path / "my downloads"
    write_daily_files(downloads, FIRST, 100, minute=0, prefix="prices")
    daily_folder_run(spark, downloads, out_dir, stock_prefix="prices")
    write_daily_files(downloads, FIRST, 300, minute=1, prefix="prices")
    write_daily_files(downloads, SECOND, 500, minute=2, prefix="prices")
    (row,) = collect_rows(
        daily_folder_run(spark, downloads, out_dir, stock_prefix="prices")
    )
    assert row[:-1] == (".", 2, 2, 4, 2, 4, 4, SECOND) and "| 0.00 |" in row[-1]
    momentum_df = AppendTable(spark, out_dir / "folders/momentum_log").read()
    assert sorted(collect_rows(momentum_df, "turnover", "ma_3")) == [
        (100, 100),
        (500, 400),
    ]
    assert [
        file["file_name"] for file in read_latest_version(out_dir / "file_report")
    ] == [f"stocks_{FIRST:%Y%m%d}.csv"]
    assert AppendTable(spark, out_dir / "folders/outbox").read().count() == 2


def test_stream_logs_complete_files_and_ignores_partial_downloads(
    spark, tmp_path, out_dir
):
    folder = tmp_path / "drops" / "tokyo"
    write_daily_files(folder, FIRST, 100, minute=0)
    write_daily_files(folder, SECOND, 999, minute=1, ending=".csv.part")
    columns = ["folder", "trade_date", "day_turnover", "ma_3"]
    assert set(
        collect_rows(stream_landed_folders(spark, folder.parent, out_dir), *columns)
    ) == {("tokyo", FIRST, 100, 100)}
    write_daily_files(folder, FIRST, 200, minute=2)
    write_daily_files(folder, THIRD, 400, minute=3)
    actual = set(
        collect_rows(stream_landed_folders(spark, folder.parent, out_dir), *columns)
    )
    assert actual == {("tokyo", FIRST, 100, 100), ("tokyo", THIRD, 400, 300)}


def test_append_only_import_reports_changed_files(spark, tmp_path, data_dir, out_dir):
    for minute in range(2):
        drop(
            tmp_path / "csv",
            "stocks_20250106.csv",
            f"業種,売買代金\n銀行,{minute}\n",
            minute,
        )
        assert (
            import_csv(spark, str(data_dir), str(tmp_path / "csv"), out_dir).count()
            == 1 - minute
        )
        assert len(read_latest_version(out_dir / "changed_files")) == minute
