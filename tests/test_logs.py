"""Tests for loading summary files into history logs."""

from sectorflow.plans import history
from sectorflow.sources.tables import read_table
from sectorflow.vocabulary import SECTOR
from tests.builders import MINING, MONDAY, make_log_row, weekdays, write_tables
from tests.compare import read_latest_version, collect_rows


def sheet(df):
    return [
        row[1:] for row in sorted(collect_rows(df, "row_no", "source_file", "turnover"))
    ]


def test_daily_load_inserts_only_new_keys_from_latest_file(spark, data_dir):
    log = [
        make_log_row("2025-1-6", turnover="logged"),
        make_log_row("junk", turnover="unkeyed"),
    ]
    exports = [
        make_log_row(MONDAY, "older", file_name="a.csv", turnover="older file"),
        make_log_row(
            MONDAY, file_name="b.csv.bak", cap_band="小型", turnover="new band"
        ),
        make_log_row(MONDAY, "", file_name="b.csv.bak", turnover="no sector"),
        make_log_row(MONDAY, MINING, file_name="b.csv.bak", turnover="new"),
        make_log_row(MONDAY, MINING, file_name="b.csv.bak", turnover="repeat"),
    ]
    result = history.load_sector_log(
        spark, write_tables(data_dir, sector_log=log, sector_exports=exports)
    )
    assert sheet(result) == [
        ("b.csv.bak", "new"),
        ("b.csv.bak", "repeat"),
        (None, "logged"),
        (None, "unkeyed"),
    ]


def test_bulk_load_keeps_earliest_file_per_key_and_sorts_latest_first(
    spark, data_dir, out_dir
):
    exports = [
        make_log_row("2025-01-06", file_name="b.csv", turnover="too late"),
        make_log_row("2025-01-07", file_name="b.csv", turnover="second"),
        make_log_row("2025/01/06", file_name="a.csv", turnover="first"),
        make_log_row("2025/01/08", file_name="c.csv.bak", turnover="backup"),
    ]
    tables = write_tables(data_dir, momentum_exports=exports)
    for rows_added in (2, 0):
        result = history.bulk_load_momentum_log(spark, tables, out_dir)
        assert sheet(result) == [("b.csv", "second"), ("a.csv", "first")]
        report = read_latest_version(out_dir / "momentum_load_report")
        assert report == [{"book_id": 1, "rows_added": rows_added, "total_rows": 2}]


def test_incremental_loads_deduplicate_against_keys_beyond_row_limit(
    spark, data_dir, out_dir
):
    first, second, third = weekdays(3)

    def load_day(day):
        exports = [
            make_log_row(day, file_name="new.csv", turnover=f"{day.day}{suffix}")
            for suffix in "ab"
        ]
        write_tables(
            data_dir,
            sector_log=[make_log_row(first, turnover="old")],
            sector_exports=exports,
        )
        tables = (
            read_table(spark, str(data_dir), name)
            for name in ("sector_log", "sector_exports")
        )
        return [
            turnover
            for _, turnover in sheet(
                history.load_log(SECTOR, *tables, out_dir, max_rows=3)
            )
        ]

    assert load_day(second) == ["7a", "7b", "old"]
    assert load_day(third) == ["8a", "8b", "7a"]
    assert load_day(first) == ["8a", "8b", "7a"]
    assert read_latest_version(out_dir / "sector_load_report") == [
        {"book_id": 1, "rows_added": 0, "total_rows": 3}
    ]


def test_later_load_imports_new_books_and_log_rows_before_deduplicating(
    spark, data_dir, out_dir
):
    first, second = weekdays(2)
    log = [make_log_row(first, return_pct=1, line_id=-1)]
    history.load_sector_log(spark, write_tables(data_dir, sector_log=log), out_dir)
    log += [
        make_log_row(second, return_pct=2),
        make_log_row(first, book_id=2, return_pct=5),
    ]
    log += [make_log_row(second, book_id=2, return_pct=6)]
    exports = [make_log_row(second, book_id=2, return_pct=99, file_name="a.csv")]
    tables = write_tables(data_dir, sector_log=log, sector_exports=exports)
    for _ in range(2):
        result = collect_rows(
            history.load_sector_log(spark, tables, out_dir),
            "book_id",
            "row_no",
            "return_pct",
        )
        assert sorted(result) == [(1, 1, "1"), (1, 2, "2"), (2, 1, "5"), (2, 2, "6")]
    assert len(read_latest_version(out_dir / "sector_sheets")) == 3


def test_corrections_include_only_skipped_values_that_differ_from_log(spark, data_dir):
    log = [
        make_log_row(MONDAY, turnover=1),
        make_log_row("2025-1-6", turnover="1,500", advancers="-", decliners=3),
    ]
    exports = [
        make_log_row(
            MONDAY, file_name="a.csv", turnover=1500, advancers=2, decliners="junk"
        ),
        make_log_row(MONDAY, file_name="a.csv", cap_band=None, turnover=7),
        make_log_row(MONDAY, MINING, file_name="a.csv", cap_band=None, turnover=8),
        make_log_row(MONDAY, MINING, file_name="b.csv", cap_band=None, turnover=9),
        make_log_row(MONDAY, file_name="c.csv.bak", turnover=10),
    ]
    result = history.skipped_corrections(
        spark, write_tables(data_dir, sector_log=log, sector_exports=exports)
    )
    actual = sorted(
        collect_rows(result, "line_id", "column_name", "offered_value", "logged_value")
    )
    assert actual == [
        (1, "advancers", 2, None),
        (2, "turnover", 7, None),
        (4, "turnover", 9, 8),
    ]


def test_migration_keeps_first_loaded_row_and_quarantines_invalid_keys(
    spark, data_dir, out_dir
):
    sector_log = [
        make_log_row(MONDAY, advancers=9, decliners=9, return_pct=9),
        make_log_row(
            "20250106", "銀行", advancers="1,500", decliners=500, return_pct="inf"
        ),
        make_log_row("junk"),
    ]
    tables = write_tables(
        data_dir, sector_log=sector_log, momentum_log=[make_log_row(MONDAY, "")]
    )
    result = history.migrate_history_logs(spark, tables, out_dir)
    assert collect_rows(
        result, "sector_lines", "momentum_lines", "advance_ratio", "return_pct"
    ) == [(2, 0, 0.75, None)]
    quarantined = {
        (row["product"], row["reason"])
        for row in read_latest_version(out_dir / "unusable_log_lines")
    }
    assert quarantined == {("sector", "no_date"), ("momentum", "no_sector")}
