"""Tests that a stored log stays in sync with its worksheet across runs, using incremental reads and writes."""

from datetime import date
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from sectorflow.operators import groups, logs
from sectorflow.plans import book_log, digest, history, reports
from sectorflow.plans.book_log import BookLog
from sectorflow.sources.store import KeyedTable, MonthlyTable
from sectorflow.vocabulary import MOMENTUM, SECTOR
from tests.builders import BANKS, MINING, make_log_row, weekdays, write_tables
from tests.compare import (
    assert_same_rows,
    read_latest_version,
    get_executed_plan,
    collect_rows,
    settings,
)

pytestmark = pytest.mark.usefixtures("few_rows")

JANUARY, FEBRUARY, MARCH, APRIL = (date(2025, month, 6) for month in range(1, 5))


@pytest.fixture
def opened(monkeypatch):
    """Track the stored log partitions that are read, as ``(stored_in, month)`` pairs."""
    partitions_read = set()
    original_read = MonthlyTable.read

    def read_spy(table, partitions_df):
        partitions_read.update(collect_rows(partitions_df, "stored_in", "month"))
        return original_read(table, partitions_df)

    monkeypatch.setattr(MonthlyTable, "read", read_spy)
    return partitions_read


def values(sheet_df):
    return [value for _, value in sorted(collect_rows(sheet_df, "row_no", "turnover"))]


def test_loaded_rows_persist_and_are_hidden_only_while_worksheet_has_same_key(
    spark, data_dir, out_dir
):
    exports = [
        make_log_row(MARCH, sector, file_name="a.csv", turnover=sector)
        for sector in (BANKS, MINING)
    ]
    history.load_sector_log(
        spark, write_tables(data_dir, sector_exports=exports), out_dir
    )
    input_dir = write_tables(
        data_dir, sector_log=[make_log_row(MARCH, turnover="typed in")]
    )
    synced_df = history.read_current_log(spark, input_dir, out_dir, SECTOR)
    assert values(synced_df.withColumnRenamed("line_id", "row_no")) == [
        MINING,
        "typed in",
    ]
    assert values(history.load_sector_log(spark, write_tables(data_dir), out_dir)) == [
        BANKS,
        MINING,
    ]
    assert read_latest_version(out_dir / "sector_load_report") == [
        {"book_id": 1, "rows_added": 0, "total_rows": 2}
    ]


def test_daily_load_reads_only_incoming_and_visible_partitions(
    spark, data_dir, out_dir, monkeypatch, opened
):
    log = [make_log_row(day, turnover=day.month) for day in (MARCH, FEBRUARY, JANUARY)]
    input_dir = write_tables(data_dir, sector_log=log)
    history.load_sector_log(spark, input_dir, out_dir)
    exports = [
        make_log_row(day, file_name="a.csv", turnover="new")
        for day in (APRIL, APRIL, FEBRUARY)
    ]
    staging_dir = write_tables(data_dir / "other", sector_exports=exports)
    pq.write_table(
        pq.read_table(f"{staging_dir}/sector_exports.parquet"),
        data_dir / "sector_exports.parquet",
    )
    monkeypatch.setattr(
        BookLog, "_edits", lambda *_: pytest.fail("an unchanged worksheet was compared")
    )
    opened.clear()
    assert values(history.load_sector_log(spark, input_dir, out_dir, max_rows=2)) == [
        "new",
        "new",
    ]
    assert opened == {(1, 202502), (2, 202504)}
    assert read_latest_version(out_dir / "sector_load_report") == [
        {"book_id": 1, "rows_added": 2, "total_rows": 2}
    ]


def test_refresh_reads_only_partitions_with_latest_dates_per_book(
    spark, data_dir, out_dir, opened
):
    def make_row(day, ratio, sector=BANKS, **cells):
        return make_log_row(day, sector, ratio_5_20=ratio, ratio_3_10=ratio, **cells)

    # The load treats the alias as a distinct key; the report maps it to the same sector and keeps the last row.
    log = [
        make_row(APRIL, 1, "銀行"),
        make_row(MARCH, 2),
        make_row(FEBRUARY, 3),
        make_row("junk", 4),
        make_row(JANUARY, 5, book_id=2),
    ]
    exports = [
        make_row(APRIL, 6, file_name="a.csv"),
        make_row(FEBRUARY, 7, MINING, file_name="a.csv"),
    ]
    input_dir = write_tables(data_dir, momentum_log=log, momentum_exports=exports)
    history.bulk_load_momentum_log(spark, input_dir, out_dir)
    opened.clear()
    cells_df = reports.refresh_momentum_flow(spark, input_dir, out_dir, dates=2).filter(
        "metric = 'ratio_5_20'"
    )
    non_null_df = cells_df.filter("cell_value IS NOT NULL").select(
        "book_id", "trade_date", "cell_value"
    )
    assert_same_rows(non_null_df, [(1, APRIL, 1.0), (1, MARCH, 2.0), (2, JANUARY, 5.0)])
    assert opened == {(1, 202504), (1, 202503), (1, 202501)}


def test_latest_rows_match_sheet_after_edit_and_repair(spark, data_dir, out_dir):
    log = [
        make_log_row(day, turnover=i)
        for i, day in enumerate(["2099/1/1", MARCH, MARCH, FEBRUARY, JANUARY])
    ]
    exports = [
        make_log_row(APRIL, sector, file_name="a.csv", turnover=sector)
        for sector in (BANKS, MINING)
    ]
    history.bulk_load_momentum_log(
        spark,
        write_tables(data_dir, momentum_log=log, momentum_exports=exports),
        out_dir,
    )
    log[0] = make_log_row(APRIL, turnover="corrected")
    stored_log = history.sync_stored_log(
        spark, write_tables(data_dir, momentum_log=log), out_dir, MOMENTUM
    )
    stored_log.repair()
    assert (
        values(stored_log.latest(3))
        == values(stored_log.sheet())[:-1]
        == [MINING, "corrected", "2", "3"]
    )


def test_repair_does_not_shuffle_or_copy_unique_rows(spark, data_dir, out_dir):
    log = [
        make_log_row(day, turnover=i) for i, day in enumerate([JANUARY, *weekdays(40)])
    ]
    history.load_sector_log(spark, write_tables(data_dir, sector_log=log), out_dir)
    stored_log = BookLog(spark, out_dir, SECTOR)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        duplicates_df = logs.repeated_lines(
            stored_log.sheet().withColumnRenamed("row_no", "line_id")
        )
        assert (
            sum(pq.read_metadata(path).num_rows for path in duplicates_df.inputFiles())
            == 2
        )
        assert values(stored_log.repair()) == ["0"]
        sheet_df = stored_log.sheet()
        assert "Exchange hashpartitioning" not in get_executed_plan(sheet_df)
        assert any("sector_sheets" in path for path in sheet_df.inputFiles())
        assert sorted(collect_rows(sheet_df, "row_no", "turnover")) == [
            (i, str(i)) for i in range(1, 41)
        ]


@pytest.mark.parametrize(
    ("broadcast_bytes", "max_rows"), [(groups.BROADCAST_BYTES, 70), (0, None)]
)
def test_repair_renumbers_rows_across_partitions_despite_fingerprint_collisions(
    spark, data_dir, out_dir, monkeypatch, broadcast_bytes, max_rows
):
    random = Random(4)
    add_fingerprint = logs._fingerprinted
    monkeypatch.setattr(book_log, "PART_BITS", 3)
    monkeypatch.setattr(groups, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(
        logs,
        "_fingerprinted",
        lambda df: add_fingerprint(df).withColumn("fingerprint", lit(0)),
    )

    def make_rows(count, days, **cells):
        keys = (
            map(random.choice, (days, [BANKS, MINING, ""], [1, 2]))
            for _ in range(count)
        )
        bands = random.choices(["全体", "小型", None], k=count)
        return [
            make_log_row(*key, cap_band=bands[i], turnover=i, **cells)
            for i, key in enumerate(keys)
        ]

    log = make_rows(160, [JANUARY, FEBRUARY, MARCH, "junk"])
    exports = make_rows(30, [APRIL], file_name="a.csv")
    input_dir = write_tables(data_dir, sector_log=log, sector_exports=exports)
    columns = ["book_id", "row_no", "trade_date", "sector", "cap_band", "turnover"]
    loaded = sorted(
        collect_rows(
            history.load_sector_log(spark, input_dir, out_dir, max_rows), *columns
        )
    )
    last_by_key = {
        (row[0], *row[2:5]) if row[2] and row[3] else row: row for row in loaded
    }
    sheets = {
        book: [row[2:] for row in sorted(last_by_key.values()) if row[0] == book]
        for book in (1, 2)
    }
    stored_log = BookLog(spark, out_dir, SECTOR)
    assert_same_rows(
        collect_rows(stored_log.repair(max_rows), *columns),
        set(loaded) - set(last_by_key.values()),
    )
    expected = [
        (book, row_no, *cells)
        for book, sheet in sheets.items()
        for row_no, cells in enumerate(sheet, 1)
    ]
    assert_same_rows(collect_rows(stored_log.sheet(max_rows), *columns), expected)


def test_load_failing_before_catalog_upsert_is_not_committed(
    spark, data_dir, out_dir, monkeypatch
):
    for count, day in enumerate((MARCH, APRIL), 1):
        input_dir = write_tables(
            data_dir,
            sector_exports=[make_log_row(day, file_name="a.csv", turnover=day.month)],
        )
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(KeyedTable, "upsert", lambda *_: 1 / 0)
            history.load_sector_log(spark, input_dir, out_dir)
        assert (
            values(history.load_sector_log(spark, input_dir, out_dir))
            == ["4", "3"][-count:]
        )
