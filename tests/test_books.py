"""Tests for the book pipelines, in which each stage reads the stored output of the previous stage."""

import pyarrow.parquet as pq
import pytest

from sectorflow.operators import logs
from sectorflow.plans import digest, history, reports
from sectorflow.plans.books import catch_up_books, daily_book_run, repair_books
from sectorflow.sources.tables import read_table
from tests.builders import BANKS, OFFICIAL_SECTORS, make_log_row, weekdays, write_tables
from tests.compare import (
    assert_same_rows,
    snapshot_file_stats,
    collect_rows,
    run_named_sql,
)

FIRST, SECOND, THIRD, FOURTH = weekdays(4)
BANKS_ROW = 3 + OFFICIAL_SECTORS.index(BANKS)


def get_sheet_row(cells_df, row_no):
    cells = sorted(
        collect_rows(
            cells_df.filter(f"row_no = {row_no} AND col_no > 1"),
            "col_no",
            "cell_text",
            "cell_value",
        )
    )
    return [text or value for _, text, value in cells]


def test_loaded_file_propagates_to_refresh_grid_and_digest(spark, data_dir, out_dir):
    input_dir = write_tables(
        data_dir,
        sector_log=[make_log_row(FIRST, return_pct=1)],
        sector_exports=[make_log_row(SECOND, return_pct=2, file_name="a.csv")],
        report_cells=[make_log_row(FIRST, metric="return_pct", cell=1)],
    )
    history.load_sector_log(spark, input_dir, out_dir)
    assert collect_rows(
        reports.report_drift(spark, input_dir, out_dir), "dates_behind"
    ) == [(1,)]
    reports.refresh_sector_ranking(spark, input_dir, out_dir, dates=1)
    assert collect_rows(
        reports.report_drift(spark, input_dir, out_dir),
        "dates_behind",
        "differing_cells",
    ) == [(0, 0)]
    assert get_sheet_row(
        reports.sector_ranking_report(spark, input_dir, out_dir), BANKS_ROW
    ) == [1, 2]
    assert collect_rows(
        digest.digest_messages(spark, input_dir, out_dir), "trade_date"
    ) == [(SECOND,)]


@pytest.mark.parametrize("continue_on_error", [False, True])
def test_report_failure_is_isolated_to_its_book(spark, data_dir, continue_on_error):
    book_ids = {"sector_log": (1, 2, 2, 3, 5, 5), "momentum_log": (1, 2, 3, 3)}
    log_tables = {
        log: [
            make_log_row(FIRST, book_id=book, return_pct=1, ratio_5_20=2)
            for book in ids
        ]
        for log, ids in book_ids.items()
    }
    # Book 4 has only an invalid export, and the row limit drops book 5's duplicate row.
    exports = [
        make_log_row("junk", book_id=4, file_name="a"),
        make_log_row(SECOND, book_id=5, file_name="a"),
    ]
    input_dir = write_tables(data_dir, sector_exports=exports, **log_tables)
    result = daily_book_run(
        spark, input_dir, max_rows=2, continue_on_error=continue_on_error
    )
    downstream_date = FIRST if continue_on_error else None
    assert sorted(collect_rows(result.drop("message"))) == [
        (1, "ok", 1, 1, FIRST, 2, FIRST, 1, FIRST),
        (
            2,
            "ranking_refused",
            2,
            1,
            None,
            None,
            downstream_date,
            downstream_date and 1,
            downstream_date,
        ),
        (3, "flow_refused", 1, 2, FIRST, 2, None, None, downstream_date),
        (4, "ok", 0, 0, None, None, None, None, None),
        (5, "ok", 2, 0, SECOND, 2, None, None, SECOND),
    ]


def test_catch_up_patches_daily_reports_until_next_rebuild(spark, data_dir, out_dir):
    input_dir = write_tables(
        data_dir,
        sector_log=[make_log_row(FIRST, return_pct=1)],
        sector_exports=[
            make_log_row(THIRD, return_pct=3, file_name="a.csv"),
            make_log_row(FOURTH, return_pct=4, file_name="b.csv"),
            make_log_row(FOURTH, cap_band="小型", return_pct=6, file_name="b.csv"),
        ],
        report_cells=[make_log_row(SECOND, metric="return_pct", cell=99)],
    )
    daily_book_run(spark, input_dir, out_dir)
    snapshots = []
    for _ in range(2):
        ranking_df = catch_up_books(spark, input_dir, out_dir, dates=2).filter(
            "report = 'ranking'"
        )
        assert get_sheet_row(ranking_df, 2) == [
            f"{day:%Y/%m/%d}" for day in (FIRST, FOURTH, THIRD)
        ]
        assert (
            get_sheet_row(ranking_df, BANKS_ROW),
            get_sheet_row(ranking_df, BANKS_ROW + 38),
        ) == ([1, 5, 3], [1, 1, None])
        snapshots.append(
            [
                snapshot_file_stats(out_dir / name)
                for name in ("sector_sheets", "ranking_cells", "ranking_grids")
            ]
        )
    assert snapshots[0] == snapshots[1]
    assert get_sheet_row(
        reports.sector_ranking_report(spark, input_dir, out_dir), BANKS_ROW
    ) == [1, 3, 4]


def test_latest_file_selection_is_materialized(spark, data_dir):
    exports = [
        make_log_row(FIRST, file_name=name)
        for name in ("a.csv", "a.csv", "b.csv", None)
    ]
    latest_df = logs.select_latest_file(
        read_table(
            spark, write_tables(data_dir, sector_exports=exports), "sector_exports"
        )
    )
    assert collect_rows(latest_df, "file_name") == [("b.csv",)]
    assert sum(pq.read_metadata(path).num_rows for path in latest_df.inputFiles()) == 1


def test_repair_counts_visible_rows_with_nulls_and_duplicate_ids(
    spark, data_dir, few_rows
):
    missing_key_rows = [
        make_log_row(None),
        make_log_row(FIRST, None),
        make_log_row(FIRST, ""),
    ]
    log = [
        *(
            row | {"book_id": book}
            for book, row in enumerate(missing_key_rows, 1)
            for _ in range(2)
        ),
        *[make_log_row(FIRST, book_id=4, cap_band=None)] * 2,
        *[make_log_row(FIRST, book_id=None)] * 2,
        # Rows with the same line_id share a row number: neither supersedes the other, and the row limit drops both.
        *[
            make_log_row(SECOND, book_id=5, line_id=20),
            make_log_row(FIRST, book_id=5, line_id=21),
        ]
        * 2,
    ]
    result = repair_books(spark, write_tables(data_dir, sector_log=log), max_rows=3)
    expected = [
        *((book, 0, 2, None) for book in (1, 2, 3)),
        (4, 1, 1, None),
        (0, 0, 0, None),
        (5, 0, 2, SECOND),
    ]
    assert_same_rows(
        collect_rows(
            result, "book_id", "sector_removed", "sector_lines", "digest_date"
        ),
        expected,
    )


def write_loaded_tables(folder, tables, job_prefix):
    """Write the tables before and after applying the load jobs' SQL to the logs, and return both directories."""
    before_dir = write_tables(folder / "before", **tables)
    loaded_logs = {}
    for name in ("sector_log", "momentum_log"):
        columns, rows = run_named_sql(before_dir, f"{job_prefix}_{name}")
        loaded_logs[name] = [dict(zip(columns, row), line_id=row[1]) for row in rows]
    return before_dir, write_tables(folder / "after", **tables | loaded_logs)
