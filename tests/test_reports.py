"""Tests for the sector-by-date reports."""

import pytest
from pyspark.errors import PySparkException

from sectorflow.operators.matrices import pivot_dates
from sectorflow.plans import dashboards, reports
from sectorflow.sources.store import KeyedTable
from tests.builders import (
    BANKS,
    BUILDERS,
    MINING,
    MONDAY,
    OFFICIAL_SECTORS,
    make_log_row,
    weekdays,
    write_tables,
)
from tests.compare import (
    assert_same_rows,
    read_latest_version,
    collect_rows,
    fetch_sql_rows,
)
from tests.messy import MessyMarket


def test_ranking_grid_has_return_and_rank_blocks_for_last_120_dates(spark, data_dir):
    days = weekdays(121)
    returns = {BANKS: 1.25, BUILDERS: 1.25, "新業種": 0, MINING: -0.5}
    log_rows = [
        make_log_row(day, sector, return_pct=value)
        for day in days
        for sector, value in returns.items()
    ]
    cells = collect_rows(
        reports.sector_ranking_report(
            spark, write_tables(data_dir, sector_log=log_rows)
        )
    )
    grid = {
        (row, column): value if text is None else text
        for _, row, column, text, value in cells
    }
    assert len(cells) == len(grid) == 73 * 121
    titles = ["業種別 時価総額加重平均騰落率", "業種別 騰落率ランキング"]
    labels = [
        titles[0],
        "業種",
        *OFFICIAL_SECTORS,
        None,
        None,
        None,
        titles[1],
        "業種",
        *OFFICIAL_SECTORS,
    ]
    assert [grid[row, 1] for row in range(1, 74)] == labels
    for header_row in (2, 40):
        assert [grid[header_row, column] for column in range(2, 122)] == [
            f"{day:%Y/%m/%d}" for day in days[1:]
        ]
    values = [
        (grid[row, 1], grid[row, 121])
        for row in range(1, 74)
        if isinstance(grid[row, 121], float)
    ]
    assert values == [
        (MINING, -0.5),
        (BUILDERS, 1.25),
        (BANKS, 1.25),
        (MINING, 3),
        (BUILDERS, 1),
        (BANKS, 1),
    ]


def test_rejected_and_empty_workbooks_keep_previous_grid(spark, data_dir, out_dir):
    def publish(log_rows):
        result = reports.momentum_flow_report(
            spark, write_tables(data_dir, momentum_log=log_rows), out_dir
        )
        return {book_id for (book_id,) in collect_rows(result, "book_id")}

    assert publish(
        [make_log_row(MONDAY, book_id=book_id, ratio_5_20=1) for book_id in (1, 2, 3)]
    ) == {1, 2, 3}
    assert publish(
        [
            make_log_row("2025/1/7", book_id=book_id, ratio_5_20=2)
            for book_id in (1, 2, 2)
        ]
    ) == {1}
    assert read_latest_version(out_dir / "flow_grids_refusals") == [
        {"book_id": 2, "repeated_keys": 1}
    ]
    assert {row["book_id"] for row in read_latest_version(out_dir / "flow_grids")} == {
        1
    }
    stored_rows = (
        KeyedTable(spark, out_dir / "flow_grids", ["book_id"])
        .read()
        .toArrow()
        .to_pylist()
    )
    values = [
        (row["book_id"], cell["value"])
        for row in stored_rows
        for cell in row["cells"]
        if cell["value"]
    ]
    assert len(stored_rows) == 3 * 73 and sorted(values) == [
        (1, 2.0),
        (2, 1.0),
        (3, 1.0),
    ]


def test_refresh_upserts_logged_dates_into_stored_report(spark, data_dir, out_dir):
    day1, day2, day3 = weekdays(3)
    published_cells = [
        make_log_row("2025-1-6", metric="return_pct", cell=7),
        make_log_row("2025-1-7", metric="return_pct", cell=8),
        make_log_row("2025-1-7", metric="return_rank", cell=9),
    ]

    def refresh(log_rows):
        input_dir = write_tables(
            data_dir, sector_log=log_rows, report_cells=published_cells
        )
        result = reports.refresh_sector_ranking(spark, input_dir, out_dir).filter(
            "cell_value IS NOT NULL"
        )
        return sorted(collect_rows(result, "trade_date", "metric", "cell_value"))

    log_rows = [
        make_log_row(day2, return_pct="1.5%"),
        make_log_row(day2, "銀行", cap_band="小型", return_pct=2.5),
    ]
    expected = [
        (day1, "return_pct", 7),
        (day2, "mean_band_return", 2),
        (day2, "return_rank", 9),
    ]
    assert refresh(log_rows) == expected
    assert {
        row["trade_date"] for row in read_latest_version(out_dir / "ranking_cells")
    } == {day2}
    assert refresh(log_rows) == expected
    assert refresh([make_log_row(day3, return_pct=4)]) == [
        *expected,
        (day3, "mean_band_return", 4),
    ]
    assert {
        row["trade_date"] for row in read_latest_version(out_dir / "ranking_cells")
    } == {day3}
    published_cells.append(make_log_row(day1, book_id=2, metric="return_pct", cell=1))
    assert refresh([]) == [
        (day1, "return_pct", 1),
        *expected,
        (day3, "mean_band_return", 4),
    ]


def test_refresh_skips_rows_missing_either_ratio(spark, data_dir):
    log_rows = [
        make_log_row(MONDAY, ratio_5_20=1, ratio_3_10="2x"),
        make_log_row(MONDAY, ratio_5_20=3, ratio_3_10="-"),
    ]
    result = reports.refresh_momentum_flow(
        spark, write_tables(data_dir, momentum_log=log_rows)
    )
    non_null_cells = sorted(
        collect_rows(result.filter("cell_value IS NOT NULL"), "metric", "cell_value")
    )
    assert result.count() == 2 * 33 and non_null_cells == [
        ("ratio_3_10", 2),
        ("ratio_5_20", 1),
    ]


def test_wide_matrices_match_long_format_table(spark, data_dir):
    input_dir = write_tables(data_dir, **MessyMarket(seed=6).tables())
    wide_df = dashboards.pivot_returns(spark, input_dir).union(
        dashboards.pivot_ratios(spark, input_dir)
    )
    dates = wide_df.columns[3:]
    cells = [
        (metric, sector, *cell)
        for metric, _, sector, *values in collect_rows(wide_df)
        for cell in zip(dates, values)
    ]
    long_rows = fetch_sql_rows(input_dir, "sector_matrices")
    assert dates == sorted(dates)
    assert_same_rows(
        cells,
        [
            (metric, sector, f"{day:%Y/%m/%d}", value)
            for metric, sector, _, day, value in long_rows
        ],
    )


def test_pivot_rejects_duplicate_keys(spark):
    cells_df = spark.range(2).selectExpr(
        "'x' AS sector", f"DATE '{MONDAY}' AS trade_date", "1D AS cell_value"
    )
    with pytest.raises(PySparkException, match="two cells"):
        pivot_dates(cells_df, ["sector"], [MONDAY]).collect()
