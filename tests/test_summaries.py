"""Tests for the sector and momentum summaries, using hand-calculated values, and for their file export jobs."""

import pytest

from sectorflow.operators.sector_summary import summarize_bands
from sectorflow.plans import summaries
from sectorflow.plans.feeds import Feeds
from sectorflow.vocabulary import MOMENTUM
from tests.builders import (
    BANKS,
    BUILDERS,
    MINING,
    MONDAY,
    evening_timestamp,
    index,
    make_stock_quote,
    weekdays,
    write_tables,
)
from tests.compare import (
    assert_same_rows,
    snapshot_file_stats,
    get_executed_plan,
    collect_rows,
)

ONE_SESSION = {
    "stock_quotes": [
        make_stock_quote(
            MONDAY,
            1,
            sector,
            price_change=change,
            change_pct=percent,
            turnover=turnover,
            market_cap=cap,
        )
        for sector, change, percent, turnover, cap in [
            ("株価指数", 100, 1.0, "-", "-"),
            ("銀行", 10, 2.0, 100, "9,999"),
            ("銀行業", 0, 0.0, 50, "-"),
            ("銀行", -5, -1.0, 200, 10000),
            ("銀行", 6, 3.0, 300, 30000),
            ("銀行", "-", "", "-", 40000),
            ("建設", 4, 0.5, 1000, 100000),
            ("建設", -8, -0.25, "1,500", 1000000),
            ("鉱業", 1, 4.0, 70, "-"),
            ("新業種", -1, -2.0, 30, 500),
        ]
    ],
    "index_quotes": [
        index(MONDAY, name, percent)
        for name, percent in [
            (BANKS, 1.25),
            (BANKS, 9.9),
            (BUILDERS, 1.25),
            (MINING, -0.5),
            ("市場全体", 0.3),
        ]
    ],
}


def list_summary_files(out_dir):
    return sorted(
        path.name
        for path in (out_dir / "summaries").iterdir()
        if not path.name.endswith(".crc")
    )


def test_sector_summary_for_single_session(spark, data_dir):
    result = summaries.sector_summary(spark, write_tables(data_dir, **ONE_SESSION))
    assert_same_rows(
        result.drop("trade_date"),
        [
            (BANKS, "small", 1, 1, 2.0, 150, 1),
            (BANKS, "mid", 1, 2, 1.0, 500, 1),
            (BANKS, "all", 2, 3, 1.25, 650, 1),
            (BUILDERS, "large", 1, 0, 0.5, 1000, 1),
            (BUILDERS, "mega", 0, 1, -0.25, 0, 1),
            (BUILDERS, "all", 1, 1, 1.25, 1000, 1),
            ("新業種", "small", 0, 1, -2.0, 30, 3),
            ("新業種", "all", 0, 1, 0.0, 30, 3),
            (MINING, "small", 1, 0, 0.0, 70, 4),
            (MINING, "all", 1, 0, -0.5, 70, 4),
        ],
    )


def test_turnover_with_commas_is_included_in_momentum_and_optionally_in_bands(
    spark, data_dir
):
    feeds = Feeds.read(spark, write_tables(data_dir, **ONE_SESSION))
    assert (BUILDERS, 2500.0) in collect_rows(
        feeds.momentum_summary(), "sector", "turnover"
    )
    bands_df = summarize_bands(feeds.subtotals("cap_band"), turnover="turnover")
    assert ("mega", 1500) in collect_rows(bands_df, "cap_band", "turnover")


def test_moving_averages_use_row_windows_limited_to_twenty_sessions(spark, data_dir):
    days = weekdays(22)
    quotes = [
        make_stock_quote(day, 1, "X", turnover=100 * i) for i, day in enumerate(days, 1)
    ]
    quotes += [
        make_stock_quote(days[i], 2, "Y", turnover=turnover)
        for i, turnover in [(0, 1000), (1, 500), (21, 100)]
    ]
    quotes += [make_stock_quote(day, 3, "Z", turnover=0) for day in days]
    quotes += [make_stock_quote(days[3], 2, "Y", row_date=f"{days[1]:%Y%m%d}")]
    result = summaries.momentum_summary(
        spark, write_tables(data_dir, stock_quotes=quotes)
    )
    actual = {
        (days.index(day) + 1, sector): values
        for day, sector, _, *values in collect_rows(result)
    }
    assert actual[1, "X"] == [100, 100, 100, 100, 1.0, 1.0]
    assert actual[4, "X"] == [300, 250, 250, 250, 1.0, 1.2]
    assert actual[22, "X"] == [2100, 2000, 1750, 1250, 1.6, 1.2]
    assert actual[2, "Y"] == [750, 750, 750, 750, 1.0, 1.0]
    assert actual[22, "Y"] == [100, 100, 100, 100, 1.0, 1.0]
    assert actual[22, "Z"] == [0, 0, 0, 0, None, None]
    assert (4, "Y") not in actual


def test_single_session_momentum_scans_only_twenty_lookback_files(spark, sample_dir):
    feeds = Feeds.read(spark, sample_dir)
    plan = get_executed_plan(feeds.summary_of(MOMENTUM, feeds.session_list[-1:]))
    assert "In(file_name" in plan
    assert (
        f"{feeds.session_list[-20]:%Y%m%d}" in plan
        and f"{feeds.session_list[-21]:%Y%m%d}" not in plan
    )


def test_summaries_are_exported_as_spreadsheet_compatible_csv(spark, data_dir, out_dir):
    quotes = [
        make_stock_quote(MONDAY, 1, ' "a", b'),
        make_stock_quote(MONDAY, 2, ' "a", b', market_cap=20000, turnover=-100),
    ]
    summaries.export_summary_files(
        spark, write_tables(data_dir, stock_quotes=quotes), out_dir
    )
    momentum_csv, sector_csv = (
        (out_dir / "summaries" / name).read_text("utf-8")
        for name in list_summary_files(out_dir)
    )
    assert sector_csv.splitlines() == [
        "\ufeff日付,業種,時価総額帯,上昇銘柄数,下落銘柄数,時価総額加重平均騰落率,売買代金合計,平均騰落率順位",
        '2025/01/06," ""a"", b",中型,1,0,1.0,-100,1',
        '2025/01/06," ""a"", b",小型,1,0,1.0,100,1',
        '2025/01/06," ""a"", b",全体,2,0,0.0,0,1',
    ]
    assert momentum_csv.splitlines()[1:] == [
        '2025/01/06," ""a"", b",0.0,0.0,0.0,0.0,0.0,,'
    ]


@pytest.mark.parametrize(
    "job", [summaries.process_latest_session, summaries.export_summary_files]
)
def test_rerun_overwrites_only_files_for_same_session(spark, data_dir, out_dir, job):
    day1, day2 = weekdays(2)
    job(spark, write_tables(data_dir, stock_quotes=[make_stock_quote(day1)]), out_dir)
    stats_before = snapshot_file_stats(out_dir)
    job(
        spark,
        write_tables(data_dir, stock_quotes=[make_stock_quote(day2, turnover=111)]),
        out_dir,
    )
    job(
        spark,
        write_tables(
            data_dir,
            stock_quotes=[make_stock_quote(day2, turnover=222, row_date="stale")],
        ),
        out_dir,
    )
    assert (
        stats_before.items() <= snapshot_file_stats(out_dir).items()
        and len(list_summary_files(out_dir)) == 4
    )
    assert "222" in (out_dir / "summaries/20250107_sector_summary.csv").read_text(
        "utf-8"
    )
    assert (
        len(
            (out_dir / "summaries/20250107_momentum_summary.csv")
            .read_text("utf-8")
            .splitlines()
        )
        == 1
    )


def test_backfill_processes_only_pending_sessions(spark, data_dir, out_dir):
    completed_day, partial_day, missing_index_day, new_day = days = weekdays(4)
    existing_files = [
        "20250106_sector_summary.csv",
        "20250106_momentum_summary.csv",
        "20250107_sector_summary.csv",
    ]
    tables = {
        "stock_quotes": [make_stock_quote(day, turnover=10 * day.day) for day in days],
        "index_quotes": [index(day) for day in (completed_day, partial_day, new_day)],
        "output_listing": [
            {"file_name": name, "written_at": evening_timestamp(new_day)}
            for name in existing_files * 2
        ],
    }

    def backfill():
        result = summaries.backfill_summaries(
            spark, write_tables(data_dir, **tables), out_dir
        )
        return set(collect_rows(result, "trade_date", "ma_20"))

    assert backfill() == {(partial_day, 65.0), (new_day, 75.0)}
    stats_before = snapshot_file_stats(out_dir)
    assert backfill() == set()
    tables["index_quotes"].append(index(missing_index_day))
    assert backfill() == {(missing_index_day, 70.0)}
    assert (
        stats_before.items() <= snapshot_file_stats(out_dir).items()
        and len(list_summary_files(out_dir)) == 6
    )
