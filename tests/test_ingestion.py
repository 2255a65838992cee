"""Tests for typed quote ingestion, retention and CSV import."""

from datetime import timedelta

from sectorflow.plans.csv_import import import_csv, import_summaries
from sectorflow.plans.daily import daily_run, open_market_log
from sectorflow.plans.ingestion import ingest_stock_quotes, retention_cleanup
from sectorflow.plans.stocks import stock_momentum
from sectorflow.plans.summaries import expire_and_summarise, sector_summary
from sectorflow.sources.store import KeyedTable
from sectorflow.vocabulary import SECTOR
from tests.builders import (
    BANKS,
    MONDAY,
    evening_timestamp,
    index,
    make_stock_quote,
    weekdays,
    write_tables,
)
from tests.compare import snapshot_file_stats, read_latest_version, collect_rows


def test_invalid_rows_are_quarantined_and_reload_overwrites_only_its_session(
    spark, data_dir, out_dir
):
    first, second = weekdays(2)
    quotes = [
        make_stock_quote(first, 1),
        make_stock_quote(first, 2, "株価指数"),
        make_stock_quote(first, 3, ""),
        make_stock_quote(first, 4, file_name="stocks_latest.csv"),
        make_stock_quote(second, 5),
        make_stock_quote(second, 6, None),
    ]
    ingest_stock_quotes(spark, write_tables(data_dir, stock_quotes=quotes), out_dir)
    reasons = {
        row["stock_id"]: row["reason"]
        for row in read_latest_version(out_dir / "unusable_quotes")
    }
    assert reasons == {
        2: "pseudo_stock",
        3: "no_sector",
        4: "no_file_date",
        6: "no_sector",
    }
    result = ingest_stock_quotes(
        spark,
        write_tables(data_dir, stock_quotes=[make_stock_quote(second, 7)]),
        out_dir,
    )
    assert sorted(collect_rows(result, "trade_date", "stock_id")) == [
        (first, 1),
        (second, 7),
    ]
    quarantine = KeyedTable(spark, out_dir / "unusable_quotes", ["file_name"])
    assert sorted(collect_rows(quarantine.read(), "stock_id")) == [(2,), (3,), (4,)]
    reloaded_df = ingest_stock_quotes(
        spark,
        write_tables(data_dir, stock_quotes=[make_stock_quote(first, 8, "")]),
        out_dir,
    )
    assert collect_rows(reloaded_df, "trade_date", "stock_id") == [(second, 7)]
    assert sorted(collect_rows(quarantine.read(), "stock_id")) == [(4,), (8,)]


def test_retention_keeps_day_30_and_does_not_modify_source(
    spark, tmp_path, data_dir, out_dir
):
    def days_ago(days):
        return MONDAY - timedelta(days)

    quotes = [make_stock_quote(days_ago(days)) for days in (0, 30, 31)] + [
        make_stock_quote(
            MONDAY, file_name="x", landed_at=evening_timestamp(days_ago(31))
        )
    ]
    write_tables(
        data_dir,
        stock_quotes=quotes,
        index_quotes=[index(days_ago(-5)), index(days_ago(40))],
    )
    source_stats = snapshot_file_stats(data_dir)
    result = retention_cleanup(spark, str(data_dir), out_dir)
    assert collect_rows(result, "sum(kept_lines)", "sum(expired_lines)") == [(3, 3)]
    assert snapshot_file_stats(data_dir) == source_stats
    retained = {
        name: read_latest_version(out_dir / "retained" / name)
        for name in ("stock_quotes", "index_quotes")
    }
    assert sorted(row["line_id"] for row in retained["stock_quotes"]) == [1, 2]
    rerun_df = retention_cleanup(spark, write_tables(tmp_path / "kept", **retained))
    assert collect_rows(rerun_df, "sum(kept_lines)", "sum(expired_lines)") == [(3, 0)]
    assert set(
        collect_rows(sector_summary(spark, f"{out_dir}/retained"), "trade_date")
    ) == {(MONDAY,), (days_ago(30),)}


def test_moving_averages_exclude_expired_sessions(spark, data_dir, out_dir):
    days = weekdays(24)
    tables = write_tables(
        data_dir,
        stock_quotes=[
            make_stock_quote(day, turnover=10 * i) for i, day in enumerate(days)
        ],
    )
    result = expire_and_summarise(spark, tables, out_dir, days=29).filter(
        "cap_band = 'all'"
    )
    actual = sorted(collect_rows(result, "trade_date", "ma_20", "lost_sessions"))
    assert actual[:2] == [(days[2], 20, 2), (days[3], 25, 2)]
    assert actual[-5:-1] == [
        (days[19], 105, 2),
        (days[20], 110, 1),
        (days[21], 115, 0),
        (days[22], 125, 0),
    ]
    assert len(list((out_dir / "retained/summaries").glob("*.csv"))) == 2 * 22


def test_downloaded_files_are_imported_once_and_can_be_summarised(
    spark, tmp_path, data_dir
):
    downloads = tmp_path / "downloads"
    (downloads / "index").mkdir(parents=True)

    def write_download(name, text):
        (downloads / name).write_bytes(text.encode("cp932"))

    def run_import():
        return sorted(
            collect_rows(
                import_csv(
                    spark,
                    str(data_dir),
                    str(downloads),
                    None,
                    "all-prices",
                    "index.data",
                )
            )
        )

    write_download(
        "all-prices_20250106.csv",
        "コード,業種,日付,売買代金\n1301,銀行,20250106,5\n130A,銀行,20250106,7\n",
    )
    write_download("all-prices_20250107.csv", "<html>made-up error page</html>")
    write_download("all-prices_20250108.csv.part", "コード,業種")
    write_download(
        "index/index.data_20250106.csv", "指数名,前日比（％）\n銀行業,1.5\n銀行業,9\n"
    )
    assert run_import() == [
        ("indices_20250106.csv", 2, None),
        ("stocks_20250106.csv", 2, None),
        ("stocks_20250107.csv", 0, "no header 業種, 売買代金"),
    ]
    write_download(
        "all-prices_20250107.csv", "売買代金,日付,業種,コード\n9,20250107,銀行,130A\n"
    )
    assert run_import() == [("stocks_20250107.csv", 1, None)]
    totals_df = sector_summary(spark, str(data_dir)).filter("cap_band = 'all'")
    assert sorted(collect_rows(totals_df, "turnover", "sector", "return_pct")) == [
        (9, BANKS, 0.0),
        (12, BANKS, 1.5),
    ]
    assert sorted(collect_rows(stock_momentum(spark, str(data_dir)), "ma_3")) == [
        (5.0,),
        (7.0,),
        (8.0,),
    ]


def test_legacy_summary_files_backfill_daily_run_history(
    spark, tmp_path, data_dir, out_dir
):
    legacy_dir = tmp_path / "old"
    legacy_dir.mkdir()
    header = "日付,業種,時価総額帯,時価総額加重平均騰落率\n"
    first_body = (
        "2024/12/30,銀行業,全体,1\n2024/12/30,銀行業,全体,2\njunk,銀行業,全体,3\n"
    )
    second_body = "2024-12-30,銀行業,小型,4\n2024-12-27,銀行業,全体,5\n"
    (legacy_dir / "a_sector_summary.csv").write_text(header + first_body, "cp932")
    (legacy_dir / "b_sector_summary.csv").write_text(header + second_body, "utf-8-sig")
    for rows_added in (2, 0):
        assert dict(
            collect_rows(import_summaries(spark, str(legacy_dir), str(out_dir)))
        ) == {"sector": rows_added, "momentum": 0}
    assert sorted(
        collect_rows(open_market_log(spark, out_dir, SECTOR).read(), "return_pct")
    ) == [(1,), (5,)]
    tables = write_tables(
        data_dir, stock_quotes=[make_stock_quote(MONDAY)], index_quotes=[index(MONDAY)]
    )
    assert set(collect_rows(daily_run(spark, tables, out_dir), "metric", "streak")) == {
        ("return_pct", 3),
        ("ratio_5_20", 1),
    }
