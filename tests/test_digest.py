"""Tests for leaderboards, streaks and the digest chat message."""

import json
import re
from random import Random

import pyarrow as pa
import pytest

from sectorflow.operators import groups, leaderboards
from sectorflow.plans import digest
from sectorflow.sources.scratch import materialize
from tests.builders import BANKS, MINING, MONDAY, make_log_row, weekdays, write_tables
from tests.compare import assert_same_rows, get_executed_plan, collect_rows, settings


def test_streak_is_computed_from_sector_history(spark, data_dir):
    cases = {
        "stops at five": ([1, 2, 3, 4, 5, 6, 7], 5, 0),
        "tie in fifth place": ([9, 1, 8, 7, 6, 0, 5, 5], 2, 4),
        "ties exceed five": ([2] * 7, 7, 7),
        "missing value": ([1, 2, None], 0, 0),
        "short history": ([3, 1, 2], 3, 3),
    }
    log = [
        make_log_row(day, sector, return_pct=value)
        for sector, (values, _, _) in cases.items()
        for day, value in zip(weekdays(8)[-len(values) :], values)
    ]
    result = digest.digest_leaderboards(spark, write_tables(data_dir, sector_log=log))
    expected = [
        (sector, *pair)
        for sector, (_, *streaks) in cases.items()
        for pair in zip(("top", "bottom"), streaks)
    ]
    assert_same_rows(collect_rows(result, "sector", "side", "streak"), expected)


def test_message_has_four_sections_including_empty_ones(spark, data_dir):
    log = [
        make_log_row(MONDAY, BANKS, advancers=1, decliners=7.9, return_pct=2.675),
        make_log_row(MONDAY, MINING, advancers=3, decliners="-", return_pct=-0.001),
    ]
    ((_, day, message, payload),) = collect_rows(
        digest.digest_messages(spark, write_tables(data_dir, sector_log=log))
    )
    banks = "銀行業 | 1/8 (0.12) | 2.67 | 1"
    mining = "鉱業 | 3/nan (nan) | -0.00 | 1"
    returns = ["```順位 | 業種 | 上昇率 | 平均騰落率 | 連続日数", "-" * 46]
    ratios = ["```順位 | 業種 | 比率 | 連続日数", "-" * 29, "```"]
    assert message.split("\n") == [
        *("📊 2025/01/06 モメンタムショートサマリー", ""),
        *("```業種別 騰落率トップ5", *returns, f"1 | {banks}", f"2 | {mining}", "```"),
        *("```業種別 騰落率ボトム5", *returns, f"1 | {mining}", f"2 | {banks}", "```"),
        *("```業種別 売買代金5日平均/20日平均 比率トップ5", *ratios),
        *("```業種別 売買代金5日平均/20日平均 比率ボトム5", *ratios, ""),
    ]
    assert day == MONDAY and json.loads(payload) == {"content": message}


def test_outbox_has_one_payload_per_book_and_date(spark, data_dir, out_dir):
    first, second = weekdays(2)
    for days in ([first], [first], [first, second]):
        tables = write_tables(
            data_dir, sector_log=[make_log_row(day, return_pct=1) for day in days]
        )
        assert collect_rows(
            digest.digest_messages(spark, tables, out_dir), "trade_date"
        ) == [(days[-1],)]
    assert sorted(
        collect_rows(spark.read.parquet(f"{out_dir}/digest_outbox"), "trade_date")
    ) == [(first,), (second,)]


def test_messages_reflect_corrected_logs(spark, data_dir, out_dir):
    mistyped = [
        make_log_row("2099/01/06", return_pct=1),
        make_log_row(MONDAY, book_id=2, return_pct=1),
    ]
    digest.digest_messages(spark, write_tables(data_dir, sector_log=mistyped), out_dir)
    corrected_df = digest.digest_messages(
        spark, write_tables(data_dir, sector_log=[make_log_row(MONDAY)]), out_dir
    )
    assert collect_rows(corrected_df, "book_id", "trade_date") == [(1, MONDAY)]


def test_compacting_hot_keys_preserves_leaderboards(spark):
    rng = Random(3)
    # Each sector deviates from a baseline value at its own rate, so that streaks of ties span multiple dates.
    rows = [
        {
            "trade_date": day,
            "sector": f"s{sector}",
            "value": 1.0 if rng.random() > noise_rate else rng.choice(noise),
        }
        for sector, noise_rate in enumerate([0, 0.002, 0.01, 0.01, 0.05, 0.9])
        for noise in [[None, *map(float, range(-4, 7))]]
        for day in weekdays(8)
        for _ in range(rng.choice([1, 3, 60, 150]))
    ]
    rng.shuffle(rows)
    table = pa.Table.from_pylist(
        [{"line_id": line_id, **row} for line_id, row in enumerate(rows)]
    )
    log_df = spark.createDataFrame(table).selectExpr(
        "*",
        "1L AS book_id",
        "value AS return_pct",
        "-value AS ratio_5_20",
        "line_id AS advancers",
        "1 AS decliners",
    )
    metrics_df = materialize(leaderboards.union_metric_lines(log_df, log_df))
    compacted_df = leaderboards.compact_long_series(metrics_df, longest=200)
    assert compacted_df.count() < metrics_df.count() / 4
    for operator in (
        leaderboards.latest_boards,
        leaderboards.replayed_boards,
        leaderboards.streaks,
    ):
        assert_same_rows(operator(compacted_df), operator(metrics_df))


@pytest.mark.parametrize("most_lines", [0, leaderboards.CALENDAR_DAYS])
def test_replay_keeps_null_books_null_values_and_duplicate_ids(
    spark, data_dir, monkeypatch, few_rows, most_lines
):
    monkeypatch.setattr(leaderboards, "CALENDAR_DAYS", most_lines)
    first, second = weekdays(2)
    duplicates = [make_log_row(first, line_id=9, return_pct=1)] * 2
    log = [
        *duplicates,
        make_log_row(first, book_id=None),
        make_log_row(first, None),
        make_log_row(first, ""),
        make_log_row(None),
    ]
    tables = write_tables(
        data_dir, sector_log=log, momentum_log=[make_log_row(second, ratio_5_20=1)]
    )
    actual = collect_rows(
        digest.digest_replay(spark, tables),
        "book_id",
        "trade_date",
        "place",
        "metric_value",
        "streak",
    )
    assert_same_rows(
        actual,
        [(1, first, 1, 1.0, 2), (1, first, 2, 1.0, 2), (None, first, 1, None, 0)] * 2,
    )
    assert digest.digest_replay(spark, write_tables(data_dir)).isEmpty()


@pytest.mark.parametrize(
    "operator",
    [leaderboards.streaks, leaderboards.latest_boards, leaderboards.decisive_lines],
)
def test_metric_rows_are_not_broadcast_despite_small_file_size(spark, operator):
    keys = [
        "id AS line_id",
        "id div 12 AS book_id",
        "'s' AS sector",
        "date_from_unix_date(int(id % 12)) AS trade_date",
    ]
    values = [
        f"double(id % 12) AS {name}"
        for name in ("return_pct", "ratio_5_20", "advancers", "decliners")
    ]
    log_df = spark.range(0, 12_000, 1, 1).selectExpr(*keys, *values)
    # The materialized files are below this threshold, but the shuffled top rows of all series exceed it.
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "200k"}):
        result = operator(materialize(leaderboards.union_metric_lines(log_df, log_df)))
        assert {row.book_id for row in result.collect()} == set(range(1000))
    assert not re.search(r"BroadcastHashJoin .*BuildLeft", get_executed_plan(result))
