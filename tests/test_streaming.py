"""The streaming jobs under every way of cutting, stopping and repeating their input."""

import os
import time
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sectorflow.plans import summaries
from sectorflow.plans.csv_import import import_csv
from sectorflow.sources.store import AppendTable
from sectorflow.streaming import jobs
from sectorflow.streaming.receivers import SurgeAlerter
from sectorflow.streaming.runner import Pace
from sectorflow.vocabulary import MOMENTUM
from tests.builders import (
    MONDAY,
    SECTOR_NAMES,
    build_arrow_table,
    evening_timestamp,
    index,
    make_stock_quote,
    weekdays,
    write_tables,
)
from tests.compare import (
    assert_same_rows,
    read_latest_version,
    collect_rows,
    settings,
    fetch_sql_rows,
)
from tests.messy import MessyMarket

FEEDS = ("stock_quotes", "index_quotes")
FILE_JOBS = [
    jobs.stream_sector_summary,
    jobs.stream_momentum,
    jobs.stream_leaderboards,
    jobs.stream_turnover_surges,
]


class LandingZone:
    """A data folder whose feed tables grow by one Parquet part at a time."""

    def __init__(self, folder: Path, sector_names=SECTOR_NAMES):
        self.path, self.parts = str(folder), 0
        for feed in FEEDS:
            (folder / f"{feed}.parquet").mkdir(parents=True)
        pq.write_table(
            build_arrow_table("sector_names", sector_names),
            folder / "sector_names.parquet",
        )

    def land(self, feed: str, lines: list[dict]) -> None:
        self.parts += 1
        unfinished = Path(f"{self.path}/{feed}.parquet/_part-{self.parts}.parquet")
        numbered = [
            {"line_id": 1000 * self.parts + number, **line}
            for number, line in enumerate(lines)
        ]
        pq.write_table(build_arrow_table(feed, numbered), unfinished)
        # Streams take parts in the order of their times, and a month between them must not make any too late.
        os.utime(unfinished, (0, 1e9 + self.parts * 30 * 86400))
        unfinished.rename(unfinished.with_name(unfinished.name[1:]))


@pytest.fixture(scope="module")
def messy(tmp_path_factory):
    tables = MessyMarket(seed=2).tables()
    for feed in FEEDS:
        tables[feed] = [
            {**line, "line_id": number} for number, line in enumerate(tables[feed])
        ]
    return tables, write_tables(tmp_path_factory.mktemp("whole"), **tables)


def split_into_arrival_batches(lines: list[dict], portions: int) -> list[list[dict]]:
    files = defaultdict(list)
    for line in lines:
        files[line["file_name"]].append(line)
    names = sorted(
        files, key=lambda name: (max(line["landed_at"] for line in files[name]), name)
    )
    cuts = [len(names) * portion // portions for portion in range(portions + 1)]
    return [
        [line for name in names[start:end] for line in files[name]]
        for start, end in zip(cuts, cuts[1:])
    ]


def test_batches_restarts_and_replayed_files_change_nothing(
    spark, messy, data_dir, out_dir
):
    tables, whole_dir = messy
    zone = LandingZone(data_dir, tables["sector_names"])
    stocks = split_into_arrival_batches(tables["stock_quotes"], 4)
    indices = split_into_arrival_batches(tables["index_quotes"], 2)

    def catch_up():
        with ThreadPoolExecutor() as pool:
            return list(
                pool.map(
                    lambda job: job(spark, zone.path, out_dir, Pace(max_files=20)),
                    FILE_JOBS,
                )
            )

    zone.land("stock_quotes", stocks[0] + stocks[0])
    zone.land("stock_quotes", stocks[1])
    zone.land("index_quotes", indices[1])
    catch_up()
    zone.land("index_quotes", indices[0] + indices[1])
    catch_up()
    zone.land("stock_quotes", stocks[1] + stocks[2])
    zone.land("stock_quotes", stocks[3])
    for job, result in zip(FILE_JOBS, catch_up()):
        assert_same_rows(result, fetch_sql_rows(whole_dir, job.__name__))


def test_files_may_be_split_over_parts_that_were_written_in_reverse(
    spark, messy, data_dir, out_dir
):
    tables, whole_dir = messy
    zone = LandingZone(data_dir, tables["sector_names"])
    for feed in FEEDS:
        for lines in reversed(split_into_arrival_batches(tables[feed], 3)):
            zone.land(feed, lines[::2])
            zone.land(feed, lines[1::2])
    with ThreadPoolExecutor() as pool:
        results = list(
            pool.map(
                lambda job: job(spark, zone.path, out_dir, Pace(max_files=35)),
                FILE_JOBS,
            )
        )
    for job, result in zip(FILE_JOBS, results):
        assert_same_rows(result, fetch_sql_rows(whole_dir, job.__name__))


def test_imported_files_are_taken_in_landing_order(spark, tmp_path, data_dir):
    (tmp_path / "csv").mkdir()
    for at, day in enumerate(weekdays(4), 1):
        file = tmp_path / f"csv/stocks_{day:%Y%m%d}.csv"
        file.write_text(
            f"業種,日付,売買代金\n銀行,{day:%Y%m%d},{6 * at * at}\n", "cp932"
        )
        os.utime(file, (0, 1e9 + at))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        import_csv(spark, str(data_dir), str(tmp_path / "csv"))
    result = jobs.stream_momentum(spark, str(data_dir), pace=Pace(max_files=1))
    assert collect_rows(result.orderBy("trade_date"), "ma_20") == [
        (6,),
        (15,),
        (28,),
        (45,),
    ]


def test_unseen_lines_of_a_logged_file_are_set_aside_and_reported(
    spark, data_dir, out_dir, caplog
):
    zone = LandingZone(data_dir)
    lines = [
        make_stock_quote(MONDAY, line_id=at, turnover=10 * at) for at in (1, 2, 900)
    ]
    for landed in (lines[:1], lines, lines + lines):
        zone.land("stock_quotes", landed)
        assert collect_rows(
            jobs.stream_momentum(spark, zone.path, out_dir), "turnover"
        ) == [(10,)]
    late = AppendTable(spark, f"{out_dir}/momentum_stream/late_lines").read()
    assert sorted(collect_rows(late, "line_id", "turnover")) == [
        (2, "20"),
        (900, "9000"),
    ]
    assert "2 lines came after their files" in caplog.text


def test_the_master_table_is_written_only_for_the_stocks_of_a_batch(
    spark, data_dir, out_dir
):
    zone, (first, second) = LandingZone(data_dir), weekdays(2)
    for lines in (
        [make_stock_quote(first, 1), make_stock_quote(first, 2)],
        [make_stock_quote(second, 2)],
    ):
        zone.land("stock_quotes", lines)
        master = jobs.stream_stock_master(spark, zone.path, out_dir)
    spans = collect_rows(master, "stock_id", "first_session", "last_session")
    assert sorted(spans) == [(1, first, first), (2, first, second)]
    assert {
        row["stock_id"] for row in read_latest_version(out_dir / "master_stream/master")
    } == {2}


@pytest.mark.parametrize(
    ("job", "failing_table"),
    [
        (jobs.stream_leaderboards, "sector_log"),
        (jobs.stream_leaderboards, "ledger"),
        (jobs.stream_turnover_surges, "alerts"),
    ],
)
def test_a_batch_that_fails_halfway_is_completed_on_restart(
    spark, messy, out_dir, monkeypatch, job, failing_table
):
    _, whole_dir = messy
    append = AppendTable.append

    def failing(table, rows):
        if table.folder.path.endswith(failing_table):
            raise OSError("made-up outage")
        return append(table, rows)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up outage"
    ):
        patch.setattr(AppendTable, "append", failing)
        job(spark, whole_dir, out_dir)
    assert_same_rows(
        job(spark, whole_dir, out_dir), fetch_sql_rows(whole_dir, job.__name__)
    )


@pytest.mark.parametrize("job", [jobs.stream_feed_pairing, jobs.stream_stock_master])
def test_lines_may_come_in_any_order(spark, messy, data_dir, out_dir, job):
    tables, whole_dir = messy
    zone = LandingZone(data_dir, tables["sector_names"])
    shuffled = {
        feed: Random(1).sample(tables[feed], len(tables[feed])) for feed in FEEDS
    }
    for portion in range(3):
        for feed in FEEDS:
            zone.land(feed, shuffled[feed][portion::3])
        if job is jobs.stream_stock_master:
            zone.land("stock_quotes", shuffled["stock_quotes"][::3])
        result = job(spark, zone.path, out_dir)
    assert_same_rows(result, fetch_sql_rows(whole_dir, job.__name__))


def test_a_late_session_is_added_but_revises_nothing(spark, data_dir, out_dir):
    first, late, third, fourth = weekdays(4)
    zone = LandingZone(data_dir)
    zone.land(
        "stock_quotes",
        [make_stock_quote(first, turnover=10), make_stock_quote(third, turnover=30)],
    )
    zone.land(
        "stock_quotes",
        [
            make_stock_quote(late, turnover=200, landed_at=evening_timestamp(late, 2)),
            make_stock_quote(fourth, turnover=40),
        ],
    )
    result = jobs.stream_momentum(spark, zone.path, out_dir, Pace(max_files=1))
    assert sorted(collect_rows(result, "trade_date", "ma_20")) == [
        (first, 10),
        (late, 105),
        (third, 20),
        (fourth, 70),
    ]


def test_a_part_that_was_written_long_ago_is_still_taken(spark, data_dir, out_dir):
    zone = LandingZone(data_dir)
    zone.land("stock_quotes", [make_stock_quote(MONDAY, 1)])
    jobs.stream_stock_master(spark, zone.path, out_dir)
    zone.land("stock_quotes", [make_stock_quote(MONDAY, 2)])
    os.utime(f"{zone.path}/stock_quotes.parquet/part-2.parquet", (0, 1e8))
    assert sorted(
        collect_rows(jobs.stream_stock_master(spark, zone.path, out_dir), "stock_id")
    ) == [(1,), (2,)]


def test_a_running_stream_takes_files_as_they_land(spark, data_dir, out_dir):
    zone, days = LandingZone(data_dir), weekdays(2)
    log = AppendTable(spark, f"{out_dir}/momentum_stream/momentum_log", MOMENTUM.schema)
    with ThreadPoolExecutor() as pool:
        running = pool.submit(
            jobs.stream_momentum, spark, zone.path, out_dir, Pace(every="1 second")
        )
        try:
            for day in days:
                zone.land("stock_quotes", [make_stock_quote(day)])
                while not (spark.streams.active or running.done()):
                    time.sleep(0.1)
                spark.streams.active[0].processAllAvailable()
                assert not log.lacking([day])
        finally:
            for query in spark.streams.active:
                query.stop()
    assert sorted(collect_rows(running.result(), "trade_date")) == [
        (day,) for day in days
    ]


def test_the_wait_between_feeds_is_cut_toward_zero(spark, data_dir):
    early = index(MONDAY, landed_at=evening_timestamp(MONDAY) - timedelta(seconds=2.7))
    tables = write_tables(
        data_dir, stock_quotes=[make_stock_quote(MONDAY)], index_quotes=[early]
    )
    assert collect_rows(
        jobs.stream_feed_pairing(spark, tables), "status", "wait_seconds"
    ) == [("ready", -2)]


def test_surges_are_the_same_from_folded_history_even_for_a_very_late_file(
    spark, data_dir, out_dir, monkeypatch
):
    monkeypatch.setattr(SurgeAlerter, "fold_every", 1)
    random = Random(1)
    days = weekdays(80)
    zone = LandingZone(data_dir)
    late = days[30]

    def land(sessions):
        # Stock 0 pauses for 50 sessions, so its history lies far back.
        quoted = [
            (day, number)
            for day in sessions
            for number in range(30)
            if number or not days[24] < day < days[75]
        ]
        landed = {
            day: evening_timestamp(days[65] if day == late else day) for day in sessions
        }
        turnover = {key: random.choice([*range(1, 10), 90]) for key in quoted} | {
            (days[75], 0): 900
        }
        zone.land(
            "stock_quotes",
            [
                make_stock_quote(*key, turnover=turnover[key], landed_at=landed[key[0]])
                for key in quoted
            ],
        )

    for sessions in (
        days[:25],
        days[25:30] + days[31:65],
        [late],
        days[65:72],
        days[72:],
    ):
        land(sessions)
        result = jobs.stream_turnover_surges(spark, zone.path, out_dir)
    zone.land("index_quotes", [])
    expected = fetch_sql_rows(zone.path, "stream_turnover_surges")
    assert late in [alert[1] for alert in expected] and (0, days[75]) in [
        alert[:2] for alert in expected
    ]
    assert_same_rows(result, expected)


def test_a_stocks_history_may_span_many_arrow_batches(spark, messy):
    _, whole_dir = messy
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        assert_same_rows(
            jobs.stream_turnover_surges(spark, whole_dir),
            fetch_sql_rows(whole_dir, "stream_turnover_surges"),
        )


@pytest.mark.parametrize(
    "job", [jobs.stream_sector_summary, summaries.process_latest_session]
)
def test_feed_tables_may_be_partitioned_by_file_name(spark, tmp_path, data_dir, job):
    days = weekdays(3)
    tables = {
        "stock_quotes": [make_stock_quote(day, turnover=day.day) for day in days],
        "index_quotes": list(map(index, days)),
    }
    zone = LandingZone(data_dir)
    for feed, lines in tables.items():
        pq.write_to_dataset(
            build_arrow_table(feed, lines),
            f"{zone.path}/{feed}.parquet",
            partition_cols=["file_name"],
        )
    assert_same_rows(
        job(spark, zone.path),
        fetch_sql_rows(write_tables(tmp_path / "flat", **tables), job.__name__),
    )
