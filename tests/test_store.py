"""Tests for persisted tables and scratch storage."""

from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from sectorflow.sources import store
from sectorflow.sources.filesystem import Folder
from sectorflow.sources.scratch import materialize, get_checkpoint_dir
from sectorflow.sources.store import (
    AppendTable,
    KeyedTable,
    SessionTable,
    SnapshotTable,
)
from tests.compare import (
    assert_same_rows,
    snapshot_file_stats,
    read_latest_version,
    get_executed_plan,
    collect_rows,
)

SCHEMA = "trade_date date, value int"
FIRST, SECOND = date(2025, 1, 6), date(2025, 1, 7)


def frame(spark, *rows):
    values = ", ".join(f"(DATE '{day}', {value})" for day, value in rows)
    return spark.sql(f"SELECT * FROM VALUES {values} AS t (trade_date, value)")


def test_upsert_writes_only_changed_keys(spark, out_dir):
    def make_key_value_df(values):
        return spark.sql(
            f"SELECT string(key) AS key, value FROM VALUES {values} AS t (key, value)"
        )

    table = KeyedTable(spark, out_dir, ["key"], "key string, value int")
    table.upsert(
        make_key_value_df(
            "('kept', 1), ('same', 2), ('changed', 3), ('changed', 3), ('emptied', 4), (NULL, 5)"
        )
    )
    stats_before = snapshot_file_stats(out_dir)
    for _ in range(2):
        stored_df = table.upsert(
            make_key_value_df("('same', 2), ('changed', 3), (NULL, 6)"),
            replacing=make_key_value_df("('emptied', 0)"),
        )
        assert_same_rows(
            stored_df, [("kept", 1), ("same", 2), ("changed", 3), (None, 6)]
        )
    assert (
        stats_before.items() <= snapshot_file_stats(out_dir).items()
        and len(list(out_dir.glob("version=*"))) == 2
    )
    assert {row["key"] for row in read_latest_version(out_dir)} == {
        "changed",
        "emptied",
        None,
    }


def test_read_amplification_is_bounded_after_many_upserts(spark, out_dir, few_rows):
    table = KeyedTable(spark, out_dir, ["key"], "key bigint, value int")
    expected = {}
    for value, num_keys in enumerate(
        [100, 100, 60, 100, 10, 100, 30, 100, 1, 100] * 10
    ):
        (out_dir / f"base={2 * value + 1:08d}" / "version=00000001").mkdir(
            parents=True
        )  # Simulate an aborted write
        stored_df = table.upsert(
            spark.range(0, num_keys, 1, 1).selectExpr("id AS key", f"{value} AS value")
        )
        expected |= dict.fromkeys(range(num_keys), value)
        assert (
            sum(pq.read_metadata(path).num_rows for path in stored_df.inputFiles())
            <= 300
        )
    assert_same_rows(KeyedTable(spark, out_dir, ["key"]).read(), expected.items())
    remaining_df = table.upsert(stored_df.filter("key = 0"), replacing=stored_df)
    assert sum(
        pq.read_metadata(path).num_rows for path in remaining_df.inputFiles()
    ) == 1 and collect_rows(remaining_df) == [(0, 99)]


def test_append_compaction_limits_directories_scanned(spark, out_dir, monkeypatch):
    monkeypatch.setattr(store, "MERGE_EVERY", 3)
    table = AppendTable(spark, out_dir, SCHEMA)
    for value in range(13):
        table.append(frame(spark, (FIRST, value)))
    lookups, original_has = [], Folder.has
    monkeypatch.setattr(
        Folder,
        "has",
        lambda folder, name: lookups.append(name) or original_has(folder, name),
    )
    full_df = table.read()
    assert (
        len({path.rpartition("/")[0] for path in full_df.inputFiles()}) == 3
        and len(lookups) <= 4
    )
    assert sorted(collect_rows(full_df, "value")) == [(value,) for value in range(13)]
    assert sorted(collect_rows(table.read(skip=2), "value")) == [
        (value,) for value in range(2, 13)
    ]


def test_append_skips_existing_keys(spark, out_dir):
    table = AppendTable(spark, out_dir, SCHEMA)
    table.append_new(frame(spark, (FIRST, 1), (FIRST, 1)), ["trade_date"])
    table.append_new(frame(spark, (FIRST, 2)), ["trade_date"])
    table.append_sessions(frame(spark, (FIRST, 3), (SECOND, 4)), [FIRST, SECOND])
    assert sorted(collect_rows(AppendTable(spark, out_dir).read())) == [
        (FIRST, 1),
        (FIRST, 1),
        (SECOND, 4),
    ]
    assert len(table.versions()) == 2


def test_session_table_overwrites_only_matching_partitions_and_supports_pruning(
    spark, out_dir
):
    table = SessionTable(spark, out_dir, SCHEMA)
    table.replace_sessions(frame(spark, (FIRST, 1), (SECOND, 2), (SECOND, 3)))
    stored_df = table.replace_sessions(frame(spark, (SECOND, 4)))
    assert sorted(collect_rows(stored_df)) == [(FIRST, 1), (SECOND, 4)]
    assert "PartitionFilters: [isnotnull(trade_date" in get_executed_plan(
        stored_df.filter(f"trade_date = DATE '{FIRST}'")
    )


@pytest.mark.parametrize(
    ("kind", "write"),
    [
        (SnapshotTable, SnapshotTable.replace),
        (AppendTable, AppendTable.append),
        (SessionTable, SessionTable.replace_sessions),
    ],
)
def test_read_ignores_uncommitted_writes(spark, out_dir, kind, write):
    table = kind(spark, out_dir, SCHEMA)
    assert collect_rows(table.read()) == []
    write(table, frame(spark, (FIRST, 1)))
    no_marker_writer = frame(spark, (FIRST, 2)).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    no_marker_writer.parquet(f"{out_dir}/version=00000002", partitionBy="trade_date")
    with pytest.raises(PySparkException):
        write(
            table,
            spark.range(9).selectExpr(
                "current_date() AS trade_date", "int(assert_true(id < 8)) AS value"
            ),
        )
    assert collect_rows(table.read()) == [(FIRST, 1)]
    write(table, frame(spark, (FIRST, 3)))
    assert (FIRST, 3) in collect_rows(table.read()) and (FIRST, 2) not in collect_rows(
        table.read()
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        get_checkpoint_dir(spark) in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///scratch"}
    )
    assert get_checkpoint_dir(configured_spark) == "hdfs:///scratch"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
