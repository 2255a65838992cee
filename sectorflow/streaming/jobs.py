"""Streaming jobs. Each consumes the feed tables in ``data_dir`` and returns its output table.

Each job stores its checkpoint, state and output in its own subdirectory of ``out_dir``. When restarted with the same
``out_dir``, it processes only new data. Results do not depend on the trigger configuration, on how feed files are split
across Parquet part files, or on the number of restarts. A feed file must be complete when it first appears in a
micro-batch; see ``deliveries`` for how late lines are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from sectorflow.operators.quotes import stock_rows
from sectorflow.operators.sessions import compute_feed_status
from sectorflow.operators.stock_history import to_master_rows, merge_master_rows
from sectorflow.sources.scratch import resolve_output_dir
from sectorflow.sources.store import KeyedTable, SnapshotTable
from sectorflow.sources.tables import read_table
from sectorflow.streaming.deliveries import read_feed_stream, stream_deliveries
from sectorflow.streaming.receivers import (
    LeaderboardPublisher,
    MomentumLogger,
    SectorLogger,
    SurgeAlerter,
)
from sectorflow.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    run_stream,
    create_streaming_session,
)
from sectorflow.vocabulary import INDICES, STOCKS


def _run_receiver(
    spark: SparkSession, data_dir: str, job_dir: str, pace: Pace, receiver_cls: type
) -> DataFrame:
    receiver = receiver_cls(spark, read_table(spark, data_dir, "sector_names"), job_dir)
    stream_deliveries(
        read_feed_stream(spark, data_dir, receiver.cells),
        receiver.receive,
        job_dir,
        pace,
    )
    return receiver.output.read()


def stream_sector_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Log each session's sector summary exactly once, as soon as both of its feed files have landed, in any order."""
    return _run_receiver(
        spark,
        data_dir,
        f"{resolve_output_dir(spark, out_dir)}/sector_stream",
        pace,
        SectorLogger,
    )


def stream_momentum(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Log sector momentum as stock files land. Late sessions are appended; logged sessions are never updated."""
    return _run_receiver(
        spark,
        data_dir,
        f"{resolve_output_dir(spark, out_dir)}/momentum_stream",
        pace,
        MomentumLogger,
    )


def stream_leaderboards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Write each session's top and bottom five sectors by return and by ratio to an outbox table, exactly once."""
    return _run_receiver(
        spark,
        data_dir,
        f"{resolve_output_dir(spark, out_dir)}/board_stream",
        pace,
        LeaderboardPublisher,
    )


def stream_turnover_surges(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Emit an alert when a stock's turnover in a new file reaches three times the mean of its last 20 known days."""
    return _run_receiver(
        spark,
        data_dir,
        f"{resolve_output_dir(spark, out_dir)}/surge_stream",
        pace,
        SurgeAlerter,
    )


def stream_feed_pairing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a status table of which dates have both feeds, and the lag between their arrivals."""
    job_dir = f"{resolve_output_dir(spark, out_dir)}/pairing_stream"
    # State is one row per calendar day regardless of data volume, so more state store partitions would only add files.
    status_df = compute_feed_status(
        read_feed_stream(
            create_streaming_session(spark, 2), data_dir, {STOCKS: (), INDICES: ()}
        )
    )
    status_table = SnapshotTable(spark, f"{job_dir}/status", status_df.schema)
    run_stream(
        status_df, status_table.replace, f"{job_dir}/checkpoint", pace, "complete"
    )
    return status_table.read()


def stream_stock_master(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each stock's latest quote and classification into a master table. Tolerates late and duplicate lines."""
    job_dir = f"{resolve_output_dir(spark, out_dir)}/master_stream"
    columns = (
        "stock_id",
        "stock_name",
        "market",
        "sector",
        "row_date",
        "price",
        "market_cap",
    )
    lines_df = read_feed_stream(spark, data_dir, {STOCKS: columns})
    updates_df = to_master_rows(
        stock_rows(lines_df, read_table(spark, data_dir, "sector_names"))
    )
    master_table = KeyedTable(
        spark, f"{job_dir}/master", ["stock_id"], updates_df.schema
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        latest_df = merge_master_rows(batch_df)
        master_table.upsert(
            merge_master_rows(
                latest_df.unionByName(
                    master_table.read().join(latest_df, "stock_id", "left_semi")
                )
            )
        )

    run_stream(updates_df, upsert_batch, f"{job_dir}/checkpoint", pace)
    return master_table.read()
