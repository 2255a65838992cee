"""Helpers for running streaming queries with a ``foreachBatch`` sink."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a stream. By default, it processes all available data in one micro-batch and stops.

    ``max_files`` limits the number of complete feed files processed per step in file-based jobs.
    ``every`` sets a processing-time interval, such as ``"5 minutes"``, and keeps the stream running until stopped.
    """

    max_files: int | None = None
    every: str | None = None


AVAILABLE_NOW = Pace()


def create_streaming_session(spark: SparkSession, num_partitions: int) -> SparkSession:
    """Create a dedicated session for a stream, whose state store partition count is fixed when it first starts."""
    session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        "spark.sql.shuffle.partitions": num_partitions,
    }.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    checkpoint_dir: str,
    trigger_config: Pace,
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` on each micro-batch. It must be idempotent, since a restart may replay a batch."""
    trigger_options = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_dir
    )
    query = (
        writer.trigger(**trigger_options)
        .foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
