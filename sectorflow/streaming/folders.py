"""Streaming job that reads the drop folders directly, with no separate import step."""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sectorflow.operators.landings import get_first_complete_sessions
from sectorflow.operators.sector_summary import join_momentum
from sectorflow.plans.folders import FolderLogs, receive, summary_at, find_new_files
from sectorflow.sources.drop_folders import DropFolders
from sectorflow.sources.feed_store import FeedStore
from sectorflow.sources.scratch import resolve_output_dir
from sectorflow.streaming.runner import AVAILABLE_NOW, Pace, run_stream
from sectorflow.vocabulary import INDICES, STOCKS


def _iter_file_batches(
    files_df: DataFrame, batch_size: int | None
) -> Iterator[DataFrame]:
    """Yield files in arrival order, ``batch_size`` at a time, or all at once if no size is given."""
    if not batch_size:
        yield files_df
        return
    while (
        max_file_id := files_df.select("file_id")
        .orderBy("file_id")
        .limit(batch_size)
        .agg(F.max("file_id"))
        .first()[0]
    ) is not None:
        yield files_df.filter(col("file_id") <= max_file_id)
        files_df = files_df.filter(col("file_id") > max_file_id)


def stream_landed_folders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    stock_prefix: str = STOCKS,
    index_prefix: str = INDICES,
) -> DataFrame:
    """Watch the drop folders, and log both summaries of a session once its two raw CSV files have landed.

    A session is logged as of the first time it had both stock and index rows, and is never updated. A replacement
    file only affects sessions logged after it arrives. Rejected and changed files are listed in
    ``<out_dir>/folder_stream/file_report``. Returns the sector log joined with the momentum log.

    Spark's file source processes each path only once, so an overwritten file is ingested with the next new file.
    """
    source = DropFolders(spark, data_dir, {STOCKS: stock_prefix, INDICES: index_prefix})
    job_dir = f"{resolve_output_dir(spark, out_dir)}/folder_stream"
    sector_names = source.table("sector_names")
    store = FeedStore(spark, f"{job_dir}/feeds")
    folder_logs = FolderLogs(spark, job_dir)

    def process_batch(batch_df: DataFrame) -> None:
        if source.on_disk:
            join_keys = ["folder", "file_name"]
            catalog_df = store.catalogue.read()
            overwritten_df = find_new_files(
                source.files().join(catalog_df, join_keys, "left_semi"), catalog_df
            )
            batch_df = batch_df.join(catalog_df, join_keys, "left_anti").unionByName(
                overwritten_df.select(*batch_df.columns)
            )
        for files_df in _iter_file_batches(batch_df, pace.max_files):
            receive(store, files_df, f"{job_dir}/file_report")
        folder_logs.log(
            get_first_complete_sessions(store.catalogue.read()),
            partial(summary_at, store, sector_names),
        )

    run_stream(
        source.files(as_stream=True), process_batch, f"{job_dir}/checkpoint", pace
    )
    return join_momentum(*(log.read() for log in folder_logs.logs.values()), ["folder"])
