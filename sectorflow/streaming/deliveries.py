"""Group streamed feed lines into deliveries of complete files, deduplicated by feed and date.

Each micro-batch contains all available Parquet part files, and its feed files are delivered in arrival order. A ledger
tracks processed files, with one row per feed and date. It is written last in each delivery, so an interrupted delivery
is retried while a resent file is skipped. There is no watermark, because files are accepted however late they arrive.

The output of a processed file is never updated. Lines that arrive after their file was delivered are therefore
quarantined in the ``late_lines`` table, and a warning is logged.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

from sectorflow.functions.expressions import literal, named_exprs, in_list_sql
from sectorflow.operators.sessions import (
    filter_dated_multi_feed_lines,
    filter_by_file_dates,
)
from sectorflow.sources.scratch import materialize
from sectorflow.sources.store import AppendTable
from sectorflow.sources.tables import FEED_TABLES, stream_table
from sectorflow.streaming.runner import Pace, run_stream
from sectorflow.vocabulary import INDICES, STOCKS

logger = logging.getLogger(__name__)

# Each file's line IDs are stored as one bitmask per block of 64 consecutive IDs.
ID_MASK_SCHEMA = "feed string, file_name string, id_block bigint, id_mask bigint"
_ID_BLOCK = "shiftright(line_id, 6)"
_ID_BIT = "shiftleft(1L, int(line_id & 63))"
LEDGER_SCHEMA = "feed string, trade_date date, landed_at timestamp_ntz"

LandingTimes = dict[str, dict[date, datetime]]


def _landings_to_dataframe(spark: SparkSession, landings: LandingTimes) -> DataFrame:
    rows = [
        (feed, *landing)
        for feed, times_by_date in landings.items()
        for landing in times_by_date.items()
    ]
    return spark.createDataFrame(
        pa.table(list(zip(*rows)), ["feed", "trade_date", "landed_at"]), LEDGER_SCHEMA
    )


@dataclass(frozen=True)
class Delivery:
    """A batch with the landing times, by feed and date, of its ``new`` files and of all ``known`` files (new included)."""

    batch: DataFrame
    new: LandingTimes
    known: LandingTimes

    def lines(self, feed: str) -> DataFrame:
        """Return the deduplicated lines of the feed's new files."""
        return filter_by_file_dates(
            self.batch.filter(f"feed = {literal(feed)}"), feed, self.new[feed]
        )

    def completed_sessions(self) -> set[date]:
        """Return the trading sessions whose second feed arrived in this delivery."""
        paired_dates = self.known[STOCKS].keys() & self.known[INDICES].keys()
        return paired_dates & (self.new[STOCKS].keys() | self.new[INDICES].keys())

    def sessions_before_all_new(self) -> list[date]:
        """Return the sessions that predate every new stock file and landed no later than any of them."""
        min_date = min(self.new[STOCKS])
        min_landed_at = min(self.new[STOCKS].values())
        return [
            day
            for day, landed_at in self.known[STOCKS].items()
            if day < min_date and landed_at <= min_landed_at
        ]

    def stock_landings(self) -> DataFrame:
        """Return ``trade_date`` and ``landed_at`` for every stock file seen so far."""
        return _landings_to_dataframe(
            self.batch.sparkSession, {STOCKS: self.known[STOCKS]}
        ).drop("feed")


def read_feed_stream(
    spark: SparkSession, data_dir: str, columns_by_feed: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Union the feeds in ``columns_by_feed`` into one stream. Only the listed data columns are read; the rest are null."""

    def read_feed(feed: str) -> DataFrame:
        lines_df = stream_table(spark, data_dir, FEED_TABLES[feed])
        required_columns = {"line_id", "file_name", "landed_at", *columns_by_feed[feed]}
        projection = {
            name: name if name in required_columns else f"CAST(NULL AS {dtype})"
            for name, dtype in lines_df.dtypes
        }
        return lines_df.select(*named_exprs(feed=literal(feed), **projection))

    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        map(read_feed, columns_by_feed),
    )


def _build_id_masks(batch_df: DataFrame) -> DataFrame:
    grouped = batch_df.groupBy("feed", "file_name", *named_exprs(id_block=_ID_BLOCK))
    return grouped.agg(
        *named_exprs(
            id_mask=f"bit_or({_ID_BIT})", lines="count(1)", landed_at="max(landed_at)"
        )
    )


def _collect_batch_files(batch_df: DataFrame) -> list[Row]:
    """Collect the batch's completed files in arrival order, flagging those with duplicate lines in the batch."""
    aggregations = named_exprs(
        landed_at="max(landed_at)", twice="sum(lines) > sum(bit_count(id_mask))"
    )
    # Safe to collect: there is at most one file per feed and calendar day.
    files = filter_dated_multi_feed_lines(
        _build_id_masks(batch_df).groupBy("feed", "file_name").agg(*aggregations)
    ).collect()
    return sorted(files, key=lambda file: (file.landed_at, file.file_name))


def _filter_by_files(df: DataFrame, files: Sequence[Row]) -> DataFrame:
    return df.filter(
        in_list_sql("file_name", [file.file_name for file in files])
    ).filter("startswith(file_name, feed)")


def _quarantine_late_lines(
    lines_df: DataFrame, delivered_masks_df: DataFrame, path: str
) -> None:
    """Quarantine lines of already delivered files whose IDs are not in ``delivered_masks_df``."""
    join_keys = ["feed", "file_name", "id_block"]
    masks_df = delivered_masks_df.groupBy(*join_keys).agg(
        *named_exprs(id_mask="bit_or(id_mask)")
    )
    joined_df = lines_df.select("*", *named_exprs(id_block=_ID_BLOCK)).join(
        masks_df, join_keys, "left"
    )
    late_df = joined_df.filter(f"coalesce(id_mask, 0) & {_ID_BIT} = 0").dropDuplicates(
        ["feed", "line_id"]
    )
    if late_count := (late_df := materialize(late_df)).count():
        AppendTable(lines_df.sparkSession, path, lines_df.schema).append_new(
            late_df, ["feed", "line_id"]
        )
        logger.warning(
            "%d lines came after their files had been dealt with, and are set aside in %s",
            late_count,
            path,
        )


def _get_landing_times(files: Sequence[Row]) -> LandingTimes:
    return {
        feed: {file.trade_date: file.landed_at for file in files if file.feed == feed}
        for feed in FEED_TABLES
    }


def stream_deliveries(
    lines_df: DataFrame,
    on_delivery: Callable[[Delivery], None],
    state_dir: str,
    trigger_config: Pace,
) -> None:
    """Pass complete files from a ``read_feed_stream`` stream to ``on_delivery`` in arrival order."""

    def process_batch(batch_df: DataFrame) -> None:
        spark = batch_df.sparkSession
        ledger = AppendTable(spark, f"{state_dir}/ledger", LEDGER_SCHEMA)
        line_ids_table = AppendTable(spark, f"{state_dir}/line_ids", ID_MASK_SCHEMA)
        known_files = ledger.read().collect()
        batch_files = _collect_batch_files(batch_df)
        processed_landings = _get_landing_times(known_files)
        if resent_files := [
            file
            for file in batch_files
            if file.trade_date in processed_landings[file.feed]
        ]:
            _quarantine_late_lines(
                _filter_by_files(batch_df, resent_files),
                _filter_by_files(line_ids_table.read(), resent_files),
                f"{state_dir}/late_lines",
            )
        new_files = [
            file
            for file in batch_files
            if file.trade_date not in processed_landings[file.feed]
        ]
        for files in batched(
            new_files, trigger_config.max_files or len(new_files) or 1
        ):
            delivery_df = _filter_by_files(batch_df, files)
            deduplicated_df = (
                delivery_df.dropDuplicates(["feed", "line_id"])
                if any(file.twice for file in files)
                else delivery_df
            )
            known_files += files
            on_delivery(
                Delivery(
                    deduplicated_df,
                    new=_get_landing_times(files),
                    known=_get_landing_times(known_files),
                )
            )
            line_ids_table.append(_build_id_masks(delivery_df))
            ledger.append(
                _landings_to_dataframe(spark, _get_landing_times(files)).coalesce(1)
            )

    run_stream(lines_df, process_batch, f"{state_dir}/checkpoint", trigger_config)
