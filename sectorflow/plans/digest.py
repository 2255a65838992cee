"""Jobs that build leaderboards and chat messages from the books' logs.

When ``out_dir`` is given, the logs include any rows previously loaded into that directory.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sectorflow.functions.expressions import named_exprs
from sectorflow.functions.numbers import grouped_number, number
from sectorflow.operators import leaderboards, logs
from sectorflow.operators.digest import render_messages
from sectorflow.plans.book_log import BookLog
from sectorflow.plans.history import read_current_log, sync_stored_log
from sectorflow.sources.scratch import materialize, resolve_output_dir
from sectorflow.sources.store import AppendTable, SnapshotTable
from sectorflow.vocabulary import PRODUCTS, SECTOR

_STATE_SCHEMA = """book_id bigint, trade_date date, sector string, line_id bigint, metric string, metric_value double,
    stands_for bigint, advancers bigint, decliners bigint, trace bigint, loads array<int>"""


def _parse_totals(sector_log_df: DataFrame) -> DataFrame:
    numeric_cols = {
        name: grouped_number(name) for name in ("advancers", "decliners", "return_pct")
    }
    return logs.keyed_totals(sector_log_df).withColumns(numeric_cols)


def parse_metric_lines(
    sector_log_df: DataFrame, momentum_log_df: DataFrame
) -> DataFrame:
    """Parse both worksheets into leaderboard metric rows, materialized so the text is parsed only once."""
    ratios_df = logs.keyed_lines(momentum_log_df).withColumn(
        "ratio_5_20", number("ratio_5_20")
    )
    return materialize(
        leaderboards.union_metric_lines(_parse_totals(sector_log_df), ratios_df)
    )


def _read_current_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    return parse_metric_lines(
        *(read_current_log(spark, data_dir, out_dir, product) for product in PRODUCTS)
    )


def _update_state(stored_logs: Sequence[BookLog], path: str) -> DataFrame:
    """Incrementally update and return the rows at ``path`` that determine the latest leaderboards and streaks.

    Each row stores both logs' load watermarks (``loads``) and its book's checksum up to them (``trace``). If the
    checksum still matches, only later loads are read. After an edit or a repair, the book is reread in full once.
    """
    state_table = SnapshotTable(stored_logs[0].spark, path, _STATE_SCHEMA)

    def compute_checksums(watermarks: Sequence[int]) -> DataFrame:
        checksums_df = DataFrame.union(*map(BookLog.traces, stored_logs, watermarks))
        return checksums_df.groupBy("book_id").agg(
            *named_exprs(trace="xxhash64(sum(CAST(trace AS DECIMAL(20))))")
        )

    state_df = state_table.read()
    (prev_watermarks,) = state_df.select("loads").first() or [(0, 0)]
    unchanged_books_df = materialize(
        compute_checksums(prev_watermarks)
        .join(state_df, ["book_id", "trace"], "left_semi")
        .select("book_id")
    )
    new_df = parse_metric_lines(
        *(
            logs.to_worksheet(log.lines_since(watermark, unchanged_books_df))
            for log, watermark in zip(stored_logs, prev_watermarks)
        )
    )
    combined_df = (
        state_df.join(unchanged_books_df, "book_id", "left_semi")
        .select(*new_df.columns)
        .union(new_df)
    )
    new_watermarks = [log.lines.next_write_no() - 1 for log in stored_logs]
    new_state_df = leaderboards.decisive_lines(combined_df).join(
        compute_checksums(new_watermarks), "book_id"
    )
    return state_table.replace(
        new_state_df.withColumn("loads", lit(new_watermarks))
    ).select(*new_df.columns)


def _load_latest_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    """Load the rows needed for the latest leaderboards and streaks, using persisted state if both logs are stored."""
    stored_logs = [
        sync_stored_log(spark, data_dir, out_dir, product) for product in PRODUCTS
    ]
    return (
        _update_state(stored_logs, f"{out_dir}/digest_lines")
        if all(stored_logs)
        else _read_current_lines(spark, data_dir, out_dir)
    )


def post_to_outbox(boards_df: DataFrame, path: str) -> DataFrame:
    """Return all rendered leaderboard messages, appending those with a new book and date to the outbox."""
    messages_df = render_messages(boards_df)
    outbox = AppendTable(boards_df.sparkSession, path, messages_df.schema)
    if not outbox.versions():
        return outbox.append(messages_df)
    outbox.append_new(
        messages_df := materialize(messages_df), ["book_id", "trade_date"]
    )
    return messages_df


def digest_leaderboards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each book's latest top and bottom five sectors by return and by turnover ratio, with their streaks."""
    return leaderboards.latest_boards(_load_latest_lines(spark, data_dir, out_dir))


def digest_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each book's latest digest, and put it into ``<out_dir>/digest_outbox`` once per date. Nothing is sent."""
    boards_df = digest_leaderboards(spark, data_dir, out_dir)
    return post_to_outbox(
        boards_df, f"{resolve_output_dir(spark, out_dir)}/digest_outbox"
    )


def digest_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each book's point-in-time leaderboards for every past date, without look-ahead."""
    regular_books_df, large_books_df = leaderboards.split_books_by_size(
        _read_current_lines(spark, data_dir, out_dir)
    )
    large_book_boards_df = leaderboards.replayed_boards(
        leaderboards.compact_long_series(large_books_df)
    )
    return leaderboards.replayed_boards(regular_books_df, whole_books=True).union(
        large_book_boards_df
    )


def sector_streaks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the digest streaks for every book and sector, including sectors that are not on a leaderboard."""
    return leaderboards.streaks(_load_latest_lines(spark, data_dir, out_dir))


def top_five_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the consecutive dates each sector stayed in its book's top or bottom five by return."""
    return leaderboards.find_leaderboard_runs(
        _parse_totals(read_current_log(spark, data_dir, out_dir, SECTOR))
    )
