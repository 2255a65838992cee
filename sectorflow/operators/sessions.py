"""Trading sessions and the market calendar.

A *session* is the date of a completed stock file, regardless of its contents. Without a ``scope``, every DataFrame
here has at most one row per calendar day (see ``functions.dates``), so it is safe to broadcast or collect.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, to_date, when

from sectorflow.functions.dates import (
    parse_filename_date,
    parse_feed_file_date,
    previous_weekday,
)
from sectorflow.functions.expressions import (
    literal,
    named_exprs,
    in_list_sql,
    with_non_null_column,
)
from sectorflow.operators.quotes import filter_dated_feed_lines
from sectorflow.vocabulary import INDICES, PRODUCTS, STOCKS, feed_file_name


def get_file_dates(lines: DataFrame, feed: str, scope: Sequence[str] = ()) -> DataFrame:
    """Return the distinct dates of a feed's completed files. Only file names are read, and each is parsed once."""
    return filter_dated_feed_lines(
        lines.select(*scope, "file_name").distinct(), feed
    ).drop("file_name")


def collect_dates(dates: DataFrame) -> list[date]:
    """Collect the dates of a DataFrame with one row per ``trade_date``, in ascending order."""
    return sorted(row.trade_date for row in dates.select("trade_date").collect())


def filter_by_file_dates(
    lines: DataFrame, feed: str, days: Collection[date]
) -> DataFrame:
    """Return the lines for the given days. The predicate is on the file name, so the scan can skip all other days."""
    return lines.filter(
        in_list_sql("file_name", [feed_file_name(feed, day) for day in sorted(days)])
    )


def lines_since(lines: DataFrame, feed: str, start_date: date) -> DataFrame:
    """Return the lines dated on or after ``start_date``, using the file date or, for a misnamed file, the landing date.

    That predicate cannot be pushed down, so the scan is also bounded by the minimum file name with a matching line.
    """
    is_recent = coalesce(parse_feed_file_date(feed), to_date("landed_at")) >= start_date
    files = lines.groupBy("file_name").agg(*named_exprs(landed_at="max(landed_at)"))
    (min_file_name,) = files.filter(is_recent).agg(F.min("file_name")).first()
    return lines.filter(col("file_name") >= lit(min_file_name)).filter(is_recent)


def get_trailing_sessions(
    sessions: Sequence[date], targets: Collection[date], window_size: int
) -> list[date]:
    """Return the union of the ``window_size`` sessions ending at each target. ``sessions`` must be sorted."""
    target_set = set(targets)
    window_ends = [
        end for end, session in enumerate(sessions, 1) if session in target_set
    ]
    return sorted(
        {
            session
            for end in window_ends
            for session in sessions[max(end - window_size, 0) : end]
        }
    )


def number_sessions(sessions: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return each session with its ``session_no`` (0 for the first) and ``session_age`` (0 for the latest)."""
    return (
        sessions.groupBy(*scope)
        .agg(*named_exprs(days="sort_array(collect_set(trade_date))"))
        .selectExpr(
            *scope,
            "size(days) AS total",
            "posexplode(days) AS (session_no, trade_date)",
        )
        .selectExpr(
            *scope, "trade_date", "session_no", "total - 1 - session_no AS session_age"
        )
    )


def with_session_numbers(
    df: DataFrame, sessions: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    session_numbers = number_sessions(sessions, scope)
    return df.join(
        session_numbers if scope else broadcast(session_numbers), [*scope, "trade_date"]
    )


def get_paired_sessions(stock_lines: DataFrame, index_lines: DataFrame) -> DataFrame:
    """Return the sessions for which both feeds have a file."""
    return get_file_dates(stock_lines, STOCKS).join(
        get_file_dates(index_lines, INDICES), "trade_date", "left_semi"
    )


def get_completed_sessions(listing: DataFrame) -> DataFrame:
    """Return the dates for which a ``file_name`` listing contains both summary files."""
    file_date = coalesce(
        *(
            parse_filename_date("file_name", suffix=product.file_suffix)
            for product in PRODUCTS
        )
    )
    outputs = with_non_null_column(
        listing.select("file_name").distinct(), "trade_date", file_date
    )
    return (
        outputs.groupBy("trade_date")
        .count()
        .filter(f"count = {len(PRODUCTS)}")
        .drop("count")
    )


def _get_weekday_holidays(holidays: DataFrame) -> DataFrame:
    in_date_range = "holiday_date BETWEEN DATE '1900-01-01' AND DATE '2199-12-31'"
    return (
        holidays.filter(f"{in_date_range} AND weekday(holiday_date) < 5")
        .select("holiday_date")
        .distinct()
    )


def with_trading_day_flag(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``is_open``, which is true when ``trade_date`` is a weekday and not a holiday."""
    return (
        df.join(
            broadcast(_get_weekday_holidays(holidays)),
            expr("trade_date = holiday_date"),
            "left",
        )
        .withColumn("is_open", expr("weekday(trade_date) < 5 AND holiday_date IS NULL"))
        .drop("holiday_date")
    )


def with_previous_trading_day(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``previous_date``, the last trading day before ``trade_date``, skipping any number of consecutive holidays."""
    # ``eve`` is the weekday before a holiday. The last trading day before a holiday is the latest earlier ``eve``
    # that is not itself a holiday.
    holiday_lookup = (
        _get_weekday_holidays(holidays)
        .withColumn("eve", previous_weekday("holiday_date"))
        .agg(
            *named_exprs(closed="collect_list(holiday_date)", eves="collect_list(eve)")
        )
        .select("closed", *named_exprs(open_eves="array_except(eves, closed)"))
        .select("open_eves", *named_exprs(holiday_date="explode(closed)"))
        .select(
            "holiday_date",
            *named_exprs(
                open_eve="array_max(filter(open_eves, eve -> eve < holiday_date))"
            ),
        )
    )
    return (
        df.withColumn("previous_date", previous_weekday("trade_date"))
        .join(broadcast(holiday_lookup), expr("previous_date = holiday_date"), "left")
        .withColumn("previous_date", coalesce("open_eve", "previous_date"))
        .drop("holiday_date", "open_eve")
    )


def get_trailing_calendar_days(dates: DataFrame, num_days: int) -> DataFrame:
    """Return the ``num_days`` calendar days ending at the latest ``trade_date``, or no rows if there is no date."""
    latest = dates.agg(*named_exprs(latest="max(trade_date)"))
    return latest.select(
        *named_exprs(
            trade_date=f"explode(sequence(date_sub(latest, {num_days - 1}), latest))"
        )
    )


def summarize_landed_files(lines: DataFrame, feed: str) -> DataFrame:
    """Return the ``trade_date``, line count and latest landing time of each completed file in the feed."""
    files = lines.groupBy("file_name").agg(
        *named_exprs(lines="count(1)", landed_at="max(landed_at)")
    )
    return filter_dated_feed_lines(files, feed).drop("file_name")


def filter_dated_multi_feed_lines(lines: DataFrame) -> DataFrame:
    """Like ``quotes.filter_dated_feed_lines``, but for lines from both feeds, identified by a ``feed`` column."""
    file_date = when(
        expr(f"feed = {literal(STOCKS)}"), parse_feed_file_date(STOCKS)
    ).otherwise(parse_feed_file_date(INDICES))
    return with_non_null_column(lines, "trade_date", file_date)


def compute_feed_status(lines: DataFrame) -> DataFrame:
    """Return, per date, each feed's line count and landing time, and the index feed's lag behind the stock feed.

    This is a plain aggregation, so ``lines`` may be a streaming DataFrame.
    """
    is_stock_feed = f"feed = {literal(STOCKS)}"
    feed_aggs = named_exprs(
        stock_lines=f"count_if({is_stock_feed})",
        index_lines=f"count_if(NOT {is_stock_feed})",
        stock_landed=f"max(if({is_stock_feed}, landed_at, NULL))",
        index_landed=f"max(if({is_stock_feed}, NULL, landed_at))",
    )
    status_cols = named_exprs(
        status="CASE WHEN index_lines = 0 THEN 'no_index' WHEN stock_lines = 0 THEN 'no_stocks' ELSE 'ready' END",
        wait_seconds="bigint(index_landed - stock_landed)",
    )
    return (
        filter_dated_multi_feed_lines(lines)
        .groupBy("trade_date")
        .agg(*feed_aggs)
        .select("*", *status_cols)
    )
