"""Data quality audits that report feed errors the summaries tolerate silently."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when, xxhash64

from sectorflow.functions.dates import compact_date, parse_feed_file_date
from sectorflow.functions.expressions import array_literal_sql, literal, named_exprs
from sectorflow.functions.market import weighted_mean
from sectorflow.functions.numbers import grouped_number, market_cap, number
from sectorflow.operators.groups import aggregate_id_bitmaps
from sectorflow.operators.quotes import (
    IS_CURRENT,
    IS_PSEUDO_STOCK,
    IS_MISSING_SECTOR,
    filter_dated_feed_lines,
)
from sectorflow.operators.sessions import (
    get_trailing_calendar_days,
    summarize_landed_files,
    with_trading_day_flag,
    with_session_numbers,
)
from sectorflow.sources.scratch import materialize
from sectorflow.sources.tables import STOCK_COLUMNS
from sectorflow.vocabulary import INDICES, STOCKS


def audit_feed_calendar(
    stock_lines: DataFrame, index_lines: DataFrame, holidays: DataFrame, num_days: int
) -> DataFrame:
    """Check each feed's daily line count against the trading calendar for the last ``num_days`` days."""
    stock_files, index_files = (
        summarize_landed_files(lines, feed).select(
            *named_exprs(feed=literal(feed)), "trade_date", "lines"
        )
        for feed, lines in ((STOCKS, stock_lines), (INDICES, index_lines))
    )
    files = stock_files.unionByName(index_files)
    calendar = with_trading_day_flag(
        get_trailing_calendar_days(files, num_days), holidays
    )
    status_sql = "if(is_open, if(lines > 0, 'present', 'missing'), if(lines > 0, 'unexpected', 'closed'))"
    return (
        calendar.select(
            "*", *named_exprs(feed=f"explode({array_literal_sql([STOCKS, INDICES])})")
        )
        .join(files, ["feed", "trade_date"], "left")
        .select(
            "feed",
            *named_exprs(
                calendar_date="trade_date",
                lines="coalesce(lines, 0)",
                status=status_sql,
            ),
        )
    )


def count_file_errors(lines: DataFrame) -> DataFrame:
    """Count the lines with each type of error per stock file, including incomplete files."""
    parsed = lines.withColumns(
        {
            "is_current": expr(IS_CURRENT),
            "row_date": compact_date("row_date"),
            "market_cap": market_cap("market_cap"),
            "change_pct": number("change_pct"),
            "comma_turnover": when(
                expr("contains(turnover, ',')"), grouped_number("turnover")
            ),
        }
    )
    count_aggs = {
        "lines": "count(1)",
        "pseudo_lines": f"count_if({IS_PSEUDO_STOCK})",
        "blank_sectors": f"count_if({IS_MISSING_SECTOR})",
        "bad_dates": "count_if(row_date IS NULL)",
        "stale_dates": "count_if(row_date IS NOT NULL AND NOT is_current)",
        "missing_caps": "count_if(market_cap IS NULL)",
        "missing_pcts": "count_if(change_pct IS NULL)",
        "comma_turnovers": "count(comma_turnover)",
    }
    partial_aggs = {
        **count_aggs,
        "with_id": "count(stock_id)",
        "last": "max(landed_at)",
    }
    total_aggs = {name: f"sum({name})" for name in count_aggs}
    return (
        aggregate_id_bitmaps(parsed, ["file_name"], "stock_id", **partial_aggs)
        .groupBy("file_name")
        .agg(
            *named_exprs(
                **total_aggs,
                repeated_ids="sum(with_id - ids)",
                landed_on="date(max(last))",
            )
        )
        .withColumn("file_date", parse_feed_file_date(STOCKS))
        .withColumn("stale_dates", expr("if(file_date IS NULL, 0, stale_dates)"))
        .select(
            "file_name",
            "file_date",
            *count_aggs,
            "repeated_ids",
            *named_exprs(days_late="datediff(landed_on, file_date)"),
        )
    )


def _count_carried_over_lines(lines: DataFrame, sessions: DataFrame) -> DataFrame:
    """Count each session's lines that duplicate a line of the previous session, and how many match one-to-one.

    Identical lines have the same date field, so the line must be stale in at least one of the two sessions. Stale
    lines are rare, so only lines that share a hash with a stale line are grouped and compared on all columns.
    """
    content_columns = ["stock_id", *STOCK_COLUMNS]
    hashed = lines.withColumn("content_hash", xxhash64(*content_columns))
    stale_hashes = materialize(
        hashed.filter(f"NOT {IS_CURRENT}").select("content_hash").distinct()
    )
    candidates = hashed.join(stale_hashes, "content_hash", "left_semi")
    line_counts = filter_dated_feed_lines(
        candidates.groupBy("file_name", *content_columns).agg(
            *named_exprs(lines="count(1)")
        ),
        STOCKS,
    )
    content_window = f"(PARTITION BY {', '.join(content_columns)} ORDER BY session_no)"
    previous_count_sql = f"if(lag(session_no) OVER {content_window} = session_no - 1, lag(lines) OVER {content_window}, 0)"
    return (
        with_session_numbers(line_counts, sessions)
        .withColumn("in_previous", expr(previous_count_sql))
        .groupBy("trade_date")
        .agg(
            *named_exprs(
                carried="sum(if(in_previous > 0, lines, 0))",
                paired="sum(least(in_previous, lines))",
            )
        )
    )


def compute_snapshot_overlap(lines: DataFrame) -> DataFrame:
    """Count the lines each session shares with the previous one, and flag sessions that are exact duplicates."""
    mode_date_sql = "max_by(day, if(day IS NULL, NULL, struct(lines, day)))"
    sessions = materialize(
        filter_dated_feed_lines(lines.groupBy("file_name", "row_date").count(), STOCKS)
        .groupBy("trade_date", compact_date("row_date").alias("day"))
        .agg(*named_exprs(lines="sum(count)"))
        .groupBy("trade_date")
        .agg(*named_exprs(lines="sum(lines)", content_date=mode_date_sql))
    )
    numbered_sessions = with_session_numbers(sessions, sessions)
    previous_sessions = numbered_sessions.select(
        *named_exprs(
            session_no="session_no + 1",
            previous_session="trade_date",
            previous_lines="lines",
        )
    )
    return (
        numbered_sessions.join(previous_sessions, "session_no", "left")
        .join(_count_carried_over_lines(lines, sessions), "trade_date", "left")
        .selectExpr(
            "trade_date",
            "previous_session",
            "lines",
            "coalesce(carried, 0) AS carried_lines",
            "paired <=> lines AND paired <=> previous_lines AS is_copy",
            "content_date",
        )
    )


def summarize_sector_usage(quotes: DataFrame) -> DataFrame:
    """Return the row, stock and session counts, date range and total turnover for each sector name."""
    stock_counts = (
        aggregate_id_bitmaps(quotes, ["sector"], "stock_id")
        .groupBy("sector")
        .agg(*named_exprs(stocks="sum(ids)"))
    )
    usage = (
        quotes.groupBy("sector", "trade_date")
        .agg(*named_exprs(quote_rows="count(1)", turnover="sum(turnover)"))
        .groupBy("sector")
        .agg(
            *named_exprs(
                quote_rows="sum(quote_rows)",
                sessions="count(1)",
                turnover="sum(turnover)",
            ),
            *named_exprs(
                first_session="min(trade_date)", last_session="max(trade_date)"
            ),
        )
    )
    columns = [
        "sector",
        "quote_rows",
        "stocks",
        "sessions",
        "first_session",
        "last_session",
        "turnover",
    ]
    return usage.join(stock_counts, "sector").select(*columns)


def compute_turnover_breakdown(subtotals: DataFrame) -> DataFrame:
    """Break down daily sector turnover by number format (plain or with commas) and freshness (stale or current)."""
    return subtotals.groupBy("trade_date", "sector").agg(
        *named_exprs(
            plain_turnover="sum(turnover_plain)",
            comma_turnover="sum(turnover_comma)",
            stale_turnover="sum(if(is_current, 0D, turnover))",
            current_turnover="sum(if(is_current, turnover, 0D))",
        )
    )


def compute_tracking_error(
    subtotals: DataFrame, index_returns: DataFrame, window: int = 20
) -> DataFrame:
    """Compute the gap between each sector's cap-weighted return and its index return, and the rolling mean absolute gap."""
    rolling_window = (
        f"(PARTITION BY sector ORDER BY trade_date ROWS {window - 1} PRECEDING)"
    )
    return (
        subtotals.repartition("sector")
        .groupBy("trade_date", "sector")
        .agg(weighted_mean("cap_change", "market_cap").alias("own_return"))
        .join(index_returns.drop("is_fresh"), ["trade_date", "sector"], "left")
        .withColumn("gap", expr("own_return - index_return"))
        .withColumn("mean_abs_gap", expr(f"avg(abs(gap)) OVER {rolling_window}"))
    )
