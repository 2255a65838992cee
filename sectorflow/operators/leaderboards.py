"""Leaderboards: each book's best and worst sectors by return and by turnover ratio.

An entry's *streak* compares a sector with its own history, not with other sectors. It counts the sector's
latest consecutive lines whose value is among its five highest (top) or lowest (bottom). For how long a
sector actually stayed on a leaderboard, see ``find_leaderboard_runs``.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sectorflow.functions.dates import CALENDAR_DAYS
from sectorflow.functions.expressions import literal, named_exprs
from sectorflow.functions.market import advance_ratio
from sectorflow.operators.groups import (
    LEADERBOARD_SIZE,
    GroupLookup,
    first_rows,
    join_lookup,
    find_skewed_keys,
    with_row_numbers,
    explode_sides,
    get_shuffle_partitions,
    select_top_and_bottom,
)
from sectorflow.operators.logs import LOG_KEYS
from sectorflow.sources.scratch import materialize

RETURN_METRIC = "return_pct"
RATIO_METRIC = "ratio_5_20"

_SERIES_KEYS = ["book_id", "metric", "sector"]
_SIDE_KEYS = [*_SERIES_KEYS, "side"]
_LEADERBOARD_KEYS = ["book_id", "trade_date", "metric", "side"]
_SERIES_WINDOW = f"PARTITION BY {', '.join(_SERIES_KEYS)}"
_CHRONOLOGICAL_WINDOW = f"{_SERIES_WINDOW}, side ORDER BY trade_date, line_id DESC"
_PRECEDING_WINDOW = (
    f"({_CHRONOLOGICAL_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)
_IS_RETURN = f"metric = {literal(RETURN_METRIC)}"
_NEGATIVE_INFINITY = "double('-inf')"
# Within a date, the lowest line_id is the most recent. Encoding this order as a single number avoids a sort.
_RECENCY = f"CAST(unix_date(trade_date) AS DECIMAL(6)) * {2**64}BD - line_id"


def union_metric_lines(totals: DataFrame, momentum: DataFrame) -> DataFrame:
    """Union the books' typed total rows and momentum lines into one table of ``metric`` and ``metric_value``."""
    returns, ratios = (
        lines.select(
            "*",
            *named_exprs(metric=literal(metric), metric_value=metric, stands_for="1L"),
        )
        for lines, metric in ((totals, RETURN_METRIC), (momentum, RATIO_METRIC))
    )
    shared_cols = [*LOG_KEYS, "line_id", "metric", "metric_value", "stands_for"]
    count_cols = named_exprs(
        advancers="bigint(advancers)", decliners="bigint(decliners)"
    )
    return returns.select(*shared_cols, *count_cols).unionByName(
        ratios.select(*shared_cols), allowMissingColumns=True
    )


def compact_long_series(
    lines: DataFrame, size: int = LEADERBOARD_SIZE, longest: int = CALENDAR_DAYS
) -> DataFrame:
    """Compact each oversized series to fit one window partition, without changing any leaderboard or streak.

    A series can exceed the number of calendar days only through duplicate keys. Within a date, only the highest and
    lowest ``size`` lines can enter a leaderboard or set a streak threshold. At most ``size`` distinct values meet that
    threshold, so a streak can only end at the first line of one of the first ``size + 1`` distinct values. These lines
    and the last one are kept, and ``stands_for`` counts each retained line plus the lines dropped just before it.
    """
    long_series = (
        lines.groupBy(*_SERIES_KEYS).count().filter(f"count > {longest}").drop("count")
    )
    if long_series.isEmpty():
        return lines
    long_series = materialize(long_series)
    day_keys = [*_SERIES_KEYS, "trade_date"]
    numbered = materialize(
        with_row_numbers(
            materialize(lines.join(long_series, _SERIES_KEYS, "left_semi")), day_keys
        )
    )
    first_per_value = first_rows(numbered, [*day_keys, "metric_value"], "row_no", 1)
    required_subsets = [
        first_rows(numbered, day_keys, "metric_value DESC NULLS LAST, row_no", size),
        first_rows(numbered, day_keys, "metric_value ASC NULLS LAST, row_no", size),
        first_rows(first_per_value, day_keys, "row_no", size + 1),
        first_rows(numbered, day_keys, "row_no DESC", 1),
    ]
    weight_sql = f"row_no - lag(row_no, 1, 0) OVER (PARTITION BY {', '.join(day_keys)} ORDER BY row_no)"
    retained = (
        reduce(DataFrame.unionByName, required_subsets)
        .drop("place")
        .dropDuplicates([*day_keys, "row_no"])
    )
    compacted = retained.withColumn("stands_for", expr(weight_sql)).drop("row_no")
    return materialize(
        lines.join(long_series, _SERIES_KEYS, "left_anti").unionByName(compacted)
    )


def _entries(scored_lines: DataFrame, size: int) -> DataFrame:
    return first_rows(
        scored_lines, _LEADERBOARD_KEYS, "score DESC NULLS LAST, sector, line_id", size
    )


def _to_leaderboards(entries: DataFrame) -> DataFrame:
    return entries.select(
        *_LEADERBOARD_KEYS,
        "place",
        "sector",
        "metric_value",
        *named_exprs(
            streak="int(streak)", advancers="advancers", total="advancers + decliners"
        ),
        advance_ratio().alias("advance_ratio"),
    )


def _select_top_lines(scored_lines: DataFrame, size: int) -> DataFrame:
    return first_rows(scored_lines, _SIDE_KEYS, "score DESC NULLS LAST", size)


def _with_last_streak_break(
    scored_lines: DataFrame, best: DataFrame, join_hint: str = "merge"
) -> DataFrame:
    """Add ``last_break``, the recency of the series' latest line below its threshold (its lowest score in ``best``).

    The joins use an explicit ``join_hint``. Otherwise the planner estimates from file size, where millions of lines
    take only a few megabytes, and would broadcast the lines themselves.
    """
    thresholds = best.groupBy(*_SIDE_KEYS).agg(*named_exprs(bar="min(score)"))
    last_break = named_exprs(last_break=f"max(if(score >= bar, NULL, {_RECENCY}))")
    breaks = (
        join_lookup(scored_lines, thresholds.hint(join_hint), _SIDE_KEYS)
        .groupBy(*_SIDE_KEYS)
        .agg(*last_break)
    )
    return join_lookup(scored_lines, breaks.hint(join_hint), _SIDE_KEYS)


def _compute_final_streaks(
    scored_lines: DataFrame, size: int, join_hint: str = "merge"
) -> DataFrame:
    """Compute the final ``streak`` and ``last_date`` per series and side, without collecting or sorting a full series.

    The threshold is the ``size``-th best score, and the streak counts the lines after the latest line below it.
    """
    streak_sql = f"sum(if({_RECENCY} < last_break, 0, stands_for)) - count_if({_RECENCY} = last_break)"
    with_last_break = _with_last_streak_break(
        scored_lines, _select_top_lines(scored_lines, size), join_hint
    )
    return with_last_break.groupBy(*_SIDE_KEYS).agg(
        *named_exprs(last_date="max(trade_date)", streak=streak_sql)
    )


def decisive_lines(lines: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Prune each series to the lines needed for the latest leaderboards and streaks, even after more lines are added.

    New lines never lower a threshold, so a streak break is permanent. Keep each side's best lines, the lines from its
    last break onward, and lines no older than the book's latest total row, which may still enter a leaderboard.
    """
    scored_lines = explode_sides(lines, "metric_value")
    top_lines = materialize(_select_top_lines(scored_lines, size))
    streak_lines = _with_last_streak_break(scored_lines, top_lines).filter(
        f"({_RECENCY} < last_break) IS NOT TRUE"
    )
    latest_dates = (
        lines.filter(_IS_RETURN)
        .groupBy("book_id")
        .agg(*named_exprs(latest="max(trade_date)"))
    )
    recent_lines = join_lookup(lines, latest_dates, ["book_id"], "left").filter(
        "(trade_date < latest) IS NOT TRUE"
    )
    return reduce(
        DataFrame.union,
        (df.select(*lines.columns) for df in (top_lines, streak_lines, recent_lines)),
    ).distinct()


def streaks(lines: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Compute the top and bottom streaks of every sector and metric, as of the sector's own last date."""
    side_aggs = {
        f"{side}_streak": f"int(max(if(side = '{side}', streak, NULL)))"
        for side in ("top", "bottom")
    }
    per_side = _compute_final_streaks(explode_sides(lines, "metric_value"), size)
    return per_side.groupBy(*_SERIES_KEYS).agg(
        *named_exprs(last_date="max(last_date)", **side_aggs)
    )


def latest_boards(lines: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Build the four leaderboards for each book's latest date with total rows, computing streaks only for their entries."""
    latest_dates = (
        lines.filter(_IS_RETURN)
        .groupBy("book_id")
        .agg(*named_exprs(trade_date="max(trade_date)"))
    )
    candidates = explode_sides(
        GroupLookup(latest_dates, latest_dates.columns).filter(lines), "metric_value"
    )
    entries = GroupLookup(_entries(candidates, size), _SIDE_KEYS)
    entry_history = entries.filter(explode_sides(lines, "metric_value"))
    # Budget for four tables: entries, thresholds, breaks and streaks, each with at most one row per entry.
    join_hint = entries.strategy(tables=4)
    return _to_leaderboards(
        entries.frame.join(
            _compute_final_streaks(entry_history, size, join_hint).hint(join_hint),
            _SIDE_KEYS,
        )
    )


def _with_running_threshold(series: DataFrame, size: int) -> DataFrame:
    """Add the threshold ``bar``: the ``size``-th highest score so far, or negative infinity while there are fewer.

    The running k-th highest is the running maximum of each score capped at the (k-1)-th highest before it.
    """
    score_sql = f"coalesce(score, {_NEGATIVE_INFINITY})"
    series = series.withColumn("bar", expr(score_sql))
    for _ in range(size - 1):
        series = series.withColumn(
            "bar",
            expr(
                f"least({score_sql}, coalesce(max(bar) OVER {_PRECEDING_WINDOW}, {_NEGATIVE_INFINITY}))"
            ),
        )
    return series.withColumn("bar", expr(f"max(bar) OVER ({_CHRONOLOGICAL_WINDOW})"))


def _with_running_streak(series: DataFrame, size: int) -> DataFrame:
    """Add ``streak`` as of each line's date, in a single chronological pass over the series.

    The threshold never decreases, so a streak break is permanent. When the threshold rises, exactly ``size`` lines
    meet it, so any new break is among the last ``size + 1`` lines.
    """

    def break_position_sql(offset: int) -> str:
        score_sql, position_sql = (
            f"lag({column}, {offset}) OVER ({_CHRONOLOGICAL_WINDOW})"
            for column in ("score", "position")
        )
        return f"if({score_sql} >= bar, NULL, {position_sql})"

    cumulative_window = f"({_SERIES_WINDOW}, side ORDER BY trade_date)"
    return (
        _with_running_threshold(series, size)
        .withColumn(
            "position",
            expr(f"coalesce(sum(stands_for) OVER {_PRECEDING_WINDOW}, 0) + 1"),
        )
        .withColumn(
            "last_break",
            expr(f"greatest(0, {', '.join(map(break_position_sql, range(size + 1)))})"),
        )
        .withColumn(
            "streak",
            expr(
                f"sum(stands_for) OVER {cumulative_window} - max(last_break) OVER {cumulative_window}"
            ),
        )
    )


def split_books_by_size(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into those of books that fit in a single task and those of larger books.

    A small book never exceeds the length limit for a single series, so the largest group per task does not grow.
    """
    large_books = find_skewed_keys(lines, ["book_id"], CALENDAR_DAYS)
    return (
        (large_books.filter(lines, "left_anti"), large_books.filter(lines))
        if large_books
        else (lines, lines.limit(0))
    )


def replayed_boards(
    lines: DataFrame, size: int = LEADERBOARD_SIZE, whole_books: bool = False
) -> DataFrame:
    """Build point-in-time leaderboards for every date with total rows, using only the lines up to that date.

    Lines are shuffled by series, then by leaderboard, then by date. If each book fits in one task, set ``whole_books``
    so that a single shuffle serves all three steps.
    """
    # Partitioning by book is more skewed than by series, so double the partition count to keep the largest one small.
    repartitioned = (
        lines.repartition(2 * get_shuffle_partitions(lines), "book_id")
        if whole_books
        else lines.repartition(*_SERIES_KEYS)
    )
    series = explode_sides(repartitioned, "metric_value")
    leaderboards = _to_leaderboards(_entries(_with_running_streak(series, size), size))
    has_totals = expr(f"bool_or({_IS_RETURN}) OVER (PARTITION BY book_id, trade_date)")
    return (
        leaderboards.withColumn("has_totals", has_totals)
        .filter("has_totals")
        .drop("has_totals")
    )


def find_leaderboard_runs(totals: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the runs of a book's consecutive dates on which a sector ranks in the top or bottom by return.

    After the top-N filter a book has at most ``2 * size`` rows per date, so the per-book windows are bounded.
    """
    returns = totals.groupBy(*LOG_KEYS).agg(
        *named_exprs(
            return_pct="max_by(return_pct, if(return_pct IS NULL, NULL, line_id))"
        )
    )
    date_no_sql = "dense_rank() OVER (PARTITION BY book_id ORDER BY trade_date DESC)"
    entry_no_sql = "row_number() OVER (PARTITION BY book_id, side, sector ORDER BY trade_date DESC)"
    return (
        select_top_and_bottom(
            returns.filter("return_pct IS NOT NULL"),
            ["book_id", "trade_date"],
            "return_pct",
            size,
        )
        .withColumn("date_no", expr(date_no_sql))
        .withColumn("run", expr(f"date_no - {entry_no_sql}"))
        .groupBy("book_id", "side", "sector", "run")
        .agg(
            *named_exprs(
                first_date="min(trade_date)",
                last_date="max(trade_date)",
                run_length="int(count(1))",
                is_open="min(date_no) = 1",
            )
        )
        .drop("run")
    )
