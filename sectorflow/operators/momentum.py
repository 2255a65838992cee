"""Turnover momentum: ratios of short to long moving averages. A ratio above 1 signals inflow.

Each average uses the latest rows of a series, limited to the last ``MAX_WINDOW`` market sessions.
Gaps are not zero-filled, and the averages reset after a long gap.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from sectorflow.functions.expressions import named_exprs, in_list_sql
from sectorflow.functions.numbers import three_decimals
from sectorflow.operators.sessions import with_session_numbers

RATIOS = {"ratio_5_20": (5, 20), "ratio_3_10": (3, 10)}
WINDOWS = sorted(length for pair in RATIOS.values() for length in pair)
MAX_WINDOW = WINDOWS[-1]
MEASURES = ["turnover", *(f"ma_{length}" for length in WINDOWS), *RATIOS]


def compute_daily_turnover(
    subtotals: DataFrame, keys: Sequence[str] = ("sector",), column: str = "turnover"
) -> DataFrame:
    """Sum turnover per session and key, excluding stale rows so that a snapshot saved twice is not double-counted."""
    current_rows = subtotals.filter("is_current").repartition(*keys)
    return current_rows.groupBy("trade_date", *keys).agg(
        *named_exprs(turnover=f"sum({column})")
    )


def with_moving_averages(
    series: DataFrame, keys: Sequence[str], windows: Sequence[int] = WINDOWS
) -> DataFrame:
    """Add ``ma_<n>`` columns using a single sort. Expects one ``turnover`` per key and ``session_no``."""
    *shorter_windows, max_window = sorted(windows)
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY session_no"
    lookback_spec = f"({window_spec} RANGE {max_window - 1} PRECEDING)"
    sums = {
        f"sum_{n}": f"sum(turnover) OVER ({window_spec} ROWS {n - 1} PRECEDING)"
        for n in shorter_windows
    }
    sums |= {
        "horizon_sum": f"sum(turnover) OVER {lookback_spec}",
        "horizon_rows": f"count(1) OVER {lookback_spec}",
    }
    lookback_mean = "horizon_sum / horizon_rows"
    means = {
        f"ma_{n}": f"if(horizon_rows >= {n}, sum_{n} / {n}, {lookback_mean})"
        for n in shorter_windows
    }
    means[f"ma_{max_window}"] = lookback_mean
    return series.select("*", *named_exprs(**sums)).select(
        *series.columns, *named_exprs(**means)
    )


def with_ratios(averages: DataFrame, as_published: bool = True) -> DataFrame:
    """Add both ratios, null where the long average is 0. If ``as_published``, round them to three decimals."""
    to_column = three_decimals if as_published else expr
    return averages.withColumns(
        {
            name: to_column(f"try_divide(ma_{short}, ma_{long})")
            for name, (short, long) in RATIOS.items()
        }
    )


def summarize_momentum(
    subtotals: DataFrame,
    sessions: DataFrame,
    keys: Sequence[str] = ("sector",),
    scope: Sequence[str] = (),
) -> DataFrame:
    """Compute the momentum summary per session and key from subtotals that include ``is_current``."""
    series_keys = [*scope, *keys]
    daily_turnover = with_session_numbers(
        compute_daily_turnover(subtotals, series_keys), sessions, scope
    )
    return with_ratios(with_moving_averages(daily_turnover, series_keys)).select(
        *scope, "trade_date", *keys, *MEASURES
    )


def compute_stock_momentum(daily_quotes: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add session numbers, moving averages and unrounded ratios to daily stock quotes."""
    averages = with_moving_averages(
        with_session_numbers(daily_quotes, sessions), ["stock_id"]
    )
    return with_ratios(averages, as_published=False)


def compute_company_momentum(daily_quotes: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute moving averages and unrounded ratios of daily turnover summed by ``company_id``."""
    daily_turnover = daily_quotes.groupBy("company_id", "trade_date").agg(
        *named_exprs(listings="count(1)", turnover="sum(turnover)")
    )
    averages = with_moving_averages(
        with_session_numbers(daily_turnover, sessions), ["company_id"]
    )
    return with_ratios(averages, as_published=False).select(
        "company_id", "trade_date", "listings", *MEASURES
    )


def get_lookbacks_at_landing(
    landings: DataFrame, sessions: Collection[date] | None = None
) -> DataFrame:
    """Return each session's lookback window as of the time its file landed, optionally only for ``sessions``.

    ``horizon`` lists the session and the latest earlier sessions that had landed by then, newest first.
    ``late_sessions`` counts those still missing from its true lookback window, and ``outstanding`` counts all
    earlier sessions still missing. There is one landing per date, so the calendar bounds the collected array.
    """
    landed_files = "filter(earlier, file -> file.landed_at <= landed_at)"
    late_files = (
        f"filter(slice(earlier, 1, {MAX_WINDOW}), file -> file.landed_at > landed_at)"
    )
    return (
        landings.agg(
            *named_exprs(
                files="sort_array(collect_list(struct(trade_date, landed_at)), false)"
            )
        )
        .selectExpr("files", "posexplode(files) AS (newer, own)")
        .filter("true" if sessions is None else in_list_sql("own.trade_date", sessions))
        .select("own.*", *named_exprs(earlier="slice(files, newer + 1, size(files))"))
        .select(
            "trade_date",
            "earlier",
            *named_exprs(known=landed_files, late_sessions=f"size({late_files})"),
        )
        .select(
            "trade_date",
            "late_sessions",
            *named_exprs(
                horizon=f"slice(known, 1, {MAX_WINDOW}).trade_date",
                outstanding="size(earlier) - size(known)",
            ),
        )
    )


def compute_momentum_over_lookbacks(
    daily_turnover: DataFrame, lookbacks: DataFrame
) -> DataFrame:
    """Compute the momentum summary from daily sector turnover, using each session's own lookback (``horizon``)."""
    # Safe to broadcast: at most MAX_WINDOW rows per calendar day.
    lookback_dates = lookbacks.selectExpr(
        "trade_date AS session", "posexplode(horizon) AS (age, trade_date)"
    )
    return compute_momentum_by_age(
        daily_turnover.join(broadcast(lookback_dates), "trade_date")
    )


def compute_momentum_by_age(
    turnover_by_age: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute the momentum summary from each sector's ``turnover`` at each ``age`` in the lookback of a ``session``."""
    history = (
        turnover_by_age.groupBy(*scope, "session", "sector")
        .agg(
            *named_exprs(
                newest="min(age)",
                recent="sort_array(collect_list(struct(age, turnover))).turnover",
            )
        )
        .filter("newest = 0")
    )
    # Sum oldest first, as a window function does, so floating-point results match summarize_momentum exactly.
    sum_template = (
        "aggregate(reverse(slice(recent, 1, {n})), 0D, (total, day) -> total + day)"
    )
    means = {
        f"ma_{n}": f"{sum_template.format(n=n)} / least(size(recent), {n})"
        for n in WINDOWS
    }
    return with_ratios(
        history.select(
            *scope,
            *named_exprs(trade_date="session"),
            "sector",
            *named_exprs(turnover="recent[0]", **means),
        )
    )


def find_restatements(daily_turnover: DataFrame, landings: DataFrame) -> DataFrame:
    """Return the ratios whose value as of landing time differs from their value on the current data."""
    lookbacks = get_lookbacks_at_landing(landings)
    logged = compute_momentum_over_lookbacks(daily_turnover, lookbacks).select(
        "trade_date",
        "sector",
        *named_exprs(logged_5_20="ratio_5_20", logged_3_10="ratio_3_10"),
    )
    restated = with_ratios(
        with_moving_averages(with_session_numbers(daily_turnover, landings), ["sector"])
    )
    return (
        logged.join(restated, ["trade_date", "sector"])
        .filter("NOT (logged_5_20 <=> ratio_5_20 AND logged_3_10 <=> ratio_3_10)")
        .join(broadcast(lookbacks), "trade_date")
        .selectExpr(
            "trade_date",
            "sector",
            "logged_5_20",
            "ratio_5_20 AS restated_5_20",
            "logged_3_10",
            "ratio_3_10 AS restated_3_10",
            "late_sessions",
        )
    )
