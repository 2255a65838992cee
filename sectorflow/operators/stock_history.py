"""Per-stock time series operators. Windows run over stock days, which have at most one row per stock and date."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from sectorflow.functions.expressions import named_exprs
from sectorflow.functions.market import cap_band
from sectorflow.functions.workers import register_pickle_by_value

register_pickle_by_value(__name__)

SURGE_LOOKBACK = 20

_MASTER_COLUMNS = [
    "last_session",
    "line_id",
    "stock_name",
    "market",
    "sector",
    "price",
    "market_cap",
    "cap_band",
]
_STOCK_WINDOW = "PARTITION BY stock_id ORDER BY trade_date"


def count_band_transitions(stock_days: DataFrame) -> DataFrame:
    """Count transitions between market cap bands per month and sector, ignoring days without a positive cap."""
    return (
        stock_days.where("market_cap > 0")
        .withColumn("to_band", cap_band("market_cap"))
        .withColumn("from_band", expr(f"lag(to_band) OVER ({_STOCK_WINDOW})"))
        .where("from_band != to_band")
        .groupBy(
            *named_exprs(month_start="trunc(trade_date, 'month')"),
            "sector",
            "from_band",
            "to_band",
        )
        .agg(
            *named_exprs(
                moves="count(1)",
                stocks="count(DISTINCT stock_id)",
                turnover="sum(turnover)",
            )
        )
    )


def versions(stock_days: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Build an SCD Type 2 history: one row per run of a stock's days with equal attributes, valid until the next run."""
    has_changed = " OR ".join(
        f"NOT {name} <=> lag({name}) OVER ({_STOCK_WINDOW})" for name in attributes
    )
    version_starts = stock_days.select(
        "*",
        *named_exprs(
            day_no=f"row_number() OVER ({_STOCK_WINDOW})", changed=has_changed
        ),
        *named_exprs(all_days="count(1) OVER (PARTITION BY stock_id)"),
    ).where("day_no = 1 OR changed")
    return version_starts.select(
        "stock_id",
        *named_exprs(version_no=f"row_number() OVER ({_STOCK_WINDOW})"),
        *attributes,
        *named_exprs(
            valid_from="trade_date",
            valid_to=f"lead(trade_date) OVER ({_STOCK_WINDOW})",
            stock_days=f"coalesce(lead(day_no) OVER ({_STOCK_WINDOW}), all_days + 1) - day_no",
        ),
    )


def _partition_and_sort_by_stock(stock_days: DataFrame) -> DataFrame:
    return stock_days.repartition("stock_id").sortWithinPartitions(
        "stock_id", "trade_date"
    )


def _compute_ema_batches(
    batches: Iterator[pd.DataFrame], spans: Sequence[int]
) -> Iterator[pd.DataFrame]:
    """Compute EMAs over rows sorted by stock and date, seeding each batch with the previous batch's last row."""
    last_row = None
    for batch in batches:
        for span in spans:
            series = batch[["stock_id", "turnover"]]
            if last_row is not None:
                seed = last_row[["stock_id", f"ema_{span}"]].set_axis(
                    series.columns, axis=1
                )
                series = pd.concat([seed, series], ignore_index=True)
            ema = (
                series.groupby("stock_id")["turnover"]
                .ewm(span=span, adjust=False)
                .mean()
            )
            batch[f"ema_{span}"] = ema.to_numpy()[len(series) - len(batch) :]
        last_row = batch.tail(1)
        yield batch


def with_turnover_ema(
    stock_days: DataFrame, spans: Sequence[int] = (5, 20)
) -> DataFrame:
    """Add ``ema_<span>``, the exponential moving average of turnover over each stock's full history.

    Each value depends on the previous one, which window functions cannot express, so this step runs in pandas.
    """
    series = stock_days.select("stock_id", "trade_date", "turnover")
    schema = ", ".join(
        [series.schema.toDDL(), *(f"ema_{span} double" for span in spans)]
    )
    return _partition_and_sort_by_stock(series).mapInPandas(
        lambda batches: _compute_ema_batches(batches, spans), schema
    )


def _add_lookback_stats(
    batches: Iterator[pa.RecordBatch], lookback: int, max_lag: int
) -> Iterator[pa.RecordBatch]:
    """Add the row count and turnover sum of each day's lookback window to rows sorted by stock and date."""
    carryover = []
    for batch in batches:
        table = pa.Table.from_batches([*carryover, batch])
        stock_ids, landed_at, turnover = (
            table[name].to_numpy() for name in ("stock_id", "landed_at", "turnover")
        )
        counts = np.zeros(len(table), np.int64)
        totals = np.zeros(len(table))
        for lag in range(1, max_lag + 1):
            current = slice(lag, None)
            lagged = slice(None, -lag)
            in_window = (
                (stock_ids[lagged] == stock_ids[current])
                & (landed_at[lagged] <= landed_at[current])
                & (counts[current] < lookback)
            )
            counts[current] += in_window
            totals[current] += np.where(in_window, turnover[lagged], 0)
        batch_slice = slice(len(table) - len(batch), None)
        yield batch.append_column("known", pa.array(counts[batch_slice])).append_column(
            "total", pa.array(totals[batch_slice])
        )
        carryover = table[-max_lag:].to_batches()


def detect_surges(
    stock_days: DataFrame,
    max_late_sessions: int,
    lookback: int = SURGE_LOOKBACK,
    factor: float = 3,
) -> DataFrame:
    """Return the days whose turnover is at least ``factor`` times the stock's mean over the prior ``lookback`` days.

    The mean is point-in-time: it only uses earlier days whose ``landed_at`` is not after the current day's.
    ``max_late_sessions`` is the maximum number of earlier sessions that land after any one day, so scanning that many
    extra rows covers every lookback window. A window frame cannot depend on the current row in this way, so the
    lookback is computed in NumPy.
    """
    schema = f"{stock_days.schema.toDDL()}, known bigint, total double"
    return (
        _partition_and_sort_by_stock(stock_days)
        .mapInArrow(
            lambda batches: _add_lookback_stats(
                batches, lookback, lookback + max_late_sessions
            ),
            schema,
        )
        .where(
            f"known = {lookback} AND total > 0 AND {lookback} * turnover >= {factor} * total"
        )
        .select(
            "stock_id",
            "trade_date",
            "sector",
            "turnover",
            *named_exprs(usual_turnover=f"total / {lookback}"),
        )
        .withColumn("surge", expr("turnover / usual_turnover"))
    )


def to_master_rows(stock_rows: DataFrame) -> DataFrame:
    """Convert each current stock row with a non-null ``stock_id`` to a single-session master row."""
    session_cols = {
        name: col("trade_date") for name in ("first_session", "last_session")
    }
    valid_rows = stock_rows.where("is_current AND stock_id IS NOT NULL")
    return valid_rows.withColumns(session_cols).select(
        "stock_id", "first_session", *_MASTER_COLUMNS
    )


def merge_master_rows(master_rows: DataFrame) -> DataFrame:
    """Merge master rows into one per stock. The result is unaffected by row order or duplicates."""
    latest_record = (
        f"max_by(struct({', '.join(_MASTER_COLUMNS)}), struct(last_session, line_id))"
    )
    merged = master_rows.groupBy("stock_id").agg(
        *named_exprs(first_session="min(first_session)", newest=latest_record)
    )
    return merged.select("stock_id", "first_session", "newest.*")
