"""Compare prices with the previous close to find mismatches and adjust for splits, which cause most large ones."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, desc, expr, lag, lit, product, when

from sectorflow.operators.sessions import (
    with_trading_day_flag,
    with_previous_trading_day,
)


def with_previous_close(daily_quotes: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add the previous trading day as ``previous_date``, and ``previous_price`` if the stock was quoted that day."""
    preceding_window = "(PARTITION BY stock_id ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    last_trading_day_quote = f"last(if(is_open, struct(trade_date, price), NULL)) IGNORE NULLS OVER {preceding_window}"
    return (
        with_previous_trading_day(
            with_trading_day_flag(daily_quotes, holidays), holidays
        )
        .withColumn("quote", expr(last_trading_day_quote))
        .withColumn(
            "previous_price",
            expr("if(quote.trade_date = previous_date, quote.price, NULL)"),
        )
        .drop("is_open", "quote")
    )


def find_price_mismatches(closes: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Return quotes whose reported change differs from price minus previous close by more than ``tolerance``."""
    return (
        closes.select(
            "stock_id",
            "trade_date",
            "previous_date",
            "previous_price",
            "price",
            "price_change",
        )
        .withColumn("difference", expr("price - previous_price - price_change"))
        .filter(f"abs(difference) > {tolerance}")
    )


def adjust_for_splits(
    daily_quotes: DataFrame,
    min_split_ratio: float = 1.25,
    min_gap_split_ratio: float = 1.75,
) -> DataFrame:
    """Back-adjust prices for stock splits. Expects daily quotes with a ``session_no``.

    After a split, the feed reports the change from the restated previous close. The ratio of that close to the last
    recorded close becomes the day's ``split_factor`` if it differs from 1 by a factor of at least ``min_split_ratio``
    and the price moved by a similar factor. It is applied to all earlier prices. Across a gap, or without a reported
    change, the ratio includes ordinary price moves and must reach ``min_gap_split_ratio``. ``is_doubtful`` flags days
    where the ratio or the price jumps but no split is detected.
    """
    stock_window = Window.partitionBy("stock_id").orderBy("trade_date")
    previous_close = lag("price").over(stock_window)
    has_daily_change = (
        lag("session_no").over(stock_window) == col("session_no") - 1
    ) & col("price_change").isNotNull()
    price_ratios = daily_quotes.filter("price > 0").select(
        "stock_id",
        "trade_date",
        "price",
        (expr("price - coalesce(price_change, 0)") / previous_close).alias("quotient"),
        (col("price") / previous_close).alias("move"),
        when(has_daily_change, min_split_ratio)
        .otherwise(min_gap_split_ratio)
        .alias("needed"),
    )
    is_split = "quotient > 0 AND (quotient >= needed OR quotient <= 1 / needed)"
    is_split += " AND 2 * abs(ln(try_divide(move, quotient))) < abs(ln(quotient))"
    is_jump = f"greatest(quotient, move) >= {min_split_ratio}D OR least(quotient, move) <= 1 / {min_split_ratio}D"
    later_dates_window = (
        Window.partitionBy("stock_id")
        .orderBy(desc("trade_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    adjustment_factor = coalesce(
        product("split_factor").over(later_dates_window), lit(1.0)
    )
    return (
        price_ratios.withColumn("split_factor", expr(f"if({is_split}, quotient, NULL)"))
        .withColumn("adjusted_price", col("price") * adjustment_factor)
        .withColumn(
            "is_doubtful", expr(f"split_factor IS NULL AND ({is_jump}) IS TRUE")
        )
        .drop("quotient", "move", "needed")
    )
