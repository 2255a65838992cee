"""Parse raw lines from the stock and index feeds into typed quotes.

A *stock row* is a line from a completed stock file that has a sector and is not a pseudo-stock. It is *current*
if its date matches the file date, and *stale* otherwise. A *stock day*, or daily quote, is a stock's last
current row in a session, so duplicates and corrections are counted once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from sectorflow.functions.dates import any_date, compact_date, parse_feed_file_date
from sectorflow.functions.expressions import literal, named_exprs, with_non_null_column
from sectorflow.functions.market import cap_band
from sectorflow.functions.numbers import grouped_number, market_cap, number
from sectorflow.operators.groups import GroupLookup, get_shuffle_partitions
from sectorflow.operators.sector_names import resolve_aliases
from sectorflow.vocabulary import INDICES, PSEUDO_SECTOR, STOCKS

IS_PSEUDO_STOCK = f"sector <=> {literal(PSEUDO_SECTOR)}"
IS_MISSING_SECTOR = "(sector IS NULL OR sector = '')"
# Compare the raw digits with those in the file name, so most jobs avoid parsing a second date.
IS_CURRENT = "trim(row_date) <=> substr(file_name, -12, 8)"


def filter_dated_feed_lines(lines: DataFrame, feed: str) -> DataFrame:
    """Keep lines from the feed's completed files and add the file date as ``trade_date``."""
    return with_non_null_column(lines, "trade_date", parse_feed_file_date(feed))


def parse_stock_cells(lines: DataFrame, keep_unclassified: bool = False) -> DataFrame:
    """Filter to real stocks, parse their numeric columns and assign a market-cap band.

    The two summaries parse turnover differently, and both values are published: ``1,500`` is 1500
    in ``turnover`` but 0 in ``turnover_plain``. A stock with an unchanged price is not ``advancing``.
    """
    is_excluded = (
        IS_PSEUDO_STOCK
        if keep_unclassified
        else f"{IS_PSEUDO_STOCK} OR {IS_MISSING_SECTOR}"
    )
    parsed = lines.filter(f"NOT ({is_excluded})").withColumns(
        {
            "is_current": expr(IS_CURRENT),
            "row_date": compact_date("row_date"),
            "price": grouped_number("price"),
            "price_change": number("price_change"),
            "change_pct": number("change_pct"),
            "volume": grouped_number("volume", missing=0),
            "turnover": grouped_number("turnover", missing=0),
            "turnover_plain": number("turnover", missing=0),
            "market_cap": market_cap("market_cap"),
        }
    )
    return parsed.withColumns(
        {
            "cap_band": cap_band("market_cap"),
            "advancing": expr("(price_change > 0) IS TRUE"),
        }
    )


def stock_rows(
    lines: DataFrame, sector_names: DataFrame, keep_unclassified: bool = False
) -> DataFrame:
    """Parse feed lines into typed stock rows with a ``trade_date`` and official sector names."""
    return resolve_aliases(
        parse_stock_cells(filter_dated_feed_lines(lines, STOCKS), keep_unclassified),
        sector_names,
    )


def subtotals(
    lines: DataFrame, sector_names: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Pre-aggregate stock rows per session, sector and ``by`` into the sums that all sector metrics derive from.

    Lines are grouped by raw file name and sector. File dates and aliases are resolved only on the small result,
    which cuts scan time by a third to a half. A sector with two spellings in the feed therefore has two rows.
    Aggregates that a job does not use are pruned along with their input columns.
    """
    aggregates = named_exprs(
        quotes="count(1)",
        advancers="count_if(advancing)",
        cap_change="sum(change_pct * market_cap)",
        market_cap="sum(market_cap)",
        turnover="sum(turnover)",
        turnover_plain="sum(turnover_plain)",
        turnover_comma="sum(turnover - turnover_plain)",
        turnover_positive="sum(greatest(turnover, 0D))",
    )
    aggregated = (
        parse_stock_cells(lines).groupBy("file_name", "sector", *by).agg(*aggregates)
    )
    return resolve_aliases(
        filter_dated_feed_lines(aggregated, STOCKS), sector_names
    ).drop("file_name")


def find_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the original lines that do not qualify as stock rows, with a ``reason`` column added."""
    reason = f"""CASE WHEN trade_date IS NULL THEN 'no_file_date'
                      WHEN {IS_MISSING_SECTOR} THEN 'no_sector'
                      WHEN {IS_PSEUDO_STOCK} THEN 'pseudo_stock' END"""
    with_dates = lines.withColumn("trade_date", parse_feed_file_date(STOCKS))
    return with_non_null_column(with_dates, "reason", expr(reason)).drop("trade_date")


def stock_days(rows: DataFrame, *columns: str, by_stock: bool = False) -> DataFrame:
    """Deduplicate to the last current row per ``trade_date`` and ``stock_id``, returning those keys and ``columns``.

    Duplicates are combined before the shuffle. The result has at most one row per stock and calendar day, so
    per-stock windows are safe however skewed the input is. Set ``by_stock`` if the rows are already partitioned
    by stock: the grouping keys then match the window order, so one sort serves both.
    """
    keys = ["stock_id", "trade_date"] if by_stock else ["trade_date", "stock_id"]
    grouped = rows.filter("is_current AND stock_id IS NOT NULL").groupBy(*keys)
    # Numeric values use hash aggregation; a string or struct value makes Spark fall back to sort aggregation.
    return grouped.agg(
        *named_exprs(**{column: f"max_by({column}, line_id)" for column in columns})
    )


def repartition_by_stock(
    rows: DataFrame, columns: Sequence[str], skewed_stocks: GroupLookup | None
) -> DataFrame:
    """Repartition rows by ``stock_id``, so that ``stock_days`` and per-stock windows share one shuffle.

    ``skewed_stocks`` have too many rows for one task, so they are first deduplicated to one row per day.
    """
    rows = rows.select("trade_date", "stock_id", "line_id", *columns, "is_current")
    if skewed_stocks:
        deduplicated = stock_days(
            skewed_stocks.filter(rows), "line_id", *columns
        ).withColumn("is_current", lit(True))
        rows = skewed_stocks.filter(rows, "left_anti").union(deduplicated)
    # A stock's rows mostly share the same string values, so sorting them greatly improves shuffle compression.
    sorted_rows = rows.sortWithinPartitions("stock_id", "trade_date")
    # Without an explicit count, AQE would coalesce partitions by compressed size, giving each task far more rows to sort.
    return sorted_rows.repartition(get_shuffle_partitions(rows), "stock_id")


def index_returns(lines: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return ``index_return`` per date and index, with the index name as ``sector``. Aliases do not apply to indices.

    Only the first line for each index is used, even if its value cannot be parsed. ``is_fresh`` indicates whether
    that line's date matches the file date.
    """
    first_lines = (
        filter_dated_feed_lines(lines, INDICES)
        .groupBy(*scope, "trade_date", *named_exprs(sector="index_name"))
        .agg(*named_exprs(line="min_by(struct(change_pct, row_date), line_id)"))
        .withColumn("row_date", any_date("line.row_date"))
    )
    return with_non_null_column(
        first_lines, "index_return", number("line.change_pct")
    ).select(
        *scope,
        "trade_date",
        "sector",
        "index_return",
        *named_exprs(is_fresh="row_date <=> trade_date"),
    )
