"""Build, pivot, update and validate sector-by-date matrices stored in long format, one row per cell."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, date_format, expr, lit

from sectorflow.functions.dates import SLASH_DATE_FORMAT
from sectorflow.functions.expressions import array_literal_sql, named_exprs, in_list_sql
from sectorflow.operators.groups import first_rows
from sectorflow.operators.logs import LOG_KEYS
from sectorflow.operators.momentum import RATIOS
from sectorflow.operators.sector_names import conform_to_sectors

REPORT_DATES = 120
REFRESH_DATES = 20
RETURN_METRICS = ["return_pct", "return_rank"]
RATIO_METRICS = list(RATIOS)
MEAN_RETURN = "mean_band_return"
CELL_COLUMNS = ["book_id", "metric", "sector", "trade_date", "cell_value"]


def with_official_rank(
    cells: DataFrame, sectors: Sequence[str], partition_keys: Sequence[str]
) -> DataFrame:
    """Set ``return_rank`` for the official sectors with a non-null return. Ties share a rank (1, 1, 3)."""
    official_return = f"if({in_list_sql('sector', sectors)}, return_pct, NULL)"
    rank = f"rank() OVER (PARTITION BY {', '.join(partition_keys)} ORDER BY {official_return} DESC NULLS LAST)"
    return cells.withColumn(
        "return_rank", expr(f"if({official_return} IS NULL, NULL, double({rank}))")
    )


def get_latest_dates(lines: DataFrame, count: int = REFRESH_DATES) -> DataFrame:
    """Return the latest ``count`` distinct dates for each book."""
    dates = lines.select("book_id", "trade_date").distinct()
    return first_rows(dates, ["book_id"], "trade_date DESC", count).drop("place")


def unpivot_metrics(
    matrix: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot the metric columns into ``metric`` and ``cell_value`` rows, keeping null values."""
    return matrix.unpivot(list(keys), list(metrics), "metric", "cell_value")


def pivot_dates(
    cells: DataFrame, keys: Sequence[str], dates: Sequence[date]
) -> DataFrame:
    """Pivot to one row per key, sorted by key, with a ``YYYY/MM/DD`` column per date. Duplicate cells raise an error."""
    unique_value = "if(count(1) = 1, max(cell_value), raise_error('two cells for one sector and date'))"
    return (
        cells.groupBy(
            *keys, date_format("trade_date", SLASH_DATE_FORMAT).alias("header")
        )
        .agg(*named_exprs(cell_value=unique_value))
        .groupBy(*keys)
        .pivot("header", [f"{day:%Y/%m/%d}" for day in dates])
        .max("cell_value")
        .orderBy(*keys)
    )


def mean_return_cells(
    lines: DataFrame, dates: DataFrame, sectors: Sequence[str]
) -> DataFrame:
    """Compute the unweighted mean ``return_pct`` over the band and total rows of each date and official sector."""
    means = lines.groupBy(*LOG_KEYS).agg(avg("return_pct").alias(MEAN_RETURN))
    return unpivot_metrics(
        conform_to_sectors(means, dates, sectors), LOG_KEYS, [MEAN_RETURN]
    )


def ratio_cells(
    lines: DataFrame, dates: DataFrame, sectors: Sequence[str]
) -> DataFrame:
    """Return the ratios for each date and official sector, from its last worksheet row where both are non-null."""
    has_both_ratios = " AND ".join(f"{ratio} IS NOT NULL" for ratio in RATIOS)
    aggregates = {
        ratio: f"max_by({ratio}, if({has_both_ratios}, line_id, NULL))"
        for ratio in RATIOS
    }
    ratios = lines.groupBy(*LOG_KEYS).agg(*named_exprs(**aggregates))
    return unpivot_metrics(
        conform_to_sectors(ratios, dates, sectors), LOG_KEYS, RATIO_METRICS
    )


def drop_cells_on_dates(
    report: DataFrame, dates: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    """Drop the report's cells for the given ``metrics`` on each book's ``dates``."""
    keys_to_drop = dates.select(
        "*", *named_exprs(metric=f"explode({array_literal_sql(metrics)})")
    )
    return report.join(keys_to_drop, keys_to_drop.columns, "left_anti")


def to_display_metrics(cells: DataFrame) -> DataFrame:
    """Map metrics to the report block that displays them: refreshed mean returns appear under ``return_pct``."""
    return cells.replace(MEAN_RETURN, "return_pct", "metric")


def compute_report_drift(published: DataFrame, logged: DataFrame) -> DataFrame:
    """Count, per book and metric, published cells, cells that differ from the log, and dates the report lags by."""
    report_keys = ["book_id", "metric"]
    # A cell published several times matches the log only if all its duplicates do; null sorts as the minimum.
    aggregates = named_exprs(
        low="min(struct(cell_value)).cell_value",
        high="max(cell_value)",
        is_shown="true",
    )
    published_cells = (
        published.filter("trade_date IS NOT NULL")
        .groupBy(*LOG_KEYS, "metric")
        .agg(*aggregates)
    )
    cells = published_cells.join(
        logged.withColumn("is_logged", lit(True)), [*LOG_KEYS, "metric"], "full"
    )
    is_mismatch = "is_shown AND NOT (low <=> cell_value AND high <=> cell_value)"
    last_published = f"max(if(cells > 0, trade_date, NULL)) OVER (PARTITION BY {', '.join(report_keys)})"
    return (
        cells.groupBy(*report_keys, "trade_date")
        .agg(
            *named_exprs(
                cells="count(is_shown)",
                differing=f"count_if({is_mismatch})",
                is_logged="count(is_logged) > 0",
            )
        )
        .withColumn("last_published", expr(last_published))
        .groupBy(*report_keys, "last_published")
        .agg(
            *named_exprs(
                last_logged="max(if(is_logged, trade_date, NULL))",
                dates_behind="count_if((trade_date <= last_published) IS NOT TRUE)",
                cells="sum(cells)",
                differing_cells="sum(differing)",
            )
        )
    )
