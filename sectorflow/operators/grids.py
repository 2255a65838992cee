"""Sector-by-date reports formatted as wide grids with titles, headers and blank rows.

Each book's log is first aggregated into one bounded-size row holding its latest dates, then expanded into the grid.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, try_to_date

from sectorflow.functions.dates import SLASH_DATE_FORMAT
from sectorflow.functions.expressions import (
    array_literal_sql,
    literal,
    named_exprs,
    in_list_sql,
)
from sectorflow.functions.numbers import finite
from sectorflow.operators.logs import LOG_KEYS
from sectorflow.operators.matrices import (
    CELL_COLUMNS,
    REPORT_DATES,
    to_display_metrics,
    get_latest_dates,
    with_official_rank,
)

# Metric-to-title mappings for the blocks of both reports, in display order, and the label column header.
RANKING_BLOCKS = {
    "return_pct": "業種別 時価総額加重平均騰落率",
    "return_rank": "業種別 騰落率ランキング",
}
FLOW_BLOCKS = {
    "ratio_5_20": "業種別 売買代金5日平均/20日平均比率",
    "ratio_3_10": "業種別 売買代金3日平均/10日平均比率",
}
LABEL_HEADER = "業種"
BLANK_ROWS = 3


def _filter_recent_or_duplicate_keys(
    lines: DataFrame, metrics: Sequence[str], dates: int
) -> DataFrame:
    """Return one row per key for each book's latest dates, plus any duplicate keys from older dates."""
    metric_aggs = (F.max(finite(metric)).alias(metric) for metric in metrics)
    per_key = lines.groupBy(*LOG_KEYS).agg(
        *named_exprs(is_repeated="count(1) > 1"), *metric_aggs
    )
    latest_dates = get_latest_dates(lines, dates).withColumn("is_appended", lit(False))
    return per_key.join(latest_dates, ["book_id", "trade_date"], "left").filter(
        "is_appended IS NOT NULL OR is_repeated"
    )


def _collect_by_book(
    cells: DataFrame, sectors: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Collect each book's dates into an array, each with a map from sector ``slot`` (display position) to values.

    Dates with ``is_appended`` set sort last. Dates where it is null are excluded from the array.
    """
    slot_sql = f"int(array_position({array_literal_sql(sectors)}, sector))"
    map_entry_sql = f"if(slot > 0, struct(slot, array({', '.join(metrics)})), NULL)"
    comparator_sql = "coalesce(nullif(int(a.is_appended) - int(b.is_appended), 0), datediff(a.trade_date, b.trade_date))"
    return (
        cells.withColumn("slot", expr(slot_sql))
        .groupBy("book_id", "trade_date")
        .agg(
            *named_exprs(
                repeated="count_if(is_repeated)",
                is_appended="min(is_appended)",
                slots=f"map_from_entries(collect_list({map_entry_sql}))",
            )
        )
        .groupBy("book_id")
        .agg(
            *named_exprs(
                repeated_keys="sum(repeated)",
                days="collect_list(if(is_appended IS NULL, NULL, struct(trade_date, is_appended, slots)))",
            )
        )
        .withColumn("days", expr(f"array_sort(days, (a, b) -> {comparator_sql})"))
    )


def ranking_matrices(
    totals: DataFrame, sectors: Sequence[str], dates: int = REPORT_DATES
) -> DataFrame:
    """Return one row per book with the returns and ranks of its latest ``days`` and its ``repeated_keys`` count.

    Row size is bounded regardless of log length: at most ``dates`` dates, for the official sectors only.
    """
    cells = with_official_rank(
        _filter_recent_or_duplicate_keys(totals, ["return_pct"], dates),
        sectors,
        ["book_id", "trade_date"],
    )
    return _collect_by_book(cells, sectors, list(RANKING_BLOCKS))


def flow_matrices(
    lines: DataFrame, sectors: Sequence[str], dates: int = REPORT_DATES
) -> DataFrame:
    """Return one row per book with the two turnover ratios, in the format of ``ranking_matrices``."""
    return _collect_by_book(
        _filter_recent_or_duplicate_keys(lines, list(FLOW_BLOCKS), dates),
        sectors,
        list(FLOW_BLOCKS),
    )


def build_cell_matrices(
    cells: DataFrame, sectors: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Build matrices like ``ranking_matrices`` from all dated cells of official sectors. Duplicates resolve to the maximum."""
    valid_cells = to_display_metrics(cells).filter(
        f"trade_date IS NOT NULL AND {in_list_sql('sector', sectors)}"
    )
    metric_aggs = {
        metric: f"max(if(metric = {literal(metric)}, cell_value, NULL))"
        for metric in metrics
    }
    per_key = valid_cells.groupBy(*LOG_KEYS).agg(
        *named_exprs(is_repeated="false", is_appended="min(is_appended)", **metric_aggs)
    )
    return _collect_by_book(per_key, sectors, metrics)


def filter_valid_books(matrices: DataFrame) -> DataFrame:
    return matrices.filter("repeated_keys = 0")


def filter_rejected_books(matrices: DataFrame) -> DataFrame:
    """Return the books excluded from reports because duplicate keys map multiple lines to the same cell."""
    return matrices.filter("repeated_keys > 0").select("book_id", "repeated_keys")


def build_grid_rows(
    matrices: DataFrame, sectors: Sequence[str], blocks: Mapping[str, str]
) -> DataFrame:
    """Build each book's report as a wide grid: one record per sheet row, with ``cells`` ordered left to right.

    Each block has a title row, a header row and one row per sector. A cell has a ``text``, a ``value`` or neither.
    """
    block_rows = [
        [title, LABEL_HEADER, *sectors, *[None] * BLANK_ROWS]
        for title in blocks.values()
    ]
    labels = [label for block_labels in block_rows for label in block_labels][
        :-BLANK_ROWS
    ]
    # Derive block and slot from the 0-based row index. Slot -1 is the title, 0 the header, and sectors start at 1.
    block_sql = f"int(above div {len(block_rows[0])})"
    slot_sql = f"above % {len(block_rows[0])} - 1"
    text_sql = (
        f"if({slot_sql} = 0, date_format(day.trade_date, '{SLASH_DATE_FORMAT}'), NULL)"
    )
    value_sql = f"try_element_at(day.slots, {slot_sql})[{block_sql}]"
    label_cell_sql = "named_struct('text', label, 'value', double(NULL))"
    cells_sql = f"array_prepend(transform(days, day -> named_struct('text', {text_sql}, 'value', {value_sql})), {label_cell_sql})"
    grid_sql = f"transform({array_literal_sql(labels)}, (label, above) -> {cells_sql})"
    rows = filter_valid_books(matrices).selectExpr(
        "book_id", f"posexplode({grid_sql}) AS (above, cells)"
    )
    return rows.selectExpr("book_id", "above + 1 AS row_no", "cells")


def explode_grid_cells(rows: DataFrame) -> DataFrame:
    """Explode a wide grid into one row per cell, including blank cells."""
    return rows.selectExpr(
        "book_id", "row_no", "posexplode(cells) AS (before, cell)"
    ).select(
        "book_id",
        "row_no",
        *named_exprs(
            col_no="before + 1", cell_text="cell.text", cell_value="cell.value"
        ),
    )


def compute_grid_stats(rows: DataFrame, prefix: str) -> DataFrame:
    """Return each grid's latest date and non-null value count as ``<prefix>_date`` and ``<prefix>_values``."""
    stat_aggs = {
        f"{prefix}_date": f"try_to_date(max(element_at(cells, -1).text), '{SLASH_DATE_FORMAT}')",
        f"{prefix}_values": "sum(size(array_compact(cells.value)))",
    }
    return rows.groupBy("book_id").agg(*named_exprs(**stat_aggs))


def unpivot_grid_rows(rows: DataFrame, blocks: Mapping[str, str]) -> DataFrame:
    """Unpivot wide grids into cells keyed by metric, sector and date. This is the inverse of ``build_grid_rows``."""
    is_header = "get(cells, 1).text IS NOT NULL"
    headers = (
        rows.filter(is_header)
        .groupBy("book_id")
        .agg(*named_exprs(days="max(cells.text)", at="collect_list(row_no)"))
    )
    block_sql = "size(filter(at, header -> header < row_no)) - 1"
    sector_rows = rows.filter(
        f"NOT ({is_header} OR {in_list_sql('cells[0].text', blocks.values())})"
    ).join(headers, "book_id")
    return (
        sector_rows.select(
            "*",
            *named_exprs(
                metric=f"{array_literal_sql(blocks)}[{block_sql}]",
                sector="cells[0].text",
            ),
        )
        .selectExpr(
            "book_id",
            "metric",
            "sector",
            "inline(arrays_zip(days, cells)) AS (day, cell)",
        )
        .withColumns(
            {
                "trade_date": try_to_date("day", SLASH_DATE_FORMAT),
                "cell_value": col("cell.value"),
            }
        )
        .filter("trade_date IS NOT NULL")
        .select(*CELL_COLUMNS)
    )
