"""Pipelines over all desks' books: the daily run, a catch-up run after a pause, and log repair.

Each stage reads the previous stage's stored output and writes only missing or changed data, so a pipeline can be
interrupted at any point and safely rerun.
"""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from sectorflow.functions.expressions import literal, named_exprs
from sectorflow.operators import grids, leaderboards, logs
from sectorflow.operators.matrices import REFRESH_DATES
from sectorflow.plans.book_log import BookLog
from sectorflow.plans.digest import post_to_outbox, parse_metric_lines
from sectorflow.plans.history import run_bulk_load, run_daily_load
from sectorflow.plans.reports import REPORTS, BookReport, ReportSpec
from sectorflow.session import map_concurrently
from sectorflow.sources.scratch import materialize, resolve_output_dir
from sectorflow.sources.tables import read_table
from sectorflow.vocabulary import PRODUCTS, Product


def _load_products(
    spark: SparkSession, load_fn: Callable[[Product], DataFrame]
) -> dict[Product, DataFrame]:
    return dict(
        zip(
            PRODUCTS,
            map_concurrently(
                spark,
                PRODUCTS,
                lambda product: materialize(logs.to_worksheet(load_fn(product))),
            ),
        )
    )


def _count_by_book(lines: DataFrame, name: str) -> DataFrame:
    return lines.groupBy("book_id").agg(*named_exprs(**{name: "count(1)"}))


def _publish_digest(sheets: Iterable[DataFrame], out_dir: str) -> DataFrame:
    return post_to_outbox(
        leaderboards.latest_boards(parse_metric_lines(*sheets)),
        f"{out_dir}/digest_outbox",
    )


def _join_stats_to_all_books(
    spark: SparkSession, data_dir: str, stats: Iterable[DataFrame]
) -> DataFrame:
    """Left-join the stats to every book that appears in a worksheet or pending export file."""
    tables = [
        f"{product.name}_{suffix}"
        for product in PRODUCTS
        for suffix in ("log", "exports")
    ]
    books = reduce(
        DataFrame.union,
        (read_table(spark, data_dir, name).select("book_id") for name in tables),
    )
    return reduce(
        lambda acc, df: acc.join(df, "book_id", "left"), stats, books.distinct()
    )


def daily_book_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_rows: int = logs.MAX_SHEET_ROWS,
    continue_on_error: bool = False,
) -> DataFrame:
    """Load each book's latest summary files, publish its two reports and its digest, and return its run status.

    The reports and digest use the first ``max_rows`` lines of the updated logs. A report is rejected if two lines map
    to the same cell. This stops that book's run unless ``continue_on_error`` is set; other books are unaffected.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    sheets = _load_products(
        spark,
        lambda product: run_daily_load(spark, data_dir, out_dir, product, max_rows),
    )
    stats = [
        _count_by_book(sheet, f"{product.name}_lines")
        for product, sheet in sheets.items()
    ]
    for spec in REPORTS:
        grid_rows, rejected_books = BookReport(spark, spec, data_dir, out_dir).publish(
            sheets[spec.product]
        )
        rejection_cols = named_exprs(
            **{f"{spec.name}_refusal": literal(f"{spec.name}_refused")}
        )
        stats += [
            grids.compute_grid_stats(grid_rows, spec.name),
            rejected_books.select("book_id", *rejection_cols),
        ]
        if not continue_on_error:
            sheets = {
                product: sheet.join(rejected_books, "book_id", "left_anti")
                for product, sheet in sheets.items()
            }
    return _join_stats_to_all_books(
        spark, data_dir, [*stats, _publish_digest(sheets.values(), out_dir)]
    ).selectExpr(
        "book_id",
        "coalesce(ranking_refusal, flow_refusal, 'ok') AS status",
        "coalesce(sector_lines, 0) AS sector_lines",
        "coalesce(momentum_lines, 0) AS momentum_lines",
        "ranking_date",
        "ranking_values",
        "flow_date",
        "flow_values",
        "trade_date AS digest_date",
        "message",
    )


def repair_books(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_rows: int = logs.MAX_SHEET_ROWS,
) -> DataFrame:
    """Recover books with rejected reports: run the daily load, deduplicate the logs, and publish the remaining lines.

    For each date, sector and band, the bottommost line on the sheet is kept. The others are quarantined in
    ``<out_dir>/<product>_removed_lines`` and hidden from later jobs on ``out_dir``. The source worksheets are not
    modified. ``status_before`` is the status a daily run would have without any repair.
    """
    out_dir = resolve_output_dir(spark, out_dir)

    def repair_and_publish(spec: ReportSpec) -> tuple[DataFrame, list[DataFrame]]:
        run_daily_load(spark, data_dir, out_dir, spec.product, max_rows)
        log = BookLog(spark, out_dir, spec.product)
        product_name = spec.product.name
        duplicate_candidates = log.suspects(max_rows)
        removed_lines = logs.to_worksheet(log.repair(max_rows, duplicate_candidates))
        sheet = logs.to_worksheet(log.sheet(max_rows, duplicate_candidates))
        grid_rows, _ = BookReport(spark, spec, data_dir, out_dir).publish(sheet)
        lines_by_metric = {
            f"{product_name}_removed": removed_lines,
            f"{product_name}_lines": sheet,
            f"{spec.name}_rivals": spec.shown_lines(removed_lines),
        }
        return sheet, [
            grids.compute_grid_stats(grid_rows, spec.name),
            *map(_count_by_book, lines_by_metric.values(), lines_by_metric),
        ]

    sheets, (ranking_stats, flow_stats) = zip(
        *map_concurrently(spark, REPORTS, repair_and_publish)
    )
    rejection_cases = " ".join(
        f"WHEN {spec.name}_rivals > 0 THEN '{spec.name}_refused'" for spec in REPORTS
    )
    count_cols = [
        f"{product.name}_{metric}"
        for metric in ("removed", "lines")
        for product in PRODUCTS
    ]
    stats = _join_stats_to_all_books(
        spark, data_dir, [*ranking_stats, *flow_stats, _publish_digest(sheets, out_dir)]
    )
    return stats.fillna(0).selectExpr(
        "book_id",
        f"CASE {rejection_cases} ELSE 'ok' END AS status_before",
        *count_cols,
        "ranking_values",
        "flow_values",
        "trade_date AS digest_date",
        "message",
    )


def catch_up_books(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    dates: int = REFRESH_DATES,
) -> DataFrame:
    """Load all pending files for each book, refresh its latest ``dates`` dates in both reports, and return their grids.

    The refresh applies to the reports a daily run has published in ``out_dir``, falling back to the last published
    cells. Dates missing from a report are appended as new columns.
    """
    out_dir = resolve_output_dir(spark, out_dir)

    def load_latest_lines(product: Product) -> DataFrame:
        run_bulk_load(spark, data_dir, out_dir, product)
        return BookLog(spark, out_dir, product).latest(dates)

    latest_lines = _load_products(spark, load_latest_lines)

    def refresh_report(spec: ReportSpec) -> DataFrame:
        report = BookReport(spark, spec, data_dir, out_dir)
        report.refresh_from_text(latest_lines[spec.product], dates, catch_up=True)
        cells = grids.explode_grid_cells(report.grids.read())
        return cells.select(
            "book_id", *named_exprs(report=literal(spec.name)), *cells.columns[1:]
        )

    ranking_cells, flow_cells = map_concurrently(spark, REPORTS, refresh_report)
    return ranking_cells.union(flow_cells)
