"""Jobs that publish, refresh and check each book's sector-by-date reports from its logs.

Jobs given the same ``out_dir`` read the logs with any loads into that directory applied, and share the same two reports.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sectorflow.functions.expressions import named_exprs, in_list_sql
from sectorflow.functions.numbers import number, scrubbed_number
from sectorflow.operators import grids, logs, matrices
from sectorflow.operators.groups import GroupLookup
from sectorflow.operators.matrices import (
    CELL_COLUMNS,
    MEAN_RETURN,
    RATIO_METRICS,
    REFRESH_DATES,
)
from sectorflow.operators.sector_names import official_sectors, resolve_aliases
from sectorflow.plans.history import read_current_log
from sectorflow.session import run_concurrently
from sectorflow.sources.scratch import materialize, resolve_output_dir
from sectorflow.sources.store import KeyedTable, publish
from sectorflow.sources.tables import read_table
from sectorflow.vocabulary import MOMENTUM, PRODUCTS, SECTOR, Product

_PATCH_SCHEMA = "metric string, sector string, trade_date date, cell_value double, is_appended boolean"
_GRID_ROW_SCHEMA = "row_no int, cells array<struct<text string, value double>>, from_log boolean, is_patched boolean"
_DAY_KEYS = ["book_id", "trade_date"]


@dataclass(frozen=True, eq=False)
class ReportSpec:
    """A report type's definition: the log lines and ``measures`` it reads, and the metrics a refresh overwrites."""

    name: str
    product: Product
    shown_lines: Callable[[DataFrame], DataFrame]
    measures: Sequence[str]
    blocks: Mapping[str, str]
    matrices: Callable[[DataFrame, Sequence[str]], DataFrame]
    refreshed_cells: Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]
    replaced_metrics: Sequence[str]


RANKING = ReportSpec(
    name="ranking",
    product=SECTOR,
    shown_lines=logs.keyed_totals,
    measures=["return_pct"],
    blocks=grids.RANKING_BLOCKS,
    matrices=grids.ranking_matrices,
    refreshed_cells=matrices.mean_return_cells,
    replaced_metrics=["return_pct", MEAN_RETURN],
)
FLOW = ReportSpec(
    name="flow",
    product=MOMENTUM,
    shown_lines=logs.keyed_lines,
    measures=RATIO_METRICS,
    blocks=grids.FLOW_BLOCKS,
    matrices=grids.flow_matrices,
    refreshed_cells=matrices.ratio_cells,
    replaced_metrics=RATIO_METRICS,
)
REPORTS = (RANKING, FLOW)


class PublishedReport:
    """One report type for all books, stored as display grids in ``<name>_grids`` and patches in ``<name>_cells``.

    A book's report starts from its imported cells, if any. Publishing from the log overwrites it in full, and a refresh
    applies patches to the imported or published version. Both write only the affected books or dates.
    """

    def __init__(
        self,
        spark: SparkSession,
        kind: ReportSpec,
        sectors: Sequence[str],
        folder: str,
        id_type: str = "bigint",
    ):
        self.spark = spark
        self.kind = kind
        self.sectors = sectors
        self.path = f"{folder}/{kind.name}"
        self.grids = KeyedTable(
            spark,
            f"{self.path}_grids",
            ["book_id"],
            f"book_id {id_type}, {_GRID_ROW_SCHEMA}",
        )
        self.cells = KeyedTable(
            spark,
            f"{self.path}_cells",
            _DAY_KEYS,
            f"book_id {id_type}, {_PATCH_SCHEMA}",
        )

    def imported_cells(self) -> DataFrame:
        return self.cells.read().limit(0)

    def matrices_of(self, lines_df: DataFrame) -> DataFrame:
        return self.kind.matrices(lines_df, self.sectors)

    def replace(self, matrices_df: DataFrame) -> DataFrame:
        """Build grids from the matrices, upsert them by book and return all grids."""
        grid_rows_df = grids.build_grid_rows(
            matrices_df, self.sectors, self.kind.blocks
        )
        return self.grids.upsert(
            grid_rows_df.select("*", *named_exprs(from_log="true", is_patched="false"))
        )

    def publish(self, log_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Overwrite the report of every book with a valid log. Return their grids and the rejected books."""
        lines_df = self.kind.shown_lines(log_df).withColumns(
            {name: number(name) for name in self.kind.measures}
        )
        matrices_df = materialize(self.matrices_of(lines_df))
        grids_df, rejected_df = run_concurrently(
            self.spark,
            lambda: self.replace(matrices_df),
            lambda: publish(
                grids.filter_rejected_books(matrices_df), f"{self.path}_grids_refusals"
            ),
        )
        return (
            grids_df.join(
                grids.filter_valid_books(matrices_df), "book_id", "left_semi"
            ),
            rejected_df,
        )

    def _sources(self) -> tuple[DataFrame, DataFrame]:
        """Return the reports' base cells and the patches not superseded by a later publish."""
        log_grids_df = self.grids.read().filter("from_log")
        patches_df = self.cells.read().join(
            log_grids_df.filter("row_no = 1 AND NOT is_patched"), "book_id", "left_anti"
        )
        imported_df = self.imported_cells().join(
            log_grids_df.filter("row_no = 1"), "book_id", "left_anti"
        )
        published_df = grids.unpivot_grid_rows(log_grids_df, self.kind.blocks).join(
            patches_df.filter("is_appended"), _DAY_KEYS, "left_anti"
        )
        return (
            imported_df.select(*CELL_COLUMNS)
            .unionByName(published_df)
            .withColumn("is_appended", lit(False)),
            patches_df,
        )

    def _patched(self, base_df: DataFrame, patches_df: DataFrame) -> DataFrame:
        unchanged_df = matrices.drop_cells_on_dates(
            base_df,
            patches_df.select(*_DAY_KEYS).distinct(),
            self.kind.replaced_metrics,
        )
        merged_df = unchanged_df.withColumn("refreshed", lit(False)).unionByName(
            patches_df.withColumn("refreshed", lit(True))
        )
        return merged_df.select(*CELL_COLUMNS, "refreshed", "is_appended")

    def current_cells(self) -> DataFrame:
        """Return all report cells with patches applied, each with a ``refreshed`` flag."""
        return self._patched(*self._sources())

    def refresh(
        self, lines_df: DataFrame, dates: int = REFRESH_DATES, catch_up: bool = False
    ) -> DataFrame:
        """Patch each book's report with its latest ``dates`` dates from a typed log, and return all cells.

        Only those dates' cells are stored, and existing grids are patched too. With ``catch_up``, every book gets a grid,
        and patches are deleted for dates that fall within the refresh window but are no longer in the log.
        """
        latest_dates = GroupLookup(
            matrices.get_latest_dates(lines_df, dates), _DAY_KEYS
        )
        base_df, active_patches_df = self._sources()
        existing_dates_df = (
            latest_dates.prefilter(base_df)
            .filter(in_list_sql("sector", self.sectors))
            .select(*_DAY_KEYS, "is_appended")
            .distinct()
        )
        new_patches_df = self.kind.refreshed_cells(
            latest_dates.prefilter(lines_df), latest_dates.frame, self.sectors
        ).join(existing_dates_df, _DAY_KEYS, "left")
        if catch_up:
            window_start_df = latest_dates.frame.groupBy("book_id").agg(
                *named_exprs(since=f"if(count(1) = {dates}, min(trade_date), NULL)")
            )
            active_patches_df = active_patches_df.join(
                window_start_df, "book_id"
            ).filter("trade_date < since")
        stale_patches_df = self.cells.read().join(
            active_patches_df, _DAY_KEYS, "left_anti"
        )
        cells_df = self._patched(
            base_df,
            self.cells.upsert(
                new_patches_df.fillna(True, "is_appended"), replacing=stale_patches_df
            ),
        )
        if catch_up or self.grids.exists():
            grid_sources_df = (
                self.grids.read().filter("row_no = 1").select("book_id", "from_log")
            )
            matrices_df = grids.build_cell_matrices(
                cells_df, self.sectors, list(self.kind.blocks)
            )
            grid_rows_df = grids.build_grid_rows(
                materialize(matrices_df), self.sectors, self.kind.blocks
            )
            grid_rows_df = grid_rows_df.join(
                grid_sources_df, "book_id", "left" if catch_up else "inner"
            ).fillna(False, "from_log")
            self.grids.upsert(
                grid_rows_df.withColumn("is_patched", lit(True)),
                replacing=grid_sources_df,
            )
        return cells_df.drop("is_appended")


class BookReport(PublishedReport):
    """Reports for the books in a data directory, initialized from its ``report_cells`` table."""

    def __init__(
        self, spark: SparkSession, kind: ReportSpec, data_dir: str, out_dir: str | None
    ):
        self.data_dir = data_dir
        self.names = read_table(spark, data_dir, "sector_names")
        super().__init__(
            spark,
            kind,
            official_sectors(self.names),
            resolve_output_dir(spark, out_dir),
        )

    def imported_cells(self) -> DataFrame:
        cells_df = read_table(self.spark, self.data_dir, "report_cells").filter(
            in_list_sql("metric", self.kind.blocks)
        )
        return logs.with_parsed_dates(cells_df).withColumn("cell_value", number("cell"))

    def refresh_from_text(
        self, log_df: DataFrame, dates: int, catch_up: bool = False
    ) -> DataFrame:
        """Run ``refresh`` on a raw worksheet after resolving sector aliases and stripping non-numeric characters from measures."""
        lines_df = resolve_aliases(logs.filter_dated_lines(log_df), self.names)
        typed_df = lines_df.withColumns(
            {name: scrubbed_number(name) for name in self.kind.measures}
        )
        return self.refresh(typed_df, dates, catch_up)


def _publish_report(
    spark: SparkSession, data_dir: str, out_dir: str | None, kind: ReportSpec
) -> DataFrame:
    grid_rows_df, _ = BookReport(spark, kind, data_dir, out_dir).publish(
        read_current_log(spark, data_dir, out_dir, kind.product)
    )
    return grids.explode_grid_cells(grid_rows_df)


def sector_ranking_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each book's grid of sector returns above their ranks for its last 120 dates; return the cells.

    Grids are written to ``<out_dir>/ranking_grids``. A book with duplicate total rows for a date and sector is
    rejected and listed in ``<out_dir>/ranking_grids_refusals``.
    """
    return _publish_report(spark, data_dir, out_dir, RANKING)


def momentum_flow_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each book's grid of both turnover ratios for its last 120 dates; return the cells.

    Grids are written to ``<out_dir>/flow_grids``, and rejected books to ``<out_dir>/flow_grids_refusals``.
    """
    return _publish_report(spark, data_dir, out_dir, FLOW)


def refresh_sector_ranking(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    dates: int = REFRESH_DATES,
) -> DataFrame:
    """Refresh the last ``dates`` logged dates in each book's return report, using unweighted means over the cap bands.

    New cells are written to ``<out_dir>/ranking_cells``, and any grid published in ``out_dir`` is patched. Other dates
    and the ranks are unchanged. Units and other non-numeric characters in the log's numbers are ignored.
    """
    log_df = read_current_log(spark, data_dir, out_dir, SECTOR, dates)
    return BookReport(spark, RANKING, data_dir, out_dir).refresh_from_text(
        log_df, dates
    )


def refresh_momentum_flow(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    dates: int = REFRESH_DATES,
) -> DataFrame:
    """Refresh the last ``dates`` logged dates in each book's report of both turnover ratios.

    New cells are written to ``<out_dir>/flow_cells``. If a log line is missing either ratio, neither is used.
    """
    log_df = read_current_log(spark, data_dir, out_dir, MOMENTUM, dates)
    return BookReport(spark, FLOW, data_dir, out_dir).refresh_from_text(log_df, dates)


def report_drift(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Measure the drift between each book's published report and its logs, to identify books that need a refresh.

    Reports are not modified. The comparison includes anything loaded, published or refreshed in ``out_dir``.
    """
    sector_names_df = read_table(spark, data_dir, "sector_names")
    history_df = logs.build_typed_history(
        *(read_current_log(spark, data_dir, out_dir, product) for product in PRODUCTS),
        sector_names_df,
    )
    ranking_df, flow_df = (
        BookReport(spark, kind, data_dir, out_dir).current_cells() for kind in REPORTS
    )
    published_df = (
        matrices.to_display_metrics(ranking_df)
        .filter(in_list_sql("metric", RANKING.measures))
        .unionByName(flow_df)
    )
    returns_df, ratios_df = (
        matrices.unpivot_metrics(
            history_df.filter(f"{kind.product.name}_lines > 0"),
            logs.LOG_KEYS,
            kind.measures,
        )
        for kind in REPORTS
    )
    return matrices.compute_report_drift(
        resolve_aliases(published_df, sector_names_df), returns_df.union(ratios_df)
    )
