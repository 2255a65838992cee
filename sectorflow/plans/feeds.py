"""A market's stock and index feeds, and the derived tables that most jobs use."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from sectorflow.functions.dates import CALENDAR_DAYS
from sectorflow.functions.expressions import in_list_sql
from sectorflow.operators import quotes
from sectorflow.operators.groups import find_skewed_keys
from sectorflow.operators.momentum import (
    MAX_WINDOW,
    compute_stock_momentum,
    summarize_momentum,
)
from sectorflow.operators.sector_names import official_sectors
from sectorflow.operators.sector_summary import summarize_bands, summarize_sectors
from sectorflow.operators.sessions import (
    collect_dates,
    get_file_dates,
    filter_by_file_dates,
    get_trailing_sessions,
    with_trading_day_flag,
)
from sectorflow.sources.feed_store import ImportedFeeds
from sectorflow.sources.tables import FEED_TABLES, to_feed_table, read_table
from sectorflow.vocabulary import INDICES, SECTOR, STOCKS, Product


@dataclass(frozen=True, eq=False)
class Feeds:
    """Raw stock and index feed rows with the sector name lookup table.

    ``scope`` lists the grouping columns that separate independent markets in both summaries. ``keep_unclassified``
    retains stock rows that have no sector. If ``imported`` is set, sessions are looked up in its file catalog.
    """

    stock_lines: DataFrame
    index_lines: DataFrame
    sector_names: DataFrame
    scope: Sequence[str] = ()
    keep_unclassified: bool = False
    imported: ImportedFeeds | None = None

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Self:
        sector_names_df = read_table(spark, data_dir, "sector_names")
        if imported := ImportedFeeds.at(spark, data_dir):
            return cls(
                *(to_feed_table(imported, feed) for feed in FEED_TABLES),
                sector_names_df,
                imported=imported,
            )
        return cls(
            *(read_table(spark, data_dir, name) for name in FEED_TABLES.values()),
            sector_names_df,
        )

    def lines(self, feed: str) -> DataFrame:
        return self.stock_lines if feed == STOCKS else self.index_lines

    def _file_dates(self, feed: str, scope: Sequence[str] = ()) -> DataFrame:
        return get_file_dates(
            self.imported.files(feed) if self.imported else self.lines(feed),
            feed,
            scope,
        )

    @cached_property
    def rows(self) -> DataFrame:
        return quotes.stock_rows(
            self.stock_lines, self.sector_names, self.keep_unclassified
        )

    @cached_property
    def sessions(self) -> DataFrame:
        return self._file_dates(STOCKS, self.scope)

    @cached_property
    def session_list(self) -> list[date]:
        return collect_dates(self._file_dates(STOCKS))

    def paired_list(self, holidays_df: DataFrame | None = None) -> list[date]:
        """Return the sessions that also have an index file, limited to trading days if ``holidays_df`` is given."""
        index_dates_df = self._file_dates(INDICES)
        if holidays_df is not None:
            index_dates_df = with_trading_day_flag(index_dates_df, holidays_df).filter(
                "is_open"
            )
        return sorted(set(self.session_list) & set(collect_dates(index_dates_df)))

    @cached_property
    def sectors(self) -> list[str]:
        return official_sectors(self.sector_names)

    def official_only(self, rows: DataFrame) -> DataFrame:
        return rows.filter(in_list_sql("sector", self.sectors))

    def subtotals(self, *group_cols: str) -> DataFrame:
        return quotes.subtotals(
            self.stock_lines, self.sector_names, [*self.scope, *group_cols]
        )

    def stock_days(self, *columns: str, by_stock: bool = False) -> DataFrame:
        """Return daily stock records. ``by_stock`` partitions them so per-stock windows need no further shuffle."""
        stocks_df = self.rows
        if by_stock:
            stocks_df = quotes.repartition_by_stock(
                stocks_df,
                columns,
                find_skewed_keys(self.stock_lines, ["stock_id"], CALENDAR_DAYS),
            )
        return quotes.stock_days(stocks_df, *columns, by_stock=by_stock)

    def index_returns(self) -> DataFrame:
        return quotes.index_returns(self.index_lines, self.scope)

    def fresh_index_returns(self) -> DataFrame:
        return self.index_returns().filter("is_fresh").drop("is_fresh")

    def sector_summary(self) -> DataFrame:
        return summarize_sectors(
            summarize_bands(self.subtotals("cap_band"), self.scope),
            self.index_returns(),
            self.scope,
        )

    def momentum_summary(self) -> DataFrame:
        return summarize_momentum(
            self.subtotals("is_current"), self.sessions, scope=self.scope
        )

    def summary(self, product: Product) -> DataFrame:
        return self.sector_summary() if product is SECTOR else self.momentum_summary()

    def stock_momentum(self) -> DataFrame:
        return compute_stock_momentum(
            self.stock_days("sector", "turnover"), self.sessions
        )

    def on(self, days: Collection[date]) -> Self:
        """Return a copy of the feeds filtered to the files for the given days."""
        if imported := self.imported and self.imported.on(days):
            stocks_df, indices_df = (
                to_feed_table(imported, feed) for feed in FEED_TABLES
            )
        else:
            stocks_df, indices_df = (
                filter_by_file_dates(self.lines(feed), feed, days)
                for feed in FEED_TABLES
            )
        return replace(
            self, stock_lines=stocks_df, index_lines=indices_df, imported=imported
        )

    def summary_of(self, product: Product, target_dates: Collection[date]) -> DataFrame:
        """Summarize ``target_dates``, reading only their files and those in the moving averages' lookback window."""
        if product is SECTOR:
            return self.on(target_dates).sector_summary()
        lookback_feeds = self.on(
            get_trailing_sessions(self.session_list, target_dates, MAX_WINDOW)
        )
        return lookback_feeds.momentum_summary().filter(
            in_list_sql("trade_date", target_dates)
        )
