"""Per-book log storage for one summary product: a snapshot of each worksheet, with the loaded lines above it.

A log is stored in *parts*. A part holds the lines from a book's worksheet, or from one of its files, that fall into
one block of adjacent ids. A catalog records each part's line count, its dates, and the write that contains it. As a
result, key lookups read only the incoming months, a refresh reads only the months of the latest dates, and row
numbers, row limits and counts come from the catalog. Changed parts are rewritten (copy-on-write) and the catalog is
committed last, so loads are atomic.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, xxhash64

from sectorflow.functions.expressions import array_literal_sql, named_exprs, in_list_sql
from sectorflow.operators import logs
from sectorflow.operators.groups import (
    GroupLookup,
    join_lookup,
    with_cumulative_offsets,
)
from sectorflow.operators.matrices import get_latest_dates
from sectorflow.operators.sessions import collect_dates
from sectorflow.session import run_concurrently
from sectorflow.sources.scratch import materialize
from sectorflow.sources.store import (
    MONTH_PARTITION_EXPR,
    MAX_SUPERSEDED_RATIO,
    KeyedTable,
    MonthlyTable,
)
from sectorflow.vocabulary import Product

# The worksheet snapshot is stored as load 0 with an empty file name.
PART_KEYS = ["book_id", "load_no", "file_name", "block"]
PART_BITS = 12
_FILE_KEYS = ["book_id", "file_name"]
_DAY_KEYS = ["book_id", "trade_date"]
_PART_SCHEMA = "book_id bigint, load_no int, file_name string, block bigint"
_CATALOG_SCHEMA = f"""{_PART_SCHEMA}, digest bigint, size bigint, stored_lines bigint, first_date date,
    last_date date, months array<int>, shown_dates array<date>, stored_in int, write_lines bigint"""


class BookLog:
    """A product's log, stored in ``out_dir``.

    ``place`` is a line's position within its part, or null if the line is hidden. A loaded line is hidden for as long
    as the worksheet contains the same key. A part's ``size`` is its number of visible lines.
    """

    def __init__(self, spark: SparkSession, out_dir: str, product: Product):
        self.spark = spark
        self.product = product
        path = f"{out_dir}/{product.name}"
        product_schema = ", ".join(
            f"{name} {'date' if name == 'trade_date' else 'string'}"
            for name in product.columns
        )
        self._line = [*PART_KEYS, "line_id", *product.columns]
        self._row = ["book_id", "row_no", "source_file", *product.columns]
        self.lines = MonthlyTable(
            spark,
            f"{path}_sheets",
            f"{_PART_SCHEMA}, line_id bigint, {product_schema}, place int",
        )
        self.parts = KeyedTable(spark, f"{path}_parts", PART_KEYS, _CATALOG_SCHEMA)
        removed_schema = f"book_id bigint, row_no bigint, source_file string, line_id bigint, {product_schema}"
        self.removed = KeyedTable(
            spark, f"{path}_removed_lines", ["book_id"], removed_schema
        )

    def _digest(self) -> str:
        """Return a SQL aggregate that checksums the lines. ``xxhash64`` skips nulls, so null flags are hashed too."""
        hash_inputs = ", ".join(
            f"{name}, isnull({name})" for name in self.product.columns
        )
        return f"bit_xor(if(line_id IS NULL, NULL, xxhash64(line_id, {hash_inputs})))"

    def _opened(self, parts: DataFrame, months: str = "true") -> DataFrame:
        """Read all lines in the partitions that contain the given parts."""
        return self.lines.read(
            parts.selectExpr("stored_in", "explode(months) AS month").filter(months)
        )

    def _stored(self, parts: DataFrame, months: str = "true") -> DataFrame:
        """Read the parts' lines, including hidden ones, joined to their catalog metadata."""
        return self._opened(parts, months).join(
            parts.drop("months", "shown_dates"), [*PART_KEYS, "stored_in"]
        )

    def _stored_on_dates(
        self, parts: DataFrame, incoming_lines: DataFrame
    ) -> DataFrame:
        """Read the parts' lines for the dates in ``incoming_lines``, pruning all other months and writes."""
        dates = collect_dates(incoming_lines.select("trade_date").distinct())
        overlapping_parts = parts.filter(
            f"exists({array_literal_sql(dates, 'DATE')}, day -> day BETWEEN first_date AND last_date)"
        )
        month_filter = in_list_sql("string(month)", {f"{day:%Y%m}" for day in dates})
        return self._stored(overlapping_parts, month_filter).filter(
            in_list_sql("trade_date", dates)
        )

    def _edits(self, worksheet: DataFrame, parts: DataFrame) -> DataFrame:
        """Return the parts where the worksheet differs from its snapshot, with the date range covering both versions."""
        date_range = named_exprs(
            first_date="min(trade_date)", last_date="max(trade_date)"
        )
        current_parts = worksheet.groupBy(*PART_KEYS).agg(
            *named_exprs(digest=self._digest()), *date_range
        )
        part_versions = current_parts.union(
            parts.filter("load_no = 0 AND size > 0").select(*current_parts.columns)
        ).groupBy(*PART_KEYS)
        has_changed = "count(1) = 1 OR min(digest) != max(digest)"
        compared = part_versions.agg(
            *named_exprs(
                differs=has_changed,
                edit_from="min(first_date)",
                edit_to="max(last_date)",
            )
        )
        return compared.filter("differs").drop("differs")

    def _hidden_or_freed(
        self, worksheet: DataFrame, parts: DataFrame, edits: DataFrame
    ) -> DataFrame:
        """Return the loaded lines whose visibility changes because edits added or removed their key in the worksheet."""
        edit_ranges = edits.groupBy("book_id").agg(
            *named_exprs(edit_from="min(edit_from)", edit_to="max(edit_to)")
        )
        overlapping_parts = parts.join(edit_ranges, "book_id").filter(
            "load_no > 0 AND first_date <= edit_to AND last_date >= edit_from"
        )
        loaded_lines = self._stored(overlapping_parts)
        worksheet_keys = logs.get_existing_keys(worksheet, loaded_lines).withColumn(
            "on_worksheet", lit(True)
        )
        return join_lookup(loaded_lines, worksheet_keys, logs.LOG_KEYS, "left").filter(
            "isnull(place) = isnull(on_worksheet)"
        )

    @staticmethod
    def _left_behind(parts: DataFrame) -> DataFrame:
        """Return the live parts of mostly superseded writes. Compacting them lets reads skip those writes."""
        is_sparse = f"sum(stored_lines) * {MAX_SUPERSEDED_RATIO + 1} < max(write_lines)"
        sparse_writes = (
            parts.groupBy("stored_in")
            .agg(*named_exprs(is_sparse=is_sparse))
            .filter("is_sparse")
        )
        return parts.filter("stored_lines > 0").join(
            sparse_writes, "stored_in", "left_semi"
        )

    def _write(self, lines: DataFrame, affected_parts: DataFrame) -> None:
        """Write the lines, flagged with ``is_hidden``, as parts. ``affected_parts`` are cataloged even if empty."""
        running_visible_count = f"count_if(NOT is_hidden) OVER (PARTITION BY {', '.join(PART_KEYS)} ORDER BY line_id)"
        numbered_lines = lines.select(
            "*",
            *named_exprs(place=f"int(if(is_hidden, NULL, {running_visible_count}))"),
        )
        write_result, digests = run_concurrently(
            self.spark,
            lambda: self.lines.add(numbered_lines),
            lambda: materialize(affected_parts.select(*PART_KEYS, "digest")),
        )
        part_stats = named_exprs(
            digest=f"if(load_no = 0, {self._digest()}, max(digest))",
            size="count(place)",
            stored_lines="count(line_id)",
            first_date="min(trade_date)",
            last_date="max(trade_date)",
            months=f"sort_array(collect_set(if(line_id IS NULL, NULL, {MONTH_PARTITION_EXPR})))",
            shown_dates="sort_array(collect_set(if(place IS NULL, NULL, trade_date)))",
            stored_in=str(write_result.number),
            write_lines=f"{write_result.count}L",
        )
        catalog_input = write_result.rows.unionByName(digests, allowMissingColumns=True)
        self.parts.upsert(catalog_input.groupBy(*PART_KEYS).agg(*part_stats))

    def _change(
        self, worksheet: DataFrame, offered: DataFrame, is_synced: bool
    ) -> None:
        parts = self.parts.read()
        if is_synced:
            worksheet = worksheet.limit(0)
            edits, toggled_lines = parts.limit(0), worksheet
        else:
            edits = materialize(self._edits(worksheet, parts))
            toggled_lines = self._hidden_or_freed(worksheet, parts, edits)
        edited_lines = worksheet.join(edits, PART_KEYS, "left_semi")
        unedited_parts = parts.join(edits, PART_KEYS, "left_anti")

        def find_new_lines() -> DataFrame:
            existing_lines = (
                self._stored_on_dates(unedited_parts, offered)
                .select(*self._line)
                .unionByName(edited_lines)
            )
            return materialize(
                logs.filter_new_lines(offered, existing_lines).select(*self._line)
            )

        new_lines, toggled_lines = run_concurrently(
            self.spark,
            find_new_lines,
            lambda: materialize(toggled_lines.select(*PART_KEYS, "line_id")),
        )
        rewrite_keys = (
            new_lines.select(*PART_KEYS)
            .union(toggled_lines.select(*PART_KEYS))
            .union(self._left_behind(parts).select(*PART_KEYS))
        )
        new_parts = (
            offered.select(*PART_KEYS, "digest")
            .distinct()
            .join(parts, PART_KEYS, "left_anti")
        )
        new_or_edited_parts = new_parts.unionByName(
            edits.select(*PART_KEYS), allowMissingColumns=True
        )
        affected_parts = materialize(
            unedited_parts.join(rewrite_keys, PART_KEYS, "left_semi").unionByName(
                new_or_edited_parts, allowMissingColumns=True
            )
        )
        if not affected_parts.isEmpty():
            stored_lines = self._stored(affected_parts).join(
                toggled_lines.withColumn("flips", lit(True)),
                [*PART_KEYS, "line_id"],
                "left",
            )
            retained_lines = stored_lines.select(
                *self._line, *named_exprs(is_hidden="isnull(place) = isnull(flips)")
            )
            self._write(
                retained_lines.unionByName(
                    edited_lines.unionByName(new_lines).withColumn(
                        "is_hidden", lit(False)
                    )
                ),
                affected_parts,
            )

    def load(
        self,
        worksheet: DataFrame,
        exports: DataFrame | None = None,
        stamp: str | None = None,
    ) -> None:
        """Sync the snapshot with the worksheet, then append the export lines whose keys are not yet in the log.

        A file that is resubmitted unchanged keeps its position in the log, including for lines it only adds now. If
        ``stamp`` matches that of the last load, the worksheet is assumed to be unchanged and is not read.
        """
        block_cols = named_exprs(block=f"shiftright(line_id, {PART_BITS})")
        snapshot = (
            logs.with_parsed_dates(worksheet)
            .select("*", *block_cols, *named_exprs(load_no="0", file_name="''"))
            .select(*self._line)
        )
        incoming_lines = (
            snapshot.drop("load_no").limit(0)
            if exports is None
            else logs.keyed_lines(exports).select("*", *block_cols)
        )
        files = incoming_lines.groupBy(*_FILE_KEYS).agg(
            *named_exprs(digest=self._digest())
        )
        load_no = self.lines.next_write_no()
        folder = self.lines.folder
        if self.parts.exists():
            loaded_files = (
                self.parts.read()
                .filter("load_no > 0")
                .select(*_FILE_KEYS, "digest", "load_no")
                .distinct()
            )
            files = files.join(loaded_files, [*_FILE_KEYS, "digest"], "left").fillna(
                load_no, "load_no"
            )
            is_synced = stamp is not None and folder.has(f"_followed-{load_no}-{stamp}")
            if exports is not None or not is_synced:
                self._change(
                    snapshot,
                    materialize(join_lookup(incoming_lines, files, _FILE_KEYS)),
                    is_synced,
                )
        else:
            incoming_lines = incoming_lines.withColumn("load_no", lit(load_no))
            lines = snapshot.unionByName(
                logs.filter_new_lines(incoming_lines, snapshot)
            ).withColumn("is_hidden", lit(False))
            self._write(
                lines,
                incoming_lines.select(*PART_KEYS).distinct().join(files, _FILE_KEYS),
            )
        if stamp is not None and not folder.has(
            marker_file := f"_followed-{self.lines.next_write_no()}-{stamp}"
        ):
            folder.create(marker_file, b"")

    @staticmethod
    def _stacked(parts: DataFrame, max_rows: int | None = None) -> DataFrame:
        """Return the parts that start within ``max_rows``, each with its row offset (``before``) in its book's sheet."""
        newest_first = {"load_no": "DESC", "file_name": "DESC"}
        return with_cumulative_offsets(
            parts, ["book_id"], "block", newest_first, max_rows, block_bits=[26]
        )

    def _placed(self, max_rows: int | None = None) -> DataFrame:
        """Return the parts with their pre-repair offsets and ``last_place``, their last position within ``max_rows``."""
        parts = (
            self.parts.read()
            .filter("size > 0")
            .select(*PART_KEYS, "size", "stored_in", "months")
        )
        last_place = "size" if max_rows is None else f"least(size, {max_rows} - before)"
        return self._stacked(parts, max_rows).select(
            "*", *named_exprs(last_place=last_place)
        )

    def _shown(self, positioned_parts: DataFrame) -> DataFrame:
        """Return the parts' visible lines with row numbers and part metadata. No other parts are read."""
        part_lookup = GroupLookup(positioned_parts, [*PART_KEYS, "stored_in"])
        lines = part_lookup.join_to(
            self._opened(part_lookup.frame), spread_by="block"
        ).filter("place <= last_place")
        return lines.select(
            "*",
            *named_exprs(
                row_no="before + place", source_file="if(load_no = 0, NULL, file_name)"
            ),
        )

    def _closed_up(
        self, positioned_parts: DataFrame, suspects: DataFrame | None
    ) -> DataFrame:
        """Like ``_shown``, but drop the lines removed by a repair and renumber the rest contiguously.

        Each part gets its removed positions (``gaps``) and an offset recomputed from the reduced sizes, so lines can be
        renumbered locally.
        """
        if suspects is None:
            positioned_parts = materialize(positioned_parts)
            duplicates = logs.find_duplicates_for_keys(
                self._shown(positioned_parts), self.removed.read()
            )
        else:
            duplicates = logs.find_duplicates_for_keys(
                suspects, self.removed.read(), are_suspects=True
            )
        gaps = duplicates.groupBy(*PART_KEYS).agg(
            *named_exprs(gaps="collect_list(place)")
        )
        parts = positioned_parts.join(gaps.hint("merge"), PART_KEYS, "left").withColumn(
            "gaps", expr("coalesce(gaps, array())")
        )
        resized_parts = parts.withColumn("size", expr("size - array_size(gaps)")).drop(
            "before"
        )
        remaining_lines = self._shown(self._stacked(materialize(resized_parts))).filter(
            "NOT array_contains(gaps, place)"
        )
        return remaining_lines.withColumn(
            "row_no", expr("row_no - array_size(filter(gaps, gap -> gap < place))")
        )

    def _corrected(self, lines: DataFrame) -> DataFrame:
        return (
            logs.deduplicate_for_keys(lines, self.removed.read())
            if self.removed.exists()
            else lines
        )

    def sheet(
        self, max_rows: int | None = None, suspects: DataFrame | None = None
    ) -> DataFrame:
        """Return the log in worksheet order, with ``row_no`` starting at the newest load and last file.

        ``max_rows`` only limits the view and deletes nothing, so keys beyond the limit are still never reloaded. Lines
        removed by a repair count towards the limit, so truncated lines do not reappear in their place.
        """
        positioned_parts = self._placed(max_rows)
        return (
            self._closed_up(positioned_parts, suspects)
            if self.removed.exists()
            else self._shown(positioned_parts)
        ).select(*self._row)

    def latest(self, dates: int) -> DataFrame:
        """Return the sheet lines for each book's latest ``dates`` dates, reading only the relevant writes and months.

        ``row_no`` follows the sheet order, but has gaps where a repair has removed lines.
        """
        visible_dates = self.parts.read().select(
            *PART_KEYS, *named_exprs(trade_date="explode(shown_dates)")
        )
        latest_dates = materialize(get_latest_dates(visible_dates, dates))
        months = (
            visible_dates.join(latest_dates, _DAY_KEYS, "left_semi")
            .groupBy(*PART_KEYS)
            .agg(*named_exprs(months=f"collect_set({MONTH_PARTITION_EXPR})"))
        )
        lines = self._shown(self._placed().drop("months").join(months, PART_KEYS)).join(
            latest_dates, _DAY_KEYS, "left_semi"
        )
        return self._corrected(lines).select(*self._row)

    def suspects(self, max_rows: int | None = None) -> DataFrame:
        """Return the duplicate candidates among the sheet's lines, before any repair.

        Until the next load, the result can be passed to ``repair`` and ``sheet`` with the same ``max_rows`` to avoid
        recomputing it.
        """
        unrepaired_lines = self._shown(self._placed(max_rows))
        return logs.find_duplicate_candidates(
            unrepaired_lines.select(*self._line, "place", "row_no", "source_file")
        )

    def repair(
        self, max_rows: int | None = None, suspects: DataFrame | None = None
    ) -> DataFrame:
        """Quarantine and return each sheet line that duplicates the key and band of a line further down.

        Afterwards, only the bottommost line for each of those keys is visible, even if later edits change which line
        that is. Each repair starts from the lines as loaded, so it also clears keys that are no longer duplicated.
        """
        duplicates = logs.repeated_lines(
            self.suspects(max_rows) if suspects is None else suspects, are_suspects=True
        )
        return self.removed.upsert(duplicates, replacing=self.removed.read())

    def lines_since(self, load_no: int, books: DataFrame) -> DataFrame:
        """Return the lines loaded after ``load_no`` for ``books`` and all lines for other books, without row numbers."""
        parts = self.parts.read()
        backfill_parts = parts.filter(f"load_no <= {load_no}").join(
            books, "book_id", "left_anti"
        )
        lines = self._stored(
            parts.filter(f"load_no > {load_no}").unionByName(backfill_parts)
        ).filter("place IS NOT NULL")
        return self._corrected(
            lines.select("book_id", "line_id", *self.product.columns)
        )

    def traces(self, load_no: int) -> DataFrame:
        """Return per-book fingerprints for detecting changes to the visible lines of loads up to ``load_no``."""
        product_name = lit(self.product.name)
        parts = self.parts.read().filter(f"load_no <= {load_no}")
        part_hashes = parts.select(
            "book_id", xxhash64(product_name, *PART_KEYS, "stored_in").alias("trace")
        )
        return part_hashes.union(
            self.removed.read().select(
                "book_id", xxhash64(product_name, *self.product.columns)
            )
        )

    def sizes(self, max_rows: int | None = None) -> DataFrame:
        """Return each book's ``loaded_rows`` and sheet ``total_rows``. Lines are read only if the log was repaired."""
        total_rows = (
            "sum(size)" if max_rows is None else f"least(sum(size), {max_rows})"
        )
        count_aggs = named_exprs(
            loaded_rows="sum(if(load_no > 0, stored_lines, 0))", total_rows=total_rows
        )
        sizes = (
            self.parts.read()
            .groupBy("book_id")
            .agg(*count_aggs)
            .filter("total_rows > 0")
        )
        if not self.removed.exists():
            return sizes
        visible_counts = (
            self.sheet(max_rows)
            .groupBy("book_id")
            .agg(*named_exprs(total_rows="count(1)"))
        )
        return sizes.drop("total_rows").join(visible_counts, "book_id")
