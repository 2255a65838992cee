"""Operators for history logs: worksheets of summary rows, newest load first, where each key is loaded only once.

A *book* is one desk's workbook with its own logs. A row is *keyed* if it has a parseable date and a sector.
The key is (book, date, sector). It excludes the band, so a sector's bands are loaded or skipped together.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    date_format,
    desc,
    expr,
    lit,
    when,
    xxhash64,
)

from sectorflow.functions.dates import SLASH_DATE_FORMAT, any_date
from sectorflow.functions.expressions import (
    literal,
    named_exprs,
    in_list_sql,
    with_non_null_column,
)
from sectorflow.functions.market import advance_ratio
from sectorflow.functions.numbers import grouped_number, number
from sectorflow.operators.groups import GroupLookup, join_lookup
from sectorflow.operators.momentum import MEASURES, RATIOS
from sectorflow.operators.sector_names import resolve_aliases
from sectorflow.sources.scratch import materialize
from sectorflow.vocabulary import BAND_LABELS, TOTAL_BAND, TOTAL_LABEL

LOG_KEYS = ["book_id", "trade_date", "sector"]
MAX_SHEET_ROWS = 19_800
IS_TOTAL = f"cap_band <=> {literal(TOTAL_LABEL)}"


def with_parsed_dates(lines: DataFrame) -> DataFrame:
    """Parse ``trade_date`` as a date without dropping any rows."""
    return lines.withColumn("trade_date", any_date("trade_date"))


def filter_dated_lines(lines: DataFrame) -> DataFrame:
    return with_non_null_column(lines, "trade_date", any_date("trade_date"))


def keyed_lines(lines: DataFrame) -> DataFrame:
    return filter_dated_lines(lines.filter("sector != ''"))


def keyed_totals(sector_log: DataFrame) -> DataFrame:
    return keyed_lines(sector_log.filter(IS_TOTAL))


def select_latest_file(exports: DataFrame) -> DataFrame:
    """Return the rows of each book's last file by name, materialized because a load reads them several times."""
    files = exports.select("book_id", "file_name").distinct()
    latest_files = files.groupBy("book_id").agg(
        *named_exprs(file_name="max(file_name)")
    )
    return materialize(
        exports.join(latest_files, ["book_id", "file_name"], "left_semi")
    )


def exclude_backup_files(exports: DataFrame) -> DataFrame:
    """Keep only rows from ``.csv`` files, so that a bulk load ignores backups."""
    return exports.filter("endswith(file_name, '.csv')")


def _filter_to_incoming_dates(log: DataFrame, offered: DataFrame) -> DataFrame:
    """Filter a log with parsed dates to the incoming dates, to avoid shuffling the rest of its history."""
    # Safe to broadcast: at most one row per calendar day.
    return log.join(
        broadcast(offered.select("trade_date").distinct()), "trade_date", "left_semi"
    )


def get_existing_keys(log: DataFrame, offered: DataFrame) -> DataFrame:
    """Return the distinct keys already logged on the incoming dates. The log's dates must be parsed."""
    return _filter_to_incoming_dates(log, offered).select(*LOG_KEYS).distinct()


def filter_new_lines(offered: DataFrame, log: DataFrame) -> DataFrame:
    """Return the keyed export rows whose key is neither in the log nor in a file whose name sorts earlier.

    The log's dates must be parsed. The source file is chosen per distinct key, so heavily duplicated keys add
    no extra cost. All of a key's rows in that file are kept, including duplicates.
    """
    first_files = offered.groupBy(*LOG_KEYS).agg(
        *named_exprs(file_name="min(file_name)")
    )
    new_keys = first_files.join(get_existing_keys(log, offered), LOG_KEYS, "left_anti")
    return offered.join(new_keys, [*LOG_KEYS, "file_name"], "left_semi")


def _band_join_key(lines: DataFrame) -> list[Column]:
    """Build a null-safe ``band`` join key that works for both the sector log and the momentum log."""
    return named_exprs(
        band="array(cap_band)" if "cap_band" in lines.columns else "array(string(NULL))"
    )


def find_discarded_values(
    exports: DataFrame, log: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Return the numeric values in skipped rows that differ from those in the log after the load.

    The log's dates must be parsed. Each row is compared with the last worksheet row for its key and band, if any.
    """
    incoming = keyed_lines(exports)
    band_key = _band_join_key(log)
    new_rows = filter_new_lines(incoming, log)
    measures_struct = f"struct({', '.join(measures)})"
    updated_log = _filter_to_incoming_dates(log, incoming).unionByName(
        new_rows.drop("file_name")
    )
    logged_values = updated_log.groupBy(*LOG_KEYS, *band_key).agg(
        *named_exprs(logged=f"max_by({measures_struct}, line_id)")
    )
    skipped_rows = incoming.join(new_rows, "line_id", "left_anti").select(
        "*", *band_key
    )
    stack_args = ", ".join(
        f"{literal(name)}, {name}, logged.{name}" for name in measures
    )
    id_columns = ["book_id", "file_name", "trade_date", "sector"]
    return (
        join_lookup(skipped_rows, logged_values, [*LOG_KEYS, "band"], "left")
        .selectExpr(
            "*",
            f"stack({len(measures)}, {stack_args}) AS (column_name, offered_value, logged_value)",
        )
        .selectExpr(
            "line_id",
            "column_name",
            *id_columns,
            "band[0] AS cap_band",
            "offered_value",
            "logged_value",
        )
        .withColumns(
            {name: grouped_number(name) for name in ("offered_value", "logged_value")}
        )
        .filter("offered_value IS NOT NULL AND NOT offered_value <=> logged_value")
    )


def _fingerprinted(lines: DataFrame) -> DataFrame:
    """Filter to keyed rows and add a ``fingerprint`` hash of the key and band. Dates must be parsed."""
    keyed = lines.filter("trade_date IS NOT NULL AND sector != ''")
    return keyed.withColumn("fingerprint", xxhash64(*LOG_KEYS, *_band_join_key(lines)))


def _filter_by_fingerprint(lines: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """Return rows matching a fingerprint, with ``band`` added. Only these are shuffled in full and compared by key."""
    matched = GroupLookup(fingerprints.select("fingerprint"), ["fingerprint"]).filter(
        _fingerprinted(lines)
    )
    return materialize(matched.drop("fingerprint")).select("*", *_band_join_key(lines))


def _find_superseded_lines(suspects: DataFrame) -> DataFrame:
    last_line_ids = suspects.groupBy(*LOG_KEYS, "band").agg(
        *named_exprs(lowest="max(line_id)")
    )
    return join_lookup(
        suspects, last_line_ids.hint("merge"), [*LOG_KEYS, "band"]
    ).filter("line_id < lowest")


def find_duplicate_candidates(lines: DataFrame) -> DataFrame:
    """Return a materialized superset of the rows with a duplicate key and band. Dates must be parsed."""
    return _filter_by_fingerprint(
        lines, _fingerprinted(lines).groupBy("fingerprint").count().filter("count > 1")
    )


def repeated_lines(lines: DataFrame, are_suspects: bool = False) -> DataFrame:
    """Return the rows whose key and band appear again further down the worksheet. Dates must be parsed.

    All rows for a key come from one file or from the worksheet, so ``line_id`` determines their order. Set
    ``are_suspects`` if the input comes from ``find_duplicate_candidates``, to skip repeating that prefilter.
    """
    return _find_superseded_lines(
        lines if are_suspects else find_duplicate_candidates(lines)
    ).select(*lines.columns)


def find_duplicates_for_keys(
    lines: DataFrame, repaired_rows: DataFrame, are_suspects: bool = False
) -> DataFrame:
    """Return the ``repeated_lines`` whose key and band appear in ``repaired_rows``."""
    repaired_keys = repaired_rows.select(*LOG_KEYS, *_band_join_key(lines)).distinct()
    candidates = (
        lines
        if are_suspects
        else _filter_by_fingerprint(
            lines, _fingerprinted(repaired_rows).select("fingerprint").distinct()
        )
    )
    return _find_superseded_lines(
        candidates.join(repaired_keys.hint("merge"), repaired_keys.columns, "left_semi")
    ).select(*lines.columns)


def deduplicate_for_keys(lines: DataFrame, repaired_rows: DataFrame) -> DataFrame:
    """Deduplicate each key and band found in ``repaired_rows``, keeping its last worksheet row. Dates must be parsed."""
    duplicates = find_duplicates_for_keys(lines, repaired_rows).select(
        *LOG_KEYS, "line_id"
    )
    return GroupLookup(duplicates, duplicates.columns).filter(lines, "left_anti")


def to_worksheet(lines: DataFrame) -> DataFrame:
    """Convert stored rows to the input table format, so that any job that reads the inputs can read them."""
    line_id_override = {"line_id": col("row_no")} if "row_no" in lines.columns else {}
    return lines.withColumns(
        {**line_id_override, "trade_date": date_format("trade_date", SLASH_DATE_FORMAT)}
    )


def get_latest_rows(
    summary_log: DataFrame, max_rows: int = MAX_SHEET_ROWS
) -> DataFrame:
    """Return up to ``max_rows`` rows of a typed log, newest session first and bands before totals within a session."""
    totals_last = (
        [expr(f"cap_band = {literal(TOTAL_BAND)}")]
        if "cap_band" in summary_log.columns
        else []
    )
    sort_keys = [
        column for column in ("sector", "cap_band") if column in summary_log.columns
    ]
    return summary_log.orderBy(desc("trade_date"), *totals_last, *sort_keys).limit(
        max_rows
    )


def compute_load_stats(exports: DataFrame, log: DataFrame) -> DataFrame:
    """Count the incoming, unkeyed, added and skipped rows per file of a bulk load, and the resulting log size."""
    incoming_counts = (
        with_parsed_dates(exclude_backup_files(exports))
        .groupBy(*LOG_KEYS, "file_name")
        .agg(*named_exprs(lines="count(1)"))
    )
    existing_keys = get_existing_keys(keyed_lines(log), incoming_counts).withColumn(
        "logged", lit(True)
    )
    first_file = f"min(file_name) OVER (PARTITION BY {', '.join(LOG_KEYS)})"
    flagged = incoming_counts.join(existing_keys, LOG_KEYS, "left").select(
        "*",
        *named_exprs(
            is_keyed="trade_date IS NOT NULL AND coalesce(sector, '') != ''",
            is_new=f"logged IS NULL AND file_name = {first_file}",
        ),
    )
    file_stats = flagged.groupBy("book_id", "file_name").agg(
        *named_exprs(
            offered="sum(lines)",
            unkeyed="sum(if(is_keyed, 0, lines))",
            added="sum(if(is_keyed AND is_new, lines, 0))",
            skipped="sum(if(is_keyed AND NOT is_new, lines, 0))",
        )
    )
    log_sizes = log.groupBy("book_id").agg(*named_exprs(old_lines="count(1)"))
    running_total = "coalesce(old_lines, 0) + sum(added) OVER (PARTITION BY book_id ORDER BY file_name)"
    return file_stats.join(log_sizes, "book_id", "left").select(
        *file_stats.columns, *named_exprs(total_after=running_total)
    )


def build_typed_history(
    sector_log: DataFrame, momentum_log: DataFrame, sector_names: DataFrame
) -> DataFrame:
    """Join both logs into one typed row per key, taking each log's values from the key's last worksheet row."""

    def deduplicate_log(
        lines: DataFrame, log_name: str, value_columns: list[str]
    ) -> DataFrame:
        aggregates = {
            f"{log_name}_lines": "count(1)",
            "line": f"max_by(struct({', '.join(value_columns)}), line_id)",
        }
        per_key = (
            resolve_aliases(lines, sector_names)
            .groupBy(*LOG_KEYS)
            .agg(*named_exprs(**aggregates))
        )
        return per_key.select(*LOG_KEYS, f"{log_name}_lines", "line.*")

    total_columns = ["advancers", "decliners", "return_pct", "turnover"]
    ratio_columns = ["ratio_5_20", "ratio_3_10"]
    count_columns = ["sector_lines", "momentum_lines"]
    return (
        deduplicate_log(keyed_totals(sector_log), "sector", total_columns)
        .join(
            deduplicate_log(keyed_lines(momentum_log), "momentum", ratio_columns),
            LOG_KEYS,
            "full",
        )
        .withColumns({column: grouped_number(column) for column in total_columns})
        .withColumns({column: number(column) for column in ratio_columns})
        .fillna(0, count_columns)
        .select(
            *LOG_KEYS,
            *count_columns,
            *total_columns,
            advance_ratio().alias("advance_ratio"),
            *ratio_columns,
        )
    )


def find_missing_key_lines(log: DataFrame) -> DataFrame:
    """Return the original rows that lack a parseable date or a sector, with a ``reason`` column added."""
    reason = when(any_date("trade_date").isNull(), "no_date")
    return with_non_null_column(
        log, "reason", reason.when(expr("coalesce(sector, '') = ''"), "no_sector")
    )


def find_invalid_entries(sector_log: DataFrame) -> DataFrame:
    """Return sector log keys that are incomplete, duplicated or mislabelled, or whose bands do not sum to the total."""
    measures = ["advancers", "decliners", "turnover"]
    label_counts = [
        f"count_if(cap_band = {literal(label)})" for label in BAND_LABELS.values()
    ]
    is_band = in_list_sql(
        "cap_band", [label for label in BAND_LABELS.values() if label != TOTAL_LABEL]
    )
    total_count = f"count_if({IS_TOTAL})"
    band_count = f"count_if({is_band})"
    sum_diffs = [
        f"abs(sum(if({is_band}, {name}, 0)) - sum(if({IS_TOTAL}, {name}, 0)))"
        for name in measures
    ]
    error_conditions = {
        "no_total": f"{total_count} = 0",
        "no_bands": f"{band_count} = 0",
        "repeated_band": f"greatest({', '.join(label_counts)}) > 1",
        "bad_label": f"{total_count} + {band_count} < count(1)",
        "sums_differ": f"{total_count} = 1 AND {band_count} > 0 AND greatest({', '.join(sum_diffs)}) >= 0.5",
    }
    return (
        keyed_lines(sector_log)
        .withColumns({name: grouped_number(name, missing=0) for name in measures})
        .groupBy(*LOG_KEYS)
        .agg(*named_exprs(lines="count(1)", **error_conditions))
        .filter(" OR ".join(error_conditions))
    )


def find_invalid_ratios(momentum_log: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Return momentum log keys that are duplicated, or whose ratios are missing or inconsistent with their averages."""
    expected_ratios = {
        ratio: f"try_divide(ma_{short}, ma_{long})"
        for ratio, (short, long) in RATIOS.items()
    }
    is_missing = " OR ".join(
        f"({ratio} IS NULL AND {expected} IS NOT NULL)"
        for ratio, expected in expected_ratios.items()
    )
    is_mismatch = " OR ".join(
        f"abs({ratio} - {expected}) > {tolerance}"
        for ratio, expected in expected_ratios.items()
    )
    error_conditions = {
        "repeated_key": "count(1) > 1",
        "lost_ratio": f"bool_or({is_missing})",
        "wrong_ratio": f"count_if({is_mismatch}) > 0",
    }
    return (
        keyed_lines(momentum_log)
        .withColumns(
            {
                name: number(name) if name in RATIOS else grouped_number(name)
                for name in MEASURES
            }
        )
        .groupBy(*LOG_KEYS)
        .agg(*named_exprs(lines="count(1)", **error_conditions))
        .filter(" OR ".join(error_conditions))
    )
