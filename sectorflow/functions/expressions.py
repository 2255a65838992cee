"""Helpers for building columns from SQL expressions."""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr


def named_exprs(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg``: ``named_exprs(total="sum(x)")`` gives ``sum(x) AS total``."""
    return [expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def literal(value: str | date | None) -> str:
    """Render a string, date or ``None`` as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def array_literal_sql(
    values: Iterable[str | date | None], element_type: str = "STRING"
) -> str:
    """Build a SQL array literal that keeps its element type even when empty."""
    return f"CAST(array({', '.join(map(literal, values))}) AS ARRAY<{element_type}>)"


def in_list_sql(column: str, values: Iterable[str | date]) -> str:
    """Build an ``IN`` predicate that supports predicate pushdown, or ``false`` if ``values`` is empty."""
    literals = ", ".join(map(literal, values))
    return f"{column} IN ({literals})" if literals else "false"


def map_values(column: str, mapping: Mapping[str, str]) -> Column:
    """Look up the column's value in ``mapping``; unmapped values become null."""
    cases = " ".join(
        f"WHEN {literal(key)} THEN {literal(replacement)}"
        for key, replacement in mapping.items()
    )
    return expr(f"CASE {column} {cases} END")


def with_non_null_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add or replace a column and drop rows where it is null, evaluating ``value`` once per row.

    Catalyst inlines a column's expression into every filter on it, including the null checks that it infers
    from joins, so a value would be parsed several times. It never inlines a generator, hence the ``explode``.
    """
    return df.withColumn(name, explode(array(value))).filter(f"{name} IS NOT NULL")


def filter_non_null(df: DataFrame, name: str) -> DataFrame:
    """Drop rows where an existing parsed column is null, without reparsing it. See ``with_non_null_column``."""
    return with_non_null_column(df, name, col(name))
