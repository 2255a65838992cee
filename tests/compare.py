"""Test helpers for comparing rows, running SQL statements and reading job output."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from sectorflow.crosscheck import build_statement


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _row_sort_key(row: tuple) -> list:
    """Sort by non-float values first, so that floating-point error cannot reorder rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return [
        exact_values,
        [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)],
    ]


def _values_match(got, expected) -> bool:
    if isinstance(got, float) and isinstance(expected, float):
        return math.isclose(got, expected, rel_tol=1e-10, abs_tol=1e-10)
    return got == expected and type(got) is type(expected)


def assert_same_rows(
    got: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, ignoring order."""
    got, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows,
            key=_row_sort_key,
        )
        for rows in (got, expected)
    )
    for row, expected_row in zip(got, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(got) == len(expected), f"got {len(got)} rows, expected {len(expected)}"


def run_query(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the tables in a data directory and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def run_named_sql(data_dir: str, name: str) -> tuple[list[str], list[tuple]]:
    """Run one of the library's SQL statements by name and return its column names and rows."""
    return run_query(data_dir, build_statement(name))


def fetch_sql_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    column_names, rows = run_named_sql(data_dir, name)
    return (
        [tuple(row[column_names.index(column)] for column in columns) for row in rows]
        if columns
        else rows
    )


def read_latest_version(table_dir: Path) -> list[dict]:
    """Return the rows in the latest version of a stored table."""
    return pq.read_table(max(table_dir.iterdir()), partitioning=None).to_pylist()


def snapshot_file_stats(directory: Path) -> dict[str, tuple[int, int]]:
    """Return the size and modification time of every file under a directory, for change detection."""
    files = (path for path in directory.rglob("*") if path.is_file())
    return {
        str(path.relative_to(directory)): (path.stat().st_size, path.stat().st_mtime_ns)
        for path in files
    }


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)
