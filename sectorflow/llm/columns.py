"""Helpers for returning an operator's output columns alongside the caller's passthrough columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, struct

from sectorflow.functions.expressions import named_exprs


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Pass the rows unchanged through a generator to block Catalyst's predicate pushdown.

    Pushdown would inline a column's whole expression into the filter, where any array referenced by a lambda is
    recomputed for every element.
    """
    return df.select(inline(array(struct("*"))))


class PassthroughColumns:
    """Exposes the input as ``rows``, with all but ``used_columns`` renamed to avoid clashes with temporary columns."""

    def __init__(self, df: DataFrame, *used_columns: str):
        self._names = {
            name if name in used_columns else f"_carried_{i}": name
            for i, name in enumerate(df.columns)
        }
        self.rows = df.toDF(*self._names)

    def restore(self, df: DataFrame, **new_columns: str) -> DataFrame:
        """Restore the original column names and append the ``new_columns`` SQL expressions, overriding on conflict."""
        original_columns = [
            col(temp_name).alias(name)
            for temp_name, name in self._names.items()
            if name.lower() not in new_columns
        ]
        return df.select(*original_columns, *named_exprs(**new_columns))
