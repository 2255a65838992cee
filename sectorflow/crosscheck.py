"""Reference SQL statements for cross-checking job outputs against DuckDB.

Each statement lives in the ``sql`` directory next to the code it checks, and is written for clarity, not for scale. A
first line of ``-- uses: a, b`` declares its dependencies, which are inlined as common table expressions.
Input tables must be registered under their own names. ``$over(sheets, name)`` expands to the named statement as a
subquery, with the numbered rows of ``sheets`` substituted for both log tables.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

from sectorflow.vocabulary import PRODUCTS

_PACKAGES = ("operators", "plans", "streaming")

_PARSE_NUMBER_SQL = r"""CASE WHEN regexp_full_match(CELL, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
    AND abs(TRY_CAST(CELL AS DOUBLE)) < 1e15 THEN TRY_CAST(CELL AS DOUBLE) END"""
_PARSE_DATE_SQL = """CASE WHEN regexp_full_match(CELL, ' *(19|20|21)[0-9][0-9](SPELLINGS) *')
    THEN CAST(try_strptime(trim(CELL, ' '), ['%Y%m%d', '%Y/%m/%d', '%Y-%m-%d']) AS DATE) END"""
# Parsing macros that statements can apply to a column, e.g. $number(turnover).
_CELL_PARSERS = {
    "number": _PARSE_NUMBER_SQL,
    "grouped": _PARSE_NUMBER_SQL.replace("CELL", "replace(CELL, ',', '')"),
    "scrubbed": _PARSE_NUMBER_SQL.replace(
        "CELL", "regexp_replace(CELL, '[^0-9.-]', '', 'g')"
    ),
    "compact_date": _PARSE_DATE_SQL.replace("SPELLINGS", "[0-9]{4}"),
    "date": _PARSE_DATE_SQL.replace(
        "SPELLINGS", "[0-9]{4}|(/[0-9]{1,2}){2}|(-[0-9]{1,2}){2}"
    ),
}


def _find_sql_file(name: str) -> Traversable | None:
    candidates = (
        files("sectorflow") / package / "sql" / f"{name}.sql" for package in _PACKAGES
    )
    return next((path for path in candidates if path.is_file()), None)


def has_statement(name: str) -> bool:
    return _find_sql_file(name) is not None


def _text(name: str) -> str:
    if not has_statement(name):
        raise KeyError(f"no SQL statement named {name}")
    return _find_sql_file(name).read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    """Return the statement's transitive dependencies in topological order."""
    uses_match = re.match(r"-- uses: (.*)", _text(name))
    direct_deps = uses_match[1].split(", ") if uses_match else []
    return list(
        dict.fromkeys(
            cte for dep in direct_deps for cte in [*_resolve_dependencies(dep), dep]
        )
    )


def _build_subquery(sheets_table: str, name: str) -> str:
    key_columns = "row_no AS line_id, strftime(trade_date, '%Y/%m/%d') AS trade_date"
    value_columns = "* EXCLUDE (product, line_id, trade_date, is_keyed)"
    log_ctes = (
        f"{p.name}_log AS (SELECT {key_columns}, {value_columns} FROM {sheets_table} WHERE product = '{p.name}')"
        for p in PRODUCTS
    )
    return f"(WITH {', '.join(log_ctes)} FROM ({build_statement(name)}))"


def build_statement(name: str) -> str:
    """Return the named statement as a self-contained query, with dependencies inlined and macros expanded."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_text(cte)})" for cte in [*_resolve_dependencies(name), name]
    )
    query = f"WITH {ctes}\nSELECT * FROM {name}"
    query = re.sub(
        r"\$over\((\w+), (\w+)\)", lambda match: _build_subquery(*match.groups()), query
    )
    return re.sub(
        r"\$(\w+)\(([\w.]+)\)",
        lambda match: _CELL_PARSERS[match[1]].replace("CELL", match[2]),
        query,
    )
