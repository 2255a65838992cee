"""Date parsing for string columns and file names.

Only valid calendar dates in the years 1900 to 2199 are parsed; everything else becomes null. This caps any table
with one row per date at ``CALENDAR_DAYS`` rows, however large or dirty the input is. Broadcasts of trading
sessions, session lists and per-stock windows over dates all rely on this bound.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

CALENDAR_DAYS = 109_573
SLASH_DATE_FORMAT = "yyyy/MM/dd"

_YEAR_PATTERN = "(?:19|20|21)[0-9]{2}"
_COMPACT_DATE_PATTERN = _YEAR_PATTERN + "[0-9]{4}"
_DELIMITED_DATE_PATTERN = _YEAR_PATTERN + r"([/-])[0-9]{1,2}\1[0-9]{1,2}"


def _iso_date_sql(text: str, start: int = 1) -> str:
    """Build SQL that formats the eight digits at position ``start`` as ``YYYY-MM-DD``."""
    parts = (
        f"substr({text}, {start + offset}, {length})"
        for offset, length in ((0, 4), (4, 2), (6, 2))
    )
    return f"concat_ws('-', {', '.join(parts)})"


def _parse_date(text: str, iso_sql_by_pattern: dict[str, str]) -> Column:
    cases = " ".join(
        rf"WHEN {text} RLIKE r'\A{pattern}\z' THEN {iso_sql}"
        for pattern, iso_sql in iso_sql_by_pattern.items()
    )
    return expr(f"try_cast(CASE {cases} END AS DATE)")


def compact_date(cell: str) -> Column:
    """Parse a date in ``YYYYMMDD`` format."""
    text = f"trim({cell})"
    return _parse_date(text, {_COMPACT_DATE_PATTERN: _iso_date_sql(text)})


def any_date(cell: str) -> Column:
    """Parse a date in ``YYYY/M/D``, ``YYYY-M-D`` or ``YYYYMMDD`` format."""
    text = f"trim({cell})"
    return _parse_date(
        text,
        {
            _DELIMITED_DATE_PATTERN: f"replace({text}, '/', '-')",
            _COMPACT_DATE_PATTERN: _iso_date_sql(text),
        },
    )


def parse_filename_date(
    filename_col: str, prefix: str = "", suffix: str = ""
) -> Column:
    """Parse the date from a file name that exactly matches ``<prefix>YYYYMMDD<suffix>``."""
    return _parse_date(
        filename_col,
        {
            rf"\Q{prefix}\E{_COMPACT_DATE_PATTERN}\Q{suffix}\E": _iso_date_sql(
                filename_col, len(prefix) + 1
            )
        },
    )


def parse_feed_file_date(feed: str, filename_col: str = "file_name") -> Column:
    """Parse the date from a completed feed file's name; null for in-progress and unrelated files."""
    return parse_filename_date(filename_col, f"{feed}_", ".csv")


def previous_weekday(date_col: str) -> Column:
    """Return the last weekday (Monday to Friday) before the given date."""
    return expr(
        f"date_sub({date_col}, CASE weekday({date_col}) WHEN 0 THEN 3 WHEN 6 THEN 2 ELSE 1 END)"
    )
