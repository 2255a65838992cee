"""Pure-Python reference cell parsers, for tests that compute expected results by brute force."""

import re
from datetime import date


def parse_number(cell: str | None) -> float | None:
    match = re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", cell or ""
    )
    return float(cell) if match and abs(float(cell)) < 1e15 else None


def parse_grouped_number(cell: str | None) -> float | None:
    return parse_number((cell or "").replace(",", ""))


def parse_date(cell: str | None, compact_only: bool = False) -> date | None:
    patterns = [
        r"(\d{4})(\d\d)(\d\d)",
        r"(\d{4})/(\d\d?)/(\d\d?)",
        r"(\d{4})-(\d\d?)-(\d\d?)",
    ]
    for pattern in patterns[:1] if compact_only else patterns:
        match = re.fullmatch(pattern, (cell or "").strip(" "), re.ASCII)
        if match and 1900 <= int(match[1]) <= 2199:
            try:
                return date(*map(int, match.groups()))
            except ValueError:
                return None
    return None
