"""Parsing, rounding and formatting of numbers.

Unparseable values become null, never an error, NaN or infinity, whether ANSI mode is on or off.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Above this magnitude, sums of doubles can lose integer precision, so the value is treated as invalid.
_MAX_MAGNITUDE = "1e15"
# A cast alone would also accept NaN, inf, 1d and hexadecimal.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
# Fast path: nearly all values match this pattern, which has too few digits to need the magnitude check.
_SHORT_DECIMAL_PATTERN = r"\A-?+[0-9]{1,14}+(?:\.[0-9]*+)?+\z"


def _parse_number(text: str, default: str | float | None = None) -> Column:
    value = f"try_cast({text} AS DOUBLE)"
    full_check = (
        f"{text} RLIKE r'{_DECIMAL_PATTERN}' AND abs({value}) < {_MAX_MAGNITUDE}"
    )
    fallback = "NULL" if default is None else default
    return expr(
        f"if({text} RLIKE r'{_SHORT_DECIMAL_PATTERN}' OR ({full_check}), {value}, double({fallback}))"
    )


def _strip_commas_sql(cell: str) -> str:
    return f"replace({cell}, ',', '')"


def number(cell: str, missing: float | None = None) -> Column:
    """Parse an ASCII decimal with optional sign, exponent and surrounding spaces. ``1,500`` is rejected."""
    return _parse_number(cell, missing)


def grouped_number(cell: str, missing: float | None = None) -> Column:
    """Parse a number that may contain thousands separators."""
    return _parse_number(_strip_commas_sql(cell), missing)


def scrubbed_number(cell: str) -> Column:
    """Parse a number after stripping everything but digits, decimal points and minus signs: ``1.5%`` becomes 1.5."""
    return _parse_number(f"regexp_replace({cell}, '[^0-9.-]', '')")


def market_cap(cell: str) -> Column:
    """Parse a market cap with optional thousands separators, treating the feed's ``-`` placeholder as 0."""
    return _parse_number(_strip_commas_sql(cell), f"if({cell} = '-', 0, NULL)")


def three_decimals(value: str) -> Column:
    """Round to three decimals as NumPy does: scale, round half to even, scale back. Adding 0 normalizes -0.0."""
    return expr(f"rint(({value}) * 1000) / 1000 + 0D")


def finite(value: str) -> Column:
    """Replace NaN and infinity with null."""
    return expr(f"if(abs({value}) < double('inf'), {value}, NULL)")


def two_decimals_text(value: str) -> Column:
    """Format the exact binary value to two decimals: 2.675 gives ``2.67``, -0.001 ``-0.00`` and null ``nan``.

    The fractional part is formatted separately because ``format_number`` loses the last digits of large values.
    """
    integer_part = f"floor(abs({value}))"
    fraction = f"format_number(abs({value}) - {integer_part}, '0.00')"
    sign = f"if(startswith(string({value}), '-'), '-', '')"
    digits = f"{integer_part} + int(left({fraction}, 1)), substr({fraction}, 2)"
    return expr(f"coalesce(concat({sign}, {digits}), 'nan')")
