"""Market calculations shared by several jobs."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr, product

from sectorflow.functions.expressions import literal
from sectorflow.vocabulary import BAND_LIMITS, LARGEST_BAND


def cap_band(cap: str, limits: Mapping[str, float] = BAND_LIMITS) -> Column:
    """Return the first band whose upper limit exceeds the market cap. A null cap falls through to the largest band."""
    cases = " ".join(
        f"WHEN {cap} < {limit} THEN {literal(band)}" for band, limit in limits.items()
    )
    return expr(f"CASE {cases} ELSE {literal(LARGEST_BAND)} END")


def weighted_mean(weighted_value: str, weight: str) -> Column:
    """Aggregate: a weighted mean whose divisor is at least 1. The weight of a missing value still counts."""
    return expr(f"coalesce(sum({weighted_value}), 0D) / greatest(sum({weight}), 1D)")


def advance_ratio(advancers: str = "advancers", decliners: str = "decliners") -> Column:
    """Return the fraction of stocks that advanced; null if both counts are zero."""
    return expr(f"try_divide({advancers}, {advancers} + {decliners})")


def compound_growth(return_pct: str) -> Column:
    """Aggregate percentage returns into a compound growth factor."""
    return product(expr(f"1 + {return_pct} / 100"))
