"""The sector dimension: feed aliases, official names and their display order in reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from sectorflow.functions.expressions import array_literal_sql, named_exprs

# Sanity limit: an exchange has a few dozen sectors, so exceeding this indicates the wrong input table.
MAX_SECTOR_NAMES = 10_000


def resolve_aliases(rows: DataFrame, sector_names: DataFrame) -> DataFrame:
    """Replace feed aliases in ``sector`` with official names. Unknown names are left unchanged."""
    aliases = sector_names.select(
        *named_exprs(sector="raw_sector", official_name="sector")
    )
    return (
        rows.join(aliases, "sector", "left")
        .withColumn("sector", coalesce("official_name", "sector"))
        .drop("official_name")
    )


def official_sectors(sector_names: DataFrame) -> list[str]:
    """Return the distinct official sector names in display order."""
    rows = sector_names.select("sector_ord", "sector").take(MAX_SECTOR_NAMES + 1)
    if len(rows) > MAX_SECTOR_NAMES:
        raise ValueError(f"sector_names has more than {MAX_SECTOR_NAMES} rows")
    return list(dict.fromkeys(sector for _, sector in sorted(rows)))


def conform_to_sectors(
    values: DataFrame, spine: DataFrame, sectors: Sequence[str]
) -> DataFrame:
    """Left-join ``values`` onto every ``spine`` row and sector. Missing sectors get nulls and unknown ones are dropped."""
    grid = spine.select(
        "*", *named_exprs(sector=f"explode({array_literal_sql(sectors)})")
    )
    return grid.join(values, grid.columns, "left")
