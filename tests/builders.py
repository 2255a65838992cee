"""Builders for small test input tables. All stocks, prices and workbooks are synthetic."""

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta
from itertools import count, islice
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from sectorflow.sources.exchange import TOKYO_SECTORS
from sectorflow.sources.tables import SCHEMAS

MONDAY = date(2025, 1, 6)
BANKS = "銀行業"
BUILDERS = "建設業"
MINING = "鉱業"
OFFICIAL_SECTORS = list(TOKYO_SECTORS.values())
SECTOR_NAMES = [
    {"raw_sector": raw_name, "sector": name, "sector_ord": ordinal}
    for ordinal, (raw_name, name) in enumerate(TOKYO_SECTORS.items(), 1)
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def weekdays(num_days: int, start: date = MONDAY) -> list[date]:
    days = (start + timedelta(offset) for offset in count())
    return list(islice((day for day in days if day.weekday() < 5), num_days))


def evening_timestamp(day: date, days_late: int = 0) -> datetime:
    return datetime.combine(day + timedelta(days_late), time(17))


def make_stock_quote(
    day: date, stock_id: int | None = 1, sector: str | None = BANKS, **cells
) -> dict:
    """Build a row of the day's stock file, using defaults for unspecified columns."""
    defaults = {
        "price": 100,
        "price_change": 1,
        "change_pct": 1,
        "volume": 10,
        "turnover": 100,
        "market_cap": 5000,
    }
    metadata = {
        "file_name": f"stocks_{day:%Y%m%d}.csv",
        "landed_at": evening_timestamp(day),
        "row_date": f"{day:%Y%m%d}",
    }
    return {**metadata, "stock_id": stock_id, "sector": sector, **defaults, **cells}


def index(day: date, name: str | None = BANKS, change_pct=1, **cells) -> dict:
    metadata = {
        "file_name": f"indices_{day:%Y%m%d}.csv",
        "landed_at": evening_timestamp(day),
        "row_date": f"{day:%Y%m%d}",
    }
    return {**metadata, "index_name": name, "change_pct": change_pct, **cells}


def make_log_row(
    day: date | str | None, sector: str | None = BANKS, book_id: int = 1, **cells
) -> dict:
    """Build a row for either log or for a pending export file. Sector log rows default to the total band."""
    date_str = f"{day:%Y/%m/%d}" if isinstance(day, date) else day
    return {
        "book_id": book_id,
        "trade_date": date_str,
        "sector": sector,
        "cap_band": "全体",
        **cells,
    }


def make_landed_file(
    name: str, content: str | bytes | None, folder: str = "a", encoding: str = "cp932"
) -> dict:
    file_bytes = content.encode(encoding) if isinstance(content, str) else content
    return {"folder": folder, "file_name": name, "file_bytes": file_bytes}


def build_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build the named input table from rows. IDs auto-increment unless given, and string columns are cast to ``str``."""
    column_types = dict(column.split() for column in SCHEMAS[name].split(", "))
    rows_with_ids = [
        {"line_id": row_id, "file_id": row_id, **row}
        for row_id, row in enumerate(rows, 1)
    ]

    def coerce_value(row: dict, column: str):
        value = row.get(column)
        return (
            str(value)
            if column_types[column] == "string" and value is not None
            else value
        )

    return pa.table(
        {
            column: pa.array(
                [coerce_value(row, column) for row in rows_with_ids],
                _ARROW_TYPES[column_types[column]],
            )
            for column in column_types
        }
    )


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Create or overwrite a data directory. Unspecified tables are written empty, except for ``sector_names``."""
    folder.mkdir(parents=True, exist_ok=True)
    tables.setdefault("sector_names", SECTOR_NAMES)
    for name in SCHEMAS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)
