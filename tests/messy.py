"""Small synthetic market dataset with deliberately corrupted cells and frequent data quality issues of every kind.

Numbers are multiples of 0.25, so sums are exact in any order and ties are frequent.
"""

import csv
import io
from datetime import date, timedelta
from random import Random

from sectorflow.vocabulary import INDEX_HEADERS, STOCK_HEADERS
from tests.builders import (
    evening_timestamp,
    index,
    make_landed_file,
    make_log_row,
    make_stock_quote,
    weekdays,
)

SECTOR_NAMES = [
    {"raw_sector": raw, "sector": name, "sector_ord": sort_order}
    for raw, name, sort_order in [
        ("銀行", "銀行業", 3),
        ("ぎんこう", "銀行業", 9),
        ("鉱業", "鉱業", 1),
        ("建設", "建設業", 3),
        ("a,b", 'it\'s "a,b" \\ ${x}', 5),
        ("化学", "化学", 6),
        ("機械", "機械", -7),
        ("𠮷", "𠮷業", 8),
    ]
]
KNOWN_SECTORS = sorted(
    {name[column] for name in SECTOR_NAMES for column in ("raw_sector", "sector")}
)
OFFICIAL_SECTORS = sorted({name["sector"] for name in SECTOR_NAMES})
INVALID_SECTORS = [None, "", " ", "株価指数", "銀行 ", "ｷｶｲ", "two\nlines"]
INVALID_NUMBERS = [
    None,
    "",
    "-",
    " -",
    "NaN",
    "inf",
    "1d",
    "0x1p3",
    "1e15",
    "１２",
    "5\n",
    "2%",
]
EDGE_CASE_NUMBERS = [*INVALID_NUMBERS, "1,500", " +3. ", "1e2", "-0"]
INVALID_DATES = [
    None,
    "",
    "日付",
    "20250230",
    "2025/13/1",
    "2025/1-6",
    "18991231",
    "2025-01-06 00:00",
]


class MessyMarket:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.days = sorted({*weekdays(44), date(2025, 1, 18), date(2025, 2, 2)})

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def mostly(self, default, alternatives: list, probability: float = 0.08):
        return self.random.choice(alternatives) if self.chance(probability) else default

    def number(self, low: int, high: int):
        return self.mostly(self.random.randint(low, high) / 4, EDGE_CASE_NUMBERS)

    def spelled(self, day: date):
        date_strings = [
            f"{day:%Y/%m/%d}",
            f"{day.year}/{day.month}/{day.day}",
            f" {day:%Y-%m-%d}",
            f"{day:%Y%m%d} ",
        ]
        return self.mostly(self.random.choice(date_strings), INVALID_DATES, 0.04)

    def as_file(self, rows: list[dict], day: date) -> list[dict]:
        """Set the rows' file metadata in place, occasionally with a late arrival time or an invalid name suffix."""
        landed_at = evening_timestamp(day, self.mostly(0, [1, 2, 9, 45], 0.25))
        suffix = self.mostly("", [".part", "\n"], 0.05)
        for row in rows:
            row["file_name"] += suffix
            row["landed_at"] = landed_at + timedelta(
                milliseconds=self.mostly(0, [700], 0.02)
            )
        return rows

    def stock_line(self, day: date, stock_id: int) -> dict:
        return make_stock_quote(
            day,
            self.mostly(stock_id, [None], 0.03),
            self.mostly(
                (
                    "銀行"
                    if stock_id % 2
                    else KNOWN_SECTORS[stock_id // 2 % len(KNOWN_SECTORS)]
                ),
                INVALID_SECTORS + KNOWN_SECTORS,
            ),
            stock_name=self.mostly(
                f"name {stock_id}", [None, "", f"name {stock_id + 1}"], 0.05
            ),
            market=self.mostly("main", [None, "", "growth"]),
            row_date=self.mostly(
                f"{day:%Y%m%d}",
                [self.spelled(day), f"{day - timedelta(1):%Y%m%d}", None, ""],
            ),
            price=self.number(400, 404),
            price_change=self.number(-2, 2),
            change_pct=self.number(-6, 6),
            volume=self.number(0, 2),
            turnover=self.mostly(self.number(-2, 12), [0, 40, "1,000"]),
            market_cap=self.mostly(
                self.random.choice([0.25, 9999.75, 10000, "100,000", 1e6, -5]),
                EDGE_CASE_NUMBERS,
            ),
        )

    def stock_quotes(self) -> list[dict]:
        quotes, rows = [], []
        for day in self.days:
            if rows and self.chance(0.1):
                rows = [
                    {**row, "file_name": f"stocks_{day:%Y%m%d}.csv"}
                    for row in reversed(rows)
                ]
            else:
                ids = [
                    stock_id
                    for stock_id in range(-3, 38)
                    for _ in range(self.mostly(1, [0, 2, 3]))
                ]
                rows = [self.stock_line(day, stock_id) for stock_id in ids]
            quotes += self.as_file(rows, day)
        return quotes

    def index_quotes(self) -> list[dict]:
        quotes = []
        for day in [*self.days, self.days[-1] + timedelta(3)]:
            names = self.random.choices(
                [*OFFICIAL_SECTORS, *KNOWN_SECTORS, None, "whole market"], k=25
            )
            quotes += self.as_file(
                [
                    index(day, n, self.number(-3, 3), row_date=self.spelled(day))
                    for n in names
                ],
                day,
            )
        return quotes

    def summary_lines(
        self, book_id: int, day: date, with_bands: bool, anomaly_rate: float
    ) -> list[dict]:
        columns = "advancers decliners return_pct turnover return_rank ma_3 ma_5 ma_10 ma_20 ratio_5_20 ratio_3_10"
        rows = []
        for sector in self.random.sample(
            KNOWN_SECTORS + INVALID_SECTORS, self.random.randint(1, 15)
        ):
            bands = self.random.sample(
                ["小型", "中型", "大型", "超大型", "", None], self.random.randint(0, 2)
            )
            for band in ["全体"] * self.mostly(1, [0, 2, 9], anomaly_rate) + (
                bands if with_bands else []
            ):
                cells = {column: self.number(-1, 3) for column in columns.split()}
                rows.append(
                    make_log_row(
                        self.spelled(day), sector, book_id, cap_band=band, **cells
                    )
                )
        return rows

    def log(self, date_counts: dict[int, int], with_bands: bool) -> list[dict]:
        """Generate log rows for each book, injecting duplicate keys only into book 2."""
        return [
            row
            for book_id, num_dates in date_counts.items()
            for day in self.random.sample(self.days[:30], num_dates)
            for row in self.summary_lines(
                book_id, day, with_bands, 0.3 if book_id == 2 else 0
            )
        ]

    def exports(self, with_bands: bool) -> list[dict]:
        return [
            {**row, "file_name": name}
            for book_id in (1, 2, 9)
            for name in self.random.sample(
                ["a.csv", "b.csv", "b.csv.bak", "c.CSV", "ｄ.csv", "𠮷.csv"], 4
            )
            for day in self.random.sample(self.days[27:33], 3)
            for row in self.summary_lines(book_id, day, with_bands, 0.2)
        ]

    def report_cells(self) -> list[dict]:
        metrics = ["return_pct", "return_rank", "ratio_5_20", "ratio_3_10"]
        return [
            make_log_row(
                self.spelled(day),
                sector,
                book_id,
                metric=self.random.choice(metrics),
                cell=self.number(-1, 3),
            )
            for book_id in (1, 2, 8)
            for day in self.days[:25]
            for sector in self.random.choices(KNOWN_SECTORS + INVALID_SECTORS, k=12)
        ]

    def feed_file(self, folder: str, day: date, is_stocks: bool) -> dict:
        """Return a landed file with its expected records under ``lines`` (``None`` if the file is invalid)."""
        if is_stocks:
            rows = [
                self.stock_line(day, code) | {"stock_code": code}
                for code in range(self.mostly(14, [0, 1], 0.15))
            ]
        else:
            names = self.random.choices(OFFICIAL_SECTORS, k=self.mostly(8, [0]))
            rows = [
                index(day, name, self.mostly(self.number(-3, 3), ["-0.00"], 0.3))
                for name in names
            ]
        headers = list((STOCK_HEADERS if is_stocks else INDEX_HEADERS).items())
        self.random.shuffle(headers)
        for row in rows:
            cells = {
                name: "" if row.get(name) is None else str(row[name])
                for name, _ in headers
            }
            row |= {
                name: cell.encode("cp932", "ignore").decode("cp932") or None
                for name, cell in cells.items()
            }
        records = ([row[name] for name, _ in headers] for row in [dict(headers), *rows])
        csv.writer(buffer := io.StringIO()).writerows(records)
        content = self.mostly(
            buffer.getvalue(), [None, b"", b"<html>401</html>", b"\x81"], 0.1
        )
        name = f"{'stocks' if is_stocks else 'indices'}_{day:%Y%m%d}.csv{self.mostly('', ['.part'], 0.05)}"
        return make_landed_file(name, content, folder) | {
            "lines": rows if isinstance(content, str) else None
        }

    def landed_files(self) -> list[dict]:
        """Return files in roughly date order, including late arrivals and identical or modified redeliveries."""
        arrivals = [
            (0, make_landed_file("notes.txt", "x", "nothing usable") | {"lines": None})
        ]
        for folder, days in {
            "long": self.days[:27],
            "it's/short": self.days[9:16],
        }.items():
            for i, day in enumerate(days):
                for is_stocks in [True] * self.mostly(1, [0, 2, 2, 3], 0.3) + [
                    False
                ] * self.mostly(1, [0, 2], 0.2):
                    copies = [self.feed_file(folder, day, is_stocks)] * self.mostly(
                        1, [2]
                    )
                    arrivals += [
                        (i + self.random.random() + self.mostly(0, [2, 6], 0.25), file)
                        for file in copies
                    ]
        return [
            file | {"file_id": i}
            for i, (_, file) in enumerate(sorted(arrivals, key=lambda x: x[0]), -3)
        ]

    def tables(self) -> dict[str, list[dict]]:
        holidays = [
            None,
            date(1600, 1, 3),
            date(2025, 1, 18),
            *self.days[14:18],
            self.days[14],
            self.days[30],
        ]
        outputs = [
            f"{day:%Y%m%d}_{product}_summary.csv"
            for day in self.days
            for product in ("sector", "momentum")
        ]
        return {
            "stock_quotes": self.stock_quotes(),
            "index_quotes": self.index_quotes(),
            "sector_names": SECTOR_NAMES,
            "market_holidays": [{"holiday_date": day} for day in holidays],
            "output_listing": [
                {
                    "file_name": name + self.mostly("", [".tmp"]),
                    "written_at": evening_timestamp(self.days[0]),
                }
                for name in self.random.choices(outputs, k=120)
            ],
            "sector_log": self.log({1: 26, 2: 24, 3: 2, 4: 3}, with_bands=True),
            "momentum_log": self.log({1: 22, 2: 28, 3: 4, 5: 3}, with_bands=False),
            "sector_exports": self.exports(with_bands=True),
            "momentum_exports": self.exports(with_bands=False),
            "report_cells": self.report_cells(),
            "landed_files": self.landed_files(),
        }
