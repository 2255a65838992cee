"""Tests for parsing and formatting cell values."""

import re
from datetime import date
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, strategies
from hypothesis import settings as search

from sectorflow.functions import dates, numbers
from sectorflow.functions.expressions import literal
from sectorflow.functions.market import cap_band
from tests.compare import collect_rows, settings


def evaluate(spark, function, cells) -> list:
    df = spark.createDataFrame(pa.table({"cell": list(cells)})).coalesce(1)
    return [value for (value,) in collect_rows(df.select(function("cell")))]


def assert_parses(spark, function, expected: dict):
    assert dict(zip(expected, evaluate(spark, function, expected))) == expected


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_number_parses_only_ascii_decimals(spark, either_ansi_mode):
    valid = {
        "+5": 5,
        "5.": 5,
        ".5": 0.5,
        " -1e3 ": -1000,
        "999999999999999": 999999999999999,
        "1e-999": 0,
    }
    invalid = [
        None,
        "",
        "-",
        ".",
        "1,500",
        "2%",
        "NaN",
        "inf",
        "1d",
        "2f",
        "0x1p3",
        "１２",
        "5\n",
        "\t5",
        "1e15",
        "1e999",
    ]
    assert_parses(spark, numbers.number, valid | dict.fromkeys(invalid))


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (numbers.market_cap, [1234, 0, -5, None, None, 1000, None]),
        (lambda cell: numbers.number(cell, missing=0), [0, 0, -5, 0, 0, 1000, 0]),
        (
            lambda cell: numbers.grouped_number(cell, missing=0),
            [1234, 0, -5, 0, 0, 1000, 0],
        ),
        (numbers.grouped_number, [1234, None, -5, None, None, 1000, None]),
        (numbers.scrubbed_number, [1234, None, -5, None, 1.5, 13, None]),
    ],
)
def test_number_parsers_differ_only_on_edge_cases(spark, function, expected):
    assert (
        evaluate(spark, function, ["1,234", "-", "-5", "", "1.5%", "1e3", None])
        == expected
    )


@search(max_examples=10, deadline=None, database=None)
@given(
    strategies.lists(
        strategies.text("0123456789+-.eE dx\n", max_size=8), min_size=100, max_size=200
    )
)
def test_number_matches_python_float_on_arbitrary_text(spark, cells):
    def parse(cell):
        try:
            return (
                float(cell)
                if re.fullmatch("[0-9+.eE -]*", cell) and abs(float(cell)) < 1e15
                else None
            )
        except ValueError:
            return None

    assert evaluate(spark, numbers.number, cells) == [parse(cell) for cell in cells]


def test_date_parsers_accept_only_valid_dates_in_supported_formats(
    spark, either_ansi_mode
):
    leap_day = date(2024, 2, 29)
    invalid = dict.fromkeys(
        [
            None,
            "",
            "20230229",
            "2024/13/1",
            "2024/2-29",
            "18991231",
            "22000101",
            "2024",
            "20240229\n",
        ]
    )
    valid = {" 20240229 ": leap_day, "2024/2/29": leap_day, "2024-02-29": leap_day}
    assert_parses(spark, dates.any_date, invalid | valid)
    assert_parses(
        spark,
        dates.compact_date,
        invalid | dict.fromkeys(valid) | {" 20240229 ": leap_day},
    )


def test_file_date_is_parsed_only_from_valid_feed_file_names(spark):
    invalid = [
        "stocks_20250106.csv.part",
        "stocks_20251131.csv",
        "indices_20250106.csv",
        "stocks_20250106xcsv",
    ]
    expected = {"stocks_20250106.csv": date(2025, 1, 6)} | dict.fromkeys(invalid)
    assert_parses(
        spark, lambda name: dates.parse_feed_file_date("stocks", name), expected
    )


def test_calendar_days_matches_supported_date_range():
    assert dates.CALENDAR_DAYS == (date(2200, 1, 1) - date(1900, 1, 1)).days


def test_cap_band_upper_bounds_are_exclusive_and_null_maps_to_mega(spark):
    bands = {
        0.0: "small",
        9999.5: "small",
        1e4: "mid",
        1e5: "large",
        1e6: "mega",
        None: "mega",
    }
    assert_parses(spark, cap_band, bands)


def test_three_decimals_matches_numpy_on_ties(spark):
    values = np.arange(-4000, 4001) / 2000
    assert evaluate(spark, numbers.three_decimals, values) == list(np.around(values, 3))


def test_two_decimals_text_matches_python_formatting(spark):
    random = Random(1)
    values = (
        [n / 1000 for n in range(-3000, 3001)]
        + [random.uniform(-1, 1) * 10.0**n for n in range(16)]
        + [-0.0]
    )
    assert evaluate(spark, numbers.two_decimals_text, [*values, None]) == [
        *(f"{v:.2f}" for v in values),
        "nan",
    ]


def test_non_finite_values_become_null(spark):
    assert evaluate(spark, numbers.finite, [1.5, np.inf, -np.inf, np.nan]) == [
        1.5,
        None,
        None,
        None,
    ]


def test_sql_literal_round_trips_special_characters(spark):
    text = 'it\'s "a" \\n \\ ${spark.app.name} %_\n𠮷'
    assert spark.range(1).selectExpr(literal(text)).first()[0] == text
