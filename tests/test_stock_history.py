"""Tests for stock name, market and sector history (SCD Type 2): shuffle count and partition-independent results."""

import re

import pytest

from sectorflow.plans import feeds, stocks
from tests.builders import BANKS, MINING, make_stock_quote, weekdays, write_tables
from tests.compare import assert_same_rows, get_executed_plan, fetch_sql_rows

DAYS = FIRST, SECOND, THIRD, FOURTH = weekdays(4)
STOCK_QUOTES = [
    make_stock_quote(day, stock_id, stock_name=f"n{stock_id * day.day % 3}")
    for day in DAYS
    for stock_id in range(20)
]


@pytest.fixture
def unpublished(monkeypatch):
    """Make the job return its history without writing it, so tests can inspect the query plan."""
    monkeypatch.setattr(stocks, "publish", lambda df, _: df)


def test_history_uses_one_shuffle_between_two_sorts(spark, data_dir, unpublished):
    input_dir = write_tables(
        data_dir, stock_quotes=STOCK_QUOTES + [make_stock_quote(FIRST, None)] * 50
    )
    history_df = stocks.stock_classification_history(spark, input_dir)
    assert re.findall(r"\b(Sort|Exchange) ", get_executed_plan(history_df)) == [
        "Sort",
        "Exchange",
        "Sort",
    ]
    assert_same_rows(
        history_df, fetch_sql_rows(input_dir, "stock_classification_history")
    )


def test_skewed_stock_is_pre_aggregated_before_shuffle(spark, data_dir, unpublished):
    skewed_quotes = [
        make_stock_quote(day, 7, market=f"m{i % 3}") for i, day in enumerate(DAYS * 20)
    ]
    input_dir = write_tables(data_dir, stock_quotes=STOCK_QUOTES + skewed_quotes)
    history_df = stocks.stock_classification_history(spark, input_dir)
    assert re.search(
        r"Exchange hashpartitioning\(trade_date.*\n.*partial_max_by",
        get_executed_plan(history_df),
    )
    assert_same_rows(
        history_df, fetch_sql_rows(input_dir, "stock_classification_history")
    )


@pytest.mark.parametrize("most_lines", [0, 1000])
def test_history_handles_nulls_corrections_and_duplicate_ids(
    spark, data_dir, monkeypatch, few_rows, most_lines
):
    monkeypatch.setattr(feeds, "CALENDAR_DAYS", most_lines)
    quotes = [
        *[make_stock_quote(FIRST, line_id=1)] * 2,
        make_stock_quote(SECOND, stock_name="corrected below"),
        make_stock_quote(SECOND, sector="銀行"),
        make_stock_quote(THIRD, stock_name=""),
        make_stock_quote(THIRD, stock_name="stale", row_date=None),
        make_stock_quote(FOURTH),
        make_stock_quote(FOURTH, sector=None),
        make_stock_quote(FOURTH, None),
        make_stock_quote(FIRST, 2, MINING, line_id=None),
    ]
    assert_same_rows(
        stocks.stock_classification_history(
            spark, write_tables(data_dir, stock_quotes=quotes)
        ),
        [
            (1, 1, None, None, BANKS, FIRST, THIRD, 2),
            (1, 2, "", None, BANKS, THIRD, FOURTH, 1),
            (1, 3, None, None, BANKS, FOURTH, None, 1),
            (2, 1, None, None, None, FIRST, None, 1),
        ],
    )
    assert stocks.stock_classification_history(spark, write_tables(data_dir)).isEmpty()
