"""Tests for analyses that SQL cannot express, or can express only for simple input."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import pairwise, product
from random import Random

import pytest

from sectorflow.operators import estimates
from sectorflow.plans import sectors, stocks
from tests.builders import MONDAY, make_stock_quote, weekdays, write_tables
from tests.compare import assert_same_rows, collect_rows, settings, fetch_sql_rows
from tests.messy import MessyMarket


@pytest.fixture(scope="module", params=["sample", "messy"])
def market(request, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir
    return write_tables(
        tmp_path_factory.mktemp("messy"), **MessyMarket(seed=4).tables()
    )


def get_current_stock_rows(input_dir, *columns):
    return [
        row
        for is_current, *row in fetch_sql_rows(
            input_dir, "stock_rows", "is_current", *columns
        )
        if is_current
    ]


def test_rotation_scores_match_power_iteration(spark, market):
    names = [name for (name,) in fetch_sql_rows(market, "official_sectors", "sector")]
    daily_turnover = defaultdict(Counter)
    for day, sector, turnover in get_current_stock_rows(
        market, "trade_date", "sector", "turnover"
    ):
        if sector in names and turnover > 0:
            daily_turnover[day][sector] += turnover
    monthly_flows = defaultdict(Counter)
    for prev_day, day in pairwise(sorted(daily_turnover)):
        share_change = {
            s: daily_turnover[day][s] / daily_turnover[day].total()
            - daily_turnover[prev_day][s] / daily_turnover[prev_day].total()
            for s in names
        }
        total_gain = sum(max(value, 0) for value in share_change.values())
        for src, dst in product(names, names):
            monthly_flows[day.replace(day=1)][src, dst] += (
                max(-share_change[src], 0) * max(share_change[dst], 0) / total_gain
            )
    expected = []
    for month, flow in monthly_flows.items():
        outflow = {i: sum(flow[i, j] for j in names) for i in names}
        transition = {
            (i, j): flow[i, j] / outflow[i] if outflow[i] else 1 / len(names)
            for i, j in flow
        }
        score = dict.fromkeys(names, 1 / len(names))
        for _ in range(200):
            score = {
                j: 0.15 / len(names)
                + 0.85 * sum(score[i] * transition[i, j] for i in names)
                for j in names
            }
        expected += [
            (month, j, sum(flow[i, j] for i in names), outflow[j], score[j])
            for j in names
        ]
    assert_same_rows(sectors.sector_rotation_scores(spark, market), expected)


def test_approx_quantiles_are_group_values_within_rank_tolerance(spark, market):
    groups = defaultdict(list)
    for day, sector, change in get_current_stock_rows(
        market, "trade_date", "sector", "change_pct"
    ):
        for group in (sector, "") if change is not None else ():
            groups[day, group].append(change)
    result = collect_rows(sectors.approx_return_quantiles(spark, market))
    assert len(result) == len(groups)
    for day, sector, quote_count, *quantiles in result:
        values = sorted(groups[day, sector])
        assert quote_count == len(values) and quantiles == sorted(quantiles)
        for probability, value in zip(estimates.QUANTILES.values(), quantiles):
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            assert (
                min(abs(rank - probability * quote_count) for rank in ranks)
                <= 0.01 * quote_count + 1
            )


def test_active_stock_estimates_are_within_five_percent(spark, market):
    groups = defaultdict(list)
    for day, sector, stock_id, turnover in get_current_stock_rows(
        market, "trade_date", "sector", "stock_id", "turnover"
    ):
        if stock_id is not None and turnover > 0:
            for group in product((f"{day:%Y-%m}", "all"), (sector, "")):
                groups[group].append((day, stock_id))
    result = collect_rows(sectors.approx_active_stocks(spark, market))
    assert len(result) == len(groups)
    for month, sector, session_count, estimate in result:
        day_count, stock_count = (
            len(set(column)) for column in zip(*groups[month, sector])
        )
        assert session_count == day_count and abs(estimate - stock_count) <= max(
            0.05 * stock_count, 2
        )


def test_sketch_error_bounds_hold_for_large_groups_across_partitions(spark):
    num_rows = 1_000_003
    quotes_df = spark.range(0, num_rows, 1, 40).selectExpr(
        f"DATE '{MONDAY}' AS trade_date",
        "'x' AS sector",
        "true AS is_current",
        "id AS stock_id",
        "1D AS turnover",
        f"double(id * 7919 % {num_rows}) AS change_pct",
    )
    for _, _, _, *quantiles in collect_rows(
        estimates.estimate_return_quantiles(quotes_df)
    ):
        assert quantiles == pytest.approx(
            [probability * num_rows for probability in estimates.QUANTILES.values()],
            abs=0.01 * num_rows,
        )
    counts = collect_rows(
        estimates.active_stocks(estimates.build_activity_sketches(quotes_df)),
        "active_stocks",
    )
    assert [count for (count,) in counts] == pytest.approx([num_rows] * 4, rel=0.05)


def test_stored_sketches_persist_after_source_quotes_are_removed(
    spark, data_dir, out_dir
):
    for day, stock_ids in zip(weekdays(2), ([1, 2], [2, 3])):
        input_dir = write_tables(
            data_dir,
            stock_quotes=[make_stock_quote(day, stock_id) for stock_id in stock_ids],
        )
        result = sectors.approx_active_stocks(spark, input_dir, out_dir)
    assert ("all", "", 2, 3) in collect_rows(result)


def test_smoothing_preserves_state_across_arrow_batches(spark, market):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 37}):
        assert_same_rows(
            stocks.smoothed_stock_momentum(spark, market),
            fetch_sql_rows(market, "smoothed_stock_momentum"),
        )


def test_lineage_resolves_long_chains_and_widely_shared_names(spark, data_dir):
    day1, day2 = weekdays(2)
    chain_ids = Random(1).sample(range(100, 400), 300)
    quotes = [
        make_stock_quote(day1, chain_ids[i], stock_name=f"name {i + offset}")
        for i in range(300)
        for offset in (0, 1)
    ]
    quotes += [
        make_stock_quote(day2, stock_id, None, stock_name="popular")
        for stock_id in range(1000, 3000)
    ]
    quotes += [
        make_stock_quote(day1, 1, stock_name=""),
        make_stock_quote(day2, 2, stock_name=""),
        make_stock_quote(day2, chain_ids[7]),
    ]
    expected = [(stock_id, 100, 300, 301, day1, day2) for stock_id in chain_ids]
    expected += [
        (stock_id, 1000, 2000, 1, day2, day2) for stock_id in range(1000, 3000)
    ]
    expected += [(1, 1, 1, 0, day1, day1), (2, 2, 1, 0, day2, day2)]
    assert_same_rows(
        stocks.listing_lineage(spark, write_tables(data_dir, stock_quotes=quotes)),
        expected,
    )


def test_company_moving_averages_continue_across_stock_id_change(spark, data_dir):
    day1, day2 = weekdays(2)
    quotes = [
        make_stock_quote(day1, 5, stock_name="same", turnover=10),
        make_stock_quote(day2, 9, stock_name="same", turnover=30),
    ]
    result = stocks.company_momentum(spark, write_tables(data_dir, stock_quotes=quotes))
    assert sorted(collect_rows(result, "company_id", "trade_date", "ma_20")) == [
        (5, day1, 10),
        (5, day2, 20),
    ]


def test_split_adjustment_restates_earlier_prices_and_ignores_small_corrections(
    spark, data_dir
):
    prices_and_changes = [(400, 0), (204, 4), (210, 5), (2200, 100)]
    quotes = [
        make_stock_quote(day, price=p, price_change=c)
        for day, (p, c) in zip(weekdays(4), prices_and_changes)
    ]
    result = stocks.split_adjusted_prices(
        spark, write_tables(data_dir, stock_quotes=quotes)
    ).orderBy("trade_date")
    assert collect_rows(result, "split_factor", "adjusted_price") == [
        (None, 2000),
        (0.5, 2040),
        (None, 2100),
        (10, 2200),
    ]


@pytest.mark.parametrize(
    ("quotes", "adjusted", "doubtful"),
    [
        ([(400, 0), ("-", "-"), (202, 2)], [200, 202], []),
        ([(400, 0), (100, "-"), (101, 1)], [100, 100, 101], []),
        ([(100, 0), (101, 50), (102, 1)], [100, 101, 102], [101]),
        ([(100, 0), ("-", "-"), (140, 1)], [100, 140], [140]),
    ],
    ids=["across a gap", "without a change", "one bad change", "a rise during a gap"],
)
def test_split_detection_requires_matching_price_move(
    spark, data_dir, quotes, adjusted, doubtful
):
    rows = [
        make_stock_quote(day, price=price, price_change=change)
        for day, (price, change) in zip(weekdays(3), quotes)
    ]
    result = stocks.split_adjusted_prices(
        spark, write_tables(data_dir, stock_quotes=rows)
    ).orderBy("trade_date")
    actual = collect_rows(result, "adjusted_price", "is_doubtful")
    assert actual == [(price, price in doubtful) for price in adjusted]
