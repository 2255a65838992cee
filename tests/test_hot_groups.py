"""Tests for operators that must handle skewed groups: results on every code path and physical plan shape."""

import re
import statistics
from itertools import accumulate
from random import Random

import pyarrow as pa
import pytest

from sectorflow.operators import groups
from sectorflow.operators.concentration import compute_concentration
from sectorflow.operators.constituents import compute_capped_weights
from sectorflow.plans import audits, digest, stocks, summaries
from sectorflow.plans.feeds import Feeds
from tests.builders import MONDAY, write_tables
from tests.compare import assert_same_rows, get_executed_plan, settings, fetch_sql_rows
from tests.messy import MessyMarket


def stock_days(spark, column: str, sectors: dict[str, list[float]]):
    rows = [
        {
            "trade_date": MONDAY,
            "sector": sector,
            "stock_id": i,
            column: float(value),
            "change_pct": i % 3 / 3,
        }
        for sector, values in sectors.items()
        for i, value in enumerate(values)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


@pytest.mark.parametrize("limit", [None, 50])
def test_row_numbers_are_consecutive_across_blocks(spark, limit):
    ids = Random(1).sample(range(-500, 500), 400) + [2**62, -(2**62)]
    rows = [(line_id % 2, line_id % 3, line_id) for line_id in ids]
    df = spark.createDataFrame(pa.table(list(zip(*rows)), ["book", "load", "line_id"]))
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[2]))
    rows_by_book = [
        [row for row in sorted_rows if row[0] == book][:limit] for book in (0, 1)
    ]
    expected = [
        (*row, row_no)
        for book_rows in rows_by_book
        for row_no, row in enumerate(book_rows, 1)
    ]
    assert_same_rows(
        groups.with_row_numbers(
            df, ["book"], {"load": "DESC"}, limit, block_bits=(4, 2)
        ),
        expected,
    )


def test_joining_hot_key_to_its_aggregate_uses_skew_join(spark):
    df = spark.range(0, 200_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "md5(string(id)) AS load"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, skew_join_conf):
        joined_df = groups.join_lookup(df, df.groupBy("key").count(), ["key"])
        assert len(joined_df.toArrow()) == 200_000
    assert "skew=true" in get_executed_plan(joined_df)


def test_skewed_stock_is_partially_aggregated_before_shuffle(spark, tmp_path):
    tables = MessyMarket(seed=5).tables()
    tables["stock_quotes"] += [
        {**row, "stock_id": 7} for row in tables["stock_quotes"][::2]
    ]
    skewed_dir = write_tables(tmp_path, **tables)
    plan = get_executed_plan(stocks.stock_momentum(spark, skewed_dir))
    assert "partial_max_by" in plan and "REPARTITION_BY_COL" not in plan
    for job in (
        stocks.stock_momentum,
        stocks.smoothed_stock_momentum,
        audits.price_change_audit,
    ):
        assert_same_rows(
            job(spark, skewed_dir), fetch_sql_rows(skewed_dir, job.__name__)
        )


def test_splitting_oversized_buckets_gives_exact_order_statistics(spark):
    rng = Random(1)
    sectors = {
        "nearly equal": [2**20 + rng.randrange(4000) / 2**12 for _ in range(600)]
        + [2**20 + 2**17],
        "all equal": [7] * 301,
        "long tail": [int(rng.paretovariate(0.7)) for _ in range(500)],
        "exactly half": [4, 3, 1],
        "alone": [0.5],
    }
    expected = []
    for sector, values in sectors.items():
        total, values_desc = float(sum(values)), sorted(values, reverse=True)
        count_to_half = next(
            n
            for n, cumsum in enumerate(accumulate(values_desc), 1)
            if cumsum >= total / 2
        )
        shares = (
            sum(values_desc[:5]) / total,
            sum((value / total) ** 2 for value in values),
        )
        median = float(statistics.median(values))
        expected.append(
            (
                MONDAY,
                sector,
                len(values),
                total,
                values.index(max(values)),
                *shares,
                count_to_half,
                median,
            )
        )
    assert_same_rows(
        compute_concentration(stock_days(spark, "turnover", sectors), crowded=3),
        expected,
    )


def share_out(market_caps: list[float]) -> list[float]:
    """Reference implementation of the capping rule: iteratively cap weights and redistribute the excess."""
    limit, capped = max(0.1, 1 / len(market_caps)), set()
    while True:
        uncapped_sum = sum(cap for i, cap in enumerate(market_caps) if i not in capped)
        weights = [
            limit if i in capped else cap / uncapped_sum * (1 - limit * len(capped))
            for i, cap in enumerate(market_caps)
        ]
        over_limit = {i for i, weight in enumerate(weights) if weight > limit}
        if not over_limit:
            return weights
        capped |= over_limit


def test_capped_weights_match_iterative_redistribution(spark):
    sectors = {
        "cascade": [3.0**power for power in range(30)],
        "giant among dwarfs": [9e14] + [0.1 * n for n in range(1, 40)],
        "ten giants": [1e9] * 10 + [1],
        "eleven equal": [5] * 11,
        "exactly ten": [n * n for n in range(1, 11)],
        "three": [1, 2, 3],
        "one": [4],
    }
    expected = []
    for sector, caps in sectors.items():
        weights = share_out(caps)
        sector_return = sum(weight * (i % 3 / 3) for i, weight in enumerate(weights))
        expected += [
            (MONDAY, i, sector, caps[i] / sum(caps), weights[i], sector_return)
            for i in range(len(caps))
        ]
    assert_same_rows(
        compute_capped_weights(stock_days(spark, "market_cap", sectors)), expected
    )


@pytest.mark.parametrize(
    "job",
    [
        summaries.sector_summary,
        summaries.momentum_summary,
        stocks.stock_momentum,
        digest.digest_replay,
    ],
)
def test_core_jobs_avoid_python_udfs_and_cross_joins(spark, sample_dir, job):
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop",
        get_executed_plan(job(spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "job",
    [
        stocks.return_contributors,
        stocks.stock_momentum_leaders,
        stocks.approx_heavy_turnover,
    ],
)
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, job):
    assert re.search(
        r"WindowGroupLimit .*, Partial", get_executed_plan(job(spark, sample_dir))
    )


def test_sector_summary_scans_quotes_once_with_column_pruning(spark, sample_dir):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]",
        get_executed_plan(summaries.sector_summary(spark, sample_dir)),
    )
    quote_scans = [
        re.sub(r"#\d+", "", columns)
        for columns in scans
        if "file_name" in columns and "sector" in columns
    ]
    assert quote_scans == [
        "file_name,sector,price_change,change_pct,turnover,market_cap"
    ]


@pytest.mark.parametrize(
    ("job", "scans", "shuffles"),
    [
        (summaries.momentum_summary, 3, 4),
        (stocks.stock_momentum, 3, 4),
        (digest.digest_leaderboards, 7, 3),
    ],
)
def test_plans_have_expected_scan_and_shuffle_counts(
    spark, sample_dir, job, scans, shuffles
):
    plan = get_executed_plan(job(spark, sample_dir))
    assert (plan.count("FileScan"), len(re.findall(r"\bExchange ", plan))) == (
        scans,
        shuffles,
    )


def test_stock_days_avoids_sort_aggregate_for_numeric_columns(spark, sample_dir):
    assert "SortAggregate(key=[trade_date" not in get_executed_plan(
        Feeds.read(spark, sample_dir).stock_days("price", "turnover")
    )
