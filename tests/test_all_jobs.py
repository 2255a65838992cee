"""Run every job against three datasets: the sample market, a messy market and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from inspect import signature

import pytest

from sectorflow.catalog import JOBS
from sectorflow.crosscheck import has_statement
from tests.builders import write_tables
from tests.compare import assert_same_rows, collect_rows, run_named_sql
from tests.messy import MessyMarket

JOB_NAMES = [job.__name__ for job in JOBS]
JOB_NAMES_WITH_SQL = [name for name in JOB_NAMES if has_statement(name)]


def run_all_jobs(spark, data_dir):
    """Run jobs concurrently, as small jobs leave most cores idle. Return futures so each fails in its own test."""

    def run(job):
        result = job(spark, data_dir)
        return result.dtypes, collect_rows(result)

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {job.__name__: pool.submit(run, job) for job in JOBS}


@pytest.fixture(scope="module")
def messy_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("messy"), **MessyMarket(seed=1).tables()
    )


@pytest.fixture(scope="module")
def on_sample(spark, sample_dir):
    return run_all_jobs(spark, sample_dir)


@pytest.fixture(scope="module")
def on_messy(spark, messy_dir):
    return run_all_jobs(spark, messy_dir)


@pytest.fixture(scope="module")
def on_nothing(spark, tmp_path_factory):
    return run_all_jobs(spark, write_tables(tmp_path_factory.mktemp("empty")))


def assert_matches_sql(results, data_dir, name):
    dtypes, rows = results[name].result()
    columns, expected = run_named_sql(data_dir, name)
    assert [column for column, _ in dtypes] == columns
    assert expected, "the data set does not exercise this job"
    assert_same_rows(rows, expected)


@pytest.mark.parametrize("name", JOB_NAMES)
def test_messy_data_produces_only_finite_numbers(on_messy, name):
    _, rows = on_messy[name].result()
    assert all(
        abs(cell) < float("inf")
        for row in rows
        for cell in row
        if isinstance(cell, float)
    )


@pytest.mark.parametrize("name", JOB_NAMES)
def test_empty_input_returns_no_rows_and_preserves_schema(on_nothing, on_sample, name):
    dtypes, rows = on_nothing[name].result()
    sample_dtypes, sample_rows = on_sample[name].result()
    assert sample_rows and not rows
    assert dtypes == [
        (column, dtype) for column, dtype in sample_dtypes if not column[0].isdigit()
    ]


def test_jobs_that_write_output_are_idempotent(spark, on_messy, messy_dir, out_dir):
    def run_twice(job):
        name = job.__name__
        job(spark, messy_dir, out_dir / name)
        # A backfill returns only the work that was pending, so the second run is empty.
        expected = [] if name == "backfill_summaries" else on_messy[name].result()[1]
        assert_same_rows(job(spark, messy_dir, out_dir / name), expected)

    with ThreadPoolExecutor(max_workers=6) as pool:
        list(
            pool.map(
                run_twice,
                [job for job in JOBS if "out_dir" in signature(job).parameters],
            )
        )
