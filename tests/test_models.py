"""Tests for the ML models: holdout accuracy, absence of look-ahead bias, and reproducibility."""

from itertools import product

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from sectorflow.plans import learning
from tests.builders import (
    OFFICIAL_SECTORS,
    index,
    make_stock_quote,
    weekdays,
    write_tables,
)
from tests.compare import (
    assert_same_rows,
    read_latest_version,
    collect_rows,
    settings,
    fetch_sql_rows,
)

ALTERNATE_SHUFFLE_CONF = {
    "spark.sql.shuffle.partitions": 3,
    "spark.sql.adaptive.enabled": "false",
}


def fetch_sql_as_pandas(data_dir, name, *columns) -> pd.DataFrame:
    return pd.DataFrame(fetch_sql_rows(data_dir, name, *columns), columns=columns)


@pytest.fixture(scope="module")
def sessions(sample_dir):
    return sorted(
        day for (day,) in fetch_sql_rows(sample_dir, "sessions", "trade_date")
    )


def write_with_replaced_turnover(sample_dir, target_dir, start_date) -> str:
    """Write a copy of the sample data with all turnover replaced from start_date onwards."""
    names = ("stock_quotes", "sector_names")
    tables = {
        name: pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        for name in names
    }
    for row in tables["stock_quotes"]:
        if row["file_name"] >= f"stocks_{start_date:%Y%m%d}":
            row["turnover"] = row["line_id"] % 9973
    return write_tables(target_dir, **tables)


def test_forecast_beats_both_naive_baselines(spark, sample_dir, sessions, out_dir):
    result = learning.forecast_sector_turnover(spark, sample_dir, out_dir)
    summary = fetch_sql_as_pandas(
        sample_dir, "momentum_summary", "trade_date", "sector", "turnover", "ma_20"
    )
    summary[["last", "last_ma"]] = (
        summary.sort_values("trade_date")
        .groupby("sector")[["turnover", "ma_20"]]
        .shift()
    )
    is_official = summary["sector"].isin(
        fetch_sql_as_pandas(sample_dir, "official_sectors", "sector")["sector"]
    )
    holdout = (
        summary[is_official & (summary["trade_date"] >= sessions[-20])]
        .dropna()
        .drop(columns="ma_20")
    )
    assert_same_rows(
        result.drop("predicted"), holdout.itertuples(index=False, name=None)
    )
    actual, *forecasts = np.log1p(
        collect_rows(result, "actual", "predicted", "last_turnover", "last_ma_20")
    ).T
    errors = [np.abs(forecast - actual).mean() for forecast in forecasts]
    assert errors[0] < min(errors[1:])
    (report,) = read_latest_version(out_dir / "forecast_errors")
    assert list(report.values()) == pytest.approx([len(holdout), *errors])


@pytest.fixture(scope="module")
def spells_dir(tmp_path_factory):
    """Write one synthetic stock per sector with autocorrelated turnover, occasionally missing, invalid or negative."""
    rng = np.random.default_rng(2)
    level = np.zeros(len(OFFICIAL_SECTORS))
    quotes = []
    for day in weekdays(130):
        level = 0.85 * level + 0.25 * rng.normal(size=len(level))
        for stock_id, sector in enumerate(OFFICIAL_SECTORS):
            clean_value = int(
                np.exp(8 + stock_id / 4 + level[stock_id] + 0.2 * rng.normal())
            )
            turnover = rng.choice(
                [clean_value, f"{clean_value:,}", "-", "NaN", -5],
                p=[0.88, 0.1, 0.01, 0.005, 0.005],
            )
            quotes += [make_stock_quote(day, stock_id, sector, turnover=turnover)] * (
                rng.random() > 0.05
            )
    return write_tables(tmp_path_factory.mktemp("spells"), stock_quotes=quotes)


def test_both_models_beat_baselines_on_dirty_autocorrelated_data(
    spark, spells_dir, out_dir
):
    forecasts_df = learning.forecast_sector_turnover(spark, spells_dir, out_dir)
    scores_df = learning.inflow_persistence_model(spark, spells_dir, out_dir)
    assert all(
        predicted >= 0 for (predicted,) in collect_rows(forecasts_df, "predicted")
    )
    assert all(
        0 < probability < 1 for (probability,) in collect_rows(scores_df, "probability")
    )
    (forecast,), (persistence,) = (
        read_latest_version(out_dir / name)
        for name in ("forecast_errors", "persistence_errors")
    )
    assert forecast["predicted_error"] < min(
        forecast["last_turnover_error"], forecast["last_ma_20_error"]
    )
    assert persistence["model_error"] < persistence["constant_error"]


def test_models_fall_back_to_baselines_without_training_data(spark, data_dir):
    tables = write_tables(
        data_dir,
        stock_quotes=[
            make_stock_quote(d, turnover=t) for d, t in zip(weekdays(4), [7, 7, 7, 70])
        ],
    )
    assert_same_rows(
        collect_rows(learning.forecast_sector_turnover(spark, tables), "predicted"),
        [(7.0,)] * 3,
    )
    assert collect_rows(
        learning.inflow_persistence_model(spark, tables), "lasted", "probability"
    ) == [(None, 0.5)]


def test_forecast_has_no_leakage_from_target_session(
    spark, sample_dir, sessions, data_dir
):
    def get_first_forecasts(input_dir):
        result = learning.forecast_sector_turnover(spark, input_dir).where(
            f"trade_date = '{sessions[-20]}'"
        )
        return sorted(collect_rows(result, "sector", "predicted"))

    with settings(spark, ALTERNATE_SHUFFLE_CONF):
        actual = get_first_forecasts(
            write_with_replaced_turnover(sample_dir, data_dir, sessions[-20])
        )
    assert actual and actual == get_first_forecasts(sample_dir)


def test_signal_labels_use_next_five_days_and_scores_beat_baseline(
    spark, sample_dir, sessions, out_dir
):
    result = learning.inflow_persistence_model(spark, sample_dir, out_dir)
    momentum = fetch_sql_as_pandas(
        sample_dir,
        "stock_momentum",
        "stock_id",
        "trade_date",
        "turnover",
        "ma_20",
        "ratio_3_10",
    )
    expected = []
    for _, history in momentum.sort_values("trade_date").groupby("stock_id"):
        for i, row in enumerate(history.itertuples()):
            if row.trade_date >= sessions[-40] and row.ratio_3_10 > 1.000001:
                future_turnover = history["turnover"].iloc[i + 1 : i + 6]
                label = (
                    bool(future_turnover.mean() - row.ma_20 > 1e-6)
                    if len(future_turnover) == 5
                    else None
                )
                expected.append((row.stock_id, row.trade_date, row.ratio_3_10, label))
    assert_same_rows(result.drop("probability"), expected)
    label, probability = np.array(
        collect_rows(result.where("lasted IS NOT NULL"), "lasted", "probability")
    ).T
    errors = [np.mean((probability - label) ** 2), label.var()]
    assert errors[0] < 0.95 * errors[1]
    (report,) = read_latest_version(out_dir / "persistence_errors")
    assert list(report.values()) == pytest.approx([len(label), *errors])


def test_signal_score_has_no_leakage_from_later_sessions(
    spark, sample_dir, sessions, data_dir
):
    def get_first_scores(input_dir):
        result = learning.inflow_persistence_model(spark, input_dir).where(
            f"trade_date = '{sessions[-40]}'"
        )
        return sorted(collect_rows(result, "stock_id", "probability"))

    with settings(spark, ALTERNATE_SHUFFLE_CONF):
        actual = get_first_scores(
            write_with_replaced_turnover(sample_dir, data_dir, sessions[-39])
        )
    assert actual and actual == get_first_scores(sample_dir)


def test_inferred_sector_matches_most_correlated_index(spark, sample_dir):
    result = (
        learning.infer_stock_sector(spark, sample_dir)
        .toArrow()
        .to_pandas()
        .set_index("stock_id")
        .dropna()
    )
    stock_days = fetch_sql_as_pandas(
        sample_dir, "stock_days", "trade_date", "stock_id", "change_pct"
    )
    indices = fetch_sql_as_pandas(
        sample_dir, "index_returns", "trade_date", "sector", "index_return", "is_fresh"
    )
    official_sectors = sorted(
        fetch_sql_as_pandas(sample_dir, "official_sectors", "sector")["sector"]
    )
    stocks = stock_days.pivot(
        index="trade_date", columns="stock_id", values="change_pct"
    )
    returns = stocks.join(
        indices.query("is_fresh").pivot(
            index="trade_date", columns="sector", values="index_return"
        )
    )
    most_correlated = returns.corr().loc[result.index, official_sectors].idxmax(axis=1)
    assert (result["predicted_sector"] == most_correlated).mean() > 0.98
    assert (result["predicted_sector"] == result["feed_sector"]).mean() > 0.9


def test_infers_sector_for_unclassified_mislabelled_and_zero_variance_stocks(
    spark, data_dir
):
    days, names = weekdays(60), OFFICIAL_SECTORS[:3]
    returns = np.random.default_rng(1).normal(size=(60, 3))
    indices = [
        index(day, name, value)
        for day, row in zip(days[5:], returns[5:])
        for name, value in zip(names, row)
    ]
    quotes = [
        make_stock_quote(day, 1, None, change_pct=row[1])
        for day, row in zip(days, returns)
    ]
    quotes += [
        make_stock_quote(day, 2, names[0], change_pct=3 * row[2])
        for day, row in zip(days, returns)
    ]
    quotes += [make_stock_quote(day, 3, "", change_pct=0.1) for day in days] + [
        make_stock_quote(day, 4) for day in days[1:]
    ]
    result = learning.infer_stock_sector(
        spark, write_tables(data_dir, stock_quotes=quotes, index_quotes=indices)
    )
    assert_same_rows(
        result,
        [
            (1, 60, None, names[1]),
            (2, 60, names[0], names[2]),
            (3, 60, None, min(OFFICIAL_SECTORS)),
        ],
    )
    without_indices = learning.infer_stock_sector(
        spark, write_tables(data_dir, stock_quotes=quotes)
    )
    assert (
        collect_rows(without_indices, "predicted_sector")
        == [(min(OFFICIAL_SECTORS),)] * 3
    )


def test_clusters_are_compact_converged_and_reproducible(spark, sample_dir):
    result = sorted(collect_rows(learning.cluster_stock_profiles(spark, sample_dir)))
    stock_days = fetch_sql_as_pandas(
        sample_dir, "stock_days", "stock_id", "market_cap", "turnover", "change_pct"
    )
    profiles = [
        (
            stock_id,
            *map(
                float,
                (
                    *np.log(rows[["market_cap", "turnover"]]).mean(),
                    rows["change_pct"].std(ddof=0),
                ),
            ),
        )
        for stock_id, rows in stock_days.dropna()
        .query("market_cap > 0 and turnover > 0")
        .groupby("stock_id")
        if len(rows) >= 20
    ]
    assert_same_rows([row[:4] for row in result], profiles)
    features = np.array(result)[:, 1:4]
    labels = np.array([row[4] for row in result])
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    distances = np.array(
        [
            ((points - points[labels == n].mean(axis=0)) ** 2).sum(axis=1)
            for n in range(1, 9)
        ]
    )
    assert list(dict.fromkeys(labels)) == list(range(1, 9))
    assert (distances.argmin(axis=0) + 1 == labels).mean() >= 0.95
    assert (
        distances[labels - 1, np.arange(len(labels))].sum() <= 0.45 * (points**2).sum()
    )
    with settings(spark, ALTERNATE_SHUFFLE_CONF):
        assert_same_rows(learning.cluster_stock_profiles(spark, sample_dir), result)


def test_recovers_eight_synthetic_clusters_and_ignores_invalid_quotes(spark, data_dir):
    profiles = list(product([1e3, 1e6], [1e2, 1e5], [0.5, 4]))
    quotes = [
        make_stock_quote(
            day,
            stock_id,
            market_cap=cap + stock_id,
            turnover=turnover + stock_id,
            change_pct=volatility * (-1) ** i,
        )
        for stock_id, (cap, turnover, volatility) in enumerate(profiles * 5)
        for i, day in enumerate(weekdays(20))
    ]
    last_day = weekdays(21)[-1]
    quotes += [
        make_stock_quote(last_day, 0, market_cap="-"),
        make_stock_quote(last_day, 1, turnover=-9),
        make_stock_quote(last_day, 2, change_pct=""),
    ]
    result = learning.cluster_stock_profiles(
        spark, write_tables(data_dir, stock_quotes=quotes)
    )
    assert sorted(collect_rows(result, "stock_id", "peer_group")) == [
        (stock_id, stock_id % 8 + 1) for stock_id in range(40)
    ]


@pytest.mark.parametrize(
    ("caps", "groups"), [([5], [1]), ([5, 5, 5], [1, 1, 1]), ([9, 5, 9], [1, 2, 1])]
)
def test_handles_fewer_distinct_profiles_than_clusters(spark, data_dir, caps, groups):
    quotes = [
        make_stock_quote(day, stock_id, market_cap=cap)
        for day in weekdays(20)
        for stock_id, cap in enumerate(caps)
    ]
    result = learning.cluster_stock_profiles(
        spark, write_tables(data_dir, stock_quotes=quotes)
    )
    assert sorted(collect_rows(result, "stock_id", "peer_group")) == list(
        enumerate(groups)
    )


@pytest.mark.parametrize(
    "onsets", [(0, 80), ()], ids=["an old and a new theme", "only noise"]
)
def test_detects_synthetic_themes_and_ignores_sector_effects(spark, data_dir, onsets):
    rng = np.random.default_rng(1)
    days = weekdays(120)
    themes = [range(0, 20), range(20, 35)][: len(onsets)]
    log_turnover = (
        10
        + 0.3 * rng.normal(size=(200, 120))
        + rng.normal(size=(5, 120))[np.arange(200) % 5]
    )
    for members, onset in zip(themes, onsets):
        log_turnover[members, onset:] += 1.5 * (rng.random(120 - onset) < 0.15)
    # Stock 0 is listed about halfway through the period and stock 199 in the last week.
    listing_offsets = {0: 50, 199: 115}
    quotes = [
        make_stock_quote(
            day,
            stock_id,
            OFFICIAL_SECTORS[stock_id % 5],
            turnover=int(np.exp(log_turnover[stock_id, i])),
        )
        for i, day in enumerate(days)
        for stock_id in range(200)
        if i >= listing_offsets.get(stock_id, 0)
    ]
    result = (
        learning.inflow_theme_discovery(
            spark, write_tables(data_dir, stock_quotes=quotes)
        )
        .toArrow()
        .to_pandas()
    )
    assert sorted(result.stock_id) == list(range(200)) and result.settled.all()
    assert [
        sorted(members) for _, members in result.groupby("theme_id")["stock_id"]
    ] == list(map(list, themes))
