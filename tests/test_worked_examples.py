"""One small case for each study and audit, with its result worked out by hand."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date, timedelta

import pytest

from sectorflow.plans import (
    audits,
    dashboards,
    digest,
    history,
    learning,
    reports,
    sectors,
    stocks,
    summaries,
)
from sectorflow.streaming import jobs as streams
from tests.builders import (
    BANKS,
    BUILDERS,
    MINING,
    evening_timestamp,
    index,
    make_log_row,
    make_stock_quote,
    weekdays,
    write_tables,
)
from tests.compare import assert_same_rows, collect_rows

DAYS = weekdays(23)
MON, TUE, WED, THU, FRI = DAYS[:5]
SAT = FRI + timedelta(1)
JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)


@dataclass(frozen=True)
class Example:
    """Input ``tables``, and the rows that a job gives for them, in its own columns or in the ``shown`` ones."""

    tables: dict[str, list[dict]]
    expected: list[tuple]
    where: str = "true"
    shown: tuple[str, ...] = ()
    options: dict = field(default_factory=dict)


def make_quote_tables(*lines, **other_tables):
    return {"stock_quotes": list(lines), **other_tables}


def make_stock_series(turnovers, stock_id=1, sector=BANKS, **cells):
    """A stock's lines on successive days; it has none where the turnover is ``None``."""
    given = [
        (day, turnover)
        for day, turnover in zip(DAYS, turnovers)
        if turnover is not None
    ]
    return [
        make_stock_quote(day, stock_id, sector, turnover=turnover, **cells)
        for day, turnover in given
    ]


def make_return_rows(values, sector=BANKS):
    return [
        make_log_row(day, sector, return_pct=value)
        for day, value in zip(DAYS, values)
        if value is not None
    ]


# On the sixth day the 5/20 ratio is 120 / 100 for banks and 60 / 100 for mining. Until then both are 1.
RISING = make_stock_series([0, 120, 120, 120, 120, 120])
FALLING = make_stock_series([300, 60, 60, 60, 60, 60], 2, MINING)
THREE_SECTORS = make_quote_tables(
    *(
        make_stock_quote(TUE, at, name)
        for at, name in enumerate([BANKS, BUILDERS, MINING, "unofficial"])
    ),
    make_stock_quote(MON),
    index_quotes=[
        index(TUE, BANKS, 2),
        index(TUE, BUILDERS, 2),
        index(TUE, "unofficial", 9),
    ],
)

EXAMPLES = {
    summaries.turnover_weighted_return: Example(
        make_quote_tables(
            make_stock_quote(MON, 1, change_pct=2, turnover=300),
            make_stock_quote(MON, 2, change_pct=-2, turnover=100.9, market_cap=10_000),
            make_stock_quote(MON, 3, MINING, change_pct=5, turnover="1,500"),
        ),
        [(MON, BANKS, 2, 400, 1.0), (MON, MINING, 1, 0, 0.0)],
    ),
    history.bulk_load_counts: Example(
        {
            "sector_log": [make_log_row(MON), make_log_row("junk")],
            "sector_exports": [
                *(
                    make_log_row(day, file_name="a.csv")
                    for day in ("20250106", TUE, TUE, None)
                ),
                make_log_row(TUE, file_name="b.csv"),
                make_log_row(WED, file_name="c.csv.bak"),
            ],
        },
        [("sector", 1, "a.csv", 4, 1, 2, 1, 4), ("sector", 1, "b.csv", 1, 0, 0, 1, 4)],
    ),
    history.audit_sector_log: Example(
        {
            "sector_log": [
                *(
                    make_log_row(MON, cap_band=band, turnover=value)
                    for band, value in [("全体", "1,000"), ("小型", 1000.4)]
                ),
                *(
                    make_log_row(TUE, cap_band=band, turnover=value)
                    for band, value in [("全体", 1000), ("小型", 1000.5)]
                ),
                *(make_log_row(WED, cap_band=band) for band in ("小型", None)),
                *(make_log_row(day) for day in (THU, "2025-1-9")),
            ]
        },
        [
            (1, TUE, BANKS, 2, False, False, False, False, True),
            (1, WED, BANKS, 2, True, False, False, True, False),
            (1, THU, BANKS, 2, False, True, True, False, False),
        ],
    ),
    history.audit_momentum_log: Example(
        {
            "momentum_log": [
                make_log_row(MON, ma_5="2,000", ma_20=3000, ratio_5_20=0.667),
                make_log_row(TUE, ma_5=2, ma_20=3, ratio_5_20=0.669),
                make_log_row(WED, ma_3=2, ma_10=3, ratio_3_10="junk"),
                *[make_log_row(THU, ma_5=0, ma_20=0)] * 2,
            ]
        },
        [
            (1, TUE, BANKS, 1, False, False, True),
            (1, WED, BANKS, 1, False, True, False),
            (1, THU, BANKS, 2, True, False, False),
        ],
    ),
    reports.report_drift: Example(
        {
            "sector_log": make_return_rows([1, 2, 3, 4, 5]),
            "momentum_log": [make_log_row(MON, ratio_5_20=1)],
            "report_cells": [
                make_log_row(day, "銀行", metric="return_pct", cell=cell)
                for day, cell in zip(DAYS, [1, 9, ""])
            ],
        },
        [
            (1, "return_pct", WED, FRI, 2, 3, 2),
            (1, "ratio_5_20", None, MON, 1, 0, 0),
            (1, "ratio_3_10", None, MON, 1, 0, 0),
        ],
    ),
    dashboards.sector_matrices: Example(
        THREE_SECTORS,
        [
            ("return_pct", BANKS, 2.0),
            ("return_pct", BUILDERS, 2.0),
            ("return_pct", MINING, 0.0),
        ]
        + [
            ("return_rank", BANKS, 1.0),
            ("return_rank", BUILDERS, 1.0),
            ("return_rank", MINING, 3.0),
        ],
        where="cell_value IS NOT NULL AND metric LIKE 'return%'",
        shown=("metric", "sector", "cell_value"),
        options={"sessions": 1},
    ),
    dashboards.pivot_returns: Example(
        THREE_SECTORS,
        [("return_pct", 2, MINING, None, 0.0), ("return_rank", 2, MINING, None, 3.0)],
        "sector_ord = 2",
    ),
    dashboards.pivot_ratios: Example(
        make_quote_tables(*make_stock_series([0, 0, 0, 0, 0, 30], 1, MINING)),
        [("ratio_5_20", None, 1.2), ("ratio_3_10", None, 2.0)],
        where="sector_ord = 2",
        shown=("metric", "`2025/01/10`", "`2025/01/13`"),
        options={"sessions": 2},
    ),
    digest.sector_streaks: Example(
        {
            "sector_log": make_return_rows([9, 8, 7, 1, 6, 5])
            + make_return_rows([1, "junk"], MINING)
        },
        [(1, "return_pct", BANKS, DAYS[5], 2, 5), (1, "return_pct", MINING, TUE, 0, 0)],
    ),
    digest.digest_replay: Example(
        {"sector_log": make_return_rows([3, 4, 5, 6, 7, 1, 9])},
        list(zip(DAYS, [1, 2, 3, 4, 5, 0, 1])),
        where="side = 'top'",
        shown=("trade_date", "streak"),
    ),
    digest.top_five_runs: Example(
        {
            "sector_log": [
                line for name in "abcde" for line in make_return_rows([0] * 6, name)
            ]
            + make_return_rows([1, 1, 0, 1, None, 1], "z")
        },
        [
            (1, "top", "z", MON, TUE, 2, False),
            (1, "top", "z", THU, THU, 1, False),
            (1, "top", "z", DAYS[5], DAYS[5], 1, True),
        ],
        where="sector = 'z'",
    ),
    audits.missing_sessions: Example(
        make_quote_tables(
            make_stock_quote(FRI),
            make_stock_quote(FRI, sector=None),
            index_quotes=[
                index(SAT),
                index(FRI, file_name="indices_20250110.csv.part"),
            ],
            market_holidays=[{"holiday_date": day} for day in (THU, THU, None)],
        ),
        [
            ("stocks", THU, 0, "closed"),
            ("stocks", FRI, 2, "present"),
            ("stocks", SAT, 0, "closed"),
        ]
        + [
            ("indices", THU, 0, "closed"),
            ("indices", FRI, 0, "missing"),
            ("indices", SAT, 1, "unexpected"),
        ],
        options={"days": 3},
    ),
    audits.feed_quality_audit: Example(
        make_quote_tables(
            make_stock_quote(
                MON,
                1,
                "株価指数",
                row_date="20250103",
                market_cap="-",
                turnover="1,500",
            ),
            make_stock_quote(
                MON,
                1,
                "",
                row_date="2025/1/6",
                market_cap=None,
                landed_at=evening_timestamp(MON, 2),
            ),
            make_stock_quote(MON, None, None, change_pct="2%"),
            make_stock_quote(MON, file_name="latest.csv"),
        ),
        [
            ("stocks_20250106.csv", MON, 3, 1, 2, 1, 1, 1, 1, 1, 1, 2),
            ("latest.csv", None, 1, 0, 0, 0, 0, 0, 0, 0, 0, None),
        ],
    ),
    audits.stale_snapshots: Example(
        make_quote_tables(
            *(
                make_stock_quote(day, number, row_date="20250106")
                for day, number in [(MON, 1), (MON, 2), (TUE, 2), (TUE, 1)]
            ),
            *(
                make_stock_quote(WED, number, row_date="20250106")
                for number in (1, 2, 2)
            ),
            make_stock_quote(FRI, 1, row_date="20250106", market=""),
            make_stock_quote(FRI, 2),
        ),
        [
            (MON, None, 2, 0, False, MON),
            (TUE, MON, 2, 2, True, MON),
            (WED, TUE, 3, 3, False, MON),
            (FRI, WED, 2, 0, False, FRI),
        ],
    ),
    audits.unmapped_sectors: Example(
        make_quote_tables(
            make_stock_quote(MON, 1, "銀行"),
            make_stock_quote(MON, 2, "銀行 "),
            make_stock_quote(WED, 2, "銀行 ", turnover="-"),
            make_stock_quote(WED, None, "銀行 "),
        ),
        [("銀行 ", 3, 1, 2, MON, WED, 200.0)],
    ),
    audits.turnover_reconciliation: Example(
        make_quote_tables(
            make_stock_quote(MON, turnover=0.5),
            make_stock_quote(MON, turnover="1,500"),
            make_stock_quote(MON, turnover=20, row_date="20250103"),
        ),
        [(MON, BANKS, 20.5, 1500.0, 20.0, 1500.5)],
    ),
    audits.index_tracking_gap: Example(
        make_quote_tables(
            make_stock_quote(MON, change_pct=4, market_cap=100),
            make_stock_quote(MON, change_pct=None, market_cap=300),
            make_stock_quote(TUE),
            make_stock_quote(WED),
            index_quotes=[index(MON, change_pct=3), index(WED, change_pct=0)],
        ),
        [
            (MON, BANKS, 1.0, 3.0, -2.0, 2.0),
            (TUE, BANKS, 1.0, None, None, 2.0),
            (WED, BANKS, 1.0, 0.0, 1.0, 1.5),
        ],
    ),
    audits.price_change_audit: Example(
        make_quote_tables(
            *(
                make_stock_quote(day, price=price)
                for day, price in [(MON, 100), (WED, 50), (FRI, 70), (DAYS[5], 71.004)]
            ),
            market_holidays=[{"holiday_date": TUE}],
        ),
        [(1, WED, MON, 100.0, 50.0, 1.0, -51.0)],
    ),
    audits.late_file_restatement: Example(
        make_quote_tables(
            make_stock_quote(MON, turnover=500, landed_at=evening_timestamp(FRI)),
            *make_stock_series([None, 100, 100, 100]),
        ),
        [(THU, BANKS, 1.0, 1.0, 1.0, 0.5, 1)],
    ),
    sectors.market_segment_summary: Example(
        make_quote_tables(
            make_stock_quote(MON, volume="-"),
            make_stock_quote(TUE, 1, change_pct=3),
            make_stock_quote(TUE, 2, change_pct=None),
            make_stock_quote(THU, volume=5),
        ),
        [
            (MON, "market", "", 1, 1.0, 0.0, None),
            (TUE, "market", "", 2, 3.0, 20.0, None),
            (THU, "market", "", 1, 1.0, 5.0, -75.0),
        ],
        where="dimension = 'market'",
    ),
    sectors.advance_decline_line: Example(
        make_quote_tables(
            make_stock_quote(MON, 1, price_change=-1),
            make_stock_quote(MON, 1),
            make_stock_quote(MON, 2, MINING, price_change=0),
            make_stock_quote(TUE, 1),
        ),
        [
            (MON, BANKS, 1, 0, 1.0, 1),
            (MON, MINING, 0, 1, 0.0, -1),
            (MON, "", 1, 1, 0.5, 0),
        ]
        + [(TUE, BANKS, 1, 0, 1.0, 2), (TUE, "", 1, 0, 1.0, 1)],
    ),
    sectors.period_sector_rollup: Example(
        make_quote_tables(
            *make_stock_series([None, 100, 100]),
            make_stock_quote(WED, 2, BUILDERS, turnover=200),
            make_stock_quote(FRI, 3, MINING),
            index_quotes=[
                index(MON, change_pct=10),
                index(TUE, change_pct=-10),
                index(WED, row_date="20250107"),
            ],
        ),
        [
            (MON, BANKS, 2, 1, 200.0, 1, -1.0),
            (MON, BUILDERS, 1, 1, 200.0, 1, None),
            (MON, MINING, 1, 1, 100.0, 3, None),
        ],
        where="period_kind = 'week'",
        shown=("* EXCEPT (period_kind)",),
    ),
    sectors.band_momentum: Example(
        make_quote_tables(
            *make_stock_series([70, None, 10, 10, 10], market_cap=9999),
            make_stock_quote(FRI, 2, turnover=0, market_cap=10_000),
            make_stock_quote(TUE, 3, MINING),
        ),
        [
            (FRI, BANKS, "small", 10.0, 10.0, 25.0, 25.0, 25.0, 1.0, 0.4),
            (FRI, BANKS, "mid", *[0.0] * 5, None, None),
        ],
        where=f"trade_date = '{FRI}'",
    ),
    sectors.inflow_episodes: Example(
        make_quote_tables(
            *make_stock_series([0, 0, 0, 0, 0, 60, None, 60, 0, 0, 0, 600]),
            make_stock_quote(DAYS[6], 2, MINING),
        ),
        [
            (BANKS, DAYS[5], DAYS[9], 4, 120.0, 1.8, DAYS[9], False),
            (BANKS, DAYS[11], DAYS[11], 1, 600.0, 2.017, DAYS[11], True),
        ],
    ),
    sectors.inflow_forward_returns: Example(
        make_quote_tables(
            make_stock_quote(MON),
            make_stock_quote(MON, 2, MINING),
            index_quotes=[
                index(MON, change_pct=50),
                index(TUE, row_date="x"),
                *(index(day, change_pct=100) for day in DAYS[2:7]),
            ],
        ),
        [
            (MON, "top", 1, MINING, 1.0, None, None, None),
            (MON, "top", 2, BANKS, 1.0, 100.0, 3100.0, None),
        ],
        where="side = 'top'",
    ),
    sectors.inflow_signal_scorecard: Example(
        # Beside four flat sectors, banks are only among the top five and mining only among the bottom five.
        make_quote_tables(
            *RISING,
            *FALLING,
            *(
                make_stock_quote(DAYS[5], at, name)
                for at, name in enumerate([BUILDERS, "食料品", "化学", "医薬品"], 3)
            ),
            index_quotes=[index(DAYS[6], BANKS, 3), index(DAYS[6], MINING, -3)],
        ),
        [(JANUARY, 1, 6, 0.0, -1.0, 1.0, 1 / 6)],
    ),
    sectors.inflow_participation: Example(
        make_quote_tables(*RISING, *make_stock_series([360] * 6, 2)),
        [(DAYS[5], BANKS, 2, 1, 0.5, 0.25)],
        f"trade_date = '{DAYS[5]}'",
    ),
    sectors.inflow_portfolio_backtest: Example(
        make_quote_tables(
            *(
                make_stock_quote(MON, *own, market_cap=cap)
                for own, cap in [((1,), 100), ((2,), 300), ((3, "unofficial"), 400)]
            ),
            make_stock_quote(TUE, 1, change_pct=40),
            make_stock_quote(WED, row_date="stale"),
            make_stock_quote(THU, 1, change_pct=-50, market_cap="-"),
        ),
        [
            (TUE, 2, 10.0, 5.0, 0.75, 1.1, 1.05, 0.0),
            (THU, 1, -50.0, -50.0, 0.5, 0.55, 0.525, 0.5),
        ],
    ),
    sectors.turnover_share_shift: Example(
        make_quote_tables(
            *make_stock_series([10, 0, 30]), *make_stock_series([30, 0, 10], 2, MINING)
        ),
        [
            (MON, BANKS, 10.0, 0.25, None, None),
            (TUE, BANKS, 0.0, None, 0.25, None),
            (WED, BANKS, 30.0, 0.75, 0.25, 0.5),
        ],
        where=f"sector = '{BANKS}'",
    ),
    sectors.sector_lead_lag: Example(
        make_quote_tables(*RISING, *FALLING),
        [
            (BANKS, MINING, 0, 5, -1.0),
            *((BANKS, MINING, lag, 5 - lag, None) for lag in range(1, 5)),
        ],
        where=f"leader = '{BANKS}'",
    ),
    stocks.cap_band_migration: Example(
        make_quote_tables(
            *(
                make_stock_quote(day, market_cap=cap)
                for day, cap in zip(DAYS, [9999, 10_000, "-", 5, 10_000])
            ),
            make_stock_quote(DAYS[22], market_cap=1),
        ),
        [(JANUARY, BANKS, "small", "mid", 2, 1, 200.0)]
        + [
            (month, BANKS, "mid", "small", 1, 1, 100.0) for month in (JANUARY, FEBRUARY)
        ],
    ),
    stocks.stock_classification_history: Example(
        make_quote_tables(
            make_stock_quote(MON),
            make_stock_quote(WED, sector="銀行"),
            make_stock_quote(THU, market=""),
            make_stock_quote(FRI),
        ),
        [
            (1, 1, None, None, BANKS, MON, THU, 2),
            (1, 2, None, "", BANKS, THU, FRI, 1),
            (1, 3, None, None, BANKS, FRI, None, 1),
        ],
    ),
    stocks.return_contributors: Example(
        make_quote_tables(
            *(
                make_stock_quote(MON, number, change_pct=change)
                for number, change in enumerate([-10, 5, 5, 0, None])
            )
        ),
        [
            *((MON, BANKS, "top", place, place, 0.2, 5.0, 1.0) for place in (1, 2)),
            (MON, BANKS, "bottom", 1, 0, 0.2, -10.0, -2.0),
        ],
    ),
    stocks.stock_momentum_leaders: Example(
        make_quote_tables(*RISING, *FALLING, make_stock_quote(DAYS[5], 0, turnover=0)),
        [
            (1, 1, BANKS, 1.2, 1, 20.0, 1.2),
            (1, 2, BANKS, 1.2, 0, 0.0, None),
            (2, 1, MINING, 0.6, 2, -40.0, 0.6),
        ],
        where=f"trade_date = '{DAYS[5]}'",
        shown=("* EXCEPT (trade_date)",),
    ),
    stocks.approx_heavy_turnover: Example(
        make_quote_tables(
            *make_stock_series([986, -50]),
            *make_stock_series([5, 5], 2),
            *make_stock_series([4], 3),
            *make_stock_series([7], None),
        ),
        [(JANUARY, BANKS, 1, 1000.0, 986.0), (JANUARY, BANKS, 2, 1000.0, 10.0)],
    ),
    stocks.smoothed_stock_momentum: Example(
        make_quote_tables(*make_stock_series(["-", None, 63])),
        [(1, MON, 0.0, 0.0, 0.0, None), (1, WED, 63.0, 21.0, 6.0, 3.5)],
    ),
    learning.stock_sector_beta: Example(
        make_quote_tables(
            *(
                make_stock_quote(day, 1, change_pct=1 + 2 * at)
                for at, day in enumerate(DAYS[:20])
            ),
            *(make_stock_quote(day, 2, change_pct=4) for day in DAYS),
            *(make_stock_quote(day, 3) for day in DAYS[1:]),
            index_quotes=[
                index(day, change_pct=at) for at, day in enumerate(DAYS[:20])
            ],
        ),
        [(1, 20, 1.0, 2.0, 1.0), (2, 20, 4.0, 0.0, None)],
    ),
    streams.stream_sector_summary: Example(
        make_quote_tables(
            make_stock_quote(MON, change_pct=3),
            make_stock_quote(MON, 2, price_change=0),
            make_stock_quote(TUE),
            index_quotes=[index(MON, change_pct=7)],
        ),
        [
            (MON, BANKS, "small", 1, 1, 2.0, 200, 1),
            (MON, BANKS, "all", 1, 1, 7.0, 200, 1),
        ],
    ),
    streams.stream_leaderboards: Example(
        make_quote_tables(
            make_stock_quote(MON),
            make_stock_quote(MON, 2, MINING, turnover=0),
            make_stock_quote(TUE),
            index_quotes=[index(MON, change_pct=7)],
        ),
        [
            (MON, "return_pct", "bottom", 1, MINING, 0.0),
            (MON, "return_pct", "bottom", 2, BANKS, 7.0),
        ]
        + [
            (MON, "ratio_5_20", "bottom", 1, BANKS, 1.0),
            (MON, "ratio_5_20", "bottom", 2, MINING, None),
        ],
        where="side = 'bottom'",
    ),
    streams.stream_turnover_surges: Example(
        make_quote_tables(
            *make_stock_series([10] * 20 + [30]),
            *make_stock_series([10] * 20 + [29], 2),
            *make_stock_series([10] * 19 + [99], 3),
            *make_stock_series([0] * 20 + [9], 4),
        ),
        [(1, DAYS[20], BANKS, 30.0, 10.0, 3.0)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Such small jobs leave most cores idle, so several run at once. A job's failure is raised by its own test."""
    folder = tmp_path_factory.mktemp("examples")

    def run(job, example):
        result = job(
            spark,
            write_tables(folder / job.__name__, **example.tables),
            **example.options,
        )
        return collect_rows(result.filter(example.where), *example.shown)

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            job: pool.submit(run, job, example) for job, example in EXAMPLES.items()
        }


@pytest.mark.parametrize("job", EXAMPLES, ids=lambda job: job.__name__)
def test_a_job_gives_the_result_worked_out_by_hand(results, job):
    assert_same_rows(results[job].result(), EXAMPLES[job].expected)
