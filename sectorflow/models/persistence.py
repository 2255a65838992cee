"""Predict whether a new rise in a stock's turnover will persist.

A *signal* is a day whose 3-session average exceeds its 10-session average. Its ``lasted`` label is true if the
stock's mean turnover over the next five days exceeds its 20-session average.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sectorflow.functions.expressions import named_exprs
from sectorflow.models.fitting import clip_sql, fit_logistic, log_turnover_sql
from sectorflow.sources.scratch import materialize

TEST_SESSIONS = 40
HORIZON_DAYS = 5
# Floating-point tolerance: averages of equal values can differ slightly, which must not count as a rise.
_EPSILON = 1e-6
_TURNOVER_COLUMNS = ["turnover", "ma_3", "ma_5", "ma_10"]


def score_signals(momentum: DataFrame, test_sessions: int = TEST_SESSIONS) -> DataFrame:
    """Predict the ``probability`` that each signal in the latest ``test_sessions`` sessions persists.

    ``momentum`` is stock momentum with a ``session_age`` column. To avoid leakage, the model is trained only on
    signals whose five-day horizon ended before the test period began.
    """
    stock_window = "PARTITION BY stock_id ORDER BY session_no"
    horizon_window = (
        f"({stock_window} ROWS BETWEEN 1 FOLLOWING AND {HORIZON_DAYS} FOLLOWING)"
    )
    horizon_end_age_sql = f"lead(session_age, {HORIZON_DAYS}) OVER ({stock_window})"
    label_sql = f"if(settled_age IS NULL, NULL, next_mean - ma_20 > {_EPSILON})"
    signals = materialize(
        momentum.select(
            "*",
            *named_exprs(
                next_mean=f"avg(turnover) OVER {horizon_window}",
                settled_age=horizon_end_age_sql,
            ),
        )
        .filter(f"ratio_3_10 > {1 + _EPSILON}")
        .withColumn("lasted", expr(label_sql))
        .select(
            "stock_id",
            "trade_date",
            "session_age",
            "settled_age",
            "lasted",
            "ratio_3_10",
            "ma_20",
            *_TURNOVER_COLUMNS,
        )
    )
    features = [
        clip_sql(f"{log_turnover_sql(column)} - {log_turnover_sql('ma_20')}", 2)
        for column in _TURNOVER_COLUMNS
    ]
    probability_sql = fit_logistic(
        signals.filter(f"settled_age >= {test_sessions}"), features, "lasted"
    )
    return signals.filter(f"session_age < {test_sessions}").select(
        "stock_id",
        "trade_date",
        "ratio_3_10",
        "lasted",
        *named_exprs(probability=probability_sql),
    )


def evaluate_scores(scored_signals: DataFrame) -> DataFrame:
    """Compute the mean squared error of the model and of the best constant baseline on the labeled signals."""
    return scored_signals.agg(
        *named_exprs(
            settled_signals="count(lasted)",
            model_error="avg(pow(probability - int(lasted), 2))",
            constant_error="var_pop(int(lasted))",
        )
    )
