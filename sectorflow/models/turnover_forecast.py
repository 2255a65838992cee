"""Forecast each sector's turnover one session ahead.

Turnover is autocorrelated around a slowly moving baseline, estimated as the median of the last 20 sessions. A single
regression, pooled across sectors, predicts the next session's deviation from that baseline from recent deviations.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sectorflow.functions.expressions import named_exprs
from sectorflow.models.fitting import clip_sql, fit_linear, log_turnover_sql
from sectorflow.operators.momentum import MAX_WINDOW, WINDOWS
from sectorflow.sources.scratch import materialize

TEST_SESSIONS = 20
_CLIP_BOUND = 1.5
_INPUT_COLUMNS = ["turnover", *(f"ma_{length}" for length in WINDOWS)]


def _log_deviation_sql(column: str) -> str:
    return clip_sql(f"{log_turnover_sql(column)} - level", _CLIP_BOUND)


def forecast_turnover(
    momentum: DataFrame, test_sessions: int = TEST_SESSIONS
) -> DataFrame:
    """Forecast turnover for the latest ``test_sessions`` sessions with a model trained on the earlier ones.

    ``momentum`` is a momentum summary with a ``session_age`` column.
    """
    sector_window = "PARTITION BY sector ORDER BY trade_date"
    trailing_window = (
        f"({sector_window} ROWS BETWEEN {MAX_WINDOW} PRECEDING AND 1 PRECEDING)"
    )
    median_sql = "(recent[(size(recent) - 1) div 2] + recent[size(recent) div 2]) / 2"
    samples = materialize(
        momentum.select(
            "trade_date",
            "sector",
            "session_age",
            *named_exprs(
                actual="turnover",
                recent=f"sort_array(collect_list({log_turnover_sql('turnover')}) OVER {trailing_window})",
            ),
            *named_exprs(
                **{
                    f"last_{name}": f"lag({name}) OVER ({sector_window})"
                    for name in _INPUT_COLUMNS
                }
            ),
        )
        .filter("size(recent) > 0")
        .withColumn("level", expr(median_sql))
        .drop("recent")
    )
    features = [
        *(_log_deviation_sql(f"last_{name}") for name in _INPUT_COLUMNS),
        "double(last_turnover <= 0)",
    ]
    deviation_sql = fit_linear(
        samples.filter(f"session_age >= {test_sessions}"),
        features,
        _log_deviation_sql("actual"),
    )
    prediction_sql = (
        f"greatest(expm1(level + {clip_sql(deviation_sql, _CLIP_BOUND)}), 0D)"
    )
    return samples.filter(f"session_age < {test_sessions}").select(
        "trade_date",
        "sector",
        "actual",
        "last_turnover",
        "last_ma_20",
        *named_exprs(predicted=prediction_sql),
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the log-scale mean absolute error of the model and of the two naive baselines."""
    error_aggs = {
        f"{name}_error": f"avg(abs({log_turnover_sql(name)} - {log_turnover_sql('actual')}))"
        for name in ("predicted", "last_turnover", "last_ma_20")
    }
    return forecasts.agg(*named_exprs(forecasts="count(1)", **error_aggs))
