"""Turnover co-movement between official sectors: lead-lag correlations and sector rotation.

Each session is first aggregated into one row holding a vector with one value per official sector. The matrix
operations then run on the executors over groups of these rows, which avoids creating a row per pair of observations.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, trunc

from sectorflow.functions.expressions import array_literal_sql, named_exprs, in_list_sql
from sectorflow.functions.workers import register_pickle_by_value
from sectorflow.operators.sessions import with_session_numbers
from sectorflow.sources.scratch import materialize

register_pickle_by_value(__name__)


def _build_session_vectors(
    df: DataFrame, column: str, sectors: Sequence[str], fill_value_sql: str
) -> DataFrame:
    vector_sql = f"transform({array_literal_sql(sectors)}, name -> coalesce(found[name], {fill_value_sql}))"
    return materialize(
        df.where(in_list_sql("sector", sectors))
        .groupBy("trade_date")
        .agg(
            *named_exprs(
                found=f"map_from_entries(collect_list(struct(sector, {column})))"
            )
        )
        .select("trade_date", *named_exprs(vector=vector_sql))
    )


def _compute_correlations(leader: np.ndarray, followers: np.ndarray) -> pd.DataFrame:
    """Return the pair count and Pearson correlation of ``leader`` with each column of ``followers``, ignoring NaNs."""
    missing_mask = np.isnan(followers) | np.isnan(leader)[:, None]
    x = np.ma.array(
        np.broadcast_to(leader[:, None], followers.shape), mask=missing_mask
    )
    y = np.ma.array(followers, mask=missing_mask)
    has_variance = ((x.ptp(axis=0) > 0) & (y.ptp(axis=0) > 0)).filled(False)
    x, y = x - x.mean(axis=0), y - y.mean(axis=0)
    correlation = (x * y).sum(axis=0) / np.ma.sqrt(
        (x * x).sum(axis=0) * (y * y).sum(axis=0)
    )
    correlation_or_nan = np.where(has_variance, correlation.filled(np.nan), np.nan)
    return pd.DataFrame(
        {"pairs": (~missing_mask).sum(axis=0), "correlation": correlation_or_nan}
    )


def compute_lead_lag_correlations(
    momentum: DataFrame, sessions: DataFrame, sectors: Sequence[str], max_lag: int = 5
) -> DataFrame:
    """Correlate each official sector's ratio with every other sector's, at lags of 0 to ``max_lag`` sessions.

    Each ``applyInPandas`` group covers one leader and one lag, with one row per session.
    """

    def correlate_group(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        leader_index, lag = key
        pdf = pdf.sort_values("session_no")
        correlations = _compute_correlations(
            pdf["ratio"].to_numpy(float), np.stack(pdf["vector"])
        )
        correlations = correlations.assign(
            leader=sectors[leader_index], follower=sectors, lag_sessions=lag
        )
        return correlations[
            (correlations["pairs"] > 0)
            & (correlations["follower"] != correlations["leader"])
        ]

    ratio_vectors = _build_session_vectors(
        momentum, "ratio_5_20", sectors, "double('nan')"
    )
    panel = with_session_numbers(ratio_vectors, sessions).select("session_no", "vector")
    leaders = (
        panel.selectExpr("session_no", "posexplode(vector) AS (slot, ratio)")
        .selectExpr("*", f"explode(sequence(0, {max_lag})) AS lag")
        .withColumn("session_no", expr("session_no + lag"))
    )
    schema = "leader string, follower string, lag_sessions int, pairs bigint, correlation double"
    return (
        leaders.join(panel, "session_no")
        .groupBy("slot", "lag")
        .applyInPandas(correlate_group, schema)
    )


def _compute_flow_matrix(previous: np.ndarray, current: np.ndarray) -> np.ndarray:
    """Compute the turnover share that flows from each sector (row) to each other sector (column).

    Both inputs hold turnover, with one row per session transition and one column per sector.
    """
    share_change = current / current.sum(
        axis=1, keepdims=True
    ) - previous / previous.sum(axis=1, keepdims=True)
    gains = share_change.clip(min=0)
    losses = (-share_change).clip(min=0)
    total_gains = gains.sum(axis=1, keepdims=True)
    return losses.T @ np.divide(
        gains, total_gains, out=np.zeros_like(gains), where=total_gains > 0
    )


def _compute_page_rank(flows: np.ndarray, damping: float) -> np.ndarray:
    """Solve PageRank exactly as a linear system. Dangling nodes (sectors without outflow) link uniformly to all."""
    num_sectors = len(flows)
    outflow = flows.sum(axis=1, keepdims=True)
    transition_matrix = np.divide(
        flows, outflow, out=np.full_like(flows, 1 / num_sectors), where=outflow > 0
    )
    return np.linalg.solve(
        np.eye(num_sectors) - damping * transition_matrix.T,
        np.full(num_sectors, (1 - damping) / num_sectors),
    )


def compute_rotation_scores(
    daily_turnover: DataFrame, sectors: Sequence[str], damping: float = 0.85
) -> DataFrame:
    """Score the official sectors each month by PageRank over their session-to-session flows of turnover share.

    Each loss of share is allocated to the gaining sectors in proportion to their gains. Each ``applyInPandas`` group
    covers one month, so it has at most 31 rows.
    """

    def score_month(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("trade_date")
        flows = _compute_flow_matrix(np.stack(pdf["before"]), np.stack(pdf["vector"]))
        scores = {
            "inflow": flows.sum(axis=0),
            "outflow": flows.sum(axis=1),
            "score": _compute_page_rank(flows, damping),
        }
        return pd.DataFrame({"month_start": key[0], "sector": sectors, **scores})

    session_vectors = _build_session_vectors(daily_turnover, "turnover", sectors, "0D")
    panel = with_session_numbers(session_vectors, session_vectors)
    previous_sessions = panel.select(
        *named_exprs(session_no="session_no + 1", before="vector")
    )
    transitions = panel.join(previous_sessions, "session_no").withColumn(
        "month_start", trunc("trade_date", "month")
    )
    schema = (
        "month_start date, sector string, inflow double, outflow double, score double"
    )
    return transitions.groupBy("month_start").applyInPandas(score_month, schema)
