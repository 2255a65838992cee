"""Infer each stock's sector as the one whose index returns correlate best with the stock's returns."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from sectorflow.functions.expressions import named_exprs, in_list_sql
from sectorflow.functions.workers import register_pickle_by_value

register_pickle_by_value(__name__)

_STOCK_BATCH_SIZE = 1000


def _find_best_match(stock_matrix: np.ndarray, index_matrix: np.ndarray) -> np.ndarray:
    """Return the position of the most correlated index for each stock.

    ``stock_matrix`` has shape (stocks, days) and ``index_matrix`` has shape (days, indices). NaN marks a missing return.
    """
    mask_y, mask_x = (
        ~np.isnan(matrix) * 1.0 for matrix in (stock_matrix, index_matrix)
    )
    y = np.nan_to_num(stock_matrix)
    x = np.nan_to_num(index_matrix)
    pair_counts = np.maximum(mask_y @ mask_x, 1)
    sum_x = mask_y @ x
    sum_y = y @ mask_x
    sum_sq_x, sum_sq_y = mask_y @ x**2, y**2 @ mask_x
    centered_ss_x = sum_sq_x - sum_x**2 / pair_counts
    centered_ss_y = sum_sq_y - sum_y**2 / pair_counts
    has_variance = (centered_ss_x > 1e-12 * sum_sq_x) & (
        centered_ss_y > 1e-12 * sum_sq_y
    )
    denominator = np.sqrt(np.where(has_variance, centered_ss_x * centered_ss_y, 1))
    return np.where(
        has_variance, (y @ x - sum_x * sum_y / pair_counts) / denominator, -np.inf
    ).argmax(axis=1)


def _predict_sectors(
    epoch_days: pd.Series, returns: pd.Series, index_returns: pd.DataFrame
) -> pd.Series:
    predictions = []
    for start in range(0, len(epoch_days), _STOCK_BATCH_SIZE):
        batch = slice(start, start + _STOCK_BATCH_SIZE)
        lengths = epoch_days.iloc[batch].map(len)
        row_positions = np.repeat(np.arange(len(lengths)), lengths)
        # get_indexer returns -1 for days without an index file, so they go to an extra last column that is dropped.
        stock_matrix = np.full((len(lengths), len(index_returns) + 1), np.nan)
        column_positions = index_returns.index.get_indexer(
            np.concatenate(epoch_days.iloc[batch].tolist())
        )
        stock_matrix[row_positions, column_positions] = np.concatenate(
            returns.iloc[batch].tolist()
        )
        predictions.extend(
            index_returns.columns[
                _find_best_match(stock_matrix[:, :-1], index_returns.to_numpy(float))
            ]
        )
    return pd.Series(predictions, dtype=object)


def infer_sectors(
    stock_days: DataFrame,
    index_returns: DataFrame,
    sectors: Sequence[str],
    min_days: int = 60,
) -> DataFrame:
    """Return the ``predicted_sector`` and latest official feed sector of each stock with at least ``min_days`` returns.

    Each stock's returns are collected into one row, and batches of rows are correlated with all indices by matrix
    multiplication. The index returns are small enough to broadcast: at most one per official sector and calendar day.
    """
    is_official = in_list_sql("sector", sectors)
    official_returns = index_returns.where(is_official).selectExpr(
        "unix_date(trade_date) AS day", "sector", "index_return"
    )
    pivoted_returns = (
        official_returns.toArrow()
        .to_pandas()
        .pivot(index="day", columns="sector", values="index_return")
    )
    broadcast_returns = stock_days.sparkSession.sparkContext.broadcast(
        pivoted_returns.reindex(columns=sorted(sectors))
    )

    @pandas_udf("string")
    def predict_sector_udf(epoch_days: pd.Series, returns: pd.Series) -> pd.Series:
        return _predict_sectors(epoch_days, returns, broadcast_returns.value)

    stock_series = (
        stock_days.where("change_pct IS NOT NULL")
        .repartition("stock_id")
        .groupBy("stock_id")
        .agg(
            *named_exprs(
                observations="count(1)",
                feed_sector=f"max_by(sector, if({is_official}, trade_date, NULL))",
                series="collect_list(struct(unix_date(trade_date) AS day, change_pct))",
            )
        )
        .where(f"observations >= {min_days}")
    )
    return stock_series.withColumn(
        "predicted_sector", predict_sector_udf("series.day", "series.change_pct")
    ).drop("series")
