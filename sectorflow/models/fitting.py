"""Deterministic MLlib training: the same rows give the same model regardless of partitioning."""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from sectorflow.functions.expressions import named_exprs
from sectorflow.sources.scratch import materialize_and_measure

REG_PARAM = 1e-3
# Weights are rounded because the summation order across tasks affects their last digits.
WEIGHT_DECIMALS = 6
VALUES_PER_TASK = 200_000


def log_turnover_sql(value: str) -> str:
    """Return SQL for the log1p transform used to model turnover. It is also defined for days with no trades."""
    return f"ln(1 + greatest({value}, 0D))"


def clip_sql(value: str, bound: float) -> str:
    """Return SQL that clips a value to ``[-bound, bound]``, so that a single outlier day cannot dominate a fit."""
    return f"greatest(least({value}, {bound}D), -{bound}D)"


def _build_training_set(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    vector = array_to_vector(expr(f"array({', '.join(features)})"))
    return df.select(vector.alias("features"), *named_exprs(label=f"double({label})"))


def _linear_predictor_sql(model, features: Sequence[str]) -> str:
    terms = zip([model.intercept, *model.coefficients], ["1", *features])
    return " + ".join(
        f"{weight:.{WEIGHT_DECIMALS}f}D * ({feature})" for weight, feature in terms
    )


def fit_linear(df: DataFrame, features: Sequence[str], label: str) -> str:
    """Fit a ridge regression in one pass and return the prediction as SQL.

    Falls back to the mean label (0 for empty input) if the label or all of the features are constant.
    """
    any_feature_varies = " OR ".join(
        f"min({feature}) < max({feature})" for feature in features
    )
    mean, has_variance = df.agg(
        *named_exprs(
            mean=f"avg({label})",
            varies=f"min({label}) < max({label}) AND ({any_feature_varies})",
        )
    ).first()
    if not has_variance:
        return f"{mean or 0:.{WEIGHT_DECIMALS}f}D"
    return _linear_predictor_sql(
        LinearRegression(solver="normal", regParam=REG_PARAM).fit(
            _build_training_set(df, features, label)
        ),
        features,
    )


def fit_logistic(df: DataFrame, features: Sequence[str], label: str) -> str:
    """Fit a logistic regression and return the predicted probability as SQL.

    Falls back to the Laplace-smoothed base rate unless both classes are present.
    """
    positives, total = df.agg(
        *named_exprs(true=f"count_if({label})", total="count(1)")
    ).first()
    if not 0 < positives < total:
        return f"{(positives + 1) / (total + 2):.{WEIGHT_DECIMALS}f}D"
    model = LogisticRegression(regParam=REG_PARAM, tol=1e-5).fit(
        _build_training_set(df, features, label)
    )
    return f"1 / (1 + exp(-({_linear_predictor_sql(model, features)})))"


def cluster_stocks(
    points: DataFrame, num_clusters: int, max_iter: int = 100
) -> DataFrame:
    """Run k-means on rows of ``stock_id`` and a ``point`` array, numbering each ``cluster`` from 1 by its smallest id.

    ``settled`` indicates whether k-means converged in fewer than ``max_iter`` iterations. The seeded initialization
    depends on partitioning and row order, so the rows are first repartitioned and sorted by ``stock_id``.
    """
    points, num_values = materialize_and_measure(points, "sum(size(point))")
    if not num_values:
        return points.select("*", *named_exprs(cluster="1", settled="true"))
    vectors = points.withColumn("features", array_to_vector("point"))
    repartitioned = vectors.repartition(
        math.ceil(num_values / VALUES_PER_TASK), "stock_id"
    ).sortWithinPartitions("stock_id")
    model = KMeans(
        k=num_clusters, seed=1, maxIter=max_iter, tol=0.01, solver="row"
    ).fit(repartitioned)
    assignments = model.transform(vectors).withColumn(
        "settled", lit(model.summary.numIter < max_iter)
    )
    min_ids = assignments.groupBy("prediction").agg(
        *named_exprs(first_id="min(stock_id)")
    )
    sorted_clusters = min_ids.agg(
        *named_exprs(
            found="sort_array(collect_list(struct(first_id, prediction))).prediction"
        )
    )
    # Safe to broadcast: one row per cluster.
    cluster_numbers = broadcast(
        sorted_clusters.selectExpr("posexplode(found) AS (before, prediction)")
    )
    return assignments.join(cluster_numbers, "prediction").select(
        *points.columns, *named_exprs(cluster="before + 1"), "settled"
    )
