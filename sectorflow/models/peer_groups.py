"""Cluster stocks into peer groups by market cap, turnover and volatility."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, lit, stddev_pop

from sectorflow.functions.expressions import named_exprs
from sectorflow.models.fitting import cluster_stocks
from sectorflow.sources.scratch import materialize

_FEATURES = {
    "log_cap": "avg(ln(market_cap))",
    "log_turnover": "avg(ln(turnover))",
    "volatility": "stddev_pop(change_pct)",
}
# A standard deviation below this is floating-point noise from summation order, so the feature is treated as constant.
_MIN_STDDEV = 1e-12


def assign_peer_groups(
    stock_days: DataFrame, num_groups: int = 8, min_days: int = 20
) -> DataFrame:
    """Return each stock's three features and its ``peer_group``, assigned by k-means on the standardized features."""
    stock_features = materialize(
        stock_days.filter("change_pct IS NOT NULL AND market_cap > 0 AND turnover > 0")
        .groupBy("stock_id")
        .agg(*named_exprs(**_FEATURES, days="count(1)"))
        .filter(f"days >= {min_days}")
    )
    feature_stats = stock_features.agg(
        *(array(avg(feature), stddev_pop(feature)) for feature in _FEATURES)
    ).first()
    standardized_cols = [
        (col(feature) - mean) / stddev if stddev and stddev > _MIN_STDDEV else lit(0.0)
        for feature, (mean, stddev) in zip(_FEATURES, feature_stats)
    ]
    clustered = cluster_stocks(
        stock_features.withColumn("point", array(*standardized_cols)), num_groups
    )
    return clustered.select("stock_id", *_FEATURES, *named_exprs(peer_group="cluster"))
