"""Discover themes: cross-sector groups of stocks with correlated turnover surges.

A stock's *surge* is its log turnover minus its trailing mean, demeaned by sector and day so that market-wide and
sector-wide moves do not form a theme. Stocks are clustered by their surges. Because clustering also finds groups in
pure noise, alternating blocks of sessions are held out to validate each cluster's core members. Both splits span the
full history, so a theme is detected regardless of when it began. Mean correlations are derived from each group's
summed series, which avoids a pairwise self-join of stocks.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from sectorflow.functions.expressions import named_exprs
from sectorflow.models.fitting import cluster_stocks
from sectorflow.operators.groups import GroupLookup
from sectorflow.operators.momentum import MAX_WINDOW
from sectorflow.sources.scratch import materialize

BLOCK_SESSIONS = 3
MIN_DAYS = 20
# Clusters are merged into one theme if the correlation of their summed surges exceeds this threshold.
THEME_MERGE_THRESHOLD = 0.7
# Minimum stock count and mean held-out correlation to confirm a theme. It must also span multiple sectors.
MIN_STOCKS = 5
MIN_COHESION = 0.15
# Significance threshold, in standard errors, for a stock's correlation with its cluster and for a theme's cohesion.
MIN_EVIDENCE = 3.5


def _compute_surges(stock_days: DataFrame) -> DataFrame:
    trailing_window = f"(PARTITION BY stock_id ORDER BY session_no ROWS BETWEEN {MAX_WINDOW} PRECEDING AND 1 PRECEDING)"
    raw_surges = materialize(
        stock_days.where("turnover > 0")
        .withColumn(
            "surge", expr(f"ln(turnover) - avg(ln(turnover)) OVER {trailing_window}")
        )
        .where("surge IS NOT NULL")
        .select("stock_id", "session_no", "trade_date", "sector", "surge")
    )
    group_keys = ["session_no", "sector"]
    sector_means = GroupLookup(
        raw_surges.groupBy(*group_keys).agg(*named_exprs(wave="avg(surge)")), group_keys
    )
    return (
        sector_means.join_to(raw_surges)
        .withColumn("surge", expr("surge - wave"))
        .drop("wave")
    )


def _remove_autocorrelation(surges: DataFrame) -> DataFrame:
    """Remove each stock's lag-1 autocorrelation so that one prolonged surge cannot leak into the held-out split."""
    previous_surge_sql = (
        "coalesce(lag(surge) OVER (PARTITION BY stock_id ORDER BY session_no), 0)"
    )
    ar_term_template = "coalesce(try_divide(sum(surge * before) OVER {0}, sum(before * before) OVER {0}), 0) * before"
    residual = expr(f"surge - {ar_term_template.format('(PARTITION BY stock_id)')}")
    return (
        surges.withColumn("before", expr(previous_surge_sql))
        .withColumn("surge", residual)
        .drop("before")
    )


def _normalize_surges(surges: DataFrame) -> DataFrame:
    """Centre and L2-normalize each stock's surges within each split, so that a dot product is a correlation."""
    over_split = "OVER (PARTITION BY stock_id, held_out)"
    norm_sql = f"stddev_pop(surge) {over_split} * sqrt(count(1) {over_split})"
    normalized = surges.withColumn(
        "surge", expr(f"try_divide(surge - avg(surge) {over_split}, {norm_sql})")
    )
    return normalized.where("surge IS NOT NULL")


def _cluster_by_surges(
    surges: DataFrame, num_sessions: int, num_clusters: int
) -> DataFrame:
    """Cluster stocks on feature vectors with one surge per training session, zero-filled where a stock did not trade."""
    train_sessions_sql = f"filter(sequence(0, {num_sessions - 1}), day -> day DIV {BLOCK_SESSIONS} % 2 = 0)"
    zero_fill_sql = f"transform(array_except({train_sessions_sql}, traded.session_no), day -> struct(day AS session_no, 0D AS surge))"
    feature_vectors = (
        surges.groupBy("stock_id")
        .agg(
            *named_exprs(
                days="count(1)",
                traded="collect_list(struct(session_no, surge)) FILTER (WHERE NOT held_out)",
            )
        )
        .where(f"days >= {MIN_DAYS}")
        .select(
            "stock_id",
            *named_exprs(point=f"sort_array(concat(traded, {zero_fill_sql})).surge"),
        )
    )
    return cluster_stocks(feature_vectors, num_clusters)


def _select_core_members(clusters: DataFrame) -> DataFrame:
    """Keep stocks that correlate significantly with the rest of their cluster. Similar clusters share a ``theme_id``."""
    coordinates = clusters.selectExpr("cluster", "posexplode(point) AS (axis, surge)")
    # Small enough to collect: at most one row per cluster and calendar day.
    cluster_sums = (
        coordinates.groupBy("cluster", "axis")
        .agg(*named_exprs(surge="sum(surge)"))
        .toArrow()
        .to_pandas()
    )
    cluster_series = cluster_sums.pivot(index="cluster", columns="axis", values="surge")
    sums = cluster_series.to_numpy(float)
    theme_ids = cluster_series.index.tolist()
    norms = np.linalg.norm(sums, axis=1)
    for i, j in np.argwhere(
        np.tril(sums @ sums.T > THEME_MERGE_THRESHOLD * np.outer(norms, norms), -1)
    ):
        theme_ids[i] = min(theme_ids[i], theme_ids[j])
    rows = list(zip(cluster_series.index.tolist(), theme_ids, sums.tolist()))
    theme_lookup = broadcast(
        clusters.sparkSession.createDataFrame(
            rows, "cluster int, theme_id int, total array<double>"
        )
    )
    dot_template = "aggregate(zip_with({}, rest, (a, b) -> a * b), 0D, (sum, product) -> sum + product)"
    return (
        clusters.join(theme_lookup, "cluster")
        .withColumn("rest", expr("zip_with(total, point, (all, own) -> all - own)"))
        .where(
            f"{dot_template.format('point')} > {MIN_EVIDENCE} * sqrt({dot_template.format('rest')} / size(point))"
        )
        .select("stock_id", "theme_id")
    )


def _sum_correlations(surges: DataFrame) -> DataFrame:
    """Sum each stock's correlations with the rest of its theme, separately for the training and held-out splits."""
    # Small enough to broadcast: at most one row per theme and calendar day.
    theme_days = (
        surges.groupBy("theme_id", "trade_date")
        .agg(*named_exprs(together="sum(surge)"))
        .withColumn(
            "peak_date",
            expr("max_by(trade_date, together) OVER (PARTITION BY theme_id)"),
        )
    )
    return (
        surges.join(broadcast(theme_days), ["theme_id", "trade_date"])
        .withColumn("with_others", expr("surge * (together - surge)"))
        .groupBy("theme_id", "stock_id", "peak_date")
        .agg(
            *named_exprs(
                sector="max_by(sector, trade_date)",
                fitted="sum(with_others) FILTER (WHERE NOT held_out)",
                held="sum(with_others) FILTER (WHERE held_out)",
                held_days="count_if(held_out)",
            )
        )
    )


def _filter_confirmed_themes(correlation_sums: DataFrame) -> DataFrame:
    theme_stats = correlation_sums.groupBy("theme_id").agg(
        *named_exprs(
            theme_stocks="count(1)",
            theme_sectors="count(DISTINCT sector)",
            held_stocks="count(held)",
            cohesion="try_divide(avg(fitted), count(1) - 1)",
            held_out_cohesion="try_divide(avg(held), count(held) - 1)",
            held_products="sum(held_days) * (count(held) - 1) / 2",
        )
    )
    passes_validation = f"held_out_cohesion >= {MIN_COHESION} AND held_out_cohesion * sqrt(held_products) >= {MIN_EVIDENCE}"
    # Small enough to broadcast: one row per theme.
    confirmed_themes = broadcast(
        theme_stats.where(
            f"held_stocks >= {MIN_STOCKS} AND theme_sectors > 1 AND {passes_validation}"
        )
    )
    return correlation_sums.join(confirmed_themes, "theme_id").selectExpr(
        "stock_id",
        "theme_id",
        "try_divide(fitted, theme_stocks - 1) AS affinity",
        "try_divide(held, held_stocks - 1) AS held_out_affinity",
        "theme_stocks",
        "theme_sectors",
        "cohesion",
        "held_out_cohesion",
        "peak_date",
    )


def discover_themes(
    stock_days: DataFrame, num_sessions: int, max_themes: int = 16
) -> DataFrame:
    """Find at most ``max_themes`` themes among stock days whose ``session_no`` is below ``num_sessions``.

    Returns one row per stock, with null theme columns if it belongs to no confirmed theme. ``affinity`` is the stock's
    mean correlation with the rest of its theme and ``cohesion`` is the theme's mean affinity; both are also reported
    for the held-out sessions. ``peak_date`` is the day of the theme's strongest surge, and ``settled`` indicates
    whether the clustering converged.
    """
    stock_days = materialize(stock_days)
    split_surges = _remove_autocorrelation(_compute_surges(stock_days)).withColumn(
        "held_out", expr(f"session_no DIV {BLOCK_SESSIONS} % 2 = 1")
    )
    surges = materialize(_normalize_surges(split_surges))
    clusters = materialize(_cluster_by_surges(surges, num_sessions, max_themes))
    members = _filter_confirmed_themes(
        materialize(
            _sum_correlations(surges.join(_select_core_members(clusters), "stock_id"))
        )
    )
    stocks = stock_days.groupBy("stock_id").agg(
        *named_exprs(sector="max_by(sector, trade_date)")
    )
    converged = clusters.where("NOT settled").isEmpty()
    return stocks.join(members, "stock_id", "left").withColumn(
        "settled", lit(converged)
    )
