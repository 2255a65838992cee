"""Entity resolution for changing stock ids: ids linked by a shared name, directly or transitively, form one company."""

from pyspark.sql import DataFrame

from sectorflow.functions.expressions import named_exprs
from sectorflow.operators.groups import join_lookup
from sectorflow.sources.scratch import materialize


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(*named_exprs(lowest="min(parent)"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    with_grandparent = join_lookup(edges, grandparents, ["parent"], "left")
    return with_grandparent.select(
        "node", *named_exprs(parent="coalesce(lowest, parent)")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its other parents to its minimum parent."""
    with_min_parent = join_lookup(edges, _get_min_parents(edges), ["node"])
    return with_min_parent.select(
        *named_exprs(node="if(parent = lowest, node, parent)", parent="lowest")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a parent appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (id, is_child)"
    )
    return (
        endpoints.groupBy("id")
        .agg(*named_exprs(tangled="bool_or(is_child) AND count(1) > 1"))
        .filter("tangled")
        .isEmpty()
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest id in its connected component. Every ``parent`` must be less than its node.

    This is the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
    iteration count is roughly logarithmic in the length of the longest chain, and the edge count never grows.
    """
    edges = materialize(edges.distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def resolve_companies(lines: DataFrame) -> DataFrame:
    """Map each ``stock_id`` in dated lines to its company's smallest id, id and name counts, and session range."""
    session_range_aggs = {
        "first_session": "min(first_session)",
        "last_session": "max(last_session)",
    }
    listings = materialize(
        lines.filter("stock_id IS NOT NULL")
        .groupBy("stock_id", *named_exprs(name="nullif(stock_name, '')"))
        .agg(
            *named_exprs(
                first_session="min(trade_date)", last_session="max(trade_date)"
            )
        )
    )
    # Link each id to the smallest id with the same name, which connects them all without generating every pair.
    named_listings = listings.filter("name IS NOT NULL")
    min_id_by_name = named_listings.groupBy("name").agg(
        *named_exprs(parent="min(stock_id)")
    )
    edges = join_lookup(named_listings, min_id_by_name, ["name"]).filter(
        "stock_id > parent"
    )
    components = find_connected_components(
        edges.selectExpr("stock_id AS node", "parent")
    ).withColumnRenamed("node", "stock_id")
    distinct_names = min_id_by_name.select(
        *named_exprs(stock_id="parent", first_name="name")
    )
    stock_stats = (
        listings.unionByName(distinct_names, allowMissingColumns=True)
        .unionByName(components, allowMissingColumns=True)
        .groupBy("stock_id")
        .agg(
            *named_exprs(
                company_id="coalesce(min(parent), stock_id)",
                names="count(first_name)",
                **session_range_aggs
            )
        )
    )
    company_stats = stock_stats.groupBy("company_id").agg(
        *named_exprs(
            company_ids="count(1)", company_names="sum(names)", **session_range_aggs
        )
    )
    return join_lookup(
        stock_stats.select("stock_id", "company_id"), company_stats, ["company_id"]
    ).select("stock_id", *company_stats.columns)
