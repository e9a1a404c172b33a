"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import skew_join
from tallyhouse.plans.lineage import materialize, scratch_scope


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest id in its component.

    Roots have no row of their own. The number of iterations is logarithmic in the longest path.
    Each step aggregates minima before the shuffle, so nodes may have arbitrarily high degree.
    """
    with scratch_scope() as retain:
        edges = materialize(_normalize_edges(edge_list))
        while not _has_converged(edges):
            edges = materialize(_small_star(_large_star(edges)))
        return retain(edges)


def _normalize_edges(edge_list: DataFrame) -> DataFrame:
    edges = edge_list.toDF("one", "other").filter("one != other")
    return edges.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    ).distinct()


def _get_min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    with_min_neighbor = skew_join(
        edges,
        _get_min_neighbors(edges).withColumnRenamed("node", "root"),
        "root",
        "left",
    )
    return with_min_neighbor.select(
        "node", F.coalesce("lowest", "root").alias("root")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    with_min_neighbor = skew_join(edges, _get_min_neighbors(edges), "node")
    return _normalize_edges(
        with_min_neighbor.selectExpr("if(root = lowest, node, root)", "lowest")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star: each non-root node has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (id, down)")
    degrees = endpoints.groupBy("id").agg(
        F.max("down").alias("down"), F.count("*").alias("edges")
    )
    return degrees.filter("down = 1 AND edges > 1").isEmpty()
