"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorehouse.operators.joins import lookup_join
from lorehouse.sources.scratch import materialize


def connected_components(
    edges: DataFrame, max_partitions: int | None = None
) -> DataFrame:
    """Map each ``node`` of the undirected edges ``(a, b)`` to its ``root``, the smallest node in its component.

    The edge count never grows, long chains shrink geometrically, and neighbourhoods are aggregated rather than
    collected, so high-degree nodes cost no more than others. Nodes with only a self-loop are omitted. Set
    ``max_partitions`` to coalesce each step's output if the session's shuffles are sized for much larger rows.
    """

    def materialize_edges(df: DataFrame) -> DataFrame:
        return materialize(df.coalesce(max_partitions) if max_partitions else df)

    edges = materialize_edges(
        edges.where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS other")
        .distinct()
    )
    while not _are_stars(edges):
        edges = materialize_edges(_small_star(materialize_edges(_large_star(edges))))
    roots = edges.selectExpr("other AS node", "other AS root").distinct()
    return edges.selectExpr("node", "other AS root").union(roots)


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if the neighbour is smaller."""
    min_neighbours = edges.groupBy(F.col("node").alias("lower_end")).agg(
        F.min("other").alias("least")
    )
    joined = lookup_join(
        edges.withColumnRenamed("other", "lower_end"), min_neighbours, ["lower_end"]
    )
    return joined.selectExpr("node", "coalesce(least, lower_end) AS other").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("least"))
    joined = lookup_join(edges, min_neighbours, ["node"])
    return joined.selectExpr(
        "if(other = least, node, other) AS node", "least AS other"
    ).distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, other, false) AS (end_node, is_upper)"
    )
    degrees = endpoints.groupBy("end_node").agg(
        F.count("*").alias("degree"), F.max("is_upper").alias("is_upper")
    )
    return degrees.where("is_upper AND degree > 1").isEmpty()
