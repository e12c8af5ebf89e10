"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014).

Each step aggregates a minimum per node and joins it back, so adjacency lists are never collected.
The number of iterations grows only logarithmically with path length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.operators.joins import join_dimension
from platewise.sources.scratch import materialize, rolling_scratch


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("lowest")
    )
    return (
        join_dimension(edges, min_neighbours, "low", "left")
        .selectExpr("high", "coalesce(lowest, low) AS low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    return (
        join_dimension(edges, min_neighbours, "high")
        .selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "inline(array(struct(high AS node, 1 AS down), struct(low AS node, 0 AS down)))"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("max(down) = 1 AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label each distinct ``id`` with the minimum id in its connected component, as ``group_id``.

    ``links`` holds the undirected edges as ``left_id`` and ``right_id``.
    """
    canonical_edges = links.selectExpr(
        "greatest(left_id, right_id) AS high", "least(left_id, right_id) AS low"
    )
    edges = materialize(canonical_edges.filter("high > low").distinct())
    with rolling_scratch(links.sparkSession) as rotate_scratch:
        while not _is_star_forest(edges):
            rotate_scratch()
            edges = materialize(_small_star(materialize(_large_star(edges))))
    labelled = nodes.join(edges.withColumnRenamed("high", "id"), "id", "left")
    return labelled.selectExpr("id", "coalesce(low, id) AS group_id")
