"""Connected components using alternating large-star and small-star steps.

Implements the algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It converges in
a polylogarithmic number of iterations regardless of graph diameter, and never increases the number of edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.operators.relational import skew_join
from cardwarden.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with the minimum node of its ``component``. ``edges`` has two string columns."""
    src, dst = edges.columns
    oriented_edges = edges.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    current_edges = materialize(
        oriented_edges.filter("high != low").distinct(), "components"
    )
    while not _has_converged(current_edges):
        current_edges = materialize(
            _small_star(_large_star(current_edges)), "components"
        )
    return current_edges.select(
        F.explode(F.array("high", "low")).alias("node"), F.col("low").alias("component")
    ).distinct()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Find each ``high`` node's minimum neighbour. Aggregating avoids the skew a window would have on hub nodes."""
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return skew_join(edges, min_neighbours, "low", "left").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = skew_join(edges, _find_min_neighbours(edges), "high")
    return joined.select(new_high.alias("high"), F.col("least").alias("low")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return True if every node that has a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("bool_or(is_high) AND count(*) > 1").alias("open"))
        .filter("open")
        .isEmpty()
    )
