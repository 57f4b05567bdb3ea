"""Multi-source shortest paths, computed in far fewer iterations than the paths have hops.

Edges are partitioned into connected blocks of bounded size. Each iteration fully searches every block it reaches,
so only crossing a block boundary costs an iteration, and blocks with no distance updates are skipped.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from cardwarden.operators.components import connected_components
from cardwarden.operators.relational import skew_join, union_all
from cardwarden.runtime import materialize

# (max degree, hash buckets out of 256): oversized blocks are cut again at nodes above that degree or in those buckets.
_EXTRA_CUT_PARAMS = ((32, 2), (4, 64))


def find_nearest_sources(
    edges: DataFrame, sources: DataFrame, max_block_edges: int = 10_000
) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``source`` and its distance in ``steps``.

    ``edges`` has two string columns and ``sources`` has one. Ties are broken by the smallest source.
    ``max_block_edges`` limits the work per task and does not affect the result.
    """
    blocks = materialize(
        _assign_edge_blocks(edges.toDF("one", "other"), max(max_block_edges, 1)),
        "blocks",
    )
    bucket = F.pmod(
        F.xxhash64("block"), F.lit(blocks.count() // max(max_block_edges, 1000) + 1)
    )
    node_blocks = blocks.select(
        F.explode(F.array("one", "other")).alias("node"), "block"
    ).distinct()
    boundary_nodes = node_blocks.groupBy("node").count().where(F.col("count") > 1)
    boundary_node_blocks = materialize(
        skew_join(node_blocks, boundary_nodes, "node", "left_semi"), "crossings"
    )

    distances = sources.toDF("node").selectExpr("node", "0 AS steps", "node AS source")
    frontier = skew_join(node_blocks, distances, "node")
    while True:
        search_input = union_all(
            [skew_join(blocks, frontier, "block", "left_semi"), frontier]
        )
        new_distances = _searched(search_input.groupBy(bucket))
        candidates = union_all(
            [
                distances.withColumn("news", F.lit(False)),
                new_distances.withColumn("news", F.lit(True)),
            ]
        )
        min_distances = candidates.groupBy("node").agg(
            F.min(F.struct("steps", "source", "news")).alias("best")
        )
        distances = materialize(min_distances.select("node", "best.*"), "distances")
        frontier = skew_join(
            boundary_node_blocks, distances.where("news").drop("news"), "node"
        )
        if frontier.isEmpty():
            return distances.drop("news")


def _assign_edge_blocks(edges: DataFrame, max_block_edges: int) -> DataFrame:
    """Assign each edge to a ``block``. Blocks end at cut nodes, and each leftover edge gets a block of its own."""
    singleton_block_id = F.concat(
        F.lit("edge "), F.xxhash64("one", "other").cast("string")
    )
    assigned_dfs = []
    for max_degree, num_cut_buckets in ((max_block_edges, 0), *_EXTRA_CUT_PARAMS):
        degrees = (
            edges.select(F.explode(F.array("one", "other")).alias("node"))
            .groupBy("node")
            .count()
        )
        is_cut = (F.col("count") > max_degree) | (
            F.pmod(F.xxhash64("node"), F.lit(256)) < num_cut_buckets
        )
        cut_nodes = materialize(
            degrees.where(is_cut).select("node", F.lit(True).alias("cut")), "cut_nodes"
        )
        marked_edges = edges
        for endpoint in ("one", "other"):
            marked_edges = skew_join(
                marked_edges, cut_nodes.toDF(endpoint, "cut"), endpoint, "left"
            )
            marked_edges = marked_edges.withColumn(
                f"whole_{endpoint}", F.when(F.col("cut").isNull(), F.col(endpoint))
            ).drop("cut")
        components = connected_components(
            marked_edges.select("whole_one", "whole_other").dropna()
        )
        keyed_edges = marked_edges.withColumn(
            "node", F.coalesce("whole_one", "whole_other")
        )
        with_component = skew_join(keyed_edges, components, "node", "left")
        with_block = with_component.select(
            "one",
            "other",
            F.coalesce("component", "node", singleton_block_id).alias("block"),
        )
        with_block_size = materialize(
            skew_join(with_block, with_block.groupBy("block").count(), "block"),
            "blocks",
        )
        assigned_dfs.append(
            with_block_size.where(F.col("count") <= max_block_edges).drop("count")
        )
        edges = with_block_size.where(F.col("count") > max_block_edges).select(
            "one", "other"
        )
        if edges.isEmpty():
            break
    return union_all([*assigned_dfs, edges.withColumn("block", singleton_block_id)])


def _searched(bundles: GroupedData) -> DataFrame:
    """Run Dijkstra's algorithm on each group of blocks, starting from the group's frontier rows."""

    def run_dijkstra(pdf: pd.DataFrame) -> pd.DataFrame:
        edges = pdf[pdf.node.isna()]
        frontier = pdf[pdf.node.notna()]
        neighbours = defaultdict(list)
        for src, dst in zip(edges.one, edges.other):
            neighbours[src].append(dst)
            neighbours[dst].append(src)
        queue = sorted(zip(frontier.steps.astype(int), frontier.source, frontier.node))
        distances = []
        while queue:
            steps, source, node = heapq.heappop(queue)
            if node in neighbours:
                distances.append((node, steps, source))
                for neighbour in neighbours.pop(node):
                    heapq.heappush(queue, (steps + 1, source, neighbour))
        return pd.DataFrame(distances, columns=["node", "steps", "source"])

    return bundles.applyInPandas(run_dijkstra, "node string, steps int, source string")
