"""Iterative graph algorithms on DataFrames.

Each iteration is materialized to truncate lineage, so a lost executor costs at most one iteration. Every
loop runs until convergence, with no fixed iteration limit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import closing

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.columns import coalesce_zero
from lendlake.operators.joins import join_summary, union_all
from lendlake.operators.rank_blocks import RankBlocks
from lendlake.sources.shipping import distribute_package
from lendlake.sources.workspace import materialize, supersede, temporary_steps

# Nodes with a higher out-degree have their links sharded across tasks to limit skew.
LINKS_PER_SHARD = 50_000
# Number of nodes and links in the PageRank block that a task processes at once, about 50 MB.
ROWS_PER_RANK_BLOCK = 2_000_000
RANK_STEPS_PER_PASS = 5
# An edge contraction task flushes its union-find state once it holds this many nodes.
NODES_PER_CONTRACTION = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the lowest node connected to it. The lowest nodes themselves are omitted.

    ``edges`` has two columns. This alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), which never increase the number of edges.
    """
    endpoint_columns = edges.columns
    edges = edges.select(
        F.greatest(*endpoint_columns).alias("high"),
        F.least(*endpoint_columns).alias("low"),
    )
    edges = materialize(edges.filter(F.col("high") != F.col("low")))
    while not _is_star_forest(edges):
        min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
        large_star = join_summary(edges, min_neighbours, "low", "left").select(
            "high", F.coalesce("lowest", "low").alias("low")
        )
        relinked_node = F.when(
            F.col("low") == F.col("lowest"), F.col("high")
        ).otherwise(F.col("low"))
        small_star = (
            join_summary(large_star, _find_min_neighbours(large_star), "high")
            .select(relinked_node, "lowest")
            .toDF("high", "low")
        )
        edges = supersede(edges, small_star.distinct())
    return edges.toDF("node", "component")


def contract_edges(edges: DataFrame) -> DataFrame:
    """Contract each partition's edges into stars using union-find, preserving components. Node ids are 64-bit.

    This takes one pass and saves the iterations ``connected_components`` would spend on paths within a partition.
    """
    distribute_package(edges.sparkSession)
    return edges.hint("rebalance").mapInArrow(
        _contract_partition, "high long, low long"
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        return node

    def flush() -> pa.RecordBatch:
        arrays = [
            pa.array(nodes, pa.int64())
            for nodes in (list(parents), list(map(find_root, parents)))
        ]
        parents.clear()
        return pa.record_batch(arrays, ["high", "low"])

    for batch in batches:
        for edge in zip(*batch.to_pydict().values()):
            low, high = sorted(map(find_root, edge))
            if low != high:
                parents[high] = low
        if len(parents) >= NODES_PER_CONTRACTION:
            yield flush()
    yield flush()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    node_status = endpoints.groupBy("node").agg(
        ((F.max("is_high") == 1) & (F.count("*") > 1)).alias("unsettled")
    )
    return node_status.filter("unsettled").isEmpty()


def find_chain_roots(links: DataFrame) -> DataFrame:
    """Return each node's ``root`` and ``depth`` in links, given acyclic links from ``node`` to ``parent``.

    Pointer jumping doubles the distance covered in each iteration, so a chain of length n takes log n iterations.
    """
    frontier = materialize(
        links.select(
            "node",
            F.col("parent").alias("root"),
            F.lit(1).alias("depth"),
            F.lit(False).alias("done"),
        )
    )
    resolved_dfs = []
    while not frontier.filter("NOT done").isEmpty():
        ancestors = union_all([frontier, *resolved_dfs]).toDF(
            "root", "next_root", "further", "next_done"
        )
        resolved_dfs.append(frontier.filter("done"))
        frontier = materialize(
            frontier.filter("NOT done")
            .join(ancestors, "root", "left")
            .select(
                "node",
                F.coalesce("next_root", "root").alias("root"),
                (F.col("depth") + coalesce_zero("further")).alias("depth"),
                F.coalesce("next_done", F.lit(True)).alias("done"),
            )
        )
    return union_all([frontier, *resolved_dfs]).drop("done")


def page_rank(
    nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``, to a relative error within ``tolerance``.

    ``links`` has ``source``, ``target`` and ``weight``, and both endpoints must be in ``nodes``. The teleport
    probability and the scores of dangling nodes are distributed uniformly over all nodes. Scores sum to 1.
    """
    if not 0 < damping < 1 or not 1e-9 <= tolerance < 1:
        raise ValueError(
            "damping must lie between 0 and 1, and tolerance between 1e-9 and 1"
        )
    out_degrees = links.groupBy(F.col("source").alias("node")).agg(
        F.expr("sum(weight) total"), F.expr("count(*) links")
    )
    with temporary_steps() as persist_result:
        nodes = materialize(
            nodes.select("node")
            .join(out_degrees, "node", "left")
            .fillna(0, ["total", "links"])
        )
        n_nodes, dangling_mass, n_links = nodes.agg(
            F.count("*"), F.expr("count_if(links = 0)"), F.sum("links")
        ).first()
        if n_nodes == 0:
            return persist_result(nodes.selectExpr("node", "1D AS score"))
        # Use the fewest blocks that keep all cores busy and fit in a task, since each sends a partial sum to every target node.
        parallelism = min(
            nodes.sparkSession.sparkContext.defaultParallelism,
            math.ceil(n_links / LINKS_PER_SHARD),
        )
        n_blocks = max(
            parallelism, math.ceil((n_nodes + n_links) / ROWS_PER_RANK_BLOCK)
        )
        n_shards = F.greatest(
            F.least(F.ceil(F.col("links") / LINKS_PER_SHARD), F.lit(n_blocks)), F.lit(1)
        )

        # A relative change of e in one step bounds the remaining error by e times the number of steps over
        # which a score can still affect the result. Half of the tolerance is reserved for the final normalization.
        horizon = math.log(n_nodes / (1 - damping) ** 2) / -math.log(damping) + 1
        total_mass, max_change = float(n_nodes), math.inf
        with closing(
            RankBlocks(nodes.withColumn("shards", n_shards), links, n_blocks, damping)
        ) as blocks:
            scores = blocks.even_scores()
            while max_change > tolerance / (2 * horizon):
                # Scores are normalized to a mean of 1. Any uniform teleport term gives the same scores up to scale.
                teleport = 1 - damping + damping * dangling_mass / total_mass
                scores = supersede(
                    scores,
                    blocks.advance(
                        scores, n_nodes / total_mass, teleport, RANK_STEPS_PER_PASS
                    ),
                )
                summary = scores.agg(
                    F.sum("total"), F.sum("stranded"), coalesce_zero(F.max("change"))
                )
                total_mass, dangling_mass, max_change = summary.first()
        return persist_result(
            blocks.per_node(scores).withColumn("score", F.col("score") / total_mass)
        )
