"""The steps of PageRank on a graph that is cut into blocks, each one row of arrays.

A block has some nodes and the links that leave them, and stays where it is. In a step it adds up what its links carry
to each target, and sends every other block one *parcel* of those sums. So a step shuffles at most two numbers per link,
and far fewer where links share their targets. A node with very many links has them dealt over several ``shards``: its
home block and the ones after it, each of which is sent all that the node receives.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendlake.session import shuffle_partitions
from lendlake.sources.shipping import distribute_package
from lendlake.sources.workspace import materialize

_MESSAGE_SCHEMA = "block int, nodes array<{id}>, amounts array<double>"
_SCORES_SCHEMA = (
    _MESSAGE_SCHEMA
    + ", is_home array<boolean>, total double, stranded double, change double"
)
# A link leads from a place among ``nodes`` to a slot, one per target. A route takes a slot's sum to a node in a block.
_BLOCK_SCHEMA = (
    "block int, nodes array<{id}>, is_home array<boolean>, is_stranded array<boolean>, "
    "link_places array<int>, link_slots array<int>, link_shares array<double>, "
    "route_slots array<int>, route_nodes array<{id}>, route_blocks array<int>"
)


class RankBlocks:
    """A graph in ``count`` blocks, cached until ``close``. ``nodes`` have their links' ``total`` weight and ``shards``.

    Scores have a row per block. After ``advance`` it has their ``total``, that of the ``stranded`` nodes, which
    have no links, and the largest relative ``change`` in the last step.
    """

    def __init__(
        self, nodes: DataFrame, links: DataFrame, count: int, damping: float
    ) -> None:
        distribute_package(nodes.sparkSession)
        self._id_type = nodes.schema["node"].dataType.simpleString()
        self._tasks = shuffle_partitions(nodes.sparkSession)

        def block_of(node: str, shard: Column | int = 0) -> Column:
            return (
                (
                    F.pmod(F.xxhash64(F.col(node).cast(self._id_type)), F.lit(count))
                    + shard
                )
                % count
            ).cast("int")

        seats = nodes.dropna(subset="node").withColumn(
            "shard", F.expr("explode(sequence(0, shards - 1))")
        )
        seats = seats.select(
            block_of("node", F.col("shard")).alias("block"),
            "node",
            "shard",
            "total",
            "links",
        )
        hubs = materialize(nodes.where("shards > 1").select("node", "shards"))
        for end in ("source", "target"):
            links = links.join(hubs.toDF(end, f"{end}_shards"), end, "left").fillna(
                1, f"{end}_shards"
            )
        links = links.select(
            block_of("source", F.pmod(F.hash("target"), "source_shards")).alias(
                "block"
            ),
            block_of("target").alias("target_block"),
            *("source", "target", "weight", "target_shards"),
        )
        written = materialize(
            self._per_block(
                seats, links, partial(_build_block, count, damping), _BLOCK_SCHEMA
            )
        )
        # The cache spares the links a shuffle in every step. Lost blocks are rebuilt from the written table.
        self._blocks = written.repartition(self._tasks, "block").persist()

    def close(self) -> None:
        self._blocks.unpersist()

    def even_scores(self) -> DataFrame:
        """A score of 1 for every node."""
        return materialize(
            self._blocks.selectExpr(
                "block", "nodes", "array_repeat(1D, size(nodes)) AS amounts"
            )
        )

    def advance(
        self, scores: DataFrame, scale: float, even_share: float, steps: int
    ) -> DataFrame:
        """Scale the scores, and pass them along the links so many times. Each time every node gets ``even_share``."""
        parcels = scores.select("block", "nodes", "amounts")
        gather = partial(_gather_scores, scale, 0.0)
        for step in range(1, steps + 1):
            parcels = self._per_block(
                self._blocks,
                parcels,
                partial(_scatter_scores, gather, step == steps),
                _MESSAGE_SCHEMA,
            )
            gather = partial(_gather_scores, 1.0, even_share)
        return self._per_block(
            self._blocks, parcels, partial(_summarize_block, gather), _SCORES_SCHEMA
        )

    @staticmethod
    def per_node(scores: DataFrame) -> DataFrame:
        """The ``score`` of each ``node``."""
        seats = scores.selectExpr(
            "inline(arrays_zip(nodes, amounts, is_home)) AS (node, score, is_home)"
        )
        return seats.where("is_home").drop("is_home")

    def _per_block(
        self,
        own: DataFrame,
        other: DataFrame,
        work: Callable[..., list[tuple]],
        columns: str,
    ) -> DataFrame:
        """The rows that ``work`` makes of a block's number and its rows in two frames."""
        struct = StructType.fromDDL(columns.format(id=self._id_type))
        schema = to_arrow_schema(struct)

        def run(key: tuple, own: pa.Table, other: pa.Table) -> pa.Table:
            rows = work(key[0].as_py(), own, other)
            return pa.table(
                [[row[at] for row in rows] for at in range(len(schema))], schema=schema
            )

        return (
            own.groupBy("block")
            .cogroup(other.groupBy("block"))
            .applyInArrow(run, struct)
        )


def _build_block(
    count: int, damping: float, block: int, seats: pa.Table, links: pa.Table
) -> list[tuple]:
    seats = seats.sort_by("node")
    links = links.sort_by([("target", "ascending"), ("source", "ascending")])
    nodes = seats["node"].to_numpy()
    places = _places(nodes, links["source"].to_numpy())
    shares = (
        links["weight"].to_numpy().astype(float)
        / seats["total"].to_numpy().astype(float)[places]
        * damping
    )
    targets, firsts, slots = np.unique(
        links["target"].to_numpy(), return_index=True, return_inverse=True
    )

    routes = np.repeat(
        np.arange(len(targets)), links["target_shards"].to_numpy()[firsts]
    )
    nth_shard = np.arange(len(routes)) - np.searchsorted(routes, routes)
    route_blocks = (
        links["target_block"].to_numpy()[firsts][routes] + nth_shard
    ) % count
    by_block = np.argsort(route_blocks, kind="stable")
    routes = routes[by_block].astype(np.int32)
    route_blocks = route_blocks[by_block].astype(np.int32)

    of_nodes = nodes, seats["shard"].to_numpy() == 0, seats["links"].to_numpy() == 0
    of_links = places.astype(np.int32), slots.astype(np.int32), shares
    return [(block, *of_nodes, *of_links, routes, targets[routes], route_blocks)]


def _places(nodes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    places = np.searchsorted(nodes, wanted)
    if (places == len(nodes)).any() or (nodes[places] != wanted).any():
        raise ValueError("a link names a node that is not among the nodes")
    return places


def _get_numpy_array(rows: pa.Table, column: str, row: int = 0) -> np.ndarray:
    return rows[column][row].values.to_numpy(zero_copy_only=False)


def _gather_scores(
    scale: float, even_share: float, own: pa.Table, parcels: pa.Table
) -> np.ndarray:
    """The scores of a block's nodes. No parcel names a node twice."""
    nodes = _get_numpy_array(own, "nodes")
    parcels = parcels.drop_null()
    received = np.zeros(len(nodes))
    for row in range(len(parcels)):
        received[
            _places(nodes, _get_numpy_array(parcels, "nodes", row))
        ] += _get_numpy_array(parcels, "amounts", row)
    return received * scale + even_share


def _scatter_scores(
    gather: Callable, keeps_scores: bool, block: int, own: pa.Table, parcels: pa.Table
) -> list[tuple]:
    """A parcel for each block that the links lead to. One without nodes keeps the scores for comparison."""
    scores = gather(own, parcels)
    sums = np.bincount(
        _get_numpy_array(own, "link_slots"),
        scores[_get_numpy_array(own, "link_places")]
        * _get_numpy_array(own, "link_shares"),
    )
    blocks, starts = np.unique(_get_numpy_array(own, "route_blocks"), return_index=True)
    contents = (
        np.split(whole, starts[1:])
        for whole in (
            _get_numpy_array(own, "route_nodes"),
            sums[_get_numpy_array(own, "route_slots")],
        )
    )
    return [
        *zip(blocks.tolist(), *contents),
        *([(block, None, scores)] if keeps_scores else []),
    ]


def _summarize_block(
    gather: Callable, block: int, own: pa.Table, parcels: pa.Table
) -> list[tuple]:
    scores = gather(own, parcels)
    is_home = _get_numpy_array(own, "is_home")
    previous = _get_numpy_array(parcels.filter(parcels["nodes"].is_null()), "amounts")
    total = scores[is_home].sum()
    stranded = scores[is_home & _get_numpy_array(own, "is_stranded")].sum()
    return [
        (
            block,
            _get_numpy_array(own, "nodes"),
            scores,
            is_home,
            total,
            stranded,
            np.abs(previous / scores - 1).max(),
        )
    ]
