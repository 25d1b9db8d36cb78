"""Aggregate shingle counts across blocks and return to each block the global totals for its own shingles.

Shingles are hash-partitioned into as many buckets as there are blocks. An all-to-all exchange would make the number
of shuffled rows quadratic in the input size, so counts are routed through a butterfly network instead. Nodes are
numbered in base ``fan``, and each level changes one digit of the node number to match the target bucket and computes
partial sums. Totals return along the same route. At every level a node sends and receives at most ``fan`` rows
of packed arrays, so even a shingle that occurs in every text costs a node only ``fan`` entries. Nothing is broadcast.

Within a bucket, shingles are identified by another 32 bits of their hash. A collision inflates both shingles' counts
consistently for all blocks. That can cause an extra comparison downstream, but never a missed one.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

MAX_FAN = 256
MESSAGE_SCHEMA = "sender long, receiver long, buckets array<int>, codes array<int>, counts array<long>"

_LOW_32_BITS_MASK = 2**32 - 1


@dataclass(frozen=True)
class ButterflyNetwork:
    """Routes counts between ``fan ** levels`` blocks and the same number of buckets."""

    fan: int
    levels: int

    @classmethod
    def spanning(cls, min_nodes: int) -> ButterflyNetwork:
        """Return the network of at least ``min_nodes`` nodes with the fewest levels, then the smallest fan-out."""
        levels = next(levels for levels in count(1) if MAX_FAN**levels >= min_nodes)
        return cls(next(fan for fan in count(1) if fan**levels >= min_nodes), levels)

    @property
    def nodes(self) -> int:
        return self.fan**self.levels

    def addresses(self, shingles: np.ndarray) -> np.ndarray:
        """Return each shingle's address: its bucket in the upper 32 bits and its hash code in the lower 32."""
        return (
            ((shingles >> 32) % self.nodes << 32) | (shingles & _LOW_32_BITS_MASK)
        ).view(np.int64)

    def send(
        self, node: int, addresses: np.ndarray, counts: np.ndarray, level: int = 0
    ) -> pa.Table:
        """Pack a node's counts for distinct addresses into outgoing ``MESSAGE_SCHEMA`` rows. Blocks send at level 0."""
        stride = self.fan**level
        receivers = (
            node
            + ((addresses >> 32) // stride % self.fan - node // stride % self.fan)
            * stride
        )
        order = np.argsort(receivers, kind="stable")
        return _pack_messages(
            np.full(len(counts), node),
            receivers[order],
            addresses[order],
            counts[order],
        )

    def answer(self, sent_df: DataFrame, level: int = 1) -> DataFrame:
        """Return the sent messages with counts replaced by global totals, omitting addresses whose total is 1."""
        if level == self.levels:
            return sent_df.groupBy("receiver").applyInArrow(
                _aggregate_bucket_counts, MESSAGE_SCHEMA
            )

        def aggregate_and_forward(messages: pa.Table) -> pa.Table:
            _, receivers, addresses, counts = _unpack_messages(messages)
            distinct_addresses, inverse_indices = np.unique(
                addresses, return_inverse=True
            )
            return self.send(
                receivers[0],
                distinct_addresses,
                np.bincount(inverse_indices, counts).astype(np.int64),
                level,
            )

        answers_df = self.answer(
            sent_df.groupBy("receiver").applyInArrow(
                aggregate_and_forward, MESSAGE_SCHEMA
            ),
            level + 1,
        )
        return (
            sent_df.groupBy("receiver")
            .cogroup(answers_df.groupBy("sender"))
            .applyInArrow(_route_totals_back, MESSAGE_SCHEMA)
        )


def lookup_totals(addresses: np.ndarray, answers: pa.Table) -> np.ndarray:
    """Look up the global total for each address a node sent, defaulting to 1 if it is missing from ``answers``."""
    _, _, answered_addresses, totals = _unpack_messages(answers)
    return np.append(totals, 1)[
        pc.index_in(addresses, pa.array(answered_addresses))
        .fill_null(len(answered_addresses))
        .to_numpy()
    ]


def _aggregate_bucket_counts(messages: pa.Table) -> pa.Table:
    senders, receivers, addresses, counts = _unpack_messages(messages)
    inverse_indices = np.unique(addresses, return_inverse=True)[1]
    return _shared(
        senders,
        receivers,
        addresses,
        np.bincount(inverse_indices, counts).astype(np.int64)[inverse_indices],
    )


def _route_totals_back(messages: pa.Table, answers: pa.Table) -> pa.Table:
    senders, receivers, addresses, _ = _unpack_messages(messages)
    return _shared(senders, receivers, addresses, lookup_totals(addresses, answers))


def _shared(
    senders: np.ndarray,
    receivers: np.ndarray,
    addresses: np.ndarray,
    totals: np.ndarray,
) -> pa.Table:
    return _pack_messages(
        *(values[totals > 1] for values in (senders, receivers, addresses, totals))
    )


def _pack_messages(
    senders: np.ndarray,
    receivers: np.ndarray,
    addresses: np.ndarray,
    counts: np.ndarray,
) -> pa.Table:
    """Pack entries into one row per (sender, receiver) pair. Each pair's entries must be contiguous."""
    starts = np.flatnonzero(
        np.diff(senders, prepend=-1) | np.diff(receivers, prepend=-1)
    )
    offsets = np.append(starts, len(counts)).astype(np.int32)
    flat_columns = {
        "buckets": (addresses >> 32).astype(np.int32),
        "codes": addresses.astype(np.int32),
        "counts": counts,
    }
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in flat_columns.items()
    }
    return pa.table(
        {"sender": senders[starts], "receiver": receivers[starts], **list_columns}
    )


def _unpack_messages(messages: pa.Table) -> tuple[np.ndarray, ...]:
    lengths = pc.list_value_length(messages["codes"]).to_numpy()
    senders, receivers = (
        np.repeat(messages[name].to_numpy(), lengths) for name in ("sender", "receiver")
    )
    buckets, codes, counts = (
        pc.list_flatten(messages[name]).to_numpy()
        for name in ("buckets", "codes", "counts")
    )
    return (
        senders,
        receivers,
        (buckets.astype(np.int64) << 32) | codes.view(np.uint32),
        counts,
    )
