"""Streaming allocation of copies to each book's request queue, backed by Spark's state store.

A popular book's queue can hold millions of requests, so no state is keyed by book alone. The job chains two queries:

1. Requests are buffered by event id, and returns by loan id, until a timer indicates that no earlier event can
   still arrive. The deduplicated events are then numbered per book as in ``operators.allocation``, continuing from
   two counters per book.
2. A request that remains queued is stored by book and queue position (``turn``) until the matching return arrives.

In both, a batch's write volume is proportional to its event count, regardless of queue length or history size.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lendlake.functions.columns import coalesce_zero
from lendlake.functions.times import EPOCH, add_micros, days, elapsed_micros, instant
from lendlake.operators.allocation import grant_copies, get_copy_counts
from lendlake.operators.events import (
    EVENT_ORDER,
    GRACE_DAYS,
    is_late,
    is_request,
    is_return,
)
from lendlake.operators.ordering import assign_dense_ids
from lendlake.sources import files
from lendlake.sources.feeds import read_feed
from lendlake.sources.outputs import OutputFolder, Step
from lendlake.sources.snapshots import SnapshotTable
from lendlake.sources.workspace import materialize
from lendlake.streaming.base import ChainedQuery, StreamJob
from lendlake.streaming.timers import buffer_until_due

# Ranges of queue positions and book ids share a state key, because each key costs a Python call.
POSITIONS_PER_STATE_KEY = 256
BOOKS_PER_STATE_KEY = 128

_REQUEST, _RETURN, _LATE = range(3)
_ACTION_SCHEMA = (
    "event_id bigint, action string, book_id bigint, action_ts timestamp_ntz"
)


class LiveAllocation(StreamJob):
    """Append to ``allocation_actions`` when a request is ``loaned``, ``queued`` or later ``granted``.

    The feed is in arrival order, but events are applied in event-time order, so each is buffered
    until no earlier event can still arrive on time. Late events are dropped and counted in
    ``late_events``. Redelivered events are deduplicated, regardless of how late they arrive.
    """

    name = "live_allocation"
    tables = {
        "allocation_actions": _ACTION_SCHEMA,
        "allocation_turns": f"{_ACTION_SCHEMA}, turn bigint",
        "allocation_clock": "tick timestamp_ntz",
    }

    def __init__(self, output: OutputFolder, books: DataFrame) -> None:
        super().__init__(output)
        self.books = books
        self.counters = SnapshotTable(
            output,
            "book_counters",
            "book_id bigint, n_requests bigint, n_returns bigint",
        )
        self._streams: tuple[DataFrame, ...] = ()

    @property
    def late_events(self) -> int:
        return self.output.marks.get(f"{self.name}:late_events", 0)

    def start(self, *streams: DataFrame, every: str | None = None) -> ChainedQuery:
        self._streams, root = streams, self.output.root
        writer = _emit_actions(self._follow("allocation_turns")).writeStream.trigger(
            processingTime=every or "0.2 seconds"
        )
        writer = writer.format("parquet").option(
            "checkpointLocation", f"{root}/_checkpoints/{self.name}_lines"
        )
        return ChainedQuery(
            super().start(*streams, every=every),
            writer.option("path", f"{root}/allocation_actions"),
        )

    def settle_until(self, watermark: datetime) -> None:
        """Declare that all events before ``watermark`` have arrived, so an idle feed does not keep them buffered."""
        heartbeat_df = self.output.spark.range(1, numPartitions=1).select(
            instant(watermark).alias("tick")
        )
        heartbeat_df.write.parquet(
            f"{self.output.root}/allocation_clock", mode="append"
        )

    def finish(self) -> None:
        """Flush all buffered events. Call this only after the feed has permanently ended and its query has stopped."""
        if not self._streams:
            raise RuntimeError("start the job on its feed before finishing it")
        self.settle_until(datetime.max)
        self.start(*self._streams).awaitTermination()

    def transform(self, events: DataFrame) -> DataFrame:
        """Emit each request, the earliest return per loan, and each late event once the watermark passes it."""
        valid_df = events.where((is_request() | is_return()) & F.isnotnull("ts"))
        event_type = F.when(is_late(), _LATE).when(
            ~is_late(), F.when(is_return(), _RETURN).otherwise(_REQUEST)
        )
        key_cols = {
            "move": event_type,
            "id": F.when(event_type == _RETURN, F.col("loan_id")).otherwise(
                coalesce_zero("event_id")
            ),
            "book_id": F.when(is_late(), coalesce_zero("book_id")).otherwise(
                F.col("book_id")
            ),
        }
        order_cols = {
            "micros": elapsed_micros(instant(EPOCH), "ts"),
            "has_id": F.isnotnull("event_id"),
            "event_id": coalesce_zero("event_id"),
        }
        watermark = F.col("received_at") - days(GRACE_DAYS)
        heartbeats = self._follow("allocation_clock")
        due_df = buffer_until_due(
            valid_df.withColumns(key_cols | order_cols),
            list(key_cols),
            list(order_cols),
            F.col("ts"),
            watermark,
            heartbeats,
        )
        ts = add_micros(instant(EPOCH), "micros")
        return due_df.select(
            "move",
            "book_id",
            ts.alias("ts"),
            F.expr("IF(has_id = 1, event_id, NULL) AS event_id"),
        )

    def apply(self, batch_df: DataFrame, step: Step) -> None:
        num_late, num_events = batch_df.agg(
            F.count_if(F.col("move") == _LATE), F.count("*")
        ).first()
        step.marks[f"{self.name}:late_events"] = self.late_events + num_late
        if num_late == num_events:
            return
        on_time_df = batch_df.where(f"move <> {_LATE}").selectExpr(
            "book_id", *EVENT_ORDER, f"move = {_RETURN} AS is_return"
        )
        deltas_df = on_time_df.groupBy("book_id").agg(
            F.expr("count_if(NOT is_return) AS asked"), F.count("*").alias("moves")
        )
        books = deltas_df.join(get_copy_counts(self.books), "book_id").join(
            self.counters.read(on_time_df), "book_id", "left"
        )
        books = materialize(books.fillna(0, ["n_requests", "n_returns"]))
        numbered_df = assign_dense_ids(
            on_time_df, EVENT_ORDER, "nth", by=["book_id", "is_return"]
        )
        step.append(
            "allocation_turns",
            _build_allocation_events(materialize(numbered_df.join(books, "book_id"))),
        )
        counter_exprs = (
            "n_requests + asked AS n_requests",
            "n_returns + moves - asked AS n_returns",
        )
        self.counters.update(
            step, books.selectExpr("book_id", *counter_exprs), at_most=books.count()
        )


def _build_allocation_events(numbered_df: DataFrame) -> DataFrame:
    """Return the batch's actions, plus a ``called`` row for each return that serves an earlier batch's request.

    Only ``called`` rows and requests still queued at the end of the batch have a non-null ``turn``.
    """
    returns = numbered_df.where("is_return").withColumn(
        "turn", F.expr("n_returns + nth")
    )
    position = F.expr("n_requests + nth - copies")
    # If the matching return was in an earlier batch, its copy is already available.
    requests = numbered_df.where("NOT is_return").withColumn(
        "turn", F.when(position > F.col("n_returns"), position).otherwise(0)
    )
    decision_fields = "status, ts, IF(granted_at IS NULL, turn, NULL)"
    grant_fields = "'granted', IF(status = 'queued', granted_at, NULL), NULL"
    unpivot_expr = (
        f"stack(2, {decision_fields}, {grant_fields}) AS (action, action_ts, turn)"
    )
    actions = (
        grant_copies(requests, returns)
        .selectExpr("event_id", "book_id", unpivot_expr)
        .where(F.isnotnull("action_ts"))
    )
    awaited_returns = returns.where("turn <= n_requests - copies")
    return actions.unionByName(
        awaited_returns.selectExpr(
            "event_id", "book_id", "'called' AS action", "ts AS action_ts", "turn"
        )
    )


def _emit_actions(allocation_events: DataFrame) -> DataFrame:
    """Pass through the actions in a stream of ``_build_allocation_events`` rows and add cross-batch grants.

    A grant is emitted once both a queued request and its matching ``called`` row have arrived.
    """
    is_called = F.col("action") == "called"
    keyed_df = allocation_events.where(F.isnotnull("turn")).select(
        "book_id",
        F.expr(f"book_id DIV {BOOKS_PER_STATE_KEY} AS books"),
        F.expr(f"turn DIV {POSITIONS_PER_STATE_KEY} AS turns"),
        F.when(is_called, -F.col("turn")).otherwise(F.col("turn")).alias("half"),
        F.when(is_called, elapsed_micros(instant(EPOCH), "action_ts"))
        .otherwise(F.col("event_id"))
        .alias("value"),
    )
    matched_df = keyed_df.groupBy("books", "turns").applyInPandasWithState(
        _match_requests_to_returns,
        "book_id long, event_id long, micros long",
        "book_ids array<long>, halves array<long>, values array<long>",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    grants = matched_df.select(
        "event_id", F.lit("granted"), "book_id", add_micros(instant(EPOCH), "micros")
    )
    return allocation_events.where(~is_called).drop("turn").union(grants)


def _match_requests_to_returns(
    key: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Match requests to returns by book and queue position, keeping unmatched rows in state.

    A request is encoded as ``(position, event_id)`` and a return as ``(-position, micros)``. Either may arrive first.
    """
    book_ids, signed_positions, values = state.get if state.exists else ([], [], [])
    unmatched = dict(zip(zip(book_ids, signed_positions), values))
    matches = []
    for pdf in arrivals:
        unmatched.update(
            zip(
                zip(pdf["book_id"].tolist(), pdf["half"].tolist()),
                pdf["value"].tolist(),
            )
        )
    for book_id, position in [
        (book_id, -signed_pos)
        for book_id, signed_pos in unmatched
        if signed_pos < 0 and (book_id, -signed_pos) in unmatched
    ]:
        matches.append(
            (
                book_id,
                unmatched.pop((book_id, position)),
                unmatched.pop((book_id, -position)),
            )
        )
    if unmatched:
        state.update((*map(list, zip(*unmatched)), list(unmatched.values())))
    else:
        state.remove()
    if matches:
        yield pd.DataFrame(matches, columns=["book_id", "event_id", "micros"])
