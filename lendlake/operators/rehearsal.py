"""Predict which returns in a batch will match an open loan, for returns identified by user and book.

An unmatched return frees neither user capacity nor a copy, which can leave later returns unmatched too. These cascades
grow with the batch size, and ``operators.desk_shift`` would recompute the whole batch for each step in one. This
simulation resolves them on narrow rows, with two shuffles per pass: it scans each user's rows in time order, then each
book's, until it reaches a fixed point. A cascade within one user or one book takes a single scan.

Each scan streams its rows and keeps only the current user's or book's open loans and holds in memory. The result is
only an initial estimate that ``desk_shift`` verifies and corrects, so the limits here affect runtime, not correctness.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import groupby, islice, repeat
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from lendlake.functions.columns import coalesce_zero
from lendlake.functions.times import EPOCH, add_micros, elapsed_micros, instant
from lendlake.operators.events import is_return
from lendlake.operators.joins import join_summary
from lendlake.operators.waiting_lines import is_cap_constrained
from lendlake.settings import Policy
from lendlake.sources.shipping import distribute_package
from lendlake.sources.workspace import supersede, temporary_steps

MAX_PASSES = 32
# Eligibility changes tracked per cap-constrained hold. Odd, so the user is assumed eligible once the limit is reached.
MAX_ELIGIBILITY_CHANGES = 255

_ROWS_PER_BATCH = 10_000
_LOAN, _HOLD, _REQUEST, _RETURN = range(4)
_MIN_TIMESTAMP = -(2**63)


@dataclass(slots=True)
class _SimulationRow:
    """An existing loan or hold, or an incoming request or return.

    Attributes:
        room: the user's remaining capacity at batch start: loans for a hold, and loans or holds for a request.
        available: the book's available copies at batch start, for a hold or a request.
        stands: whether a hold is cap-constrained, a request is admitted or a return matches a loan.
        changed: whether the last per-book scan changed this row.
        served: the time at which a cap-constrained hold is fulfilled.
        flips: the times at which a cap-constrained hold's user alternately becomes eligible and ineligible.
    """

    user_id: int
    book_id: int
    micros: int
    kind: int
    id: int
    room: int
    available: int
    stands: bool
    changed: bool
    served: list[int]
    flips: list[list[int]]


def rehearsed_closings(
    events: DataFrame,
    requests: DataFrame,
    loans: DataFrame,
    holds: DataFrame,
    standing: DataFrame,
    policy: Policy,
) -> DataFrame:
    """Materialize the returns in ``events`` predicted to close a loan. The hold cap is left to ``desk_shift``."""
    distribute_package(events.sparkSession)
    rows = _rows(events, requests, loans, holds, standing, policy)
    with temporary_steps() as keep:
        for _ in range(MAX_PASSES):
            rows = supersede(
                rows,
                _simulate_by_key(
                    _simulate_by_key(rows, "user_id", _simulate_user),
                    "book_id",
                    _simulate_book,
                ),
            )
            if not rows.agg(F.bool_or("changed")).first()[0]:
                break
        matched_returns = rows.where(f"kind = {_RETURN} AND stands").withColumn(
            "ts", add_micros(instant(EPOCH), "micros")
        )
        return keep(
            matched_returns.selectExpr(
                "user_id", "book_id", "ts", "true AS is_return", "id AS event_id"
            )
        )


def _rows(
    events: DataFrame,
    requests: DataFrame,
    loans: DataFrame,
    holds: DataFrame,
    standing: DataFrame,
    policy: Policy,
) -> DataFrame:
    """Build the initial state with the ``_SimulationRow`` schema, assuming every return matches a loan."""
    request_capacity = policy.loan_cap - coalesce_zero(
        F.col("n_loans") + F.col("n_holds")
    )
    loan_capacity = policy.loan_cap - F.col("n_loans")

    def to_simulation_rows(
        rows: DataFrame,
        kind: int,
        id_col: str,
        time_col: str | None,
        room=0,
        available=0,
        stands=True,
    ) -> DataFrame:
        micros = (
            elapsed_micros(instant(EPOCH), time_col) if time_col else _MIN_TIMESTAMP
        )
        numeric_cols = {
            "micros": micros,
            "kind": kind,
            "id": F.col(id_col),
            "room": room,
            "available": available,
        }
        numeric_cols = [
            F.lit(value).cast("long").alias(name)
            for name, value in numeric_cols.items()
        ]
        return rows.select(
            "user_id", "book_id", *numeric_cols, F.lit(stands).alias("stands")
        )

    enriched_requests = join_summary(requests, standing, "user_id", "left")
    return (
        to_simulation_rows(loans, _LOAN, "loan_id", None)
        .union(
            to_simulation_rows(
                holds,
                _HOLD,
                "queue_id",
                None,
                loan_capacity,
                F.col("available"),
                is_cap_constrained(policy),
            )
        )
        .union(
            to_simulation_rows(
                enriched_requests,
                _REQUEST,
                "event_id",
                "ts",
                request_capacity,
                F.col("available"),
            )
        )
        .union(
            to_simulation_rows(
                events.where(is_return()), _RETURN, "event_id", "received_at"
            )
        )
        .dropna()
        .withColumn("changed", F.lit(False))
        # Use empty arrays, not nulls: Spark takes quadratic time to convert a run of null arrays to Arrow.
        .withColumn("served", F.array().cast("array<long>"))
        .withColumn("flips", F.array().cast("array<array<long>>"))
    )


def _simulate_by_key(
    rows: DataFrame,
    key: str,
    simulate: Callable[[Iterator[_SimulationRow]], Iterator[_SimulationRow]],
) -> DataFrame:
    """Partition by ``key`` and apply ``simulate`` to each key's rows in the order in which they take effect."""
    spark_schema = rows.schema.toNullable()
    arrow_schema = to_arrow_schema(spark_schema)

    def simulate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for row in map(_SimulationRow, *map(_to_list, batch.columns))
        )
        output_rows = (
            row
            for _, key_rows in groupby(input_rows, attrgetter(key))
            for row in simulate(key_rows)
        )
        while chunk := list(islice(output_rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                [list(map(attrgetter(name), chunk)) for name in arrow_schema.names],
                schema=arrow_schema,
            )

    return (
        rows.repartition(key)
        .sortWithinPartitions(key, "micros", "kind", "id")
        .mapInArrow(simulate_partition, spark_schema)
    )


def _to_list(column: pa.Array) -> list:
    """Convert an Arrow array to a list. Many times faster than ``to_pylist`` for numbers and empty lists."""
    if not pa.types.is_list(column.type):
        return column.to_numpy(zero_copy_only=False).tolist()
    non_empty_indices = np.flatnonzero(column.value_lengths())
    lists_by_index = dict(
        zip(non_empty_indices.tolist(), column.take(non_empty_indices).to_pylist())
    )
    return list(map(lists_by_index.get, range(len(column)), repeat([])))


def _simulate_user(rows: Iterator[_SimulationRow]) -> Iterator[_SimulationRow]:
    """Admit a user's requests while capacity remains, and record when their cap-constrained holds are eligible."""
    used_capacity = 0
    constrained_holds = []
    return_times = []
    for row in rows:
        if row.kind == _REQUEST:
            row.stands = used_capacity < row.room
            used_capacity += row.stands
        elif row.kind == _RETURN and row.stands:
            used_capacity -= 1
            # Once returns bring the user down to the cap and free one slot per hold, every hold is eligible.
            if constrained_holds and constrained_holds[0].room + len(
                return_times
            ) < len(constrained_holds):
                return_times.append([row.micros, row.id])
        elif row.kind == _HOLD and row.stands:
            constrained_holds.append(row)
            continue
        yield row
    if constrained_holds:
        yield from _with_eligibility_changes(constrained_holds, return_times)


def _with_eligibility_changes(
    holds: list[_SimulationRow], return_times: list[list[int]]
) -> list[_SimulationRow]:
    """Set ``flips`` on each of one user's cap-constrained holds, up to that hold's own fulfillment.

    A fulfillment consumes capacity immediately after the return that triggers it.
    """
    capacity, flip_count_by_hold = holds[0].room, {}
    flips = [[_MIN_TIMESTAMP]] if capacity > 0 else []
    fulfillments = [([*hold.served, 1], hold.id) for hold in holds if hold.served]
    for event_time, queue_id in sorted(
        [(return_time, None) for return_time in return_times] + fulfillments
    ):
        if queue_id is None:
            capacity += 1
            flips += [event_time] if capacity == 1 else []
        elif capacity > 0:
            capacity, flip_count_by_hold[queue_id] = capacity - 1, len(flips)
            flips += [event_time] if capacity == 0 else []
    for hold in holds:
        hold.flips = flips[
            : min(
                flip_count_by_hold.get(hold.id, MAX_ELIGIBILITY_CHANGES),
                MAX_ELIGIBILITY_CHANGES,
            )
        ]
    return holds


def _simulate_book(rows: Iterator[_SimulationRow]) -> Iterator[_SimulationRow]:
    """Allocate a book's copies to its admitted requests and holds, and flag the returns that match a loan."""
    loans_by_user = Counter()
    queue = _ClaimQueue()
    constrained_holds = []
    available = 0
    net_returned = 0
    for position, row in enumerate(rows):
        if row.kind == _RETURN:
            has_open_loan = loans_by_user.get(row.user_id, 0) > 0
            row.changed, row.stands = row.stands != has_open_loan, has_open_loan
            if has_open_loan:
                net_returned += 1
                if remaining_loans := loans_by_user.pop(row.user_id) - 1:
                    loans_by_user[row.user_id] = remaining_loans
                if available + net_returned > 0 and (
                    claim := queue.serve([row.micros, row.id])
                ):
                    net_returned -= 1
                    loans_by_user[claim.user_id] += 1
        elif row.kind == _REQUEST and row.stands:
            available = row.available
            if available + net_returned > 0:
                net_returned -= 1
                loans_by_user[row.user_id] += 1
            else:
                queue.join(position, row)
        elif row.kind == _LOAN:
            loans_by_user[row.user_id] += 1
        elif row.kind == _HOLD:
            available = row.available
            queue.join(position, row)
            if row.stands:
                constrained_holds.append((row, row.served))
                row.served = []
                continue
        yield row
    for row, previous_served in constrained_holds:
        row.changed, row.flips = row.served != previous_served, []
        yield row


class _ClaimQueue:
    """A priority queue of a book's waiting claims. A cap-constrained hold is deferred until its user is eligible."""

    def __init__(self) -> None:
        self._waiting: list[tuple] = []
        self._aside: list[tuple] = []

    def join(self, position: int, claim: _SimulationRow) -> None:
        heappush(self._waiting, (position, claim))

    def serve(self, now: list[int]) -> _SimulationRow | None:
        """Dequeue the first claim whose user is eligible at ``now``, or return None if there is none."""
        while self._aside and self._aside[0][0] <= now:
            self.join(*heappop(self._aside)[1:])
        while self._waiting:
            position, claim = heappop(self._waiting)
            if claim.kind == _REQUEST or not claim.stands:
                return claim
            if (n_past_flips := bisect_right(claim.flips, now)) % 2:
                claim.served = now
                return claim
            if n_past_flips < len(claim.flips):
                heappush(self._aside, (claim.flips[n_past_flips], position, claim))
        return None
