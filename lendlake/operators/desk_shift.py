"""Process a shift (a batch of mixed requests and returns) with sequential semantics, without looping over events.

A handover converts a hold into a loan and leaves the user's total unchanged. Admission therefore depends
only on that user's requests and returns, and the outcome of an admitted request only on that book's.
Processing decomposes into one scan partitioned by user and one partitioned by book.

Two dependencies couple the scans: a return may reference a loan from the same shift, and with a hold cap
below the loan cap a request is blocked while its user has too many holds. Both are resolved by fixed-point
iteration. The first iteration assumes every request is loaned immediately, and each later one uses the closings
and blocked requests from the previous one, until they stop changing. Each decision depends only on earlier ones,
so the result matches sequential processing regardless of shift boundaries. Only incorrect assumptions cost an
extra iteration, not every returned loan. When returns are keyed by user and book, ``operators.rehearsal``
provides a better initial estimate, so one iteration is usually enough.

Events are applied in order of receipt, with requests before returns on ties. Only returns fulfil holds.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.columns import coalesce_zero
from lendlake.operators.closings import PROCESSING_ORDER, ReturnMatcher
from lendlake.operators.desk import build_new_loans
from lendlake.operators.events import EVENT_ORDER, is_request, is_return
from lendlake.operators.history import with_due_date
from lendlake.operators.joins import (
    symmetric_difference,
    join_summary,
    upsert_rows,
    union_all,
)
from lendlake.operators.ordering import assign_dense_ids, with_running_aggregates
from lendlake.operators.waiting_lines import CapConstrainedHolds, is_cap_constrained
from lendlake.schema import QUEUES
from lendlake.session import run_concurrently
from lendlake.settings import Policy
from lendlake.sources.workspace import materialize, release_checkpoints, temporary_steps

_CAUSE_SCHEMA = "struct<ts: timestamp_ntz, is_return: boolean, event_id: bigint>"


class DeskState(NamedTuple):
    """The prior state needed to process a shift.

    Attributes:
        loans: open loans referenced by the shift's returns.
        holds: pending holds on the shift's known books, with each book's ``available`` copies.
        standing: ``n_loans`` and ``n_holds`` for the users in these loans and holds and in the events.
        stock: ``available`` copies of the shift's known books.
    """

    loans: DataFrame
    holds: DataFrame
    standing: DataFrame
    stock: DataFrame
    last_loan_id: int
    last_queue_id: int


class ShiftResult(NamedTuple):
    """New and updated loans and holds, and a journal of the actions taken."""

    loans: DataFrame
    holds: DataFrame
    journal: DataFrame


def run_shift(
    events: DataFrame,
    users: DataFrame,
    state: DeskState,
    policy: Policy,
    find_closings: ReturnMatcher,
    estimate_closings: Callable[..., DataFrame] | None = None,
) -> ShiftResult:
    """Process deduplicated desk events, matching returns to loans with a matcher from ``operators.closings``.

    The journal has one row per event, whose ``action`` is ``loaned``, ``queued``, ``cancelled``,
    ``returned``, ``unmatched_return`` or ``invalid``, and one ``handed_over`` row per fulfilled hold.
    New loans never exceed a book's stock or a user's cap, even if the stored tables already do.
    ``estimate_closings``, such as ``rehearsed_closings``, provides the closings assumed by the first iteration.
    """
    requests = materialize(_filter_known_requests(events, users, state.stock))
    holds = join_summary(state.holds, state.standing, "user_id").drop("queue_end")
    holds = materialize(
        holds.withColumn("debt", F.greatest(-F.col("available"), F.lit(0)))
    )
    constrained_holds = CapConstrainedHolds(holds, policy)
    stored_loans = state.loans.withColumn("cause", F.lit(None).cast(_CAUSE_SCHEMA))

    def assign_loan_ids(line: DataFrame) -> DataFrame:
        fulfilled = line.filter(F.isnotnull("cause")).withColumn(
            "loan_start", F.col("cause.ts")
        )
        return assign_dense_ids(
            fulfilled, ["cause"], "loan_id", after=state.last_loan_id
        )

    def compute_closings(granted_loans: DataFrame) -> DataFrame:
        return find_closings(
            events,
            stored_loans.unionByName(
                with_due_date(granted_loans, policy), allowMissingColumns=True
            ),
        )

    if estimate_closings:
        closings = estimate_closings(
            events, requests, state.loans, holds, state.standing, policy
        )
    else:
        closings = materialize(
            compute_closings(
                assign_loan_ids(requests.withColumn("cause", _cause_struct()))
            )
        )
    blocked_requests = requests.limit(0)
    while True:
        previous_state = closings, blocked_requests
        with temporary_steps() as persist_result:
            returned_copies = closings.selectExpr(
                "book_id", "user_id", *PROCESSING_ORDER, "event_id AS closing_id"
            )
            eligible_requests = requests.join(blocked_requests, "event_id", "left_anti")
            admit_requests = partial(
                _apply_loan_cap, eligible_requests, closings, state.standing, policy
            )
            admitted, constrained_matches = run_concurrently(
                events.sparkSession,
                [admit_requests, partial(constrained_holds.serve, returned_copies)],
            )
            line = persist_result(
                _serve_line(
                    admitted, holds, returned_copies, constrained_matches, policy
                )
            )
            granted_loans = persist_result(assign_loan_ids(line))
            closings = persist_result(compute_closings(granted_loans))
            if policy.hold_cap < policy.loan_cap:
                blocked_requests = persist_result(
                    _find_requests_at_hold_cap(requests, line, state.standing, policy)
                )
        if symmetric_difference(
            _build_iteration_state(*previous_state),
            _build_iteration_state(closings, blocked_requests),
        ).isEmpty():
            break
        release_checkpoints(*previous_state, line, granted_loans)

    is_queued = _must_wait()
    queued = assign_dense_ids(
        line.filter(is_queued), EVENT_ORDER, "queue_id", after=state.last_queue_id
    )
    queued = materialize(queued.withColumn("queue_start", F.col("ts")))
    loans_from_new_holds = (
        granted_loans.filter(is_queued)
        .drop("queue_id")
        .join(queued.select("event_id", "queue_id"), "event_id")
    )
    granted_loans = granted_loans.filter(~is_queued).unionByName(loans_from_new_holds)
    new_loans = build_new_loans(granted_loans, policy)
    closed_loans = (
        new_loans.unionByName(state.loans)
        .drop("loan_end")
        .join(closings.select("loan_id", "loan_end"), "loan_id")
    )
    changed_holds = queued.unionByName(
        line.filter(F.isnull("event_id") & F.isnotnull("cause"))
    )

    rejected_events = events.join(
        requests.select("event_id").union(closings.select("event_id")),
        "event_id",
        "left_anti",
    )
    rejection_reason = F.when(is_return(), "unmatched_return").otherwise("invalid")
    journal = [
        _build_journal_entries(granted_loans.filter("NOT cause.is_return"), "loaned"),
        _build_journal_entries(queued, "queued"),
        _build_journal_entries(
            requests.join(line.dropna(subset="event_id"), "event_id", "left_anti"),
            "cancelled",
        ),
        _build_journal_entries(closings, "returned"),
        _build_journal_entries(
            granted_loans.filter("cause.is_return")
            .drop("event_id")
            .withColumn("ts", F.col("loan_start")),
            "handed_over",
        ),
        _build_journal_entries(
            rejected_events.withColumn("ts", F.col("received_at")), rejection_reason
        ),
    ]
    return ShiftResult(
        loans=materialize(upsert_rows(new_loans, closed_loans, ["loan_id"])),
        holds=QUEUES.conform(changed_holds.withColumn("queue_end", F.col("cause.ts"))),
        journal=materialize(union_all(journal)),
    )


def compute_count_deltas(journal: DataFrame, key: str) -> DataFrame:
    """Return each journal row's change to the ``n_loans`` and ``n_holds`` of its user or book."""

    def action_flag(*actions: str) -> Column:
        return F.col("action").isin(*actions).cast("long")

    loan_delta = action_flag("loaned", "handed_over") - action_flag("returned")
    hold_delta = action_flag("queued") - action_flag("handed_over")
    return journal.select(
        key, loan_delta.alias("n_loans"), hold_delta.alias("n_holds")
    ).filter("n_loans <> 0 OR n_holds <> 0")


def _filter_known_requests(
    events: DataFrame, users: DataFrame, stock: DataFrame
) -> DataFrame:
    valid_requests = (
        events.filter(is_request())
        .join(users.select("user_id"), "user_id")
        .join(stock, "book_id")
    )
    return valid_requests.selectExpr(
        "event_id",
        "user_id",
        "book_id",
        "available",
        "received_at AS ts",
        "false AS is_return",
    )


def _build_iteration_state(
    closings: DataFrame, blocked_requests: DataFrame
) -> DataFrame:
    """Return the full state carried between iterations, for the convergence check."""
    return union_all(
        df.select("event_id", "user_id", "book_id")
        for df in (closings, blocked_requests)
    )


def _must_wait() -> Column:
    """Return whether a row from ``_serve_line`` is a request that arrived when no copy was available."""
    return F.isnotnull("event_id") & F.coalesce("cause.is_return", F.lit(True))


def _find_requests_at_hold_cap(
    requests: DataFrame, line: DataFrame, standing: DataFrame, policy: Policy
) -> DataFrame:
    """Return the requests that arrive while their user's pending holds are at or above the hold cap."""
    placed_holds = line.filter(_must_wait()).selectExpr(
        "user_id", "ts", "false AS is_return", "event_id", "1 AS change"
    )
    fulfilled_holds = line.filter("cause.is_return").selectExpr(
        "user_id", "cause.*", "-1 AS change"
    )
    hold_deltas = requests.withColumn("change", F.lit(0)).unionByName(
        placed_holds.unionByName(fulfilled_holds), allowMissingColumns=True
    )
    running_counts = with_running_aggregates(
        hold_deltas,
        [*PROCESSING_ORDER, "change"],
        ["user_id"],
        sums={"added": "change"},
    ).filter("change = 0")
    return running_counts.join(standing, "user_id", "left").filter(
        coalesce_zero("n_holds") + F.col("added") >= policy.hold_cap
    )


def _apply_loan_cap(
    requests: DataFrame, closings: DataFrame, standing: DataFrame, policy: Policy
) -> DataFrame:
    """Return the requests that arrive while their user is under the loan cap.

    ``room`` is the user's remaining capacity if every request were admitted, so it can go negative. A request
    is rejected exactly when it takes ``room`` to a new minimum below 0.
    """
    user_events = requests.unionByName(
        closings.select(*requests.drop("available").columns), allowMissingColumns=True
    )
    user_events = materialize(user_events.join(standing, "user_id", "left"))
    return_flag = F.col("is_return").cast("int")
    running_counts = with_running_aggregates(
        user_events,
        PROCESSING_ORDER,
        ["user_id"],
        sums={"returned": return_flag, "asked": 1 - return_flag},
    )
    capacity = F.greatest(
        policy.loan_cap
        - coalesce_zero(F.col("n_loans") + F.col("n_holds"))
        + F.col("returned"),
        F.lit(0),
    )
    requests_with_capacity = running_counts.filter("NOT is_return").withColumn(
        "room", capacity - F.col("asked")
    )
    running_min = with_running_aggregates(
        requests_with_capacity,
        PROCESSING_ORDER,
        ["user_id"],
        minima={"low": F.struct("room", "asked")},
    )
    is_admitted = (F.col("room") >= 0) | (F.col("low.asked") < F.col("asked"))
    return materialize(
        running_min.filter(is_admitted).select(
            "event_id", "user_id", "book_id", "available", "ts"
        )
    )


def _serve_line(
    admitted: DataFrame,
    holds: DataFrame,
    returned_copies: DataFrame,
    constrained_matches: DataFrame,
    policy: Policy,
) -> DataFrame:
    """Allocate copies to stored holds and admitted requests. ``cause`` is the event that fulfils each one, or null."""
    constrained_allocations = constrained_matches.join(holds, "queue_id").join(
        returned_copies.select("closing_id", _cause_struct()), "closing_id"
    )

    # Stored holds have a null ``ts``, so they sort first. Copies already in stock go to the earliest requests.
    claims = (
        holds.filter(~is_cap_constrained(policy))
        .unionByName(admitted, True)
        .withColumn("is_return", F.lit(False))
    )
    claims_and_returns = materialize(
        claims.unionByName(
            returned_copies.join(constrained_matches, "closing_id", "left_anti"), True
        )
    )
    counts = {"nth": F.lit(1), "asked": F.isnotnull("event_id").cast("int")}
    claims_and_returns = with_running_aggregates(
        claims_and_returns,
        [*EVENT_ORDER, "queue_id"],
        ["book_id", "is_return"],
        sums=counts,
    )
    position_expr = "CASE WHEN event_id IS NULL THEN nth + debt WHEN asked > available THEN nth - available ELSE -nth END"
    ranked_returns = claims_and_returns.filter("is_return").select(
        "book_id", F.col("nth").alias("turn"), _cause_struct()
    )
    line = (
        claims_and_returns.filter("NOT is_return")
        .withColumn("turn", F.expr(position_expr))
        .join(ranked_returns, ["book_id", "turn"], "left")
    )
    is_immediate = (F.col("turn") < 0) | (F.col("cause.ts") < F.col("ts"))
    line = line.withColumn(
        "cause", F.when(is_immediate, _cause_struct()).otherwise(F.col("cause"))
    ).unionByName(constrained_allocations, True)
    return line.select(
        "event_id", "ts", "queue_id", "queue_start", "user_id", "book_id", "cause"
    )


def _cause_struct() -> Column:
    return F.struct(*PROCESSING_ORDER).alias("cause")


def _build_journal_entries(rows: DataFrame, action: str | Column) -> DataFrame:
    """Project ``rows`` to the journal schema, filling missing id columns with null."""
    missing_columns = [
        name for name in ("event_id", "loan_id", "queue_id") if name not in rows.columns
    ]
    entries = rows.withColumns(
        {
            "action": F.lit(action),
            **dict.fromkeys(missing_columns, F.lit(None).cast("long")),
        }
    )
    return entries.select(
        "event_id", "action", "user_id", "book_id", "ts", "loan_id", "queue_id"
    )
