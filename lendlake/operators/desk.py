"""Batch operators for the lending desk: decide requests, close loans and allocate returned copies to holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.columns import first_matching_label
from lendlake.functions.times import days
from lendlake.operators.allocation import number_claims_and_returns
from lendlake.operators.circulation import (
    book_availability,
    holds_waiting,
    count_open_activity,
    user_eligibility,
)
from lendlake.operators.events import EVENT_ORDER
from lendlake.operators.history import with_due_date
from lendlake.operators.joins import join_summary, upsert_rows
from lendlake.operators.ordering import (
    assign_dense_ids,
    with_running_aggregates,
    top_per_group,
)
from lendlake.operators.waiting_lines import CapConstrainedHolds, is_cap_constrained
from lendlake.schema import LOANS, QUEUES
from lendlake.settings import DEFAULT_POLICY, Policy
from lendlake.sources.workspace import materialize, release_checkpoints, supersede


def decide_requests(
    requests: DataFrame,
    users: DataFrame,
    books: DataFrame,
    loans: DataFrame,
    queues: DataFrame,
    last_loan_id: int,
    last_queue_id: int,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Decide a batch of requests, with the same result as processing them sequentially in time order.

    No returns occur during a batch, so each user's earliest requests are admitted up to their remaining
    capacity, and each book's available copies go to its earliest admitted requests. ``new_id`` is the id
    of the resulting loan or hold.
    """
    user_counts = user_eligibility(users, loans, queues, policy).select(
        "user_id", "n_loans", "n_holds"
    )
    stock = book_availability(books, loans).select("book_id", "available")
    requests = materialize(
        join_summary(
            join_summary(requests, user_counts, "user_id", "left"),
            stock,
            "book_id",
            "left",
        )
    )
    is_valid = F.isnotnull("n_loans") & F.isnotnull("available")

    earliest_requests = top_per_group(
        requests.filter(is_valid), ["user_id"], EVENT_ORDER, policy.loan_cap, "nth"
    )
    within_loan_cap = earliest_requests.filter(
        F.col("n_loans") + F.col("n_holds") + F.col("nth") <= policy.loan_cap
    )
    admitted = _apply_hold_cap(
        within_loan_cap.select(
            *EVENT_ORDER, "user_id", "book_id", "n_holds", "available"
        ),
        policy,
    )
    numbered = assign_dense_ids(
        admitted.select(*EVENT_ORDER, "waits"), EVENT_ORDER, "nth", by=["waits"]
    )

    is_queued = F.col("waits")
    last_id = F.when(is_queued, last_queue_id).otherwise(last_loan_id)
    status = first_matching_label(
        {
            "invalid": ~is_valid,
            "cancelled": is_queued.isNull(),
            "queued": is_queued,
            "loaned": ~is_queued,
        }
    )
    return requests.join(numbered.drop("ts"), "event_id", "left").select(
        "event_id",
        "user_id",
        "book_id",
        "ts",
        status.alias("status"),
        (last_id + F.col("nth")).alias("new_id"),
        F.when(~is_queued, F.col("ts") + days(policy.term_days)).alias("loan_due"),
    )


def _apply_hold_cap(candidates: DataFrame, policy: Policy) -> DataFrame:
    """Filter requests within the loan cap to those also within the hold cap, and add the ``waits`` flag.

    A hold cap below the loan cap couples users and books: a rejection frees a copy for another user,
    who then has one fewer hold. Each decision depends only on earlier ones, so iterating to a fixed point
    gives the sequential result. Later iterations are incremental: they recompute only the books whose copies
    were reallocated and the users who gained or lost one, and write only those corrections.
    """
    initial_decisions = materialize(
        candidates.withColumn("admitted", F.col("n_holds") < policy.hold_cap)
    )
    decisions = supersede(initial_decisions, _with_waits(initial_decisions))
    if policy.hold_cap >= policy.loan_cap:
        return decisions

    merge_key = ["event_id"]
    corrections = decisions.limit(0)
    admission_changes = materialize(_overturned(decisions, policy))
    while not admission_changes.isEmpty():
        merged_corrections = upsert_rows(corrections, admission_changes, merge_key)
        # A request that would be queued anyway takes no copy, so its book needs no recomputation.
        book_requests = upsert_rows(decisions, merged_corrections, merge_key).join(
            admission_changes.filter("NOT waits"), "book_id", "left_semi"
        )
        book_requests = materialize(book_requests.withColumnRenamed("waits", "waited"))
        wait_changes = supersede(
            book_requests, _with_waits(book_requests).filter("waits <> waited")
        )
        corrections = supersede(
            corrections, upsert_rows(merged_corrections, wait_changes, merge_key)
        )
        user_requests = upsert_rows(decisions, corrections, merge_key).join(
            wait_changes, "user_id", "left_semi"
        )
        admission_changes = supersede(
            admission_changes, _overturned(user_requests, policy)
        )
        release_checkpoints(wait_changes)
    return materialize(
        upsert_rows(decisions, corrections, merge_key).filter("admitted")
    )


def _with_waits(requests: DataFrame) -> DataFrame:
    """Add ``waits``, which is true when earlier ``admitted`` requests take all available copies of the book."""
    admitted_flag = F.col("admitted").cast("int")
    running_counts = with_running_aggregates(
        requests, EVENT_ORDER, ["book_id"], sums={"claims": admitted_flag}
    )
    return running_counts.withColumn(
        "waits", F.col("claims") - admitted_flag >= F.col("available")
    ).drop("claims")


def _overturned(requests: DataFrame, policy: Policy) -> DataFrame:
    """Recompute ``admitted`` under the hold cap and return the changed rows. Requires all of each user's requests."""
    # Window partitions stay small: a user has at most ``loan_cap`` candidates.
    preceding_window = (
        Window.partitionBy("user_id")
        .orderBy(*EVENT_ORDER)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within_hold_cap = (
        F.col("n_holds") + F.count_if("waits").over(preceding_window) < policy.hold_cap
    )
    decisions = requests.withColumns(
        {"changed": within_hold_cap != F.col("admitted"), "admitted": within_hold_cap}
    )
    return decisions.filter("changed").drop("changed")


def build_new_loans(rows: DataFrame, policy: Policy) -> DataFrame:
    """Build open loan records from rows with loan_id, book_id, user_id, queue_id and loan_start."""
    new_loans = rows.select(
        "loan_id", "book_id", "user_id", F.col("queue_id").cast("long"), "loan_start"
    )
    return LOANS.conform(
        with_due_date(new_loans, policy).withColumn(
            "loan_end", F.lit(None).cast("timestamp_ntz")
        )
    )


def build_decision_records(
    decisions: DataFrame, policy: Policy = DEFAULT_POLICY
) -> tuple[DataFrame, DataFrame]:
    """Build the new loan and hold records from the output of ``decide_requests``."""
    loaned = decisions.filter(F.col("status") == "loaned").withColumn(
        "queue_id", F.lit(None)
    )
    queued = decisions.filter(F.col("status") == "queued").withColumn(
        "queue_end", F.lit(None).cast("timestamp_ntz")
    )
    return (
        build_new_loans(
            loaned.withColumnsRenamed({"new_id": "loan_id", "ts": "loan_start"}), policy
        ),
        QUEUES.conform(
            queued.withColumnsRenamed({"new_id": "queue_id", "ts": "queue_start"})
        ),
    )


def match_returns(returns: DataFrame, loans: DataFrame) -> DataFrame:
    """Left join returns to their loans and add ``problem``: ``unknown_loan``, ``outside_term`` or null."""
    in_term = F.coalesce(
        F.col("ts").between(F.col("loan_start"), F.col("loan_due")), F.lit(False)
    )
    rejection_reason = first_matching_label(
        {"unknown_loan": F.isnull("loan_start"), "outside_term": ~in_term}
    )
    return returns.join(loans, "loan_id", "left").withColumn(
        "problem", rejection_reason
    )


def get_rejected_returns(matched_returns: DataFrame) -> DataFrame:
    """Return the rows from ``match_returns`` to quarantine, with their ``problem``."""
    return matched_returns.filter(F.isnotnull("problem")).select(
        "event_id", "loan_id", "ts", "problem"
    )


def apply_returns(matched_returns: DataFrame) -> DataFrame:
    """Close each matched open loan at its earliest valid return, and return only those loans."""
    return (
        matched_returns.filter(F.isnull("problem") & F.isnull("loan_end"))
        .groupBy(*[name for name in LOANS.columns if name != "loan_end"])
        .agg(F.min("ts").alias("loan_end"))
    )


def allocate_returned_copies(
    closed_loans: DataFrame,
    queues: DataFrame,
    loans: DataFrame,
    last_loan_id: int,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Allocate each returned copy to the book's oldest hold whose user is under the loan cap at that time.

    ``queues`` and ``loans`` are snapshots from before the closings, which are applied in order of time
    and id. Returns one row per fulfilled hold, with the ``loan_id`` that freed its copy, ``handed_at`` and
    the ``new_loan_id``.
    """
    closings = closed_loans.select(
        "book_id",
        "user_id",
        F.col("loan_end").alias("ts"),
        F.col("loan_id").alias("closing_id"),
    )
    holds = join_summary(
        holds_waiting(queues),
        closings.select("book_id").distinct(),
        "book_id",
        "left_semi",
    )
    holds = materialize(
        join_summary(holds, count_open_activity(loans, holds), "user_id").withColumn(
            "debt", F.lit(0)
        )
    )
    constrained_matches = CapConstrainedHolds(holds, policy).serve(closings)

    remaining_closings = closings.join(
        constrained_matches, "closing_id", "left_anti"
    ).drop("user_id")
    ranked_holds, ranked_returns = number_claims_and_returns(
        holds.filter(~is_cap_constrained(policy)),
        remaining_closings,
        ["queue_id", "ts", "closing_id"],
    )
    constrained_allocations = constrained_matches.join(holds, "queue_id").join(
        closings.select("closing_id", "ts"), "closing_id"
    )
    allocations = (
        ranked_holds.join(ranked_returns, ["book_id", "turn"])
        .drop("turn")
        .unionByName(constrained_allocations)
    )
    allocations = allocations.withColumns(
        {"handed_at": F.greatest("ts", "queue_start"), "loan_id": F.col("closing_id")}
    )
    allocations = materialize(
        allocations.select(
            "queue_id", "queue_start", "user_id", "book_id", "loan_id", "handed_at"
        )
    )
    return assign_dense_ids(
        allocations, ["handed_at", "queue_id"], "new_loan_id", after=last_loan_id
    )


def build_handover_records(
    allocations: DataFrame, policy: Policy = DEFAULT_POLICY
) -> tuple[DataFrame, DataFrame]:
    """Build the new loan and fulfilled hold records from the output of ``allocate_returned_copies``."""
    new_loans = allocations.drop("loan_id").withColumnsRenamed(
        {"new_loan_id": "loan_id", "handed_at": "loan_start"}
    )
    return build_new_loans(new_loans, policy), QUEUES.conform(
        allocations.withColumnRenamed("handed_at", "queue_end")
    )
