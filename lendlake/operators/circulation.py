"""The state of lending, now or at any past moment: who has what, who waits and what is free."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.columns import coalesce_zero
from lendlake.functions.times import instant
from lendlake.operators.intervals import (
    all_intervals,
    intervals_to_deltas,
    loan_intervals,
    with_prior_totals,
)
from lendlake.operators.joins import join_summary, with_book
from lendlake.operators.ordering import assign_dense_ids, compute_running_levels
from lendlake.settings import DEFAULT_POLICY, Policy
from lendlake.sources.workspace import materialize


def can_borrow(policy: Policy) -> Column:
    """Whether a user with ``n_loans`` may be handed a copy."""
    return F.col("n_loans") < policy.loan_cap


def can_request(policy: Policy) -> Column:
    """Whether a user with ``n_loans`` and ``n_holds`` may ask for another book."""
    return (F.col("n_holds") < policy.hold_cap) & (
        F.col("n_loans") + F.col("n_holds") < policy.loan_cap
    )


def loans_out(loans: DataFrame) -> DataFrame:
    """The loans without an end."""
    return loans.filter(F.isnull("loan_end"))


def holds_waiting(queues: DataFrame) -> DataFrame:
    """The holds without an end."""
    return queues.filter(F.isnull("queue_end"))


def _filter_by_users(rows: DataFrame, users: DataFrame | None) -> DataFrame:
    return rows if users is None else rows.join(users, "user_id", "left_semi")


def open_loans(
    loans: DataFrame, now: datetime, users: DataFrame | None = None
) -> DataFrame:
    """The loans still out, of all users or of those in ``users``, and whether each is overdue."""
    overdue = F.col("loan_due") < instant(now)
    chosen = _filter_by_users(loans_out(loans), users)
    return chosen.select(
        "loan_id", "user_id", "book_id", "loan_due", overdue.alias("overdue")
    )


def get_open_holds(queues: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """The waiting holds with their place in line. Choosing ``users`` does not change any place."""
    waiting = holds_waiting(queues)
    placed = _filter_by_users(
        assign_dense_ids(waiting, ["queue_id"], "position", by=["book_id"]), users
    )
    lines = waiting.groupBy("book_id").agg(F.count("*").alias("line_length"))
    return join_summary(placed, lines, "book_id").select(
        "queue_id", "user_id", "book_id", "queue_start", "position", "line_length"
    )


def count_open_activity(
    loans: DataFrame, queues: DataFrame, key: str = "user_id"
) -> DataFrame:
    """``n_loans`` and ``n_holds`` of every user, or book, that has anything open."""
    is_loan = F.col("source") == "loan"
    return (
        all_intervals(loans_out(loans), holds_waiting(queues))
        .groupBy(key)
        .agg(
            F.count_if(is_loan).alias("n_loans"), F.count_if(~is_loan).alias("n_holds")
        )
    )


def user_eligibility(
    users: DataFrame,
    loans: DataFrame,
    queues: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Every user's open loans and holds, and whether they may receive a loan or make a request."""
    return (
        users.select("user_id")
        .join(count_open_activity(loans, queues), "user_id", "left")
        .fillna(0, ["n_loans", "n_holds"])
        .withColumns(
            {"can_borrow": can_borrow(policy), "can_request": can_request(policy)}
        )
    )


def book_availability(books: DataFrame, loans: DataFrame) -> DataFrame:
    """Every book's copies minus its open loans. An overdrawn book is negative."""
    counted = books.join(loans_out(loans).groupBy("book_id").count(), "book_id", "left")
    return counted.select(
        "book_id",
        "total_quantity",
        (F.col("total_quantity") - coalesce_zero("count")).alias("available"),
    )


def get_eligible_holds(
    queues: DataFrame, loans: DataFrame, policy: Policy
) -> DataFrame:
    """The waiting holds whose user is below the loan cap."""
    per_user = loans_out(loans).groupBy("user_id").agg(F.count("*").alias("n_loans"))
    return join_summary(
        holds_waiting(queues),
        per_user.filter(~can_borrow(policy)),
        "user_id",
        "left_anti",
    )


def next_in_line(
    queues: DataFrame, loans: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Per book, the oldest hold whose user may borrow, and how many older holds it skips."""
    firsts = (
        get_eligible_holds(queues, loans, policy)
        .groupBy("book_id")
        .agg(
            F.min("queue_id").alias("first_id"),
            F.min_by("user_id", "queue_id").alias("first_user"),
        )
    )
    up_to_first = join_summary(holds_waiting(queues), firsts, "book_id").filter(
        F.col("queue_id") <= F.col("first_id")
    )
    # Grouping by the hold rather than the book leaves the join free to split a long line.
    return (
        up_to_first.groupBy(
            F.col("first_id").alias("queue_id"), F.col("first_user").alias("user_id")
        )
        .agg(F.min("book_id").alias("book_id"), (F.count("*") - 1).alias("skipped"))
        .select("book_id", "queue_id", "user_id", "skipped")
    )


def build_stock_ledger(books: DataFrame, loans: DataFrame) -> DataFrame:
    """Each book's free copies after every instant at which one of its loans starts or ends."""
    levels = compute_running_levels(
        intervals_to_deltas(loan_intervals(loans)), ["book_id"], "ts", ["n_loans"]
    )
    available = F.col("total_quantity") - F.col("n_loans")
    return levels.join(books, "book_id").select(
        "book_id",
        "ts",
        available.alias("available"),
        (available < 0).alias("oversubscribed"),
    )


def classify_requests(
    requests: DataFrame,
    books: DataFrame,
    loans: DataFrame,
    queues: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Decide each request on its own against the loans and holds recorded strictly before it.

    A request comes before a return at the same instant. One that lacks its time, its user or a known
    book is ``invalid``. The others are ``cancelled``, ``queued`` or ``loaned``.
    """
    changes = intervals_to_deltas(all_intervals(loans, queues)), intervals_to_deltas(
        loan_intervals(loans)
    )
    return classify_by_changes(requests, books, *changes, policy)


def classify_by_changes(
    requests: DataFrame,
    books: DataFrame,
    user_changes: DataFrame,
    book_changes: DataFrame,
    policy: Policy,
) -> DataFrame:
    """``classify_requests`` against any changes that add up to the users' and the books' levels at each request."""
    requests = materialize(with_book(requests, books, "total_quantity"))
    is_valid = (
        F.isnotnull("ts") & F.isnotnull("user_id") & F.isnotnull("total_quantity")
    )
    valid = requests.filter(is_valid)

    by_user = valid.select("event_id", "user_id", "ts")
    by_book = valid.drop("user_id")
    per_user = with_prior_totals(
        by_user, "event_id", user_changes, "user_id", ["n_loans", "n_holds"]
    )
    per_book = with_prior_totals(
        by_book, "event_id", book_changes, "book_id", ["n_loans"]
    )
    per_book = per_book.select(
        "event_id", (F.col("total_quantity") - F.col("n_loans")).alias("available")
    )

    status = (
        F.when(~can_request(policy), "cancelled")
        .when(F.col("available") <= 0, "queued")
        .otherwise("loaned")
    )
    judged = per_user.join(per_book, "event_id").select(
        "event_id", "n_loans", "n_holds", "available", status.alias("status")
    )
    invalid = requests.filter(~is_valid).select(
        "event_id", F.lit("invalid").alias("status")
    )
    return judged.unionByName(invalid, allowMissingColumns=True)
