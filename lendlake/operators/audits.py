"""Audits that validate the recorded history against the lending rules and the event feed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.columns import matching_labels
from lendlake.functions.times import instant
from lendlake.operators.circulation import holds_waiting, loans_out
from lendlake.operators.events import is_return
from lendlake.operators.intervals import all_intervals, intervals_to_deltas
from lendlake.operators.joins import join_summary, union_all
from lendlake.operators.ordering import with_running_aggregates, compute_running_levels
from lendlake.settings import DEFAULT_POLICY, Policy


def reconcile(books: DataFrame, loans: DataFrame, queues: DataFrame) -> DataFrame:
    """List outstanding items: books with copies on loan, open holds and open loans."""
    ids_by_issue = {
        "stock_not_back": loans_out(loans)
        .select("book_id")
        .distinct()
        .join(books.select("book_id"), "book_id"),
        "open_hold": holds_waiting(queues).select("queue_id"),
        "open_loan": loans_out(loans).select("loan_id"),
    }
    return union_all(
        ids.select(F.lit(issue), "*").toDF("issue", "row_id")
        for issue, ids in ids_by_issue.items()
    )


def audit_user_limits(
    loans: DataFrame, queues: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find the timestamps after which a user was over the loan or hold cap. Simultaneous changes are applied together."""
    running_counts = compute_running_levels(
        intervals_to_deltas(all_intervals(loans, queues)),
        ["user_id"],
        "ts",
        ["n_loans", "n_holds"],
    )
    exceeds_cap = (F.col("n_loans") + F.col("n_holds") > policy.loan_cap) | (
        F.col("n_holds") > policy.hold_cap
    )
    return running_counts.filter(exceeds_cap).select(
        "user_id", "ts", "n_loans", "n_holds"
    )


def audit_double_entries(loans: DataFrame) -> DataFrame:
    """Find duplicate loans by user, book and start time, each with the id of the original (lowest-id) loan.

    Duplicates wrongly count against both the book's stock and the user's loan cap.
    """
    keyed_loans = loans.select(
        "loan_id", F.struct("user_id", "book_id", "loan_start").alias("entry")
    )
    key_counts = keyed_loans.groupBy("entry").agg(
        F.min("loan_id").alias("first_loan_id"), F.count("*").alias("entries")
    )
    return (
        join_summary(keyed_loans, key_counts.filter(F.col("entries") > 1), "entry")
        .filter(F.col("loan_id") > F.col("first_loan_id"))
        .select("loan_id", "first_loan_id", "entry.*")
    )


def _count_loans_per_hold(loans: DataFrame) -> DataFrame:
    return (
        loans.filter(F.isnotnull("queue_id"))
        .groupBy("queue_id")
        .agg(F.count("*").alias("n_loans"))
    )


def audit_handovers(loans: DataFrame, queues: DataFrame) -> DataFrame:
    """Find loans that do not match the hold they reference, closed holds with no loan, and holds with multiple loans."""
    holds = queues.withColumnsRenamed(
        {"user_id": "hold_user_id", "book_id": "hold_book_id"}
    )
    loan_checks = {
        "other_user": F.col("user_id") != F.col("hold_user_id"),
        "other_book": F.col("book_id") != F.col("hold_book_id"),
        "other_time": ~F.col("loan_start").eqNullSafe(F.col("queue_end")),
    }
    hold_checks = {
        "no_loan": F.isnotnull("queue_end") & F.isnull("n_loans"),
        "several_loans": F.col("n_loans") > 1,
    }
    loan_issues = loans.join(holds, "queue_id").select(
        F.explode(matching_labels(loan_checks)), "loan_id"
    )
    holds_with_counts = queues.join(_count_loans_per_hold(loans), "queue_id", "left")
    hold_issues = holds_with_counts.select(
        F.explode(matching_labels(hold_checks)), "queue_id"
    )
    return union_all(
        issues.toDF("issue", "row_id") for issues in (loan_issues, hold_issues)
    )


def audit_queue_order(queues: DataFrame, loans: DataFrame) -> DataFrame:
    """Find holds fulfilled ahead of an older hold for the same book, each with the oldest hold it skipped.

    Each book's holds are scanned by descending end time, so all preceding rows were still waiting when
    the current hold ended and a running minimum gives the oldest of them. Ties are ordered by descending
    start time, so holds that end at the same time never count as skipping each other.
    """
    holds = queues.select(
        "queue_id",
        "book_id",
        "queue_start",
        "queue_end",
        F.isnull("queue_end").alias("is_open"),
    )
    holds_with_oldest = with_running_aggregates(
        holds,
        ["is_open", "queue_end", "queue_start", "queue_id"],
        by=["book_id"],
        minima={"oldest": F.struct("queue_start", "queue_id")},
        descending=True,
    )
    return (
        holds_with_oldest.filter(
            ~F.col("is_open") & (F.col("oldest.queue_start") < F.col("queue_start"))
        )
        .join(_count_loans_per_hold(loans), "queue_id", "left_semi")
        .select(
            "queue_id",
            "book_id",
            "queue_end",
            F.col("oldest.queue_id").alias("passed_queue_id"),
        )
    )


def audit_feed_returns(
    events: DataFrame, loans: DataFrame, until: datetime
) -> DataFrame:
    """Find loans whose stored end time differs from the earliest return event in the feed up to ``until``."""
    feed_returns = (
        events.filter(
            is_return() & F.isnotnull("loan_id") & (F.col("ts") <= instant(until))
        )
        .groupBy("loan_id")
        .agg(F.min("ts").alias("feed_ts"))
    )
    stored_loans = loans.select("loan_id", "loan_end", F.lit(True).alias("is_stored"))
    issue = (
        F.when(F.isnull("is_stored"), "unknown_loan")
        .when(F.isnull("loan_end"), "not_applied")
        .when(F.isnull("feed_ts"), "no_event")
        .otherwise("time_differs")
    )
    mismatches = feed_returns.join(stored_loans, "loan_id", "full").filter(
        ~F.col("feed_ts").eqNullSafe(F.col("loan_end"))
    )
    return mismatches.select("loan_id", issue.alias("issue"), "feed_ts", "loan_end")
