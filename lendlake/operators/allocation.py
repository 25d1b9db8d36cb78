"""FIFO allocation of copies without simulating the queue sequentially.

With q copies, a book's first q requests are served immediately and each later request k waits for
return k - q. Numbering requests and returns reduces the allocation to a join on a unique key.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.times import days, instant
from lendlake.operators.circulation import holds_waiting, loans_out
from lendlake.operators.events import EVENT_ORDER, deduplicate_requests, is_return
from lendlake.operators.joins import with_book
from lendlake.operators.ordering import assign_dense_ids, dedup_keep_first
from lendlake.settings import DEFAULT_POLICY, Policy
from lendlake.sources.workspace import materialize


def get_copy_counts(books: DataFrame) -> DataFrame:
    """Return the number of ``copies`` per book, clamping negative quantities to zero."""
    return books.select(
        "book_id", F.greatest("total_quantity", F.lit(0)).alias("copies")
    )


def get_first_returns(events: DataFrame) -> DataFrame:
    """Deduplicate return events, keeping the earliest per book and loan: book_id, loan_id, ts, event_id."""
    returns = (
        events.filter(is_return()).select("book_id", "loan_id", *EVENT_ORDER).dropna()
    )
    return dedup_keep_first(returns, ["book_id", "loan_id"], EVENT_ORDER)


def number_claims_and_returns(
    claims: DataFrame, returns: DataFrame, order_by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add a per-book sequence number (``turn``) to claims and to returns, numbering both in a single scan."""
    combined = claims.withColumn("_side", F.lit(0)).unionByName(
        returns.withColumn("_side", F.lit(1)), True
    )
    numbered = assign_dense_ids(
        materialize(combined), order_by, "turn", by=["book_id", "_side"]
    )
    return (
        numbered.filter("_side = 0").select(*claims.columns, "turn"),
        numbered.filter("_side = 1").select(*returns.columns, "turn"),
    )


def grant_copies(requests: DataFrame, returns: DataFrame) -> DataFrame:
    """Add ``status`` and ``granted_at`` to requests.

    The inputs are joined on ``book_id`` and ``turn``. For a return, ``turn`` is its sequence number
    within the book. For a request, it is the number of the return it waits for, or 0 or less if a copy
    is available. A request with the same timestamp as its matching return is queued with zero wait.
    """
    freed_copies = returns.select("book_id", "turn", F.col("ts").alias("freed_at"))
    is_available = (F.col("turn") <= 0) | (F.col("freed_at") < F.col("ts"))
    return requests.join(freed_copies, ["book_id", "turn"], "left").withColumns(
        {
            "status": F.when(is_available, "loaned").otherwise("queued"),
            "granted_at": F.when(is_available, F.col("ts")).otherwise(
                F.col("freed_at")
            ),
        }
    )


def allocate_copies(events: DataFrame, books: DataFrame) -> DataFrame:
    """Determine whether each request for a known book is loaned or queued, and when it is granted a copy."""
    requests = deduplicate_requests(events.filter(F.isnotnull("ts"))).join(
        get_copy_counts(books), "book_id"
    )
    requests, returns = number_claims_and_returns(
        requests, get_first_returns(events), EVENT_ORDER
    )
    allocations = grant_copies(
        requests.withColumn("turn", F.col("turn") - F.col("copies")), returns
    )
    return allocations.select(
        "event_id", "book_id", "user_id", "ts", "status", "granted_at"
    )


def waitlist_forecast(
    queues: DataFrame,
    loans: DataFrame,
    books: DataFrame,
    now: datetime,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Estimate when each open hold gets a copy, assuming every loan runs its full term.

    A book's copies become available at the latest due times of its open loans, or ``now`` if idle or
    overdue, and are assigned to holds round-robin. ``ready_at`` is null if the book has no copies or
    the timestamp overflows.
    """
    open_holds = holds_waiting(queues).select("queue_id", "book_id")
    waitlist = assign_dense_ids(
        open_holds, ["queue_id"], "ahead", by=["book_id"], after=-1
    )
    waitlist = with_book(
        waitlist, books.filter(F.col("total_quantity") > 0), "total_quantity"
    ).withColumns(
        {
            "nth_latest": F.expr("total_quantity - ahead % total_quantity"),
            "terms_ahead": F.expr("ahead div total_quantity"),
        }
    )
    due_dates = loans_out(loans).select("book_id", "loan_due", "loan_id")
    due_dates = assign_dense_ids(
        due_dates,
        ["loan_due", "loan_id"],
        "nth_latest",
        by=["book_id"],
        descending=True,
    )
    ready_at = F.try_add(
        F.greatest("loan_due", instant(now)),
        F.try_multiply(days(policy.term_days), "terms_ahead"),
    )
    return waitlist.join(due_dates, ["book_id", "nth_latest"], "left").select(
        "queue_id", "book_id", ready_at.alias("ready_at")
    )
