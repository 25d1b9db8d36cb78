"""Match the returns in a shift to the loans they close.

Both matchers take the shift's deduplicated events and its loans. A loan's ``cause`` is the event in this shift
that started it, or null if the loan predates the shift. Both return one row per closed loan, with its return event.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.operators.events import EVENT_ORDER, is_return
from lendlake.operators.ordering import dedup_keep_first, with_running_aggregates
from lendlake.schema import LOANS
from lendlake.sources.workspace import materialize

# Sort key for applying events, where ``ts`` is the time the event was received.
PROCESSING_ORDER = ["ts", "is_return", "event_id"]

ReturnMatcher = Callable[[DataFrame, DataFrame], DataFrame]

_USER_BOOK_KEYS = ["user_id", "book_id"]
_CLOSING_COLUMNS = ["loan_id", *_USER_BOOK_KEYS, "loan_end", *PROCESSING_ORDER]


def closings_by_loan_id(events: DataFrame, loans: DataFrame) -> DataFrame:
    """Match each loan to the first return that follows its ``cause``, is within its term and has a matching or null book."""
    valid_returns = (
        _returns(events, "loan_id", "book_id AS named_book")
        .join(
            loans.select(
                "loan_id", *_USER_BOOK_KEYS, "loan_start", "loan_due", "cause"
            ),
            "loan_id",
        )
        .filter(
            F.expr(LOANS.checks["loan_end"])
            & (F.coalesce("named_book", "book_id") == F.col("book_id"))
        )
        .filter(F.isnull("cause") | (F.col("cause") < F.struct(*PROCESSING_ORDER)))
    )
    return dedup_keep_first(
        valid_returns.select(*_CLOSING_COLUMNS), ["loan_id"], EVENT_ORDER
    )


def closings_by_borrower(events: DataFrame, loans: DataFrame) -> DataFrame:
    """Match each return to the lowest-id loan open for the same user and book at that time, if any.

    ``level`` is the running balance of loans minus returns per user and book. A return is unmatched exactly when
    it takes the balance to a new minimum below 0, and the nth matched return closes the nth loan.
    ``loan_end`` is clamped to the loan term, so an overdue return ends the loan at its due time.
    """
    returns = (
        _returns(events, *_USER_BOOK_KEYS)
        .dropna(subset=_USER_BOOK_KEYS)
        .withColumn("opens", F.lit(0))
    )
    loan_starts = loans.selectExpr(
        *_USER_BOOK_KEYS, "loan_id", "loan_start", "loan_due", "cause.*", "1 AS opens"
    )
    # Sort a return before the handover it triggers, since the copy may go to the same user.
    order_by = [*PROCESSING_ORDER, "opens", "loan_id"]
    counts = {"opened": F.col("opens"), "returned": 1 - F.col("opens")}
    running_counts = materialize(
        with_running_aggregates(
            loan_starts.unionByName(returns, True),
            order_by,
            _USER_BOOK_KEYS,
            sums=counts,
        )
    )

    balances = running_counts.filter("opens = 0").withColumn(
        "level", F.col("opened") - F.col("returned")
    )
    running_min = with_running_aggregates(
        balances,
        PROCESSING_ORDER,
        _USER_BOOK_KEYS,
        minima={"low": F.struct("level", "returned")},
    )
    matched = running_min.filter("level >= 0 OR low.returned < returned")
    matched = matched.selectExpr(
        *_USER_BOOK_KEYS,
        "returned + least(low.level, 0) AS opened",
        "loan_end",
        *PROCESSING_ORDER,
    )
    numbered_loans = running_counts.filter("opens = 1").select(
        *_USER_BOOK_KEYS, "opened", "loan_id", "loan_start", "loan_due"
    )
    clamped_end = F.greatest("loan_start", F.least("loan_end", "loan_due"))
    return (
        matched.join(numbered_loans, [*_USER_BOOK_KEYS, "opened"])
        .withColumn("loan_end", clamped_end)
        .select(*_CLOSING_COLUMNS)
    )


def _returns(events: DataFrame, *key_exprs: str) -> DataFrame:
    # Cap loan_end at received_at to handle clock skew: a device's clock may run ahead.
    return events.filter(is_return()).selectExpr(
        *key_exprs,
        "received_at AS ts",
        "true AS is_return",
        "event_id",
        "least(ts, received_at) AS loan_end",
    )
