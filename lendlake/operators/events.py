"""Operators for the desk's feed of request and return events.

Delivery is at-least-once, and duplicates are identical in every column. ``kind`` is matched exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.times import add_micros, clamp, days, hours_to_micros
from lendlake.settings import DEFAULT_POLICY, Policy

# Allowed lateness: the maximum delay between event time and receipt for an event to count as on time.
GRACE_DAYS = 1

# Sort key for processing events.
EVENT_ORDER = ("ts", "event_id")


def is_request() -> Column:
    return F.col("kind") == "request"


def is_return() -> Column:
    return F.col("kind") == "return"


def is_late() -> Column:
    """Return whether an event was received more than ``GRACE_DAYS`` after its event time."""
    return F.col("received_at") > F.col("ts") + days(GRACE_DAYS)


def deduplicate_requests(events: DataFrame) -> DataFrame:
    """Return distinct request events as event_id, user_id, book_id, ts."""
    return (
        events.filter(is_request())
        .select("event_id", "user_id", "book_id", "ts")
        .distinct()
    )


def deduplicate_returns(events: DataFrame) -> DataFrame:
    """Return distinct return events as event_id, loan_id, ts. A loan may still have more than one."""
    return events.filter(is_return()).select("event_id", "loan_id", "ts").distinct()


def event_status() -> Column:
    """Classify an event as the first matching status of ``bad_kind``, ``incomplete``, ``late`` and ``ok``."""
    required_id = F.when(is_request(), F.col("user_id")).otherwise(F.col("loan_id"))
    return (
        F.when(F.isnull("kind") | ~(is_request() | is_return()), "bad_kind")
        .when(F.isnull("ts") | F.isnull("book_id") | required_id.isNull(), "incomplete")
        .when(is_late(), "late")
        .otherwise("ok")
    )


def capped_return_time(events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Compute each request's planned return time, clamping its duration to [0, term] and flagging longer ones as ``capped``."""
    requests = (
        events.filter(is_request()).select("event_id", "ts", "wanted_hours").distinct()
    )
    granted_hours = clamp(F.col("wanted_hours"), 0, policy.term_hours)
    return requests.select(
        "event_id",
        add_micros("ts", hours_to_micros(granted_hours)).alias("return_at"),
        (F.col("wanted_hours") > granted_hours).alias("capped"),
    )
