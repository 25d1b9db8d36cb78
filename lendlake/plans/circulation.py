"""Circulation desk jobs: open loans and holds, user eligibility and copy allocation."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from lendlake.functions.times import instant
from lendlake.operators import allocation, circulation, events, levels
from lendlake.settings import (
    DEFAULT_PERIOD,
    DEFAULT_POLICY,
    EXPORTED_AT,
    Period,
    Policy,
    require_count,
)
from lendlake.sources.checkpoints import LevelCheckpoints
from lendlake.sources.outputs import OutputFolder
from lendlake.sources.tables import read_table, read_tables
from lendlake.sources.workspace import materialize


def open_loans(
    spark: SparkSession,
    data_dir: str,
    now: datetime = EXPORTED_AT,
    users: DataFrame | None = None,
) -> DataFrame:
    """Return open loans with an overdue flag, optionally filtered to the ``user_id`` values in ``users``."""
    return circulation.open_loans(read_table(spark, data_dir, "loans"), now, users)


def open_holds(
    spark: SparkSession, data_dir: str, users: DataFrame | None = None
) -> DataFrame:
    """Return open holds with their queue position, optionally filtered to the ``user_id`` values in ``users``."""
    return circulation.get_open_holds(read_table(spark, data_dir, "queues"), users)


def user_eligibility(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return whether each user is eligible to borrow a book and to request one."""
    return circulation.user_eligibility(
        *read_tables(spark, data_dir, "users", "loans", "queues"), policy
    )


def book_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each book's available copies."""
    return circulation.book_availability(
        *read_tables(spark, data_dir, "books", "loans")
    )


def classify_requests(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Classify each request under the lending policy, using the history as of the request time."""
    desk_events, books, loans, queues = read_tables(
        spark, data_dir, "desk_events", "books", "loans", "queues"
    )
    return circulation.classify_requests(
        events.deduplicate_requests(desk_events), books, loans, queues, policy
    )


def checkpoint_levels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
    every_days: int = 28,
    again: bool = False,
) -> DataFrame:
    """Periodically checkpoint open loans and holds per user and book for as-of lookups, and return all checkpoints.

    Later runs add missing checkpoints from the latest existing one. Set ``again`` to recompute all after a correction.
    """
    require_count("every_days", every_days)
    days = [
        period.origin.date() + timedelta(elapsed)
        for elapsed in range(every_days, period.days + 1, every_days)
    ]
    checkpoints = LevelCheckpoints(OutputFolder(spark, out_dir))
    checkpoints.take(days, *read_tables(spark, data_dir, "loans", "queues"), again)
    return checkpoints.read()


def classify_day(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: datetime = EXPORTED_AT - timedelta(days=1),
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Classify one day's requests under the lending policy, reading only the history since the last checkpoint.

    A checkpoint for the day is written to ``out_dir``, so a daily run reads two days of history.
    """
    desk_events, books, loans, queues = read_tables(
        spark, data_dir, "desk_events", "books", "loans", "queues"
    )
    checkpoints = LevelCheckpoints(OutputFolder(spark, out_dir))
    checkpoints.take([day.date()], loans, queues)
    checkpoint = checkpoints.latest(day.date())
    day_end = checkpoint.as_of + timedelta(days=1)
    day_events = desk_events.filter(
        (desk_events["ts"] >= instant(checkpoint.as_of))
        & (desk_events["ts"] < instant(day_end))
    )
    deltas = materialize(levels.get_deltas_before(day_end, loans, queues, checkpoint))
    deltas_by_subject = (
        levels.filter_deltas_by_subject(deltas, subject) for subject in ("user", "book")
    )
    return circulation.classify_by_changes(
        events.deduplicate_requests(day_events), books, *deltas_by_subject, policy
    )


def next_in_line(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the user who gets each book's next available copy."""
    return circulation.next_in_line(
        *read_tables(spark, data_dir, "queues", "loans"), policy
    )


def allocate_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each book's copies to the feed's requests in order, as returns make copies available."""
    return allocation.allocate_copies(
        *read_tables(spark, data_dir, "desk_events", "books")
    )


def capped_return_time(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each request's return time, capping the requested duration at the loan term."""
    return events.capped_return_time(read_table(spark, data_dir, "desk_events"), policy)


def stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each book's available copies over time and flag where open loans exceed its stock."""
    return circulation.build_stock_ledger(
        *read_tables(spark, data_dir, "books", "loans")
    )


def waitlist_forecast(
    spark: SparkSession,
    data_dir: str,
    now: datetime = EXPORTED_AT,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Forecast when each waiting user will get a copy, assuming no early returns."""
    return allocation.waitlist_forecast(
        *read_tables(spark, data_dir, "queues", "loans", "books"), now, policy
    )
