"""Backfill jobs. Each replays the stored history through one streaming job and returns its output table.

An interrupted backfill resumes where it stopped when rerun with the same ``out_dir``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.times import instant
from lendlake.operators.history import build_hold_events, build_loan_events
from lendlake.schema import ACTIVITY_EVENTS, DESK_EVENTS, LIVE_EVENTS, LOANS
from lendlake.settings import DEFAULT_POLICY, EXPORTED_AT, Policy
from lendlake.sources.feeds import History, replay
from lendlake.sources.outputs import OutputFolder
from lendlake.sources.tables import read_table, read_tables
from lendlake.streaming.allocation import LiveAllocation
from lendlake.streaming.base import StreamJob
from lendlake.streaming.counters import (
    Availability,
    HourlyDemand,
    MonthlyTopBooks,
    UserLimits,
)
from lendlake.streaming.desk import KioskDesk, LendingDesk
from lendlake.streaming.ingest import EventIngest, ReturnUpserts
from lendlake.streaming.overdue import OverdueAlerts

DEFAULT_NUM_BATCHES = 3


def _backfill(job: StreamJob, batches: int, *feeds: History) -> None:
    replay(job.output, job.name, job.start, batches, *feeds)


def _desk_history(spark: SparkSession, data_dir: str) -> History:
    return History(
        DESK_EVENTS, read_table(spark, data_dir, "desk_events"), "received_at"
    )


def _loan_history(spark: SparkSession, data_dir: str) -> History:
    return History(LOANS, read_table(spark, data_dir, "loans"), "loan_start")


def stream_ingest_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Ingest every desk event exactly once, classifying it as valid, late or invalid."""
    job = EventIngest(OutputFolder(spark, out_dir))
    _backfill(job, batches, _desk_history(spark, data_dir))
    return job.landed().select("event_id", "kind", "ts", "status")


def stream_apply_returns(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Merge return events into a copy of the loans table and flag the loans they closed."""
    job = ReturnUpserts(OutputFolder(spark, out_dir), data_dir)
    _backfill(job, batches, _desk_history(spark, data_dir))
    return job.loans().select("loan_id", "loan_end", "closed_by_feed")


def stream_availability(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Track each book's available copies from loan start and end events."""
    loans, books = read_tables(spark, data_dir, "loans", "books")
    job = Availability(OutputFolder(spark, out_dir), books)
    _backfill(job, batches, History(ACTIVITY_EVENTS, build_loan_events(loans), "ts"))
    job.table.fold()
    return job.table.read()


def stream_user_limits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Track each user's open loans and holds, and whether they are eligible to request more."""
    loans, queues = read_tables(spark, data_dir, "loans", "queues")
    job = UserLimits(OutputFolder(spark, out_dir), policy)
    _backfill(
        job,
        batches,
        History(
            ACTIVITY_EVENTS,
            build_loan_events(loans).unionByName(build_hold_events(queues)),
            "ts",
        ),
    )
    job.table.fold()
    return job.table.read()


def stream_monthly_top_books(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    k: int = 10,
) -> DataFrame:
    """Incrementally maintain the top ``k`` most borrowed books per month."""
    job = MonthlyTopBooks(
        OutputFolder(spark, out_dir), read_table(spark, data_dir, "books"), k
    )
    _backfill(job, batches, _loan_history(spark, data_dir))
    return job.output.read("monthly_chart").drop("month")


def stream_hourly_demand(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Incrementally maintain hourly request and return counts per library."""
    job = HourlyDemand(
        OutputFolder(spark, out_dir), read_table(spark, data_dir, "books")
    )
    _backfill(job, batches, _desk_history(spark, data_dir))
    return job.output.read("hourly_demand")


def stream_allocation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    feed_ends: bool = True,
) -> DataFrame:
    """Emit loaned, queued and granted actions for requests. Pass ``feed_ends=False`` if the job will continue live."""
    job = LiveAllocation(
        OutputFolder(spark, out_dir), read_table(spark, data_dir, "books")
    )
    _backfill(job, batches, _desk_history(spark, data_dir))
    if feed_ends:
        job.finish()
    return job.output.read("allocation_actions")


def stream_overdue_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    feed_ends: bool = True,
) -> DataFrame:
    """Emit an alert for each loan with no on-time return event. Pass ``feed_ends=False`` if the job will continue live."""
    job = OverdueAlerts(OutputFolder(spark, out_dir))
    _backfill(
        job, batches, _loan_history(spark, data_dir), _desk_history(spark, data_dir)
    )
    if feed_ends:
        job.finish()
    return job.output.read("overdue_alerts")


def stream_lending_desk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    after: datetime = EXPORTED_AT,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Apply desk events received after the export to a copy of the loans and holds, and return the desk journal."""
    events, users, books = read_tables(spark, data_dir, "desk_events", "users", "books")
    job = LendingDesk(OutputFolder(spark, out_dir), users, books, policy, data_dir)
    # Events the legacy system had received by the export are already in the tables, regardless of their event time.
    unprocessed_events = events.filter(F.col("received_at") > instant(after))
    _backfill(job, batches, History(DESK_EVENTS, unprocessed_events, "received_at"))
    return job.output.read("desk_journal")


def stream_kiosk_desk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Process the kiosk feed, whose return events are keyed by user and book, and return the desk journal."""
    events, users, books = read_tables(spark, data_dir, "live_events", "users", "books")
    job = KioskDesk(OutputFolder(spark, out_dir), users, books, policy, data_dir)
    _backfill(job, batches, History(LIVE_EVENTS, events, "received_at"))
    return job.output.read("desk_journal")
