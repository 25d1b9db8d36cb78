"""Derived views of the loan and hold history: snapshots, renumbered ids, event logs and incremental aggregates."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.operators import history
from lendlake.operators.intervals import all_intervals
from lendlake.operators.ordering import get_max_timestamp
from lendlake.settings import Period
from lendlake.sources.outputs import OutputFolder
from lendlake.sources.state import PartitionedTable
from lendlake.sources.tables import read_tables
from lendlake.sources.workspace import materialize, temporary_steps

FIRST_HALF = Period(kept_ratio=0.5)


def snapshot_as_of(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: Period = FIRST_HALF,
) -> DataFrame:
    """Write snapshots of the loans and holds as of the period's cutoff, and return their union."""
    loans, queues = read_tables(spark, data_dir, "loans", "queues")
    output = OutputFolder(spark, out_dir)
    output.replace(
        loans=history.snapshot_as_of(loans, "loan_start", "loan_end", period.cutoff),
        queues=history.snapshot_as_of(
            queues, "queue_start", "queue_end", period.cutoff
        ),
    )
    return all_intervals(output.read("loans"), output.read("queues"))


def renumber_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the loans and holds with consecutive ids in time order, and return each loan's old-to-new id mapping."""
    loans, queues = history.renumber_history(
        *read_tables(spark, data_dir, "loans", "queues")
    )
    OutputFolder(spark, out_dir).replace(
        loans=loans.drop("old_id"), queues=queues.drop("old_id")
    )
    return loans.select("old_id", "loan_id", "queue_id").toDF(
        "loan_id", "new_loan_id", "new_queue_id"
    )


def refresh_monthly_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_cutoff: datetime = FIRST_HALF.cutoff,
) -> DataFrame:
    """Incrementally refresh and return the stored loan totals per month and library.

    A new folder is initialized with the totals as of ``first_cutoff``. ``counted_loans`` stores each loan's
    contribution, and a refresh applies the delta (new minus old) for changed loans. This picks up backdated entries
    and corrections, and retains loans no longer in the input. ``current_to`` is the latest loan start processed.
    """
    loans, books = read_tables(spark, data_dir, "loans", "books")
    output = OutputFolder(spark, out_dir)
    if "monthly_totals" not in output:
        _refresh_monthly_summary(
            output,
            history.snapshot_as_of(loans, "loan_start", "loan_end", first_cutoff),
            books,
        )
    _refresh_monthly_summary(output, loans, books)
    return output.read("monthly_totals")


def _refresh_monthly_summary(
    output: OutputFolder, loans: DataFrame, books: DataFrame
) -> None:
    totals_schema = "month string, library_id bigint, n_loans bigint, open_loans bigint, total_days bigint"
    output.declare("monthly_totals", totals_schema)
    contributions = PartitionedTable(
        output,
        "counted_loans",
        f"loan_id bigint, {totals_schema}",
        started=F.col("month"),
    )
    max_loan_start = get_max_timestamp(loans, "loan_start") or datetime.min
    with temporary_steps(), output.step() as step:
        changes = materialize(
            history.find_changed_contributions(loans, books, contributions.read())
        )
        new = changes.select("new.*")
        old = changes.filter(F.isnotnull("old")).select("old.*")
        step.replace(
            "monthly_totals",
            history.adjust_monthly_totals(output.read("monthly_totals"), new, old),
        )
        contributions.upsert(step, new, ["loan_id"], contributions.folders_of(old))
        step.marks["current_to"] = max(
            step.marks.get("current_to", ""), max_loan_start.isoformat()
        )


def event_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single numbered log of all loan and hold start and end events."""
    return history.build_event_timeline(
        *read_tables(spark, data_dir, "loans", "queues")
    )


def activity_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration of each loan and hold, in microseconds and in calendar days."""
    return history.compute_activity_durations(
        *read_tables(spark, data_dir, "loans", "queues")
    )
