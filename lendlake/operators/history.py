"""Loan and hold history transformations: snapshots, defaults, event logs, id reassignment and summaries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.columns import coalesce_zero
from lendlake.functions.times import (
    calendar_days,
    days,
    elapsed_micros,
    instant,
    format_year_month,
)
from lendlake.operators.intervals import all_intervals
from lendlake.operators.joins import join_on_nullable_key, with_book, with_category
from lendlake.operators.ordering import assign_dense_ids
from lendlake.schema import LOANS, QUEUES
from lendlake.settings import DEFAULT_POLICY, Policy
from lendlake.sources.workspace import materialize

_MONTHLY_MEASURES = ("n_loans", "open_loans", "total_days")


def snapshot_as_of(
    df: DataFrame, start_col: str, end_col: str, cutoff: datetime
) -> DataFrame:
    """Return a snapshot as of ``cutoff``, dropping rows that start later and setting later end times to null.

    Rows with a null start time are kept so that validation can report them.
    """
    started = df.filter(F.isnull(start_col) | (F.col(start_col) <= instant(cutoff)))
    return started.withColumn(
        end_col, F.when(F.col(end_col) <= instant(cutoff), F.col(end_col))
    )


def with_default_start(
    df: DataFrame, column: str, now: datetime | None = None
) -> DataFrame:
    """Add the start column with the current time if it is missing. Explicit nulls are preserved."""
    if column in df.columns:
        return df
    return df.withColumn(column, F.localtimestamp() if now is None else instant(now))


def with_due_date(loans: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add ``loan_due`` as the start time plus the loan term. The input must not contain this generated column."""
    if "loan_due" in loans.columns:
        raise ValueError("loan_due is generated from loan_start and cannot be supplied")
    return loans.withColumn("loan_due", F.col("loan_start") + days(policy.term_days))


def compute_activity_durations(loans: DataFrame, queues: DataFrame) -> DataFrame:
    """Compute the duration of each loan and the wait time of each hold. Both are null for open rows."""
    return all_intervals(loans, queues).select(
        "source",
        "row_id",
        elapsed_micros("start_ts", "end_ts").alias("elapsed_us"),
        calendar_days("start_ts", "end_ts").alias("calendar_days"),
    )


def _unpivot_events(
    df: DataFrame, id_col: str, *event_specs: tuple[str, str, Column | int]
) -> DataFrame:
    events = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.col(ts_col).alias("ts"),
            F.lit(phase).alias("phase"),
        )
        for kind, ts_col, phase in event_specs
    ]
    return (
        df.select(
            F.col(id_col).alias("ref_id"),
            "user_id",
            "book_id",
            F.inline(F.array(*events)),
        )
        .filter(F.isnotnull("ts"))
        .select("kind", "ref_id", "ts", "user_id", "book_id", "phase")
    )


def build_loan_events(loans: DataFrame) -> DataFrame:
    """Build a ``loan`` event for each loan start and a ``return`` event for each loan end."""
    start_phase = F.when(F.isnull("queue_id"), 0).otherwise(2)
    return _unpivot_events(
        loans, "loan_id", ("loan", "loan_start", start_phase), ("return", "loan_end", 1)
    )


def build_hold_events(queues: DataFrame) -> DataFrame:
    """Build a ``hold`` event for each hold start and a ``hold_end`` event for each hold end."""
    return _unpivot_events(
        queues, "queue_id", ("hold", "queue_start", 0), ("hold_end", "queue_end", 2)
    )


def build_event_timeline(loans: DataFrame, queues: DataFrame) -> DataFrame:
    """Union all loan and hold events and number them chronologically in ``seq``, starting at 1.

    Events with the same timestamp are ordered by phase: requests (0), returns (1), then the resulting handovers (2).
    """
    events = build_loan_events(loans).unionByName(build_hold_events(queues))
    # Within a phase, events are ordered alphabetically by kind, which always puts loans last.
    events = events.withColumn("is_loan", F.col("kind") == "loan")
    return assign_dense_ids(events, ["ts", "phase", "is_loan", "ref_id"], "seq").drop(
        "is_loan"
    )


def renumber_history(
    loans: DataFrame, queues: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Assign consecutive ids to loans and holds in chronological order, keeping the previous id in ``old_id``.

    Each loan's ``queue_id`` is remapped to the new hold id, or set to null if the hold does not exist.
    """
    holds = materialize(
        assign_dense_ids(queues, ["queue_start", "queue_id"], "new_queue_id")
    )
    numbered_loans = assign_dense_ids(loans, ["loan_start", "loan_id"], "new_loan_id")
    linked_loans = materialize(
        join_on_nullable_key(
            numbered_loans,
            holds.select("queue_id", "new_queue_id"),
            "queue_id",
            "loan_id",
        )
    )
    linked_loans = linked_loans.withColumns(
        {
            "old_id": F.col("loan_id"),
            "loan_id": F.col("new_loan_id"),
            "queue_id": F.col("new_queue_id"),
        }
    )
    holds = holds.withColumns(
        {"old_id": F.col("queue_id"), "queue_id": F.col("new_queue_id")}
    )
    return linked_loans.select(*LOANS.columns, "old_id"), holds.select(
        *QUEUES.columns, "old_id"
    )


def build_loan_facts(
    loans: DataFrame,
    queues: DataFrame,
    users: DataFrame,
    books: DataFrame,
    categories: DataFrame,
    libraries: DataFrame,
) -> DataFrame:
    """Build a denormalized fact table with one row per loan and ids resolved to names. Unmatched lookups are null."""
    catalog = with_category(books, categories).join(libraries, "library_id", "left")
    wait_times = queues.select(
        "queue_id", elapsed_micros("queue_start", "queue_end").alias("wait_us")
    )
    # Join the narrow lookup tables first to avoid shuffling the long text columns again.
    facts = join_on_nullable_key(loans, wait_times, "queue_id", "loan_id").join(
        users, "user_id", "left"
    )
    return facts.join(catalog, "book_id", "left").select(
        "loan_id",
        format_year_month("loan_start").alias("month"),
        "title",
        "author",
        "category_name",
        "library_name",
        "user_name",
        calendar_days("loan_start", "loan_end").alias("loan_days"),
        "wait_us",
    )


def find_changed_contributions(
    loans: DataFrame, books: DataFrame, previous: DataFrame
) -> DataFrame:
    """Find loans whose monthly summary contribution (``new``) differs from the one in ``previous`` (``old``)."""
    contribution = F.struct(
        "loan_id",
        format_year_month("loan_start").alias("month"),
        "library_id",
        F.lit(1).cast("long").alias("n_loans"),
        F.isnull("loan_end").cast("long").alias("open_loans"),
        coalesce_zero(calendar_days("loan_start", "loan_end"))
        .cast("long")
        .alias("total_days"),
    )
    current = with_book(loans, books, "library_id").select(
        "loan_id", contribution.alias("new")
    )
    joined = current.join(
        previous.select("loan_id", F.struct("*").alias("old")), "loan_id", "left"
    )
    return joined.filter(~F.col("new").eqNullSafe(F.col("old")))


def adjust_monthly_totals(
    totals: DataFrame, added: DataFrame, retracted: DataFrame
) -> DataFrame:
    """Incrementally update the totals per month and library with added and retracted contributions."""
    retracted = retracted.withColumns(
        {name: -F.col(name) for name in _MONTHLY_MEASURES}
    )
    grouped = totals.unionByName(added.unionByName(retracted).drop("loan_id")).groupBy(
        "month", "library_id"
    )
    return grouped.agg(*[F.sum(name).alias(name) for name in _MONTHLY_MEASURES]).filter(
        F.col("n_loans") > 0
    )
