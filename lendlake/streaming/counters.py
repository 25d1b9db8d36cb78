"""Streaming counts. Sums are order-independent, and Spark partially aggregates them before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.columns import to_indicator_columns
from lendlake.functions.times import (
    truncate_to_hour,
    format_year_month,
    truncate_to_month,
)
from lendlake.operators.circulation import can_request
from lendlake.operators.events import is_late, is_request, is_return
from lendlake.operators.joins import enrich_ranking, sum_by_book_column
from lendlake.operators.reports import count_monthly_book_loans, monthly_chart
from lendlake.settings import DEFAULT_POLICY, Policy, require_count
from lendlake.sources.outputs import OutputFolder, Step
from lendlake.sources.snapshots import SnapshotTable
from lendlake.sources.state import PartitionedTable
from lendlake.streaming.base import DeskFeedJob, StreamJob


def _net_count(open_kind: str, close_kind: str) -> Column:
    return F.count_if(F.col("kind") == open_kind) - F.count_if(
        F.col("kind") == close_kind
    )


class KeyedCounts(StreamJob):
    """A stateful aggregation whose changed rows are upserted into a ``SnapshotTable`` named after the job."""

    def __init__(self, output: OutputFolder) -> None:
        super().__init__(output)
        self.table = SnapshotTable(output, self.name, self.tables[self.name])


class Availability(KeyedCounts):
    """Maintain each borrowed book's available copy count in ``availability``, from a stream of activity events."""

    name = "availability"
    tables = {
        "availability": "book_id bigint, available bigint, last_event_ts timestamp_ntz"
    }

    def __init__(self, output: OutputFolder, books: DataFrame) -> None:
        super().__init__(output)
        self.books = books

    def transform(self, activity: DataFrame) -> DataFrame:
        return (
            activity.filter(F.col("kind").isin("loan", "return"))
            .groupBy("book_id")
            .agg(
                _net_count("loan", "return").alias("n_loans"),
                F.max("ts").alias("last_event_ts"),
            )
        )

    def apply(self, batch_df: DataFrame, step: Step) -> None:
        availability_df = batch_df.join(self.books, "book_id").withColumn(
            "available", F.col("total_quantity") - F.col("n_loans")
        )
        self.table.update(step, availability_df, at_most=batch_df.count())


class UserLimits(KeyedCounts):
    """Maintain each active user's open loan and hold counts in ``user_limits``, from a stream of activity events."""

    name = "user_limits"
    tables = {
        "user_limits": "user_id bigint, n_loans bigint, n_holds bigint, can_request boolean"
    }

    def __init__(self, output: OutputFolder, policy: Policy = DEFAULT_POLICY) -> None:
        super().__init__(output)
        self.policy = policy

    def transform(self, activity: DataFrame) -> DataFrame:
        return (
            activity.groupBy("user_id")
            .agg(
                _net_count("loan", "return").alias("n_loans"),
                _net_count("hold", "hold_end").alias("n_holds"),
            )
            .withColumn("can_request", can_request(self.policy))
        )

    def apply(self, batch_df: DataFrame, step: Step) -> None:
        self.table.update(step, batch_df, at_most=batch_df.count())


class MonthlyTopBooks(StreamJob):
    """Maintain each month's ``k`` most borrowed books in ``monthly_chart``, from a stream of loans.

    Counts only increase, so the only candidates are the previous top ``k`` and the books updated in this batch.
    """

    name = "monthly_chart"
    tables = {
        "monthly_chart": "month date, date string, rank int, book_id bigint, title string, count bigint"
    }

    def __init__(self, output: OutputFolder, books: DataFrame, k: int = 10) -> None:
        require_count("k", k)
        super().__init__(output)
        self.books = books
        self.k = k

    def transform(self, loans: DataFrame) -> DataFrame:
        return count_monthly_book_loans(loans)

    def apply(self, batch_df: DataFrame, step: Step) -> None:
        existing_df = self.output.read("monthly_chart")
        candidates_df = batch_df.unionByName(existing_df.select(*batch_df.columns))
        counts_df = candidates_df.groupBy("month", "book_id").agg(
            F.max("count").alias("count")
        )
        ranking_df = enrich_ranking(
            monthly_chart(counts_df, "book_id", self.k), self.books, "title"
        )
        step.replace(
            "monthly_chart",
            ranking_df.withColumn("date", format_year_month("month")).select(
                *existing_df.columns
            ),
        )


class HourlyDemand(DeskFeedJob):
    """Count desk requests and returns per hour and library in ``hourly_demand``.

    Late events are dropped and counted in ``late_events``. Lateness depends only on each event's own ``ts`` and
    ``received_at``. A watermark on ``ts`` would let one device with a fast clock make all other events late.
    """

    name = "hourly_demand"
    tables = {
        "hourly_demand": "hour_start timestamp_ntz, library_id bigint, n_requests bigint, n_returns bigint"
    }

    def __init__(self, output: OutputFolder, books: DataFrame) -> None:
        super().__init__(output)
        self.books = books
        self.table = PartitionedTable(
            output,
            self.name,
            self.tables[self.name],
            month=F.unix_date(truncate_to_month("hour_start")),
        )

    @property
    def late_events(self) -> int:
        return self.output.marks.get(f"{self.name}:late_events", 0)

    def transform(self, events: DataFrame) -> DataFrame:
        valid_df = events.filter((is_request() | is_return()) & F.isnotnull("ts"))
        return valid_df.select(
            "event_id", "received_at", "kind", "ts", "book_id", is_late().alias("late")
        )

    def apply(self, batch_df: DataFrame, step: Step) -> None:
        group_cols = ["hour_start", "library_id"]
        count_cols = to_indicator_columns(
            {"n_requests": is_request(), "n_returns": is_return()}
        )
        on_time_df = batch_df.filter("NOT late").withColumns(
            {"hour_start": truncate_to_hour("ts"), **count_cols}
        )
        deltas_df = sum_by_book_column(
            on_time_df, self.books, "library_id", ["hour_start"], list(count_cols)
        )
        step.marks[f"{self.name}:late_events"] = (
            self.late_events + batch_df.filter("late").count()
        )
        partition_dirs = self.table.folders_of(on_time_df)
        grouped = deltas_df.unionByName(self.table.read(partition_dirs)).groupBy(
            *group_cols
        )
        self.table.write(
            step,
            grouped.agg(*[F.sum(name).alias(name) for name in count_cols]),
            partition_dirs,
        )
