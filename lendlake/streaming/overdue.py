"""Alerts for loans whose return has not been reported in time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.times import days, instant
from lendlake.operators.events import GRACE_DAYS, is_return
from lendlake.operators.joins import union_all
from lendlake.operators.ordering import get_max_timestamp
from lendlake.operators.pruning import BatchKeys
from lendlake.sources.outputs import OutputFolder, Step
from lendlake.sources.state import WeeklyAppendTable
from lendlake.sources.workspace import materialize, temporary_steps
from lendlake.streaming.base import StreamJob


class OverdueAlerts(StreamJob):
    """Append to ``overdue_alerts`` when a loan has no valid return by its due time plus a one-day grace period.

    Loans arrive ordered by start time and desk events by receipt time, and either stream may lag.
    A stream-stream join would need a fixed bound between start and due time, which migrated loans violate,
    and a watermark would drop loans from a lagging stream. Instead, each micro-batch appends loans partitioned
    by deadline week and returns partitioned by receipt week. Each loan is evaluated once, in the micro-batch
    that passes its deadline, against only the partitions that could contain its return.
    """

    name = "overdue_alerts"
    tables = {
        "overdue_alerts": "loan_id bigint, user_id bigint, book_id bigint, alert_at timestamp_ntz"
    }

    def __init__(self, output: OutputFolder) -> None:
        super().__init__(output)
        deadline_schema = f"{self.tables[self.name]}, loan_start timestamp_ntz, loan_due timestamp_ntz"
        return_schema = "loan_id bigint, ts timestamp_ntz, received_at timestamp_ntz"
        self._deadlines = WeeklyAppendTable(
            output, "loan_deadlines", deadline_schema, "alert_at"
        )
        self._returns = WeeklyAppendTable(
            output, "reported_returns", return_schema, "received_at"
        )

    def transform(self, loans: DataFrame, events: DataFrame) -> DataFrame:
        deadlines = loans.drop("queue_id", "loan_end").withColumn(
            "alert_at", F.col("loan_due") + days(GRACE_DAYS)
        )
        # Non-return events cannot prevent an alert, but are kept because they track the stream's progress.
        return_events = events.select(
            F.when(is_return(), F.col("loan_id")).alias("loan_id"), "ts", "received_at"
        )
        return deadlines.unionByName(return_events, allowMissingColumns=True)

    def apply(self, batch: DataFrame, step: Step) -> None:
        since = self._clock(step, "received")
        until = self._advance_clock(
            step, "received", get_max_timestamp(batch, "received_at")
        )
        loans, returns = (
            store.table.conform(batch).dropna()
            for store in (self._deadlines, self._returns)
        )
        is_past_deadline = F.col("alert_at") < instant(until)
        due_loans = (
            self._deadlines.between(since, until)
            .unionByName(loans)
            .filter(is_past_deadline)
        )
        step.append("overdue_alerts", self._uncleared(due_loans, returns))
        self._deadlines.write(step, loans.filter(~is_past_deadline))
        self._returns.write(step, returns)

    def watched(self) -> DataFrame:
        """Return the loans that have not reached their deadline and have no valid return yet."""
        return self._uncleared(
            self._deadlines.between(self._clock(self.output, "received"), datetime.max)
        )

    def finish(self) -> None:
        """Expire all pending deadlines. Call only after both inputs have permanently ended and the query has stopped."""
        with temporary_steps(), self.output.step() as step:
            step.append("overdue_alerts", self.watched())
            self._advance_clock(step, "received", datetime.max)

    def _uncleared(self, loans: DataFrame, *new_returns: DataFrame) -> DataFrame:
        earliest_receipt = F.col("loan_start") - days(GRACE_DAYS)
        range_start, range_end = loans.agg(
            F.min(earliest_receipt), F.max("alert_at")
        ).first()
        if range_start is None:
            return loans
        returns = union_all(
            [self._returns.between(range_start, range_end), *new_returns]
        )
        is_within_term = F.col("ts").between(F.col("loan_start"), F.col("loan_due"))
        is_received_on_time = F.col("received_at").between(
            earliest_receipt, F.col("alert_at")
        )
        matched_returns = (
            BatchKeys(loans, ["loan_id"])
            .narrow(returns, "loan_id")
            .join(loans, "loan_id")
        )
        # Materialize so nothing downstream depends on the join's partitioning, which lets AQE split a skewed loan_id.
        returned_loan_ids = materialize(
            matched_returns.filter(is_within_term & is_received_on_time).select(
                "loan_id"
            )
        )
        return loans.join(returned_loan_ids.distinct(), "loan_id", "left_anti")
