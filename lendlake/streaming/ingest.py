"""Streaming jobs that ingest desk events and upsert returns into the loans table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.operators.desk import apply_returns, match_returns, get_rejected_returns
from lendlake.operators.events import deduplicate_returns, event_status, is_return
from lendlake.operators.pruning import BatchKeys
from lendlake.schema import DESK_EVENTS, LOANS
from lendlake.sources.outputs import OutputFolder, Step
from lendlake.sources.state import BucketedLedger
from lendlake.sources.workspace import materialize
from lendlake.streaming.base import DeskFeedJob, StreamJob


class EventIngest(DeskFeedJob):
    """Ingest each desk event exactly once, appending valid events to ``desk_events`` and quarantining the rest."""

    name = "event_ingest"
    tables = dict.fromkeys(
        ["desk_events", "desk_events_quarantine"], f"{DESK_EVENTS.ddl}, status string"
    )

    def transform(self, events: DataFrame) -> DataFrame:
        return events.withColumn("status", event_status())

    def apply(self, batch: DataFrame, step: Step) -> None:
        is_valid = F.col("status").isin("ok", "late")
        step.append("desk_events", batch.filter(is_valid))
        step.append("desk_events_quarantine", batch.filter(~is_valid))

    def landed(self) -> DataFrame:
        """Return all ingested events with their status, including quarantined events."""
        return self.output.read("desk_events").unionByName(
            self.output.read("desk_events_quarantine")
        )


class ReturnUpserts(StreamJob):
    """Close open ``loans`` at their earliest return within the loan term, regardless of arrival order.

    ``feed_closings`` tracks the loans closed by this job. Only those can be updated to an earlier return.
    Each micro-batch rewrites the buckets of the open loans it closes and the weekly partitions of the closed
    loans it updates. All other writes are append-only. If the output folder has no loans, they are
    initialized from ``data_dir``.
    """

    name = "return_upserts"
    tables = {
        "feed_closings": "loan_id bigint, closed_by_feed boolean",
        "returns_quarantine": "event_id bigint, loan_id bigint, ts timestamp_ntz, problem string",
    }

    def __init__(self, output: OutputFolder, data_dir: str | None = None) -> None:
        super().__init__(output)
        (self.ledger,) = BucketedLedger.open(output, data_dir, LOANS)

    def transform(self, events: DataFrame) -> DataFrame:
        return events.filter(is_return()).select("event_id", "kind", "loan_id", "ts")

    def apply(self, batch: DataFrame, step: Step) -> None:
        updates_loan_end = F.isnull("loan_end") | (
            F.col("closed_by_feed") & (F.col("ts") < F.col("loan_end"))
        )
        batch_keys = BatchKeys(batch, ["loan_id", "event_id"])
        loans = _flag_closed_by_feed(
            self.ledger.rows_near(batch),
            batch_keys.narrow(self.output.read("feed_closings"), "loan_id"),
        )
        matched = materialize(
            match_returns(deduplicate_returns(batch), loans).filter(
                updates_loan_end | F.isnotnull("problem")
            )
        )
        closed_loans = apply_returns(matched.withColumn("loan_end", F.lit(None)))
        self.ledger.record(
            step, closed_loans, before=matched.filter(F.isnull("problem"))
        )
        step.append(
            "feed_closings",
            apply_returns(matched).withColumn("closed_by_feed", F.lit(True)),
        )
        quarantined = batch_keys.narrow(
            self.output.read("returns_quarantine"), "event_id"
        )
        step.append(
            "returns_quarantine",
            get_rejected_returns(matched).join(quarantined, "event_id", "left_anti"),
        )

    def loans(self) -> DataFrame:
        """Return the current loans with a ``closed_by_feed`` flag."""
        return _flag_closed_by_feed(
            self.ledger.read(), self.output.read("feed_closings")
        )


def _flag_closed_by_feed(loans: DataFrame, feed_closings: DataFrame) -> DataFrame:
    return loans.join(feed_closings, "loan_id", "left").fillna(False, "closed_by_feed")
