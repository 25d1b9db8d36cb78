"""Base classes for streaming jobs: exactly-once batch commits and deduplication of redelivered events."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from datetime import datetime
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lendlake.sources import files
from lendlake.sources.feeds import read_feed
from lendlake.sources.outputs import OutputFolder, Step
from lendlake.sources.state import WeeklyAppendTable
from lendlake.sources.workspace import materialize, temporary_steps

_RECEIPT_SCHEMA = "event_id bigint, received_at timestamp_ntz"

# Defaults that the session can override: keep state on disk rather than on the heap, and checkpoint only changes.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class ChainedQuery:
    """A running query and a downstream query that reads its output, awaited and stopped as a single query."""

    def __init__(self, first: StreamingQuery, second: DataStreamWriter) -> None:
        self.first = first
        try:
            self.second = second.start()
        except BaseException:
            first.stop()
            raise

    def processAllAvailable(self) -> None:
        # Wait on the second query twice: its first wait may end on a file listing that predates the last files.
        for query in (self.first, self.second, self.second):
            query.processAllAvailable()

    def awaitTermination(self) -> None:
        """Wait until the first query has terminated and the second has caught up. If either fails, stop both."""
        try:
            while not self.first.awaitTermination(1):
                self.second.awaitTermination(0.01)
            self.processAllAvailable()
        finally:
            self.stop()

    def stop(self) -> None:
        self.first.stop()
        self.second.stop()


class StreamJob(ABC):
    """A streaming job that writes its micro-batches to an ``OutputFolder``.

    Each batch's changes are committed atomically with its batch id. If Spark replays the
    last batch after a restart, the stored id shows that it has already been committed.
    """

    name: ClassVar[str]
    # Schemas of the tables that the job appends to or fully overwrites, keyed by table name.
    tables: ClassVar[Mapping[str, str]]

    def __init__(self, output: OutputFolder) -> None:
        self.output = output
        for name, schema in self.tables.items():
            output.declare(name, schema)

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming query. It runs in update mode, so aggregations emit only changed rows."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, step: Step) -> None:
        """Write one micro-batch of ``transform``'s output to the tables."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or else process available data and stop."""
        for name, value in _STATE_STORE_CONFIG.items():
            if self.output.spark.conf.get(name, None) is None:
                self.output.spark.conf.set(name, value)
        writer = (
            self.transform(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self._handle)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.option(
            "checkpointLocation", f"{self.output.root}/_checkpoints/{self.name}"
        ).start()

    def _follow(self, name: str) -> DataFrame:
        """Read the rows appended to one of this job's tables as a stream."""
        spark = self.output.spark
        table_dir = f"{self.output.root}/{name}"
        files.make_folder(spark, table_dir)
        return read_feed(spark, table_dir, self.output.declare(name, self.tables[name]))

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self.output.marks.get(f"{self.name}:batch", -1):
            # An already committed batch must still be executed so that Spark's state store advances.
            batch_df.write.format("noop").mode("append").save()
            return
        with temporary_steps(), self.output.step() as step:
            self._enter(batch_df, step)
            step.marks[f"{self.name}:batch"] = batch_id

    def _enter(self, batch_df: DataFrame, step: Step) -> None:
        # Switch to the output folder's session to restore adaptive query execution, which stateful streams disable.
        self.apply(materialize(batch_df, self.output.spark), step)

    def _clock(self, progress: Step | OutputFolder, clock_name: str) -> datetime:
        """Return a feed's high-water mark, the latest timestamp seen so far."""
        return datetime.fromisoformat(
            progress.marks.get(f"{self.name}:{clock_name}", datetime.min.isoformat())
        )

    def _advance_clock(
        self, step: Step, clock_name: str, batch_max_ts: datetime | None
    ) -> datetime:
        """Advance a high-water mark to ``batch_max_ts`` if that is later, and return the mark."""
        high_water_mark = max(
            self._clock(step, clock_name), batch_max_ts or datetime.min
        )
        step.marks[f"{self.name}:{clock_name}"] = high_water_mark.isoformat()
        return high_water_mark


class DeskFeedJob(StreamJob):
    """A streaming job that deduplicates desk events, regardless of how often or how late they are redelivered.

    A duplicate has the same ``received_at`` as its original. Only a batch that starts at or before the feed's
    high-water mark can therefore repeat earlier events, and only the overlapping weeks of receipts need to be read.
    ``dropDuplicates`` would route a burst of duplicates through a single task, and its watermark would
    silently drop an original that was delayed in transit.
    """

    def _enter(self, batch_df: DataFrame, step: Step) -> None:
        events = materialize(batch_df.distinct(), self.output.spark)
        min_ts, max_ts = events.agg(F.min("received_at"), F.max("received_at")).first()
        if min_ts is None:
            return
        receipts = WeeklyAppendTable(
            self.output, f"{self.name}_receipts", _RECEIPT_SCHEMA, "received_at"
        )
        if min_ts <= (high_water_mark := self._clock(step, "received")):
            events = materialize(
                events.join(
                    receipts.between(min_ts, min(max_ts, high_water_mark)),
                    "event_id",
                    "left_anti",
                )
            )
        self._advance_clock(step, "received", max_ts)
        receipts.write(step, events)
        self.apply(events, step)
