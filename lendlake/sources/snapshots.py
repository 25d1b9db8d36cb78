"""Merge-on-read tables with one row per key, where each batch writes only its changed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.operators.joins import upsert_rows
from lendlake.sources.outputs import OutputFolder, Step

# Compact the change log once it exceeds this fraction of the snapshot's row count, or this many batches.
MAX_CHANGED_FRACTION = 0.5
MAX_CHANGED_BATCHES = 1_000


class SnapshotTable:
    """A Parquet snapshot, ``<name>``, plus a Parquet change log, ``<name>_changes``, ordered by ``version``.

    The current row for a key is its highest-version change, falling back to its snapshot row. The snapshot is
    rewritten only when the change log exceeds a fraction of its size or the batch limit. This keeps the
    amortized cost of a change to a few rows and avoids rewriting a large table for a small batch.
    """

    def __init__(self, output: OutputFolder, name: str, columns: str) -> None:
        self.output = output
        self.name = name
        self._changes = f"{name}_changes"
        self.table = output.declare(name, columns)
        self._change = output.declare(self._changes, f"{columns}, version int")

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to ``keys_df``. The table's first column is the key."""
        key = self.table.key

        def read_filtered(name: str) -> DataFrame:
            df = self.output.read(name)
            return (
                df
                if keys_df is None
                else df.join(keys_df.select(key).distinct(), key, "left_semi")
            )

        if not self._pending["batches"]:
            return read_filtered(self.name)
        latest_cols = [
            F.max_by(name, "version").alias(name)
            for name in self.table.columns
            if name != key
        ]
        return upsert_rows(
            read_filtered(self.name),
            read_filtered(self._changes).groupBy(key).agg(*latest_cols),
            [key],
        )

    def update(self, step: Step, rows: DataFrame, at_most: int) -> None:
        """Upsert ``rows``, which must be unique by key. ``at_most`` is an upper bound on their count."""
        pending = self._pending
        version = pending["batches"] + 1
        num_changes = pending["rows"] + at_most
        snapshot_size = pending.get("size") or (
            self.read().count() if self.name in self.output else 0
        )
        if (
            num_changes > snapshot_size * MAX_CHANGED_FRACTION
            or version > MAX_CHANGED_BATCHES
        ):
            self.replace(step, upsert_rows(self.read(), rows, [self.table.key]))
        elif at_most:
            step.append(
                self._changes,
                rows.withColumn("version", F.lit(version)).hint("rebalance"),
            )
            step.marks[self._changes] = {
                "batches": version,
                "rows": num_changes,
                "size": snapshot_size,
            }

    def fold(self) -> None:
        """Compact the change log into the snapshot, for consumers that read only the snapshot."""
        if self._pending["batches"]:
            with self.output.step() as step:
                self.replace(step, self.read())

    def replace(self, step: Step, rows: DataFrame) -> None:
        """Overwrite the snapshot with ``rows`` and clear the change log."""
        step.replace(self.name, self.table.conform(rows))
        if step.marks.pop(self._changes, None):
            step.replace(self._changes, self._change.empty(self.output.spark))

    @property
    def _pending(self) -> dict[str, int]:
        return self.output.marks.get(self._changes, {"batches": 0, "rows": 0})
