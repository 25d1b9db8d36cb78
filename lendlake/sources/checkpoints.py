"""Persist ``operators.levels`` checkpoints in an output folder, partitioned by day."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.operators.levels import (
    LEVEL_SCHEMA,
    Checkpoint,
    get_deltas_before,
    compute_levels_at,
)
from lendlake.sources.outputs import OutputFolder

_TABLE = "level_checkpoints"


class LevelCheckpoints:
    """The ``level_checkpoints`` table: start-of-day snapshots of open loans and holds for selected days.

    A checkpoint aggregates the history available when it was computed. After a correction dated before
    a checkpoint, call ``take`` with ``recompute=True`` to rebuild it and all later ones.
    """

    def __init__(self, output: OutputFolder) -> None:
        self.output = output
        output.declare(_TABLE, f"day date, {LEVEL_SCHEMA}")

    @property
    def days(self) -> list[date]:
        """The days that have a checkpoint, including empty checkpoints where nothing was open."""
        return [date.fromisoformat(day) for day in self.output.marks.get(_TABLE, [])]

    def read(self) -> DataFrame:
        return self.output.read(_TABLE)

    def latest(self, day: date) -> Checkpoint | None:
        """Return the latest checkpoint at or before the start of ``day``, or ``None``."""
        return self._of(
            max(
                (stored_day for stored_day in self.days if stored_day <= day),
                default=None,
            )
        )

    def take(
        self,
        days: Iterable[date],
        loans: DataFrame,
        queues: DataFrame,
        recompute: bool = False,
    ) -> None:
        """Write any missing checkpoints for ``days``, computed incrementally from the preceding checkpoint.

        With ``recompute``, rebuild all of ``days`` and every stored checkpoint after the earliest of them.
        """
        days, stored_days = set(days), set(self.days)
        target_days = sorted(
            days | {day for day in stored_days if day > min(days, default=date.max)}
            if recompute
            else days - stored_days
        )
        if not target_days:
            return
        base_checkpoint = self._of(
            max((day for day in stored_days if day < target_days[0]), default=None)
        )
        timestamps = [datetime.combine(day, time()) for day in target_days]
        levels = compute_levels_at(
            get_deltas_before(timestamps[-1], loans, queues, base_checkpoint),
            timestamps,
        )
        with self.output.step() as step:
            checkpoint_df = (
                levels.withColumn("day", F.to_date("as_of"))
                .drop("as_of")
                .hint("rebalance", "day")
            )
            step.append(
                _TABLE,
                checkpoint_df,
                ["day"],
                replacing=[f"day={day}" for day in target_days if day in stored_days],
            )
            step.marks[_TABLE] = sorted(
                day.isoformat() for day in stored_days.union(target_days)
            )

    def _of(self, day: date | None) -> Checkpoint | None:
        if day is None:
            return None
        return Checkpoint(
            datetime.combine(day, time()),
            self.read().filter(f"day = DATE '{day}'").drop("day"),
        )
