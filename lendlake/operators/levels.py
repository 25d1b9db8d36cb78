"""Checkpoints of open loan and hold counts per user and book, so as-of lookups need not scan the full history.

A *level* is the ``n_loans`` and ``n_holds`` of a ``subject`` (``user`` or ``book``) and ``subject_id`` just before
a timestamp. Subjects with nothing open are omitted, so checkpoint size is proportional to the number of open rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.times import instant, microsecond_interval
from lendlake.operators.intervals import all_intervals, intervals_to_deltas

LEVEL_SCHEMA = "subject string, subject_id bigint, n_loans bigint, n_holds bigint"

_MEASURES = ("n_loans", "n_holds")


class Checkpoint(NamedTuple):
    """The ``levels`` after applying all start and end events strictly before ``as_of``."""

    as_of: datetime
    levels: DataFrame


def get_deltas_before(
    until: datetime, loans: DataFrame, queues: DataFrame, checkpoint: Checkpoint | None
) -> DataFrame:
    """Return the deltas needed to compute every subject's level at any time from the checkpoint to ``until``.

    The checkpoint replaces all earlier history. The time filters are pushed down to both table scans, so
    files that contain only rows which ended before the checkpoint, or started after ``until``, are skipped.
    """

    def is_in_range(ts_col: str) -> Column:
        since_checkpoint = (
            F.col(ts_col) >= instant(checkpoint.as_of) if checkpoint else F.lit(True)
        )
        return since_checkpoint & (F.col(ts_col) < instant(until))

    intervals = all_intervals(loans, queues).filter(
        is_in_range("start_ts") | is_in_range("end_ts")
    )
    subjects = F.expr(
        "stack(2, 'user', user_id, 'book', book_id) AS (subject, subject_id)"
    )
    deltas = (
        intervals_to_deltas(intervals)
        .filter(is_in_range("ts"))
        .select(subjects, *_MEASURES, "ts", "row_id")
    )
    if not checkpoint:
        return deltas
    checkpoint_cols = {
        "ts": instant(checkpoint.as_of) - microsecond_interval(),
        "row_id": F.col("subject_id"),
    }
    return deltas.unionByName(checkpoint.levels.withColumns(checkpoint_cols))


def filter_deltas_by_subject(deltas: DataFrame, subject: str) -> DataFrame:
    """Filter deltas to one subject type and rename ``subject_id`` to ``user_id`` or ``book_id``."""
    return deltas.filter(F.col("subject") == subject).withColumnRenamed(
        "subject_id", f"{subject}_id"
    )


def compute_levels_at(deltas: DataFrame, timestamps: Sequence[datetime]) -> DataFrame:
    """Compute the levels ``as_of`` each of the ascending ``timestamps`` in one scan of the deltas before the last.

    Deltas are pre-aggregated by the next timestamp, so each subject's window has at most one row per timestamp.
    """
    ts_array = F.array(*map(instant, timestamps))
    next_ts_index = F.size(F.filter(ts_array, lambda ts: ts <= F.col("ts"))).alias(
        "nth"
    )
    net_deltas = deltas.groupBy("subject", "subject_id", next_ts_index).agg(
        *[F.sum(name).alias(name) for name in _MEASURES]
    )
    window = Window.partitionBy("subject", "subject_id").orderBy("nth")
    running_totals = {name: F.sum(name).over(window) for name in _MEASURES}
    levels = net_deltas.withColumns(
        {
            **running_totals,
            "lasts": F.lead("nth", 1, len(timestamps)).over(window) - F.col("nth"),
        }
    )
    as_of = F.explode(F.slice(ts_array, F.col("nth") + 1, F.col("lasts"))).alias(
        "as_of"
    )
    return levels.filter("n_loans <> 0 OR n_holds <> 0").select(
        as_of, "subject", "subject_id", *_MEASURES
    )
