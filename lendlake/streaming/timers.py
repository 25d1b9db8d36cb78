"""Buffer streaming rows in Spark's state store until they are due, then emit one row per key."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lendlake.functions.columns import any_of, coalesce_zero
from lendlake.functions.times import elapsed_micros, instant
from lendlake.sources.shipping import distribute_package

# Consecutive ids share a state value and a timer. This bounds each value's size, however times and books are skewed.
IDS_PER_STATE_KEY = 4096


def buffer_until_due(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    due_time: Column,
    event_time: Column,
    heartbeats: DataFrame,
) -> DataFrame:
    """Emit each key's first row by ``order_cols`` in the first micro-batch after the watermark passes its ``due_time``.

    The result contains ``key_cols`` and ``order_cols``, which must all be integers. The first two key columns are
    an id type and an id of that type, and ``due_time`` must be non-decreasing in ``order_cols``. A row with a null
    key or order column only advances the watermark. Each key is emitted once, however late its other rows arrive,
    and rows due in the same millisecond are emitted together. Each ``tick`` in the ``heartbeats`` stream also
    advances the watermark, and ``datetime.max`` flushes all rows. A micro-batch writes state, as packed arrays,
    only for its own ids and for the timers that fire.

    Spark would drop rows that arrive behind the watermark. To avoid this, ``event_time`` is set on a second copy
    of each row and left null on the row itself, so a late row that is already due is emitted immediately.
    """
    distribute_package(df.sparkSession)
    output_cols = [*key_cols, *order_cols]
    due_micros = F.least(
        F.greatest(_to_watermark_micros(due_time), F.lit(1000)),
        _to_watermark_micros(instant(datetime.max)) - 1000,
    )
    event_micros = coalesce_zero(_to_watermark_micros(event_time))
    event_times = F.when(
        any_of(map(F.isnull, output_cols)), F.array(event_micros)
    ).otherwise(F.array(event_micros, F.lit(None)))
    exploded = df.select(
        F.expr(f"{key_cols[1]} DIV {IDS_PER_STATE_KEY} AS ids"),
        *[F.col(name).cast("long") for name in output_cols],
        F.call_function("div", due_micros, F.lit(1000)).alias("due_ms"),
        F.explode(event_times).alias("clock"),
    )
    with_heartbeats = exploded.unionByName(
        heartbeats.select(_to_watermark_micros(F.col("tick")).alias("clock")),
        allowMissingColumns=True,
    )
    watermarked = with_heartbeats.withColumn(
        "clock", F.timestamp_micros("clock")
    ).withWatermark("clock", "0 seconds")
    return (
        watermarked.where(F.isnull("clock"))
        .groupBy(key_cols[0], "ids")
        .applyInPandasWithState(
            lambda _, pdf_iter, state: _emit_due_rows(
                output_cols, len(key_cols), pdf_iter, state
            ),
            ", ".join(f"{name} long" for name in output_cols),
            "held binary, passed binary",
            "update",
            GroupStateTimeout.EventTimeTimeout,
        )
    )


def _to_watermark_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since year 1, because a watermark cannot be negative."""
    return elapsed_micros(instant(datetime.min), timestamp)


def _emit_due_rows(
    output_cols: list[str],
    num_key_cols: int,
    pdf_iter: Iterator[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    """Emit due rows. The state stores buffered rows (``held``, due time last) and already emitted keys (``passed``)."""
    buffered, emitted_keys = (
        np.frombuffer(field, np.int64)
        for field in (state.get if state.exists else (b"", b""))
    )
    buffered = buffered.reshape(-1, len(output_cols) + 1)
    emitted_keys = emitted_keys.reshape(-1, num_key_cols)
    for pdf in filter(len, pdf_iter):
        new_rows = np.column_stack(
            [pdf[name].to_numpy(np.int64) for name in (*output_cols, "due_ms")]
        )
        buffered = _first_row_per_key(
            np.concatenate([buffered, new_rows]), emitted_keys
        )
    is_due = buffered[:, -1] < state.getCurrentWatermarkMs()
    due_rows = buffered[is_due, :-1]
    pending_rows = buffered[~is_due]
    state.update(
        (
            pending_rows.tobytes(),
            emitted_keys.tobytes() + due_rows[:, :num_key_cols].tobytes(),
        )
    )
    if len(pending_rows):
        state.setTimeoutTimestamp(int(pending_rows[:, -1].min()))
    if len(due_rows):
        yield pd.DataFrame(due_rows, columns=output_cols)


def _first_row_per_key(rows: np.ndarray, emitted_keys: np.ndarray) -> np.ndarray:
    """Return the first row in sort order for each key not yet emitted. Relies on the second sort being stable."""
    rows = rows[np.lexsort(rows[:, emitted_keys.shape[1] :].T[::-1])]
    keys = np.concatenate([emitted_keys, rows[:, : emitted_keys.shape[1]]])
    key_order = np.lexsort(keys.T)
    keys = keys[key_order]
    first_indices = key_order[
        np.append(True, (keys[1:] != keys[:-1]).any(axis=1))
    ] - len(emitted_keys)
    return rows[np.sort(first_indices[first_indices >= 0])]
