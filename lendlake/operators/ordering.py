"""Skew-resistant row numbering, running aggregates and top-k.

A plain window sends each group to a single task: the whole table for a global ordering, or a third
of it for a best-seller. The prefix scans here first take a small sample to find the large groups and
range-partition them into slices of roughly equal size. A window then runs per slice, and each slice
adds the carry-over from the preceding slices. The sample affects only load balancing, never the
result.

A scan reads its input three times (sample, carry-over, window), each pruned to the columns it
needs. Materialize the input if it is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lendlake.functions.columns import ColumnOrName, coalesce_zero
from lendlake.functions.times import JSON_TIMESTAMP_OPTIONS
from lendlake.session import shuffle_partitions, run_concurrently
from lendlake.settings import require_count

SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 16
# Caps the sample size and the broadcast carry-over (two rows per slice), regardless of data volume.
MAX_SLICES = 32_768


@dataclass(frozen=True)
class _SlicedFrame:
    """Rows with a ``_slice`` index that increases with the sort order within each group."""

    rows: DataFrame
    split_rows: DataFrame | None


def _choose_slice_boundaries(sort_keys_df: DataFrame) -> dict[int, list[str]]:
    """Return the slice boundaries, as JSON, for each ``_group`` that is larger than one slice."""
    sample_size = (
        min(
            shuffle_partitions(sort_keys_df.sparkSession) * SLICES_PER_PARTITION,
            MAX_SLICES,
        )
        * SAMPLES_PER_SLICE
    )
    # Take the row with the lowest hash from each of a fixed number of buckets to sample uniformly in one pass.
    sample = (
        sort_keys_df.withColumn("_hash", F.xxhash64(*sort_keys_df.columns))
        .groupBy(F.pmod("_hash", F.lit(sample_size)))
        .agg(
            F.struct(
                *[F.min_by(name, "_hash").alias(name) for name in sort_keys_df.columns]
            ).alias("position")
        )
        .orderBy("position")
        .limit(sample_size)
        .select("position._group", F.to_json("position", JSON_TIMESTAMP_OPTIONS))
        .collect()
    )
    samples_by_group = {
        group: [row[1] for row in group_rows]
        for group, group_rows in groupby(sample, key=lambda row: row[0])
    }
    step = SAMPLES_PER_SLICE
    return {
        group: samples[step::step]
        for group, samples in samples_by_group.items()
        if len(samples) > step
    }


def _slice(rows: DataFrame, by: Sequence[str], order: Sequence[str]) -> _SlicedFrame:
    group_hash = F.xxhash64(*by) if by else F.lit(0)
    sort_keys_df = rows.select(group_hash.alias("_group"), *order)
    boundaries_by_group = _choose_slice_boundaries(sort_keys_df)
    if not boundaries_by_group:
        return _SlicedFrame(rows.withColumn("_slice", F.lit(0)), None)

    sort_key_type = sort_keys_df.schema.toNullable()
    sort_key = F.struct(group_hash, *order).cast(sort_key_type)
    sliced_df = rows.withColumns(
        {"_group": group_hash, "_position": sort_key, "_slice": F.lit(0)}
    )
    boundaries = [
        boundary
        for group_boundaries in boundaries_by_group.values()
        for boundary in group_boundaries
    ]
    # Unroll the binary search into one projection per tree level, which Spark can compile, unlike a loop.
    for height in reversed(range(len(boundaries).bit_length())):
        level_json = ",".join(boundaries[2**height - 1 :: 2 ** (height + 1)])
        boundary = F.get(
            F.from_json(
                F.lit(f"[{level_json}]"),
                ArrayType(sort_key_type),
                JSON_TIMESTAMP_OPTIONS,
            ),
            "_slice",
        )
        sliced_df = sliced_df.withColumn(
            "_slice",
            F.expr("2 * _slice")
            + F.when(boundary <= F.col("_position"), 1).otherwise(0),
        )
    split_rows = sliced_df.filter(
        f"_group IN ({', '.join(map(str, boundaries_by_group))})"
    )
    return _SlicedFrame(sliced_df.drop("_group", "_position"), split_rows)


def _prefix_scan(
    sliced: _SlicedFrame,
    by: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, ColumnOrName],
    minima: Mapping[str, ColumnOrName],
    descending: bool = False,
) -> DataFrame:
    direction = F.desc if descending else F.asc
    measures = [(name, F.sum, value) for name, value in sums.items()]
    measures += [(name, F.min, value) for name, value in minima.items()]
    keys = [*by, "_slice"]

    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*map(direction, order))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Without the repartition, rows that an earlier join clustered by ``by`` would stay in one task.
    local_df = sliced.rows.repartition(*keys).withColumns(
        {name: agg(value).over(running_window) for name, agg, value in measures}
    )
    if sliced.split_rows is None:
        return local_df.drop("_slice")

    carry_window = (
        Window.partitionBy(*by)
        .orderBy(direction("_slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_df = (
        sliced.split_rows.groupBy(*keys)
        .agg(*[agg(value).alias(name) for name, agg, value in measures])
        .select(
            *[F.col(key).alias(f"_carry_{key}") for key in keys],
            *[
                agg(name).over(carry_window).alias(f"_carry_{name}")
                for name, agg, _ in measures
            ],
        )
    )
    totals = {name: F.col(name) + coalesce_zero(f"_carry_{name}") for name in sums}
    totals |= {name: F.least(name, f"_carry_{name}") for name in minima}
    join_condition = [F.col(key).eqNullSafe(F.col(f"_carry_{key}")) for key in keys]
    return (
        local_df.join(F.broadcast(carry_df), join_condition, "left")
        .withColumns(totals)
        .drop("_slice", *carry_df.columns)
    )


def with_running_aggregates(
    rows: DataFrame,
    order: Sequence[str],
    by: Sequence[str] = (),
    sums: Mapping[str, ColumnOrName] | None = None,
    minima: Mapping[str, ColumnOrName] | None = None,
    descending: bool = False,
    then: Sequence[str] = (),
) -> DataFrame:
    """Add running sums and minima, up to and including the current row, within each ``by`` group.

    Summed values must not be null. Rows that tie on ``order`` share a slice and are ordered arbitrarily, so end
    ``order`` with an id or pass tie-breaker columns in ``then``. Those are never sampled, so they may be large.
    """
    return _prefix_scan(
        _slice(rows, by, order),
        by,
        [*order, *then],
        sums or {},
        minima or {},
        descending,
    )


def compute_running_levels(
    changes: DataFrame, by: Sequence[str], time_col: str, measures: Sequence[str]
) -> DataFrame:
    """Return one row per group and timestamp, with each measure's running total after all changes at that time.

    ``<measure>_change`` holds the net change at that timestamp.
    """
    sliced = _slice(changes, by, [time_col])
    net_df = sliced.rows.groupBy(*by, "_slice", time_col).agg(
        *[F.sum(name).alias(f"{name}_change") for name in measures]
    )
    net_df = net_df.withColumns({name: F.col(f"{name}_change") for name in measures})
    return _prefix_scan(
        _SlicedFrame(net_df, sliced.split_rows),
        by,
        [time_col],
        {name: name for name in measures},
        {},
    )


def assign_dense_ids(
    rows: DataFrame,
    order: Sequence[str],
    name: str,
    by: Sequence[str] = (),
    after: int = 0,
    descending: bool = False,
    then: Sequence[str] = (),
) -> DataFrame:
    """Assign consecutive 64-bit ids to the rows of each ``by`` group, starting at ``after`` + 1."""
    numbered_df = with_running_aggregates(
        rows, order, by, sums={name: F.lit(1)}, descending=descending, then=then
    )
    return numbered_df.withColumn(name, F.col(name) + after) if after else numbered_df


def get_max_id(rows: DataFrame, column: str) -> int:
    """Return the highest id, from which new ids continue, or 0 if the table is empty."""
    return rows.agg(coalesce_zero(F.max(column))).first()[0]


def get_max_timestamp(rows: DataFrame, time_col: ColumnOrName) -> datetime | None:
    """Return the latest value of a timestamp column, or None if there is none."""
    return rows.agg(F.max(time_col)).first()[0]


def join_by_position(
    left: DataFrame, left_order: str, right: DataFrame, right_order: str
) -> DataFrame:
    """Left-join the nth row of ``left`` to the nth row of ``right``. Extra rows in ``right`` are dropped."""
    sides = (left, [left_order]), (right, [right_order])
    left, right = run_concurrently(
        left.sparkSession, [partial(assign_dense_ids, *side, "_nth") for side in sides]
    )
    return left.join(right, "_nth", "left").drop("_nth")


def dedup_keep_first(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order``. Null keys form one group.

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    other_cols = [name for name in rows.columns if name not in (*keys, *order)]
    deduped_df = rows.groupBy(*keys).agg(
        F.min(F.struct(*order, *other_cols)).alias("_first")
    )
    return deduped_df.select(*keys, "_first.*").select(*rows.columns)


def first_n(
    rows: DataFrame, order: Sequence[str], n: int, name: str = "position"
) -> DataFrame:
    """Return the first ``n`` rows by ``order``, numbered from 1. The window runs over those ``n`` rows only."""
    require_count("n", n)
    position = F.row_number().over(Window.orderBy(*order)).cast("long")
    return rows.orderBy(*order).limit(n).select(position.alias(name), "*")


def top_per_group(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    name: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order``, ranked from 1.

    Spark also applies the limit before the shuffle (``WindowGroupLimit``, for ``k`` up to 1,000
    by default), so a task shuffles at most ``k`` rows per group regardless of group size.
    """
    require_count("k", k)
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn(name, rank).filter(F.col(name) <= k)
