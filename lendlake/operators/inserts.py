"""Database-style inserts for loans and holds: column defaults, generated values and constraint validation."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.columns import any_of, first_matching_label
from lendlake.operators.constraints import breaks
from lendlake.operators.history import with_default_start, with_due_date
from lendlake.operators.joins import join_on_nullable_key
from lendlake.operators.ordering import assign_dense_ids
from lendlake.schema import LOANS, Table
from lendlake.settings import DEFAULT_POLICY, Policy
from lendlake.sources.workspace import materialize, temporary_steps


def with_defaults(
    table: Table,
    batch: DataFrame,
    now: datetime | None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Apply column defaults to a batch of loans or holds. Raise ``ValueError`` if a loan batch has ``loan_due``.

    The start time defaults to ``now`` if the column is missing or the row's ``start_omitted`` is true.
    Explicit nulls are preserved. Missing id and optional columns are added as null.
    """
    start_col = "loan_start" if table is LOANS else "queue_start"
    missing_cols = [
        name for name in (table.key, *table.optional) if name not in batch.columns
    ]
    df = batch.withColumns(
        {name: F.lit(None).cast(table.columns[name]) for name in missing_cols}
    )
    df = with_default_start(df, start_col, now)
    if "start_omitted" in df.columns:
        start_ts = F.when(F.col("start_omitted"), F.col("_now")).otherwise(
            F.col(start_col)
        )
        df = (
            with_default_start(df, "_now", now)
            .withColumn(start_col, start_ts)
            .drop("_now")
        )
    return with_due_date(df, policy) if table is LOANS else df


def link_new_holds(loans: DataFrame, accepted_holds: DataFrame) -> DataFrame:
    """Resolve each loan's ``hold_pos`` (the ``src_pos`` of a hold in the same batch) to a ``queue_id``."""
    if "hold_pos" not in loans.columns:
        return loans
    hold_ids = accepted_holds.select(
        F.col("src_pos").alias("hold_pos"), F.col("queue_id").alias("_linked")
    )
    is_dangling = F.isnotnull("hold_pos") & F.isnull("_linked")
    joined = join_on_nullable_key(loans, hold_ids, "hold_pos", "src_pos")
    return joined.withColumns(
        {"queue_id": F.coalesce("_linked", "queue_id"), "_dangling": is_dangling}
    )


def validate_inserts(
    table: Table, df: DataFrame, stored_tables: Mapping[str, DataFrame], last_id: int
) -> DataFrame:
    """Validate rows against the table's constraints and return ``src_pos``, its columns and ``reject_reason``.

    The input must have defaults applied and a unique ``src_pos``. The reason is the first that applies of
    ``missing``, ``unknown_reference``, ``bad_end`` and ``taken_id`` (the id is used by a stored row or an
    earlier row in the batch). Accepted rows without an id are assigned one greater than all ids in use.
    """
    key = table.key
    fk_violations = [F.col("_dangling")] if "_dangling" in df.columns else []
    for column, parent in table.parents.items():
        parent_keys = stored_tables[parent].select(
            column, F.lit(True).alias(f"_known_{column}")
        )
        df = join_on_nullable_key(df, parent_keys, column, "src_pos")
        fk_violations.append(F.isnotnull(column) & F.isnull(f"_known_{column}"))
    missing_required = any_of(F.isnull(name) for name in table.required if name != key)
    reason = first_matching_label(
        {
            "missing": missing_required,
            "unknown_reference": any_of(fk_violations),
            "bad_end": breaks(table, "check"),
        }
    )

    with temporary_steps() as keep:
        df = materialize(
            df.select("src_pos", *table.columns, reason.alias("reject_reason"))
        )
        has_id, needs_id = (
            F.isnull("reject_reason") & predicate(key)
            for predicate in (F.isnotnull, F.isnull)
        )
        resolved = df.filter(~needs_id)
        if (
            max_supplied_id := df.filter(has_id).agg(F.max(key)).first()[0]
        ) is not None:
            last_id = max(last_id, max_supplied_id)
            first_per_id = (
                df.filter(has_id).groupBy(key).agg(F.min("src_pos").alias("src_pos"))
            )
            non_conflicting = first_per_id.join(
                stored_tables[table.name], key, "left_anti"
            ).select("src_pos", F.lit(True).alias("_free"))
            reason = F.when(has_id & F.isnull("_free"), "taken_id").otherwise(
                F.col("reject_reason")
            )
            resolved = (
                resolved.join(non_conflicting, "src_pos", "left")
                .withColumn("reject_reason", reason)
                .drop("_free")
            )
        return keep(
            resolved.unionByName(
                assign_dense_ids(df.filter(needs_id), ["src_pos"], key, after=last_id)
            )
        )
