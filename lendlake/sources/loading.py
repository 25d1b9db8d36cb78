"""Load the six lending tables into an output folder while enforcing their constraints."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.operators.constraints import (
    breaks,
    prune_stored_keys,
    is_valid_row,
    validate_batch,
)
from lendlake.operators.inserts import validate_inserts, link_new_holds, with_defaults
from lendlake.operators.joins import join_summary
from lendlake.schema import LOANS, QUEUES, STORED_TABLES, Table
from lendlake.settings import DEFAULT_POLICY, Policy
from lendlake.sources import files
from lendlake.sources.outputs import OutputFolder, Step
from lendlake.sources.state import BucketedLedger
from lendlake.sources.tables import read_tables_by_name
from lendlake.sources.workspace import materialize


class BatchRejected(ValueError):
    """Raised when a batch violates a constraint. None of its rows are written.

    Attributes:
        bad_rows: the invalid rows, each with its ``broken_rules``.
        good_rows: the remaining rows, which can be resubmitted.
    """

    def __init__(self, table: Table, batch: DataFrame, bad_rows: DataFrame) -> None:
        super().__init__(f"a batch for {table.name} breaks constraints; see bad_rows")
        self.bad_rows = bad_rows
        # All rows with a null or duplicate primary key are invalid, so the key alone identifies the valid rows.
        invalid_keys = bad_rows.select(table.key).distinct()
        self.good_rows = join_summary(
            batch.filter(F.isnotnull(table.key)), invalid_keys, table.key, "left_anti"
        )


def quarantine_table_name(name: str) -> str:
    """Return the name of the quarantine table for rows rejected from table ``name``."""
    return f"{name}_quarantine"


def reset_tables(
    spark: SparkSession, step: Step, names: Iterable[str] = tuple(STORED_TABLES)
) -> None:
    """Overwrite the named tables (all six by default) with empty tables that have the declared schemas."""
    for name in names:
        step.replace(name, STORED_TABLES[name].empty(spark))


def replace_with_quarantine(
    step: Step, table: Table, validate: Callable[[], DataFrame]
) -> None:
    """Overwrite a table with the valid rows from ``validate``, and its quarantine table with the invalid ones.

    ``validate`` is deferred until the step runs its writes. Rows are written once, partitioned by
    ``verdict``, and the ``passed`` partition is moved into place as the table without being rewritten.
    """

    def write() -> None:
        validation_result = F.when(is_valid_row(), "passed").otherwise(
            F.array_join("broken_rules", ",")
        )
        validated_df = validate().select(
            *table.columns, validation_result.alias("verdict")
        )
        spark = validated_df.sparkSession
        partitioned_path = f"{step.folder}/{table.name}-parted"
        validated_df.write.partitionBy("verdict").parquet(partitioned_path)
        if not files.exists(spark, valid_path := f"{partitioned_path}/verdict=passed"):
            table.empty(spark).write.parquet(valid_path)
        files.move(spark, valid_path, f"{step.folder}/{table.name}")
        invalid_df = (
            spark.read.schema(validated_df.schema)
            .parquet(partitioned_path)
            .withColumn("broken_rules", F.split("verdict", ","))
        )
        invalid_df.drop("verdict").write.parquet(
            f"{step.folder}/{quarantine_table_name(table.name)}"
        )

    step.replaced += [table.name, quarantine_table_name(table.name)]
    step.writes.append(write)


def compute_batch_fingerprint(df: DataFrame) -> str:
    """Return a content-based fingerprint of a batch, independent of its path, file layout and row order."""
    row_hash = F.xxhash64(
        *[part for name in sorted(df.columns) for part in (F.isnull(name), name)]
    )
    return "-".join(
        map(str, df.agg(F.count("*"), F.sum(row_hash.cast("decimal(38,0)"))).first())
    )


def validate_against_stored(
    output: OutputFolder, table: Table, batch: DataFrame
) -> DataFrame:
    """Add ``broken_rules`` to a batch, validating it against stored rows it could reference or conflict with."""
    stored_tables = {
        name: output.read(name) for name in (table.name, *table.parents.values())
    }
    return validate_batch(table, batch, prune_stored_keys(table, batch, stored_tables))


def require_valid_batch(
    output: OutputFolder, table: Table, batch: DataFrame
) -> DataFrame:
    """Return the batch conformed to the schema. Raises ``BatchRejected`` if any row violates a constraint."""
    batch = table.conform(batch)
    invalid_df = materialize(
        validate_against_stored(output, table, batch).filter(~is_valid_row())
    )
    if not invalid_df.isEmpty():
        raise BatchRejected(table, batch, invalid_df)
    return batch


def insert_loans(
    output: OutputFolder,
    batch: DataFrame,
    now: datetime | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Append loans, applying defaults for omitted columns, and return the batch with an ``accepted`` flag.

    ``loan_start`` defaults to ``now`` if the column is missing. ``loan_due`` is always generated, and
    supplying it raises ``ValueError``. Rows with a null in a required column are rejected.
    No other constraint is checked here; ``insert_activity`` checks them all.
    """
    defaulted_df = with_defaults(LOANS, batch, now, policy)
    # Materialize so the written and returned rows have the same current timestamp.
    validated_df = materialize(
        LOANS.conform(defaulted_df).withColumn("accepted", ~breaks(LOANS, "not_null"))
    )
    with output.step() as step:
        step.append("loans", LOANS.conform(validated_df.filter("accepted")))
    return validated_df


def insert_activity(
    output: OutputFolder,
    data_dir: str,
    holds: DataFrame,
    loans: DataFrame,
    now: datetime | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> tuple[DataFrame, DataFrame]:
    """Insert holds, then loans, into the output folder's copy of the ``data_dir`` tables, enforcing all constraints.

    See ``operators.inserts`` for the batch format. Both batches are returned with ids and validation results,
    and rejected rows are quarantined. Idempotent: resubmitting the same batches writes nothing and returns
    the same result.
    """
    batches = {
        "queues": with_defaults(QUEUES, holds, now),
        "loans": with_defaults(LOANS, loans, now, policy),
    }
    fingerprint = (
        f"{compute_batch_fingerprint(holds)}+{compute_batch_fingerprint(loans)}"
    )
    if f"inserted:{fingerprint}" not in output.marks:
        stored_tables = read_tables_by_name(output.spark, data_dir, ["users", "books"])
        ledgers = BucketedLedger.open(output, data_dir, QUEUES, LOANS)
        with output.step() as step:
            for table, ledger in zip((QUEUES, LOANS), ledgers):
                stored_tables[table.name] = ledger.read()
                batch = batches[table.name]
                validated_df = validate_inserts(
                    table,
                    batch,
                    prune_stored_keys(table, batch, stored_tables),
                    ledger.last_id,
                )
                accepted_df = validated_df.filter(F.isnull("reject_reason"))
                ledger.record(step, accepted_df)
                step.append(
                    quarantine_table_name(f"{table.name}_inserts"),
                    validated_df.filter(F.isnotnull("reject_reason")),
                )
                step.append(
                    f"{table.name}_inserts",
                    validated_df.withColumn("delivery", F.lit(fingerprint)),
                )
                if table is QUEUES:
                    stored_tables["queues"] = stored_tables["queues"].unionByName(
                        QUEUES.conform(accepted_df)
                    )
                    batches["loans"] = link_new_holds(batches["loans"], accepted_df)
            step.marks[f"inserted:{fingerprint}"] = True
    insert_logs = (output.read(f"{name}_inserts") for name in batches)
    return tuple(
        log.filter(F.col("delivery") == fingerprint).drop("delivery")
        for log in insert_logs
    )
