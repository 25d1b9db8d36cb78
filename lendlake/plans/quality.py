"""Data quality jobs: schema and constraint validation, and audits of the history against the lending rules."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lendlake.operators import audits, constraints, merges
from lendlake.operators.joins import union_all
from lendlake.operators.staging import project_catalog
from lendlake.schema import RAW_TABLES, STORED_TABLES, TABLES
from lendlake.settings import DEFAULT_POLICY, EXPORTED_AT, Policy
from lendlake.sources.outputs import OutputFolder
from lendlake.sources.tables import read_tables_by_name, read_table, read_tables

log = logging.getLogger(__name__)


class CheckFailed(Exception):
    """Raised when a check run with ``must_pass`` fails. ``findings`` holds the violations."""

    def __init__(self, check_name: str, findings: DataFrame) -> None:
        super().__init__(f"{check_name} failed")
        self.findings = findings


def _record_check_result(
    output: OutputFolder, check_name: str, findings: DataFrame, must_pass: bool
) -> None:
    passed = findings.isEmpty()
    with output.step() as step:
        step.marks[f"{check_name}_passed"] = passed
    log.log(
        logging.INFO if passed else logging.WARNING,
        "%s %s",
        check_name,
        "passed" if passed else "failed",
    )
    if must_pass and not passed:
        raise CheckFailed(check_name, findings)


def validate_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    must_pass: bool = False,
) -> DataFrame:
    """Count the violations of every constraint on the six tables, and write the report.

    A missing or mistyped column raises ``SchemaMismatch``. The result is logged and stored under the
    folder's metadata key ``validation_passed``. With ``must_pass``, any violation raises ``CheckFailed``.
    """
    tables = read_tables_by_name(spark, data_dir, STORED_TABLES, strict=True)
    output = OutputFolder(spark, out_dir)
    output.replace(validation=constraints.count_violations(tables).hint("rebalance"))
    report = output.read("validation")
    _record_check_result(
        output, "validation", report.filter("violations > 0"), must_pass
    )
    return report


def reconcile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    must_pass: bool = False,
) -> DataFrame:
    """Write and return all outstanding items. Reconciliation passes if there are none.

    The result is logged and stored under the folder's metadata key ``reconciliation_passed``. With
    ``must_pass``, any finding raises ``CheckFailed``.
    """
    output = OutputFolder(spark, out_dir)
    output.replace(
        reconciliation=audits.reconcile(
            *read_tables(spark, data_dir, "books", "loans", "queues")
        )
    )
    findings = output.read("reconciliation")
    _record_check_result(output, "reconciliation", findings, must_pass)
    return findings


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in required columns of the raw inputs. Missing-value markers in the catalog count as null."""
    inputs = read_tables_by_name(spark, data_dir, RAW_TABLES)
    inputs["raw_catalog"] = project_catalog(inputs["raw_catalog"])
    return union_all(
        constraints.check_not_null(table, inputs[name])
        for name, table in RAW_TABLES.items()
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored and raw rows that violate a uniqueness constraint on an id, name or email."""
    unique_keys = [
        (name, column)
        for name, table in STORED_TABLES.items()
        for column in table.unique
    ]
    unique_keys += [
        ("raw_users", "email"),
        ("raw_holds", "src_pos"),
        ("raw_loans", "src_pos"),
    ]
    tables = read_tables_by_name(spark, data_dir, {name for name, _ in unique_keys})
    return union_all(
        constraints.check_unique(TABLES[name], tables[name], column)
        for name, column in unique_keys
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows whose foreign key references a missing parent row."""
    tables = read_tables_by_name(spark, data_dir, STORED_TABLES)
    return union_all(
        constraints.check_foreign_key(table, tables[name], column, tables[parent])
        for name, table in STORED_TABLES.items()
        for column, parent in table.parents.items()
    )


def check_value_rules(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find negative quantities, incorrect due times and returns outside the loan term."""
    return constraints.check_value_rules(
        *read_tables(spark, data_dir, "books", "loans"), policy
    )


def check_text_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strings in stored and raw tables that exceed the schema's maximum length."""
    tables = read_tables_by_name(
        spark, data_dir, [name for name, table in TABLES.items() if table.texts]
    )
    return union_all(
        constraints.check_length(TABLES[name], df) for name, df in tables.items()
    )


def audit_user_limits(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find when users had more loans and holds than the policy allows."""
    return audits.audit_user_limits(
        *read_tables(spark, data_dir, "loans", "queues"), policy
    )


def audit_double_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate loans recorded under a new id."""
    return audits.audit_double_entries(read_table(spark, data_dir, "loans"))


def audit_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between holds and the loans that fulfill them."""
    return audits.audit_handovers(*read_tables(spark, data_dir, "loans", "queues"))


def audit_queue_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find holds that were fulfilled out of queue order."""
    return audits.audit_queue_order(*read_tables(spark, data_dir, "queues", "loans"))


def audit_feed_returns(
    spark: SparkSession, data_dir: str, until: datetime = EXPORTED_AT
) -> DataFrame:
    """Find loans whose return differs between the event feed and the loan table."""
    return audits.audit_feed_returns(
        *read_tables(spark, data_dir, "desk_events", "loans"), until
    )


def duplicate_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate works in the catalog, including spelling variants."""
    return merges.find_duplicate_works(read_table(spark, data_dir, "books"))
