"""Validate schema constraints, which Parquet does not enforce.

The ``check_*`` functions list violating rows, ``count_violations`` counts them per rule, and
``validate_batch`` determines which rows of a batch can be inserted into a table. As in SQL, a null
violates only a ``not_null`` rule.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from lendlake.functions.columns import (
    any_of,
    finite_or_null,
    matching_labels,
    coalesce_zero,
)
from lendlake.functions.text import too_long
from lendlake.functions.times import days
from lendlake.operators.joins import join_summary, join_on_nullable_key, union_all
from lendlake.operators.pruning import BatchKeys
from lendlake.schema import BOOKS, LOANS, MAX_TEXT_LENGTH, STORED_TABLES, Table
from lendlake.settings import DEFAULT_POLICY, Policy

# Domains for key usages: each table (for its row-level violations) and each unique column (for values held or referenced).
_KEY_DOMAINS = [
    *STORED_TABLES,
    *(column for table in STORED_TABLES.values() for column in table.unique),
]
_KEY_ROLES = [
    "holders",
    *(name for name, table in STORED_TABLES.items() if table.parents),
]


class Rule(NamedTuple):
    """A column constraint: ``not_null``, ``length``, ``check``, ``unique`` or ``foreign_key``."""

    kind: str
    column: str

    def __str__(self) -> str:
        return f"{self.kind}:{self.column}"


def build_row_rules(table: Table) -> dict[Rule, Column]:
    """Map each row-level rule to the condition under which it is violated."""
    return {
        **{Rule("not_null", name): F.isnull(name) for name in table.required},
        **{Rule("length", name): too_long(name) for name in table.texts},
        **{
            Rule("check", name): ~F.expr(predicate)
            for name, predicate in table.checks.items()
        },
    }


def breaks(table: Table, kind: str | None = None) -> Column:
    """Return whether a row violates any rule from ``build_row_rules``, optionally filtered by ``kind``. Never null."""
    conditions = [
        condition
        for rule, condition in build_row_rules(table).items()
        if kind in (None, rule.kind)
    ]
    return F.coalesce(any_of(conditions), F.lit(False))


def _violation_columns(table: Table, column: str | Column) -> list[Column]:
    return [
        F.lit(table.name).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col(table.key).alias("row_id"),
    ]


def check_not_null(table: Table, df: DataFrame) -> DataFrame:
    """Return one row per required value that is null or not finite. Duplicate rows are reported once."""
    missing = {
        name: F.isnull(
            finite_or_null(name) if table.columns[name] == DoubleType() else name
        )
        for name in table.required
    }
    return (
        df.filter(any_of(missing.values()))
        .select(*_violation_columns(table, F.explode(matching_labels(missing))))
        .distinct()
    )


def check_length(table: Table, df: DataFrame) -> DataFrame:
    """Return one row per text value longer than ``MAX_TEXT_LENGTH``, with its length in code points."""
    lengths = df.select(
        table.key, *[F.char_length(name).alias(name) for name in table.texts]
    )
    unpivoted = lengths.unpivot(table.key, table.texts, "text", "n_chars")
    return unpivoted.filter(F.col("n_chars") > MAX_TEXT_LENGTH).select(
        *_violation_columns(table, F.col("text")), "n_chars"
    )


def _find_duplicate_values(table: Table, df: DataFrame, column: str) -> DataFrame:
    return (
        df.filter(F.isnotnull(column))
        .groupBy(column)
        .agg(F.count("*").alias("occurrences"), F.min(table.key).alias("first_row_id"))
        .filter(F.col("occurrences") > 1)
    )


def check_unique(table: Table, df: DataFrame, column: str) -> DataFrame:
    """Return one row per id with a duplicate value in ``column``, including the first occurrence."""
    duplicates = _find_duplicate_values(table, df, column)
    if column != table.key:
        duplicates = join_summary(df.select(table.key, column), duplicates, column)
    return duplicates.select(
        *_violation_columns(table, column), "occurrences", "first_row_id"
    )


def _find_orphan_keys(df: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    key_counts = (
        df.filter(F.isnotnull(column))
        .groupBy(column)
        .agg(F.count("*").alias("occurrences"))
    )
    return key_counts.join(parent, column, "left_anti")


def check_foreign_key(
    table: Table, df: DataFrame, column: str, parent: DataFrame
) -> DataFrame:
    """Return one violation per row whose non-null foreign key ``column`` has no match in ``parent``."""
    orphans = df.filter(F.isnotnull(column)).join(parent, column, "left_anti")
    return orphans.select(
        *_violation_columns(table, column), F.col(column).alias("missing_id")
    )


def check_predicates(
    table: Table, df: DataFrame, predicates: Mapping[str, Column]
) -> DataFrame:
    """Return one violation per row and named predicate that evaluates to false. A null result passes."""
    violations = {name: ~predicate for name, predicate in predicates.items()}
    return df.filter(any_of(violations.values())).select(
        F.lit(table.name).alias("table_name"),
        F.explode(matching_labels(violations)).alias("rule"),
        F.col(table.key).alias("row_id"),
    )


def check_value_rules(
    books: DataFrame, loans: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report books with negative stock, and loans with an invalid due time or an end time outside their term."""
    book_rules = {"negative_quantity": F.expr(BOOKS.checks["total_quantity"])}
    loan_rules = {
        "due_not_after_start": F.expr(LOANS.checks["loan_due"]),
        f"due_not_{policy.term_days}_days": F.col("loan_due")
        == F.col("loan_start") + days(policy.term_days),
        "end_outside_term": F.expr(LOANS.checks["loan_end"]),
    }
    return check_predicates(BOOKS, books, book_rules).unionByName(
        check_predicates(LOANS, loans, loan_rules)
    )


def count_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the number of violating rows for each constraint of the six tables.

    Each table is scanned once. A row emits one *key usage* per unique-column value and foreign key, plus one for
    its row-level violations. A single aggregation counts the usages of each value by table, pre-aggregating hot keys
    before the shuffle. A value is a duplicate if several rows hold it, and an orphan if it is referenced but not held.
    """
    key_usages = union_all(
        _extract_key_usages(table, tables[name])
        for name, table in STORED_TABLES.items()
    )
    role_counts = [
        F.expr(f"count_if(role = {role}) AS n_{name}")
        for role, name in enumerate(_KEY_ROLES)
    ]
    violations = (
        key_usages.groupBy("topic", "id", "text")
        .agg(*role_counts)
        .filter(f"n_holders <> 1 OR topic < {len(STORED_TABLES)}")
    )

    stack_rows = []
    for name, table in STORED_TABLES.items():
        count_specs = {
            rule: (name, f"bit_get(id, {bit}) = 1", "holders")
            for bit, rule in enumerate(build_row_rules(table))
        }
        count_specs |= {
            Rule("unique", column): (column, "n_holders > 1", "holders")
            for column in table.unique
        }
        count_specs |= {
            Rule("foreign_key", column): (column, "n_holders = 0", name)
            for column in table.parents
        }
        for rule, (domain, condition, role) in count_specs.items():
            total = f"sum(n_{role}) FILTER (WHERE topic = {_KEY_DOMAINS.index(domain)} AND {condition})"
            stack_rows.append(
                f"'{name}', '{rule.kind}', '{rule.column}', coalesce({total}, 0)"
            )
    counts_per_rule = F.expr(f"stack({len(stack_rows)}, {', '.join(stack_rows)})")
    return violations.agg(
        counts_per_rule.alias("table_name", "rule", "column_name", "violations")
    )


def _extract_key_usages(table: Table, df: DataFrame) -> DataFrame:
    """Return key usages as ``topic``, ``role`` and an ``id`` or ``text``. Row-level violations are a bitmask in ``id``."""

    def build_usage_expr(domain: str, role: str, column: str) -> str:
        id_expr, text_expr = (
            ("NULL", column) if column in table.texts else (column, "NULL")
        )
        tag_fields = (
            f"{_KEY_DOMAINS.index(domain)} AS topic, {_KEY_ROLES.index(role)} AS role"
        )
        return f"struct({tag_fields}, bigint({id_expr}) AS id, string({text_expr}) AS text)"

    violation_mask = sum(
        F.when(condition, 2**bit).otherwise(0)
        for bit, condition in enumerate(build_row_rules(table).values())
    )
    usage_exprs = [build_usage_expr(table.name, "holders", "nullif(_broken, 0)")]
    usage_exprs += [
        build_usage_expr(column, "holders", column) for column in table.unique
    ]
    usage_exprs += [
        build_usage_expr(column, table.name, column) for column in table.parents
    ]
    key_usages = df.withColumn("_broken", violation_mask).selectExpr(
        f"inline(array({', '.join(usage_exprs)}))"
    )
    return key_usages.filter("id IS NOT NULL OR text IS NOT NULL")


def prune_stored_keys(
    table: Table, batch: DataFrame, stored: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Prune ``stored``, without a shuffle, to a small superset of the keys that the batch holds or references.

    ``validate_batch`` gives the same results on the pruned keys, and its shuffles then scale with the batch, not the store.
    """
    batch_keys = BatchKeys(batch, [*table.unique, *table.parents])
    parent_keys = {
        parent: batch_keys.narrow(stored[parent].select(column), column)
        for column, parent in table.parents.items()
    }
    existing_keys = [
        batch_keys.narrow(stored[table.name].select(column), column)
        for column in table.unique
    ]
    return {
        **parent_keys,
        table.name: reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), existing_keys
        ),
    }


def validate_batch(
    table: Table, batch: DataFrame, stored: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a ``broken_rules`` column listing the constraints each row would violate if inserted.

    ``stored`` contains the parent tables, and the table itself if it has rows. On a uniqueness conflict, a stored
    row always takes precedence. Within the batch the lowest id does, and rows that share an id all fail.
    """
    violations = build_row_rules(table)
    df = batch
    for column in table.unique:
        key_values = batch.select(
            column, F.col(table.key).alias("_id"), F.lit(False).alias("_stored")
        )
        if table.name in stored:
            existing_keys = stored[table.name].select(
                column, F.lit(True).alias("_stored")
            )
            key_values = key_values.unionByName(existing_keys, allowMissingColumns=True)
        winner_id = (
            F.lit(None)
            if column == table.key
            else F.when(~F.max("_stored"), F.min("_id"))
        )
        conflicts = (
            key_values.filter(F.isnotnull(column))
            .groupBy(column)
            .agg(
                F.count("*").alias(f"_claims_{column}"),
                winner_id.cast("long").alias(f"_winner_{column}"),
            )
            .filter(F.col(f"_claims_{column}") > 1)
        )
        df = join_summary(df, conflicts, column, "left")
        is_winner = F.col(table.key).eqNullSafe(F.col(f"_winner_{column}"))
        violations[Rule("unique", column)] = (
            F.isnotnull(f"_claims_{column}") & ~is_winner
        )
    for column, parent in table.parents.items():
        parent_keys = stored[parent].select(
            column, F.lit(True).alias(f"_known_{column}")
        )
        df = join_on_nullable_key(df, parent_keys, column, table.key)
        violations[Rule("foreign_key", column)] = F.isnotnull(column) & F.isnull(
            f"_known_{column}"
        )
    violated_rules = matching_labels(
        {str(rule): condition for rule, condition in violations.items()}
    )
    return df.select(*batch.columns, violated_rules.alias("broken_rules"))


def is_valid_row() -> Column:
    """Return whether a row from ``validate_batch`` has no violations."""
    return F.size("broken_rules") == 0
