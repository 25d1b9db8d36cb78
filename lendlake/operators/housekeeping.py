"""Table maintenance: selecting rows to archive and deduplicating user accounts."""

from __future__ import annotations

from datetime import datetime
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.times import instant, format_year_month
from lendlake.operators.intervals import all_intervals
from lendlake.operators.joins import join_summary, join_on_nullable_key
from lendlake.settings import Policy


def assign_hold_archive_month(
    queues: DataFrame, loans: DataFrame, cutoff: datetime
) -> DataFrame:
    """Add ``archive_month`` to each hold, or null if the hold stays in the live table.

    A hold and the loans that reference it are archived together once all have finished, under the latest end month.
    """
    all_finished = F.bool_and(_is_finished("loan", cutoff)).alias("_finished")
    loan_summary = (
        loans.filter(F.isnotnull("queue_id"))
        .groupBy("queue_id")
        .agg(all_finished, F.max("loan_end").alias("_last_end"))
    )
    is_archivable = _is_finished("queue", cutoff) & F.coalesce("_finished", F.lit(True))
    month = F.when(
        is_archivable, format_year_month(F.greatest("queue_end", "_last_end"))
    ).alias("archive_month")
    return queues.join(loan_summary, "queue_id", "left").select(*queues.columns, month)


def assign_loan_archive_month(
    loans: DataFrame, holds: DataFrame, cutoff: datetime
) -> DataFrame:
    """Add ``archive_month`` to each loan, using its hold's month from ``assign_hold_archive_month``.

    A loan without a matching hold uses its own end month if it finished by ``cutoff``.
    """
    hold_months = holds.select("queue_id", F.struct("archive_month").alias("_hold"))
    finished_without_hold = F.isnull("_hold") & _is_finished("loan", cutoff)
    month = F.when(finished_without_hold, format_year_month("loan_end")).otherwise(
        F.col("_hold.archive_month")
    )
    return join_on_nullable_key(loans, hold_months, "queue_id", "loan_id").select(
        *loans.columns, month.alias("archive_month")
    )


def _is_finished(prefix: str, cutoff: datetime) -> Column:
    return F.isnotnull(f"{prefix}_end") & (
        F.greatest(f"{prefix}_start", f"{prefix}_end") <= instant(cutoff)
    )


def find_duplicate_accounts(users: DataFrame) -> DataFrame:
    """Map each duplicate account's ``user_id`` to ``kept_user_id``, the lowest id with the same email.

    Matching ignores leading and trailing spaces and ASCII case. Blank emails never match.
    """
    normalized_email = F.translate(F.trim("email"), ascii_uppercase, ascii_lowercase)
    accounts = users.select("user_id", normalized_email.alias("email")).filter(
        F.col("email") != ""
    )
    email_groups = accounts.groupBy("email").agg(
        F.min("user_id").alias("kept_user_id"), F.count("*").alias("accounts")
    )
    matched = join_summary(accounts, email_groups.filter("accounts > 1"), "email")
    return matched.filter("user_id <> kept_user_id").select("user_id", "kept_user_id")


def remap_duplicate_users(
    df: DataFrame, duplicates: DataFrame, column: str = "user_id"
) -> DataFrame:
    """Replace each duplicate user id in ``column`` with the canonical id from ``duplicates``."""
    joined = df.join(duplicates.toDF(column, "_kept"), column, "left")
    return joined.withColumn(column, F.coalesce("_kept", column)).select(*df.columns)


def compute_account_totals(
    users: DataFrame,
    merged_accounts: DataFrame,
    loans: DataFrame,
    queues: DataFrame,
    policy: Policy,
) -> DataFrame:
    """Count loans and holds per account and flag accounts whose open loans and holds exceed the loan cap.

    Accounts in ``merged_accounts`` report the totals of their canonical account.
    """
    is_loan = F.col("source") == "loan"
    totals = (
        all_intervals(loans, queues)
        .groupBy(F.col("user_id").alias("kept_user_id"))
        .agg(
            F.count_if(is_loan).alias("n_loans"),
            F.count_if(~is_loan).alias("n_holds"),
            (F.count_if(F.isnull("end_ts")) > policy.loan_cap).alias("over_limit"),
        )
    )
    accounts = merged_accounts.unionByName(
        users.selectExpr("user_id", "user_id AS kept_user_id")
    )
    account_totals = join_summary(accounts, totals, "kept_user_id", "left").select(
        "user_id", *totals.columns
    )
    return account_totals.fillna({"n_loans": 0, "n_holds": 0, "over_limit": False})
