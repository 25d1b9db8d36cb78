"""Borrower profiles, cohort retention and user-level sampling."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.columns import exact_mean, coalesce_zero
from lendlake.functions.draws import seeded_fraction
from lendlake.functions.times import (
    MICROS_PER_HOUR,
    elapsed_micros,
    format_year_month,
    truncate_to_month,
)
from lendlake.operators.joins import with_book
from lendlake.sources.workspace import materialize


def build_borrower_profiles(
    users: DataFrame, loans: DataFrame, queues: DataFrame, books: DataFrame
) -> DataFrame:
    """Build one row per user with activity counts, loan duration, longest gap between loans and top category."""
    # The collect_set is bounded by the number of calendar days, regardless of how many loans a user has.
    loan_stats = loans.groupBy("user_id").agg(
        F.count("*").alias("n_loans"),
        F.max("loan_start").alias("last_loan_start"),
        (exact_mean(elapsed_micros("loan_start", "loan_end")) / MICROS_PER_HOUR).alias(
            "avg_loan_hours"
        ),
        F.sort_array(F.collect_set(F.to_date("loan_start"))).alias("dates"),
    )
    gap_days = F.transform(
        "dates", lambda date, index: F.datediff(date, F.get("dates", index - 1))
    )

    per_category = (
        with_book(loans.groupBy("user_id", "book_id").count(), books, "category_id")
        .groupBy("user_id", "category_id")
        .agg(F.sum("count").alias("loans"), F.count("*").alias("books"))
    )
    top_category_id = F.max(
        F.when(F.isnotnull("category_id"), F.struct("loans", "category_id"))
    )["category_id"]
    preferences = per_category.groupBy("user_id").agg(
        F.sum("books").alias("n_books"), top_category_id.alias("favourite_category_id")
    )
    return (
        users.join(loan_stats, "user_id", "left")
        .join(preferences, "user_id", "left")
        .join(
            queues.groupBy("user_id").agg(F.count("*").alias("n_holds")),
            "user_id",
            "left",
        )
        .fillna(0, ["n_loans", "n_holds", "n_books"])
        .select(
            "user_id",
            "n_loans",
            "n_holds",
            "n_books",
            "last_loan_start",
            "avg_loan_hours",
            F.when(F.col("n_loans") > 1, coalesce_zero(F.array_max(gap_days))).alias(
                "longest_pause_days"
            ),
            "favourite_category_id",
        )
    )


def compute_cohort_retention(loans: DataFrame) -> DataFrame:
    """Compute the share of each monthly cohort of first-time borrowers who borrow in each later month."""
    # Both windows have at most one row per month in each partition, so the partitions stay small.
    user_months = loans.select(
        "user_id", truncate_to_month("loan_start").alias("month")
    ).distinct()
    cohort_counts = (
        user_months.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_size", F.max("active_users").over(Window.partitionBy("cohort"))
        )
    )
    months_since = (
        (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    )
    return cohort_counts.select(
        format_year_month("cohort").alias("cohort"),
        months_since.alias("months_since"),
        "cohort_size",
        "active_users",
        (F.col("active_users") / F.col("cohort_size")).alias("retention"),
    )


def sample_database(
    tables: Mapping[str, DataFrame], rate: float, seed: int
) -> dict[str, DataFrame]:
    """Sample users along with all their loans and holds, and the books, categories and libraries these reference.

    Sampling is deterministic for a given seed and user id, so a lower rate yields a subset of a higher one.
    """
    if not 0 <= rate <= 1:
        raise ValueError(f"rate must be from 0 to 1, not {rate!r}")
    # The same predicate filters loans and holds at the scan, so only sampled rows reach the joins.
    is_sampled = seeded_fraction("user_id", seed, "sample") < rate
    users = tables["users"].filter(is_sampled)

    def filter_to_sampled_users(table: DataFrame) -> DataFrame:
        return (
            table.filter(is_sampled)
            .join(users, "user_id", "left_semi")
            .select(*table.columns)
        )

    def filter_to_referenced(
        table: DataFrame, referencing_df: DataFrame, join_key: str
    ) -> DataFrame:
        return table.join(
            referencing_df.select(join_key).distinct(), join_key, "left_semi"
        ).select(*table.columns)

    loans = filter_to_sampled_users(tables["loans"])
    queues = filter_to_sampled_users(tables["queues"])
    book_ids = loans.select("book_id").unionByName(queues.select("book_id"))
    books = materialize(filter_to_referenced(tables["books"], book_ids, "book_id"))
    return {
        "categories": filter_to_referenced(tables["categories"], books, "category_id"),
        "libraries": filter_to_referenced(tables["libraries"], books, "library_id"),
        "books": books,
        "users": users,
        "queues": queues,
        "loans": loans,
    }


def count_user_activity(
    users: DataFrame, loans: DataFrame, queues: DataFrame
) -> DataFrame:
    """Count each user's loans and holds, both open and closed."""
    return (
        users.select("user_id")
        .join(
            loans.groupBy("user_id").agg(F.count("*").alias("n_loans")),
            "user_id",
            "left",
        )
        .join(
            queues.groupBy("user_id").agg(F.count("*").alias("n_holds")),
            "user_id",
            "left",
        )
        .fillna(0, ["n_loans", "n_holds"])
    )
