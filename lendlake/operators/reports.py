"""The fifteen standard reports.

Loans are pre-aggregated before any shuffle, so each task emits a single row even for a best-seller.
Loans of unknown books are kept and grouped under a null name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.columns import exact_mean
from lendlake.functions.times import (
    calendar_days,
    elapsed_micros,
    format_year_month,
    truncate_to_month,
)
from lendlake.operators.joins import (
    enrich_ranking,
    sum_by_book_column,
    union_all,
    with_category,
)
from lendlake.operators.ordering import assign_dense_ids, top_per_group
from lendlake.settings import require_count
from lendlake.sources.workspace import materialize


def count_rows(table: DataFrame) -> DataFrame:
    """Return a table's row count as a single row with a ``count`` column."""
    return table.agg(F.count("*").alias("count"))


def count_loan_days(loans: DataFrame) -> DataFrame:
    """Return the exact number of distinct loan start dates."""
    return loans.agg(F.count_distinct(F.to_date("loan_start")).alias("count"))


def count_authors(books: DataFrame) -> DataFrame:
    """Return the exact number of distinct authors. Different spellings count as different authors."""
    return books.agg(F.count_distinct("author").alias("count"))


def database_overview(
    loans: DataFrame,
    queues: DataFrame,
    users: DataFrame,
    books: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Return the seven summary counts pivoted into a single row."""
    counts = {
        "n_loans": count_rows(loans),
        "n_queues": count_rows(queues),
        "n_users": count_rows(users),
        "n_books": count_rows(books),
        "n_categories": count_rows(categories),
        "n_loan_days": count_loan_days(loans),
        "n_authors": count_authors(books),
    }
    metrics_df = union_all(
        count_df.withColumn("figure", F.lit(name)) for name, count_df in counts.items()
    )
    return metrics_df.agg(
        *[
            F.max(F.when(F.col("figure") == name, F.col("count"))).alias(name)
            for name in counts
        ]
    )


def _count_loans_by(
    loans: DataFrame, books: DataFrame, book_column: str, *by: str
) -> DataFrame:
    return sum_by_book_column(
        loans.withColumn("count", F.lit(1)), books, book_column, by, ["count"]
    )


def _top_k_by_count(df: DataFrame, name_col: str, total_col: str, k: int) -> DataFrame:
    """Return the ``k`` names with the highest total ``count``. Ties are broken by ascending name, nulls last."""
    require_count("k", k)
    return (
        df.groupBy(name_col)
        .agg(F.sum("count").alias(total_col))
        .orderBy(F.desc(total_col), F.asc_nulls_last(name_col))
        .limit(k)
    )


def top_categories(
    loans: DataFrame, books: DataFrame, categories: DataFrame, k: int = 5
) -> DataFrame:
    """Return the category names with the most loans, open or closed."""
    category_counts = with_category(
        _count_loans_by(loans, books, "category_id"), categories
    )
    return _top_k_by_count(category_counts, "category_name", "loan_count", k)


def top_authors(loans: DataFrame, books: DataFrame, k: int = 5) -> DataFrame:
    """Return the authors with the most loans, open or closed."""
    return _top_k_by_count(
        _count_loans_by(loans, books, "author"), "author", "loan_count", k
    )


def largest_categories(
    books: DataFrame, categories: DataFrame, k: int = 5
) -> DataFrame:
    """Return the category names with the most catalog rows."""
    return _top_k_by_count(
        with_category(books.groupBy("category_id").count(), categories),
        "category_name",
        "count",
        k,
    )


def loan_duration_stats(loans: DataFrame) -> DataFrame:
    """Return the mean, minimum and maximum duration of closed loans, in calendar days."""
    duration = calendar_days("loan_start", "loan_end")
    return loans.filter(F.col("loan_end").isNotNull()).agg(
        F.avg(duration).alias("average_duration"),
        F.min(duration).alias("minimum_duration"),
        F.max(duration).alias("maximum_duration"),
    )


def queue_wait_stats(queues: DataFrame) -> DataFrame:
    """Return the mean, minimum and maximum wait time of closed holds, in microseconds."""
    closed_holds = queues.filter(F.col("queue_end").isNotNull())
    wait_times = closed_holds.select(
        elapsed_micros("queue_start", "queue_end").alias("wait")
    )
    return wait_times.agg(
        exact_mean("wait").alias("average"),
        F.min("wait").alias("minimum"),
        F.max("wait").alias("maximum"),
    )


def longest_borrowed_books(
    loans: DataFrame, books: DataFrame, k: int = 10
) -> DataFrame:
    """Return the books with the highest mean closed-loan duration, in microseconds. Ties are broken by ascending id."""
    require_count("k", k)
    sort_order = [F.desc("avg_loan_duration"), "book_id"]
    top_books = (
        loans.filter(F.col("loan_end").isNotNull())
        .groupBy("book_id")
        .agg(
            exact_mean(elapsed_micros("loan_start", "loan_end")).alias(
                "avg_loan_duration"
            )
        )
        .orderBy(*sort_order)
        .limit(k)
    )
    enriched_df = enrich_ranking(top_books, books, "title", "author")
    return (
        enriched_df.select("book_id", "title", "author", "avg_loan_duration")
        .orderBy(*sort_order)
        .limit(k)
    )


def count_monthly_book_loans(loans: DataFrame) -> DataFrame:
    """Count loans per book and ``month`` (the month's first day). Also supports streaming DataFrames."""
    return loans.groupBy(
        truncate_to_month("loan_start").alias("month"), "book_id"
    ).count()


def monthly_chart(counts: DataFrame, key: str, k: int) -> DataFrame:
    """Return the top ``k`` rows by count for each month. Ties are broken by descending key, nulls first."""
    return top_per_group(
        counts, ["month"], [F.desc("count"), F.desc_nulls_first(key)], k
    )


def monthly_top_book(loans: DataFrame, books: DataFrame) -> DataFrame:
    """Return the most borrowed book for each month that has loans."""
    top_per_month = enrich_ranking(
        monthly_chart(count_monthly_book_loans(loans), "book_id", 1), books, "title"
    )
    return top_per_month.select(
        format_year_month("month").alias("date"), "title", "count"
    ).orderBy("date")


def monthly_top_category(
    loans: DataFrame, books: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return the most borrowed category for each month that has loans."""
    category_counts = _count_loans_by(
        loans.withColumn("month", truncate_to_month("loan_start")),
        books,
        "category_id",
        "month",
    )
    top_per_month = with_category(
        monthly_chart(category_counts, "category_id", 1), categories
    )
    return top_per_month.select(
        format_year_month("month").alias("date"), "category_name", "count"
    ).orderBy("date")


def rank_by_month(loans: DataFrame) -> DataFrame:
    """Return each borrowed book's rank within each month, along with its rank in the previous calendar month."""
    counts = materialize(count_monthly_book_loans(loans))
    ranked_df = assign_dense_ids(
        counts, ["count", "book_id"], "rank", by=["month"], descending=True
    )
    # Each book has one row per month, so a window partition is bounded by the number of months.
    book_window = Window.partitionBy("book_id").orderBy("month")
    previous_rank = F.when(
        F.lag("month").over(book_window) == F.add_months("month", -1),
        F.lag("rank").over(book_window),
    )
    return ranked_df.select(
        format_year_month("month").alias("date"),
        "book_id",
        "count",
        F.col("rank").cast("int"),
        previous_rank.cast("int").alias("previous_rank"),
    )
