"""The standard reports, available individually or as a published suite."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.operators import reports
from lendlake.operators.joins import union_all
from lendlake.sources.outputs import OutputFolder
from lendlake.sources.tables import read_table, read_tables, register_views


class _ReportSpec(NamedTuple):
    operator: Callable[..., DataFrame]
    tables: tuple[str, ...]
    headline: str


_SUITE = {
    "count_loans": _ReportSpec(reports.count_rows, ("loans",), "sum(count)"),
    "count_queues": _ReportSpec(reports.count_rows, ("queues",), "sum(count)"),
    "count_users": _ReportSpec(reports.count_rows, ("users",), "sum(count)"),
    "count_books": _ReportSpec(reports.count_rows, ("books",), "sum(count)"),
    "count_categories": _ReportSpec(reports.count_rows, ("categories",), "sum(count)"),
    "count_loan_days": _ReportSpec(reports.count_loan_days, ("loans",), "sum(count)"),
    "count_authors": _ReportSpec(reports.count_authors, ("books",), "sum(count)"),
    "top_categories": _ReportSpec(
        reports.top_categories, ("loans", "books", "categories"), "sum(loan_count)"
    ),
    "top_authors": _ReportSpec(
        reports.top_authors, ("loans", "books"), "sum(loan_count)"
    ),
    "loan_duration_stats": _ReportSpec(
        reports.loan_duration_stats, ("loans",), "max(average_duration)"
    ),
    "monthly_top_book": _ReportSpec(
        reports.monthly_top_book, ("loans", "books"), "sum(count)"
    ),
    "monthly_top_category": _ReportSpec(
        reports.monthly_top_category, ("loans", "books", "categories"), "sum(count)"
    ),
    "largest_categories": _ReportSpec(
        reports.largest_categories, ("books", "categories"), "sum(count)"
    ),
    "longest_borrowed_books": _ReportSpec(
        reports.longest_borrowed_books, ("loans", "books"), "max(avg_loan_duration)"
    ),
    "queue_wait_stats": _ReportSpec(
        reports.queue_wait_stats, ("queues",), "max(average)"
    ),
}


def report_suite(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    names: Sequence[str] = tuple(_SUITE),
) -> DataFrame:
    """Publish the named reports (all by default), and return each one's row count and headline metric.

    Each report is written to its own Parquet folder, and all previous results are replaced in one step.
    The input tables remain registered as views for ``spark.sql``.
    """
    unknown = sorted(set(names) - set(_SUITE))
    if unknown or not names:
        raise ValueError(
            f"unknown reports {unknown}; choose one or more of {list(_SUITE)}"
        )
    selected = {name: _SUITE[name] for name in names}
    tables = register_views(
        spark,
        data_dir,
        {table for report in selected.values() for table in report.tables},
    )
    output = OutputFolder(spark, out_dir)
    output.replace(
        **{
            name: report.operator(*map(tables.get, report.tables))
            for name, report in selected.items()
        }
    )
    return union_all(
        output.read(name).agg(
            F.lit(name).alias("report"),
            F.count("*").alias("row_count"),
            F.expr(report.headline).cast("double").alias("headline"),
        )
        for name, report in selected.items()
    )


def count_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all loans, including open ones."""
    return reports.count_rows(read_table(spark, data_dir, "loans"))


def count_queues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all holds, including open ones."""
    return reports.count_rows(read_table(spark, data_dir, "queues"))


def count_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the registered users."""
    return reports.count_rows(read_table(spark, data_dir, "users"))


def count_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the books in the catalog, regardless of their number of copies."""
    return reports.count_rows(read_table(spark, data_dir, "books"))


def count_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the categories."""
    return reports.count_rows(read_table(spark, data_dir, "categories"))


def count_loan_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct loan start dates."""
    return reports.count_loan_days(read_table(spark, data_dir, "loans"))


def count_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct authors in the catalog."""
    return reports.count_authors(read_table(spark, data_dir, "books"))


def database_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row of summary counts for the database."""
    return reports.database_overview(
        *read_tables(spark, data_dir, "loans", "queues", "users", "books", "categories")
    )


def top_categories(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Name the most borrowed categories."""
    return reports.top_categories(
        *read_tables(spark, data_dir, "loans", "books", "categories"), k
    )


def top_authors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` authors by loan count."""
    return reports.top_authors(*read_tables(spark, data_dir, "loans", "books"), k)


def loan_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, minimum and maximum duration of closed loans, in calendar days."""
    return reports.loan_duration_stats(read_table(spark, data_dir, "loans"))


def monthly_top_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's most borrowed book."""
    return reports.monthly_top_book(*read_tables(spark, data_dir, "loans", "books"))


def monthly_top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's most borrowed category."""
    return reports.monthly_top_category(
        *read_tables(spark, data_dir, "loans", "books", "categories")
    )


def largest_categories(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` categories by number of books."""
    return reports.largest_categories(
        *read_tables(spark, data_dir, "books", "categories"), k
    )


def longest_borrowed_books(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top ``k`` books by average loan duration."""
    return reports.longest_borrowed_books(
        *read_tables(spark, data_dir, "loans", "books"), k
    )


def queue_wait_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, minimum and maximum wait time of closed holds, in microseconds."""
    return reports.queue_wait_stats(read_table(spark, data_dir, "queues"))


def rank_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full monthly ranking of books, with each book's rank in the previous month."""
    return reports.rank_by_month(read_table(spark, data_dir, "loans"))
