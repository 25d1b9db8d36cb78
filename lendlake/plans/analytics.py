"""Analytics jobs for collection planning and borrower behavior."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake.operators import borrowers, networks, usage
from lendlake.operators.readership import CoBorrowingIndex
from lendlake.settings import DEFAULT_PERIOD, Period
from lendlake.sources.tables import read_table, read_tables


def daily_circulation(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute daily activity and backlog per library."""
    return usage.compute_daily_circulation(
        *read_tables(spark, data_dir, "loans", "queues", "books", "libraries"), period
    )


def circulation_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up loans and borrowers by library, category and month, with all subtotals."""
    return usage.build_circulation_rollup(
        *read_tables(spark, data_dir, "loans", "books")
    )


def category_demand_vs_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's share of loans with its share of the catalog."""
    return usage.compare_category_demand_to_size(
        *read_tables(spark, data_dir, "categories", "books", "loans")
    )


def book_utilization(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute utilization and peak demand per book to identify overstocked and understocked titles."""
    return usage.compute_book_utilization(
        *read_tables(spark, data_dir, "books", "loans", "queues"), period
    )


def stockout_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each book's out-of-stock periods and count the holds placed during each."""
    return usage.find_stockout_periods(
        *read_tables(spark, data_dir, "books", "loans", "queues")
    )


def wait_by_queue_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hold wait times by initial queue position."""
    return usage.compute_wait_by_queue_position(read_table(spark, data_dir, "queues"))


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count request outcomes per month and library."""
    return usage.count_request_outcomes(
        *read_tables(spark, data_dir, "desk_events", "loans", "queues", "books")
    )


def borrower_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize borrowing activity with one row per user."""
    return borrowers.build_borrower_profiles(
        *read_tables(spark, data_dir, "users", "loans", "queues", "books")
    )


def borrower_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each monthly cohort of new borrowers."""
    return borrowers.compute_cohort_retention(read_table(spark, data_dir, "loans"))


def co_borrowed_books(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` co-borrowed books for each book."""
    return networks.co_borrowed_books(
        CoBorrowingIndex(read_table(spark, data_dir, "loans")), k
    )


def book_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster books into communities by borrower overlap."""
    return networks.book_communities(
        CoBorrowingIndex(read_table(spark, data_dir, "loans"))
    )


def book_influence_rank(
    spark: SparkSession, data_dir: str, damping: float = 0.85
) -> DataFrame:
    """Score books by PageRank over borrowers' book-to-book transitions."""
    return networks.compute_book_page_rank(
        read_table(spark, data_dir, "loans"), damping
    )


def handover_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace chains of loans in which a copy passes directly from one borrower to the next."""
    return networks.handover_chains(read_table(spark, data_dir, "loans"))
