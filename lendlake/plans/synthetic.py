"""Seeded synthetic data sized to match the stored tables, for demos and load tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake.operators import synthetic
from lendlake.sources.tables import read_table, read_tables


def assign_library_and_stock(
    spark: SparkSession, data_dir: str, seed: int = synthetic.BOOK_SEED
) -> DataFrame:
    """Randomly assign each book a library and 3 to 10 copies."""
    books, libraries = read_tables(spark, data_dir, "books", "libraries")
    return synthetic.assign_library_and_stock(books.select("book_id"), libraries, seed)


def synthesize_users(
    spark: SparkSession, data_dir: str, seed: int = synthetic.USER_SEED
) -> DataFrame:
    """Generate as many synthetic users as there are real ones, without using any of their data."""
    return synthetic.synthesize_users(
        spark, read_table(spark, data_dir, "users").count(), seed
    )


def synthesize_requests(
    spark: SparkSession, data_dir: str, seed: int = synthetic.USER_SEED
) -> DataFrame:
    """Reassign the feed's requests to random users, to load-test the desk without exposing borrowing history."""
    return synthetic.synthesize_requests(
        *read_tables(spark, data_dir, "desk_events", "users"), seed
    )
