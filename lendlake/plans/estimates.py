"""Approximate aggregations for queries whose exact results would require shuffling every loan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake.operators import sketches
from lendlake.sources.outputs import OutputFolder
from lendlake.sources.tables import read_table, read_tables


def approx_distinct_borrowers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a borrower sketch per category and month, and estimate distinct borrowers from the stored sketches."""
    output = OutputFolder(spark, out_dir)
    output.replace(
        borrower_sketches=sketches.borrower_sketches(
            *read_tables(spark, data_dir, "loans", "books")
        )
    )
    return sketches.estimate_borrowers(output.read("borrower_sketches"))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of loan duration and hold wait time for each library."""
    return sketches.estimate_duration_quantiles(
        *read_tables(spark, data_dir, "loans", "queues", "books")
    )


def approx_most_requested(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find the heavy hitters: books that account for at least ``share`` of all requests."""
    return sketches.estimate_most_requested(
        read_table(spark, data_dir, "desk_events"), share
    )


def approx_library_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the overlap in borrowers between libraries."""
    return sketches.estimate_library_overlap(
        *read_tables(spark, data_dir, "loans", "books")
    )
