"""Approximate aggregations using mergeable, bounded-size sketches that each task builds independently."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.times import elapsed_hours, format_year_month, truncate_to_month
from lendlake.operators.events import is_request
from lendlake.operators.intervals import all_intervals
from lendlake.operators.joins import with_book
from lendlake.operators.ordering import assign_dense_ids
from lendlake.sources.workspace import materialize

# Distinct-count sketches keep 2**14 entries, for a standard error of about 0.8 percent.
SKETCH_LG_SIZE = 14
# Approximate quantiles have a relative rank error of at most 1 / 2,000.
QUANTILE_ACCURACY = 2_000


def borrower_sketches(loans: DataFrame, books: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of borrowers per category and month."""
    return (
        with_book(loans, books, "category_id")
        .groupBy("category_id", truncate_to_month("loan_start").alias("month"))
        .agg(F.hll_sketch_agg("user_id", SKETCH_LG_SIZE).alias("sketch"))
    )


def estimate_borrowers(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct borrowers per category, using only the sketches."""
    cumulative_window = Window.partitionBy("category_id").orderBy("month")
    estimates = sketches.select(
        "category_id",
        "month",
        F.hll_sketch_estimate("sketch").alias("borrowers"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "borrowers_to_date"
        ),
    )
    return estimates.withColumn("month", format_year_month("month"))


def estimate_duration_quantiles(
    loans: DataFrame, queues: DataFrame, books: DataFrame
) -> DataFrame:
    """Estimate the p50, p90 and p99 of loan durations and hold wait times per library, in hours."""
    percentiles = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
    closed_intervals = all_intervals(loans, queues).filter(
        F.col("end_ts") >= F.col("start_ts")
    )
    quantiles = F.percentile_approx(
        elapsed_hours("start_ts", "end_ts"),
        list(percentiles.values()),
        QUANTILE_ACCURACY,
    )
    return (
        with_book(closed_intervals, books, "library_id")
        .groupBy("source", "library_id")
        .agg(F.count("*").alias("n"), quantiles.alias("hours"))
        .select(
            "source",
            "library_id",
            "n",
            *[
                F.col("hours")[index].alias(name)
                for index, name in enumerate(percentiles)
            ],
        )
    )


def estimate_most_requested(events: DataFrame, share: float = 0.001) -> DataFrame:
    """Return the most requested books (heavy hitters) with their estimated request counts.

    Includes every book with at least ``share`` of all requests, and none with less than half that.
    The frequent-items sketch tracks 10 / ``share`` books, so it never undercounts and it overcounts
    by less than 0.3 * ``share`` of the total.
    """
    if not 0.00001 <= share <= 1:
        raise ValueError(f"share must be from 0.00001 to 1, not {share!r}")
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(10 / share)
    requests = (
        events.filter(is_request() & F.isnotnull("book_id"))
        .select("event_id", "book_id")
        .distinct()
    )
    summary = requests.agg(
        F.count("*").alias("total"),
        F.expr(f"approx_top_k(book_id, {top_k}, {max_items_tracked})").alias("leaders"),
    )
    return (
        summary.select("total", F.inline("leaders").alias("book_id", "requests"))
        .filter(F.col("requests") >= F.col("total") * (0.8 * share))
        .drop("total")
    )


def estimate_library_overlap(loans: DataFrame, books: DataFrame) -> DataFrame:
    """Estimate the size of the borrower intersection and union for each pair of libraries that have borrowers."""
    sketches = materialize(
        loans.join(books, "book_id")
        .groupBy("library_id")
        .agg(F.theta_sketch_agg("user_id", SKETCH_LG_SIZE).alias("sketch"))
    )
    indexed_sketches = assign_dense_ids(sketches, ["library_id"], "nth")
    left = indexed_sketches.toDF("library_a", "sketch_a", "nth")
    # Every generated pair is an output row, and pairs are built from one row per library rather than from the loans.
    right = indexed_sketches.filter(F.col("nth") > 1).withColumn(
        "nth", F.explode(F.sequence(F.lit(1), F.col("nth") - 1))
    )
    pairs = left.join(right.toDF("library_b", "sketch_b", "nth"), "nth")
    return pairs.select(
        "library_a",
        "library_b",
        F.theta_sketch_estimate(F.theta_intersection("sketch_a", "sketch_b")).alias(
            "shared_borrowers"
        ),
        F.theta_sketch_estimate(
            F.theta_union("sketch_a", "sketch_b", SKETCH_LG_SIZE)
        ).alias("all_borrowers"),
    )
