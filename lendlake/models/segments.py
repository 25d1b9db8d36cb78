"""Borrower segmentation using k-means on loan count, mean loan duration and the share of loans from holds."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.columns import exact_mean
from lendlake.functions.times import MICROS_PER_DAY, elapsed_micros
from lendlake.settings import require_count

# K-means can converge to a poor local optimum, so fit with multiple seeds and keep the lowest-cost model.
NUM_INITIALIZATIONS = 2
# Convergence threshold for centroid movement, in standard deviations.
TOLERANCE = 0.01
# Spark requires an iteration limit. This one is never reached, so fitting always runs to convergence.
_NO_LIMIT = 2**31 - 1


def build_borrower_features(loans: DataFrame) -> DataFrame:
    """Aggregate returned loans per user: count, mean duration in days and the share that came from holds."""
    return (
        loans.filter(F.col("loan_end") >= F.col("loan_start"))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_loans"),
            (
                exact_mean(elapsed_micros("loan_start", "loan_end")) / MICROS_PER_DAY
            ).alias("avg_days"),
            (F.count("queue_id") / F.count("*")).alias("hold_share"),
        )
    )


def assign_segments(
    borrower_features: DataFrame, k: int = 5, seed: int = 42
) -> DataFrame:
    """Add a ``segment`` from 0 to ``k`` - 1. Features are standardised, with the loan count log-transformed first."""
    require_count("k", k, minimum=2)
    feature_cols = [F.log("n_loans"), F.col("avg_days"), F.col("hold_share")]
    stats = [
        F.struct(F.avg(col), F.stddev_pop(col), F.min(col) < F.max(col))
        for col in feature_cols
    ]
    count, *stats = borrower_features.agg(F.count("*"), *stats).first()
    if count == 0:
        return borrower_features.withColumn("segment", F.lit(0))
    scaled_cols = [
        (col - mean) / stddev if has_variance else F.lit(0.0)
        for col, (mean, stddev, has_variance) in zip(feature_cols, stats)
    ]
    points = borrower_features.withColumn(
        "features", array_to_vector(F.array(*scaled_cols))
    )

    kmeans = KMeans(k=k, tol=TOLERANCE, maxIter=_NO_LIMIT, predictionCol="segment")
    models = [
        kmeans.fit(points, {kmeans.seed: seed + run})
        for run in range(NUM_INITIALIZATIONS)
    ]
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(points)
        .drop("features")
    )


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Return the user count and mean feature values for each segment."""
    return segmented.groupBy("segment").agg(
        F.count("*").alias("users"),
        F.avg(F.log("n_loans")).alias("log_loans"),
        *[F.avg(name).alias(name) for name in ("n_loans", "avg_days", "hold_share")],
    )
