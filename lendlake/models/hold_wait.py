"""Predict the wait time of a new hold from the queue length and stock when it is placed.

With n holds ahead and q copies, a hold waits about (n + 1) / q loan durations. The variance grows
with the wait, so the regression uses a square-root transform to stabilise it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.times import elapsed_hours
from lendlake.models.common import build_constant_model
from lendlake.operators.intervals import (
    all_intervals,
    intervals_to_deltas,
    with_prior_totals,
)
from lendlake.operators.joins import with_book

_FEATURES = {
    "root_turns": "sqrt((n_holds + 1) / copies)",
    "root_overdraft": "sqrt(greatest(n_loans - copies, 0) / copies)",
    "idle_share": "greatest(copies - n_loans, 0) / copies",
    "scarcity": "1 / sqrt(copies)",
}


def build_hold_features(
    queues: DataFrame, loans: DataFrame, books: DataFrame
) -> DataFrame:
    """Build each hold's wait time in ``hours`` and point-in-time features from activity strictly before its start."""
    holds = queues.select(
        "queue_id", "book_id", F.col("queue_start").alias("ts"), "queue_end"
    )
    holds_with_counts = with_prior_totals(
        holds,
        "queue_id",
        intervals_to_deltas(all_intervals(loans, queues)),
        "book_id",
        ["n_loans", "n_holds"],
    )
    # For unknown books, fall back to the number of open loans as the copy count.
    copies = F.greatest(F.coalesce("total_quantity", "n_loans"), F.lit(1))
    return (
        with_book(holds_with_counts, books, "total_quantity")
        .withColumn("copies", copies)
        .select(
            "queue_id",
            F.col("ts").alias("queue_start"),
            "queue_end",
            F.when(
                F.col("queue_end") >= F.col("ts"), elapsed_hours("ts", "queue_end")
            ).alias("hours"),
            *[F.expr(sql_expr).alias(name) for name, sql_expr in _FEATURES.items()],
        )
    )


def train(training_data: DataFrame) -> PipelineModel:
    """Fit a linear regression on ``build_hold_features`` rows with non-null ``hours``. Predict zero if there are none."""
    if training_data.isEmpty():
        return build_constant_model(prediction=0.0)
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    regression = LinearRegression(solver="normal", regParam=0.001)
    return Pipeline(stages=[assembler, regression]).fit(
        training_data.withColumn("label", F.sqrt("hours"))
    )


def predict(model: PipelineModel, holds: DataFrame) -> DataFrame:
    """Add ``predicted_hours`` to the output of ``build_hold_features``."""
    sqrt_hours = F.greatest("prediction", F.lit(0.0))
    return model.transform(holds).select(
        *holds.columns, (sqrt_hours * sqrt_hours).alias("predicted_hours")
    )


def evaluate(
    predictions: DataFrame, training_data: DataFrame
) -> dict[str, float | None]:
    """Compute the mean absolute error in hours of the model and of a baseline that predicts the training median."""
    median = (
        training_data.agg(F.percentile_approx("hours", 0.5, 100_000)).first()[0] or 0.0
    )
    hours = F.col("hours")
    metrics = predictions.agg(
        F.count(hours).alias("judged_holds"),
        F.avg(F.abs(hours - F.col("predicted_hours"))).alias("model_error_hours"),
        F.avg(F.abs(hours - median)).alias("baseline_error_hours"),
    )
    return metrics.first().asDict()
