"""Predict whether a loan will be kept for the full term, based on the return history of its user and book."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.times import days, elapsed_hours
from lendlake.models.common import build_constant_model
from lendlake.operators.intervals import with_prior_totals
from lendlake.settings import DEFAULT_POLICY, Policy

# Pseudo-count for smoothing per-user and per-book rates. The prior matters less as observed returns accumulate.
PRIOR_RETURN_COUNT = 3
PRIOR_FULL_TERM_RATE = 1 / 3
PRIOR_TERM_FRACTION = 2 / 3

_FEATURES = [
    "user_log_odds",
    "user_term_used",
    "book_log_odds",
    "book_term_used",
    "from_hold",
]


def is_full_term(policy: Policy) -> Column:
    """Return whether a loan lasted at least the full term, or null if it is still open."""
    return F.col("loan_end") >= F.col("loan_start") + days(policy.term_days)


def build_loan_features(loans: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Build each loan's ``label`` (null while open) and point-in-time features from returns strictly before its start."""
    returns = loans.filter(F.col("loan_end") >= F.col("loan_start")).select(
        F.col("loan_id").alias("row_id"),
        "user_id",
        "book_id",
        F.col("loan_end").alias("ts"),
        F.lit(1).alias("returned"),
        is_full_term(policy).cast("int").alias("full"),
        F.least(
            F.floor(elapsed_hours("loan_start", "loan_end")), F.lit(policy.term_hours)
        ).alias("hours"),
    )

    def build_history_features(entity: str, *extra_cols: str | Column) -> DataFrame:
        loan_starts = loans.select(
            "loan_id", f"{entity}_id", F.col("loan_start").alias("ts"), *extra_cols
        )
        totals = with_prior_totals(
            loan_starts,
            "loan_id",
            returns,
            f"{entity}_id",
            ["returned", "full", "hours"],
        )
        smoothed_count = F.col("returned") + PRIOR_RETURN_COUNT
        full_term_rate = (
            F.col("full") + PRIOR_RETURN_COUNT * PRIOR_FULL_TERM_RATE
        ) / smoothed_count
        term_fraction = (
            F.col("hours") / policy.term_hours
            + PRIOR_RETURN_COUNT * PRIOR_TERM_FRACTION
        ) / smoothed_count
        features = {
            f"{entity}_log_odds": F.log(full_term_rate / (1 - full_term_rate)),
            f"{entity}_term_used": term_fraction,
        }
        return totals.withColumns(features).drop(
            f"{entity}_id", "ts", "returned", "full", "hours"
        )

    loan_cols = [
        F.isnotnull("queue_id").alias("from_hold"),
        is_full_term(policy).cast("double").alias("label"),
    ]
    return build_history_features("user", "loan_start", "loan_end", *loan_cols).join(
        build_history_features("book"), "loan_id"
    )


def train(training_data: DataFrame) -> PipelineModel:
    """Fit a logistic regression on labelled ``build_loan_features`` rows. Predict the prior if either class is missing."""
    if training_data.select("label").distinct().count() < 2:
        return build_constant_model(probability=PRIOR_FULL_TERM_RATE)
    assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    # With so few features, iteratively reweighted least squares needs far fewer passes than a gradient-based solver.
    regression = GeneralizedLinearRegression(
        family="binomial", predictionCol="probability", regParam=1e-4, tol=1e-3
    )
    return Pipeline(stages=[assembler, regression]).fit(training_data)


def evaluate(predictions: DataFrame) -> dict[str, float | None]:
    """Compute ROC AUC over the labelled rows. The AUC is None unless both classes are present."""
    labelled = predictions.filter(F.isnotnull("label"))
    n_labelled, n_positive = labelled.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(labelled)
        if 0 < n_positive < n_labelled
        else None
    )
    return {"judged_loans": n_labelled, "area_under_roc": auc}
