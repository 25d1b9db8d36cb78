"""Jobs that train models on earlier history and evaluate them on later data.

Each logs its evaluation metrics and stores them in ``out_dir`` under the metadata key ``<model>:metrics``.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.times import days, instant
from lendlake.models import categories as category_model
from lendlake.models import demand, full_term, hold_wait, segments
from lendlake.models.common import publish_model
from lendlake.models.recommender import Recommender, count_hits
from lendlake.operators.staging import project_catalog
from lendlake.settings import DEFAULT_POLICY, EXPORTED_AT, Policy, require_count
from lendlake.sources.outputs import OutputFolder
from lendlake.sources.tables import read_table, read_tables
from lendlake.sources.workspace import materialize, temporary_steps


@temporary_steps()
def recommend_books(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    split: datetime = datetime(2015, 10, 1),
    k: int = 10,
) -> DataFrame:
    """Recommend unread books to each user who borrowed before ``split``, and count hits against later loans."""
    require_count("k", k)
    loans, books = read_tables(spark, data_dir, "loans", "books")
    is_train = F.col("loan_start") < instant(split)
    recommender = Recommender(loans.filter(is_train), books, k)
    output = OutputFolder(spark, out_dir)
    output.replace(suggestions=recommender.suggestions())
    recommendations = {
        "model_hits": output.read("suggestions"),
        "baseline_hits": recommender.most_popular,
    }
    publish_model(
        output,
        "recommender",
        {
            name: count_hits(df, loans.filter(~is_train))
            for name, df in recommendations.items()
        },
    )
    return output.read("suggestions")


def predict_hold_wait(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    split: datetime = datetime(2015, 9, 1),
) -> DataFrame:
    """Train on holds that ended before ``split``, and predict the wait time of holds placed at or after it."""
    features = materialize(
        hold_wait.build_hold_features(
            *read_tables(spark, data_dir, "queues", "loans", "books")
        )
    )
    train_df = features.filter(
        (F.col("queue_end") < instant(split)) & F.isnotnull("hours")
    )
    model = hold_wait.train(train_df)
    predictions = hold_wait.predict(
        model, features.filter(F.col("queue_start") >= instant(split))
    )
    publish_model(
        OutputFolder(spark, out_dir),
        "hold_wait",
        hold_wait.evaluate(predictions, train_df),
        model,
    )
    return predictions.select("queue_id", "predicted_hours")


def predict_full_term_loans(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    split: datetime = datetime(2015, 10, 1),
    now: datetime = EXPORTED_AT,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Predict the probability that each loan starting at or after ``split`` runs its full term.

    Training and evaluation use only loans whose term has elapsed. More recent loans are right-censored:
    only their early returns are observed, which would bias both.
    """
    features = materialize(
        full_term.build_loan_features(read_table(spark, data_dir, "loans"), policy)
    )
    term_end = F.col("loan_start") + days(policy.term_days)
    model = full_term.train(
        features.filter(
            (term_end < instant(split)) & (F.col("loan_end") < instant(split))
        )
    )
    predictions = model.transform(
        features.filter(F.col("loan_start") >= instant(split))
    )
    metrics = full_term.evaluate(predictions.filter(term_end < instant(now)))
    publish_model(OutputFolder(spark, out_dir), "full_term", metrics, model)
    return predictions.select("loan_id", "probability")


def forecast_category_demand(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_day: date = date(2015, 12, 4),
    horizon_days: int = 28,
) -> DataFrame:
    """Forecast each category's daily requests starting at ``first_day``, using only earlier data."""
    require_count("horizon_days", horizon_days)
    events, books, categories = read_tables(
        spark, data_dir, "desk_events", "books", "categories"
    )
    daily_demand = materialize(demand.daily_demand(events, books))
    output = OutputFolder(spark, out_dir)
    output.replace(
        demand_forecast=demand.forecast(
            daily_demand, categories, first_day, horizon_days
        )
    )
    publish_model(
        output,
        "demand",
        demand.evaluate(output.read("demand_forecast"), daily_demand, first_day),
    )
    return output.read("demand_forecast")


def predict_catalog_category(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a classifier on the stored books, and predict a category for each raw catalog row that has a title.

    The result is empty if no stored book has a known category.
    """
    books, categories, raw_catalog = read_tables(
        spark, data_dir, "books", "categories", "raw_catalog"
    )
    train_df = books.join(categories, "category_id", "left_semi")
    if train_df.isEmpty():
        return spark.createDataFrame(
            [], "src_pos bigint, category_id bigint, confidence double"
        )
    output = OutputFolder(spark, out_dir)
    output.replace(**category_model.train(train_df)._asdict())
    model = category_model.CategoryModel.load(output)
    predictions = materialize(
        category_model.predict(
            model, project_catalog(raw_catalog).filter(F.isnotnull("title"))
        )
    )
    metrics = category_model.evaluate(model, predictions, books, categories)
    publish_model(output, "catalog_category", metrics)
    return predictions.select("src_pos", "category_id", "confidence")


def segment_borrowers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Cluster borrowers into segments by borrowing behavior, and write each segment's size and feature means."""
    features = materialize(
        segments.build_borrower_features(read_table(spark, data_dir, "loans"))
    )
    segmented = segments.assign_segments(features, k, seed)
    OutputFolder(spark, out_dir).replace(segments=segments.describe_segments(segmented))
    return segmented
