"""Forecast daily requests per category as an exponentially weighted level times weekly seasonality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.columns import coalesce_zero
from lendlake.operators.events import deduplicate_requests
from lendlake.operators.joins import sum_by_book_column

# Half-life of the exponential decay applied to past weeks when estimating the level.
LEVEL_HALF_LIFE_WEEKS = 2
# Each category's weekly seasonality is shrunk towards the global one, with a prior weight of this many requests.
SEASONALITY_PRIOR_REQUESTS = 5_000
BASELINE_DAYS = 28


def daily_demand(events: DataFrame, books: DataFrame) -> DataFrame:
    """Count ``requests`` per category and ``day``. Days without requests are omitted."""
    requests = deduplicate_requests(events.filter(F.isnotnull("ts")))
    dated_requests = requests.withColumns(
        {"day": F.to_date("ts"), "requests": F.lit(1)}
    )
    return sum_by_book_column(
        dated_requests, books, "category_id", ["day"], ["requests"]
    ).filter(F.isnotnull("category_id"))


def forecast(
    demand: DataFrame, categories: DataFrame, first_day: date, horizon_days: int
) -> DataFrame:
    """Compute the daily ``forecast`` per category for ``horizon_days`` days, using demand before ``first_day``.

    The window functions run over only one row per category and weekday.
    """
    age_days = F.datediff(F.lit(first_day), "day") - 1
    history = demand.filter(age_days >= 0)
    decay = 0.5 ** (1 / LEVEL_HALF_LIFE_WEEKS)
    # Days without requests have no row, but count as zero demand from the first recorded day onwards.
    history_days = (history.agg(F.max(age_days)).first()[0] or 0) + 1
    total_weight = sum(decay ** (lag // 7) for lag in range(history_days))
    per_weekday = history.groupBy(
        "category_id", F.dayofweek("day").alias("weekday")
    ).agg(
        F.sum("requests").alias("requests"),
        F.sum(F.col("requests") * F.pow(decay, F.floor(age_days / 7))).alias("recent"),
    )

    def window_sum(column: str, *partition_cols: str):
        return F.sum(column).over(Window.partitionBy(*partition_cols))

    global_share = (window_sum("requests", "weekday") + 1) / (
        window_sum("requests") + 7
    )
    weekday_share = (F.col("requests") + global_share * SEASONALITY_PRIOR_REQUESTS) / (
        window_sum("requests", "category_id") + SEASONALITY_PRIOR_REQUESTS
    )
    weekday_forecasts = (
        categories.select(
            "category_id", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("weekday")
        )
        .join(per_weekday, ["category_id", "weekday"], "left")
        .fillna(0, ["requests", "recent"])
        .withColumn(
            "forecast",
            window_sum("recent", "category_id") / total_weight * 7 * weekday_share,
        )
    )
    horizon = F.sequence(
        F.lit(first_day), F.date_add(F.lit(first_day), horizon_days - 1)
    )
    matching_days = F.filter(horizon, lambda day: F.dayofweek(day) == F.col("weekday"))
    return weekday_forecasts.select(
        "category_id", F.explode(matching_days).alias("day"), "forecast"
    )


def evaluate(
    forecasts: DataFrame, demand: DataFrame, first_day: date
) -> dict[str, float | None]:
    """Compute the total absolute error of the forecasts and of a baseline using each category's recent daily mean."""
    recent_demand = demand.filter(
        F.datediff(F.lit(first_day), "day").between(1, BASELINE_DAYS)
    )
    baselines = recent_demand.groupBy("category_id").agg(
        (F.sum("requests") / BASELINE_DAYS).alias("baseline")
    )
    actual = coalesce_zero("requests")
    joined = forecasts.join(demand, ["category_id", "day"], "left").join(
        baselines, "category_id", "left"
    )
    metrics = joined.agg(
        F.sum(actual).alias("judged_requests"),
        F.sum(F.abs(actual - F.col("forecast"))).alias("model_error"),
        F.sum(F.abs(actual - coalesce_zero("baseline"))).alias("baseline_error"),
    )
    return metrics.first().asDict()
