"""Naive Bayes classifier that predicts a listing's category from the words in its title and author.

The model is stored as two tables and applied with a join, so rare words need not be pruned from the vocabulary.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.columns import coalesce_zero
from lendlake.operators.joins import join_summary
from lendlake.sources.outputs import OutputFolder

SMOOTHING = 0.1


class CategoryModel(NamedTuple):
    """Book counts per ``word`` and category, and the ``n_books`` and ``n_words`` totals per category."""

    category_words: DataFrame
    category_sizes: DataFrame

    @classmethod
    def load(cls, output: OutputFolder) -> CategoryModel:
        return cls(*map(output.read, cls._fields))


def _distinct_words() -> Column:
    text = F.lower(F.concat_ws(" ", "title", "author"))
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0))


def train(books: DataFrame) -> CategoryModel:
    """Fit the model by counting title and author words per ``category_id``."""
    word_counts = (
        books.select("category_id", F.explode(_distinct_words()).alias("word"))
        .groupBy("word", "category_id")
        .count()
    )
    counts_by_category = F.map_from_entries(
        F.collect_list(F.struct("category_id", "count"))
    )
    category_sizes = books.groupBy("category_id").agg(
        F.count("*").alias("n_books"), F.sum(F.size(_distinct_words())).alias("n_words")
    )
    return CategoryModel(
        word_counts.groupBy("word").agg(counts_by_category.alias("books")),
        category_sizes,
    )


def predict(model: CategoryModel, listings: DataFrame) -> DataFrame:
    """Add the predicted ``category_id`` and its ``confidence`` to each listing. ``src_pos`` must be unique."""
    vocab_size = max(model.category_words.count(), 1)
    categories = model.category_sizes.agg(
        F.sort_array(F.collect_list(F.struct("*")))
    ).scalar()
    matched_words = listings.select(
        "src_pos", F.posexplode(_distinct_words()).alias("at", "word")
    ).join(model.category_words, "word")
    # Sort by word position so the floating-point sum is deterministic and identical listings get identical predictions.
    sorted_words = F.array_sort(
        F.collect_list(F.struct("at", "books")),
        lambda left, right: left["at"] - right["at"],
    )
    listing_words = matched_words.groupBy("src_pos").agg(sorted_words.alias("words"))

    def log_likelihood(category: Column) -> Column:
        def add_word_log_prob(acc: Column, word: Column) -> Column:
            word_count = coalesce_zero(
                F.try_element_at(word["books"], category["category_id"])
            )
            return acc + F.log(
                (word_count + SMOOTHING)
                / (category["n_words"] + SMOOTHING * vocab_size)
            )

        return F.aggregate(
            F.coalesce("words", F.array()),
            F.log(category["n_books"]),
            add_word_log_prob,
        )

    scored = listings.join(listing_words, "src_pos", "left").withColumn(
        "categories", categories
    )
    scored = scored.withColumn("scores", F.transform("categories", log_likelihood))
    scored = scored.withColumn("best", F.array_max("scores"))
    best_category_id = F.get(
        "categories", (F.array_position("scores", F.col("best")) - 1).cast("int")
    )["category_id"]
    softmax_denominator = F.aggregate(
        "scores", F.lit(0.0), lambda acc, score: acc + F.exp(score - F.col("best"))
    )
    return scored.select(
        *listings.columns,
        best_category_id.alias("category_id"),
        (1 / softmax_denominator).alias("confidence"),
    )


def evaluate(
    model: CategoryModel,
    predictions: DataFrame,
    books: DataFrame,
    categories: DataFrame,
) -> dict[str, float | None]:
    """Compute model and majority-class baseline accuracy on unseen titles labelled with a known category."""
    ids_by_name = categories.groupBy("category_name").agg(
        F.collect_set("category_id").alias("right_ids")
    )
    new_titles = join_summary(
        predictions, books.select("title").distinct(), "title", "left_anti"
    )
    labelled = join_summary(new_titles, ids_by_name, "category_name")
    majority_category_id = (
        model.category_sizes.orderBy(F.desc("n_books"), "category_id")
        .first()
        .category_id
    )

    def accuracy(predicted_id):
        return F.avg(F.array_contains("right_ids", predicted_id).cast("double"))

    metrics = labelled.agg(
        F.count("*").alias("judged_listings"),
        accuracy(F.col("category_id")).alias("model_accuracy"),
        accuracy(majority_category_id).alias("baseline_accuracy"),
    )
    return metrics.first().asDict()
