"""Book recommendations based on each user's category and author preferences.

Every book belongs to three groups, keyed by ``kind`` and ``shelf``: all books, its category and its
author. Within a group, a book scores the user's affinity for the group times the book's share of
the group's borrowers, weighted by group type. Its final score is the maximum over its groups. A
user's top k unread books are therefore always among the top k unread books of one of their groups,
so the result is exact without computing item-item pairs or truncating the loan history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.operators.joins import join_summary, with_book
from lendlake.operators.ordering import assign_dense_ids, top_per_group
from lendlake.session import shuffle_partitions
from lendlake.sources.workspace import materialize

# Score weight for each group type.
GROUP_WEIGHTS = {"all": 0.5, "category": 1.0, "author": 0.3}
# Added to each group's borrower count so that the only book of a rarely read author does not get a 100% share.
SHRINKAGE = 20

_GROUP_KEYS = ["kind", "shelf"]
_RANKS_PER_ROW = 1_000


class Recommender:
    """Top-k recommender fitted on a set of loans. Candidates are the known books that appear in those loans."""

    def __init__(self, loans: DataFrame, books: DataFrame, k: int = 10) -> None:
        self.k = k
        interactions = with_book(
            loans.select("user_id", "book_id").distinct(),
            books,
            "category_id",
            "author",
        )
        self._reads = materialize(interactions)
        unpivot_expr = "stack(3, 'all', '', 'category', string(category_id), 'author', author) AS (kind, shelf)"
        self._shelved = self._reads.selectExpr("*", unpivot_expr).filter(
            F.isnotnull("shelf")
        )
        self._charts = materialize(self._chart_shelves())

    def suggestions(self) -> DataFrame:
        """Return up to ``k`` top-scoring unread candidates per user: user_id, rank, book_id, score."""
        candidates = self._offers(self._shelved)
        return self._best_unread(
            candidates.groupBy("user_id", "book_id").agg(F.max("score").alias("score"))
        )

    @property
    def most_popular(self) -> DataFrame:
        """Popularity baseline: the ``k`` unread candidates with the most borrowers, per user."""
        return self._best_unread(
            self._offers(self._shelved.filter(F.col("kind") == "all"))
        )

    def _chart_shelves(self) -> DataFrame:
        """Compute each candidate's popularity rank (``place``) and ``share`` of borrowers within each of its groups."""
        counts = (
            self._shelved.filter(F.isnotnull("author"))
            .groupBy(*_GROUP_KEYS, "book_id")
            .count()
        )
        counts = materialize(counts.withColumn("behind", -F.col("count")))
        totals = (
            counts.groupBy(*_GROUP_KEYS)
            .agg((F.sum("count") + SHRINKAGE).alias("total"))
            .hint("rebalance")
        )
        ranked = assign_dense_ids(
            counts, ["behind", "book_id"], "place", by=_GROUP_KEYS
        ).join(totals, _GROUP_KEYS)
        return ranked.select(
            *_GROUP_KEYS,
            "place",
            "book_id",
            (F.col("count") / F.col("total")).alias("share"),
        )

    def _offers(self, group_interactions: DataFrame) -> DataFrame:
        """Generate scored candidates that include each user's top ``k`` unread books in each group.

        If a user has read n books in a group, their top ``k`` unread books are within its first n + ``k`` ranks.
        Ranks are exploded in two steps, with a repartition in between, to avoid skew from heavy readers.
        """
        affinities = group_interactions.groupBy("user_id", *_GROUP_KEYS).agg(
            F.count("*").alias("n_read")
        )
        affinities = join_summary(
            affinities, self._reads.groupBy("user_id").count(), "user_id"
        )
        max_rank = F.col("n_read") + self.k
        ranks = (
            affinities.withColumn(
                "first",
                F.explode(F.sequence(F.lit(1), max_rank, F.lit(_RANKS_PER_ROW))),
            )
            .repartition(
                shuffle_partitions(group_interactions.sparkSession),
                "user_id",
                *_GROUP_KEYS,
                "first",
            )
            .withColumn(
                "place",
                F.explode(
                    F.sequence(
                        "first", F.least(max_rank, F.col("first") + _RANKS_PER_ROW - 1)
                    )
                ),
            )
        )
        weight = F.coalesce(
            *[
                F.when(F.col("kind") == kind, weight)
                for kind, weight in GROUP_WEIGHTS.items()
            ]
        )
        # Force a sort-merge join: Spark's size estimate ignores the explode, so it might otherwise broadcast the ranks.
        candidates = ranks.join(self._charts.hint("merge"), [*_GROUP_KEYS, "place"])
        return candidates.withColumn(
            "score", weight * F.col("n_read") / F.col("count") * F.col("share")
        )

    def _best_unread(self, candidates: DataFrame) -> DataFrame:
        unread = candidates.join(self._reads, ["user_id", "book_id"], "left_anti")
        top_k = top_per_group(unread, ["user_id"], [F.desc("score"), "book_id"], self.k)
        return top_k.select("user_id", "rank", "book_id", "score")


def count_hits(recommendations: DataFrame, holdout_loans: DataFrame) -> int:
    """Count the recommendations that the user later borrowed."""
    borrowed = holdout_loans.select("user_id", "book_id").distinct()
    return recommendations.join(borrowed, ["user_id", "book_id"], "left_semi").count()
