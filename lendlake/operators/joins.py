"""Helpers for many-to-one joins whose key is unique on the right and may be heavily skewed on the left.

Only top-k rankings get a broadcast hint, since the books and users tables grow with the loans. Spark
automatically broadcasts any other side that is small enough. Otherwise adaptive query execution (AQE)
splits skewed partitions, and these helpers keep the plan eligible for that optimization.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def upsert_rows(
    target: DataFrame, updates: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into ``target``, matching on ``key_cols`` with null-safe equality."""
    join_condition = [
        F.col(f"stored.{column}").eqNullSafe(F.col(f"changed.{column}"))
        for column in key_cols
    ]
    unchanged = target.alias("stored").join(
        updates.alias("changed"), join_condition, "left_anti"
    )
    return unchanged.unionByName(updates.select(*target.columns))


def symmetric_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows that appear in exactly one of two DataFrames. Neither may contain duplicates."""
    return (
        left.unionByName(right)
        .groupBy(*left.columns)
        .count()
        .filter("count = 1")
        .drop("count")
    )


def with_book(df: DataFrame, books: DataFrame, *columns: str) -> DataFrame:
    """Add the given book columns to each row, null for unknown books."""
    return df.join(books.select("book_id", *columns), "book_id", "left")


def enrich_ranking(ranking: DataFrame, books: DataFrame, *columns: str) -> DataFrame:
    """Add book columns to a top-k ranking (at most ``k`` rows overall or per month) without shuffling the catalog."""
    ranked_books = books.join(
        F.broadcast(ranking.select("book_id")), "book_id", "left_semi"
    )
    return with_book(ranking, F.broadcast(ranked_books), *columns)


def sum_by_book_column(
    df: DataFrame,
    books: DataFrame,
    column: str,
    group_cols: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Sum ``measures`` by ``group_cols`` and a book column, which is null for unknown books.

    Rows are pre-aggregated per book so that popular books do not skew the join.
    """
    sums = [F.sum(name).alias(name) for name in measures]
    per_book = df.groupBy(*group_cols, "book_id").agg(*sums)
    return with_book(per_book, books, column).groupBy(*group_cols, column).agg(*sums)


def with_category(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Add each row's ``category_name``, null if the category is unknown."""
    return df.join(
        categories.select("category_id", "category_name"), "category_id", "left"
    )


def join_summary(
    df: DataFrame, summary: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join to a DataFrame that was already grouped or joined by ``key``.

    AQE splits a skewed join only if both sides come directly from a shuffle. The summary is
    already partitioned by the join key and would not be shuffled, so it is rebalanced first.
    """
    return df.join(summary.hint("rebalance"), key, how)


def join_on_nullable_key(
    df: DataFrame, lookup: DataFrame, key: str, id_col: str
) -> DataFrame:
    """Left join on a key that is mostly null.

    Null keys would all hash to one partition, so those rows are distributed by ``id_col`` and never match.
    """
    join_condition = (F.coalesce(key, id_col) == F.col("_found")) & F.col(
        key
    ).isNotNull()
    return df.join(
        lookup.withColumnRenamed(key, "_found"), join_condition, "left"
    ).drop("_found")
