"""Merging incoming batches into stored tables and detecting duplicate books."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.columns import first_matching_label
from lendlake.functions.text import normalize_text
from lendlake.operators.constraints import breaks
from lendlake.operators.joins import join_summary
from lendlake.operators.ordering import assign_dense_ids, dedup_keep_first, get_max_id
from lendlake.operators.staging import (
    clean_catalog,
    encode_dimension,
    extract_dimension,
)
from lendlake.operators.synthetic import BOOK_SEED, assign_library_and_stock
from lendlake.schema import BOOKS, RAW_CATALOG, RAW_USERS, USERS, Table
from lendlake.sources.workspace import materialize


class CatalogMergeResult(NamedTuple):
    """Categories to append, books to upsert and rejected rows to quarantine."""

    new_categories: DataFrame
    changed_books: DataFrame
    rejected: DataFrame


class UserMergeResult(NamedTuple):
    """Users to upsert and rejected rows to quarantine."""

    changed_users: DataFrame
    rejected: DataFrame


def _get_rejected_rows(table: Table, df: DataFrame) -> DataFrame:
    reason = first_matching_label(
        {"missing": breaks(table, "not_null"), "too_long": breaks(table, "length")}
    )
    return df.filter(breaks(table)).withColumn("reject_reason", reason)


def _get_updated_rows(
    target: DataFrame, source: DataFrame, join_key: str, value_cols: list[str]
) -> DataFrame:
    """Return the target rows whose ``value_cols`` differ in the source, with the source values applied."""
    source_values = source.select(join_key, F.struct(*value_cols).alias("delivered"))
    changed = target.join(source_values, join_key).filter(
        F.struct(*value_cols) != F.col("delivered")
    )
    return changed.withColumns(
        {name: F.col(f"delivered.{name}") for name in value_cols}
    ).select(*target.columns)


def _inserts(
    target: DataFrame, source: DataFrame, join_key: str, id_col: str
) -> DataFrame:
    """Return the source rows with no match in the target, with new ids assigned in source order."""
    unmatched = materialize(
        source.join(target.select(join_key).distinct(), join_key, "left_anti")
    )
    return assign_dense_ids(
        unmatched, ["src_pos"], id_col, after=get_max_id(target, id_col)
    )


def _changes(table: Table, updated: DataFrame, inserted: DataFrame) -> DataFrame:
    def with_action(df: DataFrame, action: str) -> DataFrame:
        return table.conform(df).withColumn("action", F.lit(action))

    return materialize(
        with_action(updated, "updated").unionByName(with_action(inserted, "inserted"))
    )


def merge_catalog(
    raw_catalog: DataFrame,
    books: DataFrame,
    categories: DataFrame,
    libraries: DataFrame,
    seed: int = BOOK_SEED,
) -> CatalogMergeResult:
    """Compute the changes from an incoming catalog batch, matching on exact title.

    Matched books get the incoming author and category and keep their library and stock. Unmatched titles
    are inserted with a randomly assigned library and stock. Each changed book is tagged with its ``action``.
    """
    listings = materialize(clean_catalog(raw_catalog))
    source = listings.filter(~breaks(RAW_CATALOG))

    existing_categories = categories.groupBy("category_name").agg(
        F.min("category_id").alias("category_id")
    )
    # Books may reference ids that are missing from the category table. New categories must not reuse those ids.
    last_id = get_max_id(
        categories.select("category_id").unionByName(books.select("category_id")),
        "category_id",
    )
    unmatched = join_summary(source, existing_categories, "category_name", "left_anti")
    new_categories = extract_dimension(
        unmatched, "category_name", "category_id", after=last_id
    )

    source = encode_dimension(
        source,
        materialize(existing_categories.unionByName(new_categories)),
        "category_name",
    )
    updated = _get_updated_rows(books, source, "title", ["author", "category_id"])
    inserted = assign_library_and_stock(
        _inserts(books, source, "title", "book_id"), libraries, seed
    )
    return CatalogMergeResult(
        new_categories,
        _changes(BOOKS, updated, inserted),
        _get_rejected_rows(RAW_CATALOG, listings),
    )


def merge_users(raw_users: DataFrame, users: DataFrame) -> UserMergeResult:
    """Compute the changes from an incoming user batch, matching on exact email and keeping each email's first valid row."""
    valid = raw_users.filter(~breaks(RAW_USERS)).select("src_pos", "email", "user_name")
    source = materialize(dedup_keep_first(valid, ["email"], ["src_pos"]))
    updated = _get_updated_rows(users, source, "email", ["user_name"])
    inserted = _inserts(users, source, "email", "user_id")
    return UserMergeResult(
        _changes(USERS, updated, inserted), _get_rejected_rows(RAW_USERS, raw_users)
    )


def with_merge_action(merged: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Mark each row of a merged table as ``inserted``, ``updated`` or ``unchanged``."""
    return merged.join(changes.select(key, "action"), key, "left").fillna(
        "unchanged", "action"
    )


def work_key() -> Column:
    """Build a match key from the normalized title and author, separated by a newline, which neither can contain."""
    return F.concat_ws("\n", normalize_text("title"), normalize_text("author"))


def find_duplicate_works(books: DataFrame) -> DataFrame:
    """Find books with the same title and author as another, ignoring case, whitespace and Unicode form."""
    keyed_books = materialize(
        books.select(
            "book_id", "library_id", "total_quantity", work_key().alias("work")
        )
    )
    duplicate_works = (
        keyed_books.groupBy("work")
        .agg(
            F.min("book_id").alias("work_id"),
            F.count("*").alias("listings"),
            F.count_distinct("library_id").alias("n_libraries"),
            F.sum("total_quantity").alias("copies"),
        )
        .filter(F.col("listings") > 1)
    )
    return join_summary(
        keyed_books.select("work", "book_id"), duplicate_works, "work"
    ).drop("work")
