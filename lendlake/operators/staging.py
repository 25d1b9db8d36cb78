"""Staging transformations from raw inputs to the stored table schemas.

Raw records are ordered by, and reference each other by, their 0-based ``src_pos``. Stored ids are that
position plus 1, so foreign keys stay valid without a lookup and ids do not depend on which rows are rejected.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.columns import finite_or_null, coalesce_zero
from lendlake.functions.text import null_if_missing_marker
from lendlake.functions.times import (
    add_micros,
    hours_to_micros,
    hours_to_timestamp,
    instant,
)
from lendlake.operators.history import snapshot_as_of, with_due_date
from lendlake.operators.ordering import (
    assign_dense_ids,
    join_by_position,
    dedup_keep_first,
    with_running_aggregates,
)
from lendlake.operators.synthetic import BOOK_SEED, with_random_id
from lendlake.schema import LOANS, QUEUES, RAW_CATALOG, USERS
from lendlake.settings import DEFAULT_PERIOD, DEFAULT_POLICY, Period, Policy
from lendlake.sources.workspace import materialize


def project_catalog(raw_catalog: DataFrame) -> DataFrame:
    """Select position, author, title and category name, replacing missing-value markers with null."""
    return raw_catalog.select(
        "src_pos",
        *[null_if_missing_marker(name).alias(name) for name in RAW_CATALOG.texts],
    )


def clean_catalog(raw_catalog: DataFrame) -> DataFrame:
    """Drop rows without an author, then deduplicate by title, keeping the first occurrence."""
    return dedup_keep_first(
        project_catalog(raw_catalog).filter(F.isnotnull("author")),
        ["title"],
        ["src_pos"],
    )


def extract_dimension(
    df: DataFrame, value_column: str, id_column: str, after: int = 0
) -> DataFrame:
    """Build a dimension table from a column's distinct non-null values.

    Ids start at ``after`` + 1 and follow the order of each value's first ``src_pos``.
    """
    first_seen = materialize(
        df.filter(F.isnotnull(value_column))
        .groupBy(value_column)
        .agg(F.min("src_pos").alias("src_pos"))
    )
    return assign_dense_ids(first_seen, ["src_pos"], id_column, after=after).select(
        id_column, value_column
    )


def encode_dimension(
    df: DataFrame, dimension: DataFrame, value_column: str
) -> DataFrame:
    """Look up the dimension id for each row's value. Null values get a null id."""
    return df.join(dimension, value_column, "left")


def to_one_based_ids(df: DataFrame) -> DataFrame:
    """Convert every ``*_id`` column from a 0-based position to a 1-based id."""
    return df.withColumns(
        {name: F.col(name) + 1 for name in df.columns if name.endswith("_id")}
    )


def stage_categories(catalog: DataFrame) -> DataFrame:
    """Extract the category dimension from a cleaned catalog."""
    return extract_dimension(catalog, "category_name", "category_id")


def stage_books(
    catalog: DataFrame,
    categories: DataFrame,
    raw_stock: DataFrame,
    libraries: DataFrame,
    seed: int = BOOK_SEED,
) -> DataFrame:
    """Build book rows from a cleaned catalog, retaining ``src_pos`` and ``category_name``.

    Stock is joined by position: the nth catalog row takes its id and quantity from the nth stock row.
    """
    stock = to_one_based_ids(
        raw_stock.withColumnsRenamed(
            {"src_pos": "book_id", "available_quantity": "total_quantity"}
        )
    )
    catalog_with_stock = join_by_position(catalog, "src_pos", stock, "book_id")
    encoded_books = encode_dimension(catalog_with_stock, categories, "category_name")
    return with_random_id(encoded_books, "src_pos", libraries, "library_id", seed)


def stage_users(raw_users: DataFrame) -> DataFrame:
    """Assign 1-based ids to the raw users, leaving text columns unchanged."""
    return USERS.conform(
        to_one_based_ids(raw_users.withColumnRenamed("src_pos", "user_id"))
    )


def _stage_activity(
    raw_df: DataFrame,
    id_column: str,
    start_column: str,
    end_column: str,
    period: Period,
) -> DataFrame:
    records = to_one_based_ids(
        raw_df.distinct().withColumnRenamed("src_pos", id_column)
    )
    timestamped = records.withColumns(
        {
            name: hours_to_timestamp(name, period.origin)
            for name in (start_column, end_column)
        }
    )
    return snapshot_as_of(timestamped, start_column, end_column, period.cutoff)


def stage_holds(raw_holds: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Deduplicate raw holds, convert hours to timestamps and snapshot as of the period cutoff."""
    return QUEUES.conform(
        _stage_activity(raw_holds, "queue_id", "queue_start", "queue_end", period)
    )


def stage_loans(
    raw_loans: DataFrame,
    period: Period = DEFAULT_PERIOD,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Deduplicate raw loans, convert hours to timestamps, snapshot as of the period cutoff and add due dates."""
    typed_loans = raw_loans.withColumn(
        "queue_id", finite_or_null("queue_id").try_cast("long")
    )
    return LOANS.conform(
        with_due_date(
            _stage_activity(typed_loans, "loan_id", "loan_start", "loan_end", period),
            policy,
        )
    )


def gaps_to_timestamps(
    arrivals: DataFrame, origin: datetime = DEFAULT_PERIOD.origin
) -> DataFrame:
    """Convert inter-arrival ``gap_hours`` to arrival timestamps. Null, negative and non-finite gaps count as 0.

    Gaps are summed as integer microseconds to avoid accumulating floating-point error.
    """
    gap_micros = coalesce_zero(
        F.when(finite_or_null("gap_hours") > 0, hours_to_micros("gap_hours"))
    )
    offsets = with_running_aggregates(
        arrivals.select("src_pos", gap_micros.alias("gap")),
        ["src_pos"],
        sums={"offset": "gap"},
    )
    return offsets.select(
        "src_pos", add_micros(instant(origin), "offset").alias("arrived_at")
    )
