"""General-purpose column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def coalesce_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), as_column(value))


def exact_mean(integer_col: ColumnOrName) -> Column:
    """Average integers using decimal arithmetic to avoid overflow and dependence on row order."""
    return F.avg(as_column(integer_col).cast("decimal(30,10)")).cast("double")


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. Returns false if there are no conditions."""
    return reduce(operator.or_, conditions, F.lit(False))


def to_indicator_columns(conditions: Mapping[str, Column]) -> dict[str, Column]:
    """Convert each condition to a summable indicator column: 1 if true, otherwise 0."""
    return {
        name: F.when(condition, 1).otherwise(0)
        for name, condition in conditions.items()
    }


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true. Null conditions are treated as false."""
    return F.array_compact(
        F.array(*[F.when(condition, label) for label, condition in conditions.items()])
    )


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the first label whose condition is true, or null if none match."""
    return F.coalesce(
        *[F.when(condition, label) for label, condition in conditions.items()]
    )
