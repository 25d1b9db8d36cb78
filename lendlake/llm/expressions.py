"""Column expressions shared by the corpus operators. All of them run in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.columns import ColumnOrName, as_column

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_REPEATS_PER_ARRAY = 65_536


def text_or_empty(text: ColumnOrName = "text") -> Column:
    """Cast to string and replace null with the empty string."""
    return F.coalesce(as_column(text).cast("string"), F.lit(""))


def as_non_nullable(digest: Column) -> Column:
    """Make a digest column non-nullable by replacing null with empty bytes.

    A join on a nullable key pushes a null filter down to the scan, which would hash every text a second time.
    """
    return F.coalesce(digest, F.lit(b""))


def sha256(value: Column) -> Column:
    """Return the 32-byte SHA-256 digest, or empty bytes for null."""
    return as_non_nullable(F.unhex(F.sha2(value, 256)))


def seeded_random_ints(seed: int, count: int) -> list[Column]:
    """Derive up to eight unsigned 32-bit integers from the SHA-256 of ``<seed>:<doc_id>``, treating a null id as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), text_or_empty("doc_id")), 256)
    return [
        F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
        for i in range(count)
    ]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` or its nested lambdas reuse it."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def array_indices(items: Column) -> Column:
    """Return the 0-based indices of an array."""
    return F.transform(items, lambda _, index: index)


def group_consecutive(items: Column, key: Callable[[Column], Column]) -> Column:
    """Split an array into runs of consecutive elements with the same key, in linear time."""

    def split_into_runs(items: Column) -> Column:
        def slice_runs(starts: Column) -> Column:
            return F.transform(
                starts,
                lambda start, i: F.slice(
                    items,
                    start + 1,
                    F.coalesce(F.get(starts, i + 1), F.size(items)) - start,
                ),
            )

        run_starts = F.filter(
            array_indices(items),
            lambda i: (i == 0) | (key(F.get(items, i - 1)) != key(items[i])),
        )
        return let(run_starts, slice_runs)

    return let(items, split_into_runs)


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times with a 0-based ``index_col``, exploding in chunks to limit array size."""
    last_index = F.col(count_col) - 1
    chunk_starts = F.sequence(F.lit(0), last_index, F.lit(_REPEATS_PER_ARRAY))
    chunk_indices = F.sequence(
        F.col(index_col), F.least(F.col(index_col) + _REPEATS_PER_ARRAY - 1, last_index)
    )
    return (
        df.filter(last_index >= 0)
        .withColumn(index_col, F.explode(chunk_starts))
        .withColumn(index_col, F.explode(chunk_indices))
    )
