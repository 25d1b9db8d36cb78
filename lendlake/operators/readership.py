"""Exact shared-borrower counts for pairs of books, without a self-join on heavy readers' books.

An ordinary reader has a bounded number of books, so their pairs grow linearly with the loans. A heavy
reader, such as a shared account, may cover most of the catalog and is never exploded into pairs. Instead:

* Books with the same set of heavy readers form a *group*. They are equivalent with respect to heavy
  readers, so a caller needs to consider only a few books per group.
* Groups are hash-partitioned into bands, and each pair of bands is a *tile* processed by one task. A
  pair's count is complete within its tile, so each tile is immediately reduced to the few relevant
  pairs. No other pair is ever shuffled or written.
* If two groups share two heavy readers, one of those is not the heaviest reader of either group. A group
  is therefore replicated only to the tiles of its other readers, however many bands the heaviest spans.
* A candidate that must share n readers appears in at least one posting list (a reader's groups in a
  band) outside the n - 1 longest. Those lists are only probed for candidates from the shorter ones, and
  generate no pairs themselves (prefix filtering).

Every reader is counted in full. The thresholds below affect only the execution strategy.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.columns import coalesce_zero
from lendlake.operators.joins import join_summary
from lendlake.session import shuffle_partitions
from lendlake.sources.shipping import distribute_package
from lendlake.sources.workspace import materialize

HEAVY_READER_THRESHOLD = 64
READS_PER_BAND = 1_000_000
# Scanning a posting list of up to this many groups costs no more than probing it.
SHORT_SHELF = 256


def alias_as_other(rows: DataFrame) -> DataFrame:
    """Prefix every column with ``other_``, for the right side of a self-join."""
    return rows.toDF(*[f"other_{name}" for name in rows.columns])


class Tile:
    """An inverted index of the heavy reads in two bands. ``ids`` (sorted) and ``borrowers`` are indexed by group."""

    def __init__(self, reads: pd.DataFrame) -> None:
        reads = reads.sort_values("group_id")
        self.ids, first_indices, group_indices = np.unique(
            reads["group_id"], return_index=True, return_inverse=True
        )
        self.borrowers = reads["borrowers"].to_numpy()[first_indices]
        self._shelves = {
            key: group_indices[rows]
            for key, rows in reads.groupby(["user_id", "band"]).indices.items()
        }
        self._reads = reads.assign(number=group_indices)

    def overlaps(
        self, get_min_shared: Callable[[int, np.ndarray], int]
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each group with its sorted matches in the other band and their shared-reader counts.

        A match must share at least 2 readers, or more if ``get_min_shared`` requires it. That callback receives
        the group and the shared-reader counts of the candidates from its short posting lists.
        """
        for group, reads in groupby(self._reads.itertuples(), lambda read: read.number):
            keys = ((read.user_id, read.other_band) for read in reads)
            posting_lists = sorted(
                (self._shelves[key] for key in keys if key in self._shelves), key=len
            )
            if len(posting_lists) < 2:
                continue
            n_scanned = max(1, bisect_right(posting_lists, SHORT_SHELF, key=len))
            candidates, shared_counts = _count_shelves(posting_lists, n_scanned)
            min_shared = max(2, get_min_shared(group, shared_counts))
            if len(posting_lists) - n_scanned >= min_shared:
                candidates, shared_counts = _count_shelves(
                    posting_lists, len(posting_lists) - min_shared + 1
                )
            if shared_counts.max() >= min_shared:
                yield group, candidates[shared_counts >= min_shared], shared_counts[
                    shared_counts >= min_shared
                ]


def _count_shelves(
    shelves: list[np.ndarray], listed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the groups in the first ``listed`` sorted posting lists, and each group's count across all lists."""
    candidates, shared_counts = np.unique(
        np.concatenate(shelves[:listed]), return_counts=True
    )
    for posting_list in shelves[listed:]:
        shared_counts += (
            posting_list[
                np.searchsorted(posting_list, candidates).clip(
                    max=len(posting_list) - 1
                )
            ]
            == candidates
        )
    return candidates, shared_counts


class CoBorrowingIndex:
    """An index of distinct user-book pairs (reads) for counting shared borrowers.

    Attributes:
        books: ``book_id``, its number of ``borrowers``, its ``heaviest`` heavy reader (null if it has
            none) and ``group_id``, the lowest book id in its group (its own id if it has no heavy reader).
        grouped_books: the books that have a heavy reader.
    """

    def __init__(
        self, loans: DataFrame, heavy_reader_threshold: int = HEAVY_READER_THRESHOLD
    ) -> None:
        # Pair generation outputs far more rows than it reads, so its partitions must not be sized by their input.
        self._tasks = shuffle_partitions(loans.sparkSession)
        reads = loans.select("user_id", "book_id").distinct()
        reads = materialize(
            join_summary(
                reads,
                reads.groupBy("user_id").agg(F.count("*").alias("shelf")),
                "user_id",
            )
        )
        is_heavy = F.col("shelf") > heavy_reader_threshold
        self._ordinary_reads = reads.where(~is_heavy & (F.col("shelf") > 1))
        self._heavy_reads = reads.where(is_heavy).select("book_id", "user_id")

        # An order-independent 128-bit fingerprint of a set of readers of any size.
        fingerprint = F.struct(
            *[
                F.bit_xor(F.when(is_heavy, F.xxhash64(F.lit(salt), "user_id")))
                for salt in (0, 1)
            ]
        )
        books = reads.groupBy("book_id").agg(
            F.count("*").alias("borrowers"),
            F.count_if(is_heavy).alias("heavy_readers"),
            F.max(F.when(is_heavy, F.struct("shelf", "user_id"))).alias("heaviest"),
            fingerprint.alias("readers"),
        )
        grouped_df = books.where(F.isnotnull("heaviest"))
        grouped_df = join_summary(
            grouped_df,
            grouped_df.groupBy("readers").agg(F.min("book_id").alias("group_id")),
            "readers",
        )
        ungrouped_df = books.where(F.isnull("heaviest")).withColumn(
            "group_id", F.col("book_id")
        )
        self.books = materialize(grouped_df.unionByName(ungrouped_df).drop("readers"))
        self.grouped_books = self.books.where(F.isnotnull("heaviest"))

    def linked_groups(
        self,
        groups: DataFrame,
        select_pairs: Callable[[Tile], Iterable[tuple[int, int, int]]],
    ) -> DataFrame:
        """Return the group pairs that ``select_pairs`` keeps from each tile.

        ``groups`` holds one representative book per group to match, with the schema of ``grouped_books``.
        The result has ``group_id``, ``other_group_id`` and the number of ``shared`` heavy readers.
        """
        distribute_package(groups.sparkSession)
        groups = groups.where(F.col("heavy_readers") >= 2)
        n_reads = groups.agg(coalesce_zero(F.sum("heavy_readers"))).first()[0]
        n_bands = max(math.isqrt(2 * self._tasks), math.ceil(n_reads / READS_PER_BAND))
        reads = (
            self._heavy_reads.withColumnRenamed("book_id", "group_id")
            .join(groups, "group_id")
            .select(
                "group_id",
                "borrowers",
                "user_id",
                F.col("heaviest.user_id").alias("heaviest"),
                F.pmod(F.xxhash64("group_id"), F.lit(n_bands)).alias("band"),
            )
        )
        # Replicate a read only to tiles where its reader also has a group in the other band. A group's heaviest
        # reader is added only to the tiles that its other readers reach.
        reader_bands = reads.select(
            "user_id", F.col("band").alias("other_band")
        ).distinct()
        non_heaviest_reads = join_summary(
            reads.where("user_id <> heaviest"), reader_bands, "user_id"
        )
        replicated_reads = non_heaviest_reads.union(
            non_heaviest_reads.withColumn("user_id", F.col("heaviest")).distinct()
        ).drop("heaviest")
        tiled_reads = replicated_reads.withColumn(
            "tile",
            F.least("band", "other_band") * n_bands + F.greatest("band", "other_band"),
        )

        def match_tile(rows: pd.DataFrame) -> pd.DataFrame:
            tile = Tile(rows)
            left_indices, right_indices, shared_counts = (
                np.array(list(select_pairs(tile)), np.int64).reshape(-1, 3).T
            )
            return pd.DataFrame(
                {
                    "group_id": tile.ids[left_indices],
                    "other_group_id": tile.ids[right_indices],
                    "shared": shared_counts,
                }
            )

        by_tile = tiled_reads.repartition(self._tasks, "tile").groupBy("tile")
        return by_tile.applyInPandas(
            match_tile, "group_id long, other_group_id long, shared long"
        )

    def shared_borrowers(self, also: DataFrame) -> DataFrame:
        """Return book pairs with 2 or more ``shared`` borrowers, and the number who borrowed ``either`` book.

        Covers every pair that has an ordinary reader in common, plus the (``book_id``, ``other_book_id``)
        pairs in ``also``. Each pair appears once, with the lower id first.
        """
        pair_cols = ["book_id", "other_book_id"]
        extra_pairs = also.select(
            F.least(*pair_cols), F.greatest(*pair_cols), F.lit(0), F.lit(True)
        )
        pairs = (
            self._ordinary_pairs()
            .union(extra_pairs)
            .where(F.col("book_id") < F.col("other_book_id"))
            .groupBy(*pair_cols)
            .agg(
                F.sum("shared").alias("shared"),
                F.max("both_grouped").alias("both_grouped"),
            )
            # Filter early: most pairs share one ordinary reader and cannot share a heavy one.
            .where((F.col("shared") >= 2) | F.col("both_grouped"))
            .join(self.books, "book_id")
            .join(alias_as_other(self.books), "other_book_id")
        )
        has_fewer_heavy_readers = F.col("heavy_readers") <= F.col("other_heavy_readers")
        pairs = pairs.withColumn(
            "sides",
            F.when(has_fewer_heavy_readers, F.array(*pair_cols)).otherwise(
                F.array(*reversed(pair_cols))
            ),
        )
        pairs = pairs.withColumn("total", F.col("borrowers") + F.col("other_borrowers"))
        pairs = materialize(
            pairs.select(*pair_cols, "total", "shared", "sides", "both_grouped")
        )

        # Expand the book with fewer heavy readers, then semi-join against the other book's heavy readers.
        grouped_pairs = pairs.where("both_grouped").selectExpr(
            *pair_cols, "total", "sides[0] AS fewer", "sides[1] AS more"
        )
        heavy_matches = grouped_pairs.join(
            self._heavy_reads.toDF("fewer", "user_id"), "fewer"
        )
        heavy_matches = heavy_matches.join(
            self._heavy_reads.toDF("more", "user_id"), ["more", "user_id"], "left_semi"
        )
        partial_counts = pairs.select(*pair_cols, "total", "shared").union(
            heavy_matches.select(*pair_cols, "total", F.lit(1))
        )
        pair_counts = (
            partial_counts.groupBy(*pair_cols, "total")
            .agg(F.sum("shared").alias("shared"))
            .where(F.col("shared") >= 2)
        )
        return pair_counts.select(
            *pair_cols, "shared", (F.col("total") - F.col("shared")).alias("either")
        )

    def _ordinary_pairs(self) -> DataFrame:
        """Return one row per ordinary reader and pair of their books, flagged if both books also have heavy readers."""
        flagged_reads = self._ordinary_reads.join(
            self.books.withColumn("grouped", F.isnotnull("heaviest")), "book_id"
        )
        return (
            flagged_reads.repartition(self._tasks, "user_id")
            .groupBy("user_id")
            .agg(F.collect_list(F.struct("book_id", "grouped")).alias("books"))
            .select(F.inline("books"), "books")
            .select(
                "book_id",
                "grouped",
                F.inline("books").alias("other_book_id", "other_grouped"),
            )
            .selectExpr(
                "book_id",
                "other_book_id",
                "1 AS shared",
                "grouped AND other_grouped AS both_grouped",
            )
        )
