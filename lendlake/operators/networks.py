"""Graph analytics on books and loans: co-borrowing, book transitions and handover chains."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.columns import coalesce_zero
from lendlake.operators.graphs import find_chain_roots, connected_components, page_rank
from lendlake.operators.joins import join_summary
from lendlake.operators.ordering import (
    assign_dense_ids,
    dedup_keep_first,
    top_per_group,
)
from lendlake.operators.readership import CoBorrowingIndex, Tile, alias_as_other
from lendlake.sources.workspace import materialize

# Two books are linked if the Jaccard similarity of their borrower sets is at least 1 / LINK_THRESHOLD_DIVISOR.
LINK_THRESHOLD_DIVISOR = 10


def co_borrowed_books(index: CoBorrowingIndex, k: int = 5) -> DataFrame:
    """Return each book's top ``k`` neighbours by shared borrowers (minimum 2), breaking ties by lowest id.

    A neighbour that shares only heavy readers can be in the top ``k`` only if it is also in the top ``k`` by heavy
    readers alone. That ranking is the same for a whole group; ``k + 1`` are kept as it may include the book itself.
    """
    shared_desc = F.desc("shared")
    groups = index.grouped_books.filter(F.col("book_id") == F.col("group_id"))
    nearest_groups = index.linked_groups(
        groups, lambda tile: _top_k_neighbours(tile, k + 1)
    )
    nearest_groups = top_per_group(
        nearest_groups, ["group_id"], [shared_desc, "other_group_id"], k + 1
    )
    members = index.grouped_books.select("group_id", "book_id")
    first_members = top_per_group(members, ["group_id"], ["book_id"], k + 1).drop(
        "rank"
    )
    candidates = join_summary(
        nearest_groups, alias_as_other(first_members), "other_group_id"
    )
    top_candidates = top_per_group(
        candidates, ["group_id"], [shared_desc, "other_book_id"], k + 1
    )

    pairs = index.shared_borrowers(
        also=join_summary(members, top_candidates, "group_id")
    )
    symmetric_pairs = pairs.select(
        F.stack(F.lit(2), "book_id", "other_book_id", "other_book_id", "book_id").alias(
            "book_id", "other_book_id"
        ),
        "shared",
        (F.col("shared") / F.col("either")).alias("jaccard"),
    )
    ranked = top_per_group(
        symmetric_pairs, ["book_id"], [shared_desc, "other_book_id"], k
    )
    return ranked.select("book_id", "rank", "other_book_id", "shared", "jaccard")


def book_communities(index: CoBorrowingIndex) -> DataFrame:
    """Assign each book to a community: its connected component in the borrower similarity graph.

    If heavy readers alone link a book to any book in a group, they also link it to the group's *anchor*,
    its least borrowed book. Edges between anchors, plus an edge from each book to the anchor with the
    lowest link cost, therefore produce the same components as the full set of such edges.
    """
    members = index.grouped_books.select("group_id", "book_id", "borrowers")
    anchors = materialize(
        dedup_keep_first(index.grouped_books, ["group_id"], ["borrowers", "book_id"])
    )
    # Prune anchors whose heavy readers are too small a fraction of their borrowers to reach the threshold alone.
    eligible_anchors = anchors.filter(
        F.col("heavy_readers") * LINK_THRESHOLD_DIVISOR >= F.col("borrowers")
    )
    spanning_edges = index.linked_groups(eligible_anchors, _spanning_edges)
    anchors = anchors.select(*members.columns)
    targets = materialize(
        join_summary(spanning_edges, alias_as_other(anchors), "other_group_id")
    )
    # An edge requires borrowers + other_borrowers - shared <= LINK_THRESHOLD_DIVISOR * shared.
    link_cost = F.col("other_borrowers") - F.col("shared") * (
        LINK_THRESHOLD_DIVISOR + 1
    )
    best_targets = top_per_group(
        targets, ["group_id"], [link_cost, "other_book_id"], 1
    ).drop("rank")
    candidates = join_summary(targets, anchors, "group_id").unionByName(
        join_summary(members, best_targets, "group_id")
    )

    pairs = index.shared_borrowers(
        also=candidates.filter(F.col("borrowers") + link_cost <= 0)
    )
    edges = pairs.filter(
        F.col("shared") * LINK_THRESHOLD_DIVISOR >= F.col("either")
    ).select("book_id", "other_book_id")
    components = connected_components(edges).toDF("book_id", "community_id")
    sizes = components.groupBy("community_id").agg(
        (F.count("*") + 1).alias("community_size")
    )
    assignments = index.books.join(components, "book_id", "left")
    assignments = assignments.select(
        "book_id", F.coalesce("community_id", "book_id").alias("community_id")
    )
    with_sizes = join_summary(assignments, sizes, "community_id", "left").fillna(
        1, "community_size"
    )
    return with_sizes.select("book_id", "community_id", "community_size")


def _top_k_neighbours(tile: Tile, k: int) -> Iterator[tuple[int, int, int]]:
    """Yield each group's top ``k`` neighbours by shared readers, breaking ties by lowest id."""

    def kth_largest(_: int, counts: np.ndarray) -> int:
        return np.partition(counts, -k)[-k] if len(counts) >= k else 0

    for group, neighbours, shared in tile.overlaps(kth_largest):
        yield from (
            (group, neighbours[i], shared[i])
            for i in np.argsort(-shared, kind="stable")[:k]
        )


def _spanning_edges(tile: Tile) -> Iterator[tuple[int, int, int]]:
    """Yield each anchor's lowest-cost edge, plus the fewest extra edges that preserve the tile's connected components."""
    component = np.arange(len(tile.ids))
    for group, neighbours, shared in tile.overlaps(
        lambda group, _: math.ceil(tile.borrowers[group] / LINK_THRESHOLD_DIVISOR)
    ):
        slack = (
            shared * (LINK_THRESHOLD_DIVISOR + 1)
            - tile.borrowers[neighbours]
            - tile.borrowers[group]
        )
        if slack.max() < 0:
            continue
        cross_edges = np.flatnonzero(
            (slack >= 0) & (component[neighbours] != component[group])
        )
        components_to_merge, first_indices = np.unique(
            component[neighbours[cross_edges]], return_index=True
        )
        if len(components_to_merge):
            component[np.isin(component, components_to_merge)] = component[group]
        yield from (
            (group, neighbours[i], shared[i])
            for i in {slack.argmax(), *cross_edges[first_indices]}
        )


def count_book_transitions(loans: DataFrame) -> DataFrame:
    """Count how often (``weight``) a user's loan of book ``source`` was followed by a different book, ``target``."""
    history = loans.select("user_id", "loan_start", "loan_id", "book_id")
    history = assign_dense_ids(
        history, ["loan_start", "loan_id"], "nth", by=["user_id"]
    )
    # A user's nth loan is the target of transition n and the source of transition n + 1.
    endpoints_expr = (
        "stack(2, nth, NULL, book_id, nth + 1, book_id, NULL) AS (move, source, target)"
    )
    return (
        history.selectExpr("user_id", endpoints_expr)
        .groupBy("user_id", "move")
        .agg(F.max("source").alias("source"), F.max("target").alias("target"))
        .filter(F.col("source") != F.col("target"))
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )


def compute_book_page_rank(loans: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each borrowed book's PageRank over the book transition graph."""
    nodes = loans.select(F.col("book_id").alias("node")).distinct()
    return page_rank(
        nodes, materialize(count_book_transitions(loans)), damping
    ).withColumnRenamed("node", "book_id")


def handover_chains(loans: DataFrame) -> DataFrame:
    """Compute each loan's position in the handover chain of its copy.

    For each book and timestamp, the nth loan to end is the parent of the nth loan to start from a hold.
    Loans with zero or negative duration are excluded to prevent cycles.
    """
    valid_loans = loans.filter(
        F.isnull("loan_end") | (F.col("loan_end") > F.col("loan_start"))
    )

    def rank_within_timestamp(df: DataFrame, ts_col: str, id_alias: str) -> DataFrame:
        events = df.select(
            "book_id", F.col(ts_col).alias("ts"), F.col("loan_id").alias(id_alias)
        )
        return assign_dense_ids(events, [id_alias], "turn", by=["book_id", "ts"])

    loan_ends = rank_within_timestamp(
        valid_loans.filter(F.isnotnull("loan_end")), "loan_end", "parent"
    )
    loan_starts = rank_within_timestamp(
        valid_loans.filter(F.isnotnull("queue_id")), "loan_start", "node"
    )
    descendants = find_chain_roots(
        loan_starts.join(loan_ends, ["book_id", "ts", "turn"])
    ).toDF("loan_id", "first_loan_id", "depth")

    lengths = descendants.groupBy("first_loan_id").agg(
        (F.max("depth") + 1).alias("chain_length")
    )
    positions = valid_loans.join(descendants, "loan_id", "left").select(
        "loan_id",
        F.coalesce("first_loan_id", "loan_id").alias("first_loan_id"),
        coalesce_zero("depth").alias("depth"),
    )
    with_lengths = join_summary(positions, lengths, "first_loan_id", "left").fillna(
        1, "chain_length"
    )
    return with_lengths.select("loan_id", "first_loan_id", "depth", "chain_length")
