import random
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from lendlake import read_table
from lendlake.operators import graphs, networks, readership
from lendlake.operators.readership import CoBorrowingIndex
from lendlake.plans.analytics import book_influence_rank
from lendlake.plans.sql import load_sql_definitions
from tests.messy import generate_messy_database
from tests.support import assert_matches_sql, configured, loan, rows_of, write_database


@pytest.mark.parametrize("ordinary_reader_books", [0, 4])
def test_heavy_readers_are_counted_exactly(
    spark, tmp_path, monkeypatch, ordinary_reader_books
):
    rng = random.Random(3)
    user_books = [
        rng.sample(range(150), size) for size in (110, 50, 50, 20, 12, 8, 8, 5)
    ]
    user_books += [
        rng.sample(range(start, start + 5), rng.randint(1, 4))
        for start in rng.choices(range(160), k=40)
    ]
    # Add many single-loan users so that some books are too popular to meet the similarity threshold.
    user_books += [
        [book] for book in range(0, 165) for _ in range(rng.choice([0, 9, 14, 25, 40]))
    ]
    reads = [(book, user) for user, books in enumerate(user_books) for book in books]
    data_dir = write_database(
        tmp_path,
        {"loans": [loan(key, *read, 0) for key, read in enumerate(reads + reads[:30])]},
    )

    monkeypatch.setattr(readership, "READS_PER_BAND", 60)
    index = CoBorrowingIndex(
        read_table(spark, data_dir, "loans"), ordinary_reader_books
    )
    assert_matches_sql(
        networks.co_borrowed_books(index),
        load_sql_definitions()["co_borrowed_books"],
        data_dir,
    )
    assert_matches_sql(
        networks.book_communities(index),
        load_sql_definitions()["book_communities"],
        data_dir,
    )


def test_users_who_borrowed_every_book_do_not_cause_pair_explosion(spark):
    """Enumerating these users' book pairs would produce 3.75 billion rows."""
    index = CoBorrowingIndex(
        spark.range(150_000).selectExpr("id % 3 AS user_id", "id div 3 AS book_id")
    )
    neighbours = networks.co_borrowed_books(index).where("book_id IN (2, 49999)")
    assert [row[2:] for row in rows_of(neighbours)] == [
        (other, 3, 1.0) for other in (0, 1, 3, 4, 5, 0, 1, 2, 3, 4)
    ]
    assert rows_of(networks.book_communities(index).drop("book_id").distinct()) == [
        (0, 50_000)
    ]


def test_pair_count_is_linear_in_books_with_many_overlapping_users(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    n_books = 600
    pair_counts = []
    reads = [
        (book, user)
        for user in range(30)
        for book in range(n_books)
        if rng.random() < 0.3
    ]
    data_dir = write_database(
        tmp_path, {"loans": [loan(key, *read, 0) for key, read in enumerate(reads)]}
    )
    linked_groups = CoBorrowingIndex.linked_groups

    def spy_linked_groups(*args):
        pairs = linked_groups(*args)
        pair_counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(CoBorrowingIndex, "linked_groups", spy_linked_groups)
    index = CoBorrowingIndex(read_table(spark, data_dir, "loans"))
    assert_matches_sql(
        networks.co_borrowed_books(index),
        load_sql_definitions()["co_borrowed_books"],
        data_dir,
    )
    assert_matches_sql(
        networks.book_communities(index),
        load_sql_definitions()["book_communities"],
        data_dir,
    )
    assert max(pair_counts) <= 12 * n_books


def make_diagonal_tile(
    user_sets: list[set], borrower_counts: list[int]
) -> readership.Tile:
    """Build a tile that compares one band with itself, with one group per set of users."""
    reads = [
        (group, borrower_counts[group], user, 0, 0)
        for group, users in enumerate(user_sets)
        for user in users
    ]
    return readership.Tile(
        pd.DataFrame(
            reads, columns=["group_id", "borrowers", "user_id", "band", "other_band"]
        )
    )


@pytest.mark.parametrize("short_shelf", [0, 12, 1000])
def test_searching_long_posting_lists_misses_no_neighbours(monkeypatch, short_shelf):
    monkeypatch.setattr(readership, "SHORT_SHELF", short_shelf)
    rng = random.Random(5)
    user_sets = [
        {0} | {user for user in range(1, 60) if rng.random() < 2 / (user + 2)}
        for _ in range(150)
    ]
    borrower_counts = [len(users) + rng.choice([0, 10, 25, 40]) for users in user_sets]
    tile = make_diagonal_tile(user_sets, borrower_counts)
    expected_top_k = []
    required_edges = set()
    for group, users in enumerate(user_sets):
        pairs = [
            (group, other, n)
            for other, other_users in enumerate(user_sets)
            if (n := len(users & other_users)) >= 2
        ]
        expected_top_k += sorted(pairs, key=lambda pair: -pair[2])[:6]
        if edges := [
            pair
            for pair in pairs
            if 11 * pair[2] >= borrower_counts[group] + borrower_counts[pair[1]]
        ]:
            required_edges.add(
                max(edges, key=lambda pair: 11 * pair[2] - borrower_counts[pair[1]])
            )
    assert list(networks._top_k_neighbours(tile, 6)) == expected_top_k
    assert required_edges and required_edges <= set(networks._spanning_edges(tile))


@pytest.mark.parametrize(
    "choose",
    [lambda tile: networks._top_k_neighbours(tile, 6), networks._spanning_edges],
)
def test_users_present_in_every_group_generate_no_candidates(monkeypatch, choose):
    """Scanning the posting lists of two of the three users would generate 18 million candidates."""
    user_sets = [{-1, -2, -3, group // 10, 1000 + group % 300} for group in range(3000)]
    scanned_lengths = []
    original_count = readership._count_shelves

    def spy_count(posting_lists, n_scanned):
        scanned_lengths.extend(map(len, posting_lists[:n_scanned]))
        return original_count(posting_lists, n_scanned)

    monkeypatch.setattr(readership, "_count_shelves", spy_count)
    list(choose(make_diagonal_tile(user_sets, [35] * len(user_sets))))
    assert sum(scanned_lengths) == 20 * len(user_sets)


def test_chain_roots_and_components_converge_on_long_paths(spark):
    nodes = random.Random(1).sample(range(-50, 1_000), 140)
    paths = nodes[:130], nodes[130:]
    edges = spark.createDataFrame(
        [edge for path in paths for edge in pairwise(path)], "parent long, node long"
    )
    depths = [
        (node, path[0], depth)
        for path in paths
        for depth, node in enumerate(path)
        if depth
    ]
    assert rows_of(graphs.find_chain_roots(edges)) == sorted(depths)
    components = [
        (node, min(path)) for path in paths for node in path if node != min(path)
    ]
    assert rows_of(graphs.connected_components(edges)) == sorted(components)


def test_book_page_rank_matches_exact_solution_within_tolerance(
    spark, tmp_path, monkeypatch
):
    # Extend the messy loans with an isolated book, a dangling node and two books that link only to each other.
    edge_cases = [
        (501, 601),
        (502, 602),
        (503, 602),
        (504, 603),
        (505, 603),
        (506, 603),
        (505, 603),
    ]
    loans = generate_messy_database(seed=1)["loans"] + [
        loan(-10 - i, *read, i) for i, read in enumerate(edge_cases)
    ]
    books = sorted({row[1] for row in loans})
    transitions = np.zeros((len(books), len(books)))
    for earlier, later in pairwise(
        sorted(loans, key=lambda row: (row[2], row[4], row[0]))
    ):
        if earlier[2] == later[2] and earlier[1] != later[1]:
            transitions[books.index(later[1]), books.index(earlier[1])] += 1
    transitions[:, transitions.sum(axis=0) == 0] = 1
    transitions /= transitions.sum(axis=0)
    exact = np.linalg.solve(
        np.eye(len(books)) - 0.85 * transitions, np.full(len(books), 0.15 / len(books))
    )

    monkeypatch.setattr(graphs, "LINKS_PER_SHARD", 7)
    scores = dict(
        book_influence_rank(spark, write_database(tmp_path, {"loans": loans})).collect()
    )
    assert scores == pytest.approx(dict(zip(books, exact)), rel=0.001)
    assert sum(scores.values()) == pytest.approx(1, abs=1e-12)


def measure_shuffle_rows(spark, action) -> tuple:
    """Run ``action`` and return its result and the number of shuffle records its jobs wrote."""
    context = spark._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.setJobGroup("counted", "", False)
    try:
        result = action()
    finally:
        context.clearJobGroup()
    context.listenerBus().waitUntilEmpty()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup("counted")
        for stage in tracker.getJobInfo(job).stageIds
    }
    executed = [stage for stage in stages if tracker.getStageInfo(stage)]
    return result, sum(
        context.statusStore().lastStageAttempt(stage).shuffleWriteRecords()
        for stage in executed
    )


def test_page_rank_shuffles_each_edge_once_and_splits_hub_node(spark, monkeypatch):
    rng, size = np.random.default_rng(5), 300
    weights = rng.integers(1, 4, (size, size)) * (rng.random((size, size)) < 0.05)
    # Node 0 is a hub with edges to and from every node, except that nine dangling nodes have no outgoing edges.
    weights[0], weights[:, 0], weights[1:10] = 1, 9, 0
    sources, targets = weights.nonzero()
    edges = spark.createDataFrame(
        pd.DataFrame(
            {"source": sources, "target": targets, "weight": weights[weights > 0]}
        )
    )
    weights[1:10] = 1
    exact = np.linalg.solve(
        np.eye(size) - 0.85 * weights.T / weights.sum(axis=1),
        np.full(size, 0.15 / size),
    )

    monkeypatch.setattr(graphs, "LINKS_PER_SHARD", 100)
    nodes = spark.range(size).toDF("node")
    with configured(spark, {"spark.sql.shuffle.partitions": "8"}):
        scores, shuffle_rows = measure_shuffle_rows(
            spark, lambda: dict(graphs.page_rank(nodes, edges).collect())
        )
    assert scores == pytest.approx(dict(enumerate(exact)), rel=0.001)
    assert len(sources) <= shuffle_rows < 2 * len(sources)
