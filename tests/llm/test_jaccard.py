import random
from hashlib import sha256
from itertools import combinations

import numpy as np
import pytest

from lendlake.llm import jaccard, jobs, shingle_counts
from lendlake.llm.jaccard import (
    choose_size_boundary,
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_components,
)
from lendlake.llm.shingle_counts import MAX_FAN, ButterflyNetwork
from lendlake.llm.shingle_ranking import SimilarityConfig, build_ranked_sets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    documents,
    lower_ascii,
    random_text,
    split_words,
)
from tests.support import configured, sort_rows, rows_of


def build_shingles(text: str | None, width: int) -> set:
    words = split_words(lower_ascii(text))
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        if words
        else set()
    )


def brute_force_similar_pairs(
    rows: list[tuple], config: SimilarityConfig
) -> list[tuple]:
    shingle_sets = [
        (doc_id, build_shingles(text, config.shingle_words)) for doc_id, text in rows
    ]
    return [
        (left_id, right_id, len(left_set & right_set))
        for (left_id, left_set), (right_id, right_set) in combinations(shingle_sets, 2)
        if left_set
        and 100 * len(left_set & right_set)
        >= config.percent * len(left_set | right_set)
    ]


def brute_force_components(rows: list[tuple], config: SimilarityConfig) -> list[tuple]:
    components = {doc_id: doc_id for doc_id, _ in rows}
    for left_id, right_id, _ in brute_force_similar_pairs(rows, config):
        low, high = sorted((components[left_id], components[right_id]))
        if low != high:
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    width = config.shingle_words
    return sorted(
        (doc_id, len(build_shingles(text, width)), components[doc_id])
        for doc_id, text in rows
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = [
            f"w{rng.randrange(30)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def make_near_duplicates(seed: int) -> list[tuple]:
    """Generate distinct texts of varied length by cumulative edits, so many pairs are near the similarity threshold."""
    rng, texts = random.Random(seed), []
    for group_id, length in enumerate([1, 2, 3, 5, 8, 12, 20, 20, 35, 60, 150, 600]):
        variants = [
            random_text(group_id, length) + " all rights are kept here" * (group_id % 2)
        ]
        for _ in range(16):
            variants.append(
                apply_random_edits(rng, rng.choice(variants), 1 + length // 60)
            )
        texts += variants
    texts = sorted(set(texts))
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("similarity", "boundary"),
    [
        (SimilarityConfig(1, 50), 6),
        (SimilarityConfig(2, 75), 20),
        (SimilarityConfig(4, 85), 200),
        (SimilarityConfig(1, 100), 0),
    ],
)
def test_similar_pairs_match_brute_force_for_any_size_boundary(
    spark, similarity, boundary
):
    rows = make_near_duplicates(boundary)
    pairs_df, members_df = find_similar_pairs(
        documents(spark, [*rows, (900, rows[5][1])]), similarity, boundary
    )
    assert rows_of(
        pairs_df, "left_id", "right_id", "overlap"
    ) == brute_force_similar_pairs(rows, similarity)
    assert rows_of(members_df.filter("doc_id <> representative_id")) == [(900, 5)]


def test_components_match_brute_force(spark, as_if_large):
    rows = make_near_duplicates(1)
    config = SimilarityConfig(2, 80)
    assert rows_of(
        find_similarity_components(documents(spark, rows), config, 12)
    ) == brute_force_components(rows, config)


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    assert_matches_corpus_sql(
        jobs.jaccard_components(spark, sample_dir),
        jobs.JACCARD_COMPONENTS_SQL,
        sample_dir,
    )


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Return a list that records the candidate pair count of each subsequent verification call."""
    pair_counts = []
    original_verify = jaccard._verified

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    return pair_counts


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, compared):
    rng = random.Random(0)
    original = random_text(0, 150)
    rows = [(n, apply_random_edits(rng, original, n % 6)) for n in range(400)]
    assert rows_of(
        find_similarity_components(documents(spark, rows))
    ) == brute_force_components(rows, SimilarityConfig())
    assert sum(compared) < 3 * len(rows)


def make_template_pages(count: int) -> list[tuple]:
    """Generate pages from a template with 12 three-valued fields. Two pages match if at most four fields differ."""
    rng = random.Random(count)
    boilerplate = [random_text(field, 17) for field in range(12)]
    return [
        (n, " ".join(f"value{rng.randrange(3)} {words}" for words in boilerplate))
        for n in range(count)
    ]


@pytest.mark.parametrize("count", [300, 1200])
def test_candidate_pairs_scale_linearly_for_template_pages(spark, compared, count):
    rows = make_template_pages(count)
    assert rows_of(
        find_similarity_components(documents(spark, rows))
    ) == brute_force_components(rows, SimilarityConfig())
    assert sum(compared) < 8 * count


def test_three_level_shingle_counts_match_single_level(spark, monkeypatch):
    docs = documents(spark, make_near_duplicates(2))
    with configured(spark, {"spark.sql.shuffle.partitions": "8"}):
        single_level_rows = rows_of(build_ranked_sets(docs, SimilarityConfig(2, 80)))
        monkeypatch.setattr(shingle_counts, "MAX_FAN", 2)
        assert ButterflyNetwork.spanning(8).levels == 3
        assert (
            rows_of(build_ranked_sets(docs, SimilarityConfig(2, 80)))
            == single_level_rows
        )


@pytest.mark.parametrize("blocks", [200, 20_000, 25_000_000])
def test_fan_out_is_bounded_for_any_block_count(blocks):
    network = ButterflyNetwork.spanning(blocks)
    addresses = np.unique(
        network.addresses(
            np.random.default_rng(0).integers(2**64, size=100_000, dtype=np.uint64)
        )
    )
    assert blocks <= network.nodes < 1.1 * blocks
    assert all(
        len(network.send(7, addresses, np.ones_like(addresses), level)) <= MAX_FAN
        for level in range(network.levels)
    )


def test_ties_on_smallest_id_keep_exactly_one_row(spark):
    texts = sorted(
        (random_text(0, 100) + suffix for suffix in (" a", " b")),
        key=lambda text: sha256(text.encode()).digest(),
    )
    docs = documents(
        spark,
        [(1, text, source) for text in texts[::-1] for source in "zxy"],
        partitions=3,
    )
    assert rows_of(drop_near_duplicates(docs), "text", "source") == [(texts[0], "x")]


def test_short_texts_with_frequent_shingles_increase_size_boundary(spark):
    rng = random.Random(0)
    config = SimilarityConfig(1, 80)
    short_texts = [" ".join(rng.sample("abcdefghijklmnop", 6)) for _ in range(1500)]
    long_pairs = [random_text(n // 2, 100) + " more" * (n % 2) for n in range(10)]
    assert (
        choose_size_boundary(
            build_ranked_sets(
                documents(spark, enumerate(short_texts + long_pairs)), config
            ),
            config,
        )
        == 6
    )
    assert (
        choose_size_boundary(
            build_ranked_sets(documents(spark, enumerate(long_pairs)), config), config
        )
        == 0
    )


def test_edge_case_rows_are_matched_on_words_only(spark):
    base_rows = [*enumerate(EDGE_CASE_TEXTS), (10, None), (11, " ONE\n")]
    base_rows += [(12, EDGE_CASE_TEXTS[-1] + " end"), (13, EDGE_CASE_TEXTS[4].lower())]
    docs = documents(
        spark,
        [*base_rows, (None, "one"), (3, "one"), (3, "unrelated"), (None, "nameless")],
    )
    extra_expected = [(None, 1, 3), (3, 1, 3), (3, 1, 3), (None, 1, None)]
    assert rows_of(find_similarity_components(docs)) == sort_rows(
        brute_force_components(base_rows, SimilarityConfig()) + extra_expected
    )

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows_of(deduplicated_df, "doc_id", "row") == [
        (doc_id, "extra") for doc_id in (None, 0, 1, 2, 3, 3, 4, 5, 6, 7, 10, 13)
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_similarity_components(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "setting",
    [{"shingle_words": 0}, {"percent": 0}, {"percent": 101}, {"percent": 0.8}],
)
def test_rejects_invalid_similarity_config(setting):
    with pytest.raises(ValueError):
        SimilarityConfig(**setting)
