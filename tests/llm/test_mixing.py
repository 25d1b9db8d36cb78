import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendlake.llm import jobs
from lendlake.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    mix_sources,
    pivotal_round,
    plan_mix,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, split_words
from tests.support import rows_of


def reference_targets(sizes: dict, budget: float = 1.5) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)}
    targets, remaining = {}, budget * sum(sizes.values())
    while weights:
        allocations = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in weights if allocations[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining -= targets[source]
            del weights[source]
    return targets


def assert_meets_targets(plan: list, rows: list[tuple]) -> None:
    assert Counter((row.doc_id, row.source, row["size"]) for row in plan) == Counter(
        (doc_id, source, len(split_words(text))) for doc_id, text, source in rows
    )
    sources = {row.source for row in plan}
    sizes = {
        source: sum(row["size"] for row in plan if row.source == source)
        for source in sources
    }
    for source, target in reference_targets(sizes).items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            row.target == pytest.approx(target) and row.source_size == sizes[source]
            for row in source_rows
        )
        assert all(
            0 <= row.copies <= 2 and row.taken == row.copies * row["size"]
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2 + 1e-6
        )


def test_sample_corpus_meets_source_targets(spark, sample_dir):
    rows = (
        jobs.read_corpus_table(spark, sample_dir)
        .select("doc_id", "text", "source")
        .collect()
    )
    assert_meets_targets(jobs.source_mix(spark, sample_dir).collect(), rows)


def test_edge_case_rows_meet_targets_with_small_fan_in_under_any_partitioning(
    spark, as_if_large
):
    sources = ["hot"] * 6 + [None, "", "Z", "é", "🙂", "Ａ"]
    rows = [
        (n, random_text(n, 1 + n % 40), sources[n % len(sources)]) for n in range(120)
    ]
    rows += [(200 + n, text, "long") for n, text in enumerate(EDGE_CASE_TEXTS[:-1])]
    rows += [
        (300, None, "blank"),
        (None, "no id", "hot"),
        (0, "same id", "hot"),
        *[(301, "same row", "Z")] * 9,
    ]
    docs = documents(spark, rows)
    config = MixConfig(fan_in=4)
    weights_df = spark.createDataFrame(assign_cyclic_weights(docs, (5, 2, 1)).toArrow())

    plan = plan_mix(docs, weights_df, config).collect()
    assert_meets_targets(plan, rows)
    mixed_df = mix_sources(
        documents(spark, rows[::-1], partitions=3), weights_df, config
    )
    assert mixed_df.columns == docs.columns
    expected_counts = Counter(
        (row.doc_id, row.source, "extra") for row in plan for _ in range(row.copies)
    )
    assert Counter(rows_of(mixed_df, "doc_id", "source", "copies")) == expected_counts


def test_rows_differing_only_in_extra_columns_are_retained_under_any_partitioning(
    spark,
):
    def count_copies_by_url(num_partitions: int) -> Counter:
        constant_exprs = (
            "bigint(NULL) AS doc_id",
            "'the same text' AS text",
            "'web' AS source",
        )
        docs = (
            spark.range(6)
            .repartition(num_partitions)
            .selectExpr(*constant_exprs, "concat('u', id) AS url")
        )
        return Counter(
            row.url
            for row in mix_sources(docs, assign_cyclic_weights(docs, (1,))).collect()
        )

    copy_counts = count_copies_by_url(1)
    assert sorted(copy_counts.values()) == [
        1,
        1,
        1,
        2,
        2,
        2,
    ] and copy_counts == count_copies_by_url(4)


def test_unweighted_source_is_excluded_and_others_are_capped_at_max_copies(spark):
    docs = documents(
        spark, [(1, EDGE_CASE_TEXTS[-1], "a"), (2, random_text(2, 30_000), "b")]
    )
    plan_df = plan_mix(
        docs, spark.sql("VALUES ('a', 1.0), ('gone', 9.0) AS t(source, weight)")
    )
    assert rows_of(plan_df, "doc_id", "taken") == [(1, 60_000), (2, 0)]


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        mix_sources(docs, assign_cyclic_weights(docs, (1,)))
        .agg(F.count("*"))
        .first()[0]
        == 0
    )


def test_pivotal_rounding_preserves_expected_values_and_weighted_total():
    probabilities = [0.2, 0.9, 0.5, 0.5, 0.35]
    sizes = [50, 3, 20, 20, 1]
    rng = random.Random(0)
    outcomes = np.array(
        [
            pivotal_round(probabilities, sizes, [rng.random() for _ in sizes])
            for _ in range(20_000)
        ]
    )
    assert outcomes.mean(axis=0) == pytest.approx(probabilities, abs=0.015)
    assert np.allclose(outcomes @ sizes, np.dot(probabilities, sizes))
    assert ((outcomes > 0) & (outcomes < 1)).sum(axis=1).max() == 1


@pytest.mark.parametrize(
    "setting",
    [{"budget": -1}, {"budget": float("nan")}, {"max_copies": 0}, {"fan_in": 1}],
)
def test_rejects_invalid_mix_config(setting):
    with pytest.raises(ValueError):
        MixConfig(**setting)
