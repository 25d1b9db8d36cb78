"""Test importance resampling against a non-vectorized reference implementation."""

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lendlake.llm import jobs
from lendlake.llm.importance import (
    HashedNgrams,
    ImportanceModel,
    resample,
    with_importance,
    with_sample_rank,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    documents,
    lower_ascii,
    random_text,
)
from tests.support import sort_rows, rows_of


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def reference_buckets(text: str | None, features: HashedNgrams) -> list[int]:
    words = split_words(text)
    lengths = range(features.shortest, features.longest + 1)
    ngrams = [
        words[start : start + n] for n in lengths for start in range(len(words) - n + 1)
    ]
    return [crc32(" ".join(ngram).encode()) % features.buckets for ngram in ngrams]


def reference_scores(
    rows: list[tuple], target: list[str], features: HashedNgrams, seed: int
) -> list[tuple]:
    source_counts = Counter(
        bucket for _, text in rows for bucket in reference_buckets(text, features)
    )
    target_counts = Counter(
        bucket for text in target for bucket in reference_buckets(text, features)
    )
    source_total, target_total = (
        counts.total() + features.buckets for counts in (source_counts, target_counts)
    )
    scored = []
    for doc_id, text in rows:
        doc_buckets = reference_buckets(text, features)
        ratios = [
            (target_counts[bucket] + 1)
            * source_total
            / ((source_counts[bucket] + 1) * target_total)
            for bucket in doc_buckets
        ]
        weight = sum(math.floor(1000 * math.log(ratio)) for ratio in ratios)
        id_hash = int(
            sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[
                :8
            ],
            16,
        )
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        scored.append(
            (
                doc_id,
                len(split_words(text)),
                len(doc_buckets),
                weight,
                weight + gumbel_noise,
            )
        )
    return scored


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("aZz9 _-\n\0é🙂", max_size=12), min_size=1, max_size=6),
    st.integers(1, 3),
    st.integers(0, 2),
)
@example(["", "Z", "", "Z Z"], 2, 0)
def test_ngrams_do_not_cross_document_boundaries(texts, min_n, extra_n):
    features = HashedNgrams(min_n, min_n + extra_n, buckets=1009)
    buckets, doc_indices, n_words = features.find(pa.array(texts))
    expected = [
        (index, bucket)
        for index, text in enumerate(texts)
        for bucket in reference_buckets(text, features)
    ]
    assert sorted(zip(doc_indices.tolist(), buckets.tolist())) == sorted(expected)
    assert n_words.tolist() == [len(split_words(text)) for text in texts]


def test_edge_case_scores_and_ranks_match_reference(spark):
    features = HashedNgrams(1, 3, buckets=997)
    target = [random_text(5, 200), None, ""]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(doc_id, random_text(doc_id % 9, 30)) for doc_id in range(20, 60)],
    ]
    rows += [
        (None, random_text(5, 90)),
        (None, None),
        (7, random_text(5, 60)),
        (7, random_text(5, 60)),
    ]
    docs = documents(spark, rows).withColumn("rank", F.lit("extra"))
    scored = with_importance(
        docs,
        ImportanceModel.fit(docs, documents(spark, enumerate(target)), features),
        seed=3,
    )
    ranked = with_sample_rank(scored, percent=30, min_words=20)

    expected = reference_scores(rows, target, features, seed=3)
    eligible = sorted(
        (row for row in expected if row[1] >= 20), key=lambda row: -row[-1]
    )
    assert rows_of(
        ranked, "doc_id", "n_words", "n_features", "weight", "score"
    ) == sort_rows(expected)
    expected_ranks = [
        (rank, row[0])
        for rank, row in enumerate(eligible[: len(eligible) * 30 // 100], start=1)
    ]
    assert (
        rows_of(ranked.filter("rank IS NOT NULL"), "rank", "doc_id") == expected_ranks
    )
    assert set(ranked.columns) >= {"text", *CONFLICTING_COLUMNS} and len(
        set(ranked.columns)
    ) == len(ranked.columns)


@pytest.mark.parametrize(
    ("percent", "drawn"), [(0, []), (50, [None, 1, 1]), (100, [None, 1, 1, 1, 2, 3])]
)
def test_breaks_score_ties_by_smallest_doc_id(spark, percent, drawn):
    scored = spark.sql(
        "SELECT explode(array(3, 1, NULL, 1, 2, 1)) AS doc_id, 5L AS score, 1L AS n_words"
    )
    assert rows_of(
        with_sample_rank(scored, percent).dropna(subset="rank"), "rank", "doc_id"
    ) == list(enumerate(drawn, 1))


def test_resample_favors_target_distribution_and_preserves_text(spark):
    rows = [
        (
            doc_id,
            random_text(doc_id, 40)
            + (" orbit comet nebula" * 5 if doc_id % 5 == 0 else ""),
        )
        for doc_id in range(100)
    ]
    target = documents(spark, [(1, "Orbit, comet, nebula! " * 2000)])
    assert (
        rows_of(resample(documents(spark, rows), target, percent=20), "doc_id", "text")
        == rows[::5]
    )


def test_empty_input_returns_no_rows_and_zero_weights(spark):
    empty_df = documents(spark, [])
    model = ImportanceModel.fit(empty_df, empty_df)
    assert not model.gains.any()
    assert (
        with_sample_rank(with_importance(empty_df, model), percent=10).collect() == []
    )


def test_job_matches_reference_sql(spark, sample_dir):
    sampled = jobs.importance_draw(spark, sample_dir)
    assert_matches_corpus_sql(
        sampled, jobs.IMPORTANCE_DRAW_SQL, sample_dir, "documents", "benchmark"
    )
