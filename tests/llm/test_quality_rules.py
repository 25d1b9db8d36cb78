"""Test text statistics against pure Python, robust covariance against brute force, and rule results against labels."""

import random
import unicodedata
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lendlake.llm import jobs
from lendlake.llm.quality_rules import QualityRules, drop_rejected, with_text_statistics
from lendlake.llm.robust_covariance import (
    RobustCovariance,
    chi_square_quantile,
    invert_matrix,
)
from lendlake.llm.text_statistics import STATISTIC_COLUMNS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    assert_runs_in_the_jvm,
    documents,
    random_text,
    split_words,
)
from tests.support import sort_rows, rows_of


def reference_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    category_counts = Counter(map(unicodedata.category, text or ""))
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols, num_duplicate_lines = sum(map((text or "").count, "#*$%&|<>")), len(
        lines
    ) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines),
        num_duplicate_lines,
        len(repeated_positions),
        category_counts["Lu"],
        category_counts["Nd"],
    )


def test_text_statistics_match_python_reference(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("ab  \n\n\t\r#É٣", k=rng.randint(0, 60)))
        for _ in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a a a",
        "a a a a",
        "a b c d a b c",
        "la " * 20_000,
    ]
    stats_df = with_text_statistics(
        documents(spark, enumerate(texts)).withColumn("n_words", F.lit("extra"))
    )
    assert rows_of(stats_df, "doc_id", *STATISTIC_COLUMNS) == [
        (n, *reference_statistics(text)) for n, text in enumerate(texts)
    ]
    assert_runs_in_the_jvm(stats_df)


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    words_by_hash = (
        spark.range(400_000)
        .selectExpr("string(id) AS word")
        .groupBy(F.hash("word", F.lit("b"), F.lit("c")))
    )
    word, colliding_word = (
        words_by_hash.agg(F.min("word").alias("one"), F.max("word").alias("other"))
        .filter("one < other")
        .first()[1:]
    )
    texts = [
        f"{word} b c {colliding_word} b c",
        f"{word} b c x {colliding_word} b c y {word} b c",
    ]
    assert rows_of(
        with_text_statistics(documents(spark, enumerate(texts))),
        "doc_id",
        "n_repeat_words",
    ) == [(0, 0), (1, 6)]


@pytest.mark.parametrize(
    ("share", "freedom", "value"),
    [(0.5, 1, 0.4549), (0.975, 2, 7.3778), (0.999, 6, 22.4577)],
)
def test_chi_square_quantiles_match_reference_tables(share, freedom, value):
    assert chi_square_quantile(share, freedom) == pytest.approx(value, abs=1e-4)


def test_matrix_inversion_matches_numpy(spark):
    matrix = np.cov(np.random.default_rng(0).normal(size=(5, 9)))
    inverse, log_det = (
        spark.range(1)
        .select(invert_matrix(F.lit(matrix.ravel().tolist()), 5))
        .first()[0]
    )
    assert np.allclose(inverse, np.linalg.inv(matrix).ravel()) and np.isclose(
        log_det, np.linalg.slogdet(matrix)[1]
    )


def make_points_df(spark, groups: dict[str, np.ndarray]):
    rows = [
        {"group": name, "x": x, "y": y}
        for name, points in groups.items()
        for x, y in points.tolist()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def test_concentration_steps_find_minimum_covariance_determinant_subset(spark):
    rng = np.random.default_rng(1)
    groups = {
        str(n): np.vstack([rng.normal(n, 1, (9, 2)), rng.normal(n + 12, 3, (3, 2))])
        for n in range(6)
    }
    for estimate in (
        RobustCovariance({"x": 0.01, "y": 0.01}, support=0.75)
        .concentrate(make_points_df(spark, groups))
        .collect()
    ):
        subsets = [
            np.array(subset) for subset in combinations(groups[estimate.group], 9)
        ]
        log_dets = [
            np.linalg.slogdet(np.cov(subset.T, bias=True) + 1e-4 * np.eye(2))[1]
            for subset in subsets
        ]
        assert np.isclose(estimate.log_det, min(log_dets))
        assert np.allclose(estimate.center, subsets[np.argmin(log_dets)].mean(axis=0))


@pytest.mark.usefixtures("as_if_large")
def test_detects_masked_multivariate_outliers(spark):
    rng = np.random.default_rng(2)
    covariance = np.array([[1, 0.97], [0.97, 1]])
    inliers = rng.multivariate_normal([0, 0], covariance, 1600)
    outliers = rng.normal([1, -1], 0.1, (400, 2))
    all_points = np.vstack([inliers, outliers])
    threshold = chi_square_quantile(0.999, 2)
    centered = outliers - all_points.mean(axis=0)
    assert (
        np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(np.cov(all_points.T)), centered
        ).max()
        < threshold
    )

    estimator = RobustCovariance({"x": 0.01, "y": 0.01})
    points_df = make_points_df(
        spark, {"mixed": all_points, "lone": outliers[:1], "equal": np.ones((5, 2))}
    )
    estimates_df = estimator.fit(points_df)
    flagged_rows = (
        points_df.join(estimates_df, "group")
        .filter(estimator.squared_distance() > threshold)
        .collect()
    )
    assert {row.group for row in flagged_rows} == {"mixed"} and len(flagged_rows) < len(
        outliers
    ) + 10
    assert {(row.x, row.y) for row in flagged_rows} >= set(
        map(tuple, outliers.tolist())
    )

    def compute_precision(trimmed_cov: np.ndarray, support: float) -> np.ndarray:
        """Return the precision matrix, using the closed-form 2D consistency correction for a trimmed covariance."""
        return np.linalg.inv(
            trimmed_cov * support / (support + (1 - support) * np.log(1 - support))
            + 1e-4 * np.eye(2)
        )

    raw, reweighted = (
        df.filter("group = 'mixed'").first()
        for df in (estimator.concentrate(points_df), estimates_df)
    )
    centered = all_points - raw.center
    raw_precision = compute_precision(np.reshape(raw.covariance, (2, 2)), 0.75)
    retained_points = all_points[
        np.einsum("ij,jk,ik->i", centered, raw_precision, centered)
        <= -2 * np.log(0.025)
    ]
    assert np.allclose(reweighted.center, retained_points.mean(axis=0))
    assert np.allclose(
        reweighted.precision,
        compute_precision(np.cov(retained_points.T, bias=True), 0.975).ravel(),
    )


def test_outliers_are_detected_per_source_and_edge_case_rows_keep_columns(spark):
    # Synthetic data: uppercase text is normal for one source and an outlier in the others.
    valid_rows = [
        (doc_id, random_text(doc_id, 80), source)
        for source in ("news", None)
        for doc_id in range(12)
    ]
    valid_rows += [
        (doc_id, random_text(doc_id, 80).upper(), "telegrams") for doc_id in range(12)
    ]
    valid_rows += [
        (None, random_text(1, 80), "news"),
        valid_rows[0],
        (1, EDGE_CASE_TEXTS[-1], ""),
    ]
    invalid_rows = [
        (50, random_text(50, 80).upper(), "news"),
        (51, random_text(51, 80).replace(" ", "$$ "), None),
    ]
    invalid_rows += [
        (52, random_text(52, 80), "telegrams"),
        (53, "so it goes " * 30, "news"),
    ]
    invalid_rows += [(60, text, "news") for text in EDGE_CASE_TEXTS[:-1]]
    docs = documents(spark, valid_rows + invalid_rows).withColumns(
        dict.fromkeys(["lang", "group", "kept", "n_words"], F.lit("x"))
    )
    filtered_df = drop_rejected(docs)
    assert filtered_df.columns == docs.columns
    assert rows_of(filtered_df, "doc_id", "text", "source") == sort_rows(valid_rows)


def test_empty_input_returns_no_rows(spark):
    assert drop_rejected(documents(spark, []), QualityRules(by=())).collect() == []


def test_job_matches_reference_sql_and_unseen_labels(spark, sample_dir):
    result_df = jobs.quality_verdicts(spark, sample_dir)
    assert_matches_corpus_sql(
        result_df.drop("kept", "distance"), jobs.BASE_RULES_SQL, sample_dir
    )
    assert_runs_in_the_jvm(result_df)
    labelled_df = result_df.join(
        jobs.read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    outcome_counts = Counter(rows_of(labelled_df, "base_failed", "quality", "kept"))
    assert not outcome_counts[True, 0, True] and not outcome_counts[True, 1, True]
    assert outcome_counts[False, 0, False] > 10 * outcome_counts[False, 0, True]
    assert outcome_counts[False, 1, True] > 50 * outcome_counts[False, 1, False]
