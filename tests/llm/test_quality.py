from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lendlake.llm import jobs, quality, word_vectors
from lendlake.llm.network import fit_temperature, fit_calibrated
from lendlake.llm.quality import (
    QualityModel,
    drop_low_quality,
    train_quality_model,
    with_quality_scores,
)
from lendlake.llm.word_vectors import (
    HALF_VECTOR_DIM,
    SPELLING_ROWS,
    TABLE_ROWS,
    learn_word_vectors,
    pool_word_vectors,
)
from lendlake.llm.words import TokenizedTexts, mix64
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    load_sample_texts,
    split_words,
)
from tests.support import rows_of


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return jobs.build_quality_model(
        jobs.read_corpus_table(spark, sample_dir), sample_dir
    )


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_held_out_documents_are_scored_accurately_without_label_leakage(
    spark, sample_dir, tmp_path, model
):
    docs, labels = (
        jobs.read_corpus_table(spark, sample_dir, name)
        for name in ("documents", "labels")
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    flipped_label = F.when(jobs.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    scores = jobs.quality_scores(spark, str(tmp_path)).toPandas().set_index("doc_id")
    baseline_scores = (
        with_quality_scores(docs, model)
        .select("doc_id", "score")
        .toPandas()
        .set_index("doc_id")
    )
    assert (
        len(scores) == docs.count()
        and (scores.score - baseline_scores.score).abs().max() < 1e-9
    )
    assert list(scores.held_out) == [
        crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scores.index
    ]
    held_out = scores[scores.held_out].join(
        labels.toPandas().set_index("doc_id"), how="inner"
    )
    assert (held_out.predicted == held_out.quality).mean() >= 0.97
    assert ((held_out.score - held_out.quality) ** 2).mean() < 0.02


def test_long_text_is_scored_without_truncation(spark, sample_dir, model):
    sample_scores_df = with_quality_scores(
        documents(spark, enumerate(load_sample_texts(sample_dir)[:40])), model
    )
    clean_text = " ".join(
        row.text for row in sample_scores_df.where("predicted = 1").collect()
    )
    # Synthetic text, deliberately corrupted for this test.
    corrupted_text = " ".join(f"{word.upper()}!!" for word in clean_text.split() * 6)
    result_df = with_quality_scores(
        documents(spark, [(1, clean_text), (2, f"{clean_text} {corrupted_text}")]),
        model,
    )
    assert rows_of(result_df, "doc_id", "predicted") == [(1, 1), (2, 0)]


def test_edge_case_rows_are_scored_and_filtered_with_columns_preserved(
    spark, model, tmp_path
):
    model.save(spark, f"{tmp_path}/model.npz")
    docs = documents(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "one"), (3, "one")])
    scored_rows = rows_of(
        with_quality_scores(docs, QualityModel.load(spark, f"{tmp_path}/model.npz")),
        "doc_id",
        "score",
    )
    assert len(scored_rows) == len(EDGE_CASE_TEXTS) + 2 and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert (
        len({round(score, 9) for doc_id, score in scored_rows if doc_id in (0, 1, 2)})
        == 1
    )

    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert rows_of(filtered_df, "doc_id", "score") == [
        (doc_id, "extra") for doc_id, score in scored_rows if score >= 0.7
    ]
    assert drop_low_quality(docs.limit(0), model).isEmpty()


@pytest.mark.parametrize(
    ("docs", "labels", "score"),
    [
        ([], [], 0.5),
        (
            [(1, "a b"), (2, None), (None, "c")],
            [(1, 1), (1, 1), (2, None), (None, 0), (9, 0)],
            2 / 3,
        ),
    ],
)
def test_empty_or_single_class_labels_predict_smoothed_mean(spark, docs, labels, score):
    model = train_quality_model(documents(spark, docs), make_labelled_df(spark, labels))
    assert model.network.probabilities(
        pool_word_vectors(model.word_vectors, pa.array(["a b", ""]))
    ) == pytest.approx(score)


def test_labelled_sample_size_is_capped_with_duplicate_ids(spark, monkeypatch):
    monkeypatch.setattr(
        quality, "fit_calibrated", lambda features, labels, seed: len(labels)
    )
    docs = documents(spark, [(n % 10, random_text(n, 5)) for n in range(50)])
    assert (
        train_quality_model(
            docs,
            make_labelled_df(spark, [(n, n % 2) for n in range(10)]),
            max_labelled_rows=7,
        ).network
        == 7
    )


def test_words_with_same_context_get_same_vector_under_any_partitioning(spark):
    rows = list(
        enumerate(
            [
                "the cat sat down",
                "the dog sat down",
                "a fish swims on",
                "more of this here",
            ]
            * 3
        )
    )
    embeddings = learn_word_vectors(documents(spark, rows, partitions=1))
    assert np.array_equal(
        embeddings, learn_word_vectors(documents(spark, rows, partitions=3))
    )
    cat, dog, fish = pool_word_vectors(embeddings, pa.array(["cat", "dog", "fish"]))[
        :, :HALF_VECTOR_DIM
    ]
    assert cat @ dog == pytest.approx(1) and cat @ fish < 0.8


def test_word_vectors_and_pooling_match_reference_implementation(spark, sample_dir):
    texts = [text for text in load_sample_texts(sample_dir) if len(text) < 600][:20] + [
        text or "" for text in EDGE_CASE_TEXTS[:6]
    ]
    projection_dims = (
        mix64(mix64(np.arange(4 * TABLE_ROWS, dtype=np.uint64))).reshape(4, TABLE_ROWS)
        % HALF_VECTOR_DIM
    )

    def get_word_indices(word: str) -> list[int]:
        return [
            int(indices[0])
            for indices in word_vectors._get_embedding_indices(
                TokenizedTexts.of(pa.array([word]))
            )
        ]

    def normalize(vector: np.ndarray) -> np.ndarray:
        return vector / np.linalg.norm(vector)

    indexed_texts = [
        [get_word_indices(word) for word in split_words(text)] for text in texts
    ]
    context_sums = {}
    for words in indexed_texts:
        for position, word in enumerate(words):
            for neighbour in (
                words[max(position - 2, 0) : position]
                + words[position + 1 : position + 3]
            ):
                for word_index, neighbour_index in zip(word, neighbour):
                    for dim, sign in zip(
                        projection_dims[:, neighbour_index], (1, -1, 1, -1)
                    ):
                        context_sums.setdefault(word_index, np.zeros(HALF_VECTOR_DIM))[
                            dim
                        ] += sign
    expected = np.zeros((TABLE_ROWS, HALF_VECTOR_DIM))
    for is_shape in (False, True):
        feature_sums = {
            row: total
            for row, total in context_sums.items()
            if (row >= SPELLING_ROWS) == is_shape and total.any()
        }
        mean_direction = normalize(sum(feature_sums.values()))
        for row, total in feature_sums.items():
            expected[row] = normalize(normalize(total) - mean_direction)
    embeddings = learn_word_vectors(documents(spark, enumerate(texts)))
    assert np.allclose(embeddings, expected, atol=1e-5)

    for words, pooled in zip(
        indexed_texts, pool_word_vectors(embeddings, pa.array(texts))
    ):
        vectors = np.array(
            [np.zeros(2 * HALF_VECTOR_DIM), *(expected[word].ravel() for word in words)]
        )
        totals = np.concatenate(
            [vectors.sum(axis=0), np.abs(np.diff(vectors, axis=0)).sum(axis=0)]
        )
        assert np.allclose(
            pooled, [*totals / max(len(words), 1), np.log1p(len(words))], atol=1e-4
        )


def test_batched_pooling_matches_single_batch(model, monkeypatch):
    texts = pa.array([random_text(1, 100)])
    expected = pool_word_vectors(model.word_vectors, texts)
    monkeypatch.setattr(word_vectors, "_WORDS_AT_ONCE", 7)
    assert pool_word_vectors(model.word_vectors, texts) == pytest.approx(
        expected, abs=1e-5
    )


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(1500, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(float)
    network = fit_calibrated(points[:1000], labels[:1000])
    assert np.mean((network.probabilities(points[1000:]) > 0.5) == labels[1000:]) > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    true_logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(-true_logits))).astype(float)
    assert fit_temperature(3 * true_logits, labels) == pytest.approx(3, rel=0.1)
