"""Document quality classifier: pooled word vectors fed into a small calibrated neural network.

Word vectors are learned from all documents. The network is trained in a single process on a bounded sample
of the labelled ones. Scoring is a map over full texts, and the text column is never shuffled.
"""

from __future__ import annotations

import io
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.columns import ColumnOrName
from lendlake.llm.expressions import text_or_empty
from lendlake.llm.network import MlpClassifier, fit_calibrated
from lendlake.llm.word_vectors import POOLED_DIM, learn_word_vectors, pool_word_vectors
from lendlake.llm.workers import map_slices
from lendlake.settings import require_count
from lendlake.sources import files

ACCEPTANCE_THRESHOLD = 0.7


@dataclass(frozen=True)
class QualityModel:
    """The word vector table and the classifier network. The model has a fixed size of about 9 MB."""

    word_vectors: np.ndarray
    network: MlpClassifier

    def score(self, spark: SparkSession, text: ColumnOrName = "text") -> Column:
        """Return the probability that a text is high quality. Null, empty and blank texts all score as empty text."""
        broadcast_vectors = spark.sparkContext.broadcast(self.word_vectors)
        network = self.network
        return map_slices(
            spark,
            text_or_empty(text),
            lambda texts: pa.array(
                network.probabilities(pool_word_vectors(broadcast_vectors.value, texts))
            ),
            "double",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a single new ``.npz`` file."""
        buffer = io.BytesIO()
        np.savez(buffer, word_vectors=self.word_vectors, **asdict(self.network))
        files.create(spark, path, buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        arrays = dict(np.load(io.BytesIO(files.read(spark, path))))
        return cls(arrays.pop("word_vectors"), MlpClassifier(**arrays))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_labelled_rows: int = 20_000,
    seed: int = 0,
) -> QualityModel:
    """Train a model on ``docs`` and ``labels``, which has a ``doc_id`` and a 0/1 column named by ``label_col``.

    The network is trained on at most ``max_labelled_rows`` documents, sampled by a hash of their id. This
    bounds both the broadcast size and the training data collected to the driver (half a kilobyte per row).

    Null labels, null ids and labels with no matching document are ignored. Multiple labels for one document
    are averaged. If there are no labels, or all are equal, the model gives every text the same
    score: the smoothed label mean, which is 0.5 with no labels.
    """
    require_count("max_labelled_rows", max_labelled_rows)
    spark = docs.sparkSession
    word_vectors = learn_word_vectors(docs, seed=seed)
    broadcast_vectors = spark.sparkContext.broadcast(word_vectors)

    def pool_to_bytes(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                row.tobytes()
                for row in pool_word_vectors(broadcast_vectors.value, texts)
            ],
            pa.binary(),
        )

    sample_order = [F.xxhash64("doc_id", F.lit(seed)), "doc_id"]
    mean_labels = (
        labels.groupBy("doc_id")
        .agg(F.avg(F.col(label_col).cast("double")).alias("label"))
        .dropna()
    )
    sample = (
        mean_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*sample_order)
        .limit(max_labelled_rows)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select(
            "doc_id",
            "label",
            map_slices(spark, text_or_empty(), pool_to_bytes, "binary").alias("pooled"),
        )
        # Reapply the limit, since duplicate ids can fan out in the join.
        .orderBy(*sample_order, "pooled")
        .limit(max_labelled_rows)
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("pooled", "ascending")])
    )
    broadcast_vectors.destroy()
    features = np.frombuffer(
        b"".join(examples["pooled"].to_pylist()), np.float32
    ).reshape(-1, POOLED_DIM)
    return QualityModel(
        word_vectors, fit_calibrated(features, examples["label"].to_numpy(), seed)
    )


def with_quality_scores(
    docs: DataFrame, model: QualityModel, threshold: float = ACCEPTANCE_THRESHOLD
) -> DataFrame:
    """Add ``score`` and ``predicted``, which is 1 if the score is at least ``threshold`` and 0 otherwise.

    Texts are not truncated, and null, empty and blank texts all score as empty text. Ids are not used.
    Existing columns with these two names are replaced and others are preserved. Empty input gives empty output.
    """
    scored = docs.withColumn("score", model.score(docs.sparkSession))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = ACCEPTANCE_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged.

    Edge cases are scored as in ``with_quality_scores``. Duplicate rows are kept or dropped together.
    Empty input gives empty output.
    """
    return docs.filter(model.score(docs.sparkSession) >= threshold)
