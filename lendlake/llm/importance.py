"""Sample documents that resemble a target corpus using importance resampling on hashed n-grams.

This follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). Word
n-grams are hashed into a fixed number of buckets. A bucket's *gain* is the log ratio of its frequency
in the target to its frequency in the corpus, and a document's *weight* is the sum of its features'
gains. Taking the top weights after adding Gumbel noise samples without replacement, in proportion to
the likelihood ratio. Log values are fixed-point integers (thousandths), so sums are order-independent.

The texts in a batch are concatenated with a sentinel after each and tokenized in a single regex pass.
The sentinel offsets map each n-gram to its document and mask n-grams that cross a document boundary.
The corpus is scanned twice, to count features and to compute weights, and neither pass shuffles text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.llm.expressions import seeded_random_ints, text_or_empty
from lendlake.llm.workers import map_slices, prepare_workers, iter_slices
from lendlake.operators.ordering import assign_dense_ids
from lendlake.session import run_concurrently
from lendlake.settings import require_count
from lendlake.sources.workspace import materialize

# Caps the counts collected to the driver, and the gains sent to every task, at 32 MB.
MAX_BUCKETS = 2**22
LOG_SCALE = 1000

# Texts are lowercased first, so an uppercase sentinel cannot collide with their content.
_SENTINEL = b"Z"
_WORD_OR_SENTINEL = re.compile(rb"[0-9a-z\x80-\xff]+|" + _SENTINEL)
# Accuracy (1 / relative rank error) of the approximate quantile used to prefilter rows before ranking.
_QUANTILE_ACCURACY = 10_000


@dataclass(frozen=True)
class HashedNgrams:
    """N-grams of ``shortest`` to ``longest`` words, joined by spaces and hashed into ``buckets`` with CRC-32.

    A word is a sequence of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
    """

    shortest: int = 1
    longest: int = 2
    buckets: int = 10_000

    def __post_init__(self) -> None:
        require_count("shortest", self.shortest)
        require_count("longest", self.longest, minimum=self.shortest)
        require_count("buckets", self.buckets)
        if self.buckets > MAX_BUCKETS:
            raise ValueError(
                f"buckets must be at most {MAX_BUCKETS}, not {self.buckets}"
            )

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each feature's bucket, each feature's text index, and each text's word count."""
        lowercased = pc.ascii_lower(texts).cast(pa.large_binary()).to_pylist()
        tokens = _WORD_OR_SENTINEL.findall(_SENTINEL.join([*lowercased, b""]))
        hashes = np.fromiter(map(crc32, tokens), np.int64, len(tokens))
        sentinel_candidates = np.flatnonzero(hashes == crc32(_SENTINEL)).tolist()
        text_ends = np.array(
            [i for i in sentinel_candidates if tokens[i] == _SENTINEL], np.int64
        )
        positions = np.arange(len(tokens))
        token_text_indices = np.searchsorted(text_ends, positions)
        words_remaining = text_ends[token_text_indices] - positions

        buckets, text_indices = [], []
        for length in range(1, self.longest + 1):
            if length > 1:
                # Extend the prefix's CRC incrementally to avoid building n-gram strings.
                prefix_hashes = map(crc32, repeat(b" "), hashes.tolist())
                hashes = np.fromiter(
                    map(crc32, tokens[length - 1 :], prefix_hashes), np.int64
                )
            if length >= self.shortest:
                valid_starts = np.flatnonzero(words_remaining >= length)
                buckets.append(hashes[valid_starts] % self.buckets)
                text_indices.append(token_text_indices[valid_starts])
        return (
            np.concatenate(buckets),
            np.concatenate(text_indices),
            np.diff(text_ends, prepend=-1) - 1,
        )


@dataclass(frozen=True, eq=False)
class ImportanceModel:
    """Per-bucket log-likelihood ratios (``gains``) for ``features``, in thousandths of a natural log."""

    features: HashedNgrams
    gains: np.ndarray

    @classmethod
    def fit(
        cls,
        corpus: DataFrame,
        target: DataFrame,
        features: HashedNgrams = HashedNgrams(),
    ) -> ImportanceModel:
        """Fit the model from the feature counts of both DataFrames, with add-one smoothing.

        Null texts have no features, and duplicate rows are each counted. An empty DataFrame is treated as
        a uniform distribution over the buckets. Only the ``text`` columns are read.
        """
        count_jobs = [
            partial(bucket_counts, docs, features) for docs in (corpus, target)
        ]
        corpus_counts, target_counts = (
            counts + 1.0 for counts in run_concurrently(corpus.sparkSession, count_jobs)
        )
        ratio = (
            target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
        )
        return cls(features, np.floor(LOG_SCALE * np.log(ratio)).astype(np.int64))

    def weigh(self, texts: pa.Array) -> pa.StructArray:
        buckets, text_indices, n_words = self.features.find(texts)
        n_features = np.bincount(text_indices, minlength=len(texts))
        weights = np.bincount(text_indices, self.gains[buckets], len(texts)).astype(
            np.int64
        )
        return pa.StructArray.from_arrays(
            [n_words, n_features, weights], ["n_words", "n_features", "weight"]
        )


def bucket_counts(docs: DataFrame, features: HashedNgrams) -> np.ndarray:
    """Count the features in each bucket across all texts. Each task emits at most one row per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(features.buckets, np.int64)
        for batch in batches:
            for texts in iter_slices(batch["text"]):
                counts += np.bincount(
                    features.find(texts)[0], minlength=features.buckets
                )
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "count": counts[nonzero_buckets]}
        )

    prepare_workers(docs.sparkSession)
    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_partition, "bucket long, count long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(features.buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    return counts


def with_importance(
    docs: DataFrame, model: ImportanceModel, seed: int = 0
) -> DataFrame:
    """Add or replace ``n_words``, ``n_features``, ``weight`` and ``score`` (the weight plus Gumbel noise).

    The noise depends only on the seed and ``doc_id``, so rows with the same id, including null, get the
    same noise. Null and empty texts have weight 0, and long texts are not truncated. Other columns are
    preserved, and empty input returns an empty DataFrame.
    """
    names = ("n_words", "n_features", "weight")
    stats = map_slices(
        docs.sparkSession,
        text_or_empty(),
        model.weigh,
        ", ".join(f"{n} long" for n in names),
    )
    return docs.withColumns(
        {
            **{name: stats[name] for name in names},
            "score": stats["weight"] + _gumbel_noise(seed),
        }
    )


def with_sample_rank(scored: DataFrame, percent: int, min_words: int = 0) -> DataFrame:
    """Add or replace ``rank`` on the output of ``with_importance``: 1-based for sampled rows, otherwise null.

    Samples the top ``percent`` by score, rounded down, of the rows with at least ``min_words``. Ties are
    broken by ascending ``doc_id`` (nulls first), then by a hash of the row. Duplicate rows get separate
    ranks. Other columns are preserved, and empty input returns an empty DataFrame.

    The input is materialized once. Only rows that pass an error-bounded approximate quantile cutoff are shuffled.
    """
    require_count("percent", percent, minimum=0)
    require_count("min_words", min_words, minimum=0)
    if percent > 100:
        raise ValueError(f"percent must be at most 100, not {percent}")
    is_eligible = (F.col("n_words") >= min_words).alias("is_eligible")
    rows = materialize(
        scored.drop("rank").select(
            "doc_id", "score", is_eligible, F.struct("*").alias("row")
        )
    )
    cutoff_quantile = 1 - percent / 100 - 2 / _QUANTILE_ACCURACY
    min_score = (
        F.percentile_approx("score", cutoff_quantile, _QUANTILE_ACCURACY)
        if cutoff_quantile > 0
        else F.min("score")
    )
    n_eligible, min_score = (
        rows.filter("is_eligible").agg(F.count("*"), min_score).first()
    )

    is_candidate = F.col("is_eligible") & (F.col("score") >= (min_score or 0))
    candidates = rows.filter(is_candidate).withColumns(
        {"score": -F.col("score"), "tie": F.xxhash64(F.to_json("row"))}
    )
    ranked = assign_dense_ids(candidates, ["score", "doc_id", "tie"], "rank")
    rank = F.when(F.col("rank") <= percent * n_eligible // 100, F.col("rank")).alias(
        "rank"
    )
    return ranked.select("row.*", rank).union(
        rows.filter(~is_candidate).select("row.*", F.lit(None).cast("long"))
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int,
    min_words: int = 0,
    features: HashedNgrams = HashedNgrams(),
    seed: int = 0,
) -> DataFrame:
    """Sample documents that resemble ``target``. See ``with_importance`` and ``with_sample_rank`` for columns and rules."""
    scored = with_importance(docs, ImportanceModel.fit(docs, target, features), seed)
    return with_sample_rank(scored, percent, min_words).filter(F.isnotnull("rank"))


def _gumbel_noise(seed: int) -> Column:
    uniform = (seeded_random_ints(seed, 1)[0] + 0.5) / 2**32
    return F.floor(-LOG_SCALE * F.ln(-F.ln(uniform)))
