"""Filter documents with fixed rules and with outlier detection per language and source.

No single threshold on word length or symbol ratio suits both German legal text and English code. Instead, each
document's statistics form a feature vector, with a variance-stabilizing transform applied to the ratios, and each
language and source gets its own robust estimate of center and covariance. A document is dropped if its Mahalanobis
distance from that center is too large. This also catches documents that are unusual only in their combination of
statistics. Everything runs as native Spark expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.llm.robust_covariance import RobustCovariance, chi_square_quantile
from lendlake.llm.text_statistics import STATISTIC_COLUMNS, text_statistics
from lendlake.settings import require_count
from lendlake.sources.workspace import materialize

# Per-feature differences too small to indicate quality. On the arcsine scale, 0.05 is the step from a ratio of 0 to
# 0.25%, 0.1 from 0 to 1% and 0.25 from 0 to 6%, so a date or a repeated chorus does not make a document an outlier.
RESOLUTIONS = {
    "word_length": 0.05,
    "symbols": 0.05,
    "capitals": 0.05,
    "digits": 0.1,
    "duplicate_lines": 0.25,
    "repeated_words": 0.25,
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and settings for outlier detection.

    Attributes:
        min_words: base rule; the minimum word count.
        max_repeat_percent: base rule; the maximum percentage of words that are part of repeated trigrams.
        by: the grouping columns. Each combination of values, including nulls, gets its own estimate.
        support: the fraction of each group assumed to be inliers. The remaining rows cannot skew its estimate.
        confidence: the fraction of a normally distributed group that would be kept.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    by: tuple[str, ...] = ("lang", "source")
    support: float = 0.6
    confidence: float = 0.999

    def __post_init__(self) -> None:
        require_count("min_words", self.min_words)
        require_count("max_repeat_percent", self.max_repeat_percent, minimum=0)
        if not 0 < self.confidence < 1:
            raise ValueError(
                f"confidence must lie between 0 and 1, not {self.confidence!r}"
            )
        self.estimator()

    def estimator(self) -> RobustCovariance:
        return RobustCovariance(RESOLUTIONS, self.support)

    @property
    def max_distance(self) -> float:
        return math.sqrt(chi_square_quantile(self.confidence, len(RESOLUTIONS)))


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``text_statistics`` counts, computed over each full text. A null text is treated as empty.

    Existing columns with those names are replaced and others are preserved. Empty input gives empty output.
    """
    return docs.drop(*STATISTIC_COLUMNS).select(
        "*", F.inline(F.array(text_statistics()))
    )


def with_verdicts(
    stats_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``base_failed``, ``distance`` and ``kept`` to the output of ``with_text_statistics``.

    Every row that passes the base rules contributes to its group's estimate, including duplicates. A row that
    fails them has a null distance and is not kept. In a group of one row, or of identical rows, the distance is 0.
    Ids are not used. Existing columns with these three names are replaced and others are preserved.
    Empty input gives empty output.

    The rows are materialized once, and the estimator reads only the features. Drop the text first if it is not needed.
    """
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | too_repetitive
    features_df = stats_df.drop("base_failed", "distance", "kept").select(
        F.struct("*").alias("row"),
        _group(rules),
        base_failed.alias("base_failed"),
        *[
            F.when(~base_failed, value).alias(name)
            for name, value in features().items()
        ],
    )
    features_df = materialize(features_df)
    estimator = rules.estimator()
    estimates = estimator.fit(
        features_df.filter("NOT base_failed").select("group", *RESOLUTIONS)
    )
    scored_df = features_df.join(estimates, "group", "left").withColumn(
        "distance", F.sqrt(estimator.squared_distance())
    )
    is_inlier = F.coalesce(F.col("distance") <= rules.max_distance, F.lit(False))
    return scored_df.select("row.*", "base_failed", "distance", is_inlier.alias("kept"))


def drop_rejected(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the documents that ``with_verdicts`` marks as ``kept``, with exactly the input columns."""
    stats_df = with_text_statistics(
        docs.select("text", _group(rules), F.struct("*").alias("doc"))
    ).drop("text")
    return (
        with_verdicts(stats_df, replace(rules, by=("group",)))
        .filter("kept")
        .select("doc.*")
    )


def features() -> dict[str, Column]:
    """Return the feature columns for a text with words: log mean word length and arcsine square roots of the ratios."""

    def arcsine_ratio(numerator: str, denominator: str) -> Column:
        return F.asin(F.sqrt(F.col(numerator) / F.col(denominator)))

    return {
        "word_length": F.ln(F.col("word_chars") / F.col("n_words")),
        "symbols": arcsine_ratio("n_symbols", "word_chars"),
        "capitals": arcsine_ratio("n_capitals", "word_chars"),
        "digits": arcsine_ratio("n_digits", "word_chars"),
        "duplicate_lines": arcsine_ratio("n_dup_lines", "n_lines"),
        "repeated_words": arcsine_ratio("n_repeat_words", "n_words"),
    }


def _group(rules: QualityRules) -> Column:
    """Serialize the grouping columns into a non-null string key that distinguishes nulls from empty values."""
    return (F.to_json(F.struct(*rules.by)) if rules.by else F.lit("")).alias("group")
