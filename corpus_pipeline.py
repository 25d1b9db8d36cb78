"""Corpus pipeline: quality filtering, exact and near deduplication, source mixing and tokenization.

Each stage takes a session, the previous stage's output and the data directory. All stages except the last
preserve their input columns. Every stage treats null text as empty, accepts null and duplicate ids,
processes texts without truncation, and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake.llm import (
    exact_dedup,
    jaccard,
    jobs,
    mixing,
    quality,
    sentencepiece_codec,
)
from lendlake.llm.shingle_ranking import SimilarityConfig
from lendlake.sources.workspace import release_checkpoints, temporary_steps


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labels in ``sf_dir`` and drop the documents it rejects."""
    return quality.drop_low_quality(docs, jobs.build_quality_model(docs, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the row with the largest id in each group."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents at 80% Jaccard similarity of five-word shingles and keep the row with the smallest id."""
    return jaccard.drop_near_duplicates(
        docs, SimilarityConfig(shingle_words=5, percent=80)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to meet its source's target weight. Repeated rows keep their id."""
    return mixing.mix_sources(
        docs, mixing.assign_cyclic_weights(docs, jobs.SOURCE_WEIGHTS)
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its SentencePiece token ids, verified by round-trip decoding."""
    return sentencepiece_codec.encode_texts(docs).drop("text")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each stage's output to Parquet."""
    docs = jobs.read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        with temporary_steps() as checkpoint:
            stage_output_df = checkpoint(stage(spark, docs, sf_dir))
        release_checkpoints(docs)
        docs = stage_output_df
    return docs
