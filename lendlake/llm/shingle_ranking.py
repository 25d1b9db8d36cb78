"""Build the shingle set of each text in a corpus, ordered by ascending document frequency.

Document frequencies are computed over all texts without exploding to one row per shingle. Distinct
texts are hash-partitioned into blocks of a few megabytes. Each block counts its shingles locally, then
gets the global frequencies of those that are not unique to it from ``shingle_counts``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lendlake.functions.columns import coalesce_zero
from lendlake.llm.expressions import sha256, text_or_empty
from lendlake.llm.shingle_counts import MESSAGE_SCHEMA, ButterflyNetwork, lookup_totals
from lendlake.llm.words import shingle_sets
from lendlake.llm.workers import prepare_workers, iter_slices
from lendlake.session import shuffle_partitions
from lendlake.settings import require_count

BLOCK_BYTES = 4 * 2**20
PARITY_WORDS = 4

_ROW_OVERHEAD_BYTES = 64
_DEDUP_CACHE_SIZE = 2**17
_RANKED_SETS_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "first_id": pa.int64(),
        "set_id": pa.int64(),
        "size": pa.int64(),
        "shared": pa.list_(pa.int64()),
        "list_lengths": pa.float64(),
        "parity": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size in words (``shingle_words``) and minimum Jaccard similarity (``percent``) for two texts to match."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        require_count("shingle_words", self.shingle_words)
        require_count("percent", self.percent)
        if self.percent > 100:
            raise ValueError(f"percent must be at most 100, not {self.percent}")


def text_digest() -> Column:
    """Return the SHA-256 digest of a document's text, which is its key in the ranked sets."""
    return sha256(text_or_empty()).alias("digest")


def build_ranked_sets(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per distinct text with its ``digest``, minimum doc id ``first_id``, unique ``set_id`` and ``size``.

    Three more columns are null if the set is empty or has too many unique shingles to match any other:

    * ``shared``: the shingles that may also occur in other texts, rarest first.
    * ``list_lengths``: the total posting list length of the prefix, the rarest shingles of which any
      similar set must contain at least one.
    * ``parity``: a bitmap in which each shared shingle toggles one bit.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    total_bytes = docs.agg(
        coalesce_zero(
            F.sum(F.octet_length(text_or_empty()).cast("long") + _ROW_OVERHEAD_BYTES)
        )
    ).first()[0]
    network = ButterflyNetwork.spanning(
        max(shuffle_partitions(spark), math.ceil(total_bytes / BLOCK_BYTES))
    )

    texts = docs.select(
        text_digest(),
        F.col("doc_id").cast("long").alias("first_id"),
        text_or_empty().alias("text"),
    )
    blocks = (
        texts.mapInArrow(_drop_recent_duplicates, texts.schema)
        .withColumn("block", F.pmod(F.xxhash64("digest"), F.lit(network.nodes)))
        .repartition("block")
        .groupBy("block", "digest")
        .agg(F.min(F.struct(F.isnull("first_id"), "first_id", "text")).alias("first"))
    )
    # Both consumers of `blocks` read the same columns, so Spark reuses the exchange and shuffles the texts once.
    block_counts = blocks.groupBy("block").applyInArrow(
        lambda block: _count_block_shingles(block, similarity, network), MESSAGE_SCHEMA
    )
    cogrouped = blocks.groupBy("block").cogroup(
        network.answer(block_counts).groupBy("sender")
    )
    return cogrouped.applyInArrow(
        lambda block, totals: _rank_block(block, totals, similarity, network),
        from_arrow_schema(_RANKED_SETS_SCHEMA),
    )


def _drop_recent_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate map-side, dropping texts that this task recently emitted with an equal or smaller id."""
    min_id_by_digest: dict[bytes, float] = {}

    def should_emit(digest: bytes, doc_id: int | None) -> bool:
        sort_key = math.inf if doc_id is None else doc_id
        if digest in min_id_by_digest and min_id_by_digest[digest] <= sort_key:
            return False
        min_id_by_digest[digest] = sort_key
        return True

    for batch in batches:
        if len(min_id_by_digest) > _DEDUP_CACHE_SIZE:
            min_id_by_digest.clear()
        batch = batch.sort_by("first_id")
        yield batch.filter(
            list(
                map(
                    should_emit,
                    batch["digest"].to_pylist(),
                    batch["first_id"].to_pylist(),
                )
            )
        )


def _shingle_block(block: pa.Table, similarity: SimilarityConfig) -> list[np.ndarray]:
    texts = pc.struct_field(block["first"], "text").combine_chunks()
    return [
        shingles
        for text_slice in iter_slices(texts)
        for shingles in shingle_sets(text_slice, similarity.shingle_words)
    ]


def _count_block_shingles(
    block: pa.Table, similarity: SimilarityConfig, network: ButterflyNetwork
) -> pa.Table:
    addresses = network.addresses(np.concatenate(_shingle_block(block, similarity)))
    return network.send(
        block["block"][0].as_py(), *np.unique(addresses, return_counts=True)
    )


def _rank_block(
    block: pa.Table,
    totals: pa.Table,
    similarity: SimilarityConfig,
    network: ButterflyNetwork,
) -> pa.Table:
    sets = _shingle_block(block, similarity)
    sizes = np.array([len(shingles) for shingles in sets])
    doc_freqs = np.split(
        lookup_totals(network.addresses(np.concatenate(sets)), totals),
        np.cumsum(sizes)[:-1],
    )
    ranked_columns = zip(
        *(
            _rank_set(shingles, freqs, similarity.percent)
            for shingles, freqs in zip(sets, doc_freqs)
        )
    )
    # Assign ids in digest order so that they are deterministic across task retries.
    set_ids = (block["block"][0].as_py() << 32) + pc.rank(
        block["digest"]
    ).to_numpy().astype(np.int64)
    first_ids = pc.struct_field(block["first"], "first_id")
    return pa.table(
        [block["digest"], first_ids, set_ids, sizes, *map(list, ranked_columns)],
        schema=_RANKED_SETS_SCHEMA,
    )


def _rank_set(shingles: np.ndarray, doc_freqs: np.ndarray, percent: int) -> tuple:
    """Compute ``shared``, ``list_lengths`` and ``parity`` from sorted shingles and their document frequencies."""
    num_unique = np.count_nonzero(doc_freqs == 1)
    max_unmatched = len(shingles) * (100 - percent) // 100
    if num_unique > max_unmatched or not len(shingles):
        return None, None, None
    freq_order = np.argsort(doc_freqs, kind="stable")
    shared = shingles[freq_order[num_unique:]].view(np.int64)
    bucket_counts = np.bincount(
        shared % (64 * PARITY_WORDS), minlength=64 * PARITY_WORDS
    )
    return (
        shared,
        float(doc_freqs[freq_order[num_unique : max_unmatched + 1]].sum()),
        np.packbits(bucket_counts % 2).view(np.int64),
    )
