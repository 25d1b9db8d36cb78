"""Exact deduplication against historical documents indexed by minimal perfect hashing.

Texts are compared ignoring ASCII case, and null is treated as empty. The history's distinct SHA-256
digests are hash-partitioned into shards, each stored as one row with a perfect hash function and its
slots. A slot holds the full digest and a locator, which is the ``doc_id`` of the retained row.

A lookup first compares the full digest in the slot. One text with that digest is then compared byte for
byte with the text at the locator, so a stale index cannot cause incorrect removals. Within a single
table, texts with the same SHA-256 are assumed equal, and those missing from the history are grouped by
digest. All texts are hashed in one pass; after that, only duplicates are rehashed or shuffled.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lendlake.llm.expressions import repeat_rows, sha256, text_or_empty
from lendlake.llm.perfect_hash import PerfectHash
from lendlake.llm.selection import drop_duplicate_rows, may_contain_doc_id
from lendlake.session import shuffle_partitions
from lendlake.settings import require_count
from lendlake.sources.shipping import distribute_package
from lendlake.sources.workspace import materialize, temporary_steps

KEYS_PER_SHARD = 16_384

_DIGEST_WORDS = 4
_SHARD_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "level_sizes": pa.list_(pa.int64()),
        "bitmap": pa.binary(),
        "digests": pa.binary(),
        "locators": pa.binary(),
    }
)
_HITS_SCHEMA = pa.schema({"digest": pa.binary(), "locator": pa.int64()})


@dataclass(frozen=True)
class History:
    """Historical documents and their index, a plain table that can be saved as Parquet and reused across batches."""

    docs: DataFrame
    index: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, keys_per_shard: int = KEYS_PER_SHARD) -> History:
        """Index ``docs``, keeping the largest id per distinct text. Rows with a null id have no locator and are skipped."""
        require_count("keys_per_shard", keys_per_shard)
        return cls(
            docs,
            _build_digest_index(
                docs.select("doc_id", _normalized_text_digest()), keys_per_shard
            ),
        )

    def look_up(self, digests_df: DataFrame) -> DataFrame:
        """Return ``digest`` and ``locator`` for each digest found in the index. Input digests must be distinct."""
        distribute_package(digests_df.sparkSession)
        (n_shards,) = self.index.select("n_shards").first() or (1,)
        cogrouped = _group_by_shard(digests_df.select("digest"), n_shards).cogroup(
            self.index.groupBy("shard")
        )
        return cogrouped.applyInArrow(_probe_shard, from_arrow_schema(_HITS_SCHEMA))


def mark_exact_duplicates(docs: DataFrame, history: History | None = None) -> DataFrame:
    """Flag which row to keep in each group of exact duplicates.

    Returns ``doc_id``, ``keep_id``, ``group_size`` (rows in ``docs`` with equal text), ``kept`` and
    ``text_sha256`` for each input row. If a text exists in the history, the historical row is kept, and
    it may also appear in ``docs``. Otherwise, or without a ``history``, the row with the largest id is kept.
    If several rows share that id, only one is kept. Null ids have the lowest priority. Other columns are
    ignored, and empty input returns an empty result.
    """
    counts_df = _count_rows_by_digest_and_id(docs)
    expanded_df = repeat_rows(
        counts_df.join(_build_duplicate_groups(docs, counts_df, history), "digest"),
        "n_rows",
        "nth",
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("nth") == 0)
    hex_digest = F.lower(F.hex("digest"))
    return expanded_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        is_kept.alias("kept"),
        hex_digest.alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, history: History | None = None) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` flags as kept, preserving the input columns.

    Ties between rows with the retained id and equal text go to the row whose JSON representation sorts first.
    """
    with temporary_steps() as checkpoint:
        counts_df = _count_rows_by_digest_and_id(docs)
        flagged_df = counts_df.join(
            _build_duplicate_groups(docs, counts_df, history), "digest"
        ).withColumn("wins", F.expr("doc_id <=> keep_id"))
        return drop_duplicate_rows(
            docs,
            _normalized_text_digest(),
            checkpoint(flagged_df.where("NOT wins OR n_rows > 1")),
        )


def _build_digest_index(digests_df: DataFrame, keys_per_shard: int) -> DataFrame:
    spark = digests_df.sparkSession
    distribute_package(spark)
    with temporary_steps() as checkpoint:
        locator = F.max(F.col("doc_id").cast("long")).alias("locator")
        locators_df = materialize(
            digests_df.where(F.isnotnull("doc_id")).groupBy("digest").agg(locator)
        )
        n_shards = max(
            shuffle_partitions(spark), math.ceil(locators_df.count() / keys_per_shard)
        )
        shards_df = _group_by_shard(locators_df, n_shards).applyInArrow(
            _build_shard, from_arrow_schema(_SHARD_SCHEMA)
        )
        return checkpoint(shards_df.withColumn("n_shards", F.lit(n_shards)))


def _build_history_from_upper_half(docs: DataFrame, digests_df: DataFrame) -> History:
    """Build a fallback history from the upper half of the ids, which take precedence over lower-half duplicates."""
    median_id = digests_df.agg(
        F.percentile_approx(F.col("doc_id").cast("long"), 0.5)
    ).first()[0]
    is_upper_half = F.col("doc_id") >= F.lit(median_id)
    return History(
        docs.where(is_upper_half),
        _build_digest_index(digests_df.where(is_upper_half), KEYS_PER_SHARD),
    )


def _count_rows_by_digest_and_id(docs: DataFrame) -> DataFrame:
    digests_df = docs.select("doc_id", _normalized_text_digest())
    return materialize(
        digests_df.groupBy("digest", "doc_id").agg(F.count("*").alias("n_rows"))
    )


def _build_duplicate_groups(
    docs: DataFrame, counts_df: DataFrame, history: History | None
) -> DataFrame:
    """Return ``digest``, ``keep_id`` and ``group_size`` for each distinct text."""
    with temporary_steps() as checkpoint:
        history = history or _build_history_from_upper_half(docs, counts_df)
        groups_df = counts_df.groupBy("digest").agg(
            F.sum("n_rows").alias("group_size"), F.max("doc_id").alias("largest_id")
        )
        groups_df = materialize(
            groups_df.join(history.look_up(groups_df), "digest", "left")
        )
        # A single-row group that matches its own index entry removes nothing, so skip verification.
        is_self_match = (F.col("group_size") == 1) & F.col("largest_id").eqNullSafe(
            F.col("locator")
        )
        verified_df = _verify_hits(
            groups_df.where(F.isnotnull("locator") & ~is_self_match), docs, history.docs
        )
        keep_id = F.when(F.col("same_bytes"), F.col("locator")).otherwise(
            F.col("largest_id")
        )
        return checkpoint(
            groups_df.join(verified_df, "digest", "left").select(
                "digest", keep_id.alias("keep_id"), "group_size"
            )
        )


def _verify_hits(
    hits_df: DataFrame, docs: DataFrame, history_docs: DataFrame
) -> DataFrame:
    """Return ``same_bytes`` per ``digest``: whether its text in ``docs`` matches the historical row at its ``locator``."""
    hits_df = materialize(hits_df.select("digest", "locator", "largest_id"))
    is_candidate = may_contain_doc_id(
        hits_df.select(F.explode(F.array("locator", "largest_id")).alias("doc_id"))
    )
    history_texts_df = history_docs.where(is_candidate).select(
        F.col("doc_id").alias("locator"), text_or_empty().alias("earlier_text")
    )
    matched_history_df = history_texts_df.join(hits_df, "locator")
    texts_df = (
        docs.where(is_candidate)
        .select(_normalized_text_digest(), text_or_empty().alias("text"))
        .dropDuplicates(["digest"])
    )
    is_same_text = (F.col("text") == F.col("earlier_text")) | (
        _normalize_text("text") == _normalize_text("earlier_text")
    )
    return (
        texts_df.join(matched_history_df, "digest")
        .groupBy("digest")
        .agg(F.bool_or(is_same_text).alias("same_bytes"))
    )


def _normalize_text(column: str) -> Column:
    """Lowercase A-Z only. ASCII text uses ``lower``, which is equivalent to ``translate`` there and much faster."""
    text = text_or_empty(column)
    is_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def _normalized_text_digest() -> Column:
    return sha256(_normalize_text("text")).alias("digest")


def _group_by_shard(df: DataFrame, n_shards: int) -> GroupedData:
    return df.withColumn(
        "shard", F.pmod(F.xxhash64("digest"), F.lit(n_shards))
    ).groupBy("shard")


def _digests_to_keys(digests: bytes) -> np.ndarray:
    return np.frombuffer(digests, "<u8").reshape(-1, _DIGEST_WORDS)


def _build_shard(winners: pa.Table) -> pa.Table:
    keys = _digests_to_keys(b"".join(winners["digest"].to_pylist()))
    perfect_hash = PerfectHash.build(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    locators = winners["locator"].to_numpy().astype("<i8")
    slots = {
        "digests": keys[slot_order].tobytes(),
        "locators": locators[slot_order].tobytes(),
    }
    return pa.Table.from_pylist(
        [{"shard": winners["shard"][0].as_py(), **asdict(perfect_hash), **slots}],
        _SHARD_SCHEMA,
    )


def _probe_shard(wanted: pa.Table, shards: pa.Table) -> pa.Table:
    if not wanted.num_rows or not shards.num_rows:
        return _HITS_SCHEMA.empty_table()
    (shard,) = shards.to_pylist()
    keys = _digests_to_keys(b"".join(wanted["digest"].to_pylist()))
    slots = PerfectHash(shard["level_sizes"], shard["bitmap"]).slots(keys)
    is_member = (slots >= 0) & (_digests_to_keys(shard["digests"])[slots] == keys).all(
        axis=1
    )
    return pa.table(
        [wanted["digest"], np.frombuffer(shard["locators"], "<i8")[slots]],
        _HITS_SCHEMA.names,
    ).filter(is_member)
