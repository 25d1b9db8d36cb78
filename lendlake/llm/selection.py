"""Apply keep/drop decisions made on ids and digests to the full documents, shuffling as little text as possible."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.llm.bloom import build_filter, may_contain


def may_contain_doc_id(ids: DataFrame) -> Column:
    """Return a Bloom filter predicate that is true for every ``doc_id`` in ``ids``, including null.

    False positives are rare, but become more frequent if there are too many ids.
    """
    id_hash = F.xxhash64(F.col("doc_id").cast("long"))
    filter_words, n_words = build_filter(ids, id_hash)
    return may_contain(filter_words.scalar(), n_words, id_hash)


def drop_duplicate_rows(
    docs: DataFrame,
    digest: Column,
    duplicate_keys: DataFrame,
    spared: Column | None = None,
) -> DataFrame:
    """Drop the rows whose (``doc_id``, ``digest``) key is in ``duplicate_keys``, keeping one if its ``wins`` is true.

    The retained row is the one whose JSON serialization sorts first. Every other key must have a single row,
    or only rows exempted by ``spared``. Rows whose id the Bloom filter rules out pass straight through,
    so only the remaining candidates are digested and shuffled.
    """
    is_candidate = may_contain_doc_id(duplicate_keys) & (
        F.lit(True) if spared is None else ~spared
    )

    def build_key(digest: Column) -> Column:
        return F.struct(
            F.col("doc_id").cast("long").alias("doc_id"), digest.alias("digest")
        ).alias("identity")

    candidates = docs.filter(is_candidate).select(
        build_key(digest), F.struct("*").alias("row")
    )
    deduplicated = candidates.groupBy("identity").agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    keys_to_drop = duplicate_keys.filter("NOT wins").select(build_key(F.col("digest")))
    return docs.filter(~is_candidate).union(
        deduplicated.join(keys_to_drop, "identity", "left_anti").select("row.*")
    )
