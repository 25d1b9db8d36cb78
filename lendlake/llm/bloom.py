"""A Bloom filter over 64-bit hashes, stored as a word array and built and queried with native Spark expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Caps the filter at 8 MB. The false positive rate is about 0.2% up to 2 million hashes and 25% at 20 million.
MAX_WORDS = 2**20

_HASHES_PER_WORD = 2
_BITS_PER_HASH = 3


def build_filter(rows: DataFrame, hash_col: Column) -> tuple[DataFrame, int]:
    """Return a single-row DataFrame with the filter's word array, and the word count. Scans ``rows`` twice."""
    n_words = min(rows.count() // _HASHES_PER_WORD + 1, MAX_WORDS)
    zero_words_df = (
        rows.sparkSession.range(n_words).toDF("word").withColumn("bits", F.lit(0))
    )
    words_df = (
        zero_words_df.union(rows.select(*_get_word_index_and_mask(hash_col, n_words)))
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
    )
    return (
        words_df.agg(F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"]),
        n_words,
    )


def may_contain(words: Column, n_words: int, hash_col: Column) -> Column:
    """Test whether a hash may be in the filter. False positives are possible, but false negatives are not."""
    word_index, mask = _get_word_index_and_mask(hash_col, n_words)
    return F.bitwise_not(F.get(words, word_index)).bitwiseAND(mask) == 0


def _get_word_index_and_mask(hash_col: Column, n_words: int) -> tuple[Column, Column]:
    # A 64-bit shift only uses the lowest six bits of the shift amount, so no masking is needed.
    shift_amounts = [
        F.shiftright(hash_col, 58 - 6 * i).cast("int") for i in range(_BITS_PER_HASH)
    ]
    bit_masks = [
        F.call_function("shiftleft", F.lit(1).cast("long"), shift)
        for shift in shift_amounts
    ]
    return F.pmod(hash_col, F.lit(n_words)).cast("int"), reduce(
        lambda acc, mask: acc.bitwiseOR(mask), bit_masks
    )
