"""Prune a large table to the rows that may match a batch's keys, before any shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The Bloom filter has one row per non-zero 64-bit word, so the broadcast is at most 32 MB for any batch size.
# The false positive rate is about 1% for a batch of ten million keys, and nearly 100% for a hundred million.
FILTER_WORDS = 2**21
_BITS_PER_KEY = 5
# The filter is broadcast through the driver. Unless the batch is small, build it only for a table with several times
# as many rows, since shuffling a smaller table costs no more than shuffling the batch.
SMALL_BATCH_ROWS = 10_000
MIN_ROWS_PER_KEY = 4


class BatchKeys:
    """Pruning filters built from a batch's key columns, with no false negatives.

    Ids are filtered by the batch's min/max range, which lets Parquet skip row groups using its statistics.
    Keys of any type are also checked against a blocked Bloom filter (all bits of a key in one word),
    unless the batch is so large relative to the table that it would prune little.
    """

    def __init__(self, batch: DataFrame, columns: Sequence[str]) -> None:
        self._batch = batch
        ranges = [
            F.array(F.min(name), F.max(name)).alias(name)
            for name, dtype in batch.select(*columns).dtypes
            if dtype == "bigint"
        ]
        self._ranges = batch.agg(F.count("*").alias("_rows"), *ranges).first().asDict()
        self._rows = self._ranges.pop("_rows")

    def narrow(self, rows: DataFrame, column: str) -> DataFrame:
        """Return the rows whose ``column`` is in the batch, plus false positives (a few, or a few per batch row)."""
        if column in self._ranges:
            rows = rows.filter(F.col(column).between(*self._ranges[column]))
        if (
            self._rows > SMALL_BATCH_ROWS
            and rows.count() < MIN_ROWS_PER_KEY * self._rows
        ):
            return rows
        word_index, mask = _bloom_word_and_mask(column)
        bloom_df = self._batch.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        might_contain = (word_index == F.col("_word")) & (
            mask.bitwiseAND(F.col("_bits")) == mask
        )
        return rows.join(F.broadcast(bloom_df), might_contain, "left_semi")


def _bloom_word_and_mask(column: str) -> tuple[Column, Column]:
    """Return a key's word index, from the low bits of its hash, and its bit mask, from the high bits."""
    key_hash = F.xxhash64(column)
    bit_positions = [
        F.shiftright(key_hash, 58 - 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    ]
    return F.pmod(key_hash, F.lit(FILTER_WORDS)), reduce(
        lambda acc, bit: acc.bitwiseOR(bit), bits
    )
