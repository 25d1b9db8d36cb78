"""Word vectors by random indexing (Sahlgren, "An Introduction to Random Indexing", 2005).

Every word has a fixed, sparse, random index vector. Its learned vector is the sum of the index
vectors of its context words, over every occurrence in the corpus. Sums are associative, so the
vectors are learned in one pass over all documents and only partial sums are shuffled.

Each word has two features, its hashed spelling and its word shape, and its vector concatenates
their embeddings. The shape gives rare words an informative vector, and feature hashing fixes the
embedding table at 9 MB regardless of vocabulary size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendlake.llm.expressions import text_or_empty
from lendlake.llm.words import TokenizedTexts, mix64
from lendlake.llm.workers import prepare_workers, iter_slices
from lendlake.settings import require_count

# Byte classes for word shapes. All remaining bytes (the ASCII symbols) form one additional class.
_BYTE_CLASSES = (
    ascii_lowercase.encode(),
    ascii_uppercase.encode(),
    digits.encode(),
    b".,;:'\"()-",
    range(128, 256),
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_CLASS_LOOKUP = np.array(
    [
        next(
            (
                class_id
                for class_id, members in enumerate(_BYTE_CLASSES)
                if byte in members
            ),
            _NUM_BYTE_CLASSES - 1,
        )
        for byte in range(256)
    ],
    np.uint8,
)
_LENGTH_BIN_EDGES = np.array([2, 5, 9, 17])

SPELLING_ROWS = 2**16
SHAPE_ROWS = 2**_NUM_BYTE_CLASSES * _NUM_BYTE_CLASSES * (len(_LENGTH_BIN_EDGES) + 1)
TABLE_ROWS = SPELLING_ROWS + SHAPE_ROWS
HALF_VECTOR_DIM = 32
# The mean word vector, the mean absolute difference between adjacent vectors, and the log word count.
POOLED_DIM = 4 * HALF_VECTOR_DIM + 1

_INDEX_SIGNS = (1, -1, 1, -1)
_BLOCK_CELLS = 64 * HALF_VECTOR_DIM
_WORDS_AT_ONCE = 4096


def learn_word_vectors(docs: DataFrame, window: int = 2, seed: int = 0) -> np.ndarray:
    """Learn a table of centred, L2-normalized spelling and shape embeddings from co-occurrences within ``window`` words.

    The sums are integers, so the result does not depend on partitioning. A row is zero if no word with a
    context word maps to it, so a corpus without words gives an all-zero table.
    """
    require_count("window", window)
    prepare_workers(docs.sparkSession)
    partial_sums = docs.select(text_or_empty()).mapInArrow(
        lambda batches: _sum_context_vectors(batches, window, seed),
        "block int, sums binary",
    )
    totals = partial_sums.repartition("block").mapInArrow(
        _sum_blocks, partial_sums.schema
    )

    sums = np.zeros((TABLE_ROWS, HALF_VECTOR_DIM), np.float32)
    for block, packed in totals.collect():
        sums.reshape(-1, _BLOCK_CELLS)[block] = _unpack_block(packed)
    return np.concatenate(
        [_standardize(feature_sums) for feature_sums in np.split(sums, [SPELLING_ROWS])]
    )


def pool_word_vectors(table: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Pool all word vectors of each text into one row of ``POOLED_DIM`` features, or zeros if it has no words.

    The mean vector summarizes the words. The mean absolute difference between consecutive vectors
    measures their variation, which distinguishes prose from repetitive text.
    """
    words = TokenizedTexts.of(texts)
    indices = np.stack(_get_embedding_indices(words), axis=1)
    pooled = np.zeros((len(texts), 2, 2 * HALF_VECTOR_DIM))
    for (vector_sum, abs_diff_sum), (start, end) in zip(
        pooled, pairwise(words.bounds.tolist())
    ):
        prev_vector = 0
        for batch_start in range(start, end, _WORDS_AT_ONCE):
            vectors = table.take(
                indices[batch_start : min(batch_start + _WORDS_AT_ONCE, end)], axis=0
            ).reshape(-1, 2 * HALF_VECTOR_DIM)
            vector_sum += vectors.sum(axis=0)
            abs_diff_sum += np.abs(vectors[1:] - vectors[:-1]).sum(axis=0) + np.abs(
                vectors[0] - prev_vector
            )
            prev_vector = vectors[-1]
    word_counts = np.diff(words.bounds)[:, None]
    return np.hstack(
        [
            pooled.reshape(len(texts), -1) / np.maximum(word_counts, 1),
            np.log1p(word_counts),
        ]
    ).astype(np.float32)


def _get_embedding_indices(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's row indices for its spelling and its shape (byte classes present, last byte's class, length bin)."""
    byte_classes = _BYTE_CLASS_LOOKUP[words.data]
    class_masks = np.bitwise_or.reduceat(
        1 << byte_classes, np.stack([words.starts, words.ends], axis=1).ravel()
    )[::2]
    length_bins = np.searchsorted(
        _LENGTH_BIN_EDGES, words.ends - words.starts, side="right"
    )
    shape_ids = (
        length_bins * _NUM_BYTE_CLASSES + byte_classes[words.ends - 1]
    ) * 2**_NUM_BYTE_CLASSES + class_masks
    return (words.hashes() % SPELLING_ROWS).view(np.int64), SPELLING_ROWS + shape_ids


def _sum_context_vectors(
    batches: Iterator[pa.RecordBatch], window: int, seed: int
) -> Iterator[pa.RecordBatch]:
    random_bits = mix64(
        np.arange(len(_INDEX_SIGNS) * TABLE_ROWS, dtype=np.uint64)
    ) ^ np.uint64(seed)
    index_vector_dims = (
        (mix64(random_bits) % HALF_VECTOR_DIM)
        .astype(np.uint8)
        .reshape(len(_INDEX_SIGNS), TABLE_ROWS)
    )
    sums = np.zeros(TABLE_ROWS * HALF_VECTOR_DIM, np.int64)
    for words in (
        TokenizedTexts.of(texts)
        for batch in batches
        for texts in iter_slices(batch.column(0))
    ):
        rows_by_feature = _get_embedding_indices(words)
        num_following = words.following()
        for distance in range(1, window + 1):
            left_positions = np.flatnonzero(num_following >= distance)
            for rows in rows_by_feature:
                left_rows = rows[left_positions]
                right_rows = rows[left_positions + distance]
                for target_offsets, context_rows in (
                    (left_rows * HALF_VECTOR_DIM, right_rows),
                    (right_rows * HALF_VECTOR_DIM, left_rows),
                ):
                    for dims, sign in zip(index_vector_dims, _INDEX_SIGNS):
                        np.add.at(sums, target_offsets + dims[context_rows], sign)
    yield _pack_blocks(
        {
            block: values
            for block, values in enumerate(sums.reshape(-1, _BLOCK_CELLS))
            if values.any()
        }
    )


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(_BLOCK_CELLS, np.int64))
    for batch in batches:
        for block, packed in zip(*batch.to_pydict().values()):
            totals[block] += _unpack_block(packed)
    yield _pack_blocks(totals)


def _pack_blocks(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    packed = [
        pa.compress(values.tobytes(), "zstd", asbytes=True)
        for values in blocks.values()
    ]
    return pa.record_batch(
        {
            "block": pa.array(list(blocks), pa.int32()),
            "sums": pa.array(packed, pa.binary()),
        }
    )


def _unpack_block(packed: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, _BLOCK_CELLS * 8, "zstd"), np.int64)


def _standardize(sums: np.ndarray) -> np.ndarray:
    """Centre and L2-normalize the vectors, subtracting the common direction that frequent context words add to all."""

    def l2_normalize(vectors: np.ndarray) -> np.ndarray:
        return vectors / np.maximum(
            np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9
        )

    return l2_normalize(l2_normalize(sums) - l2_normalize(sums.sum(axis=0))) * sums.any(
        axis=1, keepdims=True
    )
