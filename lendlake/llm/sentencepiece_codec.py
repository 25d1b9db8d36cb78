"""SentencePiece encoding and decoding with the ``tokenizers`` library, verified against ``sentencepiece``.

Each task rebuilds the model from its file. If no piece crosses a word boundary, the distinct words
missing from the task's cache are encoded in multithreaded batches, and each text's ids are assembled
from those of its words. This is fast enough to verify every word of every text rather than a sample. Both
operators are maps over full texts and require no shuffle.
"""

from __future__ import annotations

import operator
import os
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lendlake.llm.expressions import text_or_empty
from lendlake.llm.sentencepiece_model import SPACE_MARKER, SentencePieceModel
from lendlake.llm.workers import map_slices, read_tokenizer_file, iter_slices
from lendlake.settings import require_count

DEFAULT_MODEL = "piece_bpe_32k.model"

_CACHE_BYTES = 48 * 2**20
# Cached words are rehashed for every slice, so slices must be large to amortize the cost.
_SLICE_BYTES = 2 * 2**20
_WORDS_PER_BATCH = 2**13
_IDS_PER_BATCH = 2**17
_ENCODED_WORDS_SCHEMA = pa.schema(
    {"word": pa.large_string(), "ids": pa.list_(pa.int32()), "disputed": pa.bool_()}
)
# Appending this normalizer_spec to a model file disables the character map, dummy prefix and extra whitespace removal.
_NO_NORMALIZATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
# A rebuilt model must encode these full texts exactly as sentencepiece does before it is used.
_SELF_TEST_TEXTS = (
    "",
    " ",
    "a",
    " Two  spaces,\ttab\nand line ",
    "x" + " " * 40 + "y",
    "naïve 数字 12345 🙂",
    "<s>a</s><unk>",
)


class SentencePieceCodec:
    """A rebuilt model with a bounded cache of encoded words. Raises ``ValueError`` if the self-test fails."""

    def __init__(self, model_bytes: bytes) -> None:
        model = SentencePieceModel.parse(model_bytes)
        self._steps = model.normalizing_steps()
        self._encoder = model.encoder()
        self._decoder = model.decoder()
        self._prefix = " " if model.adds_prefix else ""
        self._splits_at_words = model.splits_at_words
        self._original = SentencePieceProcessor(model_proto=model_bytes)
        self._original_for_words = SentencePieceProcessor(
            model_proto=model_bytes + _NO_NORMALIZATION
        )
        self._known = _ENCODED_WORDS_SCHEMA.empty_table()
        if self.encode(_SELF_TEST_TEXTS)[0].to_pylist() != self._original.encode(
            list(_SELF_TEST_TEXTS), num_threads=1
        ):
            raise ValueError("the rebuilt model does not encode as sentencepiece does")

    def encode(self, texts: Sequence[str]) -> tuple[pa.ListArray, list[bool]]:
        """Return each text's token ids and whether its normalization and word encodings match ``sentencepiece``."""
        normalized = [self._normalize(text) for text in texts]
        words, text_offsets = self._cut(normalized)
        dict_encoded = words.dictionary_encode()
        word_encodings = self._look_up(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        ids = pa.ListArray.from_arrays(
            word_encodings["ids"].offsets.take(text_offsets),
            word_encodings["ids"].values,
        )
        mismatch_counts = np.diff(
            np.searchsorted(np.flatnonzero(word_encodings["disputed"]), text_offsets)
        )
        return ids, [
            not count and self._normalized_alike(*pair)
            for count, *pair in zip(mismatch_counts, texts, normalized)
        ]

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text. Neither the lists nor their elements may be null."""
        texts = []
        for batch in iter_slices(ids, _IDS_PER_BATCH):
            flat_ids, offsets = (
                batch.flatten().to_numpy().tolist(),
                batch.offsets.to_numpy(),
            )
            texts += self._decoder.decode_batch(
                [flat_ids[start:end] for start, end in pairwise(offsets - offsets[0])]
            )
        return texts

    def _normalize(self, text: str) -> str:
        for step in self._steps:
            text = step(text)
        return self._prefix + text.replace(SPACE_MARKER, " ") if text else ""

    def _normalized_alike(self, text: str, normalized: str) -> bool:
        return (
            not self._steps
            or self._original.normalize(text).replace(SPACE_MARKER, " ") == normalized
        )

    def _cut(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Split texts into words with their leading spaces, and return the words and each text's offsets into them.

        Texts are left whole if the model's pieces can cross word boundaries.
        """
        _, offsets, data = pa.array(texts, pa.large_string()).buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
        is_boundary = np.zeros(offsets[-1] + 1, bool)
        if self._splits_at_words:
            is_space = np.frombuffer(data, np.uint8, offsets[-1]) == ord(" ")
            is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), data
        ), np.searchsorted(boundaries, offsets)

    def _look_up(self, distinct_words: pa.Array) -> pa.RecordBatch:
        """Return ``ids`` and the mismatch flag ``disputed`` for each word, encoding and caching any cache misses."""
        if self._known.get_total_buffer_size() > _CACHE_BYTES:
            self._known = _ENCODED_WORDS_SCHEMA.empty_table()
        # Use the much smaller input as the build side and probe with the cache, to avoid a cache-sized hash table.
        match_indices = pc.index_in(self._known["word"], distinct_words)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_words)), hit_indices)
        batches = (
            distinct_words.take(miss_indices[start : start + _WORDS_PER_BATCH])
            for start in range(0, len(miss_indices), _WORDS_PER_BATCH)
        )
        new_entries = pa.Table.from_batches(
            map(self._encode_words, batches), _ENCODED_WORDS_SCHEMA
        )
        entries = pa.concat_tables(
            [self._known.filter(match_indices.is_valid()), new_entries]
        )
        self._known = pa.concat_tables([self._known, new_entries.combine_chunks()])
        input_order = np.argsort(np.concatenate([hit_indices, miss_indices]))
        return pa.record_batch(
            {
                name: entries[name].combine_chunks().take(input_order)
                for name in ("ids", "disputed")
            }
        )

    def _encode_words(self, batch: pa.Array) -> pa.RecordBatch:
        words = batch.to_numpy(zero_copy_only=False).tolist()
        ids = [
            encoding.ids
            for encoding in self._encoder.encode_batch_fast(
                words, add_special_tokens=False
            )
        ]
        is_mismatch = list(
            map(operator.ne, ids, self._original_for_words.encode(words, num_threads=1))
        )
        return pa.record_batch([batch, ids, is_mismatch], schema=_ENCODED_WORDS_SCHEMA)


@dataclass(frozen=True)
class _TaskScopedCodec:
    """Lazily builds one codec per task, so it is released with the task rather than retained by a reused worker."""

    model_file: bytes
    threads: int

    @cached_property
    def codec(self) -> SentencePieceCodec:
        # tokenizers sizes its thread pool from this variable the first time a process encodes a batch.
        os.environ.setdefault("RAYON_NUM_THREADS", str(self.threads))
        return SentencePieceCodec(self.model_file)


def encode_texts(
    docs: DataFrame, model: str = DEFAULT_MODEL, threads: int = 2
) -> DataFrame:
    """Tokenize each full ``text`` and add the ``ids``, ``n_tokens``, ``parity`` and ``round_trip`` columns.

    ``parity`` is true if ``sentencepiece`` agrees. ``round_trip`` is true if decoding the ids reproduces the text,
    which it cannot if the model's normalization alters the text or the text contains the U+2581 marker. No BOS or
    EOS ids are added, and strings such as ``<s>`` are treated as plain text. Each worker uses ``threads`` threads.

    A null text is treated as empty and yields no tokens. Rows are processed independently, so document ids may be
    null or duplicated. Existing columns with the four new names are replaced and others are preserved.
    Empty input gives empty output.
    """
    require_count("threads", threads)
    spark = docs.sparkSession
    task_codec = _TaskScopedCodec(read_tokenizer_file(spark, model), threads)

    def encode(batch: pa.Array) -> pa.Array:
        codec, texts = task_codec.codec, batch.to_pylist()
        ids, parity = codec.encode(texts)
        round_trip = [
            decoded == text for decoded, text in zip(codec.decode(ids), texts)
        ]
        return pa.StructArray.from_arrays(
            [ids, parity, round_trip], ["ids", "parity", "round_trip"]
        )

    result_schema = "ids array<int>, parity boolean, round_trip boolean"
    encoded = map_slices(spark, text_or_empty(), encode, result_schema, _SLICE_BYTES)
    checks = {name: encoded[name] for name in ("parity", "round_trip")}
    return docs.withColumns(
        {
            "ids": encoded["ids"],
            "n_tokens": F.size(encoded["ids"]).cast("long"),
            **checks,
        }
    )


def decode_ids(
    rows: DataFrame, model: str = DEFAULT_MODEL, threads: int = 2
) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` text column, replacing any existing column with that name.

    The text is null if the array is null or contains a null or out-of-vocabulary id. Control ids produce no text,
    and invalid UTF-8 bytes decode to U+FFFD. Other columns are preserved. Empty input gives empty output.
    """
    require_count("threads", threads)
    spark = rows.sparkSession
    task_codec = _TaskScopedCodec(read_tokenizer_file(spark, model), threads)
    max_id = len(SentencePieceModel.parse(task_codec.model_file).pieces) - 1

    def decode(ids: pa.Array) -> pa.Array:
        return pa.array(task_codec.codec.decode(ids), pa.string())

    is_valid = F.forall("ids", lambda piece_id: piece_id.between(0, max_id))
    ids_or_empty = (
        F.when(is_valid, F.col("ids")).otherwise(F.array()).cast("array<int>")
    )
    return rows.withColumn(
        "decoded", F.when(is_valid, map_slices(spark, ids_or_empty, decode, "string"))
    )
