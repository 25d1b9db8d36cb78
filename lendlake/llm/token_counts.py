"""Count byte-pair encoding (BPE) tokens without materializing them.

Each pre-tokenized piece starts as a linked list with one symbol per byte. A heap holds the mergeable
adjacent pairs, and the lowest-ranked pair is merged until none remain. Each merge removes one symbol,
so the token count is the byte count minus the merge count, and no token id is looked up or emitted.
"""

from __future__ import annotations

import json
import re
import sys
from dataclasses import dataclass
from functools import cache, cached_property, lru_cache
from heapq import heapify, heappop, heappush
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from lendlake.llm.expressions import text_or_empty
from lendlake.llm.workers import SLICE_BYTES, map_slices, read_tokenizer_file

# The byte-level pre-tokenizer regex, with placeholders for the letter (L), number (N) and whitespace (S) classes.
_PRETOKENIZER_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CHARACTER_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}
_MAX_BMP_CODE_POINT = 0xFFFF

# Tokenizer files map printable bytes to themselves and all other bytes to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_BY_PLACEHOLDER = dict(
    enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)), start=0x100)
)

_CACHED_PIECES = 2**19
_MAX_CACHED_PIECE_LENGTH = 64


def count_merges(piece: bytes, ranks: dict[tuple[bytes, bytes], int]) -> int:
    """Count the BPE merges applied to a piece in O(n log n). On equal ranks, the leftmost pair merges first."""
    length = len(piece)
    # A trailing empty symbol is the sentinel for both ends of the list, since it is also at index -1.
    symbols = [piece[i : i + 1] for i in range(length + 1)]
    prev_index = list(range(-1, length))
    next_index = list(range(1, length + 2))
    heap = [
        (ranks[pair], i)
        for i, pair in enumerate(zip(symbols, symbols[1:]))
        if pair in ranks
    ]
    heapify(heap)
    num_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if ranks.get((symbols[left], symbols[right])) != rank:
            continue
        num_merges += 1
        symbols[left] = merged = symbols[left] + symbols[right]
        symbols[right] = b""
        next_index[left] = successor = next_index[right]
        prev_index[successor] = left
        if (rank := ranks.get((symbols[prev_index[left]], merged))) is not None:
            heappush(heap, (rank, prev_index[left]))
        if (rank := ranks.get((merged, symbols[successor]))) is not None:
            heappush(heap, (rank, left))
    return num_merges


class _TokenCountCache(dict):
    """A bounded cache of token counts by piece. Counts are computed on a miss and stored only for short pieces."""

    def __init__(self, ranks: dict[tuple[bytes, bytes], int]) -> None:
        self.ranks = ranks

    def __missing__(self, piece: str) -> int:
        piece_bytes = piece.encode()
        count = len(piece_bytes) - count_merges(piece_bytes, self.ranks)
        if len(self) >= _CACHED_PIECES:
            self.clear()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = count
        return count


@dataclass(frozen=True)
class TokenCounter:
    """Counts tokens using the merge ranks, special tokens and pre-tokenizer patterns of a byte-level tokenizer."""

    ranks: dict[tuple[bytes, bytes], int]
    specials: re.Pattern
    pieces: re.Pattern
    # The same pattern for the Basic Multilingual Plane (BMP) only. Its classes compile to bitmaps, which are much faster.
    basic_pieces: re.Pattern

    @classmethod
    @lru_cache(maxsize=2)
    def parse(cls, tokenizer_json: bytes) -> TokenCounter:
        """Parse a ``tokenizers`` file. Raises ``ValueError`` for unsupported settings that would change the counts."""
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        pre_tokenizer = spec.get("pre_tokenizer") or {}
        added_tokens = spec.get("added_tokens", [])
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (model.get("type", "BPE"), pre_tokenizer.get("type"))
            != ("BPE", "ByteLevel")
            or not pre_tokenizer.get("use_regex", True)
            or any(
                [
                    spec.get("normalizer"),
                    pre_tokenizer.get("add_prefix_space"),
                    *map(model.get, unsupported_options),
                ]
            )
            or any(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            )
        ):
            raise ValueError("only plain byte-level BPE tokenizers can be counted")

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        byte_pairs = (
            tuple(
                symbol.translate(_BYTE_BY_PLACEHOLDER).encode("latin-1")
                for symbol in pair
            )
            for pair in pairs
        )
        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        return cls(
            ranks={pair: rank for rank, pair in enumerate(byte_pairs)},
            specials=re.compile("|".join(map(re.escape, special_tokens)) or "(?!)"),
            pieces=_compile_pretokenizer_pattern(sys.maxunicode),
            basic_pieces=_compile_pretokenizer_pattern(_MAX_BMP_CODE_POINT),
        )

    @cached_property
    def _counts(self) -> _TokenCountCache:
        return _TokenCountCache(self.ranks)

    def count(self, text: str) -> int:
        """Return the number of tokens in ``text``, counting each special token as one."""
        segments = self.specials.split(text)
        return len(segments) - 1 + sum(map(self._count_ordinary, segments))

    def _count_ordinary(self, text: str) -> int:
        is_bmp = text.isascii() or len(text.encode("utf-16-le")) == 2 * len(text)
        pattern = self.basic_pieces if is_bmp else self.pieces
        pieces = (
            pattern.findall(text)
            if len(text) <= SLICE_BYTES
            else (match[0] for match in pattern.finditer(text))
        )
        return sum(map(self._counts.__getitem__, pieces))


def with_token_counts(
    docs: DataFrame, tokenizer: str = "byte_bpe_50k.json", limit: int = 512
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` columns for each row's full ``text``, without a shuffle.

    Counts match the ``tokenizers`` library for the file at ``tokenizer``, with no special tokens added and
    no truncation or padding. A null text is treated as empty. Rows are processed independently, so ids may
    be null or duplicated, and empty input gives empty output. Existing columns with the three new names
    are overwritten; all others are preserved.
    """
    spark = docs.sparkSession
    counter = spark.sparkContext.broadcast(
        TokenCounter.parse(read_tokenizer_file(spark, tokenizer))
    )

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(map(counter.value.count, texts.to_pylist()), pa.int64())

    text = text_or_empty()
    size_columns = {
        "n_bytes": F.octet_length(text).cast("long"),
        "n_tokens": map_slices(spark, text, count_tokens, "long"),
    }
    return docs.withColumns(size_columns).withColumn(
        "over_limit", F.col("n_tokens") > limit
    )


@cache
def _get_code_point_ranges(character_class: str) -> list[tuple[int, int]]:
    """Return a class's code point ranges according to ``tokenizers``, whose Unicode version differs from Python's."""
    class_filter = normalizers.Replace(Regex(f"[^{character_class}]+"), "")
    all_chars = "".join(map(chr, range(0xD800))) + "".join(
        map(chr, range(0xE000, sys.maxunicode + 1))
    )
    class_chars = "".join(
        class_filter.normalize_str(all_chars[i : i + 4096])
        for i in range(0, len(all_chars), 4096)
    )
    runs = (
        list(run)
        for _, run in groupby(
            enumerate(map(ord, class_chars)), lambda item: item[1] - item[0]
        )
    )
    return [(run[0][1], run[-1][1]) for run in runs]


def _compile_pretokenizer_pattern(max_code_point: int) -> re.Pattern:
    def expand_class(character_class: str) -> str:
        ranges = (
            bounds
            for bounds in _get_code_point_ranges(character_class)
            if bounds[0] <= max_code_point
        )
        return "".join(rf"\U{first:08x}-\U{last:08x}" for first, last in ranges)

    return re.compile(
        _PRETOKENIZER_TEMPLATE.format(
            **{name: expand_class(regex) for name, regex in _CHARACTER_CLASSES.items()}
        )
    )
