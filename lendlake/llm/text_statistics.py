"""Text quality statistics over full documents, computed with native Spark expressions and no shuffle."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendlake.functions.columns import ColumnOrName
from lendlake.llm.expressions import WORD_PATTERN, let, text_or_empty

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 3

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
    "n_digits",
)


def text_statistics(text: ColumnOrName = "text") -> Column:
    """Return a struct of the following counts, all of which are 0 for a null text.

    ``n_words`` counts words delimited by ASCII whitespace, and ``word_chars`` counts their code points.
    ``n_symbols``, ``n_capitals`` and ``n_digits`` count characters, the last two in any Unicode script.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by a repeated trigram, including its first occurrence.
    """
    text = text_or_empty(text)

    def build_statistics(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        values = (
            F.size(words),
            F.char_length(F.concat_ws("", words)),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            F.size(lines),
            F.size(lines) - F.size(F.array_distinct(lines)),
            _count_repeated_ngram_words(words),
            F.regexp_count(text, F.lit(r"\p{Lu}")),
            F.regexp_count(text, F.lit(r"\p{Nd}")),
        )
        return F.struct(
            *[
                value.cast("long").alias(name)
                for name, value in zip(STATISTIC_COLUMNS, values)
            ]
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        F.struct(_split_words(text).alias("words"), lines.alias("lines")),
        build_statistics,
    )


def _split_words(text: Column) -> Column:
    """Return the matches of ``WORD_PATTERN``. Splitting on one literal character is several times faster than the regex."""
    normalized = reduce(
        lambda acc, char: F.replace(acc, F.lit(char), F.lit(" ")), "\t\n\v\f\r", text
    )
    return F.array_remove(F.split(normalized, " "), "")


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting keeps this O(n log n) however often they repeat.

    All n-grams are first sorted as longs, with the hash in the high bits and the position in the low bits.
    Only those with a duplicate hash are then sorted by text, so hash collisions do not affect the count.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_NGRAM_SIZE)]

    def pack_ngram(start: Column) -> Column:
        return F.shiftleft(F.hash(*ngram_at(start)).cast("long"), 32).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *ngram_at(start)).alias("wording"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_NGRAM_SIZE)
    candidates = _shared(
        F.transform(starts, pack_ngram), lambda packed: F.shiftright(packed, 32)
    )
    repeat_starts = _shared(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram["wording"]
    )["start"]
    positions = F.flatten(
        F.transform(
            repeat_starts,
            lambda start: F.sequence(start, start + REPEAT_NGRAM_SIZE - 1),
        )
    )
    return F.when(
        F.size(words) > REPEAT_NGRAM_SIZE, F.size(F.array_distinct(positions))
    ).otherwise(0)


def _shared(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Items must sort by their key first."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: key(item).isin(
                key(F.get(sorted_items, i - 1)), key(F.get(sorted_items, i + 1))
            ),
        )

    return let(F.sort_array(items), keep_adjacent_duplicates)
