"""Rearranging texts so that a left-to-right model learns to fill in a middle, and putting them back exactly.

This follows Bavarian et al., "Efficient Training of Language Models to Fill in the Middle" (2022). A
text is cut twice and a sentinel is inserted before each part, all within one byte array. Either form is
then a single exchange of two neighbouring blocks, done in place by three reversals::

    marked   <P>prefix <M>middle <S>suffix
    psm      <P>prefix <S>suffix <M>middle     the middle changes places with the suffix
    spm      <S>suffix <P>prefix <M>middle     prefix and middle together do

Restoring exchanges the blocks back and deletes the sentinels. Nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from lendlake.llm.expressions import seeded_random_ints, text_or_empty
from lendlake.llm.workers import prepare_workers
from lendlake.settings import require_count

UNITS = ("line", "character")
# A reversal swaps this many bytes at a time, which bounds what it needs beside the text.
_SWAP_BYTES = 2**16
_COUNT, _TEXT = pa.int64(), pa.string()
_EXAMPLE_TYPE = pa.struct(
    {
        "n": _COUNT,
        "form": _TEXT,
        "prefix_chars": _COUNT,
        "middle_chars": _COUNT,
        "output": _TEXT,
    }
)


def _can_overlap(first: str, second: str) -> bool:
    """Whether ``second`` could be found starting inside ``first``, other than as itself."""
    runs_on = any(second.startswith(first[at:]) for at in range(1, len(first)))
    return runs_on or (first != second and second in first)


@dataclass(frozen=True)
class InfillingConfig:
    """How texts are rearranged.

    Attributes:
        unit: cuts fall between these: ``line``, which includes its line feed, or ``character``, a code point.
        percent: how many texts in a hundred are rearranged.
        spm_percent: how many in a hundred of those put the suffix first.
        sentinels: the marks of the prefix, the suffix and the middle.
    """

    unit: str = "line"
    percent: int = 50
    spm_percent: int = 50
    sentinels: tuple[str, str, str] = ("<P>", "<S>", "<M>")
    seed: int = 0

    def __post_init__(self) -> None:
        if self.unit not in UNITS:
            raise ValueError(f"unit must be one of {UNITS}, not {self.unit!r}")
        for name in ("percent", "spm_percent"):
            require_count(name, getattr(self, name), minimum=0)
            if getattr(self, name) > 100:
                raise ValueError(f"{name} must be at most 100")
        if len(set(self.sentinels)) != 3 or any(
            _can_overlap(*pair) for pair in product(self.sentinels, repeat=2)
        ):
            raise ValueError(
                "there must be three sentinels, none of which can overlap itself or another"
            )

    def rearrange(
        self, text: bytes, draws: list[int]
    ) -> tuple[int, str, int | None, int | None, bytearray]:
        """A UTF-8 text's number of units, its form, the characters in its prefix and middle, and its output."""
        buffer, marks = bytearray(text), self._marks()
        edges = _unit_byte_offsets(text, self.unit)
        n = len(edges) - 1
        if (
            not text
            or draws[2] % 100 >= self.percent
            or any(mark in text for mark in marks)
        ):
            return n, "plain", None, None, buffer

        first, second = sorted(int(edges[draw % (n + 1)]) for draw in draws[:2])
        prefix, suffix, middle = marks
        buffer[second:second] = suffix
        buffer[first:first] = middle
        buffer[:0] = prefix
        form = "spm" if draws[3] % 100 < self.spm_percent else "psm"
        rotate_in_place(
            buffer,
            0 if form == "spm" else len(prefix) + first,
            len(prefix) + len(middle) + second,
        )
        return (
            n,
            form,
            _count_characters(text, 0, first),
            _count_characters(text, first, second),
            buffer,
        )

    def restore(self, output: bytes | None, form: str | None) -> bytearray | None:
        """The text that gave an output, or None if its sentinels are not those of the form."""
        if output is None or form not in ("plain", "psm", "spm"):
            return None
        buffer, marks = bytearray(output), self._marks()
        if form == "plain":
            return buffer
        prefix_at, suffix_at, middle_at = map(buffer.find, marks)
        leading, following = (
            (suffix_at, prefix_at) if form == "spm" else (prefix_at, suffix_at)
        )
        if not 0 == leading < following < middle_at or any(
            buffer.count(mark) > 1 for mark in marks
        ):
            return None
        rotate_in_place(buffer, suffix_at, prefix_at if form == "spm" else middle_at)
        # From the back, since deleting one sentinel can make the text around it look like another.
        for at, mark in sorted(
            ((buffer.find(mark), mark) for mark in marks), reverse=True
        ):
            del buffer[at : at + len(mark)]
        return buffer

    def _marks(self) -> list[bytes]:
        return [sentinel.encode() for sentinel in self.sentinels]


def with_infilling(
    docs: DataFrame, infilling: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Add ``n``, the text's number of units, and ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    The cuts and the form depend on the seed and the ``doc_id`` alone, so rows with the same id, or with
    none, draw alike, and a retried task gives the same rows. The form is ``plain``, with the text as its
    output and null lengths, if the text was not drawn, holds a sentinel or is empty, as a null one counts.
    Long texts are taken whole. Columns of these five names are replaced, others stay, and no rows give no rows.
    """

    def rearrange(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, draws in batches:
            yield pa.array(
                map(infilling.rearrange, _to_bytes_list(texts), draws.to_pylist()),
                _EXAMPLE_TYPE,
            )

    prepare_workers(docs.sparkSession)
    draws = F.array(*seeded_random_ints(infilling.seed, 4))
    example = F.arrow_udf(rearrange, from_arrow_type(_EXAMPLE_TYPE))(
        text_or_empty(), draws
    )
    return docs.withColumns(
        {field.name: example[field.name] for field in _EXAMPLE_TYPE}
    )


def with_restored_text(
    examples: DataFrame, infilling: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Add ``restored``, the exact text, from ``output`` and ``form`` alone.

    It is null if either is, or if the output does not have the sentinels of its form, once each and in order.
    A column ``restored`` is replaced, others stay, and no rows give no rows.
    """

    def restore(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for outputs, forms in batches:
            yield pa.array(
                map(infilling.restore, _to_bytes_list(outputs), forms.to_pylist()),
                pa.string(),
            )

    prepare_workers(examples.sparkSession)
    return examples.withColumn(
        "restored", F.arrow_udf(restore, "string")("output", "form")
    )


def rotate_in_place(buffer: bytearray, start: int, split: int) -> None:
    """Exchange ``buffer[start:split]`` with all that follows it, in place."""
    _reverse_in_place(buffer, start, split)
    _reverse_in_place(buffer, split, len(buffer))
    _reverse_in_place(buffer, start, len(buffer))


def _reverse_in_place(buffer: bytearray, start: int, end: int) -> None:
    while size := min((end - start) // 2, _SWAP_BYTES):
        head = slice(start, start + size)
        tail = slice(end - size, end)
        buffer[head], buffer[tail] = buffer[tail][::-1], buffer[head][::-1]
        start, end = start + size, end - size


def _unit_byte_offsets(text: bytes, unit: str) -> np.ndarray:
    """The byte offset at which each unit starts, and the end of the text."""
    data = np.frombuffer(text, np.uint8)
    is_edge = np.ones(len(data) + 1, bool)
    is_edge[1:-1] = (
        data[:-1] == ord("\n") if unit == "line" else _is_utf8_start_byte(data[1:])
    )
    return np.flatnonzero(is_edge)


def _count_characters(text: bytes, start: int, end: int) -> int:
    return int(
        np.count_nonzero(_is_utf8_start_byte(np.frombuffer(text, np.uint8)[start:end]))
    )


def _is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def _to_bytes_list(texts: pa.Array) -> list[bytes | None]:
    return texts.cast(pa.large_binary()).to_pylist()
