"""Test that the in-place fill-in-the-middle transform matches a slicing-based reference and is reversible."""

import re
from hashlib import sha256

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lendlake.llm import jobs
from lendlake.llm.infilling import (
    UNITS,
    InfillingConfig,
    rotate_in_place,
    with_infilling,
    with_restored_text,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    documents,
    random_text,
)
from tests.support import sort_rows, rows_of

ADDED_COLUMNS = ("n", "form", "prefix_chars", "middle_chars", "output", "restored")


def reference_infill(
    text: str, random_values: list[int], config: InfillingConfig
) -> tuple:
    units = (
        re.findall(r"[^\n]*\n|[^\n]+", text) if config.unit == "line" else list(text)
    )
    if (
        not text
        or any(sentinel in text for sentinel in config.sentinels)
        or random_values[2] % 100 >= config.percent
    ):
        return len(units), "plain", None, None, text
    start, end = sorted(value % (len(units) + 1) for value in random_values[:2])
    prefix, middle, suffix = (
        "".join(part) for part in (units[:start], units[start:end], units[end:])
    )
    blocks = dict(
        zip("psm", map(str.__add__, config.sentinels, (prefix, suffix, middle)))
    )
    form = "spm" if random_values[3] % 100 < config.spm_percent else "psm"
    return (
        len(units),
        form,
        len(prefix),
        len(middle),
        "".join(blocks[letter] for letter in form),
    )


@given(st.binary(max_size=20), st.binary(max_size=20), st.binary(max_size=20))
@example(b"a", bytes(range(256)) * 1001, bytes(range(7)) * 30_001)
@settings(deadline=None, database=None, derandomize=True)
def test_rotate_in_place_swaps_adjacent_blocks(head, first, second):
    buffer = bytearray(head + first + second)
    rotate_in_place(buffer, len(head), len(head) + len(first))
    assert buffer == head + second + first


@given(
    st.text("<PSM>\n\ré🙂", max_size=14),
    st.lists(st.integers(0, 2**32 - 1), min_size=4, max_size=4),
    st.sampled_from(UNITS),
    st.sampled_from([("<P>", "<S>", "<M>"), ("<é>", "<SS>", "🙂M")]),
)
@example("<<>S>", [1, 3, 0, 0], "character", ("<P>", "<S>", "<M>"))
@settings(max_examples=1000, deadline=None, database=None, derandomize=True)
def test_rearrange_matches_reference_and_round_trips(
    text, random_values, unit, sentinels
):
    config = InfillingConfig(unit, percent=90, sentinels=sentinels)
    *metadata, output = config.rearrange(text.encode(), random_values)
    assert (*metadata, output.decode()) == reference_infill(text, random_values, config)
    assert config.restore(bytes(output), metadata[1]) == text.encode()


def test_edge_case_rows_are_seeded_by_doc_id_and_round_trip(spark):
    config = InfillingConfig("character", percent=80, seed=11)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (-1, "has <S> inside"),
        (None, "no id"),
        (3, "one"),
        (2**62, random_text(1, 9)),
    ]
    docs = documents(spark, rows).withColumns(
        dict.fromkeys(ADDED_COLUMNS, F.lit("extra"))
    )
    examples = with_restored_text(with_infilling(docs, config), config)

    def build_expected_row(doc_id: int | None, text: str | None) -> tuple:
        digest = sha256(f"11:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        random_values = [
            int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)
        ]
        return doc_id, *reference_infill(text or "", random_values, config), text or ""

    assert rows_of(examples, "doc_id", *ADDED_COLUMNS) == sort_rows(
        build_expected_row(*row) for row in rows
    )
    assert examples.columns == [
        "doc_id",
        "text",
        "source",
        *CONFLICTING_COLUMNS,
        *ADDED_COLUMNS,
    ]
    assert (
        with_restored_text(with_infilling(docs.filter("doc_id = 99"))).collect() == []
    )


@pytest.mark.parametrize(
    ("output", "form"),
    [
        (None, "psm"),
        (b"a", None),
        (b"a", "psm"),
        (b"<P>a<S>b<M>c", "spm"),
        (b"<P>a<S>b<M>c<M>", "psm"),
    ],
)
def test_restore_returns_none_for_malformed_output(output, form):
    assert InfillingConfig().restore(output, form) is None


@pytest.mark.parametrize(
    "sentinels", [("a", "a", "b"), ("", "a", "b"), ("aa", "b", "c"), ("ab", "bc", "d")]
)
def test_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError, match="sentinels"):
        InfillingConfig(sentinels=sentinels)


def test_job_matches_reference_sql_without_shuffle(spark, sample_dir):
    digests = jobs.infilling_digests(spark, sample_dir)
    assert_matches_corpus_sql(digests, jobs.INFILLING_DIGESTS_SQL, sample_dir)
    assert "Exchange" not in digests._jdf.queryExecution().executedPlan().toString()
