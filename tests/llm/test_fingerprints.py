import random

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from lendlake.llm.fingerprints import (
    FINGERPRINT_WIDTH,
    diff_sketches,
    split_paragraphs,
    sketch,
    with_changes,
    with_fingerprints,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_runs_in_the_jvm,
    documents,
    paragraphs_of,
    random_text,
)


def numbered_paragraphs(numbers) -> str:
    return "\n".join(f"paragraph {number}" for number in numbers)


def reference_digests(text: str | None, unit: str = "line") -> set[int]:
    digests = (
        xxhash.xxh64(paragraph.encode(), seed=42).digest()
        for paragraph in paragraphs_of(text, unit)
    )
    return {int.from_bytes(digest, "big", signed=True) for digest in digests}


def make_version_pairs_df(spark, pairs):
    return spark.createDataFrame(pa.table(list(map(list, zip(*pairs))), ["old", "new"]))


def test_sketch_decoding_recovers_exact_paragraph_diff(spark):
    rng = random.Random(0)
    pairs = [(old, new) for old in EDGE_CASE_TEXTS for new in (old, None, "one\nmore")]
    pairs += [
        tuple(numbered_paragraphs(rng.choices(range(n), k=n)) for _ in "ab")
        for n in [*range(1, 80), 3000]
    ]
    pairs.append(
        (numbered_paragraphs(range(20_000)), numbered_paragraphs(range(1, 20_001)))
    )
    diffs = with_changes(make_version_pairs_df(spark, pairs), "old", "new").collect()

    assert len(diffs) == len(pairs)
    for old, new, changes in diffs:
        old, new = reference_digests(old), reference_digests(new)
        assert (changes.removed, changes.added) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert changes.likeness == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )
    large_diff_width, small_diff_width = (row.changes.width for row in diffs[-2:])
    assert small_diff_width == FINGERPRINT_WIDTH < large_diff_width


@pytest.mark.parametrize("sentence_end", [". ", "🙂? ", "。"])
def test_edit_in_single_line_text_changes_only_nearby_sentences(spark, sentence_end):
    sentences = [random_text(seed, 3 + seed % 23) for seed in range(300)]
    edits = [
        [*sentences[:index], "one more sentence", *sentences[index:]]
        for index in (0, 150, 300)
    ]
    pairs = [(sentence_end.join(sentences), sentence_end.join(edit)) for edit in edits]
    for old, new, changes in with_changes(
        make_version_pairs_df(spark, pairs), "old", "new", "sentence"
    ).collect():
        old = reference_digests(old, "sentence")
        new = reference_digests(new, "sentence")
        assert (changes.removed, changes.added) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert 0.9 < changes.likeness < 1


def test_splitting_depends_on_unit_not_text_length(spark):
    docs = documents(spark, [(n, "So it is. " * n) for n in (1, 2, 500)])
    split_counts = docs.select(
        "doc_id",
        F.size(split_paragraphs(unit="line")),
        F.size(split_paragraphs(unit="sentence")),
    )
    assert sorted(split_counts.collect()) == [(1, 1, 1), (2, 1, 2), (500, 1, 500)]
    assert with_changes(docs.limit(0), "text", "text").collect() == []
    with pytest.raises(ValueError, match="unit"):
        split_paragraphs(unit="page")


def test_fingerprints_without_digests_decode_only_small_diffs(spark):
    pairs = make_version_pairs_df(
        spark,
        [
            (numbered_paragraphs(range(500)), numbered_paragraphs(range(shift, 500)))
            for shift in (3, 200)
        ],
    )
    null_digests = F.lit(None).cast("array<bigint>")
    stored_sketches = pairs.select(
        *[
            sketch(name).withField("digests", null_digests).alias(name)
            for name in pairs.columns
        ]
    )
    assert [
        row[0]
        for row in stored_sketches.select(
            diff_sketches("old", "new")["likeness"]
        ).collect()
    ] == [497 / 500, None]


def test_fingerprints_are_compact_and_equal_for_same_paragraph_set(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb",
        " b\r\n\na\na",
        "a\nc",
        numbered_paragraphs(range(5000)),
    ]
    docs = documents(spark, [(None, text) for text in texts * 2])
    result = with_fingerprints(docs.withColumn("fingerprint", F.lit(0)))
    assert_runs_in_the_jvm(result)
    rows = result.select("text", "fingerprint").collect()
    fingerprints = dict(rows)
    assert (len(rows), len(set(rows))) == (2 * len(texts), len(texts))
    assert fingerprints[None] == fingerprints[""] == "[]"
    assert fingerprints["a\nb"] == fingerprints[" b\r\n\na\na"] != fingerprints["a\nc"]
    assert max(map(len, fingerprints.values())) < 1000
    assert with_fingerprints(documents(spark, [])).collect() == []
