import math
import random
import re
from itertools import pairwise

import pytest

from lendlake.llm import jobs
from lendlake.llm.license_templates import (
    LICENSE_NOTICES,
    SHORT_LICENSE_TEXTS,
    SYSTEM_LICENSES,
    LicenseTemplate,
    build_license_catalog,
    read_license_texts,
)
from lendlake.llm.licenses import (
    HASHES_PER_BAND,
    min_lsh_bands,
    find_licenses,
    match_passages,
    summarize_licenses,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_runs_in_the_jvm,
    documents,
    random_text,
)
from tests.support import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def full_texts(spark) -> dict[str, str]:
    return {
        template.license: template.text
        for template in read_license_texts(spark, SYSTEM_LICENSES)
    }


@pytest.fixture(scope="module")
def catalog(full_texts) -> list[LicenseTemplate]:
    return build_license_catalog(
        [LicenseTemplate(name, "text", text) for name, text in full_texts.items()]
    )


def shingles_of(text: str) -> list:
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(words, words[1:], words[2:]))


def shingle_passages(catalog: list[LicenseTemplate]) -> list[tuple[str, set, float]]:
    """Return each passage's license, shingle set and the minimum containment required for a match."""
    passages = []
    for name, _, text in catalog:
        shingles = shingles_of(text)
        num_passages = math.ceil(len(shingles) / 50)
        bounds = pairwise(
            len(shingles) * i // num_passages for i in range(num_passages + 1)
        )
        passages += [
            (name, set(shingles[start:end]), 0.8 if len(shingles) > 12 else 1)
            for start, end in bounds
        ]
    return passages


def brute_force_passage_matches(shingles: list, passages: list) -> dict[int, int]:
    """Compare every passage with the given shingles and return the overlap size of each match, keyed by passage index."""
    shingle_set = set(shingles)
    overlaps = (
        (n, len(passage & shingle_set), len(passage), threshold)
        for n, (_, passage, threshold) in enumerate(passages)
    )
    return {
        n: overlap
        for n, overlap, size, threshold in overlaps
        if overlap / size >= threshold
    }


def embed_edited_text(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.upper().split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = "zzz"
    return " ".join(
        [
            random_text(num_edits, rng.randrange(300)),
            "\n * ".join(words),
            random_text(9, num_edits % 50),
        ]
    )


def test_sample_corpus_matches_brute_force(spark, sample_dir, catalog):
    result_df = jobs.license_scan(spark, sample_dir)
    docs = jobs.read_corpus_table(spark, sample_dir)
    assert_runs_in_the_jvm(result_df)
    passages = shingle_passages(catalog)
    matches_by_doc = {
        doc.doc_id: brute_force_passage_matches(shingles_of(doc.text), passages)
        for doc in docs.collect()
    }
    expected = {
        doc_id: sorted({passages[n][0] for n in matches})
        for doc_id, matches in matches_by_doc.items()
    }
    assert dict(result_df.select("doc_id", "licenses").collect()) == expected
    assert sum(map(bool, expected.values())) > 10


def test_edited_short_templates_match_at_any_offset(spark):
    rng = random.Random(0)
    templates = [
        template
        for template in build_license_catalog()
        if len(shingles_of(template.text)) <= 50
    ]
    texts = [
        embed_edited_text(rng, text, num_edits)
        for _, _, text in templates
        for num_edits in range(3)
    ]
    passages = shingle_passages(templates)
    expected = [
        (n, *match)
        for n, text in enumerate(texts)
        for match in brute_force_passage_matches(shingles_of(text), passages).items()
    ]
    matches_df = match_passages(documents(spark, enumerate(texts)), templates)
    assert_runs_in_the_jvm(matches_df)
    assert_same_rows(
        matches_df.groupBy("doc_id", "passage").max("shared").collect(), expected
    )
    assert any(overlap < len(passages[n][1]) for _, n, overlap in expected)


def test_edited_full_texts_match_sliding_window_passages_and_original_license(
    spark, catalog, full_texts
):
    rng = random.Random(0)
    passages = shingle_passages(catalog)
    texts = [
        embed_edited_text(rng, text, len(text.split()) // 40)
        for text in full_texts.values()
    ]
    expected = set()
    for n, shingles in enumerate(map(shingles_of, texts)):
        for start in range(0, len(shingles), 8):
            expected |= {
                (n, passage)
                for passage in brute_force_passage_matches(
                    shingles[start : start + 64], passages
                )
            }
    docs = documents(spark, enumerate(texts), partitions=4)
    actual = set(rows_of(match_passages(docs, catalog), "doc_id", "passage"))
    assert len(actual & expected) >= 0.999 * len(expected) > 700
    assert rows_of(
        find_licenses(docs, catalog).filter("kind = 'text'"), "doc_id", "license"
    ) == [*enumerate(full_texts)]


def test_distinguishes_license_from_similar_and_referenced_licenses(
    spark, catalog, full_texts
):
    gpl_notice = re.search(
        "This program is free software.*?later version",
        full_texts["GPL-2.0"],
        re.DOTALL,
    )[0]
    cases = {
        text: [(name, "text")]
        for name, text in [*full_texts.items(), *SHORT_LICENSE_TEXTS.items()]
    }
    cases |= {
        full_texts["GPL-2.0"]
        + full_texts["LGPL-2.1"]: [("GPL-2.0", "text"), ("LGPL-2.1", "text")],
        full_texts["MPL-2.0"]
        + " Icons: the MIT License": [("MIT", "mention"), ("MPL-2.0", "text")],
        full_texts["Apache-2.0"][2000:4000]: [("Apache-2.0", "excerpt")],
        LICENSE_NOTICES["Apache-2.0"]: [("Apache-2.0", "notice")],
        gpl_notice: [("GPL-2.0", "notice")],
        "// SPDX-License-Identifier: BSD-3-Clause": [("BSD-3-Clause", "tag")],
        "# SPDX-License-Identifier: GPL-3.0-or-later": [("GPL-3.0-or-later", "tag")],
        "It is licensed under a Creative Commons Attribution-ShareAlike 3.0 License.": [
            ("CC-BY-SA-3.0", "notice")
        ],
        "We argued about the GNU Lesser General Public License, version 3.": [
            ("LGPL-3.0", "mention")
        ],
        "The GNU General Public License, version 7, does not exist.": [],
    }
    assert {"LGPL-2.1", "MPL-2.0", "MPL-1.1", "GFDL-1.3", "Artistic-1.0-Perl"} <= set(
        full_texts
    )
    licenses_df = find_licenses(
        documents(spark, enumerate(cases), partitions=4), catalog
    )
    expected = [
        (n, *match) for n, matches in enumerate(cases.values()) for match in matches
    ]
    assert rows_of(licenses_df, "doc_id", "license", "kind") == expected
    assert licenses_df.filter("kind <> 'excerpt' AND coverage < 1").isEmpty()


def test_edge_case_rows_with_custom_catalog(spark):
    scattered_text = f"keep this note {random_text(1, 50)} this note with {random_text(2, 50)} note with it"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, f"{EDGE_CASE_TEXTS[-1]} Keep this note, with it."),
        (11, scattered_text),
    ]
    docs = documents(spark, [*rows, *[(None, "keep this note with it")] * 2])
    custom_catalog = [LicenseTemplate("Own", "notice", "keep this note with it")]
    summary = summarize_licenses(docs, find_licenses(docs, custom_catalog)).collect()
    assert len(summary) == len(rows) + 2
    assert all(
        row.licenses == row.matches == [] for row in summary if not row.has_license
    )
    matches = sorted(
        ((row.doc_id, *row.matches[0]) for row in summary if row.has_license), key=str
    )
    assert matches == [
        (10, "Own", "notice", 1.0, 30_000),
        *[(None, "Own", "notice", 1.0, 0)] * 2,
    ]
    assert rows_of(find_licenses(docs.limit(0), custom_catalog)) == []


def test_license_names_are_derived_from_file_names(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_license_texts(spark, str(tmp_path))
    for name, text in {
        "Own": "second",
        "Own-2": "second",
        "Own-1.1.txt": "first",
    }.items():
        (tmp_path / name).write_text(text)
    assert read_license_texts(spark, str(tmp_path)) == [
        ("Own-1.1", "text", "first"),
        ("Own-2.0", "text", "second"),
    ]


@pytest.mark.parametrize("jaccard", [0.1, 0.25, 0.9])
def test_lsh_band_count_is_minimal_for_false_negative_rate(jaccard):
    num_bands = min_lsh_bands(jaccard, 1e-4)
    band_miss_rate = 1 - jaccard**HASHES_PER_BAND
    assert band_miss_rate**num_bands <= 1e-4 < band_miss_rate ** (num_bands - 1)


@pytest.mark.parametrize(
    "arguments",
    [
        ([LicenseTemplate("X", "text", "two words")],),
        ([],),
        (build_license_catalog(), 0),
    ],
)
def test_rejects_invalid_arguments(spark, arguments):
    with pytest.raises(ValueError):
        find_licenses(documents(spark, []), *arguments)
