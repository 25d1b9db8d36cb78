"""Detect licenses in documents and distinguish full texts from mentions, using only native Spark expressions.

Documents and templates are tokenized into three-word shingles, ignoring case and punctuation, and long templates
are split into *passages*. Each document is split into sliding windows with 50% overlap, using one window width per
passage length bucket. MinHash LSH retrieves candidate passages for each window, and candidates are verified by
exact containment: the fraction of the passage's shingles present in the window.

The containment threshold implies a lower bound on the Jaccard similarity of a window and a passage. Each
width uses enough bands to keep the false negative rate within ``miss_probability`` at that bound.
Shingles that occur in no passage of a given width cannot contribute to containment. A Bloom filter drops most
of them before MinHashing, which can only raise the similarity and eliminates most windows entirely.

Licenses share text and reference one another, so each matched word is assigned to the document's best-matching
template. A template is reported only if it retains at least ``MIN_UNIQUE_FRACTION`` of its matches.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.bloom import build_filter, may_contain
from lendlake.llm.expressions import (
    let,
    array_indices,
    group_consecutive,
    text_or_empty,
)
from lendlake.llm.license_templates import LicenseTemplate
from lendlake.sources.workspace import materialize, temporary_steps

SHINGLE_WORDS = 3
HASHES_PER_BAND = 2
PASSAGE_SHINGLES = 50
# Templates this short (e.g. a name and version) must match in full, since one changed word means a different license.
VERBATIM_SHINGLES = 12
# To allow for inserted words, a match up to this multiple of its passage's length still fits in one window.
WINDOW_STRETCH_FACTOR = 1.25
# Minimum fraction of its matches that a template must retain, and the coverage below which a text is an excerpt.
MIN_UNIQUE_FRACTION = 0.25
EXCERPT_COVERAGE = 0.5
# Passages and their band keys are broadcast, so larger catalogs are rejected.
MAX_CATALOG_BYTES = 2**23
MAX_BAND_KEYS = 2**22

_PASSAGE_FIELDS = (
    "license: string, kind: string, wording: int, size: int, passage: int, shingles: array<string>, "
    "least_shared: int, width: int, bands: int"
)
_SCALE_FIELDS = "width: int, bands: int, least_shared: int"


def min_lsh_bands(jaccard: float, miss_probability: float) -> int:
    """Return the fewest LSH bands that keep the false negative rate within ``miss_probability`` at this similarity."""
    return math.ceil(
        math.log(miss_probability) / math.log1p(-(jaccard**HASHES_PER_BAND))
    )


def match_passages(
    docs: DataFrame,
    catalog: Sequence[LicenseTemplate],
    min_containment: float = 0.8,
    miss_probability: float = 1e-4,
) -> DataFrame:
    """Return one row per ``doc_id``, window and matching ``passage``, with the count of ``shared`` shingles.

    ``places`` holds the 0-based word offsets of the shared shingles. ``wording`` (catalog index), ``license``,
    ``kind`` and ``size`` (shingle count over all passages) describe the passage's template. Null and empty texts
    match nothing, long texts are not truncated, and other columns are ignored. Only candidate windows are shuffled.
    """
    if not 0 < min_containment <= 1 or not 0 < miss_probability < 1:
        raise ValueError(
            "min_containment must be above 0 and at most 1, and miss_probability between 0 and 1"
        )
    passages, scales = _build_passages(
        docs.sparkSession, catalog, min_containment, miss_probability
    )
    bloom_filter = _build_shingle_bloom_filter(passages)
    windows = docs.select(
        "doc_id",
        F.inline(
            let(
                _tokenize(text_or_empty()),
                lambda words: _build_windows(words, scales, bloom_filter),
            )
        ),
    )
    lsh_index = _with_band_keys(passages).select("band_key", "passage")
    band_matches = _with_band_keys(windows).join(F.broadcast(lsh_index), "band_key")
    candidates = band_matches.select(
        "doc_id", "starts", "shingles", "passage"
    ).distinct()

    pairs = candidates.join(
        F.broadcast(passages.withColumnRenamed("shingles", "wanted")), "passage"
    )
    overlaps = pairs.withColumn(
        "shared", F.size(F.array_intersect("wanted", "shingles"))
    )
    positions = F.filter(
        "starts", lambda _, i: F.array_contains("wanted", F.col("shingles")[i])
    ).alias("places")
    output_cols = "doc_id", "license", "kind", "wording", "size", "passage", "shared"
    return overlaps.filter("shared >= least_shared").select(*output_cols, positions)


def find_licenses(
    docs: DataFrame,
    catalog: Sequence[LicenseTemplate],
    min_containment: float = 0.8,
    miss_probability: float = 1e-4,
) -> DataFrame:
    """Return the best template's ``kind``, ``coverage`` and ``first_word`` for each ``doc_id`` and ``license``.

    Coverage is the fraction of the template's shingles found in matched passages, and ``first_word`` is 0-based.
    A ``text`` match with under 50% coverage is reported as an ``excerpt``. Ties between templates are broken by
    catalog order. Rows with the same id, including null ids, are grouped together. Other edge cases are handled
    as in ``match_passages``, and empty input returns an empty DataFrame.
    """
    with temporary_steps() as persist_result:
        matches = persist_result(
            match_passages(docs, catalog, min_containment, miss_probability)
        )
    # Wrap the id in a struct to make the join key null-safe.
    matches = matches.withColumn("doc", F.struct("doc_id"))
    group_cols = ["doc", "wording", "license", "kind", "size"]
    passage_scores = matches.groupBy(*group_cols, "passage").agg(
        F.max("shared").alias("shared")
    )
    template_scores = (
        passage_scores.groupBy(*group_cols)
        .agg(F.sum("shared").alias("shared"))
        .withColumn("coverage", F.expr("shared / size"))
    )
    is_excerpt = (F.col("kind") == "text") & (F.col("coverage") < EXCERPT_COVERAGE)
    template_scores = template_scores.withColumn(
        "kind", F.when(is_excerpt, "excerpt").otherwise(F.col("kind"))
    )
    # Rank by both overlap and coverage so that a license outranks its shorter and its longer variants.
    rank_key = F.struct(
        F.expr("-shared * coverage AS rank"),
        "wording",
        "license",
        "kind",
        "coverage",
        "shared",
    )

    scored_matches = matches.select("doc", "wording", "places").join(
        template_scores.withColumn("fit", rank_key), ["doc", "wording"]
    )
    best_per_word = (
        scored_matches.withColumn("place", F.explode("places"))
        .groupBy("doc", "place")
        .agg(F.min("fit").alias("fit"))
    )
    word_counts = best_per_word.groupBy("doc", "fit").agg(
        F.count("*").alias("words"), F.min("place").alias("first_word")
    )
    retained = word_counts.filter(
        F.col("words") >= MIN_UNIQUE_FRACTION * F.col("fit.shared")
    )
    detections = retained.groupBy("doc.doc_id", "fit.license").agg(
        F.min(F.struct("fit", "first_word")).alias("best")
    )
    return detections.select(
        "doc_id", "license", "best.fit.kind", "best.fit.coverage", "best.first_word"
    )


def summarize_licenses(docs: DataFrame, detections: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``has_license`` and sorted ``licenses`` and ``matches`` arrays for each row of ``docs``.

    Both arrays are empty for a document without a match. Empty input returns an empty DataFrame.
    """
    match = F.struct("license", "kind", "coverage", "first_word")
    matches_by_doc = detections.groupBy(F.col("doc_id").alias("found_id")).agg(
        F.sort_array(F.collect_list(match)).alias("matches")
    )
    joined = docs.select("doc_id").join(
        matches_by_doc, F.col("doc_id").eqNullSafe(F.col("found_id")), "left"
    )
    has_license = F.isnotnull("matches").alias("has_license")
    matches = F.coalesce("matches", F.array())
    return joined.select(
        "doc_id",
        has_license,
        matches["license"].alias("licenses"),
        matches.alias("matches"),
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _array_literal(values: list, element_type: str) -> Column:
    """Embed an array in the query plan, so that reading it starts no Python workers on the executors."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def _create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        F.inline(_array_literal(rows, f"struct<{schema}>"))
    )


def _build_passages(
    spark: SparkSession,
    catalog: Sequence[LicenseTemplate],
    min_containment: float,
    miss_probability: float,
) -> tuple[DataFrame, Column]:
    """Return the catalog's passages, and the band count and minimum shingle overlap for each window width."""
    if (
        not 0
        < sum(len(template.text.encode()) for template in catalog)
        <= MAX_CATALOG_BYTES
    ):
        raise ValueError(
            f"the catalog must have between 1 and {MAX_CATALOG_BYTES} bytes in all"
        )
    texts = _create_literal_df(
        spark, [{"text": template.text} for template in catalog], "text: string"
    )

    rows, rows_by_width = [], defaultdict(list)
    for template_id, (template, (words,)) in enumerate(
        zip(catalog, texts.select(_tokenize(F.col("text"))).collect())
    ):
        shingles = [
            " ".join(words[i : i + SHINGLE_WORDS])
            for i in range(len(words) - SHINGLE_WORDS + 1)
        ]
        if not shingles:
            raise ValueError(
                f"a wording of {template.license} has fewer than {SHINGLE_WORDS} words"
            )
        n_passages = math.ceil(len(shingles) / PASSAGE_SHINGLES)
        passages = [
            shingles[start:end]
            for start, end in pairwise(
                len(shingles) * i // n_passages for i in range(n_passages + 1)
            )
        ]
        threshold = min_containment if len(shingles) > VERBATIM_SHINGLES else 1
        metadata = {
            "license": template.license,
            "kind": template.kind,
            "wording": template_id,
        }
        metadata["size"] = sum(len(set(passage)) for passage in passages)
        for passage in passages:
            distinct = sorted(set(passage))
            min_shared = next(
                shared
                for shared in range(1, len(distinct) + 1)
                if shared / len(distinct) >= threshold
            )
            rows.append(
                {
                    **metadata,
                    "passage": len(rows),
                    "shingles": distinct,
                    "least_shared": min_shared,
                }
            )
            rows_by_width[
                2 * 2 ** math.ceil(math.log2(WINDOW_STRETCH_FACTOR * len(passage)))
            ].append(rows[-1])

    scales = []
    for width, width_rows in sorted(rows_by_width.items()):
        min_jaccard = min(
            row["least_shared"] / (width + len(row["shingles"]) - row["least_shared"])
            for row in width_rows
        )
        lsh_params = {
            "width": width,
            "bands": min_lsh_bands(min_jaccard, miss_probability),
        }
        scales.append(
            {
                **lsh_params,
                "least_shared": min(row["least_shared"] for row in width_rows),
            }
        )
        for row in width_rows:
            row.update(lsh_params)
    if sum(row["bands"] for row in rows) > MAX_BAND_KEYS:
        raise ValueError(
            f"this catalog and these settings need more than {MAX_BAND_KEYS} band keys"
        )
    return materialize(
        _create_literal_df(spark, rows, _PASSAGE_FIELDS)
    ), _array_literal(scales, f"struct<{_SCALE_FIELDS}>")


def _build_shingle_bloom_filter(passages: DataFrame) -> tuple[Column, int]:
    """Build a Bloom filter with two keys per catalog shingle: its hash, and that hash salted with the window width."""
    words = F.split("shingle", " ")
    shingle_hash = F.xxhash64(*[words[i] for i in range(SHINGLE_WORDS)])
    shingles = passages.select("width", F.explode("shingles").alias("shingle"))
    hashes = shingles.select(
        F.explode(F.array(shingle_hash, F.xxhash64(shingle_hash, "width"))).alias(
            "hashed"
        )
    ).distinct()
    bloom_df, n_words = build_filter(hashes, F.col("hashed"))
    return _array_literal(bloom_df.first()[0], "bigint"), n_words


def _build_windows(
    words: Column, scales: Column, bloom_filter: tuple[Column, int]
) -> Column:
    """Return ``width``, ``bands``, ``starts`` and ``shingles`` for each window with enough shingles to match."""

    def windows_from_hashes(hashes: Column) -> Column:
        def windows_for_scale(starts: Column, scale: Column) -> Column:
            width = scale["width"]

            def sliding_windows(starts: Column) -> Column:
                def tumbling_windows(offset: float) -> Column:
                    return group_consecutive(
                        starts, lambda start: F.floor(start / width + offset)
                    )

                return F.filter(
                    F.concat(tumbling_windows(0), tumbling_windows(0.5)),
                    lambda window: F.size(window) >= scale["least_shared"],
                )

            def to_window_struct(window: Column) -> Column:
                shingles = F.transform(
                    window,
                    lambda start: F.array_join(
                        F.slice(words, start + 1, SHINGLE_WORDS), " "
                    ),
                )
                fields = {
                    "width": width,
                    "bands": scale["bands"],
                    "starts": window,
                    "shingles": shingles,
                }
                return F.struct(*[value.alias(name) for name, value in fields.items()])

            scale_starts = F.filter(
                starts,
                lambda start: may_contain(
                    *bloom_filter, F.xxhash64(hashes[start], width)
                ),
            )
            return F.transform(let(scale_starts, sliding_windows), to_window_struct)

        candidate_starts = F.filter(
            array_indices(hashes),
            lambda start: may_contain(*bloom_filter, hashes[start]),
        )
        return let(
            candidate_starts,
            lambda starts: F.flatten(
                F.transform(scales, lambda scale: windows_for_scale(starts, scale))
            ),
        )

    def hash_shingle(first_word: Column, start: Column) -> Column:
        return F.xxhash64(
            first_word, *[words[start + i] for i in range(1, SHINGLE_WORDS)]
        )

    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(0))
    )
    return let(F.transform(first_words, hash_shingle), windows_from_hashes)


def _with_band_keys(shingle_sets: DataFrame) -> DataFrame:
    """Explode each set of ``shingles`` into one row per LSH band, hashing its MinHash values into ``band_key``."""

    def minhash(hash_index: int) -> Column:
        return F.array_min(
            F.transform(
                "shingles",
                lambda shingle: F.xxhash64("band", F.lit(hash_index), shingle),
            )
        )

    banded = shingle_sets.withColumn("band", F.explode(F.sequence(F.lit(1), "bands")))
    return banded.withColumn(
        "band_key", F.xxhash64("width", "band", *map(minhash, range(HASHES_PER_BAND)))
    )
