"""Job entry points that run the corpus operators on a data directory of ``documents``, ``labels`` and ``benchmark``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm import (
    exact_dedup,
    importance,
    infilling,
    jaccard,
    licenses,
    mixing,
    quality,
    quality_rules,
)
from lendlake.llm.license_templates import (
    SYSTEM_LICENSES,
    build_license_catalog,
    read_license_texts,
)
from lendlake.llm.sentencepiece_codec import encode_texts
from lendlake.llm.shingle_ranking import SimilarityConfig
from lendlake.llm.token_counts import with_token_counts

# Mixing weights, assigned round-robin to the sources sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = max(doc_id) OVER equal AS kept, sha256(normalised) AS text_sha256
FROM (SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
             AS normalised
      FROM documents)
WINDOW equal AS (PARTITION BY normalised)
"""

JACCARD_COMPONENTS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 3], ' ') FOR i IN range(1, greatest(len(w) - 2, 2))])
           AS shingle
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes sa ON sa.doc_id = a JOIN sizes sb ON sb.doc_id = b
    WHERE 100 * common >= 85 * (sa.n + sb.n - common)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""

IMPORTANCE_DRAW_SQL = r"""
WITH found AS (
    SELECT doc_id, is_target, unnest(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS word
    FROM (SELECT doc_id, text, false AS is_target FROM documents UNION ALL SELECT NULL, text, true FROM benchmark)
), hashed AS (
    -- CRC-32 bit by bit, each byte from its lowest bit; 3988292384 is the reflected polynomial.
    SELECT word, xor(list_reduce(
        [4294967295] || [get_bit(bits, (i // 8 * 8 + 7 - i % 8)::INTEGER)::BIGINT FOR i IN range(bit_length(bits))],
        lambda crc, digit: xor(crc >> 1, xor(crc & 1, digit) * 3988292384)), 4294967295) % 10000 AS bucket
    FROM (SELECT word, encode(word)::BIT AS bits FROM (SELECT DISTINCT word FROM found))
), features AS (
    SELECT doc_id, is_target, bucket FROM found JOIN hashed USING (word)
), gains AS (
    SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM (SELECT bucket, count_if(NOT is_target)::DOUBLE AS s, count_if(is_target)::DOUBLE AS t
          FROM features GROUP BY bucket)
), scored AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(sum(gain), 0)::BIGINT AS weight,
           weight + floor(-1000 * ln(-ln((('0x' || sha256('2024:' || doc_id)[:8])::BIGINT + 0.5::DOUBLE)
                                         / 4294967296)))::BIGINT AS score
    FROM documents LEFT JOIN features USING (doc_id) LEFT JOIN gains USING (bucket) GROUP BY doc_id
)
SELECT *, CASE WHEN n_features >= 20 AND row_number() OVER by_score <= count_if(n_features >= 20) OVER () // 10
               THEN row_number() OVER by_score END AS rank
FROM scored WINDOW by_score AS (ORDER BY n_features < 20, score DESC, doc_id)
"""

INFILLING_DIGESTS_SQL = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS lines,
           len(lines) AS n, [('0x' || substr(sha256('7:' || doc_id), 8 * i + 1, 8))::BIGINT FOR i IN range(4)] AS h
    FROM documents
), cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS a, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS b,
           coalesce(array_to_string(lines[1:a], ''), '') AS prefix,
           coalesce(array_to_string(lines[a + 1:b], ''), '') AS middle,
           coalesce(array_to_string(lines[b + 1:n], ''), '') AS suffix,
           CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') THEN 'plain'
                WHEN h[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form, CASE WHEN form <> 'plain' THEN length(prefix) END AS prefix_chars,
       CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM cut
"""

# Covers only the base-rule columns of ``quality_verdicts``; the rest cannot be expressed in SQL.
BASE_RULES_SQL = r"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS w,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS wording
    FROM (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM parts)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM (SELECT * FROM windows WHERE wording IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, wording) > 1),
         range(3) steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM parts LEFT JOIN repeats USING (doc_id)
"""


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout split used to evaluate the classifier."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def build_quality_model(docs: DataFrame, data_dir: str) -> quality.QualityModel:
    """Train a quality classifier for ``docs`` on the labels in ``data_dir``, excluding the holdout split."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return quality.train_quality_model(docs, labels.filter(~is_held_out()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality and flag those in the holdout split."""
    docs = read_corpus_table(spark, data_dir)
    scored = quality.with_quality_scores(docs, build_quality_model(docs, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a weighted mix 1.5 times the size of the corpus."""
    docs = read_corpus_table(spark, data_dir)
    plan = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and BPE tokens of every document, and flag those over 512 tokens."""
    return with_token_counts(read_corpus_table(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_tokens", "over_limit"
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates into connected components at a Jaccard threshold of 85% on four-word shingles."""
    return jaccard.find_similarity_components(
        read_corpus_table(spark, data_dir),
        SimilarityConfig(shingle_words=4, percent=85),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark exact duplicates and identify the document to keep from each group."""
    return exact_dedup.mark_exact_duplicates(read_corpus_table(spark, data_dir))


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document as SentencePiece ids, validated by a round trip and against ``sentencepiece``."""
    return encode_texts(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    ).drop("text")


def license_scan(
    spark: SparkSession, data_dir: str, texts_dir: str = SYSTEM_LICENSES
) -> DataFrame:
    """Detect license texts, notices, tags and mentions in each document, loading full texts from ``texts_dir``."""
    docs = read_corpus_table(spark, data_dir)
    catalog = build_license_catalog(read_license_texts(spark, texts_dir))
    return licenses.summarize_licenses(docs, licenses.find_licenses(docs, catalog))


def importance_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unigram importance weights against the benchmark and sample 10% of the documents with 20+ words."""
    docs, target = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    model = importance.ImportanceModel.fit(
        docs, target, importance.HashedNgrams(shortest=1, longest=1, buckets=10_000)
    )
    scored = importance.with_importance(
        docs.select("doc_id", "text"), model, seed=2024
    ).drop("text")
    return importance.with_sample_rank(scored, percent=10, min_words=20).drop("n_words")


def infilling_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply line-level fill-in-the-middle to every document, and hash both the transformed and the restored text."""
    config = infilling.InfillingConfig(unit="line", percent=100, spm_percent=50, seed=7)
    examples = infilling.with_restored_text(
        infilling.with_infilling(read_corpus_table(spark, data_dir), config), config
    )
    digests = [
        F.sha2(name, 256).alias(f"{name}_sha256") for name in ("output", "restored")
    ]
    return examples.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", *digests
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text statistics, and flag documents that pass the base rules and are not language or source outliers."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text", "lang", "source")
    verdicts = quality_rules.with_verdicts(
        quality_rules.with_text_statistics(docs).drop("text")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return verdicts.select("doc_id", *count_cols, "base_failed", "kept", "distance")
