from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lendlake.llm.jobs import read_corpus_table
from lendlake.llm.shingle_ranking import SimilarityConfig
from lendlake.sources.workspace import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, lower_ascii, split_words
from tests.llm.test_jaccard import brute_force_components


def test_each_stage_processes_previous_stage_output(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    edge_case_docs = documents(
        spark, [(1000 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS[:-1])] * 2
    )
    docs = read_corpus_table(spark, data_dir).unionByName(
        edge_case_docs, allowMissingColumns=True
    )
    columns, outputs = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, data_dir))
        outputs.append(docs.collect())
    filtered, exact_deduped, near_deduped, mixed, encoded = outputs

    labels = dict(
        read_corpus_table(spark, data_dir, "labels")
        .select("doc_id", "quality")
        .collect()
    )
    filtered_ids = {row.doc_id for row in filtered}
    assert sum(
        (doc_id in filtered_ids) == label for doc_id, label in labels.items()
    ) >= 0.95 * len(labels)
    max_id_by_text = {
        lower_ascii(row.text): row.doc_id
        for row in sorted(filtered, key=lambda row: row.doc_id)
    }
    assert sorted(row.doc_id for row in exact_deduped) == sorted(
        max_id_by_text.values()
    )
    components = brute_force_components(
        [(row.doc_id, row.text) for row in exact_deduped], SimilarityConfig(5, 80)
    )
    assert sorted(row.doc_id for row in near_deduped) == sorted(
        {component for _, _, component in components}
    )
    assert len(filtered) > len(exact_deduped) > len(near_deduped)

    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows)
        for rows in (near_deduped, mixed)
    )
    assert set(mixed) <= set(near_deduped) and words_after == pytest.approx(
        1.5 * words_before, rel=0.03
    )
    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )
    assert all(row.ids and row.parity and row.round_trip for row in encoded)


EDGE_CASE_ROWS = [(n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)] * 2 + [
    (None, "no id", None),
    (3, "same id", "odd"),
]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name):
    spark.range(8).selectExpr("id AS doc_id", "1 AS quality").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = documents(spark, EDGE_CASE_ROWS)
    rows = dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path)).collect()
    output_counts = Counter(row.doc_id for row in rows)
    input_counts = Counter(row[0] for row in EDGE_CASE_ROWS)
    assert name == "sentencepiece" or set(rows) <= set(docs.collect())
    if name == "source_mixing":
        non_blank_counts = input_counts - Counter([0, 1, 2] * 2)
        assert non_blank_counts < output_counts < non_blank_counts + non_blank_counts
    else:
        deduped_counts = Counter([None, 3, *range(1, 8)])
        expected_by_stage = {
            "exact_dedup": deduped_counts,
            "ngram_jaccard_join": deduped_counts + Counter([0, 0, 1, 2]),
        }
        assert output_counts == expected_by_stage.get(name, input_counts)


def test_empty_corpus_returns_no_rows(spark, sample_dir, tmp_path):
    for name in ("documents", "labels"):
        read_corpus_table(spark, sample_dir, name).filter(F.lit(False)).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert "ids" in result.columns and result.collect() == []
