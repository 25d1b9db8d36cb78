from pyspark.sql import functions as F

from lendlake.llm import bloom
from lendlake.llm.selection import drop_duplicate_rows, may_contain_doc_id
from tests.support import rows_of


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    ids_df = spark.range(100_000).selectExpr(
        "nullif(id, 0) AS doc_id", "id % 10 = 0 AS listed"
    )
    match_counts = dict(
        ids_df.filter(may_contain_doc_id(ids_df.filter("listed")))
        .groupBy("listed")
        .count()
        .collect()
    )
    assert match_counts[True] == 10_000 and match_counts[False] < 300


def test_saturated_bloom_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_WORDS", 1)
    docs = spark.range(900).selectExpr("id % 600 AS doc_id", "string(id % 600) AS text")
    duplicates_df = spark.range(400).selectExpr(
        "id AS doc_id", "string(id) AS digest", "id < 100 AS wins"
    )
    assert rows_of(
        drop_duplicate_rows(docs, F.col("text"), duplicates_df), "doc_id"
    ) == [(doc_id,) for doc_id in (*range(100), *range(400, 600))]
