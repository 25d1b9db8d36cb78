"""Test the physical plan properties that the jobs rely on at scale."""

import re
import time

import pytest
from pyspark.sql import functions as F

from lendlake import OutputFolder
from lendlake.jobs import discover_jobs
from lendlake.operators import pruning
from lendlake.operators.constraints import count_violations, validate_batch
from lendlake.operators.joins import enrich_ranking, join_summary, join_on_nullable_key
from lendlake.plans.sql import load_sql_definitions
from lendlake.schema import STORED_TABLES, TABLES
from lendlake.sources.loading import validate_against_stored
from lendlake.sources.tables import read_tables_by_name
from tests.support import configured, make_df, rows_of, write_database


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("top_categories", "ReadSchema: struct<book_id:bigint>"),
        ("top_authors", "TakeOrderedAndProject"),
        ("open_loans", "PushedFilters: [IsNull(loan_end)]"),
        ("capped_return_time", "EqualTo(kind,request)"),
        ("monthly_top_book", "row_number(), 1, Partial"),
        ("co_borrowed_books", "row_number(), 5, Partial"),
    ],
)
def test_pruning_and_pushdown_reduce_data_before_shuffle(
    spark, messy_dir, name, expected
):
    plan = get_executed_plan(discover_jobs()[name](spark, messy_dir))
    assert expected in plan
    assert not any(
        node in plan for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
    )


@pytest.fixture
def eager_skew_handling(spark, as_if_large):
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.files.maxPartitionBytes": "1m",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with configured(spark, settings):
        yield


@pytest.mark.usefixtures("eager_skew_handling")
def test_join_summary_enables_skew_join_for_hot_key(spark):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id % 999) AS key", "xxhash64(id) AS id"
    )
    summary = df.groupBy("key").count()
    assert "skew=true" not in get_executed_plan(df.join(summary, "key"))
    assert "skew=true" in get_executed_plan(join_summary(df, summary, "key"))


@pytest.mark.usefixtures("eager_skew_handling")
def test_null_join_keys_do_not_cause_skew(spark):
    df = spark.range(8_000).selectExpr("id", "IF(id % 5 = 0, id, NULL) AS key")
    joined = join_on_nullable_key(
        df, spark.range(8_000).selectExpr("id AS key", "id AS value"), "key", "id"
    )
    per_task = (
        joined.selectExpr("spark_partition_id() AS task", "value")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(count for _, count in per_task) < 500
    assert joined.filter("NOT (key <=> value)").isEmpty()


@pytest.fixture(scope="module")
def best_seller_dir(spark, sample_dir, tmp_path_factory):
    """Write the sample with a third of all activity on one book, in several files since Spark splits skew by map task."""
    data_dir = tmp_path_factory.mktemp("best_seller")
    tables = read_tables_by_name(spark, sample_dir, TABLES)
    hot_book_id = tables["books"].first().book_id
    tables["books"].write.parquet(f"{data_dir}/books")
    activity_tables = ("loans", "queues", "desk_events")
    for name in activity_tables:
        book_id = F.expr(f"IF({TABLES[name].key} % 3 = 0, {hot_book_id}L, book_id)")
        tables[name] = tables[name].withColumn("book_id", book_id)
        tables[name].repartition(8).write.parquet(f"{data_dir}/{name}")
    return write_database(
        data_dir, {name: tables[name].collect() for name in ("books", *activity_tables)}
    )


def test_enrich_ranking_avoids_shuffling_large_catalog(spark):
    books = spark.range(2_000_000).selectExpr("id AS book_id", "string(id) AS title")
    ranking = (
        spark.range(-1, 2)
        .toDF("book_id")
        .join(spark.range(-1, 3_000_000).toDF("book_id"), "book_id")
    )
    enriched = enrich_ranking(ranking, books, "title")
    assert rows_of(enriched) == [(-1, None), (0, "0"), (1, "1")]
    assert re.search("BroadcastHashJoin .* LeftSemi", get_executed_plan(enriched))


def get_final_plan(df, capsys) -> str:
    """Execute ``df`` and return its formatted final adaptive plan, including shuffle sizes."""
    df.collect()
    df.explain("formatted")
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def test_validation_scans_each_table_once(spark, messy_dir, capsys):
    plan = get_final_plan(
        count_violations(read_tables_by_name(spark, messy_dir, STORED_TABLES)), capsys
    )
    assert (plan.count("Scan parquet"), plan.count("Exchange")) == (
        len(STORED_TABLES),
        2,
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", ["users", "loans"])
def test_small_batch_validation_does_not_shuffle_stored_tables(
    spark, sample_dir, capsys, name
):
    table = STORED_TABLES[name]
    output = OutputFolder(spark)
    output.replace(
        **read_tables_by_name(spark, sample_dir, [name, *table.parents.values()])
    )
    stored = rows_of(output.read(name))
    # Copy ten evenly spaced rows from the table and give half of them new IDs.
    copies = [
        (row[0] + i % 2 * 10**12, *row[1:])
        for i, row in enumerate(stored[:: len(stored) // 10][:10])
    ]
    batch = make_df(spark, table, copies)
    full_tables = {other: output.read(other) for other in STORED_TABLES}

    def get_max_shuffle_rows(df) -> float:
        return max(
            map(
                float,
                re.findall(
                    r"ShuffleQueryStage .*rowCount=([^)]+)", get_final_plan(df, capsys)
                ),
            )
        )

    pruned = validate_against_stored(output, table, batch)
    unpruned = validate_batch(table, batch, full_tables)
    assert get_max_shuffle_rows(pruned) <= 20 and get_max_shuffle_rows(unpruned) > 1000
    assert rows_of(pruned) == rows_of(unpruned) and any(
        row[-1] for row in rows_of(unpruned)
    )


def test_undersized_bloom_filter_has_no_false_negatives_and_key_range_is_pushed_down(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(pruning, "FILTER_WORDS", 128)
    spark.range(100_000).write.parquet(f"{tmp_path}/ids")
    batch = spark.range(50_000, 60_000, 10).union(spark.sql("SELECT NULL"))
    pruned = pruning.BatchKeys(batch, ["id"]).narrow(
        spark.read.parquet(f"{tmp_path}/ids"), "id"
    )
    matched_ids = {row.id for row in pruned.collect()}
    assert matched_ids >= set(range(50_000, 60_000, 10)) and len(matched_ids) < 2_000
    assert (
        "GreaterThanOrEqual(id,50000), LessThanOrEqual(id,59990)"
        in get_executed_plan(pruned)
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("stored", "is_filtered"), [(0, False), (30_000, False), (200_000, True)]
)
def test_large_batch_broadcasts_keys_only_when_stored_table_is_much_larger(
    spark, stored, is_filtered
):
    def make_users(*range_args: int):
        return spark.range(*range_args).selectExpr(
            "id AS user_id", "concat(id, '@example.org') AS email", "'' AS user_name"
        )

    output = OutputFolder(spark)
    output.replace(users=make_users(stored))
    rejected = validate_against_stored(
        output, STORED_TABLES["users"], make_users(0, 200_000, 10)
    ).filter("size(broken_rules) = 2")
    assert ("BroadcastExchange" in get_executed_plan(rejected)) == is_filtered
    assert rows_of(rejected, "user_id") == [(key,) for key in range(0, stored, 10)]
