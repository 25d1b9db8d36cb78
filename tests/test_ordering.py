"""Test that the ordering operators match plain window functions and distribute large groups across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lendlake.operators.ordering import (
    assign_dense_ids,
    join_by_position,
    with_running_aggregates,
    compute_running_levels,
)
from tests.support import configured, rows_of

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def rows(spark):
    """Return skewed rows (half on one hot key, a sixth on the null key) with tied and null timestamps."""
    return spark.range(3_000, numPartitions=3).selectExpr(
        "xxhash64(id) AS id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 3 > 0 THEN string(id % 101) END AS key",
        "IF(id % 17 = 0, NULL, TIMESTAMP_NTZ '2015-10-18' + id % 40 * INTERVAL '0.000001' SECOND) AS ts",
        "id % 7 - 3 AS step",
    )


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("by", [[], ["key"]])
def test_running_aggregates_match_window_functions(rows, by, descending):
    order = [F.desc(name) if descending else F.asc(name) for name in ("ts", "id")]
    window = Window.partitionBy(*by).orderBy(*order)
    expected = rows.withColumns(
        {
            "total": F.sum("step").over(window),
            "lowest": F.min(F.hash("id")).over(window),
        }
    )
    actual = with_running_aggregates(
        rows, ["ts", "id"], by, {"total": "step"}, {"lowest": F.hash("id")}, descending
    )
    assert rows_of(actual) == rows_of(expected)


def test_running_levels_combine_deltas_with_same_timestamp(rows):
    expected = rows.select(
        "key", "ts", F.sum("step").over(Window.partitionBy("key").orderBy("ts"))
    ).distinct()
    assert rows_of(
        compute_running_levels(rows, ["key"], "ts", ["step"]), "key", "ts", "step"
    ) == rows_of(expected)


def test_dense_ids_are_contiguous_regardless_of_partitioning(spark, rows):
    with configured(spark, {"spark.sql.shuffle.partitions": "37"}):
        numbered = rows_of(
            assign_dense_ids(rows.repartition(5), ["id"], "nth", after=10), "id", "nth"
        )
    assert [dense_id for _, dense_id in numbered] == list(range(11, 3_011))


def test_large_group_is_split_across_tasks_when_input_is_partitioned_by_key(
    spark, rows
):
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, settings):
        numbered = assign_dense_ids(
            rows.repartition("key"), ["ts", "id"], "nth", by=["key"]
        )
        per_task = (
            numbered.withColumn("task", F.spark_partition_id())
            .groupBy("task")
            .agg(F.count("nth"))
            .collect()
        )
    assert max(count for _, count in per_task) < 3_000 / 5


def test_join_by_position_matches_rows_in_sort_order(spark):
    left = spark.range(0, 600, 2).toDF("left")
    right = spark.range(1_000, 0, -5).toDF("right")
    expected = [(2 * i, 5 * i + 5 if i < 200 else None) for i in range(300)]
    assert rows_of(join_by_position(left, "left", right, "right")) == expected
