from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from lendlake import OutputFolder
from lendlake.sources import files
from lendlake.sources.state import PartitionedTable
from lendlake.sources.workspace import materialize, new_checkpoint_path, temporary_steps
from tests.support import rows_of


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.sql(
        f"SELECT bigint(col1) AS key, col2 AS value FROM VALUES {', '.join(rows)}"
    )


def test_failed_transaction_leaves_tables_unchanged(spark, out_dir, pairs):
    output = OutputFolder(spark, out_dir)
    output.replace(first=pairs("(1, 'old')"))
    failing_df = spark.range(1).select(F.raise_error("cannot go on").cast("int"))
    with pytest.raises(Exception, match="cannot go on"):
        output.replace(first=pairs("(1, 'new')"), second=failing_df)
    assert rows_of(spark.read.parquet(f"{out_dir}/first")) == [(1, "old")]
    assert "second" not in OutputFolder(spark, out_dir)


@pytest.mark.parametrize("moves", range(5))
def test_interrupted_commit_is_completed_by_next_run(
    spark, out_dir, pairs, monkeypatch, moves
):
    OutputFolder(spark, out_dir).replace(
        first=pairs("(1, 'old')"), log=pairs("(1, 'a')")
    )
    original_move = files.move
    allowed_moves = iter(range(moves))

    def move_or_interrupt(*args):
        if next(allowed_moves, None) is None:
            raise InterruptedError("stopped by the test")
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError), OutputFolder(
        spark, out_dir
    ).step() as txn:
        patch.setattr(files, "move", move_or_interrupt)
        txn.replace("first", pairs("(1, 'new')"))
        txn.append("log", pairs("(2, 'b')"))
        txn.marks["done"] = True
    assert OutputFolder(spark, out_dir).marks == {"done": True}
    assert rows_of(spark.read.parquet(f"{out_dir}/first")) == [(1, "new")]
    assert rows_of(spark.read.parquet(f"{out_dir}/log")) == [(1, "a"), (2, "b")]
    (backup_path,) = Path(out_dir).glob("_replaced/*/first")
    assert rows_of(spark.read.parquet(str(backup_path))) == [(1, "old")]


def test_append_matches_columns_by_name(spark, pairs):
    output = OutputFolder(spark)
    output.replace(table=pairs("(1, 'a')"))
    before_append = output.read("table")
    with output.step() as txn:
        txn.append("table", pairs("(2, 'b')").select("value", "key"))
    assert rows_of(output.read("table")) == [(1, "a"), (2, "b")]
    assert rows_of(before_append) == [(1, "a")]


def test_append_rejects_column_type_mismatch_before_writing(spark, out_dir, pairs):
    output = OutputFolder(spark, out_dir)
    output.replace(table=pairs("(1, 'a')"))
    paths_before = set(Path(out_dir).rglob("*"))
    with pytest.raises(
        ValueError, match="value is int, expected string"
    ), output.step() as txn:
        txn.append("table", pairs("(2, 2)"))
    assert set(Path(out_dir).rglob("*")) == paths_before


def test_repeated_upserts_keep_latest_rows_without_accumulating_files(
    spark, out_dir, pairs
):
    output = OutputFolder(spark, out_dir)
    table = PartitionedTable(output, "table", "key bigint, value string", part=F.lit(0))
    for version in range(1, 6):
        with output.step() as txn:
            table.upsert(
                txn, pairs(f"(NULL, 'v{version}')", f"({version}, 'added')"), ["key"]
            )
        assert rows_of(table.read()) == [
            (None, f"v{version}"),
            *[(key, "added") for key in range(1, version + 1)],
        ]
    assert len([*Path(out_dir).rglob("*.parquet"), *Path(out_dir).rglob("*.json")]) <= 2


def test_temporary_steps_deletes_only_its_own_intermediate_checkpoints(spark):
    def exists_on_disk(df) -> bool:
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    outside = materialize(spark.range(3))
    with temporary_steps() as keep:
        inside = materialize(outside)
        result = keep(inside)
        assert exists_on_disk(inside)
    assert (
        exists_on_disk(outside)
        and exists_on_disk(result)
        and not exists_on_disk(inside)
    )


def test_checkpoint_path_requires_shared_directory_on_cluster():
    def make_cluster_session(settings: dict) -> SimpleNamespace:
        context = SimpleNamespace(
            master="yarn", applicationId="app", getCheckpointDir=lambda: None
        )
        return SimpleNamespace(conf=settings, sparkContext=context)

    path = new_checkpoint_path(
        make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}), "step"
    )
    assert path.startswith("hdfs:///shared/lendlake-app/step-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_checkpoint_path(make_cluster_session({}), "step")
