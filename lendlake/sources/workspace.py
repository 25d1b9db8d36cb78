"""Checkpoints and scratch space on shared storage that survives executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, partial
from tempfile import TemporaryDirectory
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from lendlake.session import is_local
from lendlake.sources import files

_temporary_checkpoints: ContextVar[list[DataFrame] | None] = ContextVar(
    "temporary_steps", default=None
)
_checkpoint_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@cache
def _get_local_temp_dir() -> TemporaryDirectory:
    """Return a per-process temporary directory that is deleted on exit."""
    return TemporaryDirectory(prefix="lendlake-", ignore_cleanup_errors=True)


def _get_checkpoint_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file:{_get_local_temp_dir().name}"


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under ``spark.checkpoint.dir``, grouped by application for easy expiry."""
    return f"{_get_checkpoint_root(spark)}/lendlake-{spark.sparkContext.applicationId}/{prefix}-{uuid4().hex[:12]}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Checkpoint ``rows`` to Parquet and read them back, using the ``spark`` session if given.

    This truncates the lineage and survives executor loss. Unlike an RDD checkpoint, the result is
    columnar and has size statistics, so downstream queries can prune columns and pick the right join strategy.
    """
    spark = spark or rows.sparkSession
    path = new_checkpoint_path(spark, "step")
    rows.write.parquet(path)
    checkpoint_df = spark.read.schema(rows.schema).parquet(path)
    _checkpoint_paths[checkpoint_df] = path
    if (checkpoints := _temporary_checkpoints.get()) is not None:
        checkpoints.append(checkpoint_df)
    return checkpoint_df


def release_checkpoints(*dfs: DataFrame) -> None:
    """Delete the checkpoint files of DataFrames returned by ``materialize``. Other DataFrames are ignored."""
    for df in dfs:
        if path := _checkpoint_paths.pop(df, None):
            files.remove(df.sparkSession, path)


def supersede(previous_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize the next iteration of a loop and release the previous iteration's checkpoint."""
    next_df = materialize(rows)
    release_checkpoints(previous_df)
    return next_df


@contextmanager
def temporary_steps() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, release only the checkpoints that ``materialize`` created inside the block.

    Yields a function for materializing results that must outlive the block.
    """
    outer_context = copy_context()
    checkpoints: list[DataFrame] = []
    token = _temporary_checkpoints.set(checkpoints)
    try:
        yield partial(outer_context.run, materialize)
    finally:
        _temporary_checkpoints.reset(token)
        release_checkpoints(*checkpoints)
