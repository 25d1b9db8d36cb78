"""Helpers for running Python on executors over size-bounded Arrow arrays."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lendlake.sources import files
from lendlake.sources.shipping import distribute_package

# Intermediate arrays use about 30x the memory of the input text, so batches are processed in slices of about this size.
SLICE_BYTES = 2**20

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Distribute the package to executors and cap Arrow batches at 4 MB unless a limit is already configured.

    Both the JVM and the Python worker hold several off-heap copies of each batch. Long texts reach
    Spark's default limit of 64 MB, at which those copies exceed a small executor's memory headroom.
    """
    distribute_package(spark)
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, "4m")


def read_tokenizer_file(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file from any Spark-supported file system. Bare file names resolve against ``$TOKENIZER_DIR``."""
    if "/" not in path:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"give the full path of {path}, or name its folder in TOKENIZER_DIR"
            )
        path = f"file:{Path(os.environ['TOKENIZER_DIR'], path).absolute()}"
    return files.read(spark, path)


def iter_slices(values: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``size`` bytes or list elements. Oversized values are never split."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    end_offsets = np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64)
    slice_starts = np.flatnonzero(np.diff(end_offsets // size, prepend=-1))
    for start, end in pairwise([*slice_starts, len(values)]):
        yield values[start:end]


def map_slices(
    spark: SparkSession,
    values: Column,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    size: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of a string, binary or array column using an Arrow UDF, without a shuffle."""
    prepare_workers(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            _release_freed_memory()
            yield from map(func, iter_slices(batch, size))
        _release_freed_memory()

    return F.arrow_udf(process_batches, result_type)(values)


def _release_freed_memory() -> None:
    """Return freed memory to the OS. Workers are reused across stages and would otherwise stay at peak memory usage."""
    pa.default_memory_pool().release_unused()
    if os.name == "posix" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
