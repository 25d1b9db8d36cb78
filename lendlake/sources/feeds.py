"""Stream Parquet files from landing folders, and replay historical data through those folders."""

from __future__ import annotations

import math
import time
from collections.abc import Callable
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lendlake.schema import Table
from lendlake.session import shuffle_partitions, run_concurrently
from lendlake.settings import require_count
from lendlake.sources import files
from lendlake.sources.outputs import OutputFolder


class History(NamedTuple):
    """A feed's historical rows and the name of its arrival timestamp column."""

    table: Table
    rows: DataFrame
    arrival: str


def read_feed(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, oldest first, using the table's schema."""
    reader = spark.readStream.schema(table.struct).option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


def replay(
    output: OutputFolder,
    name: str,
    start_query: Callable[..., StreamingQuery],
    batches: int,
    *feeds: History,
) -> None:
    """Replay historical data through a streaming job to backfill its tables before it goes live.

    Each feed is written to files in arrival order, keeping rows with the same arrival time in one file.
    ``start_query`` is called once with one stream per feed, each with ``maxFilesPerTrigger`` set to produce
    ``batches`` micro-batches of roughly equal size. An interrupted replay resumes where it left off.
    """
    require_count("batches", batches)
    spark = output.spark
    home = f"{output.root}/_feeds/{name}"
    if f"{name}:replay" not in output.marks:
        staging_name = f"staged-{uuid4().hex[:8]}"
        file_counts = run_concurrently(
            spark,
            [
                partial(_stage_feed_files, f"{home}/{staging_name}", feed, batches)
                for feed in feeds
            ],
        )
        with output.step() as step:
            step.marks[f"{name}:replay"] = [
                staging_name,
                [math.ceil(count / batches) for count in file_counts],
            ]

    staging_name, file_limits = output.marks[f"{name}:replay"]
    streams = []
    for (table, _, _), files_per_batch in zip(feeds, file_limits):
        if files.exists(spark, staged_path := f"{home}/{staging_name}/{table.name}"):
            files.move(spark, staged_path, f"{home}/{table.name}/history")
        streams.append(read_feed(spark, f"{home}/{table.name}", table, files_per_batch))
    start_query(*streams).awaitTermination()


def _stage_feed_files(home: str, feed: History, batches: int) -> int:
    """Write a feed's files with increasing modification times, so Spark reads them in order, and return the count."""
    spark = feed.rows.sparkSession
    folder = f"{home}/{feed.table.name}"
    partitioned_df = feed.table.conform(feed.rows).repartitionByRange(
        batches * shuffle_partitions(spark), feed.arrival
    )
    partitioned_df.write.option("maxRecordsPerFile", 0).parquet(folder)
    part_files = [
        name for name in files.list_names(spark, folder) if name.startswith("part-")
    ]
    part_files.sort(key=lambda name: int(name.split("-")[1]))
    for mtime, name in enumerate(part_files, start=int(time.time()) - len(part_files)):
        files.set_modification_time(spark, f"{folder}/{name}", mtime)
    return len(part_files)
