"""A job's output folder: one plain Parquet folder per table, and a small progress marker.

``spark.read.parquet(f"{root}/{table}")`` returns a table's current rows. A job that lends a book must
commit the loan and the decision together, or a restart would create a duplicate loan. Each step therefore
writes its outputs and then the new marker under ``_staged``, and commits by moving them into place. If a
commit is interrupted, the next run completes it first. Only one writer at a time is supported.

Data from earlier runs is never deleted. When a step overwrites it, it is archived under ``_replaced``.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendlake.schema import STORED_TABLES, Table
from lendlake.session import run_concurrently
from lendlake.sources import files
from lendlake.sources.workspace import new_checkpoint_path

_PROGRESS_DIR = "_progress"
_MARKER_PATH = f"{_PROGRESS_DIR}/marker.json"


def read_progress_markers(spark: SparkSession, root: str) -> dict[str, Any]:
    """Return an output folder's committed progress markers without modifying the folder."""
    path = f"{root}/{_MARKER_PATH}"
    return (
        json.loads(files.read_text(spark, path))["marks"]
        if files.exists(spark, path)
        else {}
    )


class OutputFolder:
    """The tables and progress markers (``marks``) under ``root``, which defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else new_checkpoint_path(spark, "output")
        )
        self._tables: dict[str, Table] = dict(STORED_TABLES)
        self._made_here: set[str] = set()
        if pending_marker := files.find_last_match(
            spark, f"{self.root}/_staged", f"*/{_MARKER_PATH}"
        ):
            self._move_in(pending_marker.removesuffix(f"/{_MARKER_PATH}"))
            self._made_here.clear()
        self.marks = read_progress_markers(spark, self.root)

    def __contains__(self, name: str) -> bool:
        return files.exists(self.spark, f"{self.root}/{name}")

    def declare(self, name: str, columns: StructType | str) -> Table:
        """Register a table's schema. The table reads as empty until written, and appends match columns by name."""
        schema = StructType.fromDDL(columns) if isinstance(columns, str) else columns
        self._tables[name] = Table(
            name, {column.name: column.dataType for column in schema}
        )
        return self._tables[name]

    def read(self, name: str) -> DataFrame:
        """Read a table's current rows. As with any Parquet folder, re-read it after an overwrite."""
        table = self._tables.get(name)
        path = f"{self.root}/{name}"
        if table is None:
            return self.spark.read.parquet(path)
        if name not in self:
            return table.empty(self.spark)
        return self.spark.read.schema(table.struct).parquet(path).select(*table.columns)

    def replace(self, **tables: DataFrame) -> None:
        """Overwrite the named tables in a single commit."""
        with self.step() as step:
            for name, rows in tables.items():
                step.replace(name, rows)

    @contextmanager
    def step(self) -> Iterator[Step]:
        """Collect pending writes, then stage them concurrently and commit them when the block exits."""
        step = Step(self, f"{self.root}/_staged/{uuid4().hex}")
        yield step
        run_concurrently(self.spark, step.writes)
        marker = {
            "marks": step.marks,
            "replaced": step.replaced,
            "extended": step.extended,
        }
        files.create_text(
            self.spark, f"{step.folder}/{_MARKER_PATH}", json.dumps(marker)
        )
        self._move_in(step.folder)
        files.remove(self.spark, step.folder)
        self.marks = step.marks

    def _move_in(self, staging_dir: str) -> None:
        marker = json.loads(
            files.read_text(self.spark, f"{staging_dir}/{_MARKER_PATH}")
        )
        new_tables = [name for name in marker["extended"] if name not in self]
        for folder in new_tables + marker["replaced"]:
            self._swap(staging_dir, folder)
        for name in marker["extended"]:
            files.move_contents(
                self.spark, f"{staging_dir}/{name}", f"{self.root}/{name}"
            )
        self._swap(staging_dir, _PROGRESS_DIR)

    def _swap(self, staging_dir: str, folder: str) -> None:
        staged_path = f"{staging_dir}/{folder}"
        target_path = f"{self.root}/{folder}"
        if not files.exists(self.spark, staged_path):
            return
        if self._made_here & {folder, folder.split("/")[0]}:
            files.remove(self.spark, target_path)
        elif files.exists(self.spark, target_path):
            files.move(
                self.spark,
                target_path,
                f"{self.root}/_replaced/{staging_dir.rsplit('/', 1)[1]}/{folder}",
            )
        files.move(self.spark, staged_path, target_path)
        self._made_here.add(folder)


class Step:
    """The pending writes of one ``OutputFolder.step`` block. Each table may be written at most once.

    Values set in ``marks`` are committed with the data, so a restarted job can skip completed work.
    """

    def __init__(self, output: OutputFolder, folder: str) -> None:
        self._output = output
        self.folder = folder
        self.marks = dict(output.marks)
        self.writes: list[Callable[[], None]] = []
        self.replaced: list[str] = []
        self.extended: list[str] = []

    def replace(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        self._output.declare(name, rows.schema)
        self.replaced.append(name)
        self.writes.append(
            lambda: rows.write.partitionBy(*partition_by).parquet(
                f"{self.folder}/{name}"
            )
        )

    def append(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        replacing: Sequence[str] = (),
    ) -> None:
        """Append rows, overwriting any partitions listed in ``replacing``, such as ``month=2015-03``."""
        spark = self._output.spark
        if not partition_by:
            if files.find_last_match(spark, f"{self._output.root}/{name}", "*=*"):
                raise ValueError(
                    f"another job keeps {name} in partitions here; choose a new output folder"
                )
            rows = (
                self._output._tables.get(name)
                or self._output.declare(name, rows.schema)
            ).conform(rows)

        def write() -> None:
            rows.write.partitionBy(*partition_by).parquet(f"{self.folder}/{name}")
            for partition in replacing:
                files.make_folder(spark, f"{self.folder}/{name}/{partition}")

        self.replaced += [f"{name}/{partition}" for partition in replacing]
        self.extended.append(name)
        self.writes.append(write)
