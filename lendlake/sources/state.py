"""Mutable tables, partitioned so that a batch reads and rewrites only the affected partitions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.times import EPOCH, instant
from lendlake.operators.joins import upsert_rows
from lendlake.operators.pruning import BatchKeys
from lendlake.schema import Table
from lendlake.sources import files
from lendlake.sources.outputs import OutputFolder, Step, read_progress_markers
from lendlake.sources.tables import read_table

# Closing a row rewrites its bucket. A ledger is rebucketed when a job finds that it needs four times as many buckets.
OPEN_ROWS_PER_BUCKET = 16_384
MAX_BUCKETS = 65_536

# Holds rows that were already closed when the ledger was bucketed. They are copied without a shuffle
# and skipped by regular batches.
_HISTORY_PARTITION = "is_open=false/bucket=-1"

# For loans and holds: the end timestamp column that closes a row, and the default lookup key for open rows.
_LEDGER_COLUMNS = {"loans": ("loan_end", "loan_id"), "queues": ("queue_end", "book_id")}


def _week_index(time_col: str) -> Column:
    return F.floor(F.unix_date(F.to_date(time_col)) / 7)


def _compute_num_buckets(num_open_rows: int) -> int:
    return min(math.ceil(num_open_rows / OPEN_ROWS_PER_BUCKET), MAX_BUCKETS) or 1


class PartitionedTable:
    """A Parquet table in an output folder, partitioned by expressions over its columns."""

    def __init__(
        self, output: OutputFolder, name: str, columns: str, **partitions: Column
    ) -> None:
        self.output = output
        self.name = name
        self.partitions = partitions
        self.table = output.declare(name, columns)
        segments = [
            F.concat(F.lit(f"{col_name}="), value.cast("string"))
            for col_name, value in partitions.items()
        ]
        self._folder = F.concat_ws("/", *segments)

    def folders_of(self, rows: DataFrame) -> list[str]:
        """Return the partition directories for ``rows``. Only the partition source columns are required."""
        return rows.agg(F.collect_set(self._folder)).first()[0]

    def read(self, partition_dirs: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        if partition_dirs is None:
            return self.table.conform(self.output.read(self.name))
        spark = self.output.spark
        paths = [
            path
            for path in map(self._path, partition_dirs)
            if files.exists(spark, path)
        ]
        return (
            spark.read.schema(self.table.struct).parquet(*paths)
            if paths
            else self.table.empty(spark)
        )

    def replace(self, step: Step, rows: DataFrame) -> None:
        step.replace(self.name, self._placed(rows), list(self.partitions))
        self.output.declare(self.name, self.table.struct)

    def write(self, step: Step, rows: DataFrame, replacing: Sequence[str] = ()) -> None:
        """Append ``rows``, overwriting the partitions listed in ``replacing``."""
        step.append(self.name, self._placed(rows), list(self.partitions), replacing)

    def upsert(
        self,
        step: Step,
        rows: DataFrame,
        key: Sequence[str],
        partition_dirs: Sequence[str] | None = None,
    ) -> None:
        """Upsert ``rows``, which must be unique by ``key``.

        Their existing versions must be in ``partition_dirs``, which defaults to the partitions of ``rows``.
        """
        partition_dirs = (
            self.folders_of(rows) if partition_dirs is None else partition_dirs
        )
        self.write(
            step, upsert_rows(self.read(partition_dirs), rows, key), partition_dirs
        )

    def _path(self, partition_dir: str) -> str:
        return f"{self.output.root}/{self.name}/{partition_dir}"

    def _placed(self, rows: DataFrame) -> DataFrame:
        return (
            self.table.conform(rows)
            .withColumns(self.partitions)
            .hint("rebalance", *self.partitions)
        )


class WeeklyAppendTable(PartitionedTable):
    """An append-only table partitioned by the week of ``time_col``."""

    def __init__(
        self, output: OutputFolder, name: str, columns: str, time_col: str
    ) -> None:
        super().__init__(output, name, columns, week=_week_index(time_col))
        self._time = time_col

    def between(self, first: datetime, last: datetime) -> DataFrame:
        """Return rows from ``first`` to ``last`` inclusive. Other weeks are pruned without listing their files."""
        min_week, max_week = ((ts - EPOCH).days // 7 for ts in (first, last))
        week_dirs = [
            name
            for name in files.list_names(self.output.spark, self._path(""))
            if name.startswith("week=")
        ]
        df = self.read(
            [
                week
                for week in week_dirs
                if min_week <= int(week.removeprefix("week=")) <= max_week
            ]
        )
        return df.filter(F.col(self._time).between(instant(first), instant(last)))


class BucketedLedger(PartitionedTable):
    """A loans or holds table that tracks the last issued id.

    Open rows are hash-bucketed, with the bucket count based on their number. Closed rows are partitioned by end week.
    """

    def __init__(
        self,
        output: OutputFolder,
        table: Table,
        bucket_by: Sequence[str] | None = None,
        buckets: int | None = None,
    ) -> None:
        self._end, default_key = _LEDGER_COLUMNS[table.name]
        self._bucket_by = list(bucket_by or [default_key])
        self._buckets = buckets or output.marks.get(f"{table.name}:buckets", 0)
        hash_bucket = F.pmod(F.xxhash64(*self._bucket_by), self._buckets)
        week = F.greatest(_week_index(self._end), F.lit(0))
        bucket = F.when(F.isnull(self._end), hash_bucket).otherwise(week)
        super().__init__(
            output, table.name, table.ddl, is_open=F.isnull(self._end), bucket=bucket
        )

    @classmethod
    def open(
        cls,
        output: OutputFolder,
        data_dir: str | None,
        *tables: Table,
        **bucket_by: Sequence[str],
    ) -> list[BucketedLedger]:
        """Open an output folder's ledgers, bootstrapping them from its own tables or else from ``data_dir``.

        ``bucket_by`` overrides the lookup columns per table. A ledger is rebucketed if it is bucketed by
        different columns or has outgrown its bucket count.
        """
        ledgers = [
            cls.for_one_step(output, data_dir, table, bucket_by.get(table.name))
            for table in tables
        ]
        if unmaterialized := [
            ledger for ledger in ledgers if isinstance(ledger, _UnmaterializedLedger)
        ]:
            with output.step() as step:
                for ledger in unmaterialized:
                    ledger.rewrite(step, ledger.read())
        return [cls(output, table, bucket_by.get(table.name)) for table in tables]

    @classmethod
    def for_one_step(
        cls,
        output: OutputFolder,
        data_dir: str | None,
        table: Table,
        bucket_by: Sequence[str] | None = None,
    ) -> BucketedLedger:
        """Open a ledger for a job that calls ``record`` once. Unlike ``open``, defer any bucketing to that write."""
        if (ledger := cls(output, table, bucket_by))._is_laid_out():
            return ledger
        return _UnmaterializedLedger(
            output, table, bucket_by, *ledger._origin(data_dir)
        )

    @property
    def last_id(self) -> int:
        """The highest id issued, or 0 if there is none."""
        return self._highest or 0

    @property
    def _highest(self) -> int | None:
        return self.output.marks[f"{self.name}:last_id"]

    def open_rows(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return all open rows, or only those in the buckets that ``keys_df`` hashes to."""
        return self.table.conform(
            self.read(
                ["is_open=true"]
                if keys_df is None
                else self.folders_of(self._opened(keys_df))
            )
        )

    def rows_near(self, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the rows for the given ids, with an ``in_history`` flag.

        Closed partitions are read only if some ids are not found among the open rows.
        """
        key = self.table.key
        open_df = self.open_rows(keys_df).withColumn("in_history", F.lit(False))
        if (
            unmatched_df := keys_df.select(key)
            .dropna()
            .distinct()
            .join(open_df, key, "left_anti")
        ).isEmpty():
            return open_df
        closed_dirs = {
            f"is_open=false/{name}"
            for name in files.list_names(self.output.spark, self._path("is_open=false"))
        }
        recent_df = self.read(sorted(closed_dirs - {_HISTORY_PARTITION})).withColumn(
            "in_history", F.lit(False)
        )
        closed_df = recent_df.unionByName(
            self.read([_HISTORY_PARTITION]).withColumn("in_history", F.lit(True))
        )
        return open_df.unionByName(
            BatchKeys(unmatched_df, [key]).narrow(closed_df, key)
        )

    def replace(self, step: Step, rows: DataFrame) -> None:
        history_df = self.table.conform(rows.filter(F.isnotnull(self._end))).selectExpr(
            "*", "false is_open", "-1L bucket"
        )
        step.replace(
            self.name,
            history_df.union(self._placed(rows.filter(F.isnull(self._end)))),
            list(self.partitions),
        )
        self.output.declare(self.name, self.table.struct)

    def rewrite(self, step: Step, rows: DataFrame) -> None:
        """Overwrite the ledger with a subset of its rows. Any column but the id may change; ids are never reused."""
        self.replace(step, rows)
        self._mark(step, self._highest)

    def record(
        self, step: Step, rows: DataFrame, before: DataFrame | None = None
    ) -> None:
        """Insert new rows and close open ones. To update closed rows too, pass the ``rows_near`` result as ``before``."""
        key = self.table.key
        is_stored = F.isnotnull(self._end) & (F.col(key) <= self.last_id)
        flagged_df = self._opened(rows.withColumn("is_stored", is_stored))
        partition_dirs, max_id = flagged_df.agg(
            F.collect_set(F.when(F.col("is_stored"), self._folder)), F.max(key)
        ).first()
        if before is not None:
            current_partition = F.when(
                F.col("in_history"), _HISTORY_PARTITION
            ).otherwise(self._folder)
            partition_dirs = before.agg(F.collect_set(current_partition)).first()[0]
        self.upsert(step, rows, [key], partition_dirs)
        self._mark(step, max_id, self._highest)

    def _origin(self, data_dir: str | None) -> tuple[DataFrame, int | None]:
        """Return the initial rows and the last id issued at their source. That id's row may have been archived."""
        spark = self.output.spark
        use_output = data_dir is None or self.name in self.output
        markers = (
            self.output.marks if use_output else read_progress_markers(spark, data_dir)
        )
        return (
            self.read() if use_output else read_table(spark, data_dir, self.name)
        ), markers.get(f"{self.name}:last_id")

    def _is_laid_out(self) -> bool:
        has_unpartitioned_files = files.find_last_match(
            self.output.spark, f"{self.output.root}/{self.name}", "*.parquet"
        )
        if (
            self.output.marks.get(f"{self.name}:bucket_by") != self._bucket_by
            or has_unpartitioned_files
        ):
            return False
        return _compute_num_buckets(self.open_rows().count()) < 4 * self._buckets

    def _opened(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(self._end, F.lit(None))

    def _mark(self, step: Step, *ids: int | None) -> None:
        last_id = max((value for value in ids if value is not None), default=None)
        markers = {
            "last_id": last_id,
            "revision": uuid4().hex,
            "bucket_by": self._bucket_by,
            "buckets": self._buckets,
        }
        step.marks |= {f"{self.name}:{name}": value for name, value in markers.items()}


class _UnmaterializedLedger(BucketedLedger):
    """A ledger still backed by its source data. It is not bucketed yet, so reads cannot prune partitions."""

    def __init__(
        self,
        output: OutputFolder,
        table: Table,
        bucket_by: Sequence[str] | None,
        rows: DataFrame,
        last_id: int | None,
    ) -> None:
        max_id, num_open_rows = rows.agg(
            F.max(table.key), F.count_if(F.isnull(_LEDGER_COLUMNS[table.name][0]))
        ).first()
        super().__init__(output, table, bucket_by, _compute_num_buckets(num_open_rows))
        self._rows = rows
        self._ids = {max_id, last_id} - {None}

    @property
    def _highest(self) -> int | None:
        return max(self._ids, default=None)

    def read(self, partition_dirs: Sequence[str] | None = None) -> DataFrame:
        return self._rows

    def open_rows(self, keys_df: DataFrame | None = None) -> DataFrame:
        return self._rows.filter(F.isnull(self._end))

    def record(
        self, step: Step, rows: DataFrame, before: DataFrame | None = None
    ) -> None:
        is_updatable = F.isnull(self._end) | F.lit(before is not None)
        upserted_df = upsert_rows(
            self._rows.filter(is_updatable), rows, [self.table.key]
        )
        self.replace(step, self._rows.filter(~is_updatable).unionByName(upserted_df))
        self._mark(step, rows.agg(F.max(self.table.key)).first()[0], self._highest)
