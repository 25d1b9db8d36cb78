"""Test that write volume scales with batch size rather than state size, and that a backfill is a single run."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lendlake import OutputFolder
from lendlake.plans import backfills
from lendlake.schema import ACTIVITY_EVENTS, DESK_EVENTS, LOANS
from lendlake.sources.feeds import History, read_feed, replay
from lendlake.sources.snapshots import SnapshotTable
from lendlake.sources.state import OPEN_ROWS_PER_BUCKET
from lendlake.streaming.allocation import LiveAllocation
from lendlake.streaming.base import StreamJob
from lendlake.streaming.counters import Availability
from lendlake.streaming.desk import LendingDesk
from lendlake.streaming.ingest import ReturnUpserts
from lendlake.streaming.overdue import OverdueAlerts
from tests.support import record_calls, day, make_df, return_event, rows_of


def measure_job_writes(job, table, events, *leading_streams) -> tuple[int, int]:
    """Run the job on new events and return the number of Parquet rows and state changelog bytes it wrote."""
    root = Path(job.output.root)
    input_dir = f"{job.output.root}-inbox"
    paths_before = set(root.rglob("*"))
    events.select(
        [F.col(name).cast(dtype) for name, dtype in table.columns.items()]
    ).write.parquet(input_dir, "append")
    job.start(
        *leading_streams, read_feed(job.output.spark, input_dir, table)
    ).awaitTermination()
    new_paths = set(root.rglob("*")) - paths_before
    row_count = sum(
        pq.read_metadata(path).num_rows
        for path in new_paths
        if path.suffix == ".parquet"
    )
    return row_count, sum(
        path.stat().st_size for path in new_paths if path.suffix == ".changelog"
    )


def catalog(spark, size: int):
    return spark.range(size).selectExpr("id AS book_id", "1 AS total_quantity")


def test_availability_write_cost_is_independent_of_table_size(spark, tmp_path):
    def make_activity(books, kind: str):
        return books.selectExpr(
            "book_id",
            "0 ref_id",
            "0 user_id",
            f"'{kind}' kind",
            "TIMESTAMP_NTZ '2015' ts",
        )

    costs = []
    for size in (5_000, 50_000):
        books, root = catalog(spark, size), f"{tmp_path}/{size}"
        measure_job_writes(
            Availability(OutputFolder(spark, root), books),
            ACTIVITY_EVENTS,
            make_activity(books, "loan"),
        )
        job = Availability(OutputFolder(spark, root), books)
        costs.append(
            measure_job_writes(
                job, ACTIVITY_EVENTS, make_activity(catalog(spark, 1000), "return")
            )
        )
        assert rows_of(job.table.read().groupBy("available").count()) == [
            (0, size - 1000),
            (1, 1000),
        ]
    assert costs[0][0] == costs[1][0] == 1000
    assert 0 < costs[1][1] < 1.5 * costs[0][1]


def test_allocation_write_cost_is_independent_of_queue_length(spark, tmp_path):
    def make_events(first_id: int, count: int, kind_expr: str, at: int):
        """Build events, half for book 0, plus one received three days later to advance the watermark past the rest."""
        times = {name: F.lit(str(day(at))) for name in ("ts", "received_at")}
        times = {
            name: F.when(F.col("id") < count, time).otherwise(str(day(at + 3)))
            for name, time in times.items()
        }
        ids = dict.fromkeys(["event_id", "loan_id", "user_id"], F.col("id") + first_id)
        other_cols = {
            "kind": F.expr(kind_expr),
            "book_id": F.expr("id % 2 * (id % 8)"),
            "wanted_hours": F.lit(1),
        }
        return spark.range(count + 1).withColumns({**times, **ids, **other_cols})

    costs = []
    for size in (4_096, 40_960):
        job = LiveAllocation(
            OutputFolder(spark, f"{tmp_path}/{size}"), catalog(spark, 8)
        )
        measure_job_writes(job, DESK_EVENTS, make_events(0, size, "'request'", at=0))
        costs.append(
            measure_job_writes(
                job,
                DESK_EVENTS,
                make_events(2**60, 1000, "IF(id < 500, 'return', 'request')", at=5),
            )
        )
        actions = job.output.read("allocation_actions").groupBy("action").count()
        assert rows_of(actions) == [
            ("granted", 500),
            ("loaned", 5),
            ("queued", size + 496),
        ]
    # One intermediate row and one action row per finalized event, plus counter rows for five books.
    assert costs[0][0] == costs[1][0] == 2 * 1001 + 5
    assert 0 < costs[1][1] < 1.5 * costs[0][1]


def test_allocation_keeps_no_state_row_per_event_or_per_book(spark, tmp_path):
    times = {name: F.lit(str(day(0))) for name in ("ts", "received_at")}
    values = {
        "kind": F.expr("IF(id < 6000, 'request', 'return')"),
        "book_id": F.expr("id % 2000"),
        **times,
    }
    columns = [
        values.get(name, F.col("id")).cast(dtype).alias(name)
        for name, dtype in DESK_EVENTS.columns.items()
    ]
    spark.range(8000).select(columns).write.parquet(f"{tmp_path}/inbox")
    job = LiveAllocation(OutputFolder(spark, f"{tmp_path}/out"), catalog(spark, 2000))
    job.settle_until(day(1))
    pipeline = job.start(read_feed(spark, f"{tmp_path}/inbox", DESK_EVENTS))
    pipeline.awaitTermination()
    actions = job.output.read("allocation_actions").groupBy("action").count()
    assert rows_of(actions) == [("granted", 2000), ("loaned", 2000), ("queued", 4000)]
    for query in (pipeline.first, pipeline.second):
        assert (
            0
            < max(
                state.numRowsTotal
                for batch in query.recentProgress
                for state in batch.stateOperators
            )
            <= 20
        )


def open_loans(spark, count: int):
    times = {"loan_start": str(day(0)), "loan_due": str(day(14)), "loan_end": None}
    ids = spark.range(count).selectExpr(
        "id AS loan_id", "id AS book_id", "id AS user_id", "bigint(NULL) AS queue_id"
    )
    return ids.withColumns(
        {name: F.lit(time).cast("timestamp_ntz") for name, time in times.items()}
    )


def returns(spark, loan_ids: range, at: int):
    return make_df(
        spark, DESK_EVENTS, [return_event(key, key, key, at) for key in loan_ids]
    )


def test_overdue_alerts_write_cost_is_independent_of_tracked_loan_count(
    spark, tmp_path
):
    for size in (5_000, 50_000):
        open_loans(spark, size).write.parquet(f"{tmp_path}/loans-{size}")
        loans = read_feed(spark, f"{tmp_path}/loans-{size}", LOANS)
        job = OverdueAlerts(OutputFolder(spark, f"{tmp_path}/{size}"))
        measure_job_writes(
            job, DESK_EVENTS, returns(spark, range(1000, size // 2), at=2), loans
        )
        assert measure_job_writes(
            job, DESK_EVENTS, returns(spark, range(1000), at=3), loans
        ) == (1000, 0)
        assert job.watched().count() == size // 2


@pytest.mark.parametrize("kind", [ReturnUpserts, LendingDesk])
def test_ledger_write_cost_is_independent_of_return_history_size(spark, tmp_path, kind):
    costs = []
    for size in (5_000, 50_000):
        output = OutputFolder(spark, f"{tmp_path}/{size}")
        output.replace(loans=open_loans(spark, size))
        tables = (
            [spark.range(size).toDF("user_id"), catalog(spark, size)]
            if kind is LendingDesk
            else []
        )
        job = kind(output, *tables)
        measure_job_writes(job, DESK_EVENTS, returns(spark, range(1500, size), at=2))
        costs.append(
            measure_job_writes(job, DESK_EVENTS, returns(spark, range(1000), at=3))[0]
        )
        assert output.read("loans").filter("loan_end IS NULL").count() == 500
    assert costs[0] == costs[1] <= 5_500


def test_single_return_rewrites_one_bucket_regardless_of_open_loan_count(
    spark, tmp_path
):
    for size in (30_000, 300_000):
        output = OutputFolder(spark, f"{tmp_path}/{size}")
        output.replace(loans=open_loans(spark, size))
        rows_written, _ = measure_job_writes(
            ReturnUpserts(output), DESK_EVENTS, returns(spark, range(1), at=2)
        )
        assert rows_written < OPEN_ROWS_PER_BUCKET


def test_backfill_starts_query_once_and_writes_plain_parquet_table(
    spark, messy_dir, out_dir, monkeypatch
):
    start_calls = record_calls(monkeypatch, StreamJob, "start")
    availability = backfills.stream_availability(spark, messy_dir, out_dir, batches=4)
    assert (
        len(start_calls),
        OutputFolder(spark, out_dir).marks["availability:batch"],
    ) == (1, 3)
    assert rows_of(spark.read.parquet(f"{out_dir}/availability")) == rows_of(
        availability
    )


def test_replay_preserves_arrival_order_and_keeps_equal_timestamps_in_one_batch(
    spark, out_dir
):
    events = [(key, "loan", day(key * 7 % 50), 1, 1) for key in range(400)]
    batches = []

    def start_query(stream):
        writer = stream.writeStream.foreachBatch(
            lambda batch, _: batches.append([row.ts for row in batch.collect()])
        )
        return (
            writer.trigger(availableNow=True)
            .option("checkpointLocation", f"{out_dir}/_checkpoint")
            .start()
        )

    history = History(ACTIVITY_EVENTS, make_df(spark, ACTIVITY_EVENTS, events), "ts")
    replay(OutputFolder(spark, out_dir), "probe", start_query, 3, history)
    assert sum(map(len, batches)) == 400 and len(batches) == 3
    assert max(batches[0]) < min(batches[1]) and max(batches[1]) < min(batches[2])


def test_changes_are_compacted_at_half_the_snapshot_size(spark, out_dir):
    expected, pending_counts = {}, []
    for value, keys in enumerate([range(10), [1, 2], [2, 10], [], [3, 4], [4]]):
        table = SnapshotTable(
            OutputFolder(spark, out_dir), "counts", "key bigint, value int"
        )
        updates = (
            spark.range(11)
            .filter(F.col("id").isin(list(keys)))
            .selectExpr("id AS key", f"{value} AS value")
        )
        with table.output.step() as txn:
            table.update(txn, updates, at_most=len(keys))
        expected |= dict.fromkeys(keys, value)
        assert rows_of(table.read()) == sorted(expected.items())
        pending_counts.append(table.output.read("counts_changes").count())
    assert pending_counts == [0, 2, 4, 4, 0, 1]
    assert rows_of(table.read(updates)) == [(4, 5)]
    table.fold()
    assert rows_of(spark.read.parquet(f"{out_dir}/counts")) == sorted(expected.items())


def test_finish_raises_if_job_was_never_started(spark):
    with pytest.raises(RuntimeError, match="start the job"):
        LiveAllocation(OutputFolder(spark), catalog(spark, 1)).finish()
