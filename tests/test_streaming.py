"""Test that streaming jobs recover from interruptions and handle duplicate, late and out-of-order events."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lendlake import OutputFolder
from lendlake.jobs import discover_jobs
from lendlake.plans.sql import load_sql_definitions
from lendlake.schema import ACTIVITY_EVENTS, BOOKS, DESK_EVENTS, LOANS, USERS
from lendlake.sources import state
from lendlake.sources.feeds import read_feed
from lendlake.sources.state import PartitionedTable
from lendlake.streaming.allocation import LiveAllocation
from lendlake.streaming.counters import HourlyDemand, UserLimits
from lendlake.streaming.desk import LendingDesk
from lendlake.streaming.ingest import EventIngest, ReturnUpserts
from lendlake.streaming.overdue import OverdueAlerts
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    book,
    day,
    make_df,
    return_event,
    loan,
    request,
    rows_of,
    user,
)

BACKFILL_QUERIES = [
    name for name in load_sql_definitions() if name.startswith("stream_")
]


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that adds a file to each of a job's input streams and runs the job until it catches up."""

    def run_job(job, events, loans=None):
        streams = []
        for table, rows in ((LOANS, loans), (DESK_EVENTS, events)):
            if rows is not None:
                input_dir = tmp_path / table.name
                input_dir.mkdir(exist_ok=True)
                pq.write_table(
                    make_arrow_table(table, rows),
                    input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
                )
                streams.append(read_feed(spark, str(input_dir), table))
        job.start(*streams).awaitTermination()

    return run_job


@pytest.mark.parametrize("name", BACKFILL_QUERIES)
def test_backfill_recovers_from_failures_before_and_after_commit(
    spark, messy_dir, out_dir, stop_at, name
):
    job = discover_jobs()[name]
    for batch_id, committed in ((0, True), (1, False)):
        stop_at(f':batch": {batch_id}', committed)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            job(spark, messy_dir, out_dir, batches=2)
    assert_matches_sql(
        job(spark, messy_dir, out_dir, batches=2),
        load_sql_definitions()[name],
        messy_dir,
    )


def test_running_job_processes_new_files_as_they_arrive(spark, tmp_path):
    job = UserLimits(OutputFolder(spark))
    query = job.start(
        read_feed(spark, str(tmp_path), ACTIVITY_EVENTS), every="200 milliseconds"
    )
    try:
        for kinds, expected in (
            (["loan", "hold"], (7, 1, 1, False)),
            (["return"], (7, 0, 1, True)),
        ):
            events = make_df(
                spark, ACTIVITY_EVENTS, [(1, kind, day(0), 7, 1) for kind in kinds]
            )
            events.write.mode("append").parquet(str(tmp_path))
            # The first call may return based on a file listing that started before the new files were written.
            query.processAllAvailable()
            query.processAllAvailable()
            assert rows_of(job.output.read("user_limits")) == [expected]
    finally:
        query.stop()


def test_ingest_writes_each_event_once_despite_late_arrivals_and_duplicates(
    spark, deliver
):
    job = EventIngest(OutputFolder(spark))
    deliver(job, [request(1, 1, 1, 0), request(1, 1, 1, 0), request(2, None, 1, 50)])
    deliver(job, [request(2, None, 1, 50), request(3, 1, 1, 90, received=100)])
    deliver(job, [request(1, 1, 1, 0), request(4, 1, 1, 1)])
    assert rows_of(job.landed(), "event_id", "status") == [
        (1, "ok"),
        (2, "incomplete"),
        (3, "late"),
        (4, "ok"),
    ]
    assert rows_of(job.output.read("desk_events_quarantine"), "event_id") == [(2,)]


def test_out_of_order_return_updates_only_loans_closed_by_the_stream(spark, deliver):
    output = OutputFolder(spark)
    output.replace(loans=make_df(spark, LOANS, [loan(1, 1, 1, 0), loan(2, 1, 1, 0, 9)]))
    job = ReturnUpserts(output)
    deliver(job, [return_event(1, 1, 1, 8), return_event(2, 7, 1, 8)])
    deliver(
        job,
        [
            return_event(3, 1, 1, 5),
            return_event(4, 2, 1, 5),
            return_event(5, 1, 1, -1),
            return_event(2, 7, 1, 8),
        ],
    )
    assert rows_of(output.read("loans")) == [loan(1, 1, 1, 0, 5), loan(2, 1, 1, 0, 9)]
    quarantined = output.read("returns_quarantine")
    assert rows_of(quarantined, "event_id", "problem") == [
        (2, "unknown_loan"),
        (5, "outside_term"),
    ]


def test_device_clock_skew_does_not_make_other_events_late(spark, deliver):
    job = HourlyDemand(OutputFolder(spark), make_df(spark, BOOKS, [book(1)]))
    deliver(
        job,
        [
            request(1, 1, 1, 5),
            request(2, 1, 1, 300, received=5),
            request(3, 1, 1, 1, received=5),
        ],
    )
    deliver(
        job, [return_event(4, 1, 1, 5, received=6), request(3, 1, 1, 1, received=5)]
    )
    assert rows_of(job.output.read("hourly_demand")) == [
        (day(5), 1, 1, 1),
        (day(300), 1, 1, 0),
    ]
    assert job.late_events == 1


def test_allocation_waits_for_watermark_and_emits_actions_incrementally(spark, deliver):
    job = LiveAllocation(OutputFolder(spark), make_df(spark, BOOKS, [book(1)]))

    def read_actions():
        return rows_of(job.output.read("allocation_actions"), "event_id", "action")

    deliver(job, [request(1, 1, 1, 1)])
    assert read_actions() == []
    deliver(
        job,
        [
            request(2, 2, 1, 0.5, received=1.5),
            request(3, 3, 1, 0, received=2),
            return_event(4, 9, 1, 3),
        ],
    )
    assert read_actions() == [(1, "queued"), (2, "loaned")]
    job.finish()
    job.finish()
    assert read_actions() == [(1, "granted"), (1, "queued"), (2, "loaned")]
    assert job.late_events == 1


def test_allocation_deduplicates_events_and_returns_regardless_of_delivery_delay(
    spark, deliver
):
    job = LiveAllocation(
        OutputFolder(spark), make_df(spark, BOOKS, [book(1, quantity=0)])
    )
    first_batch = [
        request(2**62 + 1, 1, 1, 0),
        request(2, 1, 1, 1),
        request(3, 1, 1, 400, received=1),
    ]
    first_batch += [
        return_event(4, 9, 1, 3),
        return_event(900, 9, 1, 2, received=3),
        request(5, 1, 1, 0, received=30),
    ]
    deliver(job, first_batch)
    # Deliver duplicates, another return event for the same loan, and an event delayed in transit from the desk.
    deliver(
        job,
        [
            *first_batch,
            return_event(6, 9, 1, 31),
            return_event(7, 8, 1, 4),
            return_event(8, None, 1, 5),
        ],
    )
    job.finish()
    assert rows_of(
        job.output.read("allocation_actions"), "event_id", "action", "action_ts"
    ) == [
        (2, "granted", day(4)),
        (2, "queued", day(1)),
        (3, "queued", day(400)),
        (2**62 + 1, "granted", day(2)),
        (2**62 + 1, "queued", day(0)),
    ]
    assert job.late_events == 1


def test_returns_do_not_rewrite_closed_loan_partitions(spark, deliver, out_dir):
    output = OutputFolder(spark, out_dir)
    output.replace(
        loans=make_df(
            spark,
            LOANS,
            [loan(key, 1, 1, 0, 9 if key >= 20 else None) for key in range(200)],
        )
    )
    job = ReturnUpserts(output)
    closed_files = list(Path(out_dir).glob("loans/is_open=false/*/*.parquet"))
    for return_day in (8, 5):
        deliver(
            job,
            [
                return_event(100 * return_day + key, key, 1, return_day)
                for key in range(40)
            ],
        )
    assert closed_files and all(path.exists() for path in closed_files)
    assert rows_of(output.read("loans")) == [
        loan(key, 1, 1, 0, 9 if key >= 20 else 5) for key in range(200)
    ]

    # Another job may repartition the table, which moves loans closed by the stream into the closed partitions.
    with output.step() as txn:
        job.ledger.rewrite(txn, job.ledger.read())
    deliver(job, [return_event(1, 1, 1, 2)])
    assert rows_of(output.read("loans").groupBy("loan_end").count()) == [
        (day(2), 1),
        (day(5), 19),
        (day(9), 180),
    ]


@pytest.mark.parametrize("kind", [LendingDesk, ReturnUpserts, OverdueAlerts])
def test_single_event_batch_reads_and_rewrites_few_partitions(
    spark, deliver, out_dir, monkeypatch, kind
):
    ids = range(1, 201)
    loans = [loan(key, key, key, 0, 1 if key % 2 else None) for key in ids]
    books = make_df(spark, BOOKS, [book(key, quantity=0) for key in ids])
    users = make_df(spark, USERS, map(user, ids))
    output = OutputFolder(spark, out_dir)
    monkeypatch.setattr(state, "OPEN_ROWS_PER_BUCKET", 5)
    output.replace(loans=make_df(spark, LOANS, loans))
    job = kind(output, users, books) if kind is LendingDesk else kind(output)
    loan_batches = (loans, []) if kind is OverdueAlerts else (None, None)
    deliver(
        job,
        [*(request(key, key, key, 1) for key in ids), request(500, 1, 1, 9)],
        loan_batches[0],
    )

    files_before = set(Path(out_dir).rglob("*=*/*.parquet"))
    read = PartitionedTable.read
    partitions_read = Counter()

    def spy_read(table, folders=None):
        partitions_read[table.name] += len(folders or ())
        assert folders is not None or table.name not in ("loans", "queues")
        return read(table, folders)

    monkeypatch.setattr(PartitionedTable, "read", spy_read)
    deliver(job, [return_event(600, 2, 2, 3)], loan_batches[1])
    rewritten = Counter(
        path.relative_to(out_dir).parts[0] for path in files_before if not path.exists()
    )
    if kind is OverdueAlerts:
        assert files_before and not rewritten
    else:
        assert len(files_before) >= 16 and set(rewritten.values()) == {1}
    assert max(partitions_read.values()) <= 3


def test_overdue_alerts_fire_after_deadline_even_if_loan_stream_lags(spark, deliver):
    job = OverdueAlerts(OutputFolder(spark))
    deliver(
        job, [return_event(1, 2, 1, 4), request(2, 1, 1, 15)], loans=[loan(1, 1, 1, 0)]
    )
    assert job.output.read("overdue_alerts").isEmpty()
    deliver(
        job,
        [return_event(3, 1, 1, 10, received=16)],
        loans=[loan(2, 1, 1, 1), loan(3, 1, 1, 12)],
    )
    assert rows_of(job.output.read("overdue_alerts")) == [(1, 1, 1, day(15))]
    assert rows_of(job.watched(), "loan_id") == [(3,)]
    # Loans that arrive long after their deadline are still matched against returns received earlier.
    deliver(job, [return_event(4, 4, 1, 3), request(5, 1, 1, 20)], loans=[])
    deliver(job, [], loans=[loan(4, 1, 1, 0), loan(5, 1, 1, 0)])
    job.finish()
    job.finish()
    assert rows_of(job.output.read("overdue_alerts"), "loan_id") == [(1,), (3,), (5,)]
