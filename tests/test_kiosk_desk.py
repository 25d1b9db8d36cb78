"""Test the kiosk desk (returns without loan IDs) against a sequential reference implementation."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lendlake import OutputFolder, Policy
from lendlake.operators import desk_shift
from lendlake.plans.backfills import stream_kiosk_desk
from lendlake.schema import LOANS, QUEUES
from tests.support import (
    LOAN_TERM,
    book,
    record_calls,
    day,
    hold,
    sort_rows,
    loan,
    rows_of,
    user,
    write_database,
)


class ReferenceKioskDesk:
    """Apply a data directory's kiosk events to its loans and holds, one event at a time."""

    def __init__(self, data_dir: str, policy: Policy) -> None:
        def read_rows(name: str) -> list[dict]:
            return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()

        self.policy = policy
        self.users = {row["user_id"] for row in read_rows("users")}
        self.copies = {
            row["book_id"]: row["total_quantity"] for row in read_rows("books")
        }
        self.loans = sorted(read_rows("loans"), key=lambda row: row["loan_id"])
        self.holds = sorted(read_rows("queues"), key=lambda row: row["queue_id"])
        self.out = [row for row in self.loans if row["loan_end"] is None]
        self.waiting = [row for row in self.holds if row["queue_end"] is None]
        self.actions = {}
        events = {row["event_id"]: row for row in read_rows("live_events")}.values()
        for event in sorted(
            events,
            key=lambda row: (
                row["received_at"],
                row["kind"] == "return",
                row["event_id"],
            ),
        ):
            handler = {"request": self.decide, "return": self.take_back}.get(
                event["kind"]
            )
            self.actions[event["event_id"]] = handler(**event) if handler else "invalid"

    def free(self, book_id) -> int:
        return self.copies.get(book_id, 0) - sum(
            row["book_id"] == book_id for row in self.out
        )

    def lend(self, user_id, book_id, start, queue_id=None) -> None:
        values = (
            self.loans[-1]["loan_id"] + 1 if self.loans else 1,
            book_id,
            user_id,
            queue_id,
            start,
            start + LOAN_TERM,
            None,
        )
        self.loans.append(dict(zip(LOANS.columns, values)))
        self.out.append(self.loans[-1])

    def decide(self, user_id, book_id, received_at, **_) -> str:
        if user_id not in self.users or book_id not in self.copies:
            return "invalid"
        n_loans, n_holds = (
            sum(row["user_id"] == user_id for row in rows)
            for rows in (self.out, self.waiting)
        )
        if n_loans + n_holds >= self.policy.loan_cap or n_holds >= self.policy.hold_cap:
            return "cancelled"
        if self.free(book_id) > 0:
            self.lend(user_id, book_id, received_at)
            return "loaned"
        values = self.holds[-1]["queue_id"] + 1, received_at, None, user_id, book_id
        self.holds.append(dict(zip(QUEUES.columns, values)))
        self.waiting.append(self.holds[-1])
        return "queued"

    def take_back(self, user_id, book_id, ts, received_at, **_) -> str:
        matches = [
            row
            for row in self.out
            if (row["user_id"], row["book_id"]) == (user_id, book_id)
        ]
        if not matches:
            return "unmatched_return"
        matches[0]["loan_end"] = max(
            matches[0]["loan_start"],
            min(ts or received_at, received_at, matches[0]["loan_due"]),
        )
        self.out.remove(matches[0])
        n_loans = Counter(row["user_id"] for row in self.out)
        queue = [row for row in self.waiting if row["book_id"] == book_id]
        queue = [row for row in queue if n_loans[row["user_id"]] < self.policy.loan_cap]
        if queue and self.free(book_id) > 0:
            queue[0]["queue_end"] = received_at
            self.waiting.remove(queue[0])
            self.lend(queue[0]["user_id"], book_id, received_at, queue[0]["queue_id"])
        return "returned"


def assert_matches_reference(
    journal_df, data_dir: str, out_dir: str, policy: Policy = Policy()
) -> ReferenceKioskDesk:
    reference = ReferenceKioskDesk(data_dir, policy)
    output = OutputFolder(journal_df.sparkSession, out_dir)
    assert rows_of(
        journal_df.filter("action <> 'handed_over'"), "event_id", "action"
    ) == sorted(reference.actions.items())
    for table, rows in ((LOANS, reference.loans), (QUEUES, reference.holds)):
        assert rows_of(output.read(table.name)) == sort_rows(
            [row[name] for name in table.columns] for row in rows
        )
    return reference


def kiosk_event(event_id, kind, user_id, book_id, received_day, clock_ahead=0) -> tuple:
    return (
        event_id,
        kind,
        day(received_day + clock_ahead),
        day(received_day),
        user_id,
        book_id,
    )


def test_sample_feed_matches_reference_after_restart(
    spark, sample_dir, out_dir, stop_at
):
    stop_at(':batch": 0', published=True)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        stream_kiosk_desk(spark, sample_dir, out_dir, batches=2)
    reference = assert_matches_reference(
        stream_kiosk_desk(spark, sample_dir, out_dir, batches=2), sample_dir, out_dir
    )
    assert len(set(reference.actions.values())) == 6


@pytest.mark.usefixtures("as_if_large")
def test_return_only_closes_loan_currently_open_for_user(spark, tmp_path, out_dir):
    expected = [
        (kiosk_event(1, "return", 2, 2, 1), "unmatched_return"),
        (kiosk_event(2, "request", 2, 2, 2), "loaned"),
        (kiosk_event(3, "request", 2, 2, 3), "loaned"),
        (kiosk_event(4, "return", 3, 2, 4), "unmatched_return"),
        (kiosk_event(5, "return", 2, 2, 5, clock_ahead=-9), "returned"),
        (kiosk_event(6, "return", 2, 2, 30), "returned"),
        (kiosk_event(7, "return", 2, 2, 31), "unmatched_return"),
        # User 1 has a hold on the book they are returning, so it is immediately loaned to them again.
        (kiosk_event(8, "return", 1, 1, 6, clock_ahead=1), "returned"),
        (kiosk_event(9, "return", 1, 1, 6), "returned"),
        (kiosk_event(10, "return", None, 1, 7), "unmatched_return"),
        (kiosk_event(11, None, 1, 1, 7), "invalid"),
    ]
    tables = {
        "books": [book(1), book(2, quantity=2)],
        "users": map(user, (1, 2, 3)),
        "loans": [loan(1, 1, 1, 0)],
    }
    tables |= {
        "queues": [hold(1, 1, 1, 0)],
        "live_events": [row for row, _ in expected] * 2,
    }
    data_dir = write_database(tmp_path / "in", tables)
    reference = assert_matches_reference(
        stream_kiosk_desk(spark, data_dir, out_dir, batches=1), data_dir, out_dir
    )
    assert reference.actions == {row[0]: action for row, action in expected}
    assert [row["loan_end"] for row in reference.loans] == [
        day(6),
        day(2),
        day(3) + LOAN_TERM,
        day(6),
    ]


def test_user_with_200_loans_and_returns_takes_single_pass(
    spark, tmp_path, out_dir, monkeypatch
):
    events = [
        kiosk_event(i, "return" if i % 2 else "request", 1, i // 2 % 3, i / 10)
        for i in range(400)
    ]
    tables = {"books": map(book, range(3)), "users": [user(1)], "live_events": events}
    data_dir = write_database(tmp_path / "in", tables)
    passes = record_calls(monkeypatch, desk_shift, "_serve_line")
    reference = assert_matches_reference(
        stream_kiosk_desk(spark, data_dir, out_dir, batches=1), data_dir, out_dir
    )
    assert (len(reference.loans), len(passes)) == (200, 1)


def write_high_contention_database(path) -> str:
    """Write a database with few copies and over-cap users, so matching a return depends on many earlier events."""
    rng = random.Random(7)
    kinds = ["request", "return", "return"]
    events = [
        kiosk_event(i, rng.choice(kinds), rng.randint(1, 6), rng.randint(1, 3), i // 2)
        for i in range(120)
    ]
    loans = [loan(i, i % 3 + 1, i // 3 + 1, 0) for i in range(6)]
    holds = [hold(i, rng.randint(1, 3), rng.randint(1, 4), 0) for i in range(7)]
    tables = {
        "books": [book(i, quantity=i) for i in (1, 2, 3)],
        "users": map(user, range(1, 7)),
    }
    return write_database(
        path, {**tables, "loans": loans, "queues": holds, "live_events": events}
    )


def test_interdependent_returns_take_single_pass(spark, tmp_path, out_dir, monkeypatch):
    data_dir = write_high_contention_database(tmp_path / "in")
    passes = record_calls(monkeypatch, desk_shift, "_serve_line")
    reference = assert_matches_reference(
        stream_kiosk_desk(spark, data_dir, out_dir, batches=1), data_dir, out_dir
    )
    assert (len(set(reference.actions.values())), len(passes)) == (5, 1)


def test_results_are_unchanged_when_simulation_hits_max_passes(
    spark, tmp_path, out_dir, monkeypatch
):
    monkeypatch.setattr("lendlake.operators.rehearsal.MAX_PASSES", 1)
    data_dir = write_high_contention_database(tmp_path / "in")
    passes = record_calls(monkeypatch, desk_shift, "_serve_line")
    assert_matches_reference(
        stream_kiosk_desk(spark, data_dir, out_dir, batches=1), data_dir, out_dir
    )
    assert len(passes) > 1


def test_hold_cap_below_loan_cap_matches_reference(spark, tmp_path, out_dir):
    rng = random.Random(4)
    policy = Policy(loan_cap=4, hold_cap=1)
    kinds = ["request", "return"]
    events = [
        kiosk_event(i, rng.choice(kinds), rng.randint(1, 4), rng.randint(1, 2), i // 2)
        for i in range(30)
    ]
    tables = {
        "books": [book(1), book(2, quantity=2)],
        "users": map(user, range(1, 5)),
        "live_events": events,
    }
    data_dir = write_database(
        tmp_path / "in",
        {**tables, "loans": [loan(1, 1, 1, 0)], "queues": [hold(1, 1, 2, 0)]},
    )
    journal_df = stream_kiosk_desk(spark, data_dir, out_dir, batches=1, policy=policy)
    reference = assert_matches_reference(journal_df, data_dir, out_dir, policy)
    assert (
        reference.actions
        != ReferenceKioskDesk(data_dir, Policy(loan_cap=4, hold_cap=4)).actions
    )


def test_empty_feed_returns_empty_journal(spark, empty_dir):
    assert stream_kiosk_desk(spark, empty_dir).collect() == []
