"""Test the streaming lending desk against a sequential reference implementation."""

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from lendlake import OutputFolder
from lendlake.operators import desk_shift
from lendlake.plans.backfills import stream_lending_desk
from lendlake.settings import EXPORTED_AT
from tests.messy import generate_messy_database
from tests.support import (
    book,
    record_calls,
    day,
    return_event,
    hold,
    loan,
    request,
    rows_of,
    user,
    write_database,
)

COPIES = {1: 2, 2: 1, 3: 3, 4: 1}
# User 1 is over the cap, and user 2 would be if both holds were fulfilled.
INITIAL_LOANS = [(1, 1, 1), (2, 2, 1), (3, 4, 2), (4, 1, 3)]
INITIAL_HOLDS = [(1, 4, 1), (2, 1, 2), (3, 2, 2), (4, 1, 4)]


def simulate_desk_events(seed: int) -> tuple[list, list, list, Counter]:
    """Generate random events from the initial state and return them with the expected loans, holds and action counts."""
    rng = random.Random(seed)
    events = []
    action_counts = Counter()
    loans = [
        dict(zip(("loan_id", "book_id", "user_id"), row), start=-1)
        for row in INITIAL_LOANS
    ]
    holds = [
        dict(zip(("queue_id", "book_id", "user_id"), row), start=-1)
        for row in INITIAL_HOLDS
    ]

    def create_loan(book_id, user_id, start, queue_id=None):
        loans.append(
            dict(
                loan_id=len(loans) + 1,
                book_id=book_id,
                user_id=user_id,
                start=start,
                queue_id=queue_id,
            )
        )
        action_counts["handed_over" if queue_id else "loaned"] += 1

    def filter_open(rows, **filters):
        return [
            row for row in rows if "end" not in row and filters.items() <= row.items()
        ]

    for event_id in range(1, 37):
        event_time = event_id / 4
        if filter_open(loans) and rng.random() < 0.25:
            returned_loan = rng.choice(filter_open(loans))
            events.append(
                return_event(
                    event_id,
                    returned_loan["loan_id"],
                    returned_loan["book_id"],
                    event_time,
                )
            )
            returned_loan["end"] = event_time
            action_counts["returned"] += 1
            open_holds = filter_open(holds, book_id=returned_loan["book_id"])
            for next_hold in [
                row
                for row in open_holds
                if len(filter_open(loans, user_id=row["user_id"])) < 2
            ][:1]:
                next_hold["end"] = event_time
                create_loan(
                    next_hold["book_id"],
                    next_hold["user_id"],
                    event_time,
                    next_hold["queue_id"],
                )
            continue
        user_id, book_id = rng.randint(1, 6), rng.choice(list(COPIES))
        events.append(request(event_id, user_id, book_id, event_time))
        if len(filter_open(loans + holds, user_id=user_id)) >= 2:
            action_counts["cancelled"] += 1
        elif len(filter_open(loans, book_id=book_id)) < COPIES[book_id]:
            create_loan(book_id, user_id, event_time)
        else:
            holds.append(
                dict(
                    queue_id=len(holds) + 1,
                    book_id=book_id,
                    user_id=user_id,
                    start=event_time,
                )
            )
            action_counts["queued"] += 1
    return (
        events,
        [loan(**row) for row in loans],
        [hold(**row) for row in holds],
        action_counts,
    )


def test_stream_matches_reference_across_batch_sizes_and_restart(
    spark, tmp_path, stop_at
):
    events, loans, holds, expected_counts = simulate_desk_events(seed=2)
    assert len(expected_counts) == 5 and any(
        row[-1] for row in loans[len(INITIAL_LOANS) :]
    )
    tables = {
        "books": [book(*entry) for entry in COPIES.items()],
        "users": map(user, range(1, 7)),
    }
    tables |= {
        "loans": [loan(*row, -1) for row in INITIAL_LOANS],
        "queues": [hold(*row, -1) for row in INITIAL_HOLDS],
    }
    data_dir = write_database(
        tmp_path / "in", {**tables, "desk_events": events + events[::9]}
    )

    def run_stream(batches: int) -> tuple:
        journal_df = stream_lending_desk(
            spark, data_dir, f"{tmp_path}/out{batches}", batches, after=day(-1)
        )
        output = OutputFolder(spark, f"{tmp_path}/out{batches}")
        action_counts = Counter(row.action for row in journal_df.collect())
        return (
            rows_of(output.read("loans")),
            rows_of(output.read("queues")),
            action_counts,
        )

    stop_at(':batch": 0', published=True)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        run_stream(7)
    with ThreadPoolExecutor() as pool:
        assert (
            list(pool.map(run_stream, (1, 3, 7)))
            == [(loans, holds, expected_counts)] * 3
        )


def test_returns_and_loans_are_visible_within_same_batch(spark, tmp_path):
    tables = {
        "books": [book(1), book(2, quantity=9), book(3)],
        "users": map(user, range(1, 6)),
        "loans": [loan(1, 1, 1, 0), loan(2, 2, 3, 0), loan(3, 2, 3, 0)],
        "queues": [hold(1, 1, 3, 0)],
        "desk_events": [
            *(request(1, 4, 3, 1), return_event(2, 4, 3, 5), request(3, 5, 3, 9)),
            *(return_event(4, 2, 2, 2), return_event(5, 1, 1, 9)),
        ],
    }
    journal_df = stream_lending_desk(
        spark, write_database(tmp_path, tables), batches=1, after=day(0)
    )
    assert rows_of(journal_df, "event_id", "action", "loan_id") == [
        (None, "handed_over", 6),
        (1, "loaned", 4),
        (2, "returned", 4),
        (3, "loaned", 5),
        (4, "returned", 2),
        (5, "returned", 1),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_stream_adds_no_violations_to_messy_history(spark, messy_dir, out_dir):
    input_tables = generate_messy_database(seed=1)
    journal_rows = stream_lending_desk(spark, messy_dir, out_dir, batches=1).collect()
    new_event_ids = {
        row[0] for row in input_tables["desk_events"] if row[3] > EXPORTED_AT
    }
    assert sorted(
        row.event_id for row in journal_rows if row.action != "handed_over"
    ) == sorted(new_event_ids)

    loans = OutputFolder(spark, out_dir).read("loans").collect()
    new_loans = [row for row in journal_rows if row.action in ("loaned", "handed_over")]
    assert new_loans and len({row.loan_id for row in loans}) == len(loans) == len(
        input_tables["loans"]
    ) + len(new_loans)
    open_loans = [row for row in loans if row.loan_end is None]
    copies = {row[0]: row[-1] for row in input_tables["books"]}
    for new_loan in new_loans:
        assert (
            sum(row.book_id == new_loan.book_id for row in open_loans)
            <= copies[new_loan.book_id]
        )
        assert sum(row.user_id == new_loan.user_id for row in open_loans) <= 2


def test_request_is_processed_before_return_with_same_timestamp(spark, tmp_path):
    tables = {
        "books": [book(1), book(2, quantity=9)],
        "users": [user(1), user(2), user(3)],
        "loans": [
            loan(1, 1, 1, 0),
            loan(2, 2, 1, 0),
            loan(3, 2, 3, 0),
            loan(4, 2, 3, 0),
        ],
        # The oldest hold belongs to a user who is at the cap.
        "queues": [hold(1, 1, 3, 1)],
        "desk_events": [
            return_event(1, 1, 1, 5),
            request(2, 1, 2, 5),
            request(3, 2, 1, 5),
            return_event(4, 2, 1, 5),
        ],
    }
    journal_df = stream_lending_desk(
        spark, write_database(tmp_path, tables), batches=1, after=day(2)
    )
    assert rows_of(
        journal_df, "event_id", "action", "user_id", "loan_id", "queue_id"
    ) == [
        (None, "handed_over", 2, 5, 2),
        (1, "returned", 1, 1, None),
        (2, "cancelled", 1, None, None),
        (3, "queued", 2, None, 2),
        (4, "unmatched_return", None, 2, None),
    ]


def test_user_returning_200_new_loans_by_id_takes_single_pass(
    spark, tmp_path, monkeypatch
):
    events = [
        row
        for n in range(1, 201)
        for row in (request(2 * n, 1, 1, n), return_event(2 * n + 1, n, 1, n + 0.5))
    ]
    data_dir = write_database(
        tmp_path, {"books": [book(1)], "users": [user(1)], "desk_events": events}
    )
    passes = record_calls(monkeypatch, desk_shift, "_serve_line")
    journal_df = stream_lending_desk(spark, data_dir, batches=1, after=day(0))
    expected = [
        (event_id, "returned" if event_id % 2 else "loaned", event_id // 2)
        for event_id in range(2, 402)
    ]
    assert (rows_of(journal_df, "event_id", "action", "loan_id"), len(passes)) == (
        expected,
        1,
    )
