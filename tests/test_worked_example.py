"""Test jobs against hand-computed results for a small example database."""

from datetime import datetime

import pytest

from lendlake import Period
from lendlake.jobs import discover_jobs
from lendlake.plans.history import snapshot_as_of
from tests.support import (
    book,
    day,
    return_event,
    hold,
    loan,
    request,
    rows_of,
    user,
    write_database,
)

MICROS_PER_HOUR = 3_600_000_000

EXAMPLE_DATABASE = {
    "libraries": [(1, "North"), (2, "South")],
    "categories": [(1, "Fiction"), (2, "Science"), (3, "History")],
    "users": [user(key) for key in (1, 2, 3, 4)],
    "books": [
        book(1, 1, "Alpha", "Ames", 1, 1),
        book(2, 2, "Beta", "Ames", 2, 1),
        book(3, 1, "Gamma", "Bose", 1, 2),
        book(4, 0, "Delta", "Cruz", 3, 2),
    ],
    "queues": [
        hold(1, 1, 2, 1, 4.5),
        hold(2, 1, 3, 2, 18.5),
        hold(3, 3, 1, 34),
        hold(4, 3, 4, 35),
    ],
    "loans": [
        loan(1, 1, 1, 0.5, 4.5),
        loan(2, 1, 2, 4.5, 18.5, queue_id=1),
        loan(3, 2, 1, 9 + 23 / 24, 10 + 1 / 24),
        loan(4, 1, 3, 18.5, 18.75, queue_id=2),
        loan(5, 3, 2, 31.25),
        loan(6, 2, 1, 31.5),
    ],
    "desk_events": [
        request(1, 1, 1, 0.5),
        request(2, 2, 1, 1),
        request(3, 3, 1, 2),
        return_event(4, 1, 1, 4.5),
        return_event(5, 2, 1, 18.5),
        request(6, 4, 1, 18.75),
        return_event(7, 4, 1, 18.75),
        request(8, 1, 1, 36),
        request(9, 4, 4, 36),
    ],
}

EXPECTED_RESULTS = {
    "database_overview": [(6, 4, 4, 4, 3, 5, 3)],
    "top_categories": [("Fiction", 4), ("Science", 2)],
    "top_authors": [("Ames", 5), ("Bose", 1)],
    "loan_duration_stats": [(4.75, 0, 14)],
    "monthly_top_book": [("2015-01", "Alpha", 3), ("2015-02", "Gamma", 1)],
    "monthly_top_category": [("2015-01", "Fiction", 3), ("2015-02", "Science", 1)],
    "largest_categories": [("Fiction", 2), ("History", 1), ("Science", 1)],
    "longest_borrowed_books": [
        (1, "Alpha", "Ames", 146.0 * MICROS_PER_HOUR),
        (2, "Beta", "Ames", 2.0 * MICROS_PER_HOUR),
    ],
    "queue_wait_stats": [
        (240.0 * MICROS_PER_HOUR, 84 * MICROS_PER_HOUR, 396 * MICROS_PER_HOUR)
    ],
    "book_availability": [(1, 1, 1), (2, 2, 1), (3, 1, 0), (4, 0, 0)],
    "user_eligibility": [
        (1, 1, 1, True, False),
        (2, 1, 0, True, True),
        (3, 0, 0, True, True),
        (4, 0, 1, True, True),
    ],
    "next_in_line": [(3, 3, 1, 0)],
    "audit_user_limits": [],
    "audit_queue_order": [],
    "handover_chains": [
        (1, 1, 0, 3),
        (2, 1, 1, 3),
        (3, 3, 0, 1),
        (4, 1, 2, 3),
        (5, 5, 0, 1),
        (6, 6, 0, 1),
    ],
    "reconcile": [
        *[("open_hold", key) for key in (3, 4)],
        *[("open_loan", key) for key in (5, 6)],
        *[("stock_not_back", key) for key in (2, 3)],
    ],
    # Request 6 has the same timestamp as the return of the only copy.
    "classify_requests": [
        (1, 0, 0, 1, "loaned"),
        (2, 0, 0, 0, "queued"),
        (3, 0, 0, 0, "queued"),
        (6, 0, 0, 0, "queued"),
        (8, 1, 1, 1, "cancelled"),
        (9, 0, 1, 0, "queued"),
    ],
    "allocate_copies": [
        (1, 1, 1, day(0.5), "loaned", day(0.5)),
        (2, 1, 2, day(1), "queued", day(4.5)),
        (3, 1, 3, day(2), "queued", day(18.5)),
        (6, 1, 4, day(18.75), "queued", day(18.75)),
        (8, 1, 1, day(36), "queued", None),
        (9, 4, 4, day(36), "queued", None),
    ],
    "waitlist_forecast": [
        (3, 3, datetime(2015, 11, 25)),
        (4, 3, datetime(2015, 12, 9)),
    ],
}


@pytest.fixture(scope="module")
def library_dir(tmp_path_factory):
    return write_database(tmp_path_factory.mktemp("library"), EXAMPLE_DATABASE)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_returns_expected_rows(spark, library_dir, name):
    assert rows_of(discover_jobs()[name](spark, library_dir)) == EXPECTED_RESULTS[name]


def test_snapshot_includes_events_at_cutoff_and_is_idempotent(
    spark, library_dir, out_dir
):
    period = Period(origin=day(0.5), horizon_days=9, kept_ratio=0.5)
    snapshot = rows_of(snapshot_as_of(spark, library_dir, out_dir, period))
    assert [(source, key, end) for source, key, *_, end in snapshot] == [
        ("hold", 1, day(4.5)),
        ("hold", 2, None),
        ("loan", 1, day(4.5)),
        ("loan", 2, None),
    ]
    assert rows_of(snapshot_as_of(spark, out_dir, period=period)) == snapshot
