"""Jobs that change tables: against a one-by-one version, and run twice."""

import random
from collections import Counter
from datetime import timedelta
from functools import partial

import pytest

from lendlake import OutputFolder, Policy
from lendlake.operators import desk, waiting_lines
from lendlake.plans import history, updates
from lendlake.plans.sql import load_sql_definitions
from lendlake.settings import EXPORTED_AT
from tests.messy import generate_messy_database
from tests.support import (
    LOAN_TERM,
    assert_matches_sql,
    book,
    day,
    return_event,
    hold,
    sort_rows,
    loan,
    request,
    rows_of,
    user,
    write_database,
)

MESSY_DATABASE = generate_messy_database(seed=1)


def reference_decisions(policy: Policy) -> tuple[list, list, list]:
    """The decisions on the messy database's new requests, and its loans and holds afterwards."""
    loans = list(MESSY_DATABASE["loans"])
    holds = list(MESSY_DATABASE["queues"])
    decisions = []
    copies = {row[0]: row[-1] for row in MESSY_DATABASE["books"]}
    users = {row[0] for row in MESSY_DATABASE["users"]}
    requests = {
        (ts, key, user, book)
        for key, kind, ts, _, user, book, *_ in MESSY_DATABASE["desk_events"]
        if kind == "request"
    }
    for ts, key, user_id, book_id in sorted(
        row for row in requests if row[0] and row[0] > EXPORTED_AT
    ):
        out = [row for row in loans if row[-1] is None]
        n_loans = sum(row[2] == user_id for row in out)
        n_holds = sum(row[3] == user_id and row[2] is None for row in holds)
        if user_id not in users or book_id not in copies:
            decisions.append((key, "invalid", None))
        elif n_holds >= policy.hold_cap or n_loans + n_holds >= policy.loan_cap:
            decisions.append((key, "cancelled", None))
        elif sum(row[1] == book_id for row in out) >= copies[book_id]:
            holds.append((max(holds)[0] + 1, ts, None, user_id, book_id))
            decisions.append((key, "queued", holds[-1][0]))
        else:
            loans.append(
                (
                    max(loans)[0] + 1,
                    book_id,
                    user_id,
                    None,
                    ts,
                    ts + timedelta(policy.term_days),
                    None,
                )
            )
            decisions.append((key, "loaned", loans[-1][0]))
    return sort_rows(decisions), sort_rows(loans), sort_rows(holds)


@pytest.mark.parametrize(
    "policy", [Policy(), Policy(loan_cap=5, hold_cap=1, term_days=7)], ids=repr
)
def test_requests_are_decided_as_if_one_by_one_and_only_once(
    spark, messy_dir, out_dir, policy
):
    decisions, loans, holds = reference_decisions(policy)
    assert len(Counter(status for _, status, _ in decisions)) == 4
    for _ in range(2):
        decided = updates.process_requests(spark, messy_dir, out_dir, policy=policy)
        assert rows_of(decided, "event_id", "status", "new_id") == decisions
    output = OutputFolder(spark, out_dir)
    assert (rows_of(output.read("loans")), rows_of(output.read("queues"))) == (
        loans,
        holds,
    )
    assert output.read("requests_quarantine").count() == sum(
        status == "invalid" for _, status, _ in decisions
    )


def test_later_passes_under_a_hold_cap_see_only_the_books_and_users_that_changed(
    spark, tmp_path, monkeypatch
):
    # User 1 must wait for book 0 and so is refused book 1. That copy goes to user 2, who may then have book 2.
    asked = [
        (1, 0),
        (1, 1),
        (2, 1),
        (2, 2),
        (3, 2),
        *[(key, key) for key in range(10, 300)],
    ]
    tables = {
        "users": map(user, range(300)),
        "books": [book(key, min(key, 1)) for key in range(300)],
    }
    tables["desk_events"] = [
        request(key, *pair, key / 1000) for key, pair in enumerate(asked)
    ]
    sizes = {"_with_waits": [], "_overturned": []}

    def counting(step, rows, *rest):
        sizes[step.__name__].append(rows.count())
        return step(rows, *rest)

    for name in sizes:
        monkeypatch.setattr(desk, name, partial(counting, getattr(desk, name)))
    decided = updates.process_requests(
        spark, write_database(tmp_path, tables), after=day(-1), policy=Policy(3, 1)
    )
    statuses = [status for _, status in rows_of(decided, "event_id", "status")]
    assert statuses == [
        "queued",
        "cancelled",
        "loaned",
        "loaned",
        "queued",
        *["loaned"] * 290,
    ]
    assert all(
        first == len(asked) and 0 < max(later) <= 4 for first, *later in sizes.values()
    )


def test_returns_change_exactly_the_reported_rows_and_only_once(
    spark, messy_dir, out_dir, stop_at
):
    stop_at('"closings"')
    with pytest.raises(InterruptedError):
        updates.process_returns(spark, messy_dir, out_dir)
    for _ in range(2):
        closings = updates.process_returns(spark, messy_dir, out_dir)
        assert_matches_sql(
            closings, load_sql_definitions()["process_returns"], messy_dir
        )

    loans, holds = (
        {row[0]: row for row in MESSY_DATABASE[name]} for name in ("loans", "queues")
    )
    for (
        loan_id,
        book_id,
        end,
        queue_id,
        user_id,
        handed_at,
        new_id,
    ) in closings.collect():
        loans[loan_id] = (*loans[loan_id][:-1], end)
        if queue_id is not None:
            loans[new_id] = (
                new_id,
                book_id,
                user_id,
                queue_id,
                handed_at,
                handed_at + LOAN_TERM,
                None,
            )
            holds[queue_id] = (
                queue_id,
                holds[queue_id][1],
                handed_at,
                user_id,
                book_id,
            )
    output = OutputFolder(spark, out_dir)
    assert len(loans) > len(MESSY_DATABASE["loans"])
    assert rows_of(output.read("loans")) == sort_rows(loans.values())
    assert rows_of(output.read("queues")) == sort_rows(holds.values())
    assert {row.problem for row in output.read("returns_quarantine").collect()} == {
        "unknown_loan",
        "outside_term",
    }


def test_a_catalog_merges_once_and_stored_books_keep_their_stock(
    spark, messy_dir, out_dir
):
    first, second = (
        rows_of(updates.merge_catalog(spark, messy_dir, out_dir)) for _ in range(2)
    )
    assert {row[-1] for row in first} == {"inserted", "updated", "unchanged"}
    assert second == [(*row[:-1], "unchanged") for row in first]

    stock = {
        row[0]: row[-2:] for row in rows_of(OutputFolder(spark, out_dir).read("books"))
    }
    assert all(stock.pop(row[0]) == row[-2:] for row in MESSY_DATABASE["books"])
    assert all(
        library in dict(MESSY_DATABASE["libraries"]) and 3 <= copies <= 10
        for library, copies in stock.values()
    )


def test_a_user_list_merges_once(spark, messy_dir, out_dir):
    first, second = (
        rows_of(updates.register_users(spark, messy_dir, out_dir)) for _ in range(2)
    )
    assert second == [(*row[:-1], "unchanged") for row in first]
    rejected = OutputFolder(spark, out_dir).read("raw_users_quarantine")
    assert {row.reject_reason for row in rejected.collect()} == {"missing", "too_long"}


def test_a_refresh_takes_in_only_what_changed_since_the_last(spark, tmp_path, out_dir):
    def refresh(name: str, *loans: tuple) -> list[tuple]:
        data_dir = write_database(tmp_path / name, {"books": [book(1)], "loans": loans})
        return rows_of(
            history.refresh_monthly_totals(
                spark, data_dir, out_dir, first_cutoff=day(10)
            )
        )

    assert refresh("first", loan(1, 1, 1, 0, 3), loan(2, 1, 1, 9)) == [
        ("2015-01", 1, 2, 1, 3)
    ]
    # The first loan is no longer offered, and still counts.
    changes = loan(2, 1, 1, 9, 20), loan(3, 2, 1, 40)
    assert refresh("second", *changes) == [
        ("2015-01", 1, 2, 0, 14),
        ("2015-02", None, 1, 1, 0),
    ]
    assert refresh("again", *changes) == [
        ("2015-01", 1, 2, 0, 14),
        ("2015-02", None, 1, 1, 0),
    ]
    assert OutputFolder(spark, out_dir).marks["current_to"] == day(40).isoformat()


def test_a_future_end_hides_neither_later_nor_backdated_loans(spark, tmp_path, out_dir):
    earlier = [loan(1, 1, 1, 0, 400), loan(2, 1, 1, 100)]
    later = [
        earlier[0],
        loan(2, 1, 1, 5, 6),
        loan(3, 1, 1, 40),
        loan(4, 1, 1, 70),
        loan(5, 1, 1, -3),
    ]
    for loans in (earlier, later):
        data_dir = write_database(tmp_path / "in", {"books": [book(1)], "loans": loans})
        totals = history.refresh_monthly_totals(
            spark, data_dir, out_dir, first_cutoff=day(10)
        )
        assert_matches_sql(
            totals, load_sql_definitions()["refresh_monthly_totals"], data_dir
        )


@pytest.mark.parametrize("seed", [0, 1])
def test_hand_overs_judge_room_at_each_closing(spark, tmp_path, monkeypatch, seed):
    monkeypatch.setattr(waiting_lines, "TURNS_PER_PAGE", 4)
    draw = random.Random(seed)
    loans = [
        loan(key, draw.randint(1, 5), draw.randint(1, 40), 0) for key in range(1, 81)
    ]
    holds = [
        hold(key, draw.randint(1, 5), draw.randint(1, 50), draw.randint(0, 3))
        for key in range(1, 91)
    ]
    returns = [
        return_event(row[0], row[0], row[1], draw.randint(1, 12)) for row in loans[:65]
    ]
    data_dir = write_database(
        tmp_path, {"loans": loans, "queues": holds, "desk_events": returns}
    )
    assert_matches_sql(
        updates.process_returns(spark, data_dir),
        load_sql_definitions()["process_returns"],
        data_dir,
    )


def test_an_earlier_answer_does_not_change_which_tight_holds_are_served(spark):
    holds = spark.range(24, numPartitions=1).selectExpr(
        "id AS queue_id",
        "id % 12 AS user_id",
        "pmod(xxhash64(id), 3) AS book_id",
        "TIMESTAMP_NTZ '2015-01-01' AS queue_start",
        "1 + id % 2 AS n_loans",
        "2L AS n_holds",
        "0 AS debt",
    )
    closings = spark.range(12, numPartitions=1).selectExpr(
        "id AS closing_id",
        "id * 5 % 12 AS user_id",
        "id % 3 AS book_id",
        "TIMESTAMP_NTZ '2015-01-02' AS ts",
    )
    tight = waiting_lines.CapConstrainedHolds(holds, Policy())
    fewer = closings.filter("closing_id > 3")
    first, other, again = (
        rows_of(tight.serve(rows)) for rows in (closings, fewer, closings)
    )
    assert first == again != other


def test_renumbered_tables_keep_their_links(spark, tmp_path, out_dir):
    tables = {
        "queues": [hold(7, 1, 1, 2, 3), hold(9, 1, 2, 1)],
        "loans": [loan(5, 1, 1, 3, None, 7), loan(8, 1, 3, 0)],
    }
    history.renumber_history(spark, write_database(tmp_path / "in", tables), out_dir)
    output = OutputFolder(spark, out_dir)
    assert rows_of(output.read("queues")) == [hold(1, 1, 2, 1), hold(2, 1, 1, 2, 3)]
    assert rows_of(output.read("loans")) == [
        loan(1, 1, 3, 0),
        loan(2, 1, 1, 3, None, 2),
    ]
