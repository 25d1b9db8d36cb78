"""Test allocation of returned copies to cap-constrained users.

Results must match a sequential reference implementation, and the number of passes must not
depend on the length of a dependency chain.
"""

import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendlake import Policy
from lendlake.operators import graphs, waiting_lines
from lendlake.operators.desk import allocate_returned_copies
from lendlake.operators.line_sweep import RECORD_COLUMNS, sweep_blocks
from lendlake.schema import LOANS, QUEUES
from tests.support import record_calls, make_df, hold, loan, rows_of


def reference_hand_overs(
    holds: list[tuple], closings: list[tuple], n_loans: Counter
) -> list[tuple]:
    """Allocate returned copies sequentially and return the (hold ID, closing ID) pairs.

    ``holds`` and ``closings`` are (id, book_id, user_id) tuples in processing order.
    """
    pending_holds, n_loans, allocations = list(holds), Counter(n_loans), []
    for closing_id, book_id, user_id in closings:
        n_loans[user_id] -= 1
        for first_eligible in [
            row for row in pending_holds if row[1] == book_id and n_loans[row[2]] < 2
        ][:1]:
            pending_holds.remove(first_eligible)
            n_loans[first_eligible[2]] += 1
            allocations.append((first_eligible[0], closing_id))
    return sorted(allocations)


def assert_hand_overs_match_reference(
    spark, holds: list[tuple], closings: list[tuple], unreturned: list[tuple]
) -> list[tuple]:
    closed_loans = [loan(*row, 0, index / 1000) for index, row in enumerate(closings)]
    loans = [loan(*row, 0) for row in closings + unreturned]
    queues = [hold(*row, 0) for row in holds]
    allocations_df = allocate_returned_copies(
        make_df(spark, LOANS, closed_loans),
        make_df(spark, QUEUES, queues),
        make_df(spark, LOANS, loans),
        0,
    )
    expected = reference_hand_overs(
        holds, closings, Counter(row[2] for row in closings + unreturned)
    )
    assert rows_of(allocations_df, "queue_id", "loan_id") == expected
    return expected


PAIRS = st.lists(st.tuples(st.integers(0, 3), st.integers(0, 7)), max_size=25)


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(PAIRS, PAIRS, st.lists(st.integers(0, 7), max_size=8), st.integers(1, 4))
def test_single_sweep_matches_reference(
    hold_pairs, closing_pairs, open_loan_users, page_size
):
    holds, closings = (
        [(key, *pair) for key, pair in enumerate(pairs)]
        for pairs in (hold_pairs, closing_pairs)
    )
    n_loans = Counter(open_loan_users + [row[2] for row in closings])
    n_holds = Counter(row[2] for row in holds)
    constrained_ids = {
        key for key, _, user_id in holds if n_loans[user_id] + n_holds[user_id] > 2
    }
    sort_keys = [f"{0:016X}{2**63 + key:016X}" for key, _, _ in closings]

    records = [
        dict(moment=sort_keys[key], user_id=user_id, room=1)
        for key, _, user_id in closings
    ]
    records = [
        record
        for record in records
        if any(holds[key][2] == record["user_id"] for key in constrained_ids)
    ]
    for key, book_id, user_id in (holds[key] for key in sorted(constrained_ids)):
        n_ahead = sum(
            row[1] == book_id and row[0] not in constrained_ids for row in holds[:key]
        )
        records.append(
            dict(
                queue_id=key,
                book_id=book_id,
                user_id=user_id,
                ahead=n_ahead,
                room=2 - n_loans[user_id],
            )
        )
    for book_id in range(4):
        book_sort_keys = [
            sort_keys[key] for key, book, _ in closings if book == book_id
        ]
        for offset in range(0, len(book_sort_keys), page_size):
            records.append(
                dict(
                    moment=book_sort_keys[offset],
                    book_id=book_id,
                    page="".join(book_sort_keys[offset : offset + page_size]),
                )
            )
    records.sort(key=lambda record: record.get("moment", ""))
    batch = pa.record_batch(
        {
            name: [{"block": 0, **row}.get(name) for row in records]
            for name in RECORD_COLUMNS
        }
    )

    allocations = [
        (row["queue_id"], row["closing_id"])
        for output_batch in sweep_blocks([batch])
        for row in output_batch.to_pylist()
    ]
    assert sorted(allocations) == [
        pair
        for pair in reference_hand_overs(holds, closings, n_loans)
        if pair[0] in constrained_ids
    ]


def test_chain_of_200_cap_constrained_users_resolves_in_one_sweep(spark, monkeypatch):
    # User n can take one more loan and has holds on books n and n + 1, so each allocation determines the next.
    holds = [(2 * n + offset, n + offset, n) for n in range(200) for offset in (0, 1)]
    closings = [(n, n, 1000 + n) for n in range(201)]
    unreturned = [(1000 + n, 999, n) for n in range(200)]
    sweep_calls = record_calls(monkeypatch, waiting_lines, "_sweep")
    contraction_calls = record_calls(monkeypatch, graphs, "supersede")
    assert assert_hand_overs_match_reference(spark, holds, closings, unreturned) == [
        (2 * n, n) for n in range(200)
    ]
    assert (len(sweep_calls), len(contraction_calls)) == (1, 0)


@pytest.mark.usefixtures("as_if_large")
def test_later_sweeps_reprocess_only_changed_blocks(spark, monkeypatch):
    monkeypatch.setattr(waiting_lines, "HOLDS_PER_BLOCK", 12)
    rng = random.Random(3)
    holds = [(key, rng.randrange(6), rng.randrange(10)) for key in range(30)]
    closings = [(key - 12, rng.randrange(6), rng.randrange(10)) for key in range(24)]
    # Each of these users has the only hold on a distinct book.
    holds += [(key, key, key) for key in range(100, 140)]
    closings += [(key, key, key) for key in range(100, 140)]
    original_sweep = waiting_lines._sweep
    blocks_swept = []

    def sweep_spy(records_df):
        blocks_swept.append(records_df.select("block").distinct().count())
        return original_sweep(records_df)

    monkeypatch.setattr(waiting_lines, "_sweep", sweep_spy)
    assert_hand_overs_match_reference(
        spark, holds, closings, [(key + 100, 99, key) for key in range(100, 140)]
    )
    assert blocks_swept[0] > 40 and 0 < max(blocks_swept[1:]) <= 3


def test_skewed_book_and_user_keys_produce_few_sweep_records(spark, monkeypatch):
    holds_df = spark.range(9_000).selectExpr(
        "id AS queue_id",
        "id AS user_id",
        "7L AS book_id",
        "IF(id = 5, 30000L, 0) n_loans",
        "1L n_holds",
        "0 debt",
    )
    closings_df = spark.range(30_000).selectExpr(
        "id closing_id", "5L user_id", "7L book_id", "TIMESTAMP_NTZ '1969' ts"
    )
    sweep_calls = record_calls(monkeypatch, waiting_lines, "_sweep")
    assert rows_of(
        waiting_lines.CapConstrainedHolds(holds_df, Policy()).serve(closings_df)
    ) == [(5, 29_998)]
    assert sweep_calls[0][0].count() == 32


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(-9, 9), st.integers(-9, 9)), min_size=1, max_size=20)
)
def test_contraction_links_each_node_to_its_component_minimum(edges):
    component_min = {node: node for edge in edges for node in edge}
    for src, dst in edges * len(edges):
        component_min[src] = component_min[dst] = min(
            component_min[src], component_min[dst]
        )
    (star_edges,) = graphs._contract_partition(
        [pa.record_batch(list(map(list, zip(*edges))), ["one", "other"])]
    )
    assert dict(zip(*star_edges.to_pydict().values())) == {
        node: root for node, root in component_min.items() if root < node
    }
