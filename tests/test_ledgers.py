"""Test that ledgers store each row exactly once, regardless of bucketing or when they are first written."""

import pytest

from lendlake import OutputFolder, read_table
from lendlake.schema import LOANS
from lendlake.sources import state
from lendlake.sources.state import BucketedLedger
from tests.support import sort_rows, loan, rows_of, write_database

STORED_LOANS = [loan(i, i % 7, i % 11, 0, 3 if i > 50 else None) for i in range(1, 61)]
LOAN_UPSERTS = [loan(5, 5, 5, 0, 4), loan(61, 1, 1, 4)]
EXPECTED_LOANS = sort_rows([*STORED_LOANS[:4], *STORED_LOANS[5:], *LOAN_UPSERTS])


@pytest.fixture
def data_dir(tmp_path) -> str:
    return write_database(tmp_path / "stored", {"loans": STORED_LOANS})


@pytest.fixture
def changes(spark, tmp_path):
    return read_table(
        spark, write_database(tmp_path / "changes", {"loans": LOAN_UPSERTS}), "loans"
    )


def test_single_step_ledger_defers_write_until_upsert(
    spark, data_dir, changes, out_dir
):
    output = OutputFolder(spark, out_dir)
    ledger = BucketedLedger.for_one_step(output, data_dir, LOANS)
    assert (ledger.last_id, ledger.open_rows().count(), "loans" in output) == (
        60,
        50,
        False,
    )
    with output.step() as step:
        ledger.record(step, changes)

    reopened = OutputFolder(spark, out_dir)
    (ledger,) = BucketedLedger.open(reopened, data_dir, LOANS)
    assert reopened.marks == output.marks
    assert (ledger.last_id, rows_of(ledger.read())) == (61, EXPECTED_LOANS)


def test_changing_lookup_key_rebuckets_ledger(
    spark, data_dir, changes, out_dir, monkeypatch
):
    output = OutputFolder(spark, out_dir)
    monkeypatch.setattr(state, "OPEN_ROWS_PER_BUCKET", 13)
    BucketedLedger.open(output, data_dir, LOANS)
    (ledger,) = BucketedLedger.open(
        output, data_dir, LOANS, loans=["user_id", "book_id"]
    )

    bucket_rows = rows_of(
        ledger.open_rows(changes.filter("loan_id = 5").select("user_id", "book_id"))
    )
    assert STORED_LOANS[4] in bucket_rows and len(bucket_rows) < 25
    with output.step() as step:
        ledger.record(step, changes)
    assert rows_of(ledger.read()) == EXPECTED_LOANS


def test_bucket_count_increases_when_buckets_are_oversized(
    spark, data_dir, out_dir, monkeypatch
):
    output = OutputFolder(spark, out_dir)
    bucket_counts = []
    for rows_per_bucket in (50, 20, 5):
        monkeypatch.setattr(state, "OPEN_ROWS_PER_BUCKET", rows_per_bucket)
        (ledger,) = BucketedLedger.open(output, data_dir, LOANS)
        bucket_counts.append(len(ledger.open_rows().inputFiles()))
        assert (ledger.last_id, rows_of(ledger.read())) == (60, STORED_LOANS)
    assert bucket_counts == [1, 1, 10]
