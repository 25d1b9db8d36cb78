"""Check that archiving and account merging lose no rows when rerun or interrupted."""

from pathlib import Path

import pytest

from lendlake import OutputFolder
from lendlake.plans import housekeeping
from lendlake.plans.sql import load_sql_definitions
from lendlake.schema import LOANS, QUEUES
from lendlake.sources.state import BucketedLedger
from tests.messy import generate_messy_database
from tests.support import (
    assert_matches_sql,
    day,
    hold,
    sort_rows,
    loan,
    rows_of,
    write_database,
)


def test_later_cutoff_only_appends_to_archive(spark, messy_dir, out_dir, stop_at):
    housekeeping.archive_history(spark, messy_dir, out_dir, cutoff=day(100))
    archived_files = set(Path(out_dir).glob("*_archive/*/*.parquet"))
    stop_at("loans_archive", published=True)
    with pytest.raises(InterruptedError):
        housekeeping.archive_history(spark, messy_dir, out_dir)
    row_locations_df = housekeeping.archive_history(spark, messy_dir, out_dir)

    assert_matches_sql(
        row_locations_df, load_sql_definitions()["archive_history"], messy_dir
    )
    assert archived_files and archived_files < set(
        Path(out_dir).glob("*_archive/*/*.parquet")
    )
    for table in (LOANS, QUEUES):
        dfs = [
            spark.read.parquet(f"{out_dir}/{table.name}{suffix}")
            for suffix in ("", "_archive")
        ]
        actual = [row for df in dfs for row in rows_of(df, *table.columns)]
        assert sort_rows(actual) == sort_rows(
            generate_messy_database(seed=1)[table.name]
        )


def test_loans_are_archived_with_their_holds_and_ids_are_not_reused(
    spark, tmp_path, out_dir
):
    holds = [hold(1, 1, 1, 0, 1), hold(2, 1, 1, 0, 1)]
    loans = [
        loan(1, 1, 1, 1, 2, 1),
        loan(2, 2, 2, 1, None, 1),
        loan(3, 1, 1, 30, 40, 2),
        loan(9, 1, 1, 5, 4, 77),
    ]
    data_dir = write_database(tmp_path / "in", {"loans": loans, "queues": holds})
    months = rows_of(
        housekeeping.archive_history(spark, data_dir, out_dir),
        "source",
        "row_id",
        "archive_month",
    )
    assert [month for _, _, month in months] == [
        None,
        "2015-02",
        None,
        None,
        "2015-02",
        "2015-01",
    ]

    assert BucketedLedger.for_one_step(OutputFolder(spark), out_dir, LOANS).last_id == 9
    rebucketed_ledgers = BucketedLedger.open(
        OutputFolder(spark, out_dir), None, LOANS, QUEUES, loans=["user_id", "book_id"]
    )
    assert [ledger.last_id for ledger in rebucketed_ledgers] == [9, 2]


def test_account_merge_reassigns_history_exactly_once(
    spark, tmp_path, out_dir, stop_at
):
    # Synthetic addresses. Matching ignores only leading/trailing spaces and ASCII case.
    emails = [
        "Ann@example.org",
        " ann@EXAMPLE.org ",
        "é@example.org",
        "É@example.org",
        " ",
        "",
        "\tann@example.org",
    ]
    users = [(key, email, "Ann") for key, email in enumerate(emails, start=1)]
    loans = [loan(1, 1, 1, 0), loan(2, 1, 2, 0), loan(3, 1, 2, 0, 1), loan(4, 1, 99, 0)]
    holds = [hold(1, 1, 2, 0)]
    data_dir = write_database(
        tmp_path / "in", {"users": users, "loans": loans, "queues": holds}
    )
    stop_at("merged_accounts", published=True)
    with pytest.raises(InterruptedError):
        housekeeping.merge_user_accounts(spark, data_dir, out_dir)

    expected = [
        (1, 1, 3, 1, True),
        (2, 1, 3, 1, True),
        *[(key, key, 0, 0, False) for key in range(3, 8)],
    ]
    assert (
        rows_of(housekeeping.merge_user_accounts(spark, data_dir, out_dir)) == expected
    )
    output = OutputFolder(spark, out_dir)
    assert rows_of(output.read("users")) == [users[0], *users[2:]]
    assert rows_of(output.read("loans")) == [
        loans[0],
        loan(2, 1, 1, 0),
        loan(3, 1, 1, 0, 1),
        loans[3],
    ]

    output.replace(
        users=output.read("users").union(
            spark.sql("SELECT 0L, 'ANN@example.org', 'Ann'")
        )
    )
    housekeeping.merge_user_accounts(spark, data_dir, out_dir)
    assert rows_of(spark.read.parquet(f"{out_dir}/merged_accounts")) == [(1, 0), (2, 0)]
