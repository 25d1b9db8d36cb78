"""Test the tables written by builds, appends and exports, including recovery after an interruption."""

from dataclasses import replace
from datetime import datetime, timedelta

import pytest

from lendlake import OutputFolder
from lendlake.functions.text import MISSING_MARKERS
from lendlake.operators.circulation import get_open_holds, open_loans
from lendlake.plans import build, quality, reports
from lendlake.plans.sql import load_sql_definitions
from lendlake.schema import LOANS, QUEUES, STORED_TABLES, USERS, SchemaMismatch
from lendlake.sources.loading import (
    BatchRejected,
    require_valid_batch,
    insert_activity,
    insert_loans,
)
from tests.messy import generate_messy_database
from tests.support import (
    LOAN_TERM,
    assert_matches_sql,
    book,
    day,
    make_df,
    hold,
    loan,
    rows_of,
    user,
    write_database,
)

SQL_DEFINITIONS = load_sql_definitions()


def test_interrupted_build_resumes_and_satisfies_all_constraints(
    spark, messy_dir, out_dir, stop_at
):
    stop_at('"tables_to_build": ["loans"]')
    with pytest.raises(InterruptedError):
        build.build_database(spark, messy_dir, out_dir)
    book_files_before = OutputFolder(spark, out_dir).read("books").inputFiles()

    assert_matches_sql(
        build.build_database(spark, messy_dir, out_dir),
        SQL_DEFINITIONS["build_database"],
        messy_dir,
    )
    quality.validate_tables(spark, out_dir, must_pass=True)
    output = OutputFolder(spark, out_dir)
    assert output.read("books").inputFiles() == book_files_before
    assert spark.read.parquet(f"{out_dir}/loans").count() > 0
    reasons = {
        rule
        for row in output.read("loans_quarantine").collect()
        for rule in row.broken_rules
    }
    assert {
        "not_null:loan_start",
        "check:loan_end",
        "foreign_key:book_id",
        "foreign_key:queue_id",
    } <= reasons


def test_build_books_matches_row_by_row_reference(spark, messy_dir, out_dir):
    tables = generate_messy_database(seed=1)
    listings, category_ids = {}, {None: None}
    for position, *fields in sorted(tables["raw_catalog"], key=lambda row: row[0]):
        author, title, category = (
            None if value in MISSING_MARKERS else value for value in fields[:3]
        )
        if author is not None and title not in listings:
            listings[title] = (position, title, author, category)
            category_ids.setdefault(category, len(category_ids))
    stock = [
        (position + 1, quantity) for position, quantity in sorted(tables["raw_stock"])
    ]
    expected = []
    for (position, title, author, category), (book_id, copies) in zip(
        listings.values(), stock + [(None, None)] * 99
    ):
        accepted = all(
            text and len(text) <= 256 for text in (title, author, category)
        ) and copies not in (None, -1)
        expected.append(
            (position, book_id, title, author, category_ids[category], copies, accepted)
        )

    books_df = build.build_books(spark, messy_dir, out_dir)
    assert rows_of(books_df.drop("library_id")) == expected
    assert {row.library_id for row in books_df.collect()} == {
        library_id for library_id, _ in tables["libraries"]
    }
    output = OutputFolder(spark, out_dir)
    accepted = sum(row[-1] for row in expected)
    assert output.read("books").count() == accepted
    assert output.read("books_quarantine").count() == len(expected) - accepted


@pytest.mark.parametrize("name", ["categories", "users", "queues", "loans"])
def test_build_writes_accepted_rows_and_quarantines_rejected_rows(
    spark, messy_dir, out_dir, name
):
    validated_df = getattr(build, f"build_{name}")(spark, messy_dir, out_dir)
    is_accepted = (
        "accepted" if "accepted" in validated_df.columns else "reject_reason IS NULL"
    )
    assert rows_of(spark.read.parquet(f"{out_dir}/{name}")) == rows_of(
        validated_df.where(is_accepted), *STORED_TABLES[name].columns
    )
    assert rows_of(spark.read.parquet(f"{out_dir}/{name}_quarantine")) == rows_of(
        validated_df.where(f"NOT ({is_accepted})")
    )


def test_insert_activity_enforces_constraints_and_is_idempotent(
    spark, tmp_path, out_dir, stop_at
):
    existing = {
        "users": [user(1)],
        "books": [book(1)],
        "loans": [loan(5, 9, 9, 0, 99)],
        "queues": [hold(7, 1, 1, 0)],
    }
    data_dir = write_database(tmp_path / "in", existing)
    holds_df = spark.sql(
        "VALUES (0L, 1L, 1L), (1L, 2L, 1L) AS t(src_pos, user_id, book_id)"
    )
    incoming_rows = [
        (0, None, 0, None),
        (1, 5, None, None),
        (2, 20, None, None),
        (3, 20, None, None),
    ]
    incoming_rows += [(4, None, 1, None), (5, None, None, day(24))]
    loans_df = spark.createDataFrame(
        incoming_rows,
        "src_pos long, loan_id long, hold_pos long, loan_end timestamp_ntz",
    )
    loans_df = loans_df.coalesce(1).selectExpr("*", "1L AS user_id", "1L AS book_id")

    def insert(batch_df):
        return insert_activity(
            OutputFolder(spark, out_dir), data_dir, holds_df, batch_df, now=day(9)
        )[1]

    with pytest.raises(ValueError, match="loan_due"):
        insert(loans_df.selectExpr("*", "loan_end AS loan_due"))
    stop_at("inserted:", published=True)
    with pytest.raises(InterruptedError):
        insert(loans_df)
    reasons = [None, "taken_id", None, "taken_id", "unknown_reference", "bad_end"]
    assert rows_of(insert(loans_df), "src_pos", "reject_reason") == list(
        enumerate(reasons)
    )
    output = OutputFolder(spark, out_dir)
    assert rows_of(output.read("queues")) == [*existing["queues"], hold(8, 1, 1, 9)]
    assert rows_of(output.read("loans")) == [
        *existing["loans"],
        loan(20, 1, 1, 9),
        loan(21, 1, 1, 9, None, 8),
    ]
    assert rows_of(output.read("loans_inserts_quarantine"), "src_pos") == [
        (1,),
        (3,),
        (4,),
        (5,),
    ]


def test_user_filter_returns_matching_rows_and_preserves_queue_positions(spark):
    selected_users_df = make_df(spark, USERS, [user(2)])
    loans_df = make_df(
        spark, LOANS, [loan(1, 1, 1, 0), loan(2, 1, 2, 0), loan(3, 1, 2, 0, 1)]
    )
    holds_df = make_df(
        spark, QUEUES, [hold(1, 1, 1, 0), hold(2, 1, 2, 0), hold(3, 1, 3, 0)]
    )
    assert rows_of(
        open_loans(loans_df, day(20), selected_users_df), "loan_id", "overdue"
    ) == [(2, True)]
    assert rows_of(
        get_open_holds(holds_df, selected_users_df),
        "queue_id",
        "position",
        "line_length",
    ) == [(2, 2, 3)]


def test_batch_validation_includes_existing_rows(spark):
    output = OutputFolder(spark)
    output.replace(users=make_df(spark, USERS, [user(5)]))
    duplicate_email_row = (1, user(5)[1], "Lower id")
    batch = [
        duplicate_email_row,
        (5, "other@example.org", "Same id"),
        user(6),
        (6, "twin@example.org", "Twin"),
        user(7),
    ]
    with pytest.raises(BatchRejected) as exc_info:
        require_valid_batch(output, USERS, make_df(spark, USERS, batch))
    assert rows_of(exc_info.value.good_rows) == [user(7)]
    assert rows_of(exc_info.value.bad_rows, "user_id", "broken_rules") == [
        (1, ["unique:email"]),
        *[(user_id, ["unique:user_id"]) for user_id in (5, 6, 6)],
    ]


def test_loan_start_defaults_when_omitted_and_is_rejected_when_null(spark):
    output = OutputFolder(spark)
    loans_df = make_df(
        spark, LOANS, [loan(1, 1, 1, 0), (2, 1, 1, None, None, None, None)]
    )
    with pytest.raises(ValueError, match="loan_due"):
        insert_loans(output, loans_df)
    assert rows_of(
        insert_loans(output, loans_df.drop("loan_due")), "loan_id", "accepted"
    ) == [(1, True), (2, False)]
    insert_loans(
        output,
        loans_df.where("loan_id = 2").select("loan_id", "book_id", "user_id"),
        now=day(9),
    )
    assert rows_of(output.read("loans")) == [loan(1, 1, 1, 0), loan(2, 1, 1, 9)]

    inserted_row = insert_loans(
        OutputFolder(spark), loans_df.select("loan_id", "book_id", "user_id")
    ).first()
    assert abs(inserted_row.loan_start - datetime.now()) < timedelta(days=1)
    assert inserted_row.loan_due == inserted_row.loan_start + LOAN_TERM


def test_selected_reports_overwrite_their_previous_results(
    spark, messy_dir, empty_dir, out_dir
):
    reports.report_suite(
        spark, messy_dir, out_dir, names=["count_loans", "count_books"]
    )
    assert spark.sql("SELECT count(*) FROM loans").first()[0] == 300
    assert rows_of(
        reports.report_suite(spark, empty_dir, out_dir, names=["count_loans"])
    ) == [("count_loans", 1, 0.0)]
    assert rows_of(OutputFolder(spark, out_dir).read("count_books")) == [(30,)]
    assert rows_of(spark.read.parquet(f"{out_dir}/count_loans")) == [(0,)]
    with pytest.raises(ValueError, match="count_cats"):
        reports.report_suite(spark, messy_dir, names=["count_cats"])


def test_validation_fails_on_schema_mismatch(spark, tmp_path):
    data_dir = write_database(tmp_path, {})
    spark.sql("SELECT 1 AS user_id, '' AS email").toPandas().to_parquet(
        tmp_path / "users.parquet"
    )
    with pytest.raises(
        SchemaMismatch, match="user_id is int, expected bigint; user_name is missing"
    ):
        quality.validate_tables(spark, data_dir)


def test_reconcile_records_pass_or_fail_status(spark, tmp_path, messy_dir, out_dir):
    consistent_dir = write_database(
        tmp_path / "settled", {"books": [book(1)], "loans": [loan(1, 1, 1, 0, 1)]}
    )
    assert quality.reconcile(spark, consistent_dir, out_dir, must_pass=True).isEmpty()
    assert OutputFolder(spark, out_dir).marks["reconciliation_passed"] is True
    with pytest.raises(quality.CheckFailed):
        quality.reconcile(spark, messy_dir, out_dir, must_pass=True)
    assert OutputFolder(spark, out_dir).marks["reconciliation_passed"] is False
