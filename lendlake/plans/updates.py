"""Jobs that update tables. Each is idempotent and works on its own copy in ``out_dir``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.times import instant
from lendlake.operators import desk, merges
from lendlake.operators.events import deduplicate_requests, deduplicate_returns
from lendlake.operators.joins import upsert_rows
from lendlake.operators.synthetic import BOOK_SEED
from lendlake.schema import LOANS, QUEUES
from lendlake.settings import DEFAULT_POLICY, EXPORTED_AT, Policy
from lendlake.sources.loading import quarantine_table_name
from lendlake.sources.outputs import OutputFolder
from lendlake.sources.state import BucketedLedger
from lendlake.sources.tables import read_table, read_tables
from lendlake.sources.workspace import materialize, temporary_steps


@temporary_steps()
def process_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    after: datetime = EXPORTED_AT,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Process requests made since the export, write the resulting loans and holds, and return all decisions.

    Decisions are committed together with their loans and holds, so a rerun skips requests already decided.
    """
    events, users, books = read_tables(spark, data_dir, "desk_events", "users", "books")
    output = OutputFolder(spark, out_dir)
    loans, holds = (
        BucketedLedger.for_one_step(output, data_dir, table)
        for table in (LOANS, QUEUES)
    )
    requests = deduplicate_requests(events.filter(F.col("ts") > instant(after)))
    if "decisions" in output:
        requests = requests.join(output.read("decisions"), "event_id", "left_anti")

    state = loans.open_rows(), holds.open_rows(), loans.last_id, holds.last_id
    decisions = materialize(
        desk.decide_requests(requests, users, books, *state, policy)
    )
    new_loans, new_holds = desk.build_decision_records(decisions, policy)
    with output.step() as step:
        loans.record(step, new_loans)
        holds.record(step, new_holds)
        step.append("decisions", decisions)
        step.append(
            quarantine_table_name("requests"),
            decisions.filter("status = 'invalid'").drop("new_id", "loan_due"),
        )
    return output.read("decisions")


@temporary_steps()
def process_returns(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Close returned loans, allocate their copies to waiting holds, and return the ``closings`` table.

    Each return event is processed only once. Otherwise a rerun could match a return for a previously
    unknown loan to a handover loan that has since been assigned the same id.
    """
    output = OutputFolder(spark, out_dir)
    loans, holds = (
        BucketedLedger.for_one_step(output, data_dir, table)
        for table in (LOANS, QUEUES)
    )
    returns = deduplicate_returns(read_table(spark, data_dir, "desk_events"))
    if "handled_returns" in output:
        returns = returns.join(output.read("handled_returns"), "event_id", "left_anti")

    matched_returns = materialize(desk.match_returns(returns, loans.read()))
    closed_loans = materialize(desk.apply_returns(matched_returns))
    allocations = materialize(
        desk.allocate_returned_copies(
            closed_loans, holds.open_rows(), loans.open_rows(), loans.last_id, policy
        )
    )
    new_loans, closed_holds = desk.build_handover_records(allocations, policy)
    handovers = allocations.select(
        "loan_id",
        "queue_id",
        F.col("user_id").alias("next_user_id"),
        "handed_at",
        "new_loan_id",
    )
    with output.step() as step:
        loans.record(step, closed_loans.unionByName(new_loans))
        holds.record(step, closed_holds)
        step.append(
            "closings",
            closed_loans.select("loan_id", "book_id", "loan_end").join(
                handovers, "loan_id", "left"
            ),
        )
        step.append("handled_returns", matched_returns.select("event_id"))
        step.append(
            quarantine_table_name("returns"), desk.get_rejected_returns(matched_returns)
        )
    return output.read("closings")


def _read_current_table(output: OutputFolder, data_dir: str, name: str) -> DataFrame:
    return (
        output.read(name)
        if name in output
        else read_table(output.spark, data_dir, name)
    )


def merge_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = BOOK_SEED,
) -> DataFrame:
    """Upsert the raw catalog into books and categories, and return each book with its merge action."""
    raw_catalog, libraries = read_tables(spark, data_dir, "raw_catalog", "libraries")
    output = OutputFolder(spark, out_dir)
    books, categories = (
        _read_current_table(output, data_dir, name) for name in ("books", "categories")
    )
    merge_result = merges.merge_catalog(raw_catalog, books, categories, libraries, seed)
    with output.step() as step:
        step.replace("categories", categories.unionByName(merge_result.new_categories))
        step.replace(
            "books", upsert_rows(books, merge_result.changed_books, ["book_id"])
        )
        step.replace(quarantine_table_name("raw_catalog"), merge_result.rejected)
    merged_books = output.read("books").select(
        "book_id", "title", "author", "category_id"
    )
    return merges.with_merge_action(merged_books, merge_result.changed_books, "book_id")


def register_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the raw user list into users, and return each user with its merge action."""
    output = OutputFolder(spark, out_dir)
    users = _read_current_table(output, data_dir, "users")
    merge_result = merges.merge_users(read_table(spark, data_dir, "raw_users"), users)
    with output.step() as step:
        step.replace(
            "users", upsert_rows(users, merge_result.changed_users, ["user_id"])
        )
        step.replace(quarantine_table_name("raw_users"), merge_result.rejected)
    return merges.with_merge_action(
        output.read("users"), merge_result.changed_users, "user_id"
    )
