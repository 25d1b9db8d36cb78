"""Table maintenance jobs. Each is idempotent and works on its own copy of the tables in ``out_dir``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.operators import housekeeping
from lendlake.operators.joins import union_all
from lendlake.schema import LOANS, QUEUES, Table
from lendlake.settings import DEFAULT_POLICY, Period, Policy
from lendlake.sources.outputs import OutputFolder
from lendlake.sources.state import BucketedLedger
from lendlake.sources.tables import read_table
from lendlake.sources.workspace import materialize, temporary_steps

_MIDYEAR_CUTOFF = Period(kept_ratio=0.5).cutoff


@temporary_steps()
def archive_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = _MIDYEAR_CUTOFF,
) -> DataFrame:
    """Move loans and holds closed by ``cutoff`` to an archive partitioned by month, and return each row's location.

    A loan always stays with the hold that it fulfilled. A later cutoff only appends files to the archive.
    Each table's maximum id is retained so that no job reuses an archived id.
    """
    output = OutputFolder(spark, out_dir)
    loans, holds = (
        BucketedLedger.for_one_step(output, data_dir, table)
        for table in (LOANS, QUEUES)
    )
    tagged_holds = materialize(
        housekeeping.assign_hold_archive_month(holds.read(), loans.read(), cutoff)
    )
    tagged_loans = materialize(
        housekeeping.assign_loan_archive_month(loans.read(), tagged_holds, cutoff)
    )
    with output.step() as step:
        for ledger, df in ((holds, tagged_holds), (loans, tagged_loans)):
            to_archive = df.filter(F.isnotnull("archive_month")).hint(
                "rebalance", "archive_month"
            )
            step.append(f"{ledger.name}_archive", to_archive, ["archive_month"])
            ledger.rewrite(step, df.filter(F.isnull("archive_month")))
    return _get_row_locations(output, LOANS, "loan").unionByName(
        _get_row_locations(output, QUEUES, "hold")
    )


def _get_row_locations(output: OutputFolder, table: Table, source: str) -> DataFrame:
    archive = output.declare(
        f"{table.name}_archive", f"{table.ddl}, archive_month string"
    )
    live = output.read(table.name).withColumn(
        "archive_month", F.lit(None).cast("string")
    )
    return union_all(
        df.selectExpr(
            f"'{source}' AS source",
            f"{table.key} AS row_id",
            f"'{store}' AS store",
            "archive_month",
        )
        for store, df in (("live", live), ("archive", output.read(archive.name)))
    )


@temporary_steps()
def merge_user_accounts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Deduplicate accounts by email, keeping the lowest id and reassigning all loans and holds to it.

    ``merged_accounts`` maps every account removed in any run to its surviving account.
    """
    output = OutputFolder(spark, out_dir)
    output.declare("merged_accounts", "user_id bigint, kept_user_id bigint")
    users = (
        output.read("users")
        if "users" in output
        else read_table(spark, data_dir, "users")
    )
    duplicates = materialize(housekeeping.find_duplicate_accounts(users))
    if "merged_accounts" not in output or not duplicates.isEmpty():
        ledgers = [
            BucketedLedger.for_one_step(output, data_dir, table)
            for table in (LOANS, QUEUES)
        ]
        previous_merges = housekeeping.remap_duplicate_users(
            output.read("merged_accounts"), duplicates, "kept_user_id"
        )
        # Tables are published in this order, so an account is deleted only after nothing references it.
        with output.step() as step:
            step.replace("merged_accounts", previous_merges.unionByName(duplicates))
            for ledger in ledgers:
                ledger.rewrite(
                    step, housekeeping.remap_duplicate_users(ledger.read(), duplicates)
                )
            step.replace("users", users.join(duplicates, "user_id", "left_anti"))
    return housekeeping.compute_account_totals(
        *map(output.read, ("users", "merged_accounts", "loans", "queues")), policy
    )
