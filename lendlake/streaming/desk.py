"""Streaming jobs that run the end-to-end lending desk workflow."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.columns import coalesce_zero
from lendlake.operators.circulation import count_open_activity
from lendlake.operators.closings import closings_by_borrower, closings_by_loan_id
from lendlake.operators.desk_shift import DeskState, compute_count_deltas, run_shift
from lendlake.operators.events import is_return
from lendlake.operators.joins import join_summary, union_all
from lendlake.operators.rehearsal import rehearsed_closings
from lendlake.schema import LOANS, QUEUES
from lendlake.settings import DEFAULT_POLICY, Policy
from lendlake.sources.outputs import OutputFolder, Step
from lendlake.sources.snapshots import SnapshotTable
from lendlake.sources.state import BucketedLedger
from lendlake.sources.workspace import materialize
from lendlake.streaming.base import DeskFeedJob


class LendingDesk(DeskFeedJob):
    """Process requests and returns, reallocate copies, and maintain the output ``loans`` and ``queues`` tables.

    Each micro-batch is processed by ``operators.desk_shift``, and its actions are logged to ``desk_journal``. A batch
    never scans closed rows. It writes the running counts it changes and rewrites the buckets in which it closes rows.
    Tables missing from the output folder are bootstrapped from ``data_dir``.
    """

    name = "lending_desk"
    tables = {
        "desk_journal": "event_id bigint, action string, user_id bigint, book_id bigint, ts timestamp_ntz, "
        "loan_id bigint, queue_id bigint"
    }
    find_closings = staticmethod(closings_by_loan_id)
    guess_closings = None
    # Join key for matching a return to its loan.
    loan_key: tuple[str, ...] = ("loan_id",)

    def __init__(
        self,
        output: OutputFolder,
        users: DataFrame,
        books: DataFrame,
        policy: Policy = DEFAULT_POLICY,
        data_dir: str | None = None,
    ) -> None:
        super().__init__(output)
        self.users = users
        self.books = books
        self.policy = policy
        self.loans, self.holds = BucketedLedger.open(
            output, data_dir, LOANS, QUEUES, loans=self.loan_key
        )
        self.counts = {
            key: SnapshotTable(output, name, f"{key} long, n_loans long, n_holds long")
            for key, name in (
                ("user_id", "open_per_user"),
                ("book_id", "open_per_book"),
            )
        }
        # Recompute the counts on the first run, and whenever another job has modified the loans or holds.
        if output.marks.get(f"{self.name}:counted") != _get_ledger_revisions(
            output.marks
        ):
            with output.step() as step:
                for key, table in self.counts.items():
                    table.replace(
                        step,
                        count_open_activity(
                            self.loans.open_rows(), self.holds.open_rows(), key
                        ),
                    )
                step.marks[f"{self.name}:counted"] = _get_ledger_revisions(step.marks)

    def transform(self, events: DataFrame) -> DataFrame:
        return events.drop("wanted_hours")

    def apply(self, batch_df: DataFrame, step: Step) -> None:
        loans = materialize(self._named_loans(batch_df.filter(is_return())))
        book_ids = (
            union_all(df.select("book_id") for df in (batch_df, loans))
            .dropna()
            .distinct()
        )
        matched_books = self.books.select("book_id", "total_quantity").join(
            book_ids, "book_id"
        )
        book_counts = matched_books.join(
            self.counts["book_id"].read(book_ids), "book_id", "left"
        )
        stock = materialize(
            book_counts.select(
                "book_id",
                (F.col("total_quantity") - coalesce_zero("n_loans")).alias("available"),
            )
        )
        holds = join_summary(self.holds.open_rows(stock), stock, "book_id")
        user_ids = union_all(
            df.select("user_id") for df in (batch_df, loans, holds)
        ).dropna()
        user_counts = materialize(self.counts["user_id"].read(user_ids))

        state = DeskState(
            loans, holds, user_counts, stock, self.loans.last_id, self.holds.last_id
        )
        result = run_shift(
            batch_df,
            self.users,
            state,
            self.policy,
            self.find_closings,
            self.guess_closings,
        )
        self.loans.record(step, result.loans)
        self.holds.record(step, result.holds)
        step.append("desk_journal", result.journal)
        for key, table in self.counts.items():
            deltas_df = compute_count_deltas(result.journal, key)
            sum_exprs = [F.sum(name).alias(name) for name in ("n_loans", "n_holds")]
            counts_df = (
                table.read(deltas_df)
                .unionByName(deltas_df)
                .groupBy(key)
                .agg(*sum_exprs)
            )
            table.update(
                step, counts_df, at_most=deltas_df.select(key).distinct().count()
            )
        step.marks[f"{self.name}:counted"] = _get_ledger_revisions(step.marks)

    def _named_loans(self, returns: DataFrame) -> DataFrame:
        """Return the open loans that match ``returns`` on ``loan_key``."""
        keys_df = returns.select(*self.loan_key)
        return self.loans.open_rows(keys_df).join(
            keys_df.distinct(), keys_df.columns, "left_semi"
        )


class KioskDesk(LendingDesk):
    """A lending desk for feeds without loan ids, where returns are matched to loans by user and book."""

    name = "kiosk_desk"
    find_closings = staticmethod(closings_by_borrower)
    guess_closings = staticmethod(rehearsed_closings)
    loan_key = ("user_id", "book_id")


def _get_ledger_revisions(markers: dict) -> list[str]:
    return [markers["loans:revision"], markers["queues:revision"]]
