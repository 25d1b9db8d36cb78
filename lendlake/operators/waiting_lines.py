"""Hold allocation for users who may be at the loan cap when they reach the front of the queue.

A user whose loans plus holds are within the loan cap always has capacity, so these *unconstrained* holds
are allocated by queue position. Imported histories also contain users over the cap. Their *cap-constrained*
(``tight``) holds are skipped while they are at the cap, and regain priority once they return a book.

A handover consumes capacity shared by all of the user's constrained holds, which links those holds' books.
Each connected component of books forms a *block*, which one task sweeps in a single time-ordered pass,
regardless of the length of its dependency chains. A block's input contains no unconstrained holds and at most
as many loan closings per user as that user has holds. Its books' closings are packed into pages, and the task
keeps one page per book in memory.

Oversized components are split into several blocks. Handovers are propagated between those blocks, and a
block is recomputed only if its incoming handovers have changed. Each decision depends only on earlier ones,
so the result is the same as with sequential processing.
"""

from __future__ import annotations

from contextvars import copy_context
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.times import EPOCH, elapsed_micros, instant
from lendlake.operators.graphs import connected_components, contract_edges
from lendlake.operators.joins import symmetric_difference, join_summary
from lendlake.operators.line_sweep import RECORD_COLUMNS, SERVED_SCHEMA, sweep_blocks
from lendlake.operators.ordering import assign_dense_ids, with_running_aggregates
from lendlake.session import run_concurrently
from lendlake.settings import Policy
from lendlake.sources.shipping import distribute_package
from lendlake.sources.workspace import materialize, release_checkpoints, temporary_steps

TURNS_PER_PAGE = 1024
# About 300 MB per task. A book is never split across blocks, so one with more constrained holds exceeds this limit.
HOLDS_PER_BLOCK = 1_000_000


def is_cap_constrained(policy: Policy) -> Column:
    """Return whether a user with ``n_loans`` and ``n_holds`` could be at the loan cap with holds still pending."""
    return F.col("n_loans") + F.col("n_holds") > policy.loan_cap


class CapConstrainedHolds:
    """Allocates returned copies to the cap-constrained subset of ``holds``.

    ``holds`` must contain all pending holds for a set of books, with the user's ``n_loans`` and ``n_holds``
    and the book's ``debt``: the number of copies that must be returned before any is available.
    """

    def __init__(self, holds: DataFrame, policy: Policy) -> None:
        self._tight = holds.filter(is_cap_constrained(policy))
        self._is_empty = self._tight.isEmpty()
        # Computed lazily, in parallel with the first call's closing pages. Running them in the current context
        # lets them outlive that call's temporary checkpoints.
        self._places = cache(partial(copy_context().run, _places, holds, policy))
        self._blocks = cache(partial(copy_context().run, _blocks, self._tight))

    def serve(self, closings: DataFrame) -> DataFrame:
        """Return ``queue_id`` and ``closing_id`` for each constrained hold fulfilled by a loan closing.

        ``closings`` must have ``book_id`` and ``user_id``, and are applied in ``ts``, ``closing_id`` order.
        Calls are independent: each starts from the same holds, all still pending.
        """
        if self._is_empty:
            return closings.limit(0).selectExpr("closing_id AS queue_id", "closing_id")
        distribute_package(closings.sparkSession)
        steps = [
            self._places,
            self._blocks,
            partial(_pack_closings, closings, self._tight),
        ]
        queue_positions, blocks, packed_closings = run_concurrently(
            closings.sparkSession, steps
        )
        constrained_holds = queue_positions.join(blocks, "book_id")
        user_blocks = constrained_holds.select(
            "user_id", "spare", "n_holds", "block"
        ).distinct()
        records = _build_block_records(
            constrained_holds, packed_closings, blocks, user_blocks
        )
        allocations = materialize(_sweep(records))
        capacity_updates = _propagate_handovers(allocations, user_blocks)
        dirty_blocks = capacity_updates.select("block")
        while not dirty_blocks.isEmpty():
            dirty_records = records.unionByName(
                capacity_updates, allowMissingColumns=True
            ).join(dirty_blocks, "block", "left_semi")
            stale_checkpoints = (allocations, dirty_blocks)
            previous_updates = capacity_updates
            allocations = materialize(
                allocations.join(dirty_blocks, "block", "left_anti").unionByName(
                    _sweep(dirty_records)
                )
            )
            capacity_updates = _propagate_handovers(allocations, user_blocks)
            dirty_blocks = materialize(
                symmetric_difference(previous_updates, capacity_updates)
                .select("block")
                .distinct()
            )
            release_checkpoints(*stale_checkpoints)
        return allocations.select("queue_id", "closing_id")


def _pack_closings(closings: DataFrame, tight: DataFrame) -> DataFrame:
    """Pack the closings of books and users that have constrained holds, grouped by ``side`` and ``key``.

    Each output row is either a book's ``nth`` page of closings or a user's ``nth`` closing.
    """

    def select_closings_by(key_column: str) -> DataFrame:
        matched_closings = join_summary(
            closings, tight.select(key_column).distinct(), key_column, "left_semi"
        )
        return matched_closings.select(
            F.lit(key_column).alias("side"),
            F.col(key_column).alias("key"),
            "ts",
            "closing_id",
        )

    ranked_closings = assign_dense_ids(
        select_closings_by("book_id").union(select_closings_by("user_id")),
        ["ts", "closing_id"],
        "nth",
        by=["side", "key"],
    )
    page_index = F.expr(f"IF(side = 'book_id', nth DIV {TURNS_PER_PAGE}, nth)")
    sort_keys = F.sort_array(F.collect_list(_closing_sort_key()))
    page_aggregates = sort_keys[0].alias("moment"), F.array_join(sort_keys, "").alias(
        "page"
    )
    return materialize(
        ranked_closings.groupBy("side", "key", page_index.alias("nth")).agg(
            *page_aggregates
        )
    )


def _build_block_records(
    tight: DataFrame,
    packed_closings: DataFrame,
    blocks: DataFrame,
    user_blocks: DataFrame,
) -> DataFrame:
    """Build each block's sweep input: its holds, its books' closing pages and the closings that free user capacity."""
    pages = (
        packed_closings.filter("side = 'book_id'")
        .withColumnRenamed("key", "book_id")
        .join(blocks, "book_id")
    )
    # A user's first closings only bring them down to the cap. After one more per hold, all of their holds fit.
    user_closings = join_summary(
        packed_closings.filter("side = 'user_id'").withColumnRenamed("key", "user_id"),
        user_blocks,
        "user_id",
    )
    capacity_gains = user_closings.filter(
        "spare + nth BETWEEN 1 AND n_holds"
    ).selectExpr("block", "user_id", "moment", "1L AS room")
    holds = tight.withColumn("room", F.expr("greatest(spare, 0L)"))
    return (
        holds.unionByName(pages, True)
        .unionByName(capacity_gains, True)
        .select(*RECORD_COLUMNS)
    )


def _places(holds: DataFrame, policy: Policy) -> DataFrame:
    """Return the constrained holds with their minimum queue position and their user's remaining capacity.

    ``ahead`` is the number of earlier unconstrained holds plus the book's ``debt``. ``spare`` is the loan cap
    minus the user's open loans.
    """
    holds_with_counts = with_running_aggregates(
        holds,
        ["queue_id"],
        ["book_id"],
        sums={"ahead": (~is_cap_constrained(policy)).cast("int")},
    )
    position_exprs = (
        "n_holds",
        "ahead + debt AS ahead",
        f"{policy.loan_cap} - n_loans AS spare",
    )
    return materialize(
        holds_with_counts.filter(is_cap_constrained(policy)).selectExpr(
            "book_id", "queue_id", "user_id", *position_exprs
        )
    )


def _blocks(tight: DataFrame) -> DataFrame:
    """Assign a ``block`` to each book with constrained holds, splitting oversized connected components by hash."""
    first_books = tight.groupBy("user_id").agg(F.min("book_id").alias("first_book"))
    edges = (
        join_summary(tight, first_books, "user_id")
        .filter("book_id > first_book")
        .select("book_id", "first_book")
    )
    with temporary_steps() as keep:
        components = connected_components(contract_edges(edges)).withColumnRenamed(
            "node", "book_id"
        )
        books = tight.groupBy("book_id").count().join(components, "book_id", "left")
        books = books.withColumn("component", F.coalesce("component", "book_id"))
        block_counts = books.groupBy("component").agg(
            F.ceil(F.sum("count") / HOLDS_PER_BLOCK).alias("parts")
        )
        # Hash collisions are harmless: blocks with the same id are swept as one.
        block_id = F.xxhash64("component", F.pmod(F.xxhash64("book_id"), "parts"))
        return keep(
            join_summary(books, block_counts, "component").select(
                "book_id", block_id.alias("block")
            )
        )


def _closing_sort_key() -> Column:
    """Encode a closing's timestamp and id as an order-preserving key of 32 hex digits."""
    key_parts = elapsed_micros(instant(EPOCH), "ts"), F.col("closing_id")
    return F.concat(
        *[F.lpad(F.hex(part.bitwiseXOR(-(2**63))), 16, "0") for part in key_parts]
    )


def _sweep(records: DataFrame) -> DataFrame:
    sorted_records = records.repartition("block").sortWithinPartitions(
        "block", "moment", "queue_id"
    )
    return sorted_records.select(*RECORD_COLUMNS).mapInArrow(
        sweep_blocks, SERVED_SCHEMA
    )


def _propagate_handovers(allocations: DataFrame, user_blocks: DataFrame) -> DataFrame:
    """Emit each handover as a capacity decrement for every other block where its user has a constrained hold."""
    cross_block_handovers = join_summary(
        allocations.withColumnRenamed("block", "origin"), user_blocks, "user_id"
    ).filter("block <> origin")
    return cross_block_handovers.selectExpr("block", "user_id", "moment", "-1L AS room")
