"""Loans and holds as time intervals, with point-in-time counts of active rows.

Point-in-time queries such as "how many loans did this user have at time t" are range joins in SQL,
which are quadratic for a very active user or book. Instead, each interval is converted to a +1 and
a -1 delta, and a running sum answers all such queries with a single sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.columns import coalesce_zero
from lendlake.operators.ordering import with_running_aggregates


def _to_intervals(
    df: DataFrame, source: str, id_col: str, start_col: str, end_col: str
) -> DataFrame:
    return df.select(
        F.lit(source).alias("source"),
        F.col(id_col).alias("row_id"),
        "user_id",
        "book_id",
        F.col(start_col).alias("start_ts"),
        F.col(end_col).alias("end_ts"),
    )


def loan_intervals(loans: DataFrame) -> DataFrame:
    return _to_intervals(loans, "loan", "loan_id", "loan_start", "loan_end")


def hold_intervals(queues: DataFrame) -> DataFrame:
    return _to_intervals(queues, "hold", "queue_id", "queue_start", "queue_end")


def all_intervals(loans: DataFrame, queues: DataFrame) -> DataFrame:
    """Union loans and holds into a common schema: source, row_id, user_id, book_id, start_ts, end_ts."""
    return loan_intervals(loans).unionByName(hold_intervals(queues))


def drop_inverted_intervals(intervals: DataFrame) -> DataFrame:
    """Drop intervals that end before they start."""
    return intervals.filter(F.isnull("end_ts") | (F.col("end_ts") >= F.col("start_ts")))


def intervals_to_deltas(intervals: DataFrame) -> DataFrame:
    """Convert each non-inverted interval to ``n_loans`` or ``n_holds`` deltas: +1 at its start and -1 at its end."""
    deltas = F.expr(
        "inline(array(struct(start_ts AS ts, 1 AS step), struct(end_ts AS ts, -1 AS step)))"
    )
    is_loan = F.col("source") == "loan"
    return (
        drop_inverted_intervals(intervals)
        .select("source", "row_id", "user_id", "book_id", deltas)
        .filter(F.isnotnull("ts"))
        .select(
            "row_id",
            "user_id",
            "book_id",
            "ts",
            F.when(is_loan, F.col("step")).otherwise(0).alias("n_loans"),
            F.when(is_loan, 0).otherwise(F.col("step")).alias("n_holds"),
        )
    )


def with_prior_totals(
    probes: DataFrame,
    probe_id_col: str,
    deltas: DataFrame,
    key: str,
    measures: Sequence[str],
) -> DataFrame:
    """Add to each probe row the sums of the deltas with the same ``key`` and a strictly earlier ``ts``."""
    tagged_probes = probes.withColumns(
        {"_is_change": F.lit(False), "_row": F.col(probe_id_col)}
    )
    tagged_deltas = deltas.select(
        key,
        "ts",
        *measures,
        F.lit(True).alias("_is_change"),
        F.col("row_id").alias("_row"),
    )
    combined = tagged_probes.unionByName(tagged_deltas, allowMissingColumns=True)
    running_totals = with_running_aggregates(
        combined,
        ["ts", "_is_change", "_row"],
        [key],
        sums={name: coalesce_zero(name) for name in measures},
    )
    return running_totals.filter(~F.col("_is_change")).drop("_is_change", "_row")
