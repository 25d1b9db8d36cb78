"""Collection usage metrics: circulation over time, demand versus stock, and hold wait times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.columns import to_indicator_columns, exact_mean, coalesce_zero
from lendlake.functions.times import (
    MICROS_PER_HOUR,
    calendar_days,
    elapsed_micros,
    instant,
    microsecond_interval,
    format_year_month,
    truncate_to_month,
)
from lendlake.operators.events import deduplicate_requests
from lendlake.operators.intervals import (
    all_intervals,
    drop_inverted_intervals,
    hold_intervals,
    intervals_to_deltas,
    loan_intervals,
    with_prior_totals,
)
from lendlake.operators.joins import (
    join_summary,
    sum_by_book_column,
    union_all,
    with_book,
)
from lendlake.operators.ordering import assign_dense_ids, compute_running_levels
from lendlake.settings import DEFAULT_PERIOD, Period
from lendlake.sources.workspace import materialize


def compute_daily_circulation(
    loans: DataFrame,
    queues: DataFrame,
    books: DataFrame,
    libraries: DataFrame,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Compute loans, returns, new holds and end-of-day backlog per library for every day of the period."""
    first_day = F.to_date(instant(period.origin))
    last_day = F.to_date(instant(period.cutoff))
    # Earlier activity is clamped to the day before the period, where it forms the opening balance.
    opening_balance_day = F.date_sub(first_day, 1)
    metric_conditions = {
        "loans_started": F.col("n_loans") > 0,
        "loans_returned": F.col("n_loans") < 0,
        "holds_placed": F.col("n_holds") > 0,
        "holds_ended": F.col("n_holds") < 0,
    }
    deltas = intervals_to_deltas(all_intervals(loans, queues)).withColumn(
        "day", F.greatest(F.to_date("ts"), opening_balance_day)
    )
    activity = sum_by_book_column(
        deltas.withColumns(to_indicator_columns(metric_conditions)),
        books,
        "library_id",
        ["day"],
        list(metric_conditions),
    )
    date_spine = libraries.select(
        "library_id", F.explode(F.sequence(opening_balance_day, last_day)).alias("day")
    )
    # Each window partition has one row per day, so its size is bounded by the period length.
    cumulative_window = Window.partitionBy("library_id").orderBy("day")
    return (
        date_spine.join(activity, ["library_id", "day"], "left")
        .fillna(0, list(metric_conditions))
        .select(
            "library_id",
            "day",
            "loans_started",
            "loans_returned",
            "holds_placed",
            F.sum(F.col("loans_started") - F.col("loans_returned"))
            .over(cumulative_window)
            .alias("loans_out"),
            F.sum(F.col("holds_placed") - F.col("holds_ended"))
            .over(cumulative_window)
            .alias("holds_waiting"),
        )
        .filter(F.col("day") >= first_day)
    )


def build_circulation_rollup(loans: DataFrame, books: DataFrame) -> DataFrame:
    """Roll up loans by library, category and month (level 3), with subtotals and a grand total (level 0)."""
    facts = loans.select(
        "book_id",
        "user_id",
        "queue_id",
        truncate_to_month("loan_start").alias("month"),
        calendar_days("loan_start", "loan_end").alias("days"),
    )
    totals = (
        with_book(facts, books, "library_id", "category_id")
        .rollup("library_id", "category_id", "month")
        .agg(
            (3 - F.bit_count(F.grouping_id())).alias("level"),
            F.count("*").alias("n_loans"),
            F.count_distinct("user_id").alias("borrowers"),
            F.count("queue_id").alias("from_holds"),
            F.avg("days").alias("avg_days"),
        )
    )
    return totals.withColumn("month", format_year_month("month")).select(
        "level",
        "library_id",
        "category_id",
        "month",
        "n_loans",
        "borrowers",
        "from_holds",
        "avg_days",
    )


def compare_category_demand_to_size(
    categories: DataFrame, books: DataFrame, loans: DataFrame
) -> DataFrame:
    """Compute each category's share of loans and of the catalog, and its top book's share of the category's loans."""
    category_totals = (
        books.join(loans.groupBy("book_id").count(), "book_id", "left")
        .groupBy("category_id")
        .agg(
            F.count("*").alias("n_books"),
            F.sum("count").alias("n_loans"),
            F.max("count").alias("top_book_loans"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per category.
    global_window = Window.partitionBy()
    return (
        categories.join(category_totals, "category_id", "left")
        .fillna(0, ["n_books", "n_loans"])
        .select(
            "category_id",
            "category_name",
            "n_books",
            "n_loans",
            F.try_divide("n_books", F.sum("n_books").over(global_window)).alias(
                "book_share"
            ),
            F.try_divide("n_loans", F.sum("n_loans").over(global_window)).alias(
                "loan_share"
            ),
            F.try_divide("n_loans", "n_books").alias("loans_per_book"),
            F.try_divide("top_book_loans", "n_loans").alias("top_book_share"),
        )
    )


def compute_book_utilization(
    books: DataFrame,
    loans: DataFrame,
    queues: DataFrame,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Compute each book's loaned hours and capacity utilization in the period, and its peak concurrent loans plus holds."""
    clamped_start = F.greatest("loan_start", instant(period.origin))
    clamped_end = F.least("loan_end", instant(period.cutoff))
    loaned_time = (
        loans.filter(clamped_end > clamped_start)
        .groupBy("book_id")
        .agg(
            F.sum(elapsed_micros(clamped_start, clamped_end).cast("decimal(20,0)"))
            .cast("double")
            .alias("micros")
        )
    )
    deltas = intervals_to_deltas(all_intervals(loans, queues)).withColumn(
        "demand", F.col("n_loans") + F.col("n_holds")
    )
    running_demand = compute_running_levels(deltas, ["book_id"], "ts", ["demand"])
    peak_demand = running_demand.groupBy("book_id").agg(F.max("demand").alias("peak"))

    loaned_hours = coalesce_zero("micros") / MICROS_PER_HOUR
    capacity_hours = F.when(
        F.col("total_quantity") > 0, F.col("total_quantity") * (period.days * 24.0)
    )
    return (
        books.join(loaned_time, "book_id", "left")
        .join(peak_demand, "book_id", "left")
        .select(
            "book_id",
            loaned_hours.alias("loaned_hours"),
            (loaned_hours / capacity_hours).alias("utilization"),
            coalesce_zero("peak").alias("peak_demand"),
        )
    )


def find_stockout_periods(
    books: DataFrame, loans: DataFrame, queues: DataFrame
) -> DataFrame:
    """Find the contiguous periods when all copies of a book were on loan, and count the holds placed in each.

    One scan computes running totals of both open loans and placed holds, so a period's hold count is the
    difference between the totals at its boundaries. This avoids a range join.
    """
    loan_deltas = intervals_to_deltas(loan_intervals(loans)).select(
        "book_id", "ts", "n_loans", F.lit(0).alias("placed")
    )
    hold_deltas = queues.select("book_id", "queue_start", F.lit(0), F.lit(1)).toDF(
        *loan_deltas.columns
    )
    running_totals = compute_running_levels(
        loan_deltas.unionByName(hold_deltas), ["book_id"], "ts", ["n_loans", "placed"]
    )

    is_out_of_stock = F.col("n_loans") >= F.col("total_quantity")
    was_out_of_stock = F.col("n_loans") - F.col("n_loans_change") >= F.col(
        "total_quantity"
    )
    transitions = materialize(
        running_totals.join(books.filter(F.col("total_quantity") > 0), "book_id")
        .filter(is_out_of_stock != was_out_of_stock)
        .select(
            "book_id",
            "ts",
            is_out_of_stock.alias("runs_out"),
            (F.col("placed") - F.col("placed_change")).alias("before"),
        )
    )

    # A book's transitions alternate, starting with a stockout, so transitions 2n - 1 and 2n bound its nth period.
    is_stockout_start = F.col("runs_out")
    periods = (
        assign_dense_ids(transitions, ["ts"], "turn", by=["book_id"])
        .groupBy("book_id", F.expr("(turn + 1) div 2"))
        .agg(
            F.max(F.when(is_stockout_start, F.col("ts"))).alias("out_from"),
            F.max(F.when(~is_stockout_start, F.col("ts"))).alias("out_until"),
            F.max(F.when(is_stockout_start, F.col("before"))).alias("placed_before"),
            F.max(F.when(~is_stockout_start, F.col("before"))).alias("placed_until"),
        )
    )
    hold_totals = queues.groupBy("book_id").agg(F.count("*").alias("placed_ever"))
    holds_placed = F.coalesce("placed_until", "placed_ever", F.lit(0)) - F.col(
        "placed_before"
    )
    return join_summary(periods, hold_totals, "book_id", "left").select(
        "book_id", "out_from", "out_until", holds_placed.alias("holds_placed")
    )


def with_holds_ahead(queues: DataFrame) -> DataFrame:
    """Return non-inverted hold intervals with ``ahead``, the number of earlier holds on the book open at their start."""
    holds = drop_inverted_intervals(hold_intervals(queues))
    # Shift end times back one microsecond so a hold that ends exactly when another starts is not counted as ahead.
    deltas = intervals_to_deltas(
        holds.withColumn("end_ts", F.col("end_ts") - microsecond_interval())
    )
    holds_with_counts = with_prior_totals(
        holds.withColumn("ts", F.col("start_ts")),
        "row_id",
        deltas,
        "book_id",
        ["n_holds"],
    )
    return holds_with_counts.drop("ts").withColumnRenamed("n_holds", "ahead")


def compute_wait_by_queue_position(queues: DataFrame) -> DataFrame:
    """Compute the mean and exact median wait time by queue length when the hold was placed.

    Spark's ``median`` buffers a whole group in memory, so the middle values are selected by row number instead.
    """
    wait_micros = elapsed_micros("start_ts", "end_ts").alias("wait")
    waits = materialize(with_holds_ahead(queues).select("row_id", "ahead", wait_micros))
    totals = waits.groupBy("ahead").agg(
        F.count("*").alias("n_holds"),
        F.count("wait").alias("n_closed"),
        (exact_mean("wait") / MICROS_PER_HOUR).alias("avg_wait_hours"),
    )
    median_ranks = totals.select(
        "ahead",
        F.expr("explode(array((n_closed + 1) div 2, n_closed div 2 + 1))").alias("nth"),
    )
    medians = (
        assign_dense_ids(
            waits.filter(F.isnotnull("wait")), ["wait", "row_id"], "nth", by=["ahead"]
        )
        .join(median_ranks, ["ahead", "nth"])
        .groupBy("ahead")
        .agg((F.avg("wait") / MICROS_PER_HOUR).alias("median_wait_hours"))
    )
    return totals.join(medians, "ahead", "left")


def count_request_outcomes(
    events: DataFrame, loans: DataFrame, queues: DataFrame, books: DataFrame
) -> DataFrame:
    """Count requests per month and library by outcome: direct loan, hold or no matching record.

    A loan or hold matches a request if it has the same user and book and starts at the request's timestamp.
    """
    requests = deduplicate_requests(events.filter(F.isnotnull("ts"))).select(
        "user_id", "book_id", "ts", F.lit("request")
    )
    direct_loans = loans.filter(F.isnull("queue_id")).select(
        "user_id", "book_id", "loan_start", F.lit("loan")
    )
    holds = queues.select("user_id", "book_id", "queue_start", F.lit("hold"))
    record_type = F.col("what")
    request_groups = (
        union_all(
            df.toDF("user_id", "book_id", "ts", "what")
            for df in (requests, direct_loans, holds)
        )
        .groupBy("user_id", "book_id", "ts")
        .agg(
            F.count_if(record_type == "request").alias("requests"),
            F.max(record_type == "loan").alias("has_loan"),
            F.max(record_type == "hold").alias("has_hold"),
        )
        .filter(F.col("requests") > 0)
    )
    has_loan = F.col("has_loan")
    has_hold = F.col("has_hold")
    outcomes = {
        "loaned": has_loan,
        "queued": ~has_loan & has_hold,
        "unrecorded": ~has_loan & ~has_hold,
    }
    count_columns = {
        name: F.col("requests") * indicator
        for name, indicator in to_indicator_columns(outcomes).items()
    }
    outcome_counts = request_groups.withColumns(
        {"month": truncate_to_month("ts"), **count_columns}
    )
    totals = sum_by_book_column(
        outcome_counts, books, "library_id", ["month"], ["requests", *outcomes]
    )
    return totals.withColumn("month", format_year_month("month"))
