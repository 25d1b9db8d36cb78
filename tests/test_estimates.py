"""Check that approximate results stay within their documented error bounds."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from lendlake.operators import sketches
from lendlake.plans import estimates
from tests.support import connect_duckdb, rows_of


@pytest.fixture(params=["sample_dir", "messy_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def is_within_tolerance(estimate: int, exact: int, scale: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * scale, 3)


def test_distinct_borrowers(spark, data_dir):
    query = """SELECT category_id, strftime(loan_start, '%Y-%m'), list(user_id)
               FROM loans LEFT JOIN books USING (book_id) GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2"""
    expected = run_exact_query(data_dir, query)
    actual = rows_of(estimates.approx_distinct_borrowers(spark, data_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    cumulative_users = defaultdict(set)
    for (category, _, users), (*_, in_month, to_date) in zip(expected, actual):
        cumulative_users[category].update(users)
        assert is_within_tolerance(in_month, len(set(users)), len(set(users)))
        assert is_within_tolerance(
            to_date, len(cumulative_users[category]), len(cumulative_users[category])
        )


def test_duration_quantiles(spark, data_dir):
    durations_sql = """SELECT 'loan' AS source, book_id, epoch_us(loan_end) - epoch_us(loan_start) AS micros FROM loans
               UNION ALL SELECT 'hold', book_id, epoch_us(queue_end) - epoch_us(queue_start) FROM queues"""
    expected = run_exact_query(
        data_dir,
        f"""SELECT source, library_id, list(micros / 3600000000) FROM ({durations_sql}) LEFT JOIN books USING (book_id)
            WHERE micros >= 0 GROUP BY 1, 2 ORDER BY 1, 2 NULLS FIRST""",
    )
    actual = rows_of(estimates.approx_duration_quantiles(spark, data_dir))
    assert [row[:3] for row in actual] == [
        (source, library, len(hours)) for source, library, hours in expected
    ]
    for (*_, hours), row in zip(expected, actual):
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert (
                sum(value <= estimate for value in hours) / len(hours)
                >= quantile - 0.005
            )
            assert (
                sum(value < estimate for value in hours) / len(hours)
                <= quantile + 0.005
            )


def test_library_overlap(spark, data_dir):
    borrowers = run_exact_query(
        data_dir,
        "SELECT library_id, list(user_id) FROM loans JOIN books USING (book_id) GROUP BY 1",
    )
    pairs = list(
        combinations(sorted((library, set(users)) for library, users in borrowers), 2)
    )
    actual = rows_of(estimates.approx_library_overlap(spark, data_dir))
    assert [row[:2] for row in actual] == [(a, b) for (a, _), (b, _) in pairs]
    for ((_, a), (_, b)), (*_, intersection, union) in zip(pairs, actual):
        assert is_within_tolerance(
            intersection, len(a & b), len(a | b)
        ) and is_within_tolerance(union, len(a | b), len(a | b))


def assert_heavy_hitters(estimated_counts: dict[int, int], counts: Counter) -> None:
    total = counts.total()
    assert {book for book, count in counts.items() if count >= 0.001 * total} <= set(
        estimated_counts
    )
    assert all(
        counts[book] >= 0.0005 * total >= abs(estimate - counts[book])
        for book, estimate in estimated_counts.items()
    )


def test_most_requested(spark, data_dir):
    query = "SELECT DISTINCT event_id, book_id FROM desk_events WHERE kind = 'request' AND book_id IS NOT NULL"
    counts = Counter(book for _, book in run_exact_query(data_dir, query))
    assert_heavy_hitters(
        dict(estimates.approx_most_requested(spark, data_dir).collect()), counts
    )


def test_error_bounds_hold_beyond_sketch_capacity(spark):
    # Each book b in the first 500 is requested 2b + 1 times; 250,000 other books are requested once.
    events_df = spark.range(500_000).selectExpr(
        "id AS event_id",
        "'request' AS kind",
        "IF(id < 250000, floor(sqrt(id)), id) AS book_id",
    )
    counts = Counter({book: 2 * book + 1 for book in range(500)}) + Counter(
        range(250_000, 500_000)
    )
    assert_heavy_hitters(
        dict(sketches.estimate_most_requested(events_df).collect()), counts
    )

    loans_df = spark.range(400_000).selectExpr(
        "id % 2 AS book_id",
        "id div 2 + id % 2 * 150000 AS user_id",
        "make_date(2015, 1 + id % 2, 1) AS loan_start",
    )
    books_df = spark.range(2).selectExpr(
        "id AS book_id", "id AS library_id", "1 AS category_id"
    )
    [(_, _, intersection, union)] = rows_of(
        sketches.estimate_library_overlap(loans_df, books_df)
    )
    assert is_within_tolerance(intersection, 50_000, 350_000) and is_within_tolerance(
        union, 350_000, 350_000
    )
    _, (*_, in_month, to_date) = rows_of(
        sketches.estimate_borrowers(sketches.borrower_sketches(loans_df, books_df))
    )
    assert is_within_tolerance(in_month, 200_000, 200_000) and is_within_tolerance(
        to_date, 350_000, 350_000
    )
