import math
import re
from collections import Counter
from lendlake.operators import synthetic
from lendlake.plans import synthetic as jobs
from lendlake.schema import DESK_EVENTS
from tests.messy import generate_messy_database
from tests.support import configured, rows_of

MESSY_DATABASE = generate_messy_database(seed=1)


def test_library_and_stock_are_sampled_uniformly_and_independently(spark):
    books = spark.range(0, 20_000 * 2**33, 2**33).toDF("book_id")
    libraries = spark.range(-7, 30, 9).toDF("library_id")
    assignments = rows_of(synthetic.assign_library_and_stock(books, libraries))
    for columns, n_outcomes in ((slice(1, 2), 5), (slice(2, 3), 8), (slice(1, 3), 40)):
        counts, mean = (
            Counter(row[columns] for row in assignments),
            len(assignments) / n_outcomes,
        )
        assert len(counts) == n_outcomes and all(
            abs(count - mean) <= 5 * math.sqrt(mean) for count in counts.values()
        )
    assert {row[2] for row in assignments} == set(range(3, 11))

    book_subset = books.filter("book_id < 100 * 8589934592").repartition(3)
    assert (
        rows_of(
            synthetic.assign_library_and_stock(book_subset, libraries.repartition(2))
        )
        == assignments[:100]
    )
    assert (
        rows_of(synthetic.assign_library_and_stock(book_subset, libraries, seed=16))
        != assignments[:100]
    )


def test_every_book_is_assigned_an_existing_library(spark, messy_dir):
    assignments = rows_of(jobs.assign_library_and_stock(spark, messy_dir))
    assert [row[0] for row in assignments] == sorted(
        row[0] for row in MESSY_DATABASE["books"]
    )
    assert {row[1] for row in assignments} <= set(dict(MESSY_DATABASE["libraries"]))


def test_synthetic_users_are_unique_and_deterministic(spark, messy_dir, empty_dir):
    users = rows_of(synthetic.synthesize_users(spark, 20_000))
    assert [row[0] for row in users] == list(range(1, 20_001))
    assert len({email.lower() for _, email, _ in users}) == 20_000
    assert all(
        re.fullmatch(r"[a-z]+\.[a-z]+\.\d+@example\.(com|net|org)", email)
        for _, email, _ in users
    )
    assert len({name for *_, name in users}) > 5_000
    assert (
        rows_of(jobs.synthesize_users(spark, messy_dir))
        == users[: len(MESSY_DATABASE["users"])]
    )
    assert jobs.synthesize_users(spark, empty_dir).isEmpty()


def test_synthetic_requests_preserve_workload_and_randomize_users(
    spark, messy_dir, empty_dir
):
    requests = jobs.synthesize_requests(spark, messy_dir)
    assert requests.dtypes == DESK_EVENTS.empty(spark).dtypes
    originals = {
        row[0]: row for row in MESSY_DATABASE["desk_events"] if row[1] == "request"
    }
    rows = rows_of(requests, "event_id", "ts", "book_id", "user_id")
    assert [row[:3] for row in rows] == [
        (key, originals[key][2], originals[key][5]) for key in sorted(originals)
    ]
    assert {row[3] for row in rows} <= {row[0] for row in MESSY_DATABASE["users"]}
    assert sum(row[3] == originals[row[0]][4] for row in rows) < len(rows) / 5
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            rows_of(
                jobs.synthesize_requests(spark, messy_dir),
                "event_id",
                "ts",
                "book_id",
                "user_id",
            )
            == rows
        )
    assert jobs.synthesize_requests(spark, empty_dir).isEmpty()
