"""Generate a small, random test database with a high density of edge cases.

Timestamps are coarse-grained, so ties are frequent. IDs are sparse, require 64 bits and are not
ordered by time. The data is skewed: one book and one user each account for a third of the rows.
Only the table constraints hold: keys are unique, required columns of stored tables are non-null,
and duplicate records are exact copies.
"""

from __future__ import annotations

import random
from datetime import timedelta

from tests.support import LOAN_TERM, TICK, day

NAN, INFINITY = float("nan"), float("inf")
# Days around the origin, a daylight saving time transition, mid-year and the export date.
_DAY_OFFSETS = [*range(-2, 5), 51, 52, *range(178, 186), 289, 290, *range(310, 332)]
_TEXTS = [
    "Dune",
    "dune",
    " Dune",
    "Du  ne",
    "Du\tne",
    "Café",
    "Cafe\u0301",
    'a "b", c',
    "x\ny",
    "x\r\ny",
    "a\\",
    "Na",
]
_LONG_TEXTS = ["📚" * 256, "é" * 257]
_MISSING_VALUES = [None, "", "NA", "null", "#N/A N/A"]


def generate_messy_database(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice

    def sample_ids(count: int) -> list[int]:
        return rng.sample([*range(-3, 2 * count), *range(2**40, 2**40 + count)], count)

    def sample_positions(count: int) -> list[int]:
        return rng.sample(range(2 * count), count)

    def maybe_replace(default, *alternatives, rate: float = 0.1):
        return choice(alternatives) if rng.random() < rate else default

    def skewed_key(keys: list[int]) -> int:
        return maybe_replace(
            maybe_replace(choice(keys), keys[0], rate=0.35), 999_999, rate=0.04
        )

    def random_text(cardinality: int) -> str:
        return maybe_replace(
            f"text {rng.randrange(cardinality)}", *_TEXTS, *_LONG_TEXTS, rate=0.3
        )

    def random_timestamp():
        return day(
            choice(_DAY_OFFSETS) + choice([0, 0, 0, 1 / 48, 0.5])
        ) + maybe_replace(timedelta(), TICK, -TICK)

    def random_end_time(start):
        duration = choice(
            [timedelta(days=rng.randrange(1, 6))] * 4
            + [LOAN_TERM, LOAN_TERM + TICK, timedelta(), timedelta(days=-1)]
        )
        return maybe_replace(start + duration, None, rate=0.2)

    library_ids = sample_ids(5)
    category_ids = sample_ids(7)
    book_ids = sample_ids(30)
    user_ids = sample_ids(70)
    libraries = [(key, random_text(9)) for key in library_ids]
    categories = [(key, random_text(12)) for key in category_ids]
    books = [
        (
            key,
            random_text(12),
            random_text(2),
            skewed_key(category_ids),
            skewed_key(library_ids),
            choice([-1, 0, 1, 1, 2, 3, 5, 9]),
        )
        for key in book_ids
    ]
    users = [(key, random_text(400), random_text(50)) for key in user_ids]

    queues = []
    for key in sample_ids(120):
        start = random_timestamp()
        queues.append(
            (
                key,
                start,
                random_end_time(start),
                skewed_key(user_ids),
                skewed_key(book_ids),
            )
        )
    loans = []
    for key in sample_ids(300):
        queue_id, _, start, user_id, book_id = choice(queues)
        if rng.random() < 0.6:
            queue_id, start = maybe_replace(None, queue_id, 999_999, rate=0.3), None
            user_id, book_id = skewed_key(user_ids), skewed_key(book_ids)
        start = start or random_timestamp()
        due = start + maybe_replace(
            LOAN_TERM, timedelta(), LOAN_TERM + TICK, -LOAN_TERM, 20 * LOAN_TERM
        )
        loans.append(
            (key, book_id, user_id, queue_id, start, due, random_end_time(start))
        )

    events = []
    for key in sample_ids(700):
        loan_id, book_id, user_id, _, start, _, end = choice(loans)
        if rng.random() < 0.5:
            hours = choice(
                [None, NAN, INFINITY, -INFINITY, -1.0, 0.0, 0.1, 336.0, 336.5, 100 / 7]
            )
            _, hold_start, _, hold_user, hold_book = choice(queues)
            new_request = (
                choice([random_timestamp(), day(328 + rng.randrange(4))]),
                skewed_key(user_ids),
                skewed_key(book_ids),
            )
            ts, user_id, book_id = choice(
                [
                    (start, user_id, book_id),
                    (hold_start, hold_user, hold_book),
                    new_request,
                    new_request,
                ]
            )
            kind, loan_id = "request", None
        else:
            kind, ts, user_id, hours = (
                "return",
                choice([end, random_end_time(start)]) or random_timestamp(),
                None,
                None,
            )
            loan_id = maybe_replace(loan_id, 999_999)
        delay = choice(
            [timedelta()] * 4
            + [timedelta(days=days) for days in (-2, -1, 0.5, 1, 9)]
            + [timedelta(1) + TICK]
        )
        kind = maybe_replace(kind, None, kind.upper(), "renew", rate=0.05)
        nullable_ts, *foreign_keys = (
            maybe_replace(value, None, rate=0.03)
            for value in (ts, user_id, book_id, loan_id)
        )
        events.append((key, kind, nullable_ts, ts + delay, *foreign_keys, hours))

    def random_cell(cardinality: int) -> str | None:
        return maybe_replace(random_text(cardinality), *_MISSING_VALUES)

    def random_hour_range() -> tuple:
        start = choice(_DAY_OFFSETS) * 24 + choice([0, 0, 1 / 7])
        end = start + choice([0, 24, 100.1, 336, 336 + 1 / 3.6e9, -1])
        return maybe_replace(start, None, NAN, INFINITY), maybe_replace(
            end, None, NAN, -INFINITY, rate=0.2
        )

    stock_positions = sample_positions(choice([25, 60]))
    user_positions = sample_positions(50)
    hold_positions = sample_positions(60)

    def foreign_keys() -> tuple:
        return maybe_replace(
            skewed_key(user_positions), None, rate=0.03
        ), maybe_replace(skewed_key(sorted(stock_positions)), None, rate=0.03)

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rng.sample(
            rows + rng.choices(rows, k=len(rows) // 10), len(rows) + len(rows) // 10
        )

    return {
        "libraries": libraries,
        "categories": categories,
        "books": books,
        "users": users,
        "queues": queues,
        "loans": loans,
        "desk_events": add_duplicates(events),
        "raw_catalog": [
            (
                pos,
                random_cell(3),
                random_cell(40),
                random_cell(15),
                random_cell(5),
                random_cell(5),
            )
            for pos in sample_positions(90)
        ],
        "raw_stock": [
            (pos, choice([None, -1, 0, 3, 4, 5, 6, 7])) for pos in stock_positions
        ],
        "raw_users": [
            (
                pos,
                random_cell(50),
                random_cell(400),
                choice([None, NAN, INFINITY, -1.0, 0.0, 1 / 7, 2.5]),
            )
            for pos in user_positions
        ],
        "raw_holds": add_duplicates(
            [(pos, *foreign_keys(), *random_hour_range()) for pos in hold_positions]
        ),
        "raw_loans": add_duplicates(
            [
                (
                    pos,
                    *foreign_keys(),
                    *random_hour_range(),
                    choice(
                        [
                            None,
                            NAN,
                            INFINITY,
                            choice(hold_positions) + choice([0.0, 0.75]),
                            5e6,
                        ]
                    ),
                )
                for pos in sample_positions(150)
            ]
        ),
    }
