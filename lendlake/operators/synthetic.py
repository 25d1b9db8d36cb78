"""Seeded synthetic data for what a catalog lacks: library assignments, stock, users and requests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.draws import seeded_choice, seeded_index, seeded_integer
from lendlake.operators.events import is_request
from lendlake.operators.ordering import assign_dense_ids
from lendlake.settings import require_count

BOOK_SEED = 15
USER_SEED = 42

_GIVEN_NAMES = (
    "Ada",
    "Bruno",
    "Carmen",
    "Dewi",
    "Elias",
    "Farah",
    "Goran",
    "Hana",
    "Ivo",
    "Jun",
    "Kavya",
    "Lars",
    "Mira",
    "Noor",
    "Oscar",
    "Priya",
    "Quinn",
    "Rosa",
    "Sami",
    "Tomas",
    "Uma",
    "Vera",
    "Wen",
    "Yusuf",
)
_SURNAME_PREFIXES = (
    "Alder",
    "Birch",
    "Cinder",
    "Dun",
    "Elm",
    "Fern",
    "Glen",
    "Hazel",
    "Ivy",
    "Kestrel",
    "Lark",
    "Moss",
    "Nettle",
    "Oak",
    "Pine",
    "Reed",
    "Sorrel",
    "Thistle",
    "Wren",
    "Yarrow",
)
_SURNAME_SUFFIXES = (
    "brook",
    "by",
    "combe",
    "dale",
    "field",
    "ford",
    "gate",
    "holm",
    "mere",
    "stead",
    "wick",
    "worth",
)
# Reserved for examples by RFC 2606, so generated addresses cannot reach a real person.
_DOMAINS = ("example.com", "example.net", "example.org")


def with_random_id(
    df: DataFrame, key_column: str, dimension: DataFrame, id_column: str, seed: int
) -> DataFrame:
    """Add an ``id_column`` sampled uniformly from the ids in ``dimension``, or null if it is empty."""
    indexed_ids = assign_dense_ids(
        dimension.select(id_column), [id_column], "_choice", after=-1
    )
    df_with_index = df.withColumn(
        "_choice", seeded_index(key_column, max(dimension.count(), 1), seed, id_column)
    )
    return df_with_index.join(indexed_ids, "_choice", "left").drop("_choice")


def random_quantity(
    key_column: str, seed: int = BOOK_SEED, fewest: int = 3, most: int = 10
) -> Column:
    """Return a number of copies sampled uniformly from ``fewest`` to ``most`` inclusive."""
    require_count("fewest", fewest, minimum=0)
    require_count("most", most)
    return seeded_integer(key_column, fewest, most, seed, "quantity")


def assign_library_and_stock(
    books: DataFrame, libraries: DataFrame, seed: int = BOOK_SEED
) -> DataFrame:
    """Assign each book a random ``library_id`` and ``total_quantity``, overwriting any existing values."""
    books_with_library = with_random_id(
        books.drop("library_id", "total_quantity"),
        "book_id",
        libraries,
        "library_id",
        seed,
    )
    return books_with_library.withColumn(
        "total_quantity", random_quantity("book_id", seed)
    )


def synthesize_users(
    spark: SparkSession, count: int, seed: int = USER_SEED
) -> DataFrame:
    """Generate ``count`` synthetic users. Each email includes the user id, which guarantees uniqueness."""
    require_count("count", count, minimum=0)

    def generate_name(transform: Callable[[str], str]) -> list[Column]:
        parts = {
            "given name": _GIVEN_NAMES,
            "family stem": _SURNAME_PREFIXES,
            "family ending": _SURNAME_SUFFIXES,
        }
        given_name, prefix, suffix = (
            seeded_choice("id", list(map(transform, words)), seed, part)
            for part, words in parts.items()
        )
        return [given_name, F.concat(prefix, suffix)]

    local_part = F.concat_ws(".", *generate_name(str.lower), F.col("id").cast("string"))
    return spark.range(1, count + 1).select(
        F.col("id").alias("user_id"),
        F.concat_ws(
            "@", local_part, seeded_choice("id", _DOMAINS, seed, "domain")
        ).alias("email"),
        F.concat_ws(" ", *generate_name(str)).alias("user_name"),
    )


def synthesize_requests(
    events: DataFrame, users: DataFrame, seed: int = USER_SEED
) -> DataFrame:
    """Deduplicate the feed's requests and reassign each to a uniformly sampled user.

    Timestamps, books and requested durations are preserved, so the load and its skew match the real feed
    without exposing any user's borrowing history.
    """
    requests = events.filter(is_request()).drop("user_id").distinct()
    return with_random_id(requests, "event_id", users, "user_id", seed).select(
        *events.columns
    )
