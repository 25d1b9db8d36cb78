"""Schemas and constraints for the six lending tables, the event feeds and the raw build inputs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MAX_TEXT_LENGTH = 256

_ID = LongType()
_TEXT = StringType()
_TIME = TimestampNTZType()
_QUANTITY = IntegerType()
_FLOAT = DoubleType()


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


@dataclass(frozen=True)
class Table:
    """A table's schema and constraints. The first column is the primary key."""

    name: str
    columns: Mapping[str, DataType]
    optional: tuple[str, ...] = ()
    also_unique: tuple[str, ...] = ()
    parents: Mapping[str, str] = field(default_factory=dict)
    checks: Mapping[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.optional]

    @property
    def unique(self) -> list[str]:
        return [self.key, *self.also_unique]

    @property
    def texts(self) -> list[str]:
        """The required string columns, which are subject to the length limit."""
        return [name for name in self.required if self.columns[name] == _TEXT]

    @property
    def struct(self) -> StructType:
        return StructType(
            [StructField(name, dtype) for name, dtype in self.columns.items()]
        )

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {dtype.simpleString()}" for name, dtype in self.columns.items()
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema, built so the optimizer can prune joins and unions with it."""
        null_exprs = [
            f"CAST(NULL AS {dtype.simpleString()}) AS `{name}`"
            for name, dtype in self.columns.items()
        ]
        return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns by name in schema order, or raise ``SchemaMismatch``."""
        actual_types = dict(df.dtypes)
        mismatches = [
            f"{name} is {actual_types.get(name, 'missing')}, expected {dtype.simpleString()}"
            for name, dtype in self.columns.items()
            if actual_types.get(name) != dtype.simpleString()
        ]
        if mismatches:
            raise SchemaMismatch(f"{self.name}: {'; '.join(mismatches)}")
        return df if df.columns == list(self.columns) else df.select(*self.columns)


LIBRARIES = Table(
    "libraries",
    {"library_id": _ID, "library_name": _TEXT},
    also_unique=("library_name",),
)
CATEGORIES = Table(
    "categories",
    {"category_id": _ID, "category_name": _TEXT},
    also_unique=("category_name",),
)
BOOKS = Table(
    "books",
    {
        "book_id": _ID,
        "title": _TEXT,
        "author": _TEXT,
        "category_id": _ID,
        "library_id": _ID,
        "total_quantity": _QUANTITY,
    },
    parents={"category_id": "categories", "library_id": "libraries"},
    checks={"total_quantity": "total_quantity >= 0"},
)
USERS = Table(
    "users",
    {"user_id": _ID, "email": _TEXT, "user_name": _TEXT},
    also_unique=("email",),
)
QUEUES = Table(
    "queues",
    {
        "queue_id": _ID,
        "queue_start": _TIME,
        "queue_end": _TIME,
        "user_id": _ID,
        "book_id": _ID,
    },
    optional=("queue_end",),
    parents={"user_id": "users", "book_id": "books"},
)
LOANS = Table(
    "loans",
    {
        "loan_id": _ID,
        "book_id": _ID,
        "user_id": _ID,
        "queue_id": _ID,
        "loan_start": _TIME,
        "loan_due": _TIME,
        "loan_end": _TIME,
    },
    optional=("queue_id", "loan_end"),
    parents={"book_id": "books", "user_id": "users", "queue_id": "queues"},
    checks={
        "loan_due": "loan_due > loan_start",
        "loan_end": "loan_end BETWEEN loan_start AND loan_due",
    },
)

DESK_EVENTS = Table(
    "desk_events",
    {
        "event_id": _ID,
        "kind": _TEXT,
        "ts": _TIME,
        "received_at": _TIME,
        "user_id": _ID,
        "book_id": _ID,
        "loan_id": _ID,
        "wanted_hours": _FLOAT,
    },
    optional=("kind", "ts", "user_id", "book_id", "loan_id", "wanted_hours"),
)
# Kiosk events carry no loan id, so a return is identified by user and book.
LIVE_EVENTS = Table(
    "live_events",
    {
        "event_id": _ID,
        "kind": _TEXT,
        "ts": _TIME,
        "received_at": _TIME,
        "user_id": _ID,
        "book_id": _ID,
    },
    optional=("kind", "ts", "user_id", "book_id"),
)
# Start and end events for loans and holds, consumed by streams downstream of the stored tables.
ACTIVITY_EVENTS = Table(
    "activity_events",
    {"ref_id": _ID, "kind": _TEXT, "ts": _TIME, "user_id": _ID, "book_id": _ID},
)

RAW_CATALOG = Table(
    "raw_catalog",
    {
        "src_pos": _ID,
        "author": _TEXT,
        "title": _TEXT,
        "category_name": _TEXT,
        "reviews": _TEXT,
        "blurb": _TEXT,
    },
    optional=("reviews", "blurb"),
)
RAW_STOCK = Table("raw_stock", {"src_pos": _ID, "available_quantity": _QUANTITY})
RAW_USERS = Table(
    "raw_users",
    {"src_pos": _ID, "user_name": _TEXT, "email": _TEXT, "gap_hours": _FLOAT},
    optional=("gap_hours",),
)
RAW_HOLDS = Table(
    "raw_holds",
    {
        "src_pos": _ID,
        "user_id": _ID,
        "book_id": _ID,
        "queue_start": _FLOAT,
        "queue_end": _FLOAT,
    },
    optional=("queue_end",),
)
RAW_LOANS = Table(
    "raw_loans",
    {
        "src_pos": _ID,
        "user_id": _ID,
        "book_id": _ID,
        "loan_start": _FLOAT,
        "loan_end": _FLOAT,
        "queue_id": _FLOAT,
    },
    optional=("loan_end", "queue_id"),
)

# In load order: each table comes after the tables its foreign keys reference.
STORED_TABLES = {
    table.name: table for table in (CATEGORIES, LIBRARIES, BOOKS, USERS, QUEUES, LOANS)
}
RAW_TABLES = {
    table.name: table
    for table in (RAW_CATALOG, RAW_STOCK, RAW_USERS, RAW_HOLDS, RAW_LOANS)
}
TABLES = {
    **STORED_TABLES,
    **RAW_TABLES,
    DESK_EVENTS.name: DESK_EVENTS,
    LIVE_EVENTS.name: LIVE_EVENTS,
}
