"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from lendlake.schema import TABLES, Table

ORIGIN = datetime(2015, 1, 1)
LOAN_TERM = timedelta(days=14)
TICK = timedelta(microseconds=1)

_DUCKDB_TYPES = {"int": "INTEGER", "string": "VARCHAR", "timestamp_ntz": "TIMESTAMP"}


def day(offset: float | None) -> datetime | None:
    """Return the timestamp ``offset`` days after the start of 2015."""
    return None if offset is None else ORIGIN + timedelta(days=offset)


def loan(loan_id, book_id, user_id, start, end=None, queue_id=None) -> tuple:
    return (
        loan_id,
        book_id,
        user_id,
        queue_id,
        day(start),
        day(start) + LOAN_TERM,
        day(end),
    )


def hold(queue_id, book_id, user_id, start, end=None) -> tuple:
    return (queue_id, day(start), day(end), user_id, book_id)


def book(
    book_id, quantity=1, title=None, author="Ames", category_id=1, library_id=1
) -> tuple:
    return (
        book_id,
        title or f"Book {book_id}",
        author,
        category_id,
        library_id,
        quantity,
    )


def user(user_id) -> tuple:
    return (user_id, f"user{user_id}@example.org", f"User {user_id}")


def request(event_id, user_id, book_id, event_day, received=None) -> tuple:
    return (
        event_id,
        "request",
        day(event_day),
        day(event_day if received is None else received),
        user_id,
        book_id,
        None,
        24.0,
    )


def return_event(event_id, loan_id, book_id, event_day, received=None) -> tuple:
    return (
        event_id,
        "return",
        day(event_day),
        day(event_day if received is None else received),
        None,
        book_id,
        loan_id,
        None,
    )


def make_arrow_table(table: Table, rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(table.columns, row)) for row in rows], to_arrow_schema(table.struct)
    )


def make_df(spark: SparkSession, table: Table, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.struct)


def write_database(data_dir: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Write one Parquet file per table to ``data_dir``. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, table in TABLES.items():
        pq.write_table(
            make_arrow_table(table, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their non-float columns, nulls first."""

    def sort_key(row: tuple) -> list:
        return [
            (False, 0) if value is None or isinstance(value, float) else (True, value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def rows_of(result: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows((result.select(*columns) if columns else result).collect())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    def values_match(a, b) -> bool:
        both_floats = isinstance(a, float) and isinstance(b, float)
        return (
            math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-12) if both_floats else a == b
        )

    actual, expected = sort_rows(actual), sort_rows(expected)
    mismatches = [
        (a, b) for a, b in zip(actual, expected) if not all(map(values_match, a, b))
    ]
    assert (len(actual), mismatches[:3]) == (len(expected), [])


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that ``result`` has the same column names, types and rows as ``sql`` returns in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        actual_schema = [
            (name, _DUCKDB_TYPES.get(dtype, dtype.upper()))
            for name, dtype in result.dtypes
        ]
        assert actual_schema == list(zip(expected.columns, map(str, expected.types)))
        assert_same_rows(result.collect(), expected.fetchall())


def record_calls(monkeypatch, target, name: str) -> list[tuple]:
    """Spy on a function and return a list that collects the positional arguments of each subsequent call."""
    calls, original = [], getattr(target, name)

    def spy(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, spy)
    return calls


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
