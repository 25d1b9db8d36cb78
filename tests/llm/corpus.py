"""Small synthetic corpora and helpers for the tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import assert_same_rows

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "score",
    "digest",
    "row",
    "size",
    "copies",
    "identity",
    "ids",
    "n_tokens",
    "key",
    "with.dot",
)


def random_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefgh", k=rng.randint(3, 7))) for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Straße ÉTÉ 数字 🙂\xa0no-break\x00nul\x1cseparator",
    "  two   spaces\n\n and lines \r\n",
    "x" * 30_000,
    random_text(0, 30_000),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 2
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` tuples, adding ``CONFLICTING_COLUMNS`` to test name collisions."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return (
        spark.createDataFrame(table)
        .repartition(partitions)
        .withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})
    )


def load_sample_texts(data_dir: str) -> list[str]:
    return pq.read_table(f"{data_dir}/documents.parquet")["text"].to_pylist()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def paragraphs_of(text: str | None, unit: str = "line") -> set[str]:
    """Return the distinct non-empty lines or sentences of a text, depending on ``unit``."""
    text = text or ""
    for terminator in (". ", "! ", "? ", *"。！？") if unit == "sentence" else ():
        text = text.replace(terminator, terminator + "\n")
    return {paragraph.strip(" \t\r") for paragraph in text.split("\n")} - {""}


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def assert_runs_in_the_jvm(result: DataFrame) -> None:
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plan)


def assert_matches_corpus_sql(
    result: DataFrame, sql: str, data_dir: str, *tables: str
) -> None:
    with duckdb.connect() as connection:
        for table in tables or ["documents"]:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())
