"""Read the declared tables from a data directory.

Each table is stored either as ``<name>.parquet`` or as a ``<name>`` directory, so every job can
read both exported data and the output of another job.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from lendlake.schema import RAW_CATALOG, STORED_TABLES, TABLES, Table
from lendlake.sources import files
from lendlake.sources.catalog_csv import read_catalog

_CSV_CATALOG = "raw_catalog.csv"


def has_csv_catalog(spark: SparkSession, data_dir: str) -> bool:
    """Whether the raw catalog was delivered as ``raw_catalog.csv``, a file or a folder of files."""
    return files.exists(spark, f"{data_dir}/{_CSV_CATALOG}")


def read_tables_by_name(
    spark: SparkSession, data_dir: str, names: Iterable[str], strict: bool = False
) -> dict[str, DataFrame]:
    """Read tables with their declared schemas and return them keyed by name.

    With ``strict``, the file schema is validated up front, and a missing or mistyped column
    raises ``SchemaMismatch`` immediately. Otherwise no file is opened until an action runs.
    """

    def load_table(table: Table) -> DataFrame:
        if table is RAW_CATALOG and has_csv_catalog(spark, data_dir):
            return read_catalog(spark, f"{data_dir}/{_CSV_CATALOG}")
        table_dir = f"{data_dir}/{table.name}"
        reader = spark.read if strict else spark.read.schema(table.struct)
        return table.conform(
            reader.parquet(
                table_dir if files.exists(spark, table_dir) else f"{table_dir}.parquet"
            )
        )

    return {name: load_table(TABLES[name]) for name in names}


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the order given."""
    return list(read_tables_by_name(spark, data_dir, names).values())


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a single table with its declared schema."""
    return read_tables_by_name(spark, data_dir, [name])[name]


def register_views(
    spark: SparkSession, data_dir: str, names: Iterable[str] = tuple(STORED_TABLES)
) -> dict[str, DataFrame]:
    """Register each table as a temporary view of the same name, and return the DataFrames keyed by name."""
    tables = read_tables_by_name(spark, data_dir, names)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return tables
