"""Jobs that build the lending database from raw inputs, in full or one table at a time."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from lendlake.functions.columns import first_matching_label
from lendlake.operators import staging
from lendlake.operators.constraints import breaks, validate_batch
from lendlake.operators.joins import union_all
from lendlake.operators.ordering import first_n
from lendlake.operators.synthetic import BOOK_SEED
from lendlake.schema import (
    BOOKS,
    CATEGORIES,
    LOANS,
    QUEUES,
    RAW_CATALOG,
    STORED_TABLES,
    USERS,
    Table,
)
from lendlake.settings import (
    DEFAULT_PERIOD,
    DEFAULT_POLICY,
    Period,
    Policy,
    require_count,
)
from lendlake.sources.catalog_csv import read_catalog, write_catalog
from lendlake.sources.loading import (
    quarantine_table_name,
    replace_with_quarantine,
    reset_tables,
)
from lendlake.sources.outputs import OutputFolder
from lendlake.sources.tables import (
    has_csv_catalog,
    read_tables_by_name,
    read_table,
    read_tables,
)
from lendlake.sources.workspace import materialize, new_checkpoint_path

_END_COLUMNS = {"queues": "queue_end", "loans": "loan_end"}


def build_database(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
    policy: Policy = DEFAULT_POLICY,
    seed: int = BOOK_SEED,
) -> DataFrame:
    """Build all six tables from the raw inputs and return counts of loaded, rejected and open rows.

    Parent tables load first, so rejecting a user or book also rejects its holds and loans.
    Rejected rows are quarantined per table with the constraints they violate. An interrupted build
    resumes from the first unfinished table. Any other run drops the tables and rebuilds them.
    """
    require_count("seed", seed, minimum=0)
    if out_dir and out_dir.rstrip("/") == data_dir.rstrip("/"):
        raise ValueError("the output folder must differ from the input folder")
    raw = read_tables_by_name(
        spark,
        data_dir,
        ["libraries", "raw_stock", "raw_users", "raw_holds", "raw_loans"],
    )
    output = OutputFolder(spark, out_dir)

    # Stage lazily so that a resumed build skips the work for tables that are already built.
    get_catalog = cache(
        lambda: materialize(staging.clean_catalog(read_catalog_csv(spark, data_dir)))
    )
    get_categories = cache(lambda: materialize(staging.stage_categories(get_catalog())))
    batch_builders: dict[str, Callable[[], DataFrame]] = {
        "categories": get_categories,
        "libraries": lambda: raw["libraries"],
        "books": lambda: staging.stage_books(
            get_catalog(),
            get_categories(),
            raw["raw_stock"],
            output.read("libraries"),
            seed,
        ),
        "users": lambda: staging.stage_users(raw["raw_users"]),
        "queues": lambda: staging.stage_holds(raw["raw_holds"], period),
        "loans": lambda: staging.stage_loans(raw["raw_loans"], period, policy),
    }

    settings = repr((data_dir, period, policy, seed))
    if output.marks.get("build_settings") != settings or not output.marks.get(
        "tables_to_build"
    ):
        with output.step() as step:
            reset_tables(spark, step)
            step.marks["build_settings"] = settings
            step.marks["tables_to_build"] = list(STORED_TABLES)

    def stage_and_validate(name: str) -> DataFrame:
        parents = {
            parent: output.read(parent)
            for parent in STORED_TABLES[name].parents.values()
        }
        return validate_batch(
            STORED_TABLES[name],
            STORED_TABLES[name].conform(batch_builders[name]()),
            parents,
        )

    while remaining := output.marks["tables_to_build"]:
        ready = [
            name
            for name in remaining
            if not set(STORED_TABLES[name].parents.values()) & set(remaining)
        ]
        with output.step() as step:
            for name in ready:
                replace_with_quarantine(
                    step, STORED_TABLES[name], partial(stage_and_validate, name)
                )
            step.marks["tables_to_build"] = [
                name for name in remaining if name not in ready
            ]
    return _count_loaded_rows(output)


def _count_loaded_rows(output: OutputFolder) -> DataFrame:
    def build_status_flags(name: str) -> list[DataFrame]:
        is_open = f"{_END_COLUMNS[name]} IS NULL" if name in _END_COLUMNS else "false"
        output.declare(
            quarantine_table_name(name),
            STORED_TABLES[name].struct.add("broken_rules", ArrayType(StringType())),
        )
        loaded = output.read(name).selectExpr(f"'{name}'", "1", "0", f"int({is_open})")
        return [
            loaded,
            output.read(quarantine_table_name(name)).selectExpr(
                f"'{name}'", "0", "1", "0"
            ),
        ]

    count_cols = ("loaded", "rejected", "open_rows")
    zero_counts = output.spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(STORED_TABLES))), *[F.lit(0)] * 3
    )
    flags = reduce(
        DataFrame.union,
        [df for name in STORED_TABLES for df in build_status_flags(name)],
        zero_counts,
    )
    return (
        flags.toDF("table_name", *count_cols)
        .groupBy("table_name")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
    )


def read_catalog_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalog from CSV with a header, parsing missing-value markers as null and preserving other text.

    The catalog is ``raw_catalog.csv`` in the data folder, either a file or a directory. A catalog supplied
    as a table is first written to the workspace as CSV, so that every catalog goes through the same reader.
    """
    catalog = read_table(spark, data_dir, "raw_catalog")
    if has_csv_catalog(spark, data_dir):
        return catalog
    csv_dir = new_checkpoint_path(spark, "catalog")
    write_catalog(catalog, csv_dir)
    return read_catalog(spark, csv_dir)


def catalog_first_n(spark: SparkSession, data_dir: str, n: int = 300) -> DataFrame:
    """Return the first ``n`` books of the cleaned catalog, for use as a small initial collection."""
    return first_n(
        staging.clean_catalog(read_table(spark, data_dir, "raw_catalog")),
        ["src_pos"],
        n,
    )


def _write_with_quarantine(
    table: Table, validated: DataFrame, is_valid: Column, out_dir: str | None
) -> DataFrame:
    """Write valid rows to the table and the rest to its quarantine table, and return all rows."""
    validated = materialize(validated)
    with OutputFolder(validated.sparkSession, out_dir).step() as step:
        step.replace(table.name, table.conform(validated.filter(is_valid)))
        step.replace(quarantine_table_name(table.name), validated.filter(~is_valid))
    return validated


def build_categories(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the category table from the cleaned catalog's category names, in order of first appearance."""
    categories = staging.stage_categories(
        staging.clean_catalog(read_table(spark, data_dir, "raw_catalog"))
    )
    return _write_with_quarantine(
        CATEGORIES,
        categories.withColumn("accepted", ~breaks(CATEGORIES)),
        F.col("accepted"),
        out_dir,
    )


def build_books(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = BOOK_SEED,
) -> DataFrame:
    """Build the book table from the cleaned catalog and the stock list, assigning each book a random library."""
    raw_catalog, raw_stock, libraries = read_tables(
        spark, data_dir, "raw_catalog", "raw_stock", "libraries"
    )
    catalog = materialize(staging.clean_catalog(raw_catalog))
    books = staging.stage_books(
        catalog, staging.stage_categories(catalog), raw_stock, libraries, seed
    )
    is_valid = (
        ~breaks(RAW_CATALOG) & F.isnotnull("total_quantity") & ~breaks(BOOKS, "check")
    )
    validated = books.select("src_pos", *BOOKS.columns, is_valid.alias("accepted"))
    return _write_with_quarantine(BOOKS, validated, F.col("accepted"), out_dir)


def build_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the user table, rejecting missing or overlong strings and duplicate emails after the first."""
    users = validate_batch(
        USERS, staging.stage_users(read_table(spark, data_dir, "raw_users")), stored={}
    )
    reason = first_matching_label(
        {
            "missing": breaks(USERS, "not_null"),
            "too_long": breaks(USERS, "length"),
            "repeated_email": F.array_contains("broken_rules", "unique:email"),
        }
    )
    validated = users.select(*USERS.columns, reason.alias("reject_reason"))
    return _write_with_quarantine(USERS, validated, F.isnull("reject_reason"), out_dir)


def build_queues(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Build the hold table as of the period's cutoff. Foreign keys to users and books are not checked."""
    holds = staging.stage_holds(read_table(spark, data_dir, "raw_holds"), period)
    return _write_with_quarantine(
        QUEUES,
        holds.withColumn("accepted", ~breaks(QUEUES)),
        F.col("accepted"),
        out_dir,
    )


def build_loans(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Build the loan table as of the period's cutoff. Foreign keys to users, books and holds are not checked."""
    loans = staging.stage_loans(
        read_table(spark, data_dir, "raw_loans"), period, policy
    )
    reason = first_matching_label(
        {"missing": breaks(LOANS, "not_null"), "bad_end": breaks(LOANS, "check")}
    )
    return _write_with_quarantine(
        LOANS,
        loans.withColumn("reject_reason", reason),
        F.isnull("reject_reason"),
        out_dir,
    )


def gaps_to_times(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute each raw user's arrival timestamp from the inter-arrival gaps and the period's origin."""
    return staging.gaps_to_timestamps(
        read_table(spark, data_dir, "raw_users"), period.origin
    )
