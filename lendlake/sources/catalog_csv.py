"""Read and write the catalog as UTF-8 CSV with a header, quoted fields and doubled inner quotes."""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.text import null_if_missing_marker
from lendlake.schema import RAW_CATALOG, SchemaMismatch
from lendlake.sources.csv_records import read_records

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "quoteAll": True,
    "escape": '"',
    # The default is NUL, which would drop NUL characters from field values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_COLUMNS = [name for name in RAW_CATALOG.columns if name != "src_pos"]


def write_catalog(catalog: DataFrame, folder: str) -> None:
    """Write the catalog to a new folder of CSV files, each with its own header."""
    RAW_CATALOG.conform(catalog).write.options(**_CSV_OPTIONS).csv(folder)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or folder as ``raw_catalog``, converting missing-value markers to null.

    Columns are matched by name, and all files must have the same header. Extra columns are ignored,
    and ``reviews`` and ``blurb`` are optional. Without a ``src_pos`` column, records are numbered
    from 0 in order of file name and position in the file. A malformed record fails the read.
    Large files are read in parallel, and the result does not depend on how they are split.
    """
    first_split_lines = spark.read.text(path, lineSep="\n").filter(
        "_metadata.file_block_start = 0"
    )
    header = next(
        csv.reader([(first_split_lines.first() or [""])[0].removesuffix("\r")])
    )
    missing_columns = [name for name in RAW_CATALOG.texts if name not in header]
    if missing_columns:
        raise SchemaMismatch(
            f"the catalog at {path} lacks the columns {missing_columns}"
        )

    def get_field(name: str) -> Column:
        return (
            F.get("cells", header.index(name))
            if name in header
            else F.lit(None).cast("string")
        )

    is_header = F.col("is_header")
    is_valid = F.when(is_header, F.col("cells") == F.lit(header)).otherwise(
        F.array_size("cells") == len(header)
    )
    parse_error = F.raise_error(
        F.format_string(
            "%s has a malformed record, or another header than the rest", "file"
        )
    )
    records = read_records(spark, path).filter(
        F.when(is_valid, ~is_header).otherwise(parse_error)
    )
    src_pos = (
        get_field("src_pos").cast("long") if "src_pos" in header else F.col("position")
    )
    return records.select(
        src_pos.alias("src_pos"),
        *[null_if_missing_marker(get_field(name)).alias(name) for name in _CSV_COLUMNS],
    )
