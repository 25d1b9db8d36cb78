"""Missing-value handling, length checks and text normalization."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from lendlake.functions.columns import ColumnOrName, as_column
from lendlake.schema import MAX_TEXT_LENGTH

# Strings treated as null in a catalog. These match the pandas default NA values.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def null_if_missing_marker(value: ColumnOrName) -> Column:
    """Replace missing-value markers with null. Matching is exact, so ``Na`` and `` NA`` are preserved."""
    value = as_column(value)
    return F.when(~value.isin(*MISSING_MARKERS), value)


def too_long(text: ColumnOrName, limit: int = MAX_TEXT_LENGTH) -> Column:
    """Return whether the text has more than ``limit`` code points."""
    return F.char_length(text) > limit


def normalize_text(text: ColumnOrName) -> Column:
    """Normalize to Unicode NFC, lowercase, and collapse and trim whitespace."""

    # Spark has no Unicode normalization. A nested UDF is pickled by value, so executors only need pandas.
    @F.pandas_udf("string")
    def normalize_and_lower(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC").str.lower()

    return F.trim(F.regexp_replace(normalize_and_lower(text), r"[ \t\r\n]+", " "))
