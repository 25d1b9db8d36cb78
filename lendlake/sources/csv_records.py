"""Read multiline CSV in parallel, with one task per file split.

Spark's built-in reader uses one task per multiline file, because a split may start inside a quoted field.
This reader computes the ending quote state of each line, then each split, for both possible starting states
(outside or inside quotes). A prefix scan over these summaries, one row per split, resolves each split's actual
starting state and record offset. Only records that span multiple lines then need to be reassembled.

As in Python's ``csv``, a quote is special only at the start of a field, so the one in ``12" single`` is literal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from lendlake.sources.workspace import materialize

_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)'
_FIELD_PATTERN = rf'(?:{_QUOTED_PATTERN}"|(?!"))([^,]*+),'
_ENDS_IN_QUOTES_PATTERN = rf"\A(?:{_FIELD_PATTERN})*+{_QUOTED_PATTERN}\z"

# Quote state at the start of a line or split. Columns suffixed _0 and _1 hold the result for each starting state.
_STATES = _OUTSIDE, _INSIDE = (0, 1)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or folder into ``file``, ``is_header``, ``position`` and a ``cells`` array.

    Each file's first record is its header. Data records are numbered from 0 by file name and position in the file.
    Lines may end in LF or CRLF, and blank lines between records are skipped. An unterminated quote
    turns the rest of its file into a single record with null ``cells``.
    """
    lines = materialize(_scan_splits(spark, path))
    indexed_lines = lines.join(_compute_split_offsets(lines), ["file", "split"]).select(
        "file",
        "split",
        "place",
        "line",
        (F.col("before_in_file") + _select_by_entry_state("records") == 1).alias(
            "is_header"
        ),
        (F.col("offset") + _select_by_entry_state("records")).alias("position"),
        (_select_by_entry_state("before") == _OUTSIDE).alias("opens"),
        (_select_by_entry_state("after") == _OUTSIDE).alias("closes"),
    )
    record_keys = ["file", "is_header", "position"]
    is_single_line = F.col("opens") & F.col("closes")
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("split", "place", "line")))["line"], "\n"
    )
    multiline_records = (
        indexed_lines.filter(~is_single_line)
        .groupBy(*record_keys)
        .agg(F.when(F.bool_or("closes"), record_text).alias("line"))
    )
    records = (
        indexed_lines.filter(is_single_line & ~_is_blank())
        .select(*record_keys, "line")
        .unionByName(multiline_records)
    )
    # Wrap in a generator so predicate pushdown cannot duplicate the parsing expression in downstream filters.
    return records.select(
        *record_keys, F.explode(F.array(_parse_fields(F.col("line")))).alias("cells")
    )


def _scan_splits(spark: SparkSession, path: str) -> DataFrame:
    """Return each line with its ``before``/``after`` states and running ``records`` count, per split entry state."""
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
        F.col("value").rlike(_ENDS_IN_QUOTES_PATTERN).cast("int").alias("after_0"),
        F.concat(F.lit('"'), "value")
        .rlike(_ENDS_IN_QUOTES_PATTERN)
        .cast("int")
        .alias("after_1"),
    )
    split_window = Window.partitionBy("file", "split").orderBy("place")
    starts_record = {
        state: (F.col(f"before_{state}") == _OUTSIDE) & ~_is_blank()
        for state in _STATES
    }
    record_counts = {
        f"records_{state}": F.count_if(starts_record[state]).over(split_window)
        for state in _STATES
    }
    return _compose_state_transitions(lines, split_window).withColumns(record_counts)


def _compute_split_offsets(lines: DataFrame) -> DataFrame:
    """Return each split's ``entry`` state, preceding record count (``before_in_file``) and position ``offset``.

    These windows process only one row per split, so their input is no larger than Spark's own task list.
    """
    summary_columns = [
        f"{name}_{state}" for name in ("after", "records") for state in _STATES
    ]
    splits = lines.groupBy("file", "split").agg(
        *[F.max_by(name, "place").alias(name) for name in summary_columns]
    )
    file_window = Window.partitionBy("file").orderBy("split")
    global_window = Window.orderBy("file", "split")
    splits = (
        _compose_state_transitions(splits, file_window)
        .withColumnRenamed("before_0", "entry")
        .withColumn("own", _select_by_entry_state("records"))
    )
    splits = splits.withColumn(
        "before_in_file", F.sum("own").over(file_window) - F.col("own")
    )
    header_count = F.count_if(F.expr("before_in_file = 0 AND own > 0")).over(
        global_window
    )
    offset = F.sum("own").over(global_window) - F.col("own") - header_count - 1
    return splits.select(
        "file", "split", "entry", "before_in_file", offset.alias("offset")
    )


def _compose_state_transitions(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace per-row ``after`` states with cumulative ones over ``window``, and add the ``before`` states.

    Each row preserves the state, toggles it, or resets it to a constant. The cumulative state therefore
    follows from the last reset and the parity of the toggles since then.
    """
    transitions = transitions.withColumn(
        "flips", F.count_if(F.expr("after_0 > after_1")).over(window)
    )
    transitions = transitions.withColumn(
        "base",
        F.last(F.expr("IF(after_0 = after_1, after_0 - flips, NULL)"), True).over(
            window
        ),
    )
    after_states = {
        f"after_{state}": F.expr(f"int(pmod(coalesce(base, {state}) + flips, 2))")
        for state in _STATES
    }
    before_states = {
        f"before_{state}": F.lag(f"after_{state}", 1, state).over(window)
        for state in _STATES
    }
    return (
        transitions.withColumns(after_states)
        .withColumns(before_states)
        .drop("flips", "base")
    )


def _select_by_entry_state(prefix: str) -> Column:
    return F.expr(f"IF(entry = {_INSIDE}, {prefix}_{_INSIDE}, {prefix}_{_OUTSIDE})")


def _is_blank() -> Column:
    return F.col("line").isin("", "\r")


def _parse_fields(record: Column) -> Column:
    stripped = F.when(
        record.endswith("\r"), F.left(record, F.char_length(record) - 1)
    ).otherwise(record)
    quoted_parts, unquoted_parts = (
        F.regexp_extract_all(
            F.concat(stripped, F.lit(",")), F.lit(rf"\G{_FIELD_PATTERN}"), group
        )
        for group in (1, 2)
    )
    return F.zip_with(
        quoted_parts,
        unquoted_parts,
        lambda quoted, unquoted: F.concat(
            F.replace(quoted, F.lit('""'), F.lit('"')), unquoted
        ),
    )
