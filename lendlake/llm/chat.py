r"""Chat formatting for training data, using only native Spark expressions.

Consecutive turns with the same role are merged into one block, with a delimiter between their texts::

    <turn>user<text>Is it in?<more>The second volume, I mean.</turn>
    <turn>assistant<text>Yes.</turn>

Within roles and texts, a ``<`` that starts a marker or precedes a backslash is escaped as ``<\``.
Nothing else is modified. This prevents marker injection and lets ``parse_turns`` recover every turn exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.columns import ColumnOrName, as_column
from lendlake.llm.expressions import group_consecutive, text_or_empty
from lendlake.operators.ordering import assign_dense_ids
from lendlake.settings import require_count
from lendlake.sources.workspace import materialize

OPEN, TEXT, MORE, CLOSE = MARKERS = ("<turn>", "<text>", "<more>", "</turn>")

_BLOCK_END = CLOSE + "\n"
_TURN_ORDER = ("unnumbered", "turn", "role")
_NEEDS_ESCAPE = r"<(?=\\|" + "|".join(marker[1:] for marker in MARKERS) + ")"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _NEEDS_ESCAPE, r"<\\")


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def format_chats(
    turns: DataFrame, trained_role: str = "assistant", turns_per_part: int = 1024
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training text with loss spans.

    Returns ``formatted``, ``loss_spans`` and ``is_whole`` per ``conv_id`` and ``part``. The loss spans give the
    0-based ``start`` and the ``length``, in code points, of each ``trained_role`` text in ``formatted``. A part
    holds at most ``turns_per_part`` rows, so a very long conversation is never collected into a single row.
    Parts are numbered from 0 and concatenate to the same text regardless of part size, because blocks
    continue across part boundaries. ``is_whole`` is true if the conversation has only one part.

    Null roles and texts are treated as empty, and long texts are not truncated. Null turn numbers sort last.
    Rows with the same turn number are all kept, ordered by role and text. Rows with a null ``conv_id`` form
    one conversation. Other columns are ignored, and empty input returns an empty result.
    """
    require_count("turns_per_part", turns_per_part)
    content_cols = [text_or_empty(name).alias(name) for name in ("role", "text")]
    assigned_df = _assign_turns_to_parts(
        turns.select(
            "conv_id", F.isnull("turn").alias("unnumbered"), "turn", *content_cols
        ),
        turns_per_part,
    )
    blocks = group_consecutive(
        F.sort_array(F.collect_list(F.struct("side", *_TURN_ORDER, "text"))),
        lambda turn: turn["role"],
    )
    segments = F.flatten(
        F.transform(blocks, lambda block: _build_block_segments(block, trained_role))
    ).alias("pieces")
    parts_df = assigned_df.groupBy("conv_id", "part").agg(
        segments, F.bool_and(F.col("side") == 0).alias("is_whole")
    )
    formatted = F.array_join("pieces.text", "")
    spans = _compute_loss_spans(F.col("pieces"))
    return parts_df.filter(F.size("pieces") > 0).select(
        "conv_id",
        "part",
        formatted.alias("formatted"),
        spans.alias("loss_spans"),
        "is_whole",
    )


def digest_chats(parts_df: DataFrame) -> DataFrame:
    """Parse ``format_chats`` output and compute checksums per ``conv_id`` for validation against the source.

    ``turns_sha256`` hashes the role and text of all ``n_turns`` turns, each followed by a newline. ``loss_sha256``
    hashes the ``loss_chars`` unescaped code points under the loss mask. ``formatted_chars`` is the output length.
    Partial SHA-256 digests cannot be merged, so a multi-part conversation is concatenated in a single task.
    """
    text_cols = ("formatted", "masked")
    parts_df = parts_df.withColumn(
        "masked", F.array_join(extract_loss_masked_texts("formatted", "loss_spans"), "")
    )
    sorted_parts = F.sort_array(F.collect_list(F.struct("part", *text_cols)))
    merged_df = (
        parts_df.filter("NOT is_whole")
        .groupBy("conv_id")
        .agg(*[F.array_join(sorted_parts[name], "") for name in text_cols])
    )
    lines = F.transform(
        parse_turns("formatted"),
        lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit("")),
    )
    chats_df = (
        parts_df.filter("is_whole")
        .select("conv_id", *text_cols)
        .union(merged_df)
        .withColumn("lines", lines)
    )
    return chats_df.select(
        "conv_id",
        F.size("lines").cast("long").alias("n_turns"),
        F.sha2(F.array_join("lines", ""), 256).alias("turns_sha256"),
        F.char_length("masked").cast("long").alias("loss_chars"),
        F.sha2("masked", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )


def parse_turns(formatted: ColumnOrName) -> Column:
    """Parse a complete formatted conversation into an array of its original ``role`` and ``text`` structs."""

    def parse_block(block_fields: Column) -> Column:
        role = unescape(block_fields[0]).alias("role")
        return F.transform(
            F.split(block_fields[1], MORE),
            lambda text: F.struct(role, unescape(text).alias("text")),
        )

    blocks = F.filter(F.split(formatted, _BLOCK_END), lambda block: block != "")
    role_and_texts = F.transform(
        blocks, lambda block: F.split(F.substr(block, F.lit(len(OPEN) + 1)), TEXT)
    )
    return F.flatten(F.transform(role_and_texts, parse_block))


def extract_loss_masked_texts(
    formatted: ColumnOrName, loss_spans: ColumnOrName
) -> Column:
    """Return the unescaped texts covered by the loss spans, in order."""
    formatted = as_column(formatted)
    return F.transform(
        loss_spans,
        lambda span: unescape(formatted.substr(span["start"] + 1, span["length"])),
    )


def _assign_turns_to_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign each turn to a ``part`` with ``side`` 0, adding the roles before and after each part as ``side`` -1 and 1."""
    turn_counts_df = turns.groupBy(F.col("conv_id").alias("long_id")).count()
    long_ids_df = materialize(
        turn_counts_df.filter(F.col("count") > turns_per_part).drop("count")
    )
    join_condition = F.col("conv_id").eqNullSafe(F.col("long_id"))
    # A short conversation fits in part 0 regardless of turn order, so its rows do not need numbering.
    short_df = turns.join(long_ids_df, join_condition, "left_anti").selectExpr(
        "*", "0L AS part", "0 AS side"
    )

    long_df = turns.join(long_ids_df, join_condition, "left_semi").withColumn(
        "opening", F.substring("text", 1, 32)
    )
    numbered_df = assign_dense_ids(
        long_df,
        [*_TURN_ORDER, "opening"],
        "place",
        ["conv_id"],
        after=-1,
        then=["text"],
    )
    exploded_df = numbered_df.withColumn(
        "side", F.explode(F.lit([-1, 0, 1]))
    ).withColumns(
        {
            "part": F.expr(f"(place - side) DIV {turns_per_part}"),
            "text": F.expr("IF(side = 0, text, '')"),
        }
    )
    return short_df.union(
        exploded_df.filter(
            f"side = 0 OR place >= side AND part <> place DIV {turns_per_part}"
        ).select(*short_df.columns)
    )


def _build_block_segments(block: Column, trained_role: str) -> Column:
    """Return the markers and escaped texts of a block's ``side`` 0 turns in order, each with a ``trained`` flag."""

    def make_segment(text: Column, trained: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), F.lit(trained).alias("trained"))

    def build_turn_segments(turn: Column, index: Column) -> Column:
        prefix = F.when(
            index == 0, F.concat(F.lit(OPEN), escape(turn["role"]), F.lit(TEXT))
        ).otherwise(MORE)
        suffix = F.when(index == F.size(block) - 1, _BLOCK_END).otherwise("")
        text_segment = make_segment(escape(turn["text"]), turn["role"] == trained_role)
        return F.when(
            turn["side"] == 0,
            F.array(make_segment(prefix), text_segment, make_segment(suffix)),
        ).otherwise(F.array())

    return F.flatten(F.transform(block, build_turn_segments))


def _compute_loss_spans(segments: Column) -> Column:
    def accumulate_spans(acc: Column, segment: Column) -> Column:
        length = F.char_length(segment["text"])
        span = F.array(F.struct(acc["end"].alias("start"), length.alias("length")))
        spans = F.when(segment["trained"], F.concat(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return F.struct((acc["end"] + length).alias("end"), spans.alias("spans"))

    initial = F.struct(
        F.lit(0).alias("end"),
        F.array().cast("array<struct<start: int, length: int>>").alias("spans"),
    )
    return F.aggregate(segments, initial, accumulate_spans, lambda acc: acc["spans"])
