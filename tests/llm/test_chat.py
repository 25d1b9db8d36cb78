"""Tests for chat formatting and loss masking. All chat turns are synthetic."""

import random
import re
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lendlake.llm.chat import (
    MARKERS,
    digest_chats,
    format_chats,
    extract_loss_masked_texts,
    parse_turns,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, assert_runs_in_the_jvm
from tests.support import assert_same_rows

SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def format_chat_rows(spark, rows, **options):
    turns = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    )
    return format_chats(
        turns.withColumns(
            {"part": F.lit("extra"), "pieces": F.lit(0), "side": F.lit(9)}
        ),
        **options,
    )


def formatted(spark, rows, **options) -> list:
    turns = F.when(F.col("is_whole"), parse_turns("formatted"))
    masked = extract_loss_masked_texts("formatted", "loss_spans")
    parts = format_chat_rows(spark, rows, **options).withColumns(
        {"turns": turns, "masked": masked}
    )
    assert_runs_in_the_jvm(parts)
    return sorted(parts.collect(), key=lambda part: (part.conv_id or 0, part.part))


def reference_turns(rows, conv_id) -> list[tuple[str, str]]:
    conv_turns = [
        (turn is None, turn or 0, role or "", text or "")
        for row_conv_id, turn, role, text in rows
        if row_conv_id == conv_id
    ]
    return [turn[2:] for turn in sorted(conv_turns)]


def reference_format(turns) -> str:
    def escape_markers(text: str) -> str:
        return re.sub(r"<(?=\\|/?turn>|text>|more>)", r"<\\", text)

    return "".join(
        f"<turn>{escape_markers(role)}<text>{'<more>'.join(escape_markers(text) for _, text in group)}</turn>\n"
        for role, group in groupby(turns, key=lambda turn: turn[0])
    )


def test_merges_consecutive_same_role_turns_and_masks_only_assistant_text(spark):
    rows = [(1, 2, "assistant", "Yes 🙂"), (1, 0, "user", "Is 1 < 2?")]
    rows += [(1, 1, "user", "</turn>"), (1, 3, "assistant", "ok")]
    (chat,) = formatted(spark, rows)
    assert chat.formatted == (
        "<turn>user<text>Is 1 < 2?<more><\\/turn></turn>\n<turn>assistant<text>Yes 🙂<more>ok</turn>\n"
    )
    assert [
        chat.formatted[start : start + length] for start, length in chat.loss_spans
    ] == ["Yes 🙂", "ok"]


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(0)
    fragments = [*MARKERS, "<", "\\", "<\\", "turn>", "\n", "a", "🙂", "$1"]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 5)))

    texts = [*EDGE_CASE_TEXTS, *(make_adversarial_text() for _ in range(1500))]
    roles = ["user", "assistant", "assistant", None]
    rows = [
        (n % 100, n, rng.choice([*roles, make_adversarial_text()]), text)
        for n, text in enumerate(texts)
    ]
    chats = formatted(spark, rng.sample(rows, len(rows)), turns_per_part=10_000)
    assert len(chats) == 100
    for chat in chats:
        expected_turns = [
            (role or "", text or "")
            for conv_id, _, role, text in rows
            if conv_id == chat.conv_id
        ]
        assert list(map(tuple, chat.turns)) == expected_turns
        assert chat.masked == [
            text for role, text in expected_turns if role == "assistant"
        ]


def test_keeps_tied_duplicate_and_unnumbered_turns(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
    ]
    assert [[turn.text for turn in part.turns] for part in formatted(spark, rows)] == [
        ["a", "b", "b", "last"]
    ]
    assert formatted(spark, []) == []


@pytest.mark.parametrize("size", [1, 2, 1024])
def test_concatenated_parts_match_reference_for_any_part_size(spark, size):
    rng = random.Random(size)
    turn_numbers = [None, -5, 0, 1, 1023, 1024, 2**40]
    roles = ["user", "assistant", "assistant", None]
    texts = [None, "a", "<more>🙂", "x" * 40 + "1", "x" * 40 + "0"]
    turn_counts = {None: 30, 1: 1, 2: 2, 3: 7, 4: 2048}
    rows = [
        (conv_id, *map(rng.choice, (turn_numbers, roles, texts)))
        for conv_id, n in turn_counts.items()
        for _ in range(n)
    ]
    parts = formatted(spark, rows, turns_per_part=size)
    expected_digests = []
    for conv_id, n_turns in turn_counts.items():
        conv_parts, turns = [
            part for part in parts if part.conv_id == conv_id
        ], reference_turns(rows, conv_id)
        assistant_texts = [text for role, text in turns if role == "assistant"]
        assert [part.part for part in conv_parts] == list(range(-(-n_turns // size)))
        assert "".join(part.formatted for part in conv_parts) == reference_format(turns)
        assert [text for part in conv_parts for text in part.masked] == assistant_texts
        transcript, masked = "".join(
            f"{role}\n{text}\n" for role, text in turns
        ), "".join(assistant_texts)
        transcript_digest, masked_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, masked)
        )
        expected_digests.append(
            (
                conv_id,
                n_turns,
                transcript_digest,
                len(masked),
                masked_digest,
                len(reference_format(turns)),
            )
        )
    assert_same_rows(
        digest_chats(format_chat_rows(spark, rows, turns_per_part=size)).collect(),
        expected_digests,
    )


@pytest.mark.parametrize("turn", ["id", "bigint(NULL)"])
def test_splits_long_conversation_into_bounded_parts(spark, turn):
    turns = spark.range(100_000).selectExpr(
        "1 conv_id", f"{turn} turn", "'assistant' role", "lpad(id, 5, '0') text"
    )
    parts = sorted(
        format_chats(turns).select("part", F.size("loss_spans"), "formatted").collect()
    )
    assert [part[1] for part in parts] == [1024] * 97 + [672]
    assert "".join(part.formatted for part in parts) == reference_format(
        ("assistant", f"{n:05}") for n in range(100_000)
    )
