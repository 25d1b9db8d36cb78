import random
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from lendlake.llm import jobs, sentencepiece_codec
from lendlake.llm.sentencepiece_codec import (
    DEFAULT_MODEL,
    SentencePieceCodec,
    decode_ids,
    encode_texts,
)
from lendlake.llm.sentencepiece_model import PieceType, SentencePieceModel
from lendlake.llm.workers import read_tokenizer_file
from tests.llm.corpus import EDGE_CASE_TEXTS, documents

FRAGMENTS = [*"a \n\t▁=-.7é数🙂", "aa", "the", " " * 7, "<s>", "<unk>", "<0x41>"]


@pytest.fixture(scope="module")
def model_file(spark):
    return read_tokenizer_file(spark, DEFAULT_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_proto=model_file)


@pytest.fixture(scope="module")
def codec(model_file):
    return SentencePieceCodec(model_file)


def build_unigram_model(byte_fallback: bool) -> bytes:
    """Build a serialized unigram model protobuf with synthetic pieces and scores."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    rng = random.Random(0)
    pieces = [
        ("<unk>", 0, PieceType.UNKNOWN),
        ("<s>", 0, PieceType.CONTROL),
        ("</s>", 0, PieceType.CONTROL),
    ]
    pieces += [("[x]", 0, PieceType.USER_DEFINED)]
    pieces += [
        (f"<0x{byte:02X}>", 0, PieceType.BYTE) for byte in range(256 * byte_fallback)
    ]
    subwords = ["▁", *"abc<>s", "ab", "bc", "abc", "▁a", "▁ab", "cab"]
    pieces += [(text, -rng.uniform(1, 6), PieceType.NORMAL) for text in subwords]
    serialized_pieces = [
        encode_field(1, text.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for text, score, piece_type in pieces
    ]
    trainer_spec = bytes([0x18, 1, 0x98, 0x02, byte_fallback])
    return (
        b"".join(encode_field(1, piece) for piece in serialized_pieces)
        + encode_field(2, trainer_spec)
        + encode_field(3, encode_field(1, b"identity"))
    )


def test_sample_corpus_encoding_matches_library(spark, sample_dir, library):
    texts = dict(
        jobs.read_corpus_table(spark, sample_dir).select("doc_id", "text").collect()
    )
    rows = jobs.sentencepiece_ids(spark, sample_dir).collect()
    assert {row.doc_id: row.ids for row in rows} == {
        doc_id: library.encode(text) for doc_id, text in texts.items()
    }
    assert all(
        row.parity and row.round_trip and row.n_tokens == len(row.ids) for row in rows
    )


def test_edge_case_rows_round_trip(spark, library):
    texts = [*EDGE_CASE_TEXTS, "one", "a▁b"]
    rows = decode_ids(
        encode_texts(documents(spark, [(None, text) for text in texts]))
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = row.text or ""
        assert (row.ids, row.parity, row.score) == (library.encode(text), True, "extra")
        assert (row.decoded, row.round_trip) == (
            text.replace("▁", " "),
            "▁" not in text,
        )
    assert decode_ids(encode_texts(documents(spark, []))).collect() == []


def test_decode_handles_special_and_invalid_ids(spark, library):
    valid_ids = [[], [1, *library.encode("a b"), 2], [3 + 0xC3]]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in [*valid_ids, None, [None], [-1], [32_000]]],
        "ids array<bigint>",
    )
    assert [row.decoded for row in decode_ids(ids_df.coalesce(1)).collect()] == [
        "",
        "a b",
        "\ufffd",
        *[None] * 4,
    ]


@settings(max_examples=400, deadline=None)
@given(
    text=st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30).map(
        "".join
    )
)
def test_arbitrary_text_encoding_and_decoding_match_library(codec, library, text):
    ids, parity = codec.encode([text])
    assert (ids.to_pylist(), parity) == ([library.encode(text)], [True])
    assert codec.decode(ids) == [library.decode(library.encode(text))]


def test_repeated_character_encoding_matches_library_when_cache_is_full(
    codec, library, monkeypatch
):
    monkeypatch.setattr(sentencepiece_codec, "_CACHE_BYTES", 1000)
    for character in " -=*.a_/#0":
        texts = [
            f"{prefix}{character * count}x"
            for count in range(80)
            for prefix in ("", "y", "y ")
        ]
        assert codec.encode(texts)[0].to_pylist() == library.encode(texts)


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_unigram_model_with_whitespace_normalization_matches_library(byte_fallback):
    rng = random.Random(1)
    model = build_unigram_model(byte_fallback)
    texts = [
        "".join(rng.choices([*"aabbcc  é", "[x]", "<s>"], k=rng.randrange(25)))
        for _ in range(500)
    ]
    codec = SentencePieceCodec(model)
    library = SentencePieceProcessor(model_proto=model)
    ids, parity = codec.encode(texts)
    assert ids.to_pylist() == library.encode(texts) and all(parity)
    assert codec.decode(ids) == [library.decode(library.encode(text)) for text in texts]


@pytest.mark.parametrize("rules", ["nmt_nfkc", "nfkc_cf"])
def test_character_map_normalization_matches_library(rules):
    model = (
        build_unigram_model(byte_fallback=True)
        + SentencePieceNormalizer(rule_name=rules).serialized_model_proto()
    )
    combining_chars = "\u0301\u0308\u0323\uff9e\u1161\u11a8"
    fragments = [
        *"abcABe  \t\r\n\xa0\u200b\u3000ａＢ①ﬁé™ｶᄀ𝐀🙂",
        *combining_chars,
        "[x]",
    ]
    rng = random.Random(2)
    texts = [
        "ｶﾞ",
        *("".join(rng.choices(fragments, k=rng.randrange(15))) for _ in range(3000)),
    ]
    ids, parity = SentencePieceCodec(model).encode(texts)
    assert ids.to_pylist() == SentencePieceProcessor(model_proto=model).encode(
        texts
    ) and all(parity)


def test_parity_check_flags_tokenizer_mismatch(model_file):
    codec = SentencePieceCodec(model_file)
    codec._encoder.add_tokens(["zebra"])
    assert codec.encode(["a horse", "a zebra", "zebra again"])[1] == [
        True,
        False,
        False,
    ]


def test_rejects_malformed_or_unsupported_model_files(model_file):
    word_model = model_file + b"\x12\x02\x18\x03"
    for content in (model_file[:1001], b"{}", word_model):
        with pytest.raises(ValueError):
            SentencePieceModel.parse(content)
