import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lendlake.llm import jobs, token_counts
from lendlake.llm.token_counts import TokenCounter, count_merges, with_token_counts
from lendlake.llm.workers import read_tokenizer_file
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, load_sample_texts
from tests.support import rows_of

FRAGMENTS = [*"a \n\x85\x1c7²é数🙂𝒜", "the", "  ", "'s", "'LL", "<|endoftext|>", "<|"]


@pytest.fixture(scope="module")
def tokenizer_file(spark):
    return read_tokenizer_file(spark, "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def expected_count(tokenizer_file):
    tokenizer = Tokenizer.from_buffer(tokenizer_file)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_sample_corpus_token_counts_match_library(spark, sample_dir, expected_count):
    expected = [
        (len(text.encode()), count := expected_count(text), count > 512)
        for text in load_sample_texts(sample_dir)
    ]
    assert rows_of(
        jobs.token_counts(spark, sample_dir), "n_bytes", "n_tokens", "over_limit"
    ) == sorted(expected)


def test_edge_case_token_counts_match_library(spark, expected_count):
    texts = [*EDGE_CASE_TEXTS, " a" * 512, " a" * 513, " a" * 513]
    rows = with_token_counts(
        documents(spark, [(None, text) for text in texts])
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = expected_count(row.text)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (
            len((row.text or "").encode()),
            expected,
            expected > 512,
        )
        assert row.score == "extra"
    assert with_token_counts(documents(spark, [])).collect() == []


@settings(max_examples=400, deadline=None)
@given(
    text=st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=20).map(
        "".join
    )
)
def test_arbitrary_text_token_count_matches_library(
    tokenizer_file, expected_count, text
):
    assert TokenCounter.parse(tokenizer_file).count(text) == expected_count(text)


def test_token_count_matches_library_across_unicode_versions(
    tokenizer_file, expected_count, monkeypatch
):
    monkeypatch.setattr(token_counts, "SLICE_BYTES", 100)
    monkeypatch.setattr(token_counts, "_CACHED_PIECES", 100)
    code_points = [
        *range(0, 0xD800, 7),
        *range(0xE000, sys.maxunicode, 101),
        0x558,
        0xA7CE,
        0x11DE0,
        0x323B0,
    ]
    text = "".join(f"{chr(code_point)}'s " for code_point in code_points)
    assert TokenCounter.parse(tokenizer_file).count(text) == expected_count(text)


def test_bpe_merges_lowest_rank_first_then_leftmost():
    assert (
        count_merges(b"abcd", {(b"b", b"c"): 0, (b"a", b"b"): 1, (b"c", b"d"): 2}) == 1
    )
    assert count_merges(b"aaab", {(b"a", b"a"): 0, (b"a", b"b"): 1}) == 2
    assert count_merges(b"", {}) == 0


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        with_token_counts(documents(spark, []), "word_bpe_49k.json")
