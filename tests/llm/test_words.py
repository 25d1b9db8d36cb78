import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from lendlake.llm import workers
from lendlake.llm.expressions import repeat_rows
from lendlake.llm.words import TokenizedTexts
from tests.llm.corpus import split_words


@given(st.lists(st.text("ab\x00é \n\x0b\x1c", max_size=40), min_size=1))
def test_hashes_are_equal_iff_words_are_equal(texts):
    tokens = TokenizedTexts.of(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert [
        tokens.data[start:end].tobytes().decode()
        for start, end in zip(tokens.starts, tokens.ends)
    ] == expected
    assert list(tokens.bounds[1:] - tokens.bounds[:-1]) == [
        len(split_words(text)) for text in texts
    ]
    hashes = tokens.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_slices_cover_each_value_once_without_splitting_it():
    values = ["ab", None, "c" * 9, "", "def", "g"]
    slices = [
        chunk.to_pylist() for chunk in workers.iter_slices(pa.array(values), size=4)
    ]
    assert len(slices) > 1 and sum(slices, []) == values
    assert not list(workers.iter_slices(pa.array([], pa.string())))


def test_repeat_rows_handles_counts_larger_than_one_array(spark):
    repeated_df = repeat_rows(
        spark.sql("VALUES (0L), (1L), (70000L) AS t(times)"), "times", "nth"
    )
    index_sums_df = repeated_df.groupBy("times").agg({"nth": "sum"})
    assert dict(index_sums_df.collect()) == {1: 0, 70_000: sum(range(70_000))}
