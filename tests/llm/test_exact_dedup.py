from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from lendlake.llm import jobs
from lendlake.llm.exact_dedup import (
    History,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from lendlake.llm.perfect_hash import PerfectHash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    assert_runs_in_the_jvm,
    documents,
    lower_ascii,
)
from tests.support import rows_of


@pytest.mark.parametrize("count", [0, 1, 2, 20_000])
def test_perfect_hash_is_collision_free_minimal_and_compact(count):
    keys, unknown_keys = np.random.default_rng(count).integers(
        2**64, size=(2, count, 4), dtype=np.uint64
    )
    keys[:, :3] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert all(-1 <= slot < count for slot in perfect_hash.slots(unknown_keys))
    assert 8 * len(perfect_hash.bitmap) <= 3.5 * count + 32


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 4), np.uint64))


def test_job_matches_reference_sql(spark, sample_dir):
    assert_matches_corpus_sql(
        jobs.exact_duplicates(spark, sample_dir), jobs.EXACT_DUPLICATES_SQL, sample_dir
    )


def test_deduplicates_edge_case_rows_to_one_row_per_text(spark, as_if_large):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, EDGE_CASE_TEXTS[-1].upper()),
        (21, EDGE_CASE_TEXTS[-1] + "!"),
        (22, "É"),
        (23, "é"),
    ]
    rows += [
        (30, "Twice"),
        (30, "twice"),
        (-4, "TWICE"),
        (None, "twice"),
        (30, "other text"),
        (None, "no id"),
    ] * 2
    docs = documents(spark, rows)

    expected = Counter()
    for text in {lower_ascii(text) for _, text in rows}:
        ids = [doc_id for doc_id, doc_text in rows if lower_ascii(doc_text) == text]
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        digest = sha256(text.encode()).hexdigest()
        expected.update(
            (doc_id, keep_id, len(ids), n == ids.index(keep_id), digest)
            for n, doc_id in enumerate(ids)
        )
    assert Counter(rows_of(mark_exact_duplicates(docs))) == expected

    deduped = drop_exact_duplicates(docs)
    assert deduped.columns == docs.columns
    assert Counter(rows_of(deduped, "doc_id", "digest")) == Counter(
        (row[0], "extra") for row in expected if row[3]
    )


def test_saved_history_only_matches_texts_that_still_exist(spark, out_dir):
    history_rows = [(n, f"text {n}") for n in range(60)]
    History.build(documents(spark, history_rows), keys_per_shard=8).index.write.parquet(
        out_dir
    )
    modified_history = documents(spark, [(0, "rewritten"), *history_rows[2:]])
    batch = [
        (100, "text 0"),
        (101, "text 1"),
        (102, "TEXT 2"),
        (103, "text 2"),
        (104, "new"),
        (105, "New"),
    ]

    marked = mark_exact_duplicates(
        documents(spark, batch), History(modified_history, spark.read.parquet(out_dir))
    )
    assert rows_of(marked, "doc_id", "keep_id", "kept") == [
        (100, 100, True),
        (101, 101, True),
        (102, 2, False),
        (103, 2, False),
        (104, 105, False),
        (105, 105, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(documents(spark, [])).collect() == []


def test_drop_exact_duplicates_runs_without_python_udfs(spark, sample_dir):
    docs = jobs.read_corpus_table(spark, sample_dir)
    deduped = drop_exact_duplicates(docs)
    assert_runs_in_the_jvm(deduped)
    expected_by_text = {lower_ascii(row.text): row for row in sorted(docs.collect())}
    assert sorted(deduped.collect()) == sorted(expected_by_text.values())


def test_breaks_ties_by_json_sort_order(spark):
    rows = [(1, "same", source) for source in "dbac"] + [(0, "same", "")]
    assert rows_of(
        drop_exact_duplicates(documents(spark, rows, partitions=3)), "doc_id", "source"
    ) == [(1, "a")]
