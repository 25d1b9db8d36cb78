"""Test that checkpoints are equivalent to the history they summarize, regardless of how they were created."""

from datetime import timedelta

from lendlake import OutputFolder
from lendlake.operators.levels import get_deltas_before
from lendlake.plans import circulation
from lendlake.plans.sql import load_sql_definitions
from lendlake.settings import EXPORTED_AT, Period
from lendlake.sources.checkpoints import LevelCheckpoints
from lendlake.sources.tables import read_tables
from tests.support import (
    assert_matches_sql,
    book,
    day,
    hold,
    loan,
    request,
    rows_of,
    write_database,
)


def test_incremental_checkpoints_match_full_run(spark, messy_dir, out_dir):
    circulation.checkpoint_levels(spark, messy_dir, out_dir, Period(kept_ratio=0.4))
    levels_df = circulation.checkpoint_levels(spark, messy_dir, out_dir)
    assert_matches_sql(
        levels_df, load_sql_definitions()["checkpoint_levels"], messy_dir
    )


def test_classify_day_does_not_need_history_before_checkpoint(
    spark, sample_dir, tmp_path, out_dir
):
    table_names = ("desk_events", "books", "loans", "queues")
    cutoff = EXPORTED_AT - timedelta(days=3)
    events_df, books_df, loans_df, queues_df = read_tables(
        spark, sample_dir, *table_names
    )
    checkpoints = LevelCheckpoints(OutputFolder(spark, out_dir))
    checkpoints.take([cutoff.date()], loans_df, queues_df)

    changed_since = "greatest({0}_start, {0}_end) >= TIMESTAMP_NTZ '{1}'"
    recent_dfs = loans_df.filter(
        changed_since.format("loan", cutoff)
    ), queues_df.filter(changed_since.format("queue", cutoff))
    assert recent_dfs[0].count() < loans_df.count() / 20
    recent_dir = write_database(
        tmp_path / "recent",
        dict(zip(table_names, map(rows_of, (events_df, books_df, *recent_dfs)))),
    )
    classified_df = circulation.classify_day(spark, recent_dir, out_dir)
    assert_matches_sql(
        classified_df, load_sql_definitions()["classify_day"], sample_dir
    )
    assert classified_df.select("status").distinct().count() >= 3


def test_checkpoint_time_filter_is_pushed_down_to_both_scans(
    spark, messy_dir, out_dir, capsys
):
    tables = read_tables(spark, messy_dir, "loans", "queues")
    checkpoints = LevelCheckpoints(OutputFolder(spark, out_dir))
    checkpoints.take([day(9).date()], *tables)
    assert checkpoints.latest(day(8).date()) is None
    get_deltas_before(day(20), *tables, checkpoints.latest(day(19).date())).explain(
        "formatted"
    )
    pushed_filters = "".join(
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PushedFilters")
    )
    assert all(
        f"GreaterThanOrEqual({prefix}_{suffix}," in pushed_filters
        for prefix in ("loan", "queue")
        for suffix in ("start", "end")
    )


def test_midnight_belongs_to_new_day_and_recompute_applies_corrections(
    spark, tmp_path, out_dir
):
    def write_export(name: str, *loans: tuple) -> str:
        requests = [request(1, 1, 1, 5), request(2, 1, 1, 5.5), request(3, 1, 1, 6)]
        tables = {
            "books": [book(1, 3)],
            "loans": loans,
            "queues": [hold(1, 1, 1, 5)],
            "desk_events": requests,
        }
        return write_database(tmp_path / name, tables)

    classified_df = circulation.classify_day(
        spark, write_export("first", loan(1, 1, 1, 0, 5)), out_dir, day(5)
    )
    assert rows_of(classified_df) == [(1, 1, 0, 2, "loaned"), (2, 0, 1, 3, "loaned")]
    corrected_dir = write_export("corrected", loan(1, 1, 1, 0, 4))
    levels_df = circulation.checkpoint_levels(
        spark, corrected_dir, out_dir, Period(horizon_days=4), every_days=3, again=True
    )
    assert rows_of(levels_df) == [
        (day(3).date(), "book", 1, 1, 0),
        (day(3).date(), "user", 1, 1, 0),
    ]
