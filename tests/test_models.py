"""Test that models beat their baselines on held-out data, avoid data leakage and handle messy rows."""

import math
from datetime import date, datetime

import numpy as np
import pytest

from lendlake import OutputFolder, read_table
from lendlake.models import categories, demand, full_term, hold_wait
from lendlake.models.common import load_model
from lendlake.operators.history import snapshot_as_of
from lendlake.plans import predictions
from lendlake.schema import BOOKS
from tests.messy import generate_messy_database
from tests.support import (
    TICK,
    book,
    day,
    connect_duckdb,
    make_df,
    rows_of,
    write_database,
)

MESSY_DATABASE = generate_messy_database(seed=1)


def query_metrics(data_dir: str, predicted_df, sql: str) -> tuple:
    """Run a DuckDB query over the input tables and the ``predicted`` view, and return the first row."""
    with connect_duckdb(data_dir) as connection:
        connection.register("predicted", predicted_df.toArrow())
        return connection.sql(sql).fetchall()[0]


def test_recommendations_beat_popularity_baseline(spark, sample_dir, out_dir):
    hits_sql = """
        WITH earlier AS (SELECT DISTINCT user_id, book_id FROM loans WHERE loan_start < '2015-10-01'),
        later AS (SELECT user_id, book_id FROM loans WHERE loan_start >= '2015-10-01'),
        chart AS (SELECT book_id, count(*) AS n FROM earlier SEMI JOIN books USING (book_id) GROUP BY 1),
        baseline AS (
            SELECT * FROM (FROM (SELECT DISTINCT user_id FROM earlier), chart)
            ANTI JOIN earlier USING (user_id, book_id)
            QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, book_id) <= 10)
        SELECT (SELECT count(*) FROM predicted SEMI JOIN later USING (user_id, book_id)),
               (SELECT count(*) FROM baseline SEMI JOIN later USING (user_id, book_id))"""
    model_hits, baseline_hits = query_metrics(
        sample_dir, predictions.recommend_books(spark, sample_dir, out_dir), hits_sql
    )
    assert model_hits > 1.25 * baseline_hits
    assert OutputFolder(spark, out_dir).marks["recommender:metrics"] == {
        "model_hits": model_hits,
        "baseline_hits": baseline_hits,
    }


def test_recommendations_fill_top_k_with_unread_books_and_ignore_future_loans(
    spark, messy_dir, tmp_path
):
    train_loans = [
        row for row in MESSY_DATABASE["loans"] if row[4] < datetime(2015, 10, 1)
    ]
    recommendations = rows_of(predictions.recommend_books(spark, messy_dir))
    train_only_dir = write_database(tmp_path, {**MESSY_DATABASE, "loans": train_loans})
    assert recommendations == rows_of(
        predictions.recommend_books(spark, train_only_dir)
    )

    candidates = {row[1] for row in train_loans} & {
        row[0] for row in MESSY_DATABASE["books"]
    }
    assert {row[0] for row in recommendations} <= {row[2] for row in train_loans}
    for user_id in {row[2] for row in train_loans}:
        unread = candidates - {row[1] for row in train_loans if row[2] == user_id}
        user_recs = [row for row in recommendations if row[0] == user_id]
        assert [row[1] for row in user_recs] == list(range(1, min(10, len(unread)) + 1))
        assert len({row[2] for row in user_recs} & unread) == len(user_recs)
        assert [row[3] for row in user_recs] == sorted(
            (row[3] for row in user_recs), reverse=True
        )


def test_hold_wait_beats_median_baseline_and_saved_model_reproduces_predictions(
    spark, sample_dir, out_dir
):
    mae_sql = """
        WITH waits AS (SELECT *, epoch(queue_end - queue_start) / 3600 AS waited FROM queues WHERE waited >= 0)
        SELECT avg(abs(waited - predicted_hours)),
               avg(abs(waited - (SELECT median(waited) FROM waits WHERE queue_end < '2015-09-01')))
        FROM predicted JOIN waits USING (queue_id)"""
    predicted_df = predictions.predict_hold_wait(spark, sample_dir, out_dir)
    model_mae, baseline_mae = query_metrics(sample_dir, predicted_df, mae_sql)
    assert model_mae <= 0.6 * baseline_mae

    output = OutputFolder(spark, out_dir)
    assert output.marks["hold_wait:metrics"]["model_error_hours"] == pytest.approx(
        model_mae
    )
    features_df = hold_wait.build_hold_features(
        *[read_table(spark, sample_dir, name) for name in ("queues", "loans", "books")]
    )
    rescored_df = hold_wait.predict(load_model(output, "hold_wait"), features_df)
    assert set(rows_of(predicted_df)) < set(
        rows_of(rescored_df, "queue_id", "predicted_hours")
    )


def test_full_term_model_meets_auc_threshold(spark, sample_dir, out_dir):
    auc_sql = """
        WITH judged AS (
            SELECT probability, loan_end >= loan_start + INTERVAL 14 DAY AS kept
            FROM predicted JOIN loans USING (loan_id) WHERE loan_start < '2015-11-11')
        SELECT avg((sign(a.probability - b.probability) + 1) / 2) FROM judged a, judged b WHERE a.kept AND NOT b.kept"""
    predicted_df = predictions.predict_full_term_loans(spark, sample_dir, out_dir)
    saved_model = load_model(OutputFolder(spark, out_dir), "full_term")
    rescored_df = saved_model.transform(
        full_term.build_loan_features(read_table(spark, sample_dir, "loans"))
    )
    assert set(rows_of(predicted_df)) < set(
        rows_of(rescored_df, "loan_id", "probability")
    )
    (exact_auc,) = query_metrics(sample_dir, predicted_df, auc_sql)
    assert exact_auc >= 0.8
    assert OutputFolder(spark, out_dir).marks["full_term:metrics"][
        "area_under_roc"
    ] == pytest.approx(exact_auc, abs=0.002)


def test_features_are_point_in_time_correct(spark, messy_dir):
    """Features computed from the full history match those from a snapshot taken just before the row's start time."""
    queues_df, loans_df, books_df = (
        read_table(spark, messy_dir, name) for name in ("queues", "loans", "books")
    )
    cutoff = min(
        {row[1] for row in MESSY_DATABASE["queues"]}
        & {row[4] for row in MESSY_DATABASE["loans"] if row[4] > day(318)}
    )

    def filter_at_cutoff(df, start_col):
        return df.where(f"{start_col} = TIMESTAMP_NTZ '{cutoff}'")

    def build_snapshot(df, start_col, end_col):
        new_rows_df = filter_at_cutoff(df, start_col).drop(end_col)
        return snapshot_as_of(df, start_col, end_col, cutoff - TICK).unionByName(
            new_rows_df, allowMissingColumns=True
        )

    snapshots = build_snapshot(queues_df, "queue_start", "queue_end"), build_snapshot(
        loans_df, "loan_start", "loan_end"
    )
    features = [
        rows_of(
            filter_at_cutoff(
                hold_wait.build_hold_features(*tables, books_df), "queue_start"
            ).drop("queue_end", "hours")
        )
        + rows_of(
            filter_at_cutoff(
                full_term.build_loan_features(tables[1]), "loan_start"
            ).drop("loan_end", "label")
        )
        for tables in (snapshots, (queues_df, loans_df))
    ]
    assert features[0] and features[0] == features[1]


def test_forecast_beats_trailing_mean_baseline(spark, data_root, out_dir):
    error_sql = """
        WITH demand AS (
            SELECT category_id, ts::DATE AS day, count(DISTINCT event_id) AS n
            FROM desk_events JOIN books USING (book_id) WHERE kind = 'request' GROUP BY 1, 2),
        recent AS (SELECT category_id, sum(n) / 28 AS mean FROM demand
                   WHERE day BETWEEN '2015-11-06' AND '2015-12-03' GROUP BY 1)
        SELECT sum(abs(coalesce(n, 0) - forecast)), sum(abs(coalesce(n, 0) - coalesce(mean, 0)))
        FROM predicted LEFT JOIN demand USING (category_id, day) LEFT JOIN recent USING (category_id)"""
    data_dir = str(data_root / "sf0.1")
    model_error, baseline_error = query_metrics(
        data_dir,
        predictions.forecast_category_demand(spark, data_dir, out_dir),
        error_sql,
    )
    assert model_error <= 0.7 * baseline_error
    metrics = OutputFolder(spark, out_dir).marks["demand:metrics"]
    assert (metrics["model_error"], metrics["baseline_error"]) == pytest.approx(
        (model_error, baseline_error)
    )


def test_forecast_covers_all_categories_and_ignores_future_events(
    spark, messy_dir, tmp_path
):
    train_events = [
        row
        for row in MESSY_DATABASE["desk_events"]
        if row[2] and row[2] < datetime(2015, 11, 20)
    ]
    forecasts = [
        rows_of(
            predictions.forecast_category_demand(
                spark, data_dir, first_day=date(2015, 11, 20), horizon_days=9
            )
        )
        for data_dir in (
            messy_dir,
            write_database(tmp_path, {**MESSY_DATABASE, "desk_events": train_events}),
        )
    ]
    days = [date(2015, 11, 20 + offset) for offset in range(9)]
    assert [row[:2] for row in forecasts[0]] == [
        (category_id, d)
        for category_id, _ in sorted(MESSY_DATABASE["categories"])
        for d in days
    ]
    assert [row[2] for row in forecasts[0]] == pytest.approx(
        [row[2] for row in forecasts[1]]
    )


def test_demand_older_than_one_year_affects_weekly_seasonality(spark):
    recent_sql = "SELECT 1L AS category_id, date_sub(DATE '2015-12-01', int(id)) AS day, 10L AS requests FROM range(1, 29)"
    with_old_spike_sql = f"{recent_sql} UNION ALL SELECT 1L, DATE '2013-12-03', 9000L"
    category_df = spark.sql("SELECT 1L AS category_id")
    tuesday = date(2015, 12, 1)
    forecasts = [
        rows_of(demand.forecast(spark.sql(sql), category_df, tuesday, 7))
        for sql in (recent_sql, with_old_spike_sql)
    ]
    uniform_shares, skewed_shares = (
        [row[2] / sum(other[2] for other in week) for row in week] for week in forecasts
    )
    assert uniform_shares == pytest.approx([1 / 7] * 7) and skewed_shares[0] > 0.5


def test_saved_model_predicts_category_from_token_seen_once(spark, out_dir):
    books = [
        book(i, title=f"Tale {i}", author=f"Name{i}", category_id=i % 2)
        for i in range(1, 40)
    ]
    OutputFolder(spark, out_dir).replace(
        **categories.train(make_df(spark, BOOKS, books))._asdict()
    )
    listings_df = spark.sql(
        "VALUES (1L, 'Tale', 'Name8'), (2L, '?', NULL) AS t(src_pos, title, author)"
    )
    predicted_df = categories.predict(
        categories.CategoryModel.load(OutputFolder(spark, out_dir)), listings_df
    )
    assert rows_of(predicted_df, "src_pos", "category_id") == [(1, 0), (2, 1)]


def test_category_predictions_beat_majority_class_baseline(spark, sample_dir, out_dir):
    accuracy_sql = """
        SELECT avg((p.category_id = c.category_id)::INT),
               avg((c.category_id = (SELECT mode(category_id) FROM books))::INT)
        FROM predicted p JOIN raw_catalog r USING (src_pos) JOIN categories c USING (category_name)
        WHERE r.title NOT IN (SELECT title FROM books)"""
    model_accuracy, baseline_accuracy = query_metrics(
        sample_dir,
        predictions.predict_catalog_category(spark, sample_dir, out_dir),
        accuracy_sql,
    )
    assert model_accuracy >= baseline_accuracy + 0.25
    metrics = OutputFolder(spark, out_dir).marks["catalog_category:metrics"]
    assert (metrics["model_accuracy"], metrics["baseline_accuracy"]) == pytest.approx(
        (model_accuracy, baseline_accuracy)
    )


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_segments_have_low_within_cluster_variance(spark, data_root, out_dir, size):
    users_pdf = predictions.segment_borrowers(
        spark, str(data_root / size), out_dir
    ).toPandas()
    summary_df = spark.read.parquet(f"{out_dir}/segments")
    assert rows_of(summary_df, "segment", "users") == sorted(
        users_pdf.segment.value_counts().items()
    )
    points = np.column_stack(
        [np.log(users_pdf.n_loans), users_pdf.avg_days, users_pdf.hold_share]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(users_pdf.segment) == set(range(5))
    centroids = np.array(
        [points[users_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        distances[np.arange(len(users_pdf)), users_pdf.segment].sum()
        <= 0.45 * (points**2).sum()
    )
    assert (distances.argmin(axis=1) == users_pdf.segment).mean() >= 0.95


def test_messy_rows_get_predictions_in_valid_range(spark, messy_dir):
    wait_hours = dict(predictions.predict_hold_wait(spark, messy_dir).collect())
    assert set(wait_hours) == {
        row[0] for row in MESSY_DATABASE["queues"] if row[1] >= datetime(2015, 9, 1)
    }
    assert all(0 <= hours < math.inf for hours in wait_hours.values())

    probabilities = dict(
        predictions.predict_full_term_loans(spark, messy_dir).collect()
    )
    assert set(probabilities) == {
        row[0] for row in MESSY_DATABASE["loans"] if row[4] >= datetime(2015, 10, 1)
    }
    assert all(0 <= probability <= 1 for probability in probabilities.values())

    category_rows = predictions.predict_catalog_category(spark, messy_dir).collect()
    positions_with_title = [
        row[0]
        for row in MESSY_DATABASE["raw_catalog"]
        if row[2] not in (None, "", "NA", "null", "#N/A N/A")
    ]
    assert sorted(row.src_pos for row in category_rows) == sorted(positions_with_title)
    assert all(
        row.category_id in dict(MESSY_DATABASE["categories"])
        and 0 <= row.confidence <= 1
        for row in category_rows
    )

    segment_rows = predictions.segment_borrowers(spark, messy_dir).collect()
    returned_loan_users = [
        row[2] for row in MESSY_DATABASE["loans"] if row[6] and row[6] >= row[4]
    ]
    assert {row.user_id: row.n_loans for row in segment_rows} == {
        user_id: returned_loan_users.count(user_id) for user_id in returned_loan_users
    }


@pytest.mark.parametrize(
    "job",
    [
        predictions.recommend_books,
        predictions.predict_hold_wait,
        predictions.predict_full_term_loans,
        predictions.forecast_category_demand,
        predictions.predict_catalog_category,
        predictions.segment_borrowers,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
