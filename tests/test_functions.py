from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from lendlake import Period, Policy
from lendlake.functions import times
from lendlake.functions.columns import exact_mean
from lendlake.functions.text import normalize_text, null_if_missing_marker, too_long
from tests.support import ORIGIN


def evaluate(spark, *expressions) -> tuple:
    return tuple(spark.range(1).select(*expressions).first())


def test_timestamps_are_unaffected_by_session_timezone_dst_gap(spark):
    before_gap = times.instant(datetime(2015, 10, 17, 23))
    in_gap = times.instant(datetime(2015, 10, 18, 0, 30, 0, 1))
    actual = evaluate(
        spark,
        times.elapsed_micros(before_gap, in_gap),
        times.calendar_days(before_gap, in_gap),
        times.truncate_to_hour(in_gap),
    )
    assert actual == (5_400_000_001, 1, datetime(2015, 10, 18))


def test_hours_to_timestamp_has_microsecond_precision(spark):
    hours = [1 / 7, -0.5, None, float("nan"), float("-inf"), 1e300]
    actual = evaluate(
        spark,
        *[
            times.hours_to_timestamp(F.lit(value).cast("double"), ORIGIN)
            for value in hours
        ],
    )
    assert actual[:2] == (
        datetime(2015, 1, 1, 0, 8, 34, 285714),
        datetime(2014, 12, 31, 23, 30),
    )
    assert actual[2:] == (None, None, None, datetime(9999, 12, 31, 23))


def test_exact_mean_avoids_64_bit_overflow(spark):
    assert spark.range(100).agg(exact_mean(F.lit(2**62))).first()[0] == 2**62


def test_text_cleaning_and_length_validation(spark):
    cells = [null_if_missing_marker(F.lit(cell)) for cell in ("NA", "", "Na", " NA")]
    assert evaluate(spark, *cells) == (None, None, "Na", " NA")
    assert evaluate(spark, too_long(F.lit("📚" * 256)), too_long(F.lit("a" * 257))) == (
        False,
        True,
    )
    assert evaluate(spark, normalize_text(F.lit(" CAFE\u0301 \t\n Noir "))) == (
        "café noir",
    )


def test_default_period_cutoff_is_on_day_boundary():
    assert Period().cutoff == datetime(2015, 11, 25)


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        (Policy, {"loan_cap": 0}),
        (Policy, {"hold_cap": 1.5}),
        (Policy, {"term_days": True}),
        (Period, {"horizon_days": -1}),
        (Period, {"kept_ratio": float("nan")}),
        (Period, {"origin": datetime(2015, 1, 1, tzinfo=timezone.utc)}),
    ],
)
def test_invalid_settings_raise_value_error(kind, values):
    with pytest.raises(ValueError, match=next(iter(values))):
        kind(**values)
