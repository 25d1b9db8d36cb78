"""Arithmetic on wall-clock timestamps. No result depends on the session's time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendlake.functions.columns import ColumnOrName, as_column, finite_or_null

EPOCH = datetime(1970, 1, 1)
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Options with which JSON keeps a timestamp's microseconds.
JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def instant(moment: datetime) -> Column:
    """A ``timestamp_ntz`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{moment.isoformat(sep=' ')}'")


def days(count: int) -> Column:
    """An interval of exactly ``count`` times 24 hours."""
    return F.expr(f"INTERVAL '{count:d}' DAY")


def microsecond_interval() -> Column:
    """The smallest step between two timestamps, as an interval."""
    return F.expr("INTERVAL '0.000001' SECOND")


def elapsed_micros(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Microseconds from ``start`` to ``end``.

    ``timestamp_diff`` goes through the session's zone and is an hour off inside a daylight saving gap.
    """
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("long")


def elapsed_hours(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Hours from ``start`` to ``end``, with their fraction."""
    return elapsed_micros(start, end) / MICROS_PER_HOUR


def calendar_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Midnights passed from ``start`` to ``end``: 23:00 to 01:00 the next morning is 1."""
    return F.datediff(end, start)


def truncate_to_hour(moment: ColumnOrName) -> Column:
    """The start of the clock hour. ``date_trunc`` would go through the session's zone."""
    return add_micros(
        moment, -F.pmod(elapsed_micros(instant(EPOCH), moment), F.lit(MICROS_PER_HOUR))
    )


def truncate_to_month(moment: ColumnOrName) -> Column:
    """The first day of the month. Group by this, and apply ``month_label`` to the far fewer groups."""
    return F.trunc(moment, "month")


def format_year_month(moment: ColumnOrName) -> Column:
    """Year and month as text, such as ``2015-03``."""
    return F.date_format(F.to_date(moment), "yyyy-MM")


def hours_to_micros(hours: ColumnOrName) -> Column:
    """Fractional hours as the nearest whole number of microseconds."""
    return F.rint(as_column(hours) * MICROS_PER_HOUR).cast("long")


def add_micros(moment: ColumnOrName, micros: ColumnOrName) -> Column:
    """The time a whole number of microseconds later."""
    return as_column(moment) + microsecond_interval() * as_column(micros)


def clamp(value: Column, low: float, high: float) -> Column:
    """``value`` held to the range from ``low`` to ``high``. Null and NaN give null."""
    return F.when(
        value.isNotNull() & ~F.isnan(value),
        F.least(F.greatest(value, F.lit(low)), F.lit(high)),
    )


def hours_to_timestamp(hours: ColumnOrName, origin: datetime) -> Column:
    """``origin`` plus fractional hours, or null if they are not finite.

    Offsets that leave the years 1 to 9999 stop at the edge of the calendar instead of failing the job.
    """
    hour = timedelta(hours=1)
    earliest = -((origin - datetime.min) // hour)
    latest = (datetime.max - origin) // hour
    return add_micros(
        instant(origin), hours_to_micros(clamp(finite_or_null(hours), earliest, latest))
    )
