"""Date and timestamp helpers. Timestamps are timezone-naive, and nothing here depends on the session time zone."""

from collections.abc import Sequence
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    call_function,
    concat,
    dayofmonth,
    expr,
    hour,
    lit,
    make_dt_interval,
    month,
    quarter,
    weekday,
    weekofyear,
    when,
    year,
)

from starloom.model import FIRST_DAY, LAST_DAY, OPEN_END

# Spark session config keys, each holding an ISO date. All jobs on a warehouse must use the same values.
FIRST_DAY_SETTING = "spark.starloom.firstDay"
LAST_DAY_SETTING = "spark.starloom.lastDay"
OPEN_END_SETTING = "spark.starloom.openEnd"


def get_calendar_bounds() -> tuple[date, date]:
    """Return the calendar's first and last day."""
    first_day = _get_setting(FIRST_DAY_SETTING, FIRST_DAY)
    last_day = _get_setting(LAST_DAY_SETTING, LAST_DAY)
    return date.fromisoformat(first_day), date.fromisoformat(last_day)


def instant(moment: datetime) -> Column:
    """Convert a datetime to a timestamp_ntz literal. F.lit alone would interpret it in the system time zone."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def open_end() -> Column:
    """Return the sentinel end date that marks a version as open."""
    return instant(datetime.fromisoformat(_get_setting(OPEN_END_SETTING, OPEN_END)))


def split_into_periods(
    boundaries: Sequence[datetime],
) -> list[tuple[datetime | None, datetime | None]]:
    """Return consecutive (start, end) periods split at `boundaries`. The first start and last end are None."""
    return list(pairwise([None, *sorted(boundaries), None]))


def is_in_period(
    timestamp: Column, start: datetime | None, end: datetime | None
) -> Column:
    """Check whether start <= timestamp < end. A bound of None leaves that side unbounded."""
    meets_lower_bound = lit(True) if start is None else timestamp >= instant(start)
    return (
        meets_lower_bound
        if end is None
        else meets_lower_bound & (timestamp < instant(end))
    )


def calendar_day(timestamp: Column) -> Column:
    """Return a timestamp's date, or null if it is outside the calendar range."""
    day = timestamp.cast("date")
    return when(day.between(*map(date.isoformat, get_calendar_bounds())), day)


def day_key(day: Column) -> Column:
    """Format a date as yyyyMMdd."""
    return (year(day) * 10_000 + month(day) * 100 + dayofmonth(day)).cast("string")


def date_key(timestamp: Column) -> Column:
    """Compute a timestamp's calendar key without a join, or null if it is outside the calendar range."""
    return day_key(calendar_day(timestamp))


def week_label(day: Column) -> Column:
    """Format a date as calendar year and unpadded ISO week. A week spanning New Year therefore has two labels."""
    return _year_period_label(day, weekofyear(day))


def month_label(day: Column) -> Column:
    return _year_period_label(day, month(day))


def quarter_label(day: Column) -> Column:
    return _year_period_label(day, quarter(day))


def is_weekend(day: Column) -> Column:
    return weekday(day) >= 5


def month_number(day: Column) -> Column:
    """Return the number of months since year 0, so that differences count calendar months."""
    return year(day) * 12 + month(day) - 1


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour. date_trunc would shift times in a DST gap of the session time zone."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def epoch_microseconds(timestamp: Column) -> Column:
    """Return microseconds since 1970-01-01, with no time zone or DST adjustment."""
    return call_function(
        "div",
        timestamp - instant(datetime(1970, 1, 1)),
        expr("INTERVAL '0.000001' SECOND"),
    )


def _get_setting(name: str, default: date) -> str:
    return SparkSession.active().conf.get(name, default.isoformat())


def _year_period_label(day: Column, period_number: Column) -> Column:
    return concat(year(day).cast("string"), lit("-"), period_number.cast("string"))
