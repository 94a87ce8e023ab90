"""The calendar dimension."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, date_add, dayname, lit, month, year

from starloom.functions.dates import (
    get_calendar_bounds,
    day_key,
    is_weekend,
    quarter_label,
    week_label,
)


def calendar(
    spark: SparkSession, first_day: date | None = None, last_day: date | None = None
) -> DataFrame:
    """Build one row per day in the inclusive range, keyed by yyyyMMdd. Bounds default to the session settings."""
    default_first_day, default_last_day = get_calendar_bounds()
    first_day = first_day or default_first_day
    last_day = last_day or default_last_day
    day = date_add(lit(first_day), col("id").cast("int"))
    return spark.range(0, (last_day - first_day).days + 1, numPartitions=1).select(
        day.alias("date"),
        day_key(day).alias("dimkey"),
        week_label(day).alias("week"),
        month(day).alias("month"),
        year(day).alias("year"),
        quarter_label(day).alias("quarter"),
        dayname(day).alias("dayofweek"),
        is_weekend(day).alias("isweekend"),
    )


def with_calendar(df: DataFrame, how: str = "inner", **columns: Column) -> DataFrame:
    """Join the calendar on `datekey`, adding `columns` that are evaluated once per calendar day.

    Rows whose key is null, malformed or outside the calendar range are retained only by a left join.
    """
    calendar_lookup = calendar(df.sparkSession).select(
        col("dimkey").alias("datekey"),
        *[column.alias(name) for name, column in columns.items()]
    )
    # Safe to broadcast: the calendar has a fixed size of a few thousand rows.
    return df.join(broadcast(calendar_lookup), "datekey", how)


def with_sale_date(df: DataFrame, how: str = "inner") -> DataFrame:
    """Add `sale_date`, the calendar date for `datekey`."""
    return with_calendar(df, how, sale_date=col("date"))


def with_midnight(df: DataFrame) -> DataFrame:
    """Add `midnight` (00:00 on the `datekey` date) as a fallback for when the time of day is unavailable."""
    return with_calendar(df, "left", midnight=col("date").cast("timestamp_ntz"))
