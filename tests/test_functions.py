"""Edge-case tests for column expressions and the calendar dimension."""

from datetime import date, datetime, timedelta

from pyspark.sql.functions import array, array_remove, col, size

from starloom.functions.dates import (
    date_key,
    hour_start,
    epoch_microseconds,
    split_into_periods,
    is_in_period,
)
from starloom.functions.log import lsn_to_hex
from starloom.functions.text import folded, normalize_phone
from starloom.history.calendar import calendar, with_sale_date
from starloom.model import CALENDAR_SCHEMA, FIRST_DAY, LAST_DAY
from tests.support import assert_same_rows, make_df, july


def assert_maps(spark, dtype: str, expression, expected: dict) -> None:
    df = make_df(spark, f"value {dtype}", [(value,) for value in expected])
    assert_same_rows(df.select("value", expression), expected.items())


def test_calendar_matches_python_datetime_for_every_day(spark):
    days = [
        FIRST_DAY + timedelta(days=offset)
        for offset in range((LAST_DAY - FIRST_DAY).days + 1)
    ]
    expected = [
        (
            day,
            f"{day:%Y%m%d}",
            f"{day.year}-{day.isocalendar().week}",
            day.month,
            day.year,
            f"{day.year}-{(day.month + 2) // 3}",
            f"{day:%a}",
            day.isoweekday() > 5,
        )
        for day in days
    ]
    assert calendar(spark).schema.simpleString() == CALENDAR_SCHEMA.simpleString()
    assert_same_rows(calendar(spark), expected)


def test_date_key_handles_calendar_boundaries(spark):
    expected = {
        datetime(2012, 5, 31, 23, 59, 59): None,
        datetime(2012, 6, 1): "20120601",
        datetime(2030, 12, 30, 23, 59, 59): "20301230",
        datetime(2030, 12, 31): None,
        None: None,
    }
    assert_maps(spark, "timestamp_ntz", date_key(col("value")), expected)


def test_with_sale_date_drops_malformed_datekeys(spark):
    malformed = ["20240230", "2024-02-29", " 20240229", "20240229\n", "", None]
    df = make_df(spark, "datekey string", [(key,) for key in ["20240229", *malformed]])
    assert_same_rows(with_sale_date(df), [("20240229", date(2024, 2, 29))])


def test_handles_dst_gap_and_pre_epoch_timestamps(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 7)
    pre_epoch_time = datetime(1969, 12, 31, 23, 59, 59, 999_999)
    assert_maps(
        spark,
        "timestamp_ntz",
        hour_start(col("value")),
        {dst_gap_time: datetime(2024, 3, 10, 2)},
    )
    assert_maps(
        spark,
        "timestamp_ntz",
        epoch_microseconds(col("value")),
        {dst_gap_time: 1_710_037_800_000_007, pre_epoch_time: -1},
    )


def test_each_timestamp_falls_in_exactly_one_period(spark):
    flags = array(
        *[
            is_in_period(col("value"), *period)
            for period in split_into_periods([july(5), july(2)])
        ]
    )
    assert_maps(
        spark,
        "timestamp_ntz",
        size(array_remove(flags, False)),
        {july(day): 1 for day in range(1, 7)},
    )


def test_lsn_to_hex_preserves_leading_zeros(spark):
    assert_maps(
        spark,
        "binary",
        lsn_to_hex("value"),
        {b"\x00\x0a\xff": "0x000aff", b"": "0x", None: None},
    )


def test_text_normalization_trims_only_spaces(spark):
    assert_maps(
        spark,
        "string",
        folded("value"),
        {" ÉVORA ": "évora", "Oslo\t": "oslo\t", "  ": None, None: None},
    )


def test_normalize_phone_returns_null_for_placeholders(spark):
    # These are dummy phone numbers.
    expected = {
        "+1 (555) 010-0": "15550100",
        "000-000-0000": None,
        "555-010": None,
        "n/a": None,
        None: None,
    }
    assert_maps(spark, "string", normalize_phone("value"), expected)
