"""Tests for point-in-time joins against a brute-force reference."""

import random
from datetime import datetime, timedelta
from itertools import pairwise

import pytest

from starloom.history.in_force import build_version_timeline
from starloom.model import CUSTOMER, OPEN_END
from tests.support import assert_same_rows, make_df

PERIOD_SCHEMA = (
    "key bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, {} bigint"
)
EVENT_SCHEMA = "key bigint, moment timestamp_ntz"
TICK = timedelta(microseconds=1)


def day(number: float) -> datetime:
    return datetime(2024, 1, 1) + timedelta(days=number)


def bursty_periods() -> list[tuple]:
    """Build skewed periods: an outlier, daily history and a sub-millisecond burst for key 1; a short history for key 2."""
    starts = [
        datetime(1969, 1, 1),
        *map(day, range(200)),
        *[day(70.5) + n * TICK for n in range(300)],
        OPEN_END,
    ]
    long_history = [
        (1, start, end, n)
        for n, (start, end) in enumerate(pairwise(sorted(starts)))
        if n % 10 != 9
    ]
    return [*long_history, (2, day(5), day(9), -1), (2, day(9), day(30), -2)]


def random_periods(seed: int, count: int) -> list[tuple]:
    """Generate periods skewed towards one key, including overlapping, duplicate, empty and reversed ones."""
    rng = random.Random(seed)
    starts = [rng.randint(0, 150) for _ in range(count)]
    return [
        (
            rng.choice([1, 1, 1, 1, 2, None]),
            day(start),
            day(start + rng.choice([-1, 0, 1, 1, 2, 5, 60])),
            period_id,
        )
        for period_id, start in enumerate(starts)
    ]


def test_overlapping_versions_resolve_by_latest_start_then_highest_dimkey(spark):
    versions = [period for period in random_periods(4, 250) if period[0]]
    events = [
        (key, day(half_days / 2)) for key in (1, 2) for half_days in range(-2, 440)
    ]

    def get_effective_dimkey(key, event_time) -> int | None:
        candidates = [
            (start, dimkey)
            for version_key, start, end, dimkey in versions
            if version_key == key and start <= event_time < end
        ]
        return max(candidates)[1] if candidates else None

    dimension_df = make_df(spark, PERIOD_SCHEMA.format("dimkey"), versions).toDF(
        "customer_id", "start_date", "end_date", "dimkey"
    )
    events_df = make_df(spark, EVENT_SCHEMA, events).withColumnRenamed(
        "key", "customer_id"
    )
    result_df = build_version_timeline(dimension_df, CUSTOMER).at(events_df, "moment")
    assert_same_rows(
        result_df.select(*events_df.columns, "customerkey"),
        [(*event, get_effective_dimkey(*event)) for event in events],
    )
