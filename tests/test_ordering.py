"""Tests that skew-aware windows match plain window results while splitting hot keys across tasks."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit

from starloom.operators.ordering import (
    SLICE_ROWS_SETTING,
    SkewAwareWindow,
    following,
    max_before,
    max_overall,
    previous,
    sum_before,
)
from tests.support import assert_same_rows, executed_plan, make_df, largest_task_share

POSITION_FACTORIES = {
    "bigint": lambda number: number - 300,
    "binary": lambda number: (number * 97).to_bytes(2),
    "decimal(38,2)": lambda number: Decimal(10**20 + number) / 100,
    "timestamp_ntz": lambda number: datetime(2024, 3, 10, 2, 30)
    + timedelta(microseconds=number),
}


def skewed_rows(spark, position_type: str = "bigint"):
    """Build a skewed DataFrame where key 7 and the null key each hold about a third of the rows."""
    rng = random.Random(3)
    rows = [
        (
            rng.choice([7, None, rng.randint(0, 99)]),
            POSITION_FACTORIES[position_type](number),
            rng.choice([None, number % 11]),
        )
        for number in rng.sample(range(600), 600)
    ]
    return make_df(
        spark,
        f"key bigint, position {position_type}, value bigint",
        [*rows, (7, None, 5)],
    )


def scan(df, partition_keys):
    window_functions = {
        "before": previous,
        "after": following,
        "total": sum_before,
        "highest": max_before,
        "top": max_overall,
    }
    window = SkewAwareWindow(partition_keys, ["position"], like=df)
    return window.scan(
        df, **{name: func(col("value")) for name, func in window_functions.items()}
    )


def apply_reference_window(df, partition_keys):
    window = Window.partitionBy(*partition_keys).orderBy("position")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return df.select(
        "*",
        lag("value").over(window),
        lead("value").over(window),
        coalesce(F.sum("value").over(preceding_window), lit(0)),
        F.max("value").over(preceding_window),
        F.max("value").over(Window.partitionBy(*partition_keys)),
    )


@pytest.mark.parametrize("kind", POSITION_FACTORIES)
def test_sliced_scan_equals_plain_window(spark_at_scale, kind):
    df = skewed_rows(spark_at_scale, kind)
    assert_same_rows(scan(df, ["key"]), apply_reference_window(df, ["key"]))


def test_hot_key_is_split_across_tasks(spark_uncoalesced):
    spark_uncoalesced.conf.set(SLICE_ROWS_SETTING, "5")
    df = skewed_rows(spark_uncoalesced)
    assert (
        largest_task_share(apply_reference_window(df, ["key"]).filter("key = 7")) == 1
    )
    assert largest_task_share(scan(df, ["key"]).filter("key = 7")) < 0.5


def test_unpartitioned_window_is_sliced(spark):
    df = skewed_rows(spark)
    result_df = scan(df, [])
    assert_same_rows(result_df, apply_reference_window(df, []))
    assert "hashpartitioning(_slice" in executed_plan(result_df)


def test_slice_boundaries_from_another_dataframe_do_not_change_result(spark_at_scale):
    sample_source_df = skewed_rows(spark_at_scale)
    df = sample_source_df.filter("position % 50 = 0")
    result_df = SkewAwareWindow(["key"], ["position"], like=sample_source_df).scan(
        df, before=previous(col("value"))
    )
    assert_same_rows(
        result_df, [row[:4] for row in apply_reference_window(df, ["key"]).collect()]
    )


def test_uses_plain_window_without_hot_keys(spark):
    assert "Join" not in executed_plan(scan(skewed_rows(spark), ["key"]))


@pytest.mark.parametrize("slice_rows", [150, 120, 75, 66, 60])
def test_result_is_independent_of_slice_count(spark_uncoalesced, slice_rows):
    spark_uncoalesced.conf.set(SLICE_ROWS_SETTING, str(slice_rows))
    df = skewed_rows(spark_uncoalesced)
    assert_same_rows(scan(df, []), apply_reference_window(df, []))
