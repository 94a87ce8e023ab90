"""Tests for approximate aggregations against exact results."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from starloom.model import INSERT, ORDER, Star
from starloom.plans import reports
from starloom.reports import estimates
from tests.support import (
    assert_same_rows,
    change,
    make_changes_df,
    open_in_duckdb,
    sample_folder,
)

EXACT_BUYERS = """
    SELECT supplier_id, period, count(*), count(DISTINCT customer_id)
    FROM (
        SELECT supplier_id, customer_id, unnest([datekey[:6], datekey[:4], 'all']) AS period
        FROM stored_fact
        JOIN generate_series(DATE '2012-06-01', DATE '2030-12-30', INTERVAL 1 DAY) days(day)
            ON datekey = strftime(day, '%Y%m%d')
        JOIN stored_dim_customer c ON c.dimkey = customerkey
        JOIN stored_dim_supplier s ON s.dimkey = supplierkey
    )
    GROUP BY ALL
"""
TOTALS_BY_DAY = """
    SELECT cdc_commit_time::DATE, list(totalamount ORDER BY totalamount)
    FROM (
        SELECT * FROM order_ct WHERE cdc_operation = 2
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY cdc_start_lsn, cdc_command_id) = 1
    )
    WHERE totalamount IS NOT NULL GROUP BY ALL
"""


@pytest.fixture(params=["sample", "dirty"])
def folder(request, dirty) -> str:
    return sample_folder("sf0.01") if request.param == "sample" else dirty.path


def assert_quantiles_within_tolerance(row, sorted_totals: list) -> None:
    assert row.orders == len(sorted_totals)
    for name, probability in estimates.QUANTILES.items():
        assert row[name] in sorted_totals
        assert (
            bisect_right(sorted_totals, row[name]) >= (probability - 0.005) * row.orders
        )
        assert (
            bisect_left(sorted_totals, row[name]) <= (probability + 0.005) * row.orders
        )


def test_distinct_buyer_estimates_are_within_five_percent(spark, folder):
    exact = {
        row[:2]: row[2:] for row in open_in_duckdb(folder).sql(EXACT_BUYERS).fetchall()
    }
    estimated = reports.distinct_buyers(spark, folder).collect()
    assert_same_rows(
        [row[:3] for row in estimated],
        [(*key, row_count) for key, (row_count, _) in exact.items()],
    )
    for row in estimated:
        assert row.buyers == pytest.approx(exact[row[:2]][1], rel=0.05, abs=2)


def test_large_sketches_have_bounded_size_and_count_repeat_buyers_once(spark, empty):
    datekey_expr = "if(id < 150000, '20240105', '20240205') AS datekey"
    star = Star(
        fact=spark.range(300_000).selectExpr(
            "id % 200000 AS customerkey", "0L AS supplierkey", datekey_expr
        ),
        customer=spark.range(200_000).selectExpr("id AS dimkey", "id AS customer_id"),
        product=empty.star().product,
        supplier=spark.range(1).selectExpr("id AS dimkey", "id AS supplier_id"),
    )
    sketches_df = estimates.monthly_buyer_sketches(star)
    assert all(
        len(row.sketch) < 2**estimates.SKETCH_BITS + 100
        for row in sketches_df.collect()
    )
    buyers = dict(
        estimates.distinct_buyers(sketches_df).select("period", "buyers").collect()
    )
    assert buyers == pytest.approx(
        {"202401": 150_000, "202402": 150_000, "2024": 200_000, "all": 200_000},
        rel=0.05,
    )


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    totals = dict(open_in_duckdb(folder).sql(TOTALS_BY_DAY).fetchall())
    rows = reports.order_value_quantiles(spark, folder).collect()
    assert sorted(row.commit_day for row in rows) == sorted(totals)
    for row in rows:
        assert_quantiles_within_tolerance(row, totals[row.commit_day])


def test_quantiles_stay_accurate_when_daily_orders_exceed_sketch_capacity(spark):
    changes_df = spark.range(100_000).selectExpr(
        "id AS order_id",
        "id AS start_lsn",
        "1 AS command_id",
        f"{INSERT} AS operation",
        "timestamp_ntz'2024-07-01' AS commit_time",
        "cast((id * id % 99991 - 500) * 0.07 AS decimal(18,2)) AS total_amount",
    )
    totals = sorted(total for (total,) in changes_df.select("total_amount").collect())
    assert_quantiles_within_tolerance(
        estimates.order_value_quantiles(changes_df).first(), totals
    )


def test_detects_hot_key_in_high_cardinality_column(spark):
    keys_df = spark.range(200_000).selectExpr(
        "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 500 = 1 THEN -2 ELSE id END"
    )
    assert_same_rows(
        estimates.hot_keys({"product": keys_df}), [("product", -1, 1_000, 200_000)]
    )


@pytest.mark.parametrize(
    "total", [Decimal("99999999999999.99"), Decimal("9999999999999999.99")]
)
def test_quantiles_preserve_decimals_beyond_double_precision(spark, total):
    orders_df = make_changes_df(spark, ORDER, [change(1, INSERT, 1, totalamount=total)])
    assert set(
        estimates.order_value_quantiles(orders_df).select(*estimates.QUANTILES).first()
    ) == {total}
