"""Approximate reports built on mergeable sketches, whose size does not grow with the data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    min_by,
    percentile_approx,
    substring,
)

from starloom.changes.state import get_first_inserts
from starloom.facts.star import get_dated_sales
from starloom.model import CUSTOMER, ORDER, SUPPLIER, Star
from starloom.operators.joins import lookup_join
from starloom.operators.picks import union_by_name
from starloom.session import run_concurrently
from starloom.sources.scratch import checkpoint

# 2**14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def monthly_buyer_sketches(star: Star) -> DataFrame:
    """Return the fact row count and a HyperLogLog sketch of customer IDs per supplier and month (yyyyMM)."""
    return (
        get_dated_sales(star, CUSTOMER, SUPPLIER)
        .groupBy("supplier_id", substring("datekey", 1, 6).alias("month"))
        .agg(
            count("*").alias("fact_rows"),
            hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"),
        )
    )


def distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per supplier by month, by year and overall ('all'), using only the monthly sketches."""
    rollup_periods = explode(array(substring("month", 1, 4), lit("all")))
    merged_sketches = (
        sketches.withColumn("period", rollup_periods)
        .groupBy("supplier_id", "period")
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            hll_union_agg("sketch").alias("sketch"),
        )
    )
    return merged_sketches.unionByName(
        sketches.withColumnRenamed("month", "period")
    ).select(
        "supplier_id",
        "period",
        "fact_rows",
        hll_sketch_estimate("sketch").alias("buyers"),
    )


def order_value_quantiles(order_changes: DataFrame) -> DataFrame:
    """Return the count and approximate percentiles of new orders' non-null totals per commit day.

    The sketch uses doubles, which lose cent precision beyond 15 digits, so each estimate is mapped back to the
    nearest actual order total.
    """
    orders = get_first_inserts(order_changes, ORDER, "commit_time", "total_amount")
    total = col("total_amount")
    totals = checkpoint(
        orders.filter(total.isNotNull()).select(
            col("commit_time").cast("date").alias("commit_day"), total
        )
    )
    estimates = percentile_approx(
        total.cast("double"), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    by_day = totals.groupBy("commit_day").agg(estimates.alias("estimates"))
    nearest = [
        min_by(total, F.abs(total.cast("double") - col("estimates")[index])).alias(name)
        for index, name in enumerate(QUANTILES)
    ]
    return (
        lookup_join(totals, by_day, ["commit_day"])
        .groupBy("commit_day")
        .agg(count("*").alias("orders"), *nearest)
    )


def hot_keys(key_dfs: Mapping[str, DataFrame], min_share: float = 0.005) -> DataFrame:
    """Find the values that account for at least `min_share` of the non-null rows in each single-column DataFrame.

    The first pass uses a fixed number of counters to find candidates with no false negatives (Karp, Shenker
    and Papadimitriou, 2003). The second counts only those candidates. Neither shuffles the full column.
    """

    def find_heavy_hitters(kind: str) -> DataFrame:
        values = key_dfs[kind].toDF("hot_id").dropna()
        candidates = values.freqItems(["hot_id"], min_share / 2).first()[0]
        total_rows = values.count()
        return (
            values.filter(col("hot_id").isin(candidates))
            .groupBy(lit(kind).alias("kind"), "hot_id")
            .agg(
                count("*").alias("estimated_rows"),
                lit(total_rows).cast("long").alias("total_rows"),
            )
            .filter(col("estimated_rows") / col("total_rows") >= min_share)
        )

    spark = next(iter(key_dfs.values())).sparkSession
    return union_by_name(run_concurrently(spark, find_heavy_hitters, key_dfs))
