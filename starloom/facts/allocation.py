"""Allocate order totals to line items to produce an additive measure.

The fact table repeats an order's total on each of its rows, so summing it by product or supplier overcounts.
Summing item amounts instead misses order-level charges and discounts.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    greatest,
    lit,
    min_by,
    try_multiply,
    when,
)

from starloom.model import ORDER_TOTAL
from starloom.operators.joins import lookup_join
from starloom.operators.ordering import SkewAwareWindow, sum_before
from starloom.operators.picks import first_per_key
from starloom.sources.scratch import checkpoint


def allocate_totals(fact: DataFrame) -> DataFrame:
    """Allocate each order's total to its items in proportion to their positive amounts, or equally if there are none.

    Each share is the difference between consecutive running totals truncated to the cent, so an order's shares
    sum exactly to its total. Duplicate rows are dropped, keeping the one with the lowest factkey.
    """
    projected_fact = fact.select(
        "order_id", "order_item_id", "factkey", "productkey", "amount", "total_amount"
    )
    lines = first_per_key(projected_fact, ["order_id", "order_item_id"], ["factkey"])
    lines = checkpoint(
        lines.withColumn("weight", _to_cents(greatest("amount", lit(0))))
    )
    order_totals = lines.groupBy("order_id").agg(
        _to_cents(min_by("total_amount", "factkey")).alias("total"),
        F.sum("weight").alias("all_weights"),
        count("*").alias("all_lines"),
    )
    running_totals = SkewAwareWindow(["order_id"], ["order_item_id"], like=fact).scan(
        lines, weights_before=sum_before(col("weight")), lines_before=sum_before(lit(1))
    )

    def compute_share(
        preceding_weight: Column, weight: Column, total_weight: Column
    ) -> Column:
        return _prorate(
            col("total"), preceding_weight + weight, total_weight
        ) - _prorate(col("total"), preceding_weight, total_weight)

    weighted_share = compute_share(
        col("weights_before"), col("weight"), col("all_weights")
    )
    equal_share = compute_share(col("lines_before"), lit(1), col("all_lines"))
    allocated_cents = when(col("all_weights") > 0, weighted_share).otherwise(
        equal_share
    )
    allocated_amount = (allocated_cents * Decimal("0.01")).cast(ORDER_TOTAL)
    return lookup_join(running_totals, order_totals, ["order_id"], "inner").select(
        "order_id",
        "order_item_id",
        "factkey",
        "productkey",
        "amount",
        allocated_amount.alias("allocated_amount"),
    )


def _to_cents(amount: Column) -> Column:
    return (amount * 100).cast("decimal(23,0)")


def _prorate(amount: Column, weight: Column, total_weight: Column) -> Column:
    """Return amount * weight / total_weight, truncated. Uses slower decimal division only on bigint overflow."""
    product = try_multiply(amount.cast("long"), weight.try_cast("long"))
    return coalesce(
        call_function("div", product, total_weight.try_cast("long")),
        call_function("div", amount * weight, total_weight),
    )
