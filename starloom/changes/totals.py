"""Aggregates that can be maintained incrementally from change images alone, since each image is a signed delta."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from starloom.functions.log import image_sign, operation_is
from starloom.functions.measures import line_amount, money_sum, bigint_sum
from starloom.model import DELETE
from starloom.operators.picks import union_by_name


def compute_net_sales(item_changes: DataFrame, group_by: Column | str) -> DataFrame:
    """Compute net lines, units and amount as new images minus old images. The input changes must be deduplicated."""
    return (
        item_changes.withColumn("sign", image_sign())
        .filter(col("sign").isNotNull())
        .groupBy(group_by)
        .agg(
            count("*").alias("images"),
            F.sum("sign").alias("net_lines"),
            bigint_sum(col("sign") * col("quantity")).alias("net_units"),
            money_sum(_signed_amount(line_amount())).alias("net_amount"),
        )
    )


def compute_active_order_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compute each customer's change in active order count and amount between the `before` and `after` states."""
    signed_states = union_by_name(
        [before.withColumn("sign", lit(-1)), after.withColumn("sign", lit(1))]
    )
    return (
        signed_states.filter(~operation_is(DELETE))
        .groupBy("customer_id")
        .agg(
            F.sum("sign").alias("live_orders"),
            money_sum(_signed_amount(col("total_amount"))).alias("live_amount"),
        )
    )


def apply_deltas_to_totals(totals: DataFrame, deltas: DataFrame, key: str) -> DataFrame:
    """Add deltas to the stored totals, column by column. A null key is treated like any other key."""
    sums = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in totals.drop(key).schema
    ]
    return totals.unionByName(deltas.select(totals.columns)).groupBy(key).agg(*sums)


def _signed_amount(amount: Column) -> Column:
    return when(col("sign") > 0, amount).otherwise(-amount)
