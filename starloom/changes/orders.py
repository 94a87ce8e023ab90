"""Order snapshots and reports built directly from the order and order item feeds."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, min_by, struct, when

from starloom.changes.net import every_change
from starloom.changes.state import get_first_inserts, get_active_rows_as_of
from starloom.functions.dates import calendar_day
from starloom.functions.log import operation_is
from starloom.functions.measures import (
    line_amount,
    money_or_zero,
    money_sum,
    bigint_or_zero,
    bigint_sum,
)
from starloom.model import AFTER_UPDATE, DELETE, INSERT, LOG_ORDER, ORDER, ORDER_ITEM


def get_orders_as_of(
    order_changes: DataFrame, item_changes: DataFrame, timestamps: Sequence[datetime]
) -> DataFrame:
    """Return the orders active in the source at each timestamp, with their item totals at that time."""
    item_totals = (
        get_active_rows_as_of(item_changes, ORDER_ITEM, timestamps)
        .groupBy("order_id", "as_of")
        .agg(
            count("*").alias("items"),
            F.sum("quantity").alias("units"),
            F.sum(line_amount()).alias("amount"),
        )
    )
    return (
        get_active_rows_as_of(order_changes, ORDER, timestamps)
        .join(item_totals, ["order_id", "as_of"], "left")
        .select(
            "as_of",
            "order_id",
            "customer_id",
            "total_amount",
            bigint_or_zero("items").alias("item_count"),
            bigint_or_zero("units").alias("units"),
            money_or_zero("amount").alias("item_total"),
        )
    )


def build_order_lifecycle_fact(
    order_changes: DataFrame, item_changes: DataFrame
) -> DataFrame:
    """Build an accumulating snapshot fact of each order's creation, last amendment, cancellation and item activity."""
    event = struct("operation", "commit_time", "total_amount")
    log_position = struct(*LOG_ORDER)
    orders = (
        every_change(order_changes, ORDER)
        .groupBy("order_id")
        .agg(
            min_by(event, when(operation_is(INSERT), log_position)).alias("created"),
            count_if(operation_is(AFTER_UPDATE)).alias("amendments"),
            max_by("commit_time", when(operation_is(AFTER_UPDATE), log_position)).alias(
                "amended_at"
            ),
            max_by(event, log_position).alias("last"),
        )
    )
    operation_by_metric = {
        "items_added": INSERT,
        "items_changed": AFTER_UPDATE,
        "items_removed": DELETE,
    }
    item_counts = (
        every_change(item_changes, ORDER_ITEM)
        .groupBy("order_id")
        .agg(
            *[
                count_if(operation_is(operation)).alias(name)
                for name, operation in operation_by_metric.items()
            ]
        )
    )
    return orders.join(item_counts, "order_id", "left").select(
        "order_id",
        col("created.commit_time").alias("created_at"),
        col("created.total_amount").alias("first_total"),
        "amendments",
        "amended_at",
        when(col("last.operation") == DELETE, col("last.commit_time")).alias(
            "cancelled_at"
        ),
        col("last.total_amount").alias("last_total"),
        *[bigint_or_zero(name).alias(name) for name in operation_by_metric],
    )


def compare_placed_and_booked_orders(order_changes: DataFrame) -> DataFrame:
    """Compare the orders placed on each calendar day with those booked on that day in the fact table.

    The fact table dates an order by its last modification. Dates outside the calendar are grouped under a null day.
    """
    totals_by_date_pair = (
        get_first_inserts(
            order_changes, ORDER, "order_date", "last_modified", "total_amount"
        )
        .groupBy(
            calendar_day(col("order_date")).alias("ordered"),
            calendar_day(col("last_modified")).alias("booked"),
        )
        .agg(count("*").alias("orders"), F.sum("total_amount").alias("amount"))
        .withColumn(
            "shifted", when(~col("ordered").eqNullSafe(col("booked")), col("orders"))
        )
    )

    def measure_for_role(role: str, measure: str) -> Column:
        return when(col("role") == role, col(measure))

    return (
        totals_by_date_pair.unpivot(
            ["orders", "amount", "shifted"],
            ["ordered", "booked"],
            "role",
            "calendar_day",
        )
        .groupBy("calendar_day")
        .agg(
            bigint_sum(measure_for_role("ordered", "orders")).alias("ordered_count"),
            money_sum(measure_for_role("ordered", "amount")).alias("ordered_amount"),
            bigint_sum(measure_for_role("booked", "orders")).alias("booked_count"),
            money_sum(measure_for_role("booked", "amount")).alias("booked_amount"),
            bigint_sum(measure_for_role("ordered", "shifted")).alias("shifted_count"),
        )
    )
