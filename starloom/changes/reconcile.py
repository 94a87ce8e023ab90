"""Reconcile order totals against item amounts. Mismatches are reported, never raised as errors."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from starloom.changes.state import get_first_inserts, get_active_rows
from starloom.functions.log import operation_is, is_state_change
from starloom.functions.measures import (
    line_amount,
    money_or_zero,
    money_sum,
    bigint_or_zero,
    bigint_sum,
)
from starloom.model import DELETE, INSERT, LOG_ORDER, MONEY_SUM, ORDER, ORDER_ITEM
from starloom.operators.ordering import SkewAwareWindow, sum_before
from starloom.operators.picks import union_by_name
from starloom.sources.scratch import checkpoint

_ITEM_VALUE_COLUMNS = ("order_id", "unit_price", "quantity")

# Tie-break order at equal timestamps: grace period start, items, grace period end. Both bounds are inclusive.
_OPENS, _ITEMS, _CLOSES = 0, 1, 2


def reconcile_daily_totals(
    order_changes: DataFrame, item_changes: DataFrame
) -> DataFrame:
    """Compare each commit day's inserted order totals with the items inserted for those orders on the same day."""
    orders = get_first_inserts(order_changes, ORDER, "commit_time", "total_amount")
    items = get_first_inserts(
        item_changes, ORDER_ITEM, "commit_time", *_ITEM_VALUE_COLUMNS
    )
    orders, items = (
        df.withColumn("batch_day", col("commit_time").cast("date"))
        for df in (orders, items)
    )
    return (
        orders.join(
            _aggregate_item_totals(items, "order_id", "batch_day"),
            ["order_id", "batch_day"],
            "left",
        )
        .groupBy("batch_day")
        .agg(
            count("*").alias("orders"),
            money_sum("total_amount").alias("order_total"),
            bigint_sum("item_count").alias("item_count"),
            money_sum("item_total").alias("item_total"),
        )
        .withColumn("difference", money_or_zero(col("order_total") - col("item_total")))
        .withColumn("balanced", col("difference") == 0)
    )


def find_unbalanced_orders(
    order_changes: DataFrame, item_changes: DataFrame
) -> DataFrame:
    """Find active orders whose current total is null or differs from the sum of their current items.

    Only orders inserted within the feed are checked, since the feed lacks the items of older orders.
    """
    orders = (
        order_changes.filter(is_state_change())
        .groupBy("order_id")
        .agg(
            bool_or(operation_is(INSERT)).alias("inserted"),
            max_by(struct("operation", "total_amount"), struct(*LOG_ORDER)).alias(
                "last"
            ),
        )
        .filter(col("inserted") & (col("last.operation") != DELETE))
        .select("order_id", "last.total_amount")
    )
    items = get_active_rows(item_changes, ORDER_ITEM, *_ITEM_VALUE_COLUMNS)
    return (
        orders.join(_aggregate_item_totals(items, "order_id"), "order_id", "left")
        .withColumns(
            {
                "item_count": bigint_or_zero("item_count"),
                "item_total": money_or_zero("item_total"),
            }
        )
        .withColumn(
            "difference", (col("total_amount") - col("item_total")).cast(MONEY_SUM)
        )
        .filter(~col("difference").eqNullSafe(0))
    )


def find_incomplete_orders(
    order_changes: DataFrame, item_changes: DataFrame, grace_period: timedelta
) -> DataFrame:
    """Find order inserts whose total is not matched by the items inserted within `grace_period` before or after.

    Item totals for a period are the running total at its end minus the running total at its start. An id that is
    inserted many times therefore adds two rows per insert, whereas a join would fan out to all its items each time.
    The input changes must be deduplicated.
    """
    commit_time = col("commit_time")
    event_kind = col("kind")
    bounds = array(
        struct((commit_time - grace_period).alias("at"), lit(_OPENS).alias("kind")),
        struct((commit_time + grace_period).alias("at"), lit(_CLOSES).alias("kind")),
    )
    orders = order_changes.filter(operation_is(INSERT)).select(
        "order_id", *LOG_ORDER, "commit_time", "total_amount", inline(bounds)
    )
    items = item_changes.filter(
        operation_is(INSERT) & col("order_id").isNotNull()
    ).withColumn("at", commit_time)
    events = checkpoint(
        union_by_name(
            [
                orders,
                _aggregate_item_totals(items, "order_id", "at").withColumn(
                    "kind", lit(_ITEMS)
                ),
            ]
        )
    )
    running_totals = SkewAwareWindow(
        ["order_id"], ["at", "kind", *LOG_ORDER], like=events
    ).scan(
        events,
        items_before=sum_before(col("item_count")),
        amount_before=sum_before(col("item_total")),
    )

    def total_between_bounds(column: str) -> Column:
        return F.sum(when(event_kind == _CLOSES, col(column)).otherwise(-col(column)))

    return (
        running_totals.filter(event_kind != _ITEMS)
        .groupBy("start_lsn", "command_id", "order_id", "commit_time", "total_amount")
        .agg(
            total_between_bounds("items_before").alias("item_count"),
            money_or_zero(total_between_bounds("amount_before")).alias("item_total"),
        )
        .filter(
            (col("item_count") == 0)
            | ~col("total_amount").eqNullSafe(col("item_total"))
        )
    )


def _aggregate_item_totals(items: DataFrame, *keys: str) -> DataFrame:
    return items.groupBy(*keys).agg(
        count("*").alias("item_count"), F.sum(line_amount()).alias("item_total")
    )
