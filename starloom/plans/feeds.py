"""Jobs that compact, replay, archive, audit and reconcile the CDC feeds."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starloom.changes import audits, net, orders, reconcile, transactions
from starloom.changes.conform import list_change_ids, conform_feed, list_staged_changes
from starloom.changes.consumed import consumed_but_not_loaded
from starloom.functions.dates import split_into_periods
from starloom.model import CUSTOMER, ENTITIES, ORDER, ORDER_ITEM, Entity
from starloom.operators.picks import union_by_name
from starloom.plans.common import BATCH_CUTOFFS
from starloom.session import run_concurrently
from starloom.sources.folder import DataFolder
from starloom.sources.scratch import new_scratch_path
from starloom.warehouse import archives
from starloom.warehouse.incremental import MirrorTable, ProductSales

# Timestamps for point-in-time order snapshots: the end of each batch.
BATCH_ENDS = (*BATCH_CUTOFFS, datetime(2025, 1, 1))


def net_item_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net item changes per transaction and row, preserving all updates in multi-row transactions."""
    return list_staged_changes(
        net.net_per_row(DataFolder(spark, data_dir).changes(ORDER_ITEM), ORDER_ITEM)
    )


def dropped_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find updates dropped by per-transaction staging, so they can be recovered before a purge."""
    return net.find_dropped_updates(DataFolder(spark, data_dir).all_changes())


def daily_order_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact each order's changes into one insert, update or delete per day."""
    net_changes_df = net.net_per_day(DataFolder(spark, data_dir).changes(ORDER), ORDER)
    return net_changes_df.drop("order_date", "order_number")


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each source transaction across the five feeds, with its size and last command."""
    return transactions.summarize_transactions(
        DataFolder(spark, data_dir).all_changes()
    )


def replay_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign order and item transactions to independent groups that can be replayed in parallel."""
    data = DataFolder(spark, data_dir)
    return transactions.assign_replay_groups(
        data.changes(ORDER), data.changes(ORDER_ITEM)
    )


def purge_consumed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each feed without its consumed transactions, and list the remaining changes."""
    data = DataFolder(spark, data_dir)
    output_path = new_scratch_path(spark, "purged")

    def purge(entity: Entity) -> DataFrame:
        remaining_df = archives.purge_feed(
            data.feed(entity), data.consumed(), entity, f"{output_path}/{entity.feed}"
        )
        return conform_feed(remaining_df, entity)

    return list_change_ids(
        dict(zip(ENTITIES, run_concurrently(spark, purge, ENTITIES)))
    )


def consumed_unloaded_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes marked as consumed but missing from the warehouse, which a purge would lose."""
    data = DataFolder(spark, data_dir)
    return consumed_but_not_loaded(data.all_changes(), data.consumed(), data.star())


def archive_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the order feed partitioned by operation and commit date, and return counts per partition."""
    archive_df = archives.archive_by_operation(
        DataFolder(spark, data_dir).feed(ORDER), new_scratch_path(spark, "archive")
    )
    return archives.archive_summary(archive_df).withColumnRenamed(
        "source_rows", "orders"
    )


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each feed into valid and quarantined rows, and list the reasons for each rejected row."""
    data = DataFolder(spark, data_dir)
    output_path = new_scratch_path(spark, "validated")

    def validate(entity: Entity) -> DataFrame:
        valid_path = f"{output_path}/valid/{entity.feed}"
        quarantine_path = f"{output_path}/quarantine/{entity.feed}"
        return archives.quarantine_feed(
            data.feed_as_written(entity), entity, valid_path, quarantine_path
        )

    return union_by_name(run_concurrently(spark, validate, ENTITIES))


def mirror_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge three batches of changes into a mirror of the order item table, and return its current state."""
    data = DataFolder(spark, data_dir)
    mirror = MirrorTable(spark, new_scratch_path(spark, "mirror"), ORDER_ITEM)
    for period in split_into_periods(BATCH_CUTOFFS):
        mirror.merge(data.changes(ORDER_ITEM, *period))
    return mirror.read()


def incremental_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate net sales per product over three batches, using only CDC row images."""
    data = DataFolder(spark, data_dir)
    product_sales = ProductSales(spark, new_scratch_path(spark, "product-sales"))
    for batch_id, period in enumerate(split_into_periods(BATCH_CUTOFFS), start=1):
        product_sales.add(data.changes(ORDER_ITEM, *period), batch_id)
    return product_sales.read()


def customer_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new value of each column changed by a customer update."""
    return audits.get_column_changes(
        DataFolder(spark, data_dir).changes(CUSTOMER), CUSTOMER
    )


def column_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the updates that change each column of each feed, to help decide which need history tracking."""
    data = DataFolder(spark, data_dir)
    return union_by_name(
        audits.count_updates_per_column(data.feed(entity), entity)
        for entity in ENTITIES
    )


def item_sequence_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistencies between consecutive CDC row images of each order item."""
    return audits.find_sequence_gaps(
        DataFolder(spark, data_dir).changes(ORDER_ITEM), ORDER_ITEM
    )


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's daily volume, duplicates, and late or backdated changes."""
    return audits.compute_feed_health(DataFolder(spark, data_dir).all_changes())


def orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan keys: orders, customers, products and suppliers that changes reference before they arrive."""
    data = DataFolder(spark, data_dir)
    return audits.find_orphan_keys(data.all_changes(), data.star())


def orders_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct source orders and their item totals as of the end of each batch."""
    data = DataFolder(spark, data_dir)
    return orders.get_orders_as_of(
        data.changes(ORDER), data.changes(ORDER_ITEM), BATCH_ENDS
    )


def order_lifecycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order with the times it was created, amended and cancelled."""
    data = DataFolder(spark, data_dir)
    return orders.build_order_lifecycle_fact(
        data.changes(ORDER), data.changes(ORDER_ITEM)
    )


def order_date_vs_booking_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily order totals by order date with those by last modified date."""
    return orders.compare_placed_and_booked_orders(
        DataFolder(spark, data_dir).changes(ORDER)
    )


def daily_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the daily totals of inserted orders against the items inserted with them."""
    data = DataFolder(spark, data_dir)
    return reconcile.reconcile_daily_totals(
        data.changes(ORDER), data.changes(ORDER_ITEM)
    )


def unbalanced_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active orders whose current total does not match the sum of their current items."""
    data = DataFolder(spark, data_dir)
    return reconcile.find_unbalanced_orders(
        data.changes(ORDER), data.changes(ORDER_ITEM)
    )
