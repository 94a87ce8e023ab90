"""Jobs that validate, correct and export the fact table."""

from pyspark.sql import DataFrame, SparkSession

from starloom.facts import allocation, corrections, late_versions, star
from starloom.model import ORDER, ORDER_ITEM, PRODUCT
from starloom.plans.common import create_warehouse_from_stored
from starloom.sources.folder import DataFolder
from starloom.sources.scratch import new_scratch_path
from starloom.sources.tables import publish
from starloom.warehouse import exports, loads, upkeep


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all order and item inserts, updates and deletes, and publish the corrected order lines."""
    data = DataFolder(spark, data_dir)
    lines_df = corrections.corrected_lines(
        data.fact(), data.changes(ORDER), data.changes(ORDER_ITEM)
    )
    return publish(lines_df, new_scratch_path(spark, "corrected-lines"))


def recover_late_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover items that arrived in a different batch from their order, and separate those still pending."""
    data = DataFolder(spark, data_dir)
    output_path = new_scratch_path(spark, "late-items")
    items_df = exports.recover_items(
        data.fact(), data.changes(ORDER), data.changes(ORDER_ITEM), output_path
    )
    return items_df.select(
        "order_item_id", "order_id", "status", "order_number", "datekey", "amount"
    )


def append_late_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the fact table with items that arrived after their order was loaded, and return the new rows."""
    data = DataFolder(spark, data_dir)
    return upkeep.append_late_items(
        create_warehouse_from_stored(data),
        data.changes(ORDER),
        data.changes(ORDER_ITEM),
        "backfill",
    )


def stale_product_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact rows that reference the wrong product version because of backdated changes."""
    data = DataFolder(spark, data_dir)
    return late_versions.stale_product_keys(data.star(), data.changes(PRODUCT))


def refresh_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dimensions, redo key lookups for existing fact rows of the feeds' orders, and list changed keys."""
    data = DataFolder(spark, data_dir)
    warehouse = create_warehouse_from_stored(data)
    batch_id = warehouse.journal.begin("dimensions")
    loads.load_dimensions(warehouse, data.all_changes(), batch_id)
    warehouse.journal.finish(batch_id)
    return upkeep.refresh_keys(
        warehouse, data.changes(ORDER), data.changes(ORDER_ITEM), "refresh-keys"
    )


def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact table with one row per item and unique keys, and report the duplicates removed per row."""
    return upkeep.deduplicate_fact(
        create_warehouse_from_stored(DataFolder(spark, data_dir)), "deduplicate"
    ).select(
        "order_id",
        "order_item_id",
        "factkey",
        "stored_factkey",
        "rekeyed",
        "amount",
        "customerkey",
        "removed_rows",
        "removed_amount",
    )


def allocate_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each order's total across its items, exact to the cent, so it can be summed by product."""
    return allocation.allocate_totals(DataFolder(spark, data_dir).fact())


def key_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fact foreign keys per day that are null, orphaned, or reference a version not valid at the time."""
    return star.key_faults(DataFolder(spark, data_dir).star())


def partition_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table partitioned by month, validate control totals, and summarize each partition."""
    fact_df = DataFolder(spark, data_dir).fact()
    return exports.month_summary(
        exports.write_by_month(fact_df, new_scratch_path(spark, "fact-by-month"))
    )


def export_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema as one denormalized table for reporting tools, and read it back."""
    return publish(
        star.wide_table(DataFolder(spark, data_dir).star()),
        new_scratch_path(spark, "wide-table"),
    )
