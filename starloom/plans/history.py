"""Jobs that query, validate and repair dimension history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starloom.history import current, customers, in_force, integrity
from starloom.history.versions import build_history_with_deletes
from starloom.model import CUSTOMER, DIMENSIONS, ORDER, PRODUCT, SUPPLIER
from starloom.operators.picks import union_by_name
from starloom.plans.common import create_warehouse_from_stored
from starloom.sources.folder import DataFolder
from starloom.sources.scratch import new_scratch_path
from starloom.sources.tables import publish
from starloom.warehouse import upkeep
from starloom.warehouse.incremental import MirrorTable

# Extraction timestamp of the full customer snapshot in the data folder.
EXTRACTED_AT = datetime(2025, 1, 8)

# First day of each of the twenty months from January 2023 to August 2024.
CATALOGUE_MONTHS = tuple(
    datetime(2023 + month // 12, month % 12 + 1, 1) for month in range(20)
)


def customers_closed_on_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish customer history in which a delete closes the current version and a later insert opens a new one."""
    data = DataFolder(spark, data_dir)
    history_df = build_history_with_deletes(
        data.dimension(CUSTOMER), data.changes(CUSTOMER), CUSTOMER
    )
    return publish(history_df, new_scratch_path(spark, "customer-history"))


def current_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current row for each supplier, including soft-deleted suppliers."""
    data = DataFolder(spark, data_dir)
    mirror = MirrorTable(spark, new_scratch_path(spark, "current-suppliers"), SUPPLIER)
    mirror.merge(
        union_by_name(
            [
                current.latest_versions_as_inserts(data.dimension(SUPPLIER), SUPPLIER),
                data.changes(SUPPLIER),
            ]
        )
    )
    return mirror.read_with_deleted()


def monthly_catalogues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots of products, their suppliers and list prices as of the start of each month."""
    snapshots_df = in_force.build_dimension_snapshots(
        DataFolder(spark, data_dir).dimension(PRODUCT), PRODUCT, CATALOGUE_MONTHS
    )
    return snapshots_df.drop("product_name", "package", "start_date", "end_date")


def product_effective_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which lookups resolve to each product version, accounting for overlaps and gaps."""
    return in_force.get_effective_periods(
        DataFolder(spark, data_dir).dimension(PRODUCT), PRODUCT
    )


def product_supplier_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join product and supplier history into a single timeline."""
    data = DataFolder(spark, data_dir)
    return in_force.join_product_supplier_periods(
        data.dimension(PRODUCT), data.dimension(SUPPLIER)
    )


def closed_interval_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which orders a closed-interval lookup would duplicate or leave unmatched."""
    data = DataFolder(spark, data_dir)
    return in_force.find_closed_interval_matches(
        data.changes(ORDER), data.dimension(CUSTOMER), data.changes(CUSTOMER)
    )


def version_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlaps, gaps, duplicate versions and invalid open-ended rows in all three dimensions."""
    data = DataFolder(spark, data_dir)
    return union_by_name(
        integrity.find_version_violations(data.dimension(entity), entity)
        for entity in DIMENSIONS
    )


def repair_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the customer dimension, remap fact rows to the surviving versions, and report the repairs."""
    return upkeep.repair_dimension(
        create_warehouse_from_stored(DataFolder(spark, data_dir)), CUSTOMER, "repair"
    )


def customer_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose state in the full snapshot differs from the warehouse and CDC feed."""
    data = DataFolder(spark, data_dir)
    return current.drift(
        data.dimension(CUSTOMER),
        data.changes(CUSTOMER),
        data.snapshot(CUSTOMER),
        CUSTOMER,
    )


def resync_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resync the customer dimension with the full snapshot, and return the dimension."""
    data = DataFolder(spark, data_dir)
    warehouse = create_warehouse_from_stored(data)
    return upkeep.resync_dimension(
        warehouse, CUSTOMER, data.snapshot(CUSTOMER), EXTRACTED_AT, "resync"
    )


def infer_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add and return inferred members (placeholder versions) for orders that precede their customer."""
    data = DataFolder(spark, data_dir)
    return upkeep.infer_customers(
        create_warehouse_from_stored(data),
        data.changes(CUSTOMER),
        data.changes(ORDER),
        "infer",
    )


def erase_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase PII from every version of each deleted customer, and return the dimension."""
    data = DataFolder(spark, data_dir)
    return upkeep.erase_customers(
        create_warehouse_from_stored(data), data.changes(CUSTOMER), "erase"
    )


def customer_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer history for city and country only, with one row per continuous period at a location."""
    return customers.build_location_history(
        DataFolder(spark, data_dir).dimension(CUSTOMER)
    )


def duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one durable key to each cluster of customer IDs linked by phone number, or by name and city."""
    data = DataFolder(spark, data_dir)
    return customers.cluster_duplicate_customers(
        data.dimension(CUSTOMER), data.changes(CUSTOMER)
    )
