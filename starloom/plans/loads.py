"""Jobs that load individual star schema tables or the entire warehouse."""

from pyspark.sql import DataFrame, SparkSession

from starloom.changes.net import net_per_transaction
from starloom.facts.build import keys_for_new_items
from starloom.facts.star import flag_days_in_use, with_version_start_dates
from starloom.functions.dates import split_into_periods
from starloom.history.versions import diff_versions
from starloom.model import CUSTOMER, ENTITIES, ORDER_ITEM, PRODUCT, SUPPLIER, Entity
from starloom.plans.common import (
    BATCH_CUTOFFS,
    create_empty_warehouse,
    create_warehouse_from_stored,
)
from starloom.reports.sales import daily_sales_by_country_pair, join_calendar_to_sales
from starloom.sources.folder import DataFolder
from starloom.sources.tables import Table
from starloom.warehouse import loads, upkeep
from starloom.warehouse.inventory import table_counts
from starloom.warehouse.layout import Warehouse


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the customer feed into the existing SCD Type 2 dimension, and return the dimension."""
    return _load_dimension(DataFolder(spark, data_dir), CUSTOMER).read()


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the product feed into the existing SCD Type 2 dimension, and return the dimension."""
    return _load_dimension(DataFolder(spark, data_dir), PRODUCT).read()


def load_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the supplier feed into the existing SCD Type 2 dimension, and return the dimension."""
    return _load_dimension(DataFolder(spark, data_dir), SUPPLIER).read()


def product_load_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product dimension, and list the versions that were added or whose effective dates changed."""
    table = _load_dimension(DataFolder(spark, data_dir), PRODUCT)
    return diff_versions(table.read(through=0), table.read(), PRODUCT)


def load_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the calendar dimension if it is missing, and flag the dates referenced by the fact table."""
    warehouse = create_warehouse_from_stored(DataFolder(spark, data_dir))
    loads.load_calendar(warehouse.calendar, batch=1)
    return flag_days_in_use(warehouse.calendar.read(), warehouse.fact.read())


def calendar_with_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the calendar dimension, and return each date with its sales from the fact table."""
    warehouse = create_warehouse_from_stored(DataFolder(spark, data_dir))
    loads.load_calendar(warehouse.calendar, batch=1)
    return join_calendar_to_sales(warehouse.calendar.read(), warehouse.fact.read())


def load_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dimensions, append new orders to the fact table, and return the appended rows."""
    data = DataFolder(spark, data_dir)
    warehouse = create_warehouse_from_stored(data)
    batch_id = warehouse.journal.begin("load")
    loads.load_star(warehouse, data.all_changes(), batch_id)
    return with_version_start_dates(
        warehouse.fact.read_batch(batch_id), warehouse.star()
    )


def next_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign gapless, deterministic keys to items missing from the fact table, starting after its maximum key."""
    data = DataFolder(spark, data_dir)
    return keys_for_new_items(data.changes(ORDER_ITEM), data.fact())


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline on the existing warehouse, and aggregate sales by day and country pair."""
    data = DataFolder(spark, data_dir)
    warehouse = create_warehouse_from_stored(data)
    batch_id = loads.run_load(warehouse, data.feed, "daily", net_per_transaction)
    return daily_sales_by_country_pair(
        warehouse.star(), new_after=warehouse.fact.highest(through=batch_id - 1)
    )


def corrected_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all inserts, updates and deletes to the existing warehouse, and return the corrected fact table."""
    data = DataFolder(spark, data_dir)
    warehouse = create_warehouse_from_stored(data)
    upkeep.apply_corrections(warehouse, data.all_changes(), "corrections")
    star = warehouse.star()
    return with_version_start_dates(star.fact, star)


def first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load from the feeds into an empty warehouse, and return counts for each table."""
    data = DataFolder(spark, data_dir)
    warehouse = create_empty_warehouse(data)
    loads.load_star(warehouse, data.all_changes(), warehouse.journal.begin("first"))
    return table_counts(warehouse)


def catch_up_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a backlog in three batches, with a restart partway through the second, and return the appended rows."""
    data = DataFolder(spark, data_dir)
    warehouse = create_warehouse_from_stored(data)
    _process_backlog(warehouse, data, until=[loads.FACT_LOAD, loads.DIMENSION_LOAD])
    _process_backlog(
        warehouse, data, until=[loads.FACT_LOAD] * (len(BATCH_CUTOFFS) + 1)
    )
    start_date_columns = ["customer_start", "product_start", "supplier_start"]
    appended_df = with_version_start_dates(
        warehouse.fact.read_appended(), warehouse.star()
    )
    return appended_df.select(
        "batch",
        "factkey",
        "order_id",
        "order_item_id",
        "amount",
        "datekey",
        *start_date_columns,
    )


def _process_backlog(warehouse: Warehouse, data: DataFolder, until: list[str]) -> None:
    """Load the backlog batches in order, stopping each after its corresponding step in `until`."""
    for batch_number, (period, last_step) in enumerate(
        zip(split_into_periods(BATCH_CUTOFFS), until), start=1
    ):
        changes = {entity: data.changes(entity, *period) for entity in ENTITIES}
        loads.load_star(
            warehouse,
            changes,
            warehouse.journal.begin(f"backlog-{batch_number}"),
            last_step,
            from_backlog=True,
        )


def _load_dimension(data: DataFolder, entity: Entity) -> Table:
    table = create_warehouse_from_stored(data).dimension(entity)
    loads.load_dimension(table, data.changes(entity), entity, batch=1)
    return table
