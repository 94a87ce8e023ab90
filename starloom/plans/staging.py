"""Staging plans that load the change feeds with one net update per transaction."""

from pyspark.sql import DataFrame, SparkSession

from starloom.changes.conform import list_staged_changes
from starloom.changes.net import net_per_transaction
from starloom.model import (
    CUSTOMER,
    ENTITIES,
    ORDER,
    ORDER_ITEM,
    PRODUCT,
    SUPPLIER,
    Entity,
)
from starloom.plans.common import create_empty_warehouse
from starloom.sources.folder import DataFolder
from starloom.warehouse.staging import stage_feeds, staging_summary


def stage_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the customer feed, record it as consumed, and return the staging table."""
    return _stage_entity(DataFolder(spark, data_dir), CUSTOMER)


def stage_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the product feed, record it as consumed, and return the staging table."""
    return _stage_entity(DataFolder(spark, data_dir), PRODUCT)


def stage_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the supplier feed, record it as consumed, and return the staging table."""
    return _stage_entity(DataFolder(spark, data_dir), SUPPLIER)


def stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the order feed, record it as consumed, and return the staging table."""
    return _stage_entity(DataFolder(spark, data_dir), ORDER)


def stage_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the order item feed, record it as consumed, and return the staging table."""
    return _stage_entity(DataFolder(spark, data_dir), ORDER_ITEM)


def stage_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all feeds, simulating a restart after the first two, and return a per-feed summary."""
    source = DataFolder(spark, data_dir)
    warehouse = create_empty_warehouse(source)
    for entities in (ENTITIES[:2], ENTITIES):
        batch = warehouse.journal.begin("staging")
        stage_feeds(warehouse, source.feed, batch, net_per_transaction, entities)
    return staging_summary(warehouse, source.feed, batch)


def _stage_entity(source: DataFolder, entity: Entity) -> DataFrame:
    warehouse = create_empty_warehouse(source)
    stage_feeds(
        warehouse,
        source.feed,
        warehouse.journal.begin("staging"),
        net_per_transaction,
        [entity],
    )
    return list_staged_changes(warehouse.staging(entity).read())
