"""Shared constants and helpers for the built-in jobs."""

from datetime import datetime

from starloom.model import DIMENSIONS
from starloom.sources.folder import DataFolder
from starloom.sources.scratch import new_scratch_path
from starloom.warehouse.layout import (
    FACT_TABLE,
    Warehouse,
    WarehouseConfig,
    dimension_table,
)

# Commit timestamps at which multi-batch jobs split the feeds.
BATCH_CUTOFFS = (datetime(2024, 9, 1), datetime(2024, 11, 1))


def create_empty_warehouse(data: DataFolder) -> Warehouse:
    """Create an empty warehouse in a scratch directory."""
    return Warehouse(
        data.spark, WarehouseConfig(new_scratch_path(data.spark, "warehouse"))
    )


def create_warehouse_from_stored(data: DataFolder) -> Warehouse:
    """Create a warehouse on top of the data folder's existing star schema tables, without copying them."""
    origins = {
        dimension_table(entity): data.dimension_location(entity)
        for entity in DIMENSIONS
    }
    origins[FACT_TABLE] = data.fact_location()
    return Warehouse(
        data.spark,
        WarehouseConfig(new_scratch_path(data.spark, "warehouse"), origins=origins),
    )
