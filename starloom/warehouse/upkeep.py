"""Maintenance jobs that repair or update the star schema between loads.

Each job runs as its own batch under the caller's label and reads the previous batch's snapshot,
so rerunning a label is idempotent. Its writes become visible only once all tables are committed.
In the fact table, only the affected order ID ranges are rewritten.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starloom.changes.state import get_first_inserts
from starloom.facts import late_versions
from starloom.facts.corrections import build_corrected_fact, deduplicated
from starloom.facts.late_items import filled_placeholders, missing_rows
from starloom.history import integrity
from starloom.history.current import resynced
from starloom.history.customers import (
    erase_deleted_customer_pii,
    build_inferred_members,
)
from starloom.history.versions import (
    add_versions,
    close_deleted_versions,
    get_deletions,
    is_open,
    build_new_versions,
)
from starloom.model import (
    CUSTOMER,
    DIMENSIONS,
    FACT_SCHEMA,
    ORDER,
    ORDER_ITEM,
    Entity,
    Star,
)
from starloom.operators.joins import anti_join_unique_keys, semi_join, anti_join
from starloom.operators.picks import union_by_name
from starloom.session import run_concurrently
from starloom.sources.scratch import checkpoint, materialise_to_parquet
from starloom.warehouse.layout import Warehouse
from starloom.warehouse.loads import load_calendar


def repair_dimension(warehouse: Warehouse, entity: Entity, label: str) -> DataFrame:
    """Merge duplicate versions, fix end dates and remap fact keys to the retained versions. Returns a repair report."""
    with _batch(warehouse, label, f"repair-{entity.name}") as (batch, star):
        repair_plan = checkpoint(integrity.plan_repair(star.dimension(entity), entity))
        # Write the fact table first: its new keys exist in the old dimension, but its old keys may not exist in the new one.
        affected_rows = semi_join(
            star.fact,
            integrity.get_merged_key_mapping(repair_plan, entity),
            [entity.fact_key],
        )
        warehouse.fact.revise(
            affected_rows,
            lambda df: integrity.remap_fact_keys(df, repair_plan, entity),
            batch,
        )
        warehouse.dimension(entity).replace(
            integrity.apply_repair_plan(repair_plan, entity), batch
        )
    return integrity.build_repair_report(star.fact, repair_plan, entity)


def resync_dimension(
    warehouse: Warehouse,
    entity: Entity,
    extract: DataFrame,
    taken_at: datetime,
    label: str,
) -> DataFrame:
    """Synchronize a dimension with a full extract of its source table. Returns the published dimension."""
    with _batch(warehouse, label, f"resync-{entity.name}") as (batch, star):
        warehouse.dimension(entity).replace(
            resynced(star.dimension(entity), extract, entity, taken_at), batch
        )
    return warehouse.dimension(entity).read(batch)


def infer_customers(
    warehouse: Warehouse,
    customer_changes: DataFrame,
    order_changes: DataFrame,
    label: str,
) -> DataFrame:
    """Add and return inferred members (versions without attributes) for orders that precede their customer."""
    with _batch(warehouse, label, "infer") as (batch, star):
        inferred_members = build_inferred_members(
            star.customer, customer_changes, order_changes
        )
        warehouse.dimension(CUSTOMER).revise(
            inferred_members,
            lambda versions: union_by_name([versions, inferred_members]),
            batch,
        )
    return inferred_members


def erase_customers(
    warehouse: Warehouse, customer_changes: DataFrame, label: str
) -> DataFrame:
    """Erase the PII of deleted customers. Returns the dimension with an `erased` flag on each version.

    Only the redacted dimension is written. Earlier batches still contain the PII until they are deleted.
    """
    with _batch(warehouse, label, "erase") as (batch, star):
        redacted_df = erase_deleted_customer_pii(star.customer, customer_changes)
        warehouse.dimension(CUSTOMER).replace(redacted_df, batch)
    return redacted_df


def append_late_items(
    warehouse: Warehouse, order_changes: DataFrame, item_changes: DataFrame, label: str
) -> DataFrame:
    """Backfill late-arriving item inserts for orders already in the fact table. Returns the appended rows.

    If an order previously had no items, its placeholder row is removed.
    """
    with _batch(warehouse, label, "backfill") as (batch, star):
        missing_items = anti_join_unique_keys(
            get_first_inserts(item_changes, ORDER_ITEM), star.fact, ["order_item_id"]
        )
        late_items = checkpoint(semi_join(missing_items, star.fact, ["order_id"]))
        orders = checkpoint(
            get_first_inserts(semi_join(order_changes, late_items, ["order_id"]), ORDER)
        )
        stale_placeholders = checkpoint(filled_placeholders(star.fact, late_items))
        warehouse.fact.revise(
            stale_placeholders,
            lambda df: anti_join(df, stale_placeholders, late_versions.ROW_IDENTITY),
            batch,
        )
        warehouse.fact.append_numbered(missing_rows(star, orders, late_items), batch)
    return warehouse.fact.read_batch(batch)


def refresh_keys(
    warehouse: Warehouse, order_changes: DataFrame, item_changes: DataFrame, label: str
) -> DataFrame:
    """Update foreign keys across the fact table for late-arriving dimension versions. Returns the key changes."""
    with _batch(warehouse, label, "rekey") as (batch, star):
        stale_keys = materialise_to_parquet(
            late_versions.outdated_keys(star, order_changes, item_changes),
            "outdated-keys",
        )
        warehouse.fact.revise(
            stale_keys, lambda df: late_versions.with_due_keys(df, stale_keys), batch
        )
    return late_versions.key_moves(stale_keys)


def apply_corrections(
    warehouse: Warehouse, changes: Mapping[Entity, DataFrame], label: str
) -> None:
    """Apply all inserts, updates and deletes to the star schema, unlike a regular load, which only adds rows.

    Dimensions are loaded first and the fact table is corrected against them, as they were before closing the
    versions of deleted rows. Reapplying the same changes under any label leaves the data unchanged.
    """
    with _batch(warehouse, label, "correct") as (batch, star):

        def load_dimension(entity: Entity) -> DataFrame:
            table = warehouse.dimension(entity)
            existing_versions = star.dimension(entity)
            new_versions = build_new_versions(
                existing_versions,
                changes[entity],
                entity,
                after=table.highest(batch - 1),
            )
            deletions = checkpoint(get_deletions(changes[entity], entity))
            affected_ids = checkpoint(
                union_by_name(
                    [
                        new_versions,
                        semi_join(
                            existing_versions.filter(is_open()), deletions, [entity.key]
                        ),
                    ]
                ).select(entity.key)
            )
            versions = materialise_to_parquet(
                add_versions(existing_versions, new_versions, entity), "loaded-versions"
            )
            updated_versions = close_deleted_versions(
                versions.filter(table.is_around(affected_ids)), deletions, entity
            )
            table.revise(affected_ids, lambda _: updated_versions, batch)
            return versions

        load_calendar(warehouse.calendar, batch)
        loaded_star = Star(
            star.fact, *run_concurrently(warehouse.spark, load_dimension, DIMENSIONS)
        )
        corrected_fact = build_corrected_fact(
            loaded_star, changes[ORDER], changes[ORDER_ITEM]
        ).select(FACT_SCHEMA.names)
        retained_rows = corrected_fact.filter(col("factkey").isNotNull())
        warehouse.fact.revise_to(
            union_by_name([retained_rows, star.fact.filter(col("order_id").isNull())]),
            batch,
        )
        warehouse.fact.append_numbered(
            corrected_fact.filter(col("factkey").isNull()), batch
        )


def deduplicate_fact(warehouse: Warehouse, label: str) -> DataFrame:
    """Deduplicate to one row per order item with unique keys. Returns each retained row with details of its removed duplicates."""
    with _batch(warehouse, label, "deduplicate") as (batch, star):
        deduplicated_fact = deduplicated(star.fact)
        warehouse.fact.replace(deduplicated_fact, batch)
    return deduplicated_fact


def compact_fact(warehouse: Warehouse, label: str) -> None:
    """Compact the fact table's appended batches into a single batch."""
    with _batch(warehouse, label, "compact") as (batch, star):
        warehouse.fact.replace(star.fact, batch)


@contextmanager
def _batch(warehouse: Warehouse, label: str, job: str) -> Iterator[tuple[int, Star]]:
    batch = warehouse.journal.begin(label, job)
    yield batch, warehouse.star(batch - 1)
    warehouse.journal.finish(batch)
