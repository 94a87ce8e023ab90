"""Tests for the output and idempotency of star schema maintenance jobs."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from starloom.facts.corrections import corrected_lines
from starloom.history.customers import PII_COLUMNS
from starloom.history.integrity import find_version_violations
from starloom.model import CUSTOMER, FACT_SCHEMA, ORDER, ORDER_ITEM
from starloom.plans.common import create_warehouse_from_stored
from starloom.plans.history import EXTRACTED_AT
from starloom.reports.sales import calendar_rollup
from starloom.warehouse import upkeep
from starloom.warehouse.inventory import superseded_folders
from starloom.warehouse.layout import Warehouse
from tests.shop import item, order
from tests.support import (
    assert_same_rows,
    assert_unique_keys,
    crash_before_marking,
)


@pytest.fixture
def stored(dirty) -> Warehouse:
    return create_warehouse_from_stored(dirty)


def get_order_files(warehouse: Warehouse, order_id: int) -> set[str]:
    return {
        file
        for file in warehouse.star().fact.inputFiles()
        if f"range_of_1={order_id}/" in file
    }


def count_rows_with_customer(fact_df, customers_df) -> int:
    return fact_df.join(customers_df, col("customerkey") == col("dimkey")).count()


def test_repair_fixes_violations_and_preserves_referential_integrity_across_crash(
    dirty, stored
):
    matched_count = count_rows_with_customer(dirty.fact(), dirty.dimension(CUSTOMER))
    with crash_before_marking("core/dimcustomer"):
        upkeep.repair_dimension(stored, CUSTOMER, "repair")
    assert (
        count_rows_with_customer(stored.fact.read(), stored.dimension(CUSTOMER).read())
        == matched_count
    )

    report_df = upkeep.repair_dimension(stored, CUSTOMER, "repair")
    star = stored.star()
    assert report_df.filter("moved_facts > 0").count() > 0
    assert (star.fact.count(), count_rows_with_customer(star.fact, star.customer)) == (
        dirty.fact().count(),
        matched_count,
    )
    # A version that starts on or after the sentinel end date cannot be given a valid date range.
    repairable_df = star.customer.join(
        star.customer.filter("start_date >= '2030-12-30'"), "customer_id", "left_anti"
    )
    assert find_version_violations(repairable_df, CUSTOMER).isEmpty()
    assert (
        upkeep.repair_dimension(stored, CUSTOMER, "again")
        .filter("repair != 'kept'")
        .isEmpty()
    )


def test_resync_to_same_snapshot_is_idempotent(dirty, stored):
    first_run_df = upkeep.resync_dimension(
        stored, CUSTOMER, dirty.snapshot(CUSTOMER), EXTRACTED_AT, "once"
    )
    assert_same_rows(
        upkeep.resync_dimension(
            stored, CUSTOMER, dirty.snapshot(CUSTOMER), EXTRACTED_AT, "twice"
        ),
        first_run_df,
    )


def test_inferred_customers_are_inserted_once_with_null_attributes(dirty, stored):
    feeds = dirty.changes(CUSTOMER), dirty.changes(ORDER)
    inferred_rows = upkeep.infer_customers(stored, *feeds, "once").collect()
    assert inferred_rows and upkeep.infer_customers(stored, *feeds, "twice").isEmpty()
    expected = [
        (row.dimkey, row.customer_id, *[None] * 5, row.start_date, row.end_date)
        for row in inferred_rows
    ]
    assert_same_rows(
        stored.star().customer, [*dirty.dimension(CUSTOMER).collect(), *expected]
    )


def test_files_written_by_erasure_contain_no_pii_for_erased_customers(dirty, stored):
    erased_df = upkeep.erase_customers(stored, dirty.changes(CUSTOMER), "erase").filter(
        "erased"
    )
    written_df = dirty.spark.read.parquet(
        *map(str, Path(stored.config.root).rglob("*.parquet"))
    )
    pii_df = written_df.join(erased_df, "customer_id", "left_semi").select(*PII_COLUMNS)
    assert_same_rows(pii_df.distinct(), [[None] * len(PII_COLUMNS)])


def test_deduplicated_fact_has_only_existing_rows_with_unique_items_and_keys(
    dirty, stored
):
    upkeep.deduplicate_fact(stored, "once")
    fact_df = stored.star().fact
    assert fact_df.schema == FACT_SCHEMA
    assert fact_df.drop("factkey").subtract(dirty.fact().drop("factkey")).isEmpty()
    assert_unique_keys(fact_df, "factkey")
    assert (
        upkeep.deduplicate_fact(stored, "twice")
        .filter("rekeyed OR removed_rows > 0")
        .isEmpty()
    )


def test_compaction_preserves_rows_and_supersedes_only_warehouse_managed_folders(
    dirty, stored
):
    upkeep.compact_fact(stored, "once")
    assert superseded_folders(stored) == []
    upkeep.compact_fact(stored, "twice")
    assert superseded_folders(stored) == [stored.fact.parts()[1].path]
    assert_same_rows(stored.star().fact, dirty.fact())


def test_corrected_lines_is_idempotent(dirty):
    feeds = dirty.changes(ORDER), dirty.changes(ORDER_ITEM)
    first_run_df = corrected_lines(dirty.fact(), *feeds)
    assert_same_rows(
        corrected_lines(
            first_run_df.withColumnRenamed("stored_factkey", "factkey"), *feeds
        ),
        first_run_df,
    )


def test_apply_corrections_is_idempotent_on_dirty_tables(dirty, stored):
    for label in ("once", "twice"):
        upkeep.apply_corrections(stored, dirty.all_changes(), label)
    for first_run_df, second_run_df in zip(stored.star(1), stored.star(2)):
        assert_same_rows(second_run_df, first_run_df)
