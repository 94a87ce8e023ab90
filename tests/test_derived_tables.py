"""Tests for archives, quarantines, exports and incrementally maintained tables."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size

from starloom.changes.validation import SchemaMismatchError
from starloom.facts.allocation import allocate_totals
from starloom.history.current import latest_versions_as_inserts
from starloom.model import (
    AFTER_UPDATE,
    CUSTOMER,
    DELETE,
    FACT_SCHEMA,
    INSERT,
    ORDER,
    ORDER_ITEM,
    SUPPLIER,
)
from starloom.plans import history, get_reference_sql
from starloom.sources.tables import PartitionedTable
from starloom.warehouse.archives import (
    archive_by_operation,
    purge_feed,
    quarantine_feed,
)
from starloom.warehouse.exports import (
    ControlTotalMismatch,
    recover_items,
    write_by_month,
)
from starloom.warehouse.incremental import MirrorTable, ProductSales
from tests.shop import item, order
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    change,
    make_changes_df,
    crash_before_marking,
    make_df,
    july,
)


def test_rearchiving_overwrites_only_affected_day(dirty, tmp_path):
    feed_df = dirty.feed(ORDER)
    is_target_day = col("cdc_commit_time").cast("date") == "2024-09-01"
    assert_same_rows(
        archive_by_operation(feed_df, str(tmp_path)).select(feed_df.columns),
        feed_df.distinct(),
    )
    assert list(tmp_path.glob("*/route=delete/commit_day=2024-09-01/*.parquet"))

    is_insert = col("cdc_operation") == INSERT
    archive_df = archive_by_operation(
        feed_df.filter(is_target_day & is_insert), str(tmp_path)
    )
    assert_same_rows(
        archive_df.select(feed_df.columns),
        feed_df.filter(~is_target_day | is_insert).distinct(),
    )


def test_in_place_purge_is_idempotent(dirty, tmp_path):
    purged_df = purge_feed(dirty.feed(ORDER), dirty.consumed(), ORDER, str(tmp_path))
    assert purged_df.schema == ORDER.feed_schema
    with crash_before_marking("batch=00000002"):
        purge_feed(purged_df, dirty.consumed(), ORDER, str(tmp_path))
    assert_same_rows(
        purge_feed(purged_df, dirty.consumed(), ORDER, str(tmp_path)), purged_df
    )


def test_every_distinct_row_is_either_valid_or_quarantined(spark, dirty, tmp_path):
    feed_df = dirty.feed_as_written(CUSTOMER)
    quarantine_feed(
        feed_df, CUSTOMER, str(tmp_path / "valid"), str(tmp_path / "rejected")
    )
    valid_df, rejected_df = (
        spark.read.parquet(f"{tmp_path}/{name}/*") for name in ("valid", "rejected")
    )
    assert (
        not valid_df.isEmpty()
        and rejected_df.agg(F.min(size("reasons"))).first()[0] > 0
    )
    assert_same_rows(
        valid_df.unionByName(rejected_df.drop("reasons")), feed_df.distinct()
    )


@pytest.mark.parametrize(
    "alter, complaint",
    [
        (lambda df: df.drop("city"), "city should be string but is absent"),
        (lambda df: df.withColumn("email", lit("")), "email should be absent"),
        (
            lambda df: df.withColumn("id", col("id").cast("int")),
            "id should be bigint but is int",
        ),
    ],
)
def test_schema_mismatch_raises_before_writing(dirty, tmp_path, alter, complaint):
    with pytest.raises(SchemaMismatchError, match=complaint):
        quarantine_feed(
            alter(dirty.feed(CUSTOMER)),
            CUSTOMER,
            str(tmp_path / "valid"),
            str(tmp_path / "rejected"),
        )
    assert not list(tmp_path.iterdir())


def test_overwriting_month_preserves_files_in_other_partitions(dirty, tmp_path):
    before_df = write_by_month(dirty.fact(), str(tmp_path))
    assert_same_rows(before_df.drop("partition_month"), dirty.fact())
    after_df = write_by_month(
        dirty.fact().filter("datekey = '20230101'").limit(1), str(tmp_path)
    )
    assert after_df.filter("partition_month = '202301'").count() == 1
    assert all(
        "=202301/" in file
        for file in set(before_df.inputFiles()) ^ set(after_df.inputFiles())
    )


def test_write_with_missing_rows_is_not_published(dirty, tmp_path, monkeypatch):
    original_save = PartitionedTable._save
    monkeypatch.setattr(
        PartitionedTable,
        "_save",
        lambda table, df, path: original_save(table, df.limit(5), path),
    )
    with pytest.raises(ControlTotalMismatch):
        write_by_month(dirty.fact(), str(tmp_path))
    assert not list(tmp_path.glob("*/_PUBLISHED"))


def test_pending_item_is_recovered_once_when_order_arrives(spark, empty, tmp_path):
    def run_recovery(orders: list[dict], items: list[dict]):
        feeds = make_changes_df(spark, ORDER, orders), make_changes_df(
            spark, ORDER_ITEM, items
        )
        return recover_items(empty.fact(), *feeds, str(tmp_path)).select(
            "order_item_id", "status", "datekey"
        )

    early_item = item(1, 100, 10, quantity=1)
    late_order = order(2, 10, july(3), customer=1, total=5) | {
        "cdc_commit_time": july(3)
    }
    assert_same_rows(run_recovery([], [early_item]), [(100, "waiting", None)])
    assert_same_rows(run_recovery([late_order], []), [(100, "early", "20240703")])
    assert_same_rows(run_recovery([late_order], [early_item]), [])


def test_mirror_handles_failed_merge_and_stale_batch_replay(spark, tmp_path):
    mirror = MirrorTable(spark, str(tmp_path), ORDER_ITEM)
    first_batch_df = make_changes_df(
        spark,
        ORDER_ITEM,
        [change(1, INSERT, 7, quantity=1), change(2, INSERT, 8, quantity=1)],
    )
    second_batch_df = make_changes_df(
        spark,
        ORDER_ITEM,
        [change(3, DELETE, 7), change(4, AFTER_UPDATE, 8, quantity=None)],
    )
    mirror.merge(first_batch_df)
    with crash_before_marking("batch=00000002"):
        mirror.merge(second_batch_df)
    assert_same_rows(
        mirror.read().select("order_item_id", "quantity"), [(7, 1), (8, 1)]
    )
    mirror.merge(second_batch_df)
    mirror.merge(first_batch_df)
    assert_same_rows(mirror.read().select("order_item_id", "quantity"), [(8, None)])


def test_scd1_merge_is_idempotent_for_feed_and_stored_versions(spark, dirty, tmp_path):
    suppliers = MirrorTable(spark, str(tmp_path), SUPPLIER)
    stored_df = latest_versions_as_inserts(dirty.dimension(SUPPLIER), SUPPLIER)
    feed_df = dirty.changes(SUPPLIER)
    for changes_df in (stored_df, feed_df, feed_df, stored_df):
        suppliers.merge(changes_df)
    assert_matches_sql(
        suppliers.read_with_deleted(),
        get_reference_sql(history.current_suppliers),
        dirty.path,
    )


def test_sales_totals_apply_batches_exactly_once_and_in_order(spark, tmp_path):
    totals = ProductSales(spark, str(tmp_path))
    batch_df = make_changes_df(spark, ORDER_ITEM, [item(1, 100, 10, quantity=2)])
    totals.add(batch_df, 1)
    totals.add(batch_df, 1)
    with pytest.raises(ValueError, match="batch 2 has to be added"):
        totals.add(batch_df, 3)
    assert_same_rows(totals.read(), [(1, 1, 2, 10)])


def test_allocated_amounts_sum_exactly_to_order_total(spark):
    orders = {
        1: ("1.00", ["1", "1", "1"]),
        2: ("-0.05", ["0", None]),
        3: ("9.00", ["-4", "2"]),
        4: (None, ["1"]),
        5: ("1000000000.00", ["1e10", "2e10"]),
    }
    rows = [
        {
            "factkey": 10 * order_id + item_id,
            "order_id": order_id,
            "order_item_id": item_id,
            "amount": amount and Decimal(amount),
            "total_amount": total and Decimal(total),
        }
        for order_id, (total, amounts) in orders.items()
        for item_id, amount in enumerate(amounts)
    ]
    allocated = (
        allocate_totals(make_df(spark, FACT_SCHEMA, rows + rows))
        .orderBy("factkey")
        .collect()
    )
    expected = [
        "0.33",
        "0.33",
        "0.34",
        "-0.02",
        "-0.03",
        "0.00",
        "9.00",
        "None",
        "333333333.33",
        "666666666.67",
    ]
    assert [str(row.allocated_amount) for row in allocated] == expected
