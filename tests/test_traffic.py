"""Tests for the scan volume, shuffle volume and task size of loads when tables are too large to broadcast."""

import re
from collections.abc import Callable
from datetime import timedelta
from decimal import Decimal
from random import Random
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, nullif

from starloom.changes.net import net_per_transaction
from starloom.changes.transactions import summarize_transactions
from starloom.facts.corrections import build_corrected_fact
from starloom.history.versions import add_versions
from starloom.model import (
    AFTER_UPDATE,
    CUSTOMER,
    DELETE,
    DIMENSIONS,
    FACT_SCHEMA,
    INSERT,
    LONG,
    OPEN_END,
    ORDER,
    ORDER_ITEM,
    schema,
)
from starloom.operators.picks import first_per_key, resolve_duplicates
from starloom.plans.common import BATCH_CUTOFFS, create_warehouse_from_stored
from starloom.plans.loads import catch_up_with_restart
from starloom.sources.folder import DataFolder
from starloom.sources.ranges import RangePartitionedTable
from starloom.warehouse import upkeep
from tests.support import (
    assert_same_rows,
    change,
    make_changes_df,
    executed_plan,
    make_df,
    july,
    largest_task_share,
    lsn,
    recorded,
)

IDS, ORDERS, ITEMS_PER_ORDER = 400, 4000, 5
ORDER_ITEM_COUNT = ORDERS * ITEMS_PER_ORDER


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> DataFolder:
    """Generate synthetic orders, half in the fact table and half in the CDC feeds.

    Each dimension member has one version, whose surrogate key equals its business key.
    """
    session = spark.newSession()
    randrange = Random(1).randrange
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    data = DataFolder(session, str(tmp_path_factory.mktemp("shop")))
    fact_rows = []
    feeds = {entity: [] for entity in (*DIMENSIONS, ORDER, ORDER_ITEM)}
    for order_id in range(2 * ORDERS):
        timestamp = july(2) + timedelta(seconds=order_id)
        customer_id = randrange(IDS)
        total = Decimal(randrange(9999))
        if order_id >= ORDERS:
            feeds[ORDER].append(
                change(
                    order_id,
                    INSERT,
                    order_id,
                    timestamp,
                    customerid=customer_id,
                    totalamount=total,
                )
            )
        for item_id in range(
            order_id * ITEMS_PER_ORDER, (order_id + 1) * ITEMS_PER_ORDER
        ):
            product_id = randrange(IDS)
            price = Decimal(randrange(9999))
            if order_id >= ORDERS:
                values = {
                    "orderid": order_id,
                    "productid": product_id,
                    "unitprice": price,
                    "quantity": 2,
                }
                feeds[ORDER_ITEM].append(
                    change(order_id, INSERT, item_id, timestamp, item_id, **values)
                )
            else:
                dimension_keys = ("20240702", customer_id, product_id, product_id)
                fact_rows.append(
                    (
                        item_id + 1,
                        order_id,
                        item_id,
                        None,
                        price,
                        2,
                        2 * price,
                        total,
                        *dimension_keys,
                    )
                )
    make_df(session, FACT_SCHEMA, fact_rows).write.parquet(data.fact_location())
    for entity, rows in feeds.items():
        make_df(session, entity.feed_schema, rows).write.parquet(
            data.location(entity.feed)
        )
    for entity in DIMENSIONS:
        validity = {"start_date": july(1), "end_date": OPEN_END}
        versions = [
            dict.fromkeys(["dimkey", entity.key, "supplier_id"], key) | validity
            for key in range(IDS)
        ]
        make_df(session, entity.dimension_schema, versions).write.parquet(
            data.dimension_location(entity)
        )
    return data


def measure_counter_delta(
    spark: SparkSession, counter_name: str, action: Callable[[], object]
) -> int:
    """Run the action and return the increase in the named executor metrics counter."""
    metrics_source = (
        spark.sparkContext._jsc.sc()
        .env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    counter = metrics_source.metricRegistry().counter(counter_name)
    count_before = counter.getCount()
    action()
    return counter.getCount() - count_before


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    return measure_counter_delta(spark, "shuffleBytesWritten", action)


def measure_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    return measure_counter_delta(spark, "recordsRead", action)


def measure_shuffle_ratio(action: Callable[[], object], over: DataFrame) -> float:
    """Return the bytes shuffled by the action as a multiple of one full shuffle of `over`."""
    baseline_bytes = measure_shuffle_bytes(
        over.sparkSession,
        lambda: over.repartition(8).write.save(format="noop", mode="append"),
    )
    return measure_shuffle_bytes(over.sparkSession, action) / baseline_bytes


def test_corrections_do_not_look_up_unchanged_rows(shop):
    warehouse = create_warehouse_from_stored(shop)
    assert (
        measure_shuffle_ratio(
            lambda: upkeep.apply_corrections(warehouse, shop.all_changes(), "all"),
            over=shop.fact(),
        )
        < 9.5
    )
    assert_same_rows(warehouse.star().fact.filter(f"order_id < {ORDERS}"), shop.fact())
    assert (
        warehouse.star().fact.dropna(subset="supplierkey").count()
        == 2 * ORDER_ITEM_COUNT
    )


def test_reading_corrected_fact_does_not_recompute_joins(shop):
    corrected_df = build_corrected_fact(
        shop.star(),
        shop.changes(ORDER),
        shop.changes(ORDER_ITEM).filter("order_id % 2 = 0"),
    )
    assert (
        measure_rows_read(shop.spark, corrected_df.collect)
        == ORDER_ITEM_COUNT + ORDER_ITEM_COUNT // 2 + ORDERS // 2
    )
    assert "Join" not in executed_plan(corrected_df)


def test_corrections_merge_each_dimension_once(shop, monkeypatch):
    add_versions_spy = Mock(wraps=add_versions)
    monkeypatch.setattr(upkeep, "add_versions", add_versions_spy)
    updates = {
        entity: make_changes_df(
            shop.spark, entity, [change(1, AFTER_UPDATE, 7, july(3))]
        )
        for entity in DIMENSIONS
    }
    warehouse = create_warehouse_from_stored(shop)
    upkeep.apply_corrections(warehouse, shop.all_changes() | updates, "all")
    assert len(add_versions_spy.call_args_list) == len(DIMENSIONS)
    for entity, dimension_df in warehouse.star().dimensions.items():
        assert dimension_df.count() == IDS + 1
        assert_same_rows(
            dimension_df.filter(col(entity.key) == 7).select("end_date"),
            [(july(3),), (OPEN_END,)],
        )


def test_order_without_items_reuses_factkey_only_from_row_with_null_item(shop):
    # Synthetic bad data: duplicates, orders with both null and non-null item ids, and null order ids.
    fact_rows = [
        (5, 1, None),
        (3, 1, None),
        (3, 1, None),
        (1, 2, 20),
        (6, 2, None),
        (2, 3, 30),
        (7, None, None),
    ]
    fact_rows += [(8, 4, None), (9, 4, 40)]
    fact_df = make_df(
        shop.spark,
        FACT_SCHEMA,
        [dict(zip(FACT_SCHEMA.names, row)) for row in fact_rows],
    )
    order_changes_df = make_changes_df(
        shop.spark,
        ORDER,
        [change(1, INSERT, None), change(2, INSERT, 5), change(2, INSERT, 5)],
    )
    item_changes_df = make_changes_df(
        shop.spark, ORDER_ITEM, [change(3, DELETE, 20), change(4, DELETE, 30)]
    )
    corrected_df = build_corrected_fact(
        shop.star()._replace(fact=fact_df), order_changes_df, item_changes_df
    )
    assert_same_rows(
        corrected_df.select("factkey", "order_id", "order_item_id"),
        [
            (3, 1, None),
            (6, 2, None),
            (None, 3, None),
            (9, 4, 40),
            (None, 5, None),
            (None, None, None),
        ],
    )


def test_revise_to_detects_changes_despite_checksum_collisions(spark, tmp_path):
    table_schema = schema(id=LONG, left=LONG, right=LONG)
    table = RangePartitionedTable(
        spark, str(tmp_path), table_schema, range_by="id", ids_per_range=1
    )
    table.replace(
        make_df(
            spark,
            table_schema,
            [(1, 7, None), (2, 7, 7), (2, 7, 7), (3, 7, 7), (4, 7, 7)],
        ),
        1,
    )
    rows = [(1, None, 7), (2, 8, 8), (2, 8, 8), (3, 7, 7), (None, 7, 7)]
    table.revise_to(make_df(spark, table_schema, rows), 2)
    assert_same_rows(table.read(), rows)
    assert {folder.name[-1] for folder in tmp_path.glob("batch=00000002*/range_*")} == {
        "0",
        "1",
        "2",
        "4",
    }


def test_backlog_is_scanned_once_per_batch(shop):
    session = shop.spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    with recorded(session) as events:
        appended_df = catch_up_with_restart(session, shop.path)
    plans = "".join(event.get("physicalPlanDescription", "") for event in events)
    assert [
        plans.count(shop.location(entity.feed)) for entity in (ORDER, ORDER_ITEM)
    ] == [len(BATCH_CUTOFFS) + 1] * 2
    assert appended_df.dropna().count() == ORDER_ITEM_COUNT


def test_read_near_skips_files_outside_requested_id_range(shop):
    fact_table = create_warehouse_from_stored(shop).fact
    pruned_df = fact_table.read_near(
        make_df(shop.spark, "order_id long", [(ORDERS - 1,), (ORDERS,), (None,)]),
        ORDER.key,
    )
    assert measure_rows_read(shop.spark, pruned_df.collect) < ORDER_ITEM_COUNT
    assert_same_rows(pruned_df, shop.fact().filter(f"order_id = {ORDERS - 1}"))


@pytest.mark.parametrize("repeats", [0, 3, 2000])
def test_deduplication_is_exact_for_any_duplicate_count_despite_hash_collisions(
    shop, repeats
):
    df = shop.spark.range(3000 + repeats).select(
        nullif(col("id") % 3000, lit(1)).alias("key"), "id"
    )
    deduplicated_df = resolve_duplicates(
        df,
        coalesce("key", lit(0)),
        lambda candidates_df: first_per_key(candidates_df, ["key"], ["id"]),
    )
    assert_same_rows(deduplicated_df, df.filter("id < 3000"))


def test_transaction_summary_partition_count_scales_with_feed_size(shop):
    session = shop.spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    item_changes_df = DataFolder(session, shop.path).changes(ORDER_ITEM)

    def count_shuffle_partitions(changes_df: DataFrame) -> int:
        plan = executed_plan(summarize_transactions({ORDER_ITEM: changes_df}))
        return max(map(int, re.findall(r"hashpartitioning\(.*, (\d+)\)", plan)))

    assert count_shuffle_partitions(
        item_changes_df.union(item_changes_df)
    ) >= 2 * count_shuffle_partitions(item_changes_df)
    summary_df = summarize_transactions(
        {entity: df.union(df) for entity, df in shop.all_changes().items()}
    )
    expected_counts = [(2, ITEMS_PER_ORDER + 1, ITEMS_PER_ORDER + 1)] * ORDERS
    assert_same_rows(
        summary_df.select("feeds", "inserts", "source_rows"), expected_counts
    )


def test_staging_deduplicates_in_partitions_sized_to_fit_memory(shop):
    session = shop.spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "512k")
    item_changes_df = DataFolder(session, shop.path).changes(ORDER_ITEM)
    net_df = net_per_transaction(item_changes_df.union(item_changes_df), ORDER_ITEM)
    assert_same_rows(net_df, item_changes_df)
    assert largest_task_share(net_df) < 0.1


def test_add_versions_shuffles_only_ids_with_new_versions(shop):
    existing_df = shop.star().customer
    new_versions_df = existing_df.filter("customer_id = 7").withColumns(
        {"dimkey": lit(IDS), "start_date": col("start_date") + timedelta(days=1)}
    )
    assert (
        measure_shuffle_ratio(
            lambda: add_versions(existing_df, new_versions_df, CUSTOMER).collect(),
            over=existing_df,
        )
        < 0.5
    )
    expected_end_dates = [
        (key, july(2) if key == 7 else OPEN_END) for key in range(IDS + 1)
    ]
    assert_same_rows(
        add_versions(existing_df, new_versions_df, CUSTOMER).select(
            "dimkey", "end_date"
        ),
        expected_end_dates,
    )
