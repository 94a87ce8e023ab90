"""Correct the fact table after append-only loads by applying later changes and removing duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct, when

from starloom.changes.state import get_first_inserts, get_latest_changes
from starloom.facts.build import KeyResolver
from starloom.functions.dates import date_key
from starloom.functions.measures import line_amount, money_or_zero, money_sum
from starloom.history.calendar import with_midnight
from starloom.model import (
    CUSTOMER,
    DELETE,
    FACT_SCHEMA,
    ORDER,
    ORDER_ITEM,
    PRODUCT,
    Entity,
    Star,
)
from starloom.operators.joins import anti_join_unique_keys, lookup_join
from starloom.operators.keys import assign_sequential_keys, get_max_key
from starloom.operators.picks import union_by_name
from starloom.sources.scratch import checkpoint, materialise_to_parquet


def corrected_lines(
    fact: DataFrame, order_changes: DataFrame, item_changes: DataFrame
) -> DataFrame:
    """Return the active items of active orders after applying all inserts, updates and deletes to the fact table.

    `stored_factkey` references the item's stored fact row and is null for new items.
    """
    items = _apply_latest_changes(
        fact, item_changes, ORDER_ITEM, ["order_id", "unit_price", "quantity"]
    )
    orders = _apply_latest_changes(fact, order_changes, ORDER, ["total_amount"]).select(
        "order_id", "total_amount"
    )
    return lookup_join(items, orders, ["order_id"], "inner").select(
        "order_item_id",
        "order_id",
        "unit_price",
        "quantity",
        line_amount().alias("amount"),
        "total_amount",
        "stored_factkey",
    )


def build_corrected_fact(
    star: Star, order_changes: DataFrame, item_changes: DataFrame
) -> DataFrame:
    """Build `corrected_lines` with the full fact schema, plus a row for each active order with no active items.

    Stored dates and keys are preserved. A key is looked up only when a changed order or item references no version
    of its customer or product. The lookup is as of the order's first insert, falling back to 00:00 on the order
    date. New rows have a null factkey. The result is materialised, so rereading it does not recompute the joins.
    """
    resolver = KeyResolver(star.dimensions, order_changes, item_changes)

    value_columns = ["order_number", "total_amount"]
    orders = _apply_latest_changes(
        star.fact,
        order_changes,
        ORDER,
        value_columns,
        ["datekey", "customerkey"],
        ["customer_id"],
    )
    first_inserts = get_first_inserts(order_changes, ORDER, "last_modified")
    orders = orders.join(
        first_inserts.select("order_id", struct("last_modified").alias("insert")),
        "order_id",
        "left",
    )
    order_time = when(col("insert").isNotNull(), col("insert.last_modified")).otherwise(
        col("midnight")
    )
    orders = with_midnight(
        orders.withColumn("datekey", col("stored.datekey"))
    ).withColumn("last_modified", order_time)
    datekey = when(col("stored").isNull(), date_key(col("last_modified"))).otherwise(
        col("datekey")
    )
    order_columns = ["order_id", *value_columns, "datekey", "last_modified"]
    resolved, unresolved = _split_for_key_lookup(
        orders.withColumn("datekey", datekey),
        star,
        CUSTOMER,
        order_columns,
        ["customerkey"],
    )
    orders = materialise_to_parquet(
        union_by_name(
            [resolved, resolver.resolve(unresolved, CUSTOMER).select(resolved.columns)]
        ),
        "live-orders",
    )

    value_columns = ["order_id", "unit_price", "quantity"]
    key_columns = ["productkey", "supplierkey"]
    items = _apply_latest_changes(
        star.fact, item_changes, ORDER_ITEM, value_columns, key_columns, ["product_id"]
    )
    item_splits = _split_for_key_lookup(
        items,
        star,
        PRODUCT,
        ["order_item_id", "stored_factkey", *value_columns],
        key_columns,
    )
    resolved, unresolved = (
        lookup_join(split, orders, ["order_id"], "inner") for split in item_splits
    )
    lines = union_by_name([resolved, resolver.key_lines(unresolved)])
    lines = lines.withColumns(
        {"factkey": col("stored_factkey"), "amount": line_amount()}
    )
    lines = materialise_to_parquet(lines.select(FACT_SCHEMA.names), "live-lines")

    stored_empty_orders = star.fact.filter(col("order_item_id").isNull())
    stored_keys = stored_empty_orders.groupBy("order_id").agg(
        F.min("factkey").alias("factkey")
    )
    empty_orders = anti_join_unique_keys(orders, lines, ["order_id"]).join(
        stored_keys, "order_id", "left"
    )
    return union_by_name(
        [
            lines,
            materialise_to_parquet(empty_orders.drop("last_modified"), "empty-orders"),
        ]
    )


def deduplicated(fact: DataFrame) -> DataFrame:
    """Deduplicate the fact table to one row per order item, with unique fact keys.

    Each item keeps its row with the lowest factkey. If retained rows share a key, the lowest order_id keeps it and
    the others get new keys and are flagged as `rekeyed`. The added `removed_rows` and `removed_amount` columns
    report the duplicates dropped for each row.
    """
    grain = ["order_id", "order_item_id"]
    non_grain_columns = [name for name in fact.columns if name not in grain]
    retained_rows = checkpoint(
        fact.groupBy(*grain)
        .agg(
            min_by(struct(*non_grain_columns), "factkey").alias("kept"),
            (count("*") - 1).alias("removed_rows"),
            money_sum("amount").alias("all_amounts"),
        )
        .withColumn(
            "removed_amount",
            money_or_zero(col("all_amounts") - money_or_zero("kept.amount")),
        )
        .select(*grain, "kept.*", "removed_rows", "removed_amount")
        .withColumnRenamed("factkey", "stored_factkey")
    )
    key_collisions = (
        retained_rows.groupBy("stored_factkey")
        .agg(F.min("order_id").alias("owner"), count("*").alias("users"))
        .filter(col("users") > 1)
    )
    flagged = (
        lookup_join(
            retained_rows,
            materialise_to_parquet(key_collisions, "shared-keys"),
            ["stored_factkey"],
        )
        .withColumn("rekeyed", coalesce(col("order_id") != col("owner"), lit(False)))
        .drop("owner", "users")
    )
    unchanged = flagged.filter(~col("rekeyed")).withColumn(
        "factkey", col("stored_factkey")
    )
    return union_by_name(
        [
            unchanged,
            assign_sequential_keys(
                flagged.filter("rekeyed"),
                "factkey",
                get_max_key(fact, "factkey"),
                grain,
            ),
        ]
    )


def _split_for_key_lookup(
    df: DataFrame,
    star: Star,
    entity: Entity,
    columns: Sequence[str],
    key_columns: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Split `_apply_latest_changes` output into rows that keep their stored keys and rows that need a key lookup."""
    is_changed = col("is_changed")
    has_key = col(entity.fact_key).isNotNull()
    nested_fields = [
        *[f"stored.{name}" for name in key_columns],
        f"changed.{entity.key}",
    ]
    df = materialise_to_parquet(
        df.select(
            *columns, *nested_fields, col("changed").isNotNull().alias("is_changed")
        ),
        "after-changes",
    )

    key_mapping = star.dimension(entity).select(
        col("dimkey").alias(entity.fact_key), col(entity.key).alias("named_id")
    )
    joined = lookup_join(
        df.filter(is_changed & has_key), key_mapping, [entity.fact_key]
    )
    business_key_matches = coalesce(col("named_id") == col(entity.key), lit(False))
    resolved = union_by_name(
        [df.filter(~is_changed), joined.filter(business_key_matches)]
    )
    unresolved = union_by_name(
        [df.filter(is_changed & ~has_key), joined.filter(~business_key_matches)]
    )
    return resolved.select(*columns, *key_columns), unresolved.select(
        *columns, entity.key
    )


def _apply_latest_changes(
    fact: DataFrame,
    changes: DataFrame,
    entity: Entity,
    columns: Sequence[str],
    extra_stored_columns: Sequence[str] = (),
    extra_change_columns: Sequence[str] = (),
) -> DataFrame:
    """Return each active order or item with `columns` from its latest change, falling back to its first stored row.

    The `stored` and `changed` structs hold those two records with their extra columns, or null if one is missing.
    """
    stored = (
        fact.filter(col(entity.key).isNotNull())
        .groupBy(entity.key)
        .agg(
            min_by(
                struct(*columns, *extra_stored_columns), struct("factkey", "order_id")
            ).alias("stored"),
            F.min("factkey").alias("stored_factkey"),
        )
    )
    latest_changes = get_latest_changes(
        changes, entity, *columns, *extra_change_columns
    )
    changed = latest_changes.select(
        entity.key,
        "operation",
        struct(*columns, *extra_change_columns).alias("changed"),
    )
    new_values = col("changed")
    old_values = col("stored")
    merged_columns = [
        when(new_values.isNotNull(), new_values[name])
        .otherwise(old_values[name])
        .alias(name)
        for name in columns
    ]
    return (
        stored.join(changed, entity.key, "full")
        .filter(~col("operation").eqNullSafe(DELETE))
        .select(entity.key, *merged_columns, "stored_factkey", "stored", "changed")
    )
