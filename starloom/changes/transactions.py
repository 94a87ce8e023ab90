"""Reconstruct source transactions from changes split across feeds."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from starloom.changes.conform import union_feeds
from starloom.functions.log import lsn_to_hex, operation_is
from starloom.model import AFTER_UPDATE, DELETE, INSERT, Entity
from starloom.operators.components import connected_components_by_link
from starloom.operators.joins import repartition_by_input_size, lookup_join
from starloom.operators.ordering import SkewAwareWindow, sum_before
from starloom.operators.picks import union_by_name
from starloom.sources.scratch import checkpoint


def summarize_transactions(changes: Mapping[Entity, DataFrame]) -> DataFrame:
    """Return one row per transaction with its feed, source row and operation counts, and its last command id."""
    feed_count = sum(
        F.max((col("feed") == entity.feed).cast("long")) for entity in changes
    )
    operation_by_metric = {
        "inserts": INSERT,
        "updates": AFTER_UPDATE,
        "deletes": DELETE,
    }
    # Duplicates share this key, so one shuffle serves both aggregations and spreads large transactions over partitions.
    source_row_key = ["start_lsn", "feed", "id"]
    source_rows = (
        repartition_by_input_size(union_feeds(changes), *source_row_key)
        .groupBy(*source_row_key, "command_id", "operation")
        .agg(F.max("commit_time").alias("commit_time"))
        .groupBy(*source_row_key)
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("commit_time", "command_id", "operation")
            ],
            *[
                count_if(operation_is(operation)).alias(name)
                for name, operation in operation_by_metric.items()
            ],
        )
    )
    return (
        source_rows.groupBy("start_lsn")
        .agg(
            F.max("commit_time").alias("commit_time"),
            feed_count.alias("feeds"),
            *[F.sum(name).alias(name) for name in operation_by_metric],
            count("id").alias("source_rows"),
            F.max("operation").alias("max_operation"),
            F.max("command_id").alias("max_command"),
        )
        .withColumn("start_lsn", lsn_to_hex())
    )


def assign_replay_groups(
    order_changes: DataFrame, item_changes: DataFrame
) -> DataFrame:
    """Split transactions into groups with no orders in common, so that the groups can be replayed in parallel.

    A group is identified by its first transaction's LSN, and `replay_position` gives the sequence within it.
    The connected components graph uses orders as nodes, so it includes only transactions that span multiple orders.
    """
    order_links = union_by_name(
        changes.select("start_lsn", "order_id")
        for changes in (order_changes, item_changes)
    )
    components = connected_components_by_link(
        order_links.dropna(), node="order_id", link="start_lsn"
    )
    transactions = order_links.groupBy("start_lsn").agg(
        F.min("order_id").alias("order_id")
    )
    members = checkpoint(
        lookup_join(transactions, components, ["order_id"]).select(
            "start_lsn", coalesce("component", "order_id").alias("group")
        )
    )
    groups = members.groupBy("group").agg(
        F.min("start_lsn").alias("group_lsn"), count("*").alias("group_size")
    )

    has_order = col("group").isNotNull()
    with_orders = members.filter(has_order)
    ranked = SkewAwareWindow(["group"], ["start_lsn"], like=with_orders).scan(
        with_orders, earlier=sum_before(lit(1))
    )
    without_orders = members.filter(~has_order).withColumns(
        {"earlier": lit(0), "group_lsn": col("start_lsn"), "group_size": lit(1)}
    )
    return union_by_name(
        [lookup_join(ranked, groups, ["group"]), without_orders]
    ).select(
        lsn_to_hex(),
        lsn_to_hex("group_lsn"),
        "group_size",
        (col("earlier") + 1).alias("replay_position"),
    )
