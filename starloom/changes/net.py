"""Reduce a change feed to its net changes. All functions count duplicate rows once."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, max_by, min_by, struct, when

from starloom.changes.conform import union_feeds
from starloom.functions.log import lsn_to_hex, operation_is, is_state_change
from starloom.model import (
    AFTER_UPDATE,
    BEFORE_UPDATE,
    DELETE,
    INSERT,
    LOG_ORDER,
    Entity,
)
from starloom.operators.joins import repartition_by_input_size, lookup_join
from starloom.operators.picks import last_per_key

NetChangeRule = Callable[[DataFrame, Entity], DataFrame]


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate by log position. Unlike distinct(), this reads and shuffles only the columns used downstream."""
    return changes.dropDuplicates(list(LOG_ORDER))


def every_change(changes: DataFrame, entity: Entity) -> DataFrame:
    """Keep each delete, insert and after-image. Before-images are redundant and are dropped."""
    return deduplicate_changes(changes.filter(is_state_change())).select(
        entity.change_schema.names
    )


def net_per_row(changes: DataFrame, entity: Entity) -> DataFrame:
    """Keep deletes and inserts, and the last after-image of each source row in each transaction."""
    non_update_command = when(~operation_is(AFTER_UPDATE), col("command_id"))
    candidates = changes.filter(is_state_change()).withColumn(
        "_command", non_update_command
    )
    net_changes = last_per_key(
        candidates, ["start_lsn", entity.key, "operation", "_command"], ["command_id"]
    )
    return net_changes.drop("_command")


def net_per_transaction(changes: DataFrame, entity: Entity) -> DataFrame:
    """Keep all non-update changes and at most one update image per transaction.

    That image must have both the transaction's highest operation code and its highest command id. The rule
    suits transactions that update a single row. It loses updates in other transactions: see `find_dropped_updates`.
    """
    is_update = operation_is(BEFORE_UPDATE, AFTER_UPDATE)
    update_image = when(is_update, struct(*entity.change_schema.names))
    transactions = changes.groupBy("start_lsn").agg(
        max_by(update_image, struct("command_id", "operation")).alias("last"),
        F.max("operation").alias("highest_operation"),
    )
    updates = transactions.filter(
        col("last.operation") == col("highest_operation")
    ).select("last.*")
    return (
        repartition_by_input_size(changes.filter(~is_update), *LOG_ORDER)
        .distinct()
        .unionByName(updates)
    )


NET_CHANGE_RULES: dict[str, NetChangeRule] = {
    "every_change": every_change,
    "per_row": net_per_row,
    "per_transaction": net_per_transaction,
}


def find_dropped_updates(changes: Mapping[Entity, DataFrame]) -> DataFrame:
    """Find the updates that `net_per_row` keeps but `net_per_transaction` drops.

    `purged` is true when another row of the same transaction is staged, so purging by LSN would
    permanently delete the update.
    """
    all_changes = union_feeds(changes)
    command_id = col("command_id")
    is_after_image = operation_is(AFTER_UPDATE)
    updates = (
        all_changes.filter(is_after_image)
        .groupBy("feed", "start_lsn", "id")
        .agg(
            F.max(command_id).alias("command_id"),
            max_by("last_modified", command_id).alias("last_modified"),
        )
    )
    last_update_command = F.max(when(is_after_image, command_id))
    keeps_last_update = (last_update_command == F.max(command_id)) & (
        F.max("operation") == AFTER_UPDATE
    )
    transactions = all_changes.groupBy("feed", "start_lsn").agg(
        when(keeps_last_update, last_update_command).alias("kept_command"),
        bool_or(~operation_is(BEFORE_UPDATE, AFTER_UPDATE)).alias("keeps_others"),
    )
    return (
        lookup_join(updates, transactions, ["feed", "start_lsn"])
        .filter(~command_id.eqNullSafe(col("kept_command")))
        .select(
            "feed",
            lsn_to_hex(),
            "command_id",
            "id",
            "last_modified",
            (col("keeps_others") | col("kept_command").isNotNull()).alias("purged"),
        )
    )


def net_per_day(changes: DataFrame, entity: Entity) -> DataFrame:
    """Return one net insert, update or delete per source row and commit day, with the day's latest values.

    A row inserted and then deleted on the same day has no net effect and is omitted.
    """
    log_position = struct(*LOG_ORDER)
    value_columns = [*entity.attribute_names, "last_modified"]
    daily_changes = (
        every_change(changes, entity)
        .groupBy(entity.key, col("commit_time").cast("date").alias("commit_day"))
        .agg(
            count("*").alias("changes"),
            min_by("operation", log_position).alias("first_operation"),
            max_by(struct("operation", *value_columns), log_position).alias("last"),
        )
    )
    existed_before = col("first_operation") != INSERT
    exists_after = col("last.operation") != DELETE
    effect = (
        when(existed_before & exists_after, "update")
        .when(exists_after, "insert")
        .otherwise("delete")
    )
    return daily_changes.filter(existed_before | exists_after).select(
        "commit_day",
        entity.key,
        effect.alias("effect"),
        "changes",
        *[f"last.{name}" for name in value_columns],
    )
