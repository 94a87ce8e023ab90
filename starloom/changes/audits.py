"""Audits and monitoring for change feeds."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    conv,
    count,
    count_if,
    explode,
    first,
    inline,
    lit,
    right,
    shiftright,
    struct,
    when,
)

from starloom.changes.conform import union_feeds
from starloom.changes.net import deduplicate_changes
from starloom.functions.arrays import matching_labels
from starloom.functions.log import is_upsert, lsn_to_hex, operation_is
from starloom.functions.measures import bigint_sum
from starloom.model import (
    AFTER_UPDATE,
    BEFORE_UPDATE,
    CUSTOMER,
    DELETE,
    INSERT,
    LOG_ORDER,
    ORDER,
    ORDER_ITEM,
    PRODUCT,
    RAW_LOG_ORDER,
    SUPPLIER,
    Entity,
    Star,
)
from starloom.operators.joins import lookup_join
from starloom.operators.ordering import SkewAwareWindow, following, max_before, previous
from starloom.operators.picks import union_by_name

# Source foreign keys, as (child, parent). The child's column has the same name as the parent's key.
FOREIGN_KEYS = (
    (ORDER_ITEM, ORDER),
    (ORDER_ITEM, PRODUCT),
    (ORDER, CUSTOMER),
    (PRODUCT, SUPPLIER),
)


def get_column_changes(changes: DataFrame, entity: Entity) -> DataFrame:
    """Return an audit trail with the old and new value, as strings, of each column changed by an update.

    Before- and after-images are paired by grouping, which also removes duplicates. Unpaired images are ignored.
    """

    def get_image(operation: int) -> Column:
        values = struct("commit_time", *entity.attribute_names)
        return first(when(operation_is(operation), values), ignorenulls=True)

    updates = (
        changes.filter(operation_is(BEFORE_UPDATE, AFTER_UPDATE))
        .groupBy("start_lsn", "command_id", entity.key)
        .agg(
            get_image(BEFORE_UPDATE).alias("old"), get_image(AFTER_UPDATE).alias("new")
        )
        .filter(col("old").isNotNull() & col("new").isNotNull())
    )
    value_pairs = [
        struct(
            lit(attribute.source_name).alias("column_name"),
            col(f"old.{attribute.name}").cast("string").alias("old_value"),
            col(f"new.{attribute.name}").cast("string").alias("new_value"),
        )
        for attribute in entity.attributes
    ]
    audit = updates.select(
        lsn_to_hex(),
        "command_id",
        entity.key,
        "new.commit_time",
        inline(array(*value_pairs)),
    )
    return audit.filter(~col("old_value").eqNullSafe(col("new_value")))


def count_updates_per_column(feed: DataFrame, entity: Entity) -> DataFrame:
    """Count the updates in a raw feed that changed each attribute, and those that changed only that attribute.

    Counts come from the update masks, so no images are paired. `changed_alone` is the number of dimension
    versions that would be avoided by not tracking the attribute's history.
    """
    # The lowest bit represents the id; the following bits represent the attributes, in order.
    mask = conv(right(F.hex("cdc_update_mask"), lit(15)), 16, 10).cast("long")
    changed_mask = shiftright(mask, 1).bitwiseAND(2 ** len(entity.attributes) - 1)
    attribute_bits = [
        struct(
            lit(attribute.source_name).alias("column_name"), lit(2**index).alias("bit")
        )
        for index, attribute in enumerate(entity.attributes)
    ]
    return (
        feed.filter(col("cdc_operation") == AFTER_UPDATE)
        .select(*RAW_LOG_ORDER, changed_mask.alias("changed"))
        .distinct()
        .groupBy("changed")
        .count()
        .select("*", inline(array(*attribute_bits)))
        .groupBy(lit(entity.feed).alias("feed"), "column_name")
        .agg(
            F.sum("count").alias("updates"),
            bigint_sum(
                when(col("changed").bitwiseAND(col("bit")) > 0, col("count"))
            ).alias("changed"),
            bigint_sum(when(col("changed") == col("bit"), col("count"))).alias(
                "changed_alone"
            ),
        )
    )


def find_sequence_gaps(changes: DataFrame, entity: Entity) -> DataFrame:
    """Find inconsistencies between a source row's consecutive images, which indicate lost changes."""
    valid_changes = changes.filter(
        operation_is(DELETE, INSERT, BEFORE_UPDATE, AFTER_UPDATE)
    )
    command = struct("start_lsn", "command_id")
    values = struct(*entity.attribute_names)
    windowed = SkewAwareWindow([entity.key], LOG_ORDER, like=changes).scan(
        deduplicate_changes(valid_changes),
        before=previous(
            struct("operation", command.alias("command"), values.alias("values"))
        ),
        after=following(struct("operation", command.alias("command"))),
    )

    def previous_operation_is(*operations: int) -> Column:
        return col("before.operation").isin(*operations)

    def is_paired(side: str, operation: int) -> Column:
        return col(f"{side}.operation").eqNullSafe(operation) & (
            col(f"{side}.command") == command
        )

    fault_conditions = {
        "no_after_image": operation_is(BEFORE_UPDATE)
        & ~is_paired("after", AFTER_UPDATE),
        "no_before_image": operation_is(AFTER_UPDATE)
        & ~is_paired("before", BEFORE_UPDATE),
        "insert_over_live": operation_is(INSERT)
        & previous_operation_is(INSERT, BEFORE_UPDATE, AFTER_UPDATE),
        "change_after_delete": ~operation_is(INSERT) & previous_operation_is(DELETE),
        "image_mismatch": operation_is(DELETE, BEFORE_UPDATE)
        & previous_operation_is(INSERT, AFTER_UPDATE)
        & (col("before.values") != values),
    }
    fault = explode(matching_labels(fault_conditions)).alias("fault")
    return windowed.select(entity.key, lsn_to_hex(), "command_id", "operation", fault)


def compute_feed_health(
    changes: Mapping[Entity, DataFrame], late_after: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Count changes, duplicates, and missing, late or backdated business times per feed and commit day.

    A change is backdated if an earlier change to the same source row had a later business time.
    """
    all_changes = union_feeds(changes)
    modified = col("last_modified")
    distinct_changes = all_changes.groupBy(*all_changes.columns).agg(
        count("*").alias("copies")
    )
    windowed = SkewAwareWindow(["id", "feed"], LOG_ORDER, like=all_changes).scan(
        distinct_changes, latest_so_far=max_before(when(is_upsert(), modified))
    )
    return windowed.groupBy(
        "feed", col("commit_time").cast("date").alias("commit_day")
    ).agg(
        count("*").alias("change_rows"),
        F.sum(col("copies") - 1).alias("repeats"),
        count_if(operation_is(DELETE)).alias("deletes"),
        count_if(is_upsert()).alias("upserts"),
        count_if(is_upsert() & modified.isNull()).alias("null_times"),
        count_if(is_upsert() & (modified < col("commit_time") - late_after)).alias(
            "late_rows"
        ),
        count_if(is_upsert() & (modified < col("latest_so_far"))).alias(
            "backdated_rows"
        ),
    )


def find_orphan_keys(changes: Mapping[Entity, DataFrame], star: Star) -> DataFrame:
    """Find parent ids that a change referenced before they existed in the warehouse or the parent's feed.

    `known_at` is when the id first appeared in the parent's feed, or null if it never did.
    """

    def find_orphans(child: Entity, parent: Entity) -> DataFrame:
        parent_table = star.fact if parent is ORDER else star.dimension(parent)
        key_sources = [
            parent_table.select(parent.key, lit(True).alias("stored")),
            changes[parent]
            .filter(is_upsert())
            .select(parent.key, col("commit_time").alias("known_at")),
        ]
        parent_keys = (
            union_by_name(key_sources)
            .groupBy(parent.key)
            .agg(F.max("stored").alias("stored"), F.min("known_at").alias("known_at"))
        )
        child_upserts = changes[child].filter(is_upsert() & col(parent.key).isNotNull())
        missing_or_late = col("known_at").isNull() | (
            col("known_at") > col("commit_time")
        )
        orphans = lookup_join(child_upserts, parent_keys, [parent.key]).filter(
            col("stored").isNull() & missing_or_late
        )
        return (
            deduplicate_changes(orphans)
            .groupBy(
                lit(parent.name).alias("parent"), col(parent.key).alias("parent_id")
            )
            .agg(
                count("*").alias("orphan_rows"),
                F.min("commit_time").alias("first_needed"),
                F.min("known_at").alias("known_at"),
            )
        )

    return union_by_name(find_orphans(child, parent) for child, parent in FOREIGN_KEYS)
