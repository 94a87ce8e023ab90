"""SCD Type 2 history: each change opens a new version and closes the previous one."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, when

from starloom.changes.state import get_latest_changes
from starloom.functions.dates import open_end
from starloom.functions.log import is_upsert, operation_is, is_state_change
from starloom.model import DELETE, LOG_ORDER, Entity
from starloom.operators.joins import (
    anti_join_unique_keys,
    is_broadcastable_by_stats,
    lookup_join,
    split_by_bitmap,
)
from starloom.operators.keys import assign_sequential_keys, get_max_key
from starloom.operators.ordering import SkewAwareWindow, following, max_overall
from starloom.operators.picks import last_per_key, union_by_name

# Sort order of versions within a business key. The surrogate key breaks ties between versions loaded twice.
VERSION_ORDER = ("start_date", "dimkey")


def is_open() -> Column:
    return col("end_date") == open_end()


def get_latest_versions(
    versions: DataFrame, entity: Entity, *attributes: str
) -> DataFrame:
    """Return each business key with the given attributes of its latest version, whether open or closed."""
    projected = versions.select(entity.key, *VERSION_ORDER, *attributes)
    return last_per_key(projected, [entity.key], VERSION_ORDER).drop(*VERSION_ORDER)


def build_versions_from_changes(changes: DataFrame, entity: Entity) -> DataFrame:
    """Build versions from the latest insert or update per business key and business time."""
    upserts = changes.filter(is_upsert() & col("last_modified").isNotNull())
    return last_per_key(
        upserts.drop("commit_time"), [entity.key, "last_modified"], LOG_ORDER
    ).select(
        entity.key, *entity.attribute_names, col("last_modified").alias("start_date")
    )


def build_new_versions(
    stored: DataFrame, changes: DataFrame, entity: Entity, after: int | None = None
) -> DataFrame:
    """Build the versions to insert into a dimension and assign their surrogate keys.

    Changes whose business key and start date are already stored are skipped, so reloading a batch is idempotent.
    """
    candidates = build_versions_from_changes(changes, entity).filter(
        col("start_date") < open_end()
    )
    return assign_surrogate_keys(
        anti_join_unique_keys(candidates, stored, [entity.key, "start_date"]),
        stored,
        entity,
        after,
    )


def assign_surrogate_keys(
    versions: DataFrame, stored: DataFrame, entity: Entity, after: int | None = None
) -> DataFrame:
    """Assign deterministic surrogate keys, ordered by business key and start date.

    Numbering starts above `after`, which defaults to the highest stored key.
    """
    after = get_max_key(stored, "dimkey") if after is None else after
    return assign_sequential_keys(versions, "dimkey", after, [entity.key, "start_date"])


def add_versions(stored: DataFrame, added: DataFrame, entity: Entity) -> DataFrame:
    """Add versions to a dimension, recomputing end dates only for the affected business keys.

    Each affected key's full history is recomputed, so a late-arriving change splits the version it falls into.
    """
    flagged = added.withColumn("_added", lit(True))
    window = SkewAwareWindow(
        [entity.key], VERSION_ORDER, like=union_by_name([stored, flagged])
    )
    candidates, *unaffected = (
        [stored]
        if is_broadcastable_by_stats(stored)
        else split_by_bitmap(stored, added, entity.key)
    )
    windowed = window.scan(
        union_by_name([candidates, flagged]),
        _next_start=following(col("start_date")),
        _gains=max_overall(col("_added")),
    )
    end = when(col("_gains"), coalesce("_next_start", open_end())).otherwise(
        col("end_date")
    )
    return union_by_name(
        [
            windowed.withColumn("end_date", end).drop(
                "_added", "_next_start", "_gains"
            ),
            *unaffected,
        ]
    )


def restate_versions(
    stored: DataFrame,
    previous_changes: DataFrame,
    new_changes: DataFrame,
    entity: Entity,
) -> DataFrame:
    """Overwrite a version's attributes when a new change to it comes later in the log than the one that created it.

    Keys and dates are preserved. Versions whose attributes were modified since, e.g. by an erasure, are left as is.
    """
    join_keys = [entity.key, "start_date"]
    attributes = struct(*entity.attribute_names)
    old_versions = build_versions_from_changes(previous_changes, entity).select(
        *join_keys, attributes.alias("_was")
    )
    new_versions = build_versions_from_changes(
        union_by_name([previous_changes, new_changes]), entity
    ).select(*join_keys, attributes.alias("_now"))
    values = when(col("_was") == attributes, col("_now")).otherwise(attributes)
    joined = lookup_join(stored, old_versions.join(new_versions, join_keys), join_keys)
    return joined.withColumns(
        {name: values[name] for name in entity.attribute_names}
    ).drop("_was", "_now")


def get_deletions(changes: DataFrame, entity: Entity) -> DataFrame:
    """Return the business keys whose latest change is a delete, with its commit time as `deleted_at`."""
    deletes = get_latest_changes(changes, entity, "commit_time").filter(
        operation_is(DELETE)
    )
    return deletes.select(entity.key, col("commit_time").alias("deleted_at"))


def close_deleted_versions(
    versions: DataFrame, deletions: DataFrame, entity: Entity
) -> DataFrame:
    """Close the open versions of the keys from `get_deletions` at the later of `deleted_at` and `start_date`."""
    should_close = is_open() & col("deleted_at").isNotNull()
    end = when(should_close, greatest("start_date", "deleted_at")).otherwise(
        col("end_date")
    )
    return (
        lookup_join(versions, deletions, [entity.key])
        .withColumn("end_date", end)
        .drop("deleted_at")
    )


def recompute_end_dates(
    versions: DataFrame, window: SkewAwareWindow, last_end: Column | None = None
) -> DataFrame:
    """Set each end date to the start of the key's next version. The last version is open unless `last_end` is given."""
    windowed = window.scan(
        versions.drop("end_date"), end_date=following(col("start_date"))
    )
    return windowed.withColumn(
        "end_date", coalesce("end_date", open_end() if last_end is None else last_end)
    )


def diff_versions(before: DataFrame, after: DataFrame, entity: Entity) -> DataFrame:
    """Return the versions that differ between two snapshots of a dimension, for syncing a replica.

    `change` is 'added', 'removed', 'redated' if only the end date changed, or otherwise 'restated'. Removed versions
    have their old values; all others have their new values, plus `previous_end_date` if they existed before.
    """
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old.dropFields("end_date") == new.dropFields("end_date"), "redated")
        .otherwise("restated")
    )
    version = struct(*entity.dimension_schema.names)
    return (
        before.select("dimkey", version.alias("old"))
        .join(after.select("dimkey", version.alias("new")), "dimkey", "full")
        .filter(~old.eqNullSafe(new))
        .withColumn("version", coalesce(new, old))
        .select(
            change_type.alias("change"),
            "version.*",
            old["end_date"].alias("previous_end_date"),
        )
    )


def build_history_with_deletes(
    stored: DataFrame, changes: DataFrame, entity: Entity
) -> DataFrame:
    """Build history in which a delete closes the effective version, leaving a gap until the key is reinserted.

    A delete record has the row's old business time, so it takes effect at its commit time instead.
    Stored versions take precedence over changes with the same timestamp.
    """
    is_delete = operation_is(DELETE)
    effective_time = when(is_delete, col("commit_time")).otherwise(col("last_modified"))
    change_events = changes.filter(is_state_change()).select(
        entity.key,
        *entity.attribute_names,
        *LOG_ORDER,
        effective_time.alias("start_date"),
        is_delete.alias("ends"),
    )
    events = union_by_name(
        [change_events, stored.drop("end_date").withColumn("ends", lit(False))]
    )
    events = events.filter(col("start_date") < open_end())
    deduplicated = last_per_key(
        events, [entity.key, "start_date"], ["dimkey", *LOG_ORDER]
    )
    return (
        SkewAwareWindow([entity.key], ["start_date"], like=events)
        .scan(deduplicated, next=following(struct("start_date", "ends")))
        .filter(~col("ends"))
        .select(
            entity.key,
            *entity.attribute_names,
            "start_date",
            coalesce("next.start_date", open_end()).alias("end_date"),
            coalesce("next.ends", lit(False)).alias("closed_by_delete"),
        )
    )
