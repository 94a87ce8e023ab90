"""Derive the current state of a dimension's members and reconcile it with a full source snapshot."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, coalesce, col, greatest, lit, struct, when

from starloom.changes.state import get_active_rows
from starloom.functions.arrays import matching_labels
from starloom.functions.dates import instant, open_end
from starloom.history.versions import (
    VERSION_ORDER,
    is_open,
    get_latest_versions,
    assign_surrogate_keys,
)
from starloom.model import BINARY, INSERT, INT, Entity
from starloom.operators.joins import lookup_join
from starloom.operators.picks import last_per_key
from starloom.sources.scratch import checkpoint


def latest_versions_as_inserts(dimension: DataFrame, entity: Entity) -> DataFrame:
    """Convert each business key's latest version to a CDC insert with a null LSN, so it sorts before real changes."""
    latest_versions = last_per_key(
        dimension.drop("end_date"), [entity.key], VERSION_ORDER
    )
    start_date = col("start_date")
    cdc_metadata = {
        "start_lsn": lit(None).cast(BINARY),
        "command_id": lit(None).cast(INT),
        "operation": lit(INSERT),
    }
    inserts = latest_versions.withColumns(
        {**cdc_metadata, "commit_time": start_date, "last_modified": start_date}
    )
    return inserts.select(entity.change_schema.names)


def drift(
    dimension: DataFrame, changes: DataFrame, snapshot: DataFrame, entity: Entity
) -> DataFrame:
    """Return the business keys for which a full snapshot differs from the dimension with `changes` applied."""
    expected = get_active_rows(
        latest_versions_as_inserts(dimension, entity).unionByName(changes),
        entity,
        *entity.attribute_names,
    )
    changed_columns = matching_labels(
        {
            name: ~col(f"ours.{name}").eqNullSafe(col(f"theirs.{name}"))
            for name in entity.attribute_names
        }
    )
    drift_type = when(col("ours").isNull(), "missing").when(
        col("theirs").isNull(), "extra"
    )
    return _find_attribute_mismatches(expected, snapshot, entity).select(
        entity.key,
        coalesce(drift_type, lit("different")).alias("drift"),
        when(drift_type.isNull(), array_join(changed_columns, ",")).alias(
            "changed_columns"
        ),
    )


def resynced(
    dimension: DataFrame, snapshot: DataFrame, entity: Entity, snapshot_time: datetime
) -> DataFrame:
    """Resync the dimension with a full snapshot, for use when the intervening changes have been lost.

    New and changed members get a version starting at `snapshot_time`. The open versions of changed members, and of
    members missing from the snapshot, are closed at that time.
    """
    current_versions = get_latest_versions(
        dimension.filter(is_open()), entity, *entity.attribute_names
    )
    mismatches = checkpoint(
        _find_attribute_mismatches(current_versions, snapshot, entity)
    )
    new_versions = mismatches.filter(col("theirs").isNotNull()).select(
        entity.key,
        "theirs.*",
        instant(snapshot_time).alias("start_date"),
        open_end().alias("end_date"),
    )
    new_end_date = when(
        col("_outdated") & is_open(), greatest(instant(snapshot_time), "start_date")
    )
    existing_versions = (
        lookup_join(
            dimension,
            mismatches.select(entity.key, lit(True).alias("_outdated")),
            [entity.key],
        )
        .withColumn("end_date", coalesce(new_end_date, "end_date"))
        .drop("_outdated")
    )
    return existing_versions.unionByName(
        assign_surrogate_keys(new_versions, dimension, entity)
    )


def _find_attribute_mismatches(
    members: DataFrame, snapshot: DataFrame, entity: Entity
) -> DataFrame:
    """Return mismatched keys with attribute structs `ours` (members) and `theirs` (snapshot), null where absent."""
    attributes = struct(*entity.attribute_names)
    return (
        members.select(entity.key, attributes.alias("ours"))
        .join(
            snapshot.select(entity.key, attributes.alias("theirs")), entity.key, "full"
        )
        .filter(~col("ours").eqNullSafe(col("theirs")))
    )
