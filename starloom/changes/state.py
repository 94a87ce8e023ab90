"""Reconstruct source row state from changes, ordered by log position and never by business time.

Functions that take `columns` prune to those columns before the shuffle; by default all columns are kept.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, max_by, struct, when

from starloom.functions.dates import instant
from starloom.functions.log import operation_is, is_state_change
from starloom.model import DELETE, INSERT, LOG_ORDER, Entity
from starloom.operators.picks import first_per_key, last_per_key


def get_first_inserts(changes: DataFrame, entity: Entity, *columns: str) -> DataFrame:
    """Return the first insert for each source row."""
    return first_per_key(
        _select_change_columns(changes, entity, columns).filter(operation_is(INSERT)),
        [entity.key],
        LOG_ORDER,
    )


def get_latest_changes(changes: DataFrame, entity: Entity, *columns: str) -> DataFrame:
    """Return the latest insert, update or delete for each source row."""
    return last_per_key(
        _select_change_columns(changes, entity, columns).filter(is_state_change()),
        [entity.key],
        LOG_ORDER,
    )


def get_active_rows(changes: DataFrame, entity: Entity, *columns: str) -> DataFrame:
    """Return the source rows that exist after all changes are applied."""
    return get_latest_changes(changes, entity, *columns).filter(~operation_is(DELETE))


def get_active_rows_as_of(
    changes: DataFrame, entity: Entity, timestamps: Sequence[datetime]
) -> DataFrame:
    """Return the source rows that existed at each timestamp (`as_of`), using one shuffle for all timestamps."""
    row = struct("operation", *entity.attribute_names)

    def state_at(timestamp: datetime) -> Column:
        committed_position = when(
            col("commit_time") < instant(timestamp), struct(*LOG_ORDER)
        )
        return struct(
            instant(timestamp).alias("as_of"),
            max_by(row, committed_position).alias("row"),
        )

    return (
        changes.filter(is_state_change())
        .groupBy(entity.key)
        .agg(array(*map(state_at, timestamps)).alias("states"))
        .select(entity.key, inline("states"))
        .filter(col("row.operation") != DELETE)
        .select(
            "as_of", entity.key, *[f"row.{name}" for name in entity.attribute_names]
        )
    )


def _select_change_columns(
    changes: DataFrame, entity: Entity, columns: Sequence[str]
) -> DataFrame:
    return changes.select(entity.key, *LOG_ORDER, *columns) if columns else changes
