"""Validate raw feeds against the warehouse's schema and data quality requirements."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starloom.functions.arrays import matching_labels
from starloom.functions.dates import calendar_day
from starloom.model import AFTER_UPDATE, DELETE, INSERT, Entity


class SchemaMismatchError(ValueError):
    """Raised when a feed's columns or types do not match its declared schema."""


def validate_schema(feed: DataFrame, entity: Entity) -> None:
    """Raise SchemaMismatchError if a column is missing, unexpected or of the wrong type. Column order is ignored."""
    expected_types = {
        field.name: field.dataType.simpleString() for field in entity.feed_schema
    }
    actual_types = dict(feed.dtypes)
    mismatches = [
        f"{name} should be {expected_types.get(name, 'absent')} but is {actual_types.get(name, 'absent')}"
        for name in expected_types | actual_types
        if expected_types.get(name) != actual_types.get(name)
    ]
    if mismatches:
        raise SchemaMismatchError(f"{entity.feed}: {'; '.join(mismatches)}")


def with_rejection_reasons(feed: DataFrame, entity: Entity) -> DataFrame:
    """Add a `reasons` array listing each row's validation failures. It is empty for valid rows.

    Deletes and before-images carry old values, so they are exempt from the value checks.
    """
    operation = col("cdc_operation")
    modified = col("last_modified")
    has_new_values = operation.isin(INSERT, AFTER_UPDATE)
    required_columns = [
        column.source_name for column in entity.attributes if column.required
    ] + ["last_modified"]
    rejection_rules = {
        "bad_operation": ~operation.between(DELETE, AFTER_UPDATE),
        **{
            f"null_{name}": has_new_values & col(name).isNull()
            for name in required_columns
        },
        "outside_calendar": has_new_values
        & modified.isNotNull()
        & calendar_day(modified).isNull(),
    }
    return feed.withColumn("reasons", matching_labels(rejection_rules))
