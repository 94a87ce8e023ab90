"""Expressions for CDC operation codes and log sequence numbers (LSNs)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, translate, when

from starloom.model import AFTER_UPDATE, BEFORE_UPDATE, DELETE, INSERT


def operation_is(*codes: int) -> Column:
    return col("operation").isin(*codes)


def is_upsert() -> Column:
    """Match inserts and update after-images, the records that contain new values."""
    return operation_is(INSERT, AFTER_UPDATE)


def is_state_change() -> Column:
    """Match deletes, inserts and update after-images, the records that determine a source row's resulting state."""
    return operation_is(DELETE, INSERT, AFTER_UPDATE)


def image_sign() -> Column:
    """Return +1 for inserts and after-images, -1 for deletes and before-images, and null for unknown codes."""
    return (
        when(is_upsert(), 1).when(operation_is(DELETE, BEFORE_UPDATE), -1).cast("long")
    )


def route(operation: Column) -> Column:
    """Map an operation code to its change type: insert, update, delete or other."""
    return (
        when(operation == INSERT, "insert")
        .when(operation.isin(BEFORE_UPDATE, AFTER_UPDATE), "update")
        .when(operation == DELETE, "delete")
        .otherwise("other")
    )


def lsn_to_hex(column: str = "start_lsn") -> Column:
    """Format a binary LSN as 0x-prefixed lowercase hex, keeping the column name."""
    # Avoid lower(): its first call in each JVM spends several seconds loading Unicode tables.
    return concat(lit("0x"), translate(F.hex(column), "ABCDEF", "abcdef")).alias(column)
