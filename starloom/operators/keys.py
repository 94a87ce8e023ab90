"""Surrogate key generation."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    histogram_numeric,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from starloom.functions.arrays import array_literal
from starloom.model import LONG
from starloom.sources.scratch import measure, checkpoint_with_metrics

# monotonically_increasing_id() stores the row index in the lower 33 bits and the partition ID in the upper bits.
_ROW_BITS = 33
_MAX_PARTITIONS = 2**30


def get_max_key(df: DataFrame, key_column: str) -> int:
    """Return the maximum existing key, or 0 if there is none."""
    return measure(df.select(key_column), F.max(key_column))[0] or 0


def generate_unique_key(after: int) -> Column:
    """Generate unique keys greater than `after`. This needs no extra pass over the data but leaves gaps.

    Each task uses its own ID range, and a bigint fits a billion such ranges. A retried task may assign
    its IDs differently, so use this only in the final select before a write.
    """
    return monotonically_increasing_id() + (after + 1)


def assign_sequential_keys(
    df: DataFrame, key_column: str, after: int, order: Sequence[Column | str]
) -> DataFrame:
    """Assign keys after + 1, after + 2, ... in the given order, without moving all rows to one partition.

    Rows are range-partitioned and numbered within each partition, then offset by the size of the preceding
    partitions. Only one count per partition is collected. The result is checkpointed, so it is cheap to reuse
    and keys are stable after executor loss. Keys are deterministic across runs if `order` has no ties.
    """
    partition_id = shiftright("_place", _ROW_BITS).cast("int")
    row_in_partition = col("_place").bitwiseAND((1 << _ROW_BITS) - 1)
    # The histogram is exact because every partition gets its own bin.
    indexed_df, [histogram] = checkpoint_with_metrics(
        df.orderBy(*order).withColumn("_place", monotonically_increasing_id()),
        histogram_numeric(partition_id, lit(_MAX_PARTITIONS)),
    )

    partition_sizes = {int(index): int(size) for index, size in histogram or []}
    ordered_sizes = [
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    ]
    start_keys = array_literal(list(accumulate(ordered_sizes, initial=after + 1)), LONG)
    return indexed_df.select(
        (start_keys[partition_id] + row_in_partition).alias(key_column), *df.columns
    )
