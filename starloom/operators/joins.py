"""Many-to-one joins that stay balanced under heavy join key skew."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from starloom.session import get_shuffle_partitions
from starloom.sources.scratch import measure, checkpoint_with_metrics

_BYTES_PER_FIELD = 8
_IDS_PER_BLOCK = 256
# Filtering by id block pays off when the id range is at least this many times the batch size.
_SPARSE_RANGE = 16
_BITMAP_WORDS = 1 << 20
# Aggregation hash tables can take this many times the on-disk size of their rows.
_MEMORY_EXPANSION_FACTOR = 32
_MAX_SHUFFLE_PARTITIONS = 100_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a lookup table with one row per key. As in a regular join, null keys never match.

    Adaptive query execution splits a skewed key only if the join has its own shuffles. A plain join has none
    if the lookup table was just grouped by the key or the result is about to be: the steps then share one
    partitioning, and the skewed key stays in one task. A null-safe comparison is partitioned differently from
    an aggregation, so this join always gets its own shuffles, unless the lookup table is small and broadcast.
    """
    key_aliases = {name: f"_lookup_{name}" for name in on}
    aliased_df = lookup_df.filter(
        reduce(and_, [col(name).isNotNull() for name in on])
    ).withColumnsRenamed(key_aliases)
    join_condition = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return df.join(aliased_df, join_condition, how).drop(*key_aliases.values())


def semi_join(df: DataFrame, other_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs in `other_df`. Handles key skew on both sides."""
    return lookup_join(df, other_df.select(*on).distinct(), on, "left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key is null or absent from `other_df`. Handles key skew on both sides."""
    return lookup_join(df, other_df.select(*on).distinct(), on, "left_anti")


def anti_join_unique_keys(
    df: DataFrame, other_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Anti-join a DataFrame with unique keys. Skew is impossible, which saves two shuffles over `anti_join`."""
    return df.join(other_df.select(*on).distinct(), list(on), "left_anti").select(
        df.columns
    )


def key_range_aggregates(column: str) -> list[Column]:
    """Return the min, max and count aggregates that `prune_history` needs for a batch."""
    return [F.min(column), F.max(column), count(column)]


def prune_history(
    history: DataFrame, batch: DataFrame, column: str, key_range: Sequence | None = None
) -> DataFrame:
    """Prune a large history table, without shuffling it, to the rows that may match a small batch on `column`.

    The batch's min and max are pushed down to the scan. For a column that increases over time, such as a log
    position or an id, file statistics then allow nearly all files to be skipped. If a few old ids widen the
    range, rows are further filtered to the id blocks present in the batch. Pass `key_range`, the batch's values
    for `key_range_aggregates`, to avoid an extra pass over the batch.
    """
    min_key, max_key, key_count = key_range or measure(
        batch.select(column), *key_range_aggregates(column)
    )
    if not key_count:
        return history.limit(0)
    in_range = history.filter(col(column).between(lit(min_key), lit(max_key)))
    if not isinstance(min_key, int) or max_key - min_key < key_count * _SPARSE_RANGE:
        return in_range
    block_id = call_function("div", col(column), lit(_IDS_PER_BLOCK))
    blocks, [block_count] = checkpoint_with_metrics(
        batch.select(block_id.alias("_block")).distinct(), count("*")
    )
    if not fits_broadcast_threshold(blocks, block_count):
        return in_range
    return in_range.join(broadcast(blocks), block_id == col("_block"), "left_semi")


def prefilter_by_bitmap(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Filter `df`, without shuffling it, to rows whose key may occur in `other_df`. Use before an exact join.

    Broadcasts a bitmap of the key hashes in `other_df`. Its size is fixed, so false positives rise as it fills up.
    """
    return split_by_bitmap(df, other_df, key)[0]


def split_by_bitmap(
    df: DataFrame, other_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that pass `prefilter_by_bitmap` and rows whose key is definitely not in `other_df`."""
    key_hash = xxhash64(key)
    word = pmod(shiftright(key_hash, 6), lit(_BITMAP_WORDS))
    bit = key_hash.bitwiseAND(63).cast("int")
    mask = call_function("shiftleft", lit(1).cast("long"), bit)
    bitmap = other_df.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits"))
    is_set = (word == col("_word")) & (getbit("_bits", bit) == 1)
    return df.join(broadcast(bitmap), is_set, "left_semi"), df.join(
        broadcast(bitmap), is_set, "left_anti"
    )


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Hint a broadcast join if a DataFrame of fixed-width columns is small enough, otherwise a sort-merge join.

    Intended for checkpointed DataFrames, whose size Spark cannot estimate reliably. Rows are counted unless the
    caller passes an upper bound as `max_rows`. The size limit is the session's broadcast threshold.
    """
    can_broadcast = fits_broadcast_threshold(
        df, df.count() if max_rows is None else max_rows
    )
    return broadcast(df) if can_broadcast else df.hint("merge")


def repartition_for_fanout(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition before a step that multiplies rows. Spark would otherwise size its tasks by their input."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *partition_cols)


def repartition_by_input_size(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition scanned rows for a high-cardinality aggregation, scaling the partition count with file size.

    Spark would size tasks by compressed bytes, but a hash table needs many times that much memory. Inputs of
    unknown size, such as database tables, use the session's shuffle partition count.
    """
    spark = df.sparkSession
    advisory_size_conf = getattr(
        spark._jvm, "org.apache.spark.sql.internal.SQLConf"
    ).ADVISORY_PARTITION_SIZE_IN_BYTES()
    num_partitions = (
        _estimate_size_bytes(df)
        * _MEMORY_EXPANSION_FACTOR
        // spark._jconf.getConf(advisory_size_conf)
    )
    if num_partitions > _MAX_SHUFFLE_PARTITIONS:
        return repartition_for_fanout(df, *partition_cols)
    return df.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *partition_cols
    )


def is_broadcastable_by_stats(df: DataFrame) -> bool:
    """Return whether Spark would broadcast `df` based on its plan statistics, such as file sizes."""
    return (
        _estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def fits_broadcast_threshold(df: DataFrame, row_count: int) -> bool:
    """Return whether `row_count` rows of a DataFrame of fixed-width columns fit within the broadcast threshold."""
    size_bytes = row_count * _BYTES_PER_FIELD * (len(df.columns) + 1)
    return size_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
