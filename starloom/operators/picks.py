"""Per-key row selection, deduplication and union helpers."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct

from starloom.operators.joins import is_broadcastable_by_stats, fits_broadcast_threshold
from starloom.sources.scratch import checkpoint_with_metrics


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key. With partial aggregation, each task shuffles at most one row per key."""
    return _select_row_per_key(F.min, df, keys, order)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key. With partial aggregation, each task shuffles at most one row per key."""
    return _select_row_per_key(F.max, df, keys, order)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per key, with their 1-based row number in `place`.

    Spark also applies the limit before the shuffle, so each task shuffles at most `n` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def resolve_duplicates(
    df: DataFrame, key_hash: Column, deduplicate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `deduplicate`, which must keep one row per key, minimizing the shuffle when most keys are unique.

    `key_hash` must be a non-null number that is equal for equal keys. Hashes are counted first, and only rows with
    a repeated hash are shuffled in full. Falls back to `deduplicate(df)` if the input is small or many hashes repeat.
    """
    if is_broadcastable_by_stats(df):
        return deduplicate(df)
    hash_counts_df = df.groupBy(key_hash.alias("_digest")).count()
    duplicate_hashes_df, [count] = checkpoint_with_metrics(
        hash_counts_df.filter(col("count") > 1).select("_digest"), F.count("*")
    )
    if not fits_broadcast_threshold(duplicate_hashes_df, count):
        return deduplicate(df)
    unique_df, duplicates_df = (
        df.join(broadcast(duplicate_hashes_df), key_hash == col("_digest"), how)
        for how in ("anti", "semi")
    )
    return union_by_name([unique_df, deduplicate(duplicates_df)])


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _select_row_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in (*keys, *order)]
    aggregated_df = df.groupBy(*keys).agg(
        agg_func(struct(*order, *value_columns)).alias("_row")
    )
    return aggregated_df.select(
        *[name if name in keys else f"_row.{name}" for name in df.columns]
    )
