"""Skew-aware window functions for keys with too many rows for a single task.

A standard window sorts all rows of a key in one task. This module samples the data to find hot keys and
boundaries that split them into contiguous slices. The window is evaluated within each slice, then combined
with one summary row from each of the other slices. Results are exact regardless of the boundaries.
If there are no hot keys, as in any table small enough to broadcast, a standard window is used.
"""

import json
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from starloom.functions.arrays import LOSSLESS_JSON_OPTIONS, array_literal
from starloom.operators.joins import is_broadcastable_by_stats
from starloom.session import get_shuffle_partitions
from starloom.sources.scratch import measure

# Session config for the minimum number of rows per slice.
SLICE_ROWS_SETTING = "spark.starloom.minSliceRows"
DEFAULT_SLICE_ROWS = 25_000

_SAMPLES_PER_SLICE = 20
_SLICES_PER_TASK = 4
_MIN_SLICES = 4
_MAX_SLICES = 20_000


@dataclass(frozen=True)
class WindowFunction:
    """A window function that can be evaluated per slice and merged across slices.

    `over` applies the function to a window. `summarise` aggregates a slice's values, given their order, into the
    value that other slices need. `combine` merges the within-slice result (`near`) with the cross-slice one (`far`).
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def previous(value: Column) -> WindowFunction:
    """Return the previous row's value (lag), or null for a key's first row."""
    return WindowFunction(
        _wrap_in_struct(value),
        lambda column, window: lag(column).over(window),
        max_by,
        _coalesce_and_unwrap,
    )


def following(value: Column) -> WindowFunction:
    """Return the next row's value (lead), or null for a key's last row."""
    return WindowFunction(
        _wrap_in_struct(value),
        lambda column, window: lead(column).over(window),
        min_by,
        _coalesce_and_unwrap,
    )


def sum_before(value: Column) -> WindowFunction:
    """Return the sum over all preceding rows, or 0 for a key's first row."""
    zero = lit(0)
    return _running_aggregate(
        F.sum, value, lambda near, far: coalesce(near, zero) + coalesce(far, zero)
    )


def max_before(value: Column) -> WindowFunction:
    """Return the maximum over all preceding rows, or null for a key's first row."""
    return _running_aggregate(F.max, value, greatest)


def max_overall(value: Column) -> WindowFunction:
    """Return the maximum over all rows of the key."""
    return _running_aggregate(
        F.max, value, greatest, last_row=Window.unboundedFollowing
    )


class SkewAwareWindow:
    """A window partitioned by `keys` and sorted ascending by `order`, which must be unique within a key.

    `like` is the DataFrame sampled to detect skew. It only needs the same distribution as the input to `scan`,
    so a cheap table scan can replace an expensive query. Empty `keys` define a global window.
    """

    def __init__(self, keys: Sequence[str], order: Sequence[str], like: DataFrame):
        self._keys, self._order = list(keys), list(order)
        positions_df = like.select(*keys, *order)
        self._position_type = positions_df.schema.toNullable()
        self._hot_keys, self._cuts = _find_slice_boundaries(positions_df, self._keys)

    def scan(self, df: DataFrame, **window_funcs: WindowFunction) -> DataFrame:
        """Add one column per window function, named after its keyword argument."""
        if self._hot_keys:
            return self._scan_in_slices(df, window_funcs)
        window = Window.partitionBy(*self._keys).orderBy(*self._order)
        return df.withColumns(
            {
                name: func.combine(func.over(func.value, window), lit(None))
                for name, func in window_funcs.items()
            }
        )

    def _scan_in_slices(
        self, df: DataFrame, window_funcs: dict[str, WindowFunction]
    ) -> DataFrame:
        sliced_df = self._with_slice(df)
        join_key = struct(*self._keys, "_slice").alias("_place")

        def apply_window(window: WindowSpec, values: dict[str, Column]) -> Column:
            return struct(
                *[
                    window_funcs[name].over(value, window).alias(name)
                    for name, value in values.items()
                ]
            )

        slice_window = Window.partitionBy(*self._keys, "_slice").orderBy(*self._order)
        values = {name: func.value for name, func in window_funcs.items()}
        within_slice_df = sliced_df.select(
            "*", join_key, apply_window(slice_window, values).alias("_near")
        )
        cross_slice_window = Window.partitionBy(*self._keys).orderBy("_slice")
        cross_slice_df = (
            self._with_slice(df.filter(self._is_hot()))
            .groupBy(*self._keys, "_slice")
            .agg(
                *[
                    func.summarise(func.value, struct(*self._order)).alias(name)
                    for name, func in window_funcs.items()
                ]
            )
            .select(
                join_key,
                apply_window(
                    cross_slice_window, {name: col(name) for name in window_funcs}
                ).alias("_far"),
            )
        )
        # Each boundary borders two slices, so at most 2 * _MAX_SLICES summary rows are broadcast.
        return within_slice_df.join(broadcast(cross_slice_df), "_place", "left").select(
            *df.columns,
            *[
                func.combine(col("_near")[name], col("_far")[name]).alias(name)
                for name, func in window_funcs.items()
            ],
        )

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Add `_slice`, the number of boundaries at or before the row, using binary search. Null for non-hot keys."""
        boundaries = array_literal(self._cuts, self._position_type)
        position = struct(*self._keys, *self._order)
        df = df.withColumn("_slice", when(self._is_hot(), 0))
        for bit in reversed(range(len(self._cuts).bit_length())):
            candidate_slice = col("_slice") + 2**bit
            boundary_reached = get(boundaries, candidate_slice - 1) <= position
            df = df.withColumn(
                "_slice",
                when(boundary_reached, candidate_slice).otherwise(col("_slice")),
            )
        return df

    def _is_hot(self) -> Column:
        return _key_hash(self._keys).isin(self._hot_keys)


def _find_slice_boundaries(
    positions_df: DataFrame, keys: list[str]
) -> tuple[list[int], list[dict]]:
    """Return the sorted hashes of hot keys (those larger than one slice) and their sorted slice boundaries.

    Samples a fixed number of rows per slice and collects them as JSON, which is lossless for every type.
    """
    spark = positions_df.sparkSession
    min_rows = int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
    if (
        keys
        and min_rows >= DEFAULT_SLICE_ROWS
        and is_broadcastable_by_stats(positions_df)
    ):
        return [], []
    [row_count] = measure(positions_df.select(lit(1)), F.count("*"))
    num_slices = min(
        row_count // min_rows,
        get_shuffle_partitions(spark) * _SLICES_PER_TASK,
        _MAX_SLICES,
    )
    if not keys:
        num_slices = max(num_slices, _MIN_SLICES)
    if num_slices < _MIN_SLICES or row_count < num_slices:
        return [], []

    sample_df = positions_df.sample(
        min(1.0, num_slices * _SAMPLES_PER_SLICE / row_count), seed=0
    )
    sample_struct = struct(struct("*").alias("position"), _key_hash(keys).alias("key"))
    samples_json = sample_df.agg(
        to_json(sort_array(collect_list(sample_struct)), LOSSLESS_JSON_OPTIONS)
    ).first()[0]
    sorted_samples = json.loads(samples_json, parse_float=str)
    stride = max(1, len(sorted_samples) // num_slices)
    boundaries = sorted_samples[stride::stride][:num_slices]

    hot_keys = {
        key
        for key, count in Counter(boundary["key"] for boundary in boundaries).items()
        if count > 1
    }
    return sorted(hot_keys), [
        boundary["position"] for boundary in boundaries if boundary["key"] in hot_keys
    ]


def _key_hash(keys: list[str]) -> Column:
    return xxhash64(lit(0), *keys)


def _running_aggregate(
    agg_func, value: Column, combine, last_row: int = -1
) -> WindowFunction:
    def apply_window(column: Column, window: WindowSpec) -> Column:
        return agg_func(column).over(
            window.rowsBetween(Window.unboundedPreceding, last_row)
        )

    return WindowFunction(
        value, apply_window, lambda column, _order: agg_func(column), combine
    )


def _wrap_in_struct(value: Column) -> Column:
    """Wrap the value in a struct so that lag and lead can distinguish a null value from a missing row."""
    return struct(value.alias("value"))


def _coalesce_and_unwrap(near: Column, far: Column) -> Column:
    return coalesce(near, far)["value"]
