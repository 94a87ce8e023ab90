"""Helpers for running Arrow and NumPy functions on size-limited chunks inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.llm.arrays import find_run_bounds, slice_bounds_by_weight
from starloom.operators.joins import repartition_for_fanout
from starloom.sources.scratch import checkpoint, materialise_to_parquet

Columns = Mapping[str, Sequence]

CHUNK_BYTES = 1 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def sanitize_text(col_name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce(col(col_name), lit(""))).alias(col_name)


def apply_arrow_udf(
    func: Callable[..., Columns],
    schema: str,
    *input_cols: Column | str,
    run_once: bool = False,
) -> Column:
    """Apply `func` to the input columns as Arrow arrays, returning one struct of type `schema` per row.

    Only the input columns are sent to Python. `run_once` marks the UDF as nondeterministic so that Spark does not
    re-evaluate it for a filter on its result.
    """
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def compute(values: pa.Array) -> pa.Array:
        chunks = _iter_chunks(pa.RecordBatch.from_struct_array(values), CHUNK_BYTES)
        return pa.concat_batches(
            [_to_record_batch(func(*chunk.columns), arrow_schema) for chunk in chunks]
        ).to_struct_array()

    udf = arrow_udf(compute, return_type)
    return (udf.asNondeterministic() if run_once else udf)(struct(*input_cols))


def with_arrow_columns(
    df: DataFrame, func: Callable[..., Columns], schema: str, *input_cols: Column | str
) -> DataFrame:
    """Add the struct fields returned by `apply_arrow_udf` as top-level columns."""
    struct_col = unused_column_name(df)
    result_df = _limit_arrow_batch_size(df).withColumn(
        struct_col, apply_arrow_udf(func, schema, *input_cols, run_once=True)
    )
    return result_df.withColumns(
        {
            name: col(struct_col)[name]
            for name in result_df.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def map_chunks(
    df: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    max_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to the columns of each chunk, producing any number of output rows per chunk."""
    return map_partition_chunks(
        df, lambda chunks: (func(*chunk.columns) for chunk in chunks), schema, max_bytes
    )


def map_partition_chunks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    max_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Like `map_chunks`, but `func` iterates over all chunks of a partition and can keep state between them."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            chunk for batch in batches for chunk in _iter_chunks(batch, max_bytes)
        ):
            yield _to_record_batch(columns, arrow_schema)

    return _limit_arrow_batch_size(df).mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Repartition by `key` and call `func` with batches of complete groups and their boundaries.

    Groups must be bounded in size. Unlike `applyInArrow`, this has no per-group overhead, which matters when most
    groups have two or three rows.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_key(batches, key):
            for columns in func(batch, _group_bounds(batch, key)):
                yield _to_record_batch(columns, arrow_schema)

    return (
        repartition_for_fanout(_limit_arrow_batch_size(df), key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )


def save(df: DataFrame, label: str) -> DataFrame:
    """Materialise `df` in the shared scratch directory and clean up its shuffle files, which are no longer needed."""
    with _override_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        return materialise_to_parquet(df, label)


def checkpoint_by_key(df: DataFrame, key: str) -> DataFrame:
    """Checkpoint `df` partitioned by `key`, so that later aggregations and joins on that key avoid a shuffle."""
    # A checkpoint preserves its partitioning only if adaptive query execution is disabled during planning.
    with _override_settings(
        df.sparkSession,
        _SHUFFLE_CLEANUP_SETTINGS | {"spark.sql.adaptive.enabled": "false"},
    ):
        return checkpoint(repartition_for_fanout(df, key).sortWithinPartitions(key))


def unused_column_name(df: DataFrame, base_name: str = "_work") -> str:
    """Return a column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


@contextmanager
def _override_settings(
    spark: SparkSession, wanted: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {
        name: value
        for name in wanted
        if (value := spark.conf.get(name)) != wanted[name]
    }
    for name in original_settings:
        spark.conf.set(name, wanted[name])
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def _limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Lower Spark's 64 MB Arrow batch limit unless explicitly configured, as workers hold several batches at once."""
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))
    return df


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(dict(columns), arrow_schema)


def _iter_chunks(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Yield chunks of roughly `max_bytes` string bytes or list elements each, without splitting rows."""
    row_sizes = np.ones(len(batch), np.int64)
    for column in batch.columns:
        if pa.types.is_list(column.type):
            row_sizes += pc.list_value_length(column).fill_null(0).to_numpy()
        elif not pa.types.is_primitive(column.type):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    for start, end in pairwise(slice_bounds_by_weight(row_sizes, max_bytes)):
        yield batch[start:end]


def _rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key` so that no group spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = _group_bounds(batch, key)[-2]
        if last_group_start or (pending and pending[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def _group_bounds(batch: pa.RecordBatch, key: str) -> np.ndarray:
    return find_run_bounds(batch[key].to_numpy(zero_copy_only=False))
