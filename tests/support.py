"""Shared test helpers."""

import json
import os
import time
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.changes.conform import conform_feed
from starloom.model import Entity
from starloom.sources import files

_DUCKDB_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "blob": "binary",
}


def sample_folder(scale_factor: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def july(day: int, hour: int = 0) -> datetime:
    return datetime(2024, 7, day, hour)


def lsn(log_position: int) -> bytes:
    return log_position.to_bytes(10)


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict default to null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def change(
    log_position: int,
    operation: int,
    key: int,
    modified_at: datetime | None = None,
    command: int = 1,
    **values,
) -> dict:
    """Build a raw CDC row with business time `modified_at` and `values` keyed by source column name."""
    return {
        "cdc_start_lsn": lsn(log_position),
        "cdc_command_id": command,
        "cdc_operation": operation,
        "cdc_commit_time": july(1),
        "id": key,
        "last_modified": modified_at,
    } | values


def make_changes_df(
    spark: SparkSession, entity: Entity, rows: Iterable[dict]
) -> DataFrame:
    return conform_feed(make_df(spark, entity.feed_schema, rows), entity)


def feed_reader(
    spark: SparkSession, feeds: dict[Entity, list[dict]]
) -> Callable[[Entity], DataFrame]:
    return lambda entity: make_df(spark, entity.feed_schema, feeds.get(entity, []))


def open_in_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
        )
    return connection


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset, rounding floats to 12 significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(float(f"{v:.12g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


def assert_same_rows(actual, expected) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = actual - expected
    missing = expected - actual
    assert not extra and not missing, (
        f"{extra.total()} extra rows, such as {sorted(extra, key=repr)[:3]}; "
        f"{missing.total()} missing rows, such as {sorted(missing, key=repr)[:3]}"
    )


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that `df` matches the query's column names, types and rows. Fact keys the query omits must be unique."""
    expected = open_in_duckdb(data_dir).sql(query)
    if "kept_factkey" in expected.columns:
        [(max_stored_key,)] = (
            open_in_duckdb(data_dir)
            .sql("SELECT coalesce(max(factkey), 0) FROM stored_fact")
            .fetchall()
        )
        assert_unique_keys(df.where(col("factkey") > max_stored_key), "factkey")
        existing_key = when(col("factkey") <= max_stored_key, col("factkey"))
        df = df.withColumn("factkey", existing_key).withColumnRenamed(
            "factkey", "kept_factkey"
        )
    elif "factkey" in df.columns and "factkey" not in expected.columns:
        assert_unique_keys(df, "factkey")
        df = df.drop("factkey")
    dtypes = [str(dtype).lower().replace(" ", "") for dtype in expected.types]
    assert df.dtypes == [
        (name, _DUCKDB_TYPES.get(dtype, dtype))
        for name, dtype in zip(expected.columns, dtypes)
    ]
    assert_same_rows(df, expected.fetchall())


def assert_unique_keys(df: DataFrame, column: str, above: int = 0) -> None:
    keys = [key for (key,) in df.select(column).collect()]
    assert len(set(keys)) == len(keys)
    assert all(key > above for key in keys)


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded(spark: SparkSession) -> Iterator[list[dict]]:
    """Capture job and SQL execution start events from the block, including its threads and streaming queries.

    The yielded list is populated from the session's event log when the block exits.
    """
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    events = []
    [log_path] = Path(sc.getConf().get("spark.eventLog.dir")).glob("local-*")
    start_offset = log_path.stat().st_size
    sc.addJobTag(tag)
    try:
        yield events
    finally:
        sc.removeJobTag(tag)
    # Events are logged in order, so once this sentinel job appears, all earlier events have been written.
    sc.setJobDescription(sentinel := uuid.uuid4().hex)
    spark.range(1, numPartitions=1).collect()
    sc.setJobDescription(None)
    with log_path.open("rb") as log_file:
        log_file.seek(start_offset)
        line, deadline = b"", time.monotonic() + 120
        while sentinel.encode() not in line:
            assert time.monotonic() < deadline, "the event log is incomplete"
            line = (b"" if line.endswith(b"\n") else line) + log_file.readline()
            if not line.endswith(b"\n"):
                time.sleep(0.05)
            elif tag.encode() in line and (
                b"ExecutionStart" in line[:100] or b"JobStart" in line[:100]
            ):
                events.append(json.loads(line))


def assert_no_cross_join(events: list[dict]) -> None:
    plans = [
        event["physicalPlanDescription"]
        for event in events
        if "physicalPlanDescription" in event
    ]
    assert plans
    for plan in plans:
        assert (
            "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        ), "a plan has a cross join"


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition, as a measure of skew."""
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@contextmanager
def crash_before_marking(path_part: str) -> Iterator[None]:
    """Simulate a crash just before the enclosed job writes a marker file whose path contains `path_part`."""
    original_touch = files.touch

    def touch_or_crash(spark: SparkSession, path: str) -> None:
        if path_part in path:
            raise OSError("power cut")
        original_touch(spark, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="power cut"
    ):
        patch.setattr(files, "touch", touch_or_crash)
        yield
