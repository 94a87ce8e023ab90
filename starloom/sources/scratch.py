"""Checkpoints and intermediate results, written to shared storage so that they survive executor loss."""

import os
import threading
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
LOCAL_FOLDER_VARIABLE = "STARLOOM_SCRATCH_DIR"
# The Parquet v2 writer delta-encodes ascending IDs, timestamps and LSNs.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_shared_folder_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir.

    Only a one-machine session may leave that unset. It then gets the folder that STARLOOM_SCRATCH_DIR names, or
    else `_scratch` in Spark's warehouse folder.
    """
    context = spark.sparkContext
    with _shared_folder_lock:
        folder = (
            spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
        )
        if not folder:
            if context.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
                )
            folder = (
                os.environ.get(LOCAL_FOLDER_VARIABLE)
                or f"{spark.conf.get('spark.sql.warehouse.dir')}/_scratch"
            )
        if not context.getCheckpointDir():
            context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Write `df` to a reliable checkpoint and truncate its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list[Any]]:
    """Checkpoint `df` and collect the given aggregates in the same pass, without an extra job."""
    observed_df, observation = observe_metrics(df, *aggregates)
    return checkpoint(observed_df), list(observation.get.values())


def measure(df: DataFrame, *aggregates: Column) -> list[Any]:
    """Compute global aggregates in a single job without a shuffle. Every column of `df` is read."""
    observed_df, observation = observe_metrics(df, *aggregates)
    observed_df.write.save(format="noop", mode="append")
    return list(observation.get.values())


def observe_metrics(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Attach an Observation to `df` and return both. The aggregates are available once an action has read all rows."""
    observation = Observation()
    metrics = [
        aggregate.alias(f"value{index}") for index, aggregate in enumerate(aggregates)
    ]
    return df.observe(observation, *metrics), observation


def materialise_to_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to Parquet and read it back. Unlike `checkpoint`, this gives later plans accurate size statistics."""
    spark = df.sparkSession
    folder = new_scratch_path(spark, prefix)
    df.write.options(**COMPACT_PARQUET_OPTIONS).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
