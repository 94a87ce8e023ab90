"""Shared Spark session and test data fixtures."""

import pytest
from pyspark.sql import SparkSession

from starloom.operators.ordering import SLICE_ROWS_SETTING
from starloom.session import start_session
from starloom.sources.folder import DataFolder
from starloom.warehouse.layout import Warehouse, WarehouseConfig
from tests.dirty_data import generate_dirty_tables, write_tables

# Tests only read job and SQL execution start events. These events would otherwise dominate the event log.
UNUSED_EVENTS = [
    "SparkListenerTaskStart",
    "SparkListenerTaskEnd",
    "SparkListenerStageSubmitted",
    "SparkListenerStageCompleted",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Use only the C1 JIT compiler, which is fastest for the many small queries the tests run.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.explainMode": "simple",
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.excludedPatterns": ",".join(UNUSED_EVENTS),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a zone with daylight saving time, since results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spark_at_scale(spark) -> SparkSession:
    """Return a session that simulates large tables by disabling automatic broadcast joins and splitting hot keys."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(SLICE_ROWS_SETTING, "5")
    return session


@pytest.fixture
def spark_uncoalesced(spark) -> SparkSession:
    """Return a per-test session with AQE partition coalescing disabled, so partition sizes can be compared."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def dirty(spark, tmp_path_factory) -> DataFolder:
    return DataFolder(
        spark,
        write_tables(tmp_path_factory.mktemp("dirty"), generate_dirty_tables(seed=1)),
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> DataFolder:
    return DataFolder(spark, write_tables(tmp_path_factory.mktemp("empty"), {}))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, WarehouseConfig(str(tmp_path / "warehouse")))
