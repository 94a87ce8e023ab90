"""Tests that batch writes to tables are atomic and idempotent."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from starloom.model import INT, STRING, schema
from starloom.session import run_concurrently
from starloom.sources.scratch import (
    SHARED_FOLDER_SETTING,
    new_scratch_path,
    get_shared_folder,
)
from starloom.sources.tables import PartitionedTable, Table
from starloom.warehouse.journal import BatchConflict, Journal
from tests.support import assert_same_rows, crash_before_marking, make_df

NUMBERS_SCHEMA = schema(number=INT)
PARTITIONED_SCHEMA = schema(number=INT, route=STRING, day=STRING)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "a table"), NUMBERS_SCHEMA)


@pytest.fixture
def journal(spark, tmp_path) -> Journal:
    return Journal(spark, str(tmp_path / "journal"))


def make_numbers_df(spark, *values):
    return make_df(spark, NUMBERS_SCHEMA, [(value,) for value in values])


def test_missing_table_is_empty_with_its_declared_schema(table):
    assert table.read().dtypes == [("number", "int")]
    assert table.read().isEmpty()


def test_read_starts_from_last_overwrite_and_supports_time_travel(spark, table):
    table.append(make_numbers_df(spark, 1), 1)
    table.append(make_numbers_df(spark, 2), 2)
    table.replace(table.read().selectExpr("number * 10 AS number"), 3)
    table.append(make_numbers_df(spark, 5), 5)
    assert_same_rows(table.read(), [(10,), (20,), (5,)])
    assert_same_rows(table.read(through=2), [(1,), (2,)])
    assert_same_rows(table.read_appended(), [(5, 5)])
    assert table.read_history().count() == 5
    assert table.superseded(through=2) == []
    assert table.superseded(through=5) == [part.path for part in table.parts()[:2]]


def test_duplicate_and_stale_batch_writes_are_ignored(spark, table):
    table.append(make_numbers_df(spark, 1), 2)
    table.append(make_numbers_df(spark, 8), 2)
    table.replace(make_numbers_df(spark, 9), 1)
    assert_same_rows(table.read(), [(1,)])


def test_failed_write_preserves_existing_rows_and_can_be_retried(spark, table):
    table.replace(make_numbers_df(spark, 1), 1)
    with pytest.raises(Exception, match="lost task"):
        table.replace(
            spark.range(8, numPartitions=4).selectExpr(
                "if(id = 7, raise_error('lost task'), id) number"
            ),
            2,
        )
    with crash_before_marking("batch=00000002"):
        table.replace(make_numbers_df(spark, 7), 2)
    assert_same_rows(table.read(), [(1,)])
    table.replace(make_numbers_df(spark, 2), 2)
    assert_same_rows(table.read(), [(2,)])


def test_write_conforms_rows_to_declared_schema(spark, table):
    table.append(spark.range(1).selectExpr("'dropped' AS extra", "id AS number"), 1)
    assert spark.read.parquet(table.parts()[0].path).dtypes == [("number", "int")]


def test_origin_is_read_in_place_and_never_written(spark, tmp_path):
    origin_path = tmp_path / "origin"
    make_numbers_df(spark, 1).write.orc(str(origin_path))
    files_before = sorted(origin_path.iterdir())
    table = Table(
        spark, str(tmp_path / "table"), NUMBERS_SCHEMA, str(origin_path), "orc"
    )
    table.append(make_numbers_df(spark, 2), 1)
    table.replace(table.read(), 2)
    assert_same_rows(table.read(), [(1,), (2,)])
    assert sorted(origin_path.iterdir()) == files_before
    assert str(origin_path) not in table.superseded(through=2)


def test_origin_in_another_format_is_cast_to_declared_schema(spark, tmp_path):
    spark.sql("SELECT '7' AS Number, 'ignored' AS extra").write.json(
        str(tmp_path / "origin")
    )
    table = Table(
        spark,
        str(tmp_path / "table"),
        NUMBERS_SCHEMA,
        str(tmp_path / "origin"),
        origin_format="json",
    )
    table.append(make_numbers_df(spark, 2), 1)
    assert table.read().dtypes == [("number", "int")]
    assert_same_rows(table.read(), [(7,), (2,)])


def test_replace_partitions_overwrites_day_across_routes_and_preserves_other_days(
    spark, tmp_path
):
    table = PartitionedTable(
        spark,
        str(tmp_path / "table"),
        PARTITIONED_SCHEMA,
        partition_by=("route", "day"),
    )
    table.replace_partitions(
        make_df(
            spark, PARTITIONED_SCHEMA, [(1, "a", "01"), (2, "b", "01"), (3, "a", "02")]
        ),
        1,
    )
    table.replace_partitions(make_df(spark, PARTITIONED_SCHEMA, [(4, "a", "01")]), 2)
    assert_same_rows(table.read(), [(4, "a", "01"), (3, "a", "02")])


def test_journal_resumes_open_batch_and_rejects_new_labels_until_finished(journal):
    assert journal.begin("monday.finished") == journal.begin("monday.finished") == 1
    with pytest.raises(BatchConflict, match="monday"):
        journal.begin("tuesday")
    journal.finish(1)
    assert (
        journal.begin("tuesday"),
        journal.begin("monday.finished"),
        journal.last_finished(),
    ) == (2, 1, 1)


def test_journal_rejects_label_owned_by_another_job(journal):
    journal.begin("monday", job="load")
    with pytest.raises(BatchConflict, match="'load'"):
        journal.begin("monday", job="compact")


def test_journal_skips_completed_step_and_reuses_recorded_value_on_retry(journal):
    executed_steps = []
    for attempt in "ab":
        journal.once(1, "step", lambda: executed_steps.append("step"))
        assert journal.settle(1, "choice", attempt.upper) == "A"
    assert executed_steps == ["step"]


def test_journal_rejects_label_that_is_not_a_valid_file_name(journal):
    with pytest.raises(ValueError, match="label"):
        journal.begin("../monday")


def test_scratch_paths_are_under_shared_folder(spark):
    configured_folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
    assert Path(new_scratch_path(spark, "test")).parent == Path(
        configured_folder or get_shared_folder(spark)
    )


def test_cluster_requires_shared_folder_setting():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_concurrent_steps_all_finish_before_failure_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            lambda divisor: results.append(spark.range(4 // divisor).count()),
            [0, 1, 2],
        )
    assert sorted(results) == [2, 4]
