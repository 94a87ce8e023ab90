"""Tests for range-partitioned tables: which partitions a batch reads, rewrites and leaves untouched."""

from dataclasses import replace

import pytest

from starloom.model import AFTER_UPDATE, INSERT, LONG, ORDER_ITEM, schema
from starloom.sources.ranges import MAX_FOLDERS_PER_RANGE, RangePartitionedTable
from starloom.sources.tables import Table
from starloom.warehouse.incremental import MirrorTable
from tests.support import (
    assert_same_rows,
    assert_unique_keys,
    change,
    make_changes_df,
    make_df,
)

ROW_SCHEMA = schema(id=LONG, key=LONG)


@pytest.fixture
def table(spark, tmp_path) -> RangePartitionedTable:
    return RangePartitionedTable(
        spark,
        str(tmp_path / "a table"),
        ROW_SCHEMA,
        range_by="id",
        ids_per_range=8,
        serial="key",
    )


def rows(spark, *ids):
    return make_df(spark, ROW_SCHEMA, [(row_id, row_id) for row_id in ids])


@pytest.mark.parametrize("is_adopted", [False, True])
def test_revise_overwrites_only_target_ranges_and_can_empty_them(
    spark, tmp_path, table, is_adopted
):
    initial_df = rows(spark, None, -1, 1, 9, 10, 17, 2**62)
    if is_adopted:
        initial_df.write.parquet(str(tmp_path / "origin"))
        table = replace(table, origin=str(tmp_path / "origin"))
    else:
        table.append(initial_df, 1)
    assert_same_rows(table.read_around(rows(spark, 2, 18)), rows(spark, None, 1, 17))

    table.revise(
        rows(spark, None, 15), lambda existing_df: existing_df.filter("id = 10"), 2
    )
    table.append(rows(spark, 11), 2)
    assert_same_rows(table.read(), rows(spark, -1, 10, 11, 17, 2**62))
    assert_same_rows(table.read(through=1), initial_df)
    assert_same_rows(table.read_batch(2), rows(spark, 11))
    assert len(table.superseded(through=2)) == (0 if is_adopted else 2)


def test_revise_rejects_rows_outside_target_ranges(spark, table):
    with pytest.raises(ValueError, match="outside"):
        table.revise(rows(spark, 1), lambda _: rows(spark, 9), 1)
    assert not table.exists()


def test_read_rejects_changed_range_size(spark, table):
    table.append(rows(spark, 1), 1)
    with pytest.raises(ValueError, match="ids per range"):
        replace(table, ids_per_range=16).read()


def test_reading_unpartitioned_table_raises_instead_of_returning_empty(spark, table):
    Table(spark, table.path, ROW_SCHEMA).append(rows(spark, 1), 1)
    with pytest.raises(ValueError, match="ids per range"):
        table.read()


def test_surrogate_keys_of_deleted_rows_are_not_reused(spark, table):
    table.append(rows(spark, 1, 90), 1)
    table.revise(rows(spark, 90), lambda existing_df: existing_df.limit(0), 2)
    table.append_numbered(rows(spark, 2, 3, 40).drop("key"), 3)
    assert_unique_keys(table.read_batch(3), "key", above=90)


def test_compaction_limits_files_per_range_and_skips_cold_ranges(spark, table):
    table.append(rows(spark, 1), 1)
    cold_files = set(table.read().inputFiles())
    for batch in range(2, 20):
        table.compact(batch)
        table.append(rows(spark, 9), batch)
    assert (
        cold_files < set(table.read().inputFiles())
        and len(table.read().inputFiles()) <= MAX_FOLDERS_PER_RANGE + 1
    )
    assert_same_rows(table.read(), rows(spark, 1, *[9] * 18))


def test_mirror_merge_rewrites_only_affected_ranges(spark, tmp_path):
    mirror = MirrorTable(spark, str(tmp_path), ORDER_ITEM, ids_per_range=8)
    mirror.merge(
        make_changes_df(
            spark,
            ORDER_ITEM,
            [change(1, INSERT, key, command=key) for key in range(40)],
        )
    )
    files_before = set(mirror.read().inputFiles())
    mirror.merge(
        make_changes_df(
            spark, ORDER_ITEM, [change(2, AFTER_UPDATE, 3), change(3, INSERT, 40)]
        )
    )
    assert (
        len(files_before),
        len(files_before & set(mirror.read().inputFiles())),
        mirror.read().count(),
    ) == (5, 4, 41)
