"""Tests for dimension and fact loads across batches and restarts."""

import pyarrow.parquet as pq
import pytest

from starloom.history.versions import diff_versions
from starloom.model import CUSTOMER, FACT_SCHEMA
from starloom.operators.keys import get_max_key
from starloom.plans.common import create_warehouse_from_stored
from starloom.warehouse.inventory import table_counts
from tests.support import (
    assert_same_rows,
    assert_unique_keys,
    change,
    make_df,
    july,
)


def test_diff_versions_classifies_changes_between_snapshots(spark):
    def make_snapshot(*versions):
        rows = [
            {"dimkey": dimkey, "city": city, "end_date": july(day)}
            for dimkey, city, day in versions
        ]
        return make_df(spark, CUSTOMER.dimension_schema, rows)

    before_df = make_snapshot((1, None, 9), (2, None, 9), (3, "A", 9), (4, "A", 9))
    after_df = make_snapshot((1, None, 9), (2, None, 5), (3, None, 9), (5, "B", 9))
    assert_same_rows(
        diff_versions(before_df, after_df, CUSTOMER).select("dimkey", "change", "city"),
        [
            (2, "redated", None),
            (3, "restated", None),
            (4, "removed", "A"),
            (5, "added", "B"),
        ],
    )


def test_fact_keys_increase_across_batches_even_after_empty_batch(dirty):
    fact_table = create_warehouse_from_stored(dirty).fact
    for batch_id, batch_df in enumerate(
        [dirty.fact(), dirty.fact().limit(0), dirty.fact()], start=1
    ):
        max_key = get_max_key(fact_table.read(), "factkey")
        fact_table.append_numbered(batch_df.repartition(3), batch_id)
        assert_unique_keys(fact_table.read_batch(batch_id), "factkey", above=max_key)
    assert fact_table.read().count() == 3 * dirty.fact().count()
    assert (
        dirty.spark.read.parquet(*fact_table.read_batch(3).inputFiles()).schema
        == FACT_SCHEMA
    )
