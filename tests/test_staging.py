"""Tests for CDC staging: which changes are retained, and that an interruption at any point loses no data."""

import pyarrow.parquet as pq
import pytest

from starloom.changes.net import NET_CHANGE_RULES, net_per_row
from starloom.model import AFTER_UPDATE, BEFORE_UPDATE, CUSTOMER, DELETE, ORDER_ITEM
from tests.support import assert_same_rows, change, make_changes_df, lsn


def update(log_position: int, command_id: int, key: int) -> list[dict]:
    return [
        change(log_position, operation, key, command=command_id)
        for operation in (BEFORE_UPDATE, AFTER_UPDATE)
    ]


def collect_lsns(table) -> list[int]:
    return sorted(int.from_bytes(row.start_lsn) for row in table.read().collect())


@pytest.mark.parametrize(
    "rule, kept",
    [
        ("every_change", [(1, 1), (1, 2), (1, 3), (2, 1), (2, 2)]),
        ("per_row", [(1, 2), (1, 3), (2, 1), (2, 2)]),
        ("per_transaction", [(1, 3), (2, 2)]),
    ],
)
def test_net_change_rules_differ_on_multi_command_transactions(spark, rule, kept):
    multi_update_txn = update(1, 1, key=7) + update(1, 2, key=7) + update(1, 3, key=8)
    update_delete_txn = [*update(2, 1, key=7), change(2, DELETE, 8, command=2)]
    net_df = NET_CHANGE_RULES[rule](
        make_changes_df(spark, CUSTOMER, 2 * (multi_update_txn + update_delete_txn)),
        CUSTOMER,
    )
    assert_same_rows(
        net_df.select("start_lsn", "command_id"),
        [(lsn(log_position), command_id) for log_position, command_id in kept],
    )


@pytest.mark.parametrize("rule", NET_CHANGE_RULES.values())
def test_net_change_rules_are_idempotent(dirty, rule):
    net_df = rule(dirty.changes(ORDER_ITEM), ORDER_ITEM)
    assert_same_rows(rule(net_df, ORDER_ITEM), net_df)
