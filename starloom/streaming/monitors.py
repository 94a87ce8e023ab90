"""Streaming aggregates and data quality checks, updated incrementally from CDC feeds."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.changes.reconcile import find_incomplete_orders
from starloom.changes.state import get_latest_changes
from starloom.changes.totals import (
    apply_deltas_to_totals,
    compute_active_order_deltas,
    compute_net_sales,
)
from starloom.functions.dates import hour_start
from starloom.model import (
    BEFORE_UPDATE,
    BINARY,
    INT,
    LONG,
    MONEY_SUM,
    ORDER,
    ORDER_ITEM,
    ORDER_TOTAL,
    TIMESTAMP_NTZ,
    Entity,
    schema,
)
from starloom.operators.joins import anti_join
from starloom.operators.picks import union_by_name
from starloom.sources.ranges import IDS_PER_RANGE
from starloom.sources.scratch import checkpoint
from starloom.sources.tables import Table
from starloom.streaming.job import INSERTS, STATE_CHANGES, StreamJob


class HourlyNetSales(StreamJob):
    """Net sales per event-time hour. A correction retracts the old values from their original hour."""

    SCHEMA = schema(
        hour_start=TIMESTAMP_NTZ,
        images=LONG,
        net_lines=LONG,
        net_units=LONG,
        net_amount=MONEY_SUM,
    )

    def __init__(
        self, spark: SparkSession, root: str, ids_per_range: int = IDS_PER_RANGE
    ):
        super().__init__(
            spark, root, {ORDER_ITEM: (*STATE_CHANGES, BEFORE_UPDATE)}, ids_per_range
        )
        self._hours = Table(spark, f"{root}/hours", self.SCHEMA)

    def apply(self, new_changes: Mapping[Entity, DataFrame], batch: int) -> None:
        timestamped_changes = new_changes[ORDER_ITEM].filter(
            col("last_modified").isNotNull()
        )
        deltas = compute_net_sales(
            timestamped_changes, hour_start(col("last_modified")).alias("hour_start")
        )
        self._hours.replace(
            apply_deltas_to_totals(self._hours.read(), deltas, "hour_start"), batch
        )

    def result(self) -> DataFrame:
        return self._hours.read()


class CustomerOrderTotals(StreamJob):
    """Active order count and amount per customer, maintained as orders are updated, reassigned and cancelled."""

    SCHEMA = schema(customer_id=LONG, live_orders=LONG, live_amount=MONEY_SUM)

    def __init__(
        self, spark: SparkSession, root: str, ids_per_range: int = IDS_PER_RANGE
    ):
        super().__init__(spark, root, {ORDER: STATE_CHANGES}, ids_per_range)
        self._totals = self.table("totals", self.SCHEMA, "customer_id")

    def apply(self, new_changes: Mapping[Entity, DataFrame], batch: int) -> None:
        previous_state = checkpoint(
            get_latest_changes(
                self.earlier_for(ORDER, new_changes[ORDER], batch), ORDER
            )
        )
        current_state = get_latest_changes(
            previous_state.unionByName(new_changes[ORDER]), ORDER
        )
        deltas = checkpoint(compute_active_order_deltas(previous_state, current_state))
        has_orders = col("live_orders") > 0
        self._totals.revise(
            deltas,
            lambda totals: apply_deltas_to_totals(totals, deltas, "customer_id").filter(
                has_orders
            ),
            batch,
        )

    def result(self) -> DataFrame:
        return self._totals.read()


class IncompleteOrders(StreamJob):
    """Flags order inserts whose total does not match the sum of the items inserted within `grace_period`.

    An order is evaluated on arrival and re-evaluated whenever one of its items arrives. The table therefore
    reflects all data received so far, and a finding is retracted if the items were merely ingested late.
    """

    SCHEMA = schema(
        start_lsn=BINARY,
        command_id=INT,
        order_id=LONG,
        commit_time=TIMESTAMP_NTZ,
        total_amount=ORDER_TOTAL,
        item_count=LONG,
        item_total=MONEY_SUM,
    )

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        grace_period: timedelta = timedelta(hours=1),
        ids_per_range: int = IDS_PER_RANGE,
    ):
        super().__init__(
            spark, root, {ORDER: INSERTS, ORDER_ITEM: INSERTS}, ids_per_range
        )
        self._grace = grace_period
        self._findings = self.table("findings", self.SCHEMA, "order_id")

    def apply(self, new_changes: Mapping[Entity, DataFrame], batch: int) -> None:
        affected_ids = union_by_name(
            changes.select("order_id") for changes in new_changes.values()
        )
        orders, items = (
            union_by_name(
                [new_changes[entity], self.earlier_for(entity, affected_ids, batch)]
            )
            for entity in self.follows
        )
        incomplete_orders = find_incomplete_orders(orders, items, self._grace)
        self._findings.revise(
            affected_ids,
            lambda df: anti_join(df, affected_ids, ["order_id"]).unionByName(
                incomplete_orders
            ),
            batch,
        )

    def result(self) -> DataFrame:
        return self._findings.read()
