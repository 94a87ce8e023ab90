"""Tables that are updated incrementally, without reprocessing earlier changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.changes.net import deduplicate_changes
from starloom.changes.state import get_latest_changes
from starloom.changes.totals import apply_deltas_to_totals, compute_net_sales
from starloom.functions.log import operation_is
from starloom.model import DELETE, LONG, MONEY_SUM, Entity, schema
from starloom.sources.ranges import IDS_PER_RANGE, RangePartitionedTable
from starloom.sources.tables import Table


class MirrorTable:
    """A current-state replica of a source table.

    Each row is stored with its log position, and deleted rows are kept as tombstones. Batches can therefore
    arrive out of order or be replayed: a stale change never overwrites newer data or restores a deleted row.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        entity: Entity,
        ids_per_range: int = IDS_PER_RANGE,
    ):
        self._entity = entity
        self._table = RangePartitionedTable(
            spark,
            path,
            entity.change_schema,
            range_by=entity.key,
            ids_per_range=ids_per_range,
        )

    def merge(self, changes: DataFrame) -> None:
        """Upsert a batch of changes, reading and rewriting only the affected ID ranges."""
        table = self._table
        table.revise(
            changes,
            lambda df: get_latest_changes(df.unionByName(changes), self._entity),
            table.next_batch(),
        )

    def read(self) -> DataFrame:
        """Return the source table's current rows, excluding tombstones."""
        active_df = self._table.read().filter(~operation_is(DELETE))
        return active_df.select(
            self._entity.key, *self._entity.attribute_names, "last_modified"
        )

    def read_with_deleted(self) -> DataFrame:
        """Return an SCD Type 1 dimension with the latest values for every key and a soft-delete flag."""
        return self._table.read().select(
            self._entity.key,
            *self._entity.attribute_names,
            operation_is(DELETE).alias("is_deleted"),
            col("commit_time").alias("changed_at"),
        )


class ProductSales:
    """Net sales per product. Adding deltas is not idempotent, so batches are numbered and applied exactly once."""

    SCHEMA = schema(
        product_id=LONG, net_lines=LONG, net_units=LONG, net_amount=MONEY_SUM
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, self.SCHEMA)

    def add(self, item_changes: DataFrame, batch: int) -> None:
        """Add a batch to the totals. Batches must not overlap; splitting them by commit time guarantees this."""
        if batch > self._table.next_batch():
            raise ValueError(
                f"batch {self._table.next_batch()} has to be added before batch {batch}"
            )
        deltas = compute_net_sales(deduplicate_changes(item_changes), "product_id")
        self._table.replace(
            apply_deltas_to_totals(self._table.read(), deltas, "product_id"), batch
        )

    def read(self) -> DataFrame:
        return self._table.read()
