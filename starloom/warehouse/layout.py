"""Warehouse table definitions and storage locations."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from starloom.model import (
    CALENDAR_SCHEMA,
    CONSUMED_SCHEMA,
    DIMENSIONS,
    FACT_SCHEMA,
    INT,
    LONG,
    MONEY_SUM,
    Entity,
    Star,
    schema,
)
from starloom.sources.ranges import IDS_PER_RANGE, RangePartitionedTable
from starloom.sources.tables import PartitionedTable, Table
from starloom.warehouse.journal import Journal

CALENDAR_TABLE = "dimdate"
FACT_TABLE = "factorderitem"

BALANCE_SCHEMA = schema(
    batch=INT,
    orders=LONG,
    unbalanced_orders=LONG,
    order_total=MONEY_SUM,
    item_total=MONEY_SUM,
    difference=MONEY_SUM,
)


def dimension_table(entity: Entity) -> str:
    return f"dim{entity.name}"


@dataclass(frozen=True)
class WarehouseConfig:
    """Storage configuration for a warehouse.

    Tables are stored at `<root>/<area>/<table>`, unless `locations` overrides the path for `<area>/<table>`.
    `origins` maps core tables to existing tables that seed them; set `origin_format` if their format differs.
    The fact table is range-partitioned by order ID and each dimension by its natural key, with `ids_per_range` IDs per
    range. It must be a power of two and cannot be changed later; aim for at most a few thousand fact table ranges.
    """

    root: str
    locations: Mapping[str, str] = field(default_factory=dict)
    origins: Mapping[str, str] = field(default_factory=dict)
    format: str = "parquet"
    origin_format: str | None = None
    ids_per_range: int = IDS_PER_RANGE

    def __post_init__(self):
        unknown_tables = set(self.origins) - {
            FACT_TABLE,
            *map(dimension_table, DIMENSIONS),
        }
        if unknown_tables:
            raise ValueError(
                f"origins are given for unknown tables: {', '.join(sorted(unknown_tables))}"
            )


@dataclass(frozen=True)
class Warehouse:
    """A stateless handle to the warehouse tables. Everything needed for a restart is persisted in storage."""

    spark: SparkSession
    config: WarehouseConfig

    def staging(self, entity: Entity) -> Table:
        """Return the table of a feed's net changes. Each batch replaces the previous one, which stays readable by number."""
        return self._table("staging", entity.name, entity.change_schema)

    def consumed(self, entity: Entity) -> Table:
        """Return the table of transactions that have been staged and can therefore be purged from the feed."""
        return self._table("consumed", entity.name, CONSUMED_SCHEMA)

    def dimension(self, entity: Entity) -> RangePartitionedTable:
        return self._dimensions[entity]

    @cached_property
    def fact(self) -> RangePartitionedTable:
        return self._core_table(
            FACT_TABLE,
            FACT_SCHEMA,
            "order_id",
            "factkey",
            ("order_id", "order_item_id"),
        )

    @property
    def calendar(self) -> Table:
        path = self.location("core", CALENDAR_TABLE)
        return PartitionedTable(
            self.spark,
            path,
            CALENDAR_SCHEMA,
            format=self.config.format,
            partition_by=("year",),
        )

    @property
    def balances(self) -> Table:
        """Audit table reconciling order totals with item amounts for the orders appended by each load."""
        return self._table("audit", "balances", BALANCE_SCHEMA)

    @property
    def journal(self) -> Journal:
        return Journal(self.spark, self.location("audit", "journal"))

    def star(self, through: int | None = None) -> Star:
        """Read the fact and dimension tables as of batch `through`, defaulting to the last completed batch.

        Reading all four at the same batch keeps keys and versions consistent, even while a job is writing.
        """
        batch = self.journal.last_finished() if through is None else through
        return Star(
            self.fact.read(batch),
            *[self.dimension(entity).read(batch) for entity in DIMENSIONS],
        )

    def location(self, area: str, name: str) -> str:
        return self.config.locations.get(
            f"{area}/{name}", f"{self.config.root}/{area}/{name}"
        )

    def _table(self, area: str, name: str, table_schema: StructType) -> Table:
        return Table(
            self.spark,
            self.location(area, name),
            table_schema,
            format=self.config.format,
        )

    @cached_property
    def _dimensions(self) -> dict[Entity, RangePartitionedTable]:
        return {
            entity: self._core_table(
                dimension_table(entity),
                entity.dimension_schema,
                entity.key,
                "dimkey",
                ("dimkey",),
            )
            for entity in DIMENSIONS
        }

    def _core_table(
        self,
        name: str,
        table_schema: StructType,
        range_key: str,
        surrogate_key: str,
        sort_by: tuple[str, ...],
    ) -> RangePartitionedTable:
        return RangePartitionedTable(
            self.spark,
            self.location("core", name),
            table_schema,
            self.config.origins.get(name),
            self.config.format,
            self.config.origin_format,
            range_by=range_key,
            ids_per_range=self.config.ids_per_range,
            serial=surrogate_key,
            sort_by=sort_by,
        )
