"""Reader for a folder of change feeds and exported warehouse tables, each stored as a Parquet table."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from starloom.changes.conform import conform_feed
from starloom.functions.dates import is_in_period
from starloom.model import (
    CONSUMED_SCHEMA,
    DIMENSIONS,
    ENTITIES,
    FACT_SCHEMA,
    LONG,
    Entity,
    Star,
    schema,
)


@dataclass(frozen=True)
class DataFolder:
    """Reads `<path>/<table>.parquet` with the table's declared schema."""

    spark: SparkSession
    path: str

    def location(self, table: str) -> str:
        return f"{self.path}/{table}.parquet"

    def dimension_location(self, entity: Entity) -> str:
        return self.location(f"stored_dim_{entity.name}")

    def fact_location(self) -> str:
        return self.location("stored_fact")

    def feed(
        self, entity: Entity, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read a raw change feed, optionally filtered to commit times from `start` until `end`."""
        return self._read(self.location(entity.feed), entity.feed_schema).filter(
            is_in_period(col("cdc_commit_time"), start, end)
        )

    def feed_as_written(self, entity: Entity) -> DataFrame:
        """Read a change feed with the merged schema of its files, for schema validation."""
        return self.spark.read.parquet(self.location(entity.feed), mergeSchema=True)

    def changes(
        self, entity: Entity, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read a change feed conformed to the warehouse's column names."""
        return conform_feed(self.feed(entity, start, end), entity)

    def all_changes(self) -> dict[Entity, DataFrame]:
        return {entity: self.changes(entity) for entity in ENTITIES}

    def dimension(self, entity: Entity) -> DataFrame:
        return self._read(self.dimension_location(entity), entity.dimension_schema)

    def fact(self) -> DataFrame:
        return self._read(self.fact_location(), FACT_SCHEMA)

    def star(self) -> Star:
        return Star(self.fact(), *[self.dimension(entity) for entity in DIMENSIONS])

    def consumed(self) -> DataFrame:
        """Read the transactions that staging has already consumed from each feed."""
        return self._read(self.location("consumed_lsn"), CONSUMED_SCHEMA)

    def snapshot(self, entity: Entity) -> DataFrame:
        """Read a full snapshot of a source table's key and attributes, using the warehouse's column names."""
        snapshot_schema = schema(
            id=LONG, **{column.source_name: column.type for column in entity.attributes}
        )
        snapshot_df = self._read(
            self.location(f"{entity.name}_snapshot"), snapshot_schema
        )
        return snapshot_df.toDF(entity.key, *entity.attribute_names)

    def _read(self, location: str, table_schema: StructType) -> DataFrame:
        return self.spark.read.schema(table_schema).parquet(location)
