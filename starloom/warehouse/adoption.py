"""Migration of a warehouse from the legacy layout.

The legacy layout stores monetary values as floating point and product dimension IDs as strings, and each of
the fact table's four dimension keys is stored under another key's column name.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starloom.model import DIMENSIONS
from starloom.session import run_concurrently
from starloom.warehouse.layout import FACT_TABLE, Warehouse, dimension_table

# Maps each mislabeled legacy fact column to the key it actually contains.
LEGACY_KEY_MAPPING = {
    "datekey": "customerkey",
    "customerkey": "productkey",
    "productkey": "supplierkey",
    "supplierkey": "datekey",
}


@dataclass(frozen=True)
class LegacyConfig:
    """Configuration for legacy tables stored at `<root>/<table>`, in any format Spark can read."""

    root: str
    format: str = "parquet"

    def location(self, table_name: str) -> str:
        return f"{self.root}/{table_name}"

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read a legacy table with its original types, renaming any mislabeled key columns."""
        df = spark.read.load(self.location(table_name), self.format)
        column_mapping = LEGACY_KEY_MAPPING if table_name == FACT_TABLE else {}
        return df.toDF(*[column_mapping.get(name.lower(), name) for name in df.columns])


def adopt(warehouse: Warehouse, legacy: LegacyConfig) -> int:
    """Migrate the legacy star schema as the warehouse's first batch and return the batch number.

    Columns are cast to the declared types, with monetary values rounded to the nearest cent. The legacy tables
    are not modified. The four tables become visible atomically, and a rerun converts only those still missing.
    """
    tables = {
        dimension_table(entity): warehouse.dimension(entity) for entity in DIMENSIONS
    }
    tables[FACT_TABLE] = warehouse.fact
    batch = warehouse.journal.begin_first("adoption", job="adopt")
    run_concurrently(
        warehouse.spark,
        lambda name: tables[name].replace(legacy.read(warehouse.spark, name), batch),
        tables,
    )
    warehouse.journal.finish(batch)
    return batch
