"""Table statistics and storage inventory for a warehouse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, greatest, lit

from starloom.history.versions import is_open
from starloom.model import DIMENSIONS
from starloom.operators.picks import union_by_name
from starloom.warehouse.layout import (
    CALENDAR_TABLE,
    FACT_TABLE,
    Warehouse,
    dimension_table,
)


def table_counts(warehouse: Warehouse) -> DataFrame:
    """Count rows, distinct keys, open versions and fact rows with a null foreign key for each star schema table."""

    def compute_counts(
        table_name: str,
        df: DataFrame,
        key_column: str,
        open_condition: Column,
        unresolved_condition: Column,
    ) -> DataFrame:
        return df.agg(
            lit(table_name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(key_column).alias("key_count"),
            count_if(open_condition).alias("open_rows"),
            count_if(unresolved_condition).alias("unresolved_rows"),
        )

    star = warehouse.star()
    always_false = lit(False)
    foreign_keys = ["datekey", *[entity.fact_key for entity in DIMENSIONS]]
    has_null_key = greatest(*[col(name).isNull() for name in foreign_keys])
    counts = [
        compute_counts(
            dimension_table(entity),
            star.dimension(entity),
            "dimkey",
            is_open(),
            always_false,
        )
        for entity in DIMENSIONS
    ]
    counts.append(
        compute_counts(
            CALENDAR_TABLE,
            warehouse.calendar.read(),
            "dimkey",
            always_false,
            always_false,
        )
    )
    counts.append(
        compute_counts(FACT_TABLE, star.fact, "factkey", always_false, has_null_key)
    )
    return union_by_name(counts)


def superseded_folders(warehouse: Warehouse) -> list[str]:
    """List the fact and dimension directories needed only by older snapshots. Deleting them is up to the caller."""
    batch = warehouse.journal.last_finished()
    tables = [warehouse.fact, *map(warehouse.dimension, DIMENSIONS)]
    return [path for table in tables for path in table.superseded(batch)]
