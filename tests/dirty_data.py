"""Generate small test datasets that are far dirtier than real data. All names and phone numbers are synthetic.

Values are drawn from low-cardinality pools so that ties, duplicates, boundary values, overlaps and nulls
occur in every combination. Keys are skewed: a third of all rows share the same key.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.model import (
    CONSUMED_SCHEMA,
    CUSTOMER,
    DIMENSIONS,
    ENTITIES,
    FACT_SCHEMA,
    OPEN_END,
    Entity,
)

EDGE_CASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    datetime(2012, 5, 31, 23, 59),
    datetime(2012, 6, 1),
    datetime(2023, 1, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 11, 3, 1, 30),
    datetime(2025, 1, 8),
    datetime(2026, 2, 1),
    OPEN_END,
    OPEN_END + timedelta(hours=5),
    datetime(2034, 1, 1),
]
COMMIT_DAYS = [
    datetime(2024, 7, 1),
    datetime(2024, 9, 1),
    datetime(2024, 11, 1),
    datetime(2025, 1, 1),
]
EDGE_CASE_DATEKEYS = [
    "",
    "2024-01-05",
    "20240230",
    "20120531",
    "20120601",
    "20301230",
    "20301231",
    "20240105\n",
]
TEXTS = [
    "Oslo",
    "oslo",
    " Oslo ",
    "Oslo\t",
    "Évora",
    "Évora",
    "",
    " ",
    'a\n"b"',
    "unknown",
]
PLACEHOLDER_PHONES = ["000-000-0000", "n/a", "12345", ""]
ID_COUNTS = {
    "customer": 40,
    "product": 25,
    "supplier": 8,
    "order": 90,
    "order_item": 300,
}
SNAPSHOT_SCHEMA = StructType(
    [field for field in CUSTOMER.feed_schema if not field.name.startswith("cdc_")]
)


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables as Parquet files. Omitted tables are empty and omitted values are null."""
    schemas = {
        **{entity.feed: entity.feed_schema for entity in ENTITIES},
        **{
            f"stored_dim_{entity.name}": entity.dimension_schema
            for entity in DIMENSIONS
        },
        "stored_fact": FACT_SCHEMA,
        "consumed_lsn": CONSUMED_SCHEMA,
        "customer_snapshot": SNAPSHOT_SCHEMA,
    }
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    generator = _DirtyDataGenerator(seed)
    tables = {entity.feed: generator.feed(entity) for entity in ENTITIES}
    tables |= {
        f"stored_dim_{entity.name}": generator.dimension(entity)
        for entity in DIMENSIONS
    }
    tables["stored_fact"] = generator.fact()
    feeds = [entity.feed for entity in ENTITIES] + ["ORDER_CT"]
    tables["consumed_lsn"] = [
        {
            "start_lsn": generator.lsn(),
            "feed": generator.choice(feeds),
            "consumed_at": COMMIT_DAYS[0],
        }
        for _ in range(150)
    ]
    snapshot_by_id = {
        version["customer_id"]: {
            name.replace("_", ""): value for name, value in version.items()
        }
        for version in tables["stored_dim_customer"][::2]
    }
    tables["customer_snapshot"] = [
        {**values, "id": key} for key, values in (snapshot_by_id | {999: {}}).items()
    ]
    return tables


class _DirtyDataGenerator(random.Random):
    def feed(self, entity: Entity) -> list[dict]:
        rows = {}
        for _ in range(3 * ID_COUNTS[entity.name] + 60):
            common_fields = {
                "cdc_start_lsn": self.lsn(),
                "cdc_command_id": self.randint(1, self.choice([3, 200])),
                "cdc_commit_time": self.choice(COMMIT_DAYS)
                + timedelta(minutes=30 * self.randint(-3, 4)),
                "id": self.key(ID_COUNTS[entity.name]),
            }
            values = self.values(entity)
            for operation in self.choice(
                [[1], [2], [2], [2], [3, 4], [3, 4], [3], [4], [self.choice([0, 5])]]
            ):
                values = values | dict(
                    self.sample(list(self.values(entity).items()), 2)
                )
                row = {
                    name.replace("_", ""): value for name, value in values.items()
                } | common_fields
                row |= {
                    "cdc_operation": operation,
                    "last_modified": self.maybe(self.time()),
                }
                row["cdc_update_mask"] = self.maybe(
                    self.randbytes(self.choice([0, 1, 1, 1, 2]))
                )
                rows[row["cdc_start_lsn"], row["cdc_command_id"], operation] = row
        return self.with_copies(list(rows.values()))

    def dimension(self, entity: Entity) -> list[dict]:
        rows = []
        for dimkey in self.sample(range(1, 130), 110):
            start = self.time()
            end = self.choice(
                [
                    OPEN_END,
                    start,
                    self.time(),
                    start + timedelta(days=30 * self.randint(1, 3)),
                ]
            )
            version = {
                "dimkey": dimkey,
                entity.key: self.key(ID_COUNTS[entity.name] + 10),
            }
            rows.append(
                version | self.values(entity) | {"start_date": start, "end_date": end}
            )
        return rows

    def fact(self) -> list[dict]:
        rows = {}
        for _ in range(500):
            datekey = (
                self.choice(EDGE_CASE_DATEKEYS)
                if self.random() < 0.1
                else f"{self.time():%Y%m%d}"
            )
            values = {
                "order_item_id": self.key(400) + 200,
                "order_number": self.randint(1, 9),
                "unit_price": self.price(),
                "quantity": self.randint(-1, 3),
                "amount": self.price(),
                "total_amount": self.price(),
                "datekey": datekey,
                **{entity.fact_key: self.key(135) for entity in DIMENSIONS},
            }
            row = {name: self.maybe(value) for name, value in values.items()}
            row |= {"factkey": self.randint(1, 900), "order_id": self.key(80) + 60}
            rows[row["factkey"], row["order_id"]] = row
        return self.with_copies(list(rows.values()))

    def values(self, entity: Entity) -> dict:
        def generate_value(name: str, type_name: str):
            if name.endswith("_id"):
                return self.key(ID_COUNTS[name.removesuffix("_id")] + 15)
            if name == "phone":
                return self.choice(
                    [
                        *PLACEHOLDER_PHONES,
                        f"555{self.choice('- ')}{self.randint(0, 200):04d}",
                    ]
                )
            pools = {
                "string": TEXTS,
                "boolean": [True, False],
                "integer": [-1, 0, 1, 2],
                "long": [7, 8],
            }
            return self.choice(
                pools.get(type_name)
                or [self.price() if type_name == "decimal" else self.time()]
            )

        return {
            column.name: self.maybe(generate_value(column.name, column.type.typeName()))
            for column in entity.attributes
        }

    def key(self, max_key: int) -> int:
        return 1 if self.random() < 1 / 3 else self.randint(0, max_key)

    def lsn(self) -> bytes:
        # Scale the key so that the leading byte sometimes exceeds 127, which would break a signed comparison.
        return (self.key(120) * 0x0211_0000_0000_0000_00AB).to_bytes(10)

    def time(self) -> datetime:
        if self.random() < 0.15:
            return self.choice(EDGE_CASE_TIMESTAMPS)
        return datetime(2023, 1, 1) + timedelta(
            days=10 * self.randint(0, 60), microseconds=self.choice([0, 0, 1])
        )

    def price(self) -> Decimal:
        return Decimal(self.choice(["-2.50", "0.00", "2.50", "5.00", "7.50", "19.99"]))

    def maybe(self, value):
        return None if self.random() < 0.1 else value

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows, len(rows))
