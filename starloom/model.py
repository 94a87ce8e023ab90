"""The data model: five source tables, their CDC feeds, and the target star schema."""

from dataclasses import dataclass
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# CDC operation codes. An update arrives as two rows: a before image and an after image.
DELETE = 1
INSERT = 2
BEFORE_UPDATE = 3
AFTER_UPDATE = 4

# Defaults for the calendar dimension's date range and the sentinel end date that marks a version as open.
FIRST_DAY = date(2012, 6, 1)
LAST_DAY = date(2030, 12, 30)
OPEN_END = datetime(2030, 12, 30)

# A change's position in the source log. Rows in one feed with the same position are duplicates.
LOG_ORDER = ("start_lsn", "command_id", "operation")
RAW_LOG_ORDER = tuple(f"cdc_{name}" for name in LOG_ORDER)

BINARY = BinaryType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
PRICE = DecimalType(12, 2)
ORDER_TOTAL = DecimalType(18, 2)
LINE_AMOUNT = DecimalType(23, 2)
MONEY_SUM = DecimalType(38, 2)


def schema(**columns: DataType) -> StructType:
    """Build a table schema from column names and types, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Attribute:
    """A source table column, identified by its warehouse name."""

    name: str
    type: DataType
    required: bool = False

    @property
    def source_name(self) -> str:
        return self.name.replace("_", "")


@dataclass(frozen=True)
class Entity:
    """A source table definition, from which its CDC feed, staging table and dimension are derived."""

    name: str
    attributes: tuple[Attribute, ...]

    @property
    def feed(self) -> str:
        return f"{self.name}_ct"

    @property
    def key(self) -> str:
        """Name of the business key column."""
        return f"{self.name}_id"

    @property
    def fact_key(self) -> str:
        """Name of the fact table's foreign key to a version of this entity."""
        return f"{self.name}key"

    @property
    def attribute_names(self) -> list[str]:
        return [attribute.name for attribute in self.attributes]

    @property
    def feed_schema(self) -> StructType:
        """Schema of a raw CDC record as delivered by the source."""
        return schema(
            cdc_start_lsn=BINARY,
            cdc_command_id=INT,
            cdc_operation=INT,
            cdc_update_mask=BINARY,
            cdc_commit_time=TIMESTAMP_NTZ,
            id=LONG,
            **{attribute.source_name: attribute.type for attribute in self.attributes},
            last_modified=TIMESTAMP_NTZ,
        )

    @property
    def change_schema(self) -> StructType:
        """Schema of a CDC record with warehouse column names."""
        return schema(
            start_lsn=BINARY,
            command_id=INT,
            operation=INT,
            commit_time=TIMESTAMP_NTZ,
            **self._row_types(),
            last_modified=TIMESTAMP_NTZ,
        )

    @property
    def dimension_schema(self) -> StructType:
        """Schema of an SCD Type 2 version, valid from start_date (inclusive) to end_date (exclusive)."""
        return schema(
            dimkey=LONG,
            **self._row_types(),
            start_date=TIMESTAMP_NTZ,
            end_date=TIMESTAMP_NTZ,
        )

    def _row_types(self) -> dict[str, DataType]:
        return {self.key: LONG} | {
            attribute.name: attribute.type for attribute in self.attributes
        }


CUSTOMER = Entity(
    "customer",
    (
        Attribute("first_name", STRING, required=True),
        Attribute("last_name", STRING),
        Attribute("city", STRING),
        Attribute("country", STRING),
        Attribute("phone", STRING),
    ),
)
PRODUCT = Entity(
    "product",
    (
        Attribute("product_name", STRING, required=True),
        Attribute("supplier_id", LONG, required=True),
        Attribute("unit_price", PRICE),
        Attribute("package", STRING),
        Attribute("is_discontinued", BOOLEAN),
    ),
)
SUPPLIER = Entity(
    "supplier",
    (
        Attribute("company_name", STRING, required=True),
        Attribute("contact_name", STRING, required=True),
        Attribute("contact_title", STRING),
        Attribute("city", STRING),
        Attribute("country", STRING),
        Attribute("phone", STRING),
        Attribute("fax", STRING),
    ),
)
ORDER = Entity(
    "order",
    (
        Attribute("order_date", TIMESTAMP_NTZ),
        Attribute("order_number", LONG, required=True),
        Attribute("customer_id", LONG, required=True),
        Attribute("total_amount", ORDER_TOTAL, required=True),
    ),
)
ORDER_ITEM = Entity(
    "order_item",
    (
        Attribute("order_id", LONG, required=True),
        Attribute("product_id", LONG, required=True),
        Attribute("unit_price", PRICE, required=True),
        Attribute("quantity", INT, required=True),
    ),
)

DIMENSIONS = (CUSTOMER, PRODUCT, SUPPLIER)
ENTITIES = (*DIMENSIONS, ORDER, ORDER_ITEM)

FACT_SCHEMA = schema(
    factkey=LONG,
    order_id=LONG,
    order_item_id=LONG,
    order_number=LONG,
    unit_price=PRICE,
    quantity=INT,
    amount=LINE_AMOUNT,
    total_amount=ORDER_TOTAL,
    datekey=STRING,
    customerkey=LONG,
    productkey=LONG,
    supplierkey=LONG,
)
CALENDAR_SCHEMA = schema(
    date=DATE,
    dimkey=STRING,
    week=STRING,
    month=INT,
    year=INT,
    quarter=STRING,
    dayofweek=STRING,
    isweekend=BOOLEAN,
)
CONSUMED_SCHEMA = schema(start_lsn=BINARY, feed=STRING, consumed_at=TIMESTAMP_NTZ)


class Star(NamedTuple):
    """The fact table and the dimension tables its foreign keys reference."""

    fact: DataFrame
    customer: DataFrame
    product: DataFrame
    supplier: DataFrame

    def dimension(self, entity: Entity) -> DataFrame:
        return getattr(self, entity.name)

    @property
    def dimensions(self) -> dict[Entity, DataFrame]:
        return {entity: self.dimension(entity) for entity in DIMENSIONS}
