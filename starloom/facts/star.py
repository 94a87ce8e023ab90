"""Joins between the fact table and its dimensions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from starloom.functions.dates import is_weekend, quarter_label
from starloom.functions.measures import bigint_sum
from starloom.history.calendar import with_sale_date
from starloom.model import CUSTOMER, DIMENSIONS, PRODUCT, SUPPLIER, Entity, Star
from starloom.operators.joins import lookup_join
from starloom.operators.picks import union_by_name


def join_dimension_version(
    df: DataFrame,
    star: Star,
    entity: Entity,
    how: str = "inner",
    **columns: Column | str,
) -> DataFrame:
    """Join a dimension on its surrogate key, adding the version's business key and any requested columns.

    The dimkey is unique, so the join cannot fan out. Spark broadcasts the dimension if it is small enough, and
    otherwise splits the skewed partitions of the shuffle join.
    """
    aliased_columns = [
        (col(column) if isinstance(column, str) else column).alias(name)
        for name, column in columns.items()
    ]
    versions = star.dimension(entity).select(
        col("dimkey").alias(entity.fact_key), entity.key, *aliased_columns
    )
    return df.join(versions, entity.fact_key, how)


def get_dated_sales(star: Star, *entities: Entity) -> DataFrame:
    """Inner join the fact table to the calendar and the given dimensions, adding `sale_date` and business keys."""
    sales = with_sale_date(star.fact)
    for entity in entities:
        sales = join_dimension_version(sales, star, entity)
    return sales


def with_version_start_dates(df: DataFrame, star: Star) -> DataFrame:
    """Add each dimension version's start date, which identifies it independently of its surrogate key."""
    enriched = df
    for entity in DIMENSIONS:
        enriched = join_dimension_version(
            enriched, star, entity, "left", **{f"{entity.name}_start": "start_date"}
        )
    return enriched.select(
        *df.columns, *[f"{entity.name}_start" for entity in DIMENSIONS]
    )


def flag_days_in_use(calendar: DataFrame, fact: DataFrame) -> DataFrame:
    """Add an `in_use` flag to the calendar, marking the days referenced by at least one fact row."""
    used_date_keys = fact.select(
        col("datekey").alias("dimkey"), lit(True).alias("in_use")
    ).distinct()
    return (
        calendar.join(used_date_keys, "dimkey", "left")
        .select(*calendar.columns, "in_use")
        .fillna({"in_use": False})
    )


def wide_table(star: Star) -> DataFrame:
    """Denormalize the star schema, returning every fact row with its dimension attributes as of the sale."""
    sales = with_sale_date(star.fact, "left")
    sales = join_dimension_version(
        sales, star, CUSTOMER, "left", customer_city="city", customer_country="country"
    )
    sales = join_dimension_version(
        sales,
        star,
        PRODUCT,
        "left",
        product_name="product_name",
        list_price="unit_price",
    )
    sales = join_dimension_version(
        sales,
        star,
        SUPPLIER,
        "left",
        company_name="company_name",
        supplier_country="country",
    )
    return sales.select(
        "order_id",
        "order_item_id",
        "quantity",
        "amount",
        "sale_date",
        quarter_label(col("sale_date")).alias("quarter"),
        is_weekend(col("sale_date")).alias("isweekend"),
        "customer_id",
        "customer_city",
        "customer_country",
        "product_id",
        "product_name",
        "list_price",
        "supplier_id",
        "company_name",
        "supplier_country",
    )


def key_faults(star: Star) -> DataFrame:
    """Count fact rows whose foreign key is null, unmatched or not valid on the sale date, by dimension and datekey."""

    def count_rows_where(condition: Column) -> Column:
        return bigint_sum(when(condition, col("count")))

    foreign_keys = [
        struct(
            lit(entity.name).alias("dimension"), col(entity.fact_key).alias("dimkey")
        )
        for entity in DIMENSIONS
    ]
    key_counts = (
        star.fact.select("datekey", inline(array(*foreign_keys)))
        .groupBy("dimension", "datekey", "dimkey")
        .count()
    )
    versions = union_by_name(
        star.dimension(entity).select(
            lit(entity.name).alias("dimension"), "dimkey", "start_date", "end_date"
        )
        for entity in DIMENSIONS
    )
    dimkey = col("dimkey")
    start_date = col("start_date").cast("date")
    end_date = col("end_date").cast("date")
    return (
        lookup_join(
            with_sale_date(key_counts, "left"), versions, ["dimension", "dimkey"]
        )
        .groupBy("dimension", "datekey")
        .agg(
            F.sum("count").alias("fact_rows"),
            count_rows_where(dimkey.isNull()).alias("null_keys"),
            count_rows_where(dimkey.isNotNull() & start_date.isNull()).alias(
                "unmatched_keys"
            ),
            count_rows_where(~col("sale_date").between(start_date, end_date)).alias(
                "wrong_period"
            ),
        )
    )
