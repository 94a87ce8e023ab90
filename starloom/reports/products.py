"""Product reports: best sellers, rolling sales, ABC classification, price realization and market basket analysis."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, unix_date, when, year

from starloom.facts.star import get_dated_sales, join_dimension_version
from starloom.functions.dates import quarter_label
from starloom.functions.measures import (
    line_amount,
    money_or_zero,
    money_sum,
    bigint_or_zero,
    bigint_sum,
)
from starloom.history.calendar import with_calendar
from starloom.history.versions import VERSION_ORDER, get_latest_versions
from starloom.model import CUSTOMER, MONEY_SUM, PRODUCT, Star
from starloom.operators.joins import lookup_join
from starloom.operators.ordering import SkewAwareWindow, previous, sum_before
from starloom.operators.pairs import frequent_pairs
from starloom.operators.picks import top_n_per_key
from starloom.sources.scratch import checkpoint


def best_sellers(star: Star, places: int = 5) -> DataFrame:
    """Return the top `places` products by sales per quarter and customer country, with their latest names."""
    sales = with_calendar(star.fact, quarter=quarter_label(col("date")))
    sales = join_dimension_version(
        join_dimension_version(sales, star, PRODUCT), star, CUSTOMER, country="country"
    )
    totals = sales.groupBy("quarter", "country", "product_id").agg(
        money_sum("amount").alias("amount"), bigint_sum("quantity").alias("units")
    )
    top_products = top_n_per_key(
        totals, ["quarter", "country"], [desc("amount"), "product_id"], places
    )
    return top_products.join(
        get_latest_versions(star.product, PRODUCT, "product_name"), "product_id"
    ).select(
        "quarter", "country", "place", "product_id", "product_name", "amount", "units"
    )


def running_sales(star: Star) -> DataFrame:
    """Return each product's daily units, rolling 7-day and 28-day units, and year-to-date sales."""
    daily_sales = (
        get_dated_sales(star, PRODUCT)
        .groupBy("product_id", "sale_date")
        .agg(bigint_sum("quantity").alias("units"), money_sum("amount").alias("amount"))
    )
    # A product's window partition has at most one row per calendar day, regardless of sales volume.
    by_day = Window.partitionBy("product_id").orderBy(unix_date("sale_date"))
    year_to_date = Window.partitionBy("product_id", year("sale_date")).orderBy(
        "sale_date"
    )
    return daily_sales.select(
        "product_id",
        "sale_date",
        "units",
        *[
            F.sum("units")
            .over(by_day.rangeBetween(1 - days, 0))
            .alias(f"units_{days}d")
            for days in (7, 28)
        ],
        F.sum("amount").over(year_to_date).alias("amount_ytd"),
    )


def abc_classes(star: Star, a_percent: int = 80, b_percent: int = 95) -> DataFrame:
    """Rank products with positive sales and assign ABC classes by the cumulative share of higher-ranked products."""
    by_version = star.fact.groupBy("productkey").agg(F.sum("amount").alias("amount"))
    product_sales = checkpoint(
        join_dimension_version(by_version, star, PRODUCT)
        .groupBy("product_id")
        .agg(money_sum("amount").alias("amount"))
        .filter(col("amount") > 0)
        .withColumn("highest_first", -col("amount"))
    )
    total_amount = lit(product_sales.agg(money_sum("amount")).first()[0])
    ranked = SkewAwareWindow(
        [], ["highest_first", "product_id"], like=product_sales
    ).scan(
        product_sales,
        earlier=sum_before(lit(1)),
        earlier_amount=sum_before(col("amount")),
    )

    def is_below_cutoff(percent: int) -> Column:
        return col("earlier_amount") * 100 < total_amount * percent

    abc_class = (
        when(is_below_cutoff(a_percent), "A")
        .when(is_below_cutoff(b_percent), "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        (col("earlier") + 1).alias("place"),
        "amount",
        money_or_zero(col("earlier_amount") + col("amount")).alias("cumulative_amount"),
        abc_class.alias("abc_class"),
    )


def price_realization(star: Star) -> DataFrame:
    """Return each product version's list price, change from the previous version, and actual amount paid."""
    versions = star.product.withColumnsRenamed({"unit_price": "list_price"})
    price_history = SkewAwareWindow([PRODUCT.key], VERSION_ORDER, like=versions).scan(
        versions, previous_price=previous(col("list_price"))
    )
    sales = star.fact.filter((col("quantity") > 0) & col("unit_price").isNotNull())
    by_price = sales.groupBy(col("productkey").alias("dimkey"), "unit_price").agg(
        count("*").alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum(line_amount()).alias("paid"),
    )
    by_version = (
        lookup_join(
            by_price, versions.select("dimkey", "list_price"), ["dimkey"], "inner"
        )
        .groupBy("dimkey")
        .agg(
            F.sum("units").alias("units"),
            F.sum("paid").alias("paid"),
            F.sum(when(col("unit_price") < col("list_price"), col("lines"))).alias(
                "discounted"
            ),
        )
    )
    return price_history.join(by_version, "dimkey", "left").select(
        col("dimkey").alias("productkey"),
        "product_id",
        "start_date",
        "list_price",
        (col("list_price") - col("previous_price"))
        .cast("decimal(18,2)")
        .alias("price_change"),
        bigint_or_zero("units").alias("units"),
        money_or_zero("paid").alias("paid_amount"),
        bigint_or_zero("discounted").alias("discounted_rows"),
        (bigint_or_zero("units") * col("list_price") - money_or_zero("paid"))
        .cast(MONEY_SUM)
        .alias("discount_amount"),
    )


def bought_together(star: Star, min_orders: int = 3) -> DataFrame:
    """Return product pairs that appear together in at least `min_orders` orders, with their lift."""
    sales = join_dimension_version(star.fact, star, PRODUCT)
    items = checkpoint(
        sales.select(
            col("order_id").alias("basket"), col("product_id").alias("item")
        ).distinct()
    )
    num_baskets = items.select("basket").distinct().count()
    support = items.groupBy("item").count()

    pairs = frequent_pairs(items, min_orders).toDF(
        "product_a", "product_b", "pair_orders"
    )
    for side in "ab":
        pairs = lookup_join(
            pairs,
            support.toDF(f"product_{side}", f"orders_{side}"),
            [f"product_{side}"],
        )
    lift = (
        col("pair_orders").cast("double")
        * num_baskets
        / (col("orders_a").cast("double") * col("orders_b"))
    )
    return pairs.withColumn("lift", lift)
