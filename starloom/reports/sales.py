"""Sales reports by calendar period, country and supplier."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    trunc,
    when,
    year,
)

from starloom.facts.star import get_dated_sales, join_dimension_version
from starloom.functions.dates import (
    is_weekend,
    month_label,
    month_number,
    quarter_label,
    week_label,
)
from starloom.functions.measures import (
    money_or_zero,
    money_sum,
    safe_divide,
    bigint_or_zero,
    bigint_sum,
)
from starloom.functions.text import folded
from starloom.history.calendar import with_calendar
from starloom.history.versions import get_latest_versions
from starloom.model import CUSTOMER, PRODUCT, SUPPLIER, Star
from starloom.operators.joins import lookup_join
from starloom.sources.scratch import checkpoint

UNKNOWN_COUNTRY = "unknown"


def calendar_rollup(fact: DataFrame) -> DataFrame:
    """Roll up sales by week, month, quarter, year and overall, after pre-aggregating by order and day."""
    day = col("date")
    periods = {
        "year": year(day).cast("string"),
        "quarter": quarter_label(day),
        "month": month_label(day),
        "week": week_label(day),
        "all": lit("all"),
    }
    order_totals = fact.groupBy("order_id", "datekey").agg(
        count("order_item_id").alias("item_rows"),
        F.sum("quantity").alias("units"),
        F.sum("amount").alias("amount"),
    )
    return (
        with_calendar(order_totals, weekend=is_weekend(day), **periods)
        .unpivot(
            ["order_id", "item_rows", "units", "amount", "weekend"],
            list(periods),
            "grain",
            "period",
        )
        .groupBy("grain", "period")
        .agg(
            count_distinct("order_id").alias("orders"),
            bigint_sum("item_rows").alias("item_rows"),
            bigint_sum("units").alias("units"),
            money_sum("amount").alias("amount"),
            money_sum(when(col("weekend"), col("amount"))).alias("weekend_amount"),
        )
    )


def join_calendar_to_sales(calendar: DataFrame, fact: DataFrame) -> DataFrame:
    """Left join the calendar dimension to daily sales, so that days without sales show as zero."""
    daily_sales = fact.groupBy(col("datekey").alias("dimkey")).agg(
        count_distinct("order_id").alias("orders"), F.sum("amount").alias("amount")
    )
    return calendar.join(daily_sales, "dimkey", "left").select(
        *calendar.columns,
        bigint_or_zero("orders").alias("orders"),
        money_or_zero("amount").alias("amount"),
    )


def country_cube(star: Star) -> DataFrame:
    """Cube sales by customer country and supplier country. A null country marks a subtotal over that column."""
    country_columns = ["customer_country", "supplier_country"]
    sales = join_dimension_version(
        star.fact, star, CUSTOMER, "left", customer_country=folded("country")
    )
    sales = join_dimension_version(
        sales, star, SUPPLIER, "left", supplier_country=folded("country")
    )
    return (
        sales.fillna(UNKNOWN_COUNTRY, country_columns)
        .cube(*country_columns)
        .agg(
            count("*").alias("fact_rows"),
            count_distinct("order_id").alias("orders"),
            count_distinct("customer_id").alias("customers"),
            money_sum("amount").alias("amount"),
        )
    )


def daily_sales_by_country_pair(star: Star, new_after: int) -> DataFrame:
    """Return the fact row count and amount per day and country pair, without normalizing country names.

    Rows with a fact key greater than `new_after` are counted as new.
    """
    sales = join_dimension_version(
        star.fact, star, CUSTOMER, "left", customer_country="country"
    )
    sales = join_dimension_version(
        sales, star, SUPPLIER, "left", supplier_country="country"
    )
    return sales.groupBy("datekey", "customer_country", "supplier_country").agg(
        count("*").alias("fact_rows"),
        count_if(col("factkey") > new_after).alias("new_rows"),
        money_sum("amount").alias("amount"),
    )


def as_was_and_as_is(star: Star) -> DataFrame:
    """Compare sales attributed to the supplier at the time of sale (as-was) and to the current supplier (as-is)."""
    by_version = star.fact.groupBy("productkey").agg(F.sum("amount").alias("amount"))
    latest = get_latest_versions(
        star.product, PRODUCT, "supplier_id"
    ).withColumnRenamed("supplier_id", "present")
    sales = lookup_join(
        join_dimension_version(by_version, star, PRODUCT, past="supplier_id"),
        latest,
        [PRODUCT.key],
    )
    is_historical = col("role") == "past"
    supplier_changed = col("moved")

    def sum_amount_if(condition: Column) -> Column:
        return money_sum(when(condition, col("amount")))

    return (
        sales.withColumn("moved", ~col("past").eqNullSafe(col("present")))
        .unpivot(["amount", "moved"], ["past", "present"], "role", "supplier_id")
        .groupBy("supplier_id")
        .agg(
            sum_amount_if(is_historical).alias("amount_as_was"),
            sum_amount_if(~is_historical).alias("amount_as_is"),
            sum_amount_if(is_historical & supplier_changed).alias("amount_lost"),
            sum_amount_if(~is_historical & supplier_changed).alias("amount_gained"),
        )
    )


def supplier_growth(star: Star) -> DataFrame:
    """Return each supplier's monthly sales and market share, with prior-month and prior-year sales for comparison."""
    amount = col("amount")
    monthly_sales = (
        get_dated_sales(star, SUPPLIER)
        .groupBy("supplier_id", trunc("sale_date", "month").alias("month_start"))
        .agg(
            count_distinct("order_id").alias("orders"),
            money_sum(amount).alias("amount"),
        )
    )
    monthly_sales = checkpoint(monthly_sales)
    # The calendar spans only a few hundred months, so the window partitions and broadcast totals stay small.
    by_month = Window.partitionBy("supplier_id").orderBy(
        month_number(col("month_start"))
    )
    market_totals = monthly_sales.groupBy("month_start").agg(
        F.sum(amount).alias("market")
    )

    def lag_amount(months: int) -> Column:
        return money_or_zero(
            F.sum(amount).over(by_month.rangeBetween(-months, -months))
        )

    return (
        monthly_sales.withColumns(
            {"previous_amount": lag_amount(1), "year_ago_amount": lag_amount(12)}
        )
        .join(broadcast(market_totals), "month_start")
        .select(
            *monthly_sales.columns,
            "previous_amount",
            "year_ago_amount",
            safe_divide(amount - col("previous_amount"), col("previous_amount")).alias(
                "growth"
            ),
            safe_divide(amount, col("market")).alias("market_share"),
        )
    )
