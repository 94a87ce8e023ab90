"""Reports on sales, products and customers."""

from pyspark.sql import DataFrame, SparkSession

from starloom.model import ORDER, ORDER_ITEM
from starloom.reports import customers, estimates, products, sales
from starloom.sources.folder import DataFolder
from starloom.sources.scratch import new_scratch_path
from starloom.sources.tables import publish


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by week, month, quarter and year, with a grand total."""
    return sales.calendar_rollup(DataFolder(spark, data_dir).fact())


def country_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by supplier country and customer country, with subtotals for each."""
    return sales.country_cube(DataFolder(spark, data_dir).star())


def as_was_and_as_is(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sales attributed to the supplier at the time of sale (as-was) and to the current supplier (as-is)."""
    return sales.as_was_and_as_is(DataFolder(spark, data_dir).star())


def supplier_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's monthly sales, market share and growth."""
    return sales.supplier_growth(DataFolder(spark, data_dir).star())


def best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products per quarter and customer country."""
    return products.best_sellers(DataFolder(spark, data_dir).star())


def running_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily demand per product, with rolling 7-day, rolling 28-day and year-to-date totals."""
    return products.running_sales(DataFolder(spark, data_dir).star())


def abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by their cumulative share of sales."""
    return products.abc_classes(DataFolder(spark, data_dir).star())


def price_realization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product version's price change and its realized price versus list price."""
    return products.price_realization(DataFolder(spark, data_dir).star())


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three orders, with support and lift."""
    return products.bought_together(DataFolder(spark, data_dir).star())


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(DataFolder(spark, data_dir).star())


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and spend for monthly cohorts of first-time buyers."""
    return customers.cohort_retention(DataFolder(spark, data_dir).star())


def distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish buyer sketches per supplier and month, and estimate distinct buyers by month, by year and overall."""
    sketches_df = estimates.monthly_buyer_sketches(DataFolder(spark, data_dir).star())
    return estimates.distinct_buyers(
        publish(sketches_df, new_scratch_path(spark, "buyer-sketches"))
    )


def order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median, 90th and 99th percentiles of order totals per day."""
    return estimates.order_value_quantiles(DataFolder(spark, data_dir).changes(ORDER))


def hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product and customer IDs that appear in at least 0.5% of the item and order feed rows, respectively."""
    data = DataFolder(spark, data_dir)
    return estimates.hot_keys(
        {
            "product": data.changes(ORDER_ITEM).select("product_id"),
            "customer": data.changes(ORDER).select("customer_id"),
        }
    )
