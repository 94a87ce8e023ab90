"""Demand and customer modelling jobs. Sales after the cutoff dates are held out for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.models.demand import forecast_demand
from starloom.models.recommendations import recommend_products
from starloom.models.repeat import repeat_probabilities
from starloom.models.segments import segment_customers
from starloom.sources.folder import DataFolder

FORECAST_CUTOFF = date(2024, 6, 3)
LAST_QUARTER_START = date(2024, 4, 1)


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a four-week forecast of units sold per product, alongside actuals."""
    return forecast_demand(DataFolder(spark, data_dir).star(), FORECAST_CUTOFF)


def repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's probability of a repeat purchase within a quarter, alongside the actual outcome."""
    return repeat_probabilities(DataFolder(spark, data_dir).star(), LAST_QUARTER_START)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(DataFolder(spark, data_dir).star())


def recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products per customer, excluding those already purchased."""
    return recommend_products(DataFolder(spark, data_dir).star(), LAST_QUARTER_START)
