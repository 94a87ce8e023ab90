"""Customer reports: RFM (recency, frequency, monetary) scores and cohort retention."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_distinct,
    first,
    lit,
    trunc,
    unix_date,
    when,
)

from starloom.facts.star import get_dated_sales
from starloom.functions.dates import month_number
from starloom.functions.measures import money_sum, safe_divide
from starloom.model import CUSTOMER, MONEY_SUM, Star
from starloom.operators.ordering import SkewAwareWindow, sum_before
from starloom.sources.scratch import checkpoint


def purchase_profiles(star: Star) -> DataFrame:
    """Return each customer's last purchase date, order count and total amount."""
    return (
        get_dated_sales(star, CUSTOMER)
        .groupBy("customer_id")
        .agg(
            F.max("sale_date").alias("last_day"),
            count_distinct("order_id").alias("orders"),
            money_sum("amount").alias("amount"),
        )
    )


def rfm_scores(star: Star, grades: int = 5) -> DataFrame:
    """Score customers from 1 to `grades` on recency, frequency and spend, by percentile rank."""
    profiles = checkpoint(purchase_profiles(star))
    measures = {
        "recency_score": unix_date("last_day"),
        "frequency_score": col("orders"),
        "spend_score": col("amount"),
    }
    return profiles.withColumns(_quantile_scores(profiles, measures, grades))


def cohort_retention(star: Star) -> DataFrame:
    """Return monthly active customers, sales and retention for each cohort, defined by month of first purchase."""
    monthly_sales = (
        get_dated_sales(star, CUSTOMER)
        .groupBy("customer_id", trunc("sale_date", "month").alias("month"))
        .agg(F.sum("amount").alias("amount"))
    )
    # In both windows, a partition has at most one row per calendar month.
    by_customer = Window.partitionBy("customer_id")
    by_cohort = Window.partitionBy("cohort").orderBy("months_since")
    months_since = month_number(col("month")) - month_number(col("cohort"))
    activity = (
        monthly_sales.withColumn("cohort", F.min("month").over(by_customer))
        .groupBy("cohort", months_since.alias("months_since"))
        .agg(count("*").alias("active_customers"), money_sum("amount").alias("amount"))
        .withColumn("cohort_size", first("active_customers").over(by_cohort))
    )
    retention = safe_divide(col("active_customers"), col("cohort_size")).alias(
        "retention"
    )
    return activity.select(
        "cohort", "months_since", "cohort_size", "active_customers", "amount", retention
    )


def _quantile_scores(
    df: DataFrame, measures: dict[str, Column], grades: int
) -> dict[str, Column]:
    """Build exact quantile score expressions that compare each measure with the lower bound of each score.

    The bounds come from ranking distinct values, so ties add no cost and the input rows are never sorted.
    """
    values = df.select(
        *[expr.cast(MONEY_SUM).alias(name) for name, expr in measures.items()]
    )
    values = values.unpivot([], list(measures), "measure", "value")
    ranked = SkewAwareWindow(["measure"], ["value"], like=values).scan(
        values.groupBy("measure", "value").count(), below=sum_before(col("count"))
    )
    bucket = call_function("div", col("below") * grades, lit(max(df.count(), 1))) + 1
    score_exprs = {name: lit(1) for name in measures}
    for name, score, lower_bound in sorted(
        ranked.groupBy("measure", bucket).agg(F.min("value")).collect()
    ):
        score_exprs[name] = when(measures[name] >= lower_bound, score).otherwise(
            score_exprs[name]
        )
    return score_exprs
