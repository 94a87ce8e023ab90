"""Repeat purchase prediction using logistic regression on order recency and frequency."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    exp,
    lit,
    log1p,
    when,
)

from starloom.facts.star import get_dated_sales, join_dimension_version
from starloom.model import CUSTOMER, Star
from starloom.sources.scratch import checkpoint

# Lookback windows for counting days with an order, in days before the prediction date.
LOOKBACK_DAYS = (30, 91, 182, 365)


def repeat_probabilities(star: Star, cutoff: date, horizon: int = 91) -> DataFrame:
    """Return each existing customer's probability of ordering in the `horizon` days from `cutoff`, and the outcome.

    The model is trained on features as of one horizon earlier, whose labels are known at the cutoff.
    """
    sales = join_dimension_version(
        get_dated_sales(star), star, CUSTOMER, version_start="start_date"
    )
    is_before_cutoff = col("sale_date") < lit(cutoff)
    outcomes = (
        sales.filter(col("sale_date") < lit(cutoff + timedelta(days=horizon)))
        .groupBy("customer_id")
        .agg(
            count_distinct(when(is_before_cutoff, col("order_id"))).alias(
                "prior_orders"
            ),
            bool_or(~is_before_cutoff).alias("ordered_again"),
        )
        .filter(col("prior_orders") > 0)
    )
    known_sales = sales.filter(
        is_before_cutoff & (col("version_start").cast("date") < lit(cutoff))
    )
    order_days = checkpoint(known_sales.select("customer_id", "sale_date").distinct())
    training_df = checkpoint(
        _build_labeled_features(order_days, cutoff - timedelta(days=horizon))
    )

    num_examples, num_positives = training_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    base_rate = (num_positives + 1) / (num_examples + 2)
    if num_positives in (0, num_examples):
        return outcomes.withColumn("probability", lit(base_rate))
    training_vectors = training_df.withColumn(
        "features", array_to_vector(col("features"))
    )
    model = LogisticRegression(regParam=0.001, maxIter=25, tol=1e-4).fit(
        training_vectors
    )
    # Avoid model.transform: it serialises the session into tasks, which fails in Spark 4.1 once metrics are observed.
    terms = [
        col("features")[index] * float(weight)
        for index, weight in enumerate(model.coefficients.toArray())
    ]
    probability = 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    scores = _build_labeled_features(order_days, cutoff).select(
        "customer_id", probability.alias("probability")
    )
    return outcomes.join(scores, "customer_id", "left").fillna(
        {"probability": base_rate}
    )


def _build_labeled_features(order_days: DataFrame, as_of_date: date) -> DataFrame:
    """Build each customer's `features` from orders before `as_of_date`, and a `label` for ordering on or after it."""
    days_ago = datediff(lit(as_of_date), "sale_date")
    order_age = when(days_ago > 0, days_ago)
    recency = F.min(order_age)
    tenure = F.max(order_age)
    active_days = count(order_age)
    missed_orders = recency * active_days / tenure
    features = [
        recency,
        tenure,
        active_days,
        missed_orders,
        *[count_if(order_age <= days) for days in LOOKBACK_DAYS],
    ]
    return (
        order_days.groupBy("customer_id")
        .agg(
            active_days.alias("active_days"),
            array(*map(log1p, features)).alias("features"),
            bool_or(days_ago <= 0).cast("double").alias("label"),
        )
        .filter(col("active_days") > 0)
        .select("customer_id", "features", "label")
    )
