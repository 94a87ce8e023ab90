"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from starloom.functions.measures import money_or_zero
from starloom.model import Star
from starloom.reports.customers import purchase_profiles
from starloom.session import run_concurrently
from starloom.sources.scratch import checkpoint

RFM_FEATURES = ("idle_days", "orders", "spend")


def segment_customers(
    star: Star, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Assign each customer to a segment, numbered from 0, based on purchasing behaviour.

    The features are long-tailed, so they are log-transformed before clustering. K-means can converge to a poor
    local optimum, so it is run with several seeds and the model with the lowest training cost is kept.
    """
    profiles = checkpoint(purchase_profiles(star))
    latest_date = profiles.agg(F.max("last_day")).first()[0]
    customers = profiles.select(
        "customer_id",
        datediff(lit(latest_date), "last_day").alias("idle_days"),
        "orders",
        money_or_zero(greatest("amount", lit(0))).alias("spend"),
    )
    if latest_date is None:
        return customers.withColumn("segment", lit(0))
    features_df = customers.withColumn("features", _standardise_log_features(customers))

    def fit(seed: int) -> KMeansModel:
        # The default solver fails if there are fewer distinct points than segments.
        return KMeans(
            k=num_segments,
            seed=seed,
            maxIter=50,
            tol=0.01,
            solver="row",
            predictionCol="segment",
        ).fit(features_df)

    models = run_concurrently(features_df.sparkSession, fit, range(num_runs))
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )


def _standardise_log_features(customers: DataFrame) -> Column:
    log_features = [log1p(name) for name in RFM_FEATURES]
    stats = customers.agg(
        *[struct(avg(feature), stddev_pop(feature)) for feature in log_features]
    ).first()
    scaled = [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(log_features, stats)
    ]
    return array_to_vector(array(*scaled))
