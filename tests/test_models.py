"""Tests for model quality on held-out sales and for the absence of data leakage."""

from collections import Counter, defaultdict
from datetime import date
from itertools import islice

import numpy as np
import pytest
from pyspark.sql.functions import col

from starloom.model import CUSTOMER, FACT_SCHEMA, Star
from starloom.models.demand import forecast_demand
from starloom.models.recommendations import recommend_products
from starloom.models.repeat import repeat_probabilities
from starloom.models.segments import RFM_FEATURES, segment_customers
from starloom.plans import models
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    open_in_duckdb,
    sample_folder,
)

SALES_SQL = """
    SELECT f.*, day::DATE AS day, c.customer_id, p.product_id
    FROM stored_fact f
    JOIN generate_series(DATE '2012-06-01', DATE '2030-12-30', INTERVAL 1 DAY) days(day)
        ON datekey = strftime(day, '%Y%m%d')
    LEFT JOIN stored_dim_customer c ON c.dimkey = customerkey
    LEFT JOIN stored_dim_product p ON p.dimkey = productkey
"""


@pytest.fixture
def sample() -> str:
    return sample_folder("sf0.01")


def snapshot_before(star: Star, cutoff: date) -> Star:
    dimensions = [
        dimension.where(col("start_date").cast("date") < cutoff)
        for dimension in star[1:]
    ]
    return Star(star.fact.where(col("datekey") < f"{cutoff:%Y%m%d}"), *dimensions)


def assert_no_future_leakage(
    predict, star: Star, cutoff: date, key_col: str, prediction_col: str
) -> None:
    full_predictions, snapshot_predictions = (
        dict(predict(input_star, cutoff).select(key_col, prediction_col).collect())
        for input_star in (star, snapshot_before(star, cutoff))
    )
    assert snapshot_predictions and {
        key: full_predictions[key] for key in snapshot_predictions
    } == pytest.approx(snapshot_predictions)


def query_purchases(folder: str, date_condition: str) -> set[tuple[int, int]]:
    not_null_filter = "customer_id IS NOT NULL AND product_id IS NOT NULL"
    query = f"SELECT customer_id, product_id FROM ({SALES_SQL}) WHERE {not_null_filter} AND day {date_condition}"
    return set(open_in_duckdb(folder).sql(query).fetchall())


def test_forecast_beats_last_four_weeks_baseline(spark, sample):
    forecast_df = models.demand_forecast(spark, sample)
    expected_sql = f"""
        SELECT product_id,
               coalesce(sum(quantity) FILTER (day BETWEEN '2024-05-06' AND '2024-06-02'), 0)::BIGINT AS prior_units,
               coalesce(sum(quantity) FILTER (day BETWEEN '2024-06-03' AND '2024-06-30'), 0)::BIGINT AS actual_units
        FROM ({SALES_SQL}) WHERE quantity > 0 AND product_id IS NOT NULL
        GROUP BY product_id HAVING min(day) < '2024-06-03'
    """
    assert_matches_sql(forecast_df.drop("forecast_units"), expected_sql, sample)
    pdf = forecast_df.toPandas()
    assert np.isfinite(pdf.forecast_units).all() and (pdf.forecast_units >= 0).all()
    error, naive_error = (
        (predicted - pdf.actual_units).abs().sum()
        for predicted in (pdf.forecast_units, pdf.prior_units)
    )
    assert error <= 0.97 * naive_error


def test_forecast_has_no_future_leakage(dirty):
    assert_no_future_leakage(
        forecast_demand,
        dirty.star(),
        models.FORECAST_CUTOFF,
        "product_id",
        "forecast_units",
    )


def test_repeat_model_meets_auc_threshold_and_beats_constant_baseline(spark, sample):
    predictions_df = models.repeat_buyers(spark, sample)
    expected_sql = f"""
        SELECT customer_id, count(DISTINCT order_id) FILTER (day < '2024-04-01') AS prior_orders,
               bool_or(day BETWEEN '2024-04-01' AND '2024-06-30') AS ordered_again
        FROM ({SALES_SQL}) WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING prior_orders > 0
    """
    assert_matches_sql(predictions_df.drop("probability"), expected_sql, sample)
    pdf = predictions_df.toPandas()
    ranks = pdf.probability.rank()
    labels = pdf.ordered_again
    roc_auc = (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()
    assert pdf.probability.between(0, 1).all() and roc_auc >= 0.75
    assert ((pdf.probability - labels) ** 2).mean() < labels.var(ddof=0)


def test_repeat_model_has_no_future_leakage(dirty):
    assert_no_future_leakage(
        repeat_probabilities,
        dirty.star(),
        models.LAST_QUARTER_START,
        "customer_id",
        "probability",
    )


def test_segments_have_low_inertia_and_match_nearest_centroid(spark, sample):
    segments_df = models.customer_segments(spark, sample)
    expected_sql = f"""
        SELECT customer_id, (max(max(day)) OVER () - max(day))::INT AS idle_days, count(DISTINCT order_id) AS orders,
               greatest(sum(amount), 0) AS spend
        FROM ({SALES_SQL}) WHERE customer_id IS NOT NULL GROUP BY customer_id
    """
    assert_matches_sql(segments_df.drop("segment"), expected_sql, sample)
    pdf = segments_df.toPandas()
    features = np.log1p(pdf[list(RFM_FEATURES)].to_numpy(float))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(pdf.segment) == set(range(5))
    centroids = np.array(
        [features[pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == pdf.segment).mean() >= 0.95
    assert ((features - centroids[pdf.segment]) ** 2).sum() <= 0.35 * (
        features**2
    ).sum()


def test_identical_customers_share_one_segment(spark, empty):
    fact_df = make_df(
        spark,
        FACT_SCHEMA,
        [
            {"order_id": key, "customerkey": key, "datekey": "20240105"}
            for key in (1, 2)
        ],
    )
    customers_df = make_df(
        spark,
        CUSTOMER.dimension_schema,
        [{"dimkey": key, "customer_id": key} for key in (1, 2)],
    )
    segments_df = segment_customers(
        empty.star()._replace(fact=fact_df, customer=customers_df)
    )
    assert_same_rows(segments_df, [(1, 0, 1, 0, 0), (2, 0, 1, 0, 0)])


def test_recommendations_beat_popularity_baseline(spark, sample):
    train_purchases = query_purchases(sample, "< '2024-04-01'")
    holdout_purchases = query_purchases(sample, ">= '2024-04-01'")
    buyer_counts = Counter(product for _, product in train_purchases)
    ranked_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        (customer, product)
        for customer in {customer for customer, _ in train_purchases}
        for product in islice(
            (
                product
                for product in ranked_products
                if (customer, product) not in train_purchases
            ),
            10,
        )
    }
    recommended = {
        (row.customer_id, row.product_id)
        for row in models.recommendations(spark, sample).collect()
    }
    assert len(recommended) == len(baseline)
    assert len(recommended & holdout_purchases) > len(baseline & holdout_purchases)


def test_recommends_up_to_ten_unpurchased_products_per_customer_without_leakage(dirty):
    star = dirty.star()
    train_purchases = query_purchases(dirty.path, "< '2024-04-01'")
    rows = recommend_products(star, models.LAST_QUARTER_START).collect()
    rankings = defaultdict(dict)
    for customer, rank, product in rows:
        rankings[customer][rank] = product
    for customer in {customer for customer, _ in train_purchases}:
        candidates = {
            product
            for _, product in train_purchases
            if (customer, product) not in train_purchases
        }
        assert sorted(rankings[customer]) == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert len(set(rankings[customer].values()) & candidates) == len(
            rankings[customer]
        )
    assert_same_rows(
        recommend_products(
            star._replace(fact=star.fact.where("datekey < '20240401'")),
            models.LAST_QUARTER_START,
        ),
        rows,
    )
