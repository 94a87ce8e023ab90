"""Top-down demand forecasting: allocate the recent total by each product's smoothed share of sales."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, greatest, lit, when

from starloom.facts.star import get_dated_sales, join_dimension_version
from starloom.functions.measures import bigint_sum
from starloom.model import PRODUCT, Star
from starloom.sources.scratch import checkpoint

# Candidate half-lives, in days, for the exponential decay of a sale's weight.
HALF_LIVES = (14, 28, 56, 112, 224)


def forecast_demand(star: Star, cutoff: date, horizon: int = 28) -> DataFrame:
    """Forecast units per product for the `horizon` days from `cutoff`, alongside prior-period and actual units.

    Most products have sales too sparse to forecast from their own recent weeks, while total demand is stable.
    The total is therefore carried forward and allocated by exponentially weighted past sales. The half-life
    is selected by backtesting on the last period before the cutoff.
    """
    sales = join_dimension_version(
        get_dated_sales(star), star, PRODUCT, version_start="start_date"
    )
    quantity = col("quantity")
    days_ago = datediff(lit(cutoff), "sale_date")
    known_at_cutoff = col("version_start").cast("date") < lit(cutoff)

    def sum_units(periods_ago: int, condition: Column) -> Column:
        in_period = days_ago.between(
            (periods_ago - 1) * horizon + 1, periods_ago * horizon
        )
        return bigint_sum(when(in_period & condition, quantity))

    def build_levels(periods_ago: int) -> dict[str, Column]:
        observed_units = when(
            known_at_cutoff & (days_ago > periods_ago * horizon), quantity
        ).otherwise(0)
        age = greatest(days_ago, lit(0))
        return {
            f"level_{periods_ago}_{days}": F.sum(
                observed_units * F.pow(0.5, age / days)
            )
            for days in HALF_LIVES
        }

    model_aggs = {
        "last": sum_units(1, known_at_cutoff),
        "before_last": sum_units(2, known_at_cutoff),
        **build_levels(0),
        **build_levels(1),
    }
    report_aggs = {
        "prior_units": sum_units(1, lit(True)),
        "actual_units": sum_units(0, lit(True)),
    }
    products = checkpoint(
        sales.filter(quantity > 0)
        .groupBy("product_id")
        .agg(
            F.max(days_ago).alias("age"),
            *[expr.alias(name) for name, expr in (model_aggs | report_aggs).items()],
        )
        .filter(col("age") > 0)
    )
    totals = products.agg(*[F.sum(name).alias(name) for name in model_aggs]).first()

    def allocate(total_col: str, level_col: str) -> Column:
        return col(level_col) * (
            totals[total_col] / totals[level_col] if totals[level_col] else 0.0
        )

    abs_errors = [
        F.abs(allocate("before_last", f"level_1_{days}") - col("last"))
        for days in HALF_LIVES
    ]
    backtest_errors = products.agg(
        *[coalesce(F.sum(error), lit(0.0)) for error in abs_errors]
    ).first()
    _, half_life = min(zip(backtest_errors, HALF_LIVES))
    return products.select(
        "product_id",
        *report_aggs,
        allocate("last", f"level_0_{half_life}").alias("forecast_units"),
    )
