"""Measures and aggregates. Monetary values stay decimal; sums ignore nulls and default to 0."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from starloom.model import LINE_AMOUNT, MONEY_SUM


def line_amount() -> Column:
    """Return quantity times unit price, or null if either is null."""
    return (col("quantity") * col("unit_price")).cast(LINE_AMOUNT)


def money_or_zero(amount: Column | str) -> Column:
    """Cast an amount to `MONEY_SUM`, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(MONEY_SUM)


def bigint_or_zero(number: Column | str) -> Column:
    """Cast a count or quantity to bigint, replacing null with 0."""
    return coalesce(number, lit(0)).cast("long")


def money_sum(amount: Column | str) -> Column:
    return money_or_zero(F.sum(amount))


def bigint_sum(number: Column | str) -> Column:
    return bigint_or_zero(F.sum(number))


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Divide at full double precision, returning null unless the divisor is positive."""
    return when(divisor > 0, dividend.cast("double") / divisor.cast("double"))
