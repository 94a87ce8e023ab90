"""Point-in-time queries on SCD Type 2 dimensions."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    max_by,
    struct,
    when,
)

from starloom.changes.state import get_first_inserts
from starloom.functions.dates import instant, open_end
from starloom.functions.log import is_upsert
from starloom.history.versions import VERSION_ORDER
from starloom.model import CUSTOMER, ORDER, Entity
from starloom.operators.intervals import Timeline, highest_at, overlaps
from starloom.operators.joins import (
    anti_join_unique_keys,
    semi_join,
    is_broadcastable_by_stats,
)
from starloom.operators.ordering import (
    SkewAwareWindow,
    following,
    max_before,
    previous,
    sum_before,
)
from starloom.operators.picks import union_by_name
from starloom.sources.scratch import checkpoint, checkpoint_with_metrics

PERIOD_COLUMN_MAPPING = {"start_date": "valid_from", "end_date": "valid_to"}


def get_effective_periods(
    versions: DataFrame,
    entity: Entity,
    extra_columns: Sequence[str] = (),
    key_filter: DataFrame | None = None,
) -> DataFrame:
    """Return the effective periods of each version. Periods never overlap, even if the versions do.

    When versions overlap, the one with the latest start date takes precedence, with ties going to the highest key.
    A version left open by mistake is therefore superseded by later versions, but applies in any gap between them.
    The result has the business key, `dimkey`, `start_date`, `extra_columns`, `valid_from` and `valid_to`.
    If `key_filter` is given, only the business keys it contains are included.
    """
    return _get_periods_with_size_bounds(versions, entity, extra_columns, key_filter)[0]


def build_version_timeline(
    versions: DataFrame,
    entity: Entity,
    extra_columns: Sequence[str] = (),
    key_filter: DataFrame | None = None,
) -> Timeline:
    """Build a timeline for as-of lookups that return e.g. `customerkey`, `customer_start` and `extra_columns`.

    If `key_filter` is given, only its business keys may be looked up. Large dimensions are filtered to those
    keys; small ones are not, because filtering would cost more than it saves.
    """
    periods, *size_bounds = _get_periods_with_size_bounds(
        versions,
        entity,
        extra_columns,
        None if is_broadcastable_by_stats(versions) else key_filter,
    )
    renamed = periods.withColumnsRenamed(
        {"dimkey": entity.fact_key, "start_date": f"{entity.name}_start"}
    )
    return Timeline(renamed, entity.key, *size_bounds)


def build_dimension_snapshots(
    versions: DataFrame, entity: Entity, timestamps: Sequence[datetime]
) -> DataFrame:
    """Return the effective version and the number of valid versions per business key as of each timestamp."""
    as_of = col("as_of")
    value_columns = [name for name in versions.columns if name != entity.key]
    return (
        versions.withColumn("as_of", explode(array(*map(instant, timestamps))))
        .filter((col("start_date") <= as_of) & (as_of < col("end_date")))
        .groupBy(entity.key, "as_of")
        .agg(
            max_by(struct(*value_columns), struct(*VERSION_ORDER)).alias("version"),
            count("*").alias("versions_in_force"),
        )
        .select("as_of", entity.key, "version.*", "versions_in_force")
    )


def join_product_supplier_periods(
    products: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Join product and supplier history, returning one row per period in which their versions overlap.

    A product version with no overlapping supplier version keeps its own period.
    """
    products = products.withColumnsRenamed(
        {**PERIOD_COLUMN_MAPPING, "dimkey": "productkey"}
    ).select(
        "productkey",
        "product_id",
        "supplier_id",
        "unit_price",
        "valid_from",
        "valid_to",
    )
    suppliers = suppliers.withColumnsRenamed(
        {
            **PERIOD_COLUMN_MAPPING,
            "dimkey": "supplierkey",
            "country": "supplier_country",
        }
    ).select(
        "supplierkey",
        "supplier_id",
        "company_name",
        "supplier_country",
        "valid_from",
        "valid_to",
    )
    matched = checkpoint(overlaps(products, suppliers, "supplier_id"))
    return union_by_name(
        [matched, anti_join_unique_keys(products, matched, ["productkey"])]
    ).select(
        "productkey",
        "supplierkey",
        "product_id",
        "supplier_id",
        "unit_price",
        "company_name",
        "supplier_country",
        "valid_from",
        "valid_to",
    )


def find_closed_interval_matches(
    order_changes: DataFrame, customers: DataFrame, customer_changes: DataFrame
) -> DataFrame:
    """Match each order to customer versions, treating both interval endpoints as inclusive.

    An order placed exactly when its customer changed matches twice, which is why loads use an exclusive end.
    """
    start = col("valid_from")
    order_time = col("order_time")
    version_starts = union_by_name(
        [
            customers.select(CUSTOMER.key, col("start_date").alias("valid_from")),
            customer_changes.filter(is_upsert()).select(
                CUSTOMER.key, col("last_modified").alias("valid_from")
            ),
        ]
    ).filter(start < open_end())
    periods = (
        SkewAwareWindow([CUSTOMER.key], ["valid_from"], like=version_starts)
        .scan(
            version_starts.distinct(),
            previous_start=previous(start),
            next_start=following(start),
        )
        .withColumn("valid_to", coalesce("next_start", open_end()))
    )
    orders = get_first_inserts(order_changes, ORDER, "customer_id", "last_modified")
    orders = orders.withColumnRenamed("last_modified", "order_time")
    matched = Timeline(checkpoint(periods), CUSTOMER.key).at(
        orders, "order_time", include_end=True
    )
    on_boundary = ((order_time == start) & col("previous_start").isNotNull()) | (
        order_time == col("next_start")
    )
    return matched.select(
        "order_id",
        "customer_id",
        "order_time",
        start.alias("start_date"),
        col("valid_to").alias("end_date"),
        when(start.isNull(), 0)
        .when(on_boundary, 2)
        .otherwise(1)
        .cast("long")
        .alias("matches"),
    )


def _get_periods_with_size_bounds(
    versions: DataFrame,
    entity: Entity,
    extra_columns: Sequence[str],
    key_filter: DataFrame | None,
) -> tuple[DataFrame, int, int]:
    """Return the effective periods, plus upper bounds on their total and per-key counts from checkpoint metrics."""
    start = col("start_date")
    end = col("end_date")
    next_start = col("next_start")
    valid_versions = versions.filter(start < end).select(
        entity.key, *VERSION_ORDER, "end_date", *extra_columns
    )
    if key_filter is not None:
        valid_versions = semi_join(valid_versions, key_filter, [entity.key])
    gap_end = least(next_start, "earlier_end")
    opens_gap = (end < col("earlier_end")) & (end < gap_end)
    windowed = SkewAwareWindow([entity.key], VERSION_ORDER, like=versions).scan(
        valid_versions,
        next_start=following(start),
        earlier_end=max_before(end),
        earlier=sum_before(lit(1)),
    )
    windowed, [version_count, gaps, max_preceding] = checkpoint_with_metrics(
        windowed, count("*"), count_if(opens_gap), F.max("earlier")
    )

    periods = windowed.withColumns(
        {"valid_from": start, "valid_to": least(end, next_start)}
    )
    gap_fill_count = 0
    if gaps:
        gaps = windowed.filter(opens_gap).withColumn("gap_end", gap_end)
        superseded = semi_join(windowed.filter(end > next_start), gaps, [entity.key])
        gap_fills, [gap_fill_count] = checkpoint_with_metrics(
            _fill_gaps_with_hidden_versions(
                superseded, gaps, entity.key, extra_columns
            ),
            count("*"),
        )
        periods = union_by_name([periods, gap_fills])
    periods = periods.filter(col("valid_from") < col("valid_to"))
    columns = [
        entity.key,
        "dimkey",
        "start_date",
        *extra_columns,
        "valid_from",
        "valid_to",
    ]
    return (
        periods.select(columns),
        version_count + gap_fill_count,
        (max_preceding or 0) + 1 + gap_fill_count,
    )


def _fill_gaps_with_hidden_versions(
    superseded: DataFrame, gaps: DataFrame, key: str, extra_columns: Sequence[str]
) -> DataFrame:
    """Return the periods within gaps in which a superseded version becomes effective again.

    Within a gap, the effective version changes only when a version ends, so only end dates are looked up.
    """
    end = col("end_date")
    superseded_periods = superseded.select(
        key,
        col("next_start").alias("valid_from"),
        end.alias("valid_to"),
        struct(*VERSION_ORDER, "end_date", *extra_columns).alias("version"),
    )
    gap_periods = gaps.select(
        key, end.alias("valid_from"), col("gap_end").alias("valid_to"), "gap_end"
    )
    end_dates = union_by_name(
        df.select(key, end.alias("moment")) for df in (superseded, gaps)
    )
    return (
        highest_at(
            end_dates, union_by_name([superseded_periods, gap_periods]), key, "moment"
        )
        .filter(col("gap_end").isNotNull())
        .groupBy(key, "version", least("version.end_date", "gap_end").alias("valid_to"))
        .agg(F.min("moment").alias("valid_from"))
        .select(key, "version.*", "valid_from", "valid_to")
    )
