"""Customer dimension transformations: inferred members, PII erasure, location history, and entity resolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    max_by,
    min_by,
    size,
    struct,
    when,
)

from starloom.changes.state import get_first_inserts, get_latest_changes
from starloom.functions.dates import open_end
from starloom.functions.log import is_upsert, operation_is
from starloom.functions.text import folded, normalize_phone
from starloom.history.versions import VERSION_ORDER, assign_surrogate_keys
from starloom.model import CUSTOMER, DELETE, LOG_ORDER, ORDER
from starloom.operators.components import connected_components_by_link
from starloom.operators.joins import lookup_join
from starloom.operators.ordering import SkewAwareWindow, previous, sum_before
from starloom.operators.picks import union_by_name
from starloom.sources.scratch import checkpoint

# Personally identifiable columns. Country is excluded so that erasure does not affect sales by country.
PII_COLUMNS = ("first_name", "last_name", "city", "phone")


def build_inferred_members(
    customers: DataFrame, customer_changes: DataFrame, order_changes: DataFrame
) -> DataFrame:
    """Build an inferred member, with a surrogate key, for each customer who ordered before their first version.

    It is valid from the earliest such order until the first version starts, or stays open if there is no version.
    """
    last_modified = col("last_modified")
    version_starts = [
        customers.select("customer_id", "start_date"),
        customer_changes.filter(is_upsert()).select(
            "customer_id", last_modified.alias("start_date")
        ),
    ]
    first_starts = (
        union_by_name(version_starts)
        .groupBy("customer_id")
        .agg(F.min("start_date").alias("first_start"))
    )
    orders = get_first_inserts(
        order_changes, ORDER, "customer_id", "last_modified"
    ).dropna(subset="customer_id")
    inferred_end_date = least("first_start", open_end())
    inferred_members = (
        lookup_join(orders, first_starts, ["customer_id"])
        .filter(last_modified < inferred_end_date)
        .groupBy("customer_id")
        .agg(
            F.min(last_modified).alias("start_date"),
            F.min(inferred_end_date).alias("end_date"),
            count("*").alias("early_orders"),
        )
    )
    return assign_surrogate_keys(inferred_members, customers, CUSTOMER)


def erase_deleted_customer_pii(
    customers: DataFrame, customer_changes: DataFrame
) -> DataFrame:
    """Null out PII in every version of customers whose latest change is a delete."""
    deleted_customers = (
        get_latest_changes(customer_changes.select("customer_id", *LOG_ORDER), CUSTOMER)
        .filter(operation_is(DELETE))
        .select("customer_id", lit(True).alias("erased"))
    )
    flagged = lookup_join(customers, deleted_customers, ["customer_id"]).fillna(
        {"erased": False}
    )
    return flagged.withColumns(
        {name: when(~col("erased"), col(name)) for name in PII_COLUMNS}
    )


def build_location_history(customers: DataFrame) -> DataFrame:
    """Merge a customer's consecutive versions with the same city and country into one period, numbered by `stay`."""
    location = struct("city", "country")
    sort_key = struct(*VERSION_ORDER)
    window = SkewAwareWindow(["customer_id"], VERSION_ORDER, like=customers)
    location_changed = (~col("came_from").eqNullSafe(location)).cast("long")
    with_previous_location = window.scan(customers, came_from=previous(location))
    with_change_count = window.scan(
        with_previous_location, earlier_moves=sum_before(location_changed)
    )
    return with_change_count.groupBy(
        "customer_id",
        (col("earlier_moves") + location_changed).alias("stay"),
        "city",
        "country",
    ).agg(
        F.min("start_date").alias("start_date"),
        max_by("end_date", sort_key).alias("end_date"),
        count("*").alias("versions"),
        min_by("came_from.country", sort_key).alias("previous_country"),
    )


def cluster_duplicate_customers(
    customers: DataFrame, customer_changes: DataFrame
) -> DataFrame:
    """Cluster customers that ever shared a phone number, or a name and city, using the lowest ID as a durable key.

    Matches are transitive: if A shares a phone number with B, and B a name and city with C, they form one cluster.
    """
    records = union_by_name(
        df.select("customer_id", *PII_COLUMNS)
        for df in (customers, customer_changes.filter(is_upsert()))
    )
    match_keys = array(
        array(normalize_phone("phone")),
        array(*map(folded, ("first_name", "last_name", "city"))),
    )
    has_no_nulls = size(array_compact("trait")) == size("trait")
    customer_match_keys = records.select(
        "customer_id", explode(match_keys).alias("trait")
    ).filter(has_no_nulls)
    components = checkpoint(
        connected_components_by_link(
            checkpoint(customer_match_keys.distinct()), node="customer_id", link="trait"
        )
    )
    clusters = components.groupBy("component").agg(
        F.min("customer_id").alias("lowest"), count("*").alias("size")
    )
    return (
        records.select("customer_id")
        .distinct()
        .join(lookup_join(components, clusters, ["component"]), "customer_id", "left")
        .select(
            "customer_id",
            coalesce("lowest", "customer_id").alias("cluster_id"),
            coalesce("size", lit(1)).alias("cluster_size"),
        )
    )
