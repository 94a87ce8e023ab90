"""Detect and repair dimension integrity violations caused by replays and failed loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, when

from starloom.functions.arrays import matching_labels
from starloom.functions.measures import bigint_or_zero
from starloom.history.versions import VERSION_ORDER, recompute_end_dates, is_open
from starloom.model import Entity
from starloom.operators.joins import lookup_join
from starloom.operators.ordering import SkewAwareWindow, following


def find_version_violations(versions: DataFrame, entity: Entity) -> DataFrame:
    """Return one row per version and violation: empty interval, duplicate start, overlap, gap or wrong open state."""
    start = col("start_date")
    end = col("end_date")
    next_start = col("next_start")
    violations = {
        "empty": end <= start,
        "same_start": next_start == start,
        "overlap": end > next_start,
        "gap": end < next_start,
        "extra_open": is_open() & next_start.isNotNull(),
        "last_closed": ~is_open() & next_start.isNull(),
    }
    windowed = SkewAwareWindow([entity.key], VERSION_ORDER, like=versions).scan(
        versions, next_start=following(start)
    )
    return windowed.select(
        lit(entity.name).alias("dimension"),
        col(entity.key).alias("business_id"),
        "dimkey",
        explode(matching_labels(violations)).alias("fault"),
    )


def plan_repair(versions: DataFrame, entity: Entity) -> DataFrame:
    """Return every version with its corrected `end_date`, surviving key (`kept_dimkey`) and `repair` action.

    Versions with the same business key and start date are merged into the one with the highest surrogate key.
    Each surviving version ends where the next starts, which removes both gaps and overlaps.
    """
    survivors = versions.groupBy(entity.key, "start_date").agg(
        F.max("dimkey").alias("kept_dimkey")
    )
    survivors = recompute_end_dates(
        survivors, SkewAwareWindow([entity.key], ["start_date"], like=versions)
    )
    repair_action = (
        when(col("dimkey") != col("kept_dimkey"), "merged")
        .when(col("end_date") != col("_stored_end"), "redated")
        .otherwise("kept")
    )
    plan = lookup_join(
        versions.withColumnRenamed("end_date", "_stored_end"),
        survivors,
        [entity.key, "start_date"],
    )
    return plan.withColumn("repair", repair_action).drop("_stored_end")


def apply_repair_plan(plan: DataFrame, entity: Entity) -> DataFrame:
    """Return the repaired dimension, excluding merged versions."""
    return plan.filter(col("repair") != "merged").select(entity.dimension_schema.names)


def get_merged_key_mapping(plan: DataFrame, entity: Entity) -> DataFrame:
    """Map each merged surrogate key, aliased as the fact table's foreign key, to its `kept_dimkey`."""
    return plan.filter(col("repair") == "merged").select(
        col("dimkey").alias(entity.fact_key), "kept_dimkey"
    )


def remap_fact_keys(fact: DataFrame, plan: DataFrame, entity: Entity) -> DataFrame:
    """Replace the fact table's references to merged versions with the surviving keys."""
    joined = lookup_join(fact, get_merged_key_mapping(plan, entity), [entity.fact_key])
    return joined.withColumn(
        entity.fact_key, coalesce("kept_dimkey", entity.fact_key)
    ).drop("kept_dimkey")


def build_repair_report(fact: DataFrame, plan: DataFrame, entity: Entity) -> DataFrame:
    """Report each version's repair action and how many rows of the unrepaired fact table it remaps."""
    remapped_counts = (
        lookup_join(
            fact, get_merged_key_mapping(plan, entity), [entity.fact_key], "left_semi"
        )
        .groupBy(col(entity.fact_key).alias("dimkey"))
        .count()
    )
    return plan.join(remapped_counts, "dimkey", "left").select(
        "dimkey",
        entity.key,
        "start_date",
        "kept_dimkey",
        "end_date",
        "repair",
        bigint_or_zero("count").alias("moved_facts"),
    )
