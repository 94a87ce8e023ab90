"""Exact frequent pair mining that avoids enumerating the pairs in the largest baskets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from starloom.operators.joins import lookup_join, repartition_for_fanout
from starloom.operators.picks import union_by_name, top_n_per_key
from starloom.sources.scratch import checkpoint

# Baskets with more items than this are deferred where possible, and otherwise split across tasks.
LARGE_BASKET_THRESHOLD = 256


def frequent_pairs(
    basket_items_df: DataFrame,
    min_support: int,
    size_threshold: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Return item pairs a < b that co-occur in at least `min_support` baskets, with the count in `shared`.

    `basket_items_df` must contain distinct (`basket`, `item`) rows. Two filters prune candidates without losing
    any frequent pair. First, an item below minimum support cannot be in a frequent pair. Second, the smallest
    basket containing a frequent pair is not among either item's min_support - 1 largest (prefix filtering:
    Chaudhuri, Ganti and Kaushik, ICDE 2006). Up to that many large baskets per item are therefore deferred and
    only probed for candidates found elsewhere. A basket containing the entire catalogue generates no candidates.
    """
    frequent_items_df = (
        basket_items_df.groupBy("item").count().filter(col("count") >= min_support)
    )
    basket_items_df = lookup_join(
        basket_items_df, frequent_items_df, ["item"], "left_semi"
    )
    basket_sizes_df = (
        basket_items_df.groupBy("basket")
        .agg(count("*").alias("size"))
        .filter(col("size") > 1)
    )
    sized_baskets_df = checkpoint(
        lookup_join(basket_items_df, basket_sizes_df, ["basket"], "inner")
    )

    large_baskets_df = sized_baskets_df.filter(col("size") > size_threshold)
    if large_baskets_df.isEmpty():
        return _count_pairs(sized_baskets_df, size_threshold).filter(
            col("shared") >= min_support
        )
    deferred_df = top_n_per_key(
        large_baskets_df, ["item"], [desc("size"), "basket"], min_support - 1
    )
    candidates_df = _count_pairs(
        sized_baskets_df.join(deferred_df, ["basket", "item"], "left_anti"),
        size_threshold,
    )
    return _add_deferred_basket_counts(
        candidates_df, deferred_df, large_baskets_df, min_support
    )


def _count_pairs(sized_baskets_df: DataFrame, block_size: int) -> DataFrame:
    """Count item pairs with a self-join, splitting large baskets into blocks to spread them across tasks."""
    num_blocks = ceil(col("size") / block_size)
    left_df = sized_baskets_df.select(
        "basket",
        pmod(xxhash64("item"), num_blocks).alias("block"),
        col("item").alias("a"),
    )
    right_df = sized_baskets_df.select(
        "basket",
        explode(sequence(lit(0), num_blocks - 1)).alias("block"),
        col("item").alias("b"),
    )
    left_df, right_df = (
        repartition_for_fanout(df, "basket", "block") for df in (left_df, right_df)
    )
    pairs_df = left_df.join(right_df, ["basket", "block"]).filter(col("a") < col("b"))
    return pairs_df.groupBy("a", "b").agg(count("*").alias("shared"))


def _add_deferred_basket_counts(
    candidates_df: DataFrame,
    deferred_df: DataFrame,
    large_baskets_df: DataFrame,
    min_support: int,
) -> DataFrame:
    """Add co-occurrences from either item's deferred baskets and return the pairs that meet `min_support`."""
    deferred_by_item_df = deferred_df.groupBy("item").agg(collect_list("basket"))
    for side in "ab":
        candidates_df = lookup_join(
            candidates_df, deferred_by_item_df.toDF(side, f"aside_{side}"), [side]
        )
    unchecked_baskets = array_union(
        coalesce("aside_a", array()), coalesce("aside_b", array())
    )
    viable_pairs_df = checkpoint(
        candidates_df.select(
            "a", "b", "shared", unchecked_baskets.alias("unchecked")
        ).filter(col("shared") + size("unchecked") >= min_support)
    )
    matches_df = viable_pairs_df.select(
        "a", "b", explode("unchecked").alias("basket"), lit(1).alias("shared")
    )
    for side in "ab":
        matches_df = lookup_join(
            matches_df,
            large_baskets_df.withColumnRenamed("item", side),
            ["basket", side],
            "left_semi",
        )
    totals_df = (
        union_by_name([viable_pairs_df, matches_df])
        .groupBy("a", "b")
        .agg(F.sum("shared").alias("shared"))
    )
    return totals_df.filter(col("shared") >= min_support)
