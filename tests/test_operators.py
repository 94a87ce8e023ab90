"""Tests for join, key, ranking, connected component and frequent pair operators, against brute force and under skew."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import col, desc, lit, when, xxhash64

from starloom.operators.components import (
    connected_components,
    connected_components_by_link,
)
from starloom.operators.joins import (
    broadcast_if_small,
    anti_join_unique_keys,
    semi_join,
    lookup_join,
    anti_join,
    prune_history,
    prefilter_by_bitmap,
)
from starloom.operators.keys import (
    assign_sequential_keys,
    get_max_key,
    generate_unique_key,
)
from starloom.operators.pairs import frequent_pairs
from starloom.operators.picks import first_per_key, last_per_key, top_n_per_key
from starloom.sources.scratch import checkpoint
from tests.support import (
    assert_same_rows,
    assert_unique_keys,
    executed_plan,
    make_df,
    largest_task_share,
)


def test_lookup_join_splits_hot_key_across_tasks_unlike_plain_join(spark_uncoalesced):
    session = spark_uncoalesced
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    skewed_key = when(col("id") % 3 > 0, 0).otherwise(col("id")).alias("key")
    df = session.range(30_000, numPartitions=8).select(
        skewed_key, xxhash64("id").alias("payload")
    )
    counts_df = df.groupBy("key").count()
    assert largest_task_share(df.join(counts_df, "key", "left")) > 0.66
    assert largest_task_share(lookup_join(df, counts_df, ["key"])) < 0.25


def test_null_join_keys_never_match(spark):
    left_df = make_df(spark, "key int", [(1,), (2,), (None,)])
    right_df = make_df(spark, "key int, value int", [(1, 10), (None, 20)])
    assert_same_rows(
        lookup_join(left_df, right_df, ["key"]), [(1, 10), (2, None), (None, None)]
    )
    assert_same_rows(semi_join(left_df, right_df, ["key"]), [(1,)])
    assert_same_rows(anti_join(left_df, right_df, ["key"]), [(2,), (None,)])
    assert_same_rows(anti_join_unique_keys(left_df, right_df, ["key"]), [(2,), (None,)])


def test_batch_id_range_is_pushed_down_to_scan(spark, tmp_path):
    spark.range(100).write.parquet(str(tmp_path / "history"))
    history_df = spark.read.parquet(str(tmp_path / "history"))
    pruned_df = prune_history(history_df, spark.range(40, 43), "id")
    assert_same_rows(pruned_df, [(40,), (41,), (42,)])
    assert "GreaterThanOrEqual(id,40), LessThanOrEqual(id,42)" in executed_plan(
        pruned_df
    )
    assert prune_history(history_df, spark.range(0), "id").isEmpty()


def test_prune_history_skips_gaps_between_sparse_ids(spark):
    batch_df = make_df(
        spark, "id bigint", [(-300,), (7,), (None,), (999_998,), (999_999,)]
    )
    retained_ids = {
        row.id
        for row in prune_history(
            spark.range(-1_000, 1_000_000), batch_df, "id"
        ).collect()
    }
    assert {-300, 7, 999_998, 999_999} <= retained_ids and len(retained_ids) < 1_000


@pytest.mark.parametrize(
    "rows, strategy", [(50, "BroadcastHashJoin"), (500, "SortMergeJoin")]
)
def test_broadcast_depends_on_row_count(spark, rows, strategy):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    assert strategy in executed_plan(
        session.range(9_000).join(
            broadcast_if_small(checkpoint(session.range(rows))), "id"
        )
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_sequential_keys_are_contiguous_regardless_of_partitioning(
    spark_uncoalesced, partitions
):
    keyed_df = assign_sequential_keys(
        spark_uncoalesced.range(0, 3_000, 3).repartition(partitions),
        "key",
        2**40,
        [desc("id")],
    )
    assert_same_rows(keyed_df, [(2**40 + 1_000 - i, 3 * i) for i in range(1_000)])


def test_key_assignment_keeps_rows_distributed(spark_uncoalesced):
    assert (
        largest_task_share(
            assign_sequential_keys(
                spark_uncoalesced.range(1_000).repartition(7), "key", 0, ["id"]
            )
        )
        < 0.25
    )


def test_key_operators_handle_empty_input(spark):
    assert get_max_key(spark.range(0), "id") == 0
    assert assign_sequential_keys(spark.range(0), "key", 5, ["id"]).isEmpty()


def test_generated_keys_are_unique_across_union(spark):
    df = spark.range(50, numPartitions=3).union(spark.range(50, numPartitions=3))
    assert_unique_keys(
        df.withColumn("key", generate_unique_key(after=77)), "key", above=77
    )


def test_first_and_last_per_key_return_whole_rows_and_sort_nulls_first(spark):
    df = make_df(
        spark,
        "value string, key int, rank int",
        [(None, 1, 2), ("z", 1, 1), ("y", 1, None), ("x", None, 5)],
    )
    assert_same_rows(
        first_per_key(df, ["key"], ["rank"]), [("y", 1, None), ("x", None, 5)]
    )
    assert_same_rows(
        last_per_key(df, ["key"], ["rank"]), [(None, 1, 2), ("x", None, 5)]
    )


def test_top_n_applies_partial_limit_before_shuffle(spark):
    top_df = top_n_per_key(
        spark.range(100, numPartitions=4).withColumn("key", col("id") % 2),
        ["key"],
        ["id"],
        2,
    )
    assert_same_rows(top_df, [(0, 0, 1), (2, 0, 2), (1, 1, 1), (3, 1, 2)])
    assert "row_number(), 2, Partial" in executed_plan(top_df)


def collect_components(components_df) -> set[frozenset]:
    nodes_by_component = defaultdict(set)
    for node, component in components_df.collect():
        nodes_by_component[component].add(node)
    return set(map(frozenset, nodes_by_component.values()))


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    chain = random.Random(0).sample(range(400), 400)
    leaves = range(1_001, 1_400)
    cycle = [(-1, -2), (-2, -3), (-3, -1), (-2, -1)]
    edges_df = make_df(
        spark,
        "a bigint, b bigint",
        [*pairwise(chain), *[(leaf, 1_000) for leaf in leaves], *cycle, (-9, -9)],
    )
    expected = {frozenset(chain), frozenset([1_000, *leaves]), frozenset([-1, -2, -3])}
    assert collect_components(connected_components(edges_df)) == expected


def test_shared_links_connect_nodes(spark):
    memberships_df = make_df(
        spark,
        "node int, link string",
        [(1, "p"), (2, "p"), (2, "q"), (3, "q"), (4, "r"), (4, "r")],
    )
    assert collect_components(
        connected_components_by_link(memberships_df, "node", "link")
    ) == {frozenset([1, 2, 3])}


@pytest.mark.parametrize("min_support, large", [(3, 256), (3, 4), (2, 2), (1, 4)])
def test_frequent_pairs_are_exact_for_any_large_basket_threshold(
    spark, min_support, large
):
    rng = random.Random(5)
    baskets = [
        sorted(rng.sample(range(40), size))
        for size in [40, 40, 25, 12, 9, *rng.choices(range(1, 6), k=60)]
    ]
    pair_counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    basket_items_df = make_df(
        spark,
        "basket int, item int",
        [(n, item) for n, items in enumerate(baskets) for item in items],
    )
    expected = [
        (*pair, count) for pair, count in pair_counts.items() if count >= min_support
    ]
    assert_same_rows(frequent_pairs(basket_items_df, min_support, large), expected)


def test_full_catalogue_basket_does_not_cause_pair_explosion(spark):
    """Enumerating every pair in this basket would produce 20 billion rows."""
    large_basket_df = spark.range(200_000).select(
        lit(0).cast("long").alias("basket"), col("id").alias("item")
    )
    small_baskets_df = spark.range(400_000).selectExpr(
        "1 + id div 2 AS basket", "id % 200000 AS item"
    )
    assert (
        frequent_pairs(large_basket_df.union(small_baskets_df), min_support=3)
        .filter("b = a + 1 AND shared = 3")
        .count()
        == 100_000
    )


def test_bitmap_prefilter_keeps_all_matches_with_few_false_positives(spark):
    keys_df = spark.range(-5_000, 5_000, 7)
    retained_ids = {
        row.id
        for row in prefilter_by_bitmap(
            spark.range(-5_000, 95_000), keys_df, "id"
        ).collect()
    }
    assert (
        retained_ids >= set(range(-5_000, 5_000, 7))
        and len(retained_ids) < keys_df.count() + 20
    )
