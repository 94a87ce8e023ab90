"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from starloom.operators.joins import lookup_join
from starloom.sources.scratch import materialise_to_parquet


def connected_components_by_link(
    memberships: DataFrame, node: str, link: str
) -> DataFrame:
    """Label nodes that are transitively connected through shared `link` values.

    Returns `node` and `component`, the id of an arbitrary node in the component. Nodes that share no link with
    another node are omitted. Each link connects its nodes to the one with the minimum id, producing one edge
    per node rather than one per pair.
    """
    shared_links = (
        memberships.groupBy(link)
        .agg(F.min(node).alias("b"), F.max(node).alias("_highest"))
        .filter(col("b") != col("_highest"))
    )
    edges = lookup_join(memberships, shared_links, [link], "inner").select(
        col(node).alias("a"), "b"
    )
    return connected_components(edges).withColumnRenamed("node", node)


def min_node_per_component(edges: DataFrame) -> DataFrame:
    """Map each `node` of the edges (a, b) to the `smallest` node in its component, ignoring self-loops."""
    labels = materialise_to_parquet(connected_components(edges), "components")
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    return lookup_join(labels, min_nodes, ["component"], "inner").select(
        "node", "smallest"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected edges (a, b) with its `component`, ignoring self-loops.

    Each iteration merges every node into a neighbour, and two iterations shrink the graph by a constant factor
    in expectation. The iteration count is therefore logarithmic in the size of the largest component, and the
    total work is a small multiple of the first iteration's.
    """
    merge_maps: list[DataFrame] = []
    edges = _canonicalise_edges(edges)
    while not edges.isEmpty():
        merge_map = materialise_to_parquet(
            _choose_merge_targets(edges, seed=len(merge_maps)), "merges"
        )
        merge_maps.append(merge_map)
        edges = _canonicalise_edges(
            _remap_nodes(_remap_nodes(edges, "a", merge_map), "b", merge_map)
        )

    labels = edges.toDF("node", "target")
    for merge_map in reversed(merge_maps):
        labels = _remap_nodes(merge_map, "target", labels)
    return labels.withColumnRenamed("target", "component")


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Point each node at its lowest-ranked neighbour (or itself) in a random order, and follow two hops.

    Even seeds rank by node id instead. This contracts a star graph centred on its minimum node, the typical shape
    of a duplicate cluster, in a single iteration.
    """
    a, b = col("a"), col("b")

    def rank(node):
        return xxhash64(lit(seed), node) if seed % 2 else node

    candidates = edges.select(
        explode(array(a, b)).alias("node"),
        when(rank(a) < rank(b), a).otherwise(b).alias("target"),
    )
    targets = candidates.groupBy("node").agg(
        min_by("target", rank("target")).alias("target")
    )
    return _remap_nodes(targets, "target", targets)


def _remap_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in `column` with its target in `mapping`, leaving unmapped nodes unchanged."""
    joined = lookup_join(
        df,
        mapping.select(col("node").alias(column), col("target").alias("_to")),
        [column],
    )
    return joined.withColumn(column, coalesce("_to", column)).drop("_to")


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return materialise_to_parquet(
        non_loop_edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct(),
        "edges",
    )
