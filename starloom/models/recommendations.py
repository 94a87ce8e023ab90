"""Product recommendations from customer clusters, found by label propagation on the customer-product graph.

Every step is linear in the number of purchases: there is no product self-join or customer-product cross join.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    log,
    sequence,
)

from starloom.facts.star import get_dated_sales
from starloom.model import CUSTOMER, PRODUCT, Star
from starloom.operators.joins import lookup_join
from starloom.operators.keys import assign_sequential_keys
from starloom.operators.ordering import SkewAwareWindow, sum_before
from starloom.operators.picks import last_per_key, union_by_name, top_n_per_key
from starloom.sources.scratch import checkpoint


def recommend_products(
    star: Star, cutoff: date, top_n: int = 10, iterations: int = 2
) -> DataFrame:
    """Recommend products that each customer has not bought, ranked by popularity within their cluster.

    Overall best sellers fill any remaining positions. Only purchases before `cutoff` are used.
    """
    sales = get_dated_sales(star, CUSTOMER, PRODUCT).filter(
        col("sale_date") < lit(cutoff)
    )
    purchases = checkpoint(
        sales.groupBy("customer_id", "product_id").agg(count("*").alias("lines"))
    )
    buyer_counts = purchases.groupBy("product_id").agg(count("*").alias("buyers"))
    best_sellers = assign_sequential_keys(
        buyer_counts, "overall_rank", 0, [desc("buyers"), "product_id"]
    )
    # Down-weight popular products, which say little about preference. Integer weights keep sums order-independent.
    idf = ceil(
        1_000
        * log((purchases.select("customer_id").distinct().count() + 1) / col("buyers"))
    )
    purchases = checkpoint(
        lookup_join(purchases, best_sellers, ["product_id"]).withColumn(
            "weight", col("lines") * idf
        )
    )

    clusters = checkpoint(_cluster_by_label_propagation(purchases, iterations))
    candidate_ranks = _generate_candidate_ranks(purchases, clusters, top_n)
    overall_ranking = best_sellers.select(
        col("overall_rank").alias("rank"), "product_id"
    )
    cluster_rankings = _rank_products_by_cluster(purchases, clusters)
    candidates = [
        lookup_join(
            candidate_ranks, cluster_rankings, ["group", "rank"], "inner"
        ).withColumnRenamed("rank", "in_group"),
        lookup_join(
            candidate_ranks, overall_ranking, ["rank"], "inner"
        ).withColumnRenamed("rank", "overall"),
    ]
    unpurchased = (
        union_by_name(candidates)
        .groupBy("customer_id", "product_id")
        .agg(F.min("in_group").alias("in_group"), F.min("overall").alias("overall"))
        .join(purchases, ["customer_id", "product_id"], "left_anti")
    )
    recommendations = top_n_per_key(
        unpurchased, ["customer_id"], [asc_nulls_last("in_group"), "overall"], top_n
    )
    return recommendations.select("customer_id", "place", "product_id")


def _cluster_by_label_propagation(purchases: DataFrame, iterations: int) -> DataFrame:
    """Cluster customers by label propagation, starting with one label per product.

    Customers and products alternately adopt the label with the highest total weight among their neighbours.
    """

    def select_top_label(
        labelled_edges: DataFrame, node_col: str, weight_col: str
    ) -> DataFrame:
        label_weights = labelled_edges.groupBy(node_col, "group").agg(
            F.sum(weight_col).alias("total")
        )
        return last_per_key(label_weights, [node_col], ["total", "group"]).drop("total")

    customers = select_top_label(
        purchases.withColumn("group", col("product_id")), "customer_id", "weight"
    )
    for _ in range(iterations):
        products = select_top_label(
            lookup_join(purchases, customers, ["customer_id"]), "product_id", "lines"
        )
        customers = select_top_label(
            lookup_join(purchases, products, ["product_id"]), "customer_id", "weight"
        )
    return customers


def _rank_products_by_cluster(purchases: DataFrame, clusters: DataFrame) -> DataFrame:
    """Rank products within each cluster by descending buyer count, starting at 1."""
    popularity = checkpoint(
        lookup_join(purchases, clusters, ["customer_id"])
        .groupBy("group", "product_id", "overall_rank")
        .agg((-count("*")).alias("most_first"))
    )
    ranked = SkewAwareWindow(
        ["group"], ["most_first", "overall_rank"], like=popularity
    ).scan(popularity, above=sum_before(lit(1)))
    return ranked.select("group", (col("above") + 1).alias("rank"), "product_id")


def _generate_candidate_ranks(
    purchases: DataFrame, clusters: DataFrame, top_n: int
) -> DataFrame:
    """Generate ranks 1 to top_n + k for a customer who bought k products, so enough remain after excluding those."""
    numbered = SkewAwareWindow(["customer_id"], ["product_id"], like=purchases).scan(
        purchases, earlier=sum_before(lit(1))
    )
    extra_ranks = numbered.select(
        "customer_id", (col("earlier") + top_n + 1).alias("rank")
    )
    base_ranks = clusters.withColumn("rank", explode(sequence(lit(1), lit(top_n))))
    return checkpoint(
        base_ranks.unionByName(lookup_join(extra_ranks, clusters, ["customer_id"]))
    )
