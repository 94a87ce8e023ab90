"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, SIGIR 2008), implemented with native Spark SQL expressions.

Stop words are frequent in prose but rare in menus and ads, so they serve as anchors. A spot signature is an anchor
plus the chain of content words after it, and a text's fingerprint is its set of signatures. Sets of very different
sizes cannot be similar, so they are partitioned by size and only compared within the same or adjacent partitions.
"""

from collections.abc import Callable, Sequence
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    bit_count,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    first,
    floor,
    get,
    getbit,
    greatest,
    least,
    lit,
    lower,
    lpad,
    md5,
    row_number,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from starloom.llm.tasks import save, unused_column_name
from starloom.operators.components import min_node_per_component
from starloom.operators.joins import lookup_join

# Articles, auxiliaries, conjunctions and prepositions of English, French, German and Spanish.
COMMON_WORDS = tuple(
    """a an and are as at be by for from have in is it of on or that the this to was with
    au dans de des du en est et la le les pas pour que qui sur un une
    auf das dem den der die ein eine für im ist mit nicht und von zu
    con del el es las los no para por se una y""".split()
)

_FLOAT_TOLERANCE = 1e-9
_PARITY_COLUMNS = ("low_parities", "high_parities")


def spot_signatures(
    text: Column,
    anchors: Sequence[str] = COMMON_WORDS,
    chain: int = 3,
    distance: int = 1,
) -> Column:
    """Return the distinct spot signatures of the full text as 64-bit hashes in ascending order.

    Words are lowercased runs of letters and digits. A signature is an anchor plus the next `chain` content words,
    spaced `distance` apart and truncated at the end of the text. Only the last of consecutive anchors is used. The
    start of the text also acts as an anchor, as does every word if the text contains no anchors. Null texts and
    texts without words have no signatures.
    """
    tokens = split(lower(coalesce(text, lit(""))), r"[^\p{L}\p{M}\p{N}]+")

    def build_signatures(words: Column) -> Column:
        positions = transform(
            words, lambda word, position: when(~word.isin(*anchors), position)
        )
        return _evaluate_once(
            array_compact(positions),
            lambda content_positions: hash_chains(words, content_positions),
        )

    def hash_chains(words: Column, content_positions: Column) -> Column:
        has_no_anchor = F.size(content_positions) == F.size(words)

        def hash_chain(position: Column, rank: Column) -> Column:
            follows_anchor = (
                (rank == 0)
                | (get(content_positions, rank - 1) != position - 1)
                | has_no_anchor
            )
            chain_words = [
                get(words, get(content_positions, rank + i * distance))
                for i in range(chain)
            ]
            return when(
                follows_anchor,
                xxhash64(coalesce(get(words, position - 1), lit("")), *chain_words),
            )

        has_only_anchors = (F.size(content_positions) == 0) & (F.size(words) > 0)
        return when(has_only_anchors, array(xxhash64(words))).otherwise(
            transform(content_positions, hash_chain)
        )

    return sort_array(
        array_compact(
            array_distinct(_evaluate_once(array_remove(tokens, ""), build_signatures))
        )
    )


def fingerprint(signatures: Column) -> Column:
    """Concatenate signatures as 16 hex digits each. Equal texts have equal fingerprints; an empty array gives ""."""
    return array_join(
        transform(signatures, lambda signature: lpad(F.hex(signature), 16, "0")), ""
    )


def length_partition(size: Column, threshold: float) -> Column:
    """Bucket set sizes so that sets with Jaccard similarity of at least `threshold` are at most one partition apart."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return floor(F.log(greatest(size, lit(1))) / (log(1 / threshold) + 1e-6))


def pruned_jaccard(left: Column, right: Column, threshold: float) -> Column:
    """Return the Jaccard similarity of two signature sets.

    Returns 0 without computing the intersection if the set sizes rule out `threshold`, and 1 if both sets are empty.
    """
    min_size = least(F.size(left), F.size(right))
    max_size = greatest(F.size(left), F.size(right))
    within_one_partition = (
        length_partition(max_size, threshold) - length_partition(min_size, threshold)
        <= 1
    )
    jaccard = _evaluate_once(
        F.size(array_intersect(left, right)),
        lambda overlap: overlap / (min_size + max_size - overlap),
    )
    return (
        when(max_size == 0, 1.0)
        .when(
            within_one_partition
            & (min_size >= max_size * (threshold - _FLOAT_TOLERANCE)),
            jaccard,
        )
        .otherwise(0.0)
    )


def with_fingerprints(
    docs: DataFrame, anchors: Sequence[str] = COMMON_WORDS
) -> DataFrame:
    """Add `signatures` and `fingerprint` columns computed from the full text. Both are empty for null or empty text.

    Duplicate rows get the same result, and empty input gives empty output.
    Existing columns are preserved unless an output column has the same name.
    """
    signatures_df = docs.withColumn("signatures", spot_signatures(col("text"), anchors))
    return signatures_df.withColumn("fingerprint", fingerprint(col("signatures")))


def compare_fingerprints(
    df: DataFrame,
    other_cols: Sequence[str],
    min_likeness: float,
    anchors: Sequence[str] = COMMON_WORDS,
) -> DataFrame:
    """Compare each row's full `text` with the texts in `other_cols`, such as earlier revisions.

    Adds `fingerprint`, `n_signatures` and `length_partition`. For each compared column, also adds `<name>_fingerprint`
    and `near_<name>`, its `pruned_jaccard` similarity to `text` at threshold `min_likeness`. Null texts are treated as
    empty, and two texts without words are considered equal.

    Rows are processed independently, so duplicate rows get the same result and empty input gives empty output.
    Existing columns are preserved unless an output column has the same name.
    """
    temp_col = unused_column_name(df)
    signature_sets = struct(
        *[
            spot_signatures(col(name), anchors).alias(name)
            for name in ("text", *other_cols)
        ]
    )
    text_signatures = col(temp_col)["text"]
    output_cols = {
        "fingerprint": fingerprint(text_signatures),
        "n_signatures": F.size(text_signatures).cast("long"),
        "length_partition": length_partition(F.size(text_signatures), min_likeness),
    }
    for name in other_cols:
        output_cols[f"{name}_fingerprint"] = fingerprint(col(temp_col)[name])
        output_cols[f"near_{name}"] = pruned_jaccard(
            text_signatures, col(temp_col)[name], min_likeness
        )
    return (
        df.withColumn(temp_col, signature_sets).withColumns(output_cols).drop(temp_col)
    )


def fingerprint_classes(
    docs: DataFrame, threshold: float = 0.8, anchors: Sequence[str] = COMMON_WORDS
) -> DataFrame:
    """Cluster near-duplicate documents, returning doc_id, n_signatures and class_id for each input row.

    Documents with Jaccard similarity of at least `threshold` share an edge, and class_id is the smallest doc_id in
    the connected component.

    The result is exact. Identical signature sets are deduplicated first. The sets in each index cell are then compared
    with the cell's most representative set (its leader), which clusters large groups of near duplicates with one
    comparison per set. Only sets that are still in different clusters are compared pairwise.

    Texts without signatures have no edges, and a null doc_id has no cluster. Rows that share a doc_id are treated as
    one document with the edges of all its texts. Empty input gives empty output, and other columns are ignored.
    """
    signatures_df = save(
        docs.select(
            "doc_id", spot_signatures(col("text"), anchors).alias("signatures")
        ),
        "signatures",
    )
    valid_df = signatures_df.filter(
        col("doc_id").isNotNull() & (F.size("signatures") > 0)
    )
    hashed_df = valid_df.withColumn("set", unhex(md5(col("signatures").cast("string"))))
    signature_sets = save(
        hashed_df.groupBy("set").agg(
            F.min("doc_id").alias("id"), first("signatures").alias("items")
        ),
        "sets",
    )
    duplicate_edges = (
        lookup_join(hashed_df, signature_sets.select("set", "id"), ["set"], "inner")
        .select("doc_id", "id")
        .toDF("a", "b")
    )
    index = save(_build_pruned_index(signature_sets, threshold), "index")

    leaders = index.groupBy("cell").agg(
        F.max(struct(col("left") / col("size"), "id"))["id"].alias("leader")
    )
    index_with_leaders = lookup_join(index, leaders, ["cell"], "inner")
    edges = save(
        duplicate_edges.union(
            _verify_candidate_pairs(
                index_with_leaders.select("id", "leader"), signature_sets, threshold
            )
        ),
        "links",
    )
    clusters = save(min_node_per_component(edges), "classes")

    clustered_index = save(
        _with_cluster_id(
            _with_cluster_id(index_with_leaders, "id", clusters), "leader", clusters
        ),
        "placed",
    )
    unmatched_df = clustered_index.filter(col("id_class") != col("leader_class")).alias(
        "x"
    )
    hamming_distance = sum(
        bit_count(col(f"x.{name}").bitwiseXOR(col(f"y.{name}")))
        for name in _PARITY_COLUMNS
    )
    max_overlap = least(
        "x.left", "y.left", (col("x.size") + col("y.size") - hamming_distance) / 2
    )
    is_candidate = (col("x.id_class") != col("y.id_class")) & (
        max_overlap
        >= (col("x.size") + col("y.size") - max_overlap)
        * (threshold - _FLOAT_TOLERANCE)
    )
    candidate_pairs = (
        unmatched_df.join(clustered_index.alias("y"), "cell")
        .filter(is_candidate)
        .select("x.id", "y.id")
    )
    clusters = min_node_per_component(
        clusters.toDF("a", "b").union(
            _verify_candidate_pairs(candidate_pairs, signature_sets, threshold)
        )
    )
    result_df = _with_cluster_id(
        signatures_df.select("doc_id", F.size("signatures").cast("long")),
        "doc_id",
        clusters,
    )
    return result_df.toDF("doc_id", "n_signatures", "class_id")


def _evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, regardless of how many times `body` references it."""
    return transform(array(value), body)[0]


def _build_pruned_index(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Build an inverted index (cell, id, size, left, parities) in which any two sets meeting `threshold` share a cell.

    A cell is a (signature, length partition) key, and each set is indexed in its own partition and the next. With
    signatures ordered rarest first, two sets share at most the `left` signatures remaining from their first common
    one. A set therefore only needs indexing under its rarest signatures (prefix filtering), excluding those unique
    to it. The parity bits record whether the signature count in each of 128 bins is odd. Each bit that differs
    between two sets implies at least one signature they do not share.
    """

    def compute_parities(half: int) -> Column:
        half_signatures = F.filter(
            "items", lambda signature: getbit(signature, lit(6)) == half
        )
        one = lit(1).cast("long")
        bits = transform(
            half_signatures,
            lambda signature: call_function(
                "shiftleft", one, signature.bitwiseAND(63).cast("int")
            ),
        )
        return aggregate(bits, one - 1, lambda acc, bit: acc.bitwiseXOR(bit))

    summary_cols = {"set": xxhash64("set"), "size": F.size("items")} | dict(
        zip(_PARITY_COLUMNS, map(compute_parities, (0, 1)))
    )
    entries = signature_sets.withColumns(summary_cols).select(
        "id", *summary_cols, explode("items")
    )
    shared_signatures = entries.groupBy("col").count().filter(col("count") > 1)
    num_remaining = row_number().over(
        Window.partitionBy("id", "set").orderBy(desc("count"), "col")
    )
    ranked_df = lookup_join(entries, shared_signatures, ["col"], "inner").withColumn(
        "left", num_remaining
    )
    prefix_df = ranked_df.filter(
        col("left") >= col("size") * (threshold - _FLOAT_TOLERANCE)
    )
    partition = length_partition(col("size"), threshold)
    cells = array(xxhash64("col", partition), xxhash64("col", partition + 1))
    return prefix_df.select(
        explode(cells).alias("cell"), "id", "size", "left", *_PARITY_COLUMNS
    )


def _verify_candidate_pairs(
    pairs: DataFrame, signature_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the distinct id pairs (a, b) whose signature sets have Jaccard similarity of at least `threshold`."""
    pairs = pairs.toDF("a", "b").filter(col("a") != col("b"))
    pairs = pairs.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs,
            signature_sets.select("id", "items").toDF(side, f"{side}_items"),
            [side],
            "inner",
        )
    return pairs.filter(
        pruned_jaccard(col("a_items"), col("b_items"), threshold) >= threshold
    ).select("a", "b")


def _with_cluster_id(df: DataFrame, id_col: str, clusters: DataFrame) -> DataFrame:
    cluster_col = f"{id_col}_class"
    return lookup_join(df, clusters.toDF(id_col, cluster_col), [id_col]).withColumn(
        cluster_col, coalesce(cluster_col, id_col)
    )
