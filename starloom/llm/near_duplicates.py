"""Near-duplicate detection with a Chosen Path set similarity join (based on Christiani, Pagh and Sivertsen, ICDE 2018).

Identical shingle sets are deduplicated first, and each set gets a sketch of MinHash tokens. Each of several
independent trees recursively partitions the sets by a token chosen per node, until the nodes are small enough for
all-pairs comparison. Sketches only prune candidate pairs; matches are verified on the full shingle sets.

A large node may be a dense cluster of near duplicates, which branching splits only slowly. Its members are therefore
compared with the most central member and branch on a token that differs from that centre. Two sets that share no
such difference are each at least as similar to the centre as to each other, so they are connected through it.
Two sets that share only a few differences would rarely branch on the same one. So at the first branching, which all
trees share, members of a dense cluster branch on every token that differs from the cluster's majority sketch.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil, comb, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    first,
    flatten,
    pmod,
    struct,
    when,
    xxhash64,
)

from starloom.llm.arrays import (
    lengths_to_bounds,
    mix64,
    parent_indices,
    find_run_bounds,
    label_connected_components,
    count_unique_values,
    slice_bounds_by_weight,
    rolling_hashes,
)
from starloom.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    map_groups,
    map_chunks,
    save,
    sanitize_text,
)
from starloom.llm.words import Words, to_binary_array, get_bytes_and_bounds
from starloom.operators.components import min_node_per_component
from starloom.operators.joins import lookup_join, prefilter_by_bitmap
from starloom.operators.picks import union_by_name

# A sketch consists of 16-bit MinHash tokens followed by the parity of the shingle count in each hash bin.
_SKETCH_TOKENS = 128
_PARITY_BINS = 512
_SKETCH_BYTES = 2 * _SKETCH_TOKENS + _PARITY_BINS // 8
# The number of trees is chosen for pairs that are compared at this depth. Nearly all are compared at depth 1.
_PLANNED_DEPTH = 3
_MATRIX_CELLS = 4 << 20


@dataclass(frozen=True)
class ChosenPathSearch:
    """Parameters for matching texts whose `shingle_words`-word shingles have a Jaccard similarity of at least `percent`.

    `recall` is the target probability of finding a pair exactly at the threshold. Nodes of up to `leaf_size` sets
    are compared exhaustively.
    """

    percent: int = 80
    shingle_words: int = 5
    recall: float = 0.9999
    leaf_size: int = 200

    def __post_init__(self):
        if not (
            0 < self.percent <= 100
            and 0 < self.recall < 1
            and self.shingle_words > 0
            and self.leaf_size > 1
        ):
            raise ValueError(f"parameters out of range: {self}")

    @property
    def trees(self) -> int:
        miss_probability = 1 - (self.percent / 100) ** _PLANNED_DEPTH
        return (
            ceil(log(1 - self.recall) / log(miss_probability))
            if miss_probability
            else 1
        )

    @property
    def min_agreement(self) -> int:
        """Minimum number of matching sketch tokens for a pair to be verified, chosen to keep false negatives rare."""
        threshold = self.percent / 100
        false_negative_rate = 0.0
        for n_matches in range(_SKETCH_TOKENS):
            false_negative_rate += (
                comb(_SKETCH_TOKENS, n_matches)
                * threshold**n_matches
                * (1 - threshold) ** (_SKETCH_TOKENS - n_matches)
            )
            if false_negative_rate > (1 - self.recall) / 10:
                return n_matches
        return _SKETCH_TOKENS


def near_duplicate_classes(
    docs: DataFrame, search: ChosenPathSearch = ChosenPathSearch()
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns doc_id, n_shingles, component_id (the component's smallest doc_id) and kept (whether doc_id equals
    component_id) for each input row.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle is treated as a single
    shingle. Shingles are compared by 64-bit hashes, and the similarity threshold is inclusive.

    Null or blank texts never match. Rows with the same doc_id are treated as one document with the matches of all
    its texts. A row with a null doc_id has no component and is kept. Empty input gives empty output.
    Texts are never truncated, and other columns are ignored.
    """
    schema = "doc_id long, n_shingles long, shingle_set binary, roots array<long>, sketch binary"
    texts = docs.select(col("doc_id").cast("long"), "text")
    sketches = save(
        map_chunks(
            texts.withColumn("text", sanitize_text()),
            partial(_compute_sketches, search),
            schema,
        ),
        "sketches",
    )
    valid_sketches = sketches.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )
    agg_exprs = [
        F.min("doc_id").alias("member"),
        count("*").alias("copies"),
        first("roots"),
        first("sketch"),
    ]
    grouped = valid_sketches.groupBy("shingle_set").agg(*agg_exprs)
    sets = save(
        grouped.toDF("shingle_set", "member", "copies", "roots", "sketch"), "sets"
    )

    candidates = save(_find_candidate_groups(sets, search), "candidates")
    prefiltered_texts = prefilter_by_bitmap(texts, candidates, "doc_id")
    candidate_texts = prefiltered_texts.join(
        candidates.hint("merge"), "doc_id"
    ).withColumn("text", sanitize_text())
    verified_edges = map_groups(
        candidate_texts,
        "group",
        partial(_verify_candidate_groups, search),
        "a long, b long",
    )
    exact_matches = lookup_join(
        valid_sketches,
        sets.filter(col("copies") > 1).select("shingle_set", "member"),
        ["shingle_set"],
        "inner",
    )
    edges = save(
        verified_edges.union(exact_matches.select("doc_id", "member")), "links"
    )
    components = min_node_per_component(edges).toDF("doc_id", "component_id")
    labelled = sketches.join(components, "doc_id", "left").withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )
    is_representative = col("doc_id").eqNullSafe(col("component_id"))
    return labelled.select(
        "doc_id", "n_shingles", "component_id", is_representative.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, search: ChosenPathSearch = ChosenPathSearch()
) -> DataFrame:
    """Return the rows that `near_duplicate_classes` keeps, with all columns, deduplicated on (doc_id, text)."""
    duplicate_ids = (
        near_duplicate_classes(docs, search).filter(~col("kept")).select("doc_id")
    )
    return docs.join(
        save(duplicate_ids, "dropped"), "doc_id", "left_anti"
    ).dropDuplicates(["doc_id", "text"])


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text in ascending order."""
    sets = []
    for chunk_start, chunk_end in pairwise(
        slice_bounds_by_weight(pc.binary_length(texts).to_numpy(), CHUNK_BYTES)
    ):
        words = Words.between_spaces(pc.ascii_lower(texts[chunk_start:chunk_end]))
        hashes = words.hashes()
        shingles = rolling_hashes(hashes, shingle_words)
        for start, end in pairwise(words.bounds.tolist()):
            if end - start >= shingle_words:
                sets.append(
                    count_unique_values(shingles[start : end - shingle_words + 1])[0]
                )
            else:
                sets.append(rolling_hashes(hashes[start:end], max(end - start, 1)))
    return sets


def _find_candidate_groups(sets: DataFrame, search: ChosenPathSearch) -> DataFrame:
    """Build all trees level by level and return size-limited candidate groups as (group, doc_id) rows."""
    sketches = sets.select("shingle_set", "member", "sketch")
    assignments = sets.select("shingle_set", explode("roots").alias("node"))
    leaf_dfs, centre_pair_dfs = [], []
    while True:
        node_sizes = (
            assignments.groupBy("node")
            .agg(count("*").alias("size"))
            .filter(col("size") > 1)
        )
        nodes = save(
            lookup_join(assignments, node_sizes, ["node"], "inner").join(
                sketches, "shingle_set"
            ),
            "nodes",
        )
        leaf_dfs.append(
            nodes.filter(col("size") <= search.leaf_size).select(
                "node", "member", "sketch"
            )
        )
        large_nodes = nodes.filter(col("size") > search.leaf_size)
        if large_nodes.isEmpty():
            break
        branches = save(
            _branch_large_nodes(large_nodes, search, is_first=not centre_pair_dfs),
            "branches",
        )
        centre_pair_dfs.append(branches.select("leader", "member").dropna())
        child_nodes = branches.groupBy("shingle_set").agg(
            flatten(collect_list("children")).alias("children")
        )
        assignments = child_nodes.select(
            "shingle_set", explode(array_distinct("children")).alias("node")
        )

    cluster_fn = partial(_cluster_leaves, search.min_agreement)
    clusters = map_groups(
        union_by_name(leaf_dfs),
        "node",
        cluster_fn,
        "leader long, member long, leaf long",
    )
    return _build_bounded_groups(
        save(union_by_name([clusters, *centre_pair_dfs]), "clusters"), search.leaf_size
    )


def _build_bounded_groups(candidate_pairs: DataFrame, leaf_size: int) -> DataFrame:
    """Group each `member` with its `leader`: its cluster's representative in a `leaf`, or the centre of a large node.

    Different trees mostly find the same members for a leader, so these are merged into one group if there are few.
    Otherwise each leaf remains a separate group, and the members paired with a centre are split by salting.
    """
    sizes = candidate_pairs.groupBy("leader").agg(
        count_distinct("member").alias("size")
    )
    pairs_with_size = lookup_join(
        candidate_pairs, sizes.filter(col("size") > 2 * leaf_size), ["leader"]
    )
    subgroup_key = when(
        col("size").isNotNull(), coalesce("leaf", _salt_for_key("leader", leaf_size))
    )
    groups = pairs_with_size.groupBy("leader", subgroup_key.alias("part")).agg(
        collect_set("member").alias("members")
    )
    members = explode(array_union("members", array("leader")))
    return groups.select(
        xxhash64("leader", "part").alias("group"), members.alias("doc_id")
    )


def _salt_for_key(key: str, bucket_size: int) -> Column:
    """Return a salt that splits a key's `size` members into buckets of about `bucket_size`."""
    return pmod(xxhash64(key, "member"), F.ceil(col("size") / bucket_size))


def _branch_large_nodes(
    large_nodes: DataFrame, search: ChosenPathSearch, is_first: bool
) -> DataFrame:
    """Compute each member's child nodes, and set `leader` to its node's centre if the two are a candidate pair."""
    salted = large_nodes.withColumn(
        "part", xxhash64("node", _salt_for_key("node", search.leaf_size))
    ).drop("shingle_set", "size")
    schema = (
        "node long, merit double, leader long, leader_sketch binary, majority binary"
    )
    best_candidate = F.max(
        struct("merit", "leader", "leader_sketch", "majority")
    ).alias("centre")
    centres = (
        map_groups(salted, "part", _select_centre_candidates, schema)
        .groupBy("node")
        .agg(best_candidate)
        .select("node", "centre.*")
    )
    with_centres = lookup_join(large_nodes, centres, ["node"], "inner")
    return map_chunks(
        with_centres.select(
            "shingle_set",
            "node",
            "member",
            "sketch",
            "leader",
            "leader_sketch",
            "majority",
        ),
        partial(_assign_child_nodes, search.min_agreement, is_first),
        "shingle_set binary, children array<long>, leader long, member long",
    )


def _compute_sketches(
    search: ChosenPathSearch, ids: pa.Array, texts: pa.Array
) -> Columns:
    """Compute each text's sketch and root nodes. Roots use full MinHash values; deeper nodes and comparisons use 16 bits."""
    sets = compute_shingle_sets(texts, search.shingle_words)
    sizes = np.array([len(shingles) for shingles in sets])
    shingles = np.concatenate(sets)
    is_nonempty = sizes > 0
    starts = lengths_to_bounds(sizes[is_nonempty])[:-1]
    high_bits = (shingles >> 32).astype(np.uint32)
    permutations = mix64(np.arange(search.trees + _SKETCH_TOKENS)) | 1

    roots = np.zeros((len(sets), search.trees), np.uint64)
    sketches = np.zeros((len(sets), _SKETCH_TOKENS), np.uint16)
    for tree, multiplier in enumerate(permutations[_SKETCH_TOKENS:]):
        roots[is_nonempty, tree] = (
            mix64(np.minimum.reduceat(shingles * multiplier, starts)) ^ multiplier
        )
    for position, multiplier in enumerate(
        permutations[:_SKETCH_TOKENS].astype(np.uint32)
    ):
        sketches[is_nonempty, position] = np.minimum.reduceat(
            high_bits * multiplier, starts
        )
    bins = parent_indices(sizes) * _PARITY_BINS + (shingles % _PARITY_BINS).view(
        np.int64
    )
    parities = np.packbits(
        np.bincount(bins, minlength=len(sets) * _PARITY_BINS).reshape(len(sets), -1)
        & 1,
        axis=1,
    )
    row_bounds = np.arange(len(sets) + 1)
    return {
        "doc_id": ids,
        "n_shingles": sizes,
        "shingle_set": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
        "roots": pa.ListArray.from_arrays(
            row_bounds * search.trees, roots.view(np.int64).ravel()
        ),
        "sketch": to_binary_array(
            np.hstack([sketches.view(np.uint8), parities]).ravel(),
            row_bounds * _SKETCH_BYTES,
        ),
    }


def _unpack_sketch_tokens(sketches: pa.Array) -> np.ndarray:
    return (
        get_bytes_and_bounds(sketches)[0]
        .view(np.uint16)
        .reshape(len(sketches), -1)[:, :_SKETCH_TOKENS]
    )


def _unpack_sketch_parities(sketches: pa.Array) -> np.ndarray:
    return np.unpackbits(
        get_bytes_and_bounds(sketches)[0].reshape(len(sketches), -1)[
            :, 2 * _SKETCH_TOKENS :
        ],
        axis=1,
    )


def _select_centre_candidates(
    members: pa.RecordBatch, part_bounds: np.ndarray
) -> Iterator[Columns]:
    """Select the member of each salt bucket that is closest to the bucket's majority sketch.

    Parity bits estimate small set differences almost exactly (Mitzenmacher, Pagh and Pham, 2014). For larger
    differences, members are ranked by MinHash token agreement.
    """
    tokens = _unpack_sketch_tokens(members["sketch"])
    parities = _unpack_sketch_parities(members["sketch"])
    scores = np.zeros(len(members))
    best_indices, majorities = [], []
    for start, end in pairwise(part_bounds):
        majority = np.sort(tokens[start:end], axis=0)[(end - start) // 2]
        hamming_distances = (
            parities[start:end] != (parities[start:end].mean(axis=0) > 0.5)
        ).sum(axis=1)
        scores[start:end] = (tokens[start:end] == majority).mean(axis=1) - np.minimum(
            hamming_distances, _PARITY_BINS // 3
        )
        best_indices.append(start + scores[start:end].argmax())
        majorities.append(majority.tobytes())
    candidates = members.take(best_indices)
    yield {
        "node": candidates["node"],
        "merit": scores[best_indices],
        "leader": candidates["member"],
        "leader_sketch": candidates["sketch"],
        "majority": majorities,
    }


def _assign_child_nodes(
    min_agreement: int,
    is_first: bool,
    sets: pa.Array,
    nodes: pa.Array,
    members: pa.Array,
    sketches: pa.Array,
    centres: pa.Array,
    centre_sketches: pa.Array,
    majorities: pa.Array,
) -> Columns:
    """Assign each member to a child by its first token that differs from the centre, in a per-node random order."""
    tokens = _unpack_sketch_tokens(sketches)
    majority = _unpack_sketch_tokens(majorities)
    positions = np.arange(_SKETCH_TOKENS, dtype=np.uint64)
    mismatches = tokens != _unpack_sketch_tokens(centre_sketches)
    is_near_centre = _SKETCH_TOKENS - mismatches.sum(axis=1) >= min_agreement
    path_hashes = mix64(mix64(nodes.to_numpy())[:, None] + positions)
    branch_mask = mismatches & (
        positions == ((path_hashes | 1) * mismatches).argmax(axis=1)[:, None]
    )
    if is_first:
        branch_mask |= is_near_centre[:, None] & (tokens != majority)
        # A dense cluster has the same majority sketch in every tree, so its members' paths coincide across trees.
        path_hashes = mix64(positions << 16 | majority)
    children = mix64(path_hashes[branch_mask] + tokens[branch_mask]).view(np.int64)
    return {
        "shingle_set": sets,
        "children": pa.ListArray.from_arrays(
            lengths_to_bounds(branch_mask.sum(axis=1)), children
        ),
        "leader": pa.array(centres.to_numpy(), mask=~is_near_centre),
        "member": members,
    }


def _cluster_leaves(
    min_agreement: int, members: pa.RecordBatch, leaf_bounds: np.ndarray
) -> Iterator[Columns]:
    """Cluster each leaf by pairwise sketch comparison. The smallest ID in each connected component is its `leader`."""
    tokens = _unpack_sketch_tokens(members["sketch"])
    ids = members["member"].to_numpy()
    leaders = ids.copy()
    for start, end in pairwise(leaf_bounds.tolist()):
        leaf_indices = start + np.argsort(ids[start:end])
        is_candidate_pair = (tokens[leaf_indices, None] == tokens[leaf_indices]).sum(
            axis=2, dtype=np.uint8
        ) >= min_agreement
        if np.count_nonzero(is_candidate_pair) > len(leaf_indices):
            leaders[leaf_indices] = ids[
                leaf_indices[label_connected_components(is_candidate_pair)]
            ]
    is_non_leader = leaders != ids
    yield {
        "leader": leaders[is_non_leader],
        "member": ids[is_non_leader],
        "leaf": members["node"].filter(is_non_leader),
    }


def _verify_candidate_groups(
    search: ChosenPathSearch, members: pa.RecordBatch, group_bounds: np.ndarray
) -> Iterator[Columns]:
    """Verify each group by exact Jaccard similarity. Yields one edge per duplicate rather than one per pair."""
    sets = compute_shingle_sets(members["text"], search.shingle_words)
    ids = members["doc_id"].to_numpy()
    component_ids = ids.copy()
    for start, end in pairwise(group_bounds.tolist()):
        sizes = np.array([len(shingles) for shingles in sets[start:end]])
        intersection_sizes = _count_shared_shingles(sets[start:end], sizes)
        is_match = (intersection_sizes > 0) & (
            100 * intersection_sizes
            >= search.percent * (sizes[:, None] + sizes - intersection_sizes)
        )
        by_id = np.argsort(ids[start:end])
        component_ids[start + by_id] = ids[
            start + by_id[label_connected_components(is_match[np.ix_(by_id, by_id)])]
        ]
    is_duplicate = component_ids != ids
    yield {"a": ids[is_duplicate], "b": component_ids[is_duplicate]}


def _count_shared_shingles(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose, block by block."""
    shingles = np.concatenate(sets)
    sort_indices = np.argsort(shingles)
    doc_freqs = np.diff(find_run_bounds(shingles[sort_indices]))
    rows = parent_indices(sizes)[sort_indices[np.repeat(doc_freqs > 1, doc_freqs)]]
    columns = parent_indices(doc_freqs[doc_freqs > 1])
    intersection_sizes = np.zeros((len(sets), len(sets)), np.int64)
    block_width = _MATRIX_CELLS // len(sets) + 1
    for start, end in pairwise(find_run_bounds(columns // block_width)):
        incidence = np.zeros(
            (len(sets), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - columns[start]] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    return intersection_sizes
