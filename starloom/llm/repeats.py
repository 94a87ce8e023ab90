"""Cross-document passage deduplication using sharded Aho-Corasick automata.

A window is `width` consecutive words, and its anchor is the minimum hash of its shorter n-grams (a minimizer).
Identical windows have the same anchor, so the anchor serves as the shard key. Consecutive windows usually share
an anchor and are shuffled together as one segment, identified by the digest in the `stretch` column.

1. Count anchors across all documents. A segment whose anchor appears in only one document cannot be a duplicate.
2. In each shard, confirm which passages are duplicated and compile them into an automaton.
3. Scan the segments of all documents with their shard's automaton, which finds every occurrence by exact word
   matching and so determines the first document containing each passage.
4. Remove the occurrences in later documents.

Identical segments are scanned once. Windows with a hot anchor (one shared by very many documents) are sharded by
their own hash instead, so frequent passages do not skew shard sizes.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    inline,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starloom.llm.arrays import (
    lengths_to_bounds,
    parent_indices,
    find_run_bounds,
    slice_bounds_by_weight,
    rolling_hashes,
    rolling_min,
)
from starloom.llm.tasks import (
    Columns,
    with_arrow_columns,
    map_groups,
    map_chunks,
    save,
    unused_column_name,
    sanitize_text,
)
from starloom.llm.words import Words
from starloom.operators.joins import lookup_join

# Bytes of text per automaton. The library searches a node's children linearly, so small automata are fastest.
_SHARD_BYTES = 128 << 10
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_LOCATED_SEGMENT_SCHEMA = f"""stretch binary, first_holder long, hits array<struct<start: long, end: long, first_doc_id: long>>,
    first_loses {_SPANS_TYPE}, others_lose {_SPANS_TYPE}"""


def remove_repeats(
    docs: DataFrame, width: int = 50, max_docs_per_anchor: int = 2_000
) -> DataFrame:
    """Remove from `text` every window of `width` words that also appears in a document with a smaller doc_id.

    Words are split on ASCII whitespace and compared without normalisation. Windows are matched against the input,
    not the deduplicated text. Adds `n_words`, `n_removed` and `removed` (the removed spans as zero-based word
    offsets). Each span is removed with its trailing whitespace, or its leading whitespace at the end of a text.
    `max_docs_per_anchor` affects only the execution plan.

    Null, empty and short texts are unchanged, and empty input gives empty output. Rows with the same doc_id are
    not deduplicated against each other. Rows with a null doc_id are excluded from matching. Long texts are never
    truncated. Other columns are preserved unless an output column has the same name.
    """
    version_col = unused_column_name(docs, "_version")
    spans_col = unused_column_name(docs, "_spans")
    located_df = _locate_segments(docs, width, max_docs_per_anchor)
    spans_to_remove = when(
        col("doc_id") == col("first_holder"), col("first_loses")
    ).otherwise(col("others_lose"))
    removals_df = (
        located_df.select(
            "doc_id",
            col("version").alias(version_col),
            "offset",
            inline(spans_to_remove),
        )
        .groupBy("doc_id", version_col)
        .agg(sort_array(collect_set(struct(*_span_in_document()))).alias(spans_col))
    )
    joined_df = docs.withColumn(version_col, xxhash64("text")).join(
        save(removals_df, "cuts"), ["doc_id", version_col], "left"
    )
    remaining_col = unused_column_name(joined_df, "_rest")
    schema = (
        f"{remaining_col} string, n_words long, n_removed long, removed {_SPANS_TYPE}"
    )
    result_df = with_arrow_columns(
        joined_df,
        partial(_remove_spans, remaining_col),
        schema,
        sanitize_text(),
        spans_col,
    )
    return result_df.withColumn("text", coalesce(remaining_col, "text")).drop(
        version_col, spans_col, remaining_col
    )


def find_repeated_passages(
    docs: DataFrame, width: int = 50, max_docs_per_anchor: int = 2_000
) -> DataFrame:
    """Find every occurrence of a passage of at least `width` words that appears in multiple documents.

    Returns doc_id, start and end (zero-based word offsets), and first_doc_id, the smallest doc_id containing the
    passage. A long passage is reported as several overlapping ones. Edge cases are handled as in `remove_repeats`.
    """
    hits_df = _locate_segments(docs, width, max_docs_per_anchor).select(
        "doc_id", "offset", inline("hits")
    )
    return hits_df.select("doc_id", *_span_in_document(), "first_doc_id")


def _span_in_document() -> list[Column]:
    return [(col("offset") + col(name)).alias(name) for name in ("start", "end")]


def _locate_segments(
    docs: DataFrame, width: int, max_docs_per_anchor: int
) -> DataFrame:
    """Return each candidate segment with its `offset` in the document and its matched passages (`hits`).

    `version` distinguishes different texts with the same doc_id. Hits are also returned as merged spans to remove:
    `first_loses` applies to the first document containing the segment (`first_holder`) and covers passages found
    in even earlier documents, while `others_lose` applies to all other documents containing the segment.
    """
    if width < 1:
        raise ValueError("a window needs at least one word")
    texts_df = docs.select(col("doc_id").cast("long"), "text").filter(
        col("doc_id").isNotNull()
    )
    candidates_df = texts_df.join(
        _find_shared_anchors(texts_df, width, max_docs_per_anchor), "doc_id"
    )
    segments_df = save(
        map_chunks(
            candidates_df.select(
                "doc_id", xxhash64("text"), sanitize_text(), "anchors", "crowded"
            ),
            partial(_split_into_segments, width),
            "doc_id long, version long, offset long, shard_key long, stretch binary, words binary",
        ),
        "stretches",
    )
    distinct_df = segments_df.groupBy("shard_key", "stretch").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.max("words").alias("words"),
    )
    hits_df = save(
        map_groups(
            distinct_df,
            "shard_key",
            partial(_scan_shards, width),
            _LOCATED_SEGMENT_SCHEMA,
        ),
        "hits",
    )
    return lookup_join(segments_df.drop("words"), hits_df, ["stretch"], "inner")


def _find_shared_anchors(
    texts: DataFrame, width: int, max_docs_per_anchor: int
) -> DataFrame:
    """Return the `anchors` each document shares with other documents, and the hot ones among them (`crowded`)."""
    extracted_df = map_chunks(
        texts.select("doc_id", sanitize_text()),
        partial(_list_anchors, width),
        "doc_id long, anchor long",
    )
    anchors_df = save(extracted_df, "anchors")
    shared_df = anchors_df.groupBy("anchor").count().filter(col("count") > 1)
    hot_anchor = when(col("count") > max_docs_per_anchor, col("anchor"))
    agg_exprs = collect_set("anchor").alias("anchors"), collect_set(hot_anchor).alias(
        "crowded"
    )
    return save(
        lookup_join(anchors_df, shared_df, ["anchor"], "inner")
        .groupBy("doc_id")
        .agg(*agg_exprs),
        "shared-anchors",
    )


def _compute_anchors(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute the anchor of the window starting at each word.

    N-grams a third of the window long rarely match by chance, and their minimum seldom changes between windows.
    """
    ngram_size = max(width // 3, 1)
    return rolling_min(
        rolling_hashes(word_hashes, ngram_size), width - ngram_size + 1
    ).view(np.int64)


def _list_anchors(width: int, ids: pa.Array, texts: pa.Array) -> Columns:
    words = Words.between_spaces(texts)
    windows, counts = words.windows(width)
    anchors = _compute_anchors(words.hashes(), width)[windows]
    text_idx = parent_indices(counts)
    run_starts = find_run_bounds(anchors, text_idx)[:-1]
    run_starts = run_starts[np.lexsort((anchors[run_starts], text_idx[run_starts]))]
    unique_idx = run_starts[
        find_run_bounds(anchors[run_starts], text_idx[run_starts])[:-1]
    ]
    return {"doc_id": ids.take(text_idx[unique_idx]), "anchor": anchors[unique_idx]}


def _split_into_segments(
    width: int,
    ids: pa.Array,
    versions: pa.Array,
    texts: pa.Array,
    shared: pa.Array,
    crowded: pa.Array,
) -> Columns:
    """Group consecutive windows with the same shard key into segments.

    `words` is populated only for the first occurrence of each distinct segment in the chunk.
    """
    words = Words.between_spaces(texts)
    word_hashes, (windows, counts) = words.hashes(), words.windows(width)
    shard_keys = _compute_anchors(word_hashes, width)[windows]
    is_shared = _is_in(shard_keys, shared)
    windows = windows[is_shared]
    shard_keys = shard_keys[is_shared]
    text_idx = parent_indices(counts)[is_shared]
    if len(crowded.flatten()):
        shard_keys = np.where(
            _is_in(shard_keys, crowded),
            rolling_hashes(word_hashes, width).view(np.int64)[windows],
            shard_keys,
        )

    run_bounds = find_run_bounds(
        shard_keys, text_idx, windows - np.arange(len(windows))
    )
    starts = windows[run_bounds[:-1]]
    ends = windows[run_bounds[1:] - 1] + width
    text_idx = text_idx[run_bounds[:-1]]
    data, bounds = words.spaced()
    text_bytes = data.tobytes()
    digests = []
    payloads = []
    seen = set()
    for start, stop in zip(bounds[starts].tolist(), bounds[ends].tolist()):
        segment = text_bytes[start:stop]
        digest = xxhash.xxh3_128_digest(segment)
        digests.append(digest)
        payloads.append(None if digest in seen else segment)
        seen.add(digest)
    return {
        "doc_id": ids.take(text_idx),
        "version": versions.take(text_idx),
        "offset": starts - words.bounds[text_idx],
        "shard_key": shard_keys[run_bounds[:-1]],
        "stretch": digests,
        "words": payloads,
    }


def _is_in(keys: np.ndarray, value_lists: pa.Array) -> np.ndarray:
    run_bounds = find_run_bounds(keys)
    return np.repeat(
        pc.is_in(keys[run_bounds[:-1]], value_lists.flatten()).to_numpy(
            zero_copy_only=False
        ),
        np.diff(run_bounds),
    )


def _scan_shards(
    width: int, stretches: pa.RecordBatch, key_bounds: np.ndarray
) -> Iterator[Columns]:
    bytes_per_key = np.add.reduceat(
        pc.binary_length(stretches["words"]).to_numpy(), key_bounds[:-1]
    )
    for start, end in pairwise(
        key_bounds[slice_bounds_by_weight(bytes_per_key, _SHARD_BYTES)]
    ):
        shard = stretches[start:end]
        words = Words.between_spaces(shard["words"])
        first_doc_ids = shard["first_doc_id"].to_numpy()
        last_doc_ids = shard["last_doc_id"].to_numpy()
        starts, ends = _find_recurring_passages(
            words, width, first_doc_ids, last_doc_ids
        )
        if len(starts):
            yield {
                "stretch": shard["stretch"],
                "first_holder": first_doc_ids,
                **_locate_passages(words, starts, ends, first_doc_ids),
            }


def _find_recurring_passages(
    words: Words, width: int, first_doc_ids: np.ndarray, last_doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one occurrence of each maximal cross-document passage whose windows always occur together.

    Every occurrence of a duplicated window therefore falls within exactly one of these passages.
    """
    windows, counts = words.windows(width)
    segment_idx = parent_indices(counts)
    window_hashes = rolling_hashes(words.hashes(), width)[windows]
    _, first_seen, hash_ids, frequencies = np.unique(
        window_hashes, return_index=True, return_inverse=True, return_counts=True
    )
    min_doc_ids = first_doc_ids[segment_idx[first_seen]]
    max_doc_ids = last_doc_ids[segment_idx[first_seen]]
    np.minimum.at(min_doc_ids, hash_ids, first_doc_ids[segment_idx])
    np.maximum.at(max_doc_ids, hash_ids, last_doc_ids[segment_idx])

    successors = np.append(
        np.where(segment_idx[1:] == segment_idx[:-1], hash_ids[1:], -1), -1
    )
    first_successors = successors[first_seen]
    has_unique_successor = (first_successors >= 0) & (
        np.bincount(hash_ids, successors == first_successors[hash_ids]) == frequencies
    )
    is_chained = (
        has_unique_successor & (frequencies[first_successors] == frequencies)
    )[hash_ids]
    chain_tails = np.flatnonzero(~is_chained)
    chain_heads = np.append(0, chain_tails[:-1] + 1)
    is_selected = (min_doc_ids < max_doc_ids)[hash_ids[chain_heads]] & (
        first_seen[hash_ids[chain_heads]] == chain_heads
    )
    return windows[chain_heads[is_selected]], windows[chain_tails[is_selected]] + width


def _locate_passages(
    words: Words, starts: np.ndarray, ends: np.ndarray, first_doc_ids: np.ndarray
) -> Columns:
    """Compile the passages into a word-level automaton and return its matches in each segment."""
    # Append a sentinel to each segment so that matches cannot cross segment boundaries.
    word_ids, unique_words = words.interned()
    stream = np.insert(word_ids, words.bounds[1:], len(unique_words))
    stream_bounds = lengths_to_bounds(words.counts + 1)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    for passage_idx, (start, end) in enumerate(zip(starts.tolist(), ends.tolist())):
        automaton.add_word(tuple(word_ids[start:end].tolist()), passage_idx)
    automaton.make_automaton()
    last_pos, passage_idx = np.array(list(automaton.iter(tuple(stream.tolist())))).T

    segment_idx = np.searchsorted(stream_bounds, last_pos, "right") - 1
    min_doc_ids = np.full(len(starts), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, passage_idx, first_doc_ids[segment_idx])
    end = last_pos + 1 - segment_idx
    start = end - (ends - starts)[passage_idx]
    in_earlier_doc = min_doc_ids[passage_idx] < first_doc_ids[segment_idx]
    return {
        "hits": _group_spans_by_text(
            words, segment_idx, start, end, first_doc_id=min_doc_ids[passage_idx]
        ),
        "first_loses": _group_spans_by_text(
            words,
            *_merged(
                segment_idx[in_earlier_doc], start[in_earlier_doc], end[in_earlier_doc]
            ),
        ),
        "others_lose": _group_spans_by_text(words, *_merged(segment_idx, start, end)),
    }


def _merged(
    text_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each text. Expects sorted spans with batch-relative word offsets."""
    ends = np.maximum.accumulate(ends)
    run_bounds = find_run_bounds(text_idx, np.cumsum(starts > np.roll(ends, 1)))
    return text_idx[run_bounds[:-1]], starts[run_bounds[:-1]], ends[run_bounds[1:] - 1]


def _group_spans_by_text(
    words: Words,
    text_idx: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    **extra_fields: np.ndarray,
) -> pa.Array:
    """Group sorted spans into one list per text, converting word offsets from batch-relative to text-relative."""
    fields = {
        "start": starts - words.bounds[text_idx],
        "end": ends - words.bounds[text_idx],
        **extra_fields,
    }
    spans = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(text_idx, np.arange(len(words.bounds))), spans
    )


def _remove_spans(rest: str, texts: pa.Array, spans: pa.Array) -> Columns:
    """Merge and remove the sorted spans of each text.

    `rest` names the output column for the remaining text, which is null if nothing was removed.
    """
    words = Words.between_spaces(texts)
    text_idx = parent_indices(pc.list_value_length(spans).fill_null(0).to_numpy())
    starts, ends = (
        field.to_numpy() + words.bounds[text_idx] for field in spans.flatten().flatten()
    )
    text_idx, starts, ends = _merged(text_idx, starts, ends)

    at_start = starts == words.bounds[text_idx]
    at_end = ends == words.bounds[text_idx + 1]
    byte_starts = np.where(
        at_start,
        words.offsets[text_idx],
        np.where(at_end, words.ends[starts - 1], words.starts[starts]),
    )
    byte_ends = np.where(
        at_end,
        words.offsets[text_idx + 1] - 1,
        words.starts[np.minimum(ends, len(words) - 1)],
    )
    text_bytes = words.data.tobytes()
    remaining_texts = [None] * len(texts)
    for run_start, run_end in pairwise(find_run_bounds(text_idx).tolist()):
        row = text_idx[run_start]
        retained_ranges = zip(
            [words.offsets[row], *byte_ends[run_start:run_end]],
            [*byte_starts[run_start:run_end], words.offsets[row + 1] - 1],
        )
        remaining_texts[row] = b"".join(
            text_bytes[start:stop] for start, stop in retained_ranges
        )

    return {
        rest: remaining_texts,
        "n_words": words.counts,
        "n_removed": np.bincount(text_idx, ends - starts, len(texts)).astype(np.int64),
        "removed": _group_spans_by_text(words, text_idx, starts, ends),
    }
