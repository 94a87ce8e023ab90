"""Detect benchmark contamination in documents using q-gram filtering and banded alignment.

By the q-gram lemma, a passage of m characters that occurs with at most k edits shares at least m + 1 - q (k + 1)
q-grams with the text, all on k + 1 adjacent diagonals. Shared q-grams are therefore counted in overlapping diagonal
bands, following Rasmussen, Stoye and Myers (2006). Hits are counted in a sliding window along each band, and only
passages that reach the lower bound are aligned. The filter has no false negatives within the edit budget.

The benchmark is sent to the executors in size-bounded shards. Each shard requires one scan of the documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    length,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    xxhash64,
)

from starloom.llm.arrays import (
    GOLDEN_RATIO_64,
    parent_indices,
    concat_ranges,
    find_run_bounds,
    slice_bounds_by_weight,
)
from starloom.llm.tasks import (
    Columns,
    with_arrow_columns,
    save,
    unused_column_name,
    sanitize_text,
)
from starloom.llm.words import SPACE, Words
from starloom.operators.joins import lookup_join
from starloom.operators.picks import union_by_name

_MATCHES_SCHEMA = "matches array<struct<item_id: long, start: long, end: long, edits: long, coverage: double>>"
_FILTER_BITS = 23
_HITS_AT_ONCE = 1 << 20
_BANDS_PER_BATCH = 1 << 13
_SENTINEL_CODE_POINT = 0xFFFFFFFF


@dataclass(frozen=True)
class EditBudget:
    """Match criteria: a text must contain a benchmark passage with at most `error_rate` edits per character.

    A passage is any window of `passage_chars` consecutive characters in a benchmark item. Shorter items form a single
    passage, and items below `min_chars` are skipped as too common to indicate contamination. The q-gram lemma requires
    one intact q-gram, so `error_rate` must be below 1 / q, and a passage of m characters always allows fewer than
    m // q edits.
    """

    passage_chars: int = 96
    min_chars: int = 24
    error_rate: float = 0.065
    q: int = 11

    def __post_init__(self):
        if not (
            1 <= self.q <= self.min_chars <= self.passage_chars
            and 0 <= self.error_rate < 1 / self.q
        ):
            raise ValueError(f"the q-gram lemma gives no bound for {self}")

    def edits(self, lengths: np.ndarray) -> np.ndarray:
        return np.minimum(
            (lengths * self.error_rate + 1e-9).astype(np.int64), lengths // self.q - 1
        )

    def min_shared(self, lengths: np.ndarray) -> np.ndarray:
        return lengths + 1 - self.q * (self.edits(lengths) + 1)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    budget: EditBudget = EditBudget(),
    shard_chars: int = 2_000_000,
) -> DataFrame:
    """Add a `contaminated` flag and `matches`, the `benchmark` items (item_id, text) found anywhere in each text.

    Texts are lowercased and word separators are collapsed to a single space before comparison. Matches are sorted
    by item_id and contain:

    - `item_id`: the matched benchmark item.
    - `start`, `end`: the word-aligned span from the first to the last matched passage, in zero-based code points.
    - `edits`: the minimum edit distance of any matched passage.
    - `coverage`: the fraction of the item's passages that matched.

    Null or empty texts and items never match. Items are deduplicated, and a null item_id is reported as null.
    Rows are processed independently, so duplicate rows get the same result and empty input gives empty output.
    Existing columns are preserved unless an output column has the same name.
    """
    items = benchmark.select(col("item_id").cast("long"), sanitize_text()).filter(
        length("text") >= budget.min_chars
    )
    num_shards = max(
        1, ceil((items.agg(F.sum(length("text"))).first()[0] or 0) / shard_chars)
    )

    def match_shard(df: DataFrame, shard: int) -> DataFrame:
        shard_items = (
            items.filter(pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard)
            .distinct()
            .toArrow()
        )
        return with_arrow_columns(
            df, _BandedMatcher(shard_items, budget), _MATCHES_SCHEMA, sanitize_text()
        )

    if num_shards == 1:
        scanned_df = match_shard(docs, 0)
    else:
        join_key = unused_column_name(docs, "_text_digest")
        keyed_df = docs.drop("matches").withColumn(join_key, sha2("text", 256))
        match_col = explode("matches").alias("match")
        matches_df = union_by_name(
            save(
                match_shard(keyed_df, shard).select(join_key, match_col).distinct(),
                "matches",
            )
            for shard in range(num_shards)
        )
        scanned_df = lookup_join(
            keyed_df,
            matches_df.groupBy(join_key).agg(collect_list("match").alias("matches")),
            [join_key],
        ).drop(join_key)
    result_df = scanned_df.withColumn(
        "matches", sort_array(coalesce("matches", array()))
    )
    return result_df.withColumn("contaminated", size("matches") > 0)


class _CodePointBatch:
    """A batch of normalized texts stored as one code point array. Text t spans starts[t] to ends[t]."""

    def __init__(self, texts: pa.Array):
        self.words = Words.folded(texts)
        data, _ = self.words.spaced()
        self.codes = np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), "<u4")
        self.word_bounds = np.append(0, np.flatnonzero(self.codes == SPACE) + 1)
        bounds = self.word_bounds[self.words.bounds]
        self.starts = bounds[:-1]
        self.ends = np.maximum(bounds[1:] - 1, bounds[:-1])

    def q_grams(self, q: int) -> np.ndarray:
        """Hash the q-gram at each position. Collisions only add false positives, which alignment rejects."""
        count = max(len(self.codes) - q + 1, 0)
        low_bytes = np.append(self.codes.astype(np.uint8), np.zeros(q + 8, np.uint8))
        hashes = np.zeros(count, np.uint64)
        for offset in range(0, q, 8):
            hashes += np.ndarray(count, "<u8", low_bytes, offset, 1) & np.uint64(
                256 ** min(q - offset, 8) - 1
            )
            hashes *= GOLDEN_RATIO_64
        return hashes.view(np.int64)

    def original_span(self, text: int, start: int, end: int) -> tuple[int, int]:
        positions = np.clip([start, end - 1], self.starts[text], self.ends[text] - 1)
        return self.words.code_point_spans(
            text, *(np.searchsorted(self.word_bounds, positions, "right") - 1)
        )


class _QGramIndex:
    """Inverted index from q-grams to their offsets in the items of one benchmark shard.

    A passage is identified by its offset in `codes`. Offsets for item i range from starts[i] to last_starts[i].
    """

    def __init__(self, texts: pa.Array, budget: EditBudget):
        items = _CodePointBatch(texts)
        sizes = items.ends - items.starts
        self.passage_chars = np.minimum(sizes, budget.passage_chars)
        self.min_shared = budget.min_shared(self.passage_chars)
        self.codes, self.starts, self.last_starts = (
            items.codes,
            items.starts,
            items.ends - self.passage_chars,
        )
        self.item = parent_indices(
            np.diff(items.starts, append=len(items.codes))
        ).astype(np.int32)

        offsets = concat_ranges(
            items.starts, np.where(sizes >= budget.min_chars, sizes - budget.q + 1, 0)
        )
        grams = items.q_grams(budget.q)[offsets]
        order = np.argsort(grams)
        self.offset = offsets[order]
        self._bounds = find_run_bounds(grams[order])
        self._grams = grams[order[self._bounds[:-1]]]
        self._may_have = np.zeros(1 << _FILTER_BITS, bool)
        self._may_have[self._grams >> (64 - _FILTER_BITS)] = True

    def look_up(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the positions whose q-gram is in the index, with the start and length of each posting list."""
        positions = np.flatnonzero(self._may_have.take(grams >> (64 - _FILTER_BITS)))
        gram_idx = np.minimum(
            np.searchsorted(self._grams, grams[positions]), len(self._grams) - 1
        )
        is_indexed = self._grams[gram_idx] == grams[positions]
        positions = positions[is_indexed]
        gram_idx = gram_idx[is_indexed]
        return (
            positions,
            self._bounds[gram_idx],
            self._bounds[gram_idx + 1] - self._bounds[gram_idx],
        )


class _BandedMatcher:
    """Match texts against one benchmark shard using banded alignment.

    A diagonal is a text position minus an item offset. Band b covers diagonals b * step to (b + 2) * step, so any
    step + 1 adjacent diagonals fall within a single band. An occurrence is (text, passage, start, edits).
    """

    def __init__(self, items: pa.Table, budget: EditBudget):
        self._items, self._budget = items, budget
        self._step = max(int(budget.edits(np.array(budget.passage_chars))), 1)
        self._overlap = budget.passage_chars + 2 * self._step

    @cached_property
    def _index(self) -> _QGramIndex:
        return _QGramIndex(self._items["text"].combine_chunks(), self._budget)

    def __call__(self, texts: pa.Array) -> Columns:
        batch, index = _CodePointBatch(texts), self._index
        matches = [[] for _ in range(len(texts))]
        for text_indices, passages, starts, edits in self._occurrences(batch):
            for start, end in pairwise(
                find_run_bounds(text_indices, index.item[passages])
            ):
                text = text_indices[start]
                item = index.item[passages[start]]
                group = slice(start, end)
                span = batch.original_span(
                    text,
                    starts[group].min(),
                    starts[group].max() + index.passage_chars[item],
                )
                coverage = (end - start) / (
                    index.last_starts[item] - index.starts[item] + 1
                )
                matches[text].append(
                    (
                        self._items["item_id"][item].as_py(),
                        *span,
                        edits[group].min(),
                        coverage,
                    )
                )
        return {"matches": matches}

    def _occurrences(self, batch: _CodePointBatch) -> Iterator[np.ndarray]:
        """Yield the best occurrence of each passage in each text, in chunks that never split a text.

        Hits are processed in slices that overlap by one passage's band, so at least one slice contains all hits of
        any given occurrence.
        """
        index = self._index
        best_matches = np.zeros((4, 0), np.int64)
        positions, posting_starts, counts = index.look_up(batch.q_grams(self._budget.q))
        for start, end in pairwise(slice_bounds_by_weight(counts, _HITS_AT_ONCE)):
            first_text = np.searchsorted(batch.ends, positions[start], "right")
            yield best_matches[:, best_matches[0] < first_text]
            best_matches = best_matches[:, best_matches[0] >= first_text]
            new_matches = []

            window = slice(
                start, np.searchsorted(positions, positions[end - 1] + self._overlap)
            )
            position = np.repeat(positions[window], counts[window])
            offset = index.offset[concat_ranges(posting_starts[window], counts[window])]
            for candidates in self._filter(batch, position, offset):
                should_verify = (candidates[0] >= first_text) & _may_improve_match(
                    best_matches, *candidates
                )
                if should_verify.any():
                    new_matches.append(
                        self._verify(batch, *candidates[:, should_verify])
                    )
            best_matches = _select_best_matches(np.hstack([best_matches, *new_matches]))
        yield best_matches

    def _filter(
        self, batch: _CodePointBatch, position: np.ndarray, offset: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of (text, passage, band_start) candidates that meet the q-gram lemma's lower bound.

        `band_start` is the text position on the band's first diagonal. With hits sorted by offset, a passage meets
        the bound if it spans `min_shared` consecutive hits in a band.
        """
        index = self._index
        cells = (position - offset) // self._step << 32 | offset
        cells = np.sort(np.append(cells, cells - (1 << 32)))
        item = index.item[cells & 0xFFFFFFFF]
        last_hit = np.arange(len(cells)) + index.min_shared[item] - 1
        band_origin = cells >> 32 << 32
        max_span = index.passage_chars[item] - self._budget.q
        lows = np.maximum(
            cells.take(last_hit, mode="clip") - max_span,
            band_origin + index.starts[item],
        )
        highs = np.minimum(cells, band_origin + index.last_starts[item])
        meets_bound = (last_hit < len(cells)) & (lows <= highs)
        lows = lows[meets_bound]
        highs = highs[meets_bound]
        lows[1:] = np.maximum(lows[1:], highs[:-1] + 1)

        counts = highs - lows + 1
        for start, end in pairwise(slice_bounds_by_weight(counts, _BANDS_PER_BATCH)):
            cell = concat_ranges(lows[start:end], counts[start:end])
            passage = cell & 0xFFFFFFFF
            band_start = (cell >> 32) * self._step + passage
            first_text = np.searchsorted(batch.ends, band_start, "right")
            text_counts = np.maximum(
                np.searchsorted(batch.starts, band_start + 2 * self._step, "right")
                - first_text,
                0,
            )
            yield np.array(
                [
                    concat_ranges(first_text, text_counts),
                    np.repeat(passage, text_counts),
                    np.repeat(band_start, text_counts),
                ]
            )

    def _verify(
        self,
        batch: _CodePointBatch,
        text: np.ndarray,
        passage: np.ndarray,
        band_start: np.ndarray,
    ) -> np.ndarray:
        """Run banded semi-global alignment (free start and end in the text) row by row, vectorized over candidates.

        Returns the occurrences within the edit budget.
        """
        index, width = self._index, 2 * self._step
        lengths = index.passage_chars[index.item[passage]]
        positions = band_start + np.arange(lengths.max() + width)[:, None]
        in_text = (positions >= batch.starts[text]) & (positions < batch.ends[text])
        region = np.where(
            in_text, batch.codes.take(positions, mode="clip"), _SENTINEL_CODE_POINT
        )

        costs = np.zeros(
            (width, len(band_start)), np.min_scalar_type(lengths.max() + 1)
        )
        for row in range(lengths.max()):
            next_costs = costs + (
                region[row : row + width]
                != index.codes.take(passage + row, mode="clip")
            )
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            for prev_diagonal, diagonal in pairwise(next_costs):
                np.minimum(diagonal, prev_diagonal + 1, out=diagonal)
            np.copyto(costs, next_costs, where=row < lengths)

        edits = costs.min(axis=0)
        start = band_start + costs.argmin(axis=0)
        return np.array([text, passage, start, edits])[
            :, edits <= self._budget.edits(lengths)
        ]


def _select_best_matches(occurrences: np.ndarray) -> np.ndarray:
    """Return the occurrence with the fewest edits per (text, passage), sorted by that key. Ties go to the earliest."""
    text, passage, start, edits = occurrences
    order = np.lexsort((start, edits, passage, text))
    return occurrences[:, order[find_run_bounds(text[order], passage[order])[:-1]]]


def _may_improve_match(
    best_matches: np.ndarray,
    text: np.ndarray,
    passage: np.ndarray,
    band_start: np.ndarray,
) -> np.ndarray:
    """Return a mask that excludes candidates with an earlier exact match, which are common in repetitive texts."""
    if not best_matches.size:
        return np.ones(len(text), bool)
    existing = best_matches.take(
        np.searchsorted(best_matches[0] << 32 | best_matches[1], text << 32 | passage),
        axis=1,
        mode="clip",
    )
    return (
        (existing[0] != text)
        | (existing[1] != passage)
        | (existing[2] > band_start)
        | (existing[3] > 0)
    )
