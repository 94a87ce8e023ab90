"""Distributed text scoring with a corpus-wide n-gram model that is never materialized on a single machine.

The corpus is split into blocks of a few megabytes, and the n-grams are hash-partitioned into shards. For each
order, from highest to lowest, every block sends its distinct n-grams and local counts to their shards and receives
the global totals. Each block then builds and traverses the part of the backoff automaton reachable from its texts.
There is no pruning or sampling, and even the most frequent word adds only one entry per block to its shard.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.llm.arrays import lengths_to_bounds, mix64, find_run_bounds
from starloom.llm.backoff import (
    END,
    BackoffAutomaton,
    NGrams,
    CountOfCounts,
    NGramStatistics,
)
from starloom.llm.tasks import (
    Columns,
    map_partition_chunks,
    map_groups,
    checkpoint_by_key,
    save,
    sanitize_text,
)
from starloom.llm.words import Words
from starloom.operators.picks import union_by_name
from starloom.sources.tables import empty_dataframe

_BLOCK_SCHEMA = "block long, doc_ids array<long>, trains array<boolean>, tokens long, train_tokens long, packed binary"
_REQUEST_SCHEMA = "shard long, block long, packed binary"
_RESPONSE_SCHEMA = (
    "order long, shard long, block long, packed binary, spectrum array<long>"
)
_SCORE_SCHEMA = "doc_id long, trained boolean, n_tokens long, n_known long, unigram_score double, score double"


def score_likelihood(
    docs: DataFrame,
    training: Column,
    order: int = 3,
    block_bytes: int = 4 << 20,
    tokens_per_shard: int = 1_000_000,
) -> DataFrame:
    """Train an n-gram model of the given `order` on rows where `training` is true, and score every row's full text.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. Words and n-grams are
    identified by 64-bit hashes. Returns these columns for each input row:

    - `doc_id`, and `trained`: whether the row was used for training.
    - `n_tokens`, `n_known` (tokens seen in training), and `train_tokens`, the size of the training corpus.
    - `score`: the model's log10 probability of the text, and the per-token `perplexity`.
    - `unigram_score`: the log10 probability under a baseline unigram model with add-0.5 smoothing.

    A null text is treated as empty and has only the end token. A null `training` is treated as false. Rows with null
    or duplicate doc_ids are included. Without training rows all scores are 0, and empty input gives empty output. Other
    columns are ignored. `block_bytes` and `tokens_per_shard` limit per-task memory and do not affect the result.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    texts = docs.select(
        col("doc_id").cast("long"),
        coalesce(training, lit(False)).alias("trains"),
        sanitize_text(),
    )
    # Sort so that a retried task produces the same blocks.
    blocks = checkpoint_by_key(
        map_partition_chunks(
            texts.sortWithinPartitions(texts.columns),
            _make_blocks,
            _BLOCK_SCHEMA,
            block_bytes,
        ),
        "block",
    )
    total_tokens, train_tokens = (
        value or 0
        for value in blocks.agg(F.sum("tokens"), F.sum("train_tokens")).first()
    )
    shards = max(1, ceil(total_tokens / tokens_per_shard))

    def map_blocks(
        func: Callable[[_Block], Columns], responses_df: DataFrame, schema: str
    ) -> DataFrame:
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        cogrouped = blocks.groupBy("block").cogroup(
            responses_df.drop("spectrum").groupBy("block")
        )
        return cogrouped.applyInArrow(
            lambda block, responses: pa.table(
                func(_Block(block, responses)), schema=arrow_schema
            ),
            schema,
        )

    response_dfs = [
        empty_dataframe(docs.sparkSession, StructType.fromDDL(_RESPONSE_SCHEMA))
    ]
    spectra: dict[int, CountOfCounts] = {}
    for ngram_order in range(order, 0, -1):
        requests = map_blocks(
            partial(
                _build_shard_requests, ngram_order, shards, spectra.get(ngram_order + 1)
            ),
            response_dfs[-1],
            _REQUEST_SCHEMA,
        )
        response_dfs.append(
            save(
                map_groups(
                    requests,
                    "shard",
                    partial(_build_shard_responses, ngram_order),
                    _RESPONSE_SCHEMA,
                ),
                "n-grams",
            )
        )
        totals = (
            response_dfs[-1]
            .agg(*[coalesce(F.sum(get("spectrum", i)), lit(0)) for i in range(6)])
            .first()
        )
        spectra[ngram_order] = CountOfCounts(totals[0], tuple(totals[1:]))

    scored = map_blocks(
        partial(_score_block, spectra, train_tokens),
        union_by_name(response_dfs),
        _SCORE_SCHEMA,
    )
    perplexity = F.pow(10.0, -col("score") / col("n_tokens"))
    return scored.withColumns(
        {"train_tokens": lit(train_tokens).cast("long"), "perplexity": perplexity}
    )


class _Block:
    """A block's tokenized texts and the shard responses it has received."""

    def __init__(self, row: pa.Table, responses: pa.Table):
        self._answers = responses.sort_by("shard")
        self.number = row["block"][0].as_py()
        self.doc_ids = row["doc_ids"][0].values
        self.trains = row["trains"][0].values.to_numpy(zero_copy_only=False)
        word_keys, tokens = _unpack_columns(row["packed"])
        self.word_keys = word_keys.astype(np.uint64)
        self.tokens = tokens.astype(np.int32)
        self.bounds = np.append(0, np.flatnonzero(self.tokens == END) + 1)

    def training_counts(self, ngrams: NGrams) -> np.ndarray:
        return np.bincount(
            ngrams.at[np.repeat(self.trains, np.diff(self.bounds))],
            minlength=len(ngrams.keys),
        )

    def statistics(self, order: int, ngrams: NGrams) -> NGramStatistics:
        """Return the global statistics for `ngrams`. Responses are sorted by key, like the requests."""
        key_ranks = np.empty(len(ngrams.keys), np.int64)
        key_ranks[np.argsort(ngrams.keys)] = np.arange(len(key_ranks))
        packed = self._answers["packed"].filter(pc.equal(self._answers["order"], order))
        return NGramStatistics(
            *[column[key_ranks] for column in _unpack_columns(packed)]
        )


def _make_blocks(pieces: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    for batch_index, batch in enumerate(pieces):
        words = Words.between_spaces(pc.ascii_lower(batch["text"]))
        word_ids, keys = pd.factorize(words.hashes())
        # Assign small IDs to frequent words for better compression.
        by_frequency = np.argsort(-np.bincount(word_ids))
        tokens = np.insert(
            np.argsort(by_frequency)[word_ids] + 1, words.bounds[1:], END
        )
        yield {
            "block": [TaskContext.get().partitionId() << 32 | batch_index],
            "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
            "trains": pa.ListArray.from_arrays([0, len(batch)], batch["trains"]),
            "tokens": [len(tokens)],
            "train_tokens": [
                (words.counts + 1)[batch["trains"].to_numpy(zero_copy_only=False)].sum()
            ],
            "packed": [
                _pack_columns(
                    [np.append(mix64(np.array([END])), keys[by_frequency]), tokens]
                )
            ],
        }


def _build_shard_requests(
    order: int, shards: int, spectrum_above: CountOfCounts | None, block: _Block
) -> Columns:
    """Build one request row per shard with the block's n-grams of the given order and their partial statistics."""
    ngrams_by_order = NGrams.up_to(
        order + bool(spectrum_above), block.word_keys, block.tokens
    )
    ngrams = ngrams_by_order[order - 1]
    zeros = np.zeros(len(ngrams.keys), np.uint8)
    if spectrum_above:
        higher_ngrams = ngrams_by_order[order]
        higher_stats = block.statistics(order + 1, ngrams_by_order[order])
        owned_indices = np.flatnonzero(higher_stats.is_owner)
        history = higher_ngrams.history[owned_indices]
        counts = higher_stats.count[owned_indices]
        partial_stats = [
            np.bincount(higher_ngrams.suffix[owned_indices], minlength=len(zeros)),
            np.bincount(history, counts, len(zeros)).astype(np.int64),
            np.bincount(history, spectrum_above.discounts(counts), len(zeros)).astype(
                np.int64
            ),
        ]
    else:
        partial_stats = [block.training_counts(ngrams), zeros, zeros]

    by_key = np.argsort(ngrams.keys)
    columns = [
        column[by_key]
        for column in (
            ngrams.keys,
            *partial_stats,
            block.training_counts(ngrams) if order == 1 else zeros,
        )
    ]
    shard_ids = ((columns[0] >> 32) * np.uint64(shards) >> 32).view(np.int64)
    bounds = find_run_bounds(shard_ids)
    return {
        "shard": shard_ids[bounds[:-1]],
        "block": [block.number] * (len(bounds) - 1),
        "packed": _pack_slices(columns, bounds),
    }


def _build_shard_responses(
    order: int, requests: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[Columns]:
    for start, end in pairwise(bounds):
        yield {
            "order": np.full(end - start, order),
            **_aggregate_shard_requests(requests[start:end]),
        }


def _aggregate_shard_requests(requests: pa.RecordBatch) -> Columns:
    """Return the shard-wide totals for each block's n-grams. The first row holds the shard's count-of-counts."""
    requests = requests.sort_by("block")
    keys, *partial_stats = _unpack_columns(requests["packed"])
    ngram_ids, unique_keys = pd.factorize(keys)
    totals = [
        np.bincount(ngram_ids, column, len(unique_keys)).astype(np.int64)
        for column in partial_stats
    ]
    is_first = np.diff(np.maximum.accumulate(ngram_ids), prepend=-1) > 0
    columns = [_downcast(column)[ngram_ids] for column in totals]
    count_of_counts = [
        totals[0].sum(),
        *np.bincount(np.minimum(totals[0], 5), minlength=6)[1:],
    ]
    bounds = lengths_to_bounds(
        np.array(
            [
                _read_packed_header(packed)[0, 0]
                for packed in requests["packed"].to_pylist()
            ]
        )
    )
    return {
        "shard": requests["shard"],
        "block": requests["block"],
        "packed": _pack_slices([is_first & (columns[0] > 0), *columns], bounds),
        "spectrum": [count_of_counts] + [None] * (len(requests) - 1),
    }


def _score_block(
    spectra: Mapping[int, CountOfCounts], train_tokens: int, block: _Block
) -> Columns:
    ngrams_by_order = NGrams.up_to(len(spectra), block.word_keys, block.tokens)
    statistics = [
        block.statistics(order, ngrams)
        for order, ngrams in enumerate(ngrams_by_order, 1)
    ]
    automaton = BackoffAutomaton(
        ngrams_by_order, statistics, [spectra[order] for order in sorted(spectra)]
    )
    occurrences = statistics[0].occurrences.astype(float)
    vocab_size = sum(spectra[1].having)
    unigram_log_probs = np.log10(
        (occurrences + 0.5) / (train_tokens + 0.5 * (vocab_size + 1))
    )
    sum_per_text = partial(np.add.reduceat, indices=block.bounds[:-1])
    return {
        "doc_id": block.doc_ids,
        "trained": block.trains,
        "n_tokens": np.diff(block.bounds),
        "n_known": sum_per_text((occurrences > 0).astype(np.int64)[block.tokens]),
        "unigram_score": sum_per_text(unigram_log_probs[block.tokens]),
        "score": sum_per_text(automaton.log_probabilities(block.tokens)),
    }


def _downcast(column: np.ndarray) -> np.ndarray:
    return column.astype(np.min_scalar_type(int(column.max(initial=0))))


def _pack_slices(columns: Sequence[np.ndarray], bounds: np.ndarray) -> list[bytes]:
    compressor = zstandard.ZstdCompressor(level=1)
    return [
        _pack_columns([column[start:end] for column in columns], compressor)
        for start, end in pairwise(bounds.tolist())
    ]


def _pack_columns(
    columns: Sequence[np.ndarray], compressor: zstandard.ZstdCompressor | None = None
) -> bytes:
    """Serialize non-negative integer columns as a header of lengths and widths followed by compressed byte planes.

    This cuts shuffle size to about 7 bytes per n-gram, compared with 30 when each n-gram is a separate row.
    """
    columns = [_downcast(column) for column in columns]
    header = np.array([(len(column), column.itemsize) for column in columns], "<i4")
    stream = (compressor or zstandard.ZstdCompressor(level=1)).compressobj(
        sum(column.nbytes for column in columns)
    )
    parts = [bytes([len(columns)]), header.tobytes()]
    for column in columns:
        for plane in column.view(np.uint8).reshape(-1, column.itemsize).T:
            parts += [
                stream.compress(plane.tobytes()),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*parts, stream.flush()])


def _read_packed_header(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, "<i4", 2 * packed[0], offset=1).reshape(-1, 2)


def _unpack_columns(blobs: pa.Array) -> list[np.ndarray]:
    """Deserialize packed blobs and concatenate their corresponding columns."""
    decompressor = zstandard.ZstdDecompressor()
    tables = []
    for packed in blobs.to_pylist():
        header = _read_packed_header(packed)
        planes = np.frombuffer(
            decompressor.decompress(packed[1 + header.nbytes :]), np.uint8
        )
        columns = []
        for length, width in header.tolist():
            columns.append(
                planes[: length * width]
                .reshape(width, length)
                .T.copy()
                .view(f"<u{width}")
                .ravel()
            )
            planes = planes[length * width :]
        tables.append(columns)
    return [np.concatenate(parts) for parts in zip(*tables)]
