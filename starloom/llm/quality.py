"""Text quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (KDD 2013). Training runs in
parallel on shards of the examples, and Spark averages their accumulators after each epoch (iterative parameter
mixing). Scoring takes one sparse dot product per text and needs no shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starloom.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    parent_indices,
    count_unique_values,
)
from starloom.llm.examples import deterministic_random, sample_labelled_docs
from starloom.llm.tasks import (
    Columns,
    with_arrow_columns,
    map_partition_chunks,
    save,
    sanitize_text,
)
from starloom.llm.words import Words

_BUCKET_BITS = 18
_BUCKETS = 1 << _BUCKET_BITS
_EXAMPLES_PER_SHARD = 4_000

# Character class of each byte, used for word-shape features. Punctuation maps to itself.
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[0x80:] = ord("a")
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASSES[ord("0") : ord("9") + 1] = ord("0")


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal optimizer with learning rate `alpha`, smoothing term `beta`, and L1 and L2 regularization.

    The optimizer state is z, the adjusted sum of each feature's gradients, and n, the sum of squared gradients.
    """

    alpha: float = 0.5
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def update(
        self, z: np.ndarray, n: np.ndarray, values: np.ndarray, label: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the updated (z, n) for the features of one training example."""
        weights = self.weights(z, n)
        gradient = (_sigmoid(weights @ values) - label) * values
        updated_n = n + gradient**2
        return (
            z + gradient - (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha * weights,
            updated_n,
        )


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    epochs: int = 3,
    learner: FtrlOptimizer = FtrlOptimizer(),
) -> np.ndarray:
    """Train on at most `max_examples` of `labels` (doc_id, label; 1 is high quality) and return one weight per hash bucket.

    Null labels are ignored and a null text is treated as empty. Without examples all weights are zero. The result
    does not depend on how the inputs are partitioned.
    """
    examples = save(sample_labelled_docs(docs, labels, max_examples), "examples")
    n_shards = ceil(examples.count() / _EXAMPLES_PER_SHARD)
    z, n = np.zeros(_BUCKETS), np.zeros(_BUCKETS)
    for epoch in range(epochs if n_shards else 0):
        shuffle_key = deterministic_random("doc_id", lit(epoch))
        sharded = examples.repartitionById(
            n_shards, (shuffle_key * n_shards).cast("int")
        ).sortWithinPartitions(shuffle_key, "text")
        train_fn = partial(_train_shard, learner, z.copy(), n.copy())
        deltas = map_partition_chunks(
            sharded.select("text", "label"), train_fn, "bucket long, z double, n double"
        )
        total_deltas = deltas.groupBy("bucket").sum("z", "n").toArrow()
        buckets, z_delta, n_delta = (
            column.to_numpy() for column in total_deltas.columns
        )
        z[buckets] += z_delta / n_shards
        n[buckets] += n_delta / n_shards
    return learner.weights(z, n).astype(np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add a `quality` column with the probability that each full text is high quality.

    A null or empty text is scored by the intercept alone, and all-zero weights give 0.5. Rows are scored independently,
    so duplicates get the same score and empty input gives empty output. Other columns are preserved, and an existing
    `quality` column is overwritten.
    """
    return with_arrow_columns(
        docs, partial(_score_texts, weights), "quality double", sanitize_text()
    )


def extract_hashed_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse feature vectors in COO format as (text index, bucket, value) arrays, sorted by text index.

    Features are unigrams and bigrams of words and of word shapes, which generalize to unseen words.
    Each value is the square root of the feature's relative frequency, so norms are roughly independent of text length.
    Bucket 0 is the intercept.
    """
    words = Words.between_spaces(texts)
    hashes = words.hashes()
    row_offsets = parent_indices(words.counts) << _BUCKET_BITS
    has_next = row_offsets[1:] == row_offsets[:-1]
    flat_indices = [
        np.repeat(np.arange(len(texts)) << _BUCKET_BITS, np.maximum(words.counts, 1))
    ]
    for token_hashes in (hashes, _hash_word_shapes(words, hashes)):
        flat_indices.append(row_offsets | _hash_to_bucket(token_hashes))
        flat_indices.append(
            (
                row_offsets[1:]
                | _hash_to_bucket(
                    token_hashes[:-1] * GOLDEN_RATIO_64 + token_hashes[1:]
                )
            )[has_next]
        )
    unique_indices, counts = count_unique_values(np.concatenate(flat_indices))
    text_indices = unique_indices >> _BUCKET_BITS
    return (
        text_indices,
        unique_indices & (_BUCKETS - 1),
        np.sqrt(counts / np.maximum(words.counts, 1)[text_indices]),
    )


def _hash_word_shapes(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Hash the character classes of each word's first byte and last two bytes. Consecutive repeats share one shape."""
    first, last = words.starts, words.ends - 1
    shapes = np.zeros(len(words), np.uint64)
    for offsets in (first, np.maximum(last - 1, first), last):
        shapes = shapes << 8 | _BYTE_CLASSES[words.data[offsets]]
    is_repeat = np.zeros(len(words) + 1, bool)
    is_repeat[1:-1] = hashes[1:] == hashes[:-1]
    is_repeat[words.bounds] = False
    shapes[is_repeat[:-1]] = 1 << 24
    return mix64(shapes)


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return np.maximum(hashes >> (64 - _BUCKET_BITS), 1).view(np.int64)


def _train_shard(
    learner: FtrlOptimizer,
    z_before: np.ndarray,
    n_before: np.ndarray,
    pieces: Iterable[pa.RecordBatch],
) -> Iterator[Columns]:
    """Run one epoch of online training on a shard and yield the optimizer state deltas."""
    z, n = z_before.copy(), n_before.copy()
    for batch in pieces:
        text_indices, buckets, values = extract_hashed_features(batch["text"])
        bounds = np.searchsorted(text_indices, np.arange(len(batch) + 1))
        for label, (start, end) in zip(batch["label"].to_pylist(), pairwise(bounds)):
            active_buckets = buckets[start:end]
            z[active_buckets], n[active_buckets] = learner.update(
                z[active_buckets], n[active_buckets], values[start:end], label
            )
    updated_buckets = np.flatnonzero(z != z_before)
    yield {
        "bucket": updated_buckets,
        "z": (z - z_before)[updated_buckets],
        "n": (n - n_before)[updated_buckets],
    }


def _score_texts(weights: np.ndarray, texts: pa.Array) -> Columns:
    text_indices, buckets, values = extract_hashed_features(texts)
    return {
        "quality": _sigmoid(
            np.bincount(text_indices, weights[buckets] * values, len(texts))
        )
    }


def _sigmoid(margin):
    return 0.5 + 0.5 * np.tanh(margin / 2)
