"""Toxic passage detection using maximal scoring segments of token log-odds.

1. Count term occurrences in toxic and clean texts with Spark. A Dirichlet prior shrinks the log-odds of rare
   terms, and the terms whose log-odds remain high form the lexicon.
2. Score each token as its log-odds minus a small cost, and find all maximal segments in one pass (Ruzzo and
   Tompa, 1999).
3. A clean text of n tokens is expected to have K n exp(-lambda S) segments scoring at least S by chance (Karlin and
   Altschul, 1990). Fit K and lambda on the clean examples, and treat segments with a low E-value as significant.
4. Sum the surprise (negative log E-value) of the significant segments and map it to a probability with logistic
   regression.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bit_or,
    col,
    exp,
    greatest,
    least,
    lit,
    log1p,
    transform,
)

from starloom.llm.arrays import GOLDEN_RATIO_64, mix64, parent_indices, find_run_bounds
from starloom.llm.examples import sample_labelled_docs
from starloom.llm.tasks import (
    Columns,
    with_arrow_columns,
    map_chunks,
    save,
    sanitize_text,
)
from starloom.llm.words import Words

# A token's terms are the full word and its byte prefixes, so that evidence generalises across word endings.
_STEM_BYTES = (4, 6)
# Repeating a term adds evidence, but the count is capped so that no single text dominates the term's weight.
_MENTIONS_PER_TEXT = 3
_CONTEXT_BITS = 64
_FILTER_BITS = 22
_SEGMENTS_SCHEMA = (
    "n_tokens long, passages array<struct<start: long, end: long, score: double>>"
)


@dataclass(frozen=True)
class Lexicon:
    """Term hashes in ascending order, with their occurrence counts in toxic and clean texts.

    The prior adds `prior_mentions` pseudocounts to each term, split according to the overall `toxic_share`.
    """

    terms: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray
    toxic_share: float
    prior_mentions: float
    min_log_odds: float
    token_cost: float

    def token_log_odds(
        self, words: Words, labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the highest log-odds among each token's terms, or 0 if it is below `min_log_odds`.

        Pass `labels` for training texts to use leave-one-out counts, so that they score like unseen texts.
        """
        scores = np.zeros(len(words))
        prefilter = np.zeros(1 << _FILTER_BITS, bool)
        prefilter[self.terms >> (64 - _FILTER_BITS)] = True
        for terms in _hash_terms(words):
            token_idx = np.flatnonzero(prefilter[terms >> (64 - _FILTER_BITS)])
            lexicon_idx = np.minimum(
                np.searchsorted(self.terms, terms[token_idx]), len(self.terms) - 1
            )
            in_lexicon = self.terms[lexicon_idx] == terms[token_idx]
            token_idx = token_idx[in_lexicon]
            lexicon_idx = lexicon_idx[in_lexicon]
            toxic_counts = self.toxic[lexicon_idx]
            clean_counts = self.clean[lexicon_idx]
            if labels is not None:
                text_idx = np.searchsorted(words.bounds, token_idx, "right") - 1
                _, pair_idx, pair_counts = np.unique(
                    text_idx << 32 | lexicon_idx,
                    return_inverse=True,
                    return_counts=True,
                )
                own_counts = np.minimum(pair_counts, _MENTIONS_PER_TEXT)[pair_idx]
                is_toxic = labels[text_idx]
                toxic_counts = np.maximum(toxic_counts - own_counts * is_toxic, 0)
                clean_counts = np.maximum(clean_counts - own_counts * (1 - is_toxic), 0)
            odds = _odds_ratio(
                toxic_counts, clean_counts, self.toxic_share, self.prior_mentions
            )
            scores[token_idx] = np.maximum(scores[token_idx], np.log(odds))
        return np.where(scores >= self.min_log_odds, scores, 0)


@dataclass(frozen=True)
class NullDistribution:
    """Peaks-over-threshold extreme value distribution of segment scores in clean text.

    Segments occur at `rate` per token and score at least `floor`. The excess is exponential with rate `decay`.
    """

    floor: float
    rate: float
    decay: float
    max_expected: float

    def significant(self, segments: Column, n_tokens: Column) -> Column:
        """Keep segments with an E-value of at most `max_expected`, adding the negative log E-value as `surprise`."""
        offset = F.log(n_tokens * self.rate) + self.floor * self.decay
        scored_segments = transform(
            segments,
            lambda segment: segment.withField(
                "surprise", segment["score"] * self.decay - offset
            ),
        )
        return F.filter(
            scored_segments,
            lambda segment: segment["surprise"] >= -log(self.max_expected),
        )


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    chance: NullDistribution
    intercept: float
    slope: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    max_terms: int = 100_000,
    prior_mentions: float = 10.0,
    min_log_odds: float = 1.5,
    token_cost: float = 0.01,
    max_expected: float = 0.1,
) -> ToxicityModel:
    """Fit a model on at most `max_examples` rows of `labels` (doc_id, label; 1 is toxic).

    The lexicon keeps the top `max_terms` terms by log-odds. A passage is significant if a clean text of the same
    length is expected to have at most `max_expected` passages scoring at least as high. Null labels are ignored and
    null texts are treated as empty. Without toxic examples, the model detects no passages.
    """
    examples_df = sample_labelled_docs(docs, labels, max_examples).select(
        "text", "label"
    )
    lexicon = _learn_lexicon(
        examples_df, max_terms, prior_mentions, min_log_odds, token_cost
    )
    scanned_df = save(
        with_arrow_columns(
            examples_df,
            partial(_scan_passages, lexicon),
            _SEGMENTS_SCHEMA,
            "text",
            "label",
        ).drop("text"),
        "segments",
    )

    min_score = max(min_log_odds - token_cost, 0.0)
    n_passages = F.size("passages")
    clean_stats_df = scanned_df.filter(col("label") == 0).agg(
        F.sum("n_tokens"),
        F.sum(n_passages),
        F.sum(_array_sum(col("passages.score")) - n_passages * min_score),
    )
    n_tokens, n_segments, total_excess = (
        1 + (value or 0) for value in clean_stats_df.first()
    )
    null_distribution = NullDistribution(
        min_score, n_segments / n_tokens, n_segments / total_excess, max_expected
    )

    # Evidence is on a log scale, so rounding leaves at most a few thousand distinct values to collect.
    evidence = F.round(
        _evidence(null_distribution.significant(col("passages"), col("n_tokens"))), 2
    )
    histogram = scanned_df.groupBy(evidence, "label").count().collect()
    return ToxicityModel(
        lexicon,
        null_distribution,
        *_fit_logistic(np.array(sorted(histogram), float).reshape(-1, 3)),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `toxicity` (the probability that the text as a whole is toxic), `n_tokens` and `passages`.

    `passages` lists every significant segment with its start and end (zero-based code point offsets), score and
    surprise. Texts with no such segment, including null and empty texts, get the minimum probability. If nested
    segments tie on score, the shorter one is reported. Rows are scored independently, so duplicate rows get the same
    result and empty input gives empty output. Other columns are preserved unless an output column has the same name.
    """
    scanned_df = with_arrow_columns(
        docs, partial(_scan_passages, model.lexicon), _SEGMENTS_SCHEMA, sanitize_text()
    )
    passages_df = scanned_df.withColumn(
        "passages", model.chance.significant(col("passages"), col("n_tokens"))
    )
    margin = _evidence(col("passages")) * model.slope + model.intercept
    return passages_df.withColumn("toxicity", 1 / (1 + exp(-margin)))


def find_maximal_segments(
    positions: Iterable[int], gains: Iterable[float], cost: float
) -> list[tuple[int, int, float]]:
    """Return all maximal scoring segments as (first, last, score), in time linear in the number of gains.

    Every token scores -cost. Tokens at `positions` (ascending) also add their gain, which must exceed `cost`.
    """
    # Each candidate is (first, last, prefix sum before, prefix sum after, index of the last candidate starting lower).
    candidates: list[tuple[int, int, float, float, int]] = []
    total_gain = 0.0
    for position, gain in zip(positions, gains):
        first, start_sum = position, total_gain - cost * position
        total_gain += gain
        end_sum = total_gain - cost * (position + 1)
        lower_idx = len(candidates) - 1
        while True:
            while lower_idx >= 0 and candidates[lower_idx][2] >= start_sum:
                lower_idx = candidates[lower_idx][4]
            if lower_idx < 0 or candidates[lower_idx][3] >= end_sum:
                break
            first, _, start_sum, _, next_lower_idx = candidates[lower_idx]
            del candidates[lower_idx:]
            lower_idx = next_lower_idx
        candidates.append((first, position, start_sum, end_sum, lower_idx))
    return [
        (first, last, end_sum - start_sum)
        for first, last, start_sum, end_sum, _ in candidates
    ]


def _hash_terms(words: Words) -> list[np.ndarray]:
    stem_hashes = [mix64(words.prefixes(size)) for size in _STEM_BYTES]
    return [hashes.view(np.int64) for hashes in (words.hashes(), *stem_hashes)]


def _odds_ratio(toxic_counts, clean_counts, toxic_share: float, prior_mentions: float):
    return (toxic_counts / toxic_share + prior_mentions) / (
        clean_counts / (1 - toxic_share) + prior_mentions
    )


def _learn_lexicon(
    examples_df: DataFrame,
    max_terms: int,
    prior_mentions: float,
    min_log_odds: float,
    token_cost: float,
) -> Lexicon:
    partial_counts_df = map_chunks(
        examples_df,
        _count_terms,
        "term long, toxic long, clean long, contexts long",
        2 << 20,
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    counts_df = save(
        partial_counts_df.groupBy("term").agg(
            *sum_exprs, bit_count(bit_or("contexts")).alias("bits")
        ),
        "terms",
    )
    toxic_total, clean_total = (
        1 + (value or 0) for value in counts_df.agg(*sum_exprs).first()
    )
    toxic_share = toxic_total / (toxic_total + clean_total)

    # Cap each term's toxic count at its number of distinct contexts, so that duplicated passages count only once.
    # Linear counting estimates that number from the unset bits. A full bitmap gives a null log, which F.least skips.
    n_contexts = F.round(-_CONTEXT_BITS * F.log(1 - col("bits") / _CONTEXT_BITS))
    log_odds = F.log(
        _odds_ratio(col("toxic"), col("clean"), toxic_share, prior_mentions)
    )
    # Leave-one-out scoring excludes a training text's own counts, which can push a term over the threshold.
    min_clean_count = greatest(col("clean") - _MENTIONS_PER_TEXT, lit(0))
    max_log_odds = F.log(
        _odds_ratio(col("toxic"), min_clean_count, toxic_share, prior_mentions)
    )
    candidates_df = counts_df.select(
        "term", least("toxic", n_contexts).alias("toxic"), "clean"
    ).filter(max_log_odds >= min_log_odds)
    top_terms = (
        candidates_df.orderBy(log_odds.desc(), "term")
        .limit(max_terms)
        .toArrow()
        .sort_by("term")
    )
    arrays = [column.to_numpy() for column in top_terms.columns]
    return Lexicon(*arrays, toxic_share, prior_mentions, min_log_odds, token_cost)


def _count_terms(texts: pa.Array, labels: pa.Array) -> Columns:
    """Count each term's occurrences in toxic and clean texts, and build a bitmap of its contexts in toxic texts."""
    words = Words.folded(texts)
    term_arrays = _hash_terms(words)
    text_idx = parent_indices(words.counts)
    word_hashes = term_arrays[0].view(np.uint64)
    is_same_text = text_idx[1:] == text_idx[:-1]
    context_hashes = np.zeros(len(words), np.uint64)
    context_hashes[1:] += word_hashes[:-1] * is_same_text * GOLDEN_RATIO_64
    context_hashes[:-1] += word_hashes[1:] * is_same_text

    terms = np.concatenate(term_arrays)
    token_idx = np.tile(np.arange(len(words)), len(term_arrays))
    unique_terms, term_ids = np.unique(terms, return_inverse=True)
    sorted_pairs = np.sort(term_ids << 32 | token_idx)
    term_ids = sorted_pairs >> 32
    token_idx = sorted_pairs & 0xFFFFFFFF
    is_toxic = labels.to_numpy()[text_idx[token_idx]].astype(np.int64)
    run_bounds = find_run_bounds(term_ids, text_idx[token_idx])
    run_starts = run_bounds[:-1]
    capped_counts = np.minimum(np.diff(run_bounds), _MENTIONS_PER_TEXT)
    toxic_counts = np.bincount(
        term_ids[run_starts], capped_counts * is_toxic[run_starts]
    ).astype(np.int64)
    context_bits = (
        is_toxic << (mix64(context_hashes) % _CONTEXT_BITS).view(np.int64)[token_idx]
    )
    return {
        "term": unique_terms,
        "toxic": toxic_counts,
        "clean": np.bincount(term_ids[run_starts], capped_counts).astype(np.int64)
        - toxic_counts,
        "contexts": np.bitwise_or.reduceat(
            context_bits, find_run_bounds(term_ids)[:-1]
        ),
    }


def _scan_passages(
    lexicon: Lexicon, texts: pa.Array, labels: pa.Array | None = None
) -> Columns:
    words = Words.folded(texts)
    gains = lexicon.token_log_odds(words, None if labels is None else labels.to_numpy())
    positions = np.flatnonzero(gains > lexicon.token_cost)
    passages = [[] for _ in range(len(texts))]
    for text_idx, (start, end) in enumerate(
        pairwise(np.searchsorted(positions, words.bounds).tolist())
    ):
        if start < end:
            text_positions = positions[start:end]
            first_tokens, last_tokens, scores = zip(
                *find_maximal_segments(
                    text_positions.tolist(),
                    gains[text_positions].tolist(),
                    lexicon.token_cost,
                )
            )
            passages[text_idx] = list(
                zip(
                    *words.code_point_spans(
                        text_idx, np.array(first_tokens), np.array(last_tokens)
                    ),
                    scores,
                )
            )
    return {"n_tokens": words.counts, "passages": passages}


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _evidence(passages: Column) -> Column:
    return log1p(greatest(_array_sum(passages["surprise"]), lit(0.0)))


def _fit_logistic(histogram: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression to (evidence, label, count) rows with damped Newton steps.

    Returns the intercept and slope. A weak Gaussian prior keeps both finite when the classes are separable, and
    biases texts with no evidence towards clean.
    """
    evidence, labels, counts = histogram.T
    features = np.column_stack([np.ones(len(evidence)), evidence])
    prior_mean, precision = np.array([-3.0, 2.0]), 0.5
    coefficients = prior_mean.copy()
    for _ in range(100):
        probs = 0.5 + 0.5 * np.tanh(features @ coefficients / 2)
        gradient = features.T @ (counts * (probs - labels)) + precision * (
            coefficients - prior_mean
        )
        hessian = (
            features.T * (counts * probs * (1 - probs))
        ) @ features + precision * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, np.abs(step).max())
    return float(coefficients[0]), max(float(coefficients[1]), 0.0)
