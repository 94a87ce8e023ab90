"""A weighted automaton with failure arcs for the subset of an n-gram model needed by one block of text.

The construction follows Allauzen, Mohri and Roark (ACL 2003). Each state represents a history. Each n-gram seen
in training is an arc weighted by its smoothed log-probability, and a failure arc with the backoff weight leads
from each history to the next shorter one. Smoothing is interpolated modified Kneser-Ney.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from starloom.llm.arrays import GOLDEN_RATIO_64, lengths_to_bounds, mix64

END = 0
# Discounts are integer multiples of 1 / DISCOUNT_UNIT, so their sums are exact regardless of summation order.
DISCOUNT_UNIT = 64

_ROOT_STATE = 0
_LANE_TOKENS = 64


@dataclass(frozen=True)
class NGrams:
    """The distinct n-grams of one order in a block. An extra trailing key represents the start of a text.

    `history` and `suffix` index the next lower order: the n-gram without its last or first word, respectively.
    `at` holds the index of the n-gram ending at each token position.
    """

    keys: np.ndarray
    word: np.ndarray
    history: np.ndarray
    suffix: np.ndarray
    at: np.ndarray

    @classmethod
    def up_to(
        cls, max_order: int, word_keys: np.ndarray, tokens: np.ndarray
    ) -> list[NGrams]:
        """Extract n-grams of orders 1 to `max_order` from the concatenated, END-terminated texts in `tokens`."""
        word_ids = np.arange(len(word_keys), dtype=np.int32)
        zeros = np.zeros(len(word_keys), np.int32)
        orders = [
            cls(
                np.append(word_keys, mix64(np.array([1]))),
                word_ids,
                zeros,
                zeros,
                tokens,
            )
        ]
        is_text_start = np.roll(tokens, 1) == END
        for order in range(2, max_order + 1):
            lower_order = orders[-1]
            token_histories = np.where(
                is_text_start, len(lower_order.word), np.roll(lower_order.at, 1)
            )
            ngram_ids, pairs = pd.factorize(
                token_histories.astype(np.int64) * len(word_ids) + tokens
            )
            history, word = (
                part.astype(np.int32) for part in np.divmod(pairs, len(word_ids))
            )
            suffix = np.empty(len(pairs), np.int32)
            suffix[ngram_ids] = lower_order.at
            keys = mix64(
                np.append(
                    lower_order.keys[history] * GOLDEN_RATIO_64 + word_keys[word],
                    np.uint64(order),
                )
            )
            orders.append(cls(keys, word, history, suffix, ngram_ids.astype(np.int32)))
        return orders


@dataclass(frozen=True)
class NGramStatistics:
    """Corpus-wide statistics for each key of an `NGrams` instance.

    `count` is the raw count at the highest order and the continuation count (distinct preceding words) at lower
    orders. `total` sums the counts that follow an n-gram as a history, of which `discounted` units are redistributed
    to the shorter history. `is_owner` is set in exactly one of the blocks containing an n-gram, and that block
    propagates it to the next lower order. `occurrences` applies only to unigrams.
    """

    is_owner: np.ndarray
    count: np.ndarray
    total: np.ndarray
    discounted: np.ndarray
    occurrences: np.ndarray


@dataclass(frozen=True)
class CountOfCounts:
    """Corpus-wide totals for one order: the sum of counts, and the number of n-grams with count 1, 2, 3, 4 and 5+."""

    total: int
    having: tuple[int, int, int, int, int]

    def discounts(self, counts: np.ndarray) -> np.ndarray:
        """Return each count's Chen-Goodman discount in discount units, clipped to lie between 0 and the count."""
        n = np.array(self.having[:4]) + 1.0
        k = np.arange(1, 4)
        estimates = k - (k + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:3]
        units = np.clip(
            np.round(estimates * DISCOUNT_UNIT),
            DISCOUNT_UNIT // 8,
            k * DISCOUNT_UNIT - 1,
        )
        return np.append(0, units).astype(np.int64)[np.minimum(counts, 3)]

    def backoff(self) -> float:
        """Return the backoff weight: the fraction of the total count removed by discounting."""
        total_discount = self.discounts(np.arange(1, 6)) @ np.array(self.having)
        return total_discount / DISCOUNT_UNIT / self.total if self.total else 1.0


class BackoffAutomaton:
    """An n-gram scorer. State 0 is the empty history, with an arc for every word in the block, even unknown ones."""

    def __init__(
        self,
        orders: Sequence[NGrams],
        statistics: Sequence[NGramStatistics],
        counts_of_counts: Sequence[CountOfCounts],
    ):
        self._order = len(orders)
        self._words = len(orders[0].word)
        state_offsets = lengths_to_bounds(
            np.array([1, *[len(ngrams.keys) for ngrams in orders[:-1]]])
        )
        self._start = state_offsets[-1] - 1
        labels = []
        weights = []
        targets = []
        failures = [[_ROOT_STATE]]
        failure_weights = [[0.0]]

        # Unigrams back off to a uniform distribution over the vocabulary plus one unknown word.
        probability = np.array([1 / (sum(counts_of_counts[0].having) + 1)])
        total = np.array([max(counts_of_counts[0].total, 1)])
        backoff = np.array([counts_of_counts[0].backoff()])
        for order, (ngrams, stats, histogram) in enumerate(
            zip(orders, statistics, counts_of_counts), 1
        ):
            count = stats.count[:-1]
            discounted_probability = (
                count - histogram.discounts(count) / DISCOUNT_UNIT
            ) / total[ngrams.history]
            probability = (
                discounted_probability
                + backoff[ngrams.history] * probability[ngrams.suffix]
            )
            arcs = np.flatnonzero((count > 0) | (order == 1))
            history_offset = state_offsets[order - 1]
            labels.append(
                (history_offset + ngrams.history[arcs]) * self._words
                + ngrams.word[arcs]
            )
            weights.append(np.log10(probability[arcs]))
            next_states = (
                state_offsets[order] + arcs
                if order < self._order
                else history_offset + ngrams.suffix[arcs]
            )
            targets.append(
                np.where(ngrams.word[arcs] == END, self._start, next_states).astype(
                    np.int32
                )
            )
            if order < self._order:
                total = np.maximum(stats.total, 1)
                backoff = np.where(
                    stats.total > 0, stats.discounted / DISCOUNT_UNIT / total, 1.0
                )
                failures.append(
                    np.append(history_offset + ngrams.suffix, state_offsets[order] - 1)
                )
                failure_weights.append(np.log10(backoff))

        self._arcs = pd.Index(np.concatenate(labels))
        self._weights = np.concatenate(weights)
        self._targets = np.concatenate(targets)
        self._failures = np.concatenate(failures)
        self._failure_weights = np.concatenate(failure_weights)

    def log_probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Compute the log10 probability of each token in a single left-to-right pass.

        Tokens are split into lanes that are processed in lockstep. A state depends only on the last order - 1
        tokens, so each lane derives its initial state by first reading that many preceding tokens.
        """
        context_size = self._order - 1
        num_lanes = -(-len(tokens) // _LANE_TOKENS)
        padded = np.pad(
            tokens,
            (context_size, num_lanes * _LANE_TOKENS - len(tokens)),
            constant_values=END,
        )
        states = np.full(num_lanes, _ROOT_STATE)
        step_weights = []
        for step in range(context_size + _LANE_TOKENS):
            states, weights = self._advance(
                states, padded[step::_LANE_TOKENS][:num_lanes]
            )
            step_weights.append(weights)
        return np.column_stack(step_weights[context_size:]).ravel()[: len(tokens)]

    def _advance(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one word per state, following failure arcs as needed, and return the next states and weights."""
        states, weights, arcs = (
            states.astype(np.int64),
            np.zeros(len(states)),
            words.astype(np.int64),
        )
        pending = np.flatnonzero(states != _ROOT_STATE)
        while len(pending):
            arc_indices = self._arcs.get_indexer(
                states[pending] * self._words + words[pending]
            )
            arcs[pending[arc_indices >= 0]] = arc_indices[arc_indices >= 0]
            unmatched = pending[arc_indices < 0]
            weights[unmatched] += self._failure_weights[states[unmatched]]
            states[unmatched] = self._failures[states[unmatched]]
            pending = unmatched[states[unmatched] != _ROOT_STATE]
        return self._targets[arcs], weights + self._weights[arcs]
