"""Naive pure-Python reference implementations of the operators."""

import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations
from math import log10

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER if lower else {})
    )


def windows(sequence: list, width: int) -> list[tuple]:
    return [
        tuple(sequence[start : start + width])
        for start in range(len(sequence) - width + 1)
    ]


def remove_repeated_spans(rows: list[tuple], width: int) -> list[list[str]]:
    """Return the words of each (doc_id, text) row after removing spans that also occur under a lower doc_id."""
    min_doc_ids = {}
    for doc_id, text in rows:
        for window in windows(words(text), width) if doc_id is not None else []:
            min_doc_ids[window] = min(min_doc_ids.get(window, doc_id), doc_id)
    remaining_words = []
    for doc_id, text in rows:
        doc_words, removed_positions = words(text), set()
        for start, window in enumerate(windows(doc_words, width)):
            if doc_id is not None and min_doc_ids[window] < doc_id:
                removed_positions.update(range(start, start + width))
        remaining_words.append(
            [
                word
                for position, word in enumerate(doc_words)
                if position not in removed_positions
            ]
        )
    return remaining_words


def shingles(text: str | None, width: int = 5) -> frozenset:
    doc_words = words(text, lower=True)
    return frozenset(
        windows(doc_words, min(width, len(doc_words))) if doc_words else []
    )


def classes(sets: Iterable[tuple[int, frozenset]], percent: int) -> dict[int, int]:
    """Map each ID to the minimum ID of its connected component, linking sets with Jaccard similarity >= `percent`%."""
    sets = list(sets)
    components = {doc_id: {doc_id} for doc_id, _ in sets}
    for (id_a, set_a), (id_b, set_b) in combinations(sets, 2):
        if (
            id_b not in components[id_a]
            and set_a
            and 100 * len(set_a & set_b) >= percent * len(set_a | set_b)
        ):
            merged = components[id_a] | components[id_b]
            components.update(dict.fromkeys(merged, merged))
    return {doc_id: min(component) for doc_id, component in components.items()}


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between the pattern and any substring of the text."""
    costs = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_costs, costs = costs, [i]
        for j, text_char in enumerate(text):
            costs.append(
                min(
                    prev_costs[j] + (pattern_char != text_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs)


def maximal_segments(
    scores: list[float], offset: int = 0
) -> list[tuple[int, int, float]]:
    """Find all maximal segments by taking the highest-scoring one (shortest on ties) and recursing on both sides."""
    spans = [(start, end) for end in range(len(scores) + 1) for start in range(end)]
    start, end = max(
        spans,
        key=lambda span: (sum(scores[span[0] : span[1]]), span[0] - span[1]),
        default=(0, 0),
    )
    if sum(scores[start:end]) <= 0:
        return []
    best = (offset + start, offset + end - 1, sum(scores[start:end]))
    return [
        *maximal_segments(scores[:start], offset),
        best,
        *maximal_segments(scores[end:], offset + end),
    ]


class KneserNey:
    """Recursive implementation of interpolated modified Kneser-Ney, with discounts rounded to multiples of 1/64."""

    START, END = 0, 1

    def __init__(self, texts: Iterable[str | None], order: int):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for length in range(order - 1, 0, -1):
            self.counts[length] = Counter(
                ngram[1:] for ngram in self.counts[length + 1]
            )
        self.discounts = {}
        self.totals = Counter()
        self.freed = defaultdict(float)
        for length, counts in self.counts.items():
            n = Counter([*counts.values(), 1, 2, 3, 4])
            estimates = {
                k: k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            }
            self.discounts[length] = [
                0,
                *(
                    min(max(round(64 * d), 8), 64 * k - 1) / 64
                    for k, d in estimates.items()
                ),
            ]
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                self.freed[ngram[:-1]] += self.discounts[length][min(count, 3)]

    def grams(self, text: str | None) -> list[tuple]:
        return windows(
            [self.START] * (self.order - 1) + words(text, lower=True) + [self.END],
            self.order,
        )

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        count = self.counts[len(ngram)][ngram]
        total = self.totals[ngram[:-1]]
        backoff_prob = self.probability(ngram[1:])
        if not total:
            return backoff_prob
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + self.freed[ngram[:-1]] * backoff_prob
        ) / total

    def score(self, text: str | None) -> float:
        return sum(log10(self.probability(ngram)) for ngram in self.grams(text))
