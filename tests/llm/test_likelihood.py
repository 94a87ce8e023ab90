"""Tests for the sharded backoff automaton against a recursive Kneser-Ney reference model."""

from collections import Counter
from math import log10
from random import Random

import pytest
from pyspark.sql.functions import col

from starloom.llm.likelihood import score_likelihood
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)
from tests.support import assert_same_rows

END = plain.KneserNey.END


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_sharded_scores_match_reference_model(spark_at_scale, order):
    rng = Random(order)
    texts = (
        [generate_text(rng, rng.randrange(150), "a B") for _ in range(50)]
        + EDGE_CASE_TEXTS[:-1]
        + ["la le " * 9_000] * 2
    )
    train_texts = [text for doc_id, text in enumerate(texts) if doc_id % 3]
    docs = documents(spark_at_scale, enumerate(texts))
    results = collect_by_doc_id(
        score_likelihood(
            docs,
            col("doc_id") % 3 != 0,
            order,
            block_bytes=2_000,
            tokens_per_shard=8_000,
        )
    )

    model = plain.KneserNey(train_texts, order)
    counts = Counter(
        token for text in train_texts for token in [*plain.words(text, lower=True), END]
    )
    for doc_id, text in enumerate(texts):
        row, token_counts = results[doc_id], [
            counts[token] for token in [*plain.words(text, lower=True), END]
        ]
        unigram_score = sum(
            log10((count + 0.5) / (counts.total() + 0.5 * (len(counts) + 1)))
            for count in token_counts
        )
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
        )
        assert (row.score, row.unigram_score) == pytest.approx(
            (model.score(text), unigram_score), rel=1e-9
        )


def test_probabilities_sum_to_one_for_any_context():
    model = plain.KneserNey(
        [generate_text(Random(seed), 40, "a b") for seed in range(9)], order=3
    )
    vocabulary = [*(word for (word,) in model.counts[1]), "unknown"]
    for context in [("no", "such"), *(ngram[:2] for ngram in model.counts[3])]:
        assert sum(
            model.probability((*context, word)) for word in vocabulary
        ) == pytest.approx(1)


def test_scores_are_zero_without_training_rows(spark):
    scored_df = score_likelihood(
        documents(spark, [(None, "a b"), (None, None)]), col("doc_id") > 0
    )
    assert_same_rows(
        scored_df.select("trained", "n_tokens", "n_known", "score"),
        [(False, 3, 0, 0.0), (False, 1, 0, 0.0)],
    )
