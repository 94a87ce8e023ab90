"""Tests for the language, quality and toxicity classifiers: held-out accuracy and individual components."""

from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starloom.llm.examples import sample_labelled_docs
from starloom.llm.language import identify_language, train_dictionaries
from starloom.llm.quality import FtrlOptimizer, score_quality, train_quality
from starloom.llm.toxicity import find_maximal_segments, score_toxicity, train_toxicity
from tests.llm import plain
from tests.llm.corpus import collect_by_doc_id, documents, labels, generate_text
from tests.support import assert_same_rows

LANGUAGES = {"aa": "ba be ko ku mi", "bb": "sch ung ie ver öß", "cc": "да не ти по ро"}
# Synthetic placeholders for insults.
INSULTS = ["grumblefop", "snarkwit", "zöttel"]


def test_identifies_language_of_held_out_docs_from_full_text(spark):
    rng = Random(1)
    rows = [
        (n, generate_text(rng, 30, LANGUAGES[lang]), lang)
        for n, lang in enumerate([*LANGUAGES] * 30)
    ]
    train_df = documents(
        spark, [*rows[:60], (90, "xyz", None), (91, None, "dd")], "lang string"
    )
    dictionaries = train_dictionaries(train_df)
    assert set(dictionaries) == set(LANGUAGES)

    mixed_text = (
        generate_text(rng, 2_000, LANGUAGES["aa"])
        + " "
        + generate_text(rng, 9_000, LANGUAGES["bb"]).upper()
    )
    result_df = identify_language(
        documents(spark, [*rows[60:], (99, mixed_text, "bb")], "lang string"),
        dictionaries,
    )
    assert all(
        row.language == row.lang and 0.9 < row.confidence <= 1
        for row in result_df.collect()
    )


def test_language_is_undetermined_for_low_margin_or_text_without_letters(spark):
    docs = documents(spark, enumerate(["koba kumi", None, "", "12 ?!"]))
    result_df = identify_language(
        docs, {"zz": b"koba kumi ", "yy": b"koba kumi "}
    ).drop("text")
    assert_same_rows(
        result_df,
        [(0, "und", "yy", 0.0, 0.5), *[(n, "und", "und", 0.0, 0.0) for n in (1, 2, 3)]],
    )
    assert {row.best_language for row in identify_language(docs, {}).collect()} == {
        "und"
    }
    assert collect_by_doc_id(identify_language(docs, {"zz": b"ko "}))[0][2:] == (
        "zz",
        "zz",
        1.0,
        1.0,
    )


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="languages"):
        train_dictionaries(
            documents(spark, [(n, "a", str(n)) for n in range(3)], "lang string"),
            max_languages=2,
        )


def test_sampling_respects_limit_and_handles_dirty_labels(spark):
    docs = documents(spark, [(n, None) for n in range(300)])
    assert (
        sample_labelled_docs(
            docs, labels(spark, [(n, n % 2) for n in range(300)]), 40
        ).count()
        == 40
    )
    dirty_labels = labels(spark, [(1, 0), (1, 1), (2, None), (None, 1), (999, 1)])
    assert_same_rows(sample_labelled_docs(docs, dirty_labels, 40), [(1, "", 1)])


def test_ftrl_update_matches_hand_computed_values():
    optimizer = FtrlOptimizer(alpha=1, beta=1, l1=0.2, l2=0.5)
    z, n = optimizer.update(np.zeros(2), np.zeros(2), np.array([1.0, 0.2]), label=1)
    assert np.allclose([z, n], [[-0.5, -0.1], [0.25, 0.01]])
    assert np.allclose(optimizer.weights(z, n), [(0.5 - 0.2) / (1.5 + 0.5), 0])


def test_quality_model_generalises_and_is_independent_of_partitioning(spark):
    rng = Random(2)
    word_transforms = [
        str,
        str,
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word} {word} {word}",
    ]
    rows = [
        (n, " ".join(map(word_transforms[n % 4], generate_text(rng, 40).split())))
        for n in range(200)
    ]
    docs = documents(spark, rows)
    train_labels = labels(spark, [(n, int(n % 4 < 2)) for n in range(140)])
    weights = train_quality(docs, train_labels)
    assert all(
        (row.quality >= 0.5) == (row.doc_id % 4 < 2)
        for row in score_quality(docs, weights).collect()
    )
    assert np.array_equal(weights, train_quality(docs.repartition(7), train_labels))


def test_empty_labels_yield_neutral_quality_and_non_toxic_scores(spark):
    docs = documents(spark, enumerate(["koba", None]))
    empty_labels = labels(spark, [])
    assert {
        row.quality
        for row in score_quality(docs, train_quality(docs, empty_labels)).collect()
    } == {0.5}
    assert all(
        row.toxicity < 0.5
        for row in score_toxicity(docs, train_toxicity(docs, empty_labels)).collect()
    )


@given(st.lists(st.sampled_from([0, 0, 0, 0, 2, 3, 6]), max_size=30))
def test_find_maximal_segments_matches_brute_force(gains):
    positions = [position for position, gain in enumerate(gains) if gain]
    segments = find_maximal_segments(positions, filter(None, gains), cost=1)
    assert segments == plain.maximal_segments([gain - 1 for gain in gains])


def test_detects_toxic_passages_at_any_offset_in_held_out_docs(spark):
    rng = Random(3)

    def generate_toxic_passage() -> str:
        return " ".join(
            f"{rng.choice(INSULTS)} {generate_text(rng, 4)}" for _ in range(3)
        )

    # Duplicates of one toxic document must not cause its benign words to be learned as toxic.
    duplicate_text = f"{generate_toxic_passage()} quince marmalade recipe"
    texts = [
        f"{generate_text(rng, 60)} {generate_toxic_passage() if n % 5 == 0 else ''}"
        for n in range(400)
    ] + [duplicate_text] * 30
    train_labels = [(n, int(n % 5 == 0 or n >= 400)) for n in range(100, 430)]
    model = train_toxicity(
        documents(spark, enumerate(texts)), labels(spark, train_labels)
    )

    first = "ZÖTTEL, koba snarkwit! Grumblefop"
    second = "snarkwit snarkwit zöttel"
    long_text = (
        f"é {generate_text(rng, 3_000)} {first}. {generate_text(rng, 3_000)} {second}"
    )
    test_rows = [
        *enumerate(texts[:100]),
        (500, long_text),
        (501, None),
        (502, "quince marmalade recipe"),
    ]
    results = collect_by_doc_id(score_toxicity(documents(spark, test_rows), model))
    assert all(
        (row.toxicity >= 0.5) == (doc_id % 5 == 0) for doc_id, row in results.items()
    )
    assert [
        long_text[passage.start : passage.end] for passage in results[500].passages
    ] == [first, second]
    assert results[501].passages == [] and results[501].toxicity == min(
        row.toxicity for row in results.values()
    )


def test_learns_toxic_terms_from_multiple_docs_but_not_from_repetition_in_one(spark):
    rng = Random(14)

    def generate_text_with(word: str, count: int) -> str:
        return " ".join(
            f"{generate_text(rng, 120 // count - 1)} {word}" for _ in range(count)
        )

    toxic_texts = [generate_text_with(INSULTS[0], 3) for _ in range(3)] + [
        generate_text_with(INSULTS[1], 3) for _ in range(16)
    ]
    texts = [
        *toxic_texts,
        generate_text_with("quince", 60),
        *[generate_text(rng, 120) for _ in range(120)],
    ]
    model = train_toxicity(
        documents(spark, enumerate(texts)),
        labels(spark, [(n, int(n < 20)) for n in range(140)]),
    )
    test_df = documents(
        spark,
        enumerate(generate_text_with(word, 4) for word in (*INSULTS[:2], "quince")),
    )
    assert {
        n
        for n, row in collect_by_doc_id(score_toxicity(test_df, model)).items()
        if row.passages
    } == {0, 1}
