"""Tests for repeated passages, near duplicates and fingerprints, checked against brute-force implementations."""

from random import Random

import pytest
from pyspark.sql.functions import array, lit, xxhash64

from starloom.llm.fingerprints import (
    compare_fingerprints,
    fingerprint_classes,
    pruned_jaccard,
    spot_signatures,
    with_fingerprints,
)
from starloom.llm.near_duplicates import (
    ChosenPathSearch,
    drop_near_duplicates,
    near_duplicate_classes,
)
from starloom.llm.repeats import remove_repeats, find_repeated_passages
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    replace_random_words,
)
from tests.support import assert_same_rows, executed_plan


@pytest.mark.parametrize(
    "width, max_docs_per_anchor", [(1, 2_000), (8, 2_000), (8, 3), (50, 2_000), (50, 3)]
)
def test_remove_repeats_matches_brute_force(spark_at_scale, width, max_docs_per_anchor):
    rng = Random(width)
    sources = [
        generate_text(rng, 200).split(),
        rng.choices("ab", k=300),
        ["x", "y", "X"] * 60,
    ]

    def concat_random_spans() -> str:
        spans = [
            rng.choice(sources)[rng.randrange(100) :][: rng.randrange(120)]
            for _ in range(3)
        ]
        return "".join(
            word + rng.choice([" ", " ", "\n", "\t "])
            for span in spans
            for word in span
        )

    rows = [
        *enumerate(
            [concat_random_spans() for _ in range(60)]
            + 2 * EDGE_CASE_TEXTS[:-1]
            + 2 * ["la le " * 3_000],
            start=-5,
        )
    ]
    rows += [rows[9], (7, concat_random_spans()), (None, rows[3][1])]
    rng.shuffle(rows)
    docs = documents(
        spark_at_scale,
        [(*row, row_number) for row_number, row in enumerate(rows)],
        "number long",
    )
    results = (
        remove_repeats(docs, width, max_docs_per_anchor).orderBy("number").collect()
    )
    for row, (_, text), expected_words in zip(
        results, rows, plain.remove_repeated_spans(rows, width), strict=True
    ):
        assert (plain.words(row.text), row.n_words) == (
            expected_words,
            len(plain.words(text)),
        )
        assert (
            row.n_removed
            == row.n_words - len(expected_words)
            == sum(end - start for start, end in row.removed)
        )
        assert row.n_removed or row.text == text


def test_preserves_whitespace_around_removed_spans_and_reports_all_occurrences(spark):
    docs = documents(
        spark, enumerate(["a b c", "x\n\na  b c y\nz a b\tc\n", " a b c\nq", "a b C"])
    )
    assert_same_rows(
        remove_repeats(docs, 3).select("text"),
        [("a b c",), ("x\n\ny\nz",), ("q",), ("a b C",)],
    )
    assert_same_rows(
        find_repeated_passages(docs, 3),
        [(0, 0, 3, 0), (1, 1, 4, 0), (1, 6, 9, 0), (2, 0, 3, 0)],
    )


@pytest.mark.parametrize(
    "search", [ChosenPathSearch(85), ChosenPathSearch(80, leaf_size=12)]
)
def test_near_duplicate_classes_match_brute_force(spark_at_scale, search):
    rng = Random(4)
    base_text = generate_text(rng, 200)
    boilerplate = generate_text(rng, 40)
    edit_chain = [generate_text(rng, 150)]
    for _ in range(25):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 2))
    variants = [
        replace_random_words(rng, base_text, rng.choice([2, 3, 3, 4, 9]))
        for _ in range(150)
    ]
    texts = [
        base_text,
        *variants,
        *edit_chain,
        *[f"{boilerplate} {generate_text(rng, 25)}" for _ in range(60)],
        *2 * EDGE_CASE_TEXTS,
    ]
    texts += ["One two", "one\nTWO ", "two one", "É", "é", *[edit_chain[3]] * 30]
    rng.shuffle(texts)
    shingle_sets = dict(enumerate(map(plain.shingles, texts)))
    component_ids = plain.classes(shingle_sets.items(), search.percent)
    expected = [
        (n, len(shingle_sets[n]), min_id, n == min_id)
        for n, min_id in component_ids.items()
    ]
    assert_same_rows(
        near_duplicate_classes(documents(spark_at_scale, enumerate(texts)), search),
        expected,
    )


def test_finds_near_duplicates_among_docs_with_long_shared_prefix(spark):
    rng = Random(13)
    prefix_a = generate_text(rng, 350)
    prefix_b = generate_text(rng, 350)
    suffixed_texts = [
        f"{prefix_a} {generate_text(rng, rng.randint(10, 75))}" for _ in range(150)
    ]
    paired_texts = [
        f"{prefix_b} {body} {generate_text(rng, 25)}"
        for body in [generate_text(rng, 30) for _ in range(75)] * 2
    ]
    rows = list(enumerate(suffixed_texts + paired_texts))
    result_df = near_duplicate_classes(
        documents(spark, rows), ChosenPathSearch(85, leaf_size=20)
    )
    expected = plain.classes(
        [(doc_id, plain.shingles(text)) for doc_id, text in rows], 85
    )
    assert_same_rows(result_df.select("doc_id", "component_id"), expected.items())


def test_deduplicates_at_exact_threshold_and_handles_duplicate_and_null_ids(spark):
    words = generate_text(Random(5), 24).split()
    full_text = " ".join(words)
    at_threshold = " ".join(words[:21])
    below_threshold = " ".join(words[4:])
    docs = documents(
        spark,
        [
            (1, full_text),
            (1, full_text),
            (2, at_threshold),
            (3, below_threshold),
            (None, full_text),
            (4, ""),
            (5, ""),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs, ChosenPathSearch(percent=85))
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(1,), (3,), (None,), (4,), (5,)]
    )


def test_signatures_hash_anchors_with_following_content_words(spark):
    def hash_words(*words: str):
        return xxhash64(*map(lit, words))

    cases = {
        "Rally of the Kick-off, for a long campaign": [
            hash_words("", "rally", "kick", "off"),
            hash_words("the", "kick", "off", "long"),
            hash_words("a", "long", "campaign"),
        ],
        "home | news": [hash_words("", "home", "news"), hash_words("home", "news")],
    }
    for text, expected_exprs in cases.items():
        actual, expected = (
            spark.range(1)
            .select(spot_signatures(lit(text)), array(*expected_exprs))
            .first()
        )
        assert actual == sorted(expected)


def test_fingerprints_cover_full_text_ignore_menus_and_avoid_python_udfs(spark):
    article = " the ".join(generate_text(Random(seed), 3) for seed in range(5_000))
    texts = [
        article,
        f"{article} Home News Sport",
        f"{article} the end",
        None,
        "?!",
        "of the",
    ]
    result_df = with_fingerprints(documents(spark, enumerate(texts)))
    fingerprints = {
        doc_id: row.fingerprint for doc_id, row in collect_by_doc_id(result_df).items()
    }
    assert (
        fingerprints[0] == fingerprints[1] != fingerprints[2]
        and fingerprints[3] == fingerprints[4] == "" != fingerprints[5]
    )
    assert not any(
        node in executed_plan(result_df) for node in ("Python", "Arrow", "Pandas")
    )


@pytest.mark.parametrize(
    "first, second, likeness",
    [
        ([1, 2, 3], [2, 3, 4], 0.5),
        ([1, 2], [1, 2, 3, 4], 0.5),
        ([1], [1, 2, 3], 0),
        ([], [1], 0),
        ([], [], 1),
    ],
)
def test_jaccard_prunes_by_set_size_only(spark, first, second, likeness):
    array_cols = (lit(values).cast("array<long>") for values in (first, second))
    assert (
        spark.range(1).select(pruned_jaccard(*array_cols, threshold=0.5)).first()[0]
        == likeness
    )


def test_compares_text_columns_and_tokenizes_each_once(spark):
    text = "the ba bo ko the ku mi mo the ra re ta"
    rows = [
        (1, text, text.upper()),
        (2, text, text[:-2] + "tu"),
        (3, text, "the ba bo ko"),
        (4, None, "?"),
    ]
    result_df = compare_fingerprints(
        documents(spark, rows, "draft string"), ["draft"], min_likeness=0.4
    )
    plan = executed_plan(result_df)
    assert plan.count("split(") == 2 and not any(
        node in plan for node in ("Python", "Arrow", "Pandas")
    )
    assert_same_rows(
        result_df.select("doc_id", "near_draft"),
        [(1, 1.0), (2, 0.5), (3, 0.0), (4, 1.0)],
    )


@pytest.mark.parametrize("percent", [50, 80])
def test_fingerprint_classes_match_brute_force(spark_at_scale, percent):
    rng = Random(6)
    phrases = [f"the {generate_text(rng, 3)}" for _ in range(25)]
    texts = [" ".join(rng.sample(phrases, rng.randint(1, 22))) for _ in range(120)]
    docs = documents(
        spark_at_scale, enumerate([*texts, *texts[:9], *2 * EDGE_CASE_TEXTS])
    )
    signatures = {
        n: frozenset(row.signatures)
        for n, row in collect_by_doc_id(with_fingerprints(docs)).items()
    }
    expected = [
        (n, len(signatures[n]), min_id)
        for n, min_id in plain.classes(signatures.items(), percent).items()
    ]
    assert_same_rows(fingerprint_classes(docs, percent / 100), expected)
