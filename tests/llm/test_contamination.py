"""Tests for the q-gram filter and banded alignment, using the full edit distance as the reference."""

from random import Random

import pyarrow as pa
import pytest

from starloom.llm import contamination
from starloom.llm.contamination import EditBudget, find_contamination
from tests.llm import plain
from tests.llm.corpus import collect_by_doc_id, documents, generate_text
from tests.support import make_df

ITEM_SCHEMA = "item_id long, text string"


def add_typos(rng: Random, text: str, num_edits: int) -> str:
    """Apply random character insertions, deletions and substitutions to the text."""
    for _ in range(num_edits):
        position = rng.choice([0, len(text) - 1, *rng.sample(range(len(text)), 6)])
        replacement, num_removed = rng.choice([("x", 0), ("", 1), ("y", 1)])
        text = text[:position] + replacement + text[position + num_removed :]
    return text


@pytest.mark.parametrize(
    "budget, shard_chars", [(EditBudget(), 10**6), (EditBudget(96, 24, 0.15, 4), 150)]
)
def test_finds_exactly_the_matches_within_edit_budget(
    spark_at_scale, budget, shard_chars
):
    rng = Random(8)
    items = [
        generate_text(rng, 30).replace(" ", "")[:length]
        for length in (24, 31, 50, 77, 96)
    ] + ["ab" * 30]
    texts = []
    for item in items * 25:
        prefix, suffix = (
            "".join(rng.choices("abko", k=rng.choice([0, 0, 3, 40]))) for _ in range(2)
        )
        num_edits = rng.randint(0, int(len(item) * budget.error_rate) + 2)
        texts.append(prefix + add_typos(rng, item, num_edits) + suffix)
    texts += [items[4][:48], items[4][48:]]

    docs = documents(spark_at_scale, enumerate(texts))
    benchmark = make_df(spark_at_scale, ITEM_SCHEMA, enumerate(items))
    for row in find_contamination(
        docs.orderBy("doc_id"), benchmark, budget, shard_chars
    ).collect():
        distances = [
            (n, plain.substring_edit_distance(item, row.text), len(item))
            for n, item in enumerate(items)
        ]
        expected = [
            (n, d)
            for n, d, size in distances
            if d <= size * budget.error_rate and d < size // budget.q
        ]
        assert [(match.item_id, match.edits) for match in row.matches] == expected
        assert row.contaminated == bool(expected)


def test_detects_excerpt_from_any_offset_in_benchmark_item(spark):
    item = generate_text(Random(12), 60).replace(" ", "")[:300]
    texts = [
        item[start : start + size]
        for size in (89, 90, 96, 110)
        for start in range(len(item) - size + 1)
    ]
    results = find_contamination(
        documents(spark, enumerate(texts)), make_df(spark, ITEM_SCHEMA, [(1, item)])
    ).collect()
    lengths_and_edits = {
        (len(row.text), *(match.edits for match in row.matches)) for row in results
    }
    assert lengths_and_edits == {(89,), (90, 6), (96, 0), (110, 0)}


@pytest.mark.parametrize("budget", [EditBudget(), EditBudget(30, 24, 0.15, 4)])
def test_fuzzy_excerpt_matches_agree_with_full_edit_distance(spark, budget):
    rng, size = Random(13), budget.passage_chars
    item = generate_text(rng, 60).replace(" ", "")[: size + 30]
    max_edits = int(size * budget.error_rate)
    passages = plain.windows(item, size)
    texts = [
        f"ko{add_typos(rng, ''.join(passage), rng.randint(0, max_edits + 4))}ba"
        for passage in passages
    ]
    docs = documents(spark, enumerate(texts))
    benchmark = make_df(spark, ITEM_SCHEMA, [(1, item)])
    for row in find_contamination(docs, benchmark, budget).collect():
        distances = [
            d
            for passage in passages
            if (d := plain.substring_edit_distance(passage, row.text)) <= max_edits
        ]
        expected = (
            [(min(distances), len(distances) / len(passages))] if distances else []
        )
        assert [(match.edits, match.coverage) for match in row.matches] == expected


def test_matches_are_independent_of_hit_batch_size(monkeypatch):
    rng = Random(14)
    items = [generate_text(rng, 25), generate_text(rng, 6), "ab" * 60]
    texts = pa.array(
        [
            " ".join(add_typos(rng, item, n) for item in rng.choices(items, k=3))
            for n in range(9)
        ]
    )
    matcher = contamination._BandedMatcher(
        pa.table({"item_id": range(len(items)), "text": items}), EditBudget()
    )
    expected = matcher(texts)
    monkeypatch.setattr(contamination, "_HITS_AT_ONCE", 150)
    assert matcher(texts) == expected and all(expected["matches"])


def test_matching_ignores_case_and_formatting_and_reports_original_offsets(spark):
    rng = Random(9)
    item = generate_text(rng, 80, "pré gü ñu lo ta")
    reformatted_item = item.upper().replace(" ", ",\n")
    texts = [
        f"é! {generate_text(rng, 30_000)} «{reformatted_item}» end",
        " ".join(item.split()[20:45]),
        "ok",
        "a" * 200_000,
        None,
    ]
    items = [
        (1, item),
        (1, item),
        (2, "ok"),
        (3, None),
        (None, "a" * 300),
        (4, "?" * 50),
    ]
    results = collect_by_doc_id(
        find_contamination(
            documents(spark, enumerate(texts)), make_df(spark, ITEM_SCHEMA, items)
        )
    )

    [full_match], [partial_match], [repetitive_match] = (
        results[doc_id].matches for doc_id in (0, 1, 3)
    )
    assert (texts[0][full_match.start : full_match.end], full_match.coverage) == (
        reformatted_item,
        1.0,
    )
    assert 0 < partial_match.coverage < 0.5 and repetitive_match.item_id is None
    assert not results[2].contaminated and results[4].matches == []


def test_empty_benchmark_flags_no_documents(spark):
    docs = documents(spark, [(1, generate_text(Random(1), 50))])
    assert (
        not find_contamination(docs, make_df(spark, ITEM_SCHEMA, []))
        .first()
        .contaminated
    )


def test_rejects_edit_budget_that_violates_qgram_lemma():
    with pytest.raises(ValueError, match="lemma"):
        EditBudget(error_rate=0.2, q=8)
