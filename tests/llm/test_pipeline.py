"""Tests for the corpus pipeline on a synthetic corpus with one injected case per stage."""

from random import Random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
    generate_text,
    replace_random_words,
)
from tests.support import make_df

_random = Random(12)
CLEAN_TEXTS = [generate_text(_random, 150) for _ in range(40)]
LOW_QUALITY_TEXTS = [
    generate_text(_random, 50).upper().replace(" ", "!! ") for _ in range(20)
]
ITEM = generate_text(_random, 30)
OWN_PART = generate_text(_random, 120)
INJECTED_TEXTS = {
    100: CLEAN_TEXTS[0],
    101: replace_random_words(_random, CLEAN_TEXTS[1], 2),
    102: f"{OWN_PART}\n{' '.join(CLEAN_TEXTS[2].split()[:60])}",
    103: " ".join(CLEAN_TEXTS[3].split()[:70]),
    104: f"{generate_text(_random, 80)} {ITEM}",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rows = [
        (doc_id, text, "aa", "web", len(text))
        for doc_id, text in [
            *enumerate(CLEAN_TEXTS + LOW_QUALITY_TEXTS),
            *INJECTED_TEXTS.items(),
        ]
    ]
    tables = {
        "documents": documents(spark, rows, "lang string, source string, n_chars long"),
        "labels": make_df(
            spark,
            "doc_id long, quality int",
            [(doc_id, int(doc_id < 40)) for doc_id in range(10, 55)],
        ),
        "benchmark": make_df(spark, "item_id long, text string", [(1, ITEM)]),
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, folder):
    results = collect_by_doc_id(corpus_pipeline.run(spark, folder))
    assert {doc_id: row.text for doc_id, row in results.items()} == dict(
        enumerate(CLEAN_TEXTS)
    ) | {102: OWN_PART}
    for row in results.values():
        assert (row.n_chars, row.decoded, row.n_tokens) == (
            len(row.text),
            row.text,
            len(row.ids),
        )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_preserves_columns_and_handles_edge_case_and_empty_input(
    spark, folder, name
):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = make_edge_case_documents(spark).withColumns(
        dict.fromkeys(["quality", "contaminated", "n_removed", "kept"], lit("x"))
    )
    result_df = stage(spark, docs, folder)
    assert (
        result_df.dtypes[: len(docs.columns) if name == "bpe" else None] == docs.dtypes
    )
    assert {row[: len(docs.columns)] for row in result_df.collect()} == set(
        map(tuple, docs.collect())
    )
    assert stage(spark, docs.filter("doc_id = 99"), folder).collect() == []
