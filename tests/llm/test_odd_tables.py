"""Tests for document operators on edge-case input, and for the jobs on sample data."""

import hashlib
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from starloom.llm import bpe, jobs
from starloom.llm.contamination import find_contamination
from starloom.llm.fingerprints import (
    compare_fingerprints,
    fingerprint_classes,
    with_fingerprints,
)
from starloom.llm.language import identify_language, train_dictionaries
from starloom.llm.likelihood import score_likelihood
from starloom.llm.near_duplicates import near_duplicate_classes
from starloom.llm.quality import score_quality, train_quality
from starloom.llm.repeats import remove_repeats
from starloom.llm.toxicity import score_toxicity, train_toxicity
from tests.llm import plain
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    collect_by_doc_id,
    make_edge_case_documents,
)
from tests.support import assert_same_rows, sample_folder


def make_parity_labels(docs):
    return docs.select("doc_id", (col("doc_id") % 2).alias("label"))


COLUMN_ADDING_OPERATORS = {
    "language": lambda docs: identify_language(docs, train_dictionaries(docs)),
    "toxicity": lambda docs: score_toxicity(
        docs, train_toxicity(docs, make_parity_labels(docs))
    ),
    "quality": lambda docs: score_quality(
        docs, train_quality(docs, make_parity_labels(docs))
    ),
    "repeats": remove_repeats,
    "tokens": lambda docs: bpe.encode(docs, jobs.load_vocabulary()),
    "contamination": lambda docs: find_contamination(
        docs, docs.selectExpr("doc_id item_id", "left(text, 30) text")
    ),
    "fingerprints": with_fingerprints,
    "compared_fingerprints": lambda docs: compare_fingerprints(
        docs, ["source"], min_likeness=0.5
    ),
}
OPERATORS = COLUMN_ADDING_OPERATORS | {
    "likelihood": lambda docs: score_likelihood(docs, col("doc_id") > 1),
    "near_duplicates": near_duplicate_classes,
    "fingerprint_classes": fingerprint_classes,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_edge_case_rows_and_columns(spark, name):
    docs = make_edge_case_documents(spark)
    preserved_columns = (
        ["doc_id", *CONFLICTING_COLUMN_NAMES]
        if name in COLUMN_ADDING_OPERATORS
        else ["doc_id"]
    )
    result_df = OPERATORS[name](
        docs.withColumns(
            dict.fromkeys(["ids", "matches", "passages", "quality"], lit(0))
        )
    )
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert_same_rows(
        [[row[column] for column in preserved_columns] for row in result_df.collect()],
        docs.select(preserved_columns),
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_no_rows_for_empty_input(spark, name):
    assert (
        OPERATORS[name](make_edge_case_documents(spark).filter("doc_id = 99")).collect()
        == []
    )


@pytest.mark.parametrize(
    "job, table, truth, fold, folds, accuracy",
    [
        (jobs.languages, "documents", "lang", 0, 5, 0.98),
        (jobs.toxicity, "labels", "toxic", 0, 5, 0.95),
        (jobs.quality, "labels", "quality", 1, 3, 0.98),
    ],
)
def test_held_out_accuracy_on_sample_data(
    spark, job, table, truth, fold, folds, accuracy
):
    data_dir = sample_folder("sf0.01")
    predictions = collect_by_doc_id(job(spark, data_dir))
    labels = collect_by_doc_id(jobs.read_table(spark, data_dir, table))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        for doc_id, row in predictions.items()
    )
    prediction_column = "lang_pred" if truth == "lang" else "predicted"
    assert (
        np.mean(
            [
                predictions[doc_id][prediction_column] == row[truth]
                for doc_id, row in labels.items()
                if predictions[doc_id].held_out
            ]
        )
        >= accuracy
    )


def test_deduplicated_text_digests_match_reference(spark):
    data_dir = sample_folder("sf0.001")
    rows = (
        jobs.read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    digests = [
        hashlib.sha256(" ".join(words).encode()).hexdigest()
        for words in plain.remove_repeated_spans(rows, 50)
    ]
    assert_same_rows(
        jobs.repeats(spark, data_dir).select("doc_id", "kept_sha256"),
        zip(dict(rows), digests),
    )
