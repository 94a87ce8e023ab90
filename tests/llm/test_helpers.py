"""Tests for word tokenization, array utilities, and batched and grouped row processing in Python."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from starloom.llm.arrays import (
    mix64,
    label_connected_components,
    rolling_hashes,
    rolling_min,
)
from starloom.llm.tasks import map_groups, checkpoint_by_key
from starloom.llm.words import Words
from tests.llm import plain
from tests.support import assert_same_rows, executed_plan


@given(st.lists(st.text("ab \t\n\x0b\x00\x1fé\xa0", max_size=40), min_size=2))
def test_tokenization_matches_reference_and_hashes_uniquely_identify_words(texts):
    words = Words.between_spaces(pa.array(texts)[1:])
    expected = [plain.words(text) for text in texts[1:]]
    all_words = [word for doc_words in expected for word in doc_words]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.spaced()[0].tobytes().decode() == "".join(
        f"{word} " for word in all_words
    )
    hashes = words.hashes().tolist()
    assert len(set(all_words)) == len(set(hashes)) == len(set(zip(all_words, hashes)))


def test_folding_lowercases_strips_punctuation_and_preserves_offsets():
    words = Words.folded(pa.array(["x", "«İÉa»—don’t!"]))
    assert words.spaced()[0].tobytes().decode() == "x iéa don t "
    assert words.code_point_spans(1, 1, 2) == (1, 9)


@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 9))
def test_rolling_min_and_hashes_match_reference_windows(values, width):
    windows = plain.windows(values, width)
    array = np.array(values, np.int64)
    assert rolling_min(array, width).tolist() == list(map(min, windows))
    hashes = rolling_hashes(mix64(array), width).tolist()
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


@given(st.sets(st.tuples(st.integers(0, 11), st.integers(0, 11))))
def test_connected_components_are_labelled_by_min_reachable_node(edges):
    adjacency = np.zeros((12, 12), bool)
    for a, b in edges:
        adjacency[a, b] = adjacency[b, a] = True
    reachable = np.linalg.matrix_power(adjacency | np.eye(12, dtype=bool), 12)
    assert (
        label_connected_components(adjacency).tolist()
        == reachable.argmax(axis=1).tolist()
    )


def test_map_groups_does_not_split_groups_across_arrow_batches(spark_uncoalesced):
    spark_uncoalesced.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    df = spark_uncoalesced.range(400).selectExpr("bigint(sqrt(id)) AS key")

    def count_rows(batch, bounds):
        return [
            {"key": batch["key"][start : start + 1], "size": [end - start]}
            for start, end in pairwise(bounds)
        ]

    assert_same_rows(
        map_groups(df, "key", count_rows, "key long, size long"),
        [(key, 2 * key + 1) for key in range(20)],
    )


def test_checkpoint_by_key_avoids_reshuffle_on_same_key(spark):
    checkpointed_df = checkpoint_by_key(spark.range(50), "id")
    assert "Exchange" not in executed_plan(checkpointed_df.groupBy("id").count())
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
