"""Tests for byte-pair encoding, using the tokenizers library as the reference."""

import json
import os
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from starloom.llm import bpe
from starloom.llm.jobs import TOKENIZER_FILE, load_vocabulary
from starloom.llm.vocabulary import Vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows, make_df

EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|STARTOFTEXT|>",
    "'s",
    "'LL",
    "'",
    "İ",
    "Σ",
    "ẞ",
    "É",
    "e",
    "\u0301",
]
EDGE_CASE_FRAGMENTS += ["\xa0", "\u2003", " ", "\x1c", "\x85", "\n"]
EDGE_CASE_FRAGMENTS += [
    "a",
    "aa",
    "ab",
    "ing",
    "Tion",
    ".",
    "!!",
    "-",
    "12",
    "½",
    "×",
    "東",
    "\U0001f600",
]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return load_vocabulary()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map("".join),
    st.integers(8, 20),
)
def test_merged_leaf_tokens_match_full_text_encoding(
    vocabulary, library, text, leaf_bytes
):
    leaves = bpe.bisect_text(vocabulary.spell(pa.array([text]))[0].as_py(), leaf_bytes)
    encoded = [
        np.array(ids, np.int32)
        for ids in vocabulary.merge(pa.array(leaves)).to_pylist()
    ]
    assert (
        bpe.merge_leaf_tokens(vocabulary, [encoded])[0].tolist()
        == library.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize("leaf_bytes", [200, 1 << 30])
def test_encode_and_decode_match_reference_tokenizer(
    spark_at_scale, vocabulary, library, leaf_bytes
):
    rng = Random(7)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(400)))
        for _ in range(40)
    ]
    texts += [
        generate_text(rng, 3_000).replace(" ", ""),
        "a" * 1_001,
        " " * 500,
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[40])]
    encoded_df = bpe.encode(documents(spark_at_scale, rows), vocabulary, leaf_bytes)
    results = encoded_df.withColumn(
        "decoded", bpe.decoded(col("ids"), vocabulary)
    ).collect()
    assert_same_rows([row[:2] for row in results], rows)
    for row in results:
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == library.decode(row.ids, skip_special_tokens=False)


def test_readable_decoding_restores_normalised_text_and_skips_invalid_ids(
    spark, vocabulary, library
):
    ids = library.encode("Zoë’s  東京!<|endoftext|>x", add_special_tokens=False).ids
    df = make_df(spark, "ids array<int>", [([-1, *ids, None, 10**6],), (None,), ([],)])
    decoded_df = df.select(bpe.decoded(col("ids"), vocabulary, readable=True))
    assert_same_rows(decoded_df, [("zoë ’ s 東京 ! <|endoftext|> x",), ("",), ("",)])


def test_rejects_unsupported_tokenizer_config(library, tmp_path: Path):
    (tmp_path / "other.json").write_text(
        json.dumps(json.loads(library.to_str()) | {"normalizer": None})
    )
    with pytest.raises(ValueError, match="supported"):
        Vocabulary(str(tmp_path / "other.json"))
