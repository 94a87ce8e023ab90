"""Predefined jobs over a corpus directory. Each takes (spark, data_dir) and returns a DataFrame.

The directory contains `documents` (doc_id, text, lang), `labels` (doc_id, quality, toxic), `pages` (page_id, url, html)
and `benchmark` (item_id, text), each stored as `<name>.parquet`. Jobs that train a model hold out one fold of the
documents and flag it in the output, so the model can be evaluated on unseen text.
"""

import hashlib
import os
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from starloom.llm import bpe
from starloom.llm.contamination import find_contamination
from starloom.llm.extraction import extract_main_text
from starloom.llm.fingerprints import fingerprint_classes
from starloom.llm.language import identify_language, train_dictionaries
from starloom.llm.likelihood import score_likelihood
from starloom.llm.near_duplicates import ChosenPathSearch, near_duplicate_classes
from starloom.llm.quality import score_quality, train_quality
from starloom.llm.repeats import remove_repeats
from starloom.llm.toxicity import score_toxicity, train_toxicity
from starloom.llm.vocabulary import Vocabulary

TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read one column of the `labels` table as (doc_id, label)."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", col(label_col).alias("label")
    )


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the tokenizer vocabulary from `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    return Vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in `fold`. Uses the CRC32 of doc_id so other tools can reproduce the split."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag predictions whose margin is too small to be reliable."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    return identify_language(docs, train_dictionaries(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        col("best_language").alias("lang_pred"),
        col("confidence").alias("score"),
        "margin",
        (col("language") != col("best_language")).alias("rejected"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic passages."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = train_toxicity(
        docs, read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        *_prediction_columns("toxicity", held_out), "passages"
    )


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high-quality prose."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    weights = train_quality(
        docs, read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return score_quality(docs, weights).select(
        *_prediction_columns("quality", held_out)
    )


def repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed as duplicates of earlier documents, and hash the remaining whitespace-normalized text."""
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s\s+|[\x09-\x0D]", " ")
    )
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under trigram and unigram models trained on the corpus."""
    return score_likelihood(
        read_table(spark, data_dir, "documents"), training=~in_fold(1, 5)
    ).select(
        "doc_id",
        (~col("trained")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document and return its token count, with SHA-256 digests of the token ids and decoded text."""
    vocabulary = load_vocabulary()
    encoded_df = bpe.encode(read_table(spark, data_dir, "documents"), vocabulary)
    return encoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        arrow_udf(_hash_token_ids, "string")("ids").alias("ids_sha256"),
        sha2(bpe.decoded(col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% similarity and flag the one to keep in each cluster."""
    return near_duplicate_classes(
        read_table(spark, data_dir, "documents"), ChosenPathSearch(percent=85)
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark passages and list the matches."""
    result_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return result_df.select(
        "doc_id",
        "contaminated",
        size("matches").cast("long").alias("n_matches"),
        "matches",
    )


def fingerprint_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose spot signatures have at least 80% Jaccard similarity."""
    return fingerprint_classes(read_table(spark, data_dir, "documents"))


def _prediction_columns(probability_col: str, held_out: Column) -> list[Column]:
    score = col(probability_col)
    predicted = (score >= 0.5).cast("int").alias("predicted")
    return [col("doc_id"), held_out.alias("held_out"), score.alias("score"), predicted]


def _hash_token_ids(lists: pa.Array) -> pa.Array:
    """Return the SHA-256 digest of each token id list, encoded as little-endian unsigned 32-bit integers."""
    ids = lists.values.to_numpy().astype("<u4")
    offsets = lists.offsets.to_pylist()
    return pa.array(
        [
            hashlib.sha256(ids[start:end]).hexdigest()
            for start, end in pairwise(offsets)
        ],
        pa.string(),
    )
