"""Synthetic text generators and DataFrame helpers for tests."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tests.support import make_df

# Null, empty and blank texts, non-ASCII and control characters, a very long word, and a very long text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?! 12",
    "Ünï 東京 \U0001f600\x00\x85x",
    "z" * 70_000,
    "la le lo lu " * 100_000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "_work _version _spans _rest _text_digest row label count group member node words anchors".split()


def generate_text(
    rng: Random, num_words: int, syllables: str = "ba be ko ku mi mo ra re ta tu"
) -> str:
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 5)))
        for _ in range(num_words)
    )


def replace_random_words(rng: Random, text: str, num_replacements: int) -> str:
    words = text.split()
    for _ in range(num_replacements):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    return make_df(
        spark, ", ".join(filter(None, ["doc_id long, text string", extra_schema])), rows
    ).repartition(3)


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, "doc_id long, label int", rows)


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build edge-case documents with nulls, a duplicate row, a duplicate ID, invalid UTF-8 and conflicting columns."""
    rows = [
        (doc_id, text, "aa", "web", len(text or ""))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        rows[4],
        (4, "another text", None, None, None),
        (None, EDGE_CASE_TEXTS[4], "bb", None, 1),
        (None,) * 5,
    ]
    docs = documents(spark, rows, "lang string, source string, n_chars long")
    corrupted_text = when(col("doc_id") == 3, lit(b"a\xff b").cast("string")).otherwise(
        col("text")
    )
    return docs.withColumns(
        {"text": corrupted_text}
        | {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )
