"""Five-stage pipeline that turns raw documents into training tokens.

Each stage is a function of (spark, docs, sf_dir), where sf_dir is the corpus directory containing `documents`, `labels`
and `benchmark`. Each consumes the full output of the previous stage. All but the last preserve the input columns,
regardless of their names. Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from starloom.llm import bpe, cli
from starloom.llm.contamination import find_contamination
from starloom.llm.jobs import read_labels, read_table, load_vocabulary
from starloom.llm.near_duplicates import drop_near_duplicates
from starloom.llm.quality import score_quality, train_quality
from starloom.llm.repeats import remove_repeats
from starloom.llm.tasks import save


def keep_good_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    The classifier is trained on the labelled input documents; if there are none, all documents are kept.
    Null text is scored as empty text, and duplicate rows are kept or dropped together.
    """
    weights = train_quality(docs, read_labels(spark, sf_dir, "quality"))
    return (
        score_quality(_wrap_in_row_struct(docs), weights)
        .filter(col("quality") >= 0.5)
        .select("row.*")
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest doc_id in each cluster of near-duplicates.

    Documents are linked when they share 80% of their five-word shingles. Duplicate rows are kept once.
    Rows without words or without a doc_id are kept.
    """
    return drop_near_duplicates(docs).to(docs.schema)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words found in an earlier document, and drop documents that lose all their words.

    `n_chars` is recomputed for modified texts. Null, empty and short texts, and rows without a doc_id, are unchanged.
    """
    deduped = remove_repeats(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("row"))
    )
    has_removals = col("n_removed") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", when(has_removals, length("text")).otherwise(col("row.n_chars"))
        )
    remaining_docs = deduped.filter(~has_removals | (col("n_removed") < col("n_words")))
    return (
        remaining_docs.select(row.alias("row"))
        .select("row.*")
        .to(docs.schema.toNullable())
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    flagged_docs = find_contamination(
        _wrap_in_row_struct(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_docs.filter(~col("contaminated")).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's token `ids`, `n_tokens`, and `decoded`, the text as a model will see it.

    Null or empty text produces no tokens. Existing columns with these three names are overwritten.
    """
    vocabulary = load_vocabulary()
    decoded = bpe.decoded(col("ids"), vocabulary, readable=True)
    return bpe.encode(docs, vocabulary).withColumns(
        {"n_tokens": size("ids").cast("long"), "decoded": decoded}
    )


STAGES = [
    ("quality", keep_good_prose),
    ("near_dedup", keep_one_of_each_class),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`. Each result is written as Parquet under spark.checkpoint.dir and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), name)
    return docs


def _wrap_in_row_struct(docs: DataFrame) -> DataFrame:
    """Select `text` and nest all input columns in a `row` struct, so that operator output cannot overwrite them."""
    return docs.select("text", struct("*").alias("row"))


if __name__ == "__main__":
    cli.main(offered={"run": run})
