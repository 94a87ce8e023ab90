"""Sample labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, shiftrightunsigned, xxhash64

from starloom.llm.tasks import sanitize_text


def deterministic_random(*columns: Column | str) -> Column:
    """Hash `columns` to a pseudo-random number in [0, 1), so that task retries produce the same value."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return doc_id, text and label (0 or 1) for up to `max_examples` documents, sampled uniformly from `labels`.

    `labels` has columns doc_id and label. Null ids and labels are dropped, and a document with several labels gets
    the highest. The size limit allows the sampled labels to be broadcast, which avoids shuffling the texts.
    """
    valid_labels = labels.select(
        "doc_id", (col("label").cast("int") > 0).cast("int").alias("label")
    ).dropna()
    fraction = 2 * max_examples / max(valid_labels.count(), 1)
    candidates = (
        valid_labels.filter(deterministic_random("doc_id") < fraction)
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sampled_labels = candidates.orderBy(deterministic_random("doc_id"), "doc_id").limit(
        max_examples
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .withColumn("text", sanitize_text())
    )
