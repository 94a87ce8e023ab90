"""Jobs that copy raw CDC feeds to archive them by operation, purge consumed changes or quarantine invalid rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, explode, lit, size

from starloom.changes.consumed import unconsumed
from starloom.changes.validation import validate_schema, with_rejection_reasons
from starloom.functions.log import lsn_to_hex, route
from starloom.model import LOG_ORDER, RAW_LOG_ORDER, Entity
from starloom.sources.tables import PartitionedTable, publish


def archive_by_operation(feed: DataFrame, path: str) -> DataFrame:
    """Write the deduplicated feed partitioned by route and commit day, and return the full archive.

    Only the days present in `feed` are overwritten, across all routes. Each file is sorted in log order.
    """
    routed_df = feed.distinct().withColumns(
        {
            "route": route(col("cdc_operation")),
            "commit_day": col("cdc_commit_time").cast("date"),
        }
    )
    archive = PartitionedTable(
        feed.sparkSession, path, routed_df.schema, partition_by=("route", "commit_day")
    )
    # Rebalance so that small partitions produce one file and large ones are split across tasks.
    rebalanced_df = routed_df.hint("rebalance", *archive.partition_by)
    sorted_df = rebalanced_df.sortWithinPartitions(
        *archive.partition_by, *RAW_LOG_ORDER
    )
    archive.replace_partitions(sorted_df, archive.next_batch())
    return archive.read()


def archive_summary(archive: DataFrame) -> DataFrame:
    """Count change rows, distinct source rows and distinct transactions per archive partition."""
    return archive.groupBy("route", "commit_day").agg(
        count("*").alias("change_rows"),
        count_distinct("id").alias("source_rows"),
        count_distinct("cdc_start_lsn").alias("transactions"),
    )


def purge_feed(
    feed: DataFrame, consumed_transactions: DataFrame, entity: Entity, path: str
) -> DataFrame:
    """Publish and return a copy of the feed without its consumed transactions. The input is not modified."""
    return publish(unconsumed(feed, consumed_transactions, entity), path)


def quarantine_feed(
    feed: DataFrame, entity: Entity, valid_path: str, quarantine_path: str
) -> DataFrame:
    """Split a feed into deduplicated valid and quarantine tables, keeping rejected rows intact with their reasons.

    Returns one row per quarantined row and rejection reason. Raises if the feed fails schema validation.
    """
    validate_schema(feed, entity)
    validated_df = with_rejection_reasons(feed, entity)
    is_valid = size("reasons") == 0
    rejected_df = publish(validated_df.filter(~is_valid).distinct(), quarantine_path)
    publish(validated_df.filter(is_valid).drop("reasons").distinct(), valid_path)
    return rejected_df.withColumnsRenamed(dict(zip(RAW_LOG_ORDER, LOG_ORDER))).select(
        lit(entity.feed).alias("feed"),
        lsn_to_hex(),
        "command_id",
        "operation",
        "id",
        explode("reasons").alias("reason"),
    )
