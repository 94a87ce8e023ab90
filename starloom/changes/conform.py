"""Map source column names to warehouse column names, and format changes for display."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starloom.functions.log import lsn_to_hex
from starloom.model import LOG_ORDER, Entity
from starloom.operators.picks import union_by_name


def conform_feed(feed: DataFrame, entity: Entity) -> DataFrame:
    """Rename a feed's columns to match the entity's change schema. Values are unchanged."""
    source_columns = [
        name for name in entity.feed_schema.names if name != "cdc_update_mask"
    ]
    return feed.select(source_columns).toDF(*entity.change_schema.names)


def union_feeds(changes: Mapping[Entity, DataFrame]) -> DataFrame:
    """Union the columns common to all feeds, adding each row's `feed` name and aliasing its key as `id`."""
    return union_by_name(
        df.select(
            lit(entity.feed).alias("feed"),
            *LOG_ORDER,
            col(entity.key).alias("id"),
            "commit_time",
            "last_modified",
        )
        for entity, df in changes.items()
    )


def with_lsn_hex(df: DataFrame) -> DataFrame:
    """Convert `start_lsn` to a hex string, for readability and for tools without a binary type."""
    return df.withColumn("start_lsn", lsn_to_hex())


def list_change_ids(changes: Mapping[Entity, DataFrame]) -> DataFrame:
    """Return the columns that identify each change: its feed, log position and id."""
    return with_lsn_hex(union_feeds(changes).select("feed", *LOG_ORDER, "id"))


def list_staged_changes(changes: DataFrame) -> DataFrame:
    """Format staged changes for display, with the LSN as a hex string and the source row's values."""
    return with_lsn_hex(changes.drop("commit_time"))
