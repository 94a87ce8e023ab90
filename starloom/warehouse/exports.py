"""Tables derived from the fact table for downstream consumers."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, substring

from starloom.facts.late_items import missed_items
from starloom.functions.measures import money_sum
from starloom.history.calendar import with_calendar
from starloom.model import ORDER_ITEM
from starloom.sources.scratch import checkpoint
from starloom.sources.tables import PartitionedTable, Table

UNKNOWN_MONTH = "unknown"


class ControlTotalMismatch(RuntimeError):
    """Raised when the output's control totals do not match the input's."""


def write_by_month(fact: DataFrame, path: str) -> DataFrame:
    """Write fact rows partitioned by month and return the full partitioned table.

    Only the months present in `fact` are overwritten. The write is committed only if its
    row count and total amount match the input.
    """

    def compute_control_totals(df: DataFrame) -> Row:
        return df.agg(
            count("*").alias("rows"), money_sum("amount").alias("amount")
        ).first()

    def validate_control_totals(written_df: DataFrame) -> None:
        expected = compute_control_totals(fact)
        actual = compute_control_totals(written_df)
        if actual != expected:
            raise ControlTotalMismatch(
                f"wrote {actual.asDict()} of {expected.asDict()}"
            )

    fact_with_month = with_calendar(
        fact, "left", partition_month=substring("dimkey", 1, 6)
    )
    fact_with_month = fact_with_month.select(*fact.columns, "partition_month").fillna(
        {"partition_month": UNKNOWN_MONTH}
    )
    table = PartitionedTable(
        fact.sparkSession,
        path,
        fact_with_month.schema,
        partition_by=("partition_month",),
    )
    # Rebalance so that small partitions produce one file and large ones are split across tasks.
    table.replace_partitions(
        fact_with_month.hint("rebalance", "partition_month"),
        table.next_batch(),
        validate_control_totals,
    )
    return table.read()


def month_summary(fact_with_month: DataFrame) -> DataFrame:
    """Compute control totals for each monthly partition of the fact table."""
    return fact_with_month.groupBy("partition_month").agg(
        count("*").alias("fact_rows"),
        count_distinct("order_id").alias("orders"),
        money_sum("amount").alias("amount"),
        F.min("factkey").alias("min_factkey"),
        F.max("factkey").alias("max_factkey"),
    )


def recover_items(
    fact: DataFrame, order_changes: DataFrame, item_changes: DataFrame, path: str
) -> DataFrame:
    """Append missing items with a known order to `<path>/recovered` and write the rest to `<path>/waiting`.

    Items left waiting by earlier runs are retried, and each item is recovered at most once.
    Returns both the recovered and the waiting items from this run.
    """
    waiting_table = Table(
        fact.sparkSession, f"{path}/waiting", ORDER_ITEM.change_schema
    )
    missing_df = missed_items(
        fact, order_changes, item_changes.unionByName(waiting_table.read())
    )
    recovered_table = Table(fact.sparkSession, f"{path}/recovered", missing_df.schema)
    missing_df = checkpoint(
        missing_df.join(recovered_table.read(), "order_item_id", "left_anti")
    )

    is_waiting = col("status") == "waiting"
    # Write recovered items first, so a failure between the writes leaves an item in both tables instead of losing it.
    recovered_table.append(missing_df.filter(~is_waiting), recovered_table.next_batch())
    waiting_table.replace(missing_df.filter(is_waiting), waiting_table.next_batch())
    return missing_df
