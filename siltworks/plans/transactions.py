"""Reports on source database transactions, derived from order-line CDC envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.operators.change_records import ROW_OPERATIONS, order_line_changes
from siltworks.operators.components import connected_components
from siltworks.operators.skew import join_per_key
from siltworks.session import materialize
from siltworks.sources.datasets import read_messages


def _parse_transaction_changes(messages: DataFrame) -> DataFrame:
    return order_line_changes(messages, ["transaction_id"]).filter(
        F.col("transaction_id").isNotNull()
    )


def summarize_transactions(messages: DataFrame) -> DataFrame:
    """Return the operation counts, distinct order-line count, time range and delivery lag of each transaction."""
    return (
        _parse_transaction_changes(messages)
        .groupBy("transaction_id")
        .agg(
            *(
                F.count_if(F.col("operation") == name).alias(f"{name}_count")
                for name in ROW_OPERATIONS
            ),
            F.count_distinct("line_id").alias("line_count"),
            F.min("changed_at").alias("first_changed_at"),
            F.max("changed_at").alias("last_changed_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        .withColumn(
            "lag_microseconds",
            F.unix_micros("last_arrived_at") - F.unix_micros("last_changed_at"),
        )
    )


def compute_replay_groups(messages: DataFrame) -> DataFrame:
    """Group transactions into connected components by shared order lines. Groups can be replayed independently.

    Each transaction has an edge only to the lowest transaction ID of each line it changes, so the number of edges
    per line is linear rather than quadratic in its number of transactions.
    """
    transaction_lines = materialize(
        _parse_transaction_changes(messages)
        .select("transaction_id", "line_id")
        .distinct()
    )
    first_transactions = transaction_lines.groupBy("line_id").agg(
        F.min("transaction_id").alias("first_transaction")
    )
    edges = join_per_key(transaction_lines, first_transactions, ["line_id"])
    components = connected_components(
        edges, "transaction_id", "first_transaction"
    ).toDF("transaction_id", "group_id")
    members = (
        edges.groupBy("transaction_id")
        .agg(
            F.count_if(F.col("transaction_id") == F.col("first_transaction")).alias(
                "lines_opened"
            )
        )
        .join(components, "transaction_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "transaction_id"))
    )
    members = materialize(members)
    group_sizes = members.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("group_transactions"),
        F.sum("lines_opened").alias("group_lines"),
    )
    return join_per_key(
        members.select("transaction_id", "group_id"), group_sizes, ["group_id"]
    )


def change_transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, operation counts and delivery lag of each transaction in the recorded CDC stream."""
    return summarize_transactions(read_messages(spark, data_dir, "shard_changes"))


def transaction_replay_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the independently replayable transaction groups in the recorded CDC stream."""
    return compute_replay_groups(read_messages(spark, data_dir, "shard_changes"))
