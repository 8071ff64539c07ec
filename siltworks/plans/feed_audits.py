"""Feed quality checks: missing messages, duplicates, cross-feed reconciliation, schema drift and hot keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.functions.payloads import explode_json_fields, decode_payload
from siltworks.operators.change_records import (
    ORDER_LINE_TABLE,
    parse_envelopes,
    parse_file_pointers,
    parse_flat_records,
)
from siltworks.operators.ordered import find_sequence_gaps
from siltworks.schemas import ORDER_LINE_JSON_FIELDS, TRADE_JSON_FIELDS
from siltworks.sources.datasets import read_dataset, read_messages


def count_keys_by_source(key: str, **sources: DataFrame) -> DataFrame:
    """Count the rows in each named source per ``key`` value, including null, using a single shuffle."""
    tagged = (
        df.select(key, F.lit(index).alias("side"))
        for index, df in enumerate(sources.values())
    )
    counts = (
        F.count_if(F.col("side") == index).alias(name)
        for index, name in enumerate(sources)
    )
    return reduce(DataFrame.union, tagged).groupBy(key).agg(*counts)


def find_change_count_mismatches(
    file_rows: DataFrame, envelopes: DataFrame, flat_records: DataFrame
) -> DataFrame:
    """Find order lines whose change counts differ across the three change feeds."""
    parsed_envelopes = parse_envelopes(envelopes, ["line_id", "table_name"])
    counts = count_keys_by_source(
        "line_id",
        file_count=file_rows.filter(F.col("op").isNotNull()),
        shard_count=parsed_envelopes.filter(F.col("table_name") == ORDER_LINE_TABLE),
        topic_count=parse_flat_records(flat_records, ["line_id"]),
    )
    return counts.filter(
        "line_id IS NOT NULL AND (file_count != shard_count OR file_count != topic_count)"
    )


def audit_pointers(pointers: DataFrame, file_rows: DataFrame) -> DataFrame:
    """For each referenced or landed file, count its pointers, its rows and the surplus rows a naive load writes."""
    status = (
        F.when(F.isnull("file_path"), "no_path")
        .when(F.col("row_count") == 0, "missing_file")
        .when(F.col("pointer_count") == 0, "unannounced")
        .when(F.col("pointer_count") > 1, "repeated")
        .otherwise("ok")
    )
    counts = count_keys_by_source(
        "file_path", pointer_count=parse_file_pointers(pointers), row_count=file_rows
    )
    return counts.withColumns(
        {
            "status": status,
            "surplus_rows": F.col("row_count") * (F.col("pointer_count") - 1),
        }
    )


def find_offset_gaps(**topics: DataFrame) -> DataFrame:
    """Find missing offset ranges within each partition of the named topics."""
    offsets = (
        messages.select(
            F.lit(name).alias("feed"), "msg_partition", "msg_offset", "arrived_at"
        )
        for name, messages in topics.items()
    )
    return find_sequence_gaps(
        reduce(DataFrame.union, offsets), ["feed", "msg_partition"], "msg_offset"
    ).selectExpr(
        "feed",
        "msg_partition",
        "previous + 1 AS first_missing",
        "msg_offset - 1 AS last_missing",
        "msg_offset - 1 - previous AS missing_count",
        "arrived_at AS resumed_at",
    )


def profile_payload_fields(
    messages: DataFrame, feed: str, schema_fields: Sequence[str]
) -> DataFrame:
    """Profile the top-level JSON field names and types in a feed, flagging the fields its schema declares."""
    return (
        explode_json_fields(messages, decode_payload(F.col("payload")))
        .groupBy(F.lit(feed).alias("feed"), "field_name", "json_type")
        .agg(
            F.count(F.lit(1)).alias("message_count"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
        .withColumn("declared", F.col("field_name").isin(*schema_fields))
    )


def find_hot_keys(records: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Find keys with at least ``min_share`` of all records. Map-side partial aggregation allows exact counts."""
    total = records.agg(F.count(F.lit(1))).scalar()
    return (
        records.groupBy(key)
        .agg(F.count(F.lit(1)).alias("approx_records"))
        .withColumn("share", F.col("approx_records") / total)
        .filter(F.col("share") >= min_share)
    )


def change_feed_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order lines whose counts differ across the change files, the envelope stream and the flat topic."""
    return find_change_count_mismatches(
        read_dataset(spark, data_dir, "change_file_rows"),
        read_messages(spark, data_dir, "shard_changes"),
        read_messages(spark, data_dir, "topic_changes"),
    )


def file_pointer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit change files for duplicate pointers, missing pointers and pointers to files that have not landed."""
    return audit_pointers(
        read_messages(spark, data_dir, "file_pointers"),
        read_dataset(spark, data_dir, "change_file_rows"),
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps in the trade and change topics, which may indicate lost messages."""
    return find_offset_gaps(
        **{
            name: read_dataset(spark, data_dir, name)
            for name in ("topic_trades", "topic_changes")
        }
    )


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in trade and change payloads, showing the fields that the fixed schemas silently drop."""
    trades = profile_payload_fields(
        read_messages(spark, data_dir, "shard_trades"),
        "shard_trades",
        TRADE_JSON_FIELDS,
    )
    changes = profile_payload_fields(
        read_messages(spark, data_dir, "topic_changes"),
        "topic_changes",
        ORDER_LINE_JSON_FIELDS,
    )
    return trades.unionByName(changes)


def frequent_partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partition keys that account for at least 1% of the trade stream and so cause hot shards."""
    return find_hot_keys(read_dataset(spark, data_dir, "shard_trades"), "partition_key")
