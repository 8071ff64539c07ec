"""Maintain one current row per order from interleaved order header and order line changes.

A ledger tracks the current version of every header and line. Each newer change retracts the previous version's
contribution to its order and adds its own, so a batch updates the totals without reading the order's other lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.operators.change_records import ORDER_HEAD_TABLE, parse_order_changes
from siltworks.session import cached
from siltworks.sources.feeds import Feed, RecordedShards
from siltworks.streaming.job import JobLocation, StreamJob
from siltworks.streaming.ledger import VersionLedger
from siltworks.streaming.upserts import CHANGE_ORDER
from siltworks.tables import (
    CLUSTER_DIGITS,
    Batch,
    MergeRule,
    TableSpec,
    Warehouse,
    Write,
    merge_into,
)
from siltworks.tables.lookup import look_up

ORDER_SCHEMA = "order_id bigint, status string, carrier string, line_count bigint, quantity_sum bigint"

_CONTRIBUTION_FIELDS = ("operation", "order_id", "quantity")


def _compute_order_deltas(changes: DataFrame) -> DataFrame:
    """Aggregate accepted changes into per-order deltas. ``new_head`` is null unless the order header changed."""
    is_header = F.col("table_name") == ORDER_HEAD_TABLE

    def compute_contribution(version: Column, sign: int) -> Column:
        line_delta = F.when(is_header, 0).otherwise(sign).cast("bigint")
        contribution = F.struct(
            version["order_id"].alias("order_id"),
            (sign - line_delta).alias("heads"),
            line_delta.alias("lines"),
            (line_delta * F.zeroifnull(version["quantity"])).alias("units"),
        )
        return F.when(
            (version["operation"] != "delete") & version["order_id"].isNotNull(),
            contribution,
        )

    carrier = F.when(F.col("operation") != "delete", F.col("carrier")).alias("carrier")
    contributions = F.array_compact(
        F.array(
            compute_contribution(F.struct(*_CONTRIBUTION_FIELDS), 1),
            compute_contribution(F.col("previous"), -1),
        )
    )
    return (
        changes.select(
            F.when(is_header, F.struct(carrier)).alias("new_head"),
            F.inline(contributions),
        )
        .groupBy("order_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("heads", "lines", "units")),
            F.max("new_head").alias("new_head"),
        )
    )


def _apply_order_deltas(orders_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
    """Return the affected orders with deltas applied. An order left with no header or lines gets a null ``status``."""
    has_header = (
        F.zeroifnull((F.col("status") != "lines_only").cast("int")) + F.col("heads") > 0
    )
    line_count = F.zeroifnull("line_count") + F.col("lines")
    status = (
        F.when(has_header & (line_count > 0), "both")
        .when(has_header, "head_only")
        .when(line_count > 0, "lines_only")
    )
    return deltas_df.join(orders_df, "order_id", "left").select(
        "order_id",
        status.alias("status"),
        F.when(F.isnull("new_head"), F.col("carrier"))
        .otherwise(F.col("new_head.carrier"))
        .alias("carrier"),
        line_count.alias("line_count"),
        (F.zeroifnull("quantity_sum") + F.col("units")).alias("quantity_sum"),
    )


def keep_whole_orders(
    warehouse: Warehouse,
    feed: Feed,
    table_name: str,
    cluster_digits: int = CLUSTER_DIGITS,
) -> StreamJob:
    """Build a job that maintains each order's carrier, line count and total quantity from a CDC stream.

    Headers and lines may arrive in any order. A reassigned line is subtracted from its previous order, and an order
    with neither a header nor lines is deleted.
    """
    job_location = JobLocation(warehouse, table_name, "whole-orders", feed)
    table = job_location.table.create_if_absent(
        TableSpec(ORDER_SCHEMA, cluster_by="order_id", cluster_digits=cluster_digits)
    )
    changes = parse_order_changes(job_location.read(feed)).select(
        "row_key", "table_name", "carrier", *_CONTRIBUTION_FIELDS, *CHANGE_ORDER
    )
    ledger = VersionLedger(
        warehouse,
        table_name,
        changes,
        "row_key",
        CHANGE_ORDER,
        _CONTRIBUTION_FIELDS,
        cluster_digits,
    )
    rule = MergeRule(["order_id"], delete_when=F.isnull("status"))

    def write_batch(batch_df: DataFrame, batch: Batch) -> Write | None:
        def apply_changes(newer_df: DataFrame) -> Write | None:
            with cached(_compute_order_deltas(newer_df)) as deltas_df, look_up(
                table, deltas_df, rule.keys
            ) as existing:
                return merge_into(
                    table,
                    _apply_order_deltas(existing.rows, deltas_df),
                    rule,
                    batch,
                    no_match_in=existing.other_folders,
                )

        return ledger.apply_newer(batch_df, batch, apply_changes)

    return StreamJob(job_location, changes, write_batch)


def whole_orders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded CDC stream and return each order's final state, with its carrier and line totals."""
    feed = RecordedShards.of(data_dir, "shard_changes")
    return keep_whole_orders(Warehouse.scratch(spark), feed, "orders").drain().read()
