"""Batch operations on the trade table: backfill, lookup, retention, upserts and repartitioning."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.functions.times import utc, utc_date, utc_text
from siltworks.operators.row_changes import MergeRule
from siltworks.operators.skew import get_latest_per_key
from siltworks.operators.trades import (
    event_seconds,
    parse_trades,
    to_trade_table_rows,
    with_trade_partitions,
)
from siltworks.schemas import TRADE_COLUMNS, TRADE_PARTITIONS, TRADE_SCHEMA
from siltworks.sources.datasets import read_dataset, read_messages
from siltworks.tables import (
    Table,
    TableSpec,
    Warehouse,
    Write,
    copy_with_partitioning,
    delete_where,
    merge_into,
)

RETAIN_FROM = utc(2024, 2, 1)

_TRADE_KEY = ("tradeid", "timestamp")


def backfill_trades(table: Table, trades: DataFrame) -> Write:
    """Append historical trades with the same derived columns as the streaming jobs, creating the table if needed."""
    table.create_if_absent(TableSpec(TRADE_SCHEMA, TRADE_PARTITIONS))
    return table.append(
        to_trade_table_rows(trades.filter(F.col("tradeid").isNotNull()))
    )


def expire_trades(table: Table, cutoff: datetime) -> Write:
    """Delete trades with an event time before ``cutoff``. Trades with a null event time are retained.

    Partitions are keyed by day of month and span multiple months, so they are filtered rather than dropped.
    """
    return delete_where(table, F.timestamp_seconds(event_seconds()) < F.lit(cutoff))


def merge_trades(table: Table, messages: DataFrame) -> Write:
    """Upsert the latest trade per record key from sharded stream messages. Idempotent: a rerun writes nothing."""
    trades = parse_trades(messages).filter(F.col("timestamp").isNotNull())
    order_by = ("arrived_at", "sequence_number")
    latest_df = to_trade_table_rows(
        get_latest_per_key(
            trades.select(*TRADE_COLUMNS, *order_by), _TRADE_KEY, order_by
        )
    )
    source_df = latest_df.select(*table.spec.columns)
    return merge_into(
        table,
        source_df,
        MergeRule(_TRADE_KEY),
        same_partition=True,
        skip_unchanged=True,
    )


def _create_trades_table(warehouse: Warehouse, data_dir: str) -> Table:
    trades = with_trade_partitions(
        read_dataset(warehouse.spark, data_dir, "stored_trades")
    )
    return warehouse.create_from("trades", trades, TRADE_PARTITIONS)


def trade_backfill_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trade table after backfilling historical trades in a single batch."""
    table = Warehouse.scratch(spark).table("trades")
    backfill_trades(table, read_dataset(spark, data_dir, "stored_trades"))
    return table.read()


def trades_of_day_and_hour(
    spark: SparkSession, data_dir: str, day: str = "26", hour: str = "8"
) -> DataFrame:
    """Read the trades in one table partition without scanning the others."""
    trades = _create_trades_table(Warehouse.scratch(spark), data_dir).read_partition(
        day, hour
    )
    return trades.select(
        "tradeid",
        "symbol",
        "quantity",
        "price",
        utc_text(event_seconds()).alias("trade_datetime"),
    )


def expire_old_trades(
    spark: SparkSession, data_dir: str, cutoff: datetime = RETAIN_FROM
) -> DataFrame:
    """Return the trade table after deleting trades older than the retention cutoff."""
    table = _create_trades_table(Warehouse.scratch(spark), data_dir)
    expire_trades(table, cutoff)
    return table.read()


def merge_late_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trade table after upserting late-arriving and corrected trades from the recorded stream."""
    table = _create_trades_table(Warehouse.scratch(spark), data_dir)
    merge_trades(table, read_messages(spark, data_dir, "shard_trades"))
    return table.read()


def repartition_trades_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored trades after repartitioning from day of month and hour to calendar date."""
    warehouse = Warehouse.scratch(spark)
    source = _create_trades_table(warehouse, data_dir)
    target = warehouse.table("trades_by_date")
    return copy_with_partitioning(
        source, target, {"trade_date": utc_date(event_seconds())}
    ).read()
