"""Streaming jobs that incrementally update tables derived from the trade feeds on every micro-batch.

For low-cardinality keys (symbols, hours), Spark's state store holds the running aggregate and each batch merges
the changed rows. For keys that grow with every trade and can never be evicted, the target table itself serves as
the state: each batch looks up the affected rows and merges the result back.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.functions.text import quantity_number
from siltworks.functions.times import hour_start, utc_date, utc_hour
from siltworks.operators.row_changes import MergeRule
from siltworks.operators.sessions import pre_aggregate_events, compute_session_changes
from siltworks.operators.skew import join_per_key, get_latest_per_key
from siltworks.operators.trades import (
    event_seconds,
    parse_trades,
    parse_timestamped_trades,
)
from siltworks.schemas import TRADE_COLUMNS
from siltworks.session import cached
from siltworks.sources.feeds import Feed, RecordedShards, RecordedTopic
from siltworks.streaming.job import JobLocation, StreamJob
from siltworks.tables import (
    CLUSTER_DIGITS,
    Batch,
    TableSpec,
    Warehouse,
    Write,
    layout,
    merge_into,
)
from siltworks.tables.journal import TableState
from siltworks.tables.lookup import look_up

SESSION_GAP_SECONDS = 300

_SESSION_SCHEMA = """
    tradername string, session_start timestamp, session_end timestamp, trade_count bigint,
    start_date date, end_date date
"""
_SESSION_PARTITIONS = ("start_date", "end_date")


def _build_aggregate_job(
    location: JobLocation, totals: DataFrame, keys: list[str], partition_by: list[str]
) -> StreamJob:
    """Build a job that upserts a streaming aggregate into the target table. The keys must determine the partition."""
    location.table.create_if_absent(TableSpec(totals.schema, partition_by))
    rule = MergeRule(keys, nulls_match=True)

    def write_batch(batch_df: DataFrame, batch: Batch) -> Write | None:
        return merge_into(location.table, batch_df, rule, batch, same_partition=True)

    return StreamJob(location, totals, write_batch, output_mode="update")


def keep_hourly_volume(warehouse: Warehouse, feed: Feed, table_name: str) -> StreamJob:
    """Maintain trade count and volume per symbol and event hour. Late trades update the hour they occurred in."""
    location = JobLocation(warehouse, table_name, "hourly-volume", feed)
    totals = (
        parse_timestamped_trades(location.read(feed), ["symbol", "quantity"])
        .groupBy("symbol", hour_start(F.col("event_seconds")).alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("trade_count"),
            F.sum(F.zeroifnull(quantity_number(F.col("quantity")))).alias("volume"),
        )
        .withColumn("trade_date", utc_date(F.unix_seconds("hour_start")))
    )
    return _build_aggregate_job(
        location, totals, ["symbol", "hour_start"], ["trade_date"]
    )


def keep_latest_trades(warehouse: Warehouse, feed: Feed, table_name: str) -> StreamJob:
    """Maintain the latest trade per symbol from a sharded stream. A late trade never overwrites a newer one."""
    location = JobLocation(warehouse, table_name, "latest-trade", feed)
    trades = (
        parse_timestamped_trades(location.read(feed), ["symbol", "quantity", "price"])
        .filter(F.col("symbol").isNotNull())
        .withColumn("traded_at", F.timestamp_seconds("event_seconds"))
        .select(
            "symbol", "traded_at", "sequence_number", "tradeid", "quantity", "price"
        )
    )
    return _build_aggregate_job(
        location,
        get_latest_per_key(trades, ["symbol"], ["traded_at", "sequence_number"]),
        ["symbol"],
        [],
    )


def load_distinct_trades(
    warehouse: Warehouse, feed: Feed, table_name: str
) -> StreamJob:
    """Load trades, deduplicating redeliveries no matter how late they arrive.

    A duplicate has the same event time as its original, so only the partitions a batch writes to are scanned.
    A correction that differs in any field is inserted as a new row.
    """
    location = JobLocation(warehouse, table_name, "distinct-trades", feed)
    partition_exprs = {
        "trade_date": utc_date(event_seconds()),
        "hour": utc_hour(event_seconds()),
    }
    trades = parse_trades(location.read(feed)).select(*TRADE_COLUMNS)
    table = location.table.create_if_absent(
        TableSpec(trades.withColumns(partition_exprs).schema, list(partition_exprs))
    )
    insert_only = MergeRule(TRADE_COLUMNS, update=(), nulls_match=True)

    def write_batch(batch_df: DataFrame, batch: Batch) -> Write | None:
        # Deduplicating on exactly the merge keys avoids another shuffle when the merge groups by them.
        deduplicated = batch_df.distinct().withColumns(partition_exprs)
        return merge_into(
            table,
            deduplicated,
            insert_only,
            batch,
            same_partition=True,
            skip_unchanged=True,
        )

    return StreamJob(location, trades, write_batch)


def _extract_trade_arrivals(messages: DataFrame, feed_name: str) -> DataFrame:
    trades = parse_trades(messages, [])
    return trades.select(
        "tradeid",
        F.lit(1).alias(f"{feed_name}_count"),
        F.col("arrived_at").alias(f"{feed_name}_first_at"),
    )


def _aggregate_trade_arrivals(arrivals: DataFrame) -> DataFrame:
    """Aggregate any mix of individual arrivals and previous aggregates into one row per trade id."""
    counts = [
        F.zeroifnull(F.sum(name)).alias(name) for name in ("shard_count", "topic_count")
    ]
    first_arrivals = [
        F.min(name).alias(name) for name in ("shard_first_at", "topic_first_at")
    ]
    status = F.when(F.col("topic_count") == 0, "shard_only").when(
        F.col("shard_count") == 0, "topic_only"
    )
    return (
        arrivals.groupBy("tradeid")
        .agg(*counts, *first_arrivals)
        .select(
            "tradeid",
            status.otherwise("both").alias("status"),
            "shard_count",
            "topic_count",
            "shard_first_at",
            "topic_first_at",
            (F.unix_micros("topic_first_at") - F.unix_micros("shard_first_at")).alias(
                "lag_microseconds"
            ),
            utc_date(F.unix_seconds(F.least("shard_first_at", "topic_first_at"))).alias(
                "first_date"
            ),
        )
    )


def match_trade_feeds(
    warehouse: Warehouse,
    shards: Feed,
    topic: Feed,
    table_name: str,
    cluster_digits: int = CLUSTER_DIGITS,
) -> StreamJob:
    """Track which feeds delivered each trade id and the lag between them. Matching has no time limit.

    The table is clustered by trade id and partitioned by first arrival date. Each batch scans only its own
    id ranges, once, and rewrites only the date partitions that contain matches.
    """
    location = JobLocation(warehouse, table_name, "feed-match", shards, topic)
    arrivals = _extract_trade_arrivals(location.read(shards), "shard").unionByName(
        _extract_trade_arrivals(location.read(topic), "topic"), allowMissingColumns=True
    )
    schema = _aggregate_trade_arrivals(arrivals).schema
    spec = TableSpec(
        schema, ["first_date"], cluster_by="tradeid", cluster_digits=cluster_digits
    )
    table = location.table.create_if_absent(spec)
    rule = MergeRule(["tradeid"])

    def write_batch(batch_df: DataFrame, batch: Batch) -> Write | None:
        with cached(_aggregate_trade_arrivals(batch_df)) as incoming, look_up(
            table, incoming, ["tradeid"]
        ) as existing:
            combined = _aggregate_trade_arrivals(existing.rows.unionByName(incoming))
            return merge_into(
                table, combined, rule, batch, no_match_in=existing.other_folders
            )

    return StreamJob(location, arrivals, write_batch)


def _find_overlapping_folders(
    state: TableState, new_sessions: DataFrame, gap_seconds: int
) -> set[str]:
    """Return the folders whose date range overlaps a new session padded by the session gap."""
    dates = F.sequence(
        utc_date(F.col("first") - gap_seconds), utc_date(F.col("last") + gap_seconds)
    )
    days = sorted(
        day
        for (day,) in new_sessions.select(F.explode(dates.cast("array<string>")))
        .distinct()
        .collect()
    )
    date_ranges = {
        folder: layout.parse_partition_values(folder) for folder in state.folders
    }
    return {
        folder
        for folder, (start, end) in date_ranges.items()
        if bisect_left(days, start) < bisect_right(days, end)
    }


def _find_overlapping_sessions(
    sessions: DataFrame, new_sessions: DataFrame, gap_seconds: int
) -> DataFrame:
    time_bounds = new_sessions.groupBy("tradername").agg(
        (F.min("first") - gap_seconds).alias("since"),
        (F.max("last") + gap_seconds).alias("until"),
    )
    existing = sessions.select(
        "tradername",
        F.unix_seconds("session_start").alias("first"),
        F.unix_seconds("session_end").alias("last"),
        F.col("trade_count").alias("events"),
    )
    return (
        join_per_key(existing, time_bounds, ["tradername"])
        .filter("last >= since AND first <= until")
        .select(*existing.columns)
    )


def keep_trader_sessions(
    warehouse: Warehouse,
    feed: Feed,
    table_name: str,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> StreamJob:
    """Sessionize each trader's trades by event time. A late trade may extend a session or merge two sessions.

    The table is partitioned by session start and end date. Each batch reads only the partitions overlapping its dates.
    """
    location = JobLocation(warehouse, table_name, "trader-sessions", feed)
    table = location.table.create_if_absent(
        TableSpec(_SESSION_SCHEMA, _SESSION_PARTITIONS)
    )
    trades = (
        parse_timestamped_trades(location.read(feed), ["tradername"])
        .select("tradername", "event_seconds")
        .dropna()
    )
    rule = MergeRule(["tradername", "session_start"], delete_when=F.col("absorbed"))

    def write_batch(batch_df: DataFrame, batch: Batch) -> Write | None:
        state = table.state()
        with cached(
            pre_aggregate_events(batch_df, "tradername", "event_seconds", gap_seconds)
        ) as new_sessions:
            overlapping_folders = _find_overlapping_folders(
                state, new_sessions, gap_seconds
            )
            existing = _find_overlapping_sessions(
                table.scan(state, overlapping_folders), new_sessions, gap_seconds
            )
            changes = compute_session_changes(
                existing, new_sessions, "tradername", gap_seconds
            ).select(
                "tradername",
                F.timestamp_seconds("first").alias("session_start"),
                F.timestamp_seconds("last").alias("session_end"),
                F.col("events").alias("trade_count"),
                utc_date(F.col("first")).alias("start_date"),
                utc_date(F.col("last")).alias("end_date"),
                "absorbed",
            )
            return merge_into(
                table,
                changes,
                rule,
                batch,
                no_match_in=state.folders.keys() - overlapping_folders,
            )

    return StreamJob(location, trades, write_batch)


def trade_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated trades from the recorded stream."""
    job = load_distinct_trades(
        Warehouse.scratch(spark), RecordedShards.of(data_dir, "shard_trades"), "trades"
    )
    return job.drain().read().select(*TRADE_COLUMNS)


def hourly_volume_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trade count and volume per symbol and event hour for the recorded stream."""
    job = keep_hourly_volume(
        Warehouse.scratch(spark), RecordedShards.of(data_dir, "shard_trades"), "volume"
    )
    return job.drain().read().drop("trade_date")


def latest_trade_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest trade for each symbol in the recorded stream."""
    job = keep_latest_trades(
        Warehouse.scratch(spark), RecordedShards.of(data_dir, "shard_trades"), "latest"
    )
    return job.drain().read()


def trade_feed_match_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade id in the two recorded feeds, with the feeds that delivered it and the lag between them."""
    shards = RecordedShards.of(data_dir, "shard_trades")
    topic = RecordedTopic.of(data_dir, "topic_trades")
    return (
        match_trade_feeds(Warehouse.scratch(spark), shards, topic, "matches")
        .drain()
        .read()
        .drop("first_date")
    )


def trader_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trader sessions in the recorded stream."""
    job = keep_trader_sessions(
        Warehouse.scratch(spark),
        RecordedShards.of(data_dir, "shard_trades"),
        "sessions",
    )
    return job.drain().read().drop(*_SESSION_PARTITIONS)
