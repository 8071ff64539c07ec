"""Monitoring reports built from the stored progress events of streaming jobs, which may still be running."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siltworks.operators.skew import get_latest_per_key
from siltworks.sources.feeds import RecordedFeed
from siltworks.storage import Folder
from siltworks.streaming.job import StreamJob
from siltworks.streaming.progress import read_events
from siltworks.tables import Warehouse


def read_table_events(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Read the stored events of every job that has written to a table."""
    jobs_folder = Folder(warehouse.spark, warehouse.jobs_folder(table_name))
    return read_events(
        warehouse.spark,
        *(f"{jobs_folder.uri}/{name}" for name in jobs_folder.glob("*/progress")),
    )


def get_completed_batches(events_df: DataFrame) -> DataFrame:
    """Return the latest progress event per job and batch, deduplicating batches retried after a failure."""
    return get_latest_per_key(
        events_df.filter(F.col("event") == "progress"),
        ["job", "batch_id"],
        ["event_time"],
    )


def summarize_message_counts(events_df: DataFrame) -> DataFrame:
    """Return one row of totals: messages read, stored and dropped, completed runs, batches and processing time."""
    batches_df = get_completed_batches(events_df).select(
        "batch_id", "input_rows", "output_rows", "duration_ms"
    )
    completed_runs_df = (
        events_df.filter(F.col("event").isin("started", "terminated"))
        .groupBy("run_id")
        .agg(F.count_distinct("event").alias("ends"))
        .filter("ends = 2")
    )
    input_rows = F.zeroifnull(F.sum("input_rows"))
    stored_rows = F.zeroifnull(F.sum("output_rows"))
    return batches_df.unionByName(completed_runs_df, allowMissingColumns=True).agg(
        input_rows.alias("input_rows"),
        stored_rows.alias("stored_rows"),
        (input_rows - stored_rows).alias("dropped_rows"),
        F.count("run_id").cast("int").alias("run_count"),
        F.count("batch_id").alias("batch_count"),
        (F.zeroifnull(F.sum("duration_ms")) / 1000).alias("busy_seconds"),
    )


def compute_batch_health(events_df: DataFrame, *delivery_dfs: DataFrame) -> DataFrame:
    """Compute each batch's throughput, its backlog at completion, and whether it exceeded its allowed duration.

    A live topic reports its own backlog. For a recorded feed, the backlog is the messages delivered so far according
    to ``delivery_dfs`` (``job``, ``delivered_at``, ``messages``), minus those read. Otherwise it is null, and
    the gap between ``newest_arrival`` and ``finished_at`` indicates the lag.
    """
    finished_at = F.timestamp_millis(F.unix_millis("event_time") + F.col("duration_ms"))
    timeline_df = get_completed_batches(events_df).withColumns(
        {"finished_at": finished_at, "messages": F.lit(None).cast("bigint")}
    )
    for delivery_df in delivery_dfs:
        timeline_df = timeline_df.unionByName(
            delivery_df.withColumnRenamed("delivered_at", "finished_at"),
            allowMissingColumns=True,
        )
    job_window = Window.partitionBy("job")
    running_window = job_window.orderBy("finished_at")
    delivered = F.when(
        F.count("messages").over(job_window) > 0,
        F.zeroifnull(F.sum("messages").over(running_window)),
    )
    backlog = delivered - F.sum("input_rows").over(running_window)
    duration_seconds = F.col("duration_ms") / 1000
    return (
        timeline_df.withColumn("backlog_rows", F.coalesce("backlog_rows", backlog))
        .filter(F.col("batch_id").isNotNull())
        .select(
            "job",
            "batch_id",
            "finished_at",
            "input_rows",
            F.col("output_rows").alias("stored_rows"),
            duration_seconds.alias("duration_seconds"),
            F.try_divide("input_rows", duration_seconds).alias("rows_per_second"),
            "backlog_rows",
            F.timestamp_micros("newest_arrival_micros").alias("newest_arrival"),
            (F.col("duration_ms") > F.col("allowed_ms")).alias("overran"),
        )
    )


def build_lag_report(*jobs: StreamJob) -> DataFrame:
    """Return the :func:`compute_batch_health` report for jobs that have been started."""
    spark = jobs[0].table.spark
    delivery_dfs = (
        feed.deliveries(spark, job.site.folder).withColumn("job", F.lit(job.site.name))
        for job in jobs
        for feed in job.site.feeds
        if isinstance(feed, RecordedFeed)
    )
    return compute_batch_health(
        read_events(spark, *(job.site.progress for job in jobs)), *delivery_dfs
    )
