"""Streaming loads driven by file notifications, each referencing a Parquet change file in ``filePath``.

File discovery and footer reads run on the executors. The files of a batch are then scanned together and
appended in a single write, so a failed batch leaves no partial data.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.operators.change_records import parse_file_pointers
from siltworks.operators.row_changes import MergeRule
from siltworks.plans.change_file_loads import (
    SOURCE_FILE,
    append_change_files,
    change_table_spec,
)
from siltworks.session import cached
from siltworks.sources.change_files import discover_change_files
from siltworks.sources.feeds import Feed
from siltworks.streaming.job import JobLocation, StreamJob
from siltworks.tables import Batch, Table, TableSpec, Warehouse, Write, merge_into
from siltworks.tables.lookup import look_up

log = logging.getLogger(__name__)

Locate = Callable[[Column], Column]

_LEDGER_SCHEMA = "file_path string, pointer_count bigint, first_announced_at timestamp"
_SKIPPED_SCHEMA = f"{_LEDGER_SCHEMA}, reason string, batch string"
# Replication tasks name files by write timestamp, so ignoring this suffix clusters the ledger by day.
_CHARACTERS_AFTER_THE_DATE = len("235959999.parquet")


def as_named(path: Column) -> Column:
    """Return the path unchanged, for notifications that contain the full file location."""
    return path


def below(root: str) -> Locate:
    """Return a resolver for paths relative to ``root``. To prevent traversal, a ``..`` segment resolves to null."""
    return lambda path: F.when(
        ~path.rlike(r"(?:\A|/)\.\.(?:/|\z)"),
        F.concat(F.lit(f"{root.rstrip('/')}/"), path),
    )


def skipped_pointers(warehouse: Warehouse, table_name: str) -> Table:
    """Get or create the table that counts a load's skipped notifications by path and reason.

    The reasons are ``no_path``, ``missing_file``, ``not_parquet`` and ``other_columns``.
    """
    return warehouse.side_table(table_name, "skipped_pointers").create_if_absent(
        TableSpec(_SKIPPED_SCHEMA)
    )


def get_file_ledger(warehouse: Warehouse, table_name: str) -> Table:
    """Get or create the table that tracks the files loaded by :func:`load_files_once`."""
    spec = TableSpec(
        _LEDGER_SCHEMA,
        cluster_by="file_path",
        cluster_digits=_CHARACTERS_AFTER_THE_DATE,
    )
    return warehouse.side_table(table_name, "loaded_files").create_if_absent(spec)


def _parse_notifications(messages: DataFrame) -> DataFrame:
    return parse_file_pointers(messages).select(
        "file_path",
        F.lit(1).alias("pointer_count"),
        F.col("arrived_at").alias("first_announced_at"),
    )


def _aggregate_by_path(notifications_df: DataFrame) -> DataFrame:
    return notifications_df.groupBy("file_path").agg(
        F.sum("pointer_count").alias("pointer_count"),
        F.min("first_announced_at").alias("first_announced_at"),
    )


def _limit_listing_parallelism(batch_session: SparkSession) -> None:
    """Cap file listing tasks, since Spark's default of one task per file costs more than reading a small file.

    Micro-batches run in a cloned session, so the caller's configuration is unaffected.
    """
    parallelism = batch_session.sparkContext.defaultParallelism
    batch_session.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism", parallelism
    )


def _find_files(pointers_df: DataFrame, locate: Locate) -> DataFrame:
    _limit_listing_parallelism(pointers_df.sparkSession)
    resolved_df = pointers_df.withColumns(
        {"location": locate(F.col("file_path")), SOURCE_FILE: F.col("file_path")}
    )
    return discover_change_files(
        resolved_df.filter(F.col("location").isNotNull()), "location"
    )


def _select_files_to_load(
    skipped_table: Table, pointers_df: DataFrame, discovered_df: DataFrame, batch: Batch
) -> DataFrame:
    """Record invalid notifications as skipped and return the files of the valid ones.

    Retries reuse the first attempt's skip list, so it is committed even when empty. A file that arrives before a retry
    stays skipped for that batch. A directory with any invalid part file is skipped entirely.
    """
    batch_label = f"{batch.writer}/{batch.number}"
    errors_df = discovered_df.groupBy(SOURCE_FILE).agg(F.max("fault").alias("fault"))
    missing_reason = F.when(F.isnull("file_path"), "no_path").when(
        F.isnull(SOURCE_FILE), "missing_file"
    )
    reason = F.coalesce(missing_reason, "fault")
    joined_df = pointers_df.join(
        errors_df, F.col("file_path") == F.col(SOURCE_FILE), "left"
    )
    classified_df = joined_df.select(
        *pointers_df.columns, reason.alias("reason"), F.lit(batch_label).alias("batch")
    )
    write = skipped_table.append(classified_df.filter(F.isnotnull("reason")), batch)
    valid_df = discovered_df.filter(F.isnull("fault"))
    if write and not write.added:
        return valid_df
    if write:
        log.warning(
            "batch %d skips some notices; they are counted in %s",
            batch.number,
            skipped_table.location,
        )
    skipped_df = skipped_table.scan(
        skipped_table.state(), write.added if write else None
    ).filter(F.col("batch") == batch_label)
    return valid_df.join(skipped_df.select("file_path"), "file_path", "left_anti")


def load_pointed_files(
    warehouse: Warehouse,
    feed: Feed,
    table_name: str,
    locate: Locate = as_named,
    preview: bool = False,
) -> StreamJob:
    """Build a job that appends each referenced file to the change table once per notification, including duplicates."""
    job_location = JobLocation(warehouse, table_name, "file-pointers", feed)
    table = job_location.table.create_if_absent(change_table_spec())
    skipped_table = skipped_pointers(warehouse, table_name)

    def write_batch(batch_df: DataFrame, batch: Batch) -> Write | None:
        with cached(_aggregate_by_path(batch_df)) as pointers_df, cached(
            _find_files(pointers_df, locate)
        ) as discovered_df:
            files_df = _select_files_to_load(
                skipped_table, pointers_df, discovered_df, batch
            )
            return append_change_files(
                table,
                files_df.withColumnRenamed("pointer_count", "copies"),
                batch,
                preview,
            )

    return StreamJob(
        job_location,
        _parse_notifications(job_location.read(feed)),
        write_batch,
        interval_seconds=0,
    )


def load_files_once(
    warehouse: Warehouse, feed: Feed, table_name: str, locate: Locate = as_named
) -> StreamJob:
    """Build a job that appends each referenced file exactly once, deduplicating against a ledger of loaded files.

    Each row includes its ``source_file``. The ledger is committed last, so a retried batch selects the
    same files and skips the append if it was already committed.
    """
    job_location = JobLocation(warehouse, table_name, "files-once", feed)
    table = job_location.table.create_if_absent(
        change_table_spec(with_source_file=True)
    )
    ledger = get_file_ledger(warehouse, table_name)
    skipped_table = skipped_pointers(warehouse, table_name)

    def write_batch(batch_df: DataFrame, batch: Batch) -> Write | None:
        if ledger.state().has_batch(batch):
            return None
        with cached(_aggregate_by_path(batch_df)) as pointers_df, look_up(
            ledger, pointers_df, ["file_path"]
        ) as (existing_df, unmatched_folders):
            new_df = pointers_df.join(existing_df, "file_path", "left_anti")
            with cached(_find_files(new_df, locate)) as discovered_df:
                files_df = _select_files_to_load(
                    skipped_table, new_df, discovered_df, batch
                )
                append_change_files(
                    table, files_df.withColumn("copies", F.lit(1)), batch
                )
                loaded_df = existing_df.select("file_path").union(
                    files_df.select("file_path")
                )
                entries_df = _aggregate_by_path(
                    pointers_df.join(loaded_df, "file_path", "left_semi").unionByName(
                        existing_df
                    )
                )
                return merge_into(
                    ledger,
                    entries_df,
                    MergeRule(["file_path"]),
                    batch,
                    no_match_in=unmatched_folders,
                )

    return StreamJob(
        job_location,
        _parse_notifications(job_location.read(feed)),
        write_batch,
        interval_seconds=0,
    )


def loaded_files(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Return the :func:`load_files_once` ledger with each file's row count and total quantity in the table."""
    file_stats_df = (
        warehouse.table(table_name)
        .read()
        .groupBy(F.col(SOURCE_FILE).alias("file_path"))
        .agg(
            F.count(F.lit(1)).alias("rows_loaded"),
            F.sum("quantity").alias("quantity_sum"),
        )
    )
    ledger_df = get_file_ledger(warehouse, table_name).read()
    return ledger_df.join(file_stats_df, "file_path", "left").fillna(
        0, ["rows_loaded", "quantity_sum"]
    )
