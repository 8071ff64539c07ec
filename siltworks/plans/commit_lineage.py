"""Reconstruct table history by traversing commit parent links to any depth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.operators.chains import compute_distances_from_heads, sum_over_ancestors
from siltworks.operators.skew import join_per_key, get_latest_per_key
from siltworks.plans.commit_reports import (
    ADDED,
    COMMIT_ORDER,
    DELETED,
    EXISTING,
    deduplicate_entries,
    read_commits,
    build_status_aggregates,
)

_TOTAL_METRICS = {
    "total_data_files": "files",
    "total_records": "records",
    "total_files_size": "bytes",
}


def _with_parent_table(commits: DataFrame) -> DataFrame:
    """Add ``parent_table``, which is null if the commit's parent is not in the log."""
    parents = commits.select(
        F.col("snapshot_id").alias("parent_id"),
        F.col("table_name").alias("parent_table"),
    )
    return join_per_key(
        commits.select("snapshot_id", "table_name", "parent_id"),
        parents,
        ["parent_id"],
        "left",
    )


def compute_lineage_totals(commits: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute each commit's root and depth, and its table's total files, records and bytes as of that commit.

    ``EXISTING`` entries are counted only at a root commit, where they represent expired history. The results are
    null for a commit whose ancestors form a cycle.
    """
    snapshot_stats = (
        deduplicate_entries(entries, "record_count", "file_size_in_bytes")
        .groupBy("snapshot_id")
        .agg(
            *build_status_aggregates(ADDED, "added"),
            *build_status_aggregates(EXISTING, "existing"),
            *build_status_aggregates(DELETED, "deleted"),
        )
    )
    is_root = F.col("parent_table").isNull()
    deltas = (
        F.zeroifnull(
            F.col(f"added_{unit}")
            - F.col(f"deleted_{unit}")
            + F.when(is_root, F.col(f"existing_{unit}")).otherwise(0)
        ).alias(name)
        for name, unit in _TOTAL_METRICS.items()
    )
    nodes = (
        _with_parent_table(commits)
        .join(snapshot_stats, "snapshot_id", "left")
        .select(
            F.col("snapshot_id").alias("node"),
            F.when(~is_root, F.col("parent_id")).alias("parent"),
            *deltas,
        )
    )
    totals = sum_over_ancestors(nodes, list(_TOTAL_METRICS)).withColumnsRenamed(
        {"node": "snapshot_id", "root": "root_id"}
    )
    return commits.select("snapshot_id", "table_name").join(totals, "snapshot_id")


def get_live_files(commits: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the live data files as of each table's latest commit, ignoring rolled-back commits."""
    heads = commits.groupBy("table_name").agg(
        F.max_by("snapshot_id", F.struct(*COMMIT_ORDER)).alias("head_id")
    )
    nodes = join_per_key(_with_parent_table(commits), heads, ["table_name"]).select(
        F.col("snapshot_id").alias("node"),
        F.when(F.col("parent_table") == F.col("table_name"), F.col("parent_id")).alias(
            "parent"
        ),
        (F.col("snapshot_id") == F.col("head_id")).alias("is_head"),
    )
    lineage = compute_distances_from_heads(nodes).toDF("snapshot_id", "commits_ago")
    lineage = lineage.join(commits.select("snapshot_id", "table_name"), "snapshot_id")
    valid_entries = entries.filter(F.col("status").isin(EXISTING, ADDED, DELETED))
    file_entries = valid_entries.select(
        "snapshot_id", "file_path", "status", "record_count", "file_size_in_bytes"
    )
    lineage_entries = join_per_key(file_entries, lineage, ["snapshot_id"]).withColumn(
        "recency", -F.col("commits_ago")
    )
    return (
        get_latest_per_key(lineage_entries, ["table_name", "file_path"], ["recency"])
        .filter(F.col("status") != DELETED)
        .withColumnRenamed("snapshot_id", "listed_by")
        .select(
            "table_name",
            "file_path",
            "listed_by",
            "commits_ago",
            "record_count",
            "file_size_in_bytes",
        )
    )


def snapshot_lineage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each commit's position in its table's lineage and the table totals as of that commit."""
    return compute_lineage_totals(*read_commits(spark, data_dir))


def current_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the data files in each table's current snapshot."""
    return get_live_files(*read_commits(spark, data_dir))
