"""Reports over the commit logs and file listings of multiple tables.

``commits`` has one row per commit. ``entries`` has one row for each data file that a commit lists, with the
file's statistics. Duplicate entries may occur and are counted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siltworks.functions.bounds import (
    decode_integer_bound,
    decode_text_bound,
    get_field_value,
)
from siltworks.functions.times import SECONDS_PER_DAY
from siltworks.operators.ordered import find_peak_overlap
from siltworks.operators.skew import join_per_key, get_latest_per_key
from siltworks.session import materialize
from siltworks.sources.datasets import read_dataset
from siltworks.tables import TARGET_FILE_BYTES

# Entry status codes, and the field ids of the id and name columns in the file statistics.
EXISTING, ADDED, DELETED = 0, 1, 2
ID_FIELD, NAME_FIELD = 1, 2

COMMIT_ORDER = ("committed_at", "snapshot_id")

_SIZE_COLUMNS = ("record_count", "file_size_in_bytes")
_PARTITION_COLUMNS = ("partition_values.dt", "partition_values.hh")


def read_commits(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the commits and file entries from a data directory."""
    return read_dataset(spark, data_dir, "commit_log"), read_dataset(
        spark, data_dir, "commit_files"
    )


def deduplicate_entries(
    entries: DataFrame, *columns: str | Column, statuses=(EXISTING, ADDED, DELETED)
) -> DataFrame:
    """Select the entry key, status and given columns, and deduplicate. ``statuses=None`` skips the status filter."""
    filtered = (
        entries if statuses is None else entries.filter(F.col("status").isin(*statuses))
    )
    return filtered.select("snapshot_id", "file_path", "status", *columns).distinct()


def _with_commit_metadata(entries: DataFrame, commits: DataFrame) -> DataFrame:
    """Add each entry's table name and commit time. Entries without a matching commit are dropped."""
    return join_per_key(
        entries,
        commits.select("snapshot_id", "table_name", "committed_at"),
        ["snapshot_id"],
    )


def build_status_aggregates(status: int, prefix: str) -> list[Column]:
    """Build aggregates that total the files, records and bytes of entries with the given status."""
    measures = {
        "files": F.lit(1),
        "records": F.col("record_count"),
        "bytes": F.col("file_size_in_bytes"),
    }
    return [
        F.sum(F.when(F.col("status") == status, value).otherwise(0)).alias(
            f"{prefix}_{name}"
        )
        for name, value in measures.items()
    ]


def _decode_bound(side: str, field_id: int) -> Column:
    decode = decode_integer_bound if field_id == ID_FIELD else decode_text_bound
    return decode(get_field_value(F.col(f"{side}_bounds"), field_id))


def summarize_commits(commits: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each commit's operation, its added, existing and deleted totals, and its changed partition count."""
    changed_partition = F.when(F.col("status") != EXISTING, F.struct("dt", "hh"))
    totals = (
        deduplicate_entries(entries, *_SIZE_COLUMNS, *_PARTITION_COLUMNS)
        .groupBy("snapshot_id")
        .agg(
            *build_status_aggregates(ADDED, "added"),
            *build_status_aggregates(EXISTING, "existing"),
            *build_status_aggregates(DELETED, "deleted"),
            F.count_distinct(changed_partition).alias("changed_partition_count"),
        )
    )
    return commits.join(totals, "snapshot_id", "left").select(
        "snapshot_id",
        "table_name",
        "parent_id",
        "committed_at",
        F.when(F.col("deleted_files") > 0, "overwrite")
        .otherwise("append")
        .alias("operation"),
        *(F.zeroifnull(name).alias(name) for name in totals.columns[1:]),
    )


def compute_partition_ranges(entries: DataFrame) -> DataFrame:
    """Compute the value range of each partition column across the files listed in each commit."""
    partition_columns = entries.schema["partition_values"].dataType.names
    ranges = (
        F.struct(
            F.lit(name).alias("field_name"),
            F.bool_or(F.isnull(name)).alias("contains_null"),
            F.min(name).alias("lower_bound"),
            F.max(name).alias("upper_bound"),
        )
        for name in partition_columns
    )
    return (
        entries.filter(F.col("partition_values").isNotNull())
        .select("snapshot_id", "partition_values.*")
        .groupBy("snapshot_id")
        .agg(F.array(*ranges).alias("ranges"))
        .select("snapshot_id", F.inline("ranges"))
    )


def compute_column_storage(commits: DataFrame, entries: DataFrame) -> DataFrame:
    """Total the bytes, values and nulls of added files per table and column, with each column's byte share."""
    stat_columns = {
        "stored_bytes": "column_sizes",
        "value_count": "value_counts",
        "null_count": "null_value_counts",
    }
    added = _with_commit_metadata(
        deduplicate_entries(entries, *stat_columns.values(), statuses=[ADDED]), commits
    )
    aggregates = (
        F.zeroifnull(
            F.sum(F.when(F.col("list") == source_column, F.col("value")))
        ).alias(name)
        for name, source_column in stat_columns.items()
    )
    table_bytes = F.sum("stored_bytes").over(Window.partitionBy("table_name"))
    return (
        added.unpivot("table_name", list(stat_columns.values()), "list", "pairs")
        .select("table_name", "list", F.inline("pairs"))
        .filter(F.col("field_id").isNotNull())
        .groupBy("table_name", "field_id")
        .agg(*aggregates)
        .withColumn("byte_share", F.try_divide("stored_bytes", table_bytes))
    )


def decode_bounds(entries: DataFrame) -> DataFrame:
    """Decode the id and name bounds of every added file. Bounds that cannot be decoded become null."""
    bounds = (
        _decode_bound(side, field_id).alias(f"{column}_{side}")
        for column, field_id in (("id", ID_FIELD), ("name", NAME_FIELD))
        for side in ("lower", "upper")
    )
    return deduplicate_entries(entries, "record_count", *bounds, statuses=[ADDED]).drop(
        "status"
    )


def get_undeleted_files(
    commits: DataFrame, entries: DataFrame, *columns: str | Column
) -> DataFrame:
    """Return files never deleted from their table, with the given columns from each file's latest entry."""
    valid_entries = entries.filter(F.col("status").isin(EXISTING, ADDED, DELETED))
    flagged = valid_entries.select(
        "snapshot_id",
        "file_path",
        (F.col("status") == DELETED).alias("deleted"),
        *columns,
    )
    latest = get_latest_per_key(
        _with_commit_metadata(flagged, commits),
        ["table_name", "file_path"],
        ["deleted", *COMMIT_ORDER],
    )
    return latest.filter(~F.col("deleted")).drop("deleted")


def compute_max_id_overlap(commits: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute each table's maximum overlap of file id ranges. A point lookup must open every overlapping file."""
    bounds = (_decode_bound(side, ID_FIELD).alias(side) for side in ("lower", "upper"))
    files = materialize(
        get_undeleted_files(commits, entries, *bounds).select(
            "table_name", "lower", "upper"
        )
    )
    has_bounds = F.col("lower") <= F.col("upper")
    counts = files.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("file_count"),
        (F.count(F.lit(1)) - F.count_if(has_bounds)).alias("unbounded_files"),
    )
    peak_overlaps = find_peak_overlap(
        files.filter(has_bounds), ["table_name"], "lower", "upper"
    )
    return counts.join(peak_overlaps, "table_name", "left").select(
        *counts.columns,
        F.zeroifnull("peak").alias("max_overlap"),
        F.col("point").alias("worst_id"),
    )


def find_small_file_partitions(
    commits: DataFrame, entries: DataFrame, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Find partitions with more files than they would need at the target file size."""
    return (
        get_undeleted_files(commits, entries, *_SIZE_COLUMNS, *_PARTITION_COLUMNS)
        .groupBy("table_name", "dt", "hh")
        .agg(
            F.count(F.lit(1)).alias("file_count"),
            F.sum("record_count").alias("total_records"),
            F.sum("file_size_in_bytes").alias("total_bytes"),
        )
        .withColumn(
            "files_needed",
            F.expr(f"(greatest(total_bytes, 1) - 1) div {int(target_bytes)} + 1"),
        )
        .filter("file_count > files_needed")
    )


def find_reclaimable_files(
    commits: DataFrame, entries: DataFrame, grace_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Find files whose latest entry is a deletion more than ``grace_seconds`` before the table's latest commit."""
    file_history = _with_commit_metadata(
        entries.select("snapshot_id", "file_path", "status", "file_size_in_bytes"),
        commits,
    )
    deleted = get_latest_per_key(
        file_history, ["table_name", "file_path"], COMMIT_ORDER
    ).filter(F.col("status") == DELETED)
    latest_commit_times = commits.groupBy("table_name").agg(
        F.max("committed_at").alias("latest_at")
    )
    return (
        join_per_key(deleted, materialize(latest_commit_times), ["table_name"])
        .filter(
            F.unix_micros("latest_at") - F.unix_micros("committed_at")
            > grace_seconds * 1_000_000
        )
        .select(
            "table_name",
            "file_path",
            F.col("snapshot_id").alias("deleted_by"),
            F.col("committed_at").alias("deleted_at"),
            "file_size_in_bytes",
        )
    )


def commit_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the added, existing and deleted files of each commit."""
    return summarize_commits(*read_commits(spark, data_dir))


def commit_partition_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the range of each partition column across each commit's files."""
    return compute_partition_ranges(read_dataset(spark, data_dir, "commit_files"))


def column_storage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes written and the null count for each column of each table."""
    return compute_column_storage(*read_commits(spark, data_dir))


def decoded_file_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the decoded column bounds of every added file."""
    return decode_bounds(read_dataset(spark, data_dir, "commit_files"))


def id_range_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many files a point lookup by id may have to open in each table."""
    return compute_max_id_overlap(*read_commits(spark, data_dir))


def small_file_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the partitions that are candidates for compaction."""
    return find_small_file_partitions(*read_commits(spark, data_dir))


def reclaimable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List files marked deleted over a day before their table's latest commit. Nothing is removed from storage."""
    return find_reclaimable_files(*read_commits(spark, data_dir))
