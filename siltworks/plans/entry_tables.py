"""Operations on a mutable entries table ``(id, name, dt, hh)``: create, insert, merge, update, delete, read.

The table has no primary key, so duplicate rows and ids are allowed. Changes arrive as a log of statements,
each with a ``kind`` and a ``statement_id`` that defines their order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.functions.text import numeric_plus
from siltworks.functions.times import canonical_day, canonical_hour
from siltworks.operators.row_changes import MergeRule, is_true
from siltworks.operators.skew import get_latest_per_key
from siltworks.schemas import ENTRY_COLUMNS, ENTRY_PARTITIONS, ENTRY_SCHEMA
from siltworks.session import create_literal_df, new_scratch_path
from siltworks.sources.datasets import read_dataset
from siltworks.tables import (
    TARGET_FILE_BYTES,
    Table,
    TableSpec,
    Warehouse,
    Write,
    delete_matching,
    merge_into,
    update_where,
    with_retries,
)
from siltworks.tables.audit import record_writes
from siltworks.tables.versions import diff_versions


def entry_table_spec() -> TableSpec:
    return TableSpec(ENTRY_SCHEMA, ENTRY_PARTITIONS)


def load_entries(
    warehouse: Warehouse, entries: DataFrame, table_name: str = "entries"
) -> Table:
    """Append entries to the named table, creating it if it does not exist."""
    table = warehouse.table(table_name).create_if_absent(entry_table_spec())
    table.append(entries)
    return table


def filter_by_kind(statements: DataFrame, kind: str) -> DataFrame:
    return statements.filter(F.col("kind") == kind)


def get_insert_rows(statements: DataFrame) -> DataFrame:
    return filter_by_kind(statements, "insert").select(*ENTRY_COLUMNS)


def merge_source(statements: DataFrame) -> DataFrame:
    """Return the latest merge statement per id, plus all those with a null id, since null ids never match."""
    merges = filter_by_kind(statements, "merge").select(*ENTRY_COLUMNS, "statement_id")
    latest = get_latest_per_key(
        merges.filter(F.col("id").isNotNull()), ["id"], ["statement_id"]
    )
    return latest.unionByName(merges.filter(F.col("id").isNull())).drop("statement_id")


def apply_inserts(table: Table, statements: DataFrame) -> Write:
    """Append one row per insert statement."""
    return table.append(get_insert_rows(statements))


def apply_merges(table: Table, statements: DataFrame) -> Write:
    """Upsert the merge statements by id."""
    return merge_into(
        table, merge_source(statements), MergeRule(["id"]), skip_unchanged=True
    )


def apply_updates(table: Table, statements: DataFrame) -> Write:
    """Set ``name`` from the latest update statement for each id, even if the new value is null."""
    updates = get_latest_per_key(
        filter_by_kind(statements, "update").select("id", "name", "statement_id"),
        ["id"],
        ["statement_id"],
    )
    return merge_into(
        table,
        updates,
        MergeRule(["id"], update=["name"], insert=False),
        skip_unchanged=True,
    )


def apply_deletes(table: Table, statements: DataFrame) -> Write:
    """Delete the rows whose id matches a delete statement."""
    return delete_matching(table, filter_by_kind(statements, "delete"), ["id"])


def write_concurrently(
    table: Table, writers: Mapping[str, Callable[[Table], Write]]
) -> DataFrame:
    """Run named writers concurrently, each with its own table handle, retrying on write conflicts.

    Returns one row per ``writer`` with its commit's ``sequence_number`` and its number of ``attempts``.
    """
    spark = table.spark

    def run_writer(name: str) -> tuple[int, str, int]:
        # A conflict means another writer committed, so retries are bounded by the number of other writers.
        commit, attempts = with_retries(
            partial(writers[name], Table(spark, table.location)), len(writers)
        )
        return commit.version, name, attempts

    with ThreadPoolExecutor(len(writers)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_writer), name)
            for name in writers
        ]
        results = [future.result() for future in futures]
    return create_literal_df(
        spark, results, "sequence_number int, writer string, attempts int"
    )


def _create_entries_table(spark: SparkSession, data_dir: str) -> Table:
    return load_entries(
        Warehouse.scratch(spark), read_dataset(spark, data_dir, "entries")
    )


def table_change_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the table, then insert, merge, update and delete in four writes, and read it back."""
    table = _create_entries_table(spark, data_dir)
    statements = read_dataset(spark, data_dir, "entry_statements")
    for apply_changes in (apply_inserts, apply_merges, apply_updates, apply_deletes):
        apply_changes(table, statements)
    return table.read()


def external_table_session(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Create and load an external table, then insert, delete and update via a second handle opened by location."""
    location = location or new_scratch_path(spark, "external")
    spec = TableSpec(
        ENTRY_SCHEMA, ENTRY_PARTITIONS, TARGET_FILE_BYTES, file_format="parquet"
    )
    Table(spark, location).create(spec).append(read_dataset(spark, data_dir, "entries"))

    second_writer = Table(spark, location)
    statements = read_dataset(spark, data_dir, "entry_statements")
    for apply_changes in (apply_inserts, apply_deletes, apply_updates):
        apply_changes(second_writer, statements)
    return Table(spark, location).read()


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all merge statements in a single upsert and return the resulting table."""
    table = _create_entries_table(spark, data_dir)
    apply_merges(table, read_dataset(spark, data_dir, "entry_statements"))
    return table.read()


def merge_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows added and removed by a merge, as a change feed for downstream replication."""
    table = _create_entries_table(spark, data_dir)
    commit = apply_merges(table, read_dataset(spark, data_dir, "entry_statements"))
    return diff_versions(table, since=commit.version - 1, until=commit.version)


def superseded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List files that still contain deleted entries and are no longer part of the table, for storage cleanup."""
    table = _create_entries_table(spark, data_dir)
    files_before = table.list_files(table.state())
    commit = apply_deletes(table, read_dataset(spark, data_dir, "entry_statements"))
    return files_before.join(
        table.list_files(table.state()), "path", "left_anti"
    ).select(
        F.col("path").alias("file_path"),
        F.col("length").alias("file_size_in_bytes"),
        F.lit(commit.version).alias("retired_by"),
        F.timestamp_micros(F.lit(commit.committed_micros)).alias("unused_since"),
    )


def update_numeric_text(
    spark: SparkSession, data_dir: str, day: str = "2024-02-26"
) -> DataFrame:
    """Set ``name = name + hh`` on one day's entries. Non-numeric strings yield null instead of an error."""
    table = _create_entries_table(spark, data_dir)
    is_target_day = is_true(F.col("dt") == day)
    update_where(
        table, {"name": numeric_plus(F.col("name"), F.col("hh"))}, is_target_day
    )
    return table.read().select(
        "id",
        "dt",
        "hh",
        F.when(~is_target_day, F.col("name")).alias("kept_name"),
        F.when(is_target_day, F.col("name").try_cast("double")).alias("new_number"),
    )


def normalize_partition_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize free-text dates and hours, moving rows so that equivalent values share a partition."""
    table = _create_entries_table(spark, data_dir)
    day = canonical_day(F.col("dt"))
    hour = canonical_hour(F.col("hh"))
    update_where(
        table, {"dt": day, "hh": hour}, (day != F.col("dt")) | (hour != F.col("hh"))
    )
    return table.read()


def lookup_rows_by_id(
    spark: SparkSession, data_dir: str, entry_id: int | None = None
) -> DataFrame:
    """Return all rows with the given id (default: the most frequent). The filter is pushed down to Parquet."""
    entries = _create_entries_table(spark, data_dir).read()
    if entry_id is None:
        counts = entries.filter(F.col("id").isNotNull()).groupBy("id").count()
        most_frequent = counts.orderBy(F.desc("count"), "id").first()
        entry_id = most_frequent.id if most_frequent else None
    return entries.filter(F.col("id") == F.lit(entry_id))


def preview_rows(spark: SparkSession, data_dir: str, row_count: int = 10) -> DataFrame:
    """Print the entries schema and return up to ``row_count`` arbitrary rows."""
    entries = read_dataset(spark, data_dir, "entries")
    entries.printSchema()
    return entries.limit(row_count)


def replace_table_and_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a populated table with an empty one with the same spec, then insert the ``part`` dataset."""
    spec = TableSpec("id bigint, data string, category string", ["category"])
    table = Warehouse.scratch(spark).table("items").create_or_replace(spec)
    table.insert(read_dataset(spark, data_dir, "entries").select("id", "name", "dt"))
    table.create_or_replace(spec)
    table.insert(
        read_dataset(spark, data_dir, "part").select("p_partkey", "p_name", "p_type")
    )
    return table.read()


def create_table_from_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate a table in one step (CTAS), with one sequential integer per entry, starting at 0."""
    numbers = spark.range(read_dataset(spark, data_dir, "entries").count())
    return Warehouse.scratch(spark).create_from("numbers", numbers).read()


def write_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit trail of four writes to the entries table: load, insert, update and delete."""
    warehouse = Warehouse.scratch(spark)
    statements = read_dataset(spark, data_dir, "entry_statements")
    table = load_entries(warehouse, read_dataset(spark, data_dir, "entries"))
    for apply_changes in (apply_inserts, apply_updates, apply_deletes):
        apply_changes(table, statements)
    return record_writes(table, warehouse.table("audit")).drop(
        "table_location", "total_files", "total_bytes", "app_id"
    )


def concurrent_row_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run insert, merge, update and delete writers concurrently against one table.

    Returns one row per writer, numbered in commit order, with its conflict count, its affected row count and
    the table's row count after the commit.
    """
    warehouse = Warehouse.scratch(spark)
    statements = read_dataset(spark, data_dir, "entry_statements")
    table = load_entries(warehouse, read_dataset(spark, data_dir, "entries"))
    writers = {
        "insert": apply_inserts,
        "merge": apply_merges,
        "update": apply_updates,
        "delete": apply_deletes,
    }
    results = write_concurrently(
        table,
        {
            name: partial(apply_changes, statements=statements)
            for name, apply_changes in writers.items()
        },
    )
    return (
        record_writes(table, warehouse.table("audit"))
        .join(results, "sequence_number")
        .select(
            "sequence_number",
            "writer",
            "operation",
            (F.col("attempts") - 1).alias("conflicts"),
            "affected_rows",
            "changed_partition_count",
            "total_records",
        )
    )
