"""Streaming upsert jobs for change data capture (CDC). The latest change for each key always takes precedence."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.functions.times import year_month_partitions
from siltworks.operators.change_records import order_line_changes, with_order_partitions
from siltworks.operators.row_changes import MergeRule
from siltworks.plans.entry_tables import entry_table_spec
from siltworks.plans.order_history import get_current_lines
from siltworks.schemas import (
    ORDER_LINE_COLUMNS,
    ORDER_LINE_SCHEMA,
    ORDER_PARTITIONS,
    STATEMENT_SCHEMA,
)
from siltworks.sources.datasets import dataset_path, read_dataset, stream_parquet
from siltworks.sources.feeds import Feed, RecordedShards
from siltworks.streaming.job import JobLocation, StoreBatch, StreamJob
from siltworks.streaming.ledger import VersionLedger
from siltworks.streaming.progress import observe_input
from siltworks.tables import (
    CLUSTER_DIGITS,
    Batch,
    Table,
    TableSpec,
    Warehouse,
    Write,
    merge_into,
)

CHANGE_ORDER = ("changed_at", "sequence_number")
_CONTRIBUTION_FIELDS = ("operation", "order_date", "quantity")


def _make_merge_writer(
    ledger: VersionLedger, table: Table, rule: MergeRule
) -> StoreBatch:
    def write_batch(batch_df: DataFrame, batch: Batch) -> Write | None:
        return ledger.apply_newer(
            batch_df,
            batch,
            lambda new_changes: merge_into(
                table, new_changes, rule, batch, skip_unchanged=True
            ),
        )

    return write_batch


def apply_changes(
    warehouse: Warehouse,
    feed: Feed,
    table_name: str,
    full_load: DataFrame | None = None,
    cluster_digits: int = CLUSTER_DIGITS,
) -> StreamJob:
    """Maintain the current order lines from a sharded stream of CDC envelopes (inserts, updates and deletes).

    A missing table is initialized from ``full_load``, which has one row per line. A line whose month changes moves to
    its new partition. A stale, out-of-order change never overwrites a line or restores a deleted one. Each batch
    touches only the ranges of ``10 ** cluster_digits`` line ids that it has changes for.
    """
    location = JobLocation(warehouse, table_name, "apply-changes", feed)
    schema = f"{ORDER_LINE_SCHEMA}, year string, month string"
    spec = TableSpec(
        schema, ORDER_PARTITIONS, cluster_by="line_id", cluster_digits=cluster_digits
    )
    table = location.table.create_if_absent(
        spec, None if full_load is None else with_order_partitions(full_load)
    )
    changes = order_line_changes(location.read(feed)).select(
        *ORDER_LINE_COLUMNS, "operation", *CHANGE_ORDER
    )
    ledger = VersionLedger(
        warehouse,
        table_name,
        changes,
        "line_id",
        CHANGE_ORDER,
        cluster_digits=cluster_digits,
    )
    rule = MergeRule(["line_id"], delete_when=F.col("operation") == "delete")
    return StreamJob(
        location,
        with_order_partitions(changes),
        _make_merge_writer(ledger, table, rule),
    )


def merge_statements(
    warehouse: Warehouse, statements: DataFrame, table_name: str
) -> StreamJob:
    """Upsert a stream of merge statements into an existing table, keeping the highest ``statement_id`` per id.

    Cluster the table by ``id`` to avoid a full table scan on every batch.
    """
    location = JobLocation(warehouse, table_name, "merge-statements")
    spec = location.table.spec
    merges = (
        observe_input(statements, "statements", arrival="issued_at")
        .filter("kind = 'merge' AND id IS NOT NULL")
        .select("statement_id", *spec.columns)
    )
    ledger = VersionLedger(
        warehouse,
        table_name,
        merges,
        "id",
        ["statement_id"],
        cluster_digits=spec.cluster_digits,
    )
    return StreamJob(
        location, merges, _make_merge_writer(ledger, location.table, MergeRule(["id"]))
    )


def _counted(line: Column, sign: int) -> Column:
    """Return a line version's signed contribution to its monthly totals, or null for a delete or missing version."""
    partition_cols = (
        expr.alias(name)
        for name, expr in year_month_partitions(line["order_date"]).items()
    )
    quantity = F.zeroifnull(line["quantity"]).cast("bigint") * sign
    contribution = F.struct(
        *partition_cols, F.lit(sign).alias("line_count"), quantity.alias("quantity_sum")
    )
    return F.when(line["operation"] != "delete", contribution)


def _apply_changes_to_totals(totals: DataFrame, changes: DataFrame) -> DataFrame:
    """Add each change to the monthly totals and retract the contribution of the line's previous version."""
    deltas = F.array(
        _counted(F.struct(*_CONTRIBUTION_FIELDS), 1), _counted(F.col("previous"), -1)
    )
    return (
        totals.unionByName(changes.select(F.inline(F.array_compact(deltas))))
        .groupBy(*ORDER_PARTITIONS)
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("quantity_sum").alias("quantity_sum"),
        )
        .filter("line_count > 0")
    )


def keep_monthly_quantities(
    warehouse: Warehouse,
    feed: Feed,
    table_name: str,
    cluster_digits: int = CLUSTER_DIGITS,
) -> StreamJob:
    """Maintain the line count and total quantity per order month from a sharded stream of CDC envelopes."""
    location = JobLocation(warehouse, table_name, "monthly-quantity", feed)
    table = location.table.create_if_absent(
        TableSpec("year string, month string, line_count bigint, quantity_sum bigint")
    )
    changes = order_line_changes(location.read(feed), _CONTRIBUTION_FIELDS).select(
        "line_id", *_CONTRIBUTION_FIELDS, *CHANGE_ORDER
    )
    ledger = VersionLedger(
        warehouse,
        table_name,
        changes,
        "line_id",
        CHANGE_ORDER,
        _CONTRIBUTION_FIELDS,
        cluster_digits,
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> Write | None:
        return ledger.apply_newer(
            batch_df,
            batch,
            lambda new_changes: table.overwrite(
                partial(_apply_changes_to_totals, changes=new_changes), batch
            ),
        )

    return StreamJob(location, changes, write_batch)


def apply_changes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current order lines after applying the recorded CDC stream to the full load."""
    full_load = get_current_lines(
        read_dataset(spark, data_dir, "change_file_rows").filter(F.col("op").isNull())
    )
    feed = RecordedShards.of(data_dir, "shard_changes")
    return (
        apply_changes(Warehouse.scratch(spark), feed, "order_lines", full_load)
        .drain()
        .read()
    )


def monthly_quantity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count and total quantity per order month after processing the recorded CDC stream."""
    feed = RecordedShards.of(data_dir, "shard_changes")
    return (
        keep_monthly_quantities(Warehouse.scratch(spark), feed, "monthly_quantities")
        .drain()
        .read()
    )


def merge_rows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries table after streaming all merge statements into it."""
    warehouse = Warehouse.scratch(spark)
    spec = replace(entry_table_spec(), cluster_by="id")
    warehouse.table("entries").create(spec, read_dataset(spark, data_dir, "entries"))
    statements = stream_parquet(
        spark, dataset_path(data_dir, "entry_statements"), STATEMENT_SCHEMA
    )
    return merge_statements(warehouse, statements, "entries").drain().read()
