"""Tests for physical plan properties that matter at scale but are not visible in results on small data."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from siltworks.operators.change_records import order_line_changes
from siltworks.operators.row_changes import (
    MergeRule,
    apply_matched_actions,
    get_unmatched_source_rows,
)
from siltworks.operators.skew import join_per_key
from siltworks.operators.trades import faulty_trade_messages
from siltworks.plans import (
    commit_reports,
    entry_tables,
    feed_audits,
    lateness,
    order_history,
    order_sales,
    order_tables,
)
from siltworks.schemas import ORDER_LINE_SCHEMA, ORDER_PARTITIONS
from siltworks.sources.datasets import read_dataset, read_messages
from siltworks.tables import TableSpec
from tests.helpers import physical_plan, settings


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


def test_lookup_uses_predicate_pushdown_and_partition_pruning(
    spark, warehouse, awkward_dir
):
    df = entry_tables.load_entries(
        warehouse, read_dataset(spark, awkward_dir, "entries")
    ).read()
    plan = physical_plan(df.filter("id = 7 AND hh = '09'").select("dt"))
    assert "EqualTo(id,7)" in plan and "ReadSchema: struct<id:bigint>" in plan
    assert re.search(r"PartitionFilters: \[.*\(hh#\d+ = 09\)", plan)


@pytest.mark.parametrize(
    ("dataset", "parse"),
    [
        ("shard_trades", lateness.delays_by_hour),
        ("shard_trades", faulty_trade_messages),
        ("shard_changes", order_line_changes),
        (
            "shard_changes",
            lambda messages_df: order_line_changes(messages_df).select("order_date"),
        ),
    ],
)
def test_messages_are_parsed_once_without_python_udfs(
    spark, awkward_dir, dataset, parse
):
    plan = physical_plan(parse(read_messages(spark, awkward_dir, dataset)))
    assert plan.count("from_json(StructField(items") == 1 and "Python" not in plan


def test_latest_row_per_key_uses_partial_aggregation(spark, awkward_dir):
    plan = physical_plan(
        order_history.get_current_lines(
            read_dataset(spark, awkward_dir, "change_file_rows"), ["quantity"]
        )
    )
    assert plan.count("Exchange") == 1 and "partial_max_by" in plan
    assert "Window" not in plan and "unit_price" not in plan


def test_join_per_key_only_broadcasts_lookup_side(spark):
    small_df = spark.range(10)
    large_df = spark.range(10**9)
    assert "BuildRight" in physical_plan(join_per_key(spark.range(3), small_df, ["id"]))
    assert "Broadcast" not in physical_plan(join_per_key(small_df, large_df, ["id"]))


def test_merge_with_small_source_does_not_shuffle_target(spark):
    target_df, source_df = (
        spark.range(size).withColumn("name", F.lit("x")) for size in (10**9, 10)
    )
    assert "hashpartitioning" not in physical_plan(
        apply_matched_actions(target_df, source_df, MergeRule(["id"]))
    )
    assert "SortMergeJoin" not in physical_plan(
        get_unmatched_source_rows(target_df, source_df, MergeRule(["id"]))
    )


def test_top_products_are_limited_before_shuffle(spark, awkward_dir):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        physical_plan(order_sales.top_products_by_month(spark, awkward_dir)),
    )


@pytest.mark.parametrize(
    ("job", "unread"),
    [
        (feed_audits.frequent_partition_keys, "data:binary"),
        (feed_audits.topic_offset_gaps, "value:binary"),
        (commit_reports.small_file_partitions, "lower_bounds"),
    ],
)
def test_unused_wide_columns_are_pruned(spark, awkward_dir, job, unread):
    assert unread not in physical_plan(job(spark, awkward_dir))


def test_append_daily_batches_reads_source_once(spark, warehouse, awkward_dir):
    source_df = read_dataset(spark, awkward_dir, "change_file_rows")
    rows_read = spark.sparkContext.accumulator(0)
    counted_df = source_df.mapInArrow(
        lambda batches: (rows_read.add(len(batch)) or batch for batch in batches),
        source_df.schema,
    )
    spec = TableSpec(
        f"{ORDER_LINE_SCHEMA}, year string, month string", ORDER_PARTITIONS
    )
    table = warehouse.table("lines").create(spec)
    order_tables.append_daily_batches(table, counted_df)
    assert (
        table.state().version > 1
        and rows_read.value == source_df.count() == table.read().count()
    )
