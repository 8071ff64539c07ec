"""Tests for creating, writing and reading tables."""

from __future__ import annotations

from collections import Counter
from datetime import date

import duckdb
import pytest
from pyspark.sql import functions as F

from siltworks.plans.entry_tables import entry_table_spec
from siltworks.schemas import ENTRY_SCHEMA
from siltworks.session import create_literal_df, new_scratch_path
from siltworks.storage import Folder
from siltworks.tables import (
    MergeRule,
    SchemaMismatch,
    Table,
    TableExists,
    TableNotFound,
    TableSpec,
    Warehouse,
    compact,
    delete_where,
    merge_into,
    update_where,
)
from siltworks.tables.inspection import TableFiles
from tests.comparing import row_multiset, collect_rows
from tests.helpers import files_by_partition, local, settings

ROWS = [(1, "first", "19-Apr-2022", "09"), (2, None, "19-Apr-2022", "9")]


@pytest.fixture
def table(warehouse) -> Table:
    return warehouse.table("lake.entries").create(entry_table_spec())


def test_new_table_is_empty_with_declared_schema(table):
    assert table.read().isEmpty()
    assert table.read().dtypes == [
        ("id", "bigint"),
        ("name", "string"),
        ("dt", "string"),
        ("hh", "string"),
    ]


def test_missing_table_and_path_traversal_raise_errors(warehouse):
    with pytest.raises(TableNotFound):
        warehouse.table("missing").read()
    with pytest.raises(ValueError):
        warehouse.table("../elsewhere")


@pytest.mark.parametrize(
    "arguments",
    [
        {"partition_by": ["price"]},
        {"partition_by": ["other"]},
        {"target_file_bytes": 0},
        {"file_format": "csv"},
        {"schema": "id bigint, _write string"},
    ],
)
def test_invalid_table_specs_are_rejected(spark, arguments):
    with pytest.raises(ValueError):
        TableSpec(**{"schema": "id bigint, price double", **arguments})


def test_create_modes_raise_skip_or_replace_when_table_exists(spark, warehouse, table):
    table.insert_values(ROWS)
    new_spec = TableSpec("id bigint, data string, category string", ["category"])
    with pytest.raises(TableExists):
        warehouse.create_from("lake.entries", spark.range(5))
    assert sorted(collect_rows(table.create_if_absent(new_spec).read())) == ROWS

    assert table.create_or_replace(new_spec).read().isEmpty()
    table.insert_values([(1, "soup", "orders")])
    assert collect_rows(table.read()) == [(1, "soup", "orders")]
    assert sorted(collect_rows(table.read(version=1))) == ROWS
    assert warehouse.table("new").create_or_replace(new_spec).read().isEmpty()


def test_table_created_from_dataframe_inherits_schema(spark, warehouse):
    warehouse.create_from("numbers", spark.range(0, 5))
    assert collect_rows(
        warehouse.sql("SELECT * FROM {t} ORDER BY id", t="numbers")
    ) == [(0,), (1,), (2,), (3,), (4,)]


def test_append_resolves_columns_by_name_and_insert_by_position(spark, table):
    table.append(spark.sql("SELECT '09' AS HH, 'a' AS dt, 1 AS id, 'by name' AS name"))
    table.insert(
        spark.sql("SELECT 2 AS id, 'by position' AS hh, 'b' AS name, '10' AS dt")
    )
    assert sorted(collect_rows(table.read())) == [
        (1, "by name", "a", "09"),
        (2, "by position", "b", "10"),
    ]


@pytest.mark.parametrize(
    "write",
    [
        lambda t: t.append(t.spark.sql("SELECT 1 AS id, 'a' AS name, 'b' AS dt")),
        lambda t: t.append(
            t.spark.sql("SELECT 1 AS id, 'a' AS name, 'b' AS dt, 'c' AS hh, 0 AS extra")
        ),
        lambda t: t.append(
            t.spark.sql("SELECT 'one' AS id, 'a' AS name, 'b' AS dt, 'c' AS hh")
        ),
        lambda t: t.insert(t.spark.sql("SELECT 1, 'a', 'b'")),
        lambda t: t.insert_values([(1, "a", "b", "c"), (2, "a")]),
        lambda t: t.insert_values([("one", "a", "b", "c")]),
    ],
)
def test_write_with_schema_mismatch_is_rejected(table, write):
    with pytest.raises(SchemaMismatch):
        write(table)
    assert table.state().version == 0


def test_special_characters_are_supported_in_partition_values_and_table_paths(
    spark, tmp_path
):
    values = [
        "09",
        "9",
        "2024/02/26",
        "a=b",
        " x ",
        "%41",
        "a+b",
        "{a,b}",
        "*",
        "é📦",
        "..",
        "_x",
        "two\nlines",
        None,
    ]
    rows = [(row_id, value) for row_id, value in enumerate(values * 3)]
    spec = TableSpec("id int, place string, copy int", ["place", "copy"])
    table = (
        Warehouse(spark, tmp_path / "a [root] {with} 100% odd,name")
        .table("t")
        .create(spec)
    )
    table.insert_values(
        [*((*row, row[0] // len(values)) for row in rows), (-1, "", None)]
    )
    assert row_multiset(table.read().drop("copy")) == Counter([*rows, (-1, None)])
    delete_where(table, "copy = 0 OR id = -1")
    assert row_multiset(table.read().drop("copy")) == Counter(rows[len(values) :])


def test_path_unsafe_partition_values_are_preserved_by_dml_and_compaction(spark, table):
    values = ["é/" * 3500, "__HIVE_DEFAULT_PARTITION__", "x._COPYING_", "plain", None]
    table.insert_values(
        [(row_id, "old", value, "09") for row_id, value in enumerate(values * 2)]
    )
    upsert_rows = [(0, "merged", values[1], "09"), (20, "merged", values[0], values[2])]
    merge_into(
        table, create_literal_df(spark, upsert_rows, ENTRY_SCHEMA), MergeRule(["id"])
    )
    update_where(table, {"name": "'new'"}, "id BETWEEN 5 AND 9")
    delete_where(table, "name = 'old'")
    table.insert_values([(21, "late", values[0], "09")])
    assert compact(table)
    updated_rows = [
        (5 + index, "new", value, "09") for index, value in enumerate(values)
    ]
    assert row_multiset(table.read()) == Counter(
        [*upsert_rows, *updated_rows, (21, "late", values[0], "09")]
    )
    assert sorted(
        row.id for row in table.read_partition(values[0], "09").collect()
    ) == [5, 21]
    assert TableFiles.at(spark, table.location).totals().first().total_records == 8


def test_delete_supports_non_string_partition_columns(warehouse):
    spec = TableSpec(
        "id int, day date, hour int, late boolean", ["day", "hour", "late"]
    )
    table = warehouse.table("typed").create(spec)
    table.insert_values(
        [
            (1, date(1653, 2, 10), -7, True),
            (2, date(1653, 2, 10), -7, True),
            (3, None, None, None),
        ]
    )
    delete_where(table, "id > 1")
    assert collect_rows(table.read()) == [(1, date(1653, 2, 10), -7, True)]


def test_failed_or_uncommitted_write_leaves_table_unchanged(spark, table):
    table.insert_values(ROWS)
    failing_df = spark.range(100).selectExpr(
        "id", "if(id = 99, raise_error('lost'), 'x') AS name", "'a' AS dt", "'b' AS hh"
    )
    with pytest.raises(Exception, match="lost"):
        table.append(failing_df)
    table.stage(
        create_literal_df(spark, [(3, "never published", "a", "b")], ENTRY_SCHEMA),
        table.state(),
    )
    assert sorted(collect_rows(Table(spark, table.location).read())) == ROWS


def test_reads_have_snapshot_isolation(table):
    table.insert_values(ROWS)
    snapshot_df = table.read()
    delete_where(table, "true")
    assert sorted(collect_rows(snapshot_df)) == ROWS and table.read().isEmpty()


def test_target_file_size_applies_to_table_opened_by_location(spark, tmp_path):
    Table(spark, tmp_path).create(
        TableSpec("id bigint, noise string", target_file_bytes=100_000)
    )
    df = spark.range(20_000).select(
        "id", F.sha2(F.col("id").cast("string"), 256).alias("noise")
    )
    Table(spark, tmp_path).append(df)
    reopened_table = Table(spark, tmp_path)
    files_before = files_by_partition(reopened_table)[()]
    reopened_table.append(df)
    assert (
        80_000
        < max(
            path.stat().st_size
            for path in files_by_partition(reopened_table)[()] - files_before
        )
        < 120_000
    )


def test_skewed_partition_is_written_by_multiple_tasks_and_only_partially_rewritten(
    spark, warehouse
):
    skewed_df = spark.range(40_000, numPartitions=40).selectExpr(
        "id", "sha(string(id)) AS noise", "id >= 10 AS hot"
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "60000"}):
        table = warehouse.table("skewed").create(
            TableSpec(skewed_df.schema, ["hot"], target_file_bytes=60_000), skewed_df
        )
    files_before = files_by_partition(table)
    assert len(files_before["false",]) == 1
    write = delete_where(table, "id = 20000")
    assert (
        0 < write.written_rows < 20_000
        and files_before["true",] & files_by_partition(table)["true",]
    )
    assert table.read().count() == 39_999


@pytest.mark.parametrize("partition_by", [["flag"], []])
def test_highly_compressed_duplicate_rows_are_written_by_multiple_tasks(
    spark, warehouse, tmp_path, partition_by
):
    spark.range(20_000_000, numPartitions=8).selectExpr(
        "'a' AS name", "true AS flag"
    ).write.parquet(f"{tmp_path}/in")
    table = warehouse.create_from(
        "copies", spark.read.parquet(f"{tmp_path}/in"), partition_by
    )
    task_id = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1)
    rows_per_task = [
        row["count"]
        for row in table.scan(table.state()).groupBy(task_id).count().collect()
    ]
    assert sum(rows_per_task) == 20_000_000 and max(rows_per_task) <= 10_000_000


def test_external_engine_reads_current_snapshot_using_only_table_location(table):
    table.insert_values([*ROWS, (3, "gone", "19-Apr-2022", "09")])
    delete_where(table, "id = 3")
    location = local(table.location)
    live_folders = max(location.glob("_live_folders/*.txt")).read_text().splitlines()
    file_globs = [f"{location}/{folder}/*.parquet" for folder in live_folders]
    query = "SELECT id, name, dt, hh FROM read_parquet(?, hive_partitioning = true, hive_types_autocast = false)"
    assert sorted(duckdb.execute(query, [file_globs]).fetchall()) == ROWS


def test_read_partition_prunes_other_partitions(table):
    table.insert_values(ROWS)
    partition_df = table.read_partition("19-Apr-2022", "09")
    assert (
        collect_rows(partition_df) == ROWS[:1] and len(partition_df.inputFiles()) == 1
    )
    assert table.read_partition("19-Apr-2022", None).isEmpty()


def test_tables_support_non_local_file_systems(spark, tmp_path):
    with settings(
        spark, {"fs.viewfs.mounttable.lake.link./mounted": tmp_path.as_uri()}
    ):
        notes = Folder(spark, "viewfs://lake/mounted/notes")
        assert [
            notes.create_text("a/note", text) for text in ("first é", "second")
        ] == [True, False]
        assert notes.read_text("a/note") == "first é" and notes.glob("*/*") == [
            "a/note"
        ]

        table = Table(spark, "viewfs://lake/mounted/entries").create(entry_table_spec())
        table.insert_values(ROWS)
        delete_where(table, "id = 2")
        assert collect_rows(Table(spark, table.location).read()) == ROWS[:1]


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "step")
    second_path = new_scratch_path(spark, "step")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_path != second_path and first_path.startswith(checkpoint_dir)
