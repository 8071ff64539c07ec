"""Tests for file and write history reports, verified against the underlying data files."""

from __future__ import annotations

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from siltworks.plans import (
    entry_tables,
    entry_tables_sql,
    file_reports,
    file_reports_sql,
    order_tables,
    order_tables_sql,
)
from siltworks.plans.entry_tables import entry_table_spec
from siltworks.sources.datasets import read_dataset
from siltworks.tables import delete_where
from siltworks.tables.inspection import TableFiles
from siltworks.tables.versions import diff_versions
from tests.comparing import assert_matches_sql, row_multiset, collect_rows
from tests.helpers import local, write_parquet


def test_file_inventory_matches_stored_files(spark, awkward_dir):
    inventory_df = file_reports.file_inventory(spark, awkward_dir)
    assert_matches_sql(
        inventory_df,
        file_reports_sql.FILE_ROW_COUNTS_SQL,
        awkward_dir,
        only_its_columns=True,
    )
    for file in inventory_df.collect():
        assert local(file.file_path).stat().st_size == file.file_size_in_bytes
        assert pq.read_metadata(local(file.file_path)).num_rows == file.record_count


def test_table_totals(spark, awkward_dir):
    totals_df = file_reports.table_totals(spark, awkward_dir)
    assert_matches_sql(
        totals_df,
        file_reports_sql.TABLE_COUNTS_AND_RANGES_SQL,
        awkward_dir,
        only_its_columns=True,
    )


def test_every_file_reports_sizes_for_both_data_columns(spark, awkward_dir):
    per_file_df = (
        file_reports.file_column_sizes(spark, awkward_dir)
        .groupBy(
            "write_no",
            "dt",
            "hh",
            "file_size_in_bytes",
            "split_offsets",
            F.col("value_count").alias("record_count"),
        )
        .agg(
            F.sort_array(F.collect_list("column_name")).alias("names"),
            F.sum("stored_bytes").alias("stored"),
        )
        .filter(
            "names = array('id', 'name') AND stored BETWEEN 2 AND file_size_in_bytes AND split_offsets = array(4L)"
        )
        .withColumn("file_format", F.lit("PARQUET"))
    )
    assert_matches_sql(
        per_file_df,
        file_reports_sql.FILE_ROW_COUNTS_SQL,
        awkward_dir,
        only_its_columns=True,
    )


@pytest.fixture
def plain_folder(spark, tmp_path) -> TableFiles:
    """A table written by another engine: one Parquet file with three row groups, plus some non-data files."""
    rows = [(1.5, ["a"]), (float("nan"), None), (None, []), (-2.0, None), (0.0, None)]
    write_parquet(
        tmp_path / "hh=09" / "a b+c.parquet",
        "score double, tags array<string>",
        rows,
        row_group_size=2,
    )
    (tmp_path / "_SUCCESS").touch()
    (tmp_path / "hh=09" / ".hidden").write_text("not data")
    return TableFiles.at(spark, str(tmp_path))


def test_profiles_external_parquet_directory(plain_folder):
    assert collect_rows(plain_folder.column_profile().drop("file_path")) == [
        (None, "09", "score", 5, 1, 1, "-2.0", "1.5"),
        (None, "09", "tags", 5, 3, None, None, None),
        (None, "09", "hh", 5, 0, None, "09", "09"),
    ]


def test_sizes_and_split_offsets_match_parquet_footer(plain_folder):
    stats = plain_folder.column_sizes().filter("column_name = 'score'").first()
    footer_sql = """
        SELECT sum(total_compressed_size),
            list(coalesce(dictionary_page_offset, data_page_offset) ORDER BY row_group_id)
        FROM parquet_metadata(?) WHERE column_id = 0
    """
    assert (stats.stored_bytes, stats.split_offsets) == duckdb.execute(
        footer_sql, [str(local(stats.file_path))]
    ).fetchone()
    assert (
        stats.value_count == 5
        and stats.split_offsets[0] == 4
        and len(stats.split_offsets) == 3
    )


def test_empty_table_has_no_files_and_zero_totals(spark, warehouse):
    files = TableFiles.at(
        spark, warehouse.table("entries").create(entry_table_spec()).location
    )
    assert files.column_sizes().isEmpty()
    assert collect_rows(files.totals()) == [
        (0, 0, 0, 0, None, None, False, None, None, False)
    ]


def test_diff_versions_ignores_unchanged_rows_in_rewritten_files(warehouse):
    table = warehouse.table("entries").create(entry_table_spec())
    table.insert_values(
        [(1, "a", "x y/%", "1"), (2, "b", "x y/%", "1"), (3, "c", None, "1")]
    )
    delete_where(table, "id = 1")
    assert collect_rows(diff_versions(table, since=1)) == [(1, "a", "x y/%", "1", -1)]


def test_every_superseded_file_contains_deleted_id(spark, awkward_dir):
    files = entry_tables.superseded_files(spark, awkward_dir).collect()
    assert files
    deleted_ids = {
        row.id
        for row in read_dataset(spark, awkward_dir, "entry_statements")
        .filter("kind = 'delete'")
        .collect()
    }
    for file in files:
        assert set(
            pq.ParquetFile(local(file.file_path)).read(["id"])["id"].to_pylist()
        ) & (deleted_ids - {None})


def test_write_history(spark, awkward_dir):
    history_df = entry_tables.write_history(spark, awkward_dir)
    assert_matches_sql(
        history_df,
        entry_tables_sql.WRITE_EFFECTS_SQL,
        awkward_dir,
        only_its_columns=True,
    )
    writes = history_df.orderBy("sequence_number").collect()
    for previous, write in zip(writes, writes[1:]):
        assert write.committed_at >= previous.committed_at
        assert (
            write.total_records
            == previous.total_records + write.added_records - write.deleted_records
        )
    assert [write.deleted_files > 0 for write in writes] == [False, False, True, True]


def test_concurrent_change_totals_match_serial_replay_in_commit_order(
    spark, warehouse, awkward_dir
):
    commits = (
        entry_tables.concurrent_row_changes(spark, awkward_dir)
        .orderBy("sequence_number")
        .collect()
    )
    assert sorted(commit.writer for commit in commits) == [
        "delete",
        "insert",
        "merge",
        "update",
    ]
    table = entry_tables.load_entries(
        warehouse, read_dataset(spark, awkward_dir, "entries")
    )
    for commit in commits:
        getattr(entry_tables, f"apply_{commit.writer}s")(
            table, read_dataset(spark, awkward_dir, "entry_statements")
        )
        assert table.read().count() == commit.total_records


def test_compact_order_table(spark, awkward_dir):
    report_df = order_tables.compact_order_table(spark, awkward_dir)
    assert_matches_sql(
        report_df,
        order_tables_sql.PARTITION_CONTENTS_SQL,
        awkward_dir,
        only_its_columns=True,
    )
    assert set(collect_rows(report_df.select("files_before", "files_after"))) == {
        (4, 1)
    }


def test_preview_prints_schema_and_returns_source_rows(spark, awkward_dir, capsys):
    preview = row_multiset(entry_tables.preview_rows(spark, awkward_dir))
    assert preview.total() == 10 and preview <= row_multiset(
        read_dataset(spark, awkward_dir, "entries")
    )
    assert "hh: string" in capsys.readouterr().out
