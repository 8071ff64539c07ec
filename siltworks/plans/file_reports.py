"""File-level reports on the entries table after a load and one batch of inserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siltworks.plans.entry_tables import entry_table_spec, get_insert_rows
from siltworks.sources.datasets import read_dataset
from siltworks.tables import Warehouse
from siltworks.tables.inspection import TableFiles


def _build_entry_table_files(spark: SparkSession, data_dir: str) -> TableFiles:
    """Build the table with one file per write and partition, so that the pair uniquely identifies a file."""
    table = Warehouse.scratch(spark).table("entries").create(entry_table_spec())
    table.append_whole_files(read_dataset(spark, data_dir, "entries"))
    table.append_whole_files(
        get_insert_rows(read_dataset(spark, data_dir, "entry_statements"))
    )
    return TableFiles.at(spark, table.location)


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every data file with its partition, format, row count and size."""
    return _build_entry_table_files(spark, data_dir).inventory()


def file_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the value count, null count and bounds of every column in every data file."""
    return (
        _build_entry_table_files(spark, data_dir)
        .column_profile()
        .drop("file_path", "nan_count")
    )


def truncated_text_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report truncated lower and upper bounds for the ``name`` column in each data file."""
    return (
        _build_entry_table_files(spark, data_dir).text_bounds("name").drop("file_path")
    )


def file_column_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stored bytes per column and the split offsets of every data file."""
    return _build_entry_table_files(spark, data_dir).column_sizes().drop("file_path")


def table_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the table's row, file, byte and partition totals, and the range of each partition column."""
    return _build_entry_table_files(spark, data_dir).totals()
