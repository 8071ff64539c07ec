"""Readers for the full-load and CDC Parquet files written by a replication task.

Schemas vary between files: CDC files add an ``Op`` column, and the other columns differ in order, case and type.
Spark can scan files together only if they share a schema, so files are first grouped by their footer schema.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType

from siltworks.functions.times import leading_date, utc_date
from siltworks.schemas import ORDER_LINE_COLUMNS, ORDER_LINE_TYPES
from siltworks.sources.footers import with_data_files, with_layouts
from siltworks.storage import escape_glob

FILES_PER_SCAN = 20_000


def file_id(path: Column) -> Column:
    """Strip the URI scheme and surrounding slashes from a path, so that ``file:/a`` and ``file:///a`` compare equal."""
    return F.btrim(F.substr(path, F.instr(path, ":") + 1), F.lit("/"))


def discover_change_files(
    locations: DataFrame, path_column: str, any_folder: bool = False
) -> DataFrame:
    """Return one row per ``data_file`` found, with its schema (``layout``) or rejection reason (``fault``)."""
    return with_layouts(
        with_data_files(locations, path_column, any_folder), ORDER_LINE_COLUMNS
    )


def _read_order_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read same-schema files as order lines, matching columns by name and dropping ``Op`` and other extra columns."""
    df = spark.read.option("recursiveFileLookup", True).parquet(
        *map(escape_glob, paths)
    )
    source_fields = {field.name.lower(): field for field in df.schema}

    def cast_column(name: str, data_type: str) -> Column:
        column = df[source_fields[name].name]
        if data_type == "date" and source_fields[name].dataType == TimestampType():
            return utc_date(F.unix_seconds(column))
        if data_type == "date" and source_fields[name].dataType == StringType():
            return leading_date(column)
        return column.cast(data_type)

    columns = (
        cast_column(name, data_type).alias(name)
        for name, data_type in ORDER_LINE_TYPES.items()
    )
    return df.select(*columns, F.col("_metadata.file_path").alias("scanned_file"))


def scan_change_files(
    files: DataFrame, file_count: int, files_per_scan: int = FILES_PER_SCAN
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Read the files listed in a cached DataFrame with the columns ``data_file`` and ``layout``.

    Files are read in batches of about ``files_per_scan`` to limit how many paths are collected to the driver at once.
    Yields a pair per batch: its subset of ``files``, and its order lines with a ``scanned_file`` column.
    """
    num_batches = ceil(file_count / files_per_scan)
    for batch_index in range(num_batches):
        batch_files = files.filter(
            F.pmod(F.xxhash64("data_file"), F.lit(num_batches)) == batch_index
        )
        paths_by_layout: dict[str, set[str]] = {}
        for layout, path in batch_files.select("layout", "data_file").collect():
            paths_by_layout.setdefault(layout, set()).add(path)
        scans = [
            _read_order_lines(files.sparkSession, sorted(paths))
            for paths in paths_by_layout.values()
        ]
        if scans:
            yield batch_files, reduce(DataFrame.unionByName, scans)
