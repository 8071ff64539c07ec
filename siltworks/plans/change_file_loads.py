"""Append Parquet change files to the order-line change table."""

from __future__ import annotations

import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltworks.errors import SchemaMismatch
from siltworks.functions.text import decode_path
from siltworks.operators.change_records import to_change_table_rows
from siltworks.operators.skew import join_per_key
from siltworks.schemas import ORDER_CHANGE_SCHEMA, ORDER_PARTITIONS
from siltworks.session import cached, create_literal_df, get_shuffle_partitions
from siltworks.sources.change_files import (
    discover_change_files,
    file_id,
    scan_change_files,
)
from siltworks.sources.footers import OTHER_COLUMNS
from siltworks.storage import Folder
from siltworks.tables import Batch, Table, TableSpec, Write

log = logging.getLogger(__name__)

SOURCE_FILE = "source_file"

_PREVIEW_ROWS = 5
_COPIES_MADE_IN_PLACE = 4


def change_table_spec(with_source_file: bool = False) -> TableSpec:
    """Return the spec for the append-only change table, optionally with a source file name column."""
    source_file_ddl = f", {SOURCE_FILE} string" if with_source_file else ""
    return TableSpec(ORDER_CHANGE_SCHEMA + source_file_ddl, ORDER_PARTITIONS)


def append_full_load(table: Table, order_lines: DataFrame) -> Write | None:
    """Idempotently append a replication's initial full load of order lines, creating the table if needed."""
    return table.create_if_absent(change_table_spec()).append(
        to_change_table_rows(order_lines), Batch("full load", 0)
    )


def append_change_files(
    table: Table, files: DataFrame, batch: Batch | None = None, preview: bool = False
) -> Write | None:
    """Append all rows from the given files in a single write, including delete records and rows without a date.

    Args:
        files: one row per file, with ``data_file``, ``layout``, the name to record in
            ``source_file``, and the number of ``copies`` to append.
        preview: whether to print the schema and a few of the loaded rows.
    """
    passthrough_columns = [SOURCE_FILE] if SOURCE_FILE in table.spec.columns else []
    with cached(files):
        return table.append_all(
            _iter_file_chunks(files, passthrough_columns, preview), batch
        )


def _iter_file_chunks(
    files: DataFrame, passthrough_columns: list[str], preview: bool
) -> Iterator[DataFrame]:
    file_count, distinct_file_count, max_copies = files.agg(
        F.count(F.lit(1)), F.count_distinct("data_file"), F.max("copies")
    ).first()
    for file_chunk, order_lines in scan_change_files(files, file_count):
        if passthrough_columns or max_copies > 1 or distinct_file_count < file_count:
            order_lines = _replicate_rows_per_file_copy(
                order_lines, file_chunk, spread=max_copies > _COPIES_MADE_IN_PLACE
            )
        changes = to_change_table_rows(order_lines, passthrough_columns)
        if preview:
            changes.printSchema()
            changes.show(_PREVIEW_ROWS)
        yield changes


def _replicate_rows_per_file_copy(
    order_lines: DataFrame, file_chunk: DataFrame, spread: bool
) -> DataFrame:
    """Add the source file name and replicate each row per copy. ``spread`` repartitions first for parallelism.

    A chunk lists a bounded number of files regardless of load size, so it is always broadcast. The join therefore
    does not shuffle the order lines, and large files need no salting.
    """
    file_metadata = file_chunk.select(
        file_id(F.col("data_file")).alias("file_id"), SOURCE_FILE, "copies"
    )
    order_lines = order_lines.withColumn(
        "file_id", file_id(decode_path(F.col("scanned_file")))
    ).drop("scanned_file")
    order_lines = join_per_key(
        order_lines, file_metadata, ["file_id"], is_small=True
    ).drop("file_id")
    if spread:
        order_lines = order_lines.repartition(
            get_shuffle_partitions(order_lines.sparkSession)
        )
    return order_lines.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))


def backfill_change_files(table: Table, folder: str, preview: bool = False) -> Write:
    """Append every Parquet file under a folder, regardless of file name, reading each with its own schema.

    Creates the table if needed. Nothing is appended if any file has mismatched columns, or is named
    ``*.parquet`` but is not valid Parquet. Other non-Parquet files are skipped with a warning.
    """
    spark = table.spark
    source = Folder(table.spark, folder)
    if not source.exists():
        raise FileNotFoundError(folder)
    table.create_if_absent(change_table_spec())
    with cached(
        discover_change_files(
            create_literal_df(spark, [(source.uri,)], "folder string"), "folder", True
        )
    ) as files:
        is_fatal = (F.col("fault") == OTHER_COLUMNS) | F.lower("data_file").endswith(
            ".parquet"
        )
        invalid_files = files.filter(F.isnotnull("fault")).withColumn(
            "about", F.concat_ws(": ", "data_file", "fault")
        )
        first_fatal_error = F.min(F.when(is_fatal, F.col("about")))
        fatal_error, invalid_count, sample_error = invalid_files.agg(
            first_fatal_error, F.count("*"), F.min("about")
        ).first()
        if fatal_error:
            raise SchemaMismatch(fatal_error)
        if invalid_count:
            log.warning(
                "%d files are left out, such as %s", invalid_count, sample_error
            )
        valid_files = files.filter(F.isnull("fault")).withColumns(
            {SOURCE_FILE: F.col("data_file"), "copies": F.lit(1)}
        )
        return append_change_files(table, valid_files, preview=preview)
