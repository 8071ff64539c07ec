"""Order-line table maintenance: conditional updates and compaction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.functions.decimals import add_percent
from siltworks.operators.change_records import with_order_partitions
from siltworks.plans.order_history import written_on
from siltworks.schemas import ORDER_LINE_COLUMNS, ORDER_PARTITIONS
from siltworks.session import new_scratch_path
from siltworks.sources.datasets import read_dataset
from siltworks.storage import Folder, escape_glob
from siltworks.tables import Table, TableSpec, Warehouse, Write, compact, update_where


def _to_table_rows(file_rows: DataFrame, *extra_columns: Column) -> DataFrame:
    return with_order_partitions(file_rows.select(*ORDER_LINE_COLUMNS, *extra_columns))


def apply_volume_discount(
    table: Table, year: int, least_quantity: int, percent: int
) -> Write:
    """Increase the discount by ``percent`` of the unit price on order lines with at least ``least_quantity`` units.

    Only the partitions for ``year`` are read and updated.
    """
    new_discount = add_percent(F.col("discount"), F.col("unit_price"), percent)
    return update_where(
        table,
        {"discount": new_discount},
        (F.col("year") == str(year)) & (F.col("quantity") >= least_quantity),
    )


def append_daily_batches(table: Table, file_rows: DataFrame) -> None:
    """Append change file rows in one batch per UTC file write date.

    The source is scanned once and staged by date, so each append reads only its own staging partition.
    """
    spark = table.spark
    df = _to_table_rows(file_rows, written_on().alias("written_on"))
    staging_dir = Folder(spark, new_scratch_path(spark, "by-date"))
    df.write.partitionBy("written_on").parquet(staging_dir.uri)
    for partition in staging_dir.glob("written_on=*"):
        table.append(
            spark.read.schema(table.spec.schema).parquet(
                escape_glob(f"{staging_dir.uri}/{partition}")
            )
        )


def compact_and_report(table: Table) -> DataFrame:
    """Compact an order-line table and return per-partition row counts, quantity sums and before/after file counts."""
    files_before = table.list_files(table.state()).select(
        *ORDER_PARTITIONS, F.lit(1).alias("files_before")
    )
    compact(table)
    files_after = table.list_files(table.state()).select(
        *ORDER_PARTITIONS, F.lit(1).alias("files_after")
    )
    row_metrics = table.read().select(
        *ORDER_PARTITIONS,
        F.lit(1).alias("record_count"),
        F.col("quantity").alias("quantity_sum"),
    )
    metric_columns = ("record_count", "quantity_sum", "files_before", "files_after")
    return (
        row_metrics.unionByName(files_before, allowMissingColumns=True)
        .unionByName(files_after, allowMissingColumns=True)
        .groupBy(*ORDER_PARTITIONS)
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in metric_columns))
    )


def update_order_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order-line table after applying an extra 5% discount to 2024 lines with at least 20 units."""
    order_lines = _to_table_rows(read_dataset(spark, data_dir, "change_file_rows"))
    table = Warehouse.scratch(spark).create_from(
        "order_lines", order_lines, ORDER_PARTITIONS
    )
    apply_volume_discount(table, year=2024, least_quantity=20, percent=5)
    return table.read()


def compact_order_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load change files in daily batches, compact the resulting small files and return per-partition metrics."""
    file_rows = read_dataset(spark, data_dir, "change_file_rows")
    spec = TableSpec(_to_table_rows(file_rows).schema, ORDER_PARTITIONS)
    table = Warehouse.scratch(spark).table("order_lines").create(spec)
    append_daily_batches(table, file_rows)
    return compact_and_report(table)
