"""Entry tables registered in the session catalog, so they can be queried by name from Spark SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siltworks.plans.entry_tables import (
    apply_deletes,
    apply_merges,
    apply_updates,
    entry_table_spec,
    get_insert_rows,
)
from siltworks.session import new_scratch_path
from siltworks.sources.datasets import read_dataset
from siltworks.tables import Catalog, CatalogTable, TableSpec


def catalog_table_setup(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Create and populate three catalog tables: at an explicit location, from a DataFrame, and by create-or-replace."""
    catalog = Catalog.scratch(spark)
    inserts = get_insert_rows(read_dataset(spark, data_dir, "entry_statements"))
    external_table = catalog.table("located").create(
        entry_table_spec(), location=location or new_scratch_path(spark, "located")
    )
    external_table.append(read_dataset(spark, data_dir, "entries"))
    copied_table, replaced_table = (
        catalog.create_from(name, external_table.read())
        for name in ("copied", "replaced")
    )
    external_table.insert(inserts)

    replaced_table.create_or_replace(
        TableSpec("id bigint, data string, category string", ["category"])
    )
    replaced_table.insert(inserts.select("id", "name", "dt"))
    replaced_table.insert_values([(1, "opening row", "orders")])
    return spark.sql(f"""
        SELECT 'located' AS table_name, id, name, dt, hh FROM {external_table.name}
        UNION ALL SELECT 'copied', id, name, dt, hh FROM {copied_table.name}
        UNION ALL SELECT 'replaced', id, data, category, NULL FROM {replaced_table.name}
    """)


def apply_statements_to_catalog_table(
    spark: SparkSession, table_name: str, statements: DataFrame
) -> None:
    """Apply the merge, update and delete statements to a catalog entry table as three separate writes."""
    for apply_operation in (apply_merges, apply_updates, apply_deletes):
        apply_operation(CatalogTable(spark, table_name), statements)


def catalog_row_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply merges, updates and deletes to a catalog entry table, then read it back with Spark SQL."""
    table = Catalog.scratch(spark).table("entries").create(entry_table_spec())
    table.append(read_dataset(spark, data_dir, "entries"))
    apply_statements_to_catalog_table(
        spark, table.name, read_dataset(spark, data_dir, "entry_statements")
    )
    return spark.sql(f"SELECT id, name, dt, hh FROM {table.name}")
