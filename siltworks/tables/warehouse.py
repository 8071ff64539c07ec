"""Manage named tables and their job checkpoints under a single storage root."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from siltworks.session import new_scratch_path
from siltworks.tables.spec import TableSpec
from siltworks.tables.table import Table

_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")


def validate_name(name: str) -> str:
    """Return ``name`` if it is safe to use in paths and SQL; otherwise raise :class:`ValueError`."""
    if not _NAME_PATTERN.fullmatch(name):
        raise ValueError(f"not a valid name: {name!r}")
    return name


class Warehouse:
    """Maps table names, such as ``sales.order_lines``, to folders under a storage root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch space."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(self.spark, f"{self.root}/{validate_name(name)}")

    def side_table(self, table_name: str, purpose: str) -> Table:
        """Return an auxiliary table for the jobs that write to ``table_name``. It is always stored under the root."""
        return Table(
            self.spark, f"{self.root}/{validate_name(f'{table_name}.{purpose}')}"
        )

    def create_from(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> Table:
        """Create a table from a DataFrame's schema and data in a single commit. Fails if the table exists."""
        return self.table(name).create(TableSpec(df.schema, partition_by), df)

    def jobs_folder(self, table_name: str) -> str:
        """Return the folder that contains one subfolder per streaming job writing to the table."""
        return f"{self.root}/_jobs/{validate_name(table_name)}"

    def sql(self, query: str, **table_names: str) -> DataFrame:
        """Run a SELECT over named tables: ``sql("SELECT * FROM {t} WHERE id = 1", t="sales.entries")``."""
        return self.spark.sql(
            query,
            **{alias: self.table(name).read() for alias, name in table_names.items()},
        )
