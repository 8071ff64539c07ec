"""Helpers for writing partitioned Parquet files and controlling their size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltworks.tables import layout
from siltworks.tables.spec import TableSpec

_ESTIMATED_BYTES_PER_VALUE = 16


def conform_to_spec(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Reorder and cast columns to the table schema. Empty partition values become null, as they would on read."""
    return spec.match_by_name(df).withColumns(
        {name: F.nullif(name, F.lit("")) for name in spec.text_partitions}
    )


def partition_values_fit_path(spec: TableSpec) -> Column:
    """Build a predicate that checks whether all partition values of a conformed row are path-safe."""
    conditions = (
        f"{layout.folder_text_sql(name)} <=> `{name}`" for name in spec.text_partitions
    )
    return F.expr(" AND ".join(conditions) or "true")


def with_encoded_partition_values(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Encode string partition values for use in folder names, preserving the originals in separate columns."""
    value_cols = {
        layout.stored_value_column_name(name): F.col(name)
        for name in spec.text_partitions
    }
    return df.withColumns(
        value_cols
        | {name: F.expr(layout.folder_text_sql(name)) for name in spec.text_partitions}
    )


def rebalance_by_partition(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rebalance rows so that a small partition produces one file and a skewed one is split across tasks.

    Adaptive query execution sizes tasks from the actual shuffle bytes, up to the session's advisory partition size.
    """
    range_cols = {"_range": layout.key_range_column(spec)} if spec.cluster_by else {}
    if not spec.partition_by and not range_cols:
        return df
    # Spark splits partitions by compressed size, and duplicate rows compress to almost nothing, so pad each row with
    # four incompressible bytes. The always-true filter stops the optimizer from pruning the padding column.
    return (
        df.withColumns(
            {**range_cols, "_noise": F.hash(F.monotonically_increasing_id())}
        )
        .hint("rebalance", *spec.partition_by, *range_cols)
        .filter("spark_partition_id() >= 0 OR _noise = 0")
        .drop("_noise", *range_cols)
    )


def estimate_rows_per_file(spec: TableSpec, bytes_per_row: float | None = None) -> int:
    """Estimate the rows per file at the target size. Without ``bytes_per_row``, row size is based on column count."""
    return max(
        1,
        int(
            spec.target_file_bytes
            / (bytes_per_row or _ESTIMATED_BYTES_PER_VALUE * len(spec.columns))
        ),
    )
