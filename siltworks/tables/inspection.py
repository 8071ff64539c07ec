"""File-level reports for a table: record counts, file sizes and column statistics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DoubleType,
    FloatType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from siltworks.functions.bounds import (
    BOUND_LENGTH,
    truncate_lower_bound,
    short_upper_bound,
)
from siltworks.functions.text import decode_path
from siltworks.session import create_literal_df
from siltworks.sources.footers import with_column_sizes
from siltworks.storage import Folder, escape_glob
from siltworks.tables import layout
from siltworks.tables.table import Table


@dataclass(frozen=True, eq=False)
class TableFiles:
    """Reports on a table's data files. Each per-file report starts with the columns that identify a file.

    These are ``write_no`` (the version that added the file; null for a folder without a journal), the partition
    columns and ``file_path``.
    """

    rows: DataFrame
    columns: Sequence[str]
    partition_by: Sequence[str]
    write_numbers: DataFrame

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> TableFiles:
        """Open a siltworks table or any Parquet folder with Hive-style ``name=value`` partitions."""
        table, versions = Table(spark, location), {}
        if table.exists():
            state = table.state()
            df = table.scan(state)
            columns = state.spec.columns
            partition_by = state.spec.partition_by
            versions = {
                layout.parse_write_id(folder): version
                for folder, version in state.folders.items()
            }
        else:
            df, partition_by = _read_plain_folder(spark, location)
            df, columns = df.withColumn(layout.WRITE_COLUMN, F.lit("")), df.columns
        versions_df = create_literal_df(
            spark, versions.items(), f"{layout.WRITE_COLUMN} string, write_no int"
        )
        return cls(df, columns, partition_by, versions_df)

    @property
    def _identity(self) -> list[str]:
        return ["write_no", *self.partition_by, "file_path"]

    def _per_file(self, **aggregations: Column) -> DataFrame:
        """Aggregate by file. Partial aggregation in the scan tasks does most of the work, emitting one row per file."""
        file_uri = F.col("_metadata.file_path").alias("file_path")
        return (
            self.rows.groupBy(layout.WRITE_COLUMN, *self.partition_by, file_uri)
            .agg(*(agg_expr.alias(name) for name, agg_expr in aggregations.items()))
            .join(self.write_numbers, layout.WRITE_COLUMN, "left")
            .withColumn("file_path", decode_path(F.col("file_path")))
            .select(*self._identity, *aggregations)
        )

    def inventory(self) -> DataFrame:
        """Return each file's format, record count and size in bytes, without reading any data columns."""
        return self._per_file(
            file_format=F.lit("PARQUET"),
            record_count=F.count(F.lit(1)),
            file_size_in_bytes=F.max("_metadata.file_size"),
        )

    def column_profile(self) -> DataFrame:
        """Return value, null and NaN counts and min/max bounds (as strings) for each file and column.

        ``value_count`` includes nulls. ``nan_count`` is null unless the column is floating-point. Bounds exclude
        NaN and are null for nested columns.
        """
        profiles = F.array(
            *(_build_column_stats(self.rows.schema[name]) for name in self.columns)
        )
        return self._per_file(profiles=profiles).select(
            *self._identity, F.inline("profiles")
        )

    def text_bounds(self, column: str, length: int = BOUND_LENGTH) -> DataFrame:
        """Return per-file lower and upper bounds for a string column, each at most ``length`` characters long."""
        return self._per_file(least=F.min(column), greatest=F.max(column)).select(
            *self._identity,
            truncate_lower_bound(F.col("least"), length).alias("lower_bound"),
            short_upper_bound(F.col("greatest"), length).alias("upper_bound"),
            (F.length("greatest") > length).eqNullSafe(True).alias("upper_cut"),
        )

    def column_sizes(self) -> DataFrame:
        """Return one row per file and stored column, with its compressed size and the file's split offsets."""
        return with_column_sizes(self.inventory(), "file_path").select(
            *self._identity,
            "column_name",
            "value_count",
            "stored_bytes",
            "file_size_in_bytes",
            "split_offsets",
        )

    def totals(self) -> DataFrame:
        """Return one summary row: record, file and partition counts, total size and partition column bounds."""
        partition_stats = [
            agg_expr
            for name in self.partition_by
            for agg_expr in (
                F.min(name).alias(f"{name}_lower"),
                F.max(name).alias(f"{name}_upper"),
                (F.count_if(F.isnull(name)) > 0).alias(f"{name}_contains_null"),
            )
        ]
        return self.inventory().agg(
            F.zeroifnull(F.sum("record_count")).alias("total_records"),
            F.count(F.lit(1)).alias("total_data_files"),
            F.count_distinct(layout.partition_column(self.partition_by)).alias(
                "partition_count"
            ),
            F.zeroifnull(F.sum("file_size_in_bytes")).alias("total_files_size"),
            *partition_stats,
        )


def _read_plain_folder(
    spark: SparkSession, location: str
) -> tuple[DataFrame, list[str]]:
    """Read a Parquet folder with string partition columns, since type inference would turn ``'09'`` into 9."""
    root = Folder(spark, location).uri
    inferred_df = spark.read.parquet(escape_glob(root))
    sample_path = (
        spark.read.format("binaryFile")
        .load(escape_glob(root))
        .select("path")
        .first()
        .path
    )
    file_schema = spark.read.parquet(escape_glob(sample_path)).schema
    partition_by = [
        name for name in inferred_df.columns if name not in file_schema.names
    ]
    schema = StructType(
        [*file_schema, *(StructField(name, StringType()) for name in partition_by)]
    )
    return spark.read.schema(schema).parquet(escape_glob(root)), partition_by


def _build_column_stats(field: StructField) -> Column:
    value = F.col(field.name)
    is_float = isinstance(field.dataType, (FloatType, DoubleType))
    is_orderable = isinstance(field.dataType, AtomicType) and not isinstance(
        field.dataType, VariantType
    )
    bounds_col = (
        F.when(~F.isnan(value), value)
        if is_float
        else value if is_orderable else F.lit(None)
    )
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.count(F.lit(1)).alias("value_count"),
        F.count_if(value.isNull()).alias("null_count"),
        (F.count_if(F.isnan(value)) if is_float else F.lit(None).cast("bigint")).alias(
            "nan_count"
        ),
        F.min(bounds_col).cast("string").alias("lower_bound"),
        F.max(bounds_col).cast("string").alias("upper_bound"),
    )
