"""Readers for a data directory, where each dataset is a Parquet file or directory named ``<dataset>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siltworks.schemas import DATASET_SCHEMAS
from siltworks.storage import escape_glob

# The payload column is named "data" in sharded streams and "value" in topics.
_PAYLOAD_COLUMN_RENAMES = {"data": "payload", "value": "payload"}


def dataset_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema."""
    return spark.read.schema(DATASET_SCHEMAS[name]).parquet(
        escape_glob(dataset_path(data_dir, name))
    )


def as_messages(records: DataFrame) -> DataFrame:
    """Rename the source-specific message body column to ``payload``."""
    return records.withColumnsRenamed(_PAYLOAD_COLUMN_RENAMES)


def read_messages(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a recorded feed as a batch DataFrame."""
    return as_messages(read_dataset(spark, data_dir, name))


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet file or directory as a stream, discovering new files recursively."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source rejects a single-file path, but accepts a glob that matches only that file.
    parent, slash, name = escape_glob(str(path).rstrip("/")).rpartition("/")
    return reader.parquet(parent + slash + "{" + name.replace(",", r"\,") + "}")
