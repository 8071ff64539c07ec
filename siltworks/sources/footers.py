"""Read Parquet footer metadata on the executors without scanning data pages."""

from __future__ import annotations

import errno
import hashlib
import posixpath
import re
import sys
import uuid
from collections.abc import Callable, Collection, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siltworks.session import new_scratch_path
from siltworks.sources.arrow_files import resolve

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NOT_PARQUET = "not_parquet"
OTHER_COLUMNS = "other_columns"

_MAGIC = b"PAR1"
_MARKER_FILE_PATTERN = re.compile(
    r"_SUCCESS|_(common_)?metadata|\..*\.crc|.*\._COPYING_", re.DOTALL
)

MetadataReader = Callable[[str], Iterator[dict]]


def _with_location_metadata(
    df: DataFrame, column: str, reader: MetadataReader, metadata_ddl: str
) -> DataFrame:
    """Expand each row into one row per metadata record that ``reader`` yields for the location in ``column``."""
    metadata_schema = StructType.fromDDL(metadata_ddl)
    arrow_schema = to_arrow_schema(metadata_schema)

    def enrich_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            locations = batch.column(column).to_pylist()
            records = [
                (index, record)
                for index, location in enumerate(locations)
                for record in reader(location)
            ]
            repeated = batch.take(pa.array([index for index, _ in records], pa.int64()))
            metadata = pa.RecordBatch.from_pylist(
                [record for _, record in records], arrow_schema
            )
            yield pa.record_batch(
                repeated.columns + metadata.columns,
                batch.schema.names + arrow_schema.names,
            )

    repartitioned_df = df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, column
    )
    return repartitioned_df.mapInArrow(
        enrich_batches, StructType([*df.schema, *metadata_schema]).toNullable()
    )


def _read_column_chunk_stats(location: str) -> Iterator[dict]:
    file_system, path, _ = resolve(location)
    footer = pq.read_metadata(path, filesystem=file_system)
    row_groups = [footer.row_group(index) for index in range(footer.num_row_groups)]
    offsets = [
        group.column(0).dictionary_page_offset or group.column(0).data_page_offset
        for group in row_groups
    ]
    for index in range(footer.num_columns if row_groups else 0):
        chunks = [group.column(index) for group in row_groups]
        yield {
            "column_name": chunks[0].path_in_schema,
            "value_count": sum(chunk.num_values for chunk in chunks),
            "stored_bytes": sum(chunk.total_compressed_size for chunk in chunks),
            "split_offsets": sorted(offsets),
        }


def with_column_sizes(files_df: DataFrame, column: str) -> DataFrame:
    """Return one row per file and Parquet column, with its value count, compressed size and row group offsets."""
    metadata_ddl = "column_name string, value_count bigint, stored_bytes bigint, split_offsets array<bigint>"
    return _with_location_metadata(
        files_df, column, _read_column_chunk_stats, metadata_ddl
    )


def _is_hidden(name: str) -> bool:
    """Return whether Spark treats a file or directory with this name as hidden and skips it."""
    return name.startswith(("_", ".")) or name.endswith("._COPYING_")


def _list_files(location: str, any_folder: bool) -> Iterator[dict]:
    try:
        file_system, path, uri_prefix = resolve(location)
        info = file_system.get_file_info(path)
    except pa.ArrowInvalid:
        return
    except OSError as error:
        if error.errno != errno.ENAMETOOLONG:
            raise
        return
    if info.is_file:
        yield {"data_file": uri_prefix + path}
    elif info.type == fs.FileType.Directory and (
        any_folder or info.extension.lower() == "parquet"
    ):
        for file in file_system.get_file_info(fs.FileSelector(path, recursive=True)):
            *folders, name = file.path[len(path) :].split("/")
            in_hidden_folder = any(
                _is_hidden(folder) and "=" not in folder for folder in folders
            )
            if (
                file.is_file
                and not in_hidden_folder
                and not _MARKER_FILE_PATTERN.fullmatch(name)
            ):
                yield {"data_file": uri_prefix + file.path}


def with_data_files(
    locations_df: DataFrame, column: str, any_folder: bool = False
) -> DataFrame:
    """Expand each location into one row per file, with its path in ``data_file``.

    A location is a file with any name or a ``*.parquet`` directory of part files; ``any_folder`` allows any directory
    name. Directory listings exclude Hadoop marker files, checksums and uncommitted output.
    """
    return _with_location_metadata(
        locations_df,
        column,
        partial(_list_files, any_folder=any_folder),
        "data_file string",
    )


def _read_footer_schema(file_system: fs.FileSystem, path: str) -> dict[str, str] | None:
    """Return the type of each column, or None if the file has no valid Parquet footer.

    The footer is fetched before parsing so that storage errors are not mistaken for file corruption.
    """
    with file_system.open_input_file(path) as file:
        size = file.size()
        trailer = file.read_at(min(size, 8), max(size - 8, 0))
        footer_size = int.from_bytes(trailer[:4], "little") + len(trailer)
        if trailer[4:] != _MAGIC or footer_size > size:
            return None
        footer = file.read_at(footer_size, size - footer_size)
    try:
        schema = pq.read_metadata(pa.BufferReader(_MAGIC + footer)).schema
    except (pa.ArrowException, OSError):
        return None
    return {
        column.path: f"{column.physical_type} {column.logical_type}"
        for column in schema
    }


def _inspect_layout(
    location: str, required: Collection[str], copies: str
) -> Iterator[dict]:
    file_system, path, _ = resolve(location)
    columns = _read_footer_schema(file_system, path)
    if columns is None or not set(required) <= set(map(str.lower, columns)):
        yield {"fault": NOT_PARQUET if columns is None else OTHER_COLUMNS}
        return
    if _is_hidden(posixpath.basename(path)):
        copy = resolve(f"{copies}/{uuid.uuid4().hex}.parquet")
        copy.file_system.create_dir(posixpath.dirname(copy.path))
        fs.copy_files(
            path,
            copy.path,
            source_filesystem=file_system,
            destination_filesystem=copy.file_system,
        )
        final_path = f"{posixpath.dirname(copy.path)}/{hashlib.sha256(location.encode()).hexdigest()}.parquet"
        copy.file_system.move(copy.path, final_path)
        location = copy.store + final_path
    yield {
        "readable_file": location,
        "layout": hashlib.sha256(repr(sorted(columns.items())).encode()).hexdigest(),
    }


def with_layouts(files_df: DataFrame, required: Collection[str]) -> DataFrame:
    """Validate each ``data_file`` by its footer, regardless of name, and add a schema fingerprint as ``layout``.

    ``fault`` is null for a Parquet file with the ``required`` columns (case-insensitive). If a valid file has a name
    that Spark skips, such as ``_b.parquet``, ``data_file`` points to a copy in scratch space. Storage errors propagate.
    """
    reader = partial(
        _inspect_layout,
        required=required,
        copies=new_scratch_path(files_df.sparkSession, "renamed"),
    )
    inspected_df = _with_location_metadata(
        files_df,
        "data_file",
        reader,
        "readable_file string, layout string, fault string",
    )
    return inspected_df.withColumn(
        "data_file", F.coalesce("readable_file", "data_file")
    ).drop("readable_file")
