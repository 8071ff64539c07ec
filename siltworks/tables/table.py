"""A partitioned Parquet table with atomic writes.

Spark writes new rows to a new folder (:meth:`Table.stage`), and a journal entry then commits them to
the table (:meth:`Table.publish`). Data files are never modified, moved or deleted, so a failed write leaves
the table intact and a running query keeps reading the snapshot it started with.
"""

from __future__ import annotations

import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from siltworks.errors import SchemaMismatch, TableExists, TableNotFound, WriteConflict
from siltworks.session import create_literal_df
from siltworks.storage import Folder, escape_glob
from siltworks.tables import layout
from siltworks.tables.journal import Batch, Journal, TableState, Write
from siltworks.tables.spec import TableSpec
from siltworks.tables.writing import (
    partition_values_fit_path,
    rebalance_by_partition,
    with_encoded_partition_values,
    estimate_rows_per_file,
    conform_to_spec,
)

_MAX_DIRECT_LISTING_FOLDERS = 32
_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FILE_METADATA_SCHEMA = "file_path string, file_size bigint, row_index bigint"


def _with_file_metadata(rows: DataFrame) -> DataFrame:
    """Expose the hidden ``_metadata`` column as a regular column so it is preserved across a union."""
    metadata_cols = (
        F.col("_metadata")[name].alias(name)
        for name in StructType.fromDDL(_FILE_METADATA_SCHEMA).names
    )
    return rows.withColumn("_metadata", F.struct(*metadata_cols))


@dataclass(frozen=True)
class StagedWrite:
    """Data folders that have been written but not yet committed."""

    folders: tuple[str, ...] = ()
    rows: int = 0
    size: int = 0

    def __add__(self, other: StagedWrite) -> StagedWrite:
        return StagedWrite(
            self.folders + other.folders, self.rows + other.rows, self.size + other.size
        )

    def as_write(self, operation: str, **details) -> Write:
        return Write(
            operation,
            added=self.folders,
            written_rows=self.rows,
            written_bytes=self.size,
            **details,
        )


class AppendableTable(ABC):
    """Base class for warehouse tables and catalog tables."""

    spark: SparkSession
    spec: TableSpec

    @abstractmethod
    def create(self, spec: TableSpec, rows: DataFrame | None = None) -> Self:
        """CREATE TABLE, optionally loading initial rows in the same operation. Fails if the table exists."""

    @abstractmethod
    def append_all(
        self, dfs: Iterable[DataFrame], batch: Batch | None = None
    ) -> Write | None:
        """Like :meth:`append`, but append multiple DataFrames as a single write."""

    def create_if_absent(
        self, spec: TableSpec, rows: DataFrame | None = None, **options
    ) -> Self:
        """CREATE TABLE IF NOT EXISTS. An existing table keeps its definition and rows."""
        try:
            return self.create(spec, rows, **options)
        except TableExists:
            return self

    def append(self, rows: DataFrame, batch: Batch | None = None) -> Write | None:
        """Append rows, matching columns by name. If ``batch`` is already committed, skip it and return None."""
        return self.append_all([rows], batch)

    def insert(self, rows: DataFrame) -> Write:
        """INSERT INTO ... SELECT: append rows, matching columns by position and ignoring their names."""
        return self.append(self.spec.match_by_position(rows))

    def insert_values(self, values: Iterable[Sequence]) -> Write:
        """INSERT INTO ... VALUES: append literal rows, given as tuples in table column order."""
        try:
            df = create_literal_df(self.spark, values, self.spec.schema)
        except (TypeError, ValueError) as error:
            raise SchemaMismatch(
                f"the values do not fit the columns {self.spec.columns}: {error}"
            ) from error
        return self.append(df)


class Table(AppendableTable):
    """A table identified by its storage location, from which all of its metadata is loaded."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._folder = Folder(spark, location)
        self.location = self._folder.uri
        self.journal = Journal(self._folder)

    def __repr__(self) -> str:
        return f"Table({self.location!r})"

    def exists(self) -> bool:
        return self.journal.latest() is not None

    def state(self) -> TableState:
        state = self.journal.latest()
        if state is None:
            raise TableNotFound(self.location)
        return state

    @property
    def spec(self) -> TableSpec:
        return self.state().spec

    def create(self, spec: TableSpec, rows: DataFrame | None = None) -> Table:
        """CREATE TABLE, optionally loading initial rows in the same operation. Fails if the table exists."""
        if self.exists():
            raise TableExists(self.location)
        empty_state = TableState(spec)
        return self.create_staged(
            spec, StagedWrite() if rows is None else self.stage(rows, empty_state)
        )

    def create_staged(self, spec: TableSpec, staged: StagedWrite) -> Table:
        """Create the table from a staged write, which the caller can validate beforehand."""
        if not self._record(TableState(spec), staged.as_write("create", spec=spec)):
            raise TableExists(self.location)
        return self

    def create_or_replace(self, spec: TableSpec) -> Table:
        """CREATE OR REPLACE TABLE: the result is an empty table with the given spec."""
        while True:
            state = self.journal.latest()
            write = (
                Write("replace", retired=tuple(state.folders))
                if state
                else Write("create")
            )
            if self._record(state or TableState(spec), replace(write, spec=spec)):
                return self

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot at ``version`` (the latest by default). Later writes do not affect the result."""
        state = self.state() if version is None else self.journal.at(version)
        return self.scan(state).select(*state.spec.columns)

    def read_partition(self, *values: str | None) -> DataFrame:
        """Read one partition, given its values as strings, without opening files in other partitions."""
        state = self.state()
        if len(values) != len(state.spec.partition_by):
            raise ValueError(f"expected a value for each of {state.spec.partition_by}")
        partition_values = dict(zip(state.spec.partition_by, values))
        encoded = tuple(
            layout.encode_partition_value(name, value)
            for name, value in partition_values.items()
        )
        df = self.scan(
            state,
            [
                folder
                for folder in state.folders
                if layout.parse_partition_values(folder) == encoded
            ],
        )
        for name in state.spec.text_partitions:
            df = df.filter(F.col(name).eqNullSafe(partition_values[name] or None))
        return df.select(*state.spec.columns)

    def data_folders(self) -> list[str]:
        """Return the Parquet folders in the current snapshot. Other engines can read the table from these paths."""
        return [self.data_path(folder) for folder in sorted(self.state().folders)]

    def data_path(self, folder: str) -> str:
        return f"{self.location}/data/{folder}"

    def scan(
        self, state: TableState, folders: Collection[str] | None = None
    ) -> DataFrame:
        """Scan the given folders of a snapshot (all by default), including the ``_write`` and ``_folder`` columns.

        The declared schema is always applied, so the partition value ``'09'`` is not inferred as 9.
        """
        spec = state.spec
        folders = set(state.folders if folders is None else folders)
        encoded_folders = set(filter(layout.holds_values, folders))
        df = self._load("parquet", spec.schema, state, folders - encoded_folders)
        if not encoded_folders:
            return df
        value_cols = {
            name: layout.stored_value_column_name(name) for name in spec.text_partitions
        }
        schema = StructType(
            [
                *spec.schema,
                *(StructField(name, StringType()) for name in value_cols.values()),
            ]
        )
        columns = [
            *spec.columns,
            *layout.HIDDEN_LEVELS,
            layout.FOLDER_COLUMN,
            "_metadata",
        ]
        restored_df = self._load("parquet", schema, state, encoded_folders).select(
            *(value_cols.get(name, name) for name in columns)
        )
        return reduce(
            DataFrame.union,
            (
                _with_file_metadata(part_df)
                for part_df in (df.select(*columns), restored_df)
            ),
        )

    def list_files(
        self, state: TableState, folders: Collection[str] | None = None
    ) -> DataFrame:
        """Like :meth:`scan`, but return one row per file with its ``path`` and ``length``. No files are opened."""
        partition_fields = (state.spec.schema[name] for name in state.spec.partition_by)
        schema = StructType([*StructType.fromDDL(_LISTING_SCHEMA), *partition_fields])
        return self._load("binaryFile", schema, state, folders).drop("content")

    def _load(
        self,
        file_format: str,
        schema: StructType,
        state: TableState,
        folders: Collection[str] | None,
    ) -> DataFrame:
        selected = set(state.folders if folders is None else folders)
        schema = StructType(
            [
                *schema,
                *(StructField(name, StringType()) for name in layout.HIDDEN_LEVELS),
            ]
        )
        paths, excluded = selected, []
        if len(selected) > _MAX_DIRECT_LISTING_FOLDERS:
            # This many paths would trigger a Spark listing job. Listing the write folders and pruning is cheaper.
            paths = set(map(layout.write_of, selected))
            known_folders = (*state.folders, *state.retired)
            excluded = [
                name
                for name in known_folders
                if name not in selected and layout.write_of(name) in paths
            ]
        if paths:
            reader = (
                self.spark.read.format(file_format)
                .schema(schema)
                .option("basePath", f"{self.location}/data")
            )
            df = reader.load(
                [escape_glob(self.data_path(path)) for path in sorted(paths)]
            )
        else:
            # Spark provides the hidden _metadata column only for file scans, so declare it explicitly.
            df = create_literal_df(
                self.spark,
                [],
                schema.add("_metadata", StructType.fromDDL(_FILE_METADATA_SCHEMA)),
            )
        df = df.withColumn(
            layout.FOLDER_COLUMN, layout.folder_id_column(state.spec.partition_by)
        )
        return df.filter(~layout.in_folders(excluded)) if excluded else df

    def append_all(
        self, dfs: Iterable[DataFrame], batch: Batch | None = None
    ) -> Write | None:
        state = self.state()
        if state.has_batch(batch):
            return None
        staged = sum((self.stage(df, state) for df in dfs), StagedWrite())
        return self.publish(state, staged.as_write("append", batch=batch))

    def append_whole_files(self, rows: DataFrame) -> Write:
        """Append rows as exactly one file per partition. A single task writes each file, regardless of size."""
        state = self.state()
        partition_by = state.spec.partition_by
        num_tasks = self.spark.sparkContext.defaultParallelism if partition_by else 1
        rows = conform_to_spec(rows, state.spec).repartition(num_tasks, *partition_by)
        return self.publish(
            state,
            self.stage(rows, state, arranged=True, roll_files=False).as_write("append"),
        )

    def overwrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        batch: Batch | None = None,
        key_ranges: Collection[str] | None = None,
    ) -> Write | None:
        """Rewrite all rows, or those in ``key_ranges``, using ``transform``. Conflicts with any concurrent write."""
        state = self.state()
        if state.has_batch(batch):
            return None
        folders = tuple(
            name
            for name in state.folders
            if key_ranges is None or layout.parse_key_range(name) in key_ranges
        )
        staged = self.stage(
            transform(self.scan(state, folders).select(*state.spec.columns)), state
        )
        write = staged.as_write("replace", retired=folders, batch=batch)
        return self.publish(
            state, write, lambda before, after: before.folders != after.folders
        )

    def stage(
        self,
        rows: DataFrame,
        state: TableState,
        arranged: bool = False,
        roll_files: bool = True,
    ) -> StagedWrite:
        """Write rows to a new folder that is not visible to readers until committed.

        Rows are first rebalanced by partition, unless ``arranged`` indicates that their distribution across tasks
        already matches the desired file layout. With ``roll_files``, each task rolls over to a new file at
        approximately the table's target file size.
        """
        spec = state.spec
        rows = conform_to_spec(rows, spec)
        rows = rows if arranged else rebalance_by_partition(rows, spec)
        path_safe = partition_values_fit_path(spec)
        observation = Observation()
        observed_df = rows.observe(
            observation,
            F.count_if(path_safe).alias("fitting"),
            F.count_if(~path_safe).alias("others"),
        )
        write = partial(
            self._write,
            spec=spec,
            most_rows=estimate_rows_per_file(spec, state.bytes_per_row) * roll_files,
        )
        staged = write(observed_df.filter(path_safe), layout.new_write_folder())
        if observation.get["others"]:
            staged += write(
                with_encoded_partition_values(rows.filter(~path_safe), spec),
                layout.new_write_folder(holds_values=True),
            )
        return replace(staged, rows=sum(observation.get.values()))

    def _write(
        self, rows: DataFrame, folder: str, spec: TableSpec, most_rows: int
    ) -> StagedWrite:
        partition_cols = (layout.GROUP_COLUMN, *spec.partition_by)
        rows = rows.withColumn(layout.GROUP_COLUMN, layout.write_group_column(spec))
        rows.write.option("maxRecordsPerFile", most_rows).partitionBy(
            *partition_cols
        ).parquet(self.data_path(folder))
        written_paths = self._folder.glob(
            "/".join(["data", folder, *(f"{name}=*" for name in partition_cols)])
        )
        folders = tuple(path.removeprefix("data/") for path in written_paths)
        return StagedWrite(
            folders, size=self._folder.size(f"data/{folder}") if written_paths else 0
        )

    def publish(
        self,
        base_state: TableState,
        write: Write,
        is_outdated: Callable[[TableState, TableState], bool] | None = None,
    ) -> Write | None:
        """Commit a write on top of any commits since ``base_state``, using optimistic concurrency control.

        Raises :class:`WriteConflict` if a concurrent commit replaced the table, retired a folder that this write
        also retires, or made a change for which ``is_outdated(before, after)`` is true. Returns None if the
        write's batch is already committed.
        """
        validated_state = base_state
        while True:
            current_state = self.state()
            if current_state.has_batch(write.batch):
                return None
            if current_state.version != validated_state.version and (
                current_state.defined_in != validated_state.defined_in
                or any(folder not in current_state.folders for folder in write.retired)
                or (
                    is_outdated is not None
                    and is_outdated(validated_state, current_state)
                )
            ):
                raise WriteConflict(
                    f"{self.location} changed after version {validated_state.version}"
                )
            if committed := self._record(current_state, write):
                return committed
            validated_state = current_state

    def _record(self, previous_state: TableState, write: Write) -> Write | None:
        entry = replace(
            write,
            version=previous_state.version + 1,
            committed_micros=max(
                previous_state.committed_micros, time.time_ns() // 1000
            ),
            app_id=self.spark.sparkContext.applicationId,
        )
        return entry if self.journal.add(previous_state, entry) else None
