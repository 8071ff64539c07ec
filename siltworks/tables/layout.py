"""Storage layout and naming conventions for data folders.

Each write is a standard ``partitionBy`` write to a new folder. The files that one group of tasks writes to one
partition are stored in ``data/_write=<id>/_group=0/dt=2024-02-26/hh=09``. This *folder*, named relative to ``data``, is
the unit that a table adds, rewrites or retires. Task groups limit it to a few gigabytes regardless of partition size.
Spark treats ``_write`` and ``_group`` as ordinary partition columns.

A partition value that is too long for a folder name, or has special meaning to Spark, is replaced in the path by its
hash. These rows go into a separate write whose data files store the original values.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import Column
from pyspark.sql import functions as F

from siltworks.tables.spec import TableSpec

WRITE_COLUMN = "_write"
GROUP_COLUMN = "_group"
FOLDER_COLUMN = "_folder"
HIDDEN_LEVELS = (WRITE_COLUMN, GROUP_COLUMN)

TASKS_PER_GROUP = 16

_MAX_KEY_RANGES = 1024
_RANGE_SEPARATOR = "r"

# Spark's folder name for a null partition value, and the suffix of folders it skips during file listing.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_HIDDEN_SUFFIX = "._COPYING_"

_MAX_FOLDER_NAME_BYTES = 255
_DIGEST_LENGTH = 40
_STORED_VALUES_SUFFIX = ".values"


def new_write_folder(holds_values: bool = False) -> str:
    return f"{WRITE_COLUMN}={uuid.uuid4().hex}{_STORED_VALUES_SUFFIX * holds_values}"


def holds_values(folder: str) -> bool:
    """Return whether a folder stores string partition values in its data files because they are not path-safe."""
    return write_of(folder).endswith(_STORED_VALUES_SUFFIX)


def stored_value_column_name(name: str) -> str:
    """Return the name of the data column that stores a partition column's original value."""
    return f"_value_of_{name}"


def key_range_column(spec: TableSpec) -> Column:
    """Return a row's key range ID in a clustered table, as a string column.

    Ranges are hashed into a fixed number of buckets, which limits the folder count even if the keys are random.
    """
    key_sql = f"ifnull(string(`{spec.cluster_by}`), '')"
    return F.expr(
        f"string(pmod(hash(left({key_sql}, length({key_sql}) - {spec.cluster_digits})), {_MAX_KEY_RANGES}))"
    )


def write_group_column(spec: TableSpec) -> Column:
    """Build the ``_group`` column: the writer's task group, followed by the key range for clustered tables."""
    task_group = F.expr(f"spark_partition_id() div {TASKS_PER_GROUP}")
    return (
        F.concat_ws(_RANGE_SEPARATOR, task_group, key_range_column(spec))
        if spec.cluster_by
        else task_group
    )


def parse_key_range(folder: str) -> str:
    """Return a folder's key range ID, or an empty string if the table is not clustered."""
    return _parse_folder_values(folder)[1].partition(_RANGE_SEPARATOR)[2]


def _max_partition_value_bytes(name: str) -> int:
    """Return the maximum value length, in bytes, that fits in a folder name even if every byte is escaped."""
    return (_MAX_FOLDER_NAME_BYTES - len(f"{name}=".encode())) // 3


def encode_partition_value(name: str, value: str | None) -> str | None:
    """Encode a partition value for a folder name, replacing it with its hash if it is not path-safe."""
    if not value:
        return None
    if (
        value == NULL_PARTITION
        or value.endswith(_HIDDEN_SUFFIX)
        or len(value.encode()) > _max_partition_value_bytes(name)
    ):
        return f"~{hashlib.sha256(value.encode()).hexdigest()[:_DIGEST_LENGTH]}"
    return value


def folder_text_sql(name: str) -> str:
    """Build the SQL equivalent of :func:`encode_partition_value` for a column."""
    value_sql = f"string(`{name}`)"
    needs_hash = (
        f"{value_sql} = '{NULL_PARTITION}' OR endswith({value_sql}, '{_HIDDEN_SUFFIX}')"
    )
    needs_hash += f" OR octet_length({value_sql}) > {_max_partition_value_bytes(name)}"
    return f"if({needs_hash}, '~' || left(sha2({value_sql}, 256), {_DIGEST_LENGTH}), nullif({value_sql}, ''))"


def _parse_folder_values(folder: str) -> tuple[str | None, ...]:
    escaped_values = (segment.partition("=")[2] for segment in folder.split("/"))
    return tuple(
        None if value == NULL_PARTITION else unquote(value) for value in escaped_values
    )


def write_of(folder: str) -> str:
    """Return the top-level write folder that contains a data folder."""
    return folder.partition("/")[0]


def parse_write_id(folder: str) -> str:
    """Return the ``_write`` value from a folder path."""
    return _parse_folder_values(folder)[0]


def parse_partition_values(folder: str) -> tuple[str | None, ...]:
    """Return the partition values from a folder path, as strings."""
    return _parse_folder_values(folder)[len(HIDDEN_LEVELS) :]


def partition_column(partition_by: Sequence[str]) -> Column:
    """Build an array of a row's encoded partition values, matching :func:`parse_partition_values` for its folder."""
    return F.expr(
        f"cast(array({', '.join(map(folder_text_sql, partition_by))}) AS array<string>)"
    )


def folder_id(folder: str) -> str:
    """Return a hash that identifies a folder, matching :func:`folder_id_column` for its rows."""
    hash_input = "\0".join(value or "" for value in _parse_folder_values(folder))
    return hashlib.md5(hash_input.encode(), usedforsecurity=False).hexdigest()


def folder_id_column(partition_by: Sequence[str]) -> Column:
    """Compute a row's folder ID from partition columns only, so filters on it allow partition pruning."""
    values_sql = ", ".join(
        [
            *HIDDEN_LEVELS,
            *(f"ifnull({folder_text_sql(name)}, '')" for name in partition_by),
        ]
    )
    return F.expr(f"md5(concat_ws(char(0), {values_sql}))")


def parent_folder_column(path: Column) -> Column:
    """Extract the data folder from a decoded file path."""
    return F.regexp_extract(path, rf"(?s)\A.*/({WRITE_COLUMN}=.*)/", 1)


def in_folders(folders: Collection[str]) -> Column:
    """Build a predicate that matches rows scanned from any of the given folders."""
    ids_sql = ", ".join(f"'{folder_id(folder)}'" for folder in sorted(folders))
    return F.expr(f"{FOLDER_COLUMN} IN ({ids_sql})") if folders else F.lit(False)
