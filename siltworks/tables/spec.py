"""The table definition, which is stored with the table and enforced for every writer."""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegralType,
    StringType,
    StructType,
)

from siltworks.errors import SchemaMismatch
from siltworks.operators.row_changes import MergeRule

TARGET_FILE_BYTES = 536_870_912
CLUSTER_DIGITS = 6

# Names with a leading underscore are reserved for internal columns added by scans and merges.
_COLUMN_NAME_PATTERN = re.compile(r"[^\W\d_]\w*")
_PARTITION_TYPES = (StringType, IntegralType, DateType, BooleanType)


@dataclass
class TableSpec:
    """Schema, identity partitioning and target file size of a Parquet table.

    Attributes:
        schema: a struct type or a DDL column list. Every column is nullable.
        partition_by: string, integer, date or boolean columns. Empty strings in these columns are stored as null.
        target_file_bytes: the size at which writers roll over to a new file, and the target size for compaction.
        file_format: always ``parquet``.
        cluster_by: a sequential integer or string key. Keys that differ only in their last ``cluster_digits``
            characters form a *key range*, which gets its own folders in each partition. A merge or lookup on this key
            reads and rewrites only the matching ranges.
    """

    schema: StructType | str
    partition_by: Sequence[str] = ()
    target_file_bytes: int = TARGET_FILE_BYTES
    file_format: str = "parquet"
    cluster_by: str | None = None
    cluster_digits: int = CLUSTER_DIGITS

    def __post_init__(self) -> None:
        declared_schema = (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )
        self.schema = declared_schema.toNullable()
        self.partition_by = tuple(self.partition_by)
        if invalid_names := [
            name for name in self.columns if not _COLUMN_NAME_PATTERN.fullmatch(name)
        ]:
            raise ValueError(
                f"column names must be words that start with a letter: {invalid_names}"
            )
        for name in self.partition_by:
            if name not in self.columns or not isinstance(
                self.schema[name].dataType, _PARTITION_TYPES
            ):
                raise ValueError(f"cannot partition by {name}")
        if len(self.partition_by) == len(self.columns):
            raise ValueError("a table needs a column that is not a partition column")
        if (
            self.cluster_by not in (None, *self.columns)
            or self.cluster_by in self.partition_by
        ):
            raise ValueError(f"cannot cluster by {self.cluster_by}")
        if self.target_file_bytes <= 0:
            raise ValueError("the target file size must be positive")
        if self.file_format != "parquet":
            raise ValueError(f"unsupported file format: {self.file_format}")

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def text_partitions(self) -> list[str]:
        return [
            name
            for name in self.partition_by
            if self.schema[name].dataType == StringType()
        ]

    def to_json(self) -> dict:
        return {**vars(self), "schema": self.schema.jsonValue()}

    @classmethod
    def from_json(cls, data: dict) -> TableSpec:
        return cls(**{**data, "schema": StructType.fromJson(data["schema"])})

    def cast(self, df: DataFrame) -> DataFrame:
        """Cast columns that exist in the table to their declared types, using SQL store assignment rules."""
        fields_by_name = {field.name.lower(): field for field in self.schema}
        try:
            return df.to(
                StructType(
                    [
                        fields_by_name.get(field.name.lower(), field)
                        for field in df.schema
                    ]
                )
            )
        except AnalysisException as error:
            raise SchemaMismatch(error.getMessage()) from error

    def match_by_name(self, df: DataFrame) -> DataFrame:
        """Reorder and cast columns to the table schema. Requires exactly the table's columns, in any order or case."""
        if sorted(map(str.lower, df.columns)) != sorted(map(str.lower, self.columns)):
            raise SchemaMismatch(
                f"the table has the columns {self.columns}, the data {df.columns}"
            )
        return self.cast(df).select(*self.columns)

    def match_by_position(self, df: DataFrame) -> DataFrame:
        """Rename columns by position to match the table schema."""
        if len(df.columns) != len(self.columns):
            raise SchemaMismatch(
                f"the table has {len(self.columns)} columns, the data {len(df.columns)}"
            )
        return df.toDF(*self.columns)

    def assigned(self, assignments: Mapping[str, Column]) -> dict[str, Column]:
        """Cast update assignments to the types of their target columns."""
        _require_columns(assignments, self.columns, "table")
        return {
            name: value.cast(self.schema[name].dataType)
            for name, value in assignments.items()
        }

    def merge_source(self, source_df: DataFrame, rule: MergeRule) -> DataFrame:
        """Cast a merge source to the table's types. Source and target must have the columns the rule requires."""
        rule_columns = [*rule.keys, *rule.updated_columns(self.columns)]
        _require_columns(rule_columns, self.columns, "table")
        _require_columns(
            self.columns if rule.insert else rule_columns, source_df.columns, "source"
        )
        return self.cast(source_df)


def _require_columns(
    required: Collection[str], available: Collection[str], label: str
) -> None:
    if missing := sorted(set(required) - set(available)):
        raise SchemaMismatch(f"the {label} lacks the columns {missing}")
