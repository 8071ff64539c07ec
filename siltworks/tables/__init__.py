"""Partitioned Parquet tables with support for appends, row-level changes and reporting."""

from siltworks.errors import (
    AmbiguousMerge,
    SchemaMismatch,
    TableExists,
    TableNotFound,
    WriteConflict,
)
from siltworks.operators.row_changes import MergeRule
from siltworks.tables import catalog_changes
from siltworks.tables.changes import (
    delete_matching,
    delete_where,
    merge_into,
    update_where,
    with_retries,
)
from siltworks.tables.compaction import compact, copy_with_partitioning
from siltworks.tables.spec import CLUSTER_DIGITS, TARGET_FILE_BYTES, TableSpec
from siltworks.tables.table import Table
from siltworks.tables.warehouse import Warehouse

__all__ = [
    "CLUSTER_DIGITS",
    "TARGET_FILE_BYTES",
    "AmbiguousMerge",
    "MergeRule",
    "SchemaMismatch",
    "Table",
    "TableExists",
    "TableNotFound",
    "TableSpec",
    "Warehouse",
    "WriteConflict",
    "catalog_changes",
    "compact",
    "copy_with_partitioning",
    "delete_matching",
    "delete_where",
    "merge_into",
    "update_where",
    "with_retries",
]
