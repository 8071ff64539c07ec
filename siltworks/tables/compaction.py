"""Small-file compaction and repartitioning, which rewrite a table's layout without changing its rows."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import suppress
from itertools import accumulate
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from siltworks.errors import TableError, TableExists, WriteConflict
from siltworks.operators.skew import join_per_key
from siltworks.session import create_literal_df, get_shuffle_partitions
from siltworks.tables import layout
from siltworks.tables.journal import TableState, Write
from siltworks.tables.spec import TableSpec
from siltworks.tables.table import Table

_CHECKS_PER_LIMIT = 10
_DOMINANT_SIZE_RATIO = 4
# Rewriting less than this fraction of the target file size is cheaper than compacting again one write sooner.
_CHEAP_REWRITE_FRACTION = 1 / 512


class _FolderStats(NamedTuple):
    folder: str
    files: int
    small_files: int
    size: int


def _get_partition_and_range(folder: str) -> tuple:
    return layout.parse_partition_values(folder), layout.parse_key_range(folder)


def _target_file_count(folder_stats: list[_FolderStats], target_bytes: int) -> int:
    return max(1, ceil(sum(stats.size for stats in folder_stats) / target_bytes))


def _select_folders_to_compact(
    folder_stats: list[_FolderStats], limit: int, target_bytes: int
) -> list[_FolderStats]:
    """Select a partition's folders to compact, skipping disproportionately large ones if the small-file limit allows."""
    *rest, largest = sorted(folder_stats, key=lambda stats: stats.size)
    remaining_limit = limit - largest.small_files
    is_dominant = largest.size > max(
        _DOMINANT_SIZE_RATIO * sum(stats.size for stats in rest),
        _CHEAP_REWRITE_FRACTION * target_bytes,
    )
    return (
        _select_folders_to_compact(rest, remaining_limit, target_bytes)
        if is_dominant and _target_file_count(rest, target_bytes) <= remaining_limit
        else folder_stats
    )


def _find_compaction_candidates(
    table: Table, state: TableState, folders: Collection[str], limit: int
) -> Iterator[tuple[list[str], int]]:
    """Yield (folders to compact, output file count) for each partition and key range with too many small files."""
    target_bytes = state.spec.target_file_bytes
    folders_by_id = {layout.folder_id(folder): folder for folder in folders}
    agg_exprs = (
        F.count("*"),
        F.count_if(F.col("length") < target_bytes / 2).alias("small_files"),
        F.sum("length"),
    )
    stats_df = (
        table.list_files(state, folders)
        .groupBy(layout.FOLDER_COLUMN)
        .agg(*agg_exprs)
        .filter("small_files > 0")
    )
    stats_by_group = defaultdict(list)
    for folder_id, *metrics in stats_df.collect():
        stats_by_group[_get_partition_and_range(folders_by_id[folder_id])].append(
            _FolderStats(folders_by_id[folder_id], *metrics)
        )
    for folder_stats in stats_by_group.values():
        if sum(stats.small_files for stats in folder_stats) > limit:
            selected = _select_folders_to_compact(folder_stats, limit, target_bytes)
            num_files = _target_file_count(selected, target_bytes)
            if sum(stats.files for stats in selected) > num_files:
                yield [stats.folder for stats in selected], num_files


def compact(
    table: Table, most_small_files: int = 1, after_version: int = -1
) -> Write | None:
    """Compact partitions that have more than ``most_small_files`` small files (below half the target file size).

    In a clustered table, each key range is evaluated separately. Only partitions with files added after version
    ``after_version`` are considered. Concurrent appends are allowed. Folders without small files are skipped, as is a
    disproportionately large folder if compacting the others meets the limit, so a few late rows need only a small rewrite.
    Each output file is written by one task, so a hot partition is spread over as many tasks as it has output files.
    Returns None if there is nothing to compact.
    """
    state = table.state()
    modified_groups = {
        _get_partition_and_range(folder)
        for folder, version in state.folders.items()
        if version > after_version
    }
    candidate_folders = [
        folder
        for folder in state.folders
        if _get_partition_and_range(folder) in modified_groups
    ]
    compaction_groups = list(
        _find_compaction_candidates(table, state, candidate_folders, most_small_files)
    )
    if not compaction_groups:
        return None

    file_offsets = accumulate(
        (num_files for _, num_files in compaction_groups), initial=0
    )
    file_ranges = {
        folder: (offset, num_files)
        for (folders, num_files), offset in zip(compaction_groups, file_offsets)
        for folder in folders
    }
    file_ranges_df = create_literal_df(
        table.spark,
        (
            (layout.folder_id(folder), *file_range)
            for folder, file_range in file_ranges.items()
        ),
        f"{layout.FOLDER_COLUMN} string, _first_file bigint, _files bigint",
    )
    # Hash the file path and row index to spread rows, including duplicates, evenly and deterministically over output files.
    position_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias(
        "_origin"
    )
    df = table.scan(state, file_ranges).select(
        *state.spec.columns, layout.FOLDER_COLUMN, position_hash
    )
    output_file_id = (F.col("_first_file") + F.pmod("_origin", "_files")).cast("int")
    num_tasks = max(
        get_shuffle_partitions(table.spark),
        sum(num_files for _, num_files in compaction_groups if num_files > 1),
    )
    repartitioned_df = join_per_key(
        df, file_ranges_df, [layout.FOLDER_COLUMN]
    ).repartitionById(num_tasks, output_file_id)
    staged = table.stage(
        repartitioned_df.select(*state.spec.columns),
        state,
        arranged=True,
        roll_files=False,
    )
    return table.publish(state, staged.as_write("compact", retired=tuple(file_ranges)))


class AutoCompactor:
    """Compacts a table during ingestion to keep each partition within a small-file limit."""

    def __init__(self, table: Table, most_small_files: int):
        self._table = table
        self._limit = most_small_files
        self._checked_version = -1

    def check(self) -> None:
        """Compact partitions over the limit. Lists files about ten times before the limit is hit, not on every write."""
        version = self._table.state().version
        if version - self._checked_version > self._limit // _CHECKS_PER_LIMIT:
            with suppress(WriteConflict):
                while compact(self._table, self._limit, self._checked_version):
                    pass
                self._checked_version = version


def _compute_checksum(df: DataFrame, columns: Sequence[str]) -> Row:
    """Checksum all rows, including duplicates, independently of row order and file layout. Requires no shuffle."""
    row_hash = F.xxhash64(*columns, *(F.isnull(name) for name in columns))
    return df.agg(F.count(F.lit(1)), F.sum(row_hash.cast("decimal(20,0)"))).first()


def copy_with_partitioning(
    source: Table, target: Table, partition_exprs: Mapping[str, Column]
) -> Table:
    """Create ``target`` as a copy of ``source``, replacing its partition columns with derived ones.

    The staged files are read back and validated against the source before the target table is created.
    The source table is not modified.
    """
    if target.exists():
        raise TableExists(target.location)
    source_state = source.state()
    source_df = source.scan(source_state)
    data_cols = [
        name
        for name in source_state.spec.columns
        if name not in source_state.spec.partition_by
    ]
    target_df = source_df.select(
        *data_cols, *(expr.alias(name) for name, expr in partition_exprs.items())
    )
    initial_state = TableState(
        TableSpec(
            target_df.schema, list(partition_exprs), source_state.spec.target_file_bytes
        )
    )
    staged = target.stage(target_df, initial_state)
    written_df = target.scan(initial_state.after(staged.as_write("create")))
    if _compute_checksum(written_df, data_cols) != _compute_checksum(
        source_df, data_cols
    ):
        raise TableError(f"the copy of {source.location} does not hold the same rows")
    return target.create_staged(initial_state.spec, staged)
