"""Copy-on-write MERGE, UPDATE and DELETE on a warehouse table.

Each operation runs in two passes. The first reads only the columns needed to find the folders containing affected
rows. The second rewrites those folders, leaving all others untouched. If other writers commit in between, the
first pass is repeated on just the folders they added, and the operation is rejected only if it would have
affected those too. Writes are always serializable.

These functions also accept catalog tables; see :mod:`siltworks.tables.catalog_changes`.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce, singledispatch
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltworks.errors import AmbiguousMerge, WriteConflict
from siltworks.operators.row_changes import (
    MergeRule,
    any_column_differs,
    get_insertable_rows,
    find_merge_matches,
    apply_matched_actions,
    apply_delete,
    get_unmatched_source_rows,
    apply_update,
)
from siltworks.operators.skew import lazy_hot_keys
from siltworks.session import cached, fits_broadcast
from siltworks.tables import layout
from siltworks.tables.journal import Batch, TableState, Write
from siltworks.tables.lookup import SearchScope
from siltworks.tables.table import StagedWrite, Table

log = logging.getLogger(__name__)

Result = TypeVar("Result")


@dataclass
class _MatchResult:
    """Matched folders and row counts from the first pass."""

    folders: set[str] = field(default_factory=set)
    changed_folders: set[str] = field(default_factory=set)
    rows: int = 0
    removed_rows: int = 0


@dataclass(frozen=True, eq=False)
class _MatchScan:
    """First-pass scan that finds the folders containing matched rows.

    ``matching`` filters a scan to the matched rows, adding the ``_changes`` and ``_removed`` flags and the
    number of matching source rows in ``_partners``. ``narrow`` prunes folders that cannot contain a match.
    """

    table: Table
    matching: Callable[[DataFrame], DataFrame]
    narrow: Callable[[Collection[str]], Collection[str]] = list

    def run(self, state: TableState, folders: Collection[str]) -> _MatchResult:
        folders, matches = self.narrow(folders), _MatchResult()
        if not folders:
            return matches
        folder_stats = (
            self.matching(self.table.scan(state, folders))
            .groupBy(*layout.HIDDEN_LEVELS, *state.spec.partition_by)
            .agg(
                F.count(F.lit(1)).alias("_rows"),
                F.count_if("_removed").alias("_removed"),
                F.bool_or("_changes").alias("_changes"),
                F.max("_partners").alias("_partners"),
            )
            .select(
                layout.folder_id_column(state.spec.partition_by),
                "_rows",
                "_removed",
                "_changes",
                "_partners",
            )
        )
        folders_by_id = {layout.folder_id(folder): folder for folder in folders}
        for (
            folder_id,
            matched_rows,
            removed_rows,
            has_changes,
            max_source_matches,
        ) in folder_stats.collect():
            if max_source_matches > 1:
                raise AmbiguousMerge(
                    f"{max_source_matches} source rows match one row of {self.table.location}"
                )
            matches.folders.add(folders_by_id[folder_id])
            if has_changes:
                matches.changed_folders.add(folders_by_id[folder_id])
            matches.rows += matched_rows
            matches.removed_rows += removed_rows
        return matches

    def publish(
        self,
        state: TableState,
        matches: _MatchResult,
        staged: StagedWrite,
        batch: Batch | None,
    ) -> Write | None:
        def has_conflict(before: TableState, after: TableState) -> bool:
            if any(folder not in after.folders for folder in matches.folders):
                return True
            return (
                self.run(after, after.folders.keys() - before.folders.keys()).rows > 0
            )

        write = staged.as_write(
            "overwrite",
            retired=tuple(sorted(matches.changed_folders)),
            matched_rows=matches.rows,
            removed_rows=matches.removed_rows,
            batch=batch,
        )
        return self.table.publish(state, write, has_conflict)


def as_column(value: Column | str) -> Column:
    return F.expr(value) if isinstance(value, str) else value


def _rewrite_where(
    table: Table,
    state: TableState,
    condition: Column,
    flags: Mapping[str, Column],
    rewrite: Callable[[DataFrame], DataFrame],
    moves_rows: bool = False,
) -> Write:
    match_scan = _MatchScan(
        table,
        lambda df: df.filter(condition).withColumns({**flags, "_partners": F.lit(1)}),
    )
    matches = match_scan.run(state, state.folders)
    staged = StagedWrite()
    if matches.changed_folders:
        existing_df = table.scan(state, matches.changed_folders).select(
            *state.spec.columns
        )
        staged = table.stage(rewrite(existing_df), state, arranged=not moves_rows)
    return match_scan.publish(state, matches, staged, None)


@singledispatch
def update_where(
    table: Table, assignments: Mapping[str, Column | str], where: Column | str = "true"
) -> Write:
    """Run UPDATE ... SET ... WHERE. Strings are SQL expressions evaluated against the existing row.

    No shuffle is needed unless a partition column is assigned. Folders in which no value would change are
    skipped, so repeating an update that is already in effect writes nothing.
    """
    state, condition = table.state(), as_column(where)
    spec = state.spec
    values = spec.assigned(
        {name: as_column(value) for name, value in assignments.items()}
    )
    return _rewrite_where(
        table,
        state,
        condition,
        flags={"_changes": any_column_differs(values), "_removed": F.lit(False)},
        rewrite=lambda df: apply_update(df, values, condition),
        moves_rows=any(name in spec.partition_by for name in values),
    )


@singledispatch
def delete_where(table: Table, where: Column | str) -> Write:
    """Run DELETE FROM ... WHERE without a shuffle. Rows for which the condition is null are retained."""
    condition = as_column(where)
    return _rewrite_where(
        table,
        table.state(),
        condition,
        flags={"_changes": F.lit(True), "_removed": F.lit(True)},
        rewrite=lambda df: apply_delete(df, condition),
    )


@singledispatch
def merge_into(
    table: Table,
    source: DataFrame,
    rule: MergeRule,
    batch: Batch | None = None,
    same_partition: bool = False,
    skip_unchanged: bool = False,
    no_match_in: Collection[str] = (),
) -> Write | None:
    """Run MERGE INTO. A matched row may move to another partition.

    Raises :class:`AmbiguousMerge`, leaving the table unchanged, if multiple source rows match one target row.

    Args:
        source: must be deterministic, since its partitions are recomputed when an executor is lost.
        batch: makes the merge idempotent. An already committed batch is skipped and None is returned.
        same_partition: declares that the keys determine the partition, so other partitions are pruned.
        skip_unchanged: also compare values, and skip folders whose matched rows are already up to date.
        no_match_in: folders known to contain no matches, which are excluded from the scan.
    """
    state = table.state()
    if state.has_batch(batch):
        return None
    spec = state.spec
    updated_cols = rule.updated_columns(spec.columns)
    compared_cols = updated_cols if skip_unchanged else None

    source = spec.merge_source(source, rule)
    if rule.insert and not state.folders:
        write = table.stage(
            get_insertable_rows(source, rule, spec.columns), state
        ).as_write("overwrite", batch=batch)
        return table.publish(
            state, write, is_outdated=lambda before, after: bool(after.folders)
        )

    with cached(source):
        scope = SearchScope.around(source, rule.keys, spec, same_partition)
        candidate_folders = scope.narrow(state.folders.keys() - no_match_in)
        hot_keys = lazy_hot_keys(
            lambda: table.scan(state, candidate_folders).filter(scope.key_bounds),
            rule.keys,
        )
        match_scan = _MatchScan(
            table,
            lambda df: find_merge_matches(
                df.filter(scope.key_bounds), source, rule, compared_cols, hot_keys
            ),
            scope.narrow,
        )
        matches = match_scan.run(state, candidate_folders)
        pruned_df = table.scan(state, matches.folders)
        output_dfs = []
        if matches.changed_folders:
            existing_df = pruned_df.filter(
                layout.in_folders(matches.changed_folders)
            ).select(*spec.columns)
            output_dfs.append(
                apply_matched_actions(existing_df, source, rule, hot_keys)
            )
        if rule.insert:
            output_dfs.append(
                get_unmatched_source_rows(
                    pruned_df.filter(scope.key_bounds).select(*spec.columns),
                    source,
                    rule,
                )
            )
        # Rows stay grouped by partition unless they go through a shuffle join or change partition.
        preserves_partitioning = (
            not rule.insert
            and not set(updated_cols) & set(spec.partition_by)
            and fits_broadcast(source)
        )
        staged = (
            table.stage(
                reduce(DataFrame.unionByName, output_dfs),
                state,
                arranged=preserves_partitioning,
            )
            if output_dfs
            else StagedWrite()
        )
        return match_scan.publish(state, matches, staged, batch)


def delete_matching(table: Table, source: DataFrame, keys: Sequence[str]) -> Write:
    """Run DELETE FROM ... WHERE keys IN (SELECT keys FROM source). Null keys never match."""
    rule = MergeRule(keys, update=(), insert=False, delete_when=F.lit(True))
    return merge_into(table, source.select(*keys).distinct(), rule)


def with_retries(
    operation: Callable[[], Result], max_attempts: int = 10
) -> tuple[Result, int]:
    """Run an operation, retrying on write conflicts. Return its result and the number of attempts made."""
    for attempt in range(1, max_attempts):
        try:
            return operation(), attempt
        except WriteConflict as conflict:
            log.info(
                "attempt %d of %d lost to another writer: %s",
                attempt,
                max_attempts,
                conflict,
            )
    return operation(), max_attempts
