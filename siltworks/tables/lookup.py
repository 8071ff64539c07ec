"""Look up table rows by key, using partition pruning and predicate pushdown to minimize the data scanned."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from siltworks.operators.skew import join_per_key
from siltworks.session import cached
from siltworks.tables import layout
from siltworks.tables.journal import TableState
from siltworks.tables.spec import TableSpec
from siltworks.tables.table import Table


@dataclass(frozen=True, eq=False)
class SearchScope:
    """Filters that limit a scan to the data that could match a batch.

    Attributes:
        key_bounds: a predicate that Parquet checks against row-group statistics before reading any rows.
        places: the candidate (key range, partition) pairs to list. None in either position is a wildcard.
    """

    key_bounds: Column
    places: frozenset[tuple[str | None, tuple | None]]

    @classmethod
    def around(
        cls,
        batch: DataFrame,
        keys: Sequence[str],
        spec: TableSpec,
        same_partition: bool = False,
    ) -> SearchScope:
        """Compute a batch's scope in one pass. Set ``same_partition`` if the keys determine the partition."""
        key = F.col(keys[0])
        null_col = F.lit(None).cast("int")
        bounds_col = (
            key
            if isinstance(batch.schema[keys[0]].dataType, (IntegralType, StringType))
            else null_col
        )
        candidate = F.struct(
            layout.key_range_column(spec) if spec.cluster_by in keys else null_col,
            (
                layout.partition_column(spec.partition_by)
                if same_partition and spec.partition_by
                else null_col
            ),
        )
        min_key, max_key, candidates = batch.agg(
            F.min(bounds_col), F.max(bounds_col), F.collect_set(candidate)
        ).first()
        key_bounds = (
            F.lit(True)
            if min_key is None
            else key.between(min_key, max_key) | key.isNull()
        )
        return cls(
            key_bounds,
            frozenset(
                (key_range, values and tuple(values))
                for key_range, values in candidates
            ),
        )

    def narrow(self, folders: Collection[str]) -> list[str]:
        def is_in_scope(key_range: str, partition: tuple) -> bool:
            return any(
                (range_id, values) in self.places
                for range_id in (key_range, None)
                for values in (partition, None)
            )

        return [
            folder
            for folder in folders
            if is_in_scope(
                layout.parse_key_range(folder), layout.parse_partition_values(folder)
            )
        ]


def _scan_for_keys(
    table: Table, state: TableState, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    if not state.folders:
        return table.scan(state)
    scope = SearchScope.around(batch, keys, state.spec)
    candidates_df = table.scan(state, scope.narrow(state.folders)).filter(
        scope.key_bounds
    )
    return join_per_key(candidates_df, batch.select(*keys), keys, "left_semi")


def lookup_by_keys(table: Table, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the table rows whose keys appear in ``batch``, which should be cached and deduplicated by key."""
    state = table.state()
    return _scan_for_keys(table, state, batch, keys).select(*state.spec.columns)


class LookupResult(NamedTuple):
    """The matched ``rows``, and the ``other_folders`` with no matches, which a merge on the same keys can skip."""

    rows: DataFrame
    other_folders: frozenset[str]


@contextmanager
def look_up(
    table: Table, batch: DataFrame, keys: Sequence[str]
) -> Iterator[LookupResult]:
    """Like :func:`lookup_by_keys`, for rows that will be merged back. Matches are cached until the context exits."""
    state = table.state()
    with cached(_scan_for_keys(table, state, batch, keys)) as matched_df:
        matched_ids = (
            set(matched_df.agg(F.collect_set(layout.FOLDER_COLUMN)).first()[0])
            if state.folders
            else set()
        )
        unmatched_folders = frozenset(
            folder
            for folder in state.folders
            if layout.folder_id(folder) not in matched_ids
        )
        yield LookupResult(matched_df.select(*state.spec.columns), unmatched_folders)
