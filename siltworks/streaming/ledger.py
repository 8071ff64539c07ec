"""Track the latest version of each key so that stale, out-of-order changes are ignored."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltworks.operators.skew import get_latest_per_key
from siltworks.session import cached
from siltworks.tables import CLUSTER_DIGITS, Batch, TableSpec, Warehouse, Write, layout
from siltworks.tables.lookup import lookup_by_keys

FOLD_ABOVE_WRITES = 60


class VersionLedger:
    """Tracks the last applied version of each key, including deleted keys, in ``<table_name>.versions``.

    The table is clustered by key, so a batch reads only its own key ranges. Each batch appends its versions, and a
    range that has accumulated many writes is compacted to one row per key.

    Args:
        changes: the change stream, used to derive the ledger's schema.
        version: the columns that order a key's changes.
        extra_columns: additional columns to store with each version.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table_name: str,
        changes: DataFrame,
        key: str,
        version: Sequence[str],
        extra_columns: Sequence[str] = (),
        cluster_digits: int = CLUSTER_DIGITS,
    ):
        self._key = key
        self._version = version
        self._columns = [key, *version, *extra_columns]
        spec = TableSpec(
            changes.select(*self._columns).schema,
            cluster_by=key,
            cluster_digits=cluster_digits,
        )
        self.table = warehouse.side_table(table_name, "versions").create_if_absent(spec)

    def apply_newer(
        self,
        changes: DataFrame,
        batch: Batch,
        apply_changes: Callable[[DataFrame], Write | None],
    ) -> Write | None:
        """Pass each key's latest change to ``apply_changes`` if it is newer than the ledger's version, then record it.

        An added ``previous`` column holds the ledger's row, or null for a new key. ``apply_changes`` must write
        under ``batch``. The ledger is committed last, so after a failure between the two writes, a retry selects the
        same rows, ``apply_changes`` skips the committed batch, and the ledger is updated.
        """
        if self.table.state().has_batch(batch):
            return None
        latest_df = self._newest(changes)
        with cached(latest_df), cached(
            self._newer_than_recorded(latest_df)
        ) as newer_df:
            target_write = apply_changes(newer_df)
            ledger_write = self.table.append(newer_df.select(*self._columns), batch)
        self._fold_busiest_ranges()
        return target_write or ledger_write

    def _fold_busiest_ranges(self) -> None:
        writes = {
            (layout.parse_key_range(folder), version)
            for folder, version in self.table.state().folders.items()
        }
        writes_per_range = Counter(key_range for key_range, _ in writes)
        if to_compact := {
            key_range
            for key_range, count in writes_per_range.items()
            if count > FOLD_ABOVE_WRITES
        }:
            self.table.overwrite(self._newest, key_ranges=to_compact)

    def _newest(self, rows: DataFrame) -> DataFrame:
        return get_latest_per_key(rows, [self._key], self._version)

    def _newer_than_recorded(self, latest_df: DataFrame) -> DataFrame:
        recorded_df = self._newest(lookup_by_keys(self.table, latest_df, [self._key]))
        previous_df = recorded_df.select(
            self._key, F.struct(*self._columns).alias("previous")
        )
        previous_version = F.struct(
            *(F.col("previous")[name].alias(name) for name in self._version)
        )
        is_newer = F.col("previous").isNull() | (
            F.struct(*self._version) > previous_version
        )
        return latest_df.join(previous_df, self._key, "left").filter(is_newer)
