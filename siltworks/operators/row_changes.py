"""MERGE, UPDATE and DELETE implemented as DataFrame transformations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltworks.operators.skew import HotKeys, join_per_key
from siltworks.session import fits_broadcast


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false, as in a SQL WHERE clause."""
    return F.equal_null(condition, F.lit(True))


def apply_update(
    df: DataFrame, assignments: Mapping[str, Column], condition: Column
) -> DataFrame:
    """Update rows where the condition is true (not false or null). All assignments read the pre-update values."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in assignments.items()
        }
    )


def apply_delete(df: DataFrame, condition: Column) -> DataFrame:
    """Delete rows where the condition is true, keeping those where it is false or null."""
    return df.filter(~is_true(condition))


@dataclass(frozen=True, eq=False)
class MergeRule:
    """The clauses of a MERGE. Defaults to an upsert: update all columns of matched rows and insert the rest.

    Attributes:
        keys: the join keys used to match source and target rows.
        update: the columns to update from the source on a match; None updates all columns.
        insert: whether to insert unmatched source rows.
        delete_when: a predicate on the source row. When true, matched rows are deleted and nothing is inserted.
        nulls_match: whether to compare keys with null-safe equality, as GROUP BY does.
    """

    keys: Sequence[str]
    update: Sequence[str] | None = None
    insert: bool = True
    delete_when: Column | None = None
    nulls_match: bool = False

    def updated_columns(self, table_columns: Sequence[str]) -> list[str]:
        requested_columns = table_columns if self.update is None else self.update
        return [column for column in requested_columns if column not in self.keys]

    def deletes(self) -> Column:
        return F.lit(False) if self.delete_when is None else is_true(self.delete_when)


def apply_matched_actions(
    target: DataFrame,
    source: DataFrame,
    rule: MergeRule,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Apply the WHEN MATCHED updates and deletes to the target. Duplicate target rows all get the same change.

    Each target row must match at most one source row.
    """
    update_columns = rule.updated_columns(target.columns)
    changes = source.select(
        *rule.keys,
        rule.deletes().alias("_delete"),
        *(F.col(name).alias(f"_new_{name}") for name in update_columns),
    )
    joined = join_per_key(
        target, changes, rule.keys, "left", rule.nulls_match, hot_keys=hot_keys
    )
    assignments = {name: F.col(f"_new_{name}") for name in update_columns}
    remaining_df = apply_delete(joined, F.col("_delete"))
    return apply_update(remaining_df, assignments, F.col("_delete").isNotNull()).select(
        *target.columns
    )


def get_insertable_rows(
    source: DataFrame, rule: MergeRule, columns: Sequence[str]
) -> DataFrame:
    """Return the source rows that a merge would insert if nothing matched."""
    return apply_delete(source, rule.deletes()).select(*columns)


def get_unmatched_source_rows(
    target: DataFrame, source: DataFrame, rule: MergeRule
) -> DataFrame:
    """Return the unmatched source rows to insert, projected to the target's columns."""
    candidates = get_insertable_rows(source, rule, target.columns)
    target_keys = target.select(*rule.keys)
    source_keys = candidates.select(*rule.keys)
    can_broadcast = fits_broadcast(source_keys)
    if can_broadcast:
        # The semi join bounds the distinct target keys by the source size, so they can be broadcast too.
        target_keys = join_per_key(
            target_keys,
            source_keys,
            rule.keys,
            "left_semi",
            rule.nulls_match,
            is_small=True,
        )
    return join_per_key(
        candidates,
        target_keys.distinct(),
        rule.keys,
        "left_anti",
        rule.nulls_match,
        is_small=can_broadcast,
    )


def any_column_differs(new_values: Mapping[str, Column]) -> Column:
    """Return a null-safe predicate that is true if any named column differs from its new value."""
    return reduce(
        or_,
        (~F.col(name).eqNullSafe(value) for name, value in new_values.items()),
        F.lit(False),
    )


def find_merge_matches(
    target: DataFrame,
    source: DataFrame,
    rule: MergeRule,
    compare_columns: Sequence[str] | None,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return the matched target rows with a source match count (``_partners``) and a delete flag (``_removed``).

    ``_changes`` is false only if ``compare_columns`` is given, those columns equal the source, and the row is not deleted.
    """
    source_by_key = source.groupBy(*rule.keys).agg(
        F.count(F.lit(1)).alias("_partners"),
        F.bool_or(rule.deletes()).alias("_removed"),
        *(F.first(name).alias(f"_new_{name}") for name in compare_columns or ()),
    )
    matches = join_per_key(
        target, source_by_key, rule.keys, "inner", rule.nulls_match, hot_keys=hot_keys
    )
    if compare_columns is None:
        return matches.withColumn("_changes", F.lit(True))
    has_changes = any_column_differs(
        {name: F.col(f"_new_{name}") for name in compare_columns}
    )
    return matches.withColumn("_changes", F.col("_removed") | has_changes)
