"""MERGE, UPDATE and DELETE on a catalog table.

Formats with native row-level operations run the SQL statement directly. For plain Parquet tables, the first pass
finds the partitions in which a value would change and the second rewrites them, leaving all others untouched.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltworks.errors import AmbiguousMerge
from siltworks.operators.row_changes import (
    MergeRule,
    any_column_differs,
    find_merge_matches,
    apply_matched_actions,
    apply_delete,
    get_unmatched_source_rows,
    apply_update,
)
from siltworks.operators.skew import lazy_hot_keys
from siltworks.session import cached
from siltworks.tables import statements
from siltworks.tables.catalog import CatalogTable
from siltworks.tables.catalog_files import Partition, partition_values
from siltworks.tables.changes import as_column, delete_where, merge_into, update_where
from siltworks.tables.journal import Batch, Write
from siltworks.tables.spec import TableSpec


def _as_sql(table: CatalogTable, expr: Column | str) -> str:
    return (
        expr
        if isinstance(expr, str)
        else table.spark._jsparkSession.expression(expr._jc).sql()
    )


def _read_current_rows(table: CatalogTable) -> DataFrame:
    table.files().finish_open_writes()
    return table.read()


def _build_partition_filter(
    spec: TableSpec, partitions: Collection[Partition]
) -> Column:
    """Build a predicate that references only partition columns, to enable partition pruning."""
    value_lists = (
        ", ".join(statements.literal(value) if value else "NULL" for value in values)
        for values in partitions
    )
    return partition_values(spec).isin(
        *(F.expr(f"cast(array({values}) AS array<string>)") for values in value_lists)
    )


def _rewrite_where(
    table: CatalogTable, changes: Column, rewrite: Callable[[DataFrame], DataFrame]
) -> Write:
    spec = table.spec
    target_df = _read_current_rows(table)
    match_counts = {
        tuple(values): n
        for values, n in target_df.filter(changes)
        .groupBy(partition_values(spec))
        .count()
        .collect()
    }
    written_rows = (
        table.files().write(
            [rewrite(target_df.filter(_build_partition_filter(spec, match_counts)))],
            match_counts,
        )
        if match_counts
        else 0
    )
    return Write(
        "overwrite", matched_rows=sum(match_counts.values()), written_rows=written_rows
    )


@update_where.register
def _update(
    table: CatalogTable,
    assignments: Mapping[str, Column | str],
    where: Column | str = "true",
) -> Write:
    if not table.is_plain_parquet:
        sql_assignments = {
            name: _as_sql(table, value) for name, value in assignments.items()
        }
        table.spark.sql(
            statements.update(table.name, sql_assignments, _as_sql(table, where))
        )
        return Write("overwrite")
    condition = as_column(where)
    values = table.spec.assigned(
        {name: as_column(value) for name, value in assignments.items()}
    )
    return _rewrite_where(
        table,
        condition & any_column_differs(values),
        lambda df: apply_update(df, values, condition),
    )


@delete_where.register
def _delete(table: CatalogTable, where: Column | str) -> Write:
    if not table.is_plain_parquet:
        table.spark.sql(statements.delete(table.name, _as_sql(table, where)))
        return Write("overwrite")
    return _rewrite_where(
        table, as_column(where), lambda df: apply_delete(df, as_column(where))
    )


@merge_into.register
def _merge(
    table: CatalogTable,
    source: DataFrame,
    rule: MergeRule,
    batch: Batch | None = None,
    **hints,
) -> Write | None:
    """Merge into a catalog table. Ignores ``hints``, which prune warehouse table scans but don't affect correctness."""
    spec = table.spec
    source = spec.merge_source(source, rule)
    if not table.is_plain_parquet:
        flagged_source = source.withColumn(statements.DELETE_FLAG, rule.deletes())
        source.sparkSession.sql(
            statements.merge(table.name, spec.columns, rule), source=flagged_source
        )
        return Write("overwrite")

    target_df = _read_current_rows(table)
    hot_keys = lazy_hot_keys(lambda: target_df, rule.keys)
    with cached(source):
        matches = find_merge_matches(
            target_df, source, rule, rule.updated_columns(spec.columns), hot_keys
        )
        agg_exprs = (
            F.count("*").alias("rows"),
            F.bool_or("_changes").alias("changes"),
            F.max("_partners").alias("most"),
        )
        partition_stats = (
            matches.groupBy(partition_values(spec).alias("values"))
            .agg(*agg_exprs)
            .collect()
        )
        if any(partition.most > 1 for partition in partition_stats):
            raise AmbiguousMerge(f"several source rows match one row of {table.name}")
        changed_partitions = [
            tuple(partition["values"])
            for partition in partition_stats
            if partition.changes
        ]
        merged_df = apply_matched_actions(
            target_df.filter(_build_partition_filter(spec, changed_partitions)),
            source,
            rule,
            hot_keys,
        )
        if rule.insert:
            pruned_df = target_df.filter(
                _build_partition_filter(
                    spec, [partition["values"] for partition in partition_stats]
                )
            )
            merged_df = merged_df.unionByName(
                get_unmatched_source_rows(pruned_df, source, rule)
            )
        written_rows = table.files().write([merged_df], changed_partitions, batch)
    matched_rows = sum(partition.rows for partition in partition_stats)
    return (
        None
        if written_rows is None
        else Write("overwrite", matched_rows=matched_rows, written_rows=written_rows)
    )
