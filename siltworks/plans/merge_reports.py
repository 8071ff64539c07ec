"""Merge dry-run reports and full statement log replay."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.operators.row_changes import is_true, apply_update
from siltworks.operators.skew import join_per_key
from siltworks.plans.entry_tables import entry_table_spec, merge_source, filter_by_kind
from siltworks.schemas import ENTRY_COLUMNS, ENTRY_PARTITIONS
from siltworks.session import materialize
from siltworks.sources.datasets import read_dataset
from siltworks.tables import Warehouse


def classify_merge_matches(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Return the target and source row counts and the merge outcome for each key on either side."""
    tagged_keys = target.select(key, F.lit(True).alias("in_target")).union(
        source.select(key, F.lit(False))
    )
    outcome = (
        F.when(F.isnull(key), "no_key")
        .when(F.col("source_rows") == 0, "keep")
        .when(F.col("target_rows") == 0, "insert")
        .when(F.col("source_rows") == 1, "update")
        .otherwise("conflict")
    )
    return (
        tagged_keys.groupBy(key)
        .agg(
            F.count_if("in_target").alias("target_rows"),
            F.count_if(~F.col("in_target")).alias("source_rows"),
        )
        .withColumn("outcome", outcome)
    )


def compute_partition_impact(
    target: DataFrame, source: DataFrame, key: str, partition_by: Sequence[str]
) -> DataFrame:
    """Count the rows an upsert would update, move and insert per partition, and classify each partition's outcome.

    Non-null keys must be unique in the source. Both sides are pre-aggregated by key and partition,
    so a hot key contributes only a few rows to the join.
    """
    partition = F.struct(
        *(F.nullif(F.col(name), F.lit("")).alias(name) for name in partition_by)
    )
    target_counts = target.groupBy(key, partition.alias("origin")).agg(
        F.count(F.lit(1)).alias("old_rows")
    )
    source_counts = source.groupBy(key, partition.alias("destination")).agg(
        F.count(F.lit(1)).alias("new_rows")
    )

    def build_impact(partition_col: str, kind: str, count_col: str) -> Column:
        return F.struct(
            F.col(partition_col).alias("partition"),
            F.lit(kind).alias("kind"),
            F.col(count_col).alias("rows"),
        )

    impacts = (
        F.when(
            F.isnull("destination"), F.array(build_impact("origin", "kept", "old_rows"))
        )
        .when(
            F.isnull("origin"),
            F.array(build_impact("destination", "inserted", "new_rows")),
        )
        .when(
            F.col("origin") == F.col("destination"),
            F.array(build_impact("origin", "updated", "old_rows")),
        )
        .otherwise(
            F.array(
                build_impact("origin", "moved_out", "old_rows"),
                build_impact("destination", "moved_in", "old_rows"),
            )
        )
    )

    def count_rows(*kinds: str) -> Column:
        return F.sum(F.when(F.col("kind").isin(*kinds), F.col("rows")).otherwise(0))

    change_kinds = ("updated", "moved_out", "moved_in", "inserted")
    rows_before = count_rows("kept", "updated", "moved_out")
    rows_after = count_rows("kept", "updated", "moved_in", "inserted")
    outcome = (
        F.when(rows_before == 0, "created")
        .when(rows_after == 0, "emptied")
        .when(count_rows(*change_kinds) == 0, "untouched")
        .otherwise("rewritten")
    )
    return (
        target_counts.join(source_counts, key, "full")
        .select(F.inline(impacts))
        .groupBy(*(F.col("partition")[name].alias(name) for name in partition_by))
        .agg(
            rows_before.alias("rows_before"),
            *(count_rows(kind).alias(f"rows_{kind}") for kind in change_kinds),
            rows_after.alias("rows_after"),
            outcome.alias("fate"),
        )
    )


def replay_statements(entries: DataFrame, statements: DataFrame) -> DataFrame:
    """Compute the result of applying the statements to the entries in order, without executing them one by one.

    For each id, the last delete removes every row added before it. After that, a merge inserts a row only if
    no earlier row exists for it to match. Each remaining row then takes its values from the last merge and the
    last update that follow it. Each of these statements is found by aggregation, so even an id with millions
    of statements is never sorted or collected.
    """
    statement_id = F.col("statement_id")
    kind = F.col("kind")

    def get_latest_statement(statement_kind: str, *columns: str) -> Column:
        return F.max(F.when(kind == statement_kind, F.struct(statement_id, *columns)))

    inserts_and_merges = statements.filter(kind.isin("insert", "merge")).select(
        *ENTRY_COLUMNS, statement_id, kind
    )
    candidates = inserts_and_merges.unionByName(
        entries.select(*ENTRY_COLUMNS), allowMissingColumns=True
    )
    latest_statements = materialize(
        statements.filter(
            F.col("id").isNotNull() & kind.isin("merge", "update", "delete")
        )
        .groupBy("id")
        .agg(
            F.max(F.when(kind == "delete", statement_id)).alias("deleted_at"),
            get_latest_statement("merge", "name", "dt", "hh").alias("merged"),
            get_latest_statement("update", "name").alias("updated"),
        )
    )

    def is_newer_than_row(statement_id_col: str) -> Column:
        """Check whether a statement follows the one that added the row. Initial rows have a null statement id."""
        return F.col(statement_id_col).isNotNull() & ~is_true(
            F.col(statement_id_col) < statement_id
        )

    live_rows = join_per_key(candidates, latest_statements, ["id"], "left").filter(
        ~is_newer_than_row("deleted_at")
    )
    is_keyed_merge = is_true(kind == "merge") & F.col("id").isNotNull()
    # Nulls sort first inside a struct, so initial rows (null statement id) correctly precede all statements.
    merge_inserts = (
        live_rows.filter(F.col("merged").isNotNull())
        .groupBy("id")
        .agg(
            F.min_by(F.struct(*live_rows.columns), F.struct(statement_id)).alias(
                "first"
            )
        )
        .select("first.*")
        .filter(is_keyed_merge)
    )
    merge_applies = is_newer_than_row("merged.statement_id")
    update_applies = is_newer_than_row("updated.statement_id") & ~is_true(
        F.col("updated.statement_id") < F.col("merged.statement_id")
    )
    result = live_rows.filter(~is_keyed_merge).unionByName(merge_inserts)
    result = apply_update(
        result,
        {name: F.col(f"merged.{name}") for name in ("name", *ENTRY_PARTITIONS)},
        merge_applies,
    )
    return apply_update(result, {"name": F.col("updated.name")}, update_applies).select(
        *ENTRY_COLUMNS
    )


def merge_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which ids a single merge of all merge statements would update, insert, keep or fail on."""
    source = filter_by_kind(read_dataset(spark, data_dir, "entry_statements"), "merge")
    return classify_merge_matches(
        read_dataset(spark, data_dir, "entries"), source, "id"
    )


def merge_partition_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which partitions of the entries table a merge would create, rewrite, empty or leave untouched."""
    source = merge_source(read_dataset(spark, data_dir, "entry_statements"))
    return compute_partition_impact(
        read_dataset(spark, data_dir, "entries"), source, "id", ENTRY_PARTITIONS
    )


def statement_log_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full statement log, write the resulting entries to a partitioned table and read it back."""
    final_entries = replay_statements(
        read_dataset(spark, data_dir, "entries"),
        read_dataset(spark, data_dir, "entry_statements"),
    )
    return (
        Warehouse.scratch(spark)
        .table("entries")
        .create(entry_table_spec(), final_entries)
        .read()
    )
