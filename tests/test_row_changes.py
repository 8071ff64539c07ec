"""Tests for MERGE, UPDATE, DELETE and compaction on stored tables, including concurrent writes."""

from __future__ import annotations

from collections import Counter
from functools import partial
from random import Random

import pytest
from pyspark.sql import functions as F

from siltworks.errors import TableError
from siltworks.functions.text import numeric_plus
from siltworks.operators import skew
from siltworks.operators.row_changes import MergeRule
from siltworks.plans.entry_tables import entry_table_spec, write_concurrently
from siltworks.schemas import ENTRY_SCHEMA
from siltworks.session import create_literal_df
from siltworks.tables import (
    AmbiguousMerge,
    SchemaMismatch,
    Table,
    TableSpec,
    WriteConflict,
    compact,
    copy_with_partitioning,
    delete_matching,
    delete_where,
    merge_into,
    update_where,
    with_retries,
)
from tests.comparing import row_multiset, collect_rows
from tests.helpers import files_by_partition, inject_concurrent_write

ROWS = [
    (1, "one", "a", "1"),
    (2, "two", "b", "1"),
    (2, "two", "b", "1"),
    (3, None, "c", "1"),
    (None, "no id", "c", "1"),
]


def upsert(table: Table, *rows: tuple, **options):
    return merge_into(
        table,
        create_literal_df(table.spark, rows, ENTRY_SCHEMA),
        MergeRule(["id"]),
        **options,
    )


def rewritten_partitions(table: Table, apply_change) -> set[str]:
    before = files_by_partition(table)
    apply_change()
    after = files_by_partition(table)
    return {
        partition[0]
        for partition in before.keys() | after.keys()
        if before.get(partition) != after.get(partition)
    }


@pytest.fixture
def table(spark, warehouse) -> Table:
    return warehouse.table("entries").create(
        entry_table_spec(), create_literal_df(spark, ROWS, ENTRY_SCHEMA)
    )


def test_insert_merge_update_and_delete_end_to_end(spark, warehouse):
    table = warehouse.table("entries").create_if_absent(entry_table_spec())
    table.insert(spark.sql("SELECT 1 AS id, 'First', '2021-11-28' AS dt, '12' AS hh"))
    table.insert(spark.sql("SELECT 2 AS id, 'Second', '2021-11-29' AS dt, '12' AS hh"))
    first = (1, "First", "2021-11-28", "12")
    third = (3, "Third Merge", "2021-11-29", "11")
    assert sorted(collect_rows(table.read())) == [
        first,
        (2, "Second", "2021-11-29", "12"),
    ]

    updated_second = (2, "Second Update", "2021-12-29", "10")
    upsert(table, third)
    upsert(table, updated_second)
    assert sorted(collect_rows(table.read())) == [first, updated_second, third]
    assert ("2021-11-29", "12") not in files_by_partition(table)

    update_where(
        table, {"name": numeric_plus(F.col("name"), F.lit("Updated"))}, "id = 1"
    )
    assert sorted(collect_rows(table.read())) == [
        (1, None, "2021-11-28", "12"),
        updated_second,
        third,
    ]

    delete_where(table, "id = 1")
    assert sorted(collect_rows(table.read())) == [updated_second, third]
    assert set(files_by_partition(table)) == {updated_second[2:], third[2:]}


def test_only_partitions_with_changed_rows_are_rewritten(table):
    assert rewritten_partitions(
        table, lambda: upsert(table, (1, "moved", "d", "1"))
    ) == {"a", "d"}
    assert rewritten_partitions(
        table, lambda: update_where(table, {"name": "'two'"}, "id >= 2")
    ) == {"c"}
    assert (
        rewritten_partitions(
            table, lambda: upsert(table, (2, "two", "b", "1"), skip_unchanged=True)
        )
        == set()
    )
    assert rewritten_partitions(table, lambda: delete_where(table, "id = 2")) == {"b"}
    assert rewritten_partitions(table, lambda: delete_where(table, "id = 2")) == set()
    assert rewritten_partitions(table, lambda: upsert(table)) == set()


def test_merge_insert_preserves_existing_partition_files(table):
    files_before = files_by_partition(table)["a", "1"]
    upsert(table, (9, "new", "a", "1"))
    assert files_by_partition(table)["a", "1"] > files_before


def test_merge_rejects_multiple_source_rows_per_target_row(table):
    with pytest.raises(AmbiguousMerge):
        upsert(
            table, (1, "same", "a", "1"), (1, "same", "a", "1"), (9, "new", "a", "1")
        )
    assert table.state().version == 0


def test_merge_inserts_all_unmatched_duplicate_and_null_keys(table):
    new_rows = [(9, "new", "a", "1")] * 2 + [(None, "no id either", "c", "1")] * 2
    upsert(table, *new_rows, (2, None, None, "1"))
    assert row_multiset(table.read()) == Counter(
        [row for row in ROWS if row[0] != 2] + new_rows + [(2, None, None, "1")] * 2
    )


def test_null_predicate_skips_row_and_assignments_use_pre_update_values(table):
    delete_where(table, "name <> 'one'")
    write = update_where(table, {"name": "dt", "dt": "name"}, "name = 'one'")
    assert sorted(collect_rows(table.read())) == [
        (1, "a", "one", "1"),
        (3, None, "c", "1"),
    ]
    assert write.matched_rows == 1


def test_rejects_unknown_or_missing_columns(spark, table):
    with pytest.raises(SchemaMismatch):
        update_where(table, {"other": "1"})
    with pytest.raises(SchemaMismatch):
        merge_into(table, spark.range(1), MergeRule(["id"]))


def test_failed_write_leaves_table_unchanged(table):
    """Change detection short-circuits on the first differing value, so only the rewrite raises the error."""
    with pytest.raises(Exception, match="no such hour"):
        update_where(
            table, {"name": "'new'", "hh": "raise_error('no such hour')"}, "id = 2"
        )
    assert row_multiset(table.read()) == Counter(ROWS)


@pytest.mark.usefixtures("as_if_large")
def test_random_changes_match_in_memory_model(spark, warehouse):
    rng = Random(7)

    def make_random_row(entry_id: int | None) -> tuple:
        return (
            entry_id,
            rng.choice([None, "x", "y"]),
            rng.choice([None, *"abcdefgh"]),
            rng.choice("12345"),
        )

    expected = [
        make_random_row(rng.choice([None, 0, 0, *rng.sample(range(40), 4)]))
        for _ in range(150)
    ]
    table = warehouse.table("entries").create(
        entry_table_spec(), create_literal_df(spark, expected, ENTRY_SCHEMA)
    )
    for _ in range(2):
        source = {
            entry_id: make_random_row(entry_id)
            for entry_id in [0, *rng.sample(range(60), 6)]
        }
        upsert(table, *source.values())
        existing_ids = {old[0] for old in expected}
        expected = [source.get(old[0], old) for old in expected] + [
            new for new in source.values() if new[0] not in existing_ids
        ]

        min_id = rng.randint(20, 40)
        update_where(table, {"hh": "name"}, f"id >= {min_id}")
        expected = [
            (*old[:3], old[1]) if old[0] is not None and old[0] >= min_id else old
            for old in expected
        ]

        ids_to_delete = rng.sample(range(1, 40), 4)
        delete_matching(
            table,
            create_literal_df(
                spark, zip([None, *ids_to_delete, *ids_to_delete]), "id int"
            ),
            ["id"],
        )
        expected = [old for old in expected if old[0] not in ids_to_delete]
        assert row_multiset(table.read()) == Counter(expected)


def with_concurrent_write(table: Table, other_write) -> Table:
    """Return a second table handle that runs ``other_write`` before its own next write commits."""
    return inject_concurrent_write(
        Table(table.spark, table.location), partial(other_write, table)
    )


@pytest.mark.parametrize(
    "other_write",
    [
        lambda t: delete_where(t, "id = 1"),
        lambda t: t.insert_values([(1, "a second match", "z", "1")]),
        lambda t: t.insert_values([(9, "now a match", "z", "1")]),
        lambda t: t.create_or_replace(entry_table_spec()),
    ],
)
def test_merge_conflicts_with_concurrent_write_affecting_its_keys(table, other_write):
    with pytest.raises(WriteConflict):
        upsert(
            with_concurrent_write(table, other_write),
            (1, "merged", "a", "1"),
            (9, "merged", "a", "1"),
        )
    assert table.read().filter("name = 'merged'").isEmpty()


@pytest.mark.parametrize(
    ("other_write", "rows_after"),
    [
        (lambda t: delete_where(t, "id = 2"), 3),
        (lambda t: t.insert_values([(8, "same partition", "a", "1")]), 6),
    ],
)
def test_unrelated_writes_do_not_conflict(table, other_write, rows_after):
    upsert(with_concurrent_write(table, other_write), (1, "merged", "a", "1"))
    assert (
        table.read().count() == rows_after
        and table.read().filter("name = 'merged'").count() == 1
    )


def test_retry_after_conflict_reads_latest_version(table):
    def append_suffix(target: Table):
        return update_where(target, {"name": "concat(name, '!')"}, "id = 1")

    _, attempts = with_retries(
        partial(append_suffix, with_concurrent_write(table, append_suffix))
    )
    assert attempts == 2 and collect_rows(
        table.read().filter("id = 1").select("name")
    ) == [("one!!",)]


def test_concurrent_writers_commit_atomically_without_lost_updates(table):
    writers = {
        suffix: partial(update_where, assignments={"name": f"concat(name, '{suffix}')"})
        for suffix in "ABCD"
    }
    suffixes = "".join(
        writer
        for _, writer, _ in sorted(collect_rows(write_concurrently(table, writers)))
    )
    assert sorted(suffixes) == list("ABCD")
    for version in range(5):
        expected = [
            (entry_id, name and name + suffixes[:version], dt, hh)
            for entry_id, name, dt, hh in ROWS
        ]
        assert row_multiset(table.read(version)) == Counter(expected)


def test_compaction_merges_small_files_and_allows_concurrent_appends(table):
    table.insert_values([(4, "more", "a", "1"), (5, "more", None, "1")])
    table.insert_values([(6, "more", None, "1")])
    rows_before = row_multiset(table.read())
    concurrent_row = (7, "meanwhile", "a", "1")
    compaction_handle = with_concurrent_write(
        table, lambda t: t.insert_values([concurrent_row])
    )
    assert rewritten_partitions(table, lambda: compact(compaction_handle)) == {
        "a",
        None,
    }
    assert row_multiset(table.read()) == rows_before + Counter([concurrent_row])
    assert compact(table) is not None and compact(table) is None
    assert {len(files) for files in files_by_partition(table).values()} == {1}


def test_compaction_splits_large_partition_evenly_by_target_file_size(spark, warehouse):
    table = warehouse.table("noise").create(
        TableSpec("noise string", target_file_bytes=200_000)
    )
    df = spark.range(12_000, numPartitions=24).select(
        F.sha2(F.col("id").cast("string"), 256).alias("noise")
    )
    table.publish(
        table.state(), table.stage(df, table.state(), arranged=True).as_write("append")
    )
    stored_bytes = sum(path.stat().st_size for path in files_by_partition(table)[()])
    compact(table)
    sizes = [path.stat().st_size for path in files_by_partition(table)[()]]
    assert len(sizes) == -(-stored_bytes // 200_000) > 2 and max(sizes) < 1.2 * min(
        sizes
    )
    assert row_multiset(table.read()) == row_multiset(df)

    compacted_files = files_by_partition(table)[()]
    table.insert_values([("small",)])
    table.insert_values([("also small",)])
    compact(table)
    assert (
        len(files_by_partition(table)[()] - compacted_files) == 1
        and files_by_partition(table)[()] > compacted_files
    )


def test_compaction_skips_much_larger_file_only_within_small_file_limit(
    spark, warehouse
):
    table = warehouse.table("noise").create(
        TableSpec("noise string", target_file_bytes=1_000_000)
    )
    table.append(
        spark.range(2_000, numPartitions=1).select(
            F.sha2(F.col("id").cast("string"), 256).alias("noise")
        )
    )
    (larger_file,) = files_by_partition(table)[()]
    table.insert_values([("late",)])
    table.insert_values([("late",)])
    rows_before = row_multiset(table.read())
    assert compact(table, most_small_files=2).written_rows == 2
    assert (
        len(files_by_partition(table)[()]) == 2
        and larger_file in files_by_partition(table)[()]
    )
    assert (
        row_multiset(table.read()) == rows_before
        and compact(table, most_small_files=2) is None
    )

    assert compact(table).written_rows == 2_002
    assert (
        len(files_by_partition(table)[()]) == 1
        and row_multiset(table.read()) == rows_before
    )


def test_copy_failing_validation_does_not_create_table(warehouse, table, monkeypatch):
    target = warehouse.table("by_parity")
    monkeypatch.setattr(
        target,
        "stage",
        lambda df, state: Table.stage(target, df.replace("one", "damaged"), state),
    )
    with pytest.raises(TableError, match="same rows"):
        copy_with_partitioning(table, target, {"parity": F.col("id") % 2})
    assert not target.exists() and row_multiset(table.read()) == Counter(ROWS)


def test_large_merge_detects_target_hot_keys_once(table, as_if_large, monkeypatch):
    calls = []
    original_hot_key_test = skew.hot_key_test
    monkeypatch.setattr(
        skew,
        "hot_key_test",
        lambda *args: calls.append(1) or original_hot_key_test(*args),
    )
    source_df = create_literal_df(table.spark, [(2, "new")], "id bigint, name string")
    assert (
        merge_into(
            table, source_df, MergeRule(["id"], update=["name"], insert=False)
        ).matched_rows
        == 2
    )
    assert len(calls) == 1
