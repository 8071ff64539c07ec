"""Compare distributed algorithms with brute-force results, covering hot keys, ties, cycles and extreme values."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from math import ceil
from random import Random

import pytest
from pyspark.sql import functions as F

from siltworks.operators.chains import compute_distances_from_heads, sum_over_ancestors
from siltworks.operators.components import connected_components
from siltworks.operators.ordered import (
    find_sequence_gaps,
    with_running_count_and_lead,
    compute_exact_quantiles,
    find_peak_overlap,
)
from siltworks.operators.skew import hot_key_test, join_per_key
from siltworks.plans.merge_reports import replay_statements
from siltworks.schemas import ENTRY_SCHEMA
from siltworks.session import create_literal_df, materialize
from tests.comparing import row_multiset, collect_rows
from tests.helpers import settings


@pytest.fixture(params=["small", "large"])
def any_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_join_matches_unsalted_join(spark, how, nulls_match):
    df = spark.range(90, numPartitions=6).selectExpr(
        "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS key"
    )
    lookup_df = create_literal_df(
        spark,
        [(1, "hot"), (4, "cold"), (None, "null"), (999, "unused")],
        "key bigint, note string",
    )
    right_df = lookup_df.withColumnRenamed("key", "theirs")
    expected_df = df.join(
        right_df, F.expr("key <=> theirs" if nulls_match else "key = theirs"), how
    ).drop("theirs")
    assert row_multiset(
        join_per_key(df, lookup_df, ["key"], how, nulls_match)
    ) == row_multiset(expected_df)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("in_one_file", [False, True])
def test_salted_join_spreads_identical_hot_key_rows_across_tasks(spark, in_one_file):
    df = spark.range(3200, numPartitions=32).selectExpr("id div 100000 AS key")
    df = materialize(df.coalesce(1)) if in_one_file else df
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        joined_df = join_per_key(df, spark.range(5).toDF("key"), ["key"])
        rows_per_task = row_multiset(joined_df.select(F.spark_partition_id()))
    assert rows_per_task.total() == 3200 and max(rows_per_task.values()) < 3200 / 3


@pytest.mark.usefixtures("as_if_large")
def test_uniformly_distributed_keys_are_not_hot(spark):
    assert hot_key_test(spark.range(500), ["id"]) is None


@pytest.mark.usefixtures("any_size")
def test_running_count_and_lead_cross_block_boundaries(spark):
    rng = Random(2)
    rows = [
        (rng.choice([1, 1, rng.randint(2, 40)]), position, rng.random() < 0.7)
        for position in range(200)
    ]
    df = create_literal_df(spark, rows, "key int, at int, counted boolean")
    result_df = with_running_count_and_lead(
        df, ["key"], ["at"], F.expr("at div 7"), F.col("counted"), F.col("at")
    )
    assert sorted(collect_rows(result_df)) == [
        (
            *row,
            sum(
                counted
                for key, position, counted in rows
                if key == row[0] and position <= row[1]
            ),
            min(
                (
                    position
                    for key, position, _ in rows
                    if key == row[0] and position > row[1]
                ),
                default=None,
            ),
        )
        for row in sorted(rows)
    ]


def test_finds_sequence_gaps_within_and_between_blocks(spark):
    numbers = [
        -(2**63),
        -2,
        -1,
        0,
        2,
        2**22 - 1,
        2**22,
        2**23 + 1,
        2**63 - 2,
        2**63 - 1,
    ]
    df = create_literal_df(
        spark,
        [("a", number) for number in numbers] + [("b", 7)],
        "key string, number bigint",
    )
    expected = [
        ("a", current, previous)
        for previous, current in zip(numbers, numbers[1:])
        if current - previous > 1
    ]
    assert sorted(collect_rows(find_sequence_gaps(df, ["key"], "number"))) == expected


def test_quantiles_are_exact(spark):
    rng = Random(3)
    groups = {
        size: sorted(rng.randint(-60, 60) for _ in range(size))
        for size in (1, 2, 3, 100, 101, 400)
    }
    df = create_literal_df(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key int, value int",
    )
    quantiles = {
        "half": Fraction(1, 2),
        "nearly": Fraction(99, 100),
        "last": Fraction(1),
    }
    result_df = compute_exact_quantiles(
        df, ["key"], "value", F.floor(F.col("value") / 10), quantiles
    )
    assert sorted(collect_rows(result_df)) == [
        (size, size, *(values[ceil(q * size) - 1] for q in quantiles.values()))
        for size, values in groups.items()
    ]


def test_peak_overlap_across_magnitudes(spark):
    rng = Random(4)
    intervals_by_key = {
        bits: [
            sorted(rng.randint(-(2**bits), 2**bits - 1) for _ in range(2))
            for _ in range(40)
        ]
        for bits in (2, 23, 45, 63)
    }
    intervals_by_key[0] = [[-(2**63), 2**63 - 1], [2**63 - 1, 2**63 - 1]]

    def compute_expected_peak(intervals: list) -> tuple[int, int]:
        overlaps = {
            point: sum(low <= point <= high for low, high in intervals)
            for point, _ in sorted(intervals)
        }
        return max(overlaps.values()), max(overlaps, key=overlaps.get)

    rows = [
        (key, *interval)
        for key, intervals in intervals_by_key.items()
        for interval in intervals
    ]
    result_df = find_peak_overlap(
        create_literal_df(spark, rows, "key int, low bigint, high bigint"),
        ["key"],
        "low",
        "high",
    )
    assert sorted(collect_rows(result_df)) == [
        (key, *compute_expected_peak(intervals))
        for key, intervals in sorted(intervals_by_key.items())
    ]


PARENTS = {
    **{node: node - 1 if node else None for node in range(65)},
    **dict.fromkeys(range(100, 140), 30),
    **{200: 202, 201: 200, 202: 201, 203: 202, 300: 300, 400: None},
}


def walk_ancestors(node: int) -> list[int]:
    path = []
    while node is not None and node not in path:
        path.append(node)
        node = PARENTS[node]
    return path


@pytest.mark.usefixtures("any_size")
def test_sum_over_ancestors_handles_long_chains_branches_and_cycles(spark):
    nodes_df = create_literal_df(
        spark,
        [(*edge, edge[0]) for edge in PARENTS.items()],
        "node bigint, parent bigint, size bigint",
    )
    paths = {node: walk_ancestors(node) for node in sorted(PARENTS)}
    assert sorted(collect_rows(sum_over_ancestors(nodes_df, ["size"]))) == [
        (
            (node, path[-1], len(path) - 1, sum(path))
            if PARENTS[path[-1]] is None
            else (node, None, None, None)
        )
        for node, path in paths.items()
    ]


@pytest.mark.usefixtures("any_size")
def test_traversal_from_heads_stops_at_roots_and_cycles(spark):
    heads = [64, 203, 300, 400]
    rows = [(node, parent, node in heads) for node, parent in PARENTS.items()]
    result_df = compute_distances_from_heads(
        create_literal_df(spark, rows, "node bigint, parent bigint, is_head boolean")
    )
    assert sorted(collect_rows(result_df)) == sorted(
        (node, distance)
        for head in heads
        for distance, node in enumerate(walk_ancestors(head))
    )


@pytest.mark.usefixtures("any_size")
def test_connected_components_on_shuffled_path_star_pair_and_self_loop(spark):
    rng = Random(5)
    path = rng.sample(range(-30, 30), 60)
    components = [path, [*range(100, 130), 2**63 - 1], [200, 201], [300]]
    edges = [
        *zip(path, path[1:]),
        *((2**63 - 1, leaf) for leaf in range(100, 130)),
        (200, 201),
        (201, 200),
        (300, 300),
    ]
    result_df = connected_components(
        create_literal_df(spark, edges, "a bigint, b bigint"), "a", "b"
    )
    assert sorted(collect_rows(result_df)) == sorted(
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    )


def apply_statements_sequentially(
    rows: list[tuple], statements: list[tuple]
) -> list[tuple]:
    for _, kind, *values in sorted(statements):
        matched = [row for row in rows if row[0] is not None and row[0] == values[0]]
        unmatched = [row for row in rows if row not in matched]
        if kind == "insert" or (kind == "merge" and not matched):
            rows = [*rows, tuple(values)]
        elif kind == "merge":
            rows = unmatched + [tuple(values)] * len(matched)
        elif kind == "update":
            rows = unmatched + [(row[0], values[1], *row[2:]) for row in matched]
        elif kind == "delete":
            rows = unmatched
    return rows


@pytest.mark.usefixtures("any_size")
def test_replay_statements_matches_sequential_execution(spark):
    rng = Random(6)

    def make_random_entry() -> tuple:
        return rng.choice([None, 0, 0, *rng.sample(range(1, 200), 9)]), *rng.choices(
            [None, *"abcdefg"], k=3
        )

    kinds = ["insert", "merge", "merge", "update", "update", "delete", "other"]
    rows = [make_random_entry() for _ in range(150)]
    statements = [
        (statement_id, rng.choice(kinds), *make_random_entry())
        for statement_id in rng.sample(range(-500, 500), 900)
    ]
    log_df = create_literal_df(
        spark, statements, f"statement_id bigint, kind string, {ENTRY_SCHEMA}"
    )
    assert row_multiset(
        replay_statements(create_literal_df(spark, rows, ENTRY_SCHEMA), log_df)
    ) == Counter(apply_statements_sequentially(rows, statements))
