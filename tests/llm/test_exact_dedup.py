"""Tests for sort-based exact deduplication."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from siltworks.llm import exact_dedup
from siltworks.llm.exact_dedup import (
    find_duplicates_ignoring_whitespace,
    find_exact_duplicates,
)
from siltworks.llm.queries import exact_copies
from siltworks.llm.queries_sql import EXACT_COPIES_SQL
from tests.comparing import assert_matches_sql, row_multiset
from tests.llm.texts import documents, make_edge_case_rows, with_conflicting_columns


def collect_decisions(df) -> Counter:
    return row_multiset(df.drop("text_sha256"))


def test_matches_sql_on_sample_documents(spark, sample_dir):
    assert_matches_sql(exact_copies(spark, sample_dir), EXACT_COPIES_SQL, sample_dir)


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (1, "ab"),
        (3, "a\x0bb "),
        (2, "a \nb"),
        (4, "a\xa0b"),
        (5, "AB"),
        (6, "😀b"),
        (7, "😀 b"),
    ]
    assert collect_decisions(
        find_duplicates_ignoring_whitespace(documents(spark, rows))
    ) == Counter(
        [
            (1, 2, 3, False),
            (2, 2, 3, True),
            (3, 2, 3, False),
            (4, 4, 1, True),
            (5, 5, 1, True),
        ]
        + [(6, 7, 2, False), (7, 7, 2, True)]
    )


@pytest.mark.parametrize("ranges", [1, 2, 33])
def test_checksum_collision_does_not_merge_large_groups(spark, ranges):
    """The two suffixes are a known CRC-32 collision, so only a full byte comparison distinguishes them."""
    texts = [
        "the same long opening plumless",
        "the same long opening buckeroo",
        "other",
    ]
    docs = documents(spark, [(doc_id, texts[doc_id % 3]) for doc_id in range(900)])
    expected = Counter((doc_id, doc_id % 3, 300, doc_id < 3) for doc_id in range(900))
    assert collect_decisions(find_exact_duplicates(docs, ranges=ranges)) == expected


def test_spreads_hot_key_across_range_partitions(spark):
    df = spark.range(8000).withColumn(
        "place", exact_dedup._build_range_key(F.lit(b"one text"), F.col("id"))
    )
    ranged_df = exact_dedup._with_range(
        df, exact_dedup._sample_range_boundaries(df, F.col("place"), 40)
    )
    assert ranged_df.groupBy("range").count().agg(F.max("count")).first()[0] < 600


def test_handles_edge_case_rows(spark):
    result = find_duplicates_ignoring_whitespace(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    )
    assert collect_decisions(result) == Counter(
        [
            (1, 3, 3, False),
            (2, 3, 3, False),
            (3, 3, 3, True),
            (4, 4, 1, True),
            (5, 5, 1, True),
        ]
        + [(6, 6, 2, True), (6, 6, 2, False), (None, None, 1, True)]
    )
    assert (
        result.filter("doc_id = 1").first().text_sha256 == hashlib.sha256().hexdigest()
    )
    assert find_duplicates_ignoring_whitespace(documents(spark, [])).collect() == []
