"""Tests for benchmark decontamination, checked against the exact similarity of every window to every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from siltworks.llm.corpus import read_table
from siltworks.llm.decontamination import (
    LeakSearchConfig,
    summarise_contamination,
    find_leaks,
)
from siltworks.llm.queries import benchmark_leaks
from siltworks.llm.simhash import HammingIndex
from siltworks.session import create_literal_df
from tests.comparing import row_multiset
from tests.llm.texts import (
    documents,
    replace_words,
    make_edge_case_rows,
    make_prose,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id bigint, text string"


def shingles(text: str) -> list[tuple]:
    words = re.findall(r"[^\W_]+", text.lower())
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def brute_force_matches(docs, items) -> dict[tuple[int, int], float]:
    items = {item_id: shingles(text) for item_id, text in items}
    frequency = Counter(
        shingle for item_shingles in items.values() for shingle in set(item_shingles)
    )

    def sum_idf(shingle_set: set) -> int:
        return sum(
            round(1000 * (1 + math.log((1 + len(items)) / (1 + max(frequency[s], 1)))))
            for s in shingle_set
        )

    similarities = {}
    for doc_id, doc_shingles in ((doc_id, shingles(text)) for doc_id, text in docs):
        for item_id, item in items.items():
            if not set(item).isdisjoint(doc_shingles):
                windows = (
                    set(doc_shingles[i : i + len(item)])
                    for i in range(max(1, len(doc_shingles) - len(item) + 1))
                )
                similarities[doc_id, item_id] = max(
                    sum_idf(w & set(item)) / sum_idf(w | set(item)) for w in windows
                )
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


def test_matches_brute_force_on_sample_documents(spark, sample_dir):
    docs = (
        read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .fillna("")
        .collect()
    )
    contaminated_ids = {
        doc_id
        for doc_id, _ in brute_force_matches(
            docs, read_table(spark, sample_dir, "benchmark").collect()
        )
    }
    flags = dict(
        benchmark_leaks(spark, sample_dir).select("doc_id", "contaminated").collect()
    )
    assert contaminated_ids and flags == {
        doc_id: doc_id in contaminated_ids for doc_id, _ in docs
    }


@pytest.mark.parametrize("broadcast_words", [10**6, 300])
def test_detects_edited_truncated_and_reformatted_items(spark, broadcast_words):
    template = "which of the following statements is true of"
    items = [
        (item_id, f"{template} {make_prose(20 + 25 * item_id, item_id)}")
        for item_id in range(6)
    ]
    long_item = items[5][1]
    passages = [
        items[0][1],
        items[1][1].upper().replace(" ", ",\n"),
        replace_words(long_item, [70], "new"),
        replace_words(long_item, [30, 90], "new"),
        replace_words(long_item, range(0, 150, 12), "new"),
        long_item.replace(template, f"{template} two insertions"),
        f"{items[2][1]} and {items[3][1]}",
        template,
    ]
    docs = [
        (n, f"{make_prose(40, 50 + n)} {passage} {make_prose(40, 70 + n)}")
        for n, passage in enumerate(passages)
    ]
    docs += [
        (20, items[4][1]),
        (21, long_item.rsplit(" ", 9)[0]),
        (22, long_item[:300]),
        (23, make_prose(300, 99)),
    ]
    expected = brute_force_matches(docs, items)
    assert {doc_id for doc_id, _ in expected} == {0, 1, 2, 3, 5, 6, 20, 21}
    config = LeakSearchConfig(broadcast_words=broadcast_words)
    leaks = find_leaks(
        documents(spark, docs), documents(spark, items, ITEM_SCHEMA), config
    ).collect()
    assert {
        (doc_id, item_id): similarity for doc_id, item_id, similarity in leaks
    } == pytest.approx(expected)


@pytest.mark.parametrize(
    "index",
    [HammingIndex(), HammingIndex(3, 4), HammingIndex(5, 2), HammingIndex(8, 9)],
)
def test_hamming_index_finds_all_fingerprints_within_radius(spark, index):
    rng = random.Random(0)
    indexed = [rng.getrandbits(64) for _ in range(20)]
    evenly_spaced_mask = sum(
        1 << (bit * 64 // index.radius) for bit in range(index.radius)
    )
    masks = [
        evenly_spaced_mask,
        *(
            sum(1 << bit for bit in rng.sample(range(64), n))
            for n in range(index.radius + 3)
        ),
    ]
    probes = [value ^ mask for value in indexed for mask in masks]

    def to_df(values: list[int], column_name: str):
        return create_literal_df(
            spark, [(value - (1 << 63),) for value in values], f"{column_name} bigint"
        )

    pairs = index.within_radius(
        to_df(probes, "fingerprint"), to_df(indexed, "indexed_fingerprint"), []
    ).collect()
    expected = {
        (left, right)
        for left in probes
        for right in indexed
        if (left ^ right).bit_count() <= index.radius
    }
    assert {(left + (1 << 63), right + (1 << 63)) for left, right in pairs} == expected


def test_handles_edge_case_rows(spark):
    suffix = " ".join(make_edge_case_rows()[4][1].split()[-25:])
    items = [
        (1, suffix),
        (3, make_prose(30, 6)),
        (2, make_prose(30, 6)),
        (2, make_prose(30, 6)),
        (None, make_prose(30, 7)),
    ]
    items += [(4, None), (5, ""), (6, "漢字 e")]
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    leaks = find_leaks(
        docs, with_conflicting_columns(documents(spark, items, ITEM_SCHEMA))
    )
    assert row_multiset(summarise_contamination(docs, leaks)) == Counter(
        [(doc_id, False, 0, None, None) for doc_id in (1, 2, 3, 4)]
        + [
            (5, True, 1, 1, 1.0),
            (6, True, 2, 2, 1.0),
            (6, True, 2, 2, 1.0),
            (None, True, 1, None, 1.0),
        ]
    )


def test_detects_long_item_from_any_chunk(spark):
    item = make_prose(3001, 1)
    docs = [
        (1, f"{make_prose(50, 2)} {item} {make_prose(50, 3)}"),
        (2, " ".join(item.split()[-190:])),
        (3, make_prose(3000, 4)),
    ]
    leaks = find_leaks(
        documents(spark, docs), documents(spark, [(7, item)], ITEM_SCHEMA)
    )
    assert row_multiset(leaks) == Counter([(1, 7, 1.0), (2, 7, 1.0)])


def test_finds_no_leaks_when_either_input_is_empty(spark):
    rows = [(1, make_prose(20, 1))]
    assert (
        find_leaks(documents(spark, rows), documents(spark, [], ITEM_SCHEMA)).collect()
        == []
    )
    assert (
        find_leaks(documents(spark, []), documents(spark, rows, ITEM_SCHEMA)).collect()
        == []
    )
