"""Test near-duplicate detection against exact pairwise similarities."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from siltworks.llm.bucket_links import cluster_similar_vectors
from siltworks.llm.characters import mix64
from siltworks.llm.corpus import read_table
from siltworks.llm.near_dedup import NearDedupConfig, find_near_duplicates
from siltworks.llm.queries import near_copies
from siltworks.llm.tfidf import map_tfidf_vectors
from siltworks.llm.weighted_minhash import LshBanding, MinHashSampler, Vector
from siltworks.session import create_literal_df
from tests.comparing import row_multiset
from tests.llm.texts import (
    documents,
    replace_words,
    make_edge_case_rows,
    make_prose,
    with_conflicting_columns,
)


def cluster_vectors(
    vectors: dict[int, Counter], threshold: float = 0.8
) -> dict[int, int]:
    inverted_index = defaultdict(list)
    for doc_id, vector in vectors.items():
        for feature in vector:
            inverted_index[feature].append(doc_id)
    clusters = {doc_id: doc_id for doc_id in vectors}
    for left, right in {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }:
        if clusters[left] != clusters[right]:
            overlap = sum(
                min(vectors[left][f], vectors[right][f])
                for f in vectors[left].keys() & vectors[right].keys()
            )
            if (
                overlap / (vectors[left].total() + vectors[right].total() - overlap)
                >= threshold
            ):
                low, high = sorted((clusters[left], clusters[right]))
                clusters = {
                    doc_id: low if label == high else label
                    for doc_id, label in clusters.items()
                }
    return clusters


def brute_force_clusters(rows) -> Counter:
    counts = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\W_]+", text.lower()) or [text.lower()]
        counts[doc_id] = Counter(
            tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))
        )
    doc_freq = Counter(shingle for tf in counts.values() for shingle in tf)
    idf = {
        shingle: 2 - math.log(1 + freq, 1 + len(counts))
        for shingle, freq in doc_freq.items()
    }
    clusters = cluster_vectors(
        {i: Counter({s: n * idf[s] for s, n in tf.items()}) for i, tf in counts.items()}
    )
    sizes = Counter(clusters.values())
    return Counter(
        (doc_id, label, sizes[label], doc_id == label)
        for doc_id, label in clusters.items()
    )


def test_sample_documents_match_brute_force(spark, sample_dir):
    rows = (
        read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .fillna("")
        .collect()
    )
    assert row_multiset(near_copies(spark, sample_dir)) == brute_force_clusters(rows)


def test_clusters_near_duplicates_chains_and_exact_duplicates_across_blocks(
    spark, as_if_large
):
    rng = random.Random(1)
    base = make_prose(300, 1)
    chain_base = make_prose(300, 2)
    texts = [
        replace_words(base, rng.sample(range(300), rng.randint(1, 5)), f"m{n}")
        for n in range(70)
    ]
    texts += [
        replace_words(chain_base, range(0, 40 * step, 10), "chain") for step in range(8)
    ]
    texts += [make_prose(40, 3)] * 60 + [
        make_prose(40, 3).upper(),
        texts[5],
        "two words",
        "Two, words!",
        "words two",
    ]
    texts += [make_prose(50, seed) for seed in range(100, 400)]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    expected = brute_force_clusters(rows)
    assert {8, 61} < {size for _, _, size, _ in expected}
    assert (
        row_multiset(
            find_near_duplicates(
                documents(spark, rows),
                NearDedupConfig(block_bytes=30_000, chunk_bytes=40_000),
            )
        )
        == expected
    )


def test_cluster_covering_third_of_corpus_is_not_split(spark):
    base = make_prose(100, 1)
    duplicates = [
        base,
        *(replace_words(base, [5 + i % 90], f"m{i}") for i in range(199)),
    ]
    rows = list(
        enumerate(duplicates + [make_prose(100, seed) for seed in range(100, 500)])
    )
    clusters = dict(
        find_near_duplicates(documents(spark, rows))
        .select("doc_id", "class_id")
        .collect()
    )
    assert clusters == {
        doc_id: 0 if doc_id < len(duplicates) else doc_id for doc_id, _ in rows
    }


@pytest.mark.parametrize("blocks", [1, 5])
def test_detects_shared_shingles_with_highly_skewed_duplicate_counts(spark, blocks):
    def count_shared_shingles(block) -> pa.Table:
        rows = [{"id": text.id, "shared": int(text.is_shared.sum())} for text in block]
        return pa.Table.from_pylist(
            rows, pa.schema({"id": pa.int64(), "shared": pa.int64()})
        )

    texts_df = create_literal_df(
        spark, [(1, "a b c d e f g"), (3, "a b c d e f x")], "id bigint, text string"
    )
    duplicate_counts_df = create_literal_df(
        spark, [(1, 10**10)], "id bigint, copies bigint"
    )
    options = {"words": 5, "documents": 10**10 + 1, "idf_weight": 1.0, "blocks": blocks}
    assert dict(
        map_tfidf_vectors(
            texts_df,
            duplicate_counts_df,
            count_shared_shingles,
            "id long, shared long",
            **options,
        ).collect()
    ) == {1: 2, 3: 2}


def test_hot_id_counts_as_one_document(spark, as_if_large):
    base = make_prose(200, 1)
    rows = [(2, base)] * 500 + [
        (1, replace_words(base, [100], "new")),
        (3, make_prose(200, 2)),
    ]
    expected = Counter([(2, 1, 2, False)] * 500 + [(1, 1, 2, True), (3, 3, 1, True)])
    assert row_multiset(find_near_duplicates(documents(spark, rows))) == expected


def test_finds_similar_pairs_not_involving_pivot(spark):
    """All vectors share one bucket, and only a few are similar to its pivot."""
    rng, vectors, rows = random.Random(0), {}, []
    for doc_id in range(60):
        start = rng.randrange(150)
        vectors[doc_id] = Counter(
            {feature: 1 + feature % 3 for feature in range(start, start + 40)}
        )
        packed = Vector(
            np.uint64([*vectors[doc_id]]), np.float32([*vectors[doc_id].values()]), 0
        ).pack()
        rows.append((doc_id, [7], 0.0, len(packed), packed))
    vectors_df = create_literal_df(
        spark,
        rows,
        "id long, buckets array<long>, private_odds double, bytes long, vector binary",
    )
    expected = {
        node: label for node, label in cluster_vectors(vectors).items() if node != label
    }
    assert len(set(expected.values())) > 3
    assert (
        dict(cluster_similar_vectors(vectors_df, 0.8, chunk_bytes=5000).collect())
        == expected
    )


@pytest.mark.parametrize("spread", [0.1, 0.5, 2.0])
def test_minhash_collision_rate_matches_weighted_jaccard_similarity(spread):
    rng = np.random.default_rng(0)
    features = np.sort(mix64(np.arange(1, 601, dtype=np.uint64)))
    left, right = (
        Vector(features, rng.lognormal(0, spread, 600).astype(np.float32), 0)
        for _ in range(2)
    )
    sampler = MinHashSampler(LshBanding(bands=500, rows=4))
    collisions = np.all(
        np.equal(
            sampler.samples(features, left.weights),
            sampler.samples(features, right.weights),
        ),
        axis=0,
    )
    exact = (
        np.minimum(left.weights, right.weights).sum()
        / np.maximum(left.weights, right.weights).sum()
    )
    assert left.similarity(right) == pytest.approx(
        exact, rel=1e-5
    ) and collisions.mean() == pytest.approx(exact, abs=0.035)


def test_edge_case_rows(spark):
    long_text = make_edge_case_rows()[4][1]
    rows = [
        *make_edge_case_rows(),
        (7, f"{long_text} with another ending"),
        (8, "one text"),
        (8, "and another under its id"),
    ]
    assert row_multiset(
        find_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    ) == Counter(
        [
            (1, 1, 2, True),
            (2, 1, 2, False),
            (3, 3, 1, True),
            (4, 4, 1, True),
            (5, 5, 2, True),
            (7, 5, 2, False),
        ]
        + 2 * [(6, 6, 1, True), (8, 8, 1, True)]
        + [(None, None, 1, True)]
    )


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
