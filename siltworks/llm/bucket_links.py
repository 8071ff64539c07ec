"""Cluster similar vectors that share a bucket, without enumerating all pairs in the bucket.

1. Compare each member with its bucket's *pivot*, the member with the lowest ratio of private to shared weight. This
   takes one comparison per member and is enough to connect a dense cluster of any size.
2. Partition buckets that still span multiple clusters into size-bounded tiles. Each tile compares only members of
   different clusters and emits only edges that merge two clusters. Tiles within the pivot's cluster are skipped.

The resulting clusters are identical to those from an all-pairs comparison within each bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltworks.llm.weighted_minhash import Vector
from siltworks.operators.components import connected_components
from siltworks.operators.skew import join_per_key
from siltworks.session import materialize, materialize_with_metrics

_EPSILON = 1e-9


def _get_bucket_members(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return ``bucket``, ``id`` and ``bytes`` for non-pivot candidates, with the bucket's ``pivot`` and ``size``.

    Similarity is bounded above by ``1 / (1 + a + b)``, where a and b are the vectors' odds of private to shared weight.
    The pivot has the lowest odds, so members whose bound with it is below the threshold have no match in the bucket
    and are pruned.
    """
    members = vectors.select(
        F.explode("buckets").alias("bucket"), "id", "private_odds", "bytes"
    )
    buckets = members.groupBy("bucket").agg(
        F.min_by("id", F.struct("private_odds", "id")).alias("pivot"),
        F.min("private_odds").alias("pivot_odds"),
        F.count("*").alias("size"),
    )
    joined = join_per_key(
        members, materialize(buckets.filter("size > 1")), ["bucket"]
    ).filter("id != pivot")
    candidates = joined.filter(
        1 / (1 + F.col("private_odds") + F.col("pivot_odds")) >= threshold - _EPSILON
    )
    return materialize(candidates.drop("private_odds", "pivot_odds"))


def _with_vectors(
    df: DataFrame, vectors: DataFrame, join_key: str, vector_col: str
) -> DataFrame:
    """Join each row to its vector on ``join_key``. Only the referenced vectors are shuffled."""
    keys = materialize(df.select(join_key).distinct())
    referenced_vectors = join_per_key(
        vectors.select("id", "vector").toDF(join_key, vector_col), keys, [join_key]
    )
    return join_per_key(df, referenced_vectors, [join_key], is_small=False)


def _find_pivot_edges(
    members: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    def filter_similar_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["vector"], batch["pivot_vector"])
            similarities = (
                Vector.unpack(a.as_py()).similarity(Vector.unpack(b.as_py()))
                for a, b in pairs
            )
            yield batch.select(["id", "pivot"]).filter(
                np.fromiter(similarities, float) >= threshold - _EPSILON
            )

    pairs = materialize(members.select("id", "pivot").distinct())
    vector_pairs = _with_vectors(
        _with_vectors(pairs, vectors, "pivot", "pivot_vector"), vectors, "id", "vector"
    )
    return vector_pairs.mapInArrow(filter_similar_pairs, "id bigint, pivot bigint")


def _assign_tiles(
    members: DataFrame, clusters: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Replicate each member of an unresolved bucket to every tile (``low``, ``high``) that includes its ``chunk``.

    Members outside the pivot's cluster are hashed into the bucket's first chunks, and those inside it into the rest.
    """
    candidates = members.filter("size > 2")
    for node_col, cluster_col in (("id", "class"), ("pivot", "pivot_class")):
        joined = join_per_key(
            candidates, clusters.toDF(node_col, cluster_col), [node_col], "left"
        )
        candidates = joined.withColumn(cluster_col, F.coalesce(cluster_col, node_col))
    candidates = materialize(
        candidates.select(
            "bucket",
            "id",
            "class",
            "bytes",
            F.expr("class != pivot_class AS is_outside"),
        )
    )

    def count_chunks(condition: str):
        return F.ceil(
            F.sum(F.when(F.expr(condition), F.col("bytes")).otherwise(0)) / chunk_bytes
        )

    bucket_stats = candidates.groupBy("bucket").agg(
        count_chunks("is_outside").alias("outer_chunks"),
        count_chunks("NOT is_outside").alias("inner_chunks"),
        (F.min("class") != F.max("class")).alias("is_mixed"),
    )
    chunk_expr = "if(is_outside, pmod(xxhash64(id), outer_chunks), outer_chunks + pmod(xxhash64(id), inner_chunks))"
    partners_expr = "sequence(0, outer_chunks + if(is_outside, inner_chunks, 0) - 1)"
    return (
        join_per_key(
            candidates, materialize(bucket_stats.filter("is_mixed")), ["bucket"]
        )
        .selectExpr(
            "bucket",
            "id",
            "class",
            f"{chunk_expr} AS chunk",
            f"explode({partners_expr}) AS partner",
        )
        .withColumns(
            {"low": F.least("chunk", "partner"), "high": F.greatest("chunk", "partner")}
        )
        .drop("partner")
    )


def _find_spanning_edges(tile: pa.Table, threshold: float) -> Iterator[tuple[int, int]]:
    """Yield the edges of a spanning forest over the clusters linked by similar vectors across a tile's two chunks."""
    vectors = [Vector.unpack(packed) for packed in tile["vector"].to_pylist()]
    shared, private = np.array(
        [(vector.shared, vector.private) for vector in vectors]
    ).T
    features, columns = np.unique(
        np.concatenate([vector.features for vector in vectors]), return_inverse=True
    )
    sizes = np.array([len(vector.features) for vector in vectors])
    columns = np.split(columns, np.cumsum(sizes)[:-1])
    chunk_ids = tile["chunk"].to_numpy()
    clusters = tile["class"].to_numpy().copy()
    is_pending = chunk_ids == tile["high"][0].as_py()
    dense = np.zeros(len(features), np.float32)
    for i in np.flatnonzero(chunk_ids == tile["low"][0].as_py()):
        is_pending[i] = False
        upper_bound = np.minimum(shared, shared[i]) / (
            np.maximum(shared, shared[i]) + private + private[i]
        )
        candidates = np.flatnonzero(
            is_pending & (clusters != clusters[i]) & (upper_bound >= threshold)
        )
        if not len(candidates):
            continue
        dense[columns[i]] = vectors[i].weights
        query_weights = dense[np.concatenate([columns[j] for j in candidates])]
        dense[columns[i]] = 0
        min_weights = np.minimum(
            query_weights, np.concatenate([vectors[j].weights for j in candidates])
        )
        intersection = np.add.reduceat(
            min_weights,
            np.cumsum(sizes[candidates]) - sizes[candidates],
            dtype=np.float64,
        )
        union = (
            shared[candidates]
            + private[candidates]
            + shared[i]
            + private[i]
            - intersection
        )
        matched_clusters = np.unique(
            clusters[candidates[intersection / union >= threshold]]
        )
        yield from (
            (int(clusters[i]), cluster_id) for cluster_id in matched_clusters.tolist()
        )
        clusters[np.isin(clusters, matched_clusters)] = clusters[i]


def cluster_similar_vectors(
    vectors: DataFrame, threshold: float, chunk_bytes: int
) -> DataFrame:
    """Return each ``node`` with its ``component``, the minimum id reachable via verified edges. That id has no row.

    ``vectors`` must be materialized, with ``id``, ``buckets``, ``private_odds``, the packed ``vector`` and its size in
    ``bytes``.
    """

    def merge_clusters(tile: pa.Table) -> pa.Table:
        edges = np.array(
            list(_find_spanning_edges(tile, threshold - _EPSILON)), np.int64
        ).reshape(-1, 2)
        return pa.table({"node": edges[:, 0], "component": edges[:, 1]})

    members = _get_bucket_members(vectors, threshold)
    clusters = connected_components(
        _find_pivot_edges(members, vectors, threshold), "id", "pivot"
    )
    tiles = _with_vectors(
        materialize(_assign_tiles(members, clusters, chunk_bytes)),
        vectors,
        "id",
        "vector",
    )
    edges = tiles.groupBy("bucket", "low", "high").applyInArrow(
        merge_clusters, "node bigint, component bigint"
    )
    edges, metrics = materialize_with_metrics(edges, links=F.count("*"))
    return (
        connected_components(clusters.union(edges), "node", "component")
        if metrics["links"]
        else clusters
    )
