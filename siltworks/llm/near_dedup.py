"""Near-duplicate detection by weighted MinHash over TF-IDF word shingles.

1. Collapse identical texts to one representative. Every copy still counts towards the document frequencies.
2. Convert each text to a TF-IDF vector (:mod:`tfidf`) to down-weight boilerplate.
3. Compute LSH band keys for each vector with improved consistent weighted sampling (:mod:`weighted_minhash`).
4. Link vectors that share a key if their exact weighted Jaccard similarity reaches the threshold, then cluster them
   by connected components (:mod:`bucket_links`).

A text with more than ``1 - threshold`` of its weight in shingles unique to it cannot match any other text. This holds
for most texts, so they are pruned without being sampled or stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siltworks.functions.planning import with_pushdown_barrier
from siltworks.llm.batches import share
from siltworks.llm.bucket_links import cluster_similar_vectors
from siltworks.llm.corpus import sanitize_text
from siltworks.llm.tfidf import WeightedShingles, map_tfidf_vectors
from siltworks.llm.weighted_minhash import LshBanding, MinHashSampler, Vector
from siltworks.operators.skew import join_per_key
from siltworks.session import materialize, materialize_with_metrics

_VECTOR_SCHEMA = (
    "id bigint, buckets array<bigint>, private_odds double, bytes bigint, vector binary"
)
_BYTES_PER_ROW = 64
_EPSILON = 1e-6


@dataclass(frozen=True)
class NearDedupConfig:
    """Configuration for near-duplicate detection.

    The rarest shingle has up to ``1 + idf_weight`` times the weight of the most common one. With the defaults, texts
    with an unweighted similarity of 8/9 therefore reach the threshold regardless of group size, and those below 2/3
    never do. A task holds ``block_bytes`` of text or twice ``chunk_bytes`` of vectors in memory; neither setting
    affects the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    idf_weight: float = 1.0
    banding: LshBanding = LshBanding()
    block_bytes: int = 5 << 20
    chunk_bytes: int = 2 << 20

    def __post_init__(self):
        if not _EPSILON < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        if self.idf_weight < 0:
            raise ValueError(
                "the weight of the inverse document frequency must not be negative"
            )


def _compute_digests(texts: DataFrame) -> tuple[DataFrame, dict]:
    """Return the ``digest`` and row count (``rows``) per id, plus totals across all ids."""
    # The barrier's generator keeps hashing below the aggregate, whose sort would otherwise carry the full texts.
    summary = F.struct(
        F.unhex(F.sha2("text", 256)).alias("digest"),
        F.octet_length("text").alias("bytes"),
    )
    grouped = texts.select(
        "id", with_pushdown_barrier(summary).alias("summary")
    ).groupBy("id")
    digests = grouped.agg(
        F.max("summary").alias("summary"), F.count("*").alias("rows")
    ).select("id", "summary.*", "rows")
    return materialize_with_metrics(
        digests,
        documents=F.count("*"),
        repeated_ids=F.count_if(F.col("rows") > 1),
        bytes=F.zeroifnull(F.sum(F.col("bytes") + _BYTES_PER_ROW)),
    )


def _deduplicate_by_id(texts: DataFrame, digests: DataFrame) -> DataFrame:
    """Keep one row per id, using an aggregate to avoid shuffling all rows of a duplicated id to a single task."""
    duplicate_ids = materialize(digests.where("rows > 1").select("id"))
    duplicate_groups = join_per_key(texts, duplicate_ids, ["id"], "left_semi").groupBy(
        "id"
    )
    deduplicated = duplicate_groups.agg(
        F.max_by("text", F.sha2("text", 256)).alias("text")
    )
    return join_per_key(texts, duplicate_ids, ["id"], "left_anti").union(deduplicated)


def _find_identical_texts(digests: DataFrame) -> DataFrame:
    """Return ``id``, ``original`` and ``copies`` for texts that occur more than once."""
    groups = digests.groupBy("digest").agg(
        F.min("id").alias("original"), F.count("*").alias("copies")
    )
    duplicates = join_per_key(
        digests, materialize(groups.where("copies > 1")), ["digest"]
    )
    return materialize(duplicates.select("id", "original", "copies"))


def _compute_signatures(
    texts: Iterator[WeightedShingles], sampler: MinHashSampler, threshold: float
) -> Iterator[dict]:
    for doc_id, shingles, weights, is_shared in texts:
        unique_weight = float(weights[~is_shared].sum(dtype=np.float64))
        if unique_weight / weights.sum(dtype=np.float64) <= 1 - threshold + _EPSILON:
            vector = Vector(shingles[is_shared], weights[is_shared], unique_weight)
            buckets = sampler.band_keys(
                vector, shingles[is_shared.argmin()] if unique_weight else None
            )
            packed = vector.pack()
            unique_odds = unique_weight / vector.shared
            yield {
                "id": doc_id,
                "buckets": buckets,
                "private_odds": unique_odds,
                "bytes": len(packed),
                "vector": packed,
            }


def _build_vectors(
    texts: DataFrame, exact_duplicates: DataFrame, totals: dict, config: NearDedupConfig
) -> DataFrame:
    sampler = share(texts.sparkSession, MinHashSampler(config.banding))
    schema = to_arrow_schema(StructType.fromDDL(_VECTOR_SCHEMA))
    threshold = config.threshold
    vectors = map_tfidf_vectors(
        texts,
        exact_duplicates.selectExpr("id", "if(id = original, copies, 0) AS copies"),
        lambda block: pa.Table.from_pylist(
            list(_compute_signatures(block, sampler.value, threshold)), schema
        ),
        _VECTOR_SCHEMA,
        words=config.shingle_words,
        documents=totals["documents"],
        idf_weight=config.idf_weight,
        blocks=totals["bytes"] // config.block_bytes + 1,
    )
    return materialize(vectors)


def find_redundant_documents(
    docs: DataFrame,
    config: NearDedupConfig = NearDedupConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``id`` and ``class_id`` for the documents that :func:`find_near_duplicates` does not keep."""
    texts = docs.select(
        F.col(id_col).cast("bigint").alias("id"), sanitize_text(text_col).alias("text")
    )
    texts = texts.where(F.col("id").isNotNull())
    digests, totals = _compute_digests(texts)
    texts = _deduplicate_by_id(texts, digests) if totals["repeated_ids"] else texts
    exact_duplicates = _find_identical_texts(digests)
    near_duplicates = cluster_similar_vectors(
        _build_vectors(texts, exact_duplicates, totals, config),
        config.threshold,
        config.chunk_bytes,
    )
    copies = join_per_key(
        exact_duplicates.where("id != original"),
        near_duplicates.toDF("original", "class_id"),
        ["original"],
        "left",
    )
    return materialize(
        copies.select("id", F.coalesce("class_id", "original").alias("class_id")).union(
            near_duplicates
        )
    )


def find_near_duplicates(
    docs: DataFrame,
    config: NearDedupConfig = NearDedupConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one dedup decision per row of ``docs``: its integer id, ``class_id``, ``class_size`` and ``kept``.

    Each cluster is a connected component of the similarity graph. Its ``class_id`` is its smallest document id, and
    that document is kept. Null and empty texts form one cluster, and texts shorter than a shingle match only if they
    have the same words. Rows that share an id are treated as one document and get the same result; if their texts
    differ, the one with the greatest SHA-256 is used. A row with a null id is kept as a singleton with a null
    ``class_id``. Empty input gives an empty result, and other columns are not read.
    """
    dropped = find_redundant_documents(docs, config, id_col=id_col, text_col=text_col)
    cluster_sizes = materialize(
        dropped.groupBy("class_id").agg((F.count("*") + 1).alias("class_size"))
    )
    cluster_members = join_per_key(dropped, cluster_sizes, ["class_id"]).unionByName(
        cluster_sizes.withColumn("id", F.col("class_id"))
    )
    rows = docs.select(F.col(id_col).cast("bigint").alias("id")).join(
        cluster_members, "id", "left"
    )
    return rows.select(
        F.col("id").alias(id_col),
        F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.coalesce(F.col("class_id") == F.col("id"), F.lit(True)).alias("kept"),
    )
