"""Pipeline that cleans raw documents and tokenizes them into a training corpus.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the ``documents``,
``labels`` and ``benchmark`` tables. Every stage except the last filters rows and leaves the columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.llm import bpe
from siltworks.llm.corpus import read_table
from siltworks.llm.decontamination import find_leaks
from siltworks.llm.exact_dedup import find_duplicates_ignoring_whitespace
from siltworks.llm.filtering import apply_dedup_decisions, exclude_ids
from siltworks.llm.near_dedup import find_redundant_documents
from siltworks.llm.quality import filter_by_quality, train_quality_model
from siltworks.llm.queries import load_standard_vocabulary, read_training_documents
from siltworks.session import materialize


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on ``labels``. All rows pass if there are no labels."""
    return filter_by_quality(
        docs, train_quality_model(read_training_documents(spark, sf_dir))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts (null and empty included) ignoring whitespace. Keep the longest; break ties by smallest ID."""
    return apply_dedup_decisions(docs, find_duplicates_ignoring_whitespace(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest ID in each cluster.

    Rows with a null ID are kept. Rows that share an ID are kept or dropped together.
    """
    return exclude_ids(docs, find_redundant_documents(docs).select("id"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove documents that contain a benchmark item. Documents with null or empty text are always kept.

    Rows with a duplicate or null ID are evaluated independently, based on their own text.
    """
    row_id = F.xxhash64("doc_id", "text").alias("row_id")
    leaks = find_leaks(
        docs.select(row_id, "text"),
        read_table(spark, sf_dir, "benchmark"),
        id_col="row_id",
    )
    return exclude_ids(docs, leaks.select("row_id"), row_id)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, token count and round-trip check. Null text produces no tokens."""
    return bpe.encode_and_decode(
        docs.select("doc_id", "text"), load_standard_vocabulary()
    ).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"),
    )


STAGES = [
    ("quality_classifier", drop_junk),
    ("exact_dedup", drop_exact_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding_and_decoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in shared scratch space."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
