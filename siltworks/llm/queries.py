"""Queries that run each corpus operator with its standard parameters on a full table from a data directory."""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.llm import bpe
from siltworks.llm.corpus import read_table
from siltworks.llm.decontamination import summarise_contamination, find_leaks
from siltworks.llm.exact_dedup import find_duplicates_ignoring_whitespace
from siltworks.llm.language import identify_languages
from siltworks.llm.language_model import train_language_model
from siltworks.llm.near_dedup import find_near_duplicates
from siltworks.llm.pii import find_pii, label_by_patterns, train_tagger
from siltworks.llm.pii_patterns import PATTERN_KINDS
from siltworks.llm.quality import score_quality, train_quality_model
from siltworks.llm.secret_scan import BASE_RULES, find_secrets
from siltworks.llm.toxicity import score_toxicity, train_toxicity_model
from siltworks.llm.warc import read_archives, write_archives
from siltworks.session import new_scratch_path

_VOCABULARY_FILE = "byte_bpe_50k.json"


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    """Return a predicate for the 20% holdout split, whose labels must not be used for training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")


def read_training_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled documents outside the holdout split, with their ``quality`` and ``toxic`` labels."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality", "toxic")
    return _read_documents(spark, data_dir).join(
        labels.filter(~_is_held_out()).distinct(), "doc_id"
    )


def load_standard_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the 50,257-token byte-level BPE vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / _VOCABULARY_FILE
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality and flag whether it was ``held_out`` from training."""
    model = train_quality_model(read_training_documents(spark, data_dir))
    return score_quality(_read_documents(spark, data_dir), model).select(
        "doc_id", _is_held_out(), "score", "predicted"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether it was ``held_out`` from training."""
    model = train_toxicity_model(read_training_documents(spark, data_dir))
    return score_toxicity(_read_documents(spark, data_dir), model).select(
        "doc_id", _is_held_out(), "score", "predicted"
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each web page, using a model trained on the documents' language labels."""
    model = train_language_model(read_table(spark, data_dir, "documents"))
    return identify_languages(read_table(spark, data_dir, "pages"), model)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the web pages to WARC files in shared scratch space, then read back the record metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = read_archives(spark, archive_dir, payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _build_span_report(spans_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Summarise each document's ``spans``: a count per base kind, a digest of those spans, and all spans as text."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    return spans_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credential spans in each document."""
    spans_df = find_secrets(_read_documents(spark, data_dir), spans_col="spans")
    return _build_span_report(spans_df, [rule.kind for rule in BASE_RULES])


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document. The tagger adds lookalikes, such as mistyped card numbers."""
    docs = _read_documents(spark, data_dir)
    spans_df = find_pii(docs, train_tagger(label_by_patterns(docs)), spans_col="spans")
    return _build_span_report(spans_df, PATTERN_KINDS)


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    return bpe.encode_and_decode(
        _read_documents(spark, data_dir), load_standard_vocabulary(tokenizer_dir)
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    return find_duplicates_ignoring_whitespace(_read_documents(spark, data_dir))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag whether it is the cluster's canonical document."""
    return find_near_duplicates(_read_documents(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which item it matches best."""
    docs = _read_documents(spark, data_dir)
    return summarise_contamination(
        docs, find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    )
