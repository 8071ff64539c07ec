"""Shared helpers for binary text classifiers: training data selection and prediction columns."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltworks.functions.planning import with_pushdown_barrier
from siltworks.llm.batches import CHUNK_BYTES, map_texts
from siltworks.llm.corpus import sanitize_text


def select_training_rows(
    labelled_docs: DataFrame, label_col: str, id_col: str, text_col: str
) -> DataFrame:
    """Select ``key``, ``text`` and ``label`` for rows labelled 0 or 1. The key is only used for sampling."""
    label = F.col(label_col).try_cast("int")
    df = labelled_docs.select(
        F.col(id_col).alias("key"),
        sanitize_text(text_col).alias("text"),
        label.alias("label"),
    )
    return df.filter("label IN (0, 1)")


def with_scores(
    docs: DataFrame,
    score_func: Callable[[pa.Array], pa.Array],
    threshold: float,
    text_col: str,
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add a ``score`` column and a ``predicted`` column that is 1 if ``score >= threshold``, else 0."""
    scores = map_texts(docs.sparkSession, score_func, text_col, "double", piece_bytes)
    scored = docs.withColumn("score", with_pushdown_barrier(scores))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
