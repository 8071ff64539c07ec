"""A quality classifier: logistic regression over hashed word n-grams, trained with FTRL-Proximal.

See McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). The L1 term leaves most weights at exactly
zero, and scoring is one sparse dot product per text, with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltworks.llm.batches import iter_chunks
from siltworks.llm.characters import (
    CodePointBatch,
    group_ids_to_offsets,
    hash_ngrams,
    find_runs,
)
from siltworks.llm.classifying import select_training_rows, with_scores
from siltworks.llm.sampling import SampleLimit, fit_on_sample

_REPEAT_TOKEN = 1
_REPEAT_WINDOW = 3


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of each token: a word or a run of other non-whitespace characters.

    Case is preserved because all-caps text signals low quality. A word that repeats one of the last few tokens is
    replaced with ``_REPEAT_TOKEN``, so that repetition features generalise across words.
    """
    characters = CodePointBatch(texts)
    in_word = characters.test(np.strings.isalnum)
    starts, ends = find_runs(
        in_word.view(np.uint8) + ~characters.test(np.strings.isspace)
    )
    tokens = characters.hashes(starts, ends)
    text_ids = characters.text_at(starts)
    is_repeat = np.zeros(len(tokens), bool)
    for lag in range(1, _REPEAT_WINDOW + 1):
        is_repeat[lag:] |= (tokens[lag:] == tokens[:-lag]) & (
            text_ids[lag:] == text_ids[:-lag]
        )
    tokens[is_repeat & in_word[starts]] = _REPEAT_TOKEN
    return tokens, text_ids


@dataclass(frozen=True)
class HashedNgrams:
    """Feature hashing of n-grams of up to ``longest`` tokens into ``2 ** bits`` buckets, plus one for the intercept."""

    bits: int = 20
    longest: int = 2

    @property
    def size(self) -> int:
        return (1 << self.bits) + 1

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the non-zero features as (text index, bucket, value) arrays.

        Each value is the square root of the n-gram's relative frequency, so a text's n-gram vector has unit L2 norm.
        """
        tokens, token_text_ids = _hash_tokens(texts)
        ngrams = (
            hash_ngrams(tokens, token_text_ids, length)
            for length in range(1, self.longest + 1)
        )
        keys = [
            text_ids << self.bits | (hashes >> (64 - self.bits)).view(np.int64)
            for hashes, text_ids in ngrams
        ]
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        text_ids = keys >> self.bits
        buckets = keys & ((1 << self.bits) - 1)
        values = np.sqrt(counts / np.bincount(text_ids, counts)[text_ids])
        return (
            np.concatenate([text_ids, np.arange(len(texts))]),
            np.concatenate([buckets, np.full(len(texts), self.size - 1)]),
            np.concatenate([values, np.ones(len(texts))]),
        )


def _sigmoid(logits):
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader, with per-feature learning rate ``alpha / (beta + sqrt(sum(gradient ** 2)))``."""

    alpha: float = 10.0
    beta: float = 1.0
    l1: float = 0.1
    l2: float = 0.01
    epochs: int = 6

    def _leader(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights minimising the regularised linearised loss, given the paper's accumulators z and n."""
        thresholded_z = z - np.clip(z, -self.l1, self.l1)
        return -thresholded_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def fit(
        self,
        vectors: list[tuple[np.ndarray, np.ndarray]],
        labels: list[int],
        num_features: int,
    ) -> np.ndarray:
        """Fit and return the weights, with one update per sparse (indices, values) vector in each epoch."""
        z = np.zeros(num_features)
        n = np.zeros(num_features)
        for _ in range(self.epochs):
            for (indices, values), label in zip(vectors, labels, strict=True):
                z_old, n_old = z[indices], n[indices]
                weights = self._leader(z_old, n_old)
                gradient = (_sigmoid(weights @ values) - label) * values
                n_new = n_old + gradient * gradient
                z[indices] = (
                    z_old
                    + gradient
                    - (np.sqrt(n_new) - np.sqrt(n_old)) / self.alpha * weights
                )
                n[indices] = n_new
        return self._leader(z, n).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """A linear model with one weight per bucket: 4 MB with the default features, regardless of corpus size."""

    features: HashedNgrams
    weights: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        text_ids, buckets, values = self.features.of(texts)
        return pa.array(
            _sigmoid(np.bincount(text_ids, self.weights[buckets] * values, len(texts)))
        )


def _fit(sample: pa.Table, features: HashedNgrams, learner: Ftrl) -> np.ndarray:
    vectors = []
    for texts in iter_chunks(sample["text"]):
        text_ids, buckets, values = features.of(texts)
        order = np.argsort(text_ids, kind="stable")
        buckets, values = buckets[order].astype(np.int32), values[order].astype(
            np.float32
        )
        vectors += [
            (buckets[start:end], values[start:end])
            for start, end in pairwise(
                group_ids_to_offsets(text_ids[order], len(texts))
            )
        ]
    return learner.fit(vectors, sample["label"].to_pylist(), features.size)


def train_quality_model(
    labelled: DataFrame,
    label_col: str = "quality",
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    features: HashedNgrams = HashedNgrams(),
    learner: Ftrl = Ftrl(),
    bound: SampleLimit = SampleLimit(),
) -> QualityModel:
    """Train on rows labelled 0 (low quality) or 1 (high quality), sampled up to ``bound``, using only text features.

    Other labels, including null, are ignored, and rows are deduplicated. With no training rows, every score is 0.5.
    """
    training_df = select_training_rows(labelled, label_col, id_col, text_col)
    return QualityModel(
        features,
        fit_on_sample(
            training_df, partial(_fit, features=features, learner=learner), bound
        ),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3, text_col: str = "text"
) -> DataFrame:
    """Add ``score`` (probability that the full text is high quality) and ``predicted`` (1 if >= ``threshold``, else 0).

    Rows are scored independently, so duplicates are kept and get the same score. Null or empty text is scored using
    only the intercept. Empty input gives empty output. Existing ``score`` and ``predicted`` columns are overwritten.
    """
    return with_scores(docs, model.score, threshold, text_col)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3, text_col: str = "text"
) -> DataFrame:
    """Return the rows that :func:`score_quality` predicts to be high quality, with their columns unchanged."""
    packed_df = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return (
        score_quality(packed_df, model, threshold)
        .filter("predicted = 1")
        .select("row.*")
    )
