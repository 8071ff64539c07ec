"""A toxicity classifier: the embeddings of a text's subwords are averaged and fed to a linear softmax layer.

See Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016). A subword is a character n-gram of a
word including its boundary markers, so an unseen misspelling shares most of its embeddings with the correct word.
The embeddings and output layer are trained jointly in numpy. Scoring needs no shuffle.

Toxic content is often a few words among hundreds, and a model with an embedding for every subword overfits to the other
words first. So only the subwords most associated with toxicity get their own embedding; all others share one.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from siltworks.llm.batches import iter_chunks
from siltworks.llm.characters import (
    CodePointBatch,
    group_ids_to_offsets,
    hash_ngrams,
    offsets_to_group_ids,
)
from siltworks.llm.classifying import select_training_rows, with_scores
from siltworks.llm.descent import Adam, softmax
from siltworks.llm.sampling import SampleLimit, fit_on_sample

# Subwords are hashed once per distinct word in a chunk, so larger chunks reduce repeated work.
_SCORING_CHUNK_BYTES = 2 << 20
# Each subword has a tiny weight in its text's average, so its embedding must be able to reach a large norm.
_MAX_EMBEDDING_SCALE = 100


@dataclass(frozen=True)
class HashedSubwords:
    """Character n-grams of the given ``lengths``, hashed into ``2 ** bits`` buckets. Only whitespace splits words."""

    bits: int = 21
    lengths: tuple[int, ...] = (3, 4, 5, 6)

    def of(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return (text index, word id) per word occurrence and (word id, bucket) per subword of each distinct word."""
        tokens = pc.utf8_split_whitespace(pc.utf8_lower(texts))
        is_word = pc.not_equal(tokens.flatten(), "")
        words = tokens.flatten().filter(is_word).dictionary_encode()
        padded_words = CodePointBatch(
            pc.binary_join_element_wise(" ", words.dictionary.cast(pa.string()), "")
        )
        codes = padded_words.codes.astype(np.uint64)
        char_word_ids = offsets_to_group_ids(padded_words.bounds)
        hashes, word_ids = map(
            np.concatenate,
            zip(*(hash_ngrams(codes, char_word_ids, n) for n in self.lengths)),
        )
        text_ids = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        return (
            text_ids,
            words.indices.to_numpy(),
            word_ids,
            (hashes >> (64 - self.bits)).view(np.int64),
        )

    def bags(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (text index, bucket, relative frequency) for each distinct subword of each text."""
        text_ids, token_ids, word_ids, buckets = self.of(texts)
        order = np.argsort(word_ids, kind="stable")
        offsets = group_ids_to_offsets(word_ids[order], token_ids.max(initial=-1) + 1)
        sizes = np.diff(offsets)[token_ids]
        positions = np.arange(sizes.sum()) + np.repeat(
            offsets[token_ids] - np.cumsum(sizes) + sizes, sizes
        )
        keys, counts = np.unique(
            np.repeat(text_ids, sizes) << self.bits | buckets[order][positions],
            return_counts=True,
        )
        text_ids = keys >> self.bits
        return (
            text_ids,
            keys & ((1 << self.bits) - 1),
            counts / np.bincount(text_ids, counts)[text_ids],
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training ``vectors`` embeddings of dimension ``width`` over ``steps`` full-batch updates."""

    vectors: int = 1024
    width: int = 16
    steps: int = 300
    rate: float = 0.05
    decay: float = 1e-5


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model, about 8 MB for any corpus. ``rows`` maps buckets to ``embeddings`` rows; row 0 is shared."""

    subwords: HashedSubwords
    rows: np.ndarray
    embeddings: np.ndarray
    layer: np.ndarray
    bias: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        """Return toxicity probabilities. Applying the linear layer before averaging is equivalent and much cheaper."""
        text_ids, token_ids, word_ids, buckets = self.subwords.of(texts)

        def sum_per_text(subword_values: np.ndarray | None) -> np.ndarray:
            return np.bincount(
                text_ids, np.bincount(word_ids, subword_values)[token_ids], len(texts)
            )

        embedding_rows = self.rows[buckets]
        logit_sums = np.stack(
            [
                sum_per_text(logits[embedding_rows])
                for logits in (self.embeddings @ self.layer).T
            ],
            axis=1,
        )
        return pa.array(
            softmax(
                logit_sums / np.maximum(sum_per_text(None), 1)[:, None] + self.bias
            )[:, 1]
        )


def _select_toxic_features(
    sample: pa.Table, subwords: HashedSubwords, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``limit`` buckets most over-represented in toxic texts, and their log-likelihood ratios."""
    labels, row_offset = sample["label"].to_numpy(), 0
    doc_freqs = np.zeros((2, 1 << subwords.bits), np.int32)
    for texts in iter_chunks(sample["text"]):
        text_ids, chunk_buckets, _ = subwords.bags(texts)
        np.add.at(
            doc_freqs.reshape(-1),
            labels[row_offset + text_ids] << subwords.bits | chunk_buckets,
            np.int32(1),
        )
        row_offset += len(texts)
    toxic_prior = (labels.sum() + 1) / (len(labels) + 2)
    candidate_buckets = np.flatnonzero(
        doc_freqs[1] > toxic_prior * doc_freqs.sum(axis=0)
    )
    observed = doc_freqs[:, candidate_buckets]
    expected = np.outer([1 - toxic_prior, toxic_prior], observed.sum(axis=0))
    llr_scores = (observed * np.log(np.maximum(observed, 1) / expected)).sum(axis=0)
    top_indices = np.argsort(-llr_scores, kind="stable")[:limit]
    return candidate_buckets[top_indices], llr_scores[top_indices]


def _fit(
    sample: pa.Table, subwords: HashedSubwords, training: TrainingConfig
) -> tuple[np.ndarray, ...]:
    selected_buckets, llr_scores = _select_toxic_features(
        sample, subwords, training.vectors
    )
    bucket_to_row = np.zeros(1 << subwords.bits, np.int32)
    bucket_to_row[selected_buckets] = np.arange(1, len(selected_buckets) + 1)
    features = np.zeros((len(sample), len(selected_buckets) + 1), np.float32)
    row_offset = 0
    for texts in iter_chunks(sample["text"]):
        text_ids, buckets, freqs = subwords.bags(texts)
        np.add.at(
            features.reshape(-1),
            (row_offset + text_ids) * features.shape[1] + bucket_to_row[buckets],
            freqs.astype(np.float32),
        )
        row_offset += len(texts)

    # Scale each embedding's updates by its subword's log-likelihood ratio, which acts as a prior on its norm.
    scales = np.append(
        1, _MAX_EMBEDDING_SCALE * llr_scores / llr_scores.max(initial=1e-9)
    ).astype(np.float32)[:, None]
    raw_embeddings = np.zeros((len(scales), training.width), np.float32)
    layer = np.random.default_rng(0).normal(size=(training.width, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    targets = np.eye(2, dtype=np.float32)[sample["label"].to_numpy()]
    optimiser = Adam([raw_embeddings, layer, bias], training.rate)
    for _ in range(training.steps if len(sample) else 0):
        mean_embeddings = features @ (scales * raw_embeddings)
        logit_grad = (softmax(mean_embeddings @ layer + bias) - targets) / len(sample)
        embedding_grad = (
            scales * (features.T @ logit_grad @ layer.T)
            + training.decay * raw_embeddings
        )
        optimiser.step(
            [
                embedding_grad,
                mean_embeddings.T @ logit_grad + training.decay * layer,
                logit_grad.sum(axis=0),
            ]
        )
    return bucket_to_row, scales * raw_embeddings, layer, bias


def train_toxicity_model(
    labelled: DataFrame,
    label_col: str = "toxic",
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    subwords: HashedSubwords = HashedSubwords(),
    training: TrainingConfig = TrainingConfig(),
    bound: SampleLimit = SampleLimit(),
) -> ToxicityModel:
    """Train on rows labelled 0 (non-toxic) or 1 (toxic), sampled up to ``bound``, using only text features.

    Other labels, including null, are ignored, and rows are deduplicated. With no training rows, every score is 0.5.
    """
    training_df = select_training_rows(labelled, label_col, id_col, text_col)
    return ToxicityModel(
        subwords,
        *fit_on_sample(
            training_df, partial(_fit, subwords=subwords, training=training), bound
        ),
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add ``score`` (probability that the full text is toxic) and ``predicted`` (1 if >= ``threshold``, else 0).

    Rows are scored independently, so duplicates are kept and get the same score. Null, empty or blank text is scored
    using only the bias. Empty input gives empty output. Existing ``score`` and ``predicted`` columns are overwritten.
    """
    return with_scores(docs, model.score, threshold, text_col, _SCORING_CHUNK_BYTES)
