"""Per-language text likelihoods from a naive Bayes model over hashed character n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltworks.llm.batches import iter_chunks
from siltworks.llm.characters import CodePointBatch, hash_ngrams, offsets_to_group_ids
from siltworks.llm.corpus import sanitize_text
from siltworks.llm.sampling import SampleLimit, fit_on_sample

UNDETERMINED = "und"

_HASH_BITS = 17
_NGRAM_LENGTHS = (1, 3)
_SMOOTHING = 0.1


def _hash_char_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and text index of each n-gram of lowercased letters, with one separator after each word."""
    characters = CodePointBatch(pc.utf8_lower(texts))
    is_letter = characters.test(np.strings.isalpha)
    keep_mask = is_letter | np.roll(is_letter, 1)
    codes = (characters.codes * is_letter)[keep_mask].astype(np.uint64) + 1
    char_text_ids = offsets_to_group_ids(characters.bounds)[keep_mask]
    hashes, text_ids = map(
        np.concatenate,
        zip(*(hash_ngrams(codes, char_text_ids, length) for length in _NGRAM_LENGTHS)),
    )
    return (hashes >> (64 - _HASH_BITS)).view(np.int64), text_ids


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model. ``log_shares[language, bucket]`` holds n-gram log probabilities and uses 0.5 MB per language."""

    languages: tuple[str, ...]
    log_shares: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> pa.Array:
        """Return a list of per-language log-likelihoods for each text, or null for a text without letters.

        Each character appears in several n-grams, so the sums are scaled down to count it only once.
        """
        buckets, text_ids = _hash_char_ngrams(texts)
        sums = np.stack(
            [
                np.bincount(text_ids, log_probs[buckets], len(texts))
                for log_probs in self.log_shares
            ],
            axis=1,
        )
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(self.languages)
        is_blank = pa.array(np.bincount(text_ids, minlength=len(texts)) == 0)
        return pa.ListArray.from_arrays(
            offsets, sums.ravel() / sum(_NGRAM_LENGTHS), mask=is_blank
        )


def _fit(sample: pa.Table) -> tuple[tuple[str, ...], np.ndarray]:
    languages, labels = np.unique(
        sample["label"].to_pylist() or [UNDETERMINED], return_inverse=True
    )
    counts = np.full((len(languages), 1 << _HASH_BITS), _SMOOTHING)
    row_offset = 0
    for texts in iter_chunks(sample["text"]):
        buckets, text_ids = _hash_char_ngrams(texts)
        np.add.at(
            counts.reshape(-1),
            labels[row_offset + text_ids] << _HASH_BITS | buckets,
            1.0,
        )
        row_offset += len(texts)
    return tuple(languages.tolist()), np.log(
        counts / counts.sum(axis=1, keepdims=True)
    ).astype(np.float32)


def train_language_model(
    labelled_docs: DataFrame,
    label_col: str = "lang",
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_limit: SampleLimit = SampleLimit(),
) -> LanguageModel:
    """Train on a sample of the rows labelled with a language tag, capped by ``sample_limit``.

    Only the primary subtag is used, so ``pt-BR`` becomes ``pt``. Null and invalid labels are ignored, and duplicate
    rows count once. If no rows remain, the model's only language is ``und``.
    """
    label = F.regexp_extract(F.lower(label_col), r"^([a-z]{2,3})(?![a-z])", 1)
    rows = labelled_docs.select(
        F.col(id_col).alias("key"),
        sanitize_text(text_col).alias("text"),
        label.alias("label"),
    )
    return LanguageModel(*fit_on_sample(rows.filter("label != ''"), _fit, sample_limit))
