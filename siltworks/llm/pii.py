"""PII detection combining validated pattern matches with a conditional random field (CRF) over word shapes.

The tagger learns arbitrary entity types, such as names or account numbers, from a small labelled table. If no labelled
data is available, :func:`label_by_patterns` generates it from the corpus. Tagging processes every token and requires
no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltworks.functions.planning import with_pushdown_barrier
from siltworks.llm.batches import map_texts
from siltworks.llm.corpus import sanitize_text
from siltworks.llm.crf import Crf, SequenceBatch, fit_crf
from siltworks.llm.pii_patterns import PATTERN_KINDS, find_valid_spans, lookalike_spans
from siltworks.llm.sampling import SampleLimit, draw, fit_on_sample
from siltworks.llm.spans import SPANS_TYPE, Span, spans_to_arrow
from siltworks.llm.word_shapes import FEATURE_BITS, TokenBatch
from siltworks.session import materialize

# BIO encoding: tag 0 is outside any span. Kind n uses 2n + 1 as its begin tag and 2n + 2 as its inside tag.
_OUTSIDE_TAG = 0
_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class PiiTagger:
    """CRF-based PII tagger. The model uses 1 MB plus 2 MB per entity kind."""

    kinds: tuple[str, ...]
    crf: Crf

    @cached_property
    def _leads(self) -> np.ndarray:
        return self.crf.leads()

    def tag(self, texts: pa.Array) -> Iterator[tuple[int, Span]]:
        """Yield ``(text index, span)`` from each line's most likely tag sequence, skipping spans with no begin tag."""
        tokens = TokenBatch(texts)
        tags = self.crf.best_tags(tokens.features(), tokens.line_bounds, self._leads)
        kind_ids = (tags - 1) // 2
        is_continuation = np.append(
            (tags % 2 == 0) & (kind_ids == np.roll(kind_ids, 1)), False
        )
        is_continuation[tokens.line_bounds] = False
        first_tokens = np.flatnonzero((tags != _OUTSIDE_TAG) & ~is_continuation[:-1])
        last_tokens = np.flatnonzero((tags != _OUTSIDE_TAG) & ~is_continuation[1:])
        has_begin_tag = tags[first_tokens] % 2 == 1
        first_tokens = first_tokens[has_begin_tag]
        last_tokens = last_tokens[has_begin_tag]
        for text_id, first, last in zip(
            tokens.characters.text_at(tokens.starts[first_tokens]),
            first_tokens,
            last_tokens,
            strict=True,
        ):
            start, end = (
                np.array([tokens.starts[first], tokens.ends[last]])
                - tokens.characters.bounds[text_id]
            )
            yield text_id, Span(self.kinds[kind_ids[first]], int(start), int(end))

    def __call__(self, texts: pa.Array) -> pa.Array:
        spans = [find_valid_spans(text) for text in texts.to_pylist()]
        pattern_matches = {
            (text_id, span.start, span.end)
            for text_id, text_spans in enumerate(spans)
            for span in text_spans
        }
        for text_id, span in self.tag(texts):
            if (text_id, span.start, span.end) not in pattern_matches:
                spans[text_id].append(span)
        return spans_to_arrow(spans, PATTERN_KINDS + self.kinds)


def _fit(sample: pa.Table) -> tuple[tuple[str, ...], np.ndarray, np.ndarray]:
    tokens = TokenBatch(sample["text"])
    annotations = [
        (offset, next_offset, Span(**span))
        for offset, next_offset, spans in zip(
            tokens.characters.bounds, tokens.characters.bounds[1:], sample["spans"]
        )
        for span in spans.as_py() or ()
        if span and None not in span.values()
    ]
    kinds = tuple(sorted({span.kind for *_, span in annotations}))
    tags = np.zeros(len(tokens.starts), np.int64)
    for offset, next_offset, span in sorted(
        annotations, key=lambda entry: entry[2].end - entry[2].start
    ):
        start, end = np.clip(
            [offset + span.start, offset + span.end], offset, next_offset
        )
        span_tags = tags[
            np.searchsorted(tokens.ends, start, "right") : np.searchsorted(
                tokens.starts, end
            )
        ]
        span_tags[:] = 2 * kinds.index(span.kind) + 2
        span_tags[:1] -= 1
    shape = (1 << FEATURE_BITS, 2 * len(kinds) + 1)
    return kinds, *fit_crf(
        tokens.features(), SequenceBatch(tokens.line_bounds), tags, shape
    )


def train_tagger(
    labelled_docs: DataFrame,
    *,
    text_col: str = "text",
    spans_col: str = "spans",
    sample_limit: SampleLimit = SampleLimit(rows=10_000, text_bytes=2 << 20),
) -> PiiTagger:
    """Train a tagger on a sample of texts and their labelled spans, capped by ``sample_limit``.

    Spans are structs of kind, start and end. A null list is treated as empty, spans with a null field are ignored, and
    the longer of two overlapping spans takes precedence. Duplicate rows count once. A tagger trained without any spans
    predicts none.
    """
    text = sanitize_text(text_col)
    rows = labelled_docs.select(
        F.xxhash64(text).alias("key"),
        text.alias("text"),
        F.col(spans_col).cast(SPANS_TYPE).alias("spans"),
    )
    kinds, weights, transitions = fit_on_sample(rows, _fit, sample_limit)
    return PiiTagger(kinds, Crf(weights, transitions))


def _find_lookalike_spans(texts: pa.Array) -> pa.Array:
    return spans_to_arrow(
        map(lookalike_spans, texts.to_pylist()),
        [f"{kind}like" for kind in PATTERN_KINDS],
    )


def label_by_patterns(
    docs: DataFrame,
    num_docs: int = 5000,
    negative_downsample_factor: int = 100,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Build a small table of ``text`` and ``spans`` for :func:`train_tagger` from the lines of about ``num_docs`` texts.

    Includes every line with a PII-like match and one in ``negative_downsample_factor`` of the remaining lines.
    """
    sampled = draw(
        docs.select(F.col(id_col).alias("key"), sanitize_text(text_col).alias("text")),
        num_docs,
    )
    lines = sampled.select(F.explode(F.split("text", "\n")).alias("text"))
    labelled_lines = lines.withColumn(
        "spans",
        with_pushdown_barrier(
            map_texts(docs.sparkSession, _find_lookalike_spans, "text", SPANS_TYPE)
        ),
    )
    return materialize(
        labelled_lines.filter(
            (F.size("spans") > 0) | (F.crc32("text") % negative_downsample_factor == 0)
        )
    )


def find_pii(
    docs: DataFrame,
    tagger: PiiTagger,
    *,
    text_col: str = "text",
    spans_col: str = "personal_data",
) -> DataFrame:
    """Add a column of the PII spans found in each full text, sorted by start offset and then by kind.

    It contains the validated ``email``, ``ip``, ``card`` and ``phone`` pattern matches, plus any other spans the tagger
    predicts, labelled with the tagger's own kinds. Null and empty texts have no spans. Duplicate rows are preserved,
    empty input gives an empty result, and an existing ``spans_col`` column is overwritten.
    """
    spans = map_texts(docs.sparkSession, tagger, text_col, SPANS_TYPE, _CHUNK_BYTES)
    return docs.withColumn(spans_col, with_pushdown_barrier(spans))
