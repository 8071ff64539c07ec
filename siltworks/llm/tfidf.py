"""TF-IDF vectors of word shingles, with exact document frequencies over the whole corpus.

A corpus has about as many distinct shingles as words, so the frequency table is too large to broadcast or join cheaply.
Instead, documents are partitioned into *blocks*, and shingle hashes into as many *ranges*, all of bounded size:

1. Each block counts its shingles and sends each range one packed request row with the shingles in that range.
2. Each range sums the counts and responds to each request with the totals, in the same order.
3. Each block aligns the responses with its shingles.

This shuffles about seven bytes per shingle. A shingle that occurs in every document costs one entry per block.
Counts are serialised as 32-bit floats, which lose precision above 2 ** 24. The error is negligible for weights, but
could hide that a heavily duplicated text shares a shingle with another text. A count is therefore stored as a negative
number when it comes entirely from one text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from siltworks.llm.batches import iter_chunks
from siltworks.llm.characters import (
    CodePointBatch,
    group_ids_to_offsets,
    mix64,
    hash_ngrams,
)
from siltworks.session import get_shuffle_partitions

# The range id substitutes for the high bytes of a hash, so only the low bytes are shuffled.
_SHUFFLE_HASH_BYTES = 6
_COUNT_BYTES = 4


class WeightedShingles(NamedTuple):
    """A document's distinct shingles in ascending order, their weights, and whether each occurs in another text."""

    id: int
    shingles: np.ndarray
    weights: np.ndarray
    is_shared: np.ndarray


def hash_shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of each shingle of ``words`` consecutive lowercased alphanumeric words.

    A shorter text yields one shingle of all its words. A text with no words yields one shingle of all its characters.
    """
    characters = CodePointBatch(pc.utf8_lower(texts))
    starts, ends = characters.words()
    hashes = characters.hashes(starts, ends)
    text_ids = characters.text_at(starts)
    offsets = group_ids_to_offsets(text_ids, len(texts))
    shingles = [hash_ngrams(hashes, text_ids, words)]
    for text_id in np.flatnonzero(np.diff(offsets) < words):
        tokens = hashes[offsets[text_id] : offsets[text_id + 1]]
        tokens = (
            tokens
            if len(tokens)
            else mix64(
                characters.hashes(
                    characters.bounds[[text_id]], characters.bounds[[text_id + 1]]
                )
            )
        )
        shingles.append(hash_ngrams(tokens, np.full(len(tokens), text_id), len(tokens)))
    return tuple(map(np.concatenate, zip(*shingles)))


def compute_scaled_idf(
    frequencies: np.ndarray, documents: int, idf_weight: float
) -> np.ndarray:
    """Compute the IDF, scaled from 1 for a shingle in every document to ``1 + idf_weight`` for an unseen shingle.

    Unscaled IDF would grow with corpus size for shingles introduced by an edit but not for heavily duplicated text, so
    the largest near-duplicate clusters would be the first to split.
    """
    return 1 + idf_weight * np.log(
        (1 + documents) / (1 + frequencies.astype(np.float64))
    ) / np.log(1 + documents)


class _ShingleCountBlock:
    """A sparse document-by-shingle count matrix for one block, whose columns are the sorted ``shingles``."""

    def __init__(self, rows: pa.Table, words: int):
        texts = rows.filter(pc.is_valid(rows["text"]))
        count_rows = rows.filter(pc.is_null(rows["text"]))
        copies = (
            count_rows["copies"]
            .take(pc.index_in(texts["id"], count_rows["id"]))
            .fill_null(1)
            .to_numpy()
        )
        texts = texts.filter(copies > 0)
        self.copies = copies[copies > 0]
        self.ids = texts["id"].to_pylist()

        hashes = [np.zeros(0, np.uint64)]
        text_ids = [np.zeros(0, np.int64)]
        row_offset = 0
        for chunk in iter_chunks(texts["text"]):
            chunk_hashes, chunk_text_ids = hash_shingles(chunk, words)
            hashes.append(chunk_hashes)
            text_ids.append(row_offset + chunk_text_ids)
            row_offset += len(chunk)
        self.shingles, shingle_ids = np.unique(
            np.concatenate(hashes), return_inverse=True
        )
        cell_keys, self.counts = np.unique(
            np.concatenate(text_ids) << 32 | shingle_ids, return_counts=True
        )
        self.row = cell_keys >> 32
        self.column = cell_keys & 0xFFFFFFFF

    def weighted(
        self, frequencies: np.ndarray, documents: int, idf_weight: float
    ) -> Iterator[WeightedShingles]:
        signed_freqs = frequencies[self.column]
        weights = (
            self.counts
            * compute_scaled_idf(np.abs(signed_freqs), documents, idf_weight)
        ).astype(np.float32)
        shingles = self.shingles[self.column]
        is_shared = signed_freqs > 0
        for doc_id, (start, end) in zip(
            self.ids, pairwise(group_ids_to_offsets(self.row, len(self.ids)))
        ):
            yield WeightedShingles(
                doc_id, shingles[start:end], weights[start:end], is_shared[start:end]
            )


def _pack_values(values: np.ndarray, offsets: np.ndarray, item_size: int) -> pa.Array:
    """Pack each slice of ``values`` delimited by ``offsets`` into one binary value, at ``item_size`` bytes per item."""
    buffers = [
        None,
        pa.py_buffer((offsets * item_size).astype(np.int32)),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _sum_shingle_counts(shingle_ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum absolute counts by shingle id, preserving the sign only for shingles with a single entry."""
    is_singleton = np.bincount(shingle_ids) == 1
    return np.where(
        is_singleton,
        np.bincount(shingle_ids, counts),
        np.bincount(shingle_ids, np.abs(counts)),
    ).astype(np.float32)


def _build_frequency_requests(
    block_id: int, block: _ShingleCountBlock, num_ranges: int
) -> pa.Table:
    range_ids = (((block.shingles >> 32) * num_ranges) >> 32).view(np.int64)
    unique_range_ids, starts = np.unique(range_ids, return_index=True)
    offsets = np.append(starts, len(range_ids))
    low_bytes = (
        block.shingles.astype("<u8")
        .view(np.uint8)
        .reshape(-1, 8)[:, :_SHUFFLE_HASH_BYTES]
    )
    counts = _sum_shingle_counts(block.column, -block.copies[block.row])
    return pa.table(
        {
            "asker": np.full(len(unique_range_ids), block_id, np.int32),
            "range": unique_range_ids.astype(np.int32),
            "hashes": _pack_values(low_bytes, offsets, _SHUFFLE_HASH_BYTES),
            "counts": _pack_values(counts, offsets, _COUNT_BYTES),
        }
    )


def _build_frequency_responses(questions: pa.Table) -> pa.Table:
    counts = np.frombuffer(b"".join(questions["counts"].to_pylist()), np.float32)
    hashes = np.zeros((len(counts), 8), np.uint8)
    low_bytes = np.frombuffer(b"".join(questions["hashes"].to_pylist()), np.uint8)
    hashes[:, :_SHUFFLE_HASH_BYTES] = low_bytes.reshape(-1, _SHUFFLE_HASH_BYTES)
    _, shingle_ids = np.unique(hashes.view(np.uint64).ravel(), return_inverse=True)
    totals = _sum_shingle_counts(shingle_ids, counts)[shingle_ids]
    offsets = np.append(
        0, np.cumsum(pc.binary_length(questions["counts"]).to_numpy() // _COUNT_BYTES)
    )
    return questions.select(["asker", "range"]).append_column(
        "totals", _pack_values(totals, offsets, _COUNT_BYTES)
    )


def map_tfidf_vectors(
    texts: DataFrame,
    copies: DataFrame,
    map_fn: Callable[[Iterator[WeightedShingles]], pa.Table],
    schema: str,
    *,
    words: int,
    documents: int,
    idf_weight: float,
    blocks: int,
) -> DataFrame:
    """Apply ``map_fn`` to each block's TF-IDF vectors, which are too large to materialise, and return its rows.

    ``texts`` must have a unique ``id`` and a ``text``, both non-null.
    ``copies`` gives the number of documents an id represents (1 if absent); ids with a count of 0 are skipped.
    A shingle's weight is its term frequency multiplied by its IDF from :func:`compute_scaled_idf`.
    """

    def build_requests(rows: pa.Table) -> pa.Table:
        return _build_frequency_requests(
            rows["block"][0].as_py(), _ShingleCountBlock(rows, words), blocks
        )

    def map_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
        frequencies = np.frombuffer(
            b"".join(responses.sort_by("range")["totals"].to_pylist()), np.float32
        )
        return map_fn(
            _ShingleCountBlock(rows, words).weighted(frequencies, documents, idf_weight)
        )

    def repartition_and_group(id_col: str, rows: DataFrame) -> GroupedData:
        """Group by ``id_col``, assigning ids to partitions round-robin, which balances tasks better than hashing."""
        return rows.repartitionById(
            min(blocks, get_shuffle_partitions(rows.sparkSession)), id_col
        ).groupBy(id_col)

    rows = texts.unionByName(copies, allowMissingColumns=True)
    by_block = repartition_and_group(
        "block", rows.withColumn("block", F.pmod(F.hash("id"), F.lit(blocks)))
    )
    requests = by_block.applyInArrow(
        build_requests, "asker int, range int, hashes binary, counts binary"
    )
    responses = repartition_and_group("range", requests).applyInArrow(
        _build_frequency_responses, "asker int, range int, totals binary"
    )
    return by_block.cogroup(repartition_and_group("asker", responses)).applyInArrow(
        map_block, schema
    )
