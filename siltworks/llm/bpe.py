"""Byte-level byte-pair encoding (BPE) and decoding using the vocabulary from a ``tokenizer.json`` file.

A word's symbols are stored in a doubly linked list. A priority queue holds candidate merges of adjacent symbols,
ordered by rank and then position. Entries invalidated by a merge are deleted lazily: they are skipped when popped.
Encoding an n-byte word therefore takes O(n log n) time, and each worker caches the words it has encoded.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltworks.functions.planning import with_pushdown_barrier
from siltworks.llm.batches import map_texts, share
from siltworks.llm.bpe_words import split_words

_MAX_CACHED_WORDS = 340_000
_MAX_CACHED_WORD_LENGTH = 32
_CHUNK_BYTES = 1 << 20
_ID_BYTES = 4
_POSITION_BITS = 32
_DECODE_BATCH_ROWS = 256
_REMOVED_TOKEN = -1


def _bytes_to_unicode() -> list[str]:
    """Return the vocabulary character for each byte: visible bytes map to themselves, the rest to U+0100 onwards."""
    substitutes = iter(range(256, 512))
    return [
        chr(byte if chr(byte).isprintable() and byte != 32 else next(substitutes))
        for byte in range(256)
    ]


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        != ("BPE", "ByteLevel", True)
        or config["normalizer"]
        or pre_tokenizer.get("add_prefix_space")
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError(
            "only plain byte-level BPE is supported: no normalizer, affixes, dropout or stripping"
        )


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary and its merge rules.

    ``strings[id]`` holds a token's bytes, ``ranks[left][right]`` a merge's rank, and ``merged[rank]`` the resulting id.
    """

    strings: list[bytes]
    byte_ids: list[int]
    ranks: list[dict[int, int]]
    merged: list[int]
    special_ids: dict[str, int]

    @classmethod
    def from_file(cls, path: str | Path) -> Vocabulary:
        """Load a vocabulary from a ``tokenizer.json`` file. Executors do not need access to the file."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(config)
        vocab = config["model"]["vocab"]
        byte_chars = _bytes_to_unicode()
        char_to_byte = {char: byte for byte, char in enumerate(byte_chars)}
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        strings = {
            id_: bytes(map(char_to_byte.get, token))
            for token, id_ in vocab.items()
            if token not in special_ids
        }
        strings |= {id_: token.encode() for token, id_ in special_ids.items()}
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        # The extra last entry is for _REMOVED_TOKEN (index -1). It stays empty so removed symbols never merge.
        ranks = [{} for _ in range(max(strings) + 2)]
        for rank, (left, right) in enumerate(pairs):
            ranks[vocab[left]][vocab[right]] = rank
        return cls(
            strings=[strings.get(id_, b"") for id_ in range(max(strings) + 1)],
            byte_ids=[vocab[char] for char in byte_chars],
            ranks=ranks,
            merged=[vocab[left + right] for left, right in pairs],
            special_ids=special_ids,
        )

    def merge(self, word: bytes) -> list[int]:
        """Apply BPE merges to a word and return its token ids. Merges of equal rank are applied left to right."""
        ranks = self.ranks
        # The sentinel terminates the list at both ends, since index -1 also refers to it.
        symbols = [*map(self.byte_ids.__getitem__, word), _REMOVED_TOKEN]
        prev_pos = [*range(-1, len(word))]
        next_pos = [*range(1, len(word) + 2)]
        queue = [
            rank << _POSITION_BITS | pos
            for pos in range(len(word) - 1)
            if (rank := ranks[symbols[pos]].get(symbols[pos + 1])) is not None
        ]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            rank = entry >> _POSITION_BITS
            pos = entry - (rank << _POSITION_BITS)
            right = next_pos[pos]
            if ranks[symbols[pos]].get(symbols[right]) != rank:
                continue
            symbols[pos], symbols[right] = self.merged[rank], _REMOVED_TOKEN
            left, right = prev_pos[pos], next_pos[right]
            next_pos[pos], prev_pos[right] = right, pos
            if (rank := ranks[symbols[left]].get(symbols[pos])) is not None:
                heappush(queue, rank << _POSITION_BITS | left)
            if (rank := ranks[symbols[pos]].get(symbols[right])) is not None:
                heappush(queue, rank << _POSITION_BITS | pos)
        return [symbol for symbol in symbols if symbol != _REMOVED_TOKEN]


class _WordTokenCache(dict):
    """Cache of each word's token ids, packed as bytes. Cleared when full to bound worker memory."""

    def __init__(self, vocabulary: Vocabulary, special_ids: dict[str, int]):
        super().__init__()
        self._vocabulary = vocabulary
        self._specials = {token.encode(): [id_] for token, id_ in special_ids.items()}

    def __missing__(self, word: bytes) -> bytes:
        packed = array(
            "i", self._specials.get(word) or self._vocabulary.merge(word)
        ).tobytes()
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = packed
        return packed


class Encoder:
    """Encodes batches of texts as lists of token ids. Python only loops over the distinct words of a batch."""

    def __init__(self, vocabulary: Vocabulary, match_special: bool = True):
        special_ids = vocabulary.special_ids if match_special else {}
        self._words = _WordTokenCache(vocabulary, special_ids)
        special_pattern = "|".join(
            map(re.escape, sorted(special_ids, key=len, reverse=True))
        )
        self._specials = re.compile(f"({special_pattern})") if special_ids else None

    def __call__(self, texts: pa.Array) -> pa.Array:
        parts_by_text = [
            self._specials.split(text) if self._specials else [text]
            for text in texts.to_pylist()
        ]
        is_special = [i % 2 == 1 for parts in parts_by_text for i in range(len(parts))]
        words, part_offsets = split_words(
            [part for parts in parts_by_text for part in parts], is_special
        )
        words = words.dictionary_encode()
        packed = pa.array(
            [self._words[word] for word in words.dictionary.to_numpy(False)],
            pa.binary(),
        )
        word_offsets = part_offsets[np.cumsum([0, *map(len, parts_by_text)])].astype(
            np.int32
        )
        per_text = pc.binary_join(
            pa.ListArray.from_arrays(word_offsets, packed.take(words.indices)),
            pa.scalar(b""),
        )
        offsets = np.cumsum(
            [0, *pc.binary_length(per_text).to_numpy() // _ID_BYTES], dtype=np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(per_text.to_pylist()), np.int32)
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    text_col: str = "text",
    ids_col: str = "token_ids",
    match_special: bool = True,
) -> DataFrame:
    """Add a column of token ids for each text, without truncation, padding or inserted tokens. Does not shuffle.

    Special token strings in a text are encoded as those tokens unless ``match_special`` is false. Null or empty text
    produces an empty array. Duplicate rows are preserved, empty input returns an empty DataFrame, and an existing
    ``ids_col`` column is replaced.
    """
    ids = map_texts(
        docs.sparkSession,
        Encoder(vocabulary, match_special),
        text_col,
        "array<int>",
        _CHUNK_BYTES,
    )
    return docs.withColumn(ids_col, with_pushdown_barrier(ids))


def _concat_token_bytes(id_lists: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    ids = id_lists.flatten()
    valid_ids = pc.if_else(
        pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(token_bytes))), ids, None
    )
    offsets = np.cumsum(
        [0, *id_lists.value_lengths().fill_null(0).to_pylist()], dtype=np.int32
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, token_bytes.take(valid_ids).fill_null(b"")),
        pa.scalar(b""),
    )


def decode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    ids_col: str = "token_ids",
    text_col: str = "decoded",
) -> DataFrame:
    """Add a column with the text decoded from each array of token ids, including special tokens.

    Null and unknown ids are skipped, a null array decodes to an empty string, and invalid UTF-8 becomes U+FFFD.
    Duplicate rows are preserved, empty input returns an empty DataFrame, and an existing ``text_col`` column is
    replaced.
    """
    token_bytes = share(docs.sparkSession, pa.array(vocabulary.strings, pa.binary()))

    @F.arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for start in range(0, len(id_lists), _DECODE_BATCH_ROWS):
                yield _concat_token_bytes(
                    id_lists.slice(start, _DECODE_BATCH_ROWS), token_bytes.value
                )

    return docs.withColumn(
        text_col, F.make_valid_utf8(decode_batches(ids_col).cast("string"))
    )


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, *, text_col: str = "text"
) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in a single UDF, adding ``token_ids`` and ``decoded`` columns."""
    encoder = Encoder(vocabulary)
    token_bytes = pa.array(vocabulary.strings, pa.binary())

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encoder(texts)
        return pa.StructArray.from_arrays(
            [ids, _concat_token_bytes(ids, token_bytes)], ["ids", "bytes"]
        )

    result = map_texts(
        docs.sparkSession,
        round_trip,
        text_col,
        "ids array<int>, bytes binary",
        _CHUNK_BYTES,
    )
    return docs.withColumn("decoded", with_pushdown_barrier(result)).withColumns(
        {
            "token_ids": F.col("decoded.ids"),
            "decoded": F.make_valid_utf8(F.col("decoded.bytes").cast("string")),
        }
    )
