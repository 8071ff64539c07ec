"""Tests for byte-pair encoding, using the ``tokenizers`` library as the reference."""

from __future__ import annotations

import hashlib
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from siltworks.llm import bpe
from siltworks.llm.corpus import read_table
from siltworks.llm.queries import load_standard_vocabulary, token_digests
from tests.llm.texts import documents, make_edge_case_rows, with_conflicting_columns

TRICKY_PIECES = [*"'stdS  \n\t\xa0\x1c\x85 é1²!a😀́\0", "re", "ll", "<|endoftext|>"]


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return load_standard_vocabulary()


@pytest.fixture
def library() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
    )


def encode_with_library(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_matches_reference_on_sample_documents(spark, sample_dir, library):
    docs = read_table(spark, sample_dir, "documents").toPandas()
    expected = {
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(library.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in zip(
            docs.doc_id, encode_with_library(library, list(docs.text.fillna("")))
        )
    }
    assert set(map(tuple, token_digests(spark, sample_dir).collect())) == expected


@pytest.mark.parametrize("match_special", [True, False])
def test_matches_reference_on_random_edge_case_strings(
    vocabulary, library, match_special
):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TRICKY_PIECES, k=rng.randrange(9))) for _ in range(20_000)
    ]
    library.encode_special_tokens = not match_special
    assert bpe.Encoder(vocabulary, match_special)(
        pa.array(texts)
    ).to_pylist() == encode_with_library(library, texts)


def test_matches_reference_on_basic_multilingual_plane(vocabulary, library):
    texts = [
        f"a{chr(code)}'s 1{chr(code)}"
        for code in range(0x10000)
        if not 0xD800 <= code < 0xE000
    ]
    assert bpe.Encoder(vocabulary)(pa.array(texts)).to_pylist() == encode_with_library(
        library, texts
    )


def test_matches_reference_on_long_words_with_tied_merges(vocabulary, library):
    texts = ["a" * 100_001, "=" * 77, "ab" * 5000, " " * 300]
    assert bpe.Encoder(vocabulary)(pa.array(texts)).to_pylist() == encode_with_library(
        library, texts
    )


def test_round_trips_edge_case_rows(spark, vocabulary):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    rows = (
        bpe.decode(bpe.encode(docs, vocabulary), vocabulary).drop("token_ids").collect()
    )
    assert len(rows) == len(make_edge_case_rows()) and all(
        row.decoded == (row.text or "") for row in rows
    )
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_decode_handles_nulls_and_invalid_token_sequences(spark, vocabulary, library):
    partial_char_ids = encode_with_library(library, ["😀"])[0][:1]
    rows = [(1, None), (2, [None, 64, -5, 10**6, 50256]), (3, [*partial_char_ids, 64])]
    decoded = bpe.decode(
        documents(spark, rows, "doc_id bigint, token_ids array<int>"), vocabulary
    )
    assert dict(decoded.drop("token_ids").collect()) == {
        1: "",
        2: "a<|endoftext|>",
        3: library.decode(rows[2][1]),
    }


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.from_file(
            Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"
        )
