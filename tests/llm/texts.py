"""Synthetic text data for the corpus operator tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.session import create_literal_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Names of the operators' output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score predicted id key label draw row range run content place position block copies words shingle size item_id "
    "similarity keep_id kept class_id class_size spans secrets personal_data token_ids decoded payload first host "
    "votes with.dot"
).split()

_SYLLABLES = "ka lo mi nu pe ra si to vu ze bri dal fen gor hul".split()


def words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def make_prose(word_count: int, seed: int) -> str:
    return " ".join(words(word_count, seed))


def replace_words(text: str, positions: Iterable[int], prefix: str) -> str:
    """Replace the words at ``positions`` with tokens starting with ``prefix``."""
    target_positions = set(positions)
    return " ".join(
        f"{prefix}x{i}" if i in target_positions else word
        for i, word in enumerate(text.split(" "))
    )


def documents(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    return create_literal_df(spark, rows, schema).repartition(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("mine").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, whitespace-only, non-ASCII and very long text, plus a duplicate and a null id."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (4, "İß 😀 \0 漢字 é"),
        (5, make_prose(200_000, seed=5)),
        (6, make_prose(30, seed=6)),
        (6, make_prose(30, seed=6)),
        (None, make_prose(30, seed=7)),
    ]
