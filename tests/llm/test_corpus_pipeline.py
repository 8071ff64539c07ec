"""Per-stage and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from siltworks.llm import bpe
from siltworks.llm.queries import load_standard_vocabulary
from siltworks.session import materialize
from tests.helpers import write_parquet
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    documents,
    replace_words,
    make_edge_case_rows,
    make_prose,
    with_conflicting_columns,
    words,
)

BENCHMARK_ITEM = make_prose(30, 500)
CLEAN_DOCS = [(doc_id, make_prose(200, 100 + doc_id)) for doc_id in range(100, 130)]
# Synthetic low-quality documents.
JUNK_DOCS = [(doc_id, " | ".join(words(100, doc_id))) for doc_id in range(200, 215)]
EXACT_DUPLICATE = (300, CLEAN_DOCS[0][1].replace(" ", "", 1))
NEAR_DUPLICATE = (301, replace_words(CLEAN_DOCS[1][1], [100], "new"))
CONTAMINATED_DOC = (
    302,
    f"{make_prose(100, 501)} {BENCHMARK_ITEM} {make_prose(100, 502)}",
)
CORPUS = [*CLEAN_DOCS, *JUNK_DOCS, EXACT_DUPLICATE, NEAR_DUPLICATE, CONTAMINATED_DOC]


def write_corpus(folder, docs, labels, benchmark_items) -> str:
    write_parquet(folder / "documents.parquet", DOCUMENT_SCHEMA, docs)
    write_parquet(
        folder / "labels.parquet", "doc_id bigint, quality int, toxic int", labels
    )
    write_parquet(
        folder / "benchmark.parquet", "item_id bigint, text string", benchmark_items
    )
    return str(folder)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    labels = [
        (doc_id, int(rows is CLEAN_DOCS), 0)
        for rows in (CLEAN_DOCS, JUNK_DOCS)
        for doc_id, _ in rows
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), CORPUS, labels, [(1, BENCHMARK_ITEM)]
    )


def test_each_stage_drops_expected_documents_and_handles_edge_case_rows(
    spark, corpus_dir
):
    docs = with_conflicting_columns(documents(spark, CORPUS + make_edge_case_rows()))
    ids = Counter(doc_id for doc_id, _ in CORPUS + make_edge_case_rows())
    schema = docs.schema.toNullable()
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filters, [range(200, 215), [1, 2, 6, 300], [301], [302]], strict=True
    ):
        docs, ids = materialize(stage(spark, docs, corpus_dir)), ids - Counter(
            dropped_ids
        )
        assert (
            docs.schema == schema
            and Counter(row.doc_id for row in docs.select("doc_id").collect()) == ids
        )
    assert (
        Counter(
            row.doc_id
            for row in tokenize(spark, docs, corpus_dir)
            .filter("n_tokens > 0")
            .collect()
        )
        == ids
    )


def test_output_tokens_decode_to_clean_documents(spark, corpus_dir):
    decoded = bpe.decode(
        corpus_pipeline.run(spark, corpus_dir), load_standard_vocabulary()
    )
    assert (
        sorted(
            map(
                tuple,
                decoded.filter("round_trip").select("doc_id", "decoded").collect(),
            )
        )
        == CLEAN_DOCS
    )


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, [], [], [])).collect() == []
    )
