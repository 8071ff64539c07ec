"""Tests for the quality and toxicity classifiers and their sampling and hashing utilities."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from siltworks.llm.batches import iter_chunks
from siltworks.llm.characters import CodePointBatch
from siltworks.llm.corpus import read_table
from siltworks.llm.descent import softmax
from siltworks.llm.quality import (
    Ftrl,
    filter_by_quality,
    score_quality,
    train_quality_model,
)
from siltworks.llm.queries import (
    quality_scores,
    toxicity_scores,
    read_training_documents,
)
from siltworks.llm.sampling import SampleLimit, fit_on_sample
from siltworks.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    make_prose,
    with_conflicting_columns,
    words,
)

LABELLED_SCHEMA = "doc_id bigint, text string, quality int, toxic int"
CLASSIFIERS = {
    "quality": (train_quality_model, score_quality),
    "toxic": (train_toxicity_model, score_toxicity),
}


def make_toxic_text(insult: str, seed: int) -> str:
    """Generate text in which every tenth word is a made-up insult."""
    return " ".join(
        insult if i % 10 == 0 else word for i, word in enumerate(words(60, seed))
    )


def make_junk_text(seed: int) -> str:
    """Generate synthetic low-quality text."""
    return "!! ".join(words(60, seed)).upper()


@pytest.fixture(scope="module")
def models(spark):
    rows = [(seed, make_prose(60, seed), 1, 0) for seed in range(80)]
    rows += [(seed, make_junk_text(seed), 0, 0) for seed in range(100, 120)]
    rows += [
        (seed, make_toxic_text("blockwitted", seed), 1, 1) for seed in range(200, 220)
    ]
    rows += [(300, None, 1, 0), (301, "x", None, None), (None, "y", 7, 7), rows[0]]
    training_docs = with_conflicting_columns(documents(spark, rows, LABELLED_SCHEMA))
    return {label: train(training_docs) for label, (train, _) in CLASSIFIERS.items()}


@pytest.mark.parametrize(
    ("query", "label", "threshold"),
    [(quality_scores, "quality", 0.3), (toxicity_scores, "toxic", 0.5)],
)
def test_held_out_accuracy(spark, sample_dir, query, label, threshold):
    scores = query(spark, sample_dir).toPandas()
    assert len(scores) == read_table(spark, sample_dir, "documents").count()
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores.doc_id
    ]
    assert list(scores.predicted) == list(scores.score >= threshold)
    held_out = scores[scores.held_out].merge(
        read_table(spark, sample_dir, "labels").toPandas()
    )
    assert (held_out.predicted == held_out[label]).mean() >= 0.95


def test_training_set_excludes_held_out_documents(spark, sample_dir):
    ids = read_training_documents(spark, sample_dir).toPandas().doc_id
    assert len(ids) and all(zlib.crc32(str(doc_id).encode()) % 5 for doc_id in ids)


def test_ftrl_matches_per_coordinate_update():
    learner = Ftrl(alpha=0.5, beta=1.0, l1=0.2, l2=0.1, epochs=2)
    rng = np.random.default_rng(0)
    vectors = [(rng.choice(9, 3, replace=False), rng.random(3)) for _ in range(30)]
    labels = [int(0 in indices) for indices, _ in vectors]
    z, n = [0.0] * 10, [0.0] * 10

    def weight(i):
        return (
            0.0
            if abs(z[i]) <= 0.2
            else -(z[i] - math.copysign(0.2, z[i]))
            / ((1 + math.sqrt(n[i])) / 0.5 + 0.1)
        )

    for (indices, values), label in 2 * list(zip(vectors, labels)):
        error = (
            1 / (1 + math.exp(-sum(weight(i) * x for i, x in zip(indices, values))))
            - label
        )
        for i, gradient in zip(indices, error * values):
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / 0.5 * weight(i)
            n[i] += gradient**2
    assert learner.fit(vectors, labels, 10) == pytest.approx(
        [weight(i) for i in range(10)], abs=1e-6
    )


def test_filter_drops_low_quality_documents_and_preserves_columns(spark, models):
    docs = with_conflicting_columns(
        documents(spark, [(1, make_prose(80, 901)), (2, make_junk_text(902))])
    )
    assert (
        filter_by_quality(docs, models["quality"]).collect()
        == docs.where("doc_id = 1").collect()
    )


def test_toxicity_model_detects_unseen_misspellings(models):
    texts = [
        make_toxic_text(word, 900)
        for word in ("blockwittted", "BLOCKWIT!", "bl0ckwitted")
    ] + [make_prose(60, 900)]
    assert [
        score >= 0.5 for score in models["toxic"].score(pa.array(texts)).to_pylist()
    ] == [True, True, True, False]


def test_toxicity_score_matches_softmax_of_mean_embedding(models):
    model = models["toxic"]
    texts = pa.array([make_prose(400, 1) + " blockwitted"])
    _, indices, weights = model.subwords.bags(texts)
    expected = softmax(
        weights @ model.embeddings[model.rows[indices]] @ model.layer + model.bias
    )[1]
    assert model.score(texts)[0].as_py() == pytest.approx(expected, rel=1e-4)


@pytest.mark.parametrize(
    ("label", "ending"),
    [("quality", make_junk_text(1)), ("toxic", make_toxic_text("blockwitted", 1))],
)
def test_scoring_does_not_truncate_long_text(models, label, ending):
    prefix = make_prose(100_000, 3)
    prefix_score, full_score = (
        models[label].score(pa.array([prefix, f"{prefix} {ending}"])).to_pylist()
    )
    assert prefix_score != full_score


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_scores_edge_case_rows(spark, models, label):
    _, score = CLASSIFIERS[label]
    scored = (
        score(
            with_conflicting_columns(documents(spark, make_edge_case_rows())),
            models[label],
        )
        .drop("text")
        .collect()
    )
    assert len(scored) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 and row.key == "mine" for row in scored
    )
    assert len({row.score for row in scored if row.doc_id in (1, 2, 3)}) == 1
    assert len({row.score for row in scored if row.doc_id == 6}) == 1
    assert score(documents(spark, []), models[label]).collect() == []


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_trains_on_empty_or_single_class_input(spark, label):
    train, _ = CLASSIFIERS[label]
    texts = pa.array(["", "some words"])
    assert train(documents(spark, [], LABELLED_SCHEMA)).score(texts).to_pylist() == [
        0.5,
        0.5,
    ]
    assert (
        max(
            train(documents(spark, [(1, None, 0, 0)], LABELLED_SCHEMA))
            .score(texts)
            .to_pylist()
        )
        < 0.5
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    def sample_keys(num_partitions: int, limit: SampleLimit) -> list[int]:
        df = spark.range(0, 2000, 1, num_partitions).select(
            F.col("id").alias("key"), F.lit("ten bytes!").alias("text")
        )
        return fit_on_sample(df, lambda table: table["key"].to_pylist(), limit)

    keys = sample_keys(1, SampleLimit(rows=100))
    assert (
        70 <= len(keys) <= 100
        and max(keys) > 1000
        and sample_keys(5, SampleLimit(rows=100)) == keys
    )
    assert sample_keys(2, SampleLimit(rows=100, text_bytes=55)) == keys[:6]


def test_word_hash_is_independent_of_position():
    def hash_words(*texts: str) -> list[int]:
        batch = CodePointBatch(pa.array(texts))
        return batch.hashes(*batch.words()).tolist()

    first_hash, second_hash = hash_words("één, two")
    assert first_hash != second_hash and hash_words("", "two", "😀 één") == [
        second_hash,
        first_hash,
    ]


def test_chunking_keeps_every_text_intact():
    texts = ["", "a" * 50, "b", "c", "d" * 9, "e"]
    chunks = [
        chunk.to_pylist() for chunk in iter_chunks(pa.array(texts), piece_bytes=10)
    ]
    assert sum(chunks, []) == texts and len(chunks) == 3
