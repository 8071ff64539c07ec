"""Test the conditional random field (CRF) and PII detection. All names and numbers are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from siltworks.llm.corpus import read_table
from siltworks.llm.crf import Crf, SequenceBatch
from siltworks.llm.pii import find_pii, train_tagger
from siltworks.llm.pii_patterns import find_valid_spans
from siltworks.llm.queries import personal_data_spans
from siltworks.llm.spans import SPANS_TYPE
from siltworks.llm.word_shapes import TokenBatch
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    make_prose,
    with_conflicting_columns,
)

LABELLED_SCHEMA = f"text string, spans {SPANS_TYPE}"


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            int("0246813579"[int(d)] if i % 2 else d)
            for i, d in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text, digits: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text, digits: 12 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text, digits: 9 <= len(digits) <= 15,
    ),
}


def find_reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def labelled_line(seed: int) -> tuple[str, list[tuple]]:
    """Generate a line with a labelled name and member number, plus a place and a price as hard negatives."""
    rng = random.Random(seed)
    member_number = (
        f"{rng.randint(100, 999)}-{rng.randint(10, 99)}-{rng.randint(1000, 9999)}"
    )
    parts = [
        ("Dr ", make_prose(2, seed).title(), "name"),
        ("", member_number, "member"),
    ]
    parts += [
        ("near ", make_prose(2, seed + 1).title(), None),
        ("", f"{rng.randint(100, 999)}.50", None),
    ]
    text, spans = "", []
    for prefix, value, kind in rng.sample(parts, len(parts)):
        text += f"{make_prose(rng.randint(1, 4), rng.randrange(1000))} {prefix}"
        spans += [(kind, len(text), len(text) + len(value))] if kind else []
        text += f"{value} "
    return text, spans


@pytest.fixture(scope="module")
def tagger(spark):
    edge_cases = [
        (None, None),
        ("", []),
        ("plain", [None, ("name", None, 3), ("name", 90, 99)]),
        labelled_line(0),
    ]
    rows = [*map(labelled_line, range(60)), *edge_cases]
    return train_tagger(
        with_conflicting_columns(documents(spark, rows, LABELLED_SCHEMA))
    )


def test_sample_documents_match_reference_rules(spark, sample_dir):
    texts = dict(
        read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .fillna("")
        .collect()
    )
    rows, extra_matches = personal_data_spans(spark, sample_dir).collect(), []
    assert len(rows) == len(texts)
    for row in rows:
        spans = find_reference_spans(texts[row.doc_id])
        base_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in base_spans
        ] == base_spans
        extra_matches += [
            texts[row.doc_id][int(start) : int(end)]
            for start, end in re.findall(r"like:(\d+):(\d+)", row.spans)
        ]
    assert extra_matches and all(re.search("[0-9@]", text) for text in extra_matches)


def test_patterns_match_reference_on_random_near_misses():
    parts = ["4242", "4242 4242", "0", "255", "256", "1.1", "+1", "a@b.c", *"..@-_( é٣"]
    rng = random.Random(0)
    for text in (
        "".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(30_000)
    ):
        assert sorted(
            find_valid_spans(text), key=lambda span: span.start
        ) == find_reference_spans(text)


def test_scans_long_character_runs_in_linear_time():
    assert (
        find_valid_spans(f"{'a' * 500_000}@ {'7' * 500_000}. {'0' * 5000}1.2.3.4")[
            -1
        ].kind
        == "ip"
    )


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(0)
    bounds = np.array([0, 3, 4, 9, 12, 14])
    crf = Crf(
        rng.normal(size=(6, 3)).astype(np.float32),
        2 * rng.normal(size=(3, 3)).astype(np.float32),
    )
    features = rng.integers(6, size=(2, 14))
    sequences = SequenceBatch(bounds)
    emissions = crf.emissions(features)
    best_tags = []
    marginals = np.zeros((3, 14))
    expected_transitions = np.zeros((3, 3))
    for start, end in pairwise(bounds):
        paths = np.array(list(product(range(3), repeat=end - start)))
        tokens = np.arange(start, end)
        path_weights = np.exp(
            emissions[paths, tokens].sum(axis=1)
            + crf.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        best_tags += paths[path_weights.argmax()].tolist()
        for path, probability in zip(paths, path_weights / path_weights.sum()):
            marginals[path, tokens] += probability
            np.add.at(expected_transitions, (path[:-1], path[1:]), probability)
    assert crf.viterbi(features, sequences).tolist() == best_tags
    probabilities, transitions = crf.expectations(
        features[:, sequences.order], sequences
    )
    assert np.allclose(probabilities, marginals[:, sequences.order], atol=1e-4)
    assert np.allclose(transitions, expected_transitions, atol=1e-4)


@pytest.mark.parametrize("tag_count", [1, 3, 7])
def test_segmented_decoding_matches_full_viterbi(tag_count):
    rng = np.random.default_rng(0)
    for first_tag_bias, sequence_count, decimals, _ in product(
        [0, 2, 4, 6, 50], [0, 1, 9], [0, 1, 6], range(10)
    ):
        # Round the weights to produce tied scores.
        weights = (
            (2 * rng.normal(size=(20, tag_count))).round(decimals).astype(np.float32)
        )
        weights[3:, 0] += first_tag_bias
        crf = Crf(
            weights,
            (2 * rng.normal(size=(tag_count, tag_count)))
            .round(decimals)
            .astype(np.float32),
        )
        bounds = np.cumsum([0, *rng.integers(1, 30, size=sequence_count)])
        features = rng.integers(20, size=(3, bounds[-1]))
        assert np.array_equal(
            crf.best_tags(features, bounds, crf.leads()),
            crf.viterbi(features, SequenceBatch(bounds)),
        )


def test_long_line_does_not_need_viterbi_step_per_token(tagger, monkeypatch):
    original_viterbi, steps = Crf.viterbi, []
    monkeypatch.setattr(
        Crf,
        "viterbi",
        lambda *args: steps.extend(args[2].steps) or original_viterbi(*args),
    )
    prefix = f"{make_prose(5000, 1)} "
    actual = list(tagger.tag(pa.array([f"{prefix}123-45-6789 {make_prose(5000, 2)}"])))
    assert (
        actual == [(0, ("member", len(prefix), len(prefix) + 11))] and len(steps) < 100
    )


def test_edge_case_tags_match_full_viterbi(tagger, monkeypatch):
    lines = [labelled_line(seed)[0] for seed in range(2000, 2100)]
    edge_cases = [
        "123-45-6789",
        "",
        " ",
        "\n\n",
        "😀",
        "Dr\nKalo Mina",
        "123-45\n-6789",
        "7" * 999,
        "123-45-6789",
    ]
    texts = pa.array(
        [*edge_cases, *lines, "".join(lines), "\n".join(lines), *edge_cases]
    )
    actual = tagger(texts)
    monkeypatch.setattr(
        Crf,
        "best_tags",
        lambda crf, features, bounds, _: crf.viterbi(features, SequenceBatch(bounds)),
    )
    assert actual == tagger(texts)


def test_edge_case_feature_ids_stay_compatible_with_trained_models():
    texts = [
        "",
        "Dr KALO x.y@z.org.",
        " \n\n",
        "a\nb",
        f"1.2.3.4.5.6 {'7' * 25}",
        "é٣² 😀\t",
        "Dr KALO x.y@z.org.",
    ]
    features = TokenBatch(pa.array(texts)).features().tolist()
    assert (
        hashlib.sha256(repr(features).encode())
        .hexdigest()
        .startswith("2ebe7bf503f74c46")
    )
    assert TokenBatch(pa.array([], pa.string())).features().shape == (len(features), 0)


def test_feature_templates_are_not_all_materialized_at_once():
    tokens = TokenBatch(pa.array(["1." * 50_000]))
    tracemalloc.start()
    try:
        features = tokens.features()
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 4 * features.nbytes


def test_held_out_names_and_numbers_are_tagged(tagger):
    texts, expected = zip(*map(labelled_line, range(1000, 1200)))
    actual = [
        [tuple(span.values()) for span in spans]
        for spans in tagger(pa.array(texts)).to_pylist()
    ]
    assert (
        np.mean(
            [predicted == labelled for predicted, labelled in zip(actual, expected)]
        )
        >= 0.97
    )


def test_edge_case_rows(spark, tagger):
    prefix = f"😀\n{make_prose(20_000, 1)} "
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [*make_edge_case_rows(), (9, f"{prefix}123-45-6789 or x@example.org")],
        )
    )
    rows = find_pii(docs_df, tagger).select("doc_id", "personal_data").collect()
    expected = [
        ("member", len(prefix), len(prefix) + 11),
        ("email", len(prefix) + 15, len(prefix) + 28),
    ]
    assert len(rows) == len(make_edge_case_rows()) + 1 and [
        tuple(row) for row in rows if row[1] != []
    ] == [(9, expected)]
    assert find_pii(documents(spark, []), tagger).collect() == []
    assert tagger(pa.array(["", " "])).to_pylist() == [[], []]


def test_tagger_without_training_data_falls_back_to_patterns(spark):
    untrained_tagger = train_tagger(documents(spark, [], LABELLED_SCHEMA))
    assert untrained_tagger(pa.array(["Dr Kalo at 192.0.2.1"])).to_pylist() == [
        [{"kind": "ip", "start": 11, "end": 20}]
    ]
