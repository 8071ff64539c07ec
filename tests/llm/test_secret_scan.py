"""Test the automaton and secret scanner against Python's regular expressions.

All credentials are synthetic.
"""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow as pa
import pytest

from siltworks.llm.automaton import Automaton
from siltworks.llm.corpus import read_table
from siltworks.llm.queries import secret_spans
from siltworks.llm.secret_scan import (
    BASE_RULES,
    FORMAT_RULES,
    Rule,
    Scanner,
    find_secrets,
)
from tests.llm.texts import documents, make_edge_case_rows, with_conflicting_columns

# Secret kind -> (pattern, capture group to measure, minimum group length).
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def by_backtracking(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_texts(texts: list[str], rules=BASE_RULES) -> list[list[tuple]]:
    return [
        [tuple(span.values()) for span in spans]
        for spans in Scanner(rules)(pa.array(texts)).to_pylist()
    ]


def test_sample_documents_match_reference_rules(spark, sample_dir):
    texts = dict(
        read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .fillna("")
        .collect()
    )
    rows = secret_spans(spark, sample_dir).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = by_backtracking(texts[row.doc_id])
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        )
        assert (row.base_sha256, row.spans) == (
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )


def test_scanner_matches_reference_on_random_near_misses():
    parts = [
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "ſecret",
        "AKIA",
        "ABCD12345",
        "abcdef01",
        *"==: \"'é😀\n",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(20_000)]
    assert scan_texts(texts) == list(map(by_backtracking, texts))


def test_rejected_match_suppresses_overlapping_match():
    assert scan_texts(
        ['token=password = "qqqqqqqqqqqqqqq"', 'password = "qqqqqqqqqqqq"']
    ) == [[], [("assign", 0, 24)]]


def test_matches_may_be_very_long_but_never_span_two_texts():
    texts = [
        "é" + "a" * 5000,
        f"token{' ' * 3000}={'Z' * 3000}",
        "0123456789",
        "abcdef0123",
    ]
    assert scan_texts(texts) == [[("hex", 1, 5001)], [("assign", 0, 6006)], [], []]


def test_detects_known_secret_formats():
    samples = {
        "github": "ghp_" + "Z" * 36,
        "slack": "xoxb-" + "Z" * 24,
        "jwt": "eyJmade.eyJup.ZZZZ",
        "pem": "-----BEGIN MADEUP PRIVATE KEY-----",
        "login": "://nobody:nothing@",
    }
    actual = scan_texts([*samples.values(), "ghp_short"], BASE_RULES + FORMAT_RULES)
    assert actual == [*([(kind, 0, len(text))] for kind, text in samples.items()), []]


@pytest.mark.parametrize(
    "pattern",
    ["(a|b)*abb", "a{2,4}(b|ca)?", "(a*b)+c?|c{3}", "(?i:a)(b|)c", "(a|ab)(c|bcd)*"],
)
def test_automaton_agrees_with_re_fullmatch(pattern):
    automaton = Automaton.compile([pattern])
    rng = random.Random(0)
    for text in (
        "".join(rng.choices("aAbcd", [4, 1, 4, 3, 1], k=rng.randrange(7)))
        for _ in range(3000)
    ):
        state = automaton.start
        for byte in text.encode():
            state = automaton.transitions[state, byte]
        assert automaton.accepts[state, 0] == bool(re.fullmatch(pattern, text))


def test_automaton_is_minimal():
    """The textbook minimal DFA has four states, plus a dead state for failed matches."""
    assert (
        len(Automaton.compile(["(a|b)*abb"]).transitions)
        == len(Automaton.compile(["(a*b*)*abb"]).transitions)
        == 5
    )


@pytest.mark.parametrize("pattern", [r"(a)\1", "a(?=b)", "[^a]", "é", "a*"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        Scanner([Rule("mine", pattern)])


def test_edge_case_rows(spark):
    long_text = make_edge_case_rows()[4][1]
    docs_df = with_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), (9, f"{long_text} {'0' * 16}")])
    )
    rows = find_secrets(docs_df).select("doc_id", "secrets").collect()
    assert len(rows) == len(make_edge_case_rows()) + 1
    trailing_span = ("hex", len(long_text) + 1, len(long_text) + 17)
    assert [tuple(row) for row in rows if row.secrets != []] == [(9, [trailing_span])]
    assert find_secrets(documents(spark, [])).collect() == [] and scan_texts([""]) == [
        []
    ]
