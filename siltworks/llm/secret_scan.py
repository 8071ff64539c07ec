"""Secret scanning with one automaton for all rules, so the cost per byte is independent of the number of rules.

A single reverse pass over the bytes finds every position where a match of any rule starts. A forward scan then runs
only from those positions to find where each match ends. There is no backtracking and no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from siltworks.functions.planning import with_pushdown_barrier
from siltworks.llm.automaton import Automaton
from siltworks.llm.batches import map_texts
from siltworks.llm.spans import SPANS_TYPE, Span, spans_to_arrow

# This byte never occurs in valid UTF-8, so matches cannot cross text boundaries.
_TEXT_SEPARATOR = b"\xff"
_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class Rule:
    """A detection rule that reports the leftmost-longest, non-overlapping matches of ``pattern``.

    If ``required`` is set, a match that does not also fully match it is dropped, and scanning resumes after that match.
    """

    kind: str
    pattern: str
    required: str | None = None


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]"""

# Long values assigned to credential-like names, access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", _ASSIGNMENT_PATTERN + "+", required=_ASSIGNMENT_PATTERN + "{12,}"),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# Common token formats, PEM private key headers, and credentials embedded in URLs.
FORMAT_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", required=r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule(
        "slack", r"xox[abprs]-[A-Za-z0-9-]+", required=r"xox[abprs]-[A-Za-z0-9-]{20,}"
    ),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("pem", r"-----BEGIN ([A-Z]+ )?PRIVATE KEY-----"),
    Rule("login", r"://[A-Za-z0-9._%-]+:[A-Za-z0-9._%+!$*~-]+@"),
)


class Scanner:
    """A callable that scans batches of texts with a compiled set of rules."""

    def __init__(self, rules: Sequence[Rule]):
        patterns = [rule.pattern for rule in rules]
        self._kinds = [rule.kind for rule in rules]
        self._starts = Automaton.compile(patterns, anywhere=True, backwards=True)
        self._ends = Automaton.compile(
            patterns + [rule.required or rule.pattern for rule in rules]
        )
        self._hopeful = self._ends.can_still_accept()
        if self._starts.accepts[self._starts.start].any():
            raise ValueError("a rule must not match the empty text")

    def _longest_match(self, data: bytes, start: int, rule_id: int) -> tuple[int, bool]:
        """Return the end offset of the rule's longest match at ``start``, and whether it satisfies ``required``."""
        transitions, accepts, can_accept = map(
            memoryview, (self._ends.transitions, self._ends.accepts, self._hopeful)
        )
        state = self._ends.start
        longest_match = (start, False)
        for position in range(start, len(data)):
            state = transitions[state, data[position]]
            if accepts[state, rule_id]:
                longest_match = position + 1, accepts[state, len(self._kinds) + rule_id]
            elif not can_accept[state, rule_id]:
                break
        return longest_match

    def _matches(self, data: bytes) -> Iterator[tuple[int, int, int]]:
        """Yield (rule index, start, end) for each valid match, ordered by start. Offsets are in bytes."""
        states = self._starts.states(data[::-1])
        reverse_offsets = np.flatnonzero(self._starts.accepts.any(axis=1).take(states))[
            ::-1
        ]
        match_indices, rule_ids = np.nonzero(
            self._starts.accepts[states[reverse_offsets]]
        )
        last_match_end = [0] * len(self._kinds)
        for start, rule_id in zip(
            (len(data) - 1 - reverse_offsets[match_indices]).tolist(), rule_ids.tolist()
        ):
            if start >= last_match_end[rule_id]:
                last_match_end[rule_id], is_valid = self._longest_match(
                    data, start, rule_id
                )
                if is_valid:
                    yield rule_id, start, last_match_end[rule_id]

    def __call__(self, texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.binary()).to_pylist()
        data = _TEXT_SEPARATOR.join(encoded)
        spans: list[list[Span]] = [[] for _ in encoded]
        text_id = -1
        next_text_start = 0
        byte_offset = 0
        char_offset = 0
        for rule_id, start, end in self._matches(data):
            while start >= next_text_start:
                text_id = text_id + 1
                byte_offset = next_text_start
                char_offset = 0
                next_text_start += len(encoded[text_id]) + 1
            char_offset = char_offset + len(data[byte_offset:start].decode())
            byte_offset = start
            spans[text_id].append(
                Span(self._kinds[rule_id], char_offset, char_offset + end - start)
            )
        return spans_to_arrow(spans, self._kinds)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = BASE_RULES + FORMAT_RULES,
    *,
    text_col: str = "text",
    spans_col: str = "secrets",
) -> DataFrame:
    """Add a column of the spans that match ``rules`` in each full text, sorted by start offset and then rule order.

    Spans from different rules may overlap. Null or empty text has no spans. Duplicate rows are kept, empty input gives
    empty output, and an existing ``spans_col`` column is overwritten.
    """
    spans = map_texts(
        docs.sparkSession, Scanner(rules), text_col, SPANS_TYPE, _CHUNK_BYTES
    )
    return docs.withColumn(spans_col, with_pushdown_barrier(spans))
