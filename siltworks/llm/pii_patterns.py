"""Regex-based PII detection with validation: email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

from siltworks.llm.spans import Span


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    """Return whether the text has 12 to 19 digits that pass the Luhn check."""
    digits = _extract_digits(text)[::-1]
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


class _PiiPattern(NamedTuple):
    """A PII regex and its validator. Candidates must capture group 1; texts without ``sign`` can be skipped."""

    kind: str
    sign: str
    regex: re.Pattern
    is_valid: Callable[[str], bool]


# Optional trailing groups let the regex consume an incomplete match in one step. Otherwise the engine would retry
# from each of its characters, which takes quadratic time.
_PATTERNS = (
    _PiiPattern(
        "email",
        "@",
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda text: True,
    ),
    _PiiPattern("ip", ".", re.compile(r"[0-9][0-9]*((?:\.[0-9]+){3})?"), _is_ip),
    _PiiPattern("card", "", re.compile(r"[0-9]((?:\x20?[0-9]|-[0-9])++)"), _is_card),
    _PiiPattern(
        "phone",
        "+",
        re.compile(r"\+([0-9][\x20().0-9-]+[0-9])"),
        lambda text: 9 <= len(_extract_digits(text)) <= 15,
    ),
)
_PREFILTER_PATTERN = re.compile("[0-9@]")

PATTERN_KINDS = tuple(pattern.kind for pattern in _PATTERNS)


def find_candidates(text: str) -> Iterator[tuple[Span, bool]]:
    """Yield ``(span, is_valid)`` for the leftmost non-overlapping matches of each PII kind."""
    for pattern in _PATTERNS if _PREFILTER_PATTERN.search(text) else ():
        for match in pattern.regex.finditer(text) if pattern.sign in text else ():
            if match.lastindex:
                yield Span(pattern.kind, *match.span()), pattern.is_valid(match[0])


def find_valid_spans(text: str) -> list[Span]:
    """Return the matches that pass validation. Invalid matches are dropped and not searched for shorter ones."""
    return [span for span, is_valid in find_candidates(text) if is_valid]


def lookalike_spans(text: str) -> list[Span]:
    """Return the matches that are valid or fail only the checksum, relabelled with kinds such as ``cardlike``."""
    return [
        span._replace(kind=f"{span.kind}like")
        for span, is_valid in find_candidates(text)
        if is_valid
        or (
            span.kind == "card"
            and 12 <= len(_extract_digits(text[span.start : span.end])) <= 19
        )
    ]
