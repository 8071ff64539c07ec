"""Text spans reported by the secret and PII scanners."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"

_ARROW_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


class Span(NamedTuple):
    """A labelled range of text with zero-based code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def spans_to_arrow(
    spans_per_text: Iterable[Iterable[Span]], kinds: Sequence[str]
) -> pa.Array:
    """Build an Arrow array of ``SPANS_TYPE``, sorting each text's spans by start and then by position in ``kinds``."""
    sorted_spans = (
        sorted(spans, key=lambda span: (span.start, kinds.index(span.kind)))
        for spans in spans_per_text
    )
    return pa.array(
        [[tuple(span) for span in spans] for spans in sorted_spans], _ARROW_TYPE
    )
