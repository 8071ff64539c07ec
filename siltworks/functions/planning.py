"""Query plan helpers that prevent repeated evaluation of expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(column: Column | str) -> Column:
    """Pass a column through a generator to block predicate pushdown without changing its value.

    The optimizer pushes a filter below a projection by inlining the projected expression, which would
    parse a message or evaluate a regex twice. It cannot push the filter below a generator.
    """
    return F.explode(F.array(column))
