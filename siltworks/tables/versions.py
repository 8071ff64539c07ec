"""Row-level diffs between table versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltworks.tables.table import Table


def diff_versions(table: Table, since: int, until: int | None = None) -> DataFrame:
    """Return the rows that differ between two versions, with the net count in ``copies`` (negative for deletes).

    Only folders present in exactly one of the versions are read. An update appears as a delete and an insert;
    rows that were rewritten unchanged cancel out.
    """
    old = table.journal.at(since)
    new = table.state() if until is None else table.journal.at(until)
    columns = new.spec.columns
    removed_df = table.scan(old, old.folders.keys() - new.folders.keys()).select(
        *columns, F.lit(-1).alias("copies")
    )
    added_df = table.scan(new, new.folders.keys() - old.folders.keys()).select(
        *columns, F.lit(1).alias("copies")
    )
    return (
        removed_df.union(added_df)
        .groupBy(*columns)
        .agg(F.sum("copies").alias("copies"))
        .filter("copies != 0")
    )
