"""Incremental sessionization in which arbitrarily late events can extend or merge sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siltworks.functions.times import floor_to
from siltworks.operators.ordered import preceding_rows


def pre_aggregate_events(
    events: DataFrame, key: str, time_col: str, gap_seconds: int
) -> DataFrame:
    """Aggregate each key's events into at most one interval per tumbling window of ``gap_seconds``.

    Events in the same window always share a session, and a hot key's output is bounded by its time span rather
    than its event count. Each interval has ``first`` and ``last`` (epoch seconds) and an ``events`` count.
    """
    return (
        events.groupBy(key, floor_to(F.col(time_col), gap_seconds).alias("slot"))
        .agg(
            F.min(time_col).alias("first"),
            F.max(time_col).alias("last"),
            F.count(F.lit(1)).alias("events"),
        )
        .drop("slot")
    )


def compute_session_changes(
    stored_sessions: DataFrame, new_intervals: DataFrame, key: str, gap_seconds: int
) -> DataFrame:
    """Compute the changes from merging new intervals into stored sessions, bridging gaps of up to ``gap_seconds``.

    Returns new and updated sessions, plus the stored sessions whose start time no longer begins a session,
    which are flagged as ``absorbed``.
    """
    intervals = stored_sessions.withColumn("is_new", F.lit(False)).unionByName(
        new_intervals.withColumn("is_new", F.lit(True))
    )
    key_window = Window.partitionBy(key).orderBy("first", "is_new")
    session_cutoff = F.max("last").over(preceding_rows(key_window)) + gap_seconds
    session_window = Window.partitionBy(key, "session_first")
    sessionized = (
        intervals.withColumn(
            "opens", F.coalesce(F.col("first") > session_cutoff, F.lit(True))
        )
        .withColumn(
            "session_first",
            F.max(F.when(F.col("opens"), F.col("first"))).over(key_window),
        )
        .withColumns(
            {
                "last": F.max("last").over(session_window),
                "events": F.sum("events").over(session_window),
                "touched": F.bool_or("is_new").over(session_window),
                "absorbed": ~F.col("is_new")
                & (F.col("first") != F.col("session_first")),
            }
        )
    )
    return sessionized.filter("touched AND (opens OR absorbed)").select(
        key, "first", "last", "events", "absorbed"
    )
