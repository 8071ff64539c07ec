"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neither step increases the edge count, a
node's neighbours are aggregated rather than collected, and the number of steps is logarithmic in the graph size.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltworks.operators.skew import join_per_key
from siltworks.session import materialize_with_metrics


def _find_min_neighbours(edges: DataFrame, key_alias: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(key_alias)).agg(
        F.min("low").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    joined = join_per_key(edges, _find_min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = join_per_key(edges, _find_min_neighbours(edges, "high"), ["high"])
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return joined.select(high.alias("high"), F.col("least").alias("low"))


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, dict]:
    """Deduplicate and materialize the edges, returning them with convergence metrics.

    Steps can only decrease endpoint IDs, so the edge count and endpoint sum stay the same only if no edge changed.
    """
    endpoint_sum = F.col("high").cast("decimal(20,0)") + F.col("low")
    return materialize_with_metrics(
        edges.distinct(), edges=F.count(F.lit(1)), ends=F.sum(endpoint_sum)
    )


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each integer ``node`` to its ``component``, identified by the smallest node ID in that component.

    The smallest node of each component is omitted from the result.
    """
    oriented = edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges, metrics = _materialize_edges(oriented.filter("high > low"))
    steps = cycle((_small_star, _large_star))
    unchanged_steps = 0
    while unchanged_steps < 2 and metrics["edges"]:
        edges, new_metrics = _materialize_edges(next(steps)(edges))
        unchanged_steps = unchanged_steps + 1 if new_metrics == metrics else 0
        metrics = new_metrics
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
