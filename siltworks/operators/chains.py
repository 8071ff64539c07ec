"""Traverse parent chains of arbitrary length using pointer jumping.

Each pass replaces a node's parent with its grandparent, so a chain of n nodes takes about log2(n) passes and is
never collected into a single task. Every pass is materialized to shared scratch storage, which truncates lineage
and tolerates executor loss.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltworks.operators.skew import join_per_key
from siltworks.session import fits_broadcast, materialize, materialize_with_metrics

_BROADCAST_JUMPS_PER_PASS = 7


def _choose_jumps_per_pass(links: DataFrame) -> int:
    """Return the number of jumps per pass. Extra jumps are cheap when the links fit within the broadcast threshold."""
    return _BROADCAST_JUMPS_PER_PASS if fits_broadcast(links) else 1


def sum_over_ancestors(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return each ``node`` with its ``root``, its ``depth`` and each measure summed over the node and its ancestors.

    ``parent`` must be null or another row's ``node``. All results are null for nodes whose chain reaches a cycle.
    """
    sum_cols = ["depth", *measures]
    # Sums in a cycle grow without bound. They are discarded, so use try_add to keep overflow from failing the job.
    sum_exprs = [
        f"if(above IS NULL, {name}, try_add({name}, above.{name})) AS {name}"
        for name in sum_cols
    ]
    # Each row covers the path segment from its node up to ``root``; ``parent`` is the first ancestor beyond it.
    state = materialize(
        nodes.selectExpr("node", "parent", "node AS root", "1L AS depth", *measures)
    )
    unfinished_count = None
    while unfinished_count != 0:
        segments = state.select(
            F.col("node").alias("parent"),
            F.struct("parent", "root", *sum_cols).alias("above"),
        )
        for _ in range(_choose_jumps_per_pass(segments)):
            state = join_per_key(state, segments, ["parent"], "left").selectExpr(
                "node",
                "above.parent AS parent",
                "coalesce(above.root, root) AS root",
                *sum_exprs,
            )
        state, metrics = materialize_with_metrics(state, unfinished=F.count("parent"))
        # Each pass resolves at least the shortest unfinished chain with a root. No progress means only cycles remain.
        if metrics["unfinished"] == unfinished_count:
            break
        unfinished_count = metrics["unfinished"]
    results = {
        "root": F.col("root"),
        "depth": F.col("depth") - 1,
        **{name: F.col(name) for name in measures},
    }
    return state.select(
        "node",
        *(
            F.when(F.isnull("parent"), value).alias(name)
            for name, value in results.items()
        ),
    )


def _propagate_distances(state: DataFrame, stride: int) -> tuple[DataFrame, int]:
    """Propagate distances to the ancestors reached in one pointer-jumping pass. Returns the new state and stride."""
    links = state.select(F.col("node").alias("parent"), F.col("parent").alias("onward"))
    num_jumps = _choose_jumps_per_pass(links)
    row_exprs = ["struct(node, parent, distance)"]
    for jump in range(1, num_jumps + 1):
        state = join_per_key(state, links, ["parent"], "left")
        state = state.withColumnsRenamed(
            {"parent": f"landing_{jump}", "onward": "parent"}
        )
        row_exprs.append(
            f"struct(landing_{jump} AS node, NULL AS parent, distance + {jump * stride} AS distance)"
        )
    next_state = (
        state.selectExpr(f"inline(array({', '.join(row_exprs)}))")
        .filter("node IS NOT NULL AND (parent IS NOT NULL OR distance IS NOT NULL)")
        .groupBy("node")
        .agg(F.max("parent").alias("parent"), F.min("distance").alias("distance"))
    )
    return next_state, stride * (num_jumps + 1)


def compute_distances_from_heads(nodes: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from a node marked ``is_head``, with its ``distance`` in hops.

    ``parent`` must be null or another row's ``node``. Traversal stops at a root or on completing a cycle.
    """
    # Invariant: ``distance`` is set for nodes fewer than ``stride`` hops from a head; ``parent`` is ``stride`` hops up.
    state = materialize(
        nodes.selectExpr("node", "parent", "if(is_head, 0L, NULL) AS distance")
    )
    stride = 1
    while True:
        state, stride = _propagate_distances(state, stride)
        state, metrics = materialize_with_metrics(
            state, still_walking=F.count_if(F.col("distance") == stride - 1)
        )
        if not metrics["still_walking"]:
            return state.filter("distance IS NOT NULL").select("node", "distance")
