"""Order-dependent calculations that avoid sorting all rows of a key in a single task.

A window partitioned by key shuffles all of that key's rows to one task. These functions split the sort range into
bounded blocks, process the blocks in parallel, and combine the results using one summary row per block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from siltworks.operators.skew import hot_key_test
from siltworks.session import materialize

_BLOCK_BITS = 22


def preceding_rows(window: WindowSpec) -> WindowSpec:
    """Restrict the window frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _sum_preceding(value: str | Column, window: WindowSpec) -> Column:
    return F.zeroifnull(F.sum(value).over(preceding_rows(window)))


def with_running_count_and_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    counted: Column,
    ahead: Column,
) -> DataFrame:
    """Add ``running_count`` (cumulative count of ``counted`` rows) and ``next`` (lead of ``ahead``) per key.

    Non-skewed keys use a plain window. Hot keys are also partitioned by ``block``, which must be non-decreasing
    in the sort order and should cover a bounded number of rows per key. Keys and ``ahead`` must not be null.
    """
    df = df.withColumns({"_counted": counted.cast("bigint"), "_ahead": ahead})

    def apply_window(subset_df: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*partition_keys).orderBy(*order_by)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        columns = {
            "running_count": F.sum("_counted").over(running_window),
            "next": F.lead("_ahead").over(window),
        }
        return subset_df.withColumns(columns).drop("_counted", "_ahead")

    is_hot = hot_key_test(df, keys)
    if is_hot is None:
        return apply_window(df, keys)

    hot_df = df.filter(is_hot).withColumn("_block", block)
    block_keys = [*keys, "_block"]
    key_window = Window.partitionBy(*keys).orderBy("_block")
    block_summaries = (
        hot_df.groupBy(*block_keys)
        .agg(
            F.sum("_counted").alias("total"),
            F.min_by("_ahead", F.struct(*order_by)).alias("opening"),
        )
        .select(
            *block_keys,
            _sum_preceding("total", key_window).alias("_before"),
            F.lead("opening").over(key_window).alias("_after"),
        )
    )
    hot_result = apply_window(
        hot_df.join(block_summaries, block_keys), block_keys
    ).withColumns(
        {
            "running_count": F.col("running_count") + F.col("_before"),
            "next": F.coalesce("next", "_after"),
        }
    )
    return apply_window(df.filter(~is_hot), keys).unionByName(
        hot_result.drop("_block", "_before", "_after")
    )


def find_sequence_gaps(df: DataFrame, keys: Sequence[str], seq_col: str) -> DataFrame:
    """Return the rows that follow a gap in ``seq_col`` within each key, with the prior value as ``previous``.

    Sequence numbers must be unique per key.
    """
    with_blocks = df.withColumn("_block", F.shiftright(seq_col, _BLOCK_BITS))
    within_blocks = with_blocks.withColumn(
        "previous",
        F.lag(seq_col).over(Window.partitionBy(*keys, "_block").orderBy(seq_col)),
    )
    block_boundaries = (
        with_blocks.groupBy(*keys, "_block")
        .agg(
            F.min_by(F.struct(*df.columns), seq_col).alias("opening"),
            F.max(seq_col).alias("last"),
        )
        .withColumn(
            "previous", F.lag("last").over(Window.partitionBy(*keys).orderBy("_block"))
        )
        .select("opening.*", "previous")
    )
    return (
        within_blocks.drop("_block")
        .unionByName(block_boundaries)
        .filter(F.col("previous") + 1 < F.col(seq_col))
    )


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    block: Column,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return each key's ``row_count`` n and, for each named quantile q, the exact value at rank ``ceil(q * n)``.

    A histogram over ``block``, which buckets the values, locates the block containing each rank. Only the
    distinct values in those blocks are then sorted. Keys and values must not be null.
    """
    value_counts = materialize(
        df.groupBy(*keys, value_col).count().withColumn("_block", block)
    )
    key_window = Window.partitionBy(*keys)
    ranks = {
        name: F.expr(f"(row_count * {q.numerator} - 1) div {q.denominator} + 1")
        for name, q in quantiles.items()
    }

    def contains_rank(rank: Column) -> Column:
        return rank.between(F.col("_before") + 1, F.col("_before") + F.col("count"))

    quantile_blocks = (
        value_counts.groupBy(*keys, "_block")
        .agg(F.sum("count").alias("count"))
        .withColumn("_before", _sum_preceding("count", key_window.orderBy("_block")))
        .withColumn("row_count", F.sum("count").over(key_window))
        .filter(F.array_max(F.array(*map(contains_rank, ranks.values()))))
        .drop("count")
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(value_col)
    return (
        value_counts.join(quantile_blocks, [*keys, "_block"])
        .withColumn("_before", F.col("_before") + _sum_preceding("count", block_window))
        .groupBy(*keys, "row_count")
        .agg(
            *(
                F.max(F.when(contains_rank(rank), F.col(value_col))).alias(name)
                for name, rank in ranks.items()
            )
        )
    )


def find_peak_overlap(
    ranges: DataFrame, keys: Sequence[str], lower_col: str, upper_col: str
) -> DataFrame:
    """Return each key's maximum number of overlapping integer ranges (``peak``) and the first ``point`` reaching it.

    Both bounds are inclusive. A sweep line over the endpoints is aggregated hierarchically, 22 bits per level:
    each block is reduced to its net change in overlap and its peak overlap, which is all the next level needs.
    """
    endpoints = F.array(
        F.struct(
            F.col(lower_col).alias("point"),
            F.lit(1).alias("peak"),
            F.lit(1).alias("net"),
        ),
        F.struct(
            F.col(upper_col).alias("point"),
            F.lit(0).alias("peak"),
            F.lit(-1).alias("net"),
        ),
    )
    block_summaries = (
        ranges.select(*keys, F.inline(endpoints))
        .groupBy(*keys, "point")
        .agg(F.sum("peak").alias("peak"), F.sum("net").alias("net"))
    )
    for block in (
        F.shiftright("point", _BLOCK_BITS),
        F.shiftright("point", 2 * _BLOCK_BITS),
        F.lit(0),
    ):
        block_window = Window.partitionBy(*keys, "_block").orderBy("point")
        block_summaries = (
            block_summaries.withColumn("_block", block)
            .withColumn("peak", F.col("peak") + _sum_preceding("net", block_window))
            .groupBy(*keys, "_block")
            .agg(
                F.min_by("point", F.struct(-F.col("peak"), "point")).alias("point"),
                F.max("peak").alias("peak"),
                F.sum("net").alias("net"),
            )
        )
    return block_summaries.select(*keys, "peak", "point")
