"""Benchmark contamination detection using only DataFrame functions.

A *window* is a sequence of consecutive document words with the same length as a benchmark item. Words are lowercased
runs of letters and digits. Windows and items are represented as sets of shingles weighted by inverse document
frequency (IDF) across items, which down-weights shared question templates. A document contains an item if one of its
windows meets both conditions:

1. Its SimHash is within a Hamming radius of the item's. Multi-index hashing finds every such pair.
2. Its exact weighted Jaccard similarity to the item is at least the threshold.

Every position in every document is checked, but a window is only fingerprinted if it contains an *anchor*: one of the
highest-weighted shingles of an item of the same size. Enough anchors are selected that a window without any cannot
reach the threshold, so this pruning does not change the result. The corpus is scanned but never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siltworks.functions.planning import with_pushdown_barrier
from siltworks.llm.corpus import sanitize_text
from siltworks.llm.simhash import HammingIndex, simhash
from siltworks.operators.skew import join_per_key
from siltworks.session import materialize, materialize_with_metrics

_WEIGHT_SCALE = 1000


@dataclass(frozen=True)
class LeakSearchConfig:
    """Configuration for benchmark leak detection.

    A benchmark with more than ``broadcast_words`` words is searched in batches of that size, with one corpus scan per
    batch. An item with more than ``longest_item_words`` words is split into equal chunks, and a match on any chunk
    counts as a match on the item. With the default index, over 99% of windows with a similarity of 0.8 fall within the
    Hamming radius, and an exact copy always does.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    index: HammingIndex = HammingIndex()
    longest_item_words: int = 200
    broadcast_words: int = 2_000_000

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        if self.longest_item_words < 2 * self.shingle_words:
            raise ValueError("the pieces of a long item must be able to hold a shingle")


def _words(text: Column | str) -> Column:
    return F.regexp_extract_all(
        F.lower(sanitize_text(text)), F.lit(r"[\p{L}\p{N}]+"), 0
    )


def _shingle_hash_sql(position: str, config: LeakSearchConfig) -> str:
    """Return SQL that hashes the shingle starting at the zero-based ``position`` in ``words``."""
    return f"xxhash64({', '.join(f'words[{position} + {offset}]' for offset in range(config.shingle_words))})"


def _shingle_positions_sql(config: LeakSearchConfig) -> str:
    return f"sequence(0, size(words) - {config.shingle_words})"


def _hash_shingles(config: LeakSearchConfig) -> Column:
    return F.expr(
        f"transform({_shingle_positions_sql(config)}, p -> {_shingle_hash_sql('p', config)})"
    )


def _with_words(
    df: DataFrame, key: Column, text_col: str, config: LeakSearchConfig
) -> DataFrame:
    tokenized = df.select(key, with_pushdown_barrier(_words(text_col)).alias("words"))
    return tokenized.filter(F.size("words") >= config.shingle_words)


def _split_long_items(items: DataFrame, config: LeakSearchConfig) -> DataFrame:
    num_chunks = f"ceil(size(words) / {config.longest_item_words})"
    start, end = (
        f"int((piece + {offset}) * size(words) div {num_chunks})" for offset in (0, 1)
    )
    exploded = items.selectExpr("*", f"explode(sequence(0, {num_chunks} - 1)) AS piece")
    return exploded.selectExpr(
        "item_id", f"slice(words, {start} + 1, {end} - {start}) AS words"
    )


def _compute_idf(doc_freq: Column, num_items: int) -> Column:
    """Return the smoothed inverse document frequency, scaled and rounded to an integer."""
    return F.round(_WEIGHT_SCALE * (1 + F.ln((1 + num_items) / (1 + doc_freq)))).cast(
        "bigint"
    )


def _weight_item_shingles(
    benchmark: DataFrame, id_col: str, text_col: str, config: LeakSearchConfig
) -> tuple[DataFrame, int, int]:
    """Return one row per item and shingle with its IDF ``weight``, plus the total item and word counts."""
    tokenized = _split_long_items(
        _with_words(benchmark, F.col(id_col).alias("item_id"), text_col, config), config
    )
    items = tokenized.select(
        "item_id",
        F.size("words").alias("size"),
        _hash_shingles(config).alias("shingles"),
    ).distinct()
    items, totals = materialize_with_metrics(
        items, items=F.count("*"), words=F.zeroifnull(F.sum("size"))
    )
    shingle = F.explode(F.array_distinct("shingles")).alias("shingle")
    item_shingles = items.select(
        F.xxhash64(*items.columns).alias("item"), "item_id", "size", shingle
    )
    weights = materialize(
        item_shingles.groupBy("shingle").agg(
            _compute_idf(F.count("*"), totals["items"]).alias("weight")
        )
    )
    return (
        materialize(join_per_key(item_shingles, weights, ["shingle"])),
        totals["items"],
        totals["words"],
    )


def _select_anchor_shingles(
    item_shingles: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Return anchors as ``shingle`` and ``size``. An item's other shingles weigh too little to reach the threshold."""
    item_window = Window.partitionBy("item")
    cumulative_weight = F.sum("weight").over(item_window.orderBy("weight", "shingle"))
    is_anchor = (
        cumulative_weight / F.sum("weight").over(item_window) >= config.threshold
    )
    return (
        item_shingles.withColumn("is_anchor", is_anchor)
        .filter("is_anchor")
        .select("shingle", "size")
        .distinct()
    )


def _find_candidate_windows(
    docs: DataFrame, anchors: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Return the windows that contain an anchor for their size. A shorter document is treated as a single window."""
    positions = docs.selectExpr(
        "*", f"explode({_shingle_positions_sql(config)}) AS position"
    )
    hits = positions.withColumn(
        "shingle", F.expr(_shingle_hash_sql("position", config))
    ).join(F.broadcast(anchors), "shingle")
    context_start = F.greatest(
        F.col("position") + config.shingle_words - F.col("size"), F.lit(0)
    )
    contexts = hits.select(
        "id",
        "size",
        F.slice(
            "words",
            context_start + 1,
            F.col("position") + F.col("size") - context_start,
        ).alias("words"),
    )
    shingles_per_window = F.col("size") - config.shingle_words + 1
    return (
        contexts.select("id", "size", _hash_shingles(config).alias("around"))
        .withColumn(
            "start",
            F.explode(
                F.sequence(
                    F.lit(1),
                    F.greatest(F.size("around") - shingles_per_window + 1, F.lit(1)),
                )
            ),
        )
        .select(
            "id",
            "size",
            F.slice("around", "start", shingles_per_window).alias("shingles"),
        )
        .distinct()
    )


def _matches(
    docs: DataFrame,
    item_shingles: DataFrame,
    add_weights: Callable[[DataFrame], DataFrame],
    config: LeakSearchConfig,
) -> DataFrame:
    """Return ``id``, ``item_id`` and the highest ``similarity`` for a batch of items small enough to broadcast."""
    items = item_shingles.groupBy("item", "item_id", "size").agg(
        simhash("shingle", "weight").alias("indexed_fingerprint"),
        F.sum("weight").alias("item_weight"),
        F.collect_list(F.struct("shingle", "weight")).alias("item_shingles"),
    )
    items = materialize(items)
    windows = _find_candidate_windows(
        docs, _select_anchor_shingles(item_shingles, config), config
    )
    fingerprinted = (
        add_weights(
            windows.withColumn("shingle", F.explode(F.array_distinct("shingles")))
        )
        .groupBy(*windows.columns)
        .agg(
            simhash("shingle", "weight").alias("fingerprint"),
            F.sum("weight").alias("window_weight"),
        )
    )
    hamming_matches = config.index.within_radius(
        fingerprinted, items.select("item", "size", "indexed_fingerprint"), ["size"]
    )
    candidates = hamming_matches.distinct().join(
        F.broadcast(items.drop("size", "indexed_fingerprint")), "item"
    )
    shared_weight = F.expr(
        "aggregate(item_shingles, 0L, (s, x) -> s + if(array_contains(shingles, x.shingle), x.weight, 0))"
    )
    similarity = F.col("shared") / (
        F.col("item_weight") + F.col("window_weight") - F.col("shared")
    )
    best_matches = (
        candidates.withColumn("shared", shared_weight)
        .groupBy("id", "item_id")
        .agg(F.max(similarity).alias("similarity"))
    )
    return materialize(best_matches.filter(F.col("similarity") >= config.threshold))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Return one row per document id and matched item: the id, ``item_id`` and the best window's ``similarity``.

    Documents and items with fewer words than a shingle, including null and empty texts, are ignored. Duplicate rows
    count once in either input, null ids are treated like any other id, and the result is empty if either input is.
    Other columns are not read. The cost per document is linear in its length.
    """
    item_shingles, num_items, num_words = _weight_item_shingles(
        benchmark, item_id_col, item_text_col, config
    )
    tokenized = _with_words(docs, F.col(id_col).alias("id"), text_col, config)
    num_batches = max(1, -(-num_words // config.broadcast_words))
    weights = item_shingles.select("shingle", "weight").distinct()

    def add_weights(shingles: DataFrame) -> DataFrame:
        joined = join_per_key(
            shingles, weights, ["shingle"], "left", is_small=num_batches == 1
        )
        return joined.withColumn(
            "weight", F.coalesce("weight", _compute_idf(F.lit(1), max(num_items, 1)))
        )

    batches = (
        item_shingles.filter(F.pmod("item", F.lit(num_batches)) == batch_id)
        for batch_id in range(num_batches)
    )
    matches = reduce(
        DataFrame.union,
        (_matches(tokenized, batch, add_weights, config) for batch in batches),
    )
    return matches.groupBy(F.col("id").alias(id_col), "item_id").agg(
        F.max("similarity").alias("similarity")
    )


def summarise_contamination(
    docs: DataFrame, leaks: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Aggregate :func:`find_leaks` output to one row per row of ``docs``: its id, ``contaminated`` and ``n_items``.

    ``item_id`` and ``similarity`` describe the most similar item, with ties broken by the smallest id. Both are null
    for uncontaminated rows.
    """
    per_document = leaks.groupBy(id_col).agg(
        F.count("*").alias("n_items"),
        F.min_by("item_id", F.struct(-F.col("similarity"), "item_id")).alias("item_id"),
        F.max("similarity").alias("similarity"),
    )
    return join_per_key(
        docs.select(id_col),
        materialize(per_document),
        [id_col],
        "left",
        nulls_match=True,
    ).select(
        id_col,
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        "item_id",
        "similarity",
    )
