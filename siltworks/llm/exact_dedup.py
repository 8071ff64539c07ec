"""Sort-based exact deduplication using only DataFrame functions.

1. Range-partition the normalised texts on sampled boundaries, so that ranges have roughly equal row counts.
2. Sort each range with Spark's external sort, which makes duplicates adjacent, with the preferred row first.
3. Compare each row byte for byte with the previous one to find where each run of duplicates starts. Equality never
   relies on a hash.

The texts are shuffled once. The range key includes a hash of the row id, so a heavily duplicated text is spread over
several ranges. Its runs, one per range, are then merged by comparing the full content of their first rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siltworks.session import materialize, get_shuffle_partitions

_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
_RANGES_PER_TASK = 8
_SAMPLED_ROWS_PER_RANGE = 16

# The range key has a fixed width to keep boundaries small regardless of text length. It consists of a content prefix,
# a checksum of the full content and a hash of the id. Keys of identical texts differ only in the id hash.
_PREFIX_BYTES = 12
_HASH_BYTES = 4
_CONTENT_KEY_BYTES = _PREFIX_BYTES + _HASH_BYTES
_RANGE_KEY_BYTES = _CONTENT_KEY_BYTES + _HASH_BYTES


def remove_whitespace(text: Column | str) -> Column:
    """Remove all spaces, tabs, line breaks and form feeds from the text."""
    return F.regexp_replace(text, _WHITESPACE_PATTERN, "")


def _build_range_key(content: Column, row_id: Column) -> Column:
    def hash_to_bytes(hash_value: Column) -> Column:
        return F.unhex(
            F.lpad(
                F.hex(F.pmod(hash_value, F.lit(256**_HASH_BYTES))), 2 * _HASH_BYTES, "0"
            )
        )

    return F.concat(
        F.rpad(content, _PREFIX_BYTES, F.lit(b"\0")),
        hash_to_bytes(F.crc32(content)),
        hash_to_bytes(F.hash(row_id)),
    )


def _sample_range_boundaries(
    df: DataFrame, range_key: Column, ranges: int
) -> list[bytes]:
    """Return up to ``ranges - 1`` boundary keys in ascending order. Only the sampled rows are normalised."""
    fraction = min(1.0, ranges * _SAMPLED_ROWS_PER_RANGE / max(df.count(), 1))
    keys = sorted(
        bytes(row[0]) for row in df.sample(fraction, seed=0).select(range_key).collect()
    )
    return sorted({keys[len(keys) * i // ranges] for i in range(1, ranges) if keys})


def _with_range(df: DataFrame, boundaries: list[bytes]) -> DataFrame:
    """Add ``range`` by binary search, and ``is_cut``: whether a boundary may separate the row from a duplicate."""
    steps = [1 << bit for bit in reversed(range(max(len(boundaries), 1).bit_length()))]
    # Range n lies between entries n and n + 1. Every key sorts before the padding, as UTF-8 never starts with 0xFF.
    table = F.lit(
        (bytes(_RANGE_KEY_BYTES) + b"".join(boundaries)).ljust(
            (2 * steps[0] + 1) * _RANGE_KEY_BYTES, b"\xff"
        )
    )

    def get_boundary(index: Column, width: int = _RANGE_KEY_BYTES) -> Column:
        return F.substring(table, index * _RANGE_KEY_BYTES + 1, width)

    def advance_search(index: Column, step: Column) -> Column:
        return F.when(
            get_boundary(index + step) <= F.col("place"), index + step
        ).otherwise(index)

    ranged_rows = df.withColumn(
        "range", F.aggregate(F.lit(steps), F.lit(0), advance_search)
    )
    boundary_keys = (
        get_boundary(F.col("range") + offset, _CONTENT_KEY_BYTES) for offset in (0, 1)
    )
    return ranged_rows.withColumn(
        "is_cut", F.substring("place", 1, _CONTENT_KEY_BYTES).isin(*boundary_keys)
    ).drop("place")


def _find_duplicate_runs(ranged_rows: DataFrame) -> DataFrame:
    """Sort each range and annotate every row with the first id and size of its ``run`` of identical texts.

    Content is retained only on the first row of a run that may continue in another range.
    """
    content_window = Window.partitionBy("range").orderBy(
        "content", "demerit", F.asc_nulls_last("id")
    )
    starts_run = ~F.col("content").eqNullSafe(F.lag("content").over(content_window))
    flagged = ranged_rows.withColumns(
        {"position": F.row_number().over(content_window), "starts_run": starts_run}
    )
    pruned = flagged.withColumns(
        {
            "text_sha256": F.sha2("content", 256),
            "content": F.when(F.col("starts_run") & F.col("is_cut"), F.col("content")),
        }
    )
    cumulative_window = (
        Window.partitionBy("range")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    run_window = Window.partitionBy("range", "run").orderBy("position")
    full_run_window = run_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        pruned.withColumn("run", F.count_if("starts_run").over(cumulative_window))
        .withColumns(
            {
                "keep_id": F.first("id").over(full_run_window),
                "group_size": F.count("*").over(full_run_window),
            }
        )
        .drop("position", "is_cut")
    )


def _merge_boundary_runs(runs: DataFrame) -> DataFrame:
    """Compute the overall kept id and group size for runs that may cross a range boundary.

    There are about two such runs per range, regardless of input size.
    """
    rank_window = Window.partitionBy("content").orderBy(
        "demerit", F.asc_nulls_last("id"), "range"
    )
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return runs.filter(F.col("content").isNotNull()).select(
        "range",
        "run",
        F.first("id").over(group_window).alias("joined_keep_id"),
        F.sum("group_size").over(group_window).alias("joined_size"),
        (F.row_number().over(rank_window) == 1).alias("is_best_run"),
    )


def find_exact_duplicates(
    docs: DataFrame,
    content: Column | str = "text",
    *,
    merit: Column | None = None,
    id_col: str = "doc_id",
    ranges: int | None = None,
) -> DataFrame:
    """Return one dedup decision per row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Rows are duplicates if ``content``, the normalised text, is byte-identical; null is treated as empty. Each group
    keeps the row with the highest ``merit`` (a numeric score; null is treated as 0), with ties broken by the smallest
    id, nulls last. Exactly one row per group is ``kept``, even if entire rows are duplicated. Empty input gives an
    empty result, and other columns are not read. ``ranges`` defaults to eight per shuffle partition and does not
    affect the result.
    """
    normalised = F.coalesce(content, F.lit("")).cast("binary")
    ranges = ranges or _RANGES_PER_TASK * get_shuffle_partitions(docs.sparkSession)
    boundaries = _sample_range_boundaries(
        docs, _build_range_key(normalised, F.col(id_col)), ranges
    )
    negated_merit = F.lit(0) if merit is None else -F.zeroifnull(merit)
    rows = docs.select(
        F.col(id_col).alias("id"),
        normalised.alias("content"),
        negated_merit.alias("demerit"),
    )
    runs = materialize(
        _find_duplicate_runs(
            _with_range(
                rows.withColumn(
                    "place", _build_range_key(F.col("content"), F.col("id"))
                ),
                boundaries,
            )
        )
    )
    is_merged = F.col("joined_size").isNotNull()
    return runs.join(
        F.broadcast(_merge_boundary_runs(runs)), ["range", "run"], "left"
    ).select(
        F.col("id").alias(id_col),
        F.when(is_merged, F.col("joined_keep_id"))
        .otherwise(F.col("keep_id"))
        .alias("keep_id"),
        F.coalesce("joined_size", "group_size").alias("group_size"),
        (F.col("starts_run") & (~is_merged | F.col("is_best_run"))).alias("kept"),
        "text_sha256",
    )


def find_duplicates_ignoring_whitespace(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Run :func:`find_exact_duplicates` ignoring whitespace. Keep the longest text, which retains the most spacing."""
    return find_exact_duplicates(
        docs, remove_whitespace(text_col), merit=F.length(text_col), id_col=id_col
    )
