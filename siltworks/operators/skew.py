"""Per-key operations that handle data skew caused by hot keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltworks.session import fits_broadcast, get_shuffle_partitions

HOT_KEY_ROWS_SETTING = "spark.siltworks.hotKeyRows"

_DEFAULT_HOT_KEY_ROWS = 100_000
_SIGHTINGS_OF_A_HOT_KEY = 200
_HOTTEST_KEYS = 4096
_SALTS_PER_TASK = 4

HotKeys = Callable[[], Column | None]


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to the ``order_by`` columns.

    Partial aggregation reduces the data to one candidate per key and task before the shuffle.
    """
    value_columns = [column for column in rows.columns if column not in keys]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_latest")
    )
    return latest.selectExpr(
        *(f"`{name}`" if name in keys else f"_latest.`{name}`" for name in rows.columns)
    )


def hot_key_test(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching keys with too many rows for one task, or None if there are none.

    Counts are estimated from a sample of the key columns. The predicate only affects partitioning, never
    results: an undetected hot key is processed normally. Only the top few thousand keys are included,
    since no key beyond those can hold a significant share of the rows.
    """
    row_threshold = int(
        rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS))
    )
    sample_fraction = min(1.0, _SIGHTINGS_OF_A_HOT_KEY / row_threshold)
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    top_keys = (
        rows.selectExpr(f"{key_hash} AS key_hash")
        .sample(sample_fraction, seed=0)
        .groupBy("key_hash")
        .count()
        .filter(F.col("count") >= row_threshold * sample_fraction)
        .orderBy(F.desc("count"))
        .take(_HOTTEST_KEYS)
    )
    return (
        F.expr(f"{key_hash} IN ({', '.join(f'{row.key_hash}L' for row in top_keys)})")
        if top_keys
        else None
    )


def lazy_hot_keys(rows: Callable[[], DataFrame], keys: Sequence[str]) -> HotKeys:
    """Return a lazy, memoized :func:`hot_key_test` to share across joins on the same rows."""
    return cache(lambda: hot_key_test(rows(), keys))


def _deterministic_row_id(rows: DataFrame) -> Column:
    """Return a number for salting that varies across duplicate rows and is stable across task retries.

    Random values can change on retry, so this uses the partition ID plus the Parquet row index, if available.
    """
    try:
        row_id = F.spark_partition_id() + F.zeroifnull(
            rows.metadataColumn("_metadata")["row_index"]
        )
        rows.select(row_id)
    except AnalysisException:
        row_id = F.spark_partition_id()
    return row_id


def _salt_hot_keys(
    rows: DataFrame, lookup_df: DataFrame, is_hot: Column
) -> tuple[DataFrame, DataFrame]:
    """Salt the rows of each hot key and replicate its lookup row once per salt value."""
    num_salts = _SALTS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    salt = F.when(
        is_hot, (_deterministic_row_id(rows) % num_salts).cast("int")
    ).otherwise(0)
    exploded_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    return rows.withColumn("_salt", salt), lookup_df.withColumn("_salt", exploded_salts)


def join_per_key(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
    is_small: bool | None = None,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key. ``how`` is inner, left, left_semi or left_anti.

    ``lookup_df`` is broadcast if ``is_small``, which defaults to checking the session's broadcast threshold. Otherwise
    a sort-merge join is used, with hot keys salted. ``rows`` is never broadcast: duplicate rows compress so well that
    its on-disk size is an unreliable estimate. The join keys must have the same types on both sides.
    """
    if fits_broadcast(lookup_df) if is_small is None else is_small:
        strategy = "broadcast"
    else:
        strategy = "merge"
        if (is_hot := hot_keys() if hot_keys else hot_key_test(rows, keys)) is not None:
            rows, lookup_df = _salt_hot_keys(rows, lookup_df, is_hot)
            keys = [*keys, "_salt"]
    key_aliases = {key: f"_their_{key}" for key in keys}
    condition = " AND ".join(
        f"`{key}` {'<=>' if nulls_match else '='} `{alias}`"
        for key, alias in key_aliases.items()
    )
    joined = rows.join(
        lookup_df.withColumnsRenamed(key_aliases).hint(strategy), F.expr(condition), how
    )
    return joined.drop("_salt", *key_aliases.values())
