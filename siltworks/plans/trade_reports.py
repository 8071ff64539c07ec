"""Duplicate key, price and distinct count reports on stored trades. All input columns are strings."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.functions.times import hour_start, week_start
from siltworks.operators.ordered import compute_exact_quantiles
from siltworks.operators.rollups import with_grand_total
from siltworks.operators.skew import join_per_key
from siltworks.operators.trades import (
    filter_priced_trades,
    trade_key,
    with_trade_partitions,
)
from siltworks.schemas import TRADE_COLUMNS, TRADE_PARTITIONS
from siltworks.session import materialize
from siltworks.sources.datasets import read_dataset

# A HyperLogLog (HLL) sketch with 2^14 buckets has a standard error of about 0.8%.
_SKETCH_BITS = 14
# Prices have four decimal places, so each bucket holds at most one million distinct prices.
_PRICE_BUCKET_SIZE = 100


def find_duplicate_keys(trades: DataFrame) -> DataFrame:
    """Return duplicate record keys, flagging a key as ``conflicting`` if its rows are not all identical."""
    return (
        trades.dropna(subset=["tradeid", "timestamp"])
        .groupBy(*TRADE_COLUMNS)
        .count()
        .groupBy(trade_key().alias("record_key"))
        .agg(
            F.sum("count").alias("row_count"), F.count(F.lit(1)).alias("version_count")
        )
        .filter("row_count > 1")
        .withColumn("conflicting", F.col("version_count") > 1)
    )


def compute_price_bars(trades: DataFrame) -> DataFrame:
    """Compute hourly OHLC bars per symbol, with volume and volume-weighted average price (VWAP)."""
    sort_key = F.struct("event_seconds", "tradeid", "price")
    vwap = F.sum(F.col("price") * F.col("quantity")).cast("double") / F.sum("quantity")
    low, high = F.min("price"), F.max("price")
    return (
        filter_priced_trades(trades)
        .groupBy("symbol", hour_start(F.col("event_seconds")).alias("hour_start"))
        .agg(
            F.min(sort_key)["price"].alias("open_price"),
            high.alias("high_price"),
            low.alias("low_price"),
            F.max(sort_key)["price"].alias("close_price"),
            F.count(F.lit(1)).alias("trade_count"),
            F.sum("quantity").alias("volume"),
            # Clamp to [low, high], since floating-point error can push the VWAP slightly out of range.
            F.least(F.greatest(vwap, low.cast("double")), high.cast("double")).alias(
                "average_price"
            ),
        )
    )


def find_price_outliers(trades: DataFrame, factor: int = 3) -> DataFrame:
    """Return trades priced above ``median * factor`` or below ``median / factor``.

    Uses the exact lower median price per symbol and week.
    """
    priced_df = filter_priced_trades(trades).withColumn(
        "week_start", week_start(F.col("event_seconds"))
    )
    keys = ["symbol", "week_start"]
    bucket = F.floor(F.col("price").cast("bigint") / _PRICE_BUCKET_SIZE)
    medians = materialize(
        compute_exact_quantiles(
            priced_df, keys, "price", bucket, {"median_price": Fraction(1, 2)}
        )
    )
    price = F.col("price")
    median = F.col("median_price")
    return (
        join_per_key(priced_df, medians, keys)
        .filter((price > median * factor) | (price * factor < median))
        .select(
            "tradeid",
            *keys,
            F.timestamp_seconds("event_seconds").alias("traded_at"),
            price,
            median,
        )
    )


def estimate_distinct_counts(trades: DataFrame) -> DataFrame:
    """Count rows and estimate distinct record keys and traders per partition, per day and overall.

    HLL sketches are built once per partition, then merged for the higher rollup levels.
    """

    def build_hll_sketch(column: Column) -> Column:
        # Hash first so that empty strings are counted; the sketch would otherwise ignore them.
        return F.hll_sketch_agg(
            F.when(column.isNotNull(), F.xxhash64(column)), _SKETCH_BITS
        )

    level = (
        F.when(F.grouping("day") == 1, "all")
        .when(F.grouping("hour") == 1, "day")
        .otherwise("hour")
    )
    estimates = (
        with_trade_partitions(trades)
        .groupBy(*TRADE_PARTITIONS)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            build_hll_sketch(trade_key()).alias("keys"),
            build_hll_sketch(F.col("tradername")).alias("traders"),
        )
        .rollup(*TRADE_PARTITIONS)
        .agg(
            level.alias("level"),
            F.sum("rows").alias("row_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
                for name in ("keys", "traders")
            ),
        )
    )
    return with_grand_total(estimates, TRADE_PARTITIONS)


def record_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate record keys in the stored trades, distinguishing redeliveries from conflicting versions."""
    return find_duplicate_keys(read_dataset(spark, data_dir, "stored_trades"))


def trade_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly OHLC bars for the stored trades."""
    return compute_price_bars(read_dataset(spark, data_dir, "stored_trades"))


def trade_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored trades whose price is likely a data entry error."""
    return find_price_outliers(read_dataset(spark, data_dir, "stored_trades"))


def approx_keys_per_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct record keys and traders in the stored trades per partition, per day and overall."""
    return estimate_distinct_counts(read_dataset(spark, data_dir, "stored_trades"))
