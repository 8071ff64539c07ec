"""Late-arriving trade metrics and their impact on data completeness, watermarks and partition writes."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siltworks.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    floor_to,
    hour_start,
)
from siltworks.operators.ordered import preceding_rows, compute_exact_quantiles
from siltworks.operators.skew import join_per_key
from siltworks.operators.trades import (
    parse_trades,
    parse_timestamped_trades,
    with_trade_partitions,
)
from siltworks.schemas import TRADE_PARTITIONS
from siltworks.session import materialize
from siltworks.sources.datasets import read_messages

CUTOFF_SECONDS = (
    SECONDS_PER_MINUTE,
    10 * SECONDS_PER_MINUTE,
    SECONDS_PER_HOUR,
    6 * SECONDS_PER_HOUR,
    SECONDS_PER_DAY,
)

_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
_QUANTILE_ACCURACY = 10_000


def _arrival_minute() -> Column:
    return floor_to(F.unix_seconds("arrived_at"), SECONDS_PER_MINUTE)


def delays_by_hour(messages: DataFrame) -> DataFrame:
    """Return trade counts by arrival delay bucket and the maximum delay for each event hour."""
    delay = F.col("delay_seconds")
    return (
        parse_timestamped_trades(messages)
        .groupBy(hour_start(F.col("event_seconds")).alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("trade_count"),
            F.count_if(delay < 0).alias("early"),
            F.count_if(delay.between(0, SECONDS_PER_MINUTE)).alias("within_minute"),
            F.count_if(delay.between(SECONDS_PER_MINUTE + 1, SECONDS_PER_HOUR)).alias(
                "within_hour"
            ),
            F.count_if(delay.between(SECONDS_PER_HOUR + 1, SECONDS_PER_DAY)).alias(
                "within_day"
            ),
            F.count_if(delay > SECONDS_PER_DAY).alias("later"),
            F.max(delay).alias("max_delay_seconds"),
        )
    )


def _compute_high_watermarks(arrivals: DataFrame) -> DataFrame:
    """Return the maximum event time seen before each arrival minute.

    The running maximum is computed within each day and then across days, so the unpartitioned window
    has only one row per day.
    """
    minute_maxima = (
        arrivals.groupBy("minute")
        .agg(F.max("event_seconds").alias("newest"))
        .withColumn("day", floor_to(F.col("minute"), SECONDS_PER_DAY))
    )
    daily_watermarks = (
        minute_maxima.groupBy("day")
        .agg(F.max("newest").alias("newest"))
        .select(
            "day",
            F.max("newest")
            .over(preceding_rows(Window.orderBy("day")))
            .alias("before_today"),
        )
    )
    intraday_watermark = F.max("newest").over(
        preceding_rows(Window.partitionBy("day").orderBy("minute"))
    )
    return minute_maxima.join(daily_watermarks, "day").select(
        "minute", F.greatest(intraday_watermark, "before_today").alias("high_mark")
    )


def compute_watermark_losses(
    messages: DataFrame, cutoffs: Sequence[int] = CUTOFF_SECONDS
) -> DataFrame:
    """Count dropped trades and affected event hours for each watermark delay, assuming one-minute micro-batches."""
    arrivals = materialize(
        parse_timestamped_trades(messages)
        .groupBy(_arrival_minute().alias("minute"), "event_seconds")
        .count()
    )
    event_time_lag = F.col("high_mark") - F.col("event_seconds")
    cutoff_by_column = {f"lost_{i}": cutoff for i, cutoff in enumerate(cutoffs)}
    cutoff_metrics = (
        F.struct(
            F.lit(cutoff).alias("cutoff_seconds"),
            F.zeroifnull(F.sum("count")).alias("trade_count"),
            F.zeroifnull(F.sum(name)).alias("lost_trades"),
            F.count(name).alias("affected_hours"),
        )
        for name, cutoff in cutoff_by_column.items()
    )
    return (
        join_per_key(
            arrivals, materialize(_compute_high_watermarks(arrivals)), ["minute"]
        )
        .groupBy(floor_to(F.col("event_seconds"), SECONDS_PER_HOUR))
        .agg(
            F.sum("count").alias("count"),
            *(
                F.sum(F.when(event_time_lag > cutoff, F.col("count"))).alias(name)
                for name, cutoff in cutoff_by_column.items()
            ),
        )
        .agg(F.array(*cutoff_metrics).alias("outcomes"))
        .select(F.inline("outcomes"))
    )


def compute_hourly_completeness(messages: DataFrame) -> DataFrame:
    """Return the exact times by which 50%, 99% and 100% of each event hour's distinct trades had first arrived."""
    first_arrivals = (
        parse_timestamped_trades(messages)
        .groupBy("tradeid", "event_seconds")
        .agg(F.min("arrived_at").alias("arrived_at"))
        .select(hour_start(F.col("event_seconds")).alias("hour_start"), "arrived_at")
    )
    quantiles = {
        "half_at": Fraction(1, 2),
        "nearly_at": Fraction(99, 100),
        "complete_at": Fraction(1),
    }
    arrival_quantiles = compute_exact_quantiles(
        first_arrivals, ["hour_start"], "arrived_at", _arrival_minute(), quantiles
    )
    return arrival_quantiles.withColumnRenamed("row_count", "trade_count")


def compute_batch_fanout(messages: DataFrame) -> DataFrame:
    """Count the total, single-row and new partitions written by each one-minute micro-batch.

    The only window runs after aggregation, on one row per partition and minute regardless of trade volume.
    """
    first_minute = F.min("minute_start").over(Window.partitionBy(*TRADE_PARTITIONS))
    return (
        with_trade_partitions(parse_trades(messages, ["timestamp"]))
        .groupBy(
            F.timestamp_seconds(_arrival_minute()).alias("minute_start"),
            *TRADE_PARTITIONS,
        )
        .count()
        .withColumn("is_new", F.col("minute_start") == first_minute)
        .groupBy("minute_start")
        .agg(
            F.sum("count").alias("trade_count"),
            F.count(F.lit(1)).alias("partition_count"),
            F.count_if(F.col("count") == 1).alias("single_row_partitions"),
            F.count_if("is_new").alias("new_partitions"),
        )
    )


def estimate_delay_quantiles(messages: DataFrame) -> DataFrame:
    """Estimate each firm's p50, p90 and p99 delays using mergeable sketches with at most 0.01% rank error."""
    estimates = F.percentile_approx(
        "delay_seconds", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        parse_timestamped_trades(messages, ["traderfirm"])
        .groupBy("traderfirm")
        .agg(F.count(F.lit(1)).alias("trade_count"), estimates.alias("estimates"))
        .select(
            "traderfirm",
            "trade_count",
            *(F.col("estimates")[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trade arrival delays by event hour for the recorded stream."""
    return delays_by_hour(read_messages(spark, data_dir, "shard_trades"))


def lateness_cutoff_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many recorded trades a downstream stream would drop under five watermark delays."""
    return compute_watermark_losses(read_messages(spark, data_dir, "shard_trades"))


def event_hour_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each event hour of the recorded stream reached 50%, 99% and 100% completeness."""
    return compute_hourly_completeness(read_messages(spark, data_dir, "shard_trades"))


def minute_batch_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many partitions each one-minute micro-batch of the recorded stream writes to."""
    return compute_batch_fanout(read_messages(spark, data_dir, "shard_trades"))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the approximate median, 90th and 99th percentile of each firm's arrival delays."""
    return estimate_delay_quantiles(read_messages(spark, data_dir, "shard_trades"))
