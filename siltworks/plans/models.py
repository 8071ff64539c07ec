"""Lightweight capacity planning models, each fitted in a single pass using only aggregations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siltworks.functions.times import (
    SECONDS_PER_HOUR,
    SECONDS_PER_WEEK,
    utc,
    utc_date,
    utc_hour,
)
from siltworks.operators.skew import join_per_key
from siltworks.operators.trades import event_seconds, parse_timestamped_trades
from siltworks.plans.commit_reports import ADDED, deduplicate_entries, read_commits
from siltworks.session import materialize
from siltworks.sources.datasets import read_dataset, read_messages
from siltworks.tables import TARGET_FILE_BYTES

SCORE_FROM = utc(2024, 3, 1)
FORECAST_FROM = utc(2024, 2, 19)
LATE_AFTER_SECONDS = 60

_HOURS_PER_WEEK = SECONDS_PER_WEEK // SECONDS_PER_HOUR
# Prior weights: the trades needed for a firm's, or a firm-hour's, late rate to outweigh its parent level's rate.
_FIRM_PRIOR_TRADES = 2
_HOUR_PRIOR_TRADES = 100
# Exponential decay factor: a week's forecast weight relative to the following week.
_WEEKLY_DECAY = 0.9
# Hourly trade volume at which a slot's own history and that of similar hours are weighted equally.
_SLOT_PRIOR_TRADES = 100
_SATURDAY = 5


def _smoothed_mean(
    total: Column, sample_size: Column, prior: Column, prior_weight: int
) -> Column:
    """Return the mean ``total / sample_size``, shrunk towards ``prior`` with ``prior_weight`` pseudo-observations."""
    return (total + prior * prior_weight) / (sample_size + prior_weight)


def score_late_trades(messages: DataFrame, score_from: datetime) -> DataFrame:
    """Train on trades before ``score_from`` and predict the late-arrival probability of each remaining trade.

    The probability is the late rate for the trade's firm and hour of day, shrunk towards the firm's rate,
    which is in turn shrunk towards the global rate. An unseen firm or hour falls back to its parent level.
    """
    trades = materialize(
        parse_timestamped_trades(messages, ["traderfirm"]).select(
            "sequence_number",
            "traderfirm",
            utc_hour(F.col("event_seconds")).alias("hour"),
            (F.col("delay_seconds") > LATE_AFTER_SECONDS).alias("is_late"),
            (F.timestamp_seconds("event_seconds") >= F.lit(score_from)).alias(
                "is_scored"
            ),
        )
    )
    training = trades.filter(~F.col("is_scored"))
    global_rate = training.agg(
        F.coalesce(F.avg(F.col("is_late").cast("int")), F.lit(0.5))
    ).scalar()
    firm_window = Window.partitionBy("traderfirm")
    firm_rate = _smoothed_mean(
        F.sum("late").over(firm_window),
        F.sum("trades").over(firm_window),
        F.col("overall"),
        _FIRM_PRIOR_TRADES,
    )
    hourly_rate = _smoothed_mean(
        F.col("late"), F.col("trades"), F.col("firm_share"), _HOUR_PRIOR_TRADES
    )
    rates_by_firm = (
        training.groupBy("traderfirm", "hour")
        .agg(F.count_if("is_late").alias("late"), F.count(F.lit(1)).alias("trades"))
        .withColumn("overall", global_rate)
        .withColumn("firm_share", firm_rate)
        .groupBy("traderfirm", "firm_share")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour", hourly_rate))).alias(
                "hour_shares"
            )
        )
    )
    probability = F.coalesce(
        F.try_element_at("hour_shares", "hour"), "firm_share", global_rate
    )
    return join_per_key(
        trades.filter("is_scored"), materialize(rates_by_firm), ["traderfirm"], "left"
    ).select("sequence_number", "is_late", probability.alias("late_probability"))


def fit_file_sizes(
    commits: DataFrame, entries: DataFrame, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Fit a linear regression of file size on row count per table and estimate rows per file at ``target_bytes``."""
    added_files = deduplicate_entries(
        entries, "record_count", "file_size_in_bytes", statuses=[ADDED]
    )
    file_size = F.col("file_size_in_bytes")
    row_count = F.col("record_count")
    slope = F.col("bytes_per_row")
    return (
        join_per_key(
            added_files, commits.select("snapshot_id", "table_name"), ["snapshot_id"]
        )
        .groupBy("table_name")
        .agg(
            F.count(F.lit(1)).alias("file_count"),
            F.regr_slope(file_size, row_count).alias("bytes_per_row"),
            F.regr_intercept(file_size, row_count).alias("intercept_bytes"),
            F.when(
                F.min(file_size) < F.max(file_size), F.regr_r2(file_size, row_count)
            ).alias("r_squared"),
            (F.min(row_count) < F.max(row_count)).alias("has_spread"),
        )
        .filter("has_spread")
        .drop("has_spread")
        .withColumn(
            "rows_for_target",
            F.when(slope > 0, (target_bytes - F.col("intercept_bytes")) / slope),
        )
    )


def _compute_seasonal_baseline(history: DataFrame) -> DataFrame:
    """Compute the weighted ``mean`` trade count per symbol and ``slot`` (hour of the week) over past weeks.

    A week's weight decays with age and scales with volume, so outlier old timestamps and weeks before
    the feed started have a negligible effect.
    """
    history = history.withColumn("age", F.floor((-1 - F.col("slot")) / _HOURS_PER_WEEK))
    weight = F.sum(F.pow(_WEEKLY_DECAY, "age") * F.col("count"))
    weekly_weights = history.groupBy("age").agg(weight.alias("weight"))
    return (
        join_per_key(history, materialize(weekly_weights), ["age"])
        .groupBy("symbol", F.pmod("slot", F.lit(_HOURS_PER_WEEK)).alias("slot"))
        .agg(F.sum(F.col("weight") * F.col("count")).alias("weighted"))
        .select(
            "symbol",
            "slot",
            F.try_divide("weighted", history.agg(weight).scalar()).alias("mean"),
        )
    )


def forecast_week(trades: DataFrame, start: datetime) -> DataFrame:
    """Return forecast and actual hourly trade counts per symbol for the 168 hours from ``start``.

    The forecast is the symbol's seasonal baseline for that hour of the week. Low counts are noisy, so they are shrunk
    towards the symbol's mean for that hour of day across all weekdays, or across both weekend days. The model is
    fitted only on trades before ``start``.
    """
    start_seconds = int(start.timestamp())
    hourly_counts = materialize(
        trades.select(
            "symbol",
            F.floor((event_seconds() - start_seconds) / SECONDS_PER_HOUR).alias("slot"),
        )
        .filter(F.isnotnull("symbol") & (F.col("slot") < _HOURS_PER_WEEK))
        .groupBy("symbol", "slot")
        .count()
    )
    history = hourly_counts.filter("slot < 0")
    actuals = hourly_counts.filter("slot >= 0")
    slots = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(_HOURS_PER_WEEK - 1)))
    slot_start = F.col("slot") * SECONDS_PER_HOUR + start_seconds
    pooling_window = Window.partitionBy(
        "symbol", utc_hour(slot_start), F.weekday(utc_date(slot_start)) >= _SATURDAY
    )
    slot_mean = F.zeroifnull("mean")
    pooled_mean = F.avg(slot_mean).over(pooling_window)
    return (
        history.select("symbol")
        .distinct()
        .withColumn("slot", slots)
        .join(_compute_seasonal_baseline(history), ["symbol", "slot"], "left")
        .join(actuals, ["symbol", "slot"], "left")
        .select(
            "symbol",
            F.timestamp_seconds(slot_start).alias("hour_start"),
            F.zeroifnull("count").alias("actual_trades"),
            _smoothed_mean(
                slot_mean * pooled_mean, pooled_mean, pooled_mean, _SLOT_PRIOR_TRADES
            ).alias("forecast_trades"),
        )
    )


def late_trade_model(
    spark: SparkSession, data_dir: str, score_from: datetime = SCORE_FROM
) -> DataFrame:
    """Predict the probability that each recorded trade from ``score_from`` onwards arrives over a minute late."""
    return score_late_trades(read_messages(spark, data_dir, "shard_trades"), score_from)


def file_size_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each table's bytes per row from the files added by its commits."""
    return fit_file_sizes(*read_commits(spark, data_dir))


def hourly_trade_forecast(
    spark: SparkSession, data_dir: str, start: datetime = FORECAST_FROM
) -> DataFrame:
    """Forecast a week of hourly trade counts per symbol, for sizing shards and partitions."""
    return forecast_week(read_dataset(spark, data_dir, "stored_trades"), start)
