"""Test sketches against exact results, and models against baselines on held-out data."""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from siltworks.operators.trades import event_seconds
from siltworks.plans import (
    lateness,
    lateness_sql,
    models,
    models_sql,
    trade_reports,
    trade_reports_sql,
)
from siltworks.sources.datasets import read_dataset, read_messages
from tests.comparing import connect_duckdb, collect_rows


@pytest.fixture(scope="module")
def larger_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(params=["larger_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = {
        row[:4]: row[4:]
        for row in connect_duckdb(data_dir)
        .execute(trade_reports_sql.EXACT_KEYS_PER_PARTITION_SQL)
        .fetchall()
    }
    estimates = {
        row[:4]: row[4:]
        for row in collect_rows(
            trade_reports.approx_keys_per_partition(spark, data_dir)
        )
    }
    assert estimates == {
        group: pytest.approx(counts, rel=0.05) for group, counts in exact.items()
    }


def test_empty_table_returns_grand_total_row(spark, awkward_dir):
    empty_df = read_dataset(spark, awkward_dir, "stored_trades").filter("false")
    assert collect_rows(trade_reports.estimate_distinct_counts(empty_df)) == [
        ("all", None, None, 0, 0, 0)
    ]


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    delays = dict(
        connect_duckdb(data_dir).execute(lateness_sql.SORTED_DELAYS_SQL).fetchall()
    )
    estimates = collect_rows(lateness.approx_delay_quantiles(spark, data_dir))
    assert {firm: count for firm, count, *_ in estimates} == {
        firm: len(values) for firm, values in delays.items()
    }
    for firm, count, *quantiles in estimates:
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(delays[firm], value) + 1,
                bisect_right(delays[firm], value) + 1,
            )
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.002 * count + 1
            )


def squared_error(rows: list[tuple]) -> float:
    return sum((actual - predicted) ** 2 for *_, actual, predicted in rows)


def collect_model_and_baseline_predictions(
    spark, job, baseline_sql: str, data_dir: str
) -> tuple[list[tuple], list[tuple]]:
    """Return model and baseline predictions, asserting that they cover the same examples and labels."""
    model_rows = collect_rows(job(spark, data_dir))
    baseline_rows = connect_duckdb(data_dir).execute(baseline_sql).fetchall()
    assert model_rows and sorted(row[:-1] for row in model_rows) == sorted(
        row[:-1] for row in baseline_rows
    )
    return model_rows, baseline_rows


@pytest.mark.parametrize("data", ["sample_dir", "larger_dir"])
def test_lateness_model_beats_per_firm_late_rate_baseline(spark, request, data):
    data_dir = request.getfixturevalue(data)
    model_rows, baseline_rows = collect_model_and_baseline_predictions(
        spark, models.late_trade_model, models_sql.FIRM_LATE_SHARE_SQL, data_dir
    )
    assert squared_error(model_rows) < squared_error(baseline_rows)


@pytest.mark.parametrize("data", ["sample_dir", "larger_dir"])
def test_forecast_beats_weekly_seasonal_naive_baseline(spark, request, data):
    data_dir = request.getfixturevalue(data)
    model_rows, baseline_rows = collect_model_and_baseline_predictions(
        spark, models.hourly_trade_forecast, models_sql.REPEATED_WEEK_SQL, data_dir
    )
    assert squared_error(model_rows) < 0.7 * squared_error(baseline_rows)
    assert sum(row[-1] for row in model_rows) == pytest.approx(
        sum(row[-2] for row in model_rows), rel=0.15
    )


def test_predictions_stay_in_range_on_edge_case_data(spark, awkward_dir):
    scores, _ = collect_model_and_baseline_predictions(
        spark, models.late_trade_model, models_sql.FIRM_LATE_SHARE_SQL, awkward_dir
    )
    forecasts, _ = collect_model_and_baseline_predictions(
        spark, models.hourly_trade_forecast, models_sql.REPEATED_WEEK_SQL, awkward_dir
    )
    assert all(0 <= row[-1] <= 1 for row in scores) and all(
        0 <= row[-1] < 1000 for row in forecasts
    )


def test_forecast_does_not_use_future_data(spark, sample_dir):
    trades_df = read_dataset(spark, sample_dir, "stored_trades")
    history_df = trades_df.filter(
        event_seconds() < int(models.FORECAST_FROM.timestamp())
    )
    with_future, without_future = (
        {
            row[:2]: row[-1]
            for row in collect_rows(
                models.forecast_week(input_df, models.FORECAST_FROM)
            )
        }
        for input_df in (trades_df, history_df)
    )
    assert with_future == pytest.approx(without_future)


def test_lateness_score_is_independent_of_arrival_time(spark, sample_dir):
    messages_df = read_messages(spark, sample_dir, "shard_trades")
    scores_df = models.score_late_trades(messages_df, models.SCORE_FROM).drop("is_late")
    delayed_df = messages_df.join(scores_df, "sequence_number", "left").withColumn(
        "arrived_at",
        F.expr(
            "if(late_probability IS NULL, arrived_at, arrived_at + INTERVAL 1 HOUR)"
        ),
    )
    rescored_df = models.score_late_trades(delayed_df, models.SCORE_FROM).drop(
        "is_late"
    )
    assert dict(collect_rows(rescored_df)) == pytest.approx(
        dict(collect_rows(scores_df))
    )
