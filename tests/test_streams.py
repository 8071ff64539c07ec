"""Tests for restarts, failures and micro-batch boundaries. All messages, valid or malformed, are synthetic."""

from __future__ import annotations

import logging
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from siltworks.plans.entry_tables import load_entries
from siltworks.plans.order_history import get_current_lines
from siltworks.schemas import STATEMENT_SCHEMA, TRADE_COLUMNS
from siltworks.sources.datasets import dataset_path, read_dataset, stream_parquet
from siltworks.sources.feeds import RecordedShards, RecordedTopic
from siltworks.streaming import (
    ledger,
    orders,
    trade_views,
    upserts,
)
from siltworks.streaming.job import StreamJob
from siltworks.tables import update_where
from tests.comparing import row_multiset, collect_rows
from tests.helpers import (
    START,
    LandingZone,
    make_cdc_envelope,
    files_by_partition,
    inject_concurrent_write,
    physical_plan,
    trade,
)


class MicroBatchDatasets:
    """Edge-case datasets, each split into three files and streamed one file per micro-batch."""

    def __init__(self, spark, data_dir: str, folder: Path):
        self.spark = spark
        self.data_dir = data_dir
        self._folder = folder

    def _split(self, name: str) -> str:
        arrow_table = pq.read_table(dataset_path(self.data_dir, name))
        (self._folder / name).mkdir()
        for part in range(3):
            pq.write_table(
                arrow_table.take(list(range(part, len(arrow_table), 3))),
                self._folder / name / f"{part}.parquet",
            )
        return str(self._folder / name)

    def whole(self, name: str):
        return read_dataset(self.spark, self.data_dir, name)

    def shards(self, name: str) -> RecordedShards:
        return RecordedShards(self._split(name), files_per_batch=1)

    def topic(self, name: str) -> RecordedTopic:
        return RecordedTopic(self._split(name), files_per_batch=1)

    def statements(self):
        return stream_parquet(
            self.spark,
            self._split("entry_statements"),
            STATEMENT_SCHEMA,
            files_per_batch=1,
        )


def make_shard_job_builder(build_job, dataset_name: str):
    return lambda warehouse, datasets: build_job(
        warehouse, datasets.shards(dataset_name), "result"
    )


def build_match_feeds_job(warehouse, datasets: MicroBatchDatasets) -> StreamJob:
    return trade_views.match_trade_feeds(
        warehouse,
        datasets.shards("shard_trades"),
        datasets.topic("topic_trades"),
        "result",
    )


def build_apply_changes_job(warehouse, datasets: MicroBatchDatasets) -> StreamJob:
    full_load_df = get_current_lines(
        datasets.whole("change_file_rows").filter("op IS NULL")
    )
    return upserts.apply_changes(
        warehouse, datasets.shards("shard_changes"), "result", full_load_df
    )


def build_merge_statements_job(warehouse, datasets: MicroBatchDatasets) -> StreamJob:
    load_entries(warehouse, datasets.whole("entries"), "result")
    return upserts.merge_statements(warehouse, datasets.statements(), "result")


@pytest.fixture
def landing(spark, tmp_path) -> LandingZone:
    return LandingZone(tmp_path / "landing")


def test_trade_deduplication_and_merge_grouping_share_one_shuffle(
    warehouse, landing, monkeypatch
):
    plans = []

    def capture_merge_plan(table, source, rule, *args, **kwargs):
        plans.append(physical_plan(source.groupBy(*rule.keys).count()))

    monkeypatch.setattr(trade_views, "merge_into", capture_merge_plan)
    landing.deliver(trade("1"))
    landing.deliver(trade("1"))
    trade_views.load_distinct_trades(
        warehouse, RecordedShards(landing.path), "trades"
    ).drain()
    (plan,) = plans
    assert plan.count("Exchange") == 1 and "trade_date" not in plan


@pytest.mark.usefixtures("as_if_large")
def test_trades_with_null_or_empty_fields_are_deduplicated_and_partitioned_correctly(
    warehouse, landing
):
    edge_cases = [
        {"tradeId": "1"},
        {"tradeId": "1", "symbol": ""},
        trade("1", timestamp="soon"),
        trade("1"),
        trade("1", 3600),
    ]
    job = trade_views.load_distinct_trades(
        warehouse, RecordedShards(landing.path, files_per_batch=1), "trades"
    )
    landing.deliver(*edge_cases, *edge_cases, {"tradeId": None}, None)
    landing.deliver(*edge_cases, trade("1", price=None), "")
    trades_df = job.drain().read()
    assert set(row_multiset(trades_df.select(*TRADE_COLUMNS)).values()) == {1}
    rows_per_partition = row_multiset(
        trades_df.selectExpr("string(trade_date)", "hour")
    )
    assert rows_per_partition == Counter(
        {(None, None): 3, ("2024-02-26", 8): 2, ("2024-02-26", 9): 1}
    )


def test_late_trade_merges_two_sessions(warehouse, landing):
    def drain_and_collect_sessions() -> list[tuple]:
        base_time = START.replace(tzinfo=None)
        rows = collect_rows(
            job.drain().read().select("session_start", "session_end", "trade_count")
        )
        return sorted(
            ((start - base_time).total_seconds(), (end - base_time).total_seconds(), n)
            for start, end, n in rows
        )

    landing.deliver(trade("a", 0), trade("b", 600), trade("c", 901))
    job = trade_views.keep_trader_sessions(
        warehouse, RecordedShards(landing.path), "sessions"
    )
    assert drain_and_collect_sessions() == [(0, 0, 1), (600, 600, 1), (901, 901, 1)]
    landing.deliver(trade("between", 300), trade("before", -1))
    assert drain_and_collect_sessions() == [(-1, 600, 4), (901, 901, 1)]


def test_stale_cdc_event_does_not_overwrite_or_reinsert_line(warehouse, landing):
    landing.deliver(
        make_cdc_envelope("update", 1, 30, QUANTITY=5),
        make_cdc_envelope("delete", 2, 30),
        make_cdc_envelope("insert", 3, 0, ORDER_DATE="2023-05-01"),
    )
    job = upserts.apply_changes(warehouse, RecordedShards(landing.path), "lines")
    january_files = files_by_partition(job.drain())["2024", "1"]
    landing.deliver(
        make_cdc_envelope("update", 1, 10, QUANTITY=1),
        make_cdc_envelope("insert", 2, 10),
        make_cdc_envelope("update", 3, 10, ORDER_DATE="2023-06-01"),
    )
    assert sorted(
        collect_rows(job.drain().read().select("line_id", "quantity", "month"))
    ) == [(1, 5, "1"), (3, None, "6")]
    files = files_by_partition(job.table)
    assert (
        set(files) == {("2024", "1"), ("2023", "6")}
        and files["2024", "1"] == january_files
    )


def test_compacted_ledger_ignores_stale_events_and_retracts_previous_values(
    warehouse, landing, monkeypatch
):
    monkeypatch.setattr(ledger, "FOLD_ABOVE_WRITES", 1)
    landing.deliver(
        make_cdc_envelope("insert", 1, 0, QUANTITY=1),
        make_cdc_envelope("insert", 2, 0, QUANTITY=2),
    )
    landing.deliver(
        make_cdc_envelope("update", 1, 20, QUANTITY=10),
        make_cdc_envelope("delete", 2, 20),
    )
    landing.deliver(
        make_cdc_envelope("update", 1, 30, QUANTITY=7, ORDER_DATE=None),
        make_cdc_envelope("update", 2, 10, QUANTITY=5),
    )
    job = upserts.keep_monthly_quantities(
        warehouse, RecordedShards(landing.path, files_per_batch=1), "totals"
    )
    assert collect_rows(job.drain().read()) == [(None, None, 1, 7)]
    assert warehouse.table("totals.versions").read().count() == 2


def test_orders_reflect_header_and_line_changes(warehouse, landing):
    def make_header_event(
        operation: str, order_id: int, offset_seconds: int, carrier=None
    ) -> dict:
        event = make_cdc_envelope(
            operation, 1, offset_seconds, ORDER_ID=order_id, CARRIER=carrier
        )
        return event | {"metadata": event["metadata"] | {"table-name": "ORDER_HEAD"}}

    def process_events(*events: dict) -> list[tuple]:
        landing.deliver(*events)
        return sorted(
            collect_rows(
                orders.keep_whole_orders(warehouse, RecordedShards(landing.path), "o")
                .drain()
                .read()
            )
        )

    line_events = [
        make_cdc_envelope("insert", 1, 0, QUANTITY=5),
        make_cdc_envelope("insert", 2, 0, ORDER_ID=2),
    ]
    assert process_events(
        *line_events,
        make_header_event("insert", 2, 5, "Cart"),
        make_header_event("insert", 3, 0, 17),
    ) == [
        (1, "lines_only", None, 1, 5),
        (2, "both", "Cart", 1, 0),
        (3, "head_only", None, 0, 0),
    ]
    line_update = make_cdc_envelope("update", 1, 9, ORDER_ID=2, QUANTITY=7)
    assert process_events(
        line_update,
        make_header_event("update", 2, 1, "Older"),
        make_header_event("delete", 3, 9),
    ) == [(2, "both", "Cart", 2, 7)]
    assert process_events(make_header_event("delete", 2, 20, "Cart")) == [
        (2, "lines_only", None, 2, 7)
    ]


def test_micro_batch_is_retried_after_write_conflict(warehouse, landing):
    landing.deliver(trade("1"))
    job = trade_views.keep_hourly_volume(
        warehouse, RecordedShards(landing.path), "volume"
    )
    job.drain()
    landing.deliver(trade("2"))
    inject_concurrent_write(
        job.table, lambda: update_where(warehouse.table("volume"), {"volume": "-1"})
    )
    assert collect_rows(job.drain().read().select("trade_count", "volume")) == [(2, 20)]
    assert job.table.state().version == 3


def test_update_with_unchanged_values_does_not_rewrite_files(warehouse, landing):
    landing.deliver(make_cdc_envelope("insert", 1, 0, QUANTITY=5))
    job = upserts.apply_changes(warehouse, RecordedShards(landing.path), "lines")
    files_before = files_by_partition(job.drain())
    landing.deliver(make_cdc_envelope("update", 1, 10, QUANTITY=5))
    assert files_by_partition(job.drain()) == files_before
