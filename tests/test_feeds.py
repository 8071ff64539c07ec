"""Tests for starting offsets and streaming sources using fake connectors. Hosts and messages are synthetic."""

from __future__ import annotations

import json
from datetime import timedelta

import pytest
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

from siltworks.sources.feeds import KafkaTopic, get_offsets_for_timestamp
from siltworks.streaming.progress import compute_offset_lag
from tests.helpers import START, LandingZone, trade


def make_fake_connector(
    name: str, schema_ddl: str, metadata_values: tuple
) -> type[DataSource]:
    """Build a data source with a connector's schema that emits one trade with the reader options as its description."""

    class FakeStreamReader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            self.payload = json.dumps(
                {"tradeId": "1", "description": json.dumps(dict(options))}
            ).encode()

        def initialOffset(self):
            return {"sent": 0}

        def read(self, start):
            return iter([] if start["sent"] else [(self.payload, *metadata_values)]), {
                "sent": 1
            }

        def readBetweenOffsets(self, start, end):
            return self.read(start)[0]

    class FakeConnector(DataSource):
        @classmethod
        def name(cls):
            return name

        def schema(self):
            return schema_ddl

        def simpleStreamReader(self, schema):
            return FakeStreamReader(self.options)

    return FakeConnector


def test_partition_without_messages_since_timestamp_starts_at_end_offset(
    spark, tmp_path
):
    landing = LandingZone(tmp_path / "landing", topic=True)
    landing.deliver(*map(trade, "0123"))
    assert get_offsets_for_timestamp(
        spark.read.parquet(landing.path), START + timedelta(seconds=3)
    ) == {0: 3, 1: 3}


def test_lag_is_computed_from_topic_offsets():
    assert compute_offset_lag('{"t": {"0": 10}}', '{"t": {"0": 15, "1": 2}}') == 7
    assert compute_offset_lag('{"logOffset": 3}', '{"logOffset": 4}') is None
    assert compute_offset_lag('{"logOffset": 3}', None) is None


def test_topic_label_distinguishes_clusters():
    assert KafkaTopic("a:9092", "trades").label != KafkaTopic("b:9092", "trades").label
    assert (
        KafkaTopic("a:9092,b:9092", "trades").label
        == KafkaTopic("b:9092, a:9092", "trades").label
    )
    assert (
        KafkaTopic("a:9092", "trades", cluster="east").label
        == KafkaTopic("b:9092", "trades", cluster="east").label
    )
