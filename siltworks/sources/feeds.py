"""Streaming message sources. Live and recorded feeds share an interface, so jobs can use them interchangeably.

A sharded stream yields ``sequence_number, partition_key, arrived_at, payload``; a topic yields
``msg_offset, msg_partition, arrived_at, msg_key, payload``. Live feeds require their Spark connector on the
classpath. The starting position applies only to a job's first run; later runs resume from the checkpoint.
"""

from __future__ import annotations

import json
import zlib
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from typing import Any, ClassVar, Protocol, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.functions.times import utc
from siltworks.schemas import SHARD_SCHEMA, TOPIC_SCHEMA
from siltworks.sources.datasets import as_messages, dataset_path, stream_parquet
from siltworks.storage import Folder, escape_glob

# Starting positions supported by the Kinesis and Kafka connectors, respectively.
TRIM_HORIZON = "TRIM_HORIZON"
LATEST_RECORD = "LATEST"
EARLIEST, LATEST = "earliest", "latest"

_SEQUENCE_NUMBER_DIGITS = 129

StartingOffsets = str | Mapping[int, int]


class Feed(Protocol):
    @property
    def label(self) -> str:
        """The identifier for this feed in job and checkpoint names."""

    def read(self, spark: SparkSession, job_dir: str) -> DataFrame:
        """Return the messages as a streaming DataFrame. ``job_dir`` may be used to persist the starting position."""


@dataclass(frozen=True)
class KinesisStream:
    """A live Kinesis stream. ``options`` are passed to the connector and override the derived options."""

    stream: str
    region: str
    position: str = TRIM_HORIZON
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kinesis"

    @property
    def label(self) -> str:
        return f"kinesis-{self.region}-{self.stream}"

    def reader_options(self) -> dict[str, str]:
        return {
            "streamName": self.stream,
            "startingposition": self.position,
            "endpointUrl": f"https://kinesis.{self.region}.amazonaws.com",
            **self.options,
        }

    def read(self, spark: SparkSession, job_dir: str) -> DataFrame:
        records = (
            spark.readStream.format(self.connector)
            .options(**self.reader_options())
            .load()
        )
        return records.select(
            # Kinesis sequence numbers overflow every numeric type, so zero-pad them to sort correctly as strings.
            F.lpad("sequenceNumber", _SEQUENCE_NUMBER_DIGITS, "0").alias(
                "sequence_number"
            ),
            F.col("partitionKey").alias("partition_key"),
            F.col("approximateArrivalTimestamp").alias("arrived_at"),
            F.col("data").alias("payload"),
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A live Kafka topic, read from ``earliest``, ``latest`` or per-partition offsets.

    Topics with the same name on different clusters get separate checkpoints. A cluster is identified by its broker
    list, so set ``cluster`` to a stable name if that list may change.
    """

    brokers: str
    topic: str
    offsets: StartingOffsets = EARLIEST
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"
    cluster: str | None = None

    @property
    def label(self) -> str:
        brokers = ",".join(sorted(self.brokers.replace(" ", "").split(",")))
        return f"kafka-{self.cluster or f'{zlib.crc32(brokers.encode()):08x}'}-{self.topic}"

    def reader_options(self) -> dict[str, str]:
        offsets = (
            self.offsets
            if isinstance(self.offsets, str)
            else json.dumps({self.topic: dict(self.offsets)})
        )
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.topic,
            "startingOffsets": offsets,
            **self.options,
        }

    def read(self, spark: SparkSession, job_dir: str) -> DataFrame:
        # minPartitions lets the connector split a hot topic partition across multiple tasks.
        reader = spark.readStream.format(self.connector).option(
            "minPartitions", spark.sparkContext.defaultParallelism
        )
        records = reader.options(**self.reader_options()).load()
        return records.select(
            F.col("offset").alias("msg_offset"),
            F.col("partition").alias("msg_partition"),
            F.col("timestamp").alias("arrived_at"),
            F.col("key").alias("msg_key"),
            F.col("value").alias("payload"),
        )


class RecordedFeed(ABC):
    """A feed backed by a Parquet file or by a directory that receives new files over time."""

    kind: ClassVar[str]
    schema: ClassVar[str]
    path: str
    files_per_batch: int | None

    @classmethod
    def of(cls, data_dir: str, dataset: str, *args) -> Self:
        """Create a feed from the named dataset in ``data_dir``."""
        return cls(dataset_path(data_dir, dataset), *args)

    @property
    def label(self) -> str:
        name = str(self.path).rstrip("/").rpartition("/")[2]
        return f"{self.kind}-{name.removesuffix('.parquet')}"

    def read(self, spark: SparkSession, job_dir: str) -> DataFrame:
        records = stream_parquet(spark, self.path, self.schema, self.files_per_batch)
        return as_messages(records.filter(self._past_start(spark, job_dir)))

    def deliveries(self, spark: SparkSession, job_dir: str) -> DataFrame:
        """Count ``messages`` at or after the job's starting position by file modification time (``delivered_at``)."""
        return (
            self._recorded(spark)
            .filter(self._past_start(spark, job_dir))
            .groupBy(F.col("_metadata.file_modification_time").alias("delivered_at"))
            .agg(F.count(F.lit(1)).alias("messages"))
        )

    def _recorded(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(escape_glob(str(self.path)))

    def _past_start(self, spark: SparkSession, job_dir: str) -> Column:
        """Return a predicate for messages at or after the starting position, which is persisted on the first run."""
        folder = Folder(spark, job_dir)
        state_file = f"start-{self.label}.json"
        if not folder.exists(state_file):
            folder.create_text(state_file, json.dumps(self._resolve_start(spark)))
        start = json.loads(folder.read_text(state_file))
        return F.lit(True) if start is None else self._is_at_or_past(start)

    @abstractmethod
    def _resolve_start(self, spark: SparkSession) -> Any:
        """Resolve the requested start to a fixed position, or None to read from the beginning."""

    @abstractmethod
    def _is_at_or_past(self, start: Any) -> Column:
        """Return a predicate for messages at or after a position from :meth:`_resolve_start`."""


@dataclass(frozen=True)
class RecordedShards(RecordedFeed):
    """A recorded sharded stream, read from ``TRIM_HORIZON``, ``LATEST`` or a timestamp.

    Sequence numbers are monotonic only within a shard, so arrival time is used as the stream-wide position.
    """

    kind = "shards"
    schema = SHARD_SCHEMA

    path: str
    position: str | datetime = TRIM_HORIZON
    files_per_batch: int | None = None

    def _resolve_start(self, spark: SparkSession) -> int | None:
        if isinstance(self.position, datetime):
            return (self.position - utc(1970, 1, 1)) // timedelta(microseconds=1)
        if self.position.upper() == TRIM_HORIZON:
            return None
        if self.position.upper() == LATEST_RECORD:
            return (
                self._recorded(spark)
                .agg(F.unix_micros(F.max("arrived_at")) + 1)
                .first()[0]
            )
        raise ValueError(f"unknown starting position: {self.position}")

    def _is_at_or_past(self, start: int) -> Column:
        return F.col("arrived_at") >= F.timestamp_micros(F.lit(start))


@dataclass(frozen=True)
class RecordedTopic(RecordedFeed):
    """A recorded topic, read like a live one. Partitions without a starting offset are read from the beginning."""

    kind = "topic"
    schema = TOPIC_SCHEMA

    path: str
    offsets: StartingOffsets = EARLIEST
    files_per_batch: int | None = None

    def _resolve_start(self, spark: SparkSession) -> dict[int, int] | None:
        if not isinstance(self.offsets, str):
            return dict(self.offsets)
        if self.offsets.lower() == EARLIEST:
            return None
        if self.offsets.lower() == LATEST:
            return get_offsets_for_timestamp(self._recorded(spark), None)
        raise ValueError(f"unknown starting offsets: {self.offsets}")

    def _is_at_or_past(self, start: dict[str, int]) -> Column:
        offsets_by_partition = F.from_json(
            F.lit(json.dumps(start)), "map<string,bigint>"
        )
        start_offset = F.try_element_at(
            offsets_by_partition, F.col("msg_partition").cast("string")
        )
        return F.coalesce(F.col("msg_offset") >= start_offset, F.lit(True))


def get_offsets_for_timestamp(
    messages: DataFrame, timestamp: datetime | None
) -> dict[int, int]:
    """Return each topic partition's earliest offset with an arrival time at or after ``timestamp``.

    Falls back to the partition's end offset (last offset + 1) if no message qualifies or ``timestamp`` is None.
    """
    is_at_or_after = F.col("arrived_at") >= F.lit(timestamp).cast("timestamp")
    start_offset = F.coalesce(
        F.min(F.when(is_at_or_after, F.col("msg_offset"))), F.max("msg_offset") + 1
    )
    return dict(messages.groupBy("msg_partition").agg(start_offset).collect())
