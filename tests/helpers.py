"""Helpers for building small test inputs and inspecting table storage."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siltworks.functions.times import utc
from siltworks.schemas import SHARD_SCHEMA, TOPIC_SCHEMA
from siltworks.tables import Table, layout

START = utc(2024, 2, 26, 8)
START_SECONDS = int(START.timestamp())


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def write_parquet(path: Path, schema: str, rows: Iterable[Sequence], **options) -> None:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, arrow_schema), path, **options)


def as_payload(message: dict | str | bytes | None) -> bytes | None:
    text = json.dumps(message) if isinstance(message, dict) else message
    return text.encode() if isinstance(text, str) else text


def trade(trade_id: str, seconds_after_start: int = 0, **fields) -> dict:
    """Build a synthetic trade message."""
    defaults = {
        "symbol": "ZAAA",
        "quantity": "10",
        "price": "2.50",
        "traderName": "Ona",
        "traderFirm": "Firm",
    }
    return {
        "tradeId": trade_id,
        "timestamp": START_SECONDS + seconds_after_start,
        **defaults,
        **fields,
    }


def make_cdc_envelope(operation: str, line_id: int, second: int, **fields) -> dict:
    """Build a synthetic CDC event for an order line, timestamped at the given second of a fixed minute."""
    metadata = {
        "timestamp": f"2024-02-26T08:00:{second:02d}.000000Z",
        "operation": operation,
        "schema-name": "depot",
        "table-name": "ORDER_LINE",
    }
    return {
        "data": {
            "LINE_ID": line_id,
            "ORDER_ID": 1,
            "ORDER_DATE": "2024-01-15",
            **fields,
        },
        "metadata": metadata,
    }


class LandingZone:
    """A source directory for a recorded feed. Each ``deliver`` call adds one Parquet file."""

    def __init__(self, folder: Path, topic: bool = False):
        folder.mkdir(parents=True)
        self.path = str(folder)
        self._topic = topic
        self._sent = 0

    def deliver(self, *messages: dict | str | bytes | None) -> None:
        rows = []
        for offset, message in enumerate(messages, self._sent):
            arrived_at = START + timedelta(seconds=offset)
            payload = as_payload(message)
            metadata = (
                (offset % 2, arrived_at, None) if self._topic else ("key", arrived_at)
            )
            rows.append((offset, *metadata, payload))
        staging_path = Path(self.path) / f".{self._sent}"
        write_parquet(staging_path, TOPIC_SCHEMA if self._topic else SHARD_SCHEMA, rows)
        staging_path.rename(staging_path.with_name(f"{self._sent:06d}.parquet"))
        self._sent += len(messages)


def inject_concurrent_write(
    table: Table, concurrent_write: Callable[[], object]
) -> Table:
    """Patch this table handle to run ``concurrent_write`` just before it publishes its next write."""

    def patched_publish(*args, **kwargs):
        del table.publish
        concurrent_write()
        return table.publish(*args, **kwargs)

    table.publish = patched_publish
    return table


def local(location: str) -> Path:
    return Path(location.removeprefix("file:"))


def files_by_partition(table: Table) -> dict[tuple, set[Path]]:
    """Return the live data files of each partition."""
    files: dict[tuple, set[Path]] = {}
    for folder in table.state().folders:
        files.setdefault(layout.parse_partition_values(folder), set()).update(
            local(table.data_path(folder)).glob("*.parquet")
        )
    return files


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
