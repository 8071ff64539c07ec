"""Log and persist the start, progress and termination events of a streaming job."""

from __future__ import annotations

import json
import logging
import threading
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from siltworks.storage import Folder, escape_glob

log = logging.getLogger(__name__)

EVENT_SCHEMA = """
    job string, run_id string, event string, event_time timestamp, batch_id bigint, input_rows bigint,
    output_rows bigint, duration_ms bigint, allowed_ms bigint, newest_arrival_micros bigint,
    backlog_rows bigint, error string
"""

_INPUT_PREFIX = "input:"
_OUTPUT = "output"


def observe_input(
    messages_df: DataFrame, feed_label: str, arrival: str = "arrived_at"
) -> DataFrame:
    """Report each batch's message count and latest arrival time as observed metrics in the progress events."""
    max_arrival = F.unix_micros(F.max(arrival))
    return messages_df.observe(
        _INPUT_PREFIX + feed_label,
        F.count(F.lit(1)).alias("rows"),
        max_arrival.alias("newest"),
    )


def observe_output(df: DataFrame) -> DataFrame:
    """Report the number of rows each batch passes to the sink as an observed metric in the progress events."""
    return df.observe(_OUTPUT, F.count(F.lit(1)).alias("rows"))


def compute_offset_lag(end_offset: str | None, latest_offset: str | None) -> int | None:
    """Return the number of messages beyond a batch's end offset, or None if the source reports no topic offsets."""
    try:
        end_offsets = json.loads(end_offset)
        latest_offsets = json.loads(latest_offset)
        return sum(
            offset - end_offsets.get(topic, {}).get(partition, 0)
            for topic, partitions in latest_offsets.items()
            for partition, offset in partitions.items()
        )
    except (AttributeError, TypeError, ValueError):
        return None


class ProgressLog(StreamingQueryListener):
    """Logs the events of one run and writes each to a small JSON file. Must be registered before the query starts."""

    def __init__(
        self, folder: Folder, job_name: str, query_name: str, allowed_seconds: float
    ):
        self._folder = folder
        self._job_name = job_name
        self._query_name = query_name
        self._allowed_ms = int(allowed_seconds * 1000)
        self._run_id = None
        self.finished = threading.Event()

    def _store(self, file_suffix: str, event: str, event_time: str, **details) -> None:
        record = {
            "job": self._job_name,
            "run_id": str(self._run_id),
            "event": event,
            "event_time": event_time,
        }
        log.info("%s %s %s", self._job_name, event, details or self._run_id)
        self._folder.create_text(
            f"{self._run_id}-{file_suffix}.json", json.dumps({**record, **details})
        )

    def onQueryStarted(self, event) -> None:
        if event.name == self._query_name and self._run_id is None:
            self._run_id = event.runId
            self._store("started", "started", event.timestamp)

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if progress.runId != self._run_id or "addBatch" not in progress.durationMs:
            return
        if progress.batchDuration > self._allowed_ms:
            log_args = (
                self._job_name,
                progress.batchId,
                progress.batchDuration,
                self._allowed_ms,
            )
            log.warning(
                "%s is falling behind: batch %d took %d ms of its %d", *log_args
            )
        output_metrics = progress.observedMetrics.get(_OUTPUT)
        input_metrics = [
            row
            for name, row in progress.observedMetrics.items()
            if name.startswith(_INPUT_PREFIX)
        ]
        offset_lags = [
            compute_offset_lag(source.endOffset, source.latestOffset)
            for source in progress.sources
        ]
        self._store(
            f"batch-{progress.batchId}",
            "progress",
            progress.timestamp,
            batch_id=progress.batchId,
            input_rows=sum(row["rows"] for row in input_metrics),
            output_rows=output_metrics["rows"] if output_metrics else 0,
            duration_ms=progress.batchDuration,
            allowed_ms=self._allowed_ms,
            newest_arrival_micros=max(
                (row["newest"] for row in input_metrics if row["rows"]), default=None
            ),
            backlog_rows=None if None in offset_lags else sum(offset_lags),
        )

    def onQueryTerminated(self, event) -> None:
        if event.runId == self._run_id:
            try:
                now = datetime.now(timezone.utc).isoformat()
                self._store("terminated", "terminated", now, error=event.exception)
            finally:
                self.finished.set()


def read_events(spark: SparkSession, *progress_folders: str) -> DataFrame:
    """Read the stored events of one or more jobs."""
    return spark.read.schema(EVENT_SCHEMA).json(
        [escape_glob(folder) for folder in progress_folders]
    )
