"""Shared streaming job infrastructure: checkpoints per job and table, triggers and progress reporting."""

from __future__ import annotations

import logging
import re
import threading
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from siltworks.sources.feeds import Feed
from siltworks.storage import Folder
from siltworks.streaming.progress import (
    ProgressLog,
    observe_input,
    observe_output,
    read_events,
)
from siltworks.tables import Batch, Table, Warehouse, Write, with_retries
from siltworks.tables.compaction import AutoCompactor

log = logging.getLogger(__name__)

ONE_MINUTE = 60.0
MAX_SMALL_FILES = 60

_QUERY_ID_PROPERTY = "sql.streaming.queryId"
_LAST_EVENT_TIMEOUT_SECONDS = 60

StoreBatch = Callable[[DataFrame, Batch], Write | None]


class JobLocation:
    """A job's target table and its checkpoint and progress directories in the warehouse."""

    def __init__(
        self, warehouse: Warehouse, table_name: str, job_type: str, *feeds: Feed
    ):
        self.name = re.sub(
            r"[^A-Za-z0-9_.-]",
            "_",
            ".".join([job_type, *(feed.label for feed in feeds)]),
        )
        self.feeds = feeds
        self.table = warehouse.table(table_name)
        self.folder = f"{warehouse.jobs_folder(table_name)}/{self.name}"
        self.checkpoint = f"{self.folder}/checkpoint"
        self.progress = f"{self.folder}/progress"

    def read(self, feed: Feed) -> DataFrame:
        """Read a feed's messages, collecting input metrics for the job's progress events."""
        return observe_input(feed.read(self.table.spark, self.folder), feed.label)


@dataclass(frozen=True, eq=False)
class StreamJob:
    """A restartable job definition: a streaming DataFrame and its batch writer.

    Attributes:
        store: writes one micro-batch under the given :class:`Batch`, returning None if it was already committed.
            If None, batches go to Spark's built-in sink for a catalog table.
        interval_seconds: the trigger interval; 0 starts each batch as soon as the previous one ends.
            A warning is logged when a batch exceeds this interval, or one minute if it is 0.
        most_small_files: the small file count above which a warehouse table partition is compacted between batches.
    """

    site: JobLocation
    rows: DataFrame
    store: StoreBatch | None
    output_mode: str = "append"
    interval_seconds: float = ONE_MINUTE
    most_small_files: int = MAX_SMALL_FILES

    @property
    def table(self) -> Table:
        return self.site.table

    def events(self) -> DataFrame:
        """Return the start, progress and termination events of all runs so far."""
        return read_events(self.table.spark, self.site.progress)

    def run(self) -> Table:
        """Run until the job is stopped or fails."""
        return self.start().wait()

    def drain(self) -> Table:
        """Process all currently available data, then stop."""
        return self.start(drain=True).wait()

    def start(self, drain: bool = False) -> RunningJob:
        """Start in the background, resuming from the checkpoint if there is one."""
        spark, job_location = self.table.spark, self.site
        query_name = (
            f"{job_location.name}.{zlib.crc32(job_location.folder.encode()):08x}"
        )
        trigger = (
            {"availableNow": True}
            if drain
            else {"processingTime": f"{self.interval_seconds} seconds"}
        )
        writer = (
            observe_output(self.rows)
            .writeStream.queryName(query_name)
            .outputMode(self.output_mode)
            .option("checkpointLocation", job_location.checkpoint)
            .trigger(**trigger)
        )
        log.info(
            "%s streams %s, with its checkpoint in %s",
            job_location.name,
            self.rows.schema.simpleString(),
            job_location.checkpoint,
        )
        spark.conf.set("spark.sql.streaming.metricsEnabled", "true")
        listener = ProgressLog(
            Folder(spark, job_location.progress),
            job_location.name,
            query_name,
            self.interval_seconds or ONE_MINUTE,
        )
        spark.streams.addListener(listener)
        compactor = (
            AutoCompactor(self.table, self.most_small_files)
            if isinstance(self.table, Table)
            else None
        )
        write_batch = partial(self._store_batch, compactor)
        try:
            query = (
                writer.foreachBatch(write_batch).start()
                if self.store
                else self.table.start_appending(writer)
            )
            return RunningJob(self.table, query, listener)
        except BaseException:
            spark.streams.removeListener(listener)
            raise

    def _store_batch(
        self, compactor: AutoCompactor | None, batch_df: DataFrame, batch_id: int
    ) -> None:
        # The query ID is stored in the checkpoint. A new checkpoint gets a new query ID and restarts batch numbering.
        query_id = self.table.spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)
        write, _ = with_retries(
            partial(
                self.store, batch_df, Batch(query_id or self.site.checkpoint, batch_id)
            )
        )
        if write is None:
            # An already committed batch must still be evaluated to advance Spark's state and metrics.
            batch_df.write.format("noop").mode("append").save()
        if compactor:
            compactor.check()


@dataclass(frozen=True, eq=False)
class RunningJob:
    """A handle to a started job. As a context manager, it stops the job on exit."""

    table: Table
    query: StreamingQuery
    listener: ProgressLog

    def wait(self, stop_requested: threading.Event | None = None) -> Table:
        """Block until the job ends or a stop is requested. Raise the job's error if it failed."""
        with self:
            while not self.query.awaitTermination(timeout=1):
                if stop_requested and stop_requested.is_set():
                    break
        return self.table

    def catch_up(self) -> None:
        """Block until all available data is committed. The job keeps running."""
        self.query.processAllAvailable()

    def stop(self) -> None:
        """Stop the job and wait for its termination event to be recorded."""
        self.query.stop()
        self.listener.finished.wait(_LAST_EVENT_TIMEOUT_SECONDS)
        self.table.spark.streams.removeListener(self.listener)

    def __enter__(self) -> RunningJob:
        return self

    def __exit__(self, *exc_info) -> None:
        self.stop()
