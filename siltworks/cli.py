"""Ingest streams into partitioned tables, and modify, maintain and inspect those tables."""

from __future__ import annotations

import argparse
import json
import logging
import signal
import threading
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from siltworks.jobs import discover_jobs
from siltworks.operators.row_changes import MergeRule
from siltworks.plans.change_file_loads import backfill_change_files
from siltworks.session import build_session
from siltworks.sources.feeds import (
    EARLIEST,
    TRIM_HORIZON,
    Feed,
    KafkaTopic,
    KinesisStream,
    RecordedShards,
    RecordedTopic,
    StartingOffsets,
)
from siltworks.streaming import (
    file_pointers,
    ingest,
    orders,
    quarantine,
    trade_views,
    upserts,
)
from siltworks.streaming.job import MAX_SMALL_FILES, StreamJob
from siltworks.streaming.monitoring import compute_batch_health, read_table_events
from siltworks.tables import (
    TableSpec,
    Warehouse,
    Write,
    compact,
    delete_where,
    merge_into,
    update_where,
)
from siltworks.tables.audit import record_writes
from siltworks.tables.catalog import Catalog
from siltworks.tables.inspection import TableFiles

log = logging.getLogger(__name__)

BuildJob = Callable[[Warehouse, Feed, str], StreamJob]

# Streaming jobs that only require a source and a table. The Kinesis-only jobs order records by sequence number.
_APPEND_JOBS: dict[str, BuildJob] = {
    "load-trades": ingest.load_trades,
    "quarantine-trades": quarantine.quarantine_trades,
    "quarantine-changes": quarantine.quarantine_changes,
    "route-changes": quarantine.route_changes,
}
_GENERIC_STREAM_JOBS: dict[str, BuildJob] = {
    "load-distinct-trades": trade_views.load_distinct_trades,
    "hourly-volume": trade_views.keep_hourly_volume,
    "trader-sessions": trade_views.keep_trader_sessions,
}
_KINESIS_ONLY_JOBS: dict[str, BuildJob] = {
    "latest-trades": trade_views.keep_latest_trades,
    "apply-changes": upserts.apply_changes,
    "monthly-quantities": upserts.keep_monthly_quantities,
    "whole-orders": orders.keep_whole_orders,
}
_FILE_REPORTS: dict[str, Callable[[TableFiles], DataFrame]] = {
    "totals": TableFiles.totals,
    "files": TableFiles.inventory,
    "columns": TableFiles.column_profile,
    "sizes": TableFiles.column_sizes,
}


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return key.strip(), value


def _parse_starting_offsets(text: str) -> StartingOffsets:
    return (
        {int(partition): offset for partition, offset in json.loads(text).items()}
        if "{" in text
        else text.lower()
    )


def _build_kinesis_source(args: Namespace) -> Feed:
    """Create a source for a live Kinesis stream."""
    return KinesisStream(args.stream, args.region, args.position, dict(args.option))


def _build_kafka_source(args: Namespace) -> Feed:
    """Create a source for a live Kafka topic."""
    return KafkaTopic(
        args.brokers, args.topic, args.offsets, dict(args.option), cluster=args.cluster
    )


def _build_kinesis_replay_source(args: Namespace) -> Feed:
    """Create a source that replays a Kinesis stream from Parquet files."""
    return RecordedShards(args.path, args.position, args.files_per_batch)


def _build_kafka_replay_source(args: Namespace) -> Feed:
    """Create a source that replays a Kafka topic from Parquet files."""
    return RecordedTopic(args.path, args.offsets, args.files_per_batch)


def _add_source_parsers(command: ArgumentParser, include_kafka: bool) -> None:
    subparsers = command.add_subparsers(title="feeds", required=True, metavar="FEED")
    kinesis_options, kafka_options, live_options, replay_options = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    kinesis_options.add_argument(
        "--position", default=TRIM_HORIZON, help="TRIM_HORIZON or LATEST"
    )
    kafka_options.add_argument(
        "--offsets",
        type=_parse_starting_offsets,
        default=EARLIEST,
        help='earliest, latest or {"0": 42, ...}',
    )
    live_options.add_argument(
        "--option",
        type=_parse_key_value,
        action="append",
        default=[],
        help="NAME=VALUE for the connector",
    )
    replay_options.add_argument(
        "--files-per-batch",
        type=int,
        help="work off a backlog in batches of this many files",
    )

    def add_source(
        name: str,
        build_source: Callable[[Namespace], Feed],
        parents: list[ArgumentParser],
        *arguments: str,
    ) -> None:
        parser = subparsers.add_parser(
            name, help=_get_help_summary(build_source), parents=parents
        )
        parser.set_defaults(feed=build_source)
        for argument in arguments:
            parser.add_argument(argument)

    add_source(
        "kinesis",
        _build_kinesis_source,
        [kinesis_options, live_options],
        "stream",
        "region",
    )
    add_source(
        "shards",
        _build_kinesis_replay_source,
        [kinesis_options, replay_options],
        "path",
    )
    if include_kafka:
        cluster_options = ArgumentParser(add_help=False)
        cluster_options.add_argument(
            "--cluster", help="a name that keeps the checkpoint when the brokers change"
        )
        add_source(
            "kafka",
            _build_kafka_source,
            [kafka_options, live_options, cluster_options],
            "brokers",
            "topic",
        )
        add_source(
            "topic", _build_kafka_replay_source, [kafka_options, replay_options], "path"
        )


@contextmanager
def _handle_stop_signals() -> Iterator[threading.Event]:
    """Yield an event that is set on SIGINT or SIGTERM, so a job can stop gracefully and record its shutdown."""
    stop_event = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _run_stream(warehouse: Warehouse, args: Namespace) -> None:
    job = args.build(
        warehouse,
        args.feed(args),
        args.table,
        **{name: getattr(args, name) for name in args.extras},
    )
    job = replace(job, most_small_files=args.most_small_files)
    if args.interval is not None:
        job = replace(job, interval_seconds=args.interval)
    with _handle_stop_signals() as stop_requested:
        job.start(drain=args.drain).wait(stop_requested)


def _create(warehouse: Warehouse, args: Namespace) -> None:
    """Create an empty table."""
    getattr(warehouse.table(args.table), args.how)(
        TableSpec(args.schema, args.partition_by, args.target_file_bytes)
    )


def _insert(warehouse: Warehouse, args: Namespace) -> Write:
    """Insert the result of a SELECT or VALUES query, matching columns by position."""
    return warehouse.table(args.table).insert(
        warehouse.sql(args.query, **dict(args.using))
    )


def _merge(warehouse: Warehouse, args: Namespace) -> Write | None:
    """Upsert the result of a query."""
    return merge_into(
        warehouse.table(args.table),
        warehouse.sql(args.query, **dict(args.using)),
        MergeRule(args.on),
    )


def _update(warehouse: Warehouse, args: Namespace) -> Write:
    """Set columns to SQL expressions in rows that match a condition."""
    return update_where(warehouse.table(args.table), dict(args.set), args.where)


def _delete(warehouse: Warehouse, args: Namespace) -> Write:
    """Delete rows that match a condition."""
    return delete_where(warehouse.table(args.table), args.where)


def _compact(warehouse: Warehouse, args: Namespace) -> Write | None:
    """Compact small files to the table's target file size."""
    return compact(warehouse.table(args.table))


def _backfill(warehouse: Warehouse, args: Namespace) -> Write:
    """Backfill a table by appending all CDC files under a directory."""
    return backfill_change_files(warehouse.table(args.table), args.folder)


def _select(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Show a table's schema and rows."""
    df = (
        warehouse.table(args.table)
        .read(args.version)
        .filter(args.where)
        .selectExpr(*args.columns)
    )
    df.printSchema()
    return df


def _inspect(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Report on a table's data files."""
    return _FILE_REPORTS[args.report](
        TableFiles.at(warehouse.spark, warehouse.table(args.table).location)
    )


def _history(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Update and show a table's audit log, latest write first."""
    audit_df = record_writes(
        warehouse.table(args.table), warehouse.table(args.audit_table)
    )
    return audit_df.drop("table_location").orderBy("sequence_number", ascending=False)


def _progress(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Show the latest micro-batches of the jobs that write to a table."""
    return compute_batch_health(read_table_events(warehouse, args.table)).orderBy(
        "finished_at", ascending=False
    )


def _run_in_warehouse(spark: SparkSession, args: Namespace) -> DataFrame | Write | None:
    if args.catalog_format:
        return args.run(Catalog(spark, args.root, args.catalog_format), args)
    return args.run(Warehouse(spark, args.root), args)


def _get_help_summary(function: Callable) -> str:
    return function.__doc__.partition("\n")[0].replace("%", "%%")


def _add_command(
    subparsers, name: str, handler: Callable, help_source: Callable | None = None
) -> ArgumentParser:
    summary = _get_help_summary(help_source or handler)
    command = subparsers.add_parser(name, help=summary, description=summary)
    command.add_argument(
        "root", help="the storage root that holds tables and checkpoints"
    )
    command.add_argument("table", help="the table's name")
    command.set_defaults(execute=_run_in_warehouse, run=handler, catalog_format=None)
    return command


def _add_catalog_option(*commands: ArgumentParser) -> None:
    for command in commands:
        command.add_argument(
            "--catalog-format",
            help="use a table of a Spark catalog; a new one gets this format",
        )


def _add_stream_commands(subparsers) -> None:
    def add_stream_command(
        name: str,
        build_job: BuildJob,
        extra_args: Sequence[str] = (),
        include_kafka: bool = True,
    ) -> ArgumentParser:
        command = _add_command(subparsers, name, _run_stream, build_job)
        command.add_argument(
            "--drain",
            action="store_true",
            help="stop once the waiting messages are stored",
        )
        command.add_argument("--interval", type=float, help="seconds between batches")
        command.add_argument(
            "--most-small-files",
            type=int,
            default=MAX_SMALL_FILES,
            help="per partition",
        )
        command.set_defaults(build=build_job, extras=extra_args)
        _add_source_parsers(command, include_kafka)
        return command

    append_commands = [
        add_stream_command(name, build_job) for name, build_job in _APPEND_JOBS.items()
    ]
    load_changes = add_stream_command(
        "load-changes", ingest.load_changes, ["enveloped"]
    )
    load_changes.add_argument(
        "--enveloped", action=argparse.BooleanOptionalAction, required=True
    )
    load_files = add_stream_command(
        "load-files", file_pointers.load_pointed_files, ["locate", "preview"]
    )
    load_files.add_argument(
        "--preview",
        action="store_true",
        help="show the schema and a few rows of each load",
    )
    _add_catalog_option(*append_commands, load_changes, load_files)
    for command in (
        load_files,
        add_stream_command(
            "load-files-once", file_pointers.load_files_once, ["locate"]
        ),
    ):
        command.add_argument(
            "--files-below",
            dest="locate",
            type=file_pointers.below,
            default=file_pointers.as_named,
            metavar="FOLDER",
            help="the folder to which the notices' paths are relative",
        )
    for name, build_job in _GENERIC_STREAM_JOBS.items():
        add_stream_command(name, build_job)
    for name, build_job in _KINESIS_ONLY_JOBS.items():
        add_stream_command(name, build_job, include_kafka=False)


def _add_write_commands(subparsers) -> None:
    create = _add_command(subparsers, "create", _create)
    create.add_argument(
        "schema", help="for example 'id bigint, name string, dt string'"
    )
    create.add_argument("--partition-by", nargs="+", default=())
    create.add_argument(
        "--target-file-bytes", type=int, default=TableSpec.target_file_bytes
    )
    create_mode = create.add_mutually_exclusive_group()
    create_mode.add_argument(
        "--if-absent", dest="how", action="store_const", const="create_if_absent"
    )
    create_mode.add_argument(
        "--replace", dest="how", action="store_const", const="create_or_replace"
    )
    create.set_defaults(how="create")

    insert = _add_command(subparsers, "insert", _insert)
    merge = _add_command(subparsers, "merge", _merge)
    for command in (insert, merge):
        command.add_argument(
            "query", help="SQL in which {ALIAS} stands for a table given with --using"
        )
        command.add_argument(
            "--using",
            type=_parse_key_value,
            action="append",
            default=[],
            metavar="ALIAS=TABLE",
        )
    merge.add_argument("--on", nargs="+", required=True, metavar="KEY")

    update = _add_command(subparsers, "update", _update)
    update.add_argument(
        "--set",
        type=_parse_key_value,
        action="append",
        required=True,
        metavar="COLUMN=EXPRESSION",
    )
    delete = _add_command(subparsers, "delete", _delete)
    for command in (update, delete):
        command.add_argument("--where", required=True)
    _add_command(subparsers, "compact", _compact)
    backfill = _add_command(subparsers, "backfill-files", _backfill)
    backfill.add_argument("folder")
    _add_catalog_option(create, insert, merge, update, delete, backfill)


def _add_report_commands(subparsers) -> None:
    select = _add_command(subparsers, "select", _select)
    select.add_argument("--columns", nargs="+", default=["*"])
    select.add_argument("--where", default="true")
    select.add_argument(
        "--version", type=int, help="read the table as it was after this write"
    )
    inspect = _add_command(subparsers, "inspect", _inspect)
    inspect.add_argument("report", choices=_FILE_REPORTS)
    history = _add_command(subparsers, "history", _history)
    history.add_argument("--audit-table", default="audit")
    for command in (
        select,
        inspect,
        history,
        _add_command(subparsers, "progress", _progress),
    ):
        command.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )


def _run_job(spark: SparkSession, args: Namespace) -> DataFrame | None:
    result = args.job(spark, args.data_dir)
    return result.write.parquet(args.output) if args.output else result


def _add_job_command(subparsers) -> None:
    summary = "Run a job on a data folder, and show or save its result."
    job_subparsers = subparsers.add_parser(
        "job", help=summary, description=summary
    ).add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        command = job_subparsers.add_parser(
            name, help=_get_help_summary(job), description=job.__doc__
        )
        command.add_argument("data_dir", help="the folder that holds the datasets")
        command.add_argument(
            "--output", help="a new folder in which to save the result as Parquet"
        )
        command.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )
        command.set_defaults(execute=_run_job, job=job)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="siltworks", description=__doc__)
    subparsers = parser.add_subparsers(
        title="commands", required=True, metavar="COMMAND"
    )
    _add_stream_commands(subparsers)
    _add_write_commands(subparsers)
    _add_report_commands(subparsers)
    _add_job_command(subparsers)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command. Streaming jobs run until stopped unless ``--drain`` is set."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("siltworks").setLevel(logging.INFO)
    result = args.execute(spark or build_session(), args)
    if isinstance(result, DataFrame):
        result.show(args.rows, truncate=False)
    elif isinstance(result, Write):
        log.info(
            "%d rows matched, %d written", result.matched_rows, result.written_rows
        )
