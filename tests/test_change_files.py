"""Test change file ingestion through directory backfills and file notifications. All test data is synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from siltworks.functions.times import utc
from siltworks.operators import skew
from siltworks.plans import change_file_loads
from siltworks.plans.change_file_loads import backfill_change_files
from siltworks.schemas import ORDER_LINE_TYPES
from siltworks.sources.change_files import scan_change_files
from siltworks.sources.feeds import RecordedShards
from siltworks.streaming import file_pointers
from siltworks.streaming.file_pointers import (
    below,
    load_files_once,
    load_pointed_files,
    skipped_pointers,
)
from siltworks.tables import SchemaMismatch, Table
from tests.comparing import row_multiset, collect_rows
from tests.helpers import LandingZone, physical_plan, settings, write_parquet

# Expected rows for each file, as (line_id, order_date, record_partition_key).
LOAD = [(1, date(2024, 3, 1), "year=2024/month=3"), (2, None, None)]
CHANGE_ROWS = [(3, date(2023, 12, 31), "year=2023/month=12")]
LEGACY_ROWS = [(4, date(2022, 1, 1), "year=2022/month=1")]
CHANGE_FILE_NAME = "task 1/[a+b] 100%.parquet"


def write_order_lines(path: Path, column_types: dict[str, str], *rows: dict) -> None:
    schema = ", ".join(
        f"{name.upper()} {dtype}" for name, dtype in column_types.items()
    )
    write_parquet(
        path, schema, [[row.get(name) for name in column_types] for row in rows]
    )


@pytest.fixture
def files(spark, tmp_path) -> Path:
    source_dir = tmp_path / "files"
    timestamp_schema = {**ORDER_LINE_TYPES, "order_date": "timestamp"}
    reversed_cdc_schema = {**dict(reversed(ORDER_LINE_TYPES.items())), "op": "string"}
    legacy_schema = {
        **ORDER_LINE_TYPES,
        "line_id": "int",
        "tax": "decimal(9,2)",
        "order_date": "timestamp_ntz",
    }
    write_order_lines(
        source_dir / "load.parquet",
        timestamp_schema,
        {"line_id": 1, "order_date": utc(2024, 3, 1)},
        {"line_id": 2},
    )
    write_order_lines(
        source_dir / CHANGE_FILE_NAME,
        reversed_cdc_schema,
        {"line_id": 3, "order_date": date(2023, 12, 31), "op": "D", "quantity": 7},
    )
    write_order_lines(
        source_dir / "year=1" / "legacy.parquet",
        legacy_schema,
        {"line_id": 4, "order_date": datetime(2022, 1, 1)},
    )
    write_order_lines(source_dir / "empty.parquet", ORDER_LINE_TYPES)
    write_order_lines(tmp_path / "outside.parquet", ORDER_LINE_TYPES, {"line_id": 9})
    return source_dir


def read_order_lines(table) -> Counter:
    return row_multiset(
        table.read().select("line_id", "order_date", "record_partition_key")
    )


def notices(*paths: str | None) -> list[dict]:
    return [{"filePath": path} for path in paths]


@pytest.mark.parametrize("files_per_scan", [2, 100])
def test_backfills_mixed_schemas_in_one_commit(
    warehouse, files, monkeypatch, files_per_scan
):
    monkeypatch.setattr(
        change_file_loads,
        "scan_change_files",
        partial(scan_change_files, files_per_scan=files_per_scan),
    )
    table = warehouse.table("changes")
    assert backfill_change_files(table, str(files)).version == 1
    assert read_order_lines(table) == Counter(LOAD + CHANGE_ROWS + LEGACY_ROWS)


def test_backfill_rejects_file_missing_order_line_columns(warehouse, files):
    write_order_lines(
        files / "stock.parquet", {"product_id": "bigint"}, {"product_id": 1}
    )
    with pytest.raises(SchemaMismatch, match="stock.parquet"):
        backfill_change_files(warehouse.table("changes"), str(files))
    assert warehouse.table("changes").read().isEmpty()


def test_detects_parquet_by_footer_regardless_of_file_name(warehouse, tmp_path, caplog):
    source_dir = tmp_path / "files"
    names = [
        "/".join(["d" * 200] * 6) + ".parquet",
        "_b.parquet",
        ".c",
        "d.PARQUET",
        "e",
    ]
    for line_id, name in enumerate(names):
        write_order_lines(source_dir / name, ORDER_LINE_TYPES, {"line_id": line_id})
    write_order_lines(
        source_dir / "_temporary" / "unfinished.parquet",
        ORDER_LINE_TYPES,
        {"line_id": 99},
    )
    (source_dir / "notes.txt").write_text("not data")
    landing = LandingZone(tmp_path / "notices")
    landing.deliver(*notices(*names))
    streamed_table = load_files_once(
        warehouse, RecordedShards(landing.path), "pointed", below(str(source_dir))
    ).drain()
    assert sorted(
        collect_rows(streamed_table.read().select("line_id", "source_file"))
    ) == list(enumerate(names))
    backfill_change_files(warehouse.table("backfilled"), str(source_dir))
    assert (
        read_order_lines(warehouse.table("backfilled"))
        == read_order_lines(streamed_table)
        and "notes.txt" in caplog.text
    )


def test_records_invalid_files_without_failing_stream(warehouse, files, tmp_path):
    valid_bytes = (files / "load.parquet").read_bytes()
    # Deliberately corrupt the file contents.
    corrupt_footer = valid_bytes[:4] + b"\xff" * 9000 + valid_bytes[-8:]
    corrupt_files = {
        "zero.parquet": b"",
        "cut.parquet": valid_bytes[:-20],
        "footer.parquet": corrupt_footer,
    }
    for name, content in corrupt_files.items():
        (files / name).write_bytes(content)
    write_order_lines(
        files / "stock.parquet", {"product_id": "bigint"}, {"product_id": 1}
    )
    landing = LandingZone(tmp_path / "notices")
    landing.deliver(*notices(*corrupt_files, "stock.parquet", "load.parquet"))
    table = load_pointed_files(
        warehouse, RecordedShards(landing.path), "changes", below(str(files))
    ).drain()
    assert read_order_lines(table) == Counter(LOAD)
    reasons = dict(
        collect_rows(
            skipped_pointers(warehouse, "changes").read().select("file_path", "reason")
        )
    )
    assert reasons == {
        **dict.fromkeys(corrupt_files, "not_parquet"),
        "stock.parquet": "other_columns",
    }


def test_loader_supports_absolute_paths_uris_and_preview(
    warehouse, files, tmp_path, capsys
):
    landing = LandingZone(tmp_path / "notices")
    landing.deliver(
        *notices(
            f"file://{files}/load.parquet",
            str(files / CHANGE_FILE_NAME),
            "nowhere://host/a.parquet",
            "a.parquet",
        )
    )
    table = load_pointed_files(
        warehouse, RecordedShards(landing.path), "changes", preview=True
    ).drain()
    assert read_order_lines(table) == Counter(LOAD + CHANGE_ROWS)
    stdout = capsys.readouterr().out
    assert "record_key: string" in stdout and "year=2024/month=3" in stdout


def test_loads_file_arriving_between_crash_and_restart(
    warehouse, files, tmp_path, monkeypatch
):
    def write_file_and_crash(*args, **kwargs):
        write_order_lines(files / "slow.parquet", ORDER_LINE_TYPES, {"line_id": 5})
        raise RuntimeError("crash")

    landing = LandingZone(tmp_path / "notices")
    landing.deliver(*notices("load.parquet", "slow.parquet"))
    job = load_files_once(
        warehouse, RecordedShards(landing.path), "changes", below(str(files))
    )
    with monkeypatch.context() as ledger_write_patch, pytest.raises(
        StreamingQueryException
    ):
        ledger_write_patch.setattr(file_pointers, "merge_into", write_file_and_crash)
        job.drain()
    landing.deliver(*notices("slow.parquet"))
    assert read_order_lines(job.drain()) == Counter([*LOAD, (5, None, None)])


@pytest.mark.usefixtures("as_if_large")
def test_adds_source_file_without_rescan_or_shuffle(
    warehouse, files, tmp_path, monkeypatch
):
    original_stage = Table.stage
    plans = []
    hot_key_checks = []

    def capture_plan_and_stage(table, df, *args, **kwargs):
        if "line_id" in df.columns:
            plans.append(physical_plan(df))
        return original_stage(table, df, *args, **kwargs)

    monkeypatch.setattr(Table, "stage", capture_plan_and_stage)
    monkeypatch.setattr(
        skew, "hot_key_test", lambda df, keys: hot_key_checks.append(keys)
    )
    landing = LandingZone(tmp_path / "notices")
    landing.deliver(*notices("load.parquet", CHANGE_FILE_NAME))
    load_files_once(
        warehouse, RecordedShards(landing.path), "changes", below(str(files))
    ).drain()
    (plan,) = plans
    assert (
        not hot_key_checks
        and "BroadcastHashJoin [file_id" in plan
        and "hashpartitioning(file_id" not in plan
    )


@pytest.mark.usefixtures("as_if_large")
def test_null_and_duplicate_rows_retain_source_file_across_scan_batches(
    warehouse, files, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        change_file_loads,
        "scan_change_files",
        partial(scan_change_files, files_per_scan=2),
    )
    write_order_lines(
        files / "odd.parquet", ORDER_LINE_TYPES, {}, {"line_id": 1}, {"line_id": 1}
    )
    line_ids_by_file = {
        "odd.parquet": [None, 1, 1],
        "./odd.parquet": [None, 1, 1],
        "empty.parquet": [],
        CHANGE_FILE_NAME: [3],
    }
    landing = LandingZone(tmp_path / "notices")
    landing.deliver(*notices(*line_ids_by_file, "odd.parquet", None), None)
    table = load_files_once(
        warehouse, RecordedShards(landing.path), "changes", below(str(files))
    ).drain()
    expected = Counter(
        (name, line_id)
        for name, line_ids in line_ids_by_file.items()
        for line_id in line_ids
    )
    assert row_multiset(table.read().select("source_file", "line_id")) == expected


def test_file_listing_avoids_task_per_file_and_preserves_session_config(
    spark, warehouse, tmp_path
):
    source_dir = tmp_path / "files"
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    names = [f"{i}.parquet" for i in range(spark.sparkContext.defaultParallelism + 40)]
    for i, name in enumerate(names):
        write_order_lines(source_dir / name, ORDER_LINE_TYPES, {"line_id": i})
    landing = LandingZone(tmp_path / "notices")
    landing.deliver(*notices(*names))
    job = load_files_once(
        warehouse, RecordedShards(landing.path), "changes", below(str(source_dir))
    )
    with settings(spark, {config_key: "10000"}):
        running_job = job.start(drain=True)
        running_job.wait()
        assert spark.conf.get(config_key) == "10000"
    tracker = spark.sparkContext.statusTracker()
    job_infos = map(
        tracker.getJobInfo, tracker.getJobIdsForGroup(running_job.query.runId)
    )
    stages = [
        tracker.getStageInfo(stage_id)
        for job_info in job_infos
        for stage_id in job_info.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) < len(names)
    assert sorted(
        collect_rows(job.table.read().select("line_id", "source_file"))
    ) == list(enumerate(names))
