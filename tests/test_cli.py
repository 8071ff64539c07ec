"""Test the CLI end to end, from argument parsing to table contents. Hosts and messages are synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest

from siltworks.cli import build_parser, main
from siltworks.jobs import discover_jobs
from siltworks.sources.feeds import KafkaTopic, KinesisStream
from siltworks.tables import TableExists
from tests.comparing import collect_rows
from tests.helpers import LandingZone, make_cdc_envelope, trade


@pytest.fixture
def run(spark, warehouse, capsys):
    def run_command(command: str, table: str, *args: str) -> str:
        main([command, warehouse.root, table, *args], spark)
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize(
    ("arguments", "feed"),
    [
        (
            "kinesis trades eu-west-1",
            KinesisStream("trades", "eu-west-1", "TRIM_HORIZON"),
        ),
        (
            "kinesis trades eu-west-1 --position LATEST --option a=b",
            KinesisStream("trades", "eu-west-1", "LATEST", {"a": "b"}),
        ),
        (
            "kafka broker.example:9092 trades",
            KafkaTopic("broker.example:9092", "trades", "earliest"),
        ),
        (
            'kafka broker.example:9092 trades --offsets {"0":7}',
            KafkaTopic("broker.example:9092", "trades", {0: 7}),
        ),
    ],
)
def test_builds_streaming_sources_from_arguments(arguments, feed):
    args = build_parser().parse_args(
        ["load-trades", "root", "table", *arguments.split()]
    )
    assert args.feed(args) == feed and not args.drain


def test_loads_recorded_feeds(run, warehouse, tmp_path):
    landing = LandingZone(tmp_path / "landing")
    landing.deliver(trade("700"), make_cdc_envelope("delete", 5, 0))
    run("load-trades", "trades", "--drain", "shards", landing.path)
    run("load-changes", "changes", "--enveloped", "--drain", "shards", landing.path)
    assert "700#" in run(
        "select", "trades", "--columns", "record_key", "--where", "day = '26'"
    )
    assert "trades.shards-landing" in run("progress", "trades")
    assert collect_rows(warehouse.table("changes").read().select("record_key")) == [
        ("1#5",)
    ]


def test_table_lifecycle(run, warehouse):
    definition = ("id bigint, name string, dt string", "--partition-by", "dt")
    run("create", "t", *definition)
    run("insert", "t", "VALUES (1, 'a', 'x'), (2, 'b', 'x')")
    run("create", "t", *definition, "--if-absent")
    with pytest.raises(TableExists):
        run("create", "t", *definition)
    run(
        "merge",
        "t",
        "SELECT id + 1 AS id, name, 'y' AS dt FROM {old}",
        "--using",
        "old=t",
        "--on",
        "id",
    )
    run("update", "t", "--set", "name=upper(name)", "--where", "id = 3")
    run("delete", "t", "--where", "dt = 'x'")
    run("compact", "t")
    assert sorted(collect_rows(warehouse.table("t").read())) == [
        (2, "a", "y"),
        (3, "B", "y"),
    ]
    assert (
        "dt=y" in run("inspect", "t", "files")
        and run("history", "t").count("overwrite") == 3
    )
    run("create", "t", *definition, "--replace")
    assert warehouse.table("t").read().isEmpty()


def test_job_command_writes_output(spark, awkward_dir, tmp_path):
    main(
        [
            "job",
            "lateness_cutoff_loss",
            awkward_dir,
            "--output",
            str(tmp_path / "result"),
        ],
        spark,
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 5


def test_help_and_readme_list_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["job", "--help"])
    help_text = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for name in discover_jobs()
        if name not in help_text or f"`{name}`" not in readme
    ] == []
