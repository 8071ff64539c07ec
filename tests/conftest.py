from __future__ import annotations

import os
from pathlib import Path

import pytest

from siltworks.operators.skew import HOT_KEY_ROWS_SETTING
from siltworks.session import build_session
from siltworks.tables import Warehouse
from tests.awkward_data import write_edge_case_datasets
from tests.helpers import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local SparkSession whose time zone has a half-hour UTC offset, to expose time zone dependencies."""
    session = build_session(
        "siltworks-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_datasets(data_dir)
    return str(data_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def as_if_large(spark):
    """Force the large-data code paths: disable auto-broadcast joins and lower the hot key threshold to eight rows."""
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", HOT_KEY_ROWS_SETTING: "8"}
    ):
        yield
