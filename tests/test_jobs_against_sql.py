"""Compare every job that has a full SQL equivalent against DuckDB, on sample and edge-case data."""

from __future__ import annotations

import importlib
from collections.abc import Iterator

import pytest

from siltworks.jobs import discover_jobs
from tests.comparing import assert_matches_sql


def discover_jobs_with_sql() -> Iterator:
    """Yield each job ``name`` with its reference query, if its ``_sql`` sibling module defines ``NAME_SQL``."""
    for name, job in discover_jobs().items():
        if sql := getattr(
            importlib.import_module(f"{job.__module__}_sql"),
            f"{name.upper()}_SQL",
            None,
        ):
            yield pytest.param(job, sql, id=name)


JOBS = list(discover_jobs_with_sql())


def test_discovers_jobs_with_reference_sql():
    assert len(JOBS) >= 68


@pytest.mark.parametrize(("job", "sql"), JOBS)
def test_job_matches_sql_on_sample_data(spark, sample_dir, job, sql):
    assert_matches_sql(job(spark, sample_dir), sql, sample_dir)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("job", "sql"), JOBS)
def test_job_matches_sql_on_edge_case_data_with_hot_keys(spark, awkward_dir, job, sql):
    assert_matches_sql(job(spark, awkward_dir), sql, awkward_dir)
