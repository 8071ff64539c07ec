"""Tests for running the corpus operators from the command line."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from siltworks.llm.cli import main
from siltworks.llm.queries import secret_spans
from tests.comparing import row_multiset


def test_prints_result(spark, sample_dir, capsys):
    main(["secret_spans", sample_dir, "--rows", "2"], spark)
    assert "n_assign" in capsys.readouterr().out


def test_writes_result_without_overwriting_existing_output(spark, sample_dir, tmp_path):
    output = str(tmp_path / "secrets")
    main(["secret_spans", sample_dir, "--output", output], spark)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(["secret_spans", sample_dir, "--output", output], spark)
    assert row_multiset(spark.read.parquet(output)) == row_multiset(
        secret_spans(spark, sample_dir)
    )
