"""Helpers for checking that Spark and DuckDB results have the same columns, types and multiset of rows."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process connection with a view for each dataset in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def _to_naive_utc(table: pa.Table) -> pa.Table:
    fields = [
        pa.field(
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def _arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with timestamps in UTC regardless of the system time zone."""
    return _arrow_to_tuples(_to_naive_utc(df.toArrow()))


def row_multiset(df: DataFrame) -> Counter:
    return Counter(collect_rows(df))


def _separate_floats(rows: list[tuple]) -> tuple[Counter, list[float]]:
    """Return a multiset of the rows with floats masked, and the floats in an order independent of row order."""
    masked_rows = [
        tuple("float" if isinstance(value, float) else value for value in row)
        for row in rows
    ]
    floats = [[value for value in row if isinstance(value, float)] for row in rows]
    sorted_floats = sorted(
        (repr(key), values) for key, values in zip(masked_rows, floats) if values
    )
    return Counter(masked_rows), [
        value for _, values in sorted_floats for value in values
    ]


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str | Path, only_its_columns: bool = False
) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = _to_naive_utc(connection.sql(sql).to_arrow_table())
    actual = _to_naive_utc(
        (df.select(*expected.column_names) if only_its_columns else df).toArrow()
    )
    assert actual.schema == expected.schema
    actual_rows, actual_floats = _separate_floats(_arrow_to_tuples(actual))
    expected_rows, expected_floats = _separate_floats(_arrow_to_tuples(expected))
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"
    assert actual_floats == pytest.approx(expected_floats, rel=1e-7, abs=1e-7)
