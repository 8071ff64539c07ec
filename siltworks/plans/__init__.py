"""Batch jobs and reports.

Each module provides functions over DataFrames or tables, plus a ``(spark, data_dir)`` entry point per job that
runs it on a data directory. The matching ``_sql`` module holds the DuckDB reference queries used by the tests.
"""
