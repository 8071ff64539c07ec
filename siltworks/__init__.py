"""Siltworks: ingest event and CDC streams into partitioned Parquet tables, and maintain those tables."""

__version__ = "0.1.0"
