"""Structured Streaming jobs that ingest feeds into tables and maintain derived tables.

Jobs use no watermark, so late messages are never dropped. Each batch is committed atomically with its batch
ID, so a restart causes neither data loss nor duplicates.
"""
