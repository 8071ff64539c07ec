"""DuckDB reference queries for testing :mod:`siltworks.streaming.ingest`."""

from siltworks.operators.change_records_sql import (
    CHANGE_TABLE_COLUMNS,
    ENVELOPES,
    FLAT_RECORDS,
)
from siltworks.operators.trades_sql import (
    SHARD_TRADES,
    TOPIC_TRADES,
    TRADE_TABLE_COLUMNS,
)

SHARD_TRADES_INGEST_SQL = f"SELECT {TRADE_TABLE_COLUMNS} FROM {SHARD_TRADES}"

TOPIC_TRADES_INGEST_SQL = f"SELECT {TRADE_TABLE_COLUMNS} FROM {TOPIC_TRADES}"

ENVELOPED_CHANGES_INGEST_SQL = (
    f"SELECT {CHANGE_TABLE_COLUMNS} FROM {ENVELOPES} WHERE order_date IS NOT NULL"
)

FLAT_CHANGES_INGEST_SQL = (
    f"SELECT {CHANGE_TABLE_COLUMNS} FROM {FLAT_RECORDS} WHERE order_date IS NOT NULL"
)

TOPIC_REPLAY_FROM_TIME_SQL = f"""
WITH starts AS (
    SELECT msg_partition, min(msg_offset) AS first_offset
    FROM topic_trades WHERE epoch_us(arrived_at) >= epoch_us(TIMESTAMP '2024-02-28') GROUP BY ALL
)
SELECT msg_partition, msg_offset, tradeid, symbol, day, hour
FROM {TOPIC_TRADES} JOIN starts USING (msg_partition)
WHERE msg_offset >= first_offset
"""

TWO_FEEDS_ONE_TABLE_SQL = f"""
SELECT day, hour, count(*) AS row_count, count(DISTINCT tradeid) AS trade_ids
FROM (SELECT day, hour, tradeid FROM {SHARD_TRADES} UNION ALL SELECT day, hour, tradeid FROM {TOPIC_TRADES})
GROUP BY ALL
"""
