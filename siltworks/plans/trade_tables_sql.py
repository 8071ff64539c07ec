"""DuckDB reference queries used to test :mod:`siltworks.plans.trade_tables`."""

from siltworks.operators.trades_sql import (
    SHARD_TRADES,
    STORED_TRADES,
    TRADE_FIELDS,
    TRADE_TABLE_COLUMNS,
)

TRADE_BACKFILL_APPEND_SQL = (
    f"SELECT {TRADE_TABLE_COLUMNS} FROM {STORED_TRADES} WHERE tradeid IS NOT NULL"
)

TRADES_OF_DAY_AND_HOUR_SQL = f"""
SELECT tradeid, symbol, quantity, price, trade_datetime FROM {STORED_TRADES} WHERE day = '26' AND hour = '8'
"""

EXPIRE_OLD_TRADES_SQL = f"""
SELECT {TRADE_FIELDS}, day, hour FROM {STORED_TRADES} WHERE traded_at IS NULL OR traded_at >= TIMESTAMP '2024-02-01'
"""

MERGE_LATE_TRADES_SQL = f"""
WITH old AS (SELECT {TRADE_FIELDS}, day, hour FROM {STORED_TRADES}), new AS (
    SELECT {TRADE_FIELDS}, day, hour FROM {SHARD_TRADES} WHERE "timestamp" IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tradeid, "timestamp" ORDER BY arrived_at DESC, sequence_number DESC) = 1
)
SELECT old.* FROM old ANTI JOIN new USING (tradeid, "timestamp")
UNION ALL SELECT new.* FROM new LEFT JOIN old USING (tradeid, "timestamp")
"""

REPARTITION_TRADES_BY_DATE_SQL = (
    f"SELECT {TRADE_FIELDS}, traded_at::DATE AS trade_date FROM {STORED_TRADES}"
)
