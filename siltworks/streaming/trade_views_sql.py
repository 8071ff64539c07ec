"""DuckDB reference queries used to test :mod:`siltworks.streaming.trade_views`."""

from siltworks.operators.trades_sql import (
    SHARD_TRADES,
    TRADES_WITH_DELAY,
    TOPIC_TRADES,
    TRADE_FIELDS,
)

TRADE_DEDUP_STREAM_SQL = f"SELECT DISTINCT {TRADE_FIELDS} FROM {SHARD_TRADES}"

HOURLY_VOLUME_STREAM_SQL = f"""
SELECT symbol, hour_start, count(*) AS trade_count, coalesce(sum(quantity_number), 0)::BIGINT AS volume
FROM {TRADES_WITH_DELAY} GROUP BY ALL
"""

LATEST_TRADE_STREAM_SQL = f"""
SELECT symbol, traded_at, sequence_number, tradeid, quantity, price
FROM {TRADES_WITH_DELAY} WHERE symbol IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY traded_at DESC, sequence_number DESC) = 1
"""

TRADE_FEED_MATCH_STREAM_SQL = f"""
WITH shard AS (SELECT tradeid, count(*) AS messages, min(arrived_at) AS first_at FROM {SHARD_TRADES} GROUP BY ALL),
    topic AS (SELECT tradeid, count(*) AS messages, min(arrived_at) AS first_at FROM {TOPIC_TRADES} GROUP BY ALL)
SELECT tradeid,
    CASE
        WHEN topic.messages IS NULL THEN 'shard_only'
        WHEN shard.messages IS NULL THEN 'topic_only'
        ELSE 'both'
    END AS status,
    coalesce(shard.messages, 0) AS shard_count, coalesce(topic.messages, 0) AS topic_count,
    shard.first_at AS shard_first_at, topic.first_at AS topic_first_at,
    epoch_us(topic.first_at) - epoch_us(shard.first_at) AS lag_microseconds
FROM shard FULL JOIN topic USING (tradeid)
"""

TRADER_SESSIONS_STREAM_SQL = f"""
WITH steps AS (
    SELECT tradername, traded_at,
        event_seconds - lag(event_seconds) OVER (PARTITION BY tradername ORDER BY traded_at) AS pause
    FROM {TRADES_WITH_DELAY} WHERE tradername IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 300) OVER (PARTITION BY tradername ORDER BY traded_at) AS session FROM steps
)
SELECT tradername, min(traded_at) AS session_start, max(traded_at) AS session_end, count(*) AS trade_count
FROM numbered GROUP BY tradername, session
"""
