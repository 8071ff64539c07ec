"""DuckDB reference queries for testing :mod:`siltworks.plans.lateness`."""

from siltworks.operators.trades_sql import SHARD_TRADES, TRADES_WITH_DELAY

LATE_ARRIVAL_REPORT_SQL = f"""
SELECT hour_start, count(*) AS trade_count,
    count(*) FILTER (delay < 0) AS early,
    count(*) FILTER (delay BETWEEN 0 AND 60) AS within_minute,
    count(*) FILTER (delay BETWEEN 61 AND 3600) AS within_hour,
    count(*) FILTER (delay BETWEEN 3601 AND 86400) AS within_day,
    count(*) FILTER (delay > 86400) AS later,
    max(delay) AS max_delay_seconds
FROM {TRADES_WITH_DELAY} GROUP BY hour_start
"""

LATENESS_CUTOFF_LOSS_SQL = f"""
WITH trades AS MATERIALIZED (
    SELECT hour_start, max(event_seconds) OVER (
        ORDER BY date_trunc('minute', arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MINUTE PRECEDING
    ) - event_seconds AS behind
    FROM {TRADES_WITH_DELAY}
)
SELECT cutoff_seconds, (SELECT count(*) FROM trades) AS trade_count,
    count(hour_start) AS lost_trades, count(DISTINCT hour_start) AS affected_hours
FROM (VALUES (60), (600), (3600), (21600), (86400)) AS cutoffs(cutoff_seconds)
LEFT JOIN trades ON behind > cutoff_seconds
GROUP BY cutoff_seconds
"""

EVENT_HOUR_COMPLETENESS_SQL = f"""
SELECT hour_start, len(times) AS trade_count, times[(len(times) + 1) // 2] AS half_at,
    times[(99 * len(times) + 99) // 100] AS nearly_at, times[-1] AS complete_at
FROM (
    SELECT hour_start, list(first_at ORDER BY first_at) AS times
    FROM (SELECT tradeid, traded_at, hour_start, min(arrived_at) AS first_at FROM {TRADES_WITH_DELAY} GROUP BY ALL)
    GROUP BY hour_start
)
"""

MINUTE_BATCH_FANOUT_SQL = f"""
SELECT minute_start, sum(trades)::BIGINT AS trade_count, count(*) AS partition_count,
    count(*) FILTER (trades = 1) AS single_row_partitions, count(*) FILTER (visit = 1) AS new_partitions
FROM (
    SELECT date_trunc('minute', arrived_at) AS minute_start, count(*) AS trades,
        row_number() OVER (PARTITION BY day, hour ORDER BY minute_start) AS visit
    FROM {SHARD_TRADES} GROUP BY minute_start, day, hour
)
GROUP BY minute_start
"""

# Exact sorted delays, used to validate the approximate quantiles.
SORTED_DELAYS_SQL = f"SELECT traderfirm, list(delay ORDER BY delay) AS delays FROM {TRADES_WITH_DELAY} GROUP BY traderfirm"
