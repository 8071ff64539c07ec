"""DuckDB reference queries for testing :mod:`siltworks.plans.models`."""

from siltworks.operators.trades_sql import STORED_TRADES, TRADES_WITH_DELAY
from siltworks.plans.commit_reports_sql import TABLE_ENTRIES

FILE_SIZE_MODEL_SQL = f"""
SELECT table_name, count(*) AS file_count,
    regr_slope(file_size_in_bytes, record_count) AS bytes_per_row,
    regr_intercept(file_size_in_bytes, record_count) AS intercept_bytes,
    if(count(DISTINCT file_size_in_bytes) > 1, regr_r2(file_size_in_bytes, record_count), NULL) AS r_squared,
    if(bytes_per_row > 0, (536870912 - intercept_bytes) / bytes_per_row, NULL) AS rows_for_target
FROM {TABLE_ENTRIES} WHERE status = 1
GROUP BY table_name HAVING count(DISTINCT record_count) > 1
"""

# Baseline that the lateness model must match: each firm's late rate in the training period.
FIRM_LATE_SHARE_SQL = f"""
WITH trades AS (
    SELECT sequence_number, traderfirm, delay > 60 AS is_late, traded_at >= '2024-03-01' AS is_scored
    FROM {TRADES_WITH_DELAY}
), firms AS (SELECT traderfirm, avg(is_late::INTEGER) AS share FROM trades WHERE NOT is_scored GROUP BY ALL)
SELECT sequence_number, is_late,
    coalesce(share, (SELECT avg(is_late::INTEGER) FROM trades WHERE NOT is_scored)) AS late_probability
FROM trades LEFT JOIN firms USING (traderfirm) WHERE is_scored
"""

# Seasonal naive baseline that the forecast must beat: repeat each count from a week earlier.
REPEATED_WEEK_SQL = f"""
WITH counts AS (SELECT symbol, hour_start, count(*) AS trades FROM {STORED_TRADES} GROUP BY ALL), hours AS (
    SELECT symbol, unnest(range(TIMESTAMP '2024-02-19', TIMESTAMP '2024-02-26', INTERVAL 1 HOUR)) AS hour_start
    FROM (SELECT DISTINCT symbol FROM counts WHERE symbol IS NOT NULL AND hour_start < '2024-02-19')
)
SELECT hours.symbol, hours.hour_start,
    coalesce(actual.trades, 0) AS actual_trades, coalesce(earlier.trades, 0)::DOUBLE AS forecast_trades
FROM hours
LEFT JOIN counts AS actual USING (symbol, hour_start)
LEFT JOIN counts AS earlier
    ON earlier.symbol = hours.symbol AND earlier.hour_start = hours.hour_start - INTERVAL 168 HOUR
"""
