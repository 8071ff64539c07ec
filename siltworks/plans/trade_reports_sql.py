"""DuckDB reference queries used to test :mod:`siltworks.plans.trade_reports`."""

from siltworks.operators.trades_sql import PRICED_TRADES, STORED_TRADES, TRADE_FIELDS

RECORD_KEY_AUDIT_SQL = f"""
SELECT record_key, count(*) AS row_count, count(DISTINCT ({TRADE_FIELDS})) AS version_count,
    version_count > 1 AS conflicting
FROM {STORED_TRADES} WHERE record_key IS NOT NULL GROUP BY record_key HAVING row_count > 1
"""

TRADE_PRICE_BARS_SQL = f"""
SELECT symbol, hour_start,
    first(price_number ORDER BY traded_at, tradeid, price_number) AS open_price,
    max(price_number) AS high_price, min(price_number) AS low_price,
    last(price_number ORDER BY traded_at, tradeid, price_number) AS close_price,
    count(*) AS trade_count, sum(quantity_number)::BIGINT AS volume,
    sum(price_number::DECIMAL(24,4) * quantity_number)::DOUBLE / volume AS average_price
FROM {PRICED_TRADES} GROUP BY symbol, hour_start
"""

TRADE_PRICE_OUTLIERS_SQL = f"""
SELECT tradeid, symbol, date_trunc('week', traded_at)::DATE AS week_start, traded_at, price_number AS price,
    quantile_disc(price_number, 0.5) OVER (PARTITION BY symbol, week_start) AS median_price
FROM {PRICED_TRADES}
QUALIFY price_number > 3 * median_price OR 3 * price_number < median_price
"""

# Exact baseline for validating the approximate distinct counts.
EXACT_KEYS_PER_PARTITION_SQL = f"""
SELECT CASE grouping(day, hour) WHEN 0 THEN 'hour' WHEN 1 THEN 'day' ELSE 'all' END AS level, day, hour,
    count(*) AS row_count, count(DISTINCT record_key) AS keys, count(DISTINCT tradername) AS traders
FROM {STORED_TRADES} GROUP BY ROLLUP (day, hour)
"""
