"""DuckDB reference queries used to test :mod:`siltworks.plans.order_tables`."""

from siltworks.operators.change_records_sql import LINE_COLUMNS, YEAR_MONTH_COLUMNS

UPDATE_ORDER_DISCOUNTS_SQL = f"""
SELECT * REPLACE (
    if(
        quantity >= 20 AND year(order_date) = 2024, round(discount + unit_price * 0.05, 10), discount
    )::DECIMAL(38,10) AS discount
)
FROM (SELECT {LINE_COLUMNS}, {YEAR_MONTH_COLUMNS} FROM change_file_rows)
"""

# Covers only the compaction report columns that are independent of the file layout.
PARTITION_CONTENTS_SQL = f"""
SELECT {YEAR_MONTH_COLUMNS}, count(*) AS record_count, coalesce(sum(quantity), 0)::BIGINT AS quantity_sum
FROM change_file_rows GROUP BY ALL
"""
