"""DuckDB reference queries for testing :mod:`siltworks.plans.order_sales`."""

from siltworks.plans.order_history_sql import CURRENT_ORDER_LINES_SQL

MONTHLY_ORDER_TOTALS_SQL = f"""
SELECT CASE grouping(year, month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'all' END AS level, year, month,
    count(*) AS line_count, count(DISTINCT order_id) AS order_count,
    coalesce(sum(quantity * unit_price), 0) AS gross_amount,
    coalesce(sum(quantity * discount), 0) AS discount_amount,
    coalesce(sum(quantity * supply_cost), 0) AS cost_amount,
    coalesce(sum(quantity * tax), 0) AS tax_amount
FROM ({CURRENT_ORDER_LINES_SQL}) WHERE order_date IS NOT NULL
GROUP BY ROLLUP (year, month)
"""

TOP_PRODUCTS_BY_MONTH_SQL = f"""
SELECT year, month,
    (row_number() OVER (PARTITION BY year, month ORDER BY gross_amount DESC, product_id))::INTEGER AS sales_rank,
    product_id, gross_amount, quantity_sum
FROM (
    SELECT year, month, product_id, sum(quantity * unit_price) AS gross_amount, sum(quantity)::BIGINT AS quantity_sum
    FROM ({CURRENT_ORDER_LINES_SQL})
    WHERE order_date IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL
    GROUP BY ALL
)
QUALIFY sales_rank <= 10
"""
