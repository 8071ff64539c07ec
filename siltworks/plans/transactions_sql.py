"""DuckDB reference queries used to test :mod:`siltworks.plans.transactions`."""

from siltworks.operators.change_records_sql import ORDER_LINE_CHANGES

CHANGE_TRANSACTION_SUMMARY_SQL = f"""
SELECT transaction_id,
    count(*) FILTER (operation = 'insert') AS insert_count,
    count(*) FILTER (operation = 'update') AS update_count,
    count(*) FILTER (operation = 'delete') AS delete_count,
    count(DISTINCT line_id) AS line_count,
    min(changed_at) AS first_changed_at, max(changed_at) AS last_changed_at, max(arrived_at) AS last_arrived_at,
    epoch_us(last_arrived_at) - epoch_us(last_changed_at) AS lag_microseconds
FROM {ORDER_LINE_CHANGES} WHERE transaction_id IS NOT NULL GROUP BY transaction_id
"""

# Propagates the minimum transaction ID across shared order lines until the labels converge.
TRANSACTION_REPLAY_GROUPS_SQL = f"""
WITH RECURSIVE touches AS MATERIALIZED (
    SELECT DISTINCT transaction_id, line_id FROM {ORDER_LINE_CHANGES} WHERE transaction_id IS NOT NULL
), labels(transaction_id, group_id) USING KEY (transaction_id) AS (
    SELECT DISTINCT transaction_id, transaction_id FROM touches
    UNION ALL
    SELECT touches.transaction_id, min(offer)
    FROM (SELECT line_id, min(group_id) AS offer FROM labels JOIN touches USING (transaction_id) GROUP BY line_id)
    JOIN touches USING (line_id)
    JOIN recurring.labels AS known ON known.transaction_id = touches.transaction_id
    WHERE offer < known.group_id
    GROUP BY touches.transaction_id
), sizes AS (
    SELECT group_id, count(DISTINCT transaction_id) AS group_transactions, count(DISTINCT line_id) AS group_lines
    FROM labels JOIN touches USING (transaction_id) GROUP BY group_id
)
SELECT transaction_id, group_id, group_transactions, group_lines FROM labels JOIN sizes USING (group_id)
"""
