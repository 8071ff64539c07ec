"""DuckDB reference query for testing :mod:`siltworks.streaming.orders`."""

from siltworks.functions.payloads_sql import member, extract_json_string
from siltworks.operators.change_records_sql import ENVELOPES

WHOLE_ORDERS_STREAM_SQL = f"""
WITH changes AS (
    SELECT table_name = 'ORDER_HEAD' AS is_head, if(is_head, order_id, line_id) AS id,
        if(json_type({member("record", "CARRIER")}) = 'VARCHAR', {extract_json_string("record", "CARRIER")}, NULL) AS carrier,
        order_id, quantity, operation, changed_at, sequence_number
    FROM {ENVELOPES}
    WHERE table_name IN ('ORDER_HEAD', 'ORDER_LINE') AND operation IN ('insert', 'update', 'delete')
        AND changed_at IS NOT NULL
), newest AS (
    SELECT * FROM changes WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY is_head, id ORDER BY changed_at DESC, sequence_number DESC) = 1
)
SELECT order_id,
    CASE WHEN bool_and(is_head) THEN 'head_only' WHEN bool_or(is_head) THEN 'both' ELSE 'lines_only' END AS status,
    max(carrier) FILTER (is_head) AS carrier,
    count(*) FILTER (NOT is_head) AS line_count,
    coalesce(sum(quantity) FILTER (NOT is_head), 0)::BIGINT AS quantity_sum
FROM newest WHERE operation != 'delete' AND order_id IS NOT NULL
GROUP BY order_id
"""
