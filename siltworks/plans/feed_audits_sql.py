"""DuckDB reference queries for testing :mod:`siltworks.plans.feed_audits`."""

from siltworks.functions.payloads_sql import messages
from siltworks.operators.change_records_sql import (
    ENVELOPES,
    FILE_POINTERS,
    FLAT_RECORDS,
)
from siltworks.schemas import ORDER_LINE_JSON_FIELDS, TRADE_JSON_FIELDS

CHANGE_FEED_RECONCILE_SQL = f"""
SELECT line_id, count(*) FILTER (feed = 'file') AS file_count,
    count(*) FILTER (feed = 'shard') AS shard_count, count(*) FILTER (feed = 'topic') AS topic_count
FROM (
    SELECT line_id, 'file' AS feed FROM change_file_rows WHERE op IS NOT NULL
    UNION ALL SELECT line_id, 'shard' FROM {ENVELOPES} WHERE table_name = 'ORDER_LINE'
    UNION ALL SELECT line_id, 'topic' FROM {FLAT_RECORDS}
)
WHERE line_id IS NOT NULL
GROUP BY line_id HAVING NOT (file_count = shard_count AND shard_count = topic_count)
"""

FILE_POINTER_AUDIT_SQL = f"""
SELECT file_path, coalesce(notices, 0) AS pointer_count, coalesce(landed_rows, 0) AS row_count,
    CASE
        WHEN file_path IS NULL THEN 'no_path'
        WHEN row_count = 0 THEN 'missing_file'
        WHEN pointer_count = 0 THEN 'unannounced'
        WHEN pointer_count > 1 THEN 'repeated'
        ELSE 'ok'
    END AS status,
    row_count * (pointer_count - 1) AS surplus_rows
FROM (SELECT file_path, count(*) AS notices FROM {FILE_POINTERS} GROUP BY ALL)
FULL JOIN (SELECT file_path, count(*) AS landed_rows FROM change_file_rows GROUP BY ALL) USING (file_path)
"""

TOPIC_OFFSET_GAPS_SQL = " UNION ALL ".join(f"""
    SELECT '{feed}' AS feed, msg_partition,
        lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) + 1 AS first_missing,
        msg_offset - 1 AS last_missing, msg_offset - first_missing AS missing_count,
        make_timestamp(epoch_us(arrived_at)) AS resumed_at
    FROM {feed} QUALIFY missing_count > 0
    """ for feed in ("topic_trades", "topic_changes"))

PAYLOAD_FIELD_DRIFT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{feed}' AS feed, field_name,
        CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
        count(*) AS message_count, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen,
        field_name IN {schema_fields} AS declared
    FROM (
        SELECT arrived_at, field_name, json_type(
            list_reverse(json_extract(message, '$.*'))[list_position(list_reverse(json_keys(message)), field_name)]
        ) AS kind
        FROM (SELECT *, unnest(list_distinct(json_keys(message))) AS field_name FROM {messages(feed, payload_column)})
    )
    GROUP BY ALL
    """
    for feed, payload_column, schema_fields in (
        ("shard_trades", "data", TRADE_JSON_FIELDS),
        ("topic_changes", "value", ORDER_LINE_JSON_FIELDS),
    )
)

FREQUENT_PARTITION_KEYS_SQL = """
SELECT partition_key, count(*) AS approx_records, count(*) / (SELECT count(*) FROM shard_trades) AS share
FROM shard_trades GROUP BY partition_key HAVING count(*) * 100 >= (SELECT count(*) FROM shard_trades)
"""
