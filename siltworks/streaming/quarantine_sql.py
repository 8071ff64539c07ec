"""DuckDB reference queries for testing :mod:`siltworks.streaming.quarantine`."""

from siltworks.functions.payloads_sql import (
    IS_BLANK,
    NUMBER_PATTERN,
    member,
    extract_json_string,
)
from siltworks.operators.change_records_sql import ENVELOPES, FLAT_RECORDS
from siltworks.operators.trades_sql import SHARD_TRADE_MESSAGES

TRADE_QUARANTINE_STREAM_SQL = f"""
SELECT sequence_number, arrived_at,
    CASE
        WHEN {IS_BLANK} THEN 'empty'
        WHEN message IS NULL THEN 'malformed'
        WHEN tradeid IS NULL THEN 'no_trade_id'
        WHEN event_seconds IS NULL THEN 'bad_timestamp'
        WHEN coalesce(quantity_number, 0) = 0 THEN 'bad_quantity'
        WHEN coalesce(price_number, 0) = 0 THEN 'bad_price'
    END AS reason,
    reason IN ('empty', 'malformed', 'no_trade_id') AS dropped,
    octet_length(payload)::INTEGER AS payload_bytes
FROM {SHARD_TRADE_MESSAGES}
WHERE reason IS NOT NULL
"""

_HAS_INVALID_INTEGER = " OR ".join(
    f"({extract_json_string('message', column.upper())} IS NOT NULL AND {column} IS NULL)"
    for column in ("product_id", "line_number", "quantity")
)
_HAS_INVALID_AMOUNT = " OR ".join(
    f"NOT regexp_full_match({extract_json_string('message', name)}, ' *{NUMBER_PATTERN} *')"
    for name in ("UNIT_PRICE", "DISCOUNT", "SUPPLY_COST", "TAX")
)

CHANGE_QUARANTINE_STREAM_SQL = f"""
SELECT msg_partition, msg_offset,
    CASE
        WHEN {IS_BLANK} THEN 'empty'
        WHEN message IS NULL THEN 'malformed'
        WHEN {extract_json_string("message", "ORDER_DATE")} IS NULL
            THEN if(json_type({member("message", "data")}) = 'OBJECT', 'enveloped', 'no_date')
        WHEN order_date IS NULL THEN 'bad_date'
        WHEN line_id IS NULL OR order_id IS NULL THEN 'no_key'
        WHEN {_HAS_INVALID_INTEGER} OR {_HAS_INVALID_AMOUNT} THEN 'bad_field'
    END AS reason,
    reason NOT IN ('no_key', 'bad_field') AS dropped
FROM {FLAT_RECORDS}
WHERE reason IS NOT NULL
"""

ROUTE_CHANGES_STREAM_SQL = f"""
SELECT sequence_number, schema_name, table_name, record_type, operation, changed_at, transaction_id, has_data
FROM {ENVELOPES}
"""
