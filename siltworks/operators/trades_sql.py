"""Trade parsing and validation rules as DuckDB SQL fragments, used to build reference queries for the tests."""

from siltworks.functions.payloads_sql import (
    parse_number_sql,
    extract_json_string,
    messages,
)
from siltworks.schemas import TRADE_COLUMNS, TRADE_JSON_FIELDS

TRADE_FIELDS = ", ".join(f'"{column}"' for column in TRADE_COLUMNS)
TRADE_TABLE_COLUMNS = f"{TRADE_FIELDS}, record_key, trade_datetime, day, hour"


def _with_derived_columns_sql(trades: str) -> str:
    return f"""(
        SELECT *,
            {parse_number_sql('"timestamp"', "[+-]?[0-9]{1,10}", "BIGINT")} AS event_seconds,
            {parse_number_sql("quantity", "[0-9]{1,9}", "INTEGER")} AS quantity_number,
            {parse_number_sql("price", "[0-9]{1,9}(?:[.][0-9]{1,4})?", "DECIMAL(13,4)")} AS price_number,
            make_timestamp(event_seconds * 1000000) AS traded_at,
            date_trunc('hour', traded_at) AS hour_start,
            tradeid || '#' || "timestamp" AS record_key,
            strftime(traded_at, '%Y-%m-%d %H:%M:%S') AS trade_datetime,
            day(traded_at)::VARCHAR AS day,
            hour(traded_at)::VARCHAR AS hour
        FROM {trades}
    )"""


def _parse_trades_sql(table: str, payload_col: str) -> str:
    fields = ", ".join(
        f'{extract_json_string("message", name)} AS "{name.lower()}"'
        for name in TRADE_JSON_FIELDS
    )
    return _with_derived_columns_sql(
        f"(SELECT *, {fields} FROM {messages(table, payload_col)})"
    )


STORED_TRADES = _with_derived_columns_sql("stored_trades")
SHARD_TRADE_MESSAGES = _parse_trades_sql("shard_trades", "data")
SHARD_TRADES = f"(SELECT * FROM {SHARD_TRADE_MESSAGES} WHERE tradeid IS NOT NULL)"
TOPIC_TRADES = f"(SELECT * FROM {_parse_trades_sql('topic_trades', 'value')} WHERE tradeid IS NOT NULL)"
TRADES_WITH_DELAY = f"""(
    SELECT *, epoch(date_trunc('second', arrived_at))::BIGINT - event_seconds AS delay
    FROM {SHARD_TRADES} WHERE event_seconds IS NOT NULL
)"""
PRICED_TRADES = f"""(
    SELECT * FROM {STORED_TRADES}
    WHERE tradeid IS NOT NULL AND symbol IS NOT NULL AND event_seconds IS NOT NULL
        AND quantity_number > 0 AND price_number > 0
)"""
