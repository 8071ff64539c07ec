"""DuckDB SQL fragments for the CDC parsing rules, used in the reference queries that tests compare job output with."""

from siltworks.functions.payloads_sql import (
    NUMBER_PATTERN,
    parse_number_sql,
    member,
    extract_json_integer,
    extract_json_string,
    messages,
)
from siltworks.schemas import AMOUNT_TYPE, ORDER_LINE_COLUMNS, ORDER_LINE_TYPES

LINE_COLUMNS = ", ".join(ORDER_LINE_COLUMNS)
YEAR_MONTH_COLUMNS = (
    "year(order_date)::VARCHAR AS year, month(order_date)::VARCHAR AS month"
)
CHANGE_TABLE_COLUMNS = f"""{LINE_COLUMNS}, order_id || '#' || line_id AS record_key, {YEAR_MONTH_COLUMNS},
    'year=' || year(order_date) || '/month=' || month(order_date) AS record_partition_key"""

_LOCAL_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?"


def _field_sql(record: str, column: str) -> str:
    field = column.upper()
    data_type = ORDER_LINE_TYPES[column]
    if data_type == "date":
        return rf"try_cast(regexp_extract({extract_json_string(record, field)}, '^(\d{{4}}-\d\d-\d\d)', 1) AS DATE)"
    if data_type != AMOUNT_TYPE:
        return extract_json_integer(record, field, data_type)
    # DuckDB parses unquoted decimals as doubles, so extract the digits from the raw message to preserve precision.
    number_text = rf"""CASE json_type({member(record, field)})
        WHEN 'DOUBLE' THEN regexp_extract(text, '(?s).*"{field}"\s*:\s*({NUMBER_PATTERN})', 1)
        ELSE {extract_json_string(record, field)} END"""
    return parse_number_sql(number_text, NUMBER_PATTERN, AMOUNT_TYPE)


def _fields_sql(record: str) -> str:
    return ", ".join(
        f"{_field_sql(record, column)} AS {column}" for column in ORDER_LINE_COLUMNS
    )


FLAT_RECORDS = (
    f"(SELECT *, {_fields_sql('message')} FROM {messages('topic_changes', 'value')})"
)

ENVELOPES = rf"""(
    SELECT *, {_fields_sql("record")},
        {extract_json_string("meta", "schema-name")} AS schema_name,
        {extract_json_string("meta", "table-name")} AS table_name,
        {extract_json_string("meta", "record-type")} AS record_type,
        {extract_json_string("meta", "operation")} AS operation,
        {extract_json_string("meta", "timestamp")} AS stamp,
        CASE
            WHEN regexp_full_match(stamp, '{_LOCAL_TIMESTAMP_PATTERN}') THEN try_cast(stamp AS TIMESTAMP)
            WHEN regexp_full_match(stamp, '{_LOCAL_TIMESTAMP_PATTERN}(Z|[+-]\d\d(:?\d\d)?)')
                THEN make_timestamp(epoch_us(try_cast(stamp AS TIMESTAMPTZ)))
        END AS changed_at,
        {extract_json_integer("meta", "transaction-id")} AS transaction_id,
        coalesce(json_type(record) = 'OBJECT', false) AS has_data
    FROM (
        SELECT *, {member("message", "data")} AS record, {member("message", "metadata")} AS meta
        FROM {messages("shard_changes", "data")}
    )
)"""

ORDER_LINE_CHANGES = f"""(
    SELECT * FROM {ENVELOPES}
    WHERE table_name = 'ORDER_LINE' AND operation IN ('insert', 'update', 'delete')
        AND line_id IS NOT NULL AND changed_at IS NOT NULL
)"""

FILE_POINTERS = f"""(
    SELECT *, {extract_json_string("message", "filePath")} AS file_path FROM {messages("file_pointers", "data")}
)"""
