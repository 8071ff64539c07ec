"""Schemas for the source messages and the tables derived from them."""

# JSON fields of a trade message, as named by producers. All are stored as strings.
TRADE_JSON_FIELDS = (
    "tradeId",
    "symbol",
    "quantity",
    "price",
    "timestamp",
    "description",
    "traderName",
    "traderFirm",
)
TRADE_COLUMNS = tuple(field.lower() for field in TRADE_JSON_FIELDS)

AMOUNT_TYPE = "decimal(38,10)"

# Order-line columns. Their names are uppercase in messages and change files.
ORDER_LINE_TYPES = {
    "line_id": "bigint",
    "line_number": "int",
    "order_id": "bigint",
    "product_id": "bigint",
    "quantity": "int",
    "unit_price": AMOUNT_TYPE,
    "discount": AMOUNT_TYPE,
    "supply_cost": AMOUNT_TYPE,
    "tax": AMOUNT_TYPE,
    "order_date": "date",
}
ORDER_LINE_COLUMNS = tuple(ORDER_LINE_TYPES)
ORDER_LINE_JSON_FIELDS = tuple(column.upper() for column in ORDER_LINE_COLUMNS)

ENTRY_COLUMNS = ("id", "name", "dt", "hh")

ENTRY_SCHEMA = "id bigint, name string, dt string, hh string"
TRADE_SCHEMA = ", ".join(
    f"{column} string"
    for column in (*TRADE_COLUMNS, "record_key", "trade_datetime", "day", "hour")
)
ORDER_LINE_SCHEMA = ", ".join(
    f"{column} {data_type}" for column, data_type in ORDER_LINE_TYPES.items()
)
ORDER_CHANGE_SCHEMA = f"{ORDER_LINE_SCHEMA}, record_key string, year string, month string, record_partition_key string"

ENTRY_PARTITIONS = ("dt", "hh")
TRADE_PARTITIONS = ("day", "hour")
ORDER_PARTITIONS = ("year", "month")

SHARD_SCHEMA = (
    "sequence_number bigint, partition_key string, arrived_at timestamp, data binary"
)
TOPIC_SCHEMA = "msg_offset bigint, msg_partition int, arrived_at timestamp, msg_key binary, value binary"
STATEMENT_SCHEMA = (
    f"statement_id bigint, issued_at timestamp, kind string, {ENTRY_SCHEMA}"
)

_COUNTS_TYPE = "array<struct<field_id int, value bigint>>"
_BOUNDS_TYPE = "array<struct<field_id int, value string>>"

# Schema of each dataset in a data directory.
DATASET_SCHEMAS = {
    "shard_trades": SHARD_SCHEMA,
    "shard_changes": SHARD_SCHEMA,
    "file_pointers": SHARD_SCHEMA,
    "topic_trades": TOPIC_SCHEMA,
    "topic_changes": TOPIC_SCHEMA,
    "stored_trades": ", ".join(f"{column} string" for column in TRADE_COLUMNS),
    "change_file_rows": f"file_path string, row_no bigint, written_at timestamp, op string, {ORDER_LINE_SCHEMA}",
    "entries": ENTRY_SCHEMA,
    "entry_statements": STATEMENT_SCHEMA,
    "commit_log": "snapshot_id bigint, table_name string, parent_id bigint, committed_at timestamp, app_id string",
    "commit_files": f"""
        snapshot_id bigint, status int, file_path string, file_format string,
        partition_values struct<dt string, hh string>, record_count bigint, file_size_in_bytes bigint,
        column_sizes {_COUNTS_TYPE}, value_counts {_COUNTS_TYPE}, null_value_counts {_COUNTS_TYPE},
        lower_bounds {_BOUNDS_TYPE}, upper_bounds {_BOUNDS_TYPE}, split_offsets array<bigint>
    """,
    "part": "p_partkey bigint, p_name string, p_type string",
}
