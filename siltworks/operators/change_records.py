"""Parse change data capture (CDC) messages into order-line rows.

Flat records have the order-line columns at the top level. Enveloped records nest them under ``data``, alongside
``metadata`` with the source table, operation, timestamp and transaction ID.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltworks.functions.payloads import (
    is_blank,
    decode_payload,
    cast_variant,
    with_text_message,
    with_typed_message,
    with_variant_message,
)
from siltworks.functions.planning import with_pushdown_barrier
from siltworks.functions.text import any_number, record_key
from siltworks.functions.times import iso_timestamp, leading_date, year_month_partitions
from siltworks.schemas import (
    AMOUNT_TYPE,
    ORDER_LINE_COLUMNS,
    ORDER_LINE_JSON_FIELDS,
    ORDER_LINE_TYPES,
)

# Order source tables and row-level operations, as they appear in CDC envelopes.
ORDER_HEAD_TABLE = "ORDER_HEAD"
ORDER_LINE_TABLE = "ORDER_LINE"
ROW_OPERATIONS = ("insert", "update", "delete")

# Envelope metadata: output column -> (JSON field, data type).
METADATA_FIELDS = {
    "schema_name": ("schema-name", "string"),
    "table_name": ("table-name", "string"),
    "record_type": ("record-type", "string"),
    "operation": ("operation", "string"),
    "changed_at": ("timestamp", "timestamp"),
    "transaction_id": ("transaction-id", "bigint"),
}

_RECORD_FIELDS = {
    column: (column.upper(), data_type)
    for column, data_type in ORDER_LINE_TYPES.items()
}
_TEXT_PARSERS = {"date": leading_date, "timestamp": iso_timestamp}


def _select_fields(
    fields: dict[str, tuple[str, str]], columns: Sequence[str], parent: str
) -> tuple[dict[str, str], dict[str, Column]]:
    """Return the schema to parse under ``parent`` and the expressions for the requested columns found in ``fields``."""
    schema, exprs = {}, {}
    for column, (field, data_type) in fields.items():
        if column in columns:
            value = F.col(f"{parent}.`{field}`")
            parser = _TEXT_PARSERS.get(data_type)
            schema[field], exprs[column] = (
                ("string", parser(value)) if parser else (data_type, value)
            )
    return schema, exprs


def parse_flat_records(
    messages: DataFrame, columns: Sequence[str] = ORDER_LINE_COLUMNS
) -> DataFrame:
    """Add the requested order-line columns to every message. Missing fields and type mismatches become null."""
    schema, exprs = _select_fields(_RECORD_FIELDS, columns, "message")
    return (
        with_typed_message(messages, decode_payload(F.col("payload")), schema)
        .withColumns(exprs)
        .drop("message")
    )


def parse_envelopes(
    messages: DataFrame, columns: Sequence[str] = ORDER_LINE_COLUMNS
) -> DataFrame:
    """Add the requested order-line and metadata columns, and ``has_data``, to every message."""
    data_schema, data_exprs = _select_fields(_RECORD_FIELDS, columns, "message.data")
    meta_schema, meta_exprs = _select_fields(
        METADATA_FIELDS, columns, "message.metadata"
    )
    return (
        with_typed_message(
            messages,
            decode_payload(F.col("payload")),
            {"data": data_schema, "metadata": meta_schema},
        )
        .withColumns(
            {**data_exprs, **meta_exprs, "has_data": F.isnotnull("message.data")}
        )
        .drop("message")
    )


def parse_file_pointers(messages: DataFrame) -> DataFrame:
    """Add ``file_path`` to every change-file arrival notification, or null if the message has no path."""
    parsed = with_text_message(messages, decode_payload(F.col("payload")), ["filePath"])
    return parsed.withColumn("file_path", F.col("message.filePath")).drop("message")


def order_line_changes(
    messages: DataFrame, columns: Sequence[str] = ORDER_LINE_COLUMNS
) -> DataFrame:
    """Return the order-line inserts, updates and deletes that have both a line ID and a timestamp.

    The result includes ``line_id``, ``operation`` and ``changed_at`` in addition to the requested columns.
    """
    return parse_envelopes(
        messages, [*columns, "line_id", "table_name", "operation", "changed_at"]
    ).filter(
        (F.col("table_name") == ORDER_LINE_TABLE)
        & F.col("operation").isin(*ROW_OPERATIONS)
        & F.isnotnull("line_id")
        & F.isnotnull("changed_at")
    )


def parse_order_changes(messages: DataFrame) -> DataFrame:
    """Return the order-header and order-line inserts, updates and deletes that have both an ID and a timestamp.

    ``row_key`` concatenates the source table name and the row ID. ``carrier`` is null unless it was sent as a string.
    """
    data_schema, data_exprs = _select_fields(
        _RECORD_FIELDS, ["line_id", "order_id", "quantity"], "message.data"
    )
    meta_schema, meta_exprs = _select_fields(
        METADATA_FIELDS, ["table_name", "operation", "changed_at"], "message.metadata"
    )
    schema = {"data": {**data_schema, "CARRIER": "variant"}, "metadata": meta_schema}
    carrier = F.when(
        F.schema_of_variant("message.data.CARRIER") == "STRING",
        F.col("message.data.CARRIER"),
    )
    table = F.col("table_name")
    row_id = F.when(table == ORDER_HEAD_TABLE, F.col("order_id")).when(
        table == ORDER_LINE_TABLE, F.col("line_id")
    )
    return (
        with_typed_message(messages, decode_payload(F.col("payload")), schema)
        .withColumns({**data_exprs, **meta_exprs, "carrier": carrier.cast("string")})
        .withColumn("row_key", record_key(table, row_id))
        .filter(
            F.col("operation").isin(*ROW_OPERATIONS)
            & F.isnotnull("row_key")
            & F.isnotnull("changed_at")
        )
        .drop("message")
    )


def with_order_partitions(order_lines: DataFrame) -> DataFrame:
    """Add ``year`` and ``month`` partition columns derived from the order date."""
    return order_lines.withColumns(year_month_partitions(F.col("order_date")))


def to_change_table_rows(
    order_lines: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Project order lines onto the append-only change table's schema, followed by ``extra_columns``."""
    return with_order_partitions(order_lines).select(
        *ORDER_LINE_COLUMNS,
        record_key(F.col("order_id"), F.col("line_id")).alias("record_key"),
        "year",
        "month",
        F.concat(F.lit("year="), "year", F.lit("/month="), "month").alias(
            "record_partition_key"
        ),
        *extra_columns,
    )


def _is_missing(column: str) -> Column:
    field = f"message.{column.upper()}"
    return F.expr(f"{field} IS NULL OR is_variant_null({field})")


def _is_invalid(column: str) -> Column:
    field = f"message.{column.upper()}"
    data_type = ORDER_LINE_TYPES[column]
    parser = {**_TEXT_PARSERS, AMOUNT_TYPE: any_number}.get(data_type)
    return F.isnull(
        parser(cast_variant(field, "string"))
        if parser
        else cast_variant(field, data_type)
    )


def faulty_flat_records(messages: DataFrame) -> DataFrame:
    """Return the messages that the flat load drops or stores with a missing field.

    ``reason`` is the first validation failure, and ``dropped`` distinguishes the two cases. The input columns,
    including the payload, are unchanged.
    """
    schema = {**dict.fromkeys(ORDER_LINE_JSON_FIELDS, "variant"), "data": {}}
    optional_columns = [
        column
        for column in ORDER_LINE_COLUMNS
        if column not in ("order_date", "line_id", "order_id")
    ]
    reason = (
        F.when(
            F.isnull("message"),
            F.when(is_blank(F.col("payload")), "empty").otherwise("malformed"),
        )
        .when(
            _is_missing("order_date"),
            F.when(F.isnull("message.data"), "no_date").otherwise("enveloped"),
        )
        .when(_is_invalid("order_date"), "bad_date")
        .when(_is_invalid("line_id") | _is_invalid("order_id"), "no_key")
        .when(
            reduce(
                or_,
                (
                    ~_is_missing(column) & _is_invalid(column)
                    for column in optional_columns
                ),
            ),
            "bad_field",
        )
    )
    return (
        with_variant_message(messages, decode_payload(F.col("payload")), schema)
        .select(*messages.columns, with_pushdown_barrier(reason).alias("reason"))
        .filter(F.isnotnull("reason"))
        .withColumn("dropped", ~F.col("reason").isin("no_key", "bad_field"))
    )
