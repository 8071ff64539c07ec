"""Parse and validate trade messages and transform them into trade table rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltworks.functions.payloads import is_blank, decode_payload, with_text_message
from siltworks.functions.planning import with_pushdown_barrier
from siltworks.functions.text import price_number, quantity_number, record_key
from siltworks.functions.times import day_hour_partitions, epoch_seconds, utc_text
from siltworks.schemas import TRADE_COLUMNS, TRADE_JSON_FIELDS


def event_seconds() -> Column:
    """Return a trade's event time in epoch seconds, or null if its ``timestamp`` is invalid."""
    return epoch_seconds(F.col("timestamp"))


def trade_key() -> Column:
    """Build a trade's record key from ``tradeid`` and ``timestamp``."""
    return record_key(F.col("tradeid"), F.col("timestamp"))


def _with_trade_fields(messages: DataFrame, columns: Sequence[str]) -> DataFrame:
    json_fields = [
        field for field in TRADE_JSON_FIELDS if field.lower() in {"tradeid", *columns}
    ]
    parsed = with_text_message(messages, decode_payload(F.col("payload")), json_fields)
    return parsed.withColumns(
        {name.lower(): F.col(f"message.{name}") for name in json_fields}
    )


def parse_trades(
    messages: DataFrame, columns: Sequence[str] = TRADE_COLUMNS
) -> DataFrame:
    """Parse each message into a trade row, dropping any that is not a JSON object with a ``tradeId``.

    ``payload`` is replaced by ``tradeid`` and the requested trade columns, as raw strings. The other
    transport columns are preserved. Requesting fewer columns reduces the parsing cost.
    """
    trades = _with_trade_fields(messages, columns).filter(F.col("tradeid").isNotNull())
    return trades.drop("payload", "message")


def parse_timestamped_trades(
    messages: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Parse trades with a valid event time, adding ``event_seconds`` and the delivery latency ``delay_seconds``."""
    return (
        parse_trades(messages, ["timestamp", *columns])
        .withColumn("event_seconds", event_seconds())
        .filter(F.col("event_seconds").isNotNull())
        .withColumn(
            "delay_seconds", F.unix_seconds("arrived_at") - F.col("event_seconds")
        )
    )


def with_trade_partitions(trades: DataFrame) -> DataFrame:
    """Derive ``day`` and ``hour`` from the event time, so late-arriving trades land in the correct partition."""
    return trades.withColumns(day_hour_partitions(event_seconds()))


def to_trade_table_rows(
    trades: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Project trades to the trade table schema, preceded by ``passthrough_columns``.

    Trades without a valid event time are kept, with null datetime and partition values.
    """
    projected = trades.select(
        *passthrough_columns,
        *TRADE_COLUMNS,
        trade_key().alias("record_key"),
        utc_text(event_seconds()).alias("trade_datetime"),
    )
    return with_trade_partitions(projected)


def filter_priced_trades(trades: DataFrame) -> DataFrame:
    """Return trades valid for price statistics: non-null ID, symbol and event time, and positive quantity and price."""
    numeric_fields = F.struct(
        event_seconds().alias("event_seconds"),
        quantity_number(F.col("quantity")).alias("quantity"),
        price_number(F.col("price")).alias("price"),
    )
    return (
        trades.filter("tradeid IS NOT NULL AND symbol IS NOT NULL")
        .select(
            "tradeid", "symbol", with_pushdown_barrier(numeric_fields).alias("numbers")
        )
        .select("tradeid", "symbol", "numbers.*")
        .filter("event_seconds IS NOT NULL AND quantity > 0 AND price > 0")
    )


def faulty_trade_messages(messages: DataFrame) -> DataFrame:
    """Return messages that the trade load drops or stores with invalid values, with the first failure as ``reason``.

    ``dropped`` distinguishes the two cases. The input columns, including the payload, are unchanged.
    """
    reason = (
        F.when(
            F.col("message").isNull(),
            F.when(is_blank(F.col("payload")), "empty").otherwise("malformed"),
        )
        .when(F.col("tradeid").isNull(), "no_trade_id")
        .when(event_seconds().isNull(), "bad_timestamp")
        .when(F.zeroifnull(quantity_number(F.col("quantity"))) == 0, "bad_quantity")
        .when(F.zeroifnull(price_number(F.col("price"))) == 0, "bad_price")
    )
    return (
        _with_trade_fields(messages, ["timestamp", "quantity", "price"])
        .select(
            *messages.columns,
            reason.alias("reason"),
            F.col("tradeid").isNull().alias("dropped"),
        )
        .filter(F.col("reason").isNotNull())
    )
