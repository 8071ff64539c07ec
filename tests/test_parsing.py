"""Tests for parsing payloads into rows. All messages, valid or corrupted, are synthetic."""

from __future__ import annotations

import json
from datetime import date
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltworks.functions.payloads import (
    explode_json_fields,
    decode_payload,
    with_typed_message,
)
from siltworks.operators.change_records import (
    to_change_table_rows,
    faulty_flat_records,
    parse_envelopes,
    parse_flat_records,
)
from siltworks.operators.trades import (
    faulty_trade_messages,
    parse_trades,
    to_trade_table_rows,
)
from siltworks.session import create_literal_df
from tests.awkward_data import MALFORMED_PAYLOADS
from tests.comparing import collect_rows
from tests.helpers import as_payload, trade

ORDER_LINE = {
    "LINE_ID": 144,
    "LINE_NUMBER": 1,
    "ORDER_ID": 11,
    "QUANTITY": 142,
    "UNIT_PRICE": 36,
    "ORDER_DATE": "2015-03-17",
}


@pytest.fixture
def messages(spark):
    def build_messages_df(*payloads) -> DataFrame:
        return create_literal_df(
            spark, enumerate(map(as_payload, payloads)), "number int, payload binary"
        )

    return build_messages_df


def test_trades_get_record_key_and_event_time_partitions(messages):
    payloads = [
        trade("1", timestamp=1637766663),
        trade("2", timestamp="abc"),
        {"tradeId": 3},
        {"tradeid": "4"},
    ]
    trades_df = to_trade_table_rows(parse_trades(messages(*payloads))).select(
        "record_key", "trade_datetime", "day", "hour"
    )
    assert collect_rows(trades_df) == [
        ("1#1637766663", "2021-11-24 15:11:03", "24", "15"),
        ("2#abc", None, None, None),
        (None,) * 4,
    ]


def test_malformed_payloads_produce_no_valid_rows(messages):
    assert parse_trades(messages(*MALFORMED_PAYLOADS)).isEmpty()
    assert (
        parse_flat_records(messages(*MALFORMED_PAYLOADS))
        .filter("order_date IS NOT NULL")
        .isEmpty()
    )


def test_non_string_values_preserve_raw_json_text(messages):
    literals = [
        "39.10",
        "12345678.125",
        "1e2",
        "0.00001",
        "123456789012345678901234567890",
        "true",
        '{"a":[1]}',
    ]
    payloads = [
        f'{{"tradeId":"1", "description":"say \\"price\\":1.0", "price" : {value}}}'
        for value in literals
    ]
    assert collect_rows(
        parse_trades(messages(*payloads)).select("price", "description")
    ) == [(value, 'say "price":1.0') for value in literals]


def test_rejects_payloads_that_break_out_of_json_wrapper(messages):
    valid_payload = '{"tradeId":"x","ORDER_DATE":"2024-01-15","list":[1]}'
    injections = [
        f"{valid_payload}{suffix}"
        for suffix in (
            '],"z":[1',
            '],"complete":true} junk',
            f'],"items":[{valid_payload}',
        )
    ]
    messages_df = messages(valid_payload, *injections)
    assert collect_rows(parse_trades(messages_df).select("number")) == [(0,)]
    assert collect_rows(
        parse_flat_records(messages_df)
        .filter("order_date IS NOT NULL")
        .select("number")
    ) == [(0,)]
    for find_invalid in (faulty_trade_messages, faulty_flat_records):
        assert (
            collect_rows(find_invalid(messages_df).filter("dropped").select("reason"))
            == [("malformed",)] * 3
        )


def test_same_field_name_elsewhere_in_message_does_not_affect_value(messages):
    expected = {
        '"price":39.10,"meta":{"price":"x"}': ("39.10", None),
        '"price":"1","price":39.10': ("39.10", None),
        '"price":12345678.5,"old":{"price":"1"}': ("12345678.5", None),
        '"price":1e400': ("1e400", None),
        '"pric\\u0065":-0': ("-0", None),
        '"description":{"price":1.50,"l":[2.0,"3.0"]}': (
            None,
            '{"price":1.50,"l":[2.0,"3.0"]}',
        ),
    }
    messages_df = messages(
        *(
            f'{{"tradeId":"1","timestamp":5,"quantity":"1",{fields}}}'
            for fields in expected
        )
    )
    assert collect_rows(
        parse_trades(messages_df).select("price", "description")
    ) == list(expected.values())
    assert collect_rows(
        faulty_trade_messages(messages_df).select("number", "reason")
    ) == [(n, "bad_price") for n in (3, 4, 5)]


def test_parser_and_quarantine_agree_on_amount_validity(messages):
    exact_amount = Decimal("123456789012345678.9012")
    expected = {
        '"TAX":"1’200"': None,
        '"TAX":"1\\u2019200"': None,
        '"TAX":"١٢"': None,
        '"TAX":1.234567890123456789012e17,"QUANTITY":"x"': exact_amount,
        '"TAX":1.234567890123456789012e17': exact_amount,
        '"TAX":" 1.5","note":"é"': Decimal("1.5"),
    }
    messages_df = messages(
        *(
            f'{{"LINE_ID":1,"ORDER_ID":1,"ORDER_DATE":"2024-01-15",{fields}}}'
            for fields in expected
        )
    )
    assert collect_rows(parse_flat_records(messages_df).select("tax", "line_id")) == [
        (tax, 1) for tax in expected.values()
    ]
    assert collect_rows(
        faulty_flat_records(messages_df).select("number", "reason")
    ) == [(n, "bad_field") for n in range(4)]


def test_duplicate_json_key_uses_last_value(messages):
    trades_df = parse_trades(
        messages('{"tradeId":"1","tradeId":"2"}', '{"tradeId":"3","tradeId":null}')
    )
    assert collect_rows(trades_df.select("tradeid")) == [("2",)]
    lines_df = parse_flat_records(
        messages('{"QUANTITY":"x","QUANTITY":5}', '{"QUANTITY":5,"QUANTITY":"x"}')
    )
    assert collect_rows(lines_df.select("quantity")) == [(5,), (None,)]


def test_flat_and_enveloped_records_parse_to_same_row(messages):
    flat = ORDER_LINE
    enveloped = {"data": ORDER_LINE, "metadata": {"operation": "delete"}}
    fields = (144, 1, 11, None, 142, Decimal(36), None, None, None, date(2015, 3, 17))
    expected = [(*fields, "11#144", "2015", "3", "year=2015/month=3"), (None,) * 14]
    assert (
        collect_rows(
            to_change_table_rows(parse_flat_records(messages(flat, enveloped)))
        )
        == expected
    )
    assert (
        collect_rows(to_change_table_rows(parse_envelopes(messages(enveloped, flat))))
        == expected
    )


def test_type_mismatch_does_not_affect_other_fields(messages):
    invalid_ints = ['"5"', "2.5", "5.0", "4294967295", "true", "{}", '""']
    payloads = [
        f'{{"QUANTITY":{value},"DISCOUNT":"12,5","TAX":107684483.6868068933,"SUPPLY_COST":"1e2"}}'
        for value in invalid_ints
    ]
    lines_df = parse_flat_records(messages(*payloads)).select(
        "quantity", "discount", "tax", "supply_cost"
    )
    assert set(collect_rows(lines_df)) == {
        (None, None, Decimal("107684483.6868068933"), Decimal(100))
    }
    assert collect_rows(
        parse_flat_records(messages('{"TAX":"1,200"}')).select("tax")
    ) == [(None,)]


def test_explode_json_fields_returns_names_and_types(messages):
    payload = r'{"a":"1","a":1,"q":"17","o":{"x":1,"x":2},"s":"{}","l":[],"t":true,"n":null,"é\"":"null","":1e400}'
    fields_df = explode_json_fields(
        messages(payload), decode_payload(F.col("payload"))
    ).select("field_name", "json_type")
    assert dict(collect_rows(fields_df)) == {
        **dict.fromkeys(["q", "s", 'é"'], "string"),
        **{
            "a": "number",
            "": "number",
            "o": "object",
            "l": "array",
            "t": "boolean",
            "n": "null",
        },
    }


def is_json_object(payload: str) -> bool:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(payload, parse_constant=reject_constant), dict)
    except ValueError:
        return False


def test_validity_matches_python_json_parser_on_corrupted_messages(messages):
    rng = Random(1)
    valid_payload = (
        r'{"data":{"n":1,"s":"a\"b","x":[1.5,{"y":null}]},"s":"té","n":-20,"z":{}}'
    )

    def make_corrupted_payload() -> str:
        text = valid_payload
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", "", *"{}[],:\"'\\ \t0e-x"])
                + text[pos + rng.choice([0, 1, 1, 6]) :]
            )
        return text

    payloads = [make_corrupted_payload() for _ in range(5000)]
    field_types = {"data": {"n": "int", "s": "string"}, "s": "string", "n": "bigint"}
    parsed_df = with_typed_message(
        messages(*payloads), decode_payload(F.col("payload")), field_types
    )
    results = collect_rows(parsed_df.select("number", F.isnotnull("message")))
    assert [
        payloads[index]
        for index, is_valid in results
        if is_valid != is_json_object(payloads[index])
    ] == []
