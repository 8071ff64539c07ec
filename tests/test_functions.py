"""Tests for column expressions, using hand-picked values and exact Python arithmetic as a reference."""

from __future__ import annotations

import base64
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext
from itertools import product

import pytest
from pyspark.sql import functions as F

from siltworks.functions import bounds, decimals, text, times
from siltworks.schemas import AMOUNT_TYPE
from siltworks.session import create_literal_df
from tests.comparing import collect_rows
from tests.helpers import settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(spark, request):
    """Apply a function to a column of inputs, or to several columns if the inputs are tuples."""

    def apply_function(function, inputs, *types: str) -> list:
        rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
        df = create_literal_df(
            spark,
            rows,
            ", ".join(f"c{n} {dtype}" for n, dtype in enumerate(types or ["string"])),
        )
        return [
            value
            for (value,) in collect_rows(df.select(function(*map(F.col, df.columns))))
        ]

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield apply_function


@pytest.fixture
def check(evaluate):
    def assert_cases(function, cases: dict, *types: str) -> None:
        assert dict(zip(cases, evaluate(function, cases, *types))) == cases

    return assert_cases


def test_epoch_seconds(check):
    rejected = dict.fromkeys(
        [None, "", "abc", "1.5", "1637766663000", "5\n", "\t5", "５", "+"]
    )
    check(
        times.epoch_seconds,
        {"1637766663": 1637766663, " +5 ": 5, "-1": -1, "0007": 7, **rejected},
    )


def test_date_parts_use_utc_including_before_epoch(check):
    check(
        times.utc_text,
        {1637766663: "2021-11-24 15:11:03", -9999999999: "1653-02-10 06:13:21"},
        "bigint",
    )
    check(
        lambda s: F.concat_ws("/", *times.day_hour_partitions(s).values()),
        {-1: "31/23", 1709283600: "1/9"},
        "bigint",
    )
    check(
        times.hour_start,
        {-1: datetime(1969, 12, 31, 23), 3600: datetime(1970, 1, 1, 1)},
        "bigint",
    )
    mondays = {
        0: date(1969, 12, 29),
        1708905599: date(2024, 2, 19),
        1708905600: date(2024, 2, 26),
    }
    check(times.week_start, mondays, "bigint")


def test_leading_date(check):
    accepted = dict.fromkeys(
        ["2024-02-29", "2024-02-29T23:00-08:00", "2024-02-291200"], date(2024, 2, 29)
    )
    rejected = dict.fromkeys(
        ["2023-02-29", "2024-1-5", " 2024-01-05", "0000-01-01", "2024", "", None]
    )
    check(times.leading_date, {**accepted, **rejected})


def test_iso_timestamp(check):
    accepted = {
        "2024-02-26T08:00:01.000002Z": datetime(2024, 2, 26, 8, 0, 1, 2),
        "2024-02-26T08:00:01": datetime(2024, 2, 26, 8, 0, 1),
        "2024-02-26T08:00": datetime(2024, 2, 26, 8),
        "2024-02-26T08:00+0130": datetime(2024, 2, 26, 6, 30),
        "2024-02-26T08:00:01,5-02": datetime(2024, 2, 26, 10, 0, 1, 500000),
        "2024-02-26T08:00:01.123456789Z": datetime(2024, 2, 26, 8, 0, 1, 123456),
    }
    check(
        times.iso_timestamp,
        {
            **accepted,
            **dict.fromkeys(["2024-02-26", "08:00:01", "2024-02-26T25:00:00Z", "now"]),
        },
    )


def test_canonical_partition_values(check):
    unchanged = [
        "30-Feb-2024",
        "2024-02/26",
        "2024-2-26",
        "01-Foo-2024",
        "0000-01-01",
        "to do",
        None,
    ]
    normalized = dict.fromkeys(
        [" 2024-02-26", "2024/02/26", "26-fEB-2024"], "2024-02-26"
    )
    check(
        times.canonical_day,
        {**normalized, "01-Dec-0001": "0001-12-01", **{day: day for day in unchanged}},
    )
    check(
        times.canonical_hour,
        {
            "9": "09",
            " 23 ": "23",
            "0": "00",
            "24": "24",
            "009": "009",
            "9:30": "9:30",
            None: None,
        },
    )


def test_numeric_plus_adds_numeric_strings_or_returns_null(check):
    non_numeric = ["First", "", None, "NaN", "Infinity", "1e999", "1d", "0x10", "1,5"]
    cases = {("1.5", " 09 "): 10.5, (".5e1", "-5."): 0.0, ("1e308", "1e308"): None}
    check(
        text.numeric_plus,
        {**cases, **{(value, "1"): None for value in non_numeric}},
        "string",
        "string",
    )


def test_record_key_is_null_if_any_part_is_null(check):
    check(
        text.record_key,
        {(11363, 144611): "11363#144611", (None, 1): None, (1, None): None},
        "bigint",
        "bigint",
    )


def test_folder_names_are_safe_and_distinct(evaluate):
    names = evaluate(
        text.folder_name, ["ORDER_LINE", "../up", "a/b", "", "x" * 500, None]
    )
    assert names[0] == "ORDER_LINE" and names[-1] is None
    assert len(set(names)) == 6 and all(
        len(name) == 65 and name[1:].isalnum() for name in names[1:-1]
    )


def test_short_upper_bound(check):
    prefix = "z" * 15
    cases = {
        "a name of twenty-six chars": "a name of twentz",
        prefix + "a": prefix + "a",
        prefix + "ÿ!": prefix + "Ā",
        prefix + "📦!": prefix + "📧",
        prefix + "퟿!": prefix + "",
        prefix + "﻾!": prefix + "﻿",
        prefix + "￿!": prefix + "\U00010000",
        "a" + "\U0010ffff" * 16: "b",
        "\U0010ffff" * 17: None,
        None: None,
    }
    check(bounds.short_upper_bound, cases)


def test_decoding_bounds(check):
    numbers = [
        (1, 8),
        (-1, 4),
        (-1, 8),
        (2**31 - 1, 4),
        (-(2**31), 4),
        (2**31, 8),
        (2**63 - 1, 8),
        (-(2**63), 8),
    ]
    encoded = {
        base64.b64encode(value.to_bytes(width, "little", signed=True)).decode(): value
        for value, width in numbers
    }
    check(
        bounds.decode_integer_bound,
        {
            **encoded,
            **dict.fromkeys(["", "AAA=", "AAAAAA", "AAAAAAA=", "AAAA AA==", None]),
        },
    )
    check(
        bounds.decode_text_bound,
        {
            "MTI=": "12",
            "w6k=": "é",
            "": "",
            **dict.fromkeys(["MTI", "/w==", "M===", "MT I="]),
        },
    )


MAX_DECIMAL = "9" * 28 + "." + "9" * 10
AMOUNTS = [
    Decimal(sign + digits)
    for sign in "+-"
    for digits in (
        "0",
        "0.0000000010",
        "19.99",
        "107684483.6868068933",
        "1" * 18 + ".0000000010",
        "7" * 27 + ".3",
        MAX_DECIMAL,
    )
]


def test_add_percent_is_exact_across_decimal_range(evaluate):
    def compute_expected(amount: Decimal, base: Decimal) -> Decimal | None:
        with localcontext(prec=60):
            total = (amount + base * Decimal("0.05")).quantize(
                Decimal("1e-10"), ROUND_HALF_UP
            )
            return total if abs(total) < 10**28 else None

    pairs = list(product(AMOUNTS, AMOUNTS))
    results = evaluate(
        lambda a, b: decimals.add_percent(a, b, 5),
        [*pairs, (None, 1), (1, None)],
        AMOUNT_TYPE,
        AMOUNT_TYPE,
    )
    assert results == [*(compute_expected(*pair) for pair in pairs), None, None]


def test_times_quantity_is_exact_across_decimal_range(evaluate):
    with localcontext(prec=60):
        products = {
            pair: pair[0] * pair[1] for pair in product(AMOUNTS, [0, 1, -3, 2**31 - 1])
        }
        in_range = {
            pair: value for pair, value in products.items() if abs(value) < 10**28
        }
    assert evaluate(decimals.times_quantity, in_range, AMOUNT_TYPE, "int") == list(
        in_range.values()
    )
    with pytest.raises(Exception, match="does not fit"):
        evaluate(
            decimals.times_quantity, [(Decimal(MAX_DECIMAL), 2)], AMOUNT_TYPE, "int"
        )
