"""A small synthetic data directory with far more edge cases than real data.

All data here, including the malformed payloads, is synthetic. Values are drawn from short lists of edge cases,
so nulls, duplicates and ties are common and one hot key holds about a third of each table.
"""

from __future__ import annotations

import base64
import json
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from siltworks.schemas import DATASET_SCHEMAS
from tests.helpers import START, START_SECONDS, as_payload, write_parquet

MALFORMED_PAYLOADS = [
    None,
    "",
    " \t\r\n",
    "heartbeat",
    "17",
    "null",
    '"ready"',
    "{}",
    '[{"tradeId":"in an array","ORDER_DATE":"2024-01-01"}]',
    '{"tradeId":"cut short","ORDER_DATE":"2024-01-01",',
    '{"tradeId":"followed by text","ORDER_DATE":"2024-01-01"} text',
    '{"tradeId":"first of two","ORDER_DATE":"2024-01-01"}{"tradeId":"second"}',
    '{"tradeId":"trailing comma","ORDER_DATE":"2024-01-01",}',
    '{"tradeId":"not a number","ORDER_DATE":"2024-01-01","TAX":NaN}',
    "{'tradeId':'single quotes','ORDER_DATE':'2024-01-01'}",
    b'{"tradeId":"not UTF-8 \xff","ORDER_DATE":"2024-01-01"}',
    b"\x1f\x8b\x08\x00",
]
NAMES = [
    *(
        None,
        "",
        " ",
        "a",
        "A",
        "12",
        " 1.5 ",
        "-.5e1",
        "1e999",
        "NaN",
        "0x10",
        "1d",
        "7\n",
        "é" * 20,
        "📦" * 17,
    ),
    *(
        "z" * 16,
        "z" * 15 + "\ud7ff!",
        "z" * 15 + "\ufefe!",
        "z" * 15 + "\uffff!",
        "zz" + "\U0010ffff" * 15,
    ),
    "\U0010ffff" * 17,
]
DAYS = [
    "2024-02-26",
    "2024-02-26",
    "2024-02-26",
    "2024/02/26",
    " 26-fEB-2024 ",
    "30-Feb-2024",
    "a=b %41+{é}*",
    "",
    None,
]
HOURS = ["09", "09", "9", "24", None]
TIMESTAMPS = [
    None,
    "",
    "soon",
    "0",
    "-1",
    f" +{START_SECONDS} ",
    f"{START_SECONDS}\n",
    f"{START_SECONDS}000",
    "-9999999999",
]
ORDER_DATES = [date(2023, 12, 31), date(2024, 1, 1), date(2024, 2, 29), None]
AMOUNTS = [
    None,
    *map(
        Decimal, ("0", "2.5", "0.0000000010", "-0.0000000030", "123456789.0123456789")
    ),
]


def _skewed_choice(random: Random, hot_value, other_values: list):
    return hot_value if random.random() < 1 / 3 else random.choice(other_values)


def _make_json_object(random: Random, fields: dict[str, list[str]]) -> str:
    """Build a JSON object, randomly omitting or duplicating some fields.

    Each field maps to a list of JSON-encoded candidate values, with the most common value first.
    """
    pairs = []
    for name, values in fields.items():
        for _ in range(random.choices([0, 1, 2], [1, 20, 1])[0]):
            value = values[0] if random.random() < 0.8 else random.choice(values)
            pairs.append(f'"{name}":{random.choice(["", " "])}{value}')
    random.shuffle(pairs)
    return "{" + ",".join(pairs) + "}"


def _make_event_time(random: Random) -> int:
    return (
        START_SECONDS
        + random.choice([0, 0, 4 * 86400, -31 * 86400])
        + random.choice([0, 1, 300, 600, 901, 3600])
    )


def _make_trade_payload(random: Random) -> str:
    fields = {
        "tradeId": [
            f'"{_skewed_choice(random, 7, list(range(40)))}"',
            "7",
            '"007"',
            "null",
            '""',
            "true",
        ],
        "symbol": [
            json.dumps(_skewed_choice(random, "ZAAA", ["ZBBB", "zaaa", "ZAAA ", ""])),
            "null",
            '{"nested":[1]}',
        ],
        "quantity": [
            '"10"',
            "10",
            '" 15 "',
            '"0"',
            '"-5"',
            '"1,200"',
            '"9999999999"',
            '"999999999"',
            "null",
        ],
        "price": ['"2.50"', "2.5", '"0.0"', '"1e2"', '"NaN"', '"1.23456"', "null"],
        "timestamp": [str(_make_event_time(random)), *map(json.dumps, TIMESTAMPS)],
        "description": [
            '"plain"',
            r'"said \"price\":1.50 \\ twice.\n"',
            r'"é 📦"',
            "null",
        ],
        "traderName": [
            json.dumps(_skewed_choice(random, "Ona", ["ona", "Bo", ""])),
            "null",
        ],
        "traderFirm": [json.dumps(random.choice(["Firm", "firm"])), "null"],
    }
    return _make_json_object(random, fields)


def _record(random: Random) -> str:
    integers = [
        '"5"',
        "2.5",
        "5.0",
        "1e2",
        "4294967295",
        "9223372036854775808",
        "true",
        "[1]",
        '""',
        "null",
    ]
    amounts = [
        "2.5",
        '"2.5"',
        '"1e2"',
        "1.5e-3",
        "107684483.6868068933",
        '"n/a"',
        '"1,200"',
        '""',
        "true",
        "{}",
        "null",
    ]
    dates = [
        "2024-02-29T23:59:59-05:00",
        "2023-02-29",
        "2024-1-5",
        "14/06/2023",
        "2024-01-011",
        "",
        20240101,
        None,
    ]
    integer_columns = ("LINE_NUMBER", "ORDER_ID", "PRODUCT_ID", "QUANTITY")
    fields = {
        "LINE_ID": [str(_skewed_choice(random, 1, list(range(60)))), *integers],
        **{name: [str(random.randint(-2, 30)), *integers] for name in integer_columns},
        **dict.fromkeys(("UNIT_PRICE", "DISCOUNT", "SUPPLY_COST", "TAX"), amounts),
        "ORDER_DATE": [f'"{random.choice(ORDER_DATES[:3])}"', *map(json.dumps, dates)],
    }
    return _make_json_object(random, fields)


def _make_cdc_envelope(random: Random) -> str:
    timestamps = [
        "2024-02-26T08:00:03",
        "2024-02-26T10:00:04.5+02:00",
        "2024-02-26",
        "2024-02-30T08:00:00Z",
        "now",
        17,
    ]
    metadata = {
        "timestamp": [
            f'"2024-02-26T08:00:0{random.randint(0, 5)}.000001Z"',
            *map(json.dumps, timestamps),
        ],
        "record-type": ['"data"', '"control"'],
        "operation": [
            json.dumps(random.choice(["insert", "update", "update", "delete"])),
            '"UPDATE"',
            '"load"',
        ],
        "schema-name": ['"depot"', '"../up"', "null"],
        "table-name": [
            '"ORDER_LINE"',
            '"order_line"',
            '""',
            r'"a/b\u0000"',
            json.dumps("long" * 100),
            "null",
        ],
        "transaction-id": [
            str(random.randint(-5, 120)),
            '"7"',
            "9223372036854775807",
            "1.5",
        ],
    }
    fields = {
        "data": [*[_record(random)] * 4, '"text"', '""', "[]", "{}", "null"],
        "metadata": [*[_make_json_object(random, metadata)] * 4, "5", "[{}]"],
    }
    return _make_json_object(random, fields)


def _make_messages(random: Random, make_payload, count: int) -> list[tuple]:
    """Generate ``(offset, arrived_at, payload)`` tuples. Offsets have arbitrary gaps and are not in arrival order."""
    texts = [make_payload(random) for _ in range(count)]
    payloads = [
        as_payload(text)
        for text in (*texts, *random.choices(texts, k=count // 5), *MALFORMED_PAYLOADS)
    ]
    offsets = [
        *range(-5, 100),
        *range(2**22 - 100, 2**22 + 100),
        *range(2**40, 2**40 + 100),
    ]
    delays = [
        -0.5,
        0,
        60.9,
        61,
        661,
        3600,
        3601,
        86400,
        86401,
        2 * 86400,
        4 * 86400 + 30,
    ]
    return [
        (offset, START + timedelta(seconds=random.choice(delays)), payload)
        for offset, payload in zip(random.sample(offsets, len(payloads)), payloads)
    ]


def _make_shard_rows(random: Random, make_payload, count: int) -> list[tuple]:
    keys = [str(i) for i in range(90)]
    return [
        (seq_no, _skewed_choice(random, "hot", keys), arrived_at, payload)
        for seq_no, arrived_at, payload in _make_messages(random, make_payload, count)
    ]


def _make_topic_rows(random: Random, make_payload, count: int) -> list[tuple]:
    messages = _make_messages(random, make_payload, count)
    return [
        (offset, random.choice([0, 0, 0, 0, 3]), arrived_at, None, payload)
        for offset, arrived_at, payload in messages
    ]


def _make_stored_trade(random: Random) -> tuple:
    use_typical_timestamp = random.random() < 0.8
    return (
        _skewed_choice(random, "7", [None, "", "007", "a#b", *map(str, range(10))]),
        _skewed_choice(random, "ZAAA", [None, "", "zaaa", "ZBBB"]),
        random.choice(["10", "10", "10", " 3 ", "999999999", "0", "lots", None]),
        random.choice(
            [
                "3",
                "3.00",
                "3",
                "9",
                "9.0001",
                "1",
                "0.9999",
                "150.5",
                "999999999.9999",
                "0",
                "1e2",
                None,
            ]
        ),
        (
            str(_make_event_time(random))
            if use_typical_timestamp
            else random.choice(TIMESTAMPS)
        ),
        random.choice([None, "", "two\nlines"]),
        random.choice([None, "", "Ona"]),
        "Firm",
    )


CHANGE_FILES = [
    "LOAD1.parquet",
    "LOAD2.parquet",
    "a/B.parquet",
    "a/b.parquet",
    "../é *.parquet",
    "",
    "z",
]


def _make_change_file_rows(random: Random) -> list[tuple]:
    hours_after_start = [-20, -20, 16, 16, 16.5, 70, 112]
    return [
        (
            path,
            row_no * 9000,
            START + timedelta(hours=hours),
            (
                None
                if path.startswith("LOAD")
                else random.choice(["I", "U", "U", "D", "d", None])
            ),
            _skewed_choice(random, 1, [None, *range(60)]),
            random.choice([None, 1]),
            random.choice([None, 1, 2, 3]),
            random.choice([None, *range(14)]),
            random.choice([None, -3, 0, 19, 20, 2**31 - 1]),
            *random.choices(AMOUNTS, k=4),
            random.choice(ORDER_DATES),
        )
        for path, hours in zip(CHANGE_FILES, hours_after_start)
        for row_no in range(1, 41)
    ]


def _make_file_pointer(random: Random) -> str:
    paths = [*CHANGE_FILES[1:], "A/B.parquet", "missing", "/", None, 5]
    return json.dumps(
        {
            random.choice(["filePath"] * 9 + ["filepath"]): _skewed_choice(
                random, "z", paths
            )
        }
    )


def _make_entry(random: Random) -> tuple:
    entry_id = _skewed_choice(random, 0, [None, None, -(2**63), *range(1, 50)])
    return entry_id, random.choice(NAMES), random.choice(DAYS), random.choice(HOURS)


def _make_statements(random: Random) -> list[tuple]:
    operations = [
        "insert",
        "insert",
        "merge",
        "merge",
        "merge",
        "update",
        "update",
        "delete",
        "MERGE",
    ]
    rows = [
        (seq_no, START, random.choice(operations), *_make_entry(random))
        for seq_no in random.sample(range(-100, 900), 200)
    ]
    return [row for row in rows if row[2:4] != ("delete", 0)]


def _make_commit_log(random: Random) -> list[tuple]:
    lineage = [
        *(("chain", commit_id, commit_id - 1) for commit_id in range(1, 21)),
        *(("chain", commit_id, 5) for commit_id in range(21, 40)),
        *(("cycle", 50, 52), ("cycle", 51, 50), ("cycle", 52, 51), ("cycle", 53, 52)),
        *(
            ("loop", 60, 60),
            ("adopted", 70, 20),
            ("adopted", 71, 70),
            ("Chain", 80, None),
            ("", -1, None),
        ),
    ]
    hours = {20: 73, 53: 72, 71: 72}
    return [
        (
            commit_id,
            table,
            parent_id,
            START
            + timedelta(hours=hours.get(commit_id, random.choice([0, 48, 49, 72]))),
            None,
        )
        for table, commit_id, parent_id in lineage
    ]


def _make_commit_files(random: Random, commit_ids: list[int]) -> list[tuple]:
    def make_encoded_id(low: int, high: int) -> str:
        value, width = random.choice(
            [(random.randint(low, high), 4), (random.randint(low, high) << 23, 8)]
        )
        return base64.b64encode(value.to_bytes(width, "little", signed=True)).decode()

    def make_counts() -> list | None:
        pairs = [
            None,
            *(
                {"field_id": key, "value": value}
                for key in (None, 1, 2)
                for value in (None, 0, 7)
            ),
        ]
        return random.choice([None, random.choices(pairs, k=3)])

    def make_bounds(low: int, high: int) -> list | None:
        edge_cases = [
            None,
            "",
            "AAA=",
            "AAAAAA",
            "AAAA AA==",
            "/w==",
            "w6k=",
            "/////////38=",
            "AAAAAAAAAIA=",
        ]
        extra = [
            None,
            *(
                {"field_id": key, "value": value}
                for key in (1, 2)
                for value in edge_cases
            ),
        ]
        valid = {"field_id": 1, "value": make_encoded_id(low, high)}
        return random.choice(
            [
                None,
                [*random.choices(extra, k=2), valid],
                *[[valid, *random.choices(extra, k=2)]] * 6,
            ]
        )

    file_keys = {
        (
            _skewed_choice(random, 3, [*commit_ids, 999]),
            f"file-{random.randint(0, 120)}",
        )
        for _ in range(300)
    }
    rows = [
        (
            commit_id,
            random.choice([0, 1, 1, 1, 2, 3]),
            path,
            "PARQUET",
            random.choice(
                [
                    None,
                    {
                        "dt": random.choice([None, "", "é", "z"]),
                        "hh": random.choice([None, "09"]),
                    },
                ]
            ),
            random.randint(1, 1000),
            random.choice([0, 1, 2**28, 2**29, 2**29 + 1]),
            *(make_counts() for _ in range(3)),
            make_bounds(-9, 3),
            make_bounds(-3, 9),
            None,
        )
        for commit_id, path in sorted(file_keys)
    ]
    return rows + random.choices(rows, k=30)


def write_edge_case_datasets(folder: Path, seed: int = 0) -> None:
    random = Random(seed)
    commits = _make_commit_log(random)
    datasets = {
        "shard_trades": _make_shard_rows(random, _make_trade_payload, 300),
        "topic_trades": _make_topic_rows(random, _make_trade_payload, 150),
        "shard_changes": _make_shard_rows(random, _make_cdc_envelope, 300),
        "topic_changes": _make_topic_rows(
            random, lambda r: r.choice([_record] * 9 + [_make_cdc_envelope])(r), 300
        ),
        "file_pointers": _make_shard_rows(random, _make_file_pointer, 25),
        "stored_trades": [_make_stored_trade(random) for _ in range(400)],
        "change_file_rows": _make_change_file_rows(random),
        "entries": [_make_entry(random) for _ in range(70)] * 2,
        "entry_statements": _make_statements(random),
        "commit_log": commits,
        "commit_files": _make_commit_files(random, [commit[0] for commit in commits]),
        "part": [
            (key, random.choice(NAMES), random.choice([None, "", "TIN", "tin", " é "]))
            for key in range(30)
        ],
    }
    for name, rows in datasets.items():
        write_parquet(folder / f"{name}.parquet", DATASET_SCHEMAS[name], rows)
