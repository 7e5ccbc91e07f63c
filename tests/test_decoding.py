"""Test order line and JSON message decoding against hand-computed values.

The malformed lines and messages are synthetic test data.
"""

import json
from decimal import Decimal

import pytest
from tallyloom.operators.decoding import decode_orders, judge_lines
from tallyloom.plans.landing import order_decode, order_line_export
from tallyloom.schemas import ORDER_FIELDS
from tests.support import add_files, to_sorted_rows

VALID_LINES = {
    "1;2;a;b;3.0;4": (1, 2, "a", "b", "3.00", 4),
    "1;2;a;b;3.0;4;;;": (1, 2, "a", "b", "3.00", 4),
    "+007;-0;;;3.785;-1": (7, 0, "", "", "3.79", -1),
    '1;2; "a" ;b\nc;-3.785;0': (1, 2, ' "a" ', "b\nc", "-3.79", 0),
    "1;2;a;b;1e3;+4": (1, 2, "a", "b", "1000.00", 4),
    "1;2;a;b;5E-3;4": (1, 2, "a", "b", "0.01", 4),
    "1;2;a;b;0e99;4": (1, 2, "a", "b", "0.00", 4),
    "1;2;a;b;-1e-99;4": (1, 2, "a", "b", "0.00", 4),
    f"{'0' * 50}1;2;a;b;{'0' * 50}1.004{'9' * 50};4": (1, 2, "a", "b", "1.00", 4),
    f"{2**63 - 1};{-(2**63)};a;b;9999999999999999.994;{-(2**31)}": (
        2**63 - 1,
        -(2**63),
        "a",
        "b",
        "9999999999999999.99",
        -(2**31),
    ),
}

INVALID_LINES = {
    "no_line": [None],
    "field_count": ["", ";;;;;", "1;2;a;b;3.0;", "1;2;a;b;c;3.0;4", "1;2;a;b;3.0;4; "],
    "sock_id": [
        "x;y;a;b;z;4",
        ";2;a;b;3;4",
        " 1;2;a;b;3;4",
        "١;2;a;b;3;4",
        f"{2**63};2;a;b;3;4",
    ],
    "supplier_id": ["1;2.0;a;b;3;4", f"1;{-(2**63) - 1};a;b;3;4"],
    "price": [
        f"1;2;a;b;{price};4"
        for price in ("NaN", "3f", "3,5", ".5", "5.", "1e100", "9999999999999999.995")
    ],
    "quantity": [
        f"1;2;a;b;3;{quantity}" for quantity in ("2.5", "2\r", "2\n", "1e1", 2**31)
    ],
}

PAYLOAD = '{"payload":{"name":"a","id":1,"supplier_id":2,"type":"b","buy_price":3.785}}'

VALID_MESSAGES = {
    PAYLOAD: ("a", 1, 2, "b", "3.79"),
    f" \n{PAYLOAD}\n": ("a", 1, 2, "b", "3.79"),
    PAYLOAD.replace('"a"', json.dumps('é"\\🧦')): ('é"\\🧦', 1, 2, "b", "3.79"),
    PAYLOAD.replace('"a"', '"null"'): ("null", 1, 2, "b", "3.79"),
    PAYLOAD.replace("3.785", "-1005e-3"): ("a", 1, 2, "b", "-1.01"),
    PAYLOAD.replace("3.785", "9999999999999999.99"): (
        "a",
        1,
        2,
        "b",
        "9999999999999999.99",
    ),
    PAYLOAD.replace("3.785}", '7,"more":[{}]},"broken":1,"schema":null'): (
        "a",
        1,
        2,
        "b",
        "7.00",
    ),
}

INVALID_MESSAGES = [
    None,
    "",
    "null",
    PAYLOAD[:-1],
    f"[{PAYLOAD}]",
    f"{PAYLOAD}x",
    f"{PAYLOAD},{PAYLOAD}",
    '{"payload":null}',
    '{"payload":""}',
    PAYLOAD.replace('"', "'"),
    PAYLOAD.replace("name", "Name"),
    *[
        PAYLOAD.replace('"a"', name)
        for name in ("1", "null", "true", '["a"]', '"line\nbreak"', r'"\x"')
    ],
    *[
        PAYLOAD.replace(":1,", f":{sock_id},")
        for sock_id in ('"1"', "1.5", "01", 2**63)
    ],
    *[
        PAYLOAD.replace("3.785", price)
        for price in ('"3.5"', "NaN", "true", "1e16", "1e400")
    ],
]


def decode_texts(spark, decode, column, texts):
    return {
        row[column]: row
        for row in decode(
            spark.createDataFrame([(t,) for t in texts], [column])
        ).collect()
    }


@pytest.fixture(scope="module")
def all_lines():
    return [*VALID_LINES, *[text for texts in INVALID_LINES.values() for text in texts]]


def test_decode_orders_parses_valid_lines_and_drops_invalid_lines(spark, all_lines):
    orders = decode_texts(spark, decode_orders, "line", all_lines)
    assert set(orders) == set(VALID_LINES)
    for text, (*leading_fields, price, quantity) in VALID_LINES.items():
        assert [orders[text][name] for name in ORDER_FIELDS] == [
            *leading_fields,
            Decimal(price),
            quantity,
        ]
        assert orders[text].amount == Decimal(price) * quantity


def test_rejection_reason_is_first_failed_validation(spark, all_lines):
    reasons = {
        text: row.reason
        for text, row in decode_texts(spark, judge_lines, "line", all_lines).items()
    }
    expected = {
        text: reason for reason, texts in INVALID_LINES.items() for text in texts
    }
    assert reasons == expected | dict.fromkeys(VALID_LINES)


def test_order_line_export_round_trips(spark, awkward, tmp_path):
    exported = order_line_export(spark, awkward).collect()
    topics = {
        f"{lane}_topic": [
            (row.record_id, row.ts, None, row.line)
            for row in exported
            if row.lane == lane
        ]
        for lane in ("sale", "purchase")
    }
    assert to_sorted_rows(
        order_decode(spark, add_files(tmp_path, **topics))
    ) == to_sorted_rows(order_decode(spark, awkward))
