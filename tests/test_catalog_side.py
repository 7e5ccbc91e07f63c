"""Tests for interrupted polls and message validation edge cases. The malformed messages are synthetic."""

import json
from decimal import Decimal

import pytest

from tallyloom.plans.inventory import restock_orders
from tallyloom.plans.landing import catalog_decode
from tallyloom.plans.message_audit import message_schema_audit
from tallyloom.sinks import read_result
from tests.awkward import DAY, make_catalog_message
from tests.support import add_files, assert_same_rows, at, line, to_sorted_rows, topic


def catalog_topic(messages):
    return [
        (record_id, at(0), "sale", message)
        for record_id, message in enumerate(messages)
    ]


def test_decodes_exact_prices_and_rejects_trailing_content(spark, tmp_path):
    valid_message = make_catalog_message(price=77)
    expected_prices = {
        valid_message: "77",
        valid_message + ",null]} junk": None,
        valid_message + ',{}],"x":[1': None,
        valid_message + ',null],"x":[1': None,
        valid_message.replace("77", "1234567890123456.78e0"): "1234567890123456.78",
        valid_message.replace("77", "9999999999999999.99e0"): "9999999999999999.99",
        valid_message.replace("77", "9999999999999999.995e0"): None,
        valid_message.replace("77", "1e999999999"): None,
        valid_message.replace("77", "1e-999999999"): "0",
    }
    decoded_df = catalog_decode(
        spark, add_files(tmp_path, catalog_topic=catalog_topic(expected_prices))
    ).orderBy("record_id")
    assert [row.buy_price for row in decoded_df.collect()] == [
        price and Decimal(price) for price in expected_prices.values()
    ]


def test_schema_audit_reports_each_finding_type(spark, tmp_path):
    fields = [{"field": "n", "type": "string"}, {"field": "n", "type": "int8"}]
    schema = json.dumps(
        {"fields": [*fields, {"field": "x", "type": "double", "optional": True}]}
    )
    payloads = [
        '{"n":-128}',
        '{"n":128,"x":true}',
        '{"n":1.0,"x":1}',
        '{"n":1,"\\u006e":null,"N":1}',
    ]
    payloads += ['{"n":NaN}', "[]"]
    messages = [
        *(f'{{"schema":{schema},"payload":{payload}}}' for payload in payloads),
        None,
    ]
    audit_df = message_schema_audit(
        spark, add_files(tmp_path, catalog_topic=catalog_topic(messages))
    )
    expected = [
        *(
            ("n", "ok", 1, 0),
            ("n", "wrong_type", 2, 1),
            ("n", "missing", 1, 3),
            ("N", "undeclared", 1, 3),
        ),
        *(("x", "ok", 3, 0), ("x", "wrong_type", 1, 1), ("", "unreadable", 3, 4)),
    ]
    assert_same_rows(to_sorted_rows(audit_df), [("catalog", *row) for row in expected])


def test_restock_rounds_up_and_rejects_unserializable_lines(spark, tmp_path):
    sales = topic(
        [
            (0, line(quantity=90)),
            (1, line(quantity=8)),
            (28 * DAY, line()),
            (9, line(sock=2)),
        ]
    )
    catalog = {
        "suppliers": [(1, "Mill")],
        "socks": [(1, "crew", 2.5, 1), (2, "a;b", 1.005, 1)],
    }
    inputs = add_files(
        tmp_path / "in",
        sale_topic=sales,
        purchase_topic=topic([(DAY, line(quantity=2))]),
        **catalog,
    )
    assert to_sorted_rows(restock_orders(spark, inputs, tmp_path)) == [
        (1, 1, 1, 9, 2, 2.5, 5),
        (2, 1, 0, 1, 1, 1, 1),
    ]
    assert to_sorted_rows(read_result(spark, tmp_path / "restock_lines")) == [
        (1, "1;1;Mill;crew;2.5;2")
    ]
    assert to_sorted_rows(
        read_result(spark, tmp_path / "rejected_restock_lines").select("reason")
    ) == [("field_count",)]
