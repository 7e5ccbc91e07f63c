"""Small test cases with hand-calculated expected results."""

import json
from decimal import Decimal

import pytest

from tallyloom.jobs import find_jobs
from tallyloom.streaming.sales_table import sale_sink_publish
from tests.awkward import DAY, HOUR
from tests.support import (
    add_files,
    assert_same_rows,
    at,
    line,
    to_sorted_rows,
    topic,
    valid_orders,
)

JOBS = find_jobs()
MAX_AMOUNT_LINE = line(price="9999999999999999.99", quantity=2**31 - 1)

# Each case is (job name, sales, purchases, expected rows). Orders are (seconds, line) tuples in arrival order.
CASES = {
    "five seconds apart pair, a millisecond more does not": (
        "profit_per_pair",
        [(10, line(price="3.00", quantity=2))],
        [
            (4.999, line()),
            (5, line()),
            (15, line(quantity=7)),
            (15.001, line()),
            (10, line(sock=2)),
        ],
        [
            (
                1,
                2,
                1,
                at(10),
                Decimal("5.00"),
                "Mill-crew[1] teve um lucro de  : 5.00€",
            ),
            (
                1,
                3,
                1,
                at(15),
                Decimal("-1.00"),
                "Mill-crew[1] teve um lucro de  : -1.00€",
            ),
        ],
    ),
    "a peak stays after a fall and belongs to the first to reach it": (
        "best_type_peak",
        [
            (3, line(price="-9.00", sock_type="tube")),
            (2, line(price="5.00", sock_type="ankle")),
            (1, line(price="5.00", sock_type="tube")),
        ],
        [(0, line())],
        [("tube", Decimal("4.00"), "Tipo mais lucrativo tube: 4.00€")],
    ),
    "nobody leads while no profit is positive": (
        "best_supplier_peak",
        [(0, line())],
        [(0, line())],
        [(None, "a", Decimal("0.00"), "Supplier gerando mais lucro a: 0.00€")],
    ),
    "only a valid order closes an hour": (
        "hourly_revenue",
        [
            (20, line()),
            (HOUR, "junk"),
            (10, line()),
            (HOUR, line(quantity=5)),
            (HOUR - 0.001, line()),
        ],
        [],
        [
            (at(0), at(HOUR), 2, Decimal("2.00")),
            (at(HOUR), at(2 * HOUR), 1, Decimal("5.00")),
        ],
    ),
    "an order late for its own hour can still pair in the next": (
        "hourly_profit",
        [(HOUR + 100, line(sock=2)), (HOUR - 1, line(price="3.00"))],
        [(HOUR - 2, line()), (HOUR + 1, line())],
        [(at(HOUR), at(2 * HOUR), 1, Decimal("2.00"))],
    ),
    "the average is per unit and unknown without units": (
        "avg_spend_by_type",
        [],
        [
            (0, line(price="1.00", quantity=3)),
            (0, line(price="1.02")),
            (0, line(quantity=0, sock_type="")),
        ],
        [
            ("crew", 4, Decimal("4.02"), 1.005, "Tipo crew , preco medio : 1.01€"),
            ("", 0, Decimal("0.00"), None, None),
        ],
    ),
    "the largest amounts add up to the cent": (
        "total_profit",
        [(0, MAX_AMOUNT_LINE), (0, MAX_AMOUNT_LINE)],
        [(0, line(price="0.01")), (1, line(price="0.01")), (2, MAX_AMOUNT_LINE)],
        [(6, Decimal("85899345879999999914100654.08"))],
    ),
    "stock never goes below zero and a shortfall is not made up": (
        "daily_stock_levels",
        [(0, line(quantity=5)), (2 * DAY, line(quantity=1))],
        [(0, line(quantity=3)), (60, line(quantity=4))],
        [(1, at(0).date(), 4, 2), (1, at(2 * DAY).date(), 3, 0)],
    ),
    "units are costed in the order bought, even if bought later": (
        "fifo_cost_of_sales",
        [(10, line(quantity=3)), (20, line(quantity=3)), (30, line())],
        [(0, line(price="1.00", quantity=2)), (99, line(price="10.00", quantity=2))],
        [
            (1, 1, Decimal("3.00"), 3, Decimal("12.00")),
            (2, 1, Decimal("3.00"), 1, Decimal("10.00")),
            (3, 1, Decimal("1.00"), 0, Decimal("0.00")),
        ],
    ),
    "a quantile is an amount that occurs, however large": (
        "approx_amount_quantiles",
        [(0, MAX_AMOUNT_LINE), (0, line())],
        [],
        [
            (
                "sale",
                "crew",
                2,
                Decimal("1.00"),
                *[Decimal("21474836469999999978525163.53")] * 2,
            )
        ],
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_worked_example(spark, tmp_path_factory, side_by_side, case):
    def check(case):
        job_name, sales, purchases, expected = CASES[case]
        inputs = add_files(
            tmp_path_factory.mktemp(job_name),
            sale_topic=topic(sales),
            purchase_topic=topic(purchases),
        )
        assert_same_rows(to_sorted_rows(JOBS[job_name](spark, inputs)), expected)

    side_by_side(check)


def make_message_schema(**field_types):
    fields = [
        {"type": field_type, "optional": False, "field": name}
        for name, field_type in field_types.items()
    ]
    return {"type": "struct", "fields": fields, "optional": False}


def test_sink_messages_match_source_sales(spark, awkward):
    sales_by_id = {sale["record_id"]: sale for sale in valid_orders(awkward, "sale")}
    published_rows = sale_sink_publish(spark, awkward).collect()
    assert sorted(row.record_id for row in published_rows) == sorted(sales_by_id)
    for row in published_rows:
        sale, message = sales_by_id[row.record_id], json.loads(
            row.message, parse_float=str
        )
        labels = [str(sale["sock_id"]), sale["supplier_name"], sale["sock_type"]]
        assert message["schema"] == make_message_schema(
            id="string", name="string", type="string", sale="double"
        )
        assert message["payload"] == dict(
            zip(["id", "name", "type", "sale"], [*labels, f"{sale['amount']:.2f}"])
        )
        assert list(row[1:5]) == [*labels, float(sale["amount"])]
