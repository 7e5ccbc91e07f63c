"""Test reports against hand-computed results."""

from decimal import Decimal

from tallyloom.plans.profit import best_type_code_peak
from tallyloom.plans.sales import price_volume_bridge
from tests.awkward import DAY
from tests.support import add_files, at, line, to_sorted_rows, topic


def test_price_volume_bridge_rounds_half_away_from_zero_and_skips_gaps(spark, tmp_path):
    week1 = [
        (0, line(price="1.00")),
        (0, line(price="1.01")),
        (0, line(sock=2, price="5")),
    ]
    week2 = [(7 * DAY, line(price="1.50")), (14 * DAY - 1, line(sock=3, price="2"))]
    bridge_df = price_volume_bridge(
        spark,
        add_files(tmp_path, sale_topic=topic([*week1, *week2, (21 * DAY, line())])),
    )
    assert to_sorted_rows(bridge_df) == [
        (
            "sale",
            at(7 * DAY).date(),
            *map(Decimal, ("7.01", "3.50", "-1.01", "0.50", "-3")),
        )
    ]


def test_legacy_peak_returns_placeholder_when_profit_is_never_positive(spark, tmp_path):
    inputs = add_files(
        tmp_path,
        sale_topic=topic([(0, line())]),
        purchase_topic=topic([(0, line(price="2"))]),
    )
    assert to_sorted_rows(best_type_code_peak(spark, inputs)) == [(None, "a", 0)]
