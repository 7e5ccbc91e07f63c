"""Test that sketch estimates stay within their error bounds of the exact values."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tallyloom.plans.sketches import (
    QUANTILES,
    approx_active_socks,
    approx_amount_quantiles,
    approx_top_sellers,
)
from tests.support import add_files, line, topic, valid_orders


@pytest.fixture(scope="module", params=["sample", "awkward", "long tail"])
def inputs(request, data_dir, awkward, tmp_path_factory):
    if request.param != "long tail":
        return awkward if request.param == "awkward" else data_dir / "sf0.01"
    # More distinct socks in one day than any sketch can count exactly. Sock 1 just reaches the
    # top-seller inclusion threshold (1%), and sock 2 is just below the exclusion threshold (0.8%).
    sock_ids = [*range(10, 29_471), *[1] * 300, *[2] * 239]
    sales = topic(
        (0, line(sock=sock_id, price=f"{sock_id}e-2")) for sock_id in sock_ids
    )
    return add_files(tmp_path_factory.mktemp("long_tail"), sale_topic=sales)


def test_approx_active_socks_within_error_bounds(spark, inputs):
    sales = valid_orders(inputs, "sale")
    socks_by_period = defaultdict(list)
    first_day = min(sale["ts"] for sale in sales).date()
    for sale in sales:
        day = sale["ts"].date()
        for period in (
            ("day", day),
            ("week", day - timedelta(day.weekday())),
            ("all", first_day),
        ):
            socks_by_period[period].append(sale["sock_id"])

    estimates = approx_active_socks(spark, inputs).collect()
    assert {row[:2]: row.n_sales for row in estimates} == {
        period: len(ids) for period, ids in socks_by_period.items()
    }
    assert all(
        row.n_socks
        == pytest.approx(len(set(socks_by_period[row[:2]])), rel=0.05, abs=2)
        for row in estimates
    )


def test_approx_amount_quantiles_within_error_bounds(spark, inputs):
    groups = defaultdict(list)
    for order in valid_orders(inputs, "sale") + valid_orders(inputs, "purchase"):
        groups[order["lane"], order["sock_type"]].append(order["amount"])

    estimates = approx_amount_quantiles(spark, inputs).collect()
    assert {row[:2]: row.n_orders for row in estimates} == {
        group: len(amounts) for group, amounts in groups.items()
    }
    for row in estimates:
        amounts = sorted(groups[row[:2]])
        for name, quantile in QUANTILES.items():
            lower_rank = bisect_left(amounts, row[name])
            upper_rank = bisect_right(amounts, row[name])
            assert lower_rank < upper_rank
            assert lower_rank <= (quantile + 0.005) * len(amounts) and upper_rank >= (
                quantile - 0.005
            ) * len(amounts)


def test_approx_top_sellers_within_error_bounds(spark, inputs):
    sales = valid_orders(inputs, "sale")
    daily_totals = Counter(sale["ts"].date() for sale in sales)
    exact_counts = Counter((sale["ts"].date(), sale["sock_id"]) for sale in sales)

    estimates = {row[:2]: row for row in approx_top_sellers(spark, inputs).collect()}
    assert {
        key for key, n in exact_counts.items() if n * 100 >= daily_totals[key[0]]
    } <= set(estimates)
    for key, row in estimates.items():
        assert row.day_sales == daily_totals[row.order_date]
        assert exact_counts[key] >= 0.008 * row.day_sales
        assert abs(row.n_sales - exact_counts[key]) <= 0.002 * row.day_sales
