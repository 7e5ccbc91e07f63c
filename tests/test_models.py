"""Test the models against brute-force solutions and held-out data."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pytest

from tallyloom.models.demand import demand_forecast
from tallyloom.models.markups import markup_recommendation
from tallyloom.models.price_bands import BINS, robust_price_bands
from tallyloom.models.price_index import supplier_price_index
from tallyloom.models.propensity import sale_propensity
from tallyloom.models.segments import sock_segments
from tallyloom.sinks import read_result
from tests.awkward import DAY, make_edge_case_tables, make_catalog_message
from tests.support import (
    add_files,
    assert_same_rows,
    at,
    line,
    to_sorted_rows,
    run_sql,
    topic,
    valid_orders,
)


def reference_sigma_clip(prices):
    cents = [int(price * 100) for price in prices]
    while True:
        n, total = len(cents), sum(cents)
        scaled_sum_squares = sum((n * value - total) ** 2 for value in cents)
        inliers = [
            value
            for value in cents
            if n * (n * value - total) ** 2 <= 9 * scaled_sum_squares
        ]
        if len(inliers) == n:
            return (
                len(prices),
                n,
                Decimal(min(cents)).scaleb(-2),
                Decimal(max(cents)).scaleb(-2),
                total / (100 * n),
            )
        cents = inliers


@pytest.mark.parametrize(
    "tables, bins", [("sample", BINS), ("extreme", BINS), ("extreme", 4)]
)
def test_price_bands_match_iterative_sigma_clipping(
    spark, data_dir, tmp_path_factory, side_by_side, tables, bins
):
    edge_cases = {
        "exactly three deviations": ["0"] * 9 + ["1"],
        "just over": ["0"] * 10 + ["1"],
        "one price": ["2.5"] * 3,
        "cascade": [
            *map(str, range(60)),
            "150",
            "1e4",
            "1e9",
            "9999999999999999.99",
            "-9999999999999999.99",
        ],
        "": ["9999999999999999.99", "-9999999999999999.99", "0.01"],
    }
    sales = topic(
        (0, line(price=price, sock_type=name))
        for name, prices in edge_cases.items()
        for price in prices
    )
    input_dirs = {
        "sample": data_dir / "sf0.01",
        "extreme": add_files(tmp_path_factory.mktemp("prices"), sale_topic=sales),
    }

    def check(tables, bins):
        prices = defaultdict(list)
        for sale in valid_orders(input_dirs[tables], "sale"):
            prices[sale["sock_type"]].append(sale["price"])
        bands_df = robust_price_bands(spark, input_dirs[tables], bins=bins)
        assert_same_rows(
            to_sorted_rows(bands_df),
            [(name, *reference_sigma_clip(values)) for name, values in prices.items()],
        )

    side_by_side(check)


@pytest.mark.parametrize("tables", ["sf0.01", "awkward", "sf0.001"])
def test_price_index_matches_least_squares_solution(
    spark, data_dir, awkward, side_by_side, tables
):
    def check(tables):
        inputs = awkward if tables == "awkward" else data_dir / tables
        socks = run_sql(
            inputs, "SELECT * FROM socks WHERE isfinite(buy_price) AND buy_price > 0"
        ).to_pylist()
        counts = Counter(sock["supplier_id"] for sock in socks)
        types = {sock["sock_type"] for sock in socks}
        design_matrix = [
            [s["supplier_id"] == i for i in counts]
            + [s["sock_type"] == t for t in types]
            for s in socks
        ]
        ridge_penalty = np.eye(len(counts), len(counts) + len(types))
        targets = [math.log(sock["buy_price"]) for sock in socks] + [0] * len(counts)
        effects = np.linalg.lstsq(np.vstack([design_matrix, ridge_penalty]), targets)[0]

        actual = supplier_price_index(spark, inputs).collect()
        assert {row.supplier_id: row.n_socks for row in actual} == counts
        expected = dict(zip(counts, np.exp(effects)))
        assert {row.supplier_id: row.price_index for row in actual} == pytest.approx(
            expected, rel=2e-4
        )

    side_by_side(check)


@pytest.mark.parametrize(
    "scale, allowed", [("sf0.001", 1.4), ("sf0.01", 1.4), ("sf0.1", 0.9)]
)
def test_forecast_error_against_daily_mean_baseline(
    spark, data_dir, tmp_path_factory, side_by_side, scale, allowed
):
    def check(scale, allowed):
        sales = valid_orders(data_dir / scale, "sale")
        days = {sale["ts"].date() for sale in sales}
        test_days = [max(days) - timedelta(offset) for offset in range(7)]
        train_units, actual = Counter(), Counter()
        for sale in sales:
            actual[sale["sock_type"], sale["ts"].date()] += sale["quantity"]
            if sale["ts"].date() not in test_days:
                train_units[sale["sock_type"]] += sale["quantity"]

        output_dir = tmp_path_factory.mktemp(f"forecast_{scale}_")
        rows = demand_forecast(spark, data_dir / scale, output_dir).collect()
        assert {row[:2]: row.actual_units for row in rows} == {
            (t, d): actual[t, d] for t in train_units for d in test_days
        }
        assert all(0 <= row.forecast_units < math.inf for row in rows)
        n_train_days = (test_days[-1] - min(days)).days
        error = sum(abs(row.actual_units - row.forecast_units) for row in rows)
        baseline_error = sum(
            abs(row.actual_units - train_units[row.sock_type] / n_train_days)
            for row in rows
        )
        assert error <= allowed * baseline_error
        assert_same_rows(
            to_sorted_rows(read_result(spark, output_dir / "demand_forecast_report")),
            [(error, baseline_error)],
        )

    side_by_side(check)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_propensity_outperforms_constant_baseline(
    spark, data_dir, tmp_path_factory, side_by_side, scale
):
    def check(scale):
        sales = valid_orders(data_dir / scale, "sale")
        test_start = max(sale["ts"] for sale in sales).date() - timedelta(6)
        sold_sock_ids = {
            sale["sock_id"] for sale in sales if sale["ts"].date() >= test_start
        }
        socks = to_sorted_rows(run_sql(data_dir / scale, "SELECT sock_id FROM socks"))

        output_dir = tmp_path_factory.mktemp(f"propensity_{scale}_")
        rows = sale_propensity(spark, data_dir / scale, output_dir).collect()
        assert_same_rows(
            [row[:2] for row in rows],
            [(sock_id, sock_id in sold_sock_ids) for (sock_id,) in socks],
        )
        labels = np.array([row.sold for row in rows])
        probabilities = np.array([row.probability for row in rows])
        roc_auc = (
            np.sign(probabilities[labels][:, None] - probabilities[~labels]).mean() + 1
        ) / 2
        brier_score = ((probabilities - labels) ** 2).mean()
        assert roc_auc >= 0.75 and brier_score < labels.var()
        reported_metrics = to_sorted_rows(
            read_result(spark, output_dir / "sale_propensity_report")
        )
        assert_same_rows(reported_metrics, [(roc_auc, brier_score, labels.var())])

    side_by_side(check)


@pytest.mark.parametrize(
    "job, outcome", [(demand_forecast, "actual_units"), (sale_propensity, "sold")]
)
def test_holdout_week_does_not_leak_into_predictions(
    spark, awkward, tmp_path_factory, side_by_side, job, outcome
):
    def check(job, outcome):
        input_dir = tmp_path_factory.mktemp(outcome)
        add_files(input_dir, **make_edge_case_tables())
        holdout_orders = topic(
            [(49 * DAY, line(sock=6, sock_type="trail crew", quantity=50))] * 20,
            first_id=10_000,
        )
        modified_inputs = add_files(
            input_dir, sale_topic=holdout_orders, purchase_topic=holdout_orders
        )
        assert_same_rows(
            to_sorted_rows(job(spark, modified_inputs).drop(outcome)),
            to_sorted_rows(job(spark, awkward).drop(outcome)),
        )

    side_by_side(check)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_are_compact(spark, data_dir, side_by_side, scale):
    def check(scale):
        rows = sock_segments(spark, data_dir / scale).collect()
        n_sales = Counter(
            sale["sock_id"] for sale in valid_orders(data_dir / scale, "sale")
        )
        assert {row.sock_id: row.n_sales for row in rows} == n_sales

        features = np.array(
            [[math.log(row.n_sales), row.mean_price, row.mean_quantity] for row in rows]
        )
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        segments = np.array([row.segment for row in rows])
        assert set(segments) == set(range(5))
        centroids = np.array(
            [features[segments == segment].mean(axis=0) for segment in range(5)]
        )
        squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
        assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
        assert ((features - centroids[segments]) ** 2).sum() <= 0.6 * (
            features**2
        ).sum()

    side_by_side(check)


def test_socks_with_identical_features_share_a_segment(spark, tmp_path):
    sales = topic(
        (0, line(sock=sock_id, price=f"{1 + sock_id % 2}")) for sock_id in range(6)
    )
    rows = sock_segments(spark, add_files(tmp_path, sale_topic=sales)).collect()
    assert len(rows) == 6
    assert (
        len({row.segment for row in rows})
        == len({(row.mean_price, row.segment) for row in rows})
        == 2
    )


def test_markup_uses_sock_sales_and_falls_back_to_sock_type(spark, tmp_path):
    # Sock 1 sells 6 - 10 * markup units, so profit peaks at a 30% markup; sock 2 sells 3 units at any markup.
    elastic_sales = [
        line(1, f"{10 + step}", 6 - step, "sensitive") for step in range(1, 6)
    ]
    inelastic_sales = [line(2, f"{10 + step}", 3, "loyal") for step in range(1, 6)]
    inputs = add_files(
        tmp_path,
        socks=[
            (1, "sensitive", 10.0, 1),
            (2, "loyal", 10.0, 1),
            (3, "sensitive", 2.0, 1),
            (4, "new", math.nan, 1),
        ],
        catalog_topic=[
            (sock, at(0), "sale", make_catalog_message(sock, price=10))
            for sock in (1, 2)
        ],
        sale_topic=topic(
            (1, text) for text in (elastic_sales + inelastic_sales) * 2000
        ),
    )
    markups = {
        row.sock_id: row for row in markup_recommendation(spark, inputs).collect()
    }
    assert [markups[sock][3:6] for sock in (1, 2, 3)] == [
        (10_000, 30, 13),
        (10_000, 50, 15),
        (0, 30, Decimal("2.60")),
    ]
    assert markups[1].expected_profit == pytest.approx(9, rel=0.01)
    assert markups[4].markup_percent == 45 and markups[4].recommended_price is None
