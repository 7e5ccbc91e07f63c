"""Test the reusable operators against plain Python reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from tallyloom.functions.money import sum_columns
from tallyloom.operators.band_totals import build_pair_ledger
from tallyloom.operators.components import connected_components
from tallyloom.operators.lateness import collect_feed_spans, assign_open_hours
from tallyloom.operators.pairing import (
    filter_matched_orders,
    filter_unmatched_orders,
    build_incremental_pair_inputs,
    pair_orders,
)
from tallyloom.operators.peaks import PERIOD_TOTALS, find_peak_balance
from tallyloom.operators.running import with_running
from tallyloom.sources import read_orders
from tallyloom.storage import materialize
from tests.awkward import DAY, make_edge_case_tables
from tests.support import add_files, assert_same_rows, line, to_sorted_rows, topic


@pytest.fixture(scope="module")
def orders(spark, awkward):
    return materialize(read_orders(spark, awkward))


def brute_force_pairs(orders_df, band_seconds=5):
    rows = orders_df.collect()
    sales, purchases = (
        [row for row in rows if row.lane == lane] for lane in ("sale", "purchase")
    )
    band = timedelta(seconds=band_seconds)
    pairs = [
        (s, p)
        for s in sales
        for p in purchases
        if s.sock_id == p.sock_id and abs(s.ts - p.ts) <= band
    ]
    return sorted(
        pairs,
        key=lambda pair: (
            max(pair[0].ts, pair[1].ts),
            pair[0].record_id,
            pair[1].record_id,
        ),
    )


@pytest.mark.parametrize("band", [0, 2.5, 70, 4000, 2 * DAY])
def test_pairing_operators_match_brute_force_across_band_widths(
    orders, side_by_side, band
):
    def check(band):
        expected_pairs = brute_force_pairs(orders, band)
        pairs_df = pair_orders(orders, band).select(
            "sale_record_id", "purchase_record_id"
        )
        assert_same_rows(
            to_sorted_rows(pairs_df),
            [(s.record_id, p.record_id) for s, p in expected_pairs],
        )

        profits = defaultdict(list)
        for s, p in expected_pairs:
            profits[
                s.sock_type, max(s.ts, p.ts).replace(minute=0, second=0, microsecond=0)
            ].append(s.amount - p.amount)
        grouped_ledger = build_pair_ledger(orders, ["sock_type"], band).groupBy(
            "sock_type", "window_start"
        )
        totals = grouped_ledger.agg(*sum_columns(*PERIOD_TOTALS)).collect()
        assert {row[:2]: row[2:4] for row in totals} == {
            key: (len(values), sum(values)) for key, values in profits.items()
        }
        assert all(
            row.gain_ceiling >= sum(max(profit, 0) for profit in profits[row[:2]])
            for row in totals
        )

        matched_orders = {order for pair in expected_pairs for order in pair}
        assert_same_rows(
            filter_matched_orders(orders, orders, band).collect(), matched_orders
        )
        assert_same_rows(
            filter_unmatched_orders(orders, orders, band).collect(),
            set(orders.collect()) - matched_orders,
        )

    side_by_side(check)


def test_incremental_pairing_emits_each_pair_with_a_new_order_once(orders):
    pair_inputs_df = build_incremental_pair_inputs(
        orders.filter("record_id % 2 = 0"), orders.filter("record_id % 2 = 1")
    )
    pairs_df = pair_orders(pair_inputs_df, on=["sock_id", "meeting"]).select(
        "sale_record_id", "purchase_record_id"
    )
    all_pair_ids = [(s.record_id, p.record_id) for s, p in brute_force_pairs(orders)]
    assert_same_rows(
        to_sorted_rows(pairs_df),
        [(s, p) for s, p in all_pair_ids if s % 2 == 0 or p % 2 == 0],
    )


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_peak_balance_matches_brute_force(spark, tmp_path_factory, side_by_side, seed):
    def check(seed):
        input_dir = tmp_path_factory.mktemp(f"peak_{seed}_")
        orders_df = materialize(
            read_orders(spark, add_files(input_dir, **make_edge_case_tables(seed)))
        )
        balances = Counter()
        expected_peak = (None, None, 0)
        for sale, purchase in brute_force_pairs(orders_df):
            balances[sale.supplier_id] += sale.amount - purchase.amount
            if balances[sale.supplier_id] > expected_peak[2]:
                expected_peak = (
                    sale.supplier_id,
                    sale.supplier_name,
                    balances[sale.supplier_id],
                )

        ledger_df = build_pair_ledger(orders_df, ["supplier_id"], period_seconds=DAY)
        daily_totals_df = ledger_df.groupBy("supplier_id", "window_start").agg(
            *sum_columns(*PERIOD_TOTALS)
        )
        peak_df = find_peak_balance(
            daily_totals_df, orders_df, ["supplier_id", "supplier_name"]
        )
        assert to_sorted_rows(peak_df) == [expected_peak]

    side_by_side(check)


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("keys", [[], ["key"]], ids=["overall", "keyed"])
def test_running_aggregates_carry_across_chunks(spark, side_by_side, keys, inclusive):
    def check(keys, inclusive):
        rng = random.Random(1)
        rows = [
            (
                rng.choice(["hot", "hot", None, f"rare {step % 97}"]),
                step,
                rng.choice([None, rng.randint(-99, 99)]),
            )
            for step in range(3000)
        ]
        values_by_key, expected = defaultdict(list), []
        for key, step, value in rows:
            values = values_by_key[key if keys else None]
            values.append(value)
            frame_values = [
                v for v in (values if inclusive else values[:-1]) if v is not None
            ]
            expected.append(
                (key, step, value, sum(frame_values), max(frame_values, default=None))
            )

        input_df = spark.createDataFrame(
            rng.sample(rows, len(rows)), "key string, step int, value int"
        )
        result_df = with_running(
            materialize(input_df),
            keys=keys,
            order=["step"],
            sums={"total": col("value")},
            maxima={"top": col("value")},
            inclusive=inclusive,
        )
        assert_same_rows(to_sorted_rows(result_df), expected)

    side_by_side(check)


def test_far_future_order_closes_earlier_windows_without_large_broadcast(
    spark, tmp_path
):
    event_times = [0, 100 * 365 * DAY, 10]
    sales_df = read_orders(
        spark,
        add_files(
            tmp_path, sale_topic=topic((seconds, line()) for seconds in event_times)
        ),
    )
    on_time_df = assign_open_hours(sales_df, {}, collect_feed_spans(sales_df))
    assert sorted(row.record_id for row in on_time_df.collect()) == [1, 2]
    assert "broadcast" not in on_time_df._jdf.queryExecution().analyzed().toString()


def test_connected_components_handles_long_chains_and_stars(spark):
    chain, star = range(40), range(1000, 1030)
    edges = [
        *zip(chain, chain[1:]),
        *[(star[-1], leaf) for leaf in star],
        (-1, -2),
        (-2, -1),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    ).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        {-1, -2},
        set(star),
        set(chain),
    ]
