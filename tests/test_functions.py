from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql.functions import col, struct

from tallyloom.functions.messages import type_code
from tallyloom.functions.money import apply_markup, divide_to_cents
from tallyloom.functions.times import (
    epoch_micros,
    from_epoch_micros,
    slot_start,
    week_start,
)


def evaluate(spark, schema, rows, column):
    return [
        value
        for (value,) in spark.createDataFrame(rows, schema).select(column).collect()
    ]


def test_type_code_sums_utf16_code_units(spark):
    expected_codes = {
        "": 0,
        "ab": 195,
        "ba": 195,
        "over the calf": 1235,
        "é": 233,
        "🧦": 0xD83E + 0xDDE6,
    }
    actual = evaluate(
        spark,
        "name string",
        [(name,) for name in expected_codes],
        type_code(col("name")),
    )
    assert actual == list(expected_codes.values())


def test_divide_to_cents_rounds_half_away_from_zero_without_double_rounding(spark):
    cases = [
        ("0.05", 2, "0.03"),
        ("-0.05", 2, "-0.03"),
        ("0.05", -2, "-0.03"),
        ("-0.01", 3, "0.00"),
        ("49999999.99", 10**10, "0.00"),
        ("99999999999999999999999999.99", 1, "99999999999999999999999999.99"),
        ("1.00", 0, None),
    ]
    rows = [(Decimal(amount), divisor) for amount, divisor, _ in cases]
    quotient = divide_to_cents(col("amount"), col("n")).cast("string")
    assert evaluate(spark, "amount decimal(38,2), n bigint", rows, quotient) == [
        case[2] for case in cases
    ]


def test_apply_markup_rounds_half_away_from_zero(spark):
    prices = [(Decimal(price),) for price in ("4.00", "0.02", "-0.02")]
    actual = evaluate(
        spark,
        "price decimal(18,2)",
        prices,
        apply_markup(col("price"), 25).cast("string"),
    )
    assert actual == ["5.00", "0.03", "-0.03"]


def test_time_arithmetic_ignores_session_time_zone(spark):
    epoch = datetime(1970, 1, 1)
    microsecond = timedelta(microseconds=1)
    dst_gap_ts = datetime(2025, 3, 30, 2, 30, 0, 1)
    timestamps = [epoch - microsecond, dst_gap_ts, datetime.max]
    rows = [(ts,) for ts in timestamps]
    micros = epoch_micros(col("ts"))
    hour_start = from_epoch_micros(slot_start(micros, 3_600_000_000))
    assert evaluate(spark, "ts timestamp_ntz", rows, struct(micros, hour_start)) == [
        ((ts - epoch) // microsecond, ts.replace(minute=0, second=0, microsecond=0))
        for ts in timestamps
    ]
    assert evaluate(
        spark, "ts timestamp_ntz", [(dst_gap_ts,)], week_start(col("ts"))
    ) == [date(2025, 3, 24)]
