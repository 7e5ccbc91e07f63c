"""Sales analytics: product rankings, weekly trends and revenue anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_add,
    desc,
    explode,
    get,
    hour,
    lit,
    row_number,
    size,
    sort_array,
    unix_date,
    weekday,
    when,
)

from tallyloom.functions.money import (
    divide_to_cents,
    safe_divide,
    sum_or_zero,
    sum_columns,
)
from tallyloom.functions.times import hour_start, week_start
from tallyloom.operators.groups import with_group_aggregates
from tallyloom.operators.running import with_running
from tallyloom.schemas import SALE
from tallyloom.sources import InputsLike, read_orders
from tallyloom.storage import materialize

# A sock is in class A, or else B, if higher-ranked socks account for less than this percentage of revenue.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def price_volume_bridge(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Decompose the week-over-week change in revenue and expenses into volume, price and assortment effects.

    For a sock with units in both weeks, the volume effect is the change in units at last week's price and the
    price effect is the remainder. Any other sock's change is assortment effect. The three reconcile to the cent.
    """
    weekly = read_orders(spark, inputs).groupBy(
        "lane", "sock_id", week_start(col("ts")).alias("week")
    )
    weekly = weekly.agg(*sum_columns("quantity", "amount")).withColumn(
        "days_on", explode(lit([0, 7]))
    )
    is_current = col("days_on") == 0
    sock_totals = weekly.groupBy(
        "lane", "sock_id", date_add("week", "days_on").alias("week_start")
    ).agg(
        *[
            sum_or_zero(when(is_current, col(name))).alias(name)
            for name in ("quantity", "amount")
        ],
        *[
            sum_or_zero(when(~is_current, col(name))).alias(f"previous_{name}")
            for name in ("quantity", "amount")
        ],
        F.max(is_current).alias("in_this_week"),
        F.max(~is_current).alias("in_previous_week"),
    )
    units = col("quantity")
    previous_units = col("previous_quantity")
    in_both_weeks = (units > 0) & (previous_units > 0)
    change = col("amount") - col("previous_amount")
    volume_effect = divide_to_cents(
        (units - previous_units) * col("previous_amount"), previous_units
    )
    return (
        sock_totals.withColumn("volume_effect", when(in_both_weeks, volume_effect))
        .withColumns(
            {
                "price_effect": change - col("volume_effect"),
                "assortment_effect": when(~in_both_weeks, change),
            }
        )
        .groupBy("lane", "week_start")
        .agg(
            *sum_columns(
                "previous_amount",
                "amount",
                "volume_effect",
                "price_effect",
                "assortment_effect",
            ),
            (F.max("in_this_week") & F.max("in_previous_week")).alias("comparable"),
        )
        .filter("comparable")
        .drop("comparable")
    )


def top_socks_per_type(
    spark: SparkSession, inputs: InputsLike, *, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` socks by revenue for each week and sock type."""
    # Spark applies the top-N limit within each task before the window's shuffle.
    rank_window = Window.partitionBy("week_start", "sock_type").orderBy(
        desc("revenue"), "sock_id"
    )
    return (
        read_orders(spark, inputs, SALE)
        .groupBy(week_start(col("ts")).alias("week_start"), "sock_type", "sock_id")
        .agg(F.sum("amount").alias("revenue"), F.sum("quantity").alias("units_sold"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("week_start", "sock_type", "place", "sock_id", "revenue", "units_sold")
    )


def weekly_type_growth(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Report each sock type's weekly revenue, share of the weekly total and week-over-week growth."""
    weekly = (
        read_orders(spark, inputs, SALE)
        .groupBy(week_start(col("ts")).alias("week_start"), "sock_type")
        .agg(F.sum("amount").alias("revenue"))
    )
    previous_week_window = (
        Window.partitionBy("sock_type")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    revenue = col("revenue")
    previous_revenue = col("previous_revenue")
    week_total = col("week_revenue")
    return (
        with_group_aggregates(
            materialize(weekly), "week_start", F.sum("revenue").alias("week_revenue")
        )
        .withColumn("previous_revenue", F.max("revenue").over(previous_week_window))
        .withColumn(
            "growth",
            when(
                previous_revenue > 0,
                safe_divide(revenue - previous_revenue, previous_revenue),
            ),
        )
        .withColumn(
            "week_share", when(week_total > 0, safe_divide(revenue, week_total))
        )
        .drop("week_revenue")
    )


def sock_abc_classes(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Classify socks with positive revenue as A, B or C by cumulative share of total revenue."""
    sock_revenue = materialize(
        read_orders(spark, inputs, SALE)
        .groupBy("sock_id")
        .agg(F.sum("amount").alias("revenue"))
        .filter("revenue > 0")
    )
    ranked = with_running(
        sock_revenue.withColumn("descending", -col("revenue")),
        order=["descending", "sock_id"],
        sums={"place": lit(1), "cumulative": col("revenue")},
    ).withColumn("total", sock_revenue.agg(F.sum("revenue")).scalar())

    preceding_revenue = col("cumulative") - col("revenue")
    total = col("total")
    abc_class = (
        when(preceding_revenue * 100 < total * CLASS_A_PERCENT, "A")
        .when(preceding_revenue * 100 < total * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    share = safe_divide(col("cumulative"), total)
    return ranked.select(
        "sock_id",
        "revenue",
        "place",
        share.alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def revenue_anomalies(
    spark: SparkSession, inputs: InputsLike, *, factor: int = 2
) -> DataFrame:
    """Flag hours whose revenue deviates from the median for that hour of the week by a ratio of `factor` or more."""
    hourly = (
        read_orders(spark, inputs, SALE)
        .groupBy(hour_start(col("ts")).alias("window_start"))
        .agg(F.sum("amount").alias("revenue"))
    )
    # Each window partition has one row per week. Twice the median is a whole number of cents, so it compares exactly.
    hour_of_week_window = Window.partitionBy(
        weekday(col("window_start").cast("date")), hour("window_start")
    )
    middle_values = [
        get("peers", ((size("peers") - offset) / 2).cast("int")) for offset in (0, 1)
    ]
    twice_median = col("twice_usual")
    twice_revenue = col("revenue") * 2
    direction = when(twice_revenue >= twice_median * factor, "high").when(
        twice_revenue * factor <= twice_median, "low"
    )
    return (
        hourly.withColumn(
            "peers", sort_array(collect_list("revenue").over(hour_of_week_window))
        )
        .withColumn("twice_usual", middle_values[0] + middle_values[1])
        .filter((twice_median > 0) & direction.isNotNull())
        .select(
            "window_start",
            "revenue",
            (twice_median.cast("double") / 2).alias("usual_revenue"),
            direction.alias("direction"),
        )
    )
