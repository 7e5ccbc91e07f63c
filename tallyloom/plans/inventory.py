"""Inventory levels and cost of goods sold. Unlike pairing, these jobs count every order exactly once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    isnull,
    lag,
    least,
    lit,
    make_dt_interval,
    max_by,
    when,
)

from tallyloom.functions.money import sum_or_zero
from tallyloom.functions.order_lines import format_order_line
from tallyloom.functions.times import SECONDS_PER_DAY, epoch_micros, to_micros
from tallyloom.operators.decoding import judge_lines
from tallyloom.operators.pairing import filter_lane
from tallyloom.operators.running import join_as_of, with_running
from tallyloom.schemas import MONEY_TYPE, PRICE_TYPE, PURCHASE, SALE
from tallyloom.sinks import output_folder, write_result
from tallyloom.sources import InputsLike, read_catalog, read_orders, read_table
from tallyloom.storage import materialize


def last_cost_margin(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Compute each sale's margin using the sock's latest purchase price as of the sale."""
    sales = read_orders(spark, inputs, SALE).select(
        "record_id", "ts", "sock_id", "price", "quantity"
    )
    sales_with_cost = join_as_of(
        sales, read_orders(spark, inputs, PURCHASE), keys=["sock_id"], values=["price"]
    )
    return sales_with_cost.select(
        "record_id",
        "sock_id",
        col("match.record_id").alias("purchase_record_id"),
        col("match.price").alias("unit_cost"),
        ((col("price") - col("match.price")) * col("quantity"))
        .cast(MONEY_TYPE)
        .alias("margin"),
    )


def fifo_cost_of_sales(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Compute each sale's FIFO cost: a sock's k-th unit sold takes the cost of its k-th unit purchased.

    A sale's cost is the cumulative cost through its last unit minus the cumulative cost before its
    first. Each is one lookup in the running purchase totals, however many purchases the sale spans.
    """
    orders = (
        read_orders(spark, inputs)
        .filter("quantity > 0")
        .drop("supplier_id", "supplier_name", "sock_type")
    )
    running_totals = with_running(
        materialize(orders),
        keys=["sock_id", "lane"],
        order=["ts", "record_id"],
        sums={"units": col("quantity"), "spent": col("amount")},
        inclusive=False,
    )
    running_totals = materialize(running_totals.drop("ts"))

    sign = col("sign")
    sale_bounds = (
        filter_lane(running_totals, SALE)
        .withColumn("sign", explode(lit([-1, 1])))
        .withColumn(
            "units", col("units") + when(sign > 0, col("quantity")).otherwise(0)
        )
        .select("record_id", "sock_id", col("amount").alias("revenue"), "sign", "units")
    )
    bounds_with_lots = join_as_of(
        sale_bounds,
        filter_lane(running_totals, PURCHASE),
        keys=["sock_id"],
        at="units",
        values=["spent", "price", "quantity"],
    )

    lot = col("match")
    units_from_lot = least(col("units") - lot["units"], lot["quantity"])
    return bounds_with_lots.groupBy("record_id", "sock_id", "revenue").agg(
        sum_or_zero(sign * (lot["units"] + units_from_lot)).alias("covered_quantity"),
        sum_or_zero(sign * (lot["spent"] + units_from_lot * lot["price"])).alias(
            "cost"
        ),
    )


def daily_stock_levels(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Compute each sock's daily closing stock and unmet demand from its orders.

    Flooring stock at zero needs no sequential replay: cumulative unmet demand is the largest deficit
    that the unclamped running balance has reached, and stock is the balance plus that deficit.
    """
    stock_movements = read_orders(spark, inputs).select(
        "sock_id",
        "ts",
        (col("lane") == SALE).alias("is_sale"),
        "record_id",
        _stock_change().alias("change"),
    )
    balances = with_running(
        materialize(stock_movements),
        keys=["sock_id"],
        order=["ts", "is_sale", "record_id"],
        sums={"balance": col("change")},
    )
    date_window = Window.partitionBy("sock_id").orderBy("order_date")
    return (
        balances.groupBy("sock_id", col("ts").cast("date").alias("order_date"))
        .agg(F.sum("change").alias("change"), F.min("balance").alias("lowest"))
        .withColumn("unmet", greatest(-F.min("lowest").over(date_window), lit(0)))
        .select(
            "sock_id",
            "order_date",
            (F.sum("change").over(date_window) + col("unmet")).alias("closing_stock"),
            (col("unmet") - lag("unmet", default=0).over(date_window)).alias(
                "short_units"
            ),
        )
    )


def restock_orders(
    spark: SparkSession,
    inputs: InputsLike,
    output_dir: str | None = None,
    *,
    history_days: int = 28,
    cover_days: int = 7,
) -> DataFrame:
    """Generate purchase orders to cover `cover_days` at each sock's sales rate over the last `history_days`.

    Only socks with a known supplier and a plausible cost are ordered. Valid purchase lines are written to
    `restock_lines` and invalid ones to `rejected_restock_lines`. A rerun overwrites both.
    """
    output_path = output_folder(spark, output_dir)
    event_micros = epoch_micros(col("ts"))
    sales = materialize(
        read_orders(spark, inputs, SALE).select(
            "sock_id", "quantity", event_micros.alias("at")
        )
    )
    (latest_sale_micros,) = sales.agg(F.max("at")).first()
    recent_sales = sales.filter(
        lit(latest_sale_micros) - col("at") < to_micros(history_days * SECONDS_PER_DAY)
    )
    demand = recent_sales.groupBy("sock_id").agg(
        F.sum("quantity").alias("recent_units")
    )
    daily_stock = daily_stock_levels(spark, inputs)
    stock = daily_stock.groupBy("sock_id").agg(
        max_by("closing_stock", "order_date").alias("stock")
    )

    target_stock = ceil(
        col("recent_units").cast("decimal(20,0)") * cover_days / history_days
    ).cast("bigint")
    # Cast to double first so that rounding uses the stored value rather than its string representation.
    price = col("buy_price").cast("double").cast(PRICE_TYPE)
    orders = (
        read_catalog(spark, inputs)
        .filter(
            (col("buy_price") > 0)
            & (col("buy_price") < 1e6)
            & lit(latest_sale_micros is not None)
        )
        .join(stock, "sock_id", "left")
        .join(demand, "sock_id", "left")
        .fillna(0, ["stock", "recent_units"])
        .withColumns(
            {
                "lane": lit(PURCHASE),
                "quantity": target_stock - col("stock"),
                "price": price,
            }
        )
        .filter("quantity > 0")
    )
    lines = materialize(judge_lines(orders.withColumn("line", format_order_line())))
    write_result(
        lines.filter("reason IS NULL").select("sock_id", "line"),
        f"{output_path}/restock_lines",
    )
    rejected = lines.filter("reason IS NOT NULL").select("sock_id", "line", "reason")
    write_result(rejected, f"{output_path}/rejected_restock_lines")
    amount = (col("price") * col("quantity")).cast(MONEY_TYPE).alias("amount")
    return lines.select(
        "sock_id", "supplier_id", "stock", "recent_units", "quantity", "price", amount
    )


def idle_socks(
    spark: SparkSession, inputs: InputsLike, *, idle_days: int = 14
) -> DataFrame:
    """List catalog socks with no sales in the last `idle_days`, along with their net units in stock."""
    activity = materialize(
        read_orders(spark, inputs)
        .groupBy("sock_id")
        .agg(
            F.max(when(col("lane") == SALE, col("ts"))).alias("last_sale_ts"),
            F.sum(_stock_change()).alias("net_units"),
        )
    )
    cutoff = activity.agg(
        F.max("last_sale_ts") - make_dt_interval(lit(idle_days))
    ).scalar()
    return (
        read_table(spark, inputs, "socks")
        .select("sock_id", "sock_type", "supplier_id")
        .join(activity, "sock_id", "left")
        .filter(isnull("last_sale_ts") | (col("last_sale_ts") <= cutoff))
        .fillna({"net_units": 0})
    )


def _stock_change() -> Column:
    units = col("quantity").cast("bigint")
    return when(col("lane") == PURCHASE, units).otherwise(-units)
