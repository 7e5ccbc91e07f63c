"""Purchase spend and potential savings reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, max_by, struct, when

from tallyloom.functions.messages import type_code
from tallyloom.functions.money import safe_divide, sum_columns
from tallyloom.schemas import PRICE_TYPE, PURCHASE
from tallyloom.sources import InputsLike, read_catalog, read_orders
from tallyloom.storage import materialize

# Catalog prices at or above this threshold are treated as data entry errors.
IMPLAUSIBLE_PRICE_THRESHOLD = 1_000_000


def avg_order_spend(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Return the average spend per purchase order (not per unit), by sock type and overall."""
    return (
        _aggregate_spend_by_type(spark, inputs)
        .rollup("sock_type")
        .agg(*sum_columns("n_purchases", "total_spend"))
        .filter("n_purchases > 0")
        .select(
            when(isnull("sock_type"), "all").otherwise("type").alias("grouped_by"),
            "*",
            safe_divide(col("total_spend"), col("n_purchases")).alias(
                "avg_order_spend"
            ),
        )
    )


def avg_spend_by_type_code(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Return the average unit price per legacy numeric type code and the number of types sharing each code."""
    return (
        _aggregate_spend_by_type(spark, inputs)
        .withColumn("type_code", type_code(col("sock_type")))
        .groupBy("type_code")
        .agg(
            max_by("sock_type", "last_record_id").alias("sock_type"),
            count("*").alias("n_types"),
            *sum_columns("total_quantity", "total_spend"),
        )
        .withColumn(
            "avg_unit_price", safe_divide(col("total_spend"), col("total_quantity"))
        )
    )


def cheapest_supplier_per_type(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Return the cheapest catalog offer per sock type and the potential savings from buying at that price."""
    offer = struct(
        col("buy_price").cast(PRICE_TYPE).alias("best_price"),
        "sock_id",
        "supplier_id",
        "supplier_name",
    )
    cheapest_offers_df = materialize(
        read_catalog(spark, inputs)
        .filter(
            (col("buy_price") > 0) & (col("buy_price") < IMPLAUSIBLE_PRICE_THRESHOLD)
        )
        .groupBy("sock_type")
        .agg(count("*").alias("n_offers"), F.min(offer).alias("best"))
        .select(
            "sock_type",
            "n_offers",
            "best.sock_id",
            "best.supplier_id",
            "best.supplier_name",
            "best.best_price",
        )
    )
    savings_df = (
        read_orders(spark, inputs, PURCHASE)
        .filter("quantity > 0")
        .groupBy("sock_type", "price")
        .agg(*sum_columns("quantity"))
        .join(cheapest_offers_df, "sock_type")
        .filter("price > best_price")
        .groupBy("sock_type")
        .agg(
            F.sum((col("price") - col("best_price")) * col("quantity")).alias("savings")
        )
    )
    return cheapest_offers_df.join(savings_df, "sock_type", "left").fillna(
        {"savings": 0}
    )


def _aggregate_spend_by_type(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    return (
        read_orders(spark, inputs, PURCHASE)
        .groupBy("sock_type")
        .agg(
            count("*").alias("n_purchases"),
            F.sum("quantity").alias("total_quantity"),
            F.sum("amount").alias("total_spend"),
            F.max("record_id").alias("last_record_id"),
        )
    )
