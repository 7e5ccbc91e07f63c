"""Supplier reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if

from tallyloom.functions.money import sum_columns
from tallyloom.operators.band_totals import build_order_ledger
from tallyloom.operators.components import connected_components
from tallyloom.operators.groups import with_group_aggregates
from tallyloom.operators.running import with_running
from tallyloom.sources import InputsLike, read_orders, read_table
from tallyloom.storage import materialize


def supplier_scorecard(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Rank every catalog supplier by revenue, with its sock counts, expenses and pair profit."""
    money_columns = ["revenue", "expenses", "profit"]
    order_totals_df = (
        build_order_ledger(read_orders(spark, inputs), ["supplier_id"])
        .groupBy("supplier_id", "sock_id")
        .agg(*sum_columns("n_sales", *money_columns))
        .groupBy("supplier_id")
        .agg(
            count_if(col("n_sales") > 0).alias("n_socks_sold"),
            *sum_columns(*money_columns),
        )
    )
    sock_counts_df = (
        read_table(spark, inputs, "socks")
        .groupBy("supplier_id")
        .agg(count("*").alias("n_socks"))
    )
    scorecard_df = materialize(
        read_table(spark, inputs, "suppliers")
        .join(sock_counts_df, "supplier_id", "left")
        .join(order_totals_df, "supplier_id", "left")
        .fillna(0)
    )

    revenue_counts_df = (
        scorecard_df.groupBy("revenue")
        .count()
        .withColumn("descending", -col("revenue"))
    )
    ranks_df = with_running(
        revenue_counts_df,
        order=["descending"],
        sums={"n_higher": col("count")},
        inclusive=False,
    )
    return scorecard_df.join(ranks_df, "revenue").select(
        *scorecard_df.columns, (col("n_higher") + 1).alias("revenue_rank")
    )


def supplier_alias_groups(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Group supplier IDs that have shared a name, directly or transitively through renames."""
    order_names_df = read_orders(spark, inputs).select("supplier_id", "supplier_name")
    names_df = materialize(
        order_names_df.unionByName(read_table(spark, inputs, "suppliers")).distinct()
    )

    # Linking each ID to the minimum ID per name yields the same connected components as linking all pairs.
    nonempty_names_df = names_df.filter(col("supplier_name") != "")
    with_min_id_df = with_group_aggregates(
        nonempty_names_df, "supplier_name", F.min("supplier_id").alias("b")
    )
    edges_df = with_min_id_df.select(col("supplier_id").alias("a"), "b")

    components_df = materialize(
        names_df.select("supplier_id")
        .distinct()
        .join(
            connected_components(edges_df).withColumnRenamed("node", "supplier_id"),
            "supplier_id",
            "left",
        )
        .withColumn("component", coalesce("component", "supplier_id"))
    )
    agg_exprs = [F.min("supplier_id").alias("group_id"), count("*").alias("group_size")]
    return with_group_aggregates(components_df, "component", *agg_exprs).drop(
        "component"
    )
