"""Supplier price index, controlling for the mix of sock types that each supplier offers.

Log cost is modelled as a type effect plus a supplier effect, fitted by least squares with an L2 penalty
on the supplier effects. The conjugate gradient solver runs on the executors, so no supplier or type
table is ever collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, lit, log

from tallyloom.functions.money import is_finite
from tallyloom.operators.groups import with_group_aggregates
from tallyloom.sources import InputsLike, read_table
from tallyloom.storage import materialize

# Convergence threshold for the maximum absolute residual, which bounds the error of every effect.
TOLERANCE = 1e-4


def supplier_price_index(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Compute a price index per supplier. Above 1 means more expensive than other suppliers for the same types."""
    price = col("buy_price")
    supplier_type_stats = materialize(
        read_table(spark, inputs, "socks")
        .filter(is_finite(price) & (price > 0))
        .groupBy("supplier_id", "sock_type")
        .agg(count("*").alias("n"), F.sum(log(price)).alias("logs"))
    )
    return _solve_conjugate_gradient(supplier_type_stats).select(
        "supplier_id", "n_socks", exp("effect").alias("price_index")
    )


def _solve_conjugate_gradient(supplier_type_stats: DataFrame) -> DataFrame:
    """Solve for supplier effects by preconditioned conjugate gradient, with the type effects eliminated."""
    residual = col("residual")
    direction = col("direction")
    matvec = col("image")
    preconditioned_residual = residual / (col("n_socks") + 1)
    initial_residuals = _excess_over_type_mean(
        supplier_type_stats, "logs"
    ).withColumnRenamed("excess", "residual")
    state = materialize(
        initial_residuals.withColumns({"effect": lit(0.0), "direction": lit(0.0)})
    )
    previous_rho = float("inf")
    while True:
        rho, max_residual = state.agg(
            F.sum(residual * preconditioned_residual), F.max(F.abs(residual))
        ).first()
        if max_residual is None or max_residual <= TOLERANCE:
            return state
        state = state.withColumn(
            "direction", preconditioned_residual + rho / previous_rho * direction
        )
        weighted_directions = supplier_type_stats.join(state, "supplier_id").withColumn(
            "moves", col("n") * direction
        )
        state = materialize(
            state.join(
                _excess_over_type_mean(weighted_directions, "moves").drop("n_socks"),
                "supplier_id",
            )
            .withColumn("image", direction + col("excess"))
            .drop("excess")
        )
        step = rho / state.agg(F.sum(direction * matvec)).first()[0]
        state = state.withColumns(
            {
                "effect": col("effect") + step * direction,
                "residual": residual - step * matvec,
            }
        )
        previous_rho = rho


def _excess_over_type_mean(supplier_type_stats: DataFrame, total_col: str) -> DataFrame:
    """Subtract `n` times the type's per-sock mean from `total_col`, and sum the result per supplier as `excess`."""
    return (
        with_group_aggregates(
            supplier_type_stats,
            "sock_type",
            (F.sum(total_col) / F.sum("n")).alias("mean"),
        )
        .groupBy("supplier_id")
        .agg(
            F.sum("n").alias("n_socks"),
            F.sum(col(total_col) - col("n") * col("mean")).alias("excess"),
        )
    )
