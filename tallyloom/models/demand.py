"""Daily demand forecasts per sock type: shared weekly seasonality multiplied by a per-type trend."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from statistics import fmean, median

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    explode,
    get,
    greatest,
    lit,
    pmod,
    try_divide,
)

from tallyloom.functions.times import day_number
from tallyloom.models.holdout import TEST_DAYS, first_test_day, report_metrics
from tallyloom.schemas import SALE
from tallyloom.sinks import output_folder, write_result
from tallyloom.sources import InputsLike, read_orders
from tallyloom.storage import materialize

DAYS_PER_WEEK = 7

# Minimum number of trading days required to extrapolate a trend.
MIN_DAYS_FOR_TREND = 14


def demand_forecast(
    spark: SparkSession, inputs: InputsLike, output_dir: str | None = None
) -> DataFrame:
    """Forecast daily units per sock type for the last week of sales, training on the preceding weeks.

    Writes the forecast and `demand_forecast_report`, which contains the total absolute error of the
    forecast and of a baseline that predicts each type's daily mean.
    """
    folder = output_folder(spark, output_dir)
    day, units = col("day"), col("units")
    daily_sales = materialize(
        read_orders(spark, inputs, SALE)
        .groupBy("sock_type", day_number(col("ts")).alias("day"))
        .agg(F.sum("quantity").alias("units"))
    )
    # Safe to collect: only one row per calendar day.
    day_totals = dict(daily_sales.groupBy("day").sum("units").collect())
    test_start = first_test_day(max(day_totals, default=0))
    training_totals = {
        epoch_day: total
        for epoch_day, total in day_totals.items()
        if epoch_day < test_start
    }
    n_training_days = test_start - min(training_totals, default=test_start)

    forecast = _forecast_demand(
        daily_sales.filter(day < test_start),
        training_totals,
        range(test_start, test_start + TEST_DAYS),
    )
    scored = forecast.join(daily_sales, ["sock_type", "day"], "left").select(
        "sock_type",
        date_from_unix_date(day).alias("order_date"),
        coalesce(units, lit(0)).alias("actual_units"),
        "forecast_units",
        try_divide("earlier_units", lit(n_training_days)).alias("baseline_units"),
    )
    scored = write_result(scored, f"{folder}/demand_forecast")
    errors = [
        F.sum(F.abs(col("actual_units") - col(f"{name}_units"))).alias(f"{name}_error")
        for name in ("forecast", "baseline")
    ]
    report_metrics(scored.agg(*errors), f"{folder}/demand_forecast_report")
    return scored.drop("baseline_units")


def _forecast_demand(
    history: DataFrame, day_totals: Mapping[int, int], forecast_days: Sequence[int]
) -> DataFrame:
    """Predict each type's `forecast_units` on `forecast_days` using a weighted least-squares linear trend.

    The trend is fitted to seasonally adjusted units. Missing days have zero sales and contribute nothing
    to these sums, so the history does not need gap filling.
    """
    weekday_factors = _compute_weekday_factors(day_totals)
    weights = {
        epoch_day: weekday_factors[epoch_day % DAYS_PER_WEEK]
        for epoch_day in day_totals
    }
    total_weight = sum(weights.values()) or 1.0
    mean_day = (
        sum(weight * epoch_day for epoch_day, weight in weights.items()) / total_weight
    )
    day_sum_sq = (
        sum(
            weight * (epoch_day - mean_day) ** 2
            for epoch_day, weight in weights.items()
        )
        or 1.0
    )

    day = col("day")
    units = col("units").cast("double")
    level = col("level")
    slope = col("slope")
    weekday_factor = get(lit(weekday_factors), pmod(day, lit(DAYS_PER_WEEK)))
    trends = history.groupBy("sock_type").agg(
        F.sum("units").alias("earlier_units"),
        (F.sum(units) / total_weight).alias("level"),
        (F.sum(units * (day - mean_day)) / day_sum_sq).alias("slope"),
        F.sum(units * units / weekday_factor).alias("squares"),
    )

    slope_weight = lit(0.0)
    if len(day_totals) >= MIN_DAYS_FOR_TREND:
        # Shrink the slope towards zero to the extent that noise could explain it, as in Akaike's criterion (AIC).
        explained_sum_sq = slope * slope * day_sum_sq
        residual_variance = F.abs(
            col("squares") - level * level * total_weight - explained_sum_sq
        ) / (len(day_totals) - 2)
        slope_weight = greatest(
            1 - try_divide(2 * residual_variance, explained_sum_sq), slope_weight
        )
    prediction = weekday_factor * greatest(
        level + slope_weight * slope * (day - mean_day), lit(0.0)
    )
    return trends.withColumn("day", explode(lit(list(forecast_days)))).withColumn(
        "forecast_units", prediction
    )


def _compute_weekday_factors(day_totals: Mapping[int, int]) -> list[float]:
    """Return each weekday's demand relative to the average, using medians for robustness to spikes and outages."""
    medians = {}
    for weekday in range(DAYS_PER_WEEK):
        totals = [
            total
            for epoch_day, total in day_totals.items()
            if epoch_day % DAYS_PER_WEEK == weekday and total > 0
        ]
        if totals:
            medians[weekday] = median(totals)
    return [
        medians[weekday] / fmean(medians.values()) if weekday in medians else 1.0
        for weekday in range(DAYS_PER_WEEK)
    ]
