"""Probability that a sock sells within a week, estimated by logistic regression on its recent orders."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    log1p,
    var_pop,
    when,
)

from tallyloom.functions.money import sum_or_zero
from tallyloom.functions.times import day_number
from tallyloom.models.holdout import TEST_DAYS, first_test_day, report_metrics
from tallyloom.schemas import PURCHASE, SALE
from tallyloom.sinks import output_folder, write_result
from tallyloom.sources import InputsLike, read_orders, read_table
from tallyloom.storage import materialize

REGULARISATION = 0.003


def sale_propensity(
    spark: SparkSession,
    inputs: InputsLike,
    output_dir: str | None = None,
    *,
    training_weeks: int = 2,
    lookback_days: int = 35,
) -> DataFrame:
    """Predict whether each catalog sock sells in the last week of sales, using only earlier orders.

    Each of the preceding `training_weeks` provides one labelled example per sock. Sale and purchase count
    features cover the `lookback_days` before the example's week.

    Writes the predictions and `sale_propensity_report`, which contains the ROC AUC, the mean squared
    error, and the error of the best constant baseline.
    """
    folder = output_folder(spark, output_dir)
    day = day_number(col("ts")).alias("day")
    daily_counts = materialize(
        read_orders(spark, inputs).groupBy("lane", "sock_id", day).count()
    )
    (last_sale_day,) = (
        daily_counts.filter(col("lane") == SALE).agg(F.max("day")).first()
    )
    test_start = first_test_day(last_sale_day or 0)

    week_starts = [
        test_start - TEST_DAYS * weeks_back for weeks_back in range(training_weeks + 1)
    ]
    socks = read_table(spark, inputs, "socks").select("sock_id")
    examples = materialize(
        _build_examples(socks, daily_counts, week_starts, lookback_days)
    )
    examples = examples.withColumns(
        {"features": array_to_vector("features"), "label": col("sold").cast("double")}
    )
    in_test_week = col("start") == test_start
    predictions = _fit_and_predict(
        examples.filter(~in_test_week), examples.filter(in_test_week)
    )

    result = write_result(
        predictions.select("sock_id", "sold", "probability"),
        f"{folder}/sale_propensity",
    )
    report_metrics(_evaluate_predictions(result), f"{folder}/sale_propensity_report")
    return result


def _build_examples(
    socks: DataFrame,
    daily_counts: DataFrame,
    week_starts: list[int],
    lookback_days: int,
) -> DataFrame:
    """Build one example per sock and week `start`, with that week's `sold` label and `features` from earlier days."""
    days_ago = col("start") - col("day")
    is_sale = col("lane") == SALE

    def count_recent_orders(lane: str, days: int) -> Column:
        return sum_or_zero(
            when((col("lane") == lane) & days_ago.between(1, days), col("count"))
        )

    days_since_last_sale = F.min(when(is_sale & (days_ago > 0), days_ago))
    feature_cols = [
        count_recent_orders(SALE, TEST_DAYS),
        count_recent_orders(SALE, lookback_days),
        count_recent_orders(PURCHASE, lookback_days),
        least(days_since_last_sale, lit(lookback_days)),
        days_since_last_sale.isNull().cast("int"),
    ]
    return (
        socks.join(daily_counts, "sock_id", "left")
        .withColumn("start", explode(lit(week_starts)))
        .groupBy("sock_id", "start")
        .agg(
            (count_if(is_sale & days_ago.between(1 - TEST_DAYS, 0)) > 0).alias("sold"),
            array(*map(log1p, feature_cols)).alias("features"),
        )
    )


def _fit_and_predict(training: DataFrame, test: DataFrame) -> DataFrame:
    n_examples, n_sold = training.agg(count("*"), count_if("sold")).first()
    if n_sold in (0, n_examples):
        # There is nothing to fit with a single class, so fall back to Laplace smoothing.
        return test.withColumn("probability", lit((n_sold + 1) / (n_examples + 2)))
    model = LogisticRegression(
        regParam=REGULARISATION, tol=1e-4, probabilityCol="chances"
    ).fit(training)
    return model.transform(test).withColumn(
        "probability", vector_to_array("chances")[1]
    )


def _evaluate_predictions(predictions: DataFrame) -> DataFrame:
    labelled = predictions.withColumn("label", col("sold").cast("double"))
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="probability", numBins=0
    ).evaluate(labelled)
    return labelled.agg(
        when(var_pop("label") > 0, auc).alias("area_under_roc"),
        avg((col("probability") - col("label")) ** 2).alias("mean_squared_error"),
        var_pop("label").alias("constant_guess_error"),
    )
