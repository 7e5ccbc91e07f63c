"""K-means segmentation of socks by sales behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, lit, log, stddev_pop, struct

from tallyloom.functions.money import safe_divide
from tallyloom.schemas import SALE
from tallyloom.sources import InputsLike, read_orders
from tallyloom.storage import materialize

# K-means can converge to a poor local optimum. Try up to MAX_STARTS seeds, stopping once the
# fraction of unexplained variance is at most MAX_UNEXPLAINED_VARIANCE.
MAX_STARTS = 4
MAX_UNEXPLAINED_VARIANCE = 0.5


def sock_segments(
    spark: SparkSession, inputs: InputsLike, *, n_segments: int = 5
) -> DataFrame:
    """Cluster socks that have sold by number of sales, mean price and mean quantity."""
    sock_stats = materialize(
        read_orders(spark, inputs, SALE)
        .groupBy("sock_id")
        .agg(
            count("*").alias("n_sales"),
            # Divide in whole cents so that equal means produce identical doubles.
            safe_divide(F.sum("price") * 100, count("*") * 100).alias("mean_price"),
            safe_divide(F.sum("quantity"), count("*")).alias("mean_quantity"),
        )
    )
    features = [log("n_sales"), F.col("mean_price"), F.col("mean_quantity")]
    n_socks, *feature_stats = sock_stats.agg(
        count("*"),
        *[
            struct(avg(col), stddev_pop(col), F.min(col) < F.max(col))
            for col in features
        ],
    ).first()
    standardised = [
        (col - mean) / stddev
        for col, (mean, stddev, varies) in zip(features, feature_stats)
        if varies
    ]
    if not standardised:
        return sock_stats.withColumn("segment", lit(0))

    dataset = sock_stats.withColumn("features", array_to_vector(array(*standardised)))
    model = _fit_best_model(
        dataset,
        n_segments,
        accepted_cost=MAX_UNEXPLAINED_VARIANCE * n_socks * len(standardised),
    )
    return model.transform(dataset).drop("features")


def _fit_best_model(
    dataset: DataFrame, n_segments: int, accepted_cost: float
) -> KMeansModel:
    models = []
    for seed in range(MAX_STARTS):
        models.append(
            KMeans(
                k=n_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
            ).fit(dataset)
        )
        if models[-1].summary.trainingCost <= accepted_cost:
            break
    return min(models, key=lambda model: model.summary.trainingCost)
