"""Cluster merchants by payment volume and authorization, refund and dispute rates."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import ratio
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize

MIN_SUCCESSES = 10
NUM_KMEANS_RUNS = 3
RATE_COLUMNS = ("authorization_rate", "refund_rate", "dispute_rate")


def build_merchant_profiles(merchant_mart: DataFrame) -> DataFrame:
    """Aggregate attempts and rates for each merchant with enough successes for meaningful rates."""
    attempts = F.sum("eligible_payment_attempts")
    successes = F.sum("successful_transactions")
    totals = merchant_mart.groupBy("merchant_id").agg(
        successes.alias("successes"),
        attempts.alias("attempts"),
        ratio(successes, attempts).alias("authorization_rate"),
        ratio(F.sum("refunded_transactions"), successes).alias("refund_rate"),
        ratio(F.sum("disputed_transactions"), successes).alias("dispute_rate"),
    )
    return totals.where(F.col("successes") >= MIN_SUCCESSES).drop("successes")


def segment_merchants(profiles: DataFrame, num_segments: int) -> DataFrame:
    """Add a zero-based ``segment`` using k-means on the standardized log volume and three rates.

    Constant features are dropped. K-means can converge to a poor local optimum, so it runs with
    several seeds and the model with the lowest training cost is used.
    """
    profiles = materialize(profiles)
    metrics = [F.log("attempts"), *map(F.col, RATE_COLUMNS)]
    metric_stats = profiles.agg(
        *(
            F.when(F.min(m) < F.max(m), F.struct(F.avg(m), F.stddev_pop(m)))
            for m in metrics
        )
    ).first()
    if not any(metric_stats):
        return profiles.withColumn("segment", F.lit(0))

    def standardize(metric: Column, mean: float, stddev: float) -> Column:
        return (metric - mean) / stddev

    scaled = [
        standardize(m, *stats) for m, stats in zip(metrics, metric_stats) if stats
    ]
    features_df = profiles.withColumn("features", array_to_vector(F.array(*scaled)))

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_segments, seed=seed, maxIter=50, tol=1e-3, predictionCol="segment"
        )
        return kmeans.fit(features_df)

    models = run_concurrently(profiles.sparkSession, fit, range(NUM_KMEANS_RUNS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")
