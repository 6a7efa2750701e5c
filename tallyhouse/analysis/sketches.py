"""Approximate aggregations that use fixed-size sketches to avoid shuffling every payment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import month_label
from tallyhouse.models.vocabulary import is_succeeded
from tallyhouse.sources.warehouse import Table

# 2^14 HyperLogLog buckets: at most 16 KB per sketch and a standard error of 0.8%.
SKETCH_BITS = 14
# The rank error of a percentile is at most 1 / PERCENTILE_ACCURACY of the group's row count.
PERCENTILE_ACCURACY = 5_000

CUSTOMER_SKETCHES = Table(
    "paying_customer_sketches",
    "Successful payments and a HyperLogLog summary of their customers, per day and country.",
)


def build_daily_customer_sketches(payments: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of paying customers per day and merchant country."""
    # Hash the ID because the sketch ignores empty strings, and an empty ID counts as a customer.
    customer_hash = F.xxhash64("customer_id")
    return (
        payments.where(is_succeeded())
        .groupBy("transaction_date", "merchant_country")
        .agg(
            F.count("*").alias("payments"),
            F.hll_sketch_agg(customer_hash, SKETCH_BITS).alias("customers"),
        )
    )


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per country by day, by month and overall (period ``all``)."""
    day = F.col("transaction_date")
    periods = F.array(day.cast("string"), month_label(day), F.lit("all"))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("merchant_country", "period")
        .agg(
            F.sum("payments").alias("payments"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
        )
    )


def estimate_latency_percentiles(payments: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 processing times by method, country and cross-border flag."""
    latency = F.col("processing_time_ms")
    percentiles = (50, 95, 99)
    estimates = F.percentile_approx(
        latency, [p / 100 for p in percentiles], PERCENTILE_ACCURACY
    )
    return (
        payments.where(latency >= 0)
        .groupBy("payment_method_type", "merchant_country", "is_cross_border")
        .agg(
            F.count("*").alias("payments"),
            *(
                estimates[i].alias(f"p{percentile}_ms")
                for i, percentile in enumerate(percentiles)
            ),
            F.max(latency).alias("max_ms"),
        )
    )
