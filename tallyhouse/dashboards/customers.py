"""Metrics for the customer payment health page."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import ratio


def summarize_daily_friction(customer_mart: DataFrame) -> DataFrame:
    """Count the customers who attempted a payment each day, in total and per warning flag."""
    repeat_failure_customers = F.count_if("is_repeat_failure_customer")
    success_rate = ratio(
        F.sum("rolling_30d_success_count"), F.sum("rolling_30d_attempt_count")
    )
    return customer_mart.groupBy("transaction_date").agg(
        F.count("*").alias("active_customers"),
        repeat_failure_customers.alias("repeat_failure_customers"),
        F.count_if("no_recent_success_flag").alias("no_recent_success_customers"),
        ratio(repeat_failure_customers, F.count("*")).alias("repeat_failure_rate"),
        success_rate.alias("rolling_success_rate"),
    )


def build_rolling_failure_histogram(customer_mart: DataFrame) -> DataFrame:
    """Count customer-days and distinct customers by rolling 30-day failure count."""
    histogram = customer_mart.groupBy("rolling_30d_failure_count").agg(
        F.count("*").alias("customer_days"),
        F.count_distinct("customer_id").alias("customers"),
    )
    # An unpartitioned window is safe here: there is only one row per histogram bin.
    total_customer_days = F.sum("customer_days").over(Window.partitionBy())
    return histogram.withColumn("share", ratio("customer_days", total_customer_days))


def rank_segments_by_friction(
    customer_mart: DataFrame, dim_customer: DataFrame
) -> DataFrame:
    """Rank customer segments by the share of customers ever flagged for repeat failures."""
    customer_flags = customer_mart.groupBy("customer_id").agg(
        F.bool_or("is_repeat_failure_customer").alias("repeated"),
        F.bool_or("no_recent_success_flag").alias("unsuccessful"),
    )
    segments = (
        customer_flags.join(dim_customer, "customer_id", "left")
        .groupBy("customer_segment", "customer_value_segment")
        .agg(
            F.count("*").alias("customers"),
            F.count_if("repeated").alias("repeat_failure_customers"),
            F.count_if("unsuccessful").alias("no_recent_success_customers"),
            ratio(F.count_if("repeated"), F.count("*")).alias("repeat_failure_share"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per pair of segment labels.
    rank = F.rank().over(Window.orderBy(F.desc("repeat_failure_share")))
    return segments.withColumn("position", rank)
