"""Dimension tables of the star schema. The fact table materializes the authorization attempts."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.models.vocabulary import is_active_account

CALENDAR_START = date(2025, 1, 1)
CALENDAR_END = date(2030, 12, 31)


def build_customer_dimension(customers: DataFrame) -> DataFrame:
    """Return one row per customer, with an ``is_active`` flag."""
    return customers.select(
        "customer_id",
        "customer_unique_id",
        "customer_name_token",
        "home_country",
        "preferred_currency",
        "customer_segment",
        "customer_value_segment",
        "risk_level",
        "account_status",
        "customer_since_date",
        is_active_account().alias("is_active"),
    )


def build_merchant_dimension(merchants: DataFrame) -> DataFrame:
    """Return one row per merchant, with an ``is_active`` flag and fee band (low for null fees)."""
    fee = F.col("processing_fee_pct")
    fee_band = (
        F.when(fee >= Decimal("0.03"), "high")
        .when(fee >= Decimal("0.02"), "medium")
        .otherwise("low")
    )
    return merchants.select(
        "merchant_id",
        "merchant_name_token",
        "mcc",
        "merchant_category",
        "merchant_country",
        "merchant_tier",
        "risk_category",
        "settlement_currency",
        "processing_fee_pct",
        "account_status",
        "onboarding_date",
        is_active_account().alias("is_active"),
        fee_band.alias("processing_fee_band"),
    )


def build_date_dimension(
    spark: SparkSession,
    start_date: date = CALENDAR_START,
    end_date: date = CALENDAR_END,
) -> DataFrame:
    """Return one row per calendar date from ``start_date`` to ``end_date``, inclusive.

    ``day_of_week`` starts at 1 for Monday. Weeks start on Sunday, and the days before a year's
    first Sunday are week 0.
    """
    date_col = F.col("calendar_date")
    dates = spark.range((end_date - start_date).days + 1, numPartitions=1).select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("calendar_date")
    )
    return dates.select(
        date_col,
        (F.weekday(date_col) + 1).cast("bigint").alias("day_of_week"),
        F.year(date_col).cast("bigint").alias("year"),
        F.floor((F.dayofyear(date_col) + 7 - F.dayofweek(date_col)) / 7).alias(
            "week_number"
        ),
        F.dayofmonth(date_col).cast("bigint").alias("day"),
        F.quarter(date_col).cast("string").alias("quarter_number"),
        F.month(date_col).cast("bigint").alias("month"),
        F.date_format(date_col, "MMMM").alias("month_name"),
        F.date_format(date_col, "EEEE").alias("day_of_week_name"),
        (F.weekday(date_col) < 5).alias("is_weekday"),
        F.dayofmonth(F.last_day(date_col)).cast("bigint").alias("days_in_month"),
    )
