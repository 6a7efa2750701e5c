"""Forecast daily payment attempts per currency."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import ratio
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import collect_distinct_dates

BASELINE_DAYS = 28
# Half-lives of the exponential decay weights, which apply to the full history.
SHARE_HALF_LIFE_DAYS = 42
TREND_HALF_LIFE_DAYS = 84
# History starts at the first run of START_PAYMENT_DAYS payment dates within START_WITHIN_DAYS days.
# Earlier dates are treated as outliers, such as those caused by a clock reset.
START_PAYMENT_DAYS, START_WITHIN_DAYS = 3, 14
# Pseudo-count of payments that shrinks each weekday's seasonal factor toward 1.
WEEKDAY_PRIOR_PAYMENTS = 50


def forecast_attempts(
    payments: DataFrame, first_day: date, horizon_days: int
) -> DataFrame:
    """Forecast each currency's attempts starting at ``first_day``, training on earlier days only.

    Individual currencies are too noisy to model separately, so a linear trend and day-of-week
    seasonality are fitted to the platform total and scaled by each currency's recent share. The
    result also includes the ``actual`` count and the trailing four-week mean as ``baseline``.
    Duplicates are counted once. The first aggregation leaves one row per currency and day.
    """
    series = _with_platform_forecast(
        _build_daily_series(payments, first_day, horizon_days)
    )
    currency_window = Window.partitionBy("currency")
    offset = F.col("offset")

    def weighted_sum(column: str) -> Column:
        weight = F.pow(2.0, offset / SHARE_HALF_LIFE_DAYS)
        return F.sum(weight * _training_value(column)).over(currency_window)

    share = ratio(weighted_sum("actual"), weighted_sum("shape"))
    baseline = F.avg(F.when(offset.between(-BASELINE_DAYS, -1), F.col("actual"))).over(
        currency_window
    )
    forecasts = series.select(
        "currency",
        "forecast_date",
        "actual",
        baseline.alias("baseline"),
        F.coalesce(share * F.col("shape"), F.lit(0.0)).alias("forecast"),
    )
    return forecasts.where(F.col("forecast_date") >= first_day)


def _build_daily_series(
    payments: DataFrame, first_day: date, horizon_days: int
) -> DataFrame:
    """Build zero-filled daily ``actual`` counts for each currency seen before ``first_day``.

    ``offset`` is the number of days from ``first_day``.
    """
    counts = materialize(
        payments.groupBy(
            "currency", F.col("transaction_date").alias("forecast_date")
        ).agg(F.count_distinct("transaction_id").alias("actual"))
    )
    history = counts.where(F.col("forecast_date") < first_day)
    start_offset = (
        _find_history_start(
            collect_distinct_dates(history, "forecast_date") or [first_day]
        )
        - first_day
    ).days
    offsets = F.sequence(
        F.lit(min(start_offset, -BASELINE_DAYS)), F.lit(horizon_days - 1)
    )
    return (
        history.select("currency")
        .distinct()
        .withColumn("offset", F.explode(offsets))
        .withColumn("is_history", F.col("offset").between(start_offset, -1))
        .withColumn("forecast_date", F.date_add(F.lit(first_day), "offset"))
        .join(counts, ["currency", "forecast_date"], "left")
        .fillna(0, ["actual"])
    )


def _find_history_start(payment_days: list[date]) -> date:
    """Find the start of regular activity, so empty pre-launch days do not inflate the trend."""
    spans = zip(payment_days, payment_days[START_PAYMENT_DAYS - 1 :])
    starts = (
        first for first, last in spans if (last - first).days <= START_WITHIN_DAYS
    )
    return next(starts, payment_days[0])


def _training_value(column: str) -> Column:
    """Return the column's value within the training period, and null outside it."""
    return F.when(F.col("is_history"), F.col(column))


def _with_platform_forecast(series: DataFrame) -> DataFrame:
    """Add the forecast platform total as ``shape``. Each currency must have a row for every day."""
    currency_window = Window.partitionBy("currency")
    weekday_window = Window.partitionBy("currency", F.weekday("forecast_date"))
    weight = F.pow(2.0, _training_value("offset") / TREND_HALF_LIFE_DAYS)
    offset, total = F.col("offset"), F.col("total")

    def weighted_mean(value: Column) -> Column:
        return ratio(
            F.sum(weight * value).over(currency_window),
            F.sum(weight).over(currency_window),
        )

    variance = weighted_mean(offset * offset) - weighted_mean(offset) ** 2
    covariance = weighted_mean(offset * total) - weighted_mean(offset) * weighted_mean(
        total
    )
    slope = F.when(variance > 1e-6, covariance / variance).otherwise(0.0)
    trend = weighted_mean(total) + slope * (offset - weighted_mean(offset))

    def weekday_sum(column: str) -> Column:
        return (
            F.sum(weight * F.col(column)).over(weekday_window) + WEEKDAY_PRIOR_PAYMENTS
        )

    weekday_effect = F.coalesce(weekday_sum("total") / weekday_sum("trend"), F.lit(1.0))
    return (
        series.withColumn("total", F.sum("actual").over(Window.partitionBy("offset")))
        .withColumn("trend", F.greatest(trend, F.lit(0.0)))
        .withColumn("shape", F.col("trend") * weekday_effect)
    )
