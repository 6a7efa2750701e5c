"""Self-service reports over the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import money_sum, ratio
from tallyhouse.models.vocabulary import failed, is_recoverable, is_succeeded
from tallyhouse.operators.joins import lookup_join

_ROLLUP_LEVELS = ("currency", "period", "processing_fee_band", "customer_segment")
_PAYMENT_DIMENSIONS = (
    "transaction_date",
    "status",
    "merchant_country",
    "card_brand",
    "payment_method_type",
    "failure_code",
)


def drill_down(
    facts: DataFrame,
    dim_date: DataFrame,
    dim_merchant: DataFrame,
    dim_customer: DataFrame,
) -> DataFrame:
    """Roll up totals by currency, month, merchant fee band and customer segment.

    ``depth`` is the number of levels a row is grouped by. It distinguishes subtotal nulls from
    nulls caused by facts with no matching dimension row. Facts are pre-aggregated per customer to
    reduce the input to the customer dimension join and the rollup.
    """
    months = dim_date.select(
        F.col("calendar_date").alias("transaction_date"),
        F.format_string("%04d-%02d", "year", "month").alias("period"),
    )
    fee_bands = dim_merchant.select("merchant_id", "processing_fee_band")
    customer_totals = (
        lookup_join(
            lookup_join(facts, months, "transaction_date"),
            fee_bands,
            "merchant_id",
            sizes_from=facts,
        )
        .groupBy("currency", "period", "processing_fee_band", "customer_id")
        .agg(
            F.count("*").alias("attempts"),
            F.sum("is_successful").alias("successes"),
            money_sum("amount", is_succeeded()).alias("value"),
        )
    )
    grouping_sets = [
        list(_ROLLUP_LEVELS[:depth]) for depth in range(1, len(_ROLLUP_LEVELS) + 1)
    ]
    totals = (
        customer_totals.join(dim_customer, "customer_id", "left")
        .groupingSets(grouping_sets, *_ROLLUP_LEVELS)
        .agg(
            (len(_ROLLUP_LEVELS) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("attempts").alias("transaction_count"),
            F.sum("successes").alias("successful_transactions"),
            F.count_distinct("customer_id").alias("customers"),
            money_sum("value").alias("successful_value"),
        )
    )
    return totals.select("depth", *(name for name in totals.columns if name != "depth"))


def build_activity_calendar(facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Return every calendar date with its attributes, attempt count and authorization rate.

    Dates without payments are retained so that gaps are visible and weekday averages are not
    overstated. Payment dates missing from ``dim_date`` are included with null attributes.
    """
    daily_counts = facts.groupBy(F.col("transaction_date").alias("calendar_date")).agg(
        F.count("*").alias("attempts"),
        F.sum("is_successful").alias("successful_transactions"),
    )
    return (
        dim_date.join(daily_counts, "calendar_date", "full")
        .fillna(0, ["attempts", "successful_transactions"])
        .withColumn("authorization_rate", ratio("successful_transactions", "attempts"))
    )


def aggregate_by_dimension(
    payments: DataFrame,
    refunds: DataFrame,
    merchants: DataFrame,
    customers: DataFrame,
    failure_reasons: DataFrame,
) -> DataFrame:
    """Aggregate attempts, successes and amounts by currency, ``dimension`` and ``segment``.

    ``refunds`` must be unique per payment. All dimensions are computed in one pass over payments.
    """
    enriched = payments
    for lookup in (
        refunds.select("transaction_id", "refunded_amount"),
        merchants.select("merchant_id", "merchant_category"),
        customers.select("customer_id", "customer_segment"),
        failure_reasons.select("failure_code", "failure_recoverability"),
    ):
        enriched = lookup_join(enriched, lookup, lookup.columns[0], sizes_from=payments)
    dimensions = [*_PAYMENT_DIMENSIONS, "merchant_category", "customer_segment"]
    amount_measures = {
        "successful_value": money_sum("amount", is_succeeded()),
        "failed_value": money_sum("amount", failed()),
        "recoverable_value": money_sum("amount", failed() & is_recoverable()),
        "refund_volume": money_sum("refunded_amount"),
    }
    measures = {
        "attempts": F.count("*"),
        "successful": F.count_if(is_succeeded()),
        **amount_measures,
    }
    attempts = F.sum("attempts")
    successful = F.sum("successful")
    return (
        enriched.groupBy("currency", *dimensions)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .withColumn("transaction_date", F.col("transaction_date").cast("string"))
        .unpivot(["currency", *measures], dimensions, "dimension", "segment")
        .groupBy("currency", "dimension", "segment")
        .agg(
            attempts.alias("attempts"),
            successful.alias("successful"),
            ratio(successful, attempts).alias("success_rate"),
            *(money_sum(name).alias(name) for name in amount_measures),
        )
    )
