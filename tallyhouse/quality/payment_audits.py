"""Consistency audits between payments and their related records. Duplicates are counted once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import true_condition_names, normalize_upper
from tallyhouse.models.vocabulary import SUCCEEDED
from tallyhouse.operators.joins import (
    lookup_join,
    prefiltered_lookup_join,
    union_by_name,
)
from tallyhouse.operators.ordered import running_sum, scan_groups

_MERCHANT_SNAPSHOT = ("mcc", "merchant_country")
_METHOD_SNAPSHOT = (
    "payment_method_type",
    "card_brand",
    "card_funding",
    "issuer_country",
)
_UNKNOWN_ISSUER = {"issuer_country": "UNKNOWN"}


def find_inconsistent_refunds_and_disputes(
    payments: DataFrame, refunds: DataFrame, disputes: DataFrame
) -> DataFrame:
    """Validate refunds and disputes against earlier successful payments, one row per finding.

    ``refunds`` must include ``amount_minor``. A refund is ``over_refunded`` when the cumulative
    refund amount, up to and including that refund, exceeds the payment amount.
    """

    def normalize_records(df: DataFrame, record_type: str) -> DataFrame:
        return df.select(
            F.lit(record_type).alias("record_type"),
            F.col(f"{record_type}_id").alias("record_id"),
            "transaction_id",
            F.col(f"{record_type}_created_at").alias("created_at"),
            normalize_upper("currency").alias("record_currency"),
            F.col("amount_minor").cast("decimal(19,0)").alias("record_minor"),
        )

    cumulative_refunds = scan_groups(
        normalize_records(refunds, "refund"),
        keys=["transaction_id"],
        order=["created_at", "record_id"],
        scans={"refunded_so_far": running_sum(F.col("record_minor"))},
        drop_copies=True,
    )
    records = union_by_name(
        [cumulative_refunds, normalize_records(disputes, "dispute").distinct()]
    )
    payment_lookup = payments.select(
        "transaction_id",
        "transaction_created_at",
        "amount_minor",
        "currency",
        "status",
        "payment_method_type",
        F.lit(True).alias("is_known"),
    )
    is_card = F.col("payment_method_type").eqNullSafe("card")
    violations = true_condition_names(
        {
            "payment_not_succeeded": ~F.col("status").eqNullSafe(SUCCEEDED),
            "before_payment": F.col("created_at") < F.col("transaction_created_at"),
            "currency_differs": F.col("record_currency") != F.col("currency"),
            "not_card": (F.col("record_type") == "dispute") & ~is_card,
            "over_refunded": F.col("refunded_so_far") > F.col("amount_minor"),
        }
    )
    findings = F.when(F.col("is_known"), violations).otherwise(
        F.lit(["unknown_payment"])
    )
    return prefiltered_lookup_join(
        records, payment_lookup, "transaction_id", union_by_name([refunds, disputes])
    ).select(
        "record_type",
        "record_id",
        F.explode(findings).alias("finding"),
        "transaction_id",
    )


def measure_snapshot_drift(
    payments: DataFrame, merchants: DataFrame, methods: DataFrame
) -> DataFrame:
    """Count mismatches between payment snapshots and current values, per day and attribute.

    Payments store attributes as of transaction time, so some drift is expected; a spike means
    that reports grouped by current and by transaction-time attributes will disagree. The
    cross-border flag is validated against the payment's own issuer and merchant countries.
    """

    def pack_attributes(
        df: DataFrame, key: str, columns: tuple[str, ...], alias: str
    ) -> DataFrame:
        return df.select(key, F.struct(*columns).alias(alias))

    def count_drift(attribute: str, is_comparable: Column, expected: Column) -> Column:
        return F.struct(
            F.lit(attribute).alias("attribute"),
            F.count_if(is_comparable).alias("compared"),
            F.count_if(is_comparable & ~F.col(attribute).eqNullSafe(expected)).alias(
                "differing"
            ),
        )

    snapshots = (
        payments.select(
            "transaction_id",
            "transaction_date",
            "merchant_id",
            "payment_method_id",
            "is_cross_border",
            *_MERCHANT_SNAPSHOT,
            *_METHOD_SNAPSHOT,
        )
        .distinct()
        .fillna(_UNKNOWN_ISSUER)
    )
    merchants = pack_attributes(
        merchants, "merchant_id", _MERCHANT_SNAPSHOT, "merchant"
    )
    methods = pack_attributes(
        methods.fillna(_UNKNOWN_ISSUER), "payment_method_id", _METHOD_SNAPSHOT, "method"
    )
    joined = lookup_join(snapshots, merchants, "merchant_id", sizes_from=payments)
    joined = lookup_join(joined, methods, "payment_method_id", sizes_from=payments)
    merchant = F.col("merchant")
    method = F.col("method")
    country = F.col("merchant_country")
    drift_counts = F.array(
        *(
            count_drift(name, merchant.isNotNull(), merchant[name])
            for name in _MERCHANT_SNAPSHOT
        ),
        *(
            count_drift(name, method.isNotNull(), method[name])
            for name in _METHOD_SNAPSHOT
        ),
        count_drift(
            "is_cross_border", country.isNotNull(), F.col("issuer_country") != country
        ),
    )
    daily_drift = joined.groupBy("transaction_date").agg(drift_counts.alias("tallies"))
    return daily_drift.select("transaction_date", F.inline("tallies"))
