"""SCD Type 2 merchant history for reporting on attributes as of transaction time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.as_of import as_of_join
from tallyhouse.operators.joins import lookup_join, union_by_name
from tallyhouse.operators.ordered import lead_row, lag_row, running_sum, scan_groups
from tallyhouse.operators.ranking import max_row_per_key
from tallyhouse.sources.warehouse import Table

TRACKED_COLUMNS = (
    "merchant_tier",
    "risk_category",
    "processing_fee_pct",
    "account_status",
)

MERCHANT_HISTORY = Table(
    "merchant_history",
    "Each merchant's tier, risk category, fee and status as gapless validity intervals.",
    column_descriptions={
        "valid_from": "Start of the interval, included; null for the merchant as first loaded.",
        "valid_to": "End of the interval, excluded; null for the current version.",
    },
)


def build_validity_intervals(merchants: DataFrame, updates: DataFrame) -> DataFrame:
    """Build one row per merchant and interval in which the tracked columns are unchanged.

    Both inputs are staging models. The initial record has no start time, and each update takes
    effect at its ``record_last_updated``. Updates with a null timestamp are ignored. For updates
    in the same microsecond, the highest ``data_version`` is kept.
    """
    timestamped_updates = updates.select(
        "merchant_id",
        F.col("record_last_updated").alias("valid_from"),
        "data_version",
        *TRACKED_COLUMNS,
    ).dropna(subset="valid_from")
    deduplicated_updates = max_row_per_key(
        timestamped_updates, ["merchant_id", "valid_from"], ["data_version"]
    )
    versions = union_by_name(
        [merchants.select("merchant_id", *TRACKED_COLUMNS), deduplicated_updates]
    )
    scan_kwargs = {
        "keys": ["merchant_id"],
        "order": ["valid_from"],
        "sizes_from": updates,
    }

    with_previous = scan_groups(
        versions, scans={"before": lag_row(*TRACKED_COLUMNS)}, **scan_kwargs
    )
    changes = with_previous.where(
        ~F.col("before").eqNullSafe(F.struct(*TRACKED_COLUMNS))
    ).drop("before")
    scans = {"number": running_sum(F.lit(1)), "next": lead_row("valid_from")}
    return scan_groups(changes, scans=scans, **scan_kwargs).select(
        "merchant_id",
        F.col("number").cast("int").alias("version_number"),
        "valid_from",
        F.col("next.valid_from").alias("valid_to"),
        F.isnull("next").alias("is_current"),
        *TRACKED_COLUMNS,
    )


def join_merchant_version_as_of(payments: DataFrame, history: DataFrame) -> DataFrame:
    """Join each distinct payment to its point-in-time merchant version and latest risk category."""
    latest_risk = history.where("is_current").select(
        "merchant_id", F.col("risk_category").alias("latest_risk")
    )
    versions = lookup_join(history, latest_risk, "merchant_id").select(
        "merchant_id",
        F.col("valid_from").alias("transaction_created_at"),
        "version_number",
        F.col("merchant_tier").alias("tier_at_payment"),
        F.col("risk_category").alias("risk_at_payment"),
        F.col("processing_fee_pct").alias("fee_at_payment"),
        "latest_risk",
    )
    # Add a placeholder row before each merchant's first version so that earlier payments also
    # get the latest risk category. This avoids a second join on all payments.
    matched = as_of_join(
        payments.select("transaction_id", "merchant_id", "transaction_created_at"),
        union_by_name([versions, latest_risk]),
        keys=["merchant_id"],
        time="transaction_created_at",
        direction="at_or_before",
        into="version",
        drop_copies=True,
    )
    return matched.select("transaction_id", "merchant_id", "version.*").drop(
        "transaction_created_at"
    )
