"""Jobs that each build one model from a directory of source files.

Staging and intermediate models are published as views. Mart-layer jobs overwrite their table in
``warehouse_dir`` and return a DataFrame that reads from the written table.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import tables
from tallyhouse.models.lineage import Models
from tallyhouse.models.storing import read_mart_newest_first, materialize_tables
from tallyhouse.sources.warehouse import Table, Warehouse


def _publish_view(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Models.from_files(spark, data_dir).publish_view(name)


def _table(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, table: Table
) -> DataFrame:
    df = Models.from_files(spark, data_dir).named(table.name)
    return Warehouse(spark, warehouse_dir).publish(table, df)


def _get_sorted_mart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, table: Table
) -> DataFrame:
    warehouse = Warehouse(spark, warehouse_dir)
    materialize_tables(Models.from_files(spark, data_dir), warehouse, [table])
    return read_mart_newest_first(warehouse, table)


def stg_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage payment attempts with timestamps, amounts in major units and normalized codes."""
    return _publish_view(spark, data_dir, "stg_transactions")


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage customer accounts with typed columns and normalized codes."""
    return _publish_view(spark, data_dir, "stg_customers")


def stg_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage merchant accounts with typed columns, normalized codes and a decimal fee."""
    return _publish_view(spark, data_dir, "stg_merchants")


def stg_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage refunds with timestamps and amounts in major units."""
    return _publish_view(spark, data_dir, "stg_refunds")


def stg_disputes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage disputes with timestamps."""
    return _publish_view(spark, data_dir, "stg_disputes")


def stg_payment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage cards, wallets and bank accounts with timestamps, normalizing codes as for payments."""
    return _publish_view(spark, data_dir, "stg_payment_methods")


def int_transactions_auth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build authorization attempts with outcome flags, which feed the card mart and fact table."""
    return _publish_view(spark, data_dir, "int_transactions_auth")


def int_transactions_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich failed payments with a failure category, recoverability and recovery action."""
    return _publish_view(spark, data_dir, "int_transactions_failure")


def int_transactions_customer_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count resolved attempts, successes and failures per customer and day."""
    return _publish_view(spark, data_dir, "int_transactions_customer_daily")


def int_transaction_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate refund count and amount per payment to avoid join fan-out."""
    return _publish_view(spark, data_dir, "int_transaction_refunds")


def int_transaction_disputes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate disputes per payment with counts, timestamps and a lost-dispute flag."""
    return _publish_view(spark, data_dir, "int_transaction_disputes")


def mart_card_auth_rates_daily(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Write daily card authorization rates by merchant country, brand and currency."""
    return _table(spark, data_dir, warehouse_dir, tables.CARD_AUTH_RATES)


def mart_customer_payment_health(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each customer's trailing 30-day counts and warning flags per active day.

    The result is sorted by date descending, then by customer.
    """
    return _get_sorted_mart(spark, data_dir, warehouse_dir, tables.CUSTOMER_HEALTH)


def mart_payment_failure_opportunity(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Write daily failed and recoverable value by segment and failure code, with Pareto shares.

    The result is sorted by date, then by failed value, both descending.
    """
    return _get_sorted_mart(spark, data_dir, warehouse_dir, tables.FAILURE_OPPORTUNITY)


def mart_merchant_health(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Write outcomes, value, and authorization, refund and dispute rates per merchant and day."""
    return _table(spark, data_dir, warehouse_dir, tables.MERCHANT_HEALTH)


def mart_payment_monetization_daily(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Write daily counts and volumes by status, plus refund volume, per currency."""
    return _table(spark, data_dir, warehouse_dir, tables.MONETIZATION)


def dim_customer(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the customer dimension of the star schema."""
    return _table(spark, data_dir, warehouse_dir, tables.DIM_CUSTOMER)


def dim_merchant(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the merchant dimension of the star schema, with fee bands."""
    return _table(spark, data_dir, warehouse_dir, tables.DIM_MERCHANT)


def fact_transactions(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the fact table of the star schema: attempts with outcome flags and a risk bucket."""
    return _table(spark, data_dir, warehouse_dir, tables.FACT_TRANSACTIONS)
