"""Jobs that compute dashboard metrics.

If ``warehouse_dir`` is set, jobs read the stored marts. Otherwise they compute the marts they need
from the source files in ``data_dir``, and Spark prunes unused columns and joins.
Every job accepts the same filters through the ``only`` parameter.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.dashboards import (
    authorization,
    customers,
    drilldown,
    merchants,
    overview,
)
from tallyhouse.models.lineage import Models
from tallyhouse.models.selection import NO_FILTER, Selection, make_filtered_mart_reader
from tallyhouse.models.tables import (
    CUSTOMER_HEALTH,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_MERCHANT,
    FACT_TRANSACTIONS,
    FAILURE_OPPORTUNITY,
    MERCHANT_HEALTH,
    MONETIZATION,
)
from tallyhouse.operators.joins import union_by_name
from tallyhouse.sources.delivery import Delivery
from tallyhouse.sources.schemas import FAILURE_REASONS, FX_RATES

SAVED_SELECTIONS = {
    "everything": NO_FILTER,
    "last_week": Selection(date(2026, 9, 20), date(2026, 9, 26)),
    "focus": Selection(
        date(2026, 9, 1),
        date(2026, 9, 30),
        currencies=("EUR", "USD"),
        tiers=("growth", "enterprise"),
        risk_categories=("medium", "high"),
    ),
}


def filtered_dashboard(
    spark: SparkSession, data_dir: str, *, only: Selection | None = None
) -> DataFrame:
    """Aggregate counts and amounts by eight dimensions for the saved filters or a ``custom`` one."""
    unfiltered_models = Models.from_files(spark, data_dir)

    def compute_metrics(name: str, payment_filter: Selection) -> DataFrame:
        filtered_models = payment_filter.models(unfiltered_models)
        return drilldown.aggregate_by_dimension(
            filtered_models.stg_transactions,
            filtered_models.int_transaction_refunds,
            unfiltered_models.stg_merchants,
            unfiltered_models.stg_customers,
            unfiltered_models.source(FAILURE_REASONS),
        ).select(F.lit(name).alias("selection"), "*")

    filters = SAVED_SELECTIONS if only is None else {"custom": only}
    return union_by_name(compute_metrics(*item) for item in filters.items())


def executive_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    only: Selection = NO_FILTER,
) -> DataFrame:
    """Compute monthly and overall attempts, success rate, and payment and refund volume per currency."""
    read_mart = make_filtered_mart_reader(spark, data_dir, warehouse_dir, only)
    return overview.compute_headline_metrics(read_mart(MONETIZATION))


def payment_state_composition(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    only: Selection = NO_FILTER,
) -> DataFrame:
    """Compute the daily count and share of each payment status for a stacked chart."""
    read_mart = make_filtered_mart_reader(spark, data_dir, warehouse_dir, only)
    return overview.compute_status_breakdown(read_mart(MONETIZATION))


def daily_volume_profile(
    spark: SparkSession, data_dir: str, *, only: Selection = NO_FILTER
) -> DataFrame:
    """Compute average daily attempts and the authorization rate, per merchant and platform-wide."""
    return overview.compute_volume_profile(
        only.models(Models.from_files(spark, data_dir)).stg_transactions
    )


def eur_payment_volume(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    only: Selection = NO_FILTER,
) -> DataFrame:
    """Convert daily successful and refunded volume to euros so it can be summed across currencies."""
    read_mart = make_filtered_mart_reader(spark, data_dir, warehouse_dir, only)
    return overview.convert_volume_to_euros(
        read_mart(MONETIZATION), Delivery(spark, data_dir).read(FX_RATES)
    )


def auth_rate_by_segment(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    only: Selection = NO_FILTER,
) -> DataFrame:
    """Compute authorization rates and attempt counts by merchant country, card brand and method."""
    read_mart = make_filtered_mart_reader(spark, data_dir, warehouse_dir, only)
    return authorization.compute_rates_by_segment(read_mart(FACT_TRANSACTIONS))


def top_failure_codes(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    only: Selection = NO_FILTER,
    top: int = 5,
) -> DataFrame:
    """List the top failure codes by failed payment value in each currency, with Pareto shares."""
    read_mart = make_filtered_mart_reader(spark, data_dir, warehouse_dir, only)
    return authorization.rank_codes_by_failed_value(read_mart(FAILURE_OPPORTUNITY), top)


def recoverability_distribution(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    only: Selection = NO_FILTER,
) -> DataFrame:
    """Aggregate failed payment counts and value by currency and recoverability."""
    read_mart = make_filtered_mart_reader(spark, data_dir, warehouse_dir, only)
    return authorization.summarize_recoverability(read_mart(FAILURE_OPPORTUNITY))


def merchant_auth_rate_distribution(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    only: Selection = NO_FILTER,
) -> DataFrame:
    """Build a histogram of daily merchant authorization rates, with attempt counts per bin."""
    read_mart = make_filtered_mart_reader(spark, data_dir, warehouse_dir, only)
    return merchants.build_authorization_histogram(read_mart(MERCHANT_HEALTH))


def top_failed_value_merchants(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    only: Selection = NO_FILTER,
    top: int = 10,
) -> DataFrame:
    """List the merchants with the highest failed payment value in each currency."""
    read_mart = make_filtered_mart_reader(spark, data_dir, warehouse_dir, only)
    return merchants.rank_merchants_by_failed_value(
        read_mart(MERCHANT_HEALTH), read_mart(DIM_MERCHANT), top
    )


def merchant_scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    only: Selection = NO_FILTER,
) -> DataFrame:
    """Compare each merchant with its category peers and flag significantly worse rates."""
    read_mart = make_filtered_mart_reader(spark, data_dir, warehouse_dir, only)
    return merchants.build_scorecard(read_mart(MERCHANT_HEALTH))


def merchant_health_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    only: Selection = NO_FILTER,
) -> DataFrame:
    """Compute weekly authorization, refund and dispute rates overall and by tier, risk and merchant."""
    read_mart = make_filtered_mart_reader(spark, data_dir, warehouse_dir, only)
    return merchants.compute_weekly_trend(read_mart(MERCHANT_HEALTH))


def refund_dispute_rates_by_class(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    only: Selection = NO_FILTER,
) -> DataFrame:
    """Compute refund, dispute and lost-dispute rates by merchant category and by merchant tier."""
    read_mart = make_filtered_mart_reader(spark, data_dir, warehouse_dir, only)
    return merchants.compute_refund_dispute_rates(read_mart(MERCHANT_HEALTH))


def repeat_failure_rate_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    only: Selection = NO_FILTER,
) -> DataFrame:
    """Count customers with repeat failures or no recent success per day, with rolling success rates."""
    read_mart = make_filtered_mart_reader(spark, data_dir, warehouse_dir, only)
    return customers.summarize_daily_friction(read_mart(CUSTOMER_HEALTH))


def rolling_failure_distribution(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    only: Selection = NO_FILTER,
) -> DataFrame:
    """Compute the distribution of rolling 30-day failure counts across customer-days."""
    read_mart = make_filtered_mart_reader(spark, data_dir, warehouse_dir, only)
    return customers.build_rolling_failure_histogram(read_mart(CUSTOMER_HEALTH))


def high_friction_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    only: Selection = NO_FILTER,
) -> DataFrame:
    """Rank customer segments by the share of customers with repeat failures."""
    read_mart = make_filtered_mart_reader(spark, data_dir, warehouse_dir, only)
    return customers.rank_segments_by_friction(
        read_mart(CUSTOMER_HEALTH), read_mart(DIM_CUSTOMER)
    )


def star_drilldown(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    only: Selection = NO_FILTER,
) -> DataFrame:
    """Compute totals and subtotals by currency, month, merchant fee band and customer segment."""
    read_mart = make_filtered_mart_reader(spark, data_dir, warehouse_dir, only)
    return drilldown.drill_down(
        read_mart(FACT_TRANSACTIONS),
        read_mart(DIM_DATE),
        read_mart(DIM_MERCHANT),
        read_mart(DIM_CUSTOMER),
    )


def payment_calendar(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    only: Selection = NO_FILTER,
) -> DataFrame:
    """Join daily attempts and authorization rates to the date dimension, including inactive days."""
    read_mart = make_filtered_mart_reader(spark, data_dir, warehouse_dir, only)
    return drilldown.build_activity_calendar(
        read_mart(FACT_TRANSACTIONS), read_mart(DIM_DATE)
    )
