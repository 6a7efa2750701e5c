"""Data-quality checks on the stored marts that dashboards read."""

from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import money_sum
from tallyhouse.models.tables import (
    FAILURE_OPPORTUNITY,
    MARTS,
    MERCHANT_HEALTH,
    MONETIZATION,
)
from tallyhouse.models.vocabulary import failed, is_succeeded
from tallyhouse.operators.joins import union_by_name
from tallyhouse.quality.suites import MERCHANT_MART_INVARIANTS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.warehouse import MissingTableError, Table, Warehouse

MERCHANT_VIOLATIONS = Table(
    "merchant_mart_violations",
    "Rows of the merchant mart that break an invariant; for unique_grain, the repeated keys.",
)

RECONCILIATION = Table(
    "mart_reconciliation",
    "Staged totals beside those of the marts, per day and currency.",
)


class UnreadableMartError(RuntimeError):
    """Raised when a mart is missing or its files cannot be read."""


@dataclass(frozen=True)
class Reconciliation:
    report: DataFrame
    unbalanced_rows: int

    @property
    def is_balanced(self) -> bool:
        return self.unbalanced_rows == 0


def check_merchant_invariants(warehouse: Warehouse) -> DataFrame:
    """Count violations of the merchant mart's grain, rate bounds and arithmetic.

    The offending rows are stored in ``merchant_mart_violations`` for inspection.
    """
    mart = warehouse.read(MERCHANT_HEALTH)
    failing_rows = union_by_name(
        check.violations(mart, lambda _: mart).withColumn(
            "check_name", F.lit(check.check_type)
        )
        for check in MERCHANT_MART_INVARIANTS
    )
    violations = warehouse.publish(MERCHANT_VIOLATIONS, failing_rows)
    check_names = [check.check_type for check in MERCHANT_MART_INVARIANTS]
    counts = union_by_name([violations.select("check_name"), mart.select()]).agg(
        F.count_if(F.isnull("check_name")).alias("rows_checked"),
        *(F.count_if(F.col("check_name") == name).alias(name) for name in check_names),
    )
    return counts.unpivot(
        "rows_checked", check_names, "check_name", "violations"
    ).select(
        "check_name",
        "rows_checked",
        "violations",
        (F.col("violations") == 0).alias("passed"),
    )


def reconcile_marts(warehouse: Warehouse, payments: DataFrame) -> Reconciliation:
    """Reconcile three marts against staged payments by day and currency, and publish the report.

    The four inputs are unioned and aggregated once, so a day missing from an input appears as 0.
    """

    def select_metrics(df: DataFrame, date_column: str, **metrics: Column) -> DataFrame:
        metric_columns = (column.alias(name) for name, column in metrics.items())
        return df.select(
            F.col(date_column).alias("metric_date"), "currency", *metric_columns
        )

    def all_equal(first: str, *others: str) -> Column:
        return F.least(first, *others) == F.greatest(first, *others)

    combined_metrics = union_by_name(
        [
            select_metrics(
                payments,
                "transaction_date",
                staged_rows=F.lit(1),
                staged_success_value=F.when(is_succeeded(), F.col("amount")),
                staged_failed_value=F.when(failed(), F.col("amount")),
            ),
            select_metrics(
                warehouse.read(MERCHANT_HEALTH),
                "metric_date",
                merchant_rows=F.col("total_transactions"),
                merchant_success_value=F.col("successful_payment_value"),
            ),
            select_metrics(
                warehouse.read(MONETIZATION),
                "metric_date",
                monetization_rows=F.col("total_transactions"),
                monetization_success_value=F.col("successful_payment_volume"),
            ),
            select_metrics(
                warehouse.read(FAILURE_OPPORTUNITY),
                "transaction_date",
                failure_mart_value=F.col("failed_payment_value"),
            ),
        ]
    )
    count_columns = ("staged_rows", "merchant_rows", "monetization_rows")
    success_columns = (
        "staged_success_value",
        "merchant_success_value",
        "monetization_success_value",
    )
    failure_columns = ("staged_failed_value", "failure_mart_value")
    totals = combined_metrics.groupBy("metric_date", "currency").agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_columns),
        *(money_sum(name).alias(name) for name in (*success_columns, *failure_columns)),
    )
    is_balanced = (
        all_equal(*count_columns)
        & all_equal(*success_columns)
        & all_equal(*failure_columns)
    )
    report = warehouse.publish(
        RECONCILIATION, totals.withColumn("is_balanced", is_balanced)
    )
    return Reconciliation(report, report.where(~F.col("is_balanced")).count())


def profile_marts(warehouse: Warehouse) -> DataFrame:
    """Report each mart's row count and date coverage; raise an error naming an unreadable mart."""

    def profile_mart(mart: Table) -> Row:
        date_column = mart.day_column
        try:
            df = warehouse.read(mart)
            return df.agg(
                F.lit(mart.name),
                F.count("*"),
                F.min(date_column),
                F.max(date_column),
                F.count_distinct(date_column),
            ).first()
        except (MissingTableError, PySparkException, Py4JJavaError) as error:
            raise UnreadableMartError(
                f"mart {mart.name} is missing or unreadable"
            ) from error

    return warehouse.spark.createDataFrame(
        run_concurrently(warehouse.spark, profile_mart, MARTS),
        "mart string, row_count bigint, first_date date, last_date date, date_count bigint",
    )
