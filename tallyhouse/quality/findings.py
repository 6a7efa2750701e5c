"""Track check results per scope so that only the scopes affected by a change are rechecked.

Every check has a scope: a column that splits the model's rows into groups that can be validated
independently. This is the date for most checks, and the ID for keys that can be duplicated or
referenced across dates. A finding is the violation count for one scope value. Zero counts are not
stored, and a check's findings sum to exactly the result of a full check.
"""

import operator
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import to_utc_date
from tallyhouse.models.tables import MART_LAYER
from tallyhouse.operators.joins import bloom_semi_join, union_by_name
from tallyhouse.quality.checks import (
    Check,
    ForeignKeyCheck,
    RowCheck,
    TableReader,
    UniqueCheck,
)

CHECK_KEY_COLUMNS = ("model", "column_name", "check_type")

_DAY, _WHOLE = "_day", "_whole"
_DAY_COLUMNS = {
    "stg_transactions": "transaction_date",
    "stg_refunds": "refund_date",
    "stg_disputes": "dispute_created_at",
    "int_transactions_failure": "transaction_date",
    "int_transactions_customer_daily": "transaction_date",
    **{table.name: table.day_column for table in MART_LAYER if table.day_column},
}
_PER_PAYMENT_MODELS = ("int_transaction_refunds", "int_transaction_disputes")


@dataclass(frozen=True)
class Changes:
    """The dates and IDs whose rows may have changed since the last check.

    ``days`` maps each date-based model to its affected dates, and ``read_days`` reads those rows.
    ``ids`` has an ``id`` column with every primary or referenced ID of an inserted or deleted row.
    """

    days: Mapping[str, Collection[date]]
    read_days: Callable[[str], DataFrame]
    ids: DataFrame


def _get_scope(check: Check) -> str:
    """Return the scope: an ID column, the date, or the whole model if daily rows cannot affect it."""
    if check.model in _PER_PAYMENT_MODELS:
        return "transaction_id"
    if check.model not in _DAY_COLUMNS:
        return _WHOLE
    if isinstance(check, UniqueCheck) and _DAY_COLUMNS[check.model] not in check.keys:
        return check.keys[0]
    if isinstance(check, ForeignKeyCheck) and check.parent in _DAY_COLUMNS:
        return check.column_name
    return _DAY


def _group_by_scope(checks: Iterable[Check]) -> dict[tuple[str, str], list[Check]]:
    groups = defaultdict(list)
    for check in checks:
        groups[check.model, _get_scope(check)].append(check)
    return groups


def _check_key_literals(check: Check) -> list[Column]:
    return [F.lit(getattr(check, column)).alias(column) for column in CHECK_KEY_COLUMNS]


def _compute_findings(
    checks: list[Check], scope: str, df: DataFrame, read_table: TableReader
) -> DataFrame:
    """Compute findings for checks with the same model and scope. Row-level checks share a scan."""
    if scope == _WHOLE:
        df = df.withColumn(scope, F.lit(""))
    elif scope == _DAY:
        day_col = _DAY_COLUMNS[checks[0].model]
        df = df.withColumn(
            scope, to_utc_date(day_col) if day_col.endswith("_at") else F.col(day_col)
        )

    finding_dfs, row_check_aggs = [], []
    for check in checks:
        if isinstance(check, RowCheck):
            failed_row_count = F.count_if(check.is_broken())
            row_check_aggs.append(
                F.struct(
                    *_check_key_literals(check), failed_row_count.alias("violations")
                )
            )
        else:
            violations_df, count = check.tally(df, read_table, scope)
            finding_dfs.append(
                violations_df.groupBy(scope).agg(
                    *_check_key_literals(check), count.alias("violations")
                )
            )
    if row_check_aggs:
        row_checks = [check for check in checks if isinstance(check, RowCheck)]
        if all(row_check.check_type == "not_null" for row_check in row_checks):
            # Spark pushes null filters below a model's aggregation and uses file statistics to skip data.
            df = df.where(
                reduce(
                    operator.or_, (row_check.is_broken() for row_check in row_checks)
                )
            )
        counts_df = df.groupBy(scope).agg(F.array(*row_check_aggs).alias("counts"))
        finding_dfs.append(
            counts_df.select(scope, F.inline("counts")).where("violations > 0")
        )
    scope_value = F.col(scope).cast("string").alias("scope_value")
    return union_by_name(finding_dfs).select(
        *CHECK_KEY_COLUMNS, F.lit(scope).alias("scope"), scope_value, "violations"
    )


def find_violations(checks: Iterable[Check], read_table: TableReader) -> DataFrame:
    """Run the checks against the full tables and return their findings."""
    groups = _group_by_scope(checks)

    def read_parent(model: str, scope: str, parent: str) -> DataFrame:
        """Read a parent table, pruned to referenced IDs unless all its IDs are counted anyway."""
        if scope in (_DAY, _WHOLE) or (parent, scope) in groups:
            return read_table(parent)
        return bloom_semi_join(read_table(parent), read_table(model), scope)

    return union_by_name(
        _compute_findings(
            scope_checks, scope, read_table(model), partial(read_parent, model, scope)
        )
        for (model, scope), scope_checks in groups.items()
    )


def update_findings(
    stored_df: DataFrame,
    checks: Iterable[Check],
    read_table: TableReader,
    changes: Changes,
) -> DataFrame:
    """Return the stored findings with the scopes affected by ``changes`` recomputed.

    IDs are looked up across the full history, but only matching rows are shuffled.
    """

    def read_affected_rows(model: str, column: str) -> DataFrame:
        return bloom_semi_join(read_table(model), changes.ids.toDF(column), column)

    recomputed_dfs, is_stale = [], F.lit(False)
    for (model, scope), scope_checks in _group_by_scope(checks).items():
        is_in_scope = (F.col("model") == model) & (F.col("scope") == scope)
        if scope == _DAY:
            recomputed_dfs.append(
                _compute_findings(
                    scope_checks, scope, changes.read_days(model), read_table
                )
            )
            is_stale |= is_in_scope & F.col("scope_value").isin(
                [*map(str, changes.days[model])]
            )
        elif scope != _WHOLE:
            df = read_affected_rows(model, scope)
            if any(isinstance(check, RowCheck) for check in scope_checks):
                df = df.unionByName(read_table(model).where(F.isnull(scope)))
            recomputed_dfs.append(
                _compute_findings(
                    scope_checks,
                    scope,
                    df,
                    lambda parent: read_affected_rows(parent, scope),
                )
            )
            is_stale |= is_in_scope & F.col("scope_value").eqNullSafe(F.col("id"))
    joined_df = stored_df.join(changes.ids, F.col("scope_value") == F.col("id"), "left")
    return union_by_name(
        [joined_df.where(~is_stale.eqNullSafe(True)).drop("id"), *recomputed_dfs]
    )


def totals(checks: Iterable[Check], findings_df: DataFrame) -> DataFrame:
    """Sum findings to one row per check: ``model, column_name, check_type, violations, passed``."""
    check_keys = F.array(*(F.struct(*_check_key_literals(check)) for check in checks))
    all_checks_df = findings_df.sparkSession.range(1, numPartitions=1).select(
        F.inline(check_keys)
    )
    violation_count = F.coalesce(F.sum("violations"), F.lit(0))
    by_check = union_by_name([all_checks_df, findings_df]).groupBy(*CHECK_KEY_COLUMNS)
    return by_check.agg(
        violation_count.alias("violations"), (violation_count == 0).alias("passed")
    )
