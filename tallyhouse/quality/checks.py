"""Declarative data quality checks, evaluated in as few table scans as possible.

Null values only violate ``not_null`` checks.
"""

import operator
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join, union_by_name

# Resolves a table name to its DataFrame.
TableReader = Callable[[str], DataFrame]


def _value_counts(df: DataFrame, keys: Sequence[str], *group_cols: str) -> DataFrame:
    """Return the row ``count`` per key, excluding keys whose columns are all null.

    All checks count keys with the same query plan, so Spark scans and shuffles a table's IDs once
    for its uniqueness check and all foreign key checks that reference it.
    """
    has_non_null_key = reduce(operator.or_, map(F.isnotnull, keys))
    return (
        df.where(has_non_null_key).groupBy(*dict.fromkeys((*keys, *group_cols))).count()
    )


@dataclass(frozen=True)
class Check(ABC):
    """Base class for data quality checks. Its fields identify the check in reports."""

    model: str
    column_name: str
    check_type: str

    @abstractmethod
    def violations(self, df: DataFrame, read_table: TableReader) -> DataFrame:
        """Return one row per violation in ``df``, using ``read_table`` to read other tables."""

    def tally(
        self, df: DataFrame, read_table: TableReader, *group_cols: str
    ) -> tuple[DataFrame, Column]:
        """Return a DataFrame with ``group_cols`` and the aggregate that counts its violations."""
        return self.violations(df, read_table), F.count("*")


@dataclass(frozen=True)
class RowCheck(Check):
    """A check evaluated independently for each row."""

    is_broken: Callable[[], Column]

    def violations(self, df: DataFrame, read_table: TableReader) -> DataFrame:
        return df.where(self.is_broken())


@dataclass(frozen=True)
class UniqueCheck(Check):
    """A uniqueness check on ``keys``. Each duplicated key counts as one violation."""

    keys: tuple[str, ...]

    def violations(self, df: DataFrame, read_table: TableReader) -> DataFrame:
        return self.tally(df, read_table)[0]

    def tally(
        self, df: DataFrame, read_table: TableReader, *group_cols: str
    ) -> tuple[DataFrame, Column]:
        return _value_counts(df, self.keys, *group_cols).where(
            F.col("count") > 1
        ), F.count("*")


@dataclass(frozen=True)
class ForeignKeyCheck(Check):
    """A referential integrity check against a parent table. Each orphan row is one violation."""

    parent: str
    parent_column: str

    def violations(self, df: DataFrame, read_table: TableReader) -> DataFrame:
        join_key = self.column_name
        return lookup_join(
            df.dropna(subset=join_key), self._known(read_table), join_key, "left_anti"
        )

    def tally(
        self, df: DataFrame, read_table: TableReader, *group_cols: str
    ) -> tuple[DataFrame, Column]:
        """Count orphan rows, pre-aggregating by key so that a hot key reaches the join as one row.

        Pre-aggregating by key and date would add a shuffle and barely reduce the row count. In that
        case rows go directly to the join, which handles the skewed keys.
        """
        join_key = self.column_name
        if set(group_cols) - {join_key}:
            return super().tally(df, read_table, *group_cols)
        key_counts_df = _value_counts(df, [join_key], *group_cols)
        # Use an outer join because the optimizer may push an anti join below the aggregation.
        orphans_df = key_counts_df.join(
            self._known(read_table), join_key, "left"
        ).where(F.isnull("_parents"))
        return orphans_df, F.coalesce(F.sum("count"), F.lit(0))

    def _known(self, read_table: TableReader) -> DataFrame:
        parent_keys_df = _value_counts(read_table(self.parent), [self.parent_column])
        return parent_keys_df.toDF(self.column_name, "_parents")


def not_null(model: str, *columns: str) -> list[Check]:
    def build_check(column: str) -> Check:
        return RowCheck(model, column, "not_null", lambda: F.isnull(column))

    return [build_check(column) for column in columns]


def unique(model: str, column: str) -> Check:
    return UniqueCheck(model, column, "unique", (column,))


def primary_key(model: str, column: str) -> list[Check]:
    return [*not_null(model, column), unique(model, column)]


def accepted_values(model: str, column: str, values: Sequence[str]) -> Check:
    return RowCheck(
        model, column, "accepted_values", lambda: ~F.col(column).isin(*values)
    )


def between(model: str, column: str, low: float, high: float | None = None) -> Check:
    """Build an inclusive range check. NaN is treated as greater than any upper bound."""

    def is_out_of_range() -> Column:
        return (
            F.col(column) < low if high is None else ~F.col(column).between(low, high)
        )

    return RowCheck(model, column, "between", is_out_of_range)


def has_length(model: str, column: str, length: int) -> Check:
    return RowCheck(model, column, "length", lambda: F.length(column) != length)


def foreign_key(
    model: str, column: str, parent: str, parent_column: str | None = None
) -> Check:
    return ForeignKeyCheck(
        model, column, "relationships", parent, parent_column or column
    )


def run_checks(checks: Iterable[Check], read_table: TableReader) -> DataFrame:
    """Run checks and return one row each: ``model, column_name, check_type, violations, passed``.

    All row-level checks on a table share one scan, and only their counts are shuffled.
    """

    def build_result(check: Check, violation_count: Column) -> Column:
        check_key = (check.model, check.column_name, check.check_type)
        return F.struct(*map(F.lit, check_key), violation_count)

    def build_report(df: DataFrame, results: list[Column]) -> DataFrame:
        return (
            df.agg(F.array(*results).alias("results"))
            .select(F.inline("results"))
            .toDF("model", "column_name", "check_type", "violations")
        )

    report_dfs = []
    results_by_model = defaultdict(list)
    for check in checks:
        if isinstance(check, RowCheck):
            results_by_model[check.model].append(
                build_result(check, F.count_if(check.is_broken()))
            )
        else:
            df, violation_count = check.tally(read_table(check.model), read_table)
            report_dfs.append(build_report(df, [build_result(check, violation_count)]))
    report_dfs += [
        build_report(read_table(model), results)
        for model, results in results_by_model.items()
    ]
    return union_by_name(report_dfs).withColumn("passed", F.col("violations") == 0)
