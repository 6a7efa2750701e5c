"""Root cause analysis that attributes daily authorization rate drops to payment attributes.

Payments are aggregated into cells, one per day and combination of the four dimensions. A cell's
expected failure rate is based on the previous four weeks. A cause is a combination of values for a
subset of the dimensions; the empty subset represents a platform-wide drop. A greedy search selects
the cause whose excess failures are least likely to be due to chance, removes its cells and repeats,
so no payment is attributed to more than one cause. The daily baseline is the sum of the cell
baselines, so the causes and the remainder add up to the total drop.
"""

import operator
from collections.abc import Collection
from datetime import date
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.analysis.authorization import MIN_BASELINE_ATTEMPTS, baseline_window
from tallyhouse.functions.numbers import ratio, z_score
from tallyhouse.models.vocabulary import failed, is_resolved
from tallyhouse.operators.joins import lookup_join, union_by_name
from tallyhouse.operators.ranking import max_row_per_key
from tallyhouse.sources.scratch import materialize

SEGMENT_COLUMNS = ("merchant_country", "card_brand", "payment_method_type")
DIMENSIONS = ("merchant_id", *SEGMENT_COLUMNS)

# A day counts as a drop when its z-score against the baseline is below this threshold.
DROP_Z_SCORE = -2.0
# Minimum log-likelihood ratio for a cause to be reported.
MIN_EVIDENCE = 6.0
# Prior weight, in attempts, used to smooth sparse histories toward the parent group's rate.
PRIOR_ATTEMPTS = 30

REMAINDER = "remainder"

_DATE_COLUMN = "transaction_date"
# The merchant determines the country, so the two are never combined.
_DIMENSION_SUBSETS = [
    subset
    for size in range(len(DIMENSIONS))
    for subset in combinations(DIMENSIONS, size)
    if not {"merchant_id", "merchant_country"} <= set(subset)
]


def explain_rate_drops(
    payments: DataFrame,
    merchants: DataFrame,
    days: Collection[date] | None = None,
    max_causes: int = 3,
) -> DataFrame:
    """Return up to ``max_causes`` causes for each of ``days`` (default: all significant drops).

    ``dimensions`` lists the columns that define a cause; the other dimension columns are null.
    ``lost_payments`` is the cause's excess failures, ``share_of_fall`` is their share of the day's
    shortfall against the baseline, and ``evidence`` is the log-likelihood ratio. Duplicate rows
    are counted once.

    Each day's last row is the ``remainder``, covering all payments outside the reported causes.
    Its evidence is that of the next cause if ``max_causes`` excluded one, and null otherwise.
    """
    cells = materialize(
        payments.where(is_resolved())
        .select(
            "transaction_id", _DATE_COLUMN, *DIMENSIONS, failed().alias("is_failed")
        )
        .distinct()
        .groupBy(_DATE_COLUMN, *DIMENSIONS)
        .agg(F.count("*").alias("attempts"), F.count_if("is_failed").alias("failures"))
        .withColumn("day_number", F.unix_date(_DATE_COLUMN))
    )
    with_expected = materialize(
        _with_expected_failures(
            cells, materialize(_compute_baseline_rates(cells, days))
        )
    )
    rate_drops = materialize(
        _find_rate_drop_days(with_expected, DROP_Z_SCORE if days is None else 0.0)
    )
    unexplained = lookup_join(
        with_expected, rate_drops.select(_DATE_COLUMN), _DATE_COLUMN, "left_semi"
    )

    causes = []
    for position in range(1, max_causes + 1):
        top_causes = materialize(_select_top_causes(unexplained))
        causes.append(top_causes.withColumn("position", F.lit(position)))
        unexplained = (
            lookup_join(
                unexplained,
                top_causes.select(_DATE_COLUMN, "cause"),
                _DATE_COLUMN,
                "inner",
                sizes_from=with_expected,
            )
            .where(~_cause_matches_cell())
            .drop("cause")
        )
    next_evidence = _select_top_causes(unexplained).select(_DATE_COLUMN, "evidence")
    breakdown = union_by_name(
        [
            *causes,
            _compute_remainders(rate_drops, union_by_name(causes)).join(
                next_evidence, _DATE_COLUMN, "left"
            ),
        ]
    )

    excess_failures = F.col("failures") - F.col("expected")
    with_merchant = breakdown.select("*", "cause.merchant_id").join(
        merchants, "merchant_id", "left"
    )
    return with_merchant.join(
        rate_drops.drop("attempts", "failures", "expected"), _DATE_COLUMN
    ).select(
        _DATE_COLUMN,
        "day_rate",
        "day_baseline_rate",
        "position",
        F.coalesce(F.array_join("cause.dimensions", ", "), F.lit(REMAINDER)).alias(
            "dimensions"
        ),
        "merchant_id",
        "merchant_name_token",
        *(f"cause.{name}" for name in SEGMENT_COLUMNS),
        "attempts",
        (1 - ratio("failures", "attempts")).alias("authorization_rate"),
        (1 - ratio("expected", "attempts")).alias("expected_rate"),
        excess_failures.alias("lost_payments"),
        ratio(excess_failures, "day_shortfall").alias("share_of_fall"),
        "evidence",
    )


def _aggregate_counts(cells: DataFrame, *keys: str) -> DataFrame:
    grouped = cells.groupBy(_DATE_COLUMN, "day_number", *keys)
    return grouped.agg(
        F.sum("attempts").alias("attempts"), F.sum("failures").alias("failures")
    )


def _with_baseline_counts(daily_counts: DataFrame, *keys: str) -> DataFrame:
    return daily_counts.withColumns(
        {
            f"past_{name}": F.coalesce(
                F.sum(name).over(baseline_window(*keys)), F.lit(0)
            )
            for name in ("attempts", "failures")
        }
    )


def _compute_baseline_rates(
    cells: DataFrame, days: Collection[date] | None
) -> DataFrame:
    """Compute the platform baseline failure rate for each requested day with enough history."""
    # A 0.5 pseudocount avoids rates of 0 and 1, where any deviation would have zero likelihood.
    baseline_rate = (F.col("past_failures") + 0.5) / (F.col("past_attempts") + 1)
    eligible_days = _with_baseline_counts(_aggregate_counts(cells)).where(
        F.col("past_attempts") >= MIN_BASELINE_ATTEMPTS
    )
    selected_days = (
        eligible_days
        if days is None
        else eligible_days.where(F.col(_DATE_COLUMN).isin(list(days)))
    )
    return selected_days.select(_DATE_COLUMN, baseline_rate.alias("usual"))


def _sum_expressions() -> list[Column]:
    expected = (F.sum("expected_millionths") / 1e6).alias("expected")
    return [
        F.sum("attempts").alias("attempts"),
        F.sum("failures").alias("failures"),
        expected,
    ]


def _find_rate_drop_days(cells: DataFrame, z_threshold: float) -> DataFrame:
    attempts = F.col("attempts")
    successes = F.col("attempts") - F.col("failures")
    baseline_rate = 1 - ratio("expected", attempts)
    daily_counts = cells.groupBy(_DATE_COLUMN).agg(*_sum_expressions())
    return daily_counts.where(
        z_score(successes, attempts, baseline_rate) < z_threshold
    ).select(
        "*",
        ratio(successes, attempts).alias("day_rate"),
        baseline_rate.alias("day_baseline_rate"),
        (F.col("failures") - F.col("expected")).alias("day_shortfall"),
    )


def _compute_remainders(rate_drops: DataFrame, causes: DataFrame) -> DataFrame:
    count_cols = ("attempts", "failures", "expected")
    negated_counts = causes.select(
        _DATE_COLUMN, *((-F.col(name)).alias(name) for name in count_cols)
    )
    position = F.count("*").cast("int").alias("position")
    return (
        union_by_name([rate_drops, negated_counts])
        .groupBy(_DATE_COLUMN)
        .agg(position, *(F.sum(name).alias(name) for name in count_cols))
    )


def _with_expected_failures(cells: DataFrame, baseline_rates: DataFrame) -> DataFrame:
    """Add expected failures to the requested days' cells.

    Each cell's historical rate is smoothed toward its segment's, and that toward the platform's.
    """
    smoothed_rate = (F.col("past_failures") + PRIOR_ATTEMPTS * F.col("usual")) / (
        F.col("past_attempts") + PRIOR_ATTEMPTS
    )
    segment_day = F.struct(_DATE_COLUMN, *SEGMENT_COLUMNS).alias("segment_day")
    segments = _with_baseline_counts(
        _aggregate_counts(cells, *SEGMENT_COLUMNS), *SEGMENT_COLUMNS
    ).join(baseline_rates, _DATE_COLUMN)
    with_prior = lookup_join(
        _with_baseline_counts(cells, *DIMENSIONS).select("*", segment_day),
        segments.select(segment_day, smoothed_rate.alias("usual")),
        "segment_day",
        "inner",
        sizes_from=cells.select(segment_day),
    )
    # Integer sums are order-independent, so causes that cover the same cells tie exactly.
    rate_millionths = F.least(F.ceil(smoothed_rate * 1e6), F.lit(999_999))
    expected = (F.col("attempts") * rate_millionths).alias("expected_millionths")
    return with_prior.select(
        _DATE_COLUMN, *DIMENSIONS, "attempts", "failures", expected
    )


def _cause_matches_cell() -> Column:
    def matches_dimension(name: str) -> Column:
        is_used = F.array_contains("cause.dimensions", name)
        return ~is_used | F.col(f"cause.{name}").eqNullSafe(F.col(name))

    return reduce(operator.and_, map(matches_dimension, DIMENSIONS))


def _select_top_causes(cells: DataFrame) -> DataFrame:
    """Select each day's cause with the highest evidence, breaking ties by fewest dimensions."""

    def log_likelihood_term(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(
            0.0
        )

    grouped_dimensions = F.array(
        *(F.when(F.grouping(name) == 0, name) for name in DIMENSIONS)
    )
    grouping_sets = [[_DATE_COLUMN, *subset] for subset in _DIMENSION_SUBSETS]
    candidates = cells.groupingSets(grouping_sets, _DATE_COLUMN, *DIMENSIONS).agg(
        grouped_dimensions.alias("used"), *_sum_expressions()
    )
    attempts = F.col("attempts")
    failures = F.col("failures")
    expected = F.col("expected")
    evidence = log_likelihood_term(failures, expected) + log_likelihood_term(
        attempts - failures, attempts - expected
    )
    dimensions = F.array_compact("used")
    cause = F.struct(-F.size(dimensions), dimensions.alias("dimensions"), *DIMENSIONS)
    significant_causes = candidates.select(
        _DATE_COLUMN,
        cause.alias("cause"),
        attempts,
        failures,
        expected,
        F.when(failures > expected, evidence).alias("evidence"),
    ).where(F.col("evidence") >= MIN_EVIDENCE)
    return max_row_per_key(significant_causes, [_DATE_COLUMN], ["evidence", "cause"])
