"""Exact rank statistics per group, computed from distributed histograms.

Spark's built-in exact percentile collects all of a group's values in one task's memory.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import ratio
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import running_sum, scan_groups
from tallyhouse.sources.scratch import materialize


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the exact ``median`` per group, averaging the two middle values for even counts.

    Nulls are ignored, and groups containing only nulls are omitted.
    """
    non_null_df = df.where(F.col(value_col).isNotNull())
    histogram_df = materialize(
        non_null_df.groupBy(F.struct(*keys).alias("group"), value_col).count()
    )
    group_sizes_df = histogram_df.groupBy("group").agg(F.sum("count").alias("size"))
    ranked_df = scan_groups(
        histogram_df, ["group"], [value_col], {"through": running_sum(F.col("count"))}
    )
    count_below = F.col("through") - F.col("count")
    group_size = F.col("size")
    middle_df = lookup_join(
        ranked_df, group_sizes_df, "group", sizes_from=histogram_df
    ).where((2 * count_below <= group_size) & (2 * F.col("through") >= group_size))
    return (
        middle_df.groupBy("group")
        .agg(F.avg(value_col).alias("median"))
        .select("group.*", "median")
    )


def compute_score_separation(
    df: DataFrame, keys: Sequence[str], score_col: str, label_col: str
) -> DataFrame:
    """Measure per group how well ``score_col`` separates the classes of the boolean ``label_col``.

    Returns ``cases``, ``positives``, each class's mean score, and ``auc``: the probability that a
    positive scores higher than a negative, with ties counted as half (the Mann-Whitney statistic).
    """
    histogram_df = materialize(
        df.groupBy(*keys, score_col).agg(
            F.count_if(label_col).alias("positives"),
            F.count_if(~F.col(label_col)).alias("negatives"),
        )
    )
    positives = F.col("positives")
    negatives = F.col("negatives")
    ranked_df = scan_groups(
        histogram_df, keys, [score_col], {"not_above": running_sum(negatives)}
    )
    # Cast first, because pair counts overflow 64 bits long before row counts do.
    twice_u_statistic = positives.cast("decimal(18,0)") * (
        2 * F.col("not_above") - negatives
    )
    twice_pair_count = F.sum(positives).cast("double") * F.sum(negatives) * 2
    return ranked_df.groupBy(*keys).agg(
        F.sum(positives + negatives).alias("cases"),
        F.sum(positives).alias("positives"),
        ratio(F.sum(twice_u_statistic), twice_pair_count).alias("auc"),
        ratio(F.sum(positives * F.col(score_col)), F.sum(positives)).alias(
            "positive_mean_score"
        ),
        ratio(F.sum(negatives * F.col(score_col)), F.sum(negatives)).alias(
            "negative_mean_score"
        ),
    )
