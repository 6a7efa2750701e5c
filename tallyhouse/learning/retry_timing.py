"""Learn the retry delay that maximizes the value recovered from recoverable failures.

The training data comes from an experiment that assigned delays uniformly at random, independently
of the payment. This allows unbiased comparison of delays, and of whole policies on later trials.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import AMOUNT_TYPE, ratio
from tallyhouse.functions.times import as_utc_date
from tallyhouse.models.vocabulary import is_recoverable
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import max_row_per_key, deduplicate_by_key
from tallyhouse.sources.warehouse import Table

# Prior strength, in trials, for smoothing a code's recovery rate toward the delay's overall rate.
PRIOR_TRIALS = 10
# The half-width of a 95% confidence interval, in standard errors.
CONFIDENCE_Z_SCORE = 1.96

RETRY_POLICY = Table(
    "retry_policy",
    "The best wait per failure code and, with a null code, for all codes together.",
)


def _get_retryable_failures(failures: DataFrame) -> DataFrame:
    columns = (
        "transaction_date",
        "transaction_created_at",
        "failure_code",
        "currency",
        "amount",
    )
    retryable = failures.where(is_recoverable()).select("transaction_id", *columns)
    return deduplicate_by_key(retryable, "transaction_id")


def get_completed_trials(trials: DataFrame, failures: DataFrame) -> DataFrame:
    """Return deduplicated, completed trials for recoverable failures with a positive amount."""
    completed = deduplicate_by_key(trials.dropna(subset="succeeded"), "trial_id")
    return completed.withColumn("answered_on", as_utc_date(completed, "retry_at")).join(
        _get_retryable_failures(failures).where(F.col("amount") > 0), "transaction_id"
    )


def learn_policy(trials: DataFrame) -> DataFrame:
    """Select the delay with the highest ``recovered_share`` of value, per code and overall.

    Each trial is weighted by its amount divided by the mean amount in its currency, so amounts in
    different currencies are never summed. Ties go to the shorter delay.
    """
    means = trials.groupBy("currency").agg(
        F.avg(F.col("amount").cast("double")).alias("mean")
    )
    weight = F.col("amount") / F.col("mean")
    trial_stats = (
        lookup_join(trials, means, "currency")
        .withColumn("failure_code", F.explode(F.array("failure_code", F.lit(None))))
        .groupBy("failure_code", "wait_minutes")
        .agg(
            F.count("*").alias("trials_seen"),
            ratio(F.sum(weight * F.col("succeeded").cast("int")), F.sum(weight)).alias(
                "share"
            ),
            # Effective sample size, which shrinks when a few large amounts dominate.
            ratio(F.sum(weight) ** 2, F.sum(weight**2)).alias("evidence"),
        )
    )
    overall_share = F.max(F.when(F.isnull("failure_code"), F.col("share")))
    prior = overall_share.over(Window.partitionBy("wait_minutes"))
    effective_n = F.col("evidence")
    smoothed = (effective_n * F.col("share") + PRIOR_TRIALS * prior) / (
        effective_n + PRIOR_TRIALS
    )
    scored = trial_stats.withColumns(
        {"recovered_share": F.round(smoothed, 9), "haste": -F.col("wait_minutes")}
    )
    best = max_row_per_key(scored, ["failure_code"], ["recovered_share", "haste"])
    return best.select("failure_code", "wait_minutes", "recovered_share", "trials_seen")


def _with_recommended_wait(df: DataFrame, policy: DataFrame) -> DataFrame:
    """Add the overall policy row as ``fixed`` and the per-code row (or ``fixed``) as ``advice``."""
    rules = policy.select("failure_code", F.struct(*policy.columns[1:]).alias("advice"))
    default_rule = (
        rules.where(F.isnull("failure_code")).select(F.first("advice")).scalar()
    )
    joined = lookup_join(df, rules, "failure_code").withColumn("fixed", default_rule)
    return joined.withColumn("advice", F.coalesce("advice", "fixed"))


def schedule_retries(failures: DataFrame, policy: DataFrame) -> DataFrame:
    """Return each recoverable failure's retry time and expected value (null without trials)."""
    delay = F.make_dt_interval(mins=F.col("advice.wait_minutes"))
    expected_value = F.greatest("amount", F.lit(0)) * F.col("advice.recovered_share")
    return _with_recommended_wait(_get_retryable_failures(failures), policy).select(
        "transaction_id",
        "failure_code",
        "currency",
        "amount",
        F.col("transaction_created_at").alias("failed_at"),
        (F.col("transaction_created_at") + delay).alias("retry_at"),
        "advice.*",
        expected_value.cast(AMOUNT_TYPE).alias("expected_value"),
    )


def estimate_policy_gain(trials: DataFrame, policy: DataFrame) -> DataFrame:
    """Compare value recovered per failure under the policy and the best fixed delay, by currency.

    Uses inverse propensity weighting: a trial counts toward a policy if its delay matches the
    policy's, weighted by the number of distinct delays. ``gain_low`` to ``gain_high`` is a 95%
    confidence interval for the difference, clustered by payment since its trials share an amount.
    """
    num_delays = trials.select(F.count_distinct("wait_minutes")).first()[0]

    def estimate_value(rule: str) -> Column:
        credited = F.col("succeeded") & (
            F.col("wait_minutes") == F.col(f"{rule}.wait_minutes")
        )
        return F.avg(
            F.when(credited, num_delays * F.col("amount").cast("double")).otherwise(0.0)
        )

    gain = F.col("by_policy") - F.col("by_fixed")
    margin = CONFIDENCE_Z_SCORE * F.stddev(gain) / F.sqrt(F.count("*"))
    return (
        _with_recommended_wait(trials, policy)
        .withColumn("fixed_wait_minutes", F.col("fixed.wait_minutes"))
        .groupBy("currency", "fixed_wait_minutes", "transaction_id")
        .agg(
            estimate_value("advice").alias("by_policy"),
            estimate_value("fixed").alias("by_fixed"),
        )
        .groupBy("currency", "fixed_wait_minutes")
        .agg(
            F.count("*").alias("failures"),
            F.avg("by_policy").alias("policy_value"),
            F.avg("by_fixed").alias("fixed_wait_value"),
            F.avg(gain).alias("gain"),
            (F.avg(gain) - margin).alias("gain_low"),
            (F.avg(gain) + margin).alias("gain_high"),
        )
    )
