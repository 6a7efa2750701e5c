"""Test ML models using out-of-time validation on payments after the training period."""

from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tallyhouse.learning import jobs, risk_models
from tallyhouse.models.lineage import Models
from tallyhouse.sources.schemas import RETRY_TRIALS
from tests.support.awkward import generate_edge_case_tables
from tests.support.brute_force import area_under_curve, log_loss
from tests.support.comparing import assert_same_rows, run_named_query
from tests.support.folders import list_parquet_files
from tests.support.rows import (
    FAILED_STATUS,
    epoch_nanos,
    write_source_tables,
    failure,
    payment,
    parse_utc,
    values,
)
from tests.support.sessions import count_shuffled_rows

SEPTEMBER_START = date(2026, 9, 1)


@pytest.fixture(scope="module")
def history(samples: Path) -> str:
    return str(samples / "sf0.1")


def table(name, data_dir):
    return (
        pd.DataFrame(run_named_query(name, data_dir))
        .set_index("transaction_id")
        .sort_index()
    )


def index_by_transaction_id(scores_df):
    return scores_df.toPandas().set_index("transaction_id").sort_index()


def compute_source_auc(labels, payments):
    scores = payments.risk_score[labels.index]
    return area_under_curve(labels, scores.where(scores.between(0, 1), 0.5))


def test_failure_model_outperforms_source_risk_score(spark, history):
    payments = table("distinct_payments", history).query(
        f"status in ('succeeded', '{FAILED_STATUS}')"
    )
    is_failed = payments.status == FAILED_STATUS
    is_holdout = payments.transaction_date >= SEPTEMBER_START
    scored = index_by_transaction_id(jobs.payment_failure_model(spark, history))
    labels = scored.is_failed
    predicted = scored.failure_probability

    assert (
        labels.to_dict() == is_failed[is_holdout].to_dict() and labels.index.is_unique
    )
    assert log_loss(labels, predicted) < 0.9 * log_loss(
        labels, is_failed[~is_holdout].mean()
    )
    assert (
        area_under_curve(labels, predicted)
        > compute_source_auc(labels, payments) + 0.05
    )


def test_dispute_model_outperforms_source_risk_score(spark, history):
    payments = table("distinct_payments", history).join(
        table("int_transaction_disputes", history)
    )
    in_august = payments.transaction_date.between(date(2026, 8, 1), date(2026, 8, 31))
    card_payments = payments[in_august].query(
        "status == 'succeeded' and payment_method_type == 'card'"
    )
    is_disputed = (
        card_payments.first_dispute_at - card_payments.transaction_created_at
        < pd.Timedelta(hours=720)
    )
    scored = index_by_transaction_id(jobs.dispute_risk_model(spark, history))
    labels = scored.is_disputed
    predicted = scored.dispute_probability

    assert labels.to_dict() == is_disputed.to_dict() and labels.index.is_unique
    assert (
        area_under_curve(labels, predicted)
        > compute_source_auc(labels, payments) + 0.05
    )


def test_recovery_model_is_accurate_and_scores_match_after_reload(
    spark, history, warehouse
):
    failures = table("failures_with_recovery", history)
    is_recovered = failures.recovered_at.notna()
    failure_date = failures.transaction_date
    warehouse_dir = warehouse.root.path
    scored = index_by_transaction_id(
        jobs.failure_recovery_model(spark, history, warehouse_dir=warehouse_dir)
    )
    labels = scored.is_recovered
    predicted = scored.recovery_probability

    assert (
        labels.to_dict()
        == is_recovered[
            failure_date.between(SEPTEMBER_START, date(2026, 9, 23))
        ].to_dict()
    )
    base_rate = is_recovered[failure_date < date(2026, 8, 25)].mean()
    assert log_loss(labels, predicted) < 0.8 * log_loss(labels, base_rate)
    assert area_under_curve(labels, predicted) > 0.8

    models = Models.from_files(spark, history)
    classifier = risk_models.RECOVERY_MODEL
    unlabeled_df = risk_models.build_recovery_examples(
        models.int_transactions_failure, models.stg_transactions, models.stg_customers
    ).drop(classifier.label)
    rescored = index_by_transaction_id(
        classifier.score(classifier.load(warehouse), unlabeled_df)
    )
    assert np.allclose(rescored.recovery_probability[labels.index], predicted)


def test_failure_scores_do_not_depend_on_outcomes_or_later_payments(
    spark, awkward_dir, tmp_path
):
    def mask_holdout_outcome(row):
        if row["transaction_created_at"] < epoch_nanos("2026-09-01"):
            return row
        return {
            **row,
            "status": FAILED_STATUS,
            "failure_code": "new",
            "processing_time_ms": 5,
        }

    tables = generate_edge_case_tables()
    before_cutoff = [
        p
        for p in tables["raw_transactions"]
        if p["transaction_created_at"] < epoch_nanos("2026-09-20")
    ]
    masked_dir = write_source_tables(
        tmp_path,
        **{**tables, "raw_transactions": [*map(mask_holdout_outcome, before_cutoff)]},
    )
    original_scores, masked_scores = (
        index_by_transaction_id(
            jobs.payment_failure_model(spark, data_dir)
        ).failure_probability
        for data_dir in (awkward_dir, masked_dir)
    )
    common_ids = original_scores.index.intersection(masked_scores.index)
    assert len(common_ids) > 100 and original_scores.between(0, 1).all()
    assert np.allclose(
        original_scores[common_ids], masked_scores[common_ids], atol=1e-6
    )


@pytest.mark.parametrize("job", [jobs.dispute_risk_model, jobs.failure_recovery_model])
def test_edge_case_rows_get_valid_probabilities(spark, awkward_dir, job):
    probabilities = job(spark, awkward_dir).toPandas().iloc[:, -1]
    assert len(probabilities) and probabilities.between(0, 1).all()


@pytest.mark.parametrize(
    "job",
    [
        jobs.payment_failure_model,
        jobs.merchant_health_segments,
        jobs.payment_volume_forecast,
        jobs.retry_timing_policy,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert values(job(spark, empty_dir)) == []


class TestSegments:
    def test_clusters_are_compact_and_merchants_map_to_nearest_centroid(
        self, spark, history
    ):
        segments_df = jobs.merchant_health_segments(spark, history)
        merchants = segments_df.toPandas().set_index("merchant_id")
        mart = pd.DataFrame(run_named_query("mart_merchant_health", history))
        totals = mart.groupby("merchant_id").sum(numeric_only=True)
        expected = totals.query(
            "successful_transactions >= 10"
        ).eligible_payment_attempts
        assert merchants.attempts.to_dict() == expected.to_dict()

        labels = merchants.pop("segment")
        features = merchants.assign(attempts=np.log(merchants.attempts))
        scaled_features = (features - features.mean()) / features.std(ddof=0)
        centroids = scaled_features.groupby(labels).mean()
        squared_distances = (
            (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
        ).sum(axis=2)
        assert list(centroids.index) == [0, 1, 2, 3, 4]
        assert (squared_distances.argmin(axis=1) == labels).mean() > 0.98
        assert (
            squared_distances.min(axis=1).sum()
            < 0.5 * (scaled_features**2).to_numpy().sum()
        )

    def test_identical_merchants_share_a_segment(self, spark, tmp_path):
        payments = [payment(f"t{n}", merchant_id=f"m{n % 3}") for n in range(30)]
        data_dir = write_source_tables(tmp_path, raw_transactions=payments)
        assert (
            values(jobs.merchant_health_segments(spark, data_dir), "segment")
            == [(0,)] * 3
        )


class TestForecast:
    def test_outperforms_four_week_mean_baseline(self, spark, history):
        forecasts = jobs.payment_volume_forecast(spark, history).toPandas()
        counts = table("distinct_payments", history).value_counts(
            ["currency", "transaction_date"]
        )
        for row in forecasts.itertuples():
            assert row.actual == counts.get((row.currency, row.forecast_date), 0)
        assert (
            set(forecasts.currency.value_counts()) == {14}
            and (forecasts.forecast >= 0).all()
        )
        errors = (
            forecasts[["forecast", "baseline"]]
            .sub(forecasts.actual, axis=0)
            .abs()
            .sum()
        )
        assert errors.forecast < 0.75 * errors.baseline

    def test_forecast_horizon_does_not_leak_into_training(self, spark, tmp_path):
        steady = [
            payment(f"t{n}", epoch_nanos("2026-09-17", -1, hours=-8 * n))
            for n in range(63)
        ]
        holdout = [
            payment(code, epoch_nanos("2026-09-17"), currency=code)
            for code in ("EUR", "USD")
        ]
        without_holdout_df, with_holdout_df = (
            jobs.payment_volume_forecast(
                spark, write_source_tables(tmp_path / name, raw_transactions=rows)
            )
            for name, rows in (("calm", steady), ("surprised", steady + holdout))
        )
        assert_same_rows(
            without_holdout_df.drop("actual"), with_holdout_df.drop("actual")
        )
        assert (
            values(without_holdout_df, "baseline", "forecast")
            == [(63 / 28, pytest.approx(3))] * 14
        )

    def test_uses_past_year_of_history_and_ignores_outlier_date(self, spark, tmp_path):
        def run_forecast(name, payments):
            data_dir = write_source_tables(tmp_path / name, raw_transactions=payments)
            return [
                row.forecast
                for row in jobs.payment_volume_forecast(spark, data_dir).collect()
            ]

        daily_payments = [
            payment(f"t{n}", epoch_nanos("2026-09-16", days=-n)) for n in range(365)
        ]
        past_spike = [payment(f"r{n}", epoch_nanos("2025-12-01")) for n in range(200)]
        outlier = payment("stray", epoch_nanos("2024-12-31"))
        assert run_forecast("stray", [*daily_payments, outlier]) == pytest.approx(
            [1] * 14
        )
        assert run_forecast("rush", daily_payments + past_spike) != pytest.approx(
            [1] * 14, abs=0.05
        )


class TestRetryPolicy:
    @pytest.fixture
    def sources(self, tmp_path):
        """Write trials where many low-value timeouts recover in 5 minutes and a few high-value ones take a day."""
        payments, trials = [], []
        scenarios = [("timeout", 100, 5)] * 4 + [
            ("timeout", 5000, 1440),
            ("no_funds", 9000, 5),
        ]
        for day in ("2026-08-01", "2026-09-05"):
            for code, amount, best_delay in scenarios * 20:
                transaction_id = f"t{len(payments)}"
                payments.append(
                    failure(
                        transaction_id,
                        epoch_nanos(day),
                        failure_code=code,
                        amount_minor=amount,
                    )
                )
                for delay in (5, 1440):
                    trial = (
                        len(trials),
                        transaction_id,
                        delay,
                        epoch_nanos(day, minutes=delay),
                        delay == best_delay,
                    )
                    trials.append(dict(zip(RETRY_TRIALS.columns, trial)))
        new_failures = [
            failure(code, failure_code=code)
            for code in ("timeout", "no_funds", "blocked")
        ]
        return write_source_tables(
            tmp_path,
            raw_transactions=payments + new_failures,
            retry_trials=trials + trials[:9],
        )

    def test_retry_delay_maximizes_recovered_value_not_count(self, spark, sources):
        schedule_df = jobs.retry_timing_policy(spark, sources).where(
            "transaction_id = failure_code"
        )
        assert values(schedule_df, "transaction_id", "retry_at") == [
            ("no_funds", parse_utc("2026-09-01 12:05")),
            ("timeout", parse_utc("2026-09-02 12:00")),
        ]

    def test_gain_over_fixed_delay_is_measured_on_holdout_trials(self, spark, sources):
        (row,) = jobs.retry_policy_gain(spark, sources).collect()
        assert (row.fixed_wait_minutes, row.failures) == (5, 120)
        assert (row.policy_value, row.fixed_wait_value) == pytest.approx(
            (140 / 6, 94 / 6)
        )
        assert 0 < row.gain_low < row.gain < row.gain_high


def test_saved_model_batch_scores_match_training_job_scores(
    spark, awkward_dir, warehouse
):
    def run_job(job):
        return index_by_transaction_id(
            job(spark, awkward_dir, warehouse_dir=warehouse.root.path)
        )

    failures = run_job(jobs.payment_failure_model)
    recoveries = run_job(jobs.failure_recovery_model)
    with pytest.raises(FileNotFoundError, match="dispute_risk"):
        run_job(jobs.saved_model_scoring)
    run_job(jobs.dispute_risk_model)
    saved_files = list_parquet_files(warehouse.root.path)
    scores = run_job(jobs.saved_model_scoring)
    payments = table("distinct_payments", awkward_dir)
    batch = payments[payments.transaction_date >= SEPTEMBER_START]

    assert scores.index.equals(batch.index) and "processing" in set(scores.status)
    assert scores.failure_probability.between(0, 1).all()
    paid_by_card = (batch.status == "succeeded") & (batch.payment_method_type == "card")
    assert (scores.dispute_probability.notna() == paid_by_card).all()
    assert (
        scores.recovery_probability.notna() == (batch.status == FAILED_STATUS)
    ).all()
    for expected in (failures.failure_probability, recoveries.recovery_probability):
        assert np.allclose(scores[expected.name][expected.index], expected)
    assert list_parquet_files(warehouse.root.path) == saved_files


def test_batch_features_match_full_history_with_fewer_shuffled_rows(spark, tmp_path):
    def make_attempt(n, day):
        account_ids = {"customer_id": f"c{n % 7}", "merchant_id": f"m{n % 3}"}
        return (payment if n % 5 else failure)(
            f"{day}/{n}", epoch_nanos(day), **account_ids
        )

    days = [f"2026-08-{day}" for day in range(10, 32)] + ["2026-09-01", "2026-09-02"]
    payments = [make_attempt(n, day) for day in days for n in range(30)]
    models = Models.from_files(
        spark, write_source_tables(tmp_path, raw_transactions=payments + payments[::4])
    )
    features_by_start = {}

    def measure_shuffle(since):
        def collect_features():
            examples_df = jobs._load_failure_examples(models, date(2026, 8, 25), since)
            features_by_start[since] = values(
                examples_df.where(examples_df.transaction_date >= SEPTEMBER_START)
            )

        return count_shuffled_rows(spark, collect_features, tmp_path / f"log-{since}")

    assert measure_shuffle(SEPTEMBER_START) < 0.7 * measure_shuffle(None)
    assert (
        features_by_start[SEPTEMBER_START] == features_by_start[None]
        and len(features_by_start[None]) == 60
    )
