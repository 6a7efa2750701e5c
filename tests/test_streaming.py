"""Streams end with the batch answer, whatever the order, the batches and the stops."""

from datetime import date
from random import Random
from shutil import copytree, ignore_patterns

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.events.jobs import payment_lifecycle_events
from tallyhouse.models.staging import stage_events
from tallyhouse.plans.jobs import transaction_upsert
from tallyhouse.plans.payment_versions import DAILY_TOTALS
from tallyhouse.sources.delivery import Delivery
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.schemas import EVENTS, FAILURE_REASONS, REFUNDS
from tallyhouse.streaming import jobs
from tallyhouse.streaming.event_log import EventLog
from tallyhouse.streaming.lake_follower import IncrementalLakeLoader
from tallyhouse.streaming.recovery_queue import RecoveryQueue
from tests.support.awkward import generate_edge_case_tables
from tests.support.comparing import assert_matches_sql
from tests.support.folders import list_parquet_files, read_in_file_order
from tests.support.rows import (
    append_source_file,
    to_arrow_table,
    epoch_nanos,
    write_source_tables,
    make_event,
    payment,
    make_refund,
    parse_utc,
    values,
)
from tests.support.sessions import settings, count_shuffled_rows
from tests.support.stops import Stopped, run_with_restarts, stopping


@pytest.fixture
def sources(tmp_path):
    return write_source_tables(tmp_path / "sources")


@pytest.fixture
def after_events(spark, sources, warehouse):
    """Delivers one more file of events, resumes a job, and returns its result."""

    def resume(job, *events):
        append_source_file(sources, "raw_events", list(events))
        return job(spark, sources, warehouse_dir=warehouse.root.path)

    return resume


@pytest.mark.parametrize(
    "job",
    [
        jobs.stream_event_ingest,
        jobs.stream_daily_event_counts,
        jobs.stream_daily_totals_upsert,
        jobs.stream_payment_outcomes,
        jobs.stream_failure_spike_alerts,
        jobs.stream_checkout_sessions,
        jobs.stream_recovery_queue,
    ],
)
def test_shuffled_overlapping_batches_with_stops(spark, sources, warehouse, job):
    def resume():
        return job(spark, sources, warehouse_dir=warehouse.root.path)

    tables = generate_edge_case_tables(seed=2)
    random = Random(0)
    for batch in range(3):
        for name in ("raw_events", "raw_transactions", "transaction_updates"):
            append_source_file(
                sources, name, tables[name][batch::3] + random.sample(tables[name], 30)
            )
        if batch < 2:
            assert run_with_restarts(resume) > 0
    result = resume()
    assert not result.isEmpty()
    assert_matches_sql(result, job.__name__, sources)


def test_a_backlog_is_consumed_in_bounded_batches_that_only_append(
    spark, sources, warehouse
):
    def drain(*event_ids):
        for event_id in event_ids:
            append_source_file(sources, "raw_events", [make_event(event_id)])
        stream = Delivery(spark, sources).stream(EVENTS, max_bytes_per_batch=1)
        return EventLog(warehouse).drain(stream.transform(stage_events))

    drain("e1")
    written = list_parquet_files(warehouse.root / "event_log")
    assert values(drain("e2", "e1", "e3"), "event_id") == [("e1",), ("e2",), ("e3",)]
    assert written < list_parquet_files(warehouse.root / "event_log")
    assert len(list_parquet_files(warehouse.root / "event_log")) == 3


def test_a_stream_without_files_gives_an_empty_table(spark, tmp_path):
    assert values(jobs.stream_checkout_sessions(spark, str(tmp_path))) == []


def test_a_late_event_merges_sessions_across_midnight(after_events):
    job = jobs.stream_checkout_sessions
    shown = ("session_start", "event_count", "is_abandoned")
    failed = make_event("e1", "payment_failed", epoch_nanos("2026-09-01 23:40"))
    paid = make_event("e2", "succeeded", epoch_nanos("2026-09-02 00:40"))
    assert values(after_events(job, failed, paid), *shown) == [
        (parse_utc("2026-09-01 23:40"), 1, True),
        (parse_utc("2026-09-02 00:40"), 1, False),
    ]
    bridge = make_event("e3", "created", epoch_nanos("2026-09-02 00:10"))
    assert values(after_events(job, bridge, paid), *shown) == [
        (parse_utc("2026-09-01 23:40"), 3, False)
    ]


def test_sessions_count_nothing_twice_after_the_checkpoint_is_lost(
    spark, sources, warehouse, after_events, tmp_path
):
    after_events(jobs.stream_checkout_sessions, make_event("e1"))
    checkpoints = ignore_patterns("_checkpoints")
    restored = copytree(warehouse.root.path, tmp_path / "restored", ignore=checkpoints)
    append_source_file(sources, "raw_events", [make_event("e2")])
    sessions = jobs.stream_checkout_sessions(spark, sources, warehouse_dir=restored)
    assert values(sessions, "event_count") == [(2,)]


def test_late_successes_withdraw_an_alert(after_events):
    job = jobs.stream_failure_spike_alerts
    time = epoch_nanos("2026-09-02 00:00")
    failures = [make_event(f"f{n}", "payment_failed", time) for n in range(5)]
    successes = [make_event(f"s{n}", "succeeded", time) for n in range(6)]
    alerts = values(
        after_events(job, *failures, *successes[:5]), "window_start", "failure_rate"
    )
    assert len(alerts) == 4 and alerts[0] == (parse_utc("2026-09-01 23:15"), 0.5)
    assert values(after_events(job, successes[5])) == []


def test_an_outcome_follows_the_earliest_creation_known(after_events):
    def outcomes(*events):
        return values(
            after_events(jobs.stream_payment_outcomes, *events), "outcome", "latency_us"
        )

    assert outcomes(make_event("e1", "created", epoch_nanos("2026-09-01 23:50"))) == [
        ("timeout", None)
    ]
    assert outcomes(make_event("e2", "canceled", epoch_nanos("2026-09-02 00:05"))) == [
        ("canceled", 900_000_000)
    ]
    assert outcomes(make_event("e3", "created", epoch_nanos("2026-08-01"))) == [
        ("timeout", None)
    ]


def test_each_route_has_an_output_of_its_own(spark, warehouse, awkward_dir):
    delivery = Delivery(spark, awkward_dir)
    queue = RecoveryQueue(warehouse, delivery.read(FAILURE_REASONS))
    queue.drain(delivery.stream(EVENTS).transform(stage_events))
    assert set(values(queue.output_of("recover"), "recovery_action")) == {
        ("resend_now",)
    }
    folders = {
        file.parent.name
        for file in list_parquet_files(warehouse.root / "recovery_queue")
    }
    assert folders == {"route=recover", "route=drop", "route=review"}


def test_a_later_file_may_have_another_type_of_time(
    spark, sources, warehouse, after_events
):
    after_events(jobs.stream_event_ingest, make_event("e0"))
    for number, kind in enumerate([pa.timestamp("us"), pa.date32()], 1):
        rows = to_arrow_table("raw_events", [make_event(f"e{number}")])
        time = rows["event_created_at"].cast(pa.timestamp("ns")).cast(kind)
        retyped = rows.drop_columns("event_created_at").append_column(
            "event_created_at", time
        )
        pq.write_table(
            retyped, f"{sources}/raw_events.parquet/retyped-{number}.parquet"
        )
    assert (
        values(after_events(jobs.stream_event_ingest), "event_date")
        == [(date(2026, 9, 1),)] * 3
    )


def test_totals_follow_whichever_job_merges(spark, sources, warehouse):
    def run(job):
        return job(spark, sources, warehouse_dir=warehouse.root.path)

    append_source_file(
        sources, "raw_transactions", [payment("t1", status="processing")]
    )
    run(jobs.stream_daily_totals_upsert)
    append_source_file(sources, "transaction_updates", [payment("t1", data_version=2)])
    run(transaction_upsert)
    assert values(warehouse.read(DAILY_TOTALS), "status") == [("succeeded",)]

    append_source_file(
        sources,
        "transaction_updates",
        [payment("t1", epoch_nanos("2026-09-03"), data_version=3)],
    )
    with pytest.raises(Stopped), stopping(lambda table: table is DAILY_TOTALS):
        run(transaction_upsert)
    totals = run(jobs.stream_daily_totals_upsert)
    assert values(totals, "transaction_date", "payments") == [(date(2026, 9, 3), 1)]


@pytest.mark.parametrize(
    "job",
    [
        jobs.stream_daily_totals_upsert,
        jobs.stream_payment_outcomes,
        jobs.stream_checkout_sessions,
        payment_lifecycle_events,
    ],
)
def test_a_late_batch_shuffles_no_more_after_a_longer_history(spark, tmp_path, job):
    def cost_after(history):
        def run(data_dir):
            job(spark, data_dir, warehouse_dir=f"{tmp_path}/warehouse-{history}")

        times = [epoch_nanos("2026-09-10", minutes=n) for n in range(history)]
        sources = write_source_tables(
            tmp_path / f"sources-{history}",
            raw_transactions=[payment(f"t{t}", t) for t in times],
            raw_events=[
                make_event(f"e{t}", time=t, object_id=f"t{t}", customer_id=f"c{t}")
                for t in times
            ],
        )
        run(sources)
        late = (
            sources
            if job.__name__.startswith("stream")
            else tmp_path / f"late-{history}"
        )
        late = write_source_tables(
            late, raw_transactions=[payment("t1")], raw_events=[make_event("e1")]
        )
        return count_shuffled_rows(
            spark, lambda: run(late), tmp_path / f"log-{history}"
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "0"}):
        assert 0 < cost_after(1000) <= cost_after(100) < 100


def test_late_unfinished_and_corrected_lake_days_are_followed(
    spark, warehouse, tmp_path
):
    def land(day, *ids):
        rows = to_arrow_table("raw_refunds", [make_refund(name, "t1") for name in ids])
        lake.land(
            REFUNDS, date(2026, 9, day), spark.createDataFrame(rows).repartition(2)
        )

    def stored():
        return "".join(
            name for (name,) in values(follower.drain(follower.feed(1)), "refund_id")
        )

    lake = Lake(spark, tmp_path / "lake")
    follower = IncrementalLakeLoader(warehouse, lake, REFUNDS)
    land(2, "a", "b")
    unfinished = tmp_path / "lake/raw/refunds/2026/09/01"
    unfinished.mkdir()
    pq.write_table(
        to_arrow_table("raw_refunds", [make_refund("c", "t1")]),
        unfinished / "rows.parquet",
    )
    assert stored() == "ab"
    (unfinished / "_SUCCESS").touch()
    assert stored() == "abc"
    land(2)
    assert run_with_restarts(stored) > 0 and stored() == "c"


def test_compaction_merges_a_days_files_in_order_and_only_once(
    spark, warehouse, after_events
):
    def compact():
        return jobs.event_log_compaction(spark, warehouse_dir=warehouse.root.path)

    after_events(
        jobs.stream_event_ingest,
        make_event("e2"),
        make_event("e9", time=epoch_nanos("2026-09-02")),
    )
    after_events(
        jobs.stream_event_ingest,
        make_event("e3", time=epoch_nanos("2026-09-01")),
        make_event("e1"),
    )
    log = warehouse.location(EventLog.table)
    single = list_parquet_files(f"{log}/event_date=2026-09-02")
    assert run_with_restarts(compact) > 0
    merged = list_parquet_files(log)
    assert len(merged) == 2 and single < merged
    assert read_in_file_order(log, "event_id") == [("e3",), ("e1",), ("e2",), ("e9",)]
    assert values(compact(), "files_before", "files_after") == [(1, 1)] * 2
    assert list_parquet_files(log) == merged


def test_a_large_day_is_compacted_to_several_ordered_files(spark, warehouse):
    for part in range(6):
        rows = to_arrow_table(
            "raw_events", [make_event(f"e{n}") for n in range(part, 600, 6)]
        )
        warehouse.append(EventLog.table, stage_events(spark.createDataFrame(rows)))
    log = warehouse.location(EventLog.table)
    size = 0.6 * sum(file.stat().st_size for file in list_parquet_files(log)) / 2**20
    report = jobs.event_log_compaction(
        spark, warehouse_dir=warehouse.root.path, target_mb=size
    )
    assert values(report, "files_before", "files_after") == [(6, 2)]
    assert read_in_file_order(log, "event_id") == sorted((f"e{n}",) for n in range(600))


def test_no_task_compacts_more_than_one_day(spark, warehouse):
    days = spark.sparkContext.defaultParallelism + 4
    for part in range(2):
        times = (
            epoch_nanos("2026-06-01") + day * 86_400 * 10**9 for day in range(days)
        )
        rows = to_arrow_table(
            "raw_events", [make_event(f"e{part}-{time}", time=time) for time in times]
        )
        warehouse.append(EventLog.table, stage_events(spark.createDataFrame(rows)))
    report = jobs.event_log_compaction(spark, warehouse_dir=warehouse.root.path)
    assert (
        values(report, "row_count", "files_before", "files_after") == [(2, 2, 1)] * days
    )
    tasks = {
        file.name.split("-")[1]
        for file in list_parquet_files(warehouse.location(EventLog.table))
    }
    assert len(tasks) == days
