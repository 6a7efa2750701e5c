import pytest

from tallyhouse.events import jobs
from tallyhouse.events.derivation import DERIVED_EVENTS, UNMATCHED_RECORDS
from tallyhouse.events.payloads import INVALID_PAYLOADS
from tests.support.folders import list_parquet_files, read_in_file_order
from tests.support.rows import (
    epoch_nanos,
    write_source_tables,
    make_dispute,
    make_event,
    failure,
    payment,
    make_refund,
    parse_utc,
    values,
)
from tests.support.sessions import LARGE_DATA_SETTINGS, settings
from tests.support.stops import run_with_restarts


def test_lifecycle_events_have_expected_timestamps_and_payloads(spark, tmp_path):
    payments = [
        payment("t1"),
        failure("t2", failure_code=None, processing_time_ms=None),
    ]
    events_df = jobs.payment_lifecycle_events(
        spark, write_source_tables(tmp_path, raw_transactions=payments)
    )
    created_payload = (
        '{"amount_minor":1000,"currency":"EUR","status":"requires_confirmation"}'
    )
    assert values(events_df, "object_id", "event_created_at", "payload_json") == [
        ("t1", parse_utc("2026-09-01 12:00"), created_payload),
        ("t1", parse_utc("2026-09-01 12:00:00.110"), '{"status":"processing"}'),
        ("t1", parse_utc("2026-09-01 12:00:00.200"), '{"status":"succeeded"}'),
        ("t2", parse_utc("2026-09-01 12:00"), created_payload),
        (
            "t2",
            parse_utc("2026-09-01 12:00"),
            '{"status":"requires_payment_method","failure_code":null}',
        ),
    ]


def test_derived_events_share_one_sorted_log_and_reruns_are_idempotent(
    spark, warehouse, tmp_path
):
    def derive_all_events():
        for job in (jobs.payment_lifecycle_events, jobs.refund_dispute_events):
            job(spark, source_dir, warehouse_dir=warehouse.root.path)

    source_dir = write_source_tables(
        tmp_path / "sources",
        raw_transactions=[
            payment(f"t{n}", epoch_nanos("2026-09-01", hours=n * 5)) for n in range(5)
        ],
        raw_refunds=[make_refund("r1", "t1"), make_refund("r2", "nothing")],
        raw_disputes=[make_dispute("d1", "t1")] * 2,
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        run_with_restarts(derive_all_events)
    log_dir = warehouse.location(DERIVED_EVENTS)
    stored_rows = read_in_file_order(log_dir, "event_created_at", "event_id")
    files = list_parquet_files(log_dir)
    assert (
        len(stored_rows) == 17
        and stored_rows == sorted(set(stored_rows))
        and len(files) > 1
    )
    assert values(warehouse.read(UNMATCHED_RECORDS)) == [("refund", "r2", "nothing")]
    derive_all_events()
    assert list_parquet_files(log_dir) == files


def test_invalid_payloads_are_quarantined_unchanged(spark, warehouse, tmp_path):
    # The first payload is deliberately truncated.
    payloads = [' {"status": "succ', None, "{}"]
    events = [
        make_event(f"e{n}", payload_json=payload) for n, payload in enumerate(payloads)
    ]
    source_dir = write_source_tables(tmp_path / "sources", raw_events=events * 2)
    parsed_df = jobs.event_payload_parse(
        spark, source_dir, warehouse_dir=warehouse.root.path
    )
    assert values(parsed_df, "payload_state") == [("invalid",), ("missing",), ("ok",)]
    quarantined_df = warehouse.read(INVALID_PAYLOADS)
    assert values(quarantined_df, "event_id", "payload_json") == [("e0", payloads[0])]


@pytest.mark.parametrize(
    "nanos, status", [(999, "succeeded"), (1000, "requires_confirmation")]
)
def test_later_stage_breaks_tie_between_events_in_same_microsecond(
    spark, tmp_path, nanos, status
):
    base_time = epoch_nanos("2026-09-01")
    events = [
        make_event("e1", "succeeded", base_time),
        make_event("e2", "created", base_time + nanos),
    ]
    states_df = jobs.event_replay_state(
        spark, write_source_tables(tmp_path, raw_events=events)
    )
    assert values(states_df, "status") == [(status,)]
