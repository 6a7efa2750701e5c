"""Loads and pipeline runs match a full rebuild, including after reruns and crash recovery."""

from dataclasses import dataclass
from datetime import date
from os.path import relpath
from pathlib import Path
from shutil import copytree

import pyarrow.parquet as pq
import pytest

from tallyhouse.models.tables import FACT_TRANSACTIONS, MARTS, MERCHANT_HEALTH
from tallyhouse.plans import jobs, layers, loading, runs
from tallyhouse.quality import findings
from tallyhouse.sources.delivery import Delivery
from tallyhouse.sources.lake import Lake, UnfinishedBatchError
from tallyhouse.sources.raw_tables import RAW_TABLES, read_raw
from tallyhouse.sources.schemas import (
    DAILY_SOURCES,
    EVENTS,
    FAILURE_REASONS,
    TRANSACTIONS,
    WAREHOUSE_SOURCES,
)
from tallyhouse.sources.warehouse import Warehouse
from tests.support.comparing import assert_matches_sql, assert_same_rows
from tests.support.folders import list_parquet_files, days_written_since
from tests.support.rows import (
    to_arrow_table,
    epoch_nanos,
    make_customer,
    write_source_tables,
    make_dispute,
    make_event,
    failure,
    make_merchant,
    payment,
    make_refund,
    values,
)
from tests.support.stops import Stopped, run_with_restarts, stopping

RUN_DATE = date(2026, 9, 1)

OTHER_DAY_PAYMENTS = [
    payment("june", epoch_nanos("2026-06-01")),
    payment("july", epoch_nanos("2026-07-01")),
    payment("august", epoch_nanos("2026-08-20")),
    failure("later", epoch_nanos("2026-09-10")),
]
ACCOUNTS = {
    "raw_customers": [make_customer("c1")],
    "raw_merchants": [make_merchant("m1")],
}

# The correction adds a failed payment, removes one historical payment's refund and disputes another.
FIRST_DELIVERY = {
    **ACCOUNTS,
    "raw_transactions": [*OTHER_DAY_PAYMENTS, *[payment("t1", currency="USD")] * 2],
    "raw_refunds": [make_refund("r1", "july")],
    "raw_events": [make_event("e1")],
}
CORRECTED_DELIVERY = {
    **ACCOUNTS,
    "raw_transactions": [*OTHER_DAY_PAYMENTS, failure("t2")],
    "raw_disputes": [make_dispute("d1", "august")],
    "raw_events": [make_event("e1"), make_event("e2")],
}


@dataclass
class WarehouseHarness:
    lake: Lake
    warehouse: Warehouse

    def land(self, day: date, **tables: list[dict]) -> None:
        for source in DAILY_SOURCES:
            batch = to_arrow_table(source.name, tables.get(source.name, []))
            self.lake.land(source, day, self.lake.spark.createDataFrame(batch))

    def assert_built_from(self, data_dir: str) -> None:
        delivery = Delivery(self.warehouse.spark, data_dir)
        for source in WAREHOUSE_SOURCES:
            assert_same_rows(read_raw(self.warehouse, source), delivery.read(source))
        for table in (*MARTS, FACT_TRANSACTIONS):
            assert_matches_sql(self.warehouse.read(table), table.name, data_dir)
        for name, layer in layers.MODEL_LAYERS.items():
            results_df = self.warehouse.read(layer.results_table).where(
                "column_name != '*'"
            )
            assert_matches_sql(results_df, f"{name}_layer_build", data_dir)


@pytest.fixture(scope="module")
def baseline(spark, tmp_path_factory) -> Path:
    root = tmp_path_factory.mktemp("baseline")
    source_dir = write_source_tables(root / "delivery", **FIRST_DELIVERY)
    jobs.baseline_build(
        spark,
        source_dir,
        lake_dir=root / "lake",
        warehouse_dir=root / "warehouse",
        load_date=RUN_DATE,
    )
    return root


@pytest.fixture
def site(spark, baseline, tmp_path) -> WarehouseHarness:
    """Return an isolated copy of the lake and warehouse from the baseline build."""
    root = copytree(baseline, tmp_path / "site")
    return WarehouseHarness(
        Lake(spark, root / "lake"), Warehouse(spark, root / "warehouse")
    )


@pytest.fixture
def corrected(tmp_path) -> str:
    return write_source_tables(tmp_path / "corrected", **CORRECTED_DELIVERY)


class TestBaseline:
    def test_builds_and_validates_all_tables(self, site, baseline):
        site.assert_built_from(str(baseline / "delivery"))
        assert list_parquet_files(baseline / "lake/snapshots/raw/customers/2026/09/01")
        assert (
            layers.read_recorded_outcome(layers.RAW, site.warehouse).checks_failed == 1
        )

    def test_restart_overwrites_partial_build(self, spark, site, corrected):
        def build():
            runs.build_baseline(
                Delivery(spark, corrected), site.lake, site.warehouse, RUN_DATE
            )

        with pytest.raises(Stopped), stopping(
            lambda table: table is RAW_TABLES[EVENTS]
        ):
            build()
        build()
        site.assert_built_from(corrected)

    def test_missing_source_file_fails_before_any_write(self, spark, site, tmp_path):
        files_before = list_parquet_files(tmp_path)
        with pytest.raises(FileNotFoundError, match="raw_events.parquet"):
            runs.build_baseline(
                Delivery(spark, tmp_path), site.lake, site.warehouse, RUN_DATE
            )
        assert list_parquet_files(tmp_path) == files_before

    def test_marts_registered_with_relative_path_are_queryable(self, spark, baseline):
        jobs.register_marts(
            spark, warehouse_dir=relpath(baseline / "warehouse"), database="marts"
        )
        join_clause = (
            "marts.fact_transactions JOIN marts.dim_merchant USING (merchant_id)"
        )
        assert spark.sql(f"SELECT * FROM {join_clause}").count() == 6

    def test_warehouse_can_be_read_as_source(self, spark, baseline):
        warehouse_reader, source_reader = (
            Delivery(spark, baseline / name) for name in ("warehouse", "delivery")
        )
        assert_same_rows(
            warehouse_reader.read(TRANSACTIONS), source_reader.read(TRANSACTIONS)
        )
        (input_file,) = warehouse_reader.read(TRANSACTIONS, [RUN_DATE]).inputFiles()
        assert "load_date=2026-09-01" in input_file


class TestDailyRun:
    def test_rewrites_only_affected_partitions(self, spark, site, corrected):
        root = site.warehouse.root
        files_before = list_parquet_files(root.path)
        report_df = runs.run_day(
            Delivery(spark, corrected), site.lake, site.warehouse, RUN_DATE
        )
        site.assert_built_from(corrected)
        assert ("raw_transactions", 6, 5) in values(report_df)
        for table_name, expected_days in {
            "raw_transactions": {"2026-09-01"},
            "raw_customers": set(),
            "dim_merchant": set(),
            "fact_transactions": {"2026-09-01"},
            "mart_payment_monetization_daily": {"2026-07-01", "2026-09-01"},
            "mart_merchant_health": {"2026-07-01", "2026-08-20", "2026-09-01"},
            "mart_customer_payment_health": {"2026-09-01", "2026-09-10"},
        }.items():
            assert days_written_since(root / table_name, files_before) == expected_days

    def test_single_day_delivery_retains_events_past_midnight(
        self, spark, site, tmp_path
    ):
        batch_dir = write_source_tables(
            tmp_path / "batch",
            raw_events=[make_event("spilled", time=epoch_nanos("2026-09-02"))],
        )
        delivery = Delivery(spark, batch_dir)
        runs.run_day(delivery, site.lake, site.warehouse, RUN_DATE, whole_delivery=True)
        assert values(read_raw(site.warehouse, EVENTS), "event_id") == [("spilled",)]

    def test_incremental_validation_matches_full_validation_counts(
        self, spark, site, tmp_path, monkeypatch
    ):
        day = date(2026, 7, 1)
        timestamp_ns = epoch_nanos("2026-07-01")
        # The day's new batch drops a refunded payment and duplicates IDs from two other days.
        payments = [
            p
            for p in FIRST_DELIVERY["raw_transactions"]
            if p["transaction_id"] != "july"
        ]
        changed_tables = {
            **FIRST_DELIVERY,
            "raw_transactions": [
                *payments,
                failure("later", timestamp_ns, merchant_id="unknown"),
            ],
            "raw_refunds": [
                make_refund("r1", "july"),
                make_refund("r1", "june", timestamp_ns, amount_minor=-1),
            ],
            "raw_disputes": [
                make_dispute("d1", None, timestamp_ns),
                make_dispute("d2", "unknown", timestamp_ns),
            ],
        }
        monkeypatch.delattr(findings, "find_violations")
        for name, tables in (("changed", changed_tables), ("restored", FIRST_DELIVERY)):
            source_dir = write_source_tables(tmp_path / name, **tables)
            runs.run_day(Delivery(spark, source_dir), site.lake, site.warehouse, day)
            site.assert_built_from(source_dir)
        loading.load_day(site.lake, site.warehouse, day)
        assert not site.warehouse.is_unchanged()

    @pytest.mark.parametrize(
        "table", [RAW_TABLES[EVENTS], MERCHANT_HEALTH], ids=["load", "marts"]
    )
    def test_restart_completes_interrupted_run(self, spark, site, corrected, table):
        def run():
            runs.run_day(
                Delivery(spark, corrected), site.lake, site.warehouse, RUN_DATE
            )

        with pytest.raises(Stopped), stopping(
            lambda written_table: written_table is table
        ):
            run()
        run()
        site.assert_built_from(corrected)


def test_backfill_overwrites_date_range_and_clears_partitions_without_batch(
    site, tmp_path
):
    batch = [payment("t5", epoch_nanos("2026-09-05"))]
    site.land(date(2026, 9, 5), raw_transactions=batch)
    report_df = runs.backfill(site.lake, site.warehouse, RUN_DATE, date(2026, 9, 5))
    site.assert_built_from(
        write_source_tables(
            tmp_path, **ACCOUNTS, raw_transactions=OTHER_DAY_PAYMENTS + batch
        )
    )
    in_range_df = report_df.where("in_range AND table_name = 'raw_transactions'")
    counts = [
        row[1:] for row in values(in_range_df, "load_date", "rows_before", "rows_after")
    ]
    assert counts == [(2, 0), (0, 0), (0, 0), (0, 0), (0, 1)]


def test_full_and_daily_loads_preserve_undeclared_columns(spark, site, tmp_path):
    def write_delivery(name, note):
        source_dir = write_source_tables(tmp_path / name, **ACCOUNTS)
        table = to_arrow_table("raw_transactions", [payment("t1")]).append_column(
            "x.note", [[note]]
        )
        pq.write_table(table, f"{source_dir}/raw_transactions.parquet/part-0.parquet")
        return source_dir

    def read_notes():
        return [
            row[-1]
            for row in read_raw(site.warehouse, TRANSACTIONS, [RUN_DATE]).collect()
        ]

    runs.run_day(
        Delivery(spark, write_delivery("daily", 1)), site.lake, site.warehouse, RUN_DATE
    )
    assert read_notes() == [1]
    report_df = jobs.raw_full_load(
        spark, write_delivery("full", 2), warehouse_dir=site.warehouse.root.path
    )
    assert ("raw_transactions", 26) in values(report_df, "table_name", "column_count")
    assert read_notes() == [2]


class TestDailyLoad:
    @pytest.fixture
    def site(self, spark, warehouse) -> WarehouseHarness:
        return WarehouseHarness(Lake(spark), warehouse)

    def load(self, site, day=RUN_DATE):
        report_df = loading.load_day(site.lake, site.warehouse, day)
        return {name: tuple(counts) for name, *counts in values(report_df)}

    def test_creates_overwrites_and_clears_partition(self, site):
        site.land(RUN_DATE, raw_transactions=[payment("t1"), payment("t2")])
        assert run_with_restarts(lambda: self.load(site)) > 1
        assert self.load(site)["raw_transactions"] == (2, 2, 2, 2)
        site.land(RUN_DATE)
        assert self.load(site)["raw_transactions"] == (2, 2, 0, 0)

    def test_event_past_midnight_stays_in_its_batch_partition(self, site):
        next_day = date(2026, 9, 2)
        site.land(
            RUN_DATE,
            raw_events=[make_event("spilled", time=epoch_nanos("2026-09-02 00:00:01"))],
        )
        site.land(
            next_day,
            raw_events=[make_event("own", time=epoch_nanos("2026-09-02 10:00"))],
        )
        for day in (RUN_DATE, next_day, RUN_DATE):
            self.load(site, day)
        events_df = read_raw(site.warehouse, EVENTS)
        assert values(events_df, "event_id") == [("own",), ("spilled",)]

    def test_missing_batch_raises(self, site):
        with pytest.raises(FileNotFoundError, match="raw/events/2026/09/01"):
            self.load(site)

    def test_incomplete_batch_does_not_clear_existing_partition(self, site):
        site.land(RUN_DATE, raw_transactions=[payment("t1")])
        self.load(site)
        incomplete_harness = WarehouseHarness(Lake(site.lake.spark), site.warehouse)
        for source in DAILY_SOURCES:
            Path(
                incomplete_harness.lake.root / f"raw/{source.dataset}/2026/09/01"
            ).mkdir(parents=True)
        with pytest.raises(FileNotFoundError):
            self.load(incomplete_harness)
        with pytest.raises(UnfinishedBatchError):
            runs.backfill(incomplete_harness.lake, site.warehouse, RUN_DATE, RUN_DATE)
        assert read_raw(site.warehouse, TRANSACTIONS).count() == 1

    def test_payment_outside_batch_date_raises(self, site):
        site.land(
            RUN_DATE, raw_transactions=[payment("stray", epoch_nanos("2026-08-01"))]
        )
        with pytest.raises(
            Exception, match="payment stray is in the batch of another day"
        ):
            self.load(site)


class TestLookupLoad:
    @pytest.fixture
    def load(self, warehouse, tmp_path):
        def load_lines(*lines):
            path = tmp_path / "lookup.csv"
            path.write_text("\n".join([",".join(FAILURE_REASONS.columns), *lines]))
            return values(
                loading.load_failure_lookup(warehouse, path), "failure_code", "is_valid"
            )

        return load_lines

    def test_loads_and_flags_invalid_rows(self, load):
        load("old,soft_decline,high,wait,")
        lines = [
            "a,soft_decline,low,wait,",
            "b,Soft_Decline,low,wait,",
            "c,hard_decline,no,stop,",
        ]
        assert load(*lines) == [("a", True), ("b", False), ("c", False)]

    @pytest.mark.parametrize(
        "line, fault",
        [
            ("a,x,y,z,", "unique on failure_code"),
            ("b,x,y,,", "not_null on recovery_action"),
        ],
    )
    def test_constraint_violation_preserves_existing_lookup(
        self, warehouse, load, line, fault
    ):
        load("old,soft_decline,high,wait,")
        with pytest.raises(ValueError, match=fault):
            load("a,x,y,z,", line)
        assert values(read_raw(warehouse, FAILURE_REASONS), "failure_code") == [
            ("old",)
        ]


def test_strict_build_stops_on_invalid_data_and_resumes_from_failed_layer(
    spark, site, tmp_path
):
    def build(data_dir, **options):
        root = site.warehouse.root.path
        report_df = jobs.strict_build(spark, data_dir, warehouse_dir=root, **options)
        return {layer: tuple(outcome) for layer, *outcome in values(report_df)}

    sources = {**ACCOUNTS, "raw_transactions": [failure("t1")]}
    mart_files_before = list_parquet_files(site.warehouse.root / MERCHANT_HEALTH.name)
    empty_lookup_dir = write_source_tables(
        tmp_path / "faulty", **sources, failure_reasons=[]
    )
    assert build(empty_lookup_dir) == {
        "staging": ("passed", 33, 0, 0),
        "intermediate": ("failed", 18, 2, 2),
        "mart": ("skipped", 0, 0, 0),
    }
    assert build(empty_lookup_dir, start_at="mart")["mart"] == ("skipped", 0, 0, 0)
    assert (
        list_parquet_files(site.warehouse.root / MERCHANT_HEALTH.name)
        == mart_files_before
    )

    repaired_dir = write_source_tables(tmp_path / "repaired", **sources)
    assert build(repaired_dir, start_at="intermediate")["mart"] == ("passed", 36, 0, 0)
    assert_matches_sql(
        site.warehouse.read(MERCHANT_HEALTH), MERCHANT_HEALTH.name, repaired_dir
    )
