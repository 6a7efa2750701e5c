from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from tallyhouse.operators import graphs
from tallyhouse.plans.loading import land_daily_tables
from tallyhouse.session import run_concurrently
from tallyhouse.sources import layout, scratch
from tallyhouse.sources.delivery import Delivery, read_failure_lookup
from tallyhouse.sources.files import Folder
from tallyhouse.sources.lake import Lake, UnfinishedBatchError
from tallyhouse.sources.schemas import (
    BATCH_DATE,
    DISPUTES,
    EVENTS,
    FAILURE_REASONS,
    REFUNDS,
)
from tallyhouse.sources.warehouse import MissingTableError, Table
from tests.support.comparing import assert_same_rows
from tests.support.folders import list_parquet_files, read_in_file_order
from tests.support.rows import (
    NOON,
    to_arrow_table,
    epoch_nanos,
    write_source_tables,
    make_refund,
    values,
)
from tests.support.sessions import LARGE_DATA_SETTINGS, get_physical_plan, settings
from tests.support.stops import (
    Stopped,
    inject_task_failure,
    run_with_restarts,
    stopping,
)

ONE = date(2026, 9, 1)
TWO = date(2026, 9, 2)
THREE = date(2026, 9, 3)
CSV_HEADER = (
    "failure_code,failure_category,failure_recoverability,recovery_action,notes\n"
)


class TestDelivery:
    def test_error_lists_all_missing_tables(self, spark, tmp_path):
        with pytest.raises(
            FileNotFoundError, match="raw_refunds.parquet.*raw_disputes.parquet"
        ):
            Delivery(spark, tmp_path).require([REFUNDS, DISPUTES])

    @pytest.mark.parametrize("unit, zone", [("ns", None), ("us", None), ("ms", "UTC")])
    def test_timestamps_are_converted_to_nanoseconds(self, spark, tmp_path, unit, zone):
        table = to_arrow_table("raw_refunds", [make_refund("r1", "t1")])
        timestamp_col = (
            table["refund_created_at"]
            .cast(pa.timestamp("ns"))
            .cast(pa.timestamp(unit, zone))
        )
        table = table.drop_columns("refund_created_at").append_column(
            "refund_created_at", timestamp_col
        )
        pq.write_table(table, tmp_path / "refunds.parquet")
        conformed_df = Delivery(spark, tmp_path).read_conformed(REFUNDS)
        assert conformed_df.columns == list(REFUNDS.columns)
        assert values(conformed_df, "refund_created_at") == [(NOON,)]

    def test_reads_mixed_timestamp_types_across_files(self, spark, tmp_path):
        table = to_arrow_table("raw_refunds", [make_refund("r1", "t1")])
        timestamp_col = table["refund_created_at"].cast(pa.timestamp("ns"))

        def write_part_file(name, data_type):
            cast_table = table.set_column(
                2, "refund_created_at", timestamp_col.cast(data_type)
            )
            pq.write_table(cast_table, tmp_path / f"raw_refunds/{name}.parquet")

        (tmp_path / "raw_refunds").mkdir()
        for index, data_type in enumerate(
            [pa.int64(), pa.timestamp("us"), pa.date32()]
        ):
            write_part_file(index, data_type)
        timestamps = values(
            Delivery(spark, tmp_path).read(REFUNDS), "refund_created_at"
        )
        assert timestamps == [(epoch_nanos("2026-09-01"),), (NOON,), (NOON,)]
        write_part_file("text", pa.string())
        with pytest.raises(TypeError, match="refund_created_at has type string"):
            Delivery(spark, tmp_path).read(REFUNDS)

    def test_pushes_down_one_predicate_per_contiguous_date_range(
        self, spark, empty_dir
    ):
        df = Delivery(spark, empty_dir).read(REFUNDS, [date(2024, 12, 31), ONE, TWO])
        assert get_physical_plan(df).count("GreaterThanOrEqual(refund_created_at") == 2

    def test_missing_column_error_lists_available_columns(self, spark, tmp_path):
        table = to_arrow_table("raw_refunds", []).drop_columns("currency")
        pq.write_table(table, tmp_path / "raw_refunds.parquet")
        with pytest.raises(
            ValueError, match=r"\['currency'\]; available columns: \['refund_id'"
        ):
            Delivery(spark, tmp_path).read_conformed(REFUNDS)

    def test_date_filter_is_pushed_down_with_nanosecond_precision(
        self, spark, tmp_path
    ):
        timestamps = [
            epoch_nanos("2026-09-02", -1),
            epoch_nanos("2026-09-02"),
            epoch_nanos("2026-09-03", -1),
            epoch_nanos("2026-09-03"),
        ]
        write_source_tables(
            tmp_path,
            raw_refunds=[
                make_refund(f"r{i}", "t1", ts) for i, ts in enumerate(timestamps)
            ],
        )
        df = Delivery(spark, tmp_path).read(REFUNDS, [TWO])
        assert values(df, "refund_id") == [("r1",), ("r2",)]
        assert "GreaterThanOrEqual(refund_created_at" in get_physical_plan(df)

    def test_csv_lookup_preserves_whitespace_and_special_characters(
        self, spark, tmp_path
    ):
        lines = 'a,x,y,z," 1, ""2"" \\ é\nline "\nb,x,y,z,""\nc,x,y,z,\n'
        (tmp_path / "failure_reasons.csv").write_text(
            CSV_HEADER + lines, encoding="utf-8"
        )
        assert values(
            Delivery(spark, tmp_path).read(FAILURE_REASONS), "failure_code", "notes"
        ) == [
            ("a", ' 1, "2" \\ é\nline '),
            ("b", None),
            ("c", None),
        ]

    @pytest.mark.parametrize(
        "text", [CSV_HEADER + "a,x,y,z,one,more\n", "a,b,c,d,e\n1,2,3,4,5\n"]
    )
    def test_malformed_csv_raises(self, spark, tmp_path, text):
        (tmp_path / "lookup.csv").write_text(text)
        with pytest.raises(Py4JJavaError):
            read_failure_lookup(spark, tmp_path / "lookup.csv").collect()


class TestLake:
    def test_landed_partitions_match_source_rows(self, spark, tmp_path, awkward_dir):
        lake = Lake(spark, tmp_path)
        delivery = Delivery(spark, awkward_dir)
        with settings(spark, LARGE_DATA_SETTINGS):
            days_by_source = land_daily_tables(delivery, lake)
        for source, days in days_by_source.items():
            assert_same_rows(
                lake.read(source, days).drop(BATCH_DATE), delivery.read(source)
            )
        assert [path.name for path in tmp_path.iterdir()] == ["raw"]

    @pytest.mark.parametrize("landings", [1, 2])
    def test_events_are_sorted_across_files(
        self, spark, tmp_path, awkward_dir, landings
    ):
        events_df = Delivery(spark, awkward_dir).read(EVENTS, [ONE])
        with settings(spark, LARGE_DATA_SETTINGS):
            for _ in range(landings):
                Lake(spark, tmp_path).land_by_day(EVENTS, events_df)
        partition_dir = tmp_path / "raw/events/2026/09/01"
        assert len(list_parquet_files(partition_dir)) > 1
        sort_columns = ("event_created_at", "event_id")
        assert read_in_file_order(partition_dir, *sort_columns) == values(
            events_df, *sort_columns
        )

    def test_reingesting_day_overwrites_only_its_partition(self, spark, tmp_path):
        def land_refunds(*refunds):
            lake.land_by_day(
                REFUNDS, spark.createDataFrame(to_arrow_table("raw_refunds", refunds))
            )

        lake = Lake(spark, tmp_path)
        land_refunds(
            make_refund("r1", "t1"), make_refund("r2", "t1", epoch_nanos("2026-09-02"))
        )
        unaffected_files = list_parquet_files(tmp_path / "raw/refunds/2026/09/02")
        land_refunds(make_refund("r3", "t1"))
        refunds_df = lake.read(REFUNDS, [ONE, TWO, THREE])
        assert values(refunds_df, BATCH_DATE, "refund_id") == [(ONE, "r3"), (TWO, "r2")]
        assert (
            list_parquet_files(tmp_path / "raw/refunds/2026/09/02") == unaffected_files
        )
        assert len(lake.read(REFUNDS, [TWO]).inputFiles()) == len(unaffected_files)
        with pytest.raises(FileNotFoundError, match="raw/refunds/2026/09/03"):
            lake.require([REFUNDS], THREE)

    def test_failed_write_preserves_existing_batch(self, spark, tmp_path):
        lake = Lake(spark, tmp_path)
        table = to_arrow_table("raw_refunds", [make_refund("r1", "t1")])
        lake.land(REFUNDS, ONE, spark.createDataFrame(table))
        files_before = list_parquet_files(tmp_path)
        with pytest.raises(Exception, match="midway"):
            lake.land(REFUNDS, ONE, inject_task_failure(spark.createDataFrame(table)))
        assert list_parquet_files(tmp_path / "raw") == files_before
        assert values(lake.read(REFUNDS, [ONE]), "refund_id") == [("r1",)]

    def test_distinguishes_incomplete_batch_from_missing_batch(
        self, spark, tmp_path, monkeypatch
    ):
        def move_with_crash_on_commit(folder, source, target):
            if target.startswith("raw"):
                raise Stopped
            original_move(folder, source, target)

        lake = Lake(spark, tmp_path)
        original_move = Folder.move
        df = spark.createDataFrame(to_arrow_table("raw_refunds", []))
        lake.land(REFUNDS, ONE, df)
        monkeypatch.setattr(Folder, "move", move_with_crash_on_commit)
        with pytest.raises(Stopped):
            lake.land(REFUNDS, ONE, df)
        (tmp_path / "raw/refunds/2026/09/02").mkdir()
        assert len(lake.missing([REFUNDS], [ONE, TWO, THREE])) == 3
        with pytest.raises(
            UnfinishedBatchError, match="09/01', 'raw/refunds/2026/09/02']"
        ):
            lake.require_finished([REFUNDS], [ONE, TWO, THREE])


class TestWarehouse:
    NOTES = Table(
        "notes", "The team's notes.", "day", column_descriptions={"note": "What's up."}
    )

    @pytest.fixture
    def notes(self, spark, warehouse):
        def make_notes_df(*rows):
            return spark.createDataFrame(list(rows), "day date, note string")

        warehouse.replace(
            self.NOTES, make_notes_df((ONE, "a"), (TWO, "b"), (THREE, "c"))
        )
        return make_notes_df

    def test_missing_table_error_includes_table_name(self, warehouse):
        with pytest.raises(MissingTableError, match="notes"):
            warehouse.read(self.NOTES)

    def test_full_overwrite_drops_stale_partitions_in_dynamic_mode(
        self, spark, warehouse, notes
    ):
        with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
            assert values(warehouse.publish(self.NOTES, notes((TWO, "x")))) == [
                (TWO, "x")
            ]
            assert values(warehouse.publish(self.NOTES, notes())) == []

    def test_read_prunes_partitions_by_date(self, warehouse, notes):
        (input_file,) = warehouse.read(self.NOTES, [TWO, date(2030, 1, 1)]).inputFiles()
        assert "day=2026-09-02" in input_file

    def test_partition_overwrite_clears_days_without_rows_and_preserves_others(
        self, warehouse, notes
    ):
        unaffected_files = list_parquet_files(
            warehouse.location(self.NOTES) + "/day=2026-09-03"
        )
        warehouse.replace_days(self.NOTES, notes((ONE, "x")), [ONE, TWO])
        assert values(warehouse.read(self.NOTES)) == [(ONE, "x"), (THREE, "c")]
        assert (
            list_parquet_files(warehouse.location(self.NOTES) + "/day=2026-09-03")
            == unaffected_files
        )

    def test_partition_overwrite_rejects_subpartitioned_table(self, warehouse, notes):
        with pytest.raises(ValueError, match="only be appended to"):
            warehouse.replace_days(
                replace(self.NOTES, split_by=("note",)), notes(), [ONE]
            )

    def test_failed_partition_overwrite_preserves_existing_rows(self, warehouse, notes):
        failing_df = notes((ONE, "x")).withColumn(
            "note", F.raise_error("broken").cast("string")
        )
        with pytest.raises(Exception, match="broken"):
            warehouse.replace_days(self.NOTES, failing_df, [ONE, TWO])
        assert values(warehouse.read(self.NOTES), "note") == [("a",), ("b",), ("c",)]

    def test_rewrite_applies_exactly_once_across_restarts(self, warehouse, notes):
        def shift_dates_forward():
            if warehouse.finish_rewrite(self.NOTES) != "moved":
                shifted_df = warehouse.read(self.NOTES, [ONE, TWO]).withColumn(
                    "day", F.col("day") + 1
                )
                warehouse.rewrite_days(
                    self.NOTES, shifted_df, [ONE, TWO, THREE], "moved"
                )

        assert run_with_restarts(shift_dates_forward) > 1
        assert values(warehouse.read(self.NOTES)) == [(TWO, "a"), (THREE, "b")]

    def test_failed_or_interrupted_overwrite_preserves_existing_table(
        self, warehouse, notes
    ):
        metadata_before = warehouse.describe(self.NOTES)
        files_before = list_parquet_files(warehouse.root.path)
        failing_spec = replace(
            self.NOTES, layout=lambda df, *_: inject_task_failure(df)
        )
        with pytest.raises(Exception, match="midway"):
            warehouse.replace(
                failing_spec, notes((ONE, "x")).withColumn("more", F.lit(1))
            )
        crash_flags = iter([False, True])
        with pytest.raises(Stopped), stopping(lambda table: next(crash_flags)):
            warehouse.replace(self.NOTES, notes((ONE, "x")))
        assert warehouse.describe(self.NOTES) == metadata_before
        assert values(warehouse.read(self.NOTES), "note") == [("a",), ("b",), ("c",)]

        snapshot_df = warehouse.read(self.NOTES)
        assert values(warehouse.publish(self.NOTES, notes((TWO, "y")))) == [(TWO, "y")]
        assert (
            snapshot_df.count() == 3
            and len(list_parquet_files(warehouse.root.path) - files_before) == 1
        )

    def test_recounts_only_rewritten_partitions(self, warehouse, notes):
        assert warehouse.day_counts(self.NOTES) == {ONE: 1, TWO: 1, THREE: 1}
        warehouse.rewrite_days(self.NOTES, notes((ONE, "x"), (ONE, "y")), [ONE, TWO])
        (unaffected_file,) = list_parquet_files(
            warehouse.location(self.NOTES) + "/day=2026-09-03"
        )
        unaffected_file.write_text(
            "corrupted for the test, so that opening it would fail"
        )
        assert warehouse.day_counts(self.NOTES) == {ONE: 2, THREE: 1}

    def test_new_column_is_null_in_other_partitions_and_rejects_type_change(
        self, warehouse, notes
    ):
        warehouse.replace_days(
            self.NOTES, notes((ONE, "x")).withColumn("n", F.lit(1)), [ONE]
        )
        assert values(warehouse.read(self.NOTES), "n") == [(None,), (None,), (1,)]
        with pytest.raises(TypeError, match="notes.n is stored as int"):
            warehouse.append(self.NOTES, notes().withColumn("n", F.lit("one")))

    def test_descriptions_are_persisted_and_registered_in_catalog(
        self, spark, warehouse, notes
    ):
        assert warehouse.describe(self.NOTES)["description"] == "The team's notes."
        parquet_field = spark.read.parquet(warehouse.location(self.NOTES)).schema[
            "note"
        ]
        assert parquet_field.metadata == {"comment": "What's up."}

        warehouse.register(self.NOTES, "office")
        warehouse.append(self.NOTES, notes((date(2026, 9, 4), "d")))
        warehouse.register(self.NOTES, "office")
        assert spark.catalog.getTable("office.notes").description == "The team's notes."
        assert spark.catalog.listColumns("office.notes")[0].description == "What's up."
        assert spark.table("office.notes").count() == 4
        warehouse.replace(self.NOTES, notes((ONE, "x")))
        assert values(spark.table("office.notes"), "note") == [("x",)]

    def test_large_partition_is_written_by_multiple_tasks(self, spark, warehouse):
        day_col = F.date_add(F.lit(ONE), (F.col("id") < 10).cast("int")).alias("day")
        skewed_df = spark.range(20_000).select(
            day_col, F.sha1(F.col("id").cast("string")).alias("note")
        )
        with settings(
            spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}
        ):
            warehouse.replace(
                Table("notes", "Many notes.", "day", layout=layout.by_size), skewed_df
            )
        assert (
            len(list_parquet_files(warehouse.location(self.NOTES) + "/day=2026-09-01"))
            > 2
        )
        assert (
            len(list_parquet_files(warehouse.location(self.NOTES) + "/day=2026-09-02"))
            == 1
        )


class TestScratch:
    def test_materialize_writes_to_shared_checkpoint_dir(self, spark, tmp_path):
        with settings(
            spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
        ):
            with settings(spark, {scratch.CHECKPOINT_SETTING: str(tmp_path)}):
                df = scratch.materialize(spark.range(3))
        assert values(df) == [(0,), (1,), (2,)]
        assert all(file.startswith(Path(tmp_path).as_uri()) for file in df.inputFiles())

    def test_falls_back_to_sql_warehouse_without_checkpoint_dir(
        self, spark, monkeypatch
    ):
        monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "a.setting.that.is.unset")
        monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
        assert scratch.create_scratch_dir(spark).startswith(
            spark.conf.get("spark.sql.warehouse.dir")
        )

    def test_graph_jobs_clean_up_intermediate_checkpoints(self, spark):
        checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_SETTING))
        edges_df = scratch.materialize(
            spark.range(40).selectExpr("id a", "id + 1 b", "1.0D weight")
        )
        checkpoints_before = set(checkpoint_dir.iterdir())
        assert (
            graphs.connected_components(edges_df).select("label").distinct().count()
            == 1
        )
        graphs.personalized_page_rank(edges_df, spark.range(1).toDF("node"), 11, 0.85)
        assert len(set(checkpoint_dir.iterdir()) - checkpoints_before) == 2

    def test_cluster_requires_shared_checkpoint_dir(self, spark, monkeypatch):
        monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "a.setting.that.is.unset")
        monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
        monkeypatch.setattr(spark.sparkContext, "master", "yarn")
        with pytest.raises(RuntimeError, match="all executors can reach"):
            scratch.create_scratch_dir(spark)


def test_run_concurrently_preserves_order_and_finishes_all_jobs_before_raising(spark):
    assert run_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: results.append(12 // n), range(13))
    assert len(results) == 12
