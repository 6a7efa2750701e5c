from pathlib import Path

import pytest

from tallyhouse import cli
from tests.support.rows import epoch_nanos, write_source_tables, payment, values


@pytest.fixture
def sources(spark, tmp_path):
    payments = [payment("t1"), payment("t2", epoch_nanos("2026-09-05"))]
    return write_source_tables(tmp_path / "sources", raw_transactions=payments)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert [name for name in cli.JOBS if name not in help_text] == []


def test_documented_jobs_match_registered_jobs():
    lines = (Path(__file__).parents[1] / "docs/jobs.md").read_text().splitlines()
    assert [line.split("`")[1] for line in lines if line.startswith("| `")] == list(
        cli.JOBS
    )


def test_passes_options_to_job_and_writes_output(spark, sources, tmp_path):
    output_dir = str(tmp_path / "result")
    exit_code = cli.main(
        [
            "refundable_payments",
            sources,
            "--run-date=2026-09-02",
            "--output",
            output_dir,
        ]
    )
    assert exit_code == 0
    assert values(spark.read.parquet(output_dir), "transaction_id") == [("t1",)]


def test_warehouse_job_requires_lake_and_warehouse_dirs(sources, capsys):
    with pytest.raises(SystemExit):
        cli.main(["daily_run", sources, "--run-date=2026-09-01"])
    assert "required: --lake-dir, --warehouse-dir" in capsys.readouterr().err


def test_exit_code_reports_failed_checks(sources, awkward_dir, capsys):
    assert cli.main(["raw_layer_checks", sources]) == 0
    assert "accepted_values" in capsys.readouterr().out
    assert cli.main(["raw_layer_checks", awkward_dir]) == cli.EXIT_CHECKS_FAILED
