"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from landfall import RunSummary
from landfall.cli import main
from landfall.functions.run_ids import new_run_id


@pytest.fixture
def run_command(spark, capsys):
    def run(*args, exit_code=0):
        assert main(args) == exit_code
        return capsys.readouterr().out

    return run


def test_demo_prints_preview_and_summary(run_command, root):
    output = run_command("demo", root, "--size", "1")
    assert output.startswith(
        "=== preview ===\n[customers]\nid\tname\tcity\n1\tImani\tMombasa\n"
    )
    assert (
        "\n\n[purchases]\nid\tcustomer_id\tinventory_id\tquantity\tdate\n1\t1\t1\t4\t2018-10-14\n\n"
        in output
    )
    assert RunSummary.parse(output).tables == ["purchases", "customers"]


def test_failed_load_can_be_resumed_queried_and_verified(
    spark, run_command, tmp_path, root
):
    run_id = new_run_id()
    upload_path = str(tmp_path / "upload")
    table_args = ("--table", f"t={upload_path}")
    assert run_command("load", root, *table_args, "--run-id", run_id, exit_code=1) == ""

    spark.range(5).write.parquet(upload_path)
    assert RunSummary.parse(
        run_command("resume", root, run_id, *table_args)
    ).tables == ["t"]
    assert (
        run_command("preview", root, run_id, "--limit", "0")
        == "=== preview ===\n[t]\nid\n\n"
    )
    count_sql = "SELECT count(*) AS n FROM t WHERE id >= :low"
    assert run_command("sql", root, run_id, count_sql, "--param", "low=3") == "n\n2\n"
    assert run_command("sql", root, run_id, "SELECT misspelt FROM t", exit_code=1) == ""
    assert run_command("verify", root, run_id, *table_args).endswith("\tok\n")

    spark.range(1).write.mode("append").parquet(upload_path)
    assert run_command("verify", root, run_id, *table_args, exit_code=1).endswith(
        "\tmismatch\n"
    )


def test_load_accepts_source_function_reference(run_command, root):
    output = run_command(
        "load", root, "--source", "landfall:demo_source", "--publish", "customers"
    )
    assert RunSummary.parse(output).tables == ["customers"]


def test_jobs_are_listed_and_can_write_full_output(
    spark, run_command, awkward_folder, root
):
    assert "value_rules_check" in run_command("jobs")
    run_command("job", "value_rules_check", awkward_folder, "--output", root)
    assert spark.read.parquet(root).count() == 6


def test_job_accepts_only_declared_parameters(run_command, awkward_folder, root):
    merge_args = (
        "job",
        "merge_customers",
        awkward_folder,
        "--limit",
        "1000",
        "--param",
    )
    first_output, second_output = (
        run_command(*merge_args, f"root={root}") for _ in range(2)
    )
    assert sorted(first_output.splitlines()) == sorted(second_output.splitlines())
    assert len(list(Path(root).glob("rows/versions/*.json"))) == 2
    assert run_command(*merge_args, "weeks=3", exit_code=1) == ""
