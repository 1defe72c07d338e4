"""Tests for run reports, using hand-computed expected results for a log of five runs."""

import datetime

import pytest

from landfall.jobs import operations
from landfall.operators.run_times import fit_run_times, predict_run_times
from landfall.session import create_small_dataframe
from tests.awkward_tables import write_tables
from tests.support import assert_same_rows

FIRST = datetime.datetime(2025, 1, 1, 10)
SECOND = datetime.datetime(2025, 3, 1, 10)
NARROW = [("id", "int"), ("note", "text")]
WIDE = [("id", "bigint"), ("city", "text")]

RUNS = [
    ("r1", "w", "local", FIRST, 0, 'loading\n{"tables": ["a", "b"]}\n'),
    ("r2", "w", "local", SECOND, 0, '{"sandbox_id": "ns", "tables": ["a", "c"]}'),
    ("r3", "w", "remote", FIRST, 1, "boom"),
    ("r4", "w", "remote", None, None, None),
    ("r5", "v", "local", FIRST, 0, '{"tables": ["a"]}\ndone'),
]
MANIFESTS = [
    ("r1", 0, "a", "l1a", "/1/a", 10, 100, FIRST, NARROW),
    ("r1", 0, "a", "l1a", "/1/a", 10, 100, FIRST, NARROW),
    ("r1", 1, "b", "l1b", "/1/b", 1, 5, FIRST, NARROW),
    ("r2", 0, "a", "l2a", "/2/a", 12, 130, SECOND, WIDE),
    ("r3", 0, "a", "l3a", "/3/a", 7, 70, FIRST, NARROW),
]


@pytest.fixture(scope="module")
def log(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("log"), {"load_runs": RUNS, "load_manifests": MANIFESTS}
    )


def test_run_status_is_derived_from_exit_code_and_last_output_line(spark, log):
    assert_same_rows(
        operations.run_outcomes(spark, log).select(
            "run_id", "status", "table_count", "sandbox_id"
        ),
        [
            ("r1", "ok", 2, None),
            ("r2", "ok", 2, "ns"),
            ("r3", "failed", None, None),
            ("r4", "unfinished", None, None),
            ("r5", "no_summary", None, None),
        ],
    )


def test_summary_reconcile_detects_table_missing_from_manifest(spark, log):
    assert_same_rows(
        operations.summary_reconcile(spark, log), [("r2", 1, "c", None, "not_recorded")]
    )


def test_only_failed_run_is_reported_as_partial_and_expired(spark, log):
    assert_same_rows(
        operations.partial_loads(spark, log), [("r3", "w", "failed", 1, 1, "a", 7, 70)]
    )
    assert_same_rows(operations.expired_runs(spark, log), [("r3", "w", FIRST, 1, 70)])


def test_latest_datasets_returns_latest_successful_run_per_table(spark, log):
    latest_df = operations.latest_datasets(spark, log).select(
        "workspace_id", "table_name", "run_id", "location"
    )
    assert_same_rows(latest_df, [("w", "a", "r2", "/2/a"), ("w", "b", "r1", "/1/b")])


def test_equal_sized_runs_predict_mean_duration_regardless_of_partitioning(spark):
    training_df = spark.range(0, 196, numPartitions=4).selectExpr(
        "'local' AS runtime",
        "1000014L + id div 1000 AS total_bytes",
        "double(28 + id % 7 + id div 49) AS actual_seconds",
    )
    loads_df = create_small_dataframe(
        spark, [("local", 1_000_514)], "runtime string, total_bytes bigint"
    )
    assert predict_run_times(
        fit_run_times(training_df), loads_df
    ).first().predicted_seconds == pytest.approx(32.5)
