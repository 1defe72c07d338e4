"""Tests that every job with a SQL specification returns the same result as that query."""

import pytest

from landfall.jobs import all_jobs, loading, publishing, get_specification_sql
from tests.support import assert_same_table, query

MODEL_FIT_JOB = "predict_run_time"
EXACT_MATCH_JOBS = [
    name for name in all_jobs() if get_specification_sql(name) and name != MODEL_FIT_JOB
]


@pytest.mark.parametrize("name", EXACT_MATCH_JOBS)
def test_job_matches_sql_specification(spark, folder, name):
    assert_same_table(
        all_jobs()[name](spark, folder), query(folder, get_specification_sql(name))
    )


def test_predicted_run_times_match_least_squares_fit(spark, folder):
    actual = {
        row.run_id: row.asDict()
        for row in all_jobs()[MODEL_FIT_JOB](spark, folder).collect()
    }
    expected = query(folder, get_specification_sql(MODEL_FIT_JOB)).to_pylist()
    assert len(actual) == len(expected)
    for row in expected:
        assert actual[row["run_id"]] == {
            **row,
            "predicted_seconds": pytest.approx(row["predicted_seconds"]),
        }


def test_load_manifest_row_counts_match_source(spark, folder):
    manifest = sorted(loading.load_source(spark, folder).collect())
    assert [entry[:4] for entry in manifest] == [
        (
            position,
            name,
            f"agent_{loading.SHOP_RUN_ID}_{name}",
            query(folder, f"FROM {name}").num_rows,
        )
        for position, name in enumerate(["purchases", "customers"])
    ]
    assert all(entry.size_bytes > 0 for entry in manifest)


def test_month_partitions_contain_all_purchases(spark, folder):
    partition_stats_df = publishing.parquet_sink(spark, folder)
    assert partition_stats_df.filter("file_count < 1 OR size_bytes < 1").isEmpty()
    assert_same_table(
        partition_stats_df.drop("file_count", "size_bytes"),
        query(folder, get_specification_sql("purchases_by_month")),
    )
