"""Physical plan checks for performance problems that small inputs wouldn't reveal."""

import re

import pytest

from landfall.jobs import all_jobs
from landfall.jobs.tables import read_table
from landfall.sources.json_records import filter_valid_records
from landfall.sources.json_schema import compute_path_stats
from landfall.storage import scratch
from tests.support import get_physical_plan, settings

EXPECTED_SHUFFLE_COUNTS = {
    "cell_text": 0,
    "seeded_date_offset": 0,
    "run_outcomes": 0,
    "preview_table": 0,
    "expand_json_column": 0,
    "key_check_composite": 1,
    "value_rules_check": 1,
    "verify_by_fingerprint": 1,
    "verify_load": 1,
    "verify_json_load": 2,
    "locate_mismatches": 3,
    "changes_per_run": 3,
}


@pytest.fixture
def plan_of(spark, awkward_folder):
    """Yield a function that returns a job's physical plan with automatic broadcast joins disabled."""
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        },
    ):
        yield lambda name: get_physical_plan(all_jobs()[name](spark, awkward_folder))


@pytest.mark.parametrize("name", EXPECTED_SHUFFLE_COUNTS)
def test_jobs_have_expected_shuffle_count(plan_of, name):
    assert plan_of(name).count("Exchange") == EXPECTED_SHUFFLE_COUNTS[name]


@pytest.mark.parametrize(
    "name",
    [
        "diff_by_key",
        "expired_runs",
        "infer_nested_schema",
        "infer_schema",
        "key_check",
        "key_check_declared",
        "key_gaps",
        "orphan_report",
        "summary_reconcile",
        "verify_json_load",
    ],
)
def test_large_tables_avoid_broadcasts_cross_joins_and_python_udfs(plan_of, name):
    assert not re.search("Broadcast|Cartesian|Python|Arrow", plan_of(name))


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    assert "ReadSchema: struct<l_orderkey:bigint,l_linenumber:int>" in plan_of(
        "key_check_composite"
    )
    plan = plan_of("latest_datasets")
    assert "EqualTo(exit_code,0)" in plan
    assert "stdout" not in plan and "layout" not in plan


def test_changes_per_run_deduplicates_and_compares_values_with_one_shuffle_and_sort(
    plan_of,
):
    plan = plan_of("changes_per_run")
    assert len(re.findall(r"Exchange .*\bid#", plan)) == 1
    assert plan.count("Sort [") == 1
    assert not re.search(r"HashAggregate.*\bname#", plan)


def test_month_filter_uses_partition_pruning(plan_of):
    assert re.search(
        r"PartitionFilters: \[.*month#\d+ = 2025-03", plan_of("load_partitioned_source")
    )


def test_schema_inference_shuffles_paths_and_types_but_not_values(
    spark, awkward_folder
):
    plan = get_physical_plan(
        compute_path_stats(
            filter_valid_records(read_table(spark, awkward_folder, "raw_records"))
        )
    )
    shuffle_keys = {
        name
        for exprs in re.findall(r"hashpartitioning\((.*?)\)", plan)
        for name in re.findall(r"(\w+)#", exprs)
    }
    assert shuffle_keys == {"resource", "key", "path", "place", "_groupingexpression"}
    assert plan.count('{"body":') == 1 and not re.search("Python|Arrow", plan)


def test_lookalike_generation_avoids_shuffle_for_low_cardinality_groups(plan_of):
    plan = plan_of("generate_like_purchases")
    assert (
        plan.count("BroadcastHashJoin") == 3 and "hashpartitioning(_block" not in plan
    )


def test_latest_runs_per_workspace_are_limited_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* 3, Partial", plan_of("expired_runs"))


def test_stage_for_join_broadcasts_only_within_row_limit(spark, plan_of, monkeypatch):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", 5)
    plans = [
        get_physical_plan(
            spark.range(9).join(scratch.stage_for_join(spark.range(n)), "id")
        )
        for n in (5, 6)
    ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]
