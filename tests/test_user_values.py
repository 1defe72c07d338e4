"""Tests that a load preserves user-supplied values and column names."""

import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from landfall import (
    Resource,
    Source,
    compare_runs,
    generator_resource,
    load,
    records_table,
    reopen,
    sharded_records,
)
from landfall.errors import TableLoadError
from landfall.operators.keys import enforce_key, find_key_conflicts
from landfall.plans.audit import verify_run
from landfall.session import create_small_dataframe
from landfall.sources.json_records import validate_against_schema, explode_batches
from landfall.storage.catalog import create_namespace, register_dataset
from landfall.storage.parquet import write_parquet
from tests.support import assert_same_rows, get_physical_plan
from tests.test_json import make_raw_records

DAY = datetime.date(2025, 3, 9)
NOON = datetime.datetime(2025, 3, 9, 12, 30)

# Each case holds two input values, the inferred type, and the stored values (None if unchanged).
TYPE_INFERENCE_CASES = {
    "float_and_bool": ([1.5, True], "string", ["1.5", "true"]),
    "date_and_int": ([DAY, 7], "string", ["2025-03-09", "7"]),
    "date_and_time": ([DAY, NOON], "string", ["2025-03-09", "2025-03-09 12:30:00"]),
    "wide_int_and_float": ([2**53 + 1, 0.5], "string", ["9007199254740993", "0.5"]),
    "int_and_float": ([3, 0.5], "double", None),
    "huge_int": ([2**63, -1], "decimal(19,0)", None),
    "decimals": ([Decimal("0.125"), 120], "decimal(6,3)", None),
    "raw": ([b"\x01x", None], "binary", None),
    "day": ([None, DAY], "date", None),
    "time": ([NOON, None], "timestamp_ntz", None),
    "lists": ([[], [1, "a", None]], "array<string>", [[], ["1", "a", None]]),
    "box": (
        [{"w": DAY}, {"W": b"x"}],
        "struct<w:date,W_2:binary>",
        [(DAY, None), (None, b"x")],
    ),
}


@pytest.mark.parametrize("sharded", [False, True], ids=["literal", "generated"])
def test_infers_narrowest_lossless_type(spark, sharded):
    records = [
        {name: values[i] for name, (values, _, _) in TYPE_INFERENCE_CASES.items()}
        for i in range(2)
    ]
    df = (
        sharded_records(spark, lambda shard: [[records[shard]]], 2)
        if sharded
        else records_table(spark, records)
    )

    assert df.dtypes == [
        (name, data_type) for name, (_, data_type, _) in TYPE_INFERENCE_CASES.items()
    ]
    assert_same_rows(
        df,
        zip(
            *(stored or values for values, _, stored in TYPE_INFERENCE_CASES.values()),
            strict=True,
        ),
    )


def test_generator_resources_use_function_names_as_table_names(spark, root):
    def visits(shard):
        yield [{"id": shard, "on": datetime.date(2025, 3, 9)}]

    def refunds():
        yield []

    run = load(
        spark,
        Source(
            [
                generator_resource(visits, ["id"], shards=2),
                generator_resource(refunds, ["id"]),
            ]
        ),
        root,
    )
    assert run.table_names == ["visits", "refunds"]
    assert_same_rows(run.table("visits"), [(0, DAY), (1, DAY)])
    assert run.table("refunds").columns == ["id"]


def test_generator_failure_writes_no_manifest(spark, root):
    def visits():
        yield [{"id": 1}]
        raise ConnectionError("the shop is closed")

    with pytest.raises(TableLoadError) as exc_info:
        load(spark, Source([generator_resource(visits)]), root)
    assert "the shop is closed" in str(exc_info.value.__cause__)
    assert not Path(root, "manifests").exists()


def test_preserves_user_columns_that_collide_with_key_check_columns(spark, root):
    rows = [
        (1, "won", 3, "x"),
        (1, "won", 3, "x"),
        (2, "lost", 1, "y"),
        (2, "won", 1, "y"),
    ]
    df = create_small_dataframe(
        spark, rows, "id int, outcome string, Copies int, rivals string"
    )
    run = load(spark, Source([Resource.of("t", enforce_key(df, ["id"]))]), root)

    assert_same_rows(run.table("t"), rows[:1])
    assert_same_rows(
        run.quarantine("t").select("outcome", "outcome_2"),
        [("lost", "conflict"), ("won", "conflict")],
    )
    assert_same_rows(
        find_key_conflicts(df, ["id"]), [(1, "duplicate", 2, 1), (2, "duplicate", 2, 2)]
    )


def test_verify_run_handles_user_columns_that_collide_with_audit_columns(spark, root):
    schema = "row_count int, problem string, source_copies int, _in_source boolean"
    df = create_small_dataframe(spark, [(1, "a", 7, False)] * 2, schema)
    source = Source(
        [Resource.of("t", df, ["row_count", "problem"]), Resource.of("keyless", df)]
    )
    assert_same_rows(
        verify_run(load(spark, source, root), source),
        [
            (0, "t", 2, 2, 0, 0, 0, 1, 1, "key_warning"),
            (1, "keyless", 2, 2, 0, 0, 0, 0, 0, "ok"),
        ],
    )


def test_schema_fields_may_share_names_with_validation_columns(spark):
    schema = "problem string, payload int, record_id string, batch_id int"
    record = '{"problem": "none", "payload": 5, "record_id": "r", "batch_id": 6}'
    assert_same_rows(
        validate_against_schema(make_raw_records(spark, record), schema).accepted(),
        [(0, "none", 5, "r", 6)],
    )
    batches_df = create_small_dataframe(
        spark, [(1, f"[{record}]")], "batch_id bigint, records string"
    )
    assert_same_rows(
        explode_batches(batches_df, schema).accepted(), [(1, 0, "none", 5, "r", 6)]
    )


def test_registered_dataset_has_all_rows_and_supports_partition_pruning(spark, root):
    rows = [(1, "2025-01"), (2, "2025-01"), (3, "2025-02"), (4, None)]
    write_parquet(
        create_small_dataframe(spark, rows, "id int, month string"),
        f"{root}/upload",
        "month",
    )
    create_namespace(spark, "monthly_uploads", root)
    df = register_dataset(spark, "monthly_uploads", "sales", f"{root}/upload", "label")

    assert_same_rows(df, rows)
    assert {
        Path(file).parent.name for file in df.filter("month = '2025-02'").inputFiles()
    } == {"month=2025-02"}


@pytest.mark.parametrize("screened", [False, True], ids=["plain", "screened"])
def test_reopen_preserves_partition_values(spark, root, screened):
    input_df = create_small_dataframe(
        spark, [("01", 1), ("a/b", 2), (None, 3)], "till string, id int"
    )
    content = enforce_key(input_df, ["id"]) if screened else input_df
    run = load(
        spark,
        Source([Resource("sales", lambda spark: content, partition_by="till")]),
        root,
    )
    spark.sql(f"DROP NAMESPACE {run.namespace} CASCADE")
    reopened_df = reopen(spark, root, run.summary()).table("sales")

    assert_same_rows(reopened_df, [(1, "01"), (2, "a/b"), (3, None)])
    assert "PartitionFilters: [isnotnull(till" in get_physical_plan(
        reopened_df.filter("till = '01'")
    )


def test_empty_string_partition_value_is_rejected_instead_of_becoming_null(spark, root):
    with pytest.raises(Exception, match="holds empty text"):
        write_parquet(
            create_small_dataframe(spark, [("", 1)], "till string, id int"),
            root,
            "till",
        )


def test_compare_runs_reports_table_column_and_row_differences(spark, root):
    def load_tables(**tables):
        return load(
            spark,
            Source(
                [
                    Resource.of(name, create_small_dataframe(spark, *spec))
                    for name, spec in tables.items()
                ]
            ),
            root,
        )

    before = load_tables(
        same=([(1, 0.0), (2, float("nan"))], "source_copies int, x double"),
        edited=([(1, 1, 1), (1, 1, 1), (None, 2, 2)], "id int, b int, gone int"),
        unlike=([(1,), (2,)], "id int"),
        old=([], "id int"),
    )
    after = load_tables(
        same=([(float("nan"), 2), (-0.0, 1)], "x double, source_copies int"),
        edited=(
            [(1, "1", 0, 0), (None, "2", 0, 0), (3, "3", 0, 0)],
            "id int, b string, a int, Z int",
        ),
        unlike=([("1",)], "id string"),
        new=([(1,)], "id int"),
    )
    assert_same_rows(
        compare_runs(before, after),
        [
            ("same", "same", 2, 2, [], [], [], 0, 0),
            ("edited", "changed", 3, 3, ["Z", "a"], ["gone"], ["b"], 1, 1),
            ("unlike", "changed", 2, 1, [], [], ["id"], 1, 0),
            ("old", "dropped", 0, None, None, None, None, None, None),
            ("new", "added", None, 1, None, None, None, None, None),
        ],
    )
