"""Tests that valid JSON of any depth or size is accepted without corrupting the columns of other records."""

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from landfall import json_source, load
from landfall.functions import json_cells as cells
from landfall.jobs import untyped
from landfall.operators.keys import check_declared_keys
from landfall.operators.nested import profile_paths
from landfall.operators.runs import run_outcomes
from landfall.plans.evolving import EvolvingTable
from landfall.session import create_small_dataframe
from landfall.sources import json_schema
from landfall.sources.json_paths import describe_paths
from landfall.sources.json_records import (
    build_child_table,
    filter_valid_records,
    validate_against_schema,
    explode_batches,
)
from landfall.sources.json_source import route_deliveries
from landfall.sources.json_typing import OVERFLOW_COLUMN, infer_table
from tests.support import assert_same_rows
from tests.test_json import (
    DECLARATIONS_SCHEMA,
    JSON_RECORDS,
    make_raw_records,
    is_json_object,
)

DEEPLY_NESTED_JSON = "[" * 1001 + "]" * 1001
LONG_NAME = "n" * 50_001
EXTREME_PAYLOADS = [
    '{"id": 0}',
    f'{{"big": {"9" * 1100}, "id": 1}}',
    f'{{"deep": {DEEPLY_NESTED_JSON}, "id": 2}}',
    f'{{"{LONG_NAME}": 1, "id": 3}}',
]
EXPECTED_IDS = [(i,) for i in range(4)]


def test_all_readers_accept_records_exceeding_parser_limits(spark, root):
    records = make_raw_records(spark, *EXTREME_PAYLOADS)
    declarations = create_small_dataframe(
        spark, [("r", 0, ["id"])], DECLARATIONS_SCHEMA
    )

    assert_same_rows(
        load(spark, json_source(records, declarations).source, root)
        .table("r")
        .select("id"),
        EXPECTED_IDS,
    )
    assert_same_rows(
        validate_against_schema(records, "id bigint").accepted().select("id"),
        EXPECTED_IDS,
    )
    assert_same_rows(
        route_deliveries(records, declarations)
        .filter("table_name = 'r'")
        .select("record_id"),
        EXPECTED_IDS,
    )
    assert_same_rows(check_declared_keys(records, declarations), [("r", 4, 0, 0, 0)])
    assert (
        json_schema.describe_fields(records)
        .filter("field_name = 'id'")
        .first()
        .value_count
        == 4
    )
    assert describe_paths(records).filter("path = 'id'").first().value_count == 4


def test_records_exceeding_parser_limits_are_parsed_in_arrays_and_run_summaries(spark):
    json_array = f"[{', '.join(EXTREME_PAYLOADS)}]"
    batches = create_small_dataframe(
        spark, [(1, json_array)], "batch_id bigint, records string"
    )
    assert_same_rows(
        explode_batches(batches, "id bigint").accepted().select("id"), EXPECTED_IDS
    )

    parents = filter_valid_records(
        make_raw_records(spark, f'{{"items": {json_array}}}')
    )
    assert_same_rows(
        build_child_table(
            parents, "items", "place", {}, {"id": (["id"], LongType())}
        ).select("id"),
        EXPECTED_IDS,
    )

    logs = [
        (str(i), 0, f'{record[:-1]}, "tables": ["a"]}}')
        for i, record in enumerate(EXTREME_PAYLOADS)
    ]
    outcomes = run_outcomes(
        create_small_dataframe(
            spark, logs, "run_id string, exit_code int, stdout string"
        )
    )
    assert_same_rows(outcomes.select("status", "table_count"), [("ok", 1)] * 4)


@settings(
    max_examples=3,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(JSON_RECORDS, min_size=12, max_size=12))
def test_parsing_and_validation_are_consistent_beyond_parser_limits(spark, records):
    def with_deep_field(text):
        return f' {{"v": 0, "deep":{DEEPLY_NESTED_JSON} ,\n"v" : {text}}} '

    texts = [json.dumps(record, ensure_ascii=False) for record in records]
    texts += ['{"S":[-0.5e+3,"S\\"\\\\",{},[ ],true],"(;":{"a":null}}']
    values_df = make_raw_records(spark, *map(with_deep_field, texts)).select(
        "record_id", cells.as_json(cells.get_field(cells.parse_object("payload"), "v"))
    )
    assert [json.loads(text) for _, text in sorted(values_df.collect())] == list(
        map(json.loads, texts)
    )

    # Synthetic payloads, deliberately corrupted for this test.
    corrupted = [text[:i] + text[i + 1 :] for text in texts for i in range(len(text))]
    corrupted += [
        "[1}",
        '{"a":1]',
        '[1,"a":2]',
        '{"a":1,2}',
        "[1,]",
        "01",
        "S",
        "(0}",
        '"\t"',
        '"\\x"',
        "'a'",
        "0} {",
    ]
    validated_df = make_raw_records(spark, *map(with_deep_field, corrupted)).select(
        "record_id", cells.is_object("payload")
    )
    assert_same_rows(
        validated_df,
        enumerate(is_json_object(f'{{"v": {text}}}') for text in corrupted),
    )


@pytest.mark.parametrize(
    "odd",
    [f'"deep": {DEEPLY_NESTED_JSON}', f'"{LONG_NAME}": 1'],
    ids=["deep value", "long name"],
)
def test_unrepresentable_value_overflows_while_other_values_stay_nested(spark, odd):
    table = infer_table(
        make_raw_records(
            spark, {"address": {"city": "a"}}, f'{{"address": {{{odd}}}}}'
        ),
        ["record_id"],
    )
    normal_row, overflow_row = sorted(
        table.select(
            "record_id", "address.city", F.col(OVERFLOW_COLUMN)["address"]
        ).collect()
    )
    assert normal_row.city == "a"
    assert overflow_row[2] == f"{{{odd}}}"


def test_large_object_array_is_traversed_once_per_level(spark):
    paths = describe_paths(make_raw_records(spark, {"a": [{"b": "]}"}] * 50_000}))
    expected = [
        ("a", "array", 1),
        ("a[]", "object", 50_000),
        ("a[].b", "string", 50_000),
    ]
    assert_same_rows(paths.select("path", "kind", "value_count"), expected)


def test_duplicate_nested_field_name_keeps_last_value(spark):
    shadowed_values = ['"a"', "[1, [2], {}]", '{"x": [true, 3], "n": "?"}', "null"]
    texts = [
        f'{{"box": {{"in": {value}, "w": {value}, "in": {{"x": [7]}}, "w": [5]}}}}'
        for value in shadowed_values
    ]
    table = infer_table(
        make_raw_records(spark, *texts, '{"box": {"w": [1], "w": null}}')
    )
    assert table.dtypes == [
        ("box", "struct<in:struct<x:array<bigint>>,w:array<bigint>>")
    ]
    assert_same_rows(table, [((([7],), [5]),)] * 4 + [((None, None),)])


def test_dynamic_field_names_preserve_values_without_affecting_other_resources(
    spark, root
):
    size = json_schema.TYPED_PATHS + 1
    wide_df = make_raw_records(
        spark,
        *({"id": n, f"user{n}": n} for n in range(size)),
        resource="wide",
        first_id=1,
    )
    declarations = create_small_dataframe(
        spark, [("wide", 0, None), ("r", 1, None)], DECLARATIONS_SCHEMA
    )
    inferred = json_source(
        wide_df.union(make_raw_records(spark, {"id": 7, "box": {"w": 1}})), declarations
    )
    run = load(spark, inferred.source, root)

    assert_same_rows(inferred.field_counts, [("wide", size + 1), ("r", 2)])
    assert_same_rows(run.table("r"), [(7, (1,))])
    table = run.table("wide")
    num_typed = json_schema.COMMON_PATHS - 1
    assert table.columns == [
        "id",
        *(f"user{n}" for n in range(num_typed)),
        OVERFLOW_COLUMN,
    ]
    assert_same_rows(table.select("id", "user7").dropna(), [(7, 7)])
    assert_same_rows(
        table.select("id", F.explode(OVERFLOW_COLUMN)),
        [(n, f"user{n}", str(n)) for n in range(num_typed, size)],
    )


def test_type_inference_is_consistent_for_wide_and_narrow_records(spark):
    edge_case_fields = {
        "id": 1,
        "ID": 'a"\\é',
        "a.b": 1.5,
        "": True,
        "_corrupt_record": None,
        "mixed": 7,
        "box": {"w": 1},
    }
    records = [{**edge_case_fields, LONG_NAME: 2}, {"mixed": " 7", "a.b": 2}]
    padding = {f"p{n}": n for n in range(300)}
    narrow_df, wide_df = (
        infer_table(make_raw_records(spark, *records, extra_record))
        for extra_record in ({}, padding)
    )

    assert wide_df.dtypes[:-300] == narrow_df.dtypes
    rows = wide_df.collect()
    assert_same_rows([row[:-300] for row in rows], narrow_df)
    assert_same_rows(
        [row[-300:] for row in rows], [tuple(range(300)), *[(None,) * 300] * 2]
    )


def test_evolving_table_includes_overflow_from_any_load(spark, root, monkeypatch):
    monkeypatch.setattr(json_schema, "TYPED_PATHS", 1)
    monkeypatch.setattr(json_schema, "COMMON_PATHS", 1)
    table = EvolvingTable(spark, root)
    table.append(make_raw_records(spark, {"id": 1, "rare": "x"}))
    table.append(make_raw_records(spark, {"id": 2}, first_id=1))
    assert_same_rows(table.read(), [(0, 1, [("rare", '"x"')]), (1, 2, None)])


def limit_common_paths_to_one(monkeypatch, typed_paths=1):
    monkeypatch.setattr(json_schema, "TYPED_PATHS", typed_paths)
    monkeypatch.setattr(json_schema, "COMMON_PATHS", 1)


def test_fields_not_fully_typed_are_read_from_overflow_column(
    spark, tmp_path, monkeypatch
):
    limit_common_paths_to_one(monkeypatch)
    records = [
        {
            "auditor": {"a": 1},
            "id": 2**63 - 1,
            "amount": 4,
            "approved": True,
            "ticket": 7,
            "reason": ' "é" \\',
        },
        {
            "auditor": {},
            "id": "2",
            "purchase_id": 1.5,
            "amount": "Infinity",
            "ticket": [" a"],
            "reason": "null",
        },
        '{"auditor": {}, "purchase_id": 3, "amount": -1e999, "approved": "true", "reason": null}',
    ]
    make_raw_records(spark, *records, resource="refunds").write.parquet(
        f"{tmp_path}/raw_records.parquet"
    )
    expected = [
        (0, 2**63 - 1, None, 4.0, True, "7", ' "é" \\', '{"a":1}'),
        (1, None, None, None, None, '[" a"]', "null", "{}"),
        (2, None, 3, float("-inf"), None, None, None, "{}"),
    ]
    assert_same_rows(untyped.infer_records(spark, str(tmp_path)), expected)


def test_profile_is_unaffected_by_field_overflow(spark, monkeypatch):
    records = make_raw_records(
        spark,
        {
            "box": {"w": 1, "a/~b": [1.5, None, 2], "in": {"x": [1]}},
            "mixed": {"x": {"y": 1}},
            "bare": {},
            "id": 1,
        },
        {
            "box": {"w": -3, "W": True, "in": [2], "": []},
            "mixed": 7,
            "none": None,
            "ID": "1",
        },
        {"box": {}},
    )
    expected = profile_paths(infer_table(records)).collect()
    limit_common_paths_to_one(monkeypatch)
    assert_same_rows(profile_paths(infer_table(records)), expected)


def test_published_table_is_profiled_beyond_width_and_depth_limits(spark, tmp_path):
    size = json_schema.TYPED_PATHS + 1
    depth = json_schema.MAX_TYPED_DEPTH + 2
    records = make_raw_records(
        spark,
        {"by": {f"u{n}": n for n in range(size)}},
        f'{{"a": {"[" * depth}7{"]" * depth}}}',
    )
    records.write.parquet(f"{tmp_path}/shipment_records.parquet")
    expected = [
        ("/by", "struct", 1, None, None),
        ("/a" + "/*" * depth, "bigint", 1, 7.0, 7.0),
    ]
    expected += [(f"/by/u{n}", "bigint", 1, float(n), float(n)) for n in range(size)]
    expected += [("/a" + "/*" * n, "array", 1, None, None) for n in range(depth)]
    assert_same_rows(untyped.load_json_then_inspect(spark, str(tmp_path)), expected)


def test_evolving_table_reads_and_widens_fields_that_overflowed_in_some_loads(
    spark, root, monkeypatch
):
    table = EvolvingTable(spark, root)
    table.append(make_raw_records(spark, {"id": 1, "till": 5, "box": {"w": 1, "W": 2}}))
    limit_common_paths_to_one(monkeypatch, typed_paths=5)
    table.append(
        make_raw_records(
            spark,
            {"id": 2, "till": "x", "box": {"w": 3, "W": 4}, "discount": 1},
            first_id=1,
        )
    )
    result_df = table.read(pinned={"discount": DoubleType()}).drop(OVERFLOW_COLUMN)
    assert_same_rows(result_df, [(0, 1, "5", (2, 1), None), (1, 2, "x", (4, 3), 1.0)])


def test_supports_large_number_of_declared_resources(spark):
    declarations = spark.range(20_000).selectExpr(
        "concat('r', id) AS resource", "id AS position", "array('id') AS primary_key"
    )
    records = make_raw_records(spark, {"id": 1}, resource="r19999")
    assert check_declared_keys(records, declarations).agg(
        F.count("*"), F.sum("record_count")
    ).first() == (20_000, 1)
    assert [
        resource.name
        for resource in json_source(records, declarations).source.resources
    ] == ["r19999"]
