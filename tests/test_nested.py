"""Tests for profiling and verifying published JSON tables against recursive reference implementations."""

import json
from collections import defaultdict
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import functions as F

from landfall import Resource, Source, load
from landfall.jobs.untyped import load_json_then_inspect
from landfall.jobs.verification import repair_json_load, verify_json_load
from landfall.operators.nested import compare_with_records, reload_records
from landfall.session import create_small_dataframe
from landfall.sources.json_typing import infer_table
from tests.support import assert_same_rows, to_multiset, query
from tests.test_json import make_raw_records, is_json_object


def shipment_records(folder, parse_float):
    payloads = to_multiset(
        query(folder, "SELECT DISTINCT record_id, payload FROM shipment_records")
    )
    return {
        key: json.loads(text, parse_float=parse_float)
        for key, text in payloads
        if text and is_json_object(text)
    }


def build_json_pointer(parent, name):
    return f"{parent}/{str(name).replace('~', '~0').replace('/', '~1')}"


def profile_values(path, values):
    values = [value for value in values if value is not None]
    value_types = set(map(type, values))
    if value_types and value_types <= {int, float}:
        fits_int64 = value_types == {int} and all(
            -(2**63) <= value < 2**63 for value in values
        )
        yield path, "bigint" if fits_int64 else "double", len(values), float(
            min(values)
        ), float(max(values))
    elif value_types == {list}:
        yield path, "array", len(values), None, None
        yield from profile_values(
            f"{path}/*", [element for value in values for element in value]
        )
    elif value_types == {dict} and any(values):
        yield path, "struct", len(values), None, None
        for name in set().union(*values):
            yield from profile_values(
                build_json_pointer(path, name), [value.get(name) for value in values]
            )
    else:
        yield path, "boolean" if value_types == {bool} else "string", len(
            values
        ), None, None


def find_differences(path, source, target):
    if source is None or target is None:
        if source is not target:
            yield path, "missing" if target is None else "unexpected"
    elif isinstance(source, dict) and isinstance(target, dict):
        for name in source.keys() | target.keys():
            yield from find_differences(
                build_json_pointer(path, name), source.get(name), target.get(name)
            )
    elif (
        isinstance(source, list)
        and isinstance(target, list)
        and len(source) == len(target)
    ):
        for index, pair in enumerate(zip(source, target, strict=True)):
            yield from find_differences(build_json_pointer(path, index), *pair)
    elif type(source) in (int, Decimal) and type(target) in (int, float):
        if target != (float(source) if isinstance(target, float) else source):
            yield path, "changed"
    elif type(source) is not type(target) or source != target:
        yield path, "changed"


def count_type_mismatches(value, target_type):
    if value is None:
        return 0
    if pa.types.is_struct(target_type) and isinstance(value, dict):
        field_types = {field.name: field.type for field in target_type}
        return sum(
            count_type_mismatches(member, field_types.get(name, pa.null()))
            for name, member in value.items()
        )
    if pa.types.is_list(target_type) and isinstance(value, list):
        return sum(
            count_type_mismatches(element, target_type.value_type) for element in value
        )
    if type(value) in (int, Decimal) and target_type == pa.int64():
        return int(not -(2**63) <= value < 2**63 or value != int(value))
    arrow_types = {
        int: pa.float64(),
        Decimal: pa.float64(),
        str: pa.string(),
        bool: pa.bool_(),
    }
    return int(target_type != arrow_types.get(type(value)))


def test_published_shipments_profile_matches_source_records(spark, folder):
    _, *expected = profile_values("", shipment_records(folder, float).values())
    assert_same_rows(load_json_then_inspect(spark, folder), expected)


def test_verify_json_load_reports_all_differences(spark, folder):
    records = shipment_records(folder, Decimal)
    target_rows = defaultdict(list)
    expected = []
    for row in query(folder, "FROM landed_shipments").to_pylist():
        target_rows[row.pop("record_id")].append(row)
    for key in records.keys() | target_rows.keys():
        is_duplicate = key in records and len(target_rows[key]) > 1
        diffs = (
            [("", "doubled")]
            if is_duplicate
            else find_differences(
                "", records.get(key), next(iter(target_rows[key]), None)
            )
        )
        expected += [(key, *diff) for diff in diffs]
    assert_same_rows(
        verify_json_load(spark, folder).select("record_id", "path", "problem"), expected
    )


def test_repair_json_load_leaves_only_type_mismatches(spark, folder):
    target_type = pa.struct(
        query(folder, "SELECT * EXCLUDE (record_id) FROM landed_shipments").schema
    )
    records = shipment_records(folder, Decimal)
    report = repair_json_load(spark, folder).collect()
    mismatch_counts = {
        key: count
        for key, record in records.items()
        if (count := count_type_mismatches(record, target_type))
    }
    assert {
        row.record_id: row.differences_after for row in report if row.differences_after
    } == mismatch_counts
    assert all(
        row.differences_before
        and (row.action == "removed") == (row.record_id not in records)
        for row in report
    )


def test_only_mismatched_records_are_reloaded(spark):
    records_df = make_raw_records(
        spark,
        {"n": 1},
        {"n": 2.0, "box": [{"w": 3}, {"w": "wide"}, None]},
        {"n": 3},
        {"n": 4},
        "{",
    )
    target_rows = [
        (0, 1, None),
        (1, 2, []),
        (3, 4, None),
        (3, 4, None),
        (4, 5, None),
        (None, 6, None),
    ]
    target_df = create_small_dataframe(
        spark, target_rows, "record_id bigint, n bigint, box array<struct<w: bigint>>"
    )
    assert_same_rows(
        reload_records(
            records_df, target_df, compare_with_records(records_df, target_df)
        ),
        [(0, 1, None), (1, 2, [(3,), (None,), None]), (2, 3, None), (3, 4, None)],
    )


def test_published_table_matches_records_until_nested_value_is_modified(spark, root):
    records_df = make_raw_records(
        spark,
        {"id": 1, "ID": "x", "record_id": 9, "box": {"w": 2, "W": [0.1], "a/b": "é"}},
        {},
        "{",
    )
    typed_df = infer_table(records_df, ["record_id"])
    target_df = load(spark, Source([Resource.of("t", typed_df)]), root).table("t")
    assert compare_with_records(records_df, target_df).isEmpty()

    box_field = target_df.schema["box"]
    modified_box = F.col("box").withField("`a/b`", F.lit("e")).cast(box_field.dataType)
    modified_df = target_df.withColumn("box", modified_box).withMetadata(
        "box", box_field.metadata
    )
    assert_same_rows(
        compare_with_records(records_df, modified_df),
        [(0, "/box/a~1b", "changed", '"é"', '"e"')],
    )


def test_numbers_compare_by_value_and_only_doubles_allow_rounding(spark):
    cases = [
        ("4.0", "4e0", 4, 4.0, []),
        ("9007199254740993.0", "9007199254740993", 2**53 + 1, 2.0**53, []),
        ("-0.0", "1e999", 0, float("inf"), []),
        ("1200e-2", "0.1", 12, 0.1, []),
        ("9007199254740993", "0.1", 2**53, 0.10000000000000002, ["/whole", "/real"]),
        ("4.00000000000000000001", '"NaN"', 4, float("nan"), ["/whole", "/real"]),
        ("true", "[1]", 1, 1.0, ["/whole", "/real"]),
    ]
    records_df = make_raw_records(
        spark, *(f'{{"whole": {case[0]}, "real": {case[1]}}}' for case in cases)
    )
    target_df = create_small_dataframe(
        spark,
        [(n, *case[2:4]) for n, case in enumerate(cases)],
        "record_id bigint, whole bigint, real double",
    )
    diff_df = compare_with_records(records_df, target_df).select("record_id", "path")
    assert_same_rows(
        diff_df, [(n, path) for n, case in enumerate(cases) for path in case[4]]
    )
