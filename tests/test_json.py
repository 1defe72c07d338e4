"""Tests for strict JSON parsing, schema inference and type conversion. Malformed payloads are synthetic."""

import json
from string import ascii_lowercase

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType

from landfall import Resource, Source, json_source, load
from landfall.functions import json_cells as cells
from landfall.jobs.tables import read_table
from landfall.operators.keys import check_declared_keys
from landfall.plans.evolving import EvolvingTable
from landfall.session import create_small_dataframe
from landfall.sources import json_schema
from landfall.sources.json_paths import describe_paths
from landfall.sources.json_records import validate_against_schema, explode_batches
from landfall.sources.json_typing import infer_table, values_as_text, values_of_type
from tests.awkward_tables import GREATEST, INVALID_RECORDS
from tests.support import (
    assert_same_rows,
    to_multiset,
    get_physical_plan,
    query,
    get_file_mtimes,
)

DECLARATIONS_SCHEMA = "resource string, position int, primary_key array<string>"

JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text('a "\\'), children, max_size=3),
    max_leaves=6,
)
JSON_RECORDS = st.dictionaries(st.text('ab "\\:'), JSON_VALUES, max_size=4)


def make_raw_records(spark, *payloads, resource="r", first_id=0):
    texts = [
        json.dumps(payload) if isinstance(payload, dict) else payload
        for payload in payloads
    ]
    rows = [
        (record_id, resource, text) for record_id, text in enumerate(texts, first_id)
    ]
    return create_small_dataframe(
        spark, rows, "record_id bigint, resource string, payload string"
    )


def is_json_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def holds(stored, value):
    """Return whether a stored value, possibly widened to a string, matches the original JSON value."""
    if isinstance(stored, str) and not isinstance(value, str):
        return json.loads(stored) == value
    if isinstance(stored, dict):
        name_map = {name: name if name in stored else f"{name}_2" for name in value}
        extra_fields = stored.keys() - name_map.values()
        return all(holds(stored[name_map[n]], value[n]) for n in value) and all(
            stored[n] is None for n in extra_fields
        )
    if isinstance(stored, list):
        return len(stored) == len(value) and all(map(holds, stored, value))
    return stored == (float(value) if isinstance(stored, float) else value)


def test_record_must_be_exactly_one_json_object(spark):
    envelope_injections = [
        '{},"end":null}}',
        '{},"value":{}',
        '{}},"x":{"y":1',
        '{},"end":{}',
    ]
    nonstandard_json = [
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": +1}',
        '{"a": "\t"}',
        '{"a": "\\x"}',
        "{a: 1}",
        "{} // x",
    ]
    nonstandard_json.append('{"a": "\\u001İ"}')
    invalid = [
        *INVALID_RECORDS,
        *envelope_injections,
        *nonstandard_json,
        "{}\v",
        "\N{BYTE ORDER MARK}{}",
    ]
    valid = [
        "{}",
        ' \r\n{"a" : "\\\\"}\t',
        '{"a": 1, "a": 2}',
        '{"end": null, "error": "x"}',
    ]
    valid.append(json.dumps({"path": "C:\\users", "name": "İ"}))
    validated_df = make_raw_records(spark, *invalid, *valid).select(
        "payload",
        cells.is_object("payload").alias("a"),
        F.isnotnull(cells.parse_object("payload")).alias("b"),
    )
    assert_same_rows(
        validated_df, [(text, text in valid, text in valid) for text in invalid + valid]
    )


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(JSON_RECORDS, min_size=15, max_size=15), st.booleans())
def test_parsing_round_trips_values_and_validation_matches_python(
    spark, records, ascii_only
):
    texts = [json.dumps(record, ensure_ascii=ascii_only) for record in records]
    fields_df = make_raw_records(spark, *texts).select(
        "record_id", F.explode(cells.parse_object("payload"))
    )
    parsed_records = [{} for _ in records]
    for record_id, name, text in fields_df.select(
        "record_id", cells.field_name("key"), cells.as_json("value")
    ).collect():
        parsed_records[record_id][name] = json.loads(text)
    assert json.dumps(parsed_records) == json.dumps(records)

    corrupted = [text[:i] + text[i + 1 :] for text in texts for i in range(len(text))]
    validated_df = make_raw_records(spark, *corrupted).select(
        "payload", cells.is_object("payload")
    )
    assert_same_rows(validated_df, [(text, is_json_object(text)) for text in corrupted])


def test_typed_readers_return_null_on_type_mismatch(spark):
    expected = [
        ("7", 7, 7.0, None, None),
        ("-0", 0, 0.0, None, None),
        ("7.0", None, 7.0, None, None),
        ("1e2", None, 100.0, None, None),
        ("-1e999", None, float("-inf"), None, None),
        (str(GREATEST + 1), None, 2.0**63, None, None),
        ('"7"', None, None, "7", None),
        ('" true"', None, None, " true", None),
        ('""', None, None, "", None),
        ("false", None, None, None, False),
        ("[7]", None, None, None, None),
        ("null", None, None, None, None),
    ]
    text_df = create_small_dataframe(
        spark, [row[:1] for row in expected], "text string"
    )
    parsed_df = text_df.withColumn(
        "cell", cells.parse_array(F.format_string("[%s]", "text"))[0]
    )
    readers = (cells.as_bigint, cells.as_double, cells.as_string, cells.as_boolean)
    assert_same_rows(
        parsed_df.select("text", *(read("cell") for read in readers)), expected
    )


def test_duplicate_field_name_keeps_last_value(spark):
    records = make_raw_records(spark, '{"a": "x", "b": true, "a": 2}')
    assert_same_rows(
        json_schema.describe_fields(records),
        [("r", "b", 0, "boolean", 1), ("r", "a", 1, "bigint", 1)],
    )
    assert_same_rows(infer_table(records), [(True, 2)])


def test_inferred_schema_keeps_first_seen_order_and_widens_types(spark):
    table = infer_table(
        make_raw_records(
            spark,
            {
                "z": 1,
                "number": 1,
                "mixed": 1,
                "never": None,
                "box": {"w": 1, "in": [{"k": 1}]},
            },
            {
                "a": True,
                "number": 1.5,
                "mixed": "x",
                "box": {"w": 0.5, "in": [{"k": "a"}, None], "e": {}},
            },
            '{"z": "spoilt"} trailing',
        )
    )
    assert table.dtypes == [
        ("z", "bigint"),
        ("number", "double"),
        ("mixed", "string"),
        ("never", "string"),
        ("box", "struct<e:string,in:array<struct<k:string>>,w:double>"),
        ("a", "boolean"),
    ]
    assert_same_rows(
        table,
        [
            (1, 1.0, "1", None, (None, [("1",)], 1.0), None),
            (None, 1.5, "x", None, ("{}", [("a",), None], 0.5), True),
        ],
    )


def test_arbitrary_field_names_become_publishable_columns(spark, root):
    names = [
        "id",
        "ID",
        "",
        "a.b",
        "opt in",
        "back`tick",
        "_corrupt_record",
        "_error",
        "OBJECT<x>",
        "0",
        "${env:HOME}",
    ]
    record = {**dict.fromkeys(names, 1), "inner": dict.fromkeys(names, 2)}
    declarations = create_small_dataframe(spark, [("r", 0, None)], DECLARATIONS_SCHEMA)
    table = load(
        spark, json_source(make_raw_records(spark, record), declarations).source, root
    ).table("r")

    assert table.columns == ["id", "ID_2", "_2", *names[3:], "inner"]
    assert_same_rows(table, [(*[1] * len(names), (2,) * len(names))])


def test_long_arrays_and_brackets_in_strings_do_not_count_as_nesting(spark):
    table = infer_table(
        make_raw_records(spark, {"long": [[1]] * 100, "text": ['\\"' + "[" * 100]})
    )
    assert table.dtypes == [("long", "array<array<bigint>>"), ("text", "array<string>")]


def test_side_columns_preserve_original_types_of_mixed_field(spark):
    records = make_raw_records(
        spark, {"v": 7, "n": GREATEST}, {"v": "7", "n": 0.5}, {"v": 2.5}
    )
    table = infer_table(records, keep_kinds=True)
    typed_columns = [
        values_of_type(table.schema, "v", dtype)
        for dtype in (LongType(), DoubleType(), StringType())
    ]
    assert_same_rows(
        table.select(*typed_columns, values_as_text(table.schema, "n")).toDF(*"abcd"),
        [
            (7, 7.0, None, str(GREATEST)),
            (None, None, "7", "0.5"),
            (None, 2.5, None, None),
        ],
    )


def test_describe_paths_handles_deep_nesting(spark):
    depth = 1500
    paths = describe_paths(
        make_raw_records(spark, '{"a":' + "[" * depth + "9" * 5000 + "]" * depth + "}")
    )
    assert paths.count() == depth + 1
    assert paths.filter("kind = 'integer'").first().path == "a" + "[]" * depth


def test_extreme_nesting_does_not_fail_jobs(spark):
    truncated = '{"a":' + "[" * 100_000
    deeply_nested = '{"b":' * 990 + "1" + "}" * 990
    shadowed = '{"c":' + "[" * 100_000 + "]" * 100_000 + ', "c": 1}'
    assert_same_rows(
        describe_paths(make_raw_records(spark, truncated, shadowed)),
        [("r", "c", "integer", 1, 1)],
    )
    assert (
        infer_table(
            make_raw_records(
                spark, truncated, deeply_nested, deeply_nested.replace("1", "[]")
            )
        ).count()
        == 2
    )


def test_json_source_publishes_in_declared_order_and_quarantines_invalid_records(
    spark, root
):
    raw_df = (
        make_raw_records(spark, {"id": 1}, "{", resource="a")
        .union(make_raw_records(spark, {"x": [1]}, resource="b", first_id=10))
        .union(make_raw_records(spark, {"id": 1}, resource="../up", first_id=20))
    )
    declarations = create_small_dataframe(
        spark,
        [("a", 1, ["id"]), ("b", 0, None), ("../up", 2, None)],
        DECLARATIONS_SCHEMA,
    )
    run = load(spark, json_source(raw_df.union(raw_df), declarations).source, root)

    assert run.table_names == ["b", "a"]
    assert_same_rows(run.table("b"), [([1],)])
    assert_same_rows(
        run.quarantine(),
        [(1, "a", "{", "not_a_record"), (20, "../up", '{"id": 1}', "unknown_resource")],
    )


def test_published_tables_preserve_all_record_values(spark, folder, root):
    raw_df = read_table(spark, folder, "raw_records")
    records = query(
        folder,
        "SELECT DISTINCT record_id, payload FROM raw_records WHERE resource = 'shipments'",
    )
    expected = {
        key: json.loads(text)
        for key, text in to_multiset(records)
        if text and is_json_object(text)
    }
    typed_df = infer_table(raw_df.filter("resource = 'shipments'"), ["record_id"])
    published_rows = (
        load(spark, Source([Resource.of("t", typed_df)]), root)
        .table("t")
        .toArrow()
        .to_pylist()
    )

    assert sorted(row["record_id"] for row in published_rows) == sorted(expected)
    assert all(holds(row, expected[row.pop("record_id")]) for row in published_rows)


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.dictionaries(st.sampled_from(ascii_lowercase), JSON_VALUES, min_size=20),
        min_size=2,
        max_size=2,
    )
)
def test_type_inference_preserves_arbitrary_values(spark, records):
    typed_rows = (
        infer_table(make_raw_records(spark, *records), ["record_id"])
        .toArrow()
        .to_pylist()
    )
    assert len(typed_rows) == len(records)
    assert all(holds(row, records[row.pop("record_id")]) for row in typed_rows)


def test_rejected_records_keep_payload_and_report_first_invalid_field(spark):
    result = validate_against_schema(
        make_raw_records(spark, {"n": 1}, {"ok": 1, "n": 2**31}), "n int, ok boolean"
    )
    assert_same_rows(
        result.rows,
        [(0, 1, None, None, None), (1, None, None, "n", '{"ok": 1, "n": 2147483648}')],
    )
    assert get_physical_plan(result.accepted()).count('{"body":') == 1


def test_invalid_batches_and_elements_keep_raw_text(spark):
    batches = create_small_dataframe(
        spark,
        [(1, '[{"id": 1}, "a \\"b", [" c"], null]'), (2, "[{"), (3, "[]")],
        "batch_id bigint, records string",
    )
    assert_same_rows(
        explode_batches(batches, "id bigint").rows,
        [
            (1, 0, 1, None, None),
            (1, 1, None, "not_a_record", '"a \\"b"'),
            (1, 2, None, "not_a_record", '[" c"]'),
            (1, 3, None, "not_a_record", "null"),
            (2, None, None, "not_a_batch", "[{"),
        ],
    )


def test_keys_compare_by_type_and_value_not_serialized_form(spark):
    json_literals = [
        "70",
        "70.0",
        "7e1",
        '"70"',
        "0.5",
        "5e-1",
        '{"a":1,"b":2}',
        '{"b":2,"a":1}',
        '"\\/"',
        '"/"',
    ]
    records = make_raw_records(spark, *(f'{{"k": {value}}}' for value in json_literals))
    declarations = create_small_dataframe(spark, [("r", 0, ["k"])], DECLARATIONS_SCHEMA)
    assert_same_rows(check_declared_keys(records, declarations), [("r", 10, 0, 4, 5)])


def test_evolving_table_widens_schema_on_read_without_rewriting_files(spark, root):
    table = EvolvingTable(spark, root)
    table.append(
        make_raw_records(
            spark, {"n": 1, "t": 5, "late": None, "box": {"w": 1}, "gone": [1]}
        )
    )
    initial_mtimes = get_file_mtimes(root)
    table.append(make_raw_records(spark))
    table.append(
        make_raw_records(
            spark, {"n": 0.5, "t": "5", "late": True, "box": 3, "N": "new"}, first_id=1
        )
    )

    assert initial_mtimes.items() <= get_file_mtimes(root).items()
    assert table.read().columns == ["record_id", "n", "t", "late", "box", "gone", "N_2"]
    assert_same_rows(
        table.read(),
        [
            (0, 1.0, "5", None, '{"w":1}', [1], None),
            (1, 0.5, "5", True, "3", None, "new"),
        ],
    )
    assert_same_rows(
        table.read({"t": LongType()}).select("record_id", "t"), [(0, 5), (1, None)]
    )
