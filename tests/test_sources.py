"""Tests for synthetic data, literal records and user-defined generators."""

import datetime
import math
from collections import Counter

import pytest
from pyspark.errors import PythonException

from landfall import records_table, sharded_records
from landfall.jobs.generation import generate_like_purchases
from landfall.session import create_small_dataframe
from landfall.sources.synthetic import (
    PurchaseRanges,
    generate_linked,
    generate_lookalike,
    generate_purchases,
)
from tests.support import (
    assert_same_rows,
    to_multiset,
    get_physical_plan,
    query,
    parse_iso_date,
)


def test_generated_purchases_are_deterministic_per_seed_and_stable_across_sizes(spark):
    assert_same_rows(
        generate_purchases(spark, 2),
        [(1, 1, 1, 4, "2018-10-14"), (2, 2, 4, 2, "2018-10-03")],
    )
    assert to_multiset(generate_purchases(spark, 5)) < to_multiset(
        generate_purchases(spark, 500)
    )
    assert to_multiset(generate_purchases(spark, 5)) != to_multiset(
        generate_purchases(spark, 5, seed=7)
    )


def test_generated_values_respect_inclusive_bounds(spark):
    ranges = PurchaseRanges(
        quantity=(-1, 1), start_date=datetime.date(2024, 2, 28), days=3
    )
    rows = generate_purchases(spark, 300, ranges=ranges).collect()
    assert {row.quantity for row in rows} == {-1, 0, 1}
    assert {row.date for row in rows} == {"2024-02-28", "2024-02-29", "2024-03-01"}
    with pytest.raises(ValueError):
        generate_purchases(spark, 1, ranges=PurchaseRanges(quantity=(2, 1)))


def test_generation_avoids_shuffles_and_python_udfs(spark):
    plan = get_physical_plan(generate_purchases(spark, 10**12))
    assert "Exchange" not in plan and "Python" not in plan
    assert "splits=100000" in plan


def test_parent_without_keys_produces_null_foreign_keys(spark):
    parents = {
        "a": create_small_dataframe(spark, [(None,)], "id bigint"),
        "b": create_small_dataframe(spark, [(9,), (9,)], "id bigint"),
    }
    assert_same_rows(generate_linked(spark, 2, parents), [(1, None, 9), (2, None, 9)])


def test_lookalike_purchases_match_distribution_of_valid_source_rows(spark, folder):
    valid_rows = [
        row
        for row in query(folder, "FROM purchases").to_pylist()
        if None
        not in (row["customer_id"], row["inventory_id"], parse_iso_date(row["date"]))
        and row["quantity"] in range(1, 6)
    ]
    generated_df = generate_like_purchases(spark, folder)
    generated_rows = generated_df.toArrow().to_pylist()

    assert generated_df.columns == [
        "id",
        "customer_id",
        "inventory_id",
        "quantity",
        "date",
    ]
    assert sorted(row["id"] for row in generated_rows) == list(
        range(1, len(valid_rows) + 1)
    )
    for feature in (
        lambda row: row["customer_id"],
        lambda row: row["inventory_id"],
        lambda row: row["date"],
        lambda row: row["date"][:7],
        lambda row: (row["quantity"], parse_iso_date(row["date"]).weekday()),
    ):
        expected, actual = Counter(map(feature, valid_rows)), Counter(
            map(feature, generated_rows)
        )
        assert actual.keys() <= expected.keys()
        assert all(
            abs(actual[value] - count) <= 3 * math.sqrt(len(valid_rows))
            for value, count in expected.items()
        )


def test_lookalike_groups_are_independent_and_ignore_input_order(spark):
    source_df = spark.range(1000).selectExpr(
        "id % 2 AS a", "id % 2 AS b", "nullif(id % 2, 0) AS c"
    )
    generated_df = generate_lookalike(source_df, [["a"], ["b", "c"]])
    combinations = to_multiset(generated_df.drop("id"))

    assert combinations.keys() == {(0, 0, None), (0, 1, 1), (1, 0, None), (1, 1, 1)}
    assert min(combinations.values()) > 200
    assert_same_rows(
        generate_lookalike(
            source_df.repartition(3).sortWithinPartitions("a"), [["a"], ["b", "c"]]
        ),
        generated_df,
    )


def test_lookalike_preserves_dominant_value_frequency_in_skewed_data(spark):
    source_df = spark.range(30_000).selectExpr("IF(id % 3 = 0, -1, id) AS value")
    counts = to_multiset(generate_lookalike(source_df, [["value"]]).drop("id"))
    assert counts.total() == 30_000
    assert counts[(-1,)] == pytest.approx(10_000, abs=400)


def test_literal_records_infer_schema_in_first_seen_field_order(spark):
    df = records_table(
        spark,
        [
            {"z": 1, "never": None, "mixed": 1, "wide": 1},
            {"a": [True], "mixed": "x", "wide": 0.5},
        ],
    )
    assert (
        df.schema.simpleString()
        == "struct<z:bigint,never:string,mixed:string,wide:double,a:array<boolean>>"
    )
    assert_same_rows(df, [(1, None, "1", 1.0, None), (None, None, "x", 0.5, [True])])


def test_literal_records_must_match_declared_schema(spark):
    assert records_table(spark, [], "id int").dtypes == [("id", "int")]
    for invalid_record in ({"id": 1.5}, {"id": 1, "extra": 2}):
        with pytest.raises(ValueError):
            records_table(spark, [invalid_record], "id int")


@pytest.mark.parametrize("schema", ["shard bigint, n bigint, note string", None])
def test_generator_is_called_once_per_shard(spark, schema):
    call_count = spark.sparkContext.accumulator(0)

    def generate(shard):
        call_count.add(1)
        yield [{"shard": shard, "n": n} for n in range(shard * 1000)]
        yield []
        yield [{"shard": shard, "n": -1, "note": "last"}]

    df = sharded_records(spark, generate, 6, schema, tasks=2)
    expected = [
        (shard, n, None if n >= 0 else "last")
        for shard in range(6)
        for n in range(-1, shard * 1000)
    ]
    assert_same_rows(df, expected)
    assert call_count.value == 6


def test_zero_shards_produce_empty_dataframe_with_declared_columns(spark):
    df = sharded_records(spark, lambda shard: [[{"id": 1}]], 0, "id bigint")
    assert (df.columns, df.count()) == (["id"], 0)


def test_generator_error_propagates_to_caller(spark):
    def generate(shard):
        yield [{"id": shard}]
        raise ConnectionError("the shop is closed")

    with pytest.raises(PythonException, match="the shop is closed"):
        sharded_records(spark, generate, 2, "id bigint").collect()
