"""Tests that row numbering and window functions stay correct and distributed under key skew."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from landfall.jobs import all_jobs, get_specification_sql
from landfall.operators import skew
from landfall.operators.keys import key_gaps
from landfall.operators.numbering import number_rows
from landfall.operators.series import OrderedSeries
from landfall.session import create_small_dataframe
from tests.awkward_tables import GREATEST, LEAST
from tests.support import assert_same_rows, assert_same_table, query, settings


@pytest.fixture(autouse=True)
def many_small_slices(spark, monkeypatch):
    """Force small inputs through the code paths used for large, skewed inputs."""
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 1)
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "17",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        yield


@pytest.mark.parametrize("make_series", [OrderedSeries.of, OrderedSeries.of_long])
@pytest.mark.parametrize("size", [40, 600])
def test_windows_across_slices_match_python_reference(spark, make_series, size):
    rng = random.Random(size)
    rows = [
        (rng.choice(["hot", None, str(rng.randrange(9))]), time, rng.randint(-5, 5))
        for time in range(size)
    ]
    expected = []
    for key in {row[0] for row in rows}:
        key_rows = [row for row in rows if row[0] == key]
        values = [value for _, _, value in key_rows]
        for index, (row, total) in enumerate(zip(key_rows, accumulate(values))):
            expected.append((*row, [*reversed(values[:index]), *[None] * 5][:5], total))

    df = create_small_dataframe(
        spark, rng.sample(rows, size), "key string, time int, value int"
    )
    series = make_series(df, ["key"], ["time"])
    assert series.sliced is not None
    assert_same_rows(
        series.with_previous("before", "value", 5)
        .with_running_total("total", "value")
        .rows(),
        expected,
    )


def test_only_hot_keys_are_split_across_tasks(spark):
    df = spark.range(9000).selectExpr(
        "IF(id % 3 = 0, -1, id % 500) AS key", "id AS time"
    )
    series = OrderedSeries.of(df, ["key"], ["time"])
    assert series.short.count() == 6000
    assert series.sliced.groupBy("_slice").count().agg(F.max("count")).first()[0] < 500


@pytest.mark.parametrize(
    "name",
    [
        "customer_history",
        "changes_per_run",
        "row_count_anomalies",
        "schema_changes",
        "load_unique_keys",
        "sequence_key",
        "generate_linked_purchases",
    ],
)
def test_jobs_match_specification_sql_when_sliced(spark, awkward_folder, name):
    assert_same_table(
        all_jobs()[name](spark, awkward_folder),
        query(awkward_folder, get_specification_sql(name)),
    )


def test_identical_rows_are_numbered_across_multiple_tasks(spark):
    numbered = number_rows(
        spark.range(0, 4000, 1, 8).select(F.lit("same").alias("a.b")),
        ["`a.b`"],
        "n",
        start=0,
    )
    assert numbered.count == 4000
    assert len(numbered.rows.inputFiles()) >= 7
    assert_same_rows(numbered.rows, [(n, "same") for n in range(4000)])


def test_key_gaps_match_python_reference_over_full_integer_range(spark):
    rng = random.Random(3)
    ids = sorted(
        {
            LEAST,
            LEAST + 2,
            *rng.sample(range(-400, 400), 500),
            *range(640, 900),
            1023,
            GREATEST,
        }
    )
    df = create_small_dataframe(spark, zip([None, *ids, *ids]), "id bigint")
    assert_same_rows(
        key_gaps(df, "id"), [(a + 1, b - 1) for a, b in zip(ids, ids[1:]) if b - a > 1]
    )
