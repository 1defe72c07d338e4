"""Tests that key enforcement keeps partition sizes bounded regardless of table size."""

import pytest
from pyspark.sql import functions as F

from landfall.operators import skew
from landfall.operators.keys import enforce_key
from tests.support import assert_same_rows, settings


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the target task size to about 500 rows of two numeric columns."""
    monkeypatch.setattr(skew, "TASK_BYTES", 40_000)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 1)


def count_rows_per_partition(df):
    validated_df = enforce_key(df, ["id"]).rows
    return [
        row["count"]
        for row in validated_df.groupBy(F.spark_partition_id()).count().collect()
    ]


@pytest.mark.parametrize("size", [5_000, 30_000])
def test_partition_size_stays_bounded_as_table_grows(spark, small_tasks, size):
    counts = count_rows_per_partition(
        spark.range(size).selectExpr("id", "id % 7 AS quantity")
    )
    assert sum(counts) == size and max(counts) < 700


@pytest.mark.parametrize("value", ["repeat('x', 50000)", "array(repeat('x', 50000))"])
def test_wide_rows_are_repartitioned_regardless_of_compression(spark, value):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        counts = count_rows_per_partition(
            spark.range(4_000).selectExpr("id", f"IF(id > 0, {value}, NULL) AS note")
        )
    assert sum(counts) == 4_000 and max(counts) < 1_500


@pytest.mark.parametrize("key", ["NULL", "-1"])
def test_key_exceeding_task_size_is_hot_despite_small_row_fraction(
    spark, small_tasks, key
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        counts = count_rows_per_partition(
            spark.range(30_000).selectExpr(
                f"IF(id % 20 = 0, {key}, id) AS id", "id AS quantity"
            )
        )
    assert sum(counts) == 30_000 and max(counts) < 700


def test_small_table_uses_single_partition(spark):
    assert count_rows_per_partition(spark.range(100)) == [100]


def test_detects_duplicates_and_conflicts_across_partitions(spark, small_tasks):
    rows = [
        *((key, 1) for key in range(6_000)),
        (0, 1),
        (1, None),
        (1, None),
        *((None, n % 400) for n in range(800)),
    ]
    assert_same_rows(
        enforce_key(
            spark.createDataFrame(rows, "id bigint, quantity bigint"), ["id"]
        ).rows,
        [
            (0, 1, 2, "published"),
            (1, 1, 1, "conflict"),
            (1, None, 2, "conflict"),
            *((key, 1, 1, "published") for key in range(2, 6_000)),
            *((None, quantity, 2, "null_key") for quantity in range(400)),
        ],
    )
