"""Tests that per-run change counts are the same for ordinary and hot keys."""

import re

import pytest

from landfall.operators import skew
from landfall.operators.history import changes_per_run
from landfall.session import create_small_dataframe
from tests.support import assert_same_rows, get_physical_plan

SCHEMA = "run_id string, row_no bigint, id bigint, name string, copy_no string"


@pytest.mark.parametrize("min_hot_rows", [1, 1000], ids=["hot", "ordinary"])
def test_duplicates_nulls_and_repeated_keys_are_counted_once(
    spark, monkeypatch, min_hot_rows
):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", min_hot_rows)
    rows = [
        ("a", 0, 1, "x", "y"),
        ("a", 1, 1, None, None),
        ("a", 2, None, "x", None),
        ("b", 0, 1, None, None),
        ("b", 1, 2, "x", "y"),
        ("c", 0, 1, "", None),
        ("d", 0, None, None, None),
        # Rows with the same row_no but different values are not duplicates.
        ("e", 0, 1, "p", None),
        ("e", 0, 1, "q", None),
        ("e", None, 1, "r", None),
        ("e", 1, 1, "", None),
    ]
    assert_same_rows(
        changes_per_run(create_small_dataframe(spark, rows * 2, SCHEMA), ["id"]),
        [
            ("a", 3, 1, 1, 1, 0, 0),
            ("b", 2, 0, 0, 1, 1, 0),
            ("c", 1, 0, 0, 0, 0, 1),
            ("d", 1, 1, 0, 0, 0, 0),
            ("e", 4, 0, 3, 0, 1, 0),
        ],
    )


def test_empty_input_returns_no_runs(spark):
    assert changes_per_run(create_small_dataframe(spark, [], SCHEMA), ["id"]).isEmpty()


def test_hot_key_is_excluded_from_shuffle_by_key(spark):
    size = 2 * skew.MIN_HOT_ROWS
    skewed_df = spark.range(size).selectExpr(
        "string(id % 2) AS run_id", "id AS row_no", "least(id, 1) AS id", "id AS n"
    )
    counts = changes_per_run(skewed_df, ["id"])

    (pre_shuffle_plan,) = re.findall(
        r"REPARTITION_BY_COL(?:(?!Exchange).)*?Range \(",
        get_physical_plan(counts),
        re.DOTALL,
    )
    assert "NOT (xxhash64(" in pre_shuffle_plan
    assert_same_rows(
        counts,
        [
            ("0", size // 2, 0, size // 2 - 2, 2, 0, 0),
            ("1", size // 2, 0, size // 2 - 1, 0, 0, 1),
        ],
    )
