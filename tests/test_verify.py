"""Tests for exact and fingerprint-based table comparison."""

import pytest

from landfall.jobs.live import stream_key_check
from landfall.jobs.verification import (
    locate_mismatches,
    repair_landed_days,
    verify_by_fingerprint,
)
from landfall.operators import verify
from landfall.session import create_small_dataframe
from tests.awkward_tables import write_tables
from tests.support import assert_same_rows, to_multiset, query

NAN = float("nan")
SCHEMA = "case string, a string, b string, x double, tags array<array<int>>, box struct<w: int>, m map<int, int>"

# Each case is a (source rows, landed rows) pair. Omitted columns are null.
MISMATCH_CASES = {
    "two extra copies": ([{"a": "x"}], [{"a": "x"}] * 3),
    "other pair of copies": ([{"a": "x"}] * 2, [{"a": "y"}] * 2),
    "swapped between rows": (
        [{"a": "1", "b": "2"}, {"a": "3"}],
        [{"a": "1"}, {"a": "3", "b": "2"}],
    ),
    "moved to another column": ([{"a": "x"}], [{"b": "x"}]),
    "border moved": ([{"a": "ab", "b": "c"}], [{"a": "a", "b": "bc"}]),
    "empty made null": ([{"a": ""}], [{}]),
    "empty list made null": ([{"tags": []}], [{}]),
    "null moved in a list": ([{"tags": [[1, None]]}], [{"tags": [[None, 1]]}]),
    "list regrouped": ([{"tags": [[1], [2]]}], [{"tags": [[1, 2], []]}]),
    "null box made box of nulls": ([{}], [{"box": {"w": None}}]),
    "map values exchanged": ([{"m": [(1, 1), (2, 2)]}], [{"m": [(1, 2), (2, 1)]}]),
    "last bit of a number": ([{"x": 0.3}], [{"x": 0.1 + 0.2}]),
}
MATCH_CASES = {
    "reordered": ([{"a": "x"}, {}], [{}, {"a": "x"}]),
    "signed zero and NaN": ([{"x": -0.0}, {"x": NAN}], [{"x": 0.0}, {"x": -NAN}]),
    "map reordered": ([{"m": [(1, 1), (2, None)]}], [{"m": [(2, None), (1, 1)]}]),
}


@pytest.fixture(scope="module")
def sides(spark):
    def create_side_df(side_index):
        rows = [
            (case, *map(values.get, ("a", "b", "x", "tags", "box", "m")))
            for case, pair in (MISMATCH_CASES | MATCH_CASES).items()
            for values in pair[side_index]
        ]
        return create_small_dataframe(spark, rows, SCHEMA).repartition(2 + side_index)

    return create_side_df(0), create_side_df(1)


def test_exact_comparison_detects_all_mismatches_without_false_positives(sides):
    assert {
        row.case for row in verify.count_differences_by(*sides, ["case"]).collect()
    } == set(MISMATCH_CASES)


def test_fingerprint_comparison_detects_all_mismatches_without_false_positives(sides):
    assert_same_rows(
        verify.compare_fingerprints(*sides, "case").select("case", "is_match"),
        [(case, case in MATCH_CASES) for case in MISMATCH_CASES | MATCH_CASES],
    )


def test_column_type_mismatch_is_rejected_instead_of_coerced(spark):
    with pytest.raises(ValueError, match="different columns"):
        verify.diff_rows(spark.range(1), spark.range(1).selectExpr("double(id) AS id"))


def test_range_widths_must_nest(spark):
    with pytest.raises(ValueError):
        verify.locate_mismatches(spark.range(1), spark.range(1), "id", [10, 25])


def test_daily_fingerprints_agree_with_exact_row_comparison(spark, folder):
    source_rows, landed_rows = (
        to_multiset(query(folder, f"FROM {name}"))
        for name in ("purchases", "landed_purchases")
    )
    mismatched_dates = {
        row[-1] for row in (source_rows - landed_rows) + (landed_rows - source_rows)
    }
    source_counts, landed_counts = (
        to_multiset(row[-1] for row in rows.elements())
        for rows in (source_rows, landed_rows)
    )

    results = verify_by_fingerprint(spark, folder).collect()
    assert_same_rows(
        [(row.date, row.source_rows, row.landed_rows, row.is_match) for row in results],
        [
            (
                date,
                source_counts[date],
                landed_counts[date],
                date not in mismatched_dates,
            )
            for date in source_counts | landed_counts
        ],
    )
    for row in results:
        assert (row.source_fingerprint is None) == (row.source_rows == 0)
        assert (row.landed_fingerprint is None) == (row.landed_rows == 0)
        assert (row.source_fingerprint == row.landed_fingerprint) == row.is_match


def test_hash_collision_affects_only_fingerprint_comparison(spark, tmp_path):
    original_row = (1, 1, 1, 3, "2025-01-01")
    colliding_row = (1, 2, 1, 7797178575345011092, "2025-01-01")
    swapped_dir = write_tables(
        tmp_path / "swapped",
        {"purchases": [original_row], "landed_purchases": [colliding_row]},
    )
    assert verify_by_fingerprint(spark, swapped_dir).first().is_match
    assert locate_mismatches(spark, swapped_dir).count() == 3
    assert_same_rows(
        repair_landed_days(spark, swapped_dir), [("2025-01-01", "replaced", 1, 1)]
    )

    combined_dir = write_tables(
        tmp_path / "together", {"purchases": [original_row, colliding_row]}
    )
    assert_same_rows(stream_key_check(spark, combined_dir), [(1, "duplicate", 2, True)])
